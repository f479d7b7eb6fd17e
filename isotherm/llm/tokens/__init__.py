"""Tokenization, token counting, token storage and sequence packing."""
