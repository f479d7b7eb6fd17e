"""Structured Streaming jobs. Each ``start_*`` takes a streaming DataFrame and returns its query.

All jobs resume from their checkpoints after a restart without losing or duplicating rows.
"""
