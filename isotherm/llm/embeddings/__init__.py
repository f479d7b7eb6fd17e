"""Group near-duplicate embedding vectors by cosine similarity."""

from isotherm.llm.embeddings.dedup import Grid, near_vector_groups

__all__ = ["Grid", "near_vector_groups"]
