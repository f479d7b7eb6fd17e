"""Group near-duplicate documents by the similarity of their word shingles."""

from isotherm.llm.minhash.dedup import drop_near_copies, near_copy_groups
from isotherm.llm.minhash.forest import Forest
from isotherm.llm.minhash.shingles import Similarity

__all__ = ["Forest", "Similarity", "drop_near_copies", "near_copy_groups"]
