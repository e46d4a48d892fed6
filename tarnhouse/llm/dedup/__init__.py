"""Near-duplicate document detection using SetSketch, verified against the full shingle sets."""

from tarnhouse.llm.dedup.groups import drop_near_duplicates, near_duplicate_groups
from tarnhouse.llm.dedup.tiles import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "near_duplicate_groups"]
