"""Benchmark decontamination: detect exact or lightly edited benchmark passages in documents."""

from tarnhouse.llm.decontamination.leaks import (
    drop_contaminated,
    find_leaks,
    mark_contaminated,
)
from tarnhouse.llm.decontamination.qgrams import Tolerance

__all__ = ["Tolerance", "drop_contaminated", "find_leaks", "mark_contaminated"]
