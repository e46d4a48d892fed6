"""Main text extraction from web pages using gradient-boosted trees over DOM nodes."""

from tarnhouse.llm.pages.extraction import Extractor, fit_extractor

__all__ = ["Extractor", "fit_extractor"]
