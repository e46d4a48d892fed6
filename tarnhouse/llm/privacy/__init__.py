"""Masking of PII and quasi-identifiers using only built-in DataFrame functions."""

from tarnhouse.llm.privacy.sanitisation import Disclosure, sanitise

__all__ = ["Disclosure", "sanitise"]
