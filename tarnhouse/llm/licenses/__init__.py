"""Licence notice detection using only DataFrame functions."""

from tarnhouse.llm.licenses.notices import NOTICES, Notice
from tarnhouse.llm.licenses.scan import scan_licenses

__all__ = ["NOTICES", "Notice", "scan_licenses"]
