"""Text quality filtering, using either rules with a guarantee or a trained classifier's score."""

from tarnhouse.llm.quality.classifier import QualityModel, fit_quality_model
from tarnhouse.llm.quality.rules import Guarantee, Rule, apply_quality_rules

__all__ = [
    "Guarantee",
    "QualityModel",
    "Rule",
    "apply_quality_rules",
    "fit_quality_model",
]
