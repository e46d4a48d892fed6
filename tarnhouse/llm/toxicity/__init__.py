"""A convolutional toxicity classifier with per-language thresholds."""

from tarnhouse.llm.toxicity.classifier import ToxicityModel, fit_toxicity_model
from tarnhouse.llm.toxicity.thresholds import flag_by_language

__all__ = ["ToxicityModel", "fit_toxicity_model", "flag_by_language"]
