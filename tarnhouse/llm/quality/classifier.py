"""Quality scoring with gradient-boosted trees trained on text statistics."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tarnhouse.llm.batches import to_list_array, map_texts
from tarnhouse.llm.labels import sample_labelled_docs, get_training_labels
from tarnhouse.llm.quality.statistics import SIGNALS, compute_batch_counts
from tarnhouse.llm.trees import BoostingConfig, Ensemble, fit_ensemble, sigmoid

# Dropping good text costs more than keeping some low-quality text, so accept borderline documents.
ACCEPTANCE_THRESHOLD = 0.3

_NUM_FEATURES = len(SIGNALS) + 1


@dataclass(frozen=True)
class QualityModel:
    """A tree ensemble whose size depends only on the ``BoostingConfig``."""

    ensemble: Ensemble

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full ``text`` is high quality, treating null as empty."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(sigmoid(self.ensemble.log_odds(_extract_features(texts))))

        return map_texts(predict_proba, "double", text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 50_000,
    config: BoostingConfig = BoostingConfig(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` from at most ``sample_size`` documents.

    Features are computed on the executors and collected only for the sample. Held-out, null and
    conflicting labels are ignored, and duplicate documents count once. With no labels, every text
    scores 0.5; with a single class, every text gets the smoothed class prior.
    """

    def build_feature_vectors(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _extract_features(texts).ravel(), np.full(len(texts), _NUM_FEATURES)
        )

    features = map_texts(build_feature_vectors, "array<double>", "text")
    sample = sample_labelled_docs(
        docs, get_training_labels(labels, "quality"), features, sample_size
    )
    examples = sample.toArrow().sort_by("doc_id")
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    return QualityModel(
        fit_ensemble(feature_matrix, examples["label"].to_numpy(), config)
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    counts = compute_batch_counts(texts)
    signals = (
        counts[numer] / np.maximum(counts[denom], 1)
        for numer, denom in SIGNALS.values()
    )
    return np.column_stack([counts["n_words"], *signals])
