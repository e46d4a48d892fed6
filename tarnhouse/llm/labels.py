"""Holdout splitting and bounded sampling of labelled documents for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.workspace import materialize

_HASH_RANGE = 2**40


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``.

    Nulls and values other than 0 or 1 are ignored, and ids with conflicting labels are dropped.
    """
    return (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter("label = highest")
        .drop("highest")
    )


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the labels from ``get_consistent_labels`` that are not held out."""
    return get_consistent_labels(labels, label_col).filter(~is_held_out())


def uniform_hash(key: str) -> Column:
    """Hash the column ``key`` to a deterministic pseudo-random number in [0, 1)."""
    return F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE)) / _HASH_RANGE


def sample_by_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``uniform_hash``, with a broadcast hint.

    Rows should be narrow. Those very unlikely to be selected are filtered out before any shuffle
    to keep the final sort small.
    """
    df = materialize(df)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return F.broadcast(
        df.filter(uniform_hash(key) < fraction)
        .orderBy(uniform_hash(key), key)
        .limit(max_rows)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, features: Column, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``features`` for at most ``max_rows`` labelled documents.

    ``features`` is an expression over ``text``. No text is shuffled, and each id appears once.
    """
    sampled_labels = sample_by_hash(
        labels.join(docs.select("doc_id"), "doc_id", "left_semi"), "doc_id", max_rows
    )
    return (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .select("doc_id", "label", features.alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
    )
