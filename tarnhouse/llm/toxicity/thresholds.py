"""Per-language decision thresholds, since the model's calibration varies by language."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnhouse.llm.labels import get_training_labels, uniform_hash
from tarnhouse.llm.toxicity.classifier import TRAIN_FRACTION, ToxicityModel
from tarnhouse.workspace import materialize

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 100


def flag_by_language(
    docs: DataFrame, labels: DataFrame, model: ToxicityModel, min_examples: int = 5
) -> DataFrame:
    """Flag documents that score at or above the threshold for their ``lang``.

    Returns ``doc_id``, ``score``, ``threshold`` and ``flagged``. The score depends only on the
    text. Thresholds are tuned on all labelled documents outside the holdout and training splits.
    Null is treated as a separate language. Languages with fewer than ``min_examples`` of either
    class use the default threshold.
    """
    language = F.struct("lang").alias("language")
    scored_df = materialize(
        docs.select("doc_id", language, model.score("text").alias("score"))
    )
    validation_df = get_training_labels(labels, "toxic").filter(
        uniform_hash("doc_id") >= TRAIN_FRACTION
    )
    thresholds = materialize(
        find_best_thresholds(scored_df.join(validation_df, "doc_id"), min_examples)
    )
    return (
        scored_df.join(thresholds, "language", "left")
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .selectExpr("doc_id", "score", "threshold", "score >= threshold AS flagged")
    )


def find_best_thresholds(examples: DataFrame, min_examples: int) -> DataFrame:
    """Find the ``threshold`` that maximises F1 for each ``language``, in steps of 0.01.

    ``examples`` has ``language``, ``score`` and ``label`` columns and is aggregated into histograms
    before the shuffle. Ties go to the threshold closest to the default.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    histograms = (
        examples.groupBy("language", score_bin.alias("step"))
        .agg(
            F.struct(F.sum("label").alias("toxic"), F.count("*").alias("all")).alias(
                "counts"
            )
        )
        .groupBy("language")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("step", "counts"))).alias(
                "histogram"
            )
        )
        .withColumn(
            "step", F.explode(F.sequence(F.lit(0), F.lit(_THRESHOLD_STEPS - 1)))
        )
    )
    bin_counts = F.try_element_at("histogram", F.col("step").cast("bigint"))
    language_window = Window.partitionBy("language")
    toxic, total = (
        F.sum(bin_counts[name]).over(language_window) for name in ("toxic", "all")
    )
    cumulative_window = language_window.orderBy(F.desc("step"))
    true_positives, flagged = (
        F.sum(bin_counts[name]).over(cumulative_window) for name in ("toxic", "all")
    )
    sort_key = F.struct(
        "f1", -F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "threshold"
    )
    return (
        histograms.select(
            "language",
            (F.col("step") / _THRESHOLD_STEPS).alias("threshold"),
            F.zeroifnull(2 * true_positives / (flagged + toxic)).alias("f1"),
            F.least(toxic, total - toxic).alias("rarer_class"),
        )
        .filter(F.col("rarer_class") >= min_examples)
        .groupBy("language")
        .agg(F.max_by("threshold", sort_key).alias("threshold"))
    )
