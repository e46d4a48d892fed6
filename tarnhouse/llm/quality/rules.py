"""Quality rules with cutoffs certified to bound the false rejection rate in every stratum.

Implements split fixed-sequence testing from "Learn then Test" (Angelopoulos et al., 2021). A fifth
of the labelled documents is used to order the candidate cutoffs into a path of increasingly strict
settings. The rest is the holdout: each stratum advances along the path while an exact binomial
test shows that its false rejection rate is within the limit. Fixed-sequence testing needs no
multiple-testing correction along the path; a Bonferroni correction is applied across strata.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.labels import get_consistent_labels, uniform_hash
from tarnhouse.llm.quality.statistics import SIGNALS, text_counts
from tarnhouse.workspace import materialize

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_PATH_SPLIT_FRACTION = 0.2


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose ``signal`` exceeds a cutoff. ``cutoffs`` go from lenient to strict."""

    signal: str
    cutoffs: Sequence[float]

    def value(self) -> Column:
        """Compute the signal from the count columns."""
        numerator, denominator = SIGNALS[self.signal]
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    def cutoff(self, level: int) -> float:
        """Return the cutoff for a strictness level. Level 0 disables the rule."""
        return float(self.cutoffs[level - 1]) if level else float("inf")


RULES = (
    Rule("symbols", (0.5, 0.3, 0.2, 0.1, 0.05, 0.02, 0.01)),
    Rule("duplicate_lines", (0.9, 0.7, 0.5, 0.4, 0.3, 0.2, 0.1)),
    Rule("repetition", (0.45, 0.4, 0.35, 0.3, 0.25, 0.2, 0.1)),
    Rule("capitals", (0.9, 0.7, 0.5, 0.3, 0.2, 0.1, 0.05)),
    Rule("word_length", (30, 20, 15, 12, 10, 9, 8)),
)


@dataclass(frozen=True)
class Guarantee:
    """Bounds every stratum's false rejection rate by ``false_rejection``, with ``confidence``.

    Applies to good documents that pass the base rules, and assumes a random sample was labelled.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_column: str = "lang",
    rules: Sequence[Rule] = RULES,
    guarantee: Guarantee = Guarantee(),
) -> DataFrame:
    """Return ``doc_id``, ``BASE_COUNTS``, ``base_failed``, ``kept`` and ``failed_rules`` per row.

    The base rules reject texts with fewer than 50 words (including null and empty texts) or more
    than 50% repetition. A value equal to its cutoff passes. Null is treated as a separate stratum,
    and strata with too few labels to certify any cutoff use only the base rules. Null and
    conflicting ``labels.quality`` are ignored, and duplicate rows count once for certification.
    """
    doc_counts = materialize(
        docs.select(
            "doc_id",
            F.struct(F.col(stratum_column).alias("value")).alias("stratum"),
            text_counts("text").alias("counts"),
        ).select("doc_id", "stratum", "counts.*")
    ).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )
    labelled = doc_counts.filter("NOT base_failed").join(
        get_consistent_labels(labels, "quality"), "doc_id"
    )
    cutoffs = certify_cutoffs(materialize(labelled.distinct()), rules, guarantee)
    failures = (
        F.when(rule.value() > F.col("cutoffs")[i], rule.signal)
        for i, rule in enumerate(rules)
    )
    return (
        doc_counts.join(materialize(cutoffs), "stratum", "left")
        .withColumn("failed_rules", F.concat_ws(",", *failures))
        .withColumn("kept", F.expr("NOT base_failed AND failed_rules = ''"))
        .select("doc_id", *BASE_COUNTS, "base_failed", "kept", "failed_rules")
    )


def certify_cutoffs(
    labelled: DataFrame, rules: Sequence[Rule], guarantee: Guarantee
) -> DataFrame:
    """Return the strictest certified per-rule ``cutoffs`` for each ``stratum`` with good examples.

    ``labelled`` has one row per document: ``doc_id``, ``stratum``, ``label`` and the counts.
    """
    path = _greedy_cutoff_path(
        labelled.filter(uniform_hash("doc_id") < _PATH_SPLIT_FRACTION), rules
    )

    def count_rejected(cutoffs: list[float]) -> Column:
        violations = (
            rule.value() > cutoff for rule, cutoff in zip(rules, cutoffs, strict=True)
        )
        return F.count_if(F.array_contains(F.array(*violations), True))

    strata = materialize(
        labelled.filter(
            (uniform_hash("doc_id") >= _PATH_SPLIT_FRACTION) & (F.col("label") == 1)
        )
        .groupBy("stratum")
        .agg(
            F.count("*").alias("n_good"),
            F.array(*map(count_rejected, path)).alias("errors"),
        )
    )
    alpha = (1 - guarantee.confidence) / max(strata.count(), 1)

    @F.arrow_udf("bigint")
    def max_errors_udf(sample_sizes: pa.Array) -> pa.Array:
        max_errors = [
            max_allowed_errors(n, guarantee.false_rejection, alpha)
            for n in sample_sizes.to_pylist()
        ]
        return pa.array(max_errors, pa.int64())

    # Error counts are non-decreasing along the path, so the passing settings form a prefix.
    n_passed = F.size(F.filter("errors", lambda errors: errors <= F.col("allowed")))
    return strata.withColumn("allowed", max_errors_udf("n_good")).select(
        "stratum",
        F.element_at(F.lit(path), F.greatest(n_passed, F.lit(1))).alias("cutoffs"),
    )


def max_allowed_errors(trials: int, rate: float, alpha: float) -> int:
    """Return the maximum error count whose Clopper-Pearson upper bound is within ``rate``.

    This is the largest k with P(Binomial(trials, rate) <= k) <= ``alpha``, or -1 if none exists.
    """
    errors = np.arange(1, min(int(trials * rate) + 1, trials) + 1)
    log_ratios = np.log((trials - errors + 1) / errors * rate / (1 - rate))
    log_pmf = trials * np.log1p(-rate) + np.concatenate([[0], np.cumsum(log_ratios)])
    return int((np.logaddexp.accumulate(log_pmf) <= np.log(alpha)).sum()) - 1


def _greedy_cutoff_path(
    labelled: DataFrame, rules: Sequence[Rule]
) -> list[list[float]]:
    """Build a path of cutoffs, starting with all rules off and greedily tightening one per step.

    Stops when no step would reject more bad documents than good ones. Collects at most one row per
    combination of cutoffs to the driver, regardless of the number of documents.
    """
    levels_passed = (
        sum((rule.value() <= cutoff).cast("int") for cutoff in rule.cutoffs)
        for rule in rules
    )
    histogram = (
        labelled.groupBy(*levels_passed)
        .agg(F.count_if(F.col("label") == 0), F.count_if(F.col("label") == 1))
        .collect()
    )
    *max_passed_levels, n_bad, n_good = (
        np.array(histogram, np.int64).reshape(-1, len(rules) + 2).T
    )
    levels = [0] * len(rules)
    remaining = np.ones(len(histogram), bool)
    path = []
    while True:
        path.append(
            [rule.cutoff(level) for rule, level in zip(rules, levels, strict=True)]
        )
        candidates = []
        for rule_idx, rule in enumerate(rules):
            for level in range(levels[rule_idx] + 1, len(rule.cutoffs) + 1):
                rejected = remaining & (max_passed_levels[rule_idx] < level)
                if (bad_rejected := n_bad[rejected].sum()) > (
                    good_rejected := n_good[rejected].sum()
                ):
                    candidates.append(
                        ((good_rejected + 1) / bad_rejected, level, rule_idx)
                    )
        if not candidates:
            return path
        _, level, rule_idx = min(candidates)
        levels[rule_idx] = level
        remaining &= max_passed_levels[rule_idx] >= level
