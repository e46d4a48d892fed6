from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tarnhouse.llm.arrays import running
from tarnhouse.llm.batches import chunk_by_size, rebatch_by_key
from tarnhouse.llm.labels import get_consistent_labels, sample_by_hash
from tarnhouse.llm.trees import BoostingConfig, fit_ensemble
from tests.comparison import assert_rows
from tests.llm.corpus import LABELS_SCHEMA


def test_oversized_item_gets_its_own_chunk():
    chunks = chunk_by_size(np.array([2, 2, 9, 0, 1, 4]), 4)
    assert [(chunk.start, chunk.stop) for chunk in chunks] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_rebatch_does_not_split_keys_across_batches():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [3, 3], [4, 5])
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert rebatched == [[1, 1, 1], [2, 2, 3, 3, 4], [5]]


def test_running_sums_carry_across_blocks(frame):
    arrays = [list(range(length)) for length in (0, 1, 255, 256, 257, 1000)]
    df = frame("numbers array<int>", *((numbers,) for numbers in arrays))
    sums = df.select(running(F.col("numbers"), lambda a, b: a + b))
    assert_rows(sums, *((list(accumulate(numbers)),) for numbers in arrays))


def test_excludes_conflicting_and_invalid_labels(frame):
    rows = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 0, 0),
        (2, 1, 0),
        (3, None, 0),
        (None, 1, 0),
        (4, 7, 0),
    ]
    assert_rows(get_consistent_labels(frame(LABELS_SCHEMA, *rows), "quality"), (1, 1))


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        sample_by_hash(spark.range(0, 5000, 1, partitions), "id", 20).collect()
        for partitions in (1, 7)
    )
    assert len(first) == 20 and first == second


def test_ensemble_learns_feature_interaction_and_matches_manual_traversal():
    samples = np.random.default_rng(0).random((3000, 4))
    labels = (samples[:, 0] > 0.3) ^ (samples[:, 2] > 0.6)
    model = fit_ensemble(
        samples[:2000], labels[:2000], BoostingConfig(trees=20, depth=3)
    )
    log_odds = model.log_odds(samples)
    assert ((log_odds > 0) == labels)[2000:].mean() > 0.98

    expected_log_odds = model.prior
    for features, thresholds, values in zip(
        model.features, model.thresholds, model.values
    ):
        node = 1
        for _ in range(3):
            node = 2 * node + int(samples[-1, features[node]] > thresholds[node])
        expected_log_odds += values[node]
    assert np.isclose(expected_log_odds, log_odds[-1])
