"""Train the toxicity network on a bounded sample and score texts without a shuffle."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.batches import to_list_array, map_texts, broadcast_with_code
from tarnhouse.llm.dedup.setsketch import sketch
from tarnhouse.llm.labels import sample_labelled_docs, get_training_labels, uniform_hash
from tarnhouse.llm.toxicity.network import TrainingConfig, train_network
from tarnhouse.llm.words import Words, hash_strings, shingle_sets
from tarnhouse.sources.literals import create_literal_df
from tarnhouse.workspace import materialize, removing_scratch

NUM_BUCKETS = 2**26

# Labelled documents with the highest ``uniform_hash`` values are reserved for threshold tuning.
TRAIN_FRACTION = 0.85

_LSH_BANDS = 6

# Hash both the full word and its stem, so that inflected forms share a stem embedding.
_NUM_WORD_FORMS = 2
_STEM_CHARS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A broadcast ``Network`` with at most one embedding per word in the training sample."""

    network: Broadcast

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full ``text`` is toxic, treating null as empty."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            words, buckets = _hash_words(texts)
            network = self.network.value
            return pa.array(
                network.chances(network.rows_of(buckets)[words.ids], words.counts)
            )

        return map_texts(predict_proba, "double", text, piece_bytes=1024 * 1024)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    word_budget: int = 6_000_000,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on ``labels.toxic`` using at most ``sample_size`` full texts and ``word_budget`` words.

    Exact and near duplicates count once to avoid overitting to their rare words. Held-out, null
    and conflicting labels are ignored. With no toxic examples, every score is below 0.5.
    """
    spark = docs.sparkSession
    train_labels = get_training_labels(labels, "toxic").filter(
        uniform_hash("doc_id") < TRAIN_FRACTION
    )
    features = map_texts(
        _extract_training_features, "buckets array<int>, bands array<bigint>", "text"
    )
    with removing_scratch(spark):
        sample = materialize(
            sample_labelled_docs(docs, train_labels, features, sample_size)
        )
        n_words = F.size("features.buckets") / _NUM_WORD_FORMS
        candidates = sample.select(
            uniform_hash("doc_id"), "doc_id", n_words, "features.bands"
        )
        selected_ids = create_literal_df(
            spark,
            _select_diverse_docs(candidates.collect(), word_budget),
            "doc_id bigint",
        )
        examples = (
            sample.join(F.broadcast(selected_ids), "doc_id")
            .select("doc_id", "label", "features.buckets")
            .toArrow()
            .sort_by("doc_id")
        )
    bucket_lists = examples["buckets"].combine_chunks()
    network = train_network(
        bucket_lists.flatten().to_numpy().reshape(-1, _NUM_WORD_FORMS),
        bucket_lists.value_lengths().to_numpy() // _NUM_WORD_FORMS,
        examples["label"].to_numpy(),
        config,
    )
    return ToxicityModel(broadcast_with_code(spark, network))


def _hash_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the alphanumeric words and the hash buckets of each lowercased vocabulary entry."""
    words = Words.split(pc.replace_substring_regex(texts, r"[^\pL\pM\pN \n]+", " "))
    lowercased = pc.utf8_lower(words.vocabulary)
    stems = pc.utf8_slice_codeunits(lowercased, 0, _STEM_CHARS)
    hashes = np.column_stack([hash_strings(lowercased), ~hash_strings(stems)])
    return words, (hashes % NUM_BUCKETS).astype(np.int32)


def _extract_training_features(texts: pa.Array) -> pa.Array:
    words, buckets = _hash_words(texts)
    bands = sketch(*shingle_sets(texts, 3), 4 * _LSH_BANDS).view(np.int64)
    return pa.StructArray.from_arrays(
        [
            to_list_array(buckets[words.ids].ravel(), _NUM_WORD_FORMS * words.counts),
            to_list_array(bands.ravel(), np.full(len(texts), _LSH_BANDS)),
        ],
        ["buckets", "bands"],
    )


def _select_diverse_docs(candidates: list[tuple], word_budget: int) -> list[tuple[int]]:
    """Select documents in hash order that fit the budget and share no LSH band with prior ones."""
    selected_ids, seen_bands = [], set()
    for _, doc_id, n_words, bands in sorted(candidates):
        if n_words <= word_budget and seen_bands.isdisjoint(bands):
            selected_ids.append((doc_id,))
            word_budget -= n_words
        seen_bands.update(bands)
    return selected_ids
