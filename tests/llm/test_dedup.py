import random
from itertools import combinations

import numpy as np
import pytest

from tarnhouse.llm.dedup import Similarity, drop_near_duplicates, near_duplicate_groups
from tarnhouse.llm.dedup.components import connected_components
from tarnhouse.llm.dedup.setsketch import estimate_jaccard, merge, sketch
from tests.comparison import assert_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_document_rows,
    prose,
    add_conflicting_columns,
    split_words,
)


def brute_force_duplicate_groups(texts):
    shingles = []
    for words in (split_words(ascii_lower(text)) for text in texts):
        starts = range(max(len(words) - 4, bool(words)))
        shingles.append({tuple(words[start : start + 5]) for start in starts})
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 75 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return [
        (n, len(shingles[n]), component_ids[n], n == component_ids[n])
        for n in range(len(texts))
    ]


def apply_word_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def sketch_sets(*hash_sets):
    return sketch(
        np.concatenate(hash_sets), np.array([len(hashes) for hashes in hash_sets]), 128
    )


def test_merged_sketches_equal_sketch_of_union():
    hashes = np.random.default_rng(0).integers(0, 2**64, 900, np.uint64)
    first, second, empty, union = sketch_sets(
        hashes[:600], hashes[400:], hashes[:0], hashes
    )
    assert (merge(first, second) == union).all() and (
        merge(first, empty) == first
    ).all()


@pytest.mark.parametrize(
    "stop, start", [(400, 0), (350, 50), (400, 100), (250, 150), (200, 200)]
)
def test_jaccard_estimate_is_unbiased_and_within_minhash_standard_error(stop, start):
    samples = np.random.default_rng(1).integers(0, 2**64, (500, 400), np.uint64)
    first = sketch_sets(*samples[:, :stop])
    second = sketch_sets(*samples[:, start:])
    estimates = estimate_jaccard(
        first, second, np.full(500, stop), np.full(500, 400 - start)
    )
    true_jaccard = (stop - start) / 400
    assert abs(estimates.mean() - true_jaccard) < 0.015
    assert (
        estimates.std()
        <= 1.1 * (true_jaccard * (1 - true_jaccard) / 128) ** 0.5 + 0.002
    )


def test_connected_components_handles_long_chains_and_large_stars(frame):
    chain = random.Random(0).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(500, 700)), (7, 7)]
    expected = [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in [*range(501, 700), 999]
    ]
    assert_rows(
        connected_components(frame("node bigint, other bigint", *edges)), *expected
    )


@pytest.mark.parametrize("block_documents", [256, 3])
def test_duplicate_groups_match_brute_force(frame, block_documents):
    texts = [apply_word_edits(prose(n % 4, 90), n % 6, n) for n in range(120)]
    texts += [f"{prose(9, 14)} {prose(100 + n, n % 5)}" for n in range(40)]
    for step in range(15):
        texts.append(apply_word_edits(texts[-1] if step else prose(7, 60), 1, step))
    # The first two have a Jaccard similarity of exactly 0.75; the third is just below the threshold.
    texts += [
        "a b c d e f g h",
        "A B C D E F G",
        "a b c d e f",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    docs = add_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, *make_document_rows(texts)), "node", "kept", "sketch"
    )
    groups = near_duplicate_groups(docs, Similarity(block_documents=block_documents))
    assert_rows(groups, *brute_force_duplicate_groups(texts))


def test_dedup_keeps_one_row_per_group_and_preserves_columns(frame):
    text = prose(1)
    rows = [(5, text, "a"), (5, text, "a"), (6, text + " x", "b"), (None, text, "c")]
    docs = frame(DOCUMENTS_SCHEMA, *rows, (7, None, None), (8, None, None)).toDF(
        "doc_id", "text", "kept"
    )
    assert_rows(
        drop_near_duplicates(docs), rows[0], rows[3], (7, None, None), (8, None, None)
    )


def test_empty_table_has_no_duplicate_groups(frame):
    assert near_duplicate_groups(frame(DOCUMENTS_SCHEMA)).count() == 0
