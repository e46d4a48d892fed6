"""Toxicity classifier tests. The "insults" are made-up words."""

import random
import zlib

import numpy as np

from tarnhouse.llm.toxicity import fit_toxicity_model, flag_by_language
from tarnhouse.llm.toxicity.network import TrainingConfig, train_network
from tarnhouse.llm.toxicity.thresholds import find_best_thresholds
from tests.comparison import assert_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_rows,
    prose,
    add_conflicting_columns,
)

INSULTS = ["grobnak", "Snarfle,", "WUMPISH!"]


def test_wide_convolution_filters_learn_word_order():
    rng = np.random.default_rng(0)
    texts = rng.integers(2, 12, (1200, 8))
    labels = rng.integers(0, 2, 1200)
    for text, label, pos in zip(texts, labels, rng.integers(0, 7, 1200)):
        text[pos : pos + 2] = (0, 1) if label else (1, 0)
    config = TrainingConfig(steps=1500, embedding_rate=0.5)
    network = train_network(
        texts[:1000].ravel(), np.full(1000, 8), labels[:1000], config
    )
    probabilities = network.chances(
        network.rows_of(texts[1000:].ravel()), np.full(200, 8)
    )
    assert ((probabilities >= 0.5) == labels[1000:]).mean() > 0.97


def test_distinguishes_two_distinct_toxic_words_from_one_repeated():
    rng = np.random.default_rng(0)
    texts = rng.integers(10, 200, (1200, 30))
    labels = rng.random(1200) < 0.25
    for text, label in zip(texts, labels):
        if label or rng.random() < 0.3:
            text[rng.choice(30, 2, replace=False)] = rng.choice(
                10, 1 + label, replace=False
            )
    network = train_network(
        texts[:1000].ravel(), np.full(1000, 30), labels[:1000], TrainingConfig()
    )
    probabilities = network.chances(
        network.rows_of(texts[1000:].ravel()), np.full(200, 30)
    )
    assert ((probabilities >= 0.5) == labels[1000:]).mean() > 0.97


def test_detects_unseen_word_forms_by_stem(frame):
    def make_text(n):
        return f"{prose(n, 30)} grobnak{n} wumpish{n}" if n % 5 == 0 else prose(n, 32)

    labels = frame(LABELS_SCHEMA, *((n, 1, int(n % 5 == 0)) for n in range(300)))
    docs = frame(
        DOCUMENTS_SCHEMA, *make_document_rows(list(map(make_text, range(320))))
    )
    score = fit_toxicity_model(docs, labels).score("text")
    flagged = docs.filter("doc_id >= 300").filter(score >= 0.5).select("doc_id")
    assert_rows(flagged, (300,), (305,), (310,), (315,))


def test_classifies_held_out_rows_correctly_despite_flipped_labels(frame):
    def make_text(n):
        insults = " ".join(random.Random(n).sample(INSULTS, 2)) if n % 5 == 0 else ""
        return f"{prose(n, 40)} {insults} {prose(-n - 1000, 20)}"

    held_out_ids = {n for n in range(600) if zlib.crc32(str(n).encode()) % 5 == 0}
    labels = frame(
        LABELS_SCHEMA,
        *((n, 1, int((n % 5 == 0) != (n in held_out_ids))) for n in range(600)),
    )
    rows = make_document_rows(
        [
            *map(make_text, range(600)),
            f"{prose(1, 50_000)} Grobnak wumpish",
            *EDGE_CASE_TEXTS,
        ]
    )
    docs = frame(DOCUMENTS_SCHEMA, *rows, rows[0], (None, rows[0][1], None))
    docs = add_conflicting_columns(docs, "score", "label", "threshold", "language")

    result = flag_by_language(docs, labels, fit_toxicity_model(docs, labels))
    assert result.count() == len(rows) + 2
    rows_by_id = collect_by_id(result)
    assert all(rows_by_id[n].flagged == (n % 5 == 0) for n in [*held_out_ids, 600])
    assert all(0 <= rows_by_id[n].score < 0.5 for n in range(601, len(rows)))
    assert rows_by_id[601].score == rows_by_id[602].score
    assert np.isclose(rows_by_id[None].score, rows_by_id[0].score)


def test_selects_best_threshold_closest_to_default_per_language(frame):
    scores = {"timid": (0.1, 0.305), "eager": (0.705, 1.0), "clear": (0.0, 0.9)}
    rows = [
        (lang, class_scores[label], label)
        for lang, class_scores in scores.items()
        for label in (0, 0, 1, 1)
    ]
    examples = frame(
        "language string, score double, label int", *rows, ("rare", 0.1, 1)
    )
    assert_rows(
        find_best_thresholds(examples, 2),
        ("timid", 0.3),
        ("eager", 0.71),
        ("clear", 0.5),
    )


def test_flags_nothing_without_training_data(frame):
    model = fit_toxicity_model(frame(DOCUMENTS_SCHEMA), frame(LABELS_SCHEMA))
    assert (
        flag_by_language(frame(DOCUMENTS_SCHEMA), frame(LABELS_SCHEMA), model).count()
        == 0
    )
    single_doc_df = frame(DOCUMENTS_SCHEMA, (1, "a", "en"))
    assert (
        not flag_by_language(single_doc_df, frame(LABELS_SCHEMA), model).first().flagged
    )
