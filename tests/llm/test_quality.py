import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnhouse.llm.quality import (
    Guarantee,
    Rule,
    apply_quality_rules,
    fit_quality_model,
)
from tarnhouse.llm.quality.rules import BASE_COUNTS, max_allowed_errors
from tarnhouse.llm.quality.statistics import compute_batch_counts
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_low_quality_text,
    make_document_rows,
    prose,
    add_conflicting_columns,
    split_words,
)


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(max_examples=300)
@given(st.lists(st.text("ab é#\n\t\u00a0", max_size=40), min_size=1, max_size=5))
def test_batch_counts_match_reference(texts):
    counts = compute_batch_counts(pa.array(texts))
    assert list(zip(*(counts[name] for name in BASE_COUNTS))) == list(
        map(plain_counts, texts)
    )


@pytest.mark.parametrize("trials", [0, 1, 58, 59, 200, 700])
def test_max_allowed_errors_matches_exact_binomial_bound(trials):
    def binomial_cdf(errors):
        return sum(
            math.comb(trials, k) * 0.05**k * 0.95 ** (trials - k)
            for k in range(errors + 1)
        )

    max_errors = max_allowed_errors(trials, 0.05, 0.05)
    assert binomial_cdf(max_errors) <= 0.05 < binomial_cdf(max_errors + 1)


def test_rules_handle_edge_case_rows_without_labels(frame):
    rows = [
        *make_document_rows([*EDGE_CASE_TEXTS, prose(1), prose(2, 49), prose(3, 50)]),
        (None, prose(4), None),
    ]
    docs = add_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, *rows, rows[0]), "kept", "stratum", "n_words", "label"
    )
    result = apply_quality_rules(docs, frame(LABELS_SCHEMA))
    assert result.count() == len(rows) + 1
    rows_by_id = collect_by_id(result)
    for doc_id, text, _ in rows:
        n_words, *_, n_repeated_words = counts = plain_counts(text)
        actual = rows_by_id[doc_id]
        assert tuple(actual[name] for name in BASE_COUNTS) == counts
        assert (
            actual.base_failed
            == (n_words < 50 or 2 * n_repeated_words > n_words)
            != actual.kept
        )


def test_cutoff_applies_only_to_strata_validated_on_holdout(frame):
    """Symbols indicate low quality in prose, are normal in code, and are inconclusive with few labels."""
    stratum_sizes = {"prose": 600, None: 600, "code": 150, "rare": 30}
    docs, labels = [], []
    for lang, size in stratum_sizes.items():
        for doc_id in range(len(docs), len(docs) + size):
            has_symbols = doc_id % 3 == 0
            text = prose(doc_id).replace(" ", "## ") if has_symbols else prose(doc_id)
            docs.append((doc_id, text, lang))
            labels.append((doc_id, int(lang == "code" or not has_symbols), 0))
    rules = [Rule("symbols", (0.5, 0.1, 0.01))]
    result = apply_quality_rules(
        frame(DOCUMENTS_SCHEMA, *docs),
        frame(LABELS_SCHEMA, *labels),
        "lang",
        rules,
        Guarantee(0.05, 0.95),
    )
    rejected_by_lang = Counter(
        docs[row.doc_id][2] for row in result.filter("NOT kept").collect()
    )
    assert rejected_by_lang == {"prose": 200, None: 200}


def test_empty_input_gives_empty_result_and_neutral_score(frame):
    docs = frame(DOCUMENTS_SCHEMA)
    labels = frame(LABELS_SCHEMA)
    assert apply_quality_rules(docs, labels).count() == 0
    model = fit_quality_model(docs, labels)
    assert (
        frame(DOCUMENTS_SCHEMA, (1, "text", "en"))
        .select(model.score("text"))
        .first()[0]
        == 0.5
    )


def test_classifies_held_out_rows_without_label_leakage(frame):
    quality = {doc_id: doc_id % 4 > 0 for doc_id in range(400)}
    held_out_ids = {
        doc_id for doc_id in quality if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    rows = make_document_rows(
        [
            prose(n) if is_good else make_low_quality_text(n)
            for n, is_good in quality.items()
        ]
        + EDGE_CASE_TEXTS
    )
    docs = add_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, *rows, rows[1], (None, None, None)), "label", "features"
    )
    flipped_labels = frame(
        LABELS_SCHEMA,
        *((n, int(quality[n] != (n in held_out_ids)), 0) for n in quality)
    )
    true_labels = frame(LABELS_SCHEMA, *((n, int(quality[n]), 0) for n in quality))

    scores, baseline_scores = (
        dict(
            docs.select(
                "doc_id", fit_quality_model(docs, labels, 250).score("text")
            ).collect()
        )
        for labels in (flipped_labels, true_labels)
    )
    assert scores == baseline_scores
    assert all((scores[doc_id] >= 0.3) == quality[doc_id] for doc_id in held_out_ids)
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[400] == scores[401] == scores[None]
