import random

import numpy as np
import pytest

from tarnhouse.llm.decontamination import (
    Tolerance,
    drop_contaminated,
    find_leaks,
    mark_contaminated,
    qgrams,
)
from tests.comparison import assert_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    prose,
    add_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def substring_edit_distance(passage, text):
    """Return the minimum edit distance from ``passage`` to any substring of ``text`` (full DP)."""
    chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (chars != char)))
        row = np.minimum.accumulate(row - positions) + positions
    return row.min()


def min_passage_edit_distance(item, text):
    """Return the minimum edit distance of any passage within budget, or None (full DP per offset)."""
    min_length = min(len(item), Tolerance().passage_chars)
    item_chars = np.array(list(item))
    text_chars = np.array(list(text))
    positions = np.arange(len(text) + 1)
    rows = np.zeros((len(item) - min_length + 1, len(positions)), int)
    for length in range(1, len(item) + 1):
        rows = rows[: len(item) - length + 1]
        mismatches = text_chars != item_chars[length - 1 :][: len(rows), None]
        rows = np.hstack(
            [rows[:, :1] + 1, np.minimum(rows[:, 1:] + 1, rows[:, :-1] + mismatches)]
        )
        rows = np.minimum.accumulate(rows - positions, axis=1) + positions
        if length >= min_length and rows.min() <= length // 10:
            return rows.min()
        if rows.min() > len(item) // 10:
            break
    return None


def corrupt_text(text, num_edits, rng):
    """Apply random character insertions, deletions and substitutions to ``text``."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("hits_at_once", [1 << 19, 50])
def test_qgram_search_matches_full_alignment(monkeypatch, hits_at_once):
    monkeypatch.setattr(qgrams, "_HITS_AT_ONCE", hits_at_once)
    rng = random.Random(0)

    def random_text(length):
        return "".join(rng.choices("abcé", k=length))

    items = [random_text(length) for length in (30, 47, 80, 100)] + ["ab" * 30]
    texts = [
        random_text(n % 4 * 20)
        + corrupt_text(items[n % 5], n % 13, rng)
        + random_text(n % 3 * 20)
        for n in range(150)
    ]
    matches = qgrams.PassageIndex(items, Tolerance()).search(texts)
    distances = {
        (t, i): substring_edit_distance(item, text)
        for t, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    full_matches = {
        key for key, edits in distances.items() if edits <= len(items[key[1]]) // 10
    }
    min_distances = {
        (t, i): min_passage_edit_distance(items[i], texts[t]) for t, i in distances
    }
    expected = {key: edits for key, edits in min_distances.items() if edits is not None}
    assert 50 < len(full_matches) < 140 and full_matches <= expected.keys()
    assert (
        dict(zip(zip(matches["text"], matches["item"]), matches["edits"])) == expected
    )


@pytest.mark.parametrize("length", [63, 70, 90, 123])
def test_finds_verbatim_excerpt_at_every_offset(length):
    item = "".join(random.Random(1).choices("abcdefghé", k=900))
    texts = [
        f"xyz{item[pos : pos + length]}xyz" for pos in range(len(item) - length + 1)
    ]
    matches = qgrams.PassageIndex([item], Tolerance()).search(texts)
    assert list(matches["text"]) == list(range(len(texts)))
    assert matches["start"].max() == 3 and matches["end"].min() == 3 + length


def test_search_matches_full_alignment_for_edited_excerpts_of_long_item():
    rng = random.Random(2)
    item = "".join(rng.choices("abcé", k=450))
    excerpts = [item[pos : pos + rng.randrange(55, 150)] for pos in range(0, 360, 3)]
    texts = [corrupt_text(excerpt, n % 20, rng) for n, excerpt in enumerate(excerpts)]
    min_distances = {
        t: min_passage_edit_distance(item, text) for t, text in enumerate(texts)
    }
    expected = {t: edits for t, edits in min_distances.items() if edits is not None}
    assert 50 < len(expected) < 110
    matches = qgrams.PassageIndex([item], Tolerance()).search(texts)
    assert dict(zip(matches["text"], matches["edits"])) == expected


def test_finds_long_passage_when_contiguous_edits_use_entire_budget():
    item = "".join(random.Random(3).choices("abcdefghé", k=600))
    # Synthetic excerpts, deliberately corrupted in the middle.
    texts = [
        item[pos : pos + 58] + "x" * 13 + item[pos + 71 : pos + 130]
        for pos in range(471)
    ]
    assert len(qgrams.PassageIndex([item], Tolerance()).search(texts)["text"]) == len(
        texts
    )


def test_matches_do_not_cross_document_boundaries():
    item = prose(1, 15)
    matches = qgrams.PassageIndex([item], Tolerance()).search([item[:45], item[45:]])
    assert len(matches["text"]) == 0


def test_rejects_edit_budget_too_large_for_qgram_filter():
    with pytest.raises(ValueError, match="q-gram"):
        Tolerance(edit_percent=20)


@pytest.mark.parametrize("block_chars", [2_000_000, 600])
def test_finds_full_partial_and_reformatted_leaks(frame, block_chars):
    long_item = prose(1001, 90).rstrip(".,")
    short_item = prose(1002, 10).rstrip(".,")
    items = [
        (1, long_item),
        (1, long_item),
        (None, short_item),
        (3, "one"),
        (4, None),
        (5, ""),
    ]
    reformatted = short_item.upper().replace(" ", "!! ")
    contaminated_texts = [
        f"😀 {long_item} end",
        f"{prose(1, 9000)} {long_item[200:380]}",
        reformatted,
    ]
    rows = [
        *make_document_rows(contaminated_texts),
        (None, long_item, None),
        (None, long_item, None),
    ]
    clean_rows = [
        *make_document_rows([prose(5), long_item[:60], *EDGE_CASE_TEXTS], first=10),
        (None, "clean", None),
    ]
    docs = add_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, *rows, *clean_rows), "text_hash", "count", "item_id"
    )

    leaks = find_leaks(docs, frame(BENCHMARK_SCHEMA, *items), block_chars=block_chars)
    assert_rows(
        leaks.filter("doc_id = 0").drop("text_hash"), (0, 1, 0, 2, 2 + len(long_item))
    )
    expected_flags = [(row[0], True, 1) for row in rows] + [
        (row[0], False, 0) for row in clean_rows
    ]
    assert_rows(mark_contaminated(docs, leaks), *expected_flags)
    assert_rows(
        drop_contaminated(docs, leaks), *(row + ("extra",) * 3 for row in clean_rows)
    )


def test_empty_tables_have_no_leaks(frame):
    assert (
        find_leaks(
            frame(DOCUMENTS_SCHEMA), frame(BENCHMARK_SCHEMA, (1, prose(1)))
        ).count()
        == 0
    )
    assert (
        find_leaks(
            frame(DOCUMENTS_SCHEMA, (1, prose(1), "en")), frame(BENCHMARK_SCHEMA)
        ).count()
        == 0
    )
