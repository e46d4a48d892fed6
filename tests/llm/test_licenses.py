import random
import re

from tarnhouse.llm.licenses import NOTICES, scan_licenses
from tarnhouse.llm.licenses.notices import LICENSE_NAMES
from tarnhouse.sources.datasets import load
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_document_rows,
    prose,
    add_conflicting_columns,
)


def reference_license_summary(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = {
        pos: label
        for name, label in LICENSE_NAMES.items()
        for pos in range(len(words))
        if words[pos : pos + len(name.split())] == name.split()
    }
    position_bounds = min(matches, default=None), max(matches, default=None)
    return (
        len(words),
        len(matches),
        *position_bounds,
        ",".join(sorted(set(matches.values()))),
    )


def test_license_name_detection_matches_reference(frame):
    fragments = [
        "GNU General Public ",
        "License",
        "license ",
        "MIT ",
        "cc-",
        "BY ",
        "Apache_",
        *"é\n",
    ]
    texts = ["".join(random.Random(n).choices(fragments, k=n % 14)) for n in range(300)]
    texts += [*EDGE_CASE_TEXTS, "CC BY " * 5000]
    docs = frame(
        DOCUMENTS_SCHEMA,
        *make_document_rows(texts),
        (None, None, None),
        (None, None, None),
    )
    result = scan_licenses(
        add_conflicting_columns(docs, "words", "places", "score", "names")
    )
    assert result.count() == len(texts) + 2
    rows_by_id = collect_by_id(result)
    for doc_id, text in enumerate(texts):
        assert rows_by_id[doc_id][1:6] == reference_license_summary(text)
        assert set(rows_by_id[doc_id].base_labels.split(",")) <= set(
            rows_by_id[doc_id].labels.split(",")
        )
    assert rows_by_id[None][1:] == (0, 0, None, None, "", "", 0.0)


def test_distinguishes_all_license_notices(frame):
    texts = [
        f"{prose(n, n % 3 * 50)} {notice.template}" for n, notice in enumerate(NOTICES)
    ]
    rows_by_id = collect_by_id(
        scan_licenses(
            frame(DOCUMENTS_SCHEMA, *make_document_rows([*texts, "\n".join(texts)]))
        )
    )
    for doc_id, notice in enumerate(NOTICES):
        labels, base_labels = (
            set(names.split(",")) - {""} for names in rows_by_id[doc_id][6:4:-1]
        )
        assert (labels, rows_by_id[doc_id].score) == (base_labels | {notice.label}, 1.0)
    assert {notice.label for notice in NOTICES} <= set(
        rows_by_id[len(texts)].labels.split(",")
    )


def test_notice_matching_allows_rewording_but_requires_key_phrases_and_word_order(
    frame,
):
    notice = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    texts = [
        notice.replace("is subject", "is, in all parts, subject").replace(
            "v.", "version"
        ),
        notice.replace("Public", "Private"),
        " ".join(reversed(notice.split())) + " Mozilla Public License 2.0",
    ]
    rows_by_id = collect_by_id(
        scan_licenses(frame(DOCUMENTS_SCHEMA, *make_document_rows(texts)))
    )
    assert [rows_by_id[n].labels for n in range(3)] == ["mpl-2.0", "", ""]
    assert 0.7 <= rows_by_id[0].score < 1


def test_scan_plan_has_no_shuffles_or_python_udfs(spark, frame, data_dir):
    assert scan_licenses(frame(DOCUMENTS_SCHEMA)).count() == 0
    plan = get_physical_plan(scan_licenses(load(spark, data_dir, "documents")))
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all") == 1
