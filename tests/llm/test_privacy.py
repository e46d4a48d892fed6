"""PII masking tests. All names, addresses and numbers are fictitious."""

import random
import re

from tarnhouse.llm.privacy import sanitise
from tests.comparison import get_physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_document_rows,
    prose,
    add_conflicting_columns,
)

CARD = "4111 1111 1111 1111"


def is_card(value):
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= sum(map(str.isdigit, value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pii_spans_match_reference_patterns(frame):
    fragments = [
        *"@.+- _1😀é\n",
        "a@b.cd",
        "1.2.3.4",
        "256",
        "000000000000",
        CARD,
        "+1 (555) 010-0199",
    ]
    texts = ["".join(random.Random(n).choices(fragments, k=n % 25)) for n in range(600)]
    texts.append("😀 a@b.cd 10.0.0.1, " * 700)
    result = collect_by_id(
        sanitise(
            frame(DOCUMENTS_SCHEMA, *make_document_rows(texts)), spans_column="spans"
        )
    )
    for doc_id, text in enumerate(texts):
        actual_spans = [
            tuple(span) for span in result[doc_id].spans if span.kind != "term"
        ]
        assert actual_spans == reference_pii_spans(text), text


def test_masking_preserves_non_pii_text_and_all_columns(frame):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "1 " * 40_000,
        "7" * 80_000,
        "a." * 40_000 + "@",
        "999.1.1.1",
    ]
    masked_by_input = {
        f"\ufeff😀 ann@mail.example,\ufeff {CARD}.": "\ufeff😀 [EMAIL],\ufeff [CARD].",
        "+1 555.010.1.19 or 10.0.0.1": "[PHONE] or [IP]",
        "x@10.0.0.1": "[EMAIL]",
    }
    rows = make_document_rows([*clean_texts, *masked_by_input])
    docs = frame(DOCUMENTS_SCHEMA, *rows, rows[-1], (None, "a@b.cd", None))
    docs = add_conflicting_columns(docs, "row", "spans", "key", "masks", "term", "a.b")
    result = sanitise(docs)
    assert result.columns == docs.columns and result.count() == len(rows) + 2
    texts = {
        doc_id: row.text
        for doc_id, row in collect_by_id(result.where("spans = 'extra'")).items()
    }
    assert texts == {
        **dict(enumerate([*clean_texts, *masked_by_input.values()])),
        None: "[EMAIL]",
    }


def test_generalises_or_removes_quasi_identifiers(frame):
    """Barnabelle has a common prefix, Zyxwick has a unique one, and Quenby mostly occurs without PII."""
    pii_texts = [
        f"Write Barnabelle Zyxwick in Quenby: bz@mail.example, memo{n}"
        for n in range(3)
    ]
    clean_texts = [
        f"Write in Quenby, member of the barn. {prose(n)}" for n in range(60)
    ]
    duplicates = ["Ottoline: o@mail.example"] * 5
    docs = frame(
        DOCUMENTS_SCHEMA, *make_document_rows(pii_texts + clean_texts + duplicates)
    )
    result = collect_by_id(sanitise(docs, spans_column="s"))
    assert result[0].text == "Write bar* [REMOVED] in Quenby: [EMAIL], memo0"
    assert list(map(tuple, result[0].s)) == [
        ("term", 6, 16),
        ("term", 17, 24),
        ("email", 36, 51),
    ]
    assert [result[3 + n].text for n in range(60)] == clean_texts
    assert result[63].text == "Ottoline: [EMAIL]"


def test_masks_quasi_identifier_regardless_of_distance_from_entity(frame):
    """Zyxwick occurs twice next to its email address and once far away; Quillfeather is always far away."""
    body = "thank you for the parcel. " * 100
    pii_texts = [
        *(f"Zyxwick z@mail.example memo{n}" for n in range(2)),
        f"Zyxwick, {body}z@mail.example",
        f"Quillfeather, {body}q@mail.example",
        *[f"q@mail.example Q@mail.example {body}Quillfeather"] * 2,
    ]
    clean_texts = [f"thank you for the parcel, member {n}" for n in range(60)]
    result = collect_by_id(
        sanitise(frame(DOCUMENTS_SCHEMA, *make_document_rows(pii_texts + clean_texts)))
    )
    assert [result[n].text for n in range(len(result))] == [
        *(f"[REMOVED] [EMAIL] memo{n}" for n in range(2)),
        *[f"[REMOVED], {body}[EMAIL]"] * 2,
        *[f"[EMAIL] [EMAIL] {body}[REMOVED]"] * 2,
        *clean_texts,
    ]


def test_sanitise_handles_empty_input_and_uses_no_python_udfs(frame):
    assert sanitise(frame(DOCUMENTS_SCHEMA)).count() == 0
    plan = get_physical_plan(sanitise(frame(DOCUMENTS_SCHEMA, (1, "a@b.cd", "en"))))
    assert not re.search("Python|Pandas|Arrow", plan)
