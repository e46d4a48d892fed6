"""Small test corpora. All texts, names, addresses and numbers here are synthetic."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "st", "l")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "a b a b a b\n\n \n \na b a b a b\nA b a b a b",
    "no\u00a0break\u2003space \x1c\x85 ÉCOLE İ \u212a 😀😀 \ufeff#*$%&|<>",
    "x" * 70_000,
    "ab " * 30_000,
]


def prose(seed: int, words: int = 120) -> str:
    """Generate multiline text made of sentences of random words."""
    choices = random.Random(seed).choices
    separators = choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=words)
    return "".join(
        word + sep for word, sep in zip(choices(VOCABULARY, k=words), separators)
    ).strip()


def make_low_quality_text(seed: int) -> str:
    """Generate text with all-caps words, excess symbols or repeated words, depending on ``seed``."""
    styles = (
        (word.upper() + "!!", word + "###", f"{word} " * 6)
        for word in prose(seed).split()
    )
    return " ".join(variants[seed % 3] for variants in styles)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_document_rows(texts: list[str | None], first: int = 0) -> list[tuple]:
    return [(first + offset, text, "en") for offset, text in enumerate(texts)]


def collect_by_id(df) -> dict:
    return {row[0]: row for row in df.collect()}


def add_conflicting_columns(docs_df, *names: str):
    """Add columns to ``docs_df`` whose names collide with those an operator uses."""
    return docs_df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))
