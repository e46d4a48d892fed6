"""Word extraction: tokenize text, lowercase each token and keep its leading letters.

For example, ``It's`` yields ``it`` and ``well-known`` yields ``well``. Tokens starting with a
quote or digit yield no word. Only spaces and line breaks are token separators; tabs are not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WORD = "[a-z]+"
UNICODE_WORD = r"[\p{L}\p{M}]+"

_SEPARATOR = r"[ \r\n]"


def split_tokens(text: Column | str) -> Column:
    """Split ``text`` on separators, keeping empty tokens."""
    return F.split(text, _SEPARATOR)


def leading_word(token: Column | str, pattern: str = ASCII_WORD) -> Column:
    """Extract a token's leading word in lowercase, or an empty string if there is none."""
    return F.regexp_extract(F.lower(token), f"^(?:{pattern})", 0)


def words(text: Column | str, pattern: str = ASCII_WORD) -> Column:
    """Extract words from ``text`` in order, matching ``pattern`` at the start of each token."""
    if pattern in (ASCII_WORD, UNICODE_WORD):
        # These patterns cannot match a separator, so a single regex pass finds all words.
        return F.regexp_extract_all(
            _normalize_text(text), F.lit(f"{_SEPARATOR}({pattern})")
        )
    matches = F.transform(
        split_tokens(text), lambda token: leading_word(token, pattern)
    )
    return F.array_remove(matches, "")


def token_words(text: Column | str) -> Column:
    """Extract each non-empty token's leading word, using an empty string where there is none."""
    token_start = rf"{_SEPARATOR}(?!{_SEPARATOR}|\z)"
    return F.regexp_extract_all(
        _normalize_text(text), F.lit(f"{token_start}({ASCII_WORD}|)")
    )


def first_word(text: Column | str) -> Column:
    """Return the first element of ``words(text)``, or an empty string if there is none."""
    return F.regexp_extract(_normalize_text(text), f"{_SEPARATOR}({ASCII_WORD})", 1)


def last_word(text: Column | str) -> Column:
    """Return the last element of ``words(text)``, or an empty string if there is none."""
    return F.regexp_extract(
        _normalize_text(text), f"(?s)^.*{_SEPARATOR}({ASCII_WORD})", 1
    )


def _normalize_text(text: Column | str) -> Column:
    """Lowercase ``text`` and prepend a space so that every token follows a separator."""
    return F.concat(F.lit(" "), F.lower(text))
