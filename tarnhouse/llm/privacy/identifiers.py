"""Detection of direct identifiers: email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import let
from tarnhouse.llm.privacy.spans import matches

_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._%+-]"

# Luhn checksum contribution of a digit in a doubled position (every second one from the right).
_LUHN_DOUBLED_DIGITS = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_valid_card(value: Column) -> Column:
    def to_luhn_term(digit: Column, position: Column) -> Column:
        return F.when(position % 2 == 0, digit).otherwise(
            F.lit(_LUHN_DOUBLED_DIGITS)[digit]
        )

    def is_valid(digits: Column) -> Column:
        luhn_terms = F.transform(
            F.split(F.reverse(digits), "").cast("array<int>"), to_luhn_term
        )
        checksum = F.aggregate(luhn_terms, F.lit(0), lambda acc, x: acc + x)
        return F.length(digits).between(14, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), is_valid)


def _is_valid_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class _IdentifierKind:
    pattern: str
    is_valid: Callable[[Column], Column]


# Possessive quantifiers prevent a JVM stack overflow on long inputs. The lookbehinds only skip start
# positions where the pattern has just failed; retrying them would take quadratic time on long words.
IDENTIFIER_KINDS = {
    "email": _IdentifierKind(
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: F.lit(True),
    ),
    "ip": _IdentifierKind(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_valid_ipv4),
    "card": _IdentifierKind(r"[0-9](?:[ -]?[0-9])++", _is_valid_card),
    "phone": _IdentifierKind(r"\+[0-9][ ().0-9-]+[0-9]", _is_valid_phone),
}


def find_identifier_spans(text: Column) -> Column:
    """Return the spans of all valid identifiers, grouped by kind. Different kinds may overlap."""

    def find_valid_spans(name: str, rank: int) -> Column:
        kind = IDENTIFIER_KINDS[name]
        candidates = matches(text, kind.pattern, name, rank)
        return F.filter(candidates, lambda span: kind.is_valid(span["value"]))

    spans_by_kind = (
        find_valid_spans(name, rank) for rank, name in enumerate(IDENTIFIER_KINDS)
    )
    return F.when(text.rlike("[0-9@]"), F.concat(*spans_by_kind)).otherwise(F.array())


def entity_of(span: Column) -> Column:
    """Return the span's canonical entity key, ignoring letter case and number formatting."""
    value = span["value"]
    canonical_value = F.when(
        span.kind.isin("card", "phone"), _extract_digits(value)
    ).otherwise(F.lower(value))
    return F.concat_ws(":", span.kind, canonical_value)
