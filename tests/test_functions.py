from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tarnhouse.functions import paths, times
from tarnhouse.functions.expressions import quote_name, quote_sql_string
from tarnhouse.functions.words import (
    UNICODE_WORD,
    first_word,
    last_word,
    split_tokens,
    token_words,
    words,
)


@pytest.fixture
def value(spark):
    return lambda column: spark.range(1).select(column).first()[0]


@pytest.mark.parametrize("pattern", ["[a-z]+", "[a-z]*"])
@pytest.mark.parametrize(
    ("line", "expected"),
    [
        ("The cat, the HAT.", ["the", "cat", "the", "hat"]),
        ('"Stop" she said', ["she", "said"]),
        ("it's well-known", ["it", "well"]),
        ("naïve über 9a a9", ["na", "a"]),
        ("a  b\rc\nd", ["a", "b", "c", "d"]),
        ("q\tr s\N{NO-BREAK SPACE}t", ["q", "s"]),
        ("\N{KELVIN SIGN}elvin", ["kelvin"]),
        ("", []),
        (None, None),
    ],
)
def test_words_extracts_lowercase_token_prefixes(value, line, expected, pattern):
    assert value(words(F.lit(line).cast("string"), pattern)) == expected


def test_unicode_words_preserve_accents_and_combining_marks(value):
    nfd_word = "e\N{COMBINING ACUTE ACCENT}te"
    text = F.lit(f"Über naïve l'eau Мир {nfd_word} «no»")
    assert value(words(text, UNICODE_WORD)) == ["über", "naïve", "l", "мир", nfd_word]


def test_custom_pattern_does_not_cross_token_boundaries(value):
    assert value(words(F.lit("It's a,b c"), "[^,]+")) == ["it's", "a", "c"]


def test_tokenization(value):
    assert value(split_tokens(F.lit(" a  b\tc"))) == ["", "a", "", "b\tc"]
    assert value(token_words(F.lit(" a  b\tc"))) == ["a", "b"]
    assert value(token_words(F.lit("9a It's\r\n\t "))) == ["", "it", ""]


@pytest.mark.parametrize(
    ("line", "first", "last"),
    [
        ("One", "one", "one"),
        ("9a It's a\nwell-known über", "it", "well"),
        (" 'no' ", "", ""),
    ],
)
def test_first_and_last_word(value, line, first, last):
    assert value(F.array(first_word(F.lit(line)), last_word(F.lit(line)))) == [
        first,
        last,
    ]


@pytest.mark.parametrize(
    ("path", "parent"),
    [
        ("/a/b/c", "/a/b"),
        ("/a", "/"),
        ("a", "/"),
        ("/a/", "/a"),
        ("//a", "/"),
        ("/é/😀", "/é"),
    ],
)
def test_parent_directory(value, path, parent):
    assert value(paths.parent_directory(F.lit(path))) == parent


def test_ancestors(value):
    assert sorted(value(paths.with_ancestors(F.lit("/a//b")))) == [
        "/",
        "/a",
        "/a/",
        "/a//b",
    ]
    assert value(paths.with_ancestors(F.lit("/"))) == ["/"]


@pytest.mark.parametrize(
    ("path", "pattern", "expected"),
    [
        ("/x/a.jar", "*.jar", True),
        ("/x/a.JAR", "*.jar", False),
        ("/x.jar/a", "*.jar", False),
        ("/x/a_1", "a_?", True),
        ("/x/ab1", "a_?", False),
        ("/x/100", "1%", False),
    ],
)
def test_file_name_glob_matching(value, path, pattern, expected):
    assert value(paths.name_matches(F.lit(path), pattern)) is expected


def test_timestamps_ignore_session_time_zone_dst_gap(value):
    timestamp = times.utc("2024-03-10 02:30:00.007")
    assert value(times.hour_start(timestamp)) == datetime(2024, 3, 10, 2)
    assert value(times.to_epoch_ms(timestamp)) == 1_710_037_800_007
    assert value(times.from_epoch_ms(F.lit(1_710_037_800_007)) == timestamp)
    assert value(times.to_epoch_ms(times.from_epoch_ms(F.lit(-1)))) == -1


def test_out_of_range_timestamp_returns_null(value):
    assert value(times.from_epoch_ms(F.lit(2**62))) is None


def test_quoted_literals_and_identifiers_round_trip_through_sql(spark):
    raw_text = "a'b\\n`c.d"
    row = spark.sql(
        f"SELECT {quote_sql_string(raw_text)} AS {quote_name(raw_text)}"
    ).first()
    assert row.asDict() == {raw_text: raw_text}
