"""Word and bigram frequencies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import evaluate_once
from tarnhouse.functions.words import (
    ASCII_WORD,
    UNICODE_WORD,
    first_word,
    last_word,
    words,
)
from tarnhouse.operators.ranking import top_k, top_k_per_group
from tarnhouse.operators.windows import BlockedWindow, get_block_id
from tarnhouse.sources.datasets import load, load_for_parsing
from tarnhouse.sources.text import read_lines, write_lines
from tarnhouse.workspace import new_scratch_path


def load_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines of all books in ``data_dir``."""
    return load_for_parsing(spark, data_dir, "book_lines")


def explode_words(
    df: DataFrame,
    keep_cols: Sequence[str] = (),
    column: str = "value",
    pattern: str = ASCII_WORD,
) -> DataFrame:
    """Explode text into one row per ``word`` occurrence, retaining ``keep_cols``."""
    return df.select(*keep_cols, F.explode(words(column, pattern)).alias("word"))


def count_words(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    column: str = "value",
    pattern: str = ASCII_WORD,
) -> DataFrame:
    """Return the ``count`` of each ``word``, optionally grouped by ``group_cols``."""
    return (
        explode_words(df, group_cols, column, pattern)
        .groupBy(*group_cols, "word")
        .count()
    )


def top_words(lines: DataFrame, k: int = 10, pattern: str = ASCII_WORD) -> DataFrame:
    """Return the top ``k`` words by descending count, breaking ties alphabetically."""
    return top_k(count_words(lines, pattern=pattern), [F.desc("count"), "word"], k)


def top_words_in_folder(
    spark: SparkSession, folder: str, k: int = 10, pattern: str = ASCII_WORD
) -> DataFrame:
    """Apply ``top_words`` to all text files under ``folder``."""
    return top_words(read_lines(spark, folder), k, pattern)


def top_words_by(
    df: DataFrame,
    key: str,
    k: int = 10,
    column: str = "value",
    pattern: str = ASCII_WORD,
) -> DataFrame:
    """Return the ``k`` most frequent words per ``key``, with their rank in ``position``."""
    counts = count_words(df, [key], column, pattern)
    ranked = top_k_per_group(counts, [key], [F.desc("count"), "word"], k)
    return ranked.select(key, "position", "word", "count")


def top_word_pairs(books: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most frequent bigrams, including those that span line breaks.

    Bigrams within a line are counted map-side. Only the first and last word of each line are
    sorted, to find the cross-line bigrams.
    """
    keys = ["first_word", "second_word"]
    bigrams_sql = (
        "arrays_zip(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1))"
    )
    within_line = (
        books.select(evaluate_once(words("value")).alias("words"))
        .filter("size(words) > 1")
        .select(F.inline(F.expr(bigrams_sql)).alias(*keys))
    )
    boundary_words = books.select(
        "book_id",
        "line_no",
        evaluate_once(first_word("value")).alias("opening"),
        last_word("value").alias("closing"),
    ).filter("opening != ''")
    window = BlockedWindow(["book_id"], ["line_no"], get_block_id("line_no"))
    cross_line = (
        window.previous(boundary_words, "closing", "before")
        .select("before", "opening")
        .dropna()
    )
    return top_k(
        within_line.union(cross_line).groupBy(*keys).count(),
        [F.desc("count"), *keys],
        k,
    )


def word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the books as text files and return the ten most frequent words in the export."""
    folder = new_scratch_path(spark, "books")
    write_lines(load_books(spark, data_dir), "value", folder)
    return top_words_in_folder(spark, folder)


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the documents as text files and read them back as lines."""
    folder = new_scratch_path(spark, "documents")
    write_lines(load(spark, data_dir, "documents"), "text", folder)
    return read_lines(spark, folder)


def top_words_per_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each book."""
    return top_words_by(load_books(spark, data_dir), "book_id")


def unicode_word_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per language, keeping accented and non-Latin letters."""
    documents = load_for_parsing(spark, data_dir, "documents")
    return top_words_by(documents, "lang", column="text", pattern=UNICODE_WORD)


def word_pair_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent bigrams in the books."""
    return top_word_pairs(load_books(spark, data_dir))
