"""Exact per-text count statistics. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tarnhouse.llm.batches import map_texts
from tarnhouse.llm.words import Words

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows that occur twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_top_word": "occurrences of the most frequent word",
    "n_echo_words": "words that equal the word before",
    "n_upper_words": "words whose letters are all capitals",
    "n_plain_words": "words of letters alone",
    "n_short_words": "words of at most three characters",
    "n_digit_words": "words with a digit",
    "n_sentence_ends": "words that end in a full stop, question mark or exclamation mark",
}

# Each signal is a (numerator, denominator) ratio of counts, or 0 if the denominator is 0.
SIGNALS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols": ("n_symbols", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repetition": ("n_repeat_words", "n_words"),
    "variety": ("n_distinct_words", "n_words"),
    "top_word": ("n_top_word", "n_words"),
    "echoes": ("n_echo_words", "n_words"),
    "capitals": ("n_upper_words", "n_words"),
    "plain_words": ("n_plain_words", "n_words"),
    "short_words": ("n_short_words", "n_words"),
    "digits": ("n_digit_words", "n_words"),
    "sentence_ends": ("n_sentence_ends", "n_words"),
}


def text_counts(text: Column | str) -> Column:
    """Return a struct column of all ``COUNTS``. Every count is 0 for a null or empty text."""

    def compute_counts_struct(texts: pa.Array) -> pa.Array:
        counts = compute_batch_counts(texts)
        return pa.StructArray.from_arrays(
            [counts[name] for name in COUNTS], list(COUNTS)
        )

    return map_texts(
        compute_counts_struct, ", ".join(f"{name} bigint" for name in COUNTS), text
    )


def compute_batch_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``COUNTS`` for each text in the batch."""
    words = Words.split(texts)
    lines = _non_blank_lines(texts)
    term_ids = _per_text_term_ids(words)
    vocabulary = words.vocabulary
    lengths = pc.utf8_length(vocabulary)
    vocabulary_stats = {
        "word_chars": lengths,
        "n_symbols": pc.count_substring_regex(vocabulary, "[#*$%&|<>]"),
        "n_upper_words": pc.utf8_is_upper(vocabulary),
        "n_plain_words": pc.utf8_is_alpha(vocabulary),
        "n_short_words": pc.less_equal(lengths, 3),
        "n_digit_words": pc.match_substring_regex(vocabulary, "[0-9]"),
        "n_sentence_ends": pc.match_substring_regex(vocabulary, "[.?!]$"),
    }
    max_term_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_term_freq, words.owners, np.bincount(term_ids)[term_ids])
    return {
        "n_words": words.counts,
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts
        - lines.total(_is_first_occurrence(_per_text_term_ids(lines))),
        "n_repeat_words": words.total(_in_repeated_window(words, term_ids)),
        "n_distinct_words": words.total(_is_first_occurrence(term_ids)),
        "n_top_word": max_term_freq,
        "n_echo_words": words.total(np.diff(term_ids, prepend=-1) == 0),
        **{
            name: words.total(words.lookup(values))
            for name, values in vocabulary_stats.items()
        },
    }


def _non_blank_lines(texts: pa.Array) -> Words:
    lines = pc.split_pattern(texts, "\n")
    return Words.select(
        lines, pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    )


def _per_text_term_ids(words: Words) -> np.ndarray:
    """Assign each word an id shared only by identical words in the same text."""
    return _factorize_pairs(words.owners, words.ids)


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode pairs as zero-based ids, in order of first occurrence."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _in_repeated_window(words: Words, term_ids: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    ngram_ids = term_ids[starts]
    for offset in (1, 2):
        ngram_ids = _factorize_pairs(ngram_ids, words.ids[starts + offset])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(term_ids), bool)
    is_covered[starts[:, None] + np.arange(3)] = True
    return is_covered
