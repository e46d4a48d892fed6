"""Word statistics over books and documents."""

from tarnhouse.jobs.text.frequency import (
    text_scan,
    top_words_per_book,
    unicode_word_frequency,
    word_frequency,
    word_pair_frequency,
)
from tarnhouse.jobs.text.vocabulary import (
    approx_frequent_words,
    approx_vocabulary_size,
    book_vocabulary_summary,
    distinctive_words,
    vocabulary_table,
    word_rule_losses,
)

__all__ = [
    "approx_frequent_words",
    "approx_vocabulary_size",
    "book_vocabulary_summary",
    "distinctive_words",
    "text_scan",
    "top_words_per_book",
    "unicode_word_frequency",
    "vocabulary_table",
    "word_frequency",
    "word_pair_frequency",
    "word_rule_losses",
]
