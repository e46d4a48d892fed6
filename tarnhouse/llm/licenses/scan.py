"""Matching licence notices through a positional index of their rarest words.

One pass weighs the notices' words by their inverse document frequency in the whole corpus. Each
notice is then posted under its rarest words: just enough of them that a text without any cannot
reach the least score. In a second pass, such a word at position p with a posting at offset o
proposes that the notice starts at p - o. The notice's other postings are intersected with the text
relative to that start, and its key phrases are verified.

The index grows with the catalogue, not the corpus, and is part of the plan. No text is shuffled.
"""

import json
import math
import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.licenses.notices import (
    LICENSE_NAMES,
    NOTICES,
    WORD_PATTERN,
    Notice,
    tokenize_words,
)

_POSTINGS_TYPE = "map<string, array<struct<notice: int, offset: int>>>"
_TEMPLATES_TYPE = """array<struct<
    label: string,
    tokens: array<struct<offset: int, word: string, weight: double>>,
    phrases: array<struct<offset: int, words: array<string>>>
>>"""


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    min_score: float = 0.7,
    drift: int = 3,
) -> DataFrame:
    """The licences that each row's text names or carries a notice of.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the places where one of
    the ``NAMES`` stands. ``labels`` adds the notices found, whose words may each stand ``drift``
    places off, and ``score`` is the best share of a notice's weight among them. A null or empty
    text has no words, null places, empty labels and the score 0.
    """
    text = F.ifnull("text", F.lit(""))
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    texts = docs.select(
        "doc_id", F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0).alias("words")
    )
    weights = _compute_idf_weights(
        texts, {word for notice in notices for word in notice.words}
    )
    postings = _build_rare_word_postings(notices, weights, min_score)
    templates = _typed_literal(
        [_build_template(notice, weights) for notice in notices], _TEMPLATES_TYPE
    )

    cues = sorted({*postings, *(tokenize_words(name)[0] for name in LICENSE_NAMES)})
    places = F.array_compact(
        F.transform("words", lambda word, at: F.when(word.isin(cues), at))
    )
    matches = F.transform(
        _find_candidates(_typed_literal(postings, _POSTINGS_TYPE), len(notices)),
        lambda proposal: _match_template(
            templates[proposal.notice], proposal.start, drift
        ),
    )
    return (
        texts.withColumn("places", places)
        .select(
            "doc_id",
            F.size("words").cast("bigint").alias("n_words"),
            _find_license_names().alias("names"),
            F.filter(matches, lambda match: match.score >= min_score).alias("matches"),
        )
        .select(
            "doc_id",
            "n_words",
            F.size("names").cast("bigint").alias("n_base"),
            F.array_min("names.place").cast("bigint").alias("first_word"),
            F.array_max("names.place").cast("bigint").alias("last_word"),
            _join_labels(F.col("names.label")).alias("base_labels"),
            _join_labels(F.concat("names.label", "matches.label")).alias("labels"),
            F.zeroifnull(F.array_max("matches.score")).alias("score"),
        )
    )


def _compute_idf_weights(texts: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """The weight of each word of ``vocabulary``. The empty word counts the documents."""
    present = F.array_distinct(
        F.filter("words", lambda word: word.isin(sorted(vocabulary)))
    )
    counted = texts.select(
        F.explode(F.array_append(present, "")).alias("word")
    ).groupBy("word")
    counts = defaultdict(int, counted.count().collect())
    return {
        word: 1 + math.log((counts[""] + 1) / (counts[word] + 1)) for word in vocabulary
    }


def _build_rare_word_postings(
    notices: Sequence[Notice], weights: dict[str, float], min_score: float
) -> dict[str, list[dict]]:
    postings = defaultdict(list)
    for number, notice in enumerate(notices):
        unposted = 1.0
        for token in sorted(
            _build_template(notice, weights)["tokens"], key=lambda t: -t["weight"]
        ):
            if round(unposted, 6) >= min_score:
                postings[token["word"]].append(
                    {"notice": number, "offset": token["offset"]}
                )
                unposted -= token["weight"]
    return postings


def _build_template(notice: Notice, weights: dict[str, float]) -> dict:
    total = sum(weights[word] for word in notice.words)
    return {
        "label": notice.label,
        "tokens": [
            {"offset": offset, "word": word, "weight": weights[word] / total}
            for offset, word in enumerate(notice.words)
        ],
        "phrases": [
            {"offset": offset, "words": words} for offset, words in notice.key_phrases
        ],
    }


def _find_candidates(postings: Column, notices: int) -> Column:
    """The distinct pairs of ``notice`` and ``start`` that the text's rare words point to."""

    # Distinct numbers are found by hashing, but distinct structs by comparing all pairs.
    def proposed_by(place: Column) -> Column:
        return F.transform(
            F.try_element_at(postings, F.col("words")[place]),
            lambda posting: (place - posting.offset).cast("bigint") * notices
            + posting.notice,
        )

    return F.transform(
        F.array_distinct(
            F.flatten(F.array_compact(F.transform("places", proposed_by)))
        ),
        lambda number: F.struct(
            F.pmod(number, F.lit(notices)).alias("notice"),
            F.floor(number / notices).cast("int").alias("start"),
        ),
    )


def _match_template(template: Column, start: Column, drift: int) -> Column:
    """The template's ``label`` and its ``score`` at ``start``; null if a key phrase is missing."""
    shifts = F.lit(sorted(range(-drift, drift + 1), key=abs))

    def has_phrase(phrase: Column) -> Column:
        return F.exists(
            shifts,
            lambda shift: _phrase_matches_at(
                phrase.words, start + phrase.offset + shift
            ),
        )

    def add_weight(total: Column, token: Column) -> Column:
        place = start + token.offset
        found = F.exists(
            shifts, lambda shift: F.get("words", place + shift) == token.word
        )
        return total + F.when(found, token.weight).otherwise(0)

    score = F.round(F.aggregate(template.tokens, F.lit(0.0), add_weight), 6)
    verified = F.forall(template.phrases, has_phrase)
    return F.struct(
        template.label.alias("label"), F.when(verified, score).alias("score")
    )


def _find_license_names() -> Column:
    """The ``place`` and ``label`` of each licence name."""

    def named_at(place: Column) -> Column:
        labels = (
            F.when(_phrase_matches_at(F.lit(tokenize_words(n)), place), label)
            for n, label in LICENSE_NAMES.items()
        )
        return F.struct(place.alias("place"), F.coalesce(*labels).alias("label"))

    return F.filter(
        F.transform("places", named_at), lambda name: name.label.isNotNull()
    )


def _phrase_matches_at(phrase: Column, place: Column) -> Column:
    return F.when(place >= 0, F.slice("words", place + 1, F.size(phrase))).eqNullSafe(
        phrase
    )


def _join_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _typed_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)
