"""Information-theoretic sanitisation (after Sánchez and Batet, "C-sanitized", 2016).

Every direct identifier is a protected entity and is masked. A co-occurring term, such as a rare
surname next to an address, can still re-identify the entity. The disclosure risk of a term t for an
entity c is estimated from the corpus as their pointwise mutual information (PMI)
``log(p(c|t) / p(c))`` divided by the entity's information content ``-log p(c)``. A high-risk term
is generalised to a prefix if the prefix is below the risk threshold, and is redacted otherwise.

All counts are document frequencies: a term and an entity co-occur if one text contains both.
Texts without identifiers are never shuffled or changed.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.expressions import let
from tarnhouse.llm.privacy.identifiers import (
    IDENTIFIER_KINDS,
    entity_of,
    find_identifier_spans,
)
from tarnhouse.llm.privacy.spans import matches, replaced, with_max_previous_end
from tarnhouse.operators.joins import as_lookup
from tarnhouse.workspace import materialize

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
REDACTION_MARKER = "[REMOVED]"

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


@dataclass(frozen=True)
class Disclosure:
    """Disclosure risk thresholds for masking terms.

    A term is masked if its risk for an entity in the same text is at least ``threshold``. The two
    must co-occur in at least ``min_texts`` distinct texts, since a word seen only once would
    otherwise appear to disclose every entity in its text.
    """

    threshold: float = 0.9
    min_texts: int = 2


def sanitise(
    docs: DataFrame,
    disclosure: Disclosure = Disclosure(),
    spans_column: str | None = None,
) -> DataFrame:
    """Mask PII in ``text`` (e.g. ``[EMAIL]``, ``kow*``), preserving all other columns of ``docs``.

    ``spans_column`` names a column to add or replace with the ``kind``, ``start`` and ``end`` of
    each masked span in the original text, ordered by start and then kind. Null and empty texts are
    unchanged and have no spans. Only ``text`` is read, and identical texts get identical results.
    """
    text = F.col("row.text")
    scanned_docs = docs.select(
        F.struct("*").alias("row"), find_identifier_spans(F.col("text")).alias("spans")
    )
    # The explode blocks predicate pushdown, which would make the filters below rescan each text.
    scanned_docs = scanned_docs.select(
        "row", F.explode_outer(F.array("spans")).alias("spans")
    )
    pii_docs = materialize(
        scanned_docs.filter(F.size("spans") > 0).withColumn("key", F.sha2(text, 256))
    )

    masks = (
        _find_sensitive_terms(docs, pii_docs, disclosure)
        .groupBy("key", "term")
        .agg(F.bool_or("must_go").alias("must_go"))
        .withColumn(
            "mask",
            F.when(F.col("must_go"), REDACTION_MARKER).otherwise(
                _generalise_term(F.col("term"))
            ),
        )
        .groupBy("key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "mask"))).alias("masks")
        )
    )
    masked_docs = (
        pii_docs.join(materialize(masks), "key", "left")
        .select("row", _find_redaction_spans(text).alias("spans"))
        .select(
            F.col("row").withField("text", replaced(text, F.col("spans"))).alias("row"),
            F.arrays_zip("spans.kind", "spans.start", "spans.end")
            .cast(_SPANS_TYPE)
            .alias("spans"),
        )
    )
    unchanged_docs = scanned_docs.filter(F.size("spans") == 0).select(
        "row", F.array().cast(_SPANS_TYPE).alias("spans")
    )
    output_row = (
        F.col("row").withField(spans_column, F.col("spans"))
        if spans_column
        else F.col("row")
    )
    return (
        unchanged_docs.unionByName(masked_docs)
        .select(output_row.alias("row"))
        .select("row.*")
    )


def _find_sensitive_terms(
    docs: DataFrame, pii_docs: DataFrame, disclosure: Disclosure
) -> DataFrame:
    """Return each ``term`` to mask per text ``key``, with ``must_go`` set if its prefix is sensitive too."""
    information_content = F.log(F.lit(docs.count()) / F.col("n_entity"))

    def meets_risk_threshold(joint_count_column: str) -> Column:
        mutual_information = (
            F.log(F.col(joint_count_column) / F.col("n_term")) + information_content
        )
        return (
            F.try_divide(mutual_information, information_content)
            >= disclosure.threshold
        )

    doc_entities = F.array_distinct(F.transform("spans", entity_of))
    mentions = (
        pii_docs.select("key", F.explode_outer(doc_entities).alias("entity"))
        .groupBy("key", "entity")
        .agg(F.count("*").alias("copies"))
    )
    entity_counts = _count_documents_by(
        mentions, ["entity"], disclosure
    ).withColumnRenamed("n", "n_entity")
    recurring_mentions = materialize(mentions.join(as_lookup(entity_counts), "entity"))
    term_counts = (
        docs.select(
            F.explode_outer(_terms_with_generalisations(F.col("text"))).alias("term")
        )
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
        .filter(F.col("n_term") >= disclosure.min_texts)
    )
    # Prune terms that would stay below the threshold even if they occurred in all the entity's texts.
    cooccurrences = materialize(
        pii_docs.join(recurring_mentions, "key", "semi")
        .select(
            "key",
            F.explode_outer(_terms_with_generalisations(F.col("row.text"))).alias(
                "term"
            ),
        )
        .distinct()
        .join(as_lookup(term_counts), "term")
        .join(recurring_mentions, "key")
        .filter(meets_risk_threshold("n_entity"))
    )
    sensitive_pairs = materialize(
        _count_documents_by(
            cooccurrences, ["entity", "n_entity", "term", "n_term"], disclosure
        )
        .filter(meets_risk_threshold("n"))
        .select("entity", "term")
    )
    sensitive_prefixes = sensitive_pairs.toDF("entity", "broader").withColumn(
        "must_go", F.lit(True)
    )
    redaction_flags = (
        sensitive_pairs.withColumn("broader", _generalise_term(F.col("term")))
        .join(sensitive_prefixes, ["entity", "broader"], "left")
        .fillna({"must_go": False})
    )
    return cooccurrences.join(redaction_flags, ["entity", "term"]).select(
        "key", "term", "must_go"
    )


def _count_documents_by(
    df: DataFrame, columns: list[str], disclosure: Disclosure
) -> DataFrame:
    """Count documents by ``columns`` as ``n``, keeping groups with at least ``min_texts`` distinct texts."""
    return (
        df.select(*columns, "key", "copies")
        .distinct()
        .groupBy(*columns)
        .agg(F.count("*").alias("texts"), F.sum("copies").alias("n"))
        .filter(F.col("texts") >= disclosure.min_texts)
        .drop("texts")
    )


def _terms_with_generalisations(text: Column) -> Column:
    tokens = F.array_distinct(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0))
    return let(
        F.transform(tokens, lambda token: F.lower(token)),
        lambda terms: F.array_union(terms, F.transform(terms, _generalise_term)),
    )


def _generalise_term(term: Column) -> Column:
    """Return a prefix of at most half the term and at most three characters, followed by ``*``."""
    return F.concat(
        F.left(term, F.least(F.shiftright(F.length(term), 1), F.lit(3))), F.lit("*")
    )


def _find_redaction_spans(text: Column) -> Column:
    """Return spans of identifiers and of sensitive terms not inside one, with ``mask`` and ``reach``."""
    identifier_spans = F.transform(
        "spans",
        lambda span: span.withField(
            "mask", F.format_string("[%s]", F.upper(span.kind))
        ),
    )
    term_spans = F.transform(
        matches(text, TERM_PATTERN, "term", len(IDENTIFIER_KINDS)),
        lambda span: span.withField(
            "mask", F.try_element_at("masks", F.lower(span["value"]))
        ),
    )
    sensitive_spans = F.filter(term_spans, lambda span: span.mask.isNotNull())
    spans = F.concat(
        identifier_spans,
        F.when(F.isnotnull("masks"), sensitive_spans).otherwise(F.array()),
    )
    return F.filter(
        with_max_previous_end(F.sort_array(spans)),
        lambda span: (span.kind != "term") | (span.end > span.reach),
    )
