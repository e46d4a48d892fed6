"""Queries that run each operator with default settings on the tables in a data directory."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm.decontamination import find_leaks, mark_contaminated
from tarnhouse.llm.dedup import near_duplicate_groups
from tarnhouse.llm.labels import is_held_out
from tarnhouse.llm.licenses import scan_licenses
from tarnhouse.llm.pages import fit_extractor
from tarnhouse.llm.privacy import sanitise
from tarnhouse.llm.privacy.identifiers import IDENTIFIER_KINDS
from tarnhouse.llm.quality import apply_quality_rules, fit_quality_model
from tarnhouse.llm.quality.classifier import ACCEPTANCE_THRESHOLD
from tarnhouse.llm.tokens import TokenStore, encode_documents, tokenizer_file
from tarnhouse.llm.toxicity import fit_toxicity_model, flag_by_language
from tarnhouse.llm.toxicity.thresholds import DEFAULT_THRESHOLD
from tarnhouse.sources.datasets import load
from tarnhouse.workspace import new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the quality rules certified for its language."""
    return apply_quality_rules(
        load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to its group of near duplicates."""
    return near_duplicate_groups(load(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in every document, and locate the terms that reveal it."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return sanitise(docs, spans_column="spans").select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels and score every document."""
    docs = load(spark, data_dir, "documents")
    model = fit_quality_model(docs, load(spark, data_dir, "labels"))
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return _with_prediction(scored, ACCEPTANCE_THRESHOLD)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's offset and checksum."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(
        load(spark, data_dir, "documents"),
        tokenizer_file(WORD_TOKENIZER),
        END_OF_DOCUMENT,
    )

    @F.arrow_udf("bigint")
    def crc32_udf(id_lists: pa.Array) -> pa.Array:
        checksums = (
            zlib.crc32(ids.astype("<u4"))
            for ids in id_lists.to_numpy(zero_copy_only=False)
        )
        return pa.array(checksums, pa.int64())

    return store.documents().withColumn("ids_crc32", crc32_udf("ids")).drop("ids")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence names and notices in every document."""
    return scan_licenses(load(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = load(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", fit_extractor(pages).main_text("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model, score every document and flag it using per-language thresholds."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    flagged = flag_by_language(docs, labels, fit_toxicity_model(docs, labels))
    return _with_prediction(flagged, DEFAULT_THRESHOLD, "threshold", "flagged")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the token ids and decoded text."""
    docs = load(spark, data_dir, "documents")
    return encode_documents(
        docs, tokenizer_file(BYTE_TOKENIZER), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    docs = load(spark, data_dir, "documents")
    return mark_contaminated(docs, find_leaks(docs, load(spark, data_dir, "benchmark")))


def _with_prediction(
    scored: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, *extra_columns
    )
