"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mask PII and tokenize.

Each stage takes the session, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. All stages but the last preserve their input columns, regardless of
name. Every stage accepts an empty DataFrame. Stage logic depends only on ``doc_id`` and ``text``,
so nulls in other columns are passed through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm.decontamination import drop_contaminated, find_leaks
from tarnhouse.llm.dedup import drop_near_duplicates
from tarnhouse.llm.privacy import sanitise
from tarnhouse.llm.quality.classifier import ACCEPTANCE_THRESHOLD, fit_quality_model
from tarnhouse.llm.queries import BYTE_TOKENIZER
from tarnhouse.llm.tokens import encode_documents, tokenizer_file
from tarnhouse.sources.datasets import load
from tarnhouse.workspace import materialize, removing_scratch, new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Identical texts score the same, even if null or empty."""
    model = fit_quality_model(docs, load(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= ACCEPTANCE_THRESHOLD)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest ``doc_id`` in each near-duplicate cluster.

    Texts with no words are not treated as duplicates of each other and are retained.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark passage. Null and empty texts are retained."""
    return drop_contaminated(docs, find_leaks(docs, load(spark, sf_dir, "benchmark")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``, leaving it unchanged where the text is null."""
    char_count = F.coalesce(F.length("text"), "n_chars")
    return sanitise(docs).withColumn("n_chars", char_count)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token count, ids and decoded-text hash. Null text yields no ids."""
    return encode_documents(
        docs, tokenizer_file(BYTE_TOKENIZER), round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = load(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with removing_scratch(spark):
            docs = materialize(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
