"""Pipeline and CLI tests on a synthetic dataset. The email address is fictitious."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tarnhouse.llm import __main__ as command
from tarnhouse.llm.queries import BYTE_TOKENIZER
from tarnhouse.llm.tokens import tokenizer_file
from tarnhouse.sources.datasets import load
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_low_quality_text,
    prose,
    add_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = prose(9000, 30)
CLEAN_DOCS = {n: prose(n) for n in range(80)}
LOW_QUALITY_DOCS = {n: make_low_quality_text(n) for n in range(100, 140)}
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: f"{CLEAN_DOCS[2]} more",
    202: f"{prose(202)} {BENCHMARK_ITEM}",
    203: f"{prose(203)} ann@mail.example",
}


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = [
        (n, text, "en", None, len(text))
        for n, text in (CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items()
    ]
    tables = {
        "documents": frame(SCHEMA, *docs),
        "labels": frame(
            LABELS_SCHEMA,
            *((n, int(n in CLEAN_DOCS), 0) for n in CLEAN_DOCS | LOW_QUALITY_DOCS),
        ),
        "benchmark": frame("item_id bigint, text string", (1, BENCHMARK_ITEM)),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    encoded = corpus_pipeline.run(spark, folder).collect()
    texts = {row.doc_id: tokenizer.decode(row.ids) for row in encoded}
    assert texts == CLEAN_DOCS | {203: f"{prose(203)} [EMAIL]"}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, frame, folder, name, stage
):
    edge_cases = [
        (300, None),
        (301, ""),
        (302, prose(302, 30_000)),
        (None, None),
        (1, CLEAN_DOCS[1]),
    ]
    docs = load(spark, folder, "documents").union(
        frame(SCHEMA, *(row + (None,) * 3 for row in edge_cases))
    )
    docs = add_conflicting_columns(
        docs, "score", "kept", "spans", "ids", "text_hash", "row"
    )
    result = stage(spark, docs, folder)
    output_ids = [row.doc_id for row in result.collect()]
    assert set(CLEAN_DOCS) <= set(output_ids) and output_ids.count(1) == (
        1 if name == "near_dedup" else 2
    )
    assert name == "quality_classifier" or {300, 301, 302, None} <= set(output_ids)
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_cli_writes_job_output(spark, folder, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda name: spark)
    command.main(["benchmark_contamination", folder, f"{tmp_path}/out"])
    contaminated_df = spark.read.parquet(f"{tmp_path}/out").filter("contaminated")
    assert len(command.JOBS) == 10 and [
        row.doc_id for row in contaminated_df.collect()
    ] == [202]
