from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarnhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tarnhouse.llm.tokens import (
    Layout,
    TokenStore,
    decode_ids,
    encode_documents,
    encoder,
    tokenizer_file,
)
from tarnhouse.llm.tokens.byte_codec import ByteCodec
from tests.comparison import assert_rows, get_physical_plan
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    prose,
    add_conflicting_columns,
)

BYTES = tokenizer_file(BYTE_TOKENIZER)
WORDS = tokenizer_file(WORD_TOKENIZER)
REFERENCE_TOKENIZERS = {path: Tokenizer.from_file(path) for path in (BYTES, WORDS)}
ENCODERS = {BYTES: ByteCodec.from_file(BYTES), WORDS: encoder.Encoder.from_file(WORDS)}

TEXT_FRAGMENTS = [
    *"   \n\t.,'!1aeΣé中😀\u00a0\u2003\u0301\x1c\x85",
    "'ll",
    "'s",
    "the",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.tuples(st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 90])),
    max_size=60,
).map(lambda runs: "".join(fragment * count for fragment, count in runs))


def reference_token_ids(path, text):
    return REFERENCE_TOKENIZERS[path].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("path", [BYTES, WORDS], ids=["bytes", "words"])
@settings(max_examples=300)
@given(st.lists(edge_case_texts, min_size=1, max_size=3))
def test_chunked_encoding_matches_reference_tokenizer(path, texts):
    encoded = ENCODERS[path].encode(pa.array(["unused", *texts])[1:])
    assert encoded.to_pylist() == [reference_token_ids(path, text) for text in texts]


def test_encoding_is_unchanged_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(encoder, "_MEMORY_BYTES", 500)
    for text in map(prose, range(5)):
        assert ENCODERS[BYTES].encode(pa.array([text])).to_pylist() == [
            reference_token_ids(BYTES, text)
        ]


@settings(max_examples=300)
@given(edge_case_texts.filter(bool), st.integers(3, 200))
def test_concatenated_chunks_match_full_text_encoding(text, chunk_size):
    chunks = [
        reference_token_ids(BYTES, text[pos : pos + chunk_size])
        for pos in range(0, len(text), chunk_size)
    ]
    concatenated = ENCODERS[BYTES].concatenate(
        [np.array(ids, np.int32) for ids in chunks]
    )
    assert concatenated.tolist() == reference_token_ids(BYTES, text)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, frame):
    id_lists = [
        [],
        [50256, 60000],
        *np.random.default_rng(0).integers(0, 400, (200, 9)).tolist(),
    ]
    df = frame("ids array<int>", (None,), *((ids,) for ids in id_lists))
    expected = [
        (REFERENCE_TOKENIZERS[BYTES].decode(ids, skip_special_tokens=False),)
        for ids in [[], *id_lists]
    ]
    assert_rows(df.select(decode_ids(spark, "ids", BYTES)), *expected)


def test_byte_codec_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="ByteCodec"):
        ByteCodec.from_file(WORDS)


def test_round_trip_is_lossless_for_any_document_length(frame):
    rows = make_document_rows(
        [*EDGE_CASE_TEXTS, prose(1, 3000), "😀a" * 4000, "-" * 9001]
    )
    rows += [rows[-3], (8, prose(2, 900), None), (None, prose(3, 900), None)]
    docs = add_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, *rows), "ids", "leaf", "copies"
    )
    expected = [
        (doc_id, reference_token_ids(BYTES, text), text or "")
        for doc_id, text, _ in rows
    ]
    assert_rows(
        encode_documents(docs, BYTES, leaf_chars=1001, round_trip=True), *expected
    )
    assert encode_documents(frame(DOCUMENTS_SCHEMA), BYTES).count() == 0


@pytest.mark.parametrize("dictionary", [True, False])
def test_token_store_writes_ordered_stream_and_supports_range_reads(
    spark, frame, tmp_path, settings, dictionary
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (None, "first", None),
        *make_document_rows([*map(prose, range(60)), *EDGE_CASE_TEXTS]),
    ]
    rows += [(99, "a tie", None), (99, "b tie", None), (99, "b tie", None)]
    store = TokenStore(spark, str(tmp_path))
    layout = Layout(page_documents=2, dictionary=dictionary)
    store.write(
        add_conflicting_columns(frame(DOCUMENTS_SCHEMA, *reversed(rows)), "shard"),
        WORDS,
        2,
        layout,
    )

    id_lists = [[*reference_token_ids(WORDS, text), 2] for _, text, _ in rows]
    offsets = accumulate(map(len, id_lists), initial=0)
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, offsets, id_lists)
    ]
    assert_rows(store.documents(), *expected)

    stream = sum(id_lists, [])
    for start, stop in [
        (0, 1),
        (500, 9000),
        (len(stream) - 2, len(stream) + 5),
        (7, 7),
    ]:
        segments = store.token_range(start, stop).orderBy("start").collect()
        assert sum((segment.ids for segment in segments), []) == stream[start:stop]

    last_shard = max(tmp_path.glob("shards/*.parquet"), key=lambda path: path.name)
    ids_metadata = pq.read_metadata(last_shard).row_group(0).column(4)
    assert (
        "RLE_DICTIONARY" if dictionary else "DELTA_BINARY_PACKED"
    ) in ids_metadata.encodings
    assert ids_metadata.has_offset_index and ids_metadata.has_column_index
    plan = get_physical_plan(store.documents().filter("doc_id = 3").select("start"))
    assert (
        "EqualTo(doc_id,3)" in plan
        and "ids" not in plan.split("ReadSchema")[1].split("\n")[0]
    )


def test_reads_empty_token_store(spark, frame, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(frame(DOCUMENTS_SCHEMA), WORDS, 2)
    assert store.documents().count() == store.token_range(0, 10).count() == 0
