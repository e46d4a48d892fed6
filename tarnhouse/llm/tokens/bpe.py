"""Byte-level BPE tokenization of a corpus, with long texts distributed across the cluster.

A text that fits in one chunk (a leaf) is encoded without a shuffle. Longer texts are split at
fixed offsets, even mid-word, and the leaves are encoded by separate tasks. Their token ids are then
merged in a binary tree, re-encoding each boundary until the result matches encoding the full text.
"""

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnhouse.llm.batches import (
    chunk_by_size,
    map_texts,
    broadcast_with_code,
    chunk_texts,
    rebatch_by_key,
)
from tarnhouse.llm.tokens.byte_codec import ByteCodec
from tarnhouse.llm.tokens.encoder import ENCODED_BYTES_AT_ONCE, IDS

_ID_BATCH_SIZE = 1_000_000


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = 32_768,
    round_trip: bool = False,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` per row, plus the ``decoded`` text if ``round_trip``.

    Null or empty texts produce no tokens. Special tokens in the text map to their ids, but none
    are added. Rows with a null or duplicate ``doc_id`` each produce their own output row.
    """
    codec = broadcast_with_code(docs.sparkSession, ByteCodec.from_file(tokenizer_path))
    docs = docs.select(
        F.col("doc_id").cast("bigint"), F.ifnull("text", F.lit("")).alias("text")
    )
    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )

    def build_batch(doc_ids: pa.Array, ids: pa.ListArray) -> pa.RecordBatch:
        batch = pa.record_batch({"doc_id": doc_ids, "ids": ids})
        return (
            batch.append_column("decoded", codec.value.decode(ids))
            if round_trip
            else batch
        )

    def encode_short_docs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.string())
            for chunk in chunk_texts(texts, ENCODED_BYTES_AT_ONCE):
                yield build_batch(
                    batch["doc_id"][chunk], codec.value.encode(texts[chunk])
                )

    def merge_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "route"):
            for _, group in groupby(
                batch.to_struct_array(), lambda leaf: leaf["row_key"].as_py()
            ):
                leaves = list(group)
                ids = codec.value.concatenate(
                    [leaf["ids"].values.to_numpy() for leaf in leaves]
                )
                row = build_batch(
                    pa.repeat(leaves[0]["doc_id"], 1), pa.array([ids], IDS)
                )
                yield from [row] * leaves[0]["copies"].as_py()

    is_long = (F.octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    encoded_long_docs = (
        _encode_leaves(docs.filter(is_long), codec, leaf_chars)
        .withColumn("route", F.xxhash64("row_key"))
        .repartition("route")
        .sortWithinPartitions("route", "row_key", "leaf_no")
        .mapInArrow(merge_leaves, schema)
    )
    return (
        docs.filter(~is_long)
        .mapInArrow(encode_short_docs, schema)
        .unionByName(encoded_long_docs)
    )


def decode_ids(spark: SparkSession, ids: Column | str, tokenizer_path: str) -> Column:
    """Decode token ids to text, including special tokens. A null array gives an empty string."""
    codec = broadcast_with_code(spark, ByteCodec.from_file(tokenizer_path))

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        chunks = chunk_by_size(
            id_lists.value_lengths().fill_null(0).to_numpy(), _ID_BATCH_SIZE
        )
        return pa.concat_arrays(
            [codec.value.decode(id_lists[chunk].cast(IDS)) for chunk in chunks]
        )

    return decode_udf(ids)


def _encode_leaves(docs: DataFrame, codec: Broadcast, leaf_chars: int) -> DataFrame:
    """Return each leaf's ``ids``. The shuffle that distributes leaves also deduplicates rows."""
    leaves = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{leaf_chars}}}+"), 0)
    row_key = F.concat_ws(":", F.sha2("text", 256), "doc_id")
    ids = map_texts(
        lambda texts: codec.value.encode(texts),
        "array<int>",
        "leaf",
        ENCODED_BYTES_AT_ONCE,
    )
    return (
        docs.select("doc_id", row_key.alias("row_key"), leaves.alias("leaves"))
        .select(
            "doc_id", "row_key", F.posexplode_outer("leaves").alias("leaf_no", "leaf")
        )
        .groupBy("doc_id", "row_key", "leaf_no", "leaf")
        .agg(F.count("*").alias("copies"))
        .select("doc_id", "row_key", "leaf_no", "copies", ids.alias("ids"))
    )
