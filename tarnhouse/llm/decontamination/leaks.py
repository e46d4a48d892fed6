"""Find benchmark leaks by broadcasting an index of bounded size, without shuffling the corpus."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.batches import broadcast_with_code, chunk_texts
from tarnhouse.llm.decontamination.qgrams import PassageIndex, Tolerance
from tarnhouse.operators.joins import as_lookup
from tarnhouse.workspace import materialize

_LEAK_SCHEMA = "doc_id bigint, text_hash bigint, item_id bigint, edits bigint, start bigint, end bigint"
_CHUNK_BYTES = 512 * 1024


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    block_chars: int = 2_000_000,
) -> DataFrame:
    """Return one row for each document row and benchmark item with a matching passage.

    The columns are ``doc_id``, ``text_hash``, ``item_id``, the minimum ``edits`` of any match, and
    the ``start`` and ``end`` code point offsets spanning all matches. The benchmark is indexed in
    blocks of about ``block_chars``, each requiring one scan of the corpus. Null, empty and very
    short texts on either side never match, and duplicate items count once.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").dropna(
        subset="text"
    )
    (total_chars,) = items.agg(F.zeroifnull(F.sum(F.length("text")))).first()
    n_blocks = total_chars // block_chars + 1
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    text_hash = F.xxhash64("text").alias("text_hash")
    texts = docs.select(F.col("doc_id").cast("bigint"), text_hash, "text")
    block_leaks = (
        _find_leaks(texts, items.filter(block_id == i), tolerance)
        for i in range(n_blocks)
    )
    return reduce(DataFrame.union, block_leaks)


def mark_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and leaked item count (``n_items``)."""
    counts = as_lookup(leaks.distinct().groupBy("doc_id", "text_hash").count())
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    return docs.join(
        counts, _document_join_condition(docs, docs["text_hash"], counts), "left"
    ).select(
        docs["doc_id"],
        F.isnotnull("count").alias("contaminated"),
        F.zeroifnull("count").alias("n_items"),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that appear in ``leaks``, preserving all columns."""
    return docs.join(
        leaks,
        _document_join_condition(docs, F.xxhash64(docs["text"]), leaks),
        "left_anti",
    )


def _document_join_condition(
    docs: DataFrame, text_hash: Column, leaks: DataFrame
) -> Column:
    """Match on id and text hash. The hash distinguishes texts with null or duplicate ids."""
    return docs["doc_id"].eqNullSafe(leaks["doc_id"]) & (
        text_hash == leaks["text_hash"]
    )


def _find_leaks(
    texts: DataFrame, benchmark_block: DataFrame, tolerance: Tolerance
) -> DataFrame:
    items = benchmark_block.distinct().toArrow()
    index = PassageIndex(items["text"].to_pylist(), tolerance)
    broadcast_index = broadcast_with_code(
        texts.sparkSession, (index, items["item_id"].combine_chunks())
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, item_ids = broadcast_index.value
        for batch in batches:
            for rows in (
                batch[chunk] for chunk in chunk_texts(batch["text"], _CHUNK_BYTES)
            ):
                matches = index.search(rows["text"].to_pylist())
                doc_keys = rows.select(["doc_id", "text_hash"]).take(
                    matches.pop("text")
                )
                matches = {"item_id": item_ids.take(matches.pop("item")), **matches}
                yield pa.record_batch(
                    dict(zip(doc_keys.column_names, doc_keys.columns)) | matches
                )

    leaks = materialize(
        texts.dropna(subset="text").mapInArrow(search_partition, _LEAK_SCHEMA)
    )
    broadcast_index.destroy()
    return leaks
