"""Parquet storage for a corpus as one stream of token ids, with support for selective reads.

``shards/`` holds ``doc_id``, ``shard``, ``offset``, ``n_tokens`` and the ``ids`` array, sorted by
``doc_id``. ``offset`` is relative to the shard start, so shards can be written independently.
``manifest/`` has one row per shard with its global offset in the stream. It is written last, so a
store without a manifest is incomplete.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarnhouse.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    broadcast_with_code,
    chunk_texts,
)
from tarnhouse.llm.tokens.encoder import ENCODED_BYTES_AT_ONCE, Encoder
from tarnhouse.sources.parquet import read_folder

_SHARDS_SCHEMA = (
    "doc_id bigint, shard int, offset bigint, n_tokens bigint, ids array<int>"
)
_MANIFEST_SCHEMA = "shard int, shard_start bigint, shard_tokens bigint"


@dataclass(frozen=True)
class Layout:
    """Parquet row group, page and encoding settings.

    The page index stores min/max statistics for each page, so a filter on ``doc_id`` or ``offset``
    prunes row groups and then pages. Token ids are dictionary-encoded if ``dictionary`` is set,
    and otherwise delta-encoded like the other columns.
    """

    row_group_bytes: int = 32 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_documents: int = 256
    dictionary: bool = True

    def options(self) -> dict[str, object]:
        """Return the options for Spark's Parquet writer."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_documents,
            "parquet.page.size.row.check.min": 1,
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.dictionary,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reads and writes the token ids stored in ``folder``."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        eos_id: int,
        layout: Layout = Layout(),
    ) -> None:
        """Encode each row's text, append ``eos_id`` and write the ids. Fails if the store exists.

        A null or empty text is stored as just ``eos_id``. Rows are sorted by ``doc_id`` (nulls
        first) and then by text. Duplicate rows are preserved.
        """
        encoder = broadcast_with_code(self.spark, Encoder.from_file(tokenizer_path))

        def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch in batches:
                texts = batch["text"].cast(pa.string())
                for chunk in chunk_texts(texts, ENCODED_BYTES_AT_ONCE):
                    ids = encoder.value.encode(texts[chunk])
                    offsets = ids.offsets.to_numpy()
                    lengths = np.diff(offsets).astype(np.int64) + 1
                    ids_with_eos = np.insert(ids.values.to_numpy(), offsets[1:], eos_id)
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][chunk],
                            "shard": batch["shard"][chunk],
                            "offset": tokens_written + lengths_to_offsets(lengths)[:-1],
                            "n_tokens": lengths,
                            "ids": to_list_array(ids_with_eos, lengths),
                        }
                    )
                    tokens_written += len(ids_with_eos)

        (
            docs.select(
                F.col("doc_id").cast("bigint"),
                F.ifnull("text", F.lit("")).alias("text"),
            )
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id", "text")
            .withColumn("shard", F.spark_partition_id())
            .mapInArrow(encode_shard, _SHARDS_SCHEMA)
            .write.options(**layout.options())
            .parquet(f"{self.folder}/shards")
        )
        # An unpartitioned window is safe here because there is only one row per shard.
        preceding_shards = Window.orderBy("shard").rowsBetween(
            Window.unboundedPreceding, -1
        )
        (
            self._shards()
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("shard_tokens"))
            .withColumn(
                "shard_start",
                F.zeroifnull(F.sum("shard_tokens").over(preceding_shards)),
            )
            .write.parquet(f"{self.folder}/manifest")
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

        Filters on ``doc_id`` are pushed down to the page index, and ``ids`` is pruned if unused.
        """
        return self._placed(self._shards())

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the ``documents`` overlapping token range ``[start, stop)``, clipped to it."""
        first, last = (
            self._manifest()
            .filter(F.col("shard_start") + F.col("shard_tokens") > start)
            .filter(F.col("shard_start") < stop)
            .select(F.struct("shard", "shard_start").alias("place"))
            .agg(F.min("place"), F.max("place"))
            .first()
        )
        if first is None or start >= stop:
            return self.documents().limit(0)
        shard, offset = F.col("shard"), F.col("offset")
        first_shard_docs = self._shards().filter(shard == first.shard)
        (first_offset,) = (
            first_shard_docs.filter(offset <= start - first.shard_start)
            .agg(F.max(offset))
            .first()
        )
        overlapping_docs = self._shards().filter(
            shard.between(first.shard, last.shard)
            & ((shard > first.shard) | (offset >= (first_offset or 0)))
            & ((shard < last.shard) | (offset < stop - last.shard_start))
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(F.col("start") + F.col("n_tokens"), F.lit(stop)) - slice_start
        ids = F.slice(
            "ids", (slice_start - F.col("start") + 1).cast("int"), length.cast("int")
        )
        return self._placed(overlapping_docs).select(
            "doc_id",
            slice_start.alias("start"),
            length.alias("n_tokens"),
            ids.alias("ids"),
        )

    def _placed(self, docs: DataFrame) -> DataFrame:
        start = F.col("shard_start") + F.col("offset")
        return docs.join(self._manifest(), "shard").select(
            "doc_id", start.alias("start"), "n_tokens", "ids"
        )

    def _shards(self) -> DataFrame:
        return read_folder(self.spark, f"{self.folder}/shards", _SHARDS_SCHEMA)

    def _manifest(self) -> DataFrame:
        return read_folder(self.spark, f"{self.folder}/manifest", _MANIFEST_SCHEMA)
