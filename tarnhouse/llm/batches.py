"""Helpers for running NumPy code on chunks of a few megabytes, regardless of Spark's batch size."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 2 * 1024 * 1024


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized item gets its own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def chunk_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of about ``max_bytes``, never splitting a text."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str,
    piece_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to chunks of ``text_col`` in an Arrow UDF, treating nulls as empty strings."""

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("").cast(pa.string())
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_texts(texts, piece_bytes)]
        )

    return apply_in_chunks(text_col)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column ``key`` so that no key spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if last_key_start := int(np.searchsorted(keys, keys[-1])):
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            pending = []
        pending.append(batch[last_key_start:])
    if pending:
        yield pa.concat_batches(pending)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size with its code. Each worker deserialises it once."""
    return spark.sparkContext.broadcast(_PickledValue(value))


class _PickledValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
