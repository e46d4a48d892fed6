"""Pairwise document comparison within tiles: bounded-size groups whose members share an LSH band.

Candidate pairs exist only inside a task, a few thousand at a time. Each task outputs at most one
row per member.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tarnhouse.llm.batches import (
    chunk_by_size,
    concat_ranges,
    chunk_texts,
    rebatch_by_key,
)
from tarnhouse.llm.dedup.setsketch import REGISTER_DTYPE, estimate_jaccard
from tarnhouse.llm.words import splitmix64, shingle_sets

_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Similarity:
    """Match settings: texts are linked if their shingles' Jaccard similarity reaches ``percent``.

    With the default bands, the false negative rate is below one in ten million at exactly 75%
    similarity, and below one in ten billion at 80%. The block sizes limit the work per task and do
    not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_registers: int = 4
    block_documents: int = 256
    block_shingles: int = 2_000_000

    @property
    def registers(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * self.band_registers

    @property
    def least_estimate(self) -> float:
        """The minimum estimate worth verifying, six standard errors below the threshold."""
        threshold = self.percent / 100
        return (
            threshold
            - 6 * (threshold * (1 - threshold) / self.registers) ** 0.5
            - 0.001
        )


def find_links_in_tiles(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return enough edges (``node``, ``other``) to connect all components with similar members.

    ``members`` has ``tile``, ``band``, ``node``, ``component``, ``n_shingles`` and ``registers``.
    Sketches are compared first, so a text is only shuffled to tiles where it has a likely match.
    """

    def filter_candidates(tiles: pa.RecordBatch) -> pa.RecordBatch:
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in _generate_candidate_pairs(tiles, similarity):
            is_candidate[left] = is_candidate[right] = True
        return tiles.filter(is_candidate)

    members = members.select(
        "tile", "band", "node", "component", "n_shingles", "registers"
    )
    candidates = _map_tiles(members, filter_candidates, members.schema).join(
        texts, "node"
    )
    return _map_tiles(
        candidates,
        lambda tiles: _verify_links(tiles, similarity),
        "node bigint, other bigint",
    )


def _map_tiles(
    members: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    return (
        members.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(lambda batches: map(func, rebatch_by_key(batches, "tile")), schema)
    )


def _generate_candidate_pairs(
    tiles: pa.RecordBatch, similarity: Similarity
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of candidate pairs from the same tile but different components.

    Each batch is sorted by descending estimated similarity. A pair that shares several bands is
    emitted only for the first of them.
    """
    tile, band, component, sizes = (
        tiles[name].to_numpy() for name in ("tile", "band", "component", "n_shingles")
    )
    registers = np.frombuffer(b"".join(tiles["registers"].to_pylist()), REGISTER_DTYPE)
    registers = registers.reshape(len(tiles), similarity.registers)
    band_keys = np.zeros((len(tiles), similarity.bands), np.uint64)
    for offset in range(similarity.band_registers):
        band_keys = splitmix64(
            band_keys + registers[:, offset :: similarity.band_registers]
        )

    rows = np.arange(len(tiles))
    pair_counts = np.searchsorted(tile, tile, "right") - rows - 1
    for chunk in chunk_by_size(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(rows[chunk], pair_counts[chunk])
        right = concat_ranges(rows[chunk] + 1, pair_counts[chunk])
        is_cross_component = component[left] != component[right]
        left = left[is_cross_component]
        right = right[is_cross_component]
        is_first_band = (band_keys[left] == band_keys[right]).argmax(axis=1) == band[
            left
        ]
        left = left[is_first_band]
        right = right[is_first_band]
        estimates = estimate_jaccard(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        ranked_idx = np.argsort(-estimates)[
            : (estimates >= similarity.least_estimate).sum()
        ]
        yield left[ranked_idx], right[ranked_idx]


def _verify_links(tiles: pa.RecordBatch, similarity: Similarity) -> pa.RecordBatch:
    """Verify candidate pairs and map each merged component to the smallest one connected to it."""
    sets = []
    for chunk in chunk_texts(tiles["text"]):
        hashes, sizes = shingle_sets(tiles["text"][chunk], similarity.shingle_words)
        sets += np.split(hashes, np.cumsum(sizes)[:-1])
    components = tiles["component"].to_pylist()
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parent = parents[node]
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for left_rows, right_rows in _generate_candidate_pairs(tiles, similarity):
        for left, right in zip(left_rows.tolist(), right_rows.tolist(), strict=True):
            left_root = find_root(components[left])
            right_root = find_root(components[right])
            if left_root != right_root and _meets_jaccard_threshold(
                sets[left], sets[right], similarity.percent
            ):
                parents[max(left_root, right_root)] = min(left_root, right_root)
    nodes = list(parents)
    columns = [
        pa.array(ids, pa.int64()) for ids in (nodes, list(map(find_root, nodes)))
    ]
    return pa.record_batch(columns, names=["node", "other"])


def _meets_jaccard_threshold(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    n_shared = len(np.intersect1d(left, right, assume_unique=True))
    return n_shared > 0 and 100 * n_shared >= percent * (
        len(left) + len(right) - n_shared
    )
