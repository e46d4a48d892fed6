"""Group near-duplicate documents using locality-sensitive hashing (LSH).

1. Each text is sketched without a shuffle, and identical shingle sets collapse into one *node*.
2. Nodes that match on a band of registers share a *bucket*. Buckets are split into blocks of
   bounded size, and each block is a tile in which pair similarities are estimated, then verified.
3. This fully resolves single-block buckets and connects most of a large near-duplicate group,
   since each band splits it differently. In multi-block buckets, only members still outside the
   largest component are then compared with the other blocks. No candidate is dropped.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnhouse.llm.batches import map_texts, chunk_texts
from tarnhouse.llm.dedup.components import connected_components
from tarnhouse.llm.dedup.setsketch import REGISTER_DTYPE, sketch
from tarnhouse.llm.dedup.tiles import Similarity, find_links_in_tiles
from tarnhouse.llm.words import shingle_sets
from tarnhouse.operators.joins import as_lookup
from tarnhouse.workspace import materialize, removing_scratch, new_scratch_path


def near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Null texts and texts without words match nothing. Rows with a null id also match nothing; they
    are kept and have no component. Duplicate rows get identical results; each id should identify
    a single text.
    """
    output_path = new_scratch_path(docs.sparkSession, "near-duplicates")
    docs = docs.select(
        F.col("doc_id").cast("bigint"), F.ifnull("text", F.lit("")).alias("text")
    )
    with removing_scratch(docs.sparkSession):
        sketches = materialize(
            docs.select("doc_id", _build_sketch(similarity).alias("sketch")).select(
                "doc_id", "sketch.*"
            )
        )
        nodes = materialize(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
            .groupBy("fingerprint", "n_shingles", "registers")
            .agg(F.min("doc_id").alias("node"))
        )
        fingerprint_components = nodes.join(
            _find_components(docs, nodes, similarity), "node", "left"
        ).select("fingerprint", F.coalesce("component", "node").alias("component"))
        component = F.when(F.isnotnull("doc_id"), F.coalesce("component", "doc_id"))
        groups = sketches.join(fingerprint_components, "fingerprint", "left").select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            component.eqNullSafe(F.col("doc_id")).alias("kept"),
        )
        return materialize(groups, output_path)


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per near-duplicate group, preserving all columns.

    Rows with the same id and text are also reduced to one.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, similarity).filter("NOT kept").select("doc_id")
    )
    canonical_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    return canonical_docs.dropDuplicates(["doc_id", "text"])


def _build_sketch(similarity: Similarity) -> Column:
    def sketch_texts(texts: pa.Array) -> pa.Array:
        hashes, sizes = shingle_sets(texts, similarity.shingle_words)
        fingerprints = map(
            xxhash.xxh3_128_digest, np.split(hashes, np.cumsum(sizes)[:-1])
        )
        registers = (
            row.tobytes() for row in sketch(hashes, sizes, similarity.registers)
        )
        return pa.StructArray.from_arrays(
            [
                sizes,
                pa.array(fingerprints, pa.binary()),
                pa.array(registers, pa.binary()),
            ],
            ["n_shingles", "fingerprint", "registers"],
        )

    return map_texts(
        sketch_texts, "n_shingles bigint, fingerprint binary, registers binary", "text"
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ``component`` of every ``node`` except the smallest node in each component."""
    members = materialize(_bucket_members(nodes, similarity))
    candidates = members.select("node")
    sketches = materialize(
        nodes.drop("fingerprint").join(candidates, "node", "left_semi")
    )
    texts = materialize(
        docs.withColumnRenamed("doc_id", "node").join(candidates, "node", "left_semi")
    )

    blocks = members.withColumns(
        {
            "tile": F.xxhash64("bucket", _assign_block("blocks")),
            "component": F.col("node"),
        }
    )
    block_components = connected_components(
        find_links_in_tiles(blocks.join(sketches, "node"), texts, similarity)
    )

    multi_block_members = members.filter("blocks > 1").select("bucket", "band", "node")
    if multi_block_members.isEmpty():
        return block_components
    size_bounds = _max_partner_sizes(
        texts.join(multi_block_members, "node", "left_semi"), sketches, similarity
    )
    eligible_nodes = size_bounds.join(block_components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    tiles = _build_cross_block_tiles(
        materialize(multi_block_members.join(eligible_nodes, "node")), similarity
    )
    cross_block_components = connected_components(
        find_links_in_tiles(tiles.join(sketches, "node"), texts, similarity)
    )
    return (
        block_components.join(
            cross_block_components.toDF("component", "merged"), "component", "left"
        )
        .select("node", F.coalesce("merged", "component").alias("component"))
        .unionByName(cross_block_components)
    )


def _bucket_members(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``bucket``, ``band``, ``node`` and the number of ``blocks`` for multi-node buckets."""
    band_bytes = similarity.band_registers * REGISTER_DTYPE.itemsize
    buckets = (
        F.xxhash64(
            F.lit(band), F.substring("registers", band * band_bytes + 1, band_bytes)
        )
        for band in range(similarity.bands)
    )
    banded = nodes.select(
        "node", "n_shingles", F.posexplode(F.array(*buckets)).alias("band", "bucket")
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(
            F.count("*").alias("size"), F.sum(_block_fraction(similarity)).alias("load")
        )
        .filter("size > 1")
        .select("bucket", F.ceil("load").alias("blocks"))
    )
    return banded.drop("n_shingles").join(as_lookup(shared_buckets), "bucket")


def _block_fraction(similarity: Similarity) -> Column:
    """Return the fraction of a block's capacity that a node uses."""
    return F.greatest(
        F.lit(1 / similarity.block_documents),
        F.col("n_shingles") / similarity.block_shingles,
    )


def _assign_block(n_blocks: Column | str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), n_blocks)


def _max_partner_sizes(
    texts: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each ``node`` that could have a match in ``texts``, with its ``largest_partner`` size.

    Shingles unique to one text cannot be shared, which bounds the size of any matching set. Texts
    that share a bucket only because of a common passage cannot match and are filtered out here.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"])
        ):
            hashes, sizes = shingle_sets(rows["text"], similarity.shingle_words)
            shingles, first_idx, counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            first_nodes = np.repeat(rows["node"].to_numpy(), sizes)[first_idx]
            yield pa.record_batch(
                [shingles.view(np.int64), first_nodes, counts],
                names=["shingle", "node", "holders"],
            )

    unshared_counts = (
        texts.mapInArrow(count_shingles, "shingle bigint, node bigint, holders bigint")
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.sum("holders").alias("holders"))
        .filter("holders = 1")
        .groupBy("node")
        .count()
    )
    size = F.col("n_shingles")
    percent = similarity.percent
    max_partner_size = (
        F.floor((size - F.zeroifnull("count")) * (100 + percent) / percent) - size
    )
    return (
        sketches.join(unshared_counts, "node", "left")
        .select("node", "n_shingles", max_partner_size.alias("largest_partner"))
        .filter(100 * F.col("largest_partner") >= percent * size)
    )


def _build_cross_block_tiles(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Build tiles that pair each member outside its bucket's largest component with all others."""
    main_component = F.max(F.struct("load", "component"))
    bucket_layouts = (
        members.groupBy("bucket", "component")
        .agg(
            F.sum(_block_fraction(similarity)).alias("load"),
            F.min("n_shingles").alias("smallest"),
        )
        .groupBy("bucket")
        .agg(
            F.count("*").alias("components"),
            F.min("smallest").alias("smallest"),
            main_component["component"].alias("main"),
            F.ceil(main_component["load"]).alias("inner"),
            F.ceil(F.sum("load") - main_component["load"]).alias("outer"),
        )
        .filter("components > 1")
    )
    # Outer blocks (outside the main component) are numbered first and pair with every block.
    # The main component's blocks pair only with outer blocks.
    is_main = F.col("component") == F.col("main")
    n_outer = F.col("outer")
    block_id = F.when(is_main, n_outer + _assign_block("inner")).otherwise(
        _assign_block(n_outer)
    )
    n_partners = F.when(is_main, n_outer).otherwise(n_outer + F.col("inner"))
    tile = F.xxhash64(
        "bucket", F.least(block_id, "partner"), F.greatest(block_id, "partner")
    )
    return (
        members.join(as_lookup(bucket_layouts), "bucket")
        .filter("largest_partner >= smallest")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .select(tile.alias("tile"), "band", "node", "component")
    )
