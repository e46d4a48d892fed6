"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.operators.joins import as_lookup
from tarnhouse.workspace import materialize, new_scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the edge list ``links`` (``node``, ``other``).

    A component is identified by its smallest node, which has no row of its own in the result.
    Iterations never increase the edge count, and each is materialised in the shared directory.
    A node's neighbours are only ever aggregated or joined, so they need not fit in one task.
    """
    scratch_path = new_scratch_path(links.sparkSession, "components")
    edges = links.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("component"),
    )
    for iteration in count():
        edges = materialize(
            edges.filter("node != component").distinct(), f"{scratch_path}/{iteration}"
        )
        neighbour_stats = (
            edges.select(
                F.explode(F.array("node", "component")).alias("centre"), "component"
            )
            .groupBy("centre")
            .agg(F.min("component").alias("lowest"), F.count("*").alias("degree"))
        )
        if neighbour_stats.filter("lowest < centre AND degree > 1").count() == 0:
            return edges
        large_stars = edges.join(
            as_lookup(neighbour_stats), F.expr("component = centre")
        )
        edges = _small_star_step(
            large_stars.select("node", F.col("lowest").alias("component"))
        )


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("component").alias("lowest"))
    return edges.join(as_lookup(min_neighbours), "node").select(
        F.expr("if(component = lowest, node, component)").alias("node"),
        F.col("lowest").alias("component"),
    )
