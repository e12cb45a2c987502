"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rucklens.llm.frames import checkpoint
from rucklens.toolkit.joins import join_skewed_to_aggregate


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with the minimum node of its component as ``root``.

    ``edges`` has the columns ``node`` and ``other``. The number of iterations is logarithmic in
    the component size. Neighbours are only aggregated to their minimum, never collected.
    """
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("root")
    edges = checkpoint(
        edges.filter("node != other").select(*endpoints).distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star_step(_large_star_step(edges)), "edges")
    return edges.union(edges.select("root", "root").distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.filter("side = 0 AND edges > 1").count() == 0


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    min_roots = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined = join_skewed_to_aggregate(edges, min_roots, ["root"], "left")
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other roots to its minimum root."""
    joined = join_skewed_to_aggregate(edges, _min_root_per_node(edges), ["node"])
    source = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(source.alias("node"), F.col("least").alias("root")).distinct()


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))
