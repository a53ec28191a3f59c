"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of steps
grows with the logarithm of a component's size, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyweave.operators.skew import salted_lookup_join, with_group_stats
from tallyweave.workspace import LoopState

_EDGE_COLUMNS = ("node", "root")
_EDGES_PER_TASK = 100_000


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must have two columns of the same orderable type.
    """
    src, dst = map(F.col, edges.columns)
    oriented_edges = edges.select(F.greatest(src, dst), F.least(src, dst)).toDF(
        *_EDGE_COLUMNS
    )
    links = LoopState(oriented_edges.filter("node != root").distinct(), "links")
    num_partitions = links.rows.count() // _EDGES_PER_TASK + 1
    while not _is_star_forest(links.rows):
        for step in (_large_star, _small_star):
            links.replace(step(links.rows).coalesce(num_partitions))
    return links.rows


def _large_star(links: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its target node and that node's neighbors."""
    min_neighbors = links.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined = salted_lookup_join(links, min_neighbors, ["root"], identity=_EDGE_COLUMNS)
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    with_min_neighbor = with_group_stats(
        links, ["node"], {"smallest": F.min("root")}, _EDGE_COLUMNS
    )
    new_src = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return with_min_neighbor.select(new_src, "smallest").toDF(*_EDGE_COLUMNS).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has either a single outgoing edge alone or only incoming edges."""
    endpoints = links.select(
        F.posexplode(F.array("root", "node")).alias("is_outgoing", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("all"), F.sum("is_outgoing").alias("out")
    )
    return degrees.filter((F.col("out") > 0) & (F.col("all") > 1)).isEmpty()
