"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Edges point from an ``item`` to a smaller ``component``. Neither step adds edges, high-degree nodes
are aggregated map-side, and the number of iterations is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegauge.llm.common.frames import with_group_aggregates
from ridegauge.llm.common.scratch import Scratch


def connected_components(edge_list: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``(item, component)`` for the nodes of a two-column edge list.

    The component id is the smallest reachable item, which has no output row of its own.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoints).alias("item"), F.least(*endpoints).alias("component")
    )
    edges = scratch.save(edges.filter(F.col("item") != F.col("component")).distinct())
    while not _is_star_forest(edges):
        edges = scratch.save(_small_star(_large_star(edges)))
    return edges


def merge_components(members: DataFrame, merges: DataFrame) -> DataFrame:
    """Update ``(item, component)`` assignments with later merges between those components."""
    return _relabel_to_parents(members, merges).unionByName(merges)


def _relabel_to_parents(edges: DataFrame, parents: DataFrame) -> DataFrame:
    lookup = parents.select(
        F.col("item").alias("component"), F.col("component").alias("parent")
    )
    joined = edges.join(lookup, "component", "left")
    return joined.select("item", F.coalesce("parent", "component").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy("item").agg(F.min("component").alias("component"))
    return _relabel_to_parents(edges, min_neighbours.hint("rebalance"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    with_min = with_group_aggregates(edges, ["item"], smallest=F.min("component"))
    source = F.coalesce(F.nullif("component", "smallest"), "item")
    return with_min.select(
        source.alias("item"), F.col("smallest").alias("component")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(
        F.posexplode(F.array("component", "item")).alias("is_child", "node")
    )
    nodes = endpoints.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return nodes.filter((F.col("is_child") == 1) & (F.col("n") > 1)).count() == 0
