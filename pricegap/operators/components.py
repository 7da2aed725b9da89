"""Connected components using alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number
of iterations is logarithmic in the longest path, and the edge count never grows. Neighbours are aggregated
rather than collected into adjacency lists, so high-degree nodes cost no more than their edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    some,
    when,
)

from pricegap.functions.records import make_struct
from pricegap.operators.skew import skew_join
from pricegap.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``parent``, the minimum node in its component.

    The minimum (root) nodes have no row of their own.
    """
    endpoint_columns = edges.columns
    parent_edges = edges.select(
        greatest(*endpoint_columns).alias("node"),
        least(*endpoint_columns).alias("parent"),
    )
    parent_edges = checkpoint(
        parent_edges.filter(col("node") != col("parent")).distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = checkpoint(_small_star(_large_star(parent_edges)))
    return parent_edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Repoint each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, grandparents, "parent", "left")
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = skew_join(edges, _min_parents(edges), "node")
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child node appears in exactly one edge."""
    endpoints = array(
        make_struct(end=col("node"), is_child=True),
        make_struct(end=col("parent"), is_child=False),
    )
    violates_star = some("is_child") & (count("*") > 1)
    return (
        edges.select(inline(endpoints))
        .groupBy("end")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
