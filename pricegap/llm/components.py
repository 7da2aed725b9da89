"""Connected components of a document graph, by alternating large-star and small-star (Kiveris et al., SoCC 2014).

Each edge points from a ``node`` to a ``parent`` with a lower ID. The edge count never grows, and neighbors are only
processed by aggregations and joins that can be split across tasks, so high-degree nodes cost no more than their edges.
Graphs of duplicates mostly start out as shallow trees, so each iteration first checks which steps are still needed.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    least,
)

from pricegap.functions.records import make_struct
from pricegap.llm.frames import materialize_and_cleanup
from pricegap.operators.skew import skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's minimum ID as ``parent``. Roots have no row."""
    graph = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("parent")
    )
    while True:
        graph = materialize_and_cleanup(graph.filter("node != parent").distinct())
        pending = _check_convergence(graph)
        if not any(pending):
            return graph
        graph = _large_star(graph) if pending.chains else graph
        graph = _small_star(graph) if pending.forks else graph


def _check_convergence(edges: DataFrame) -> Row:
    """Return whether any parent has its own parent (``chains``) and any node has multiple parents (``forks``)."""
    endpoints = array(
        make_struct(end=col("node"), is_node=True),
        make_struct(end=col("parent"), is_node=False),
    )
    counts = count_if("is_node").alias("parents"), count_if(~col("is_node")).alias(
        "children"
    )
    degrees = edges.select(inline(endpoints)).groupBy("end").agg(*counts)
    return degrees.selectExpr(
        "some(parents > 0 AND children > 0) AS chains", "some(parents > 1) AS forks"
    ).first()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    joined = skew_join(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), "parent", "left"
    )
    return joined.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    joined = skew_join(edges, _min_parents(edges), "node")
    return joined.selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
