"""Connected components by alternating large-star and small-star rounds (Kiveris et al., 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from kerbside.files import Folder, Staging
from kerbside.llm.joins import filter_multi_member_keys, aggregate_with_salt, salt
from kerbside.session import materialize, shared_folder


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge once per endpoint, with the neighbour in `down` if lower or `up` if higher."""
    stack_expr = "stack(2, node, parent, NULL, parent, NULL, node) AS (node, down, up)"
    return edges.selectExpr(stack_expr)


def _is_star_forest(edges: DataFrame) -> bool:
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*(F.count(c).alias(c) for c in ("down", "up")))
    )
    return degrees.filter("down > 1 OR (down = 1 AND up > 0)").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's minimum neighbour, if that is lower."""
    minima = aggregate_with_salt(
        _symmetrize_edges(edges),
        "node",
        "up",
        "min(down) AS lowest",
        "count(up) AS ups",
    )
    minima = minima.filter("lowest IS NOT NULL AND ups > 0").withColumnRenamed(
        "node", "parent"
    )
    salted = edges.withColumn("salt", expr(salt("node")))
    joined = salted.join(minima, ["parent", "salt"], "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's minimum parent and connect its other parents to that minimum."""
    other_parents = filter_multi_member_keys(edges, "node", "parent").filter(
        "parent > lowest"
    )
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("parent"))
    return min_parents.union(other_parents.select("parent", "lowest")).distinct()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component`, the minimum reachable node. Root nodes are omitted.

    `input_edges` has two integer columns, in either order. Self-loops, duplicates and edges with a
    null endpoint are ignored. The number of rounds is logarithmic in the longest path. Each round
    is checkpointed to the shared folder, so losing an executor only recomputes part of one round.
    """
    spark = input_edges.sparkSession
    pairs = input_edges.toDF("a", "b").filter("a <> b")
    edges = pairs.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    ).distinct()
    checkpoint_dir = Staging.inside(Folder(spark, shared_folder(spark)))
    try:
        for iteration in count():
            path = (checkpoint_dir / f"round-{iteration}").path
            edges.write.parquet(path)
            edges = spark.read.schema(edges.schema).parquet(path)
            if _is_star_forest(edges):
                return materialize(edges.withColumnRenamed("parent", "component"))
            edges = _small_star(_large_star(edges))
    finally:
        checkpoint_dir.discard()
