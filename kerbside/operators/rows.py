"""DataFrame helpers for evaluating a column once per row and deduplicating by key."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, explode, expr, inline, lit, struct


def with_computed(rows: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column whose expensive expression is evaluated only once per row.

    Spark inlines a projected expression into every filter that references it. Wrapping it in a
    generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    return rows.withColumn(name, explode(array(expression)))


def aggregate_by_id(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run `groupBy(keys).agg(...)`, optimized for Spark's sort-based aggregation over structs.

    The sort compares an eight-byte prefix of the first key before comparing full rows, and IDs such
    as "TRIP-..." mostly share that prefix. A leading hash of the keys resolves most comparisons.
    """
    key_hash = expr(f"xxhash64({', '.join(keys)}) AS _hash")
    return rows.groupBy(key_hash, *keys).agg(*aggregates).drop("_hash")


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    fields = [*order, *(name for name in rows.columns if name not in (*keys, *order))]
    deduplicated = aggregate_by_id(
        rows, keys, expr(f"{agg_func}(struct({', '.join(fields)})) AS _row")
    )
    return deduplicated.selectExpr(
        *[name if name in keys else f"_row.{name}" for name in rows.columns]
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by `order`.

    Each task shuffles only one row per key, regardless of data skew.
    """
    return _deduplicate_by_key(rows, keys, order, "max")


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by `order`."""
    return _deduplicate_by_key(rows, keys, order, "min")


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return duplicate values of `key` with their count in `uses`, ready to be joined back.

    Adaptive query execution only splits skewed partitions or switches to a broadcast join once it
    has shuffle statistics for both sides, so the small result is rebalanced to add a shuffle.
    """
    return (
        rows.groupBy(key)
        .agg(count("*").alias("uses"))
        .filter("uses > 1")
        .hint("rebalance")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals, so reading it does not require a Python worker."""
    structs = array(*[struct(*map(lit, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(structs.cast(f"array<struct<{schema}>>"))
    )
