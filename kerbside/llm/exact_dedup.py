"""Exact deduplication that avoids skew by keeping the largest duplicate groups out of the shuffle.

Misra-Gries summaries, built per task and then merged, identify every digest that occurs in more
than 1 / (`counters` + 1) of the rows. A second pass verifies their counts and selects the row to
keep. These heavy hitters, at most `counters`, are broadcast so their duplicates are resolved within
each partition. The remaining digests contain no hot keys and are shuffled as usual.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    row_number,
    sha2,
    struct,
    to_json,
    unhex,
)

from kerbside.llm.workers import Batches, map_partitions
from kerbside.session import materialize

HEAVY_HITTER_COUNTERS = 10_000


def _digest() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")


def misra_gries(batches: Batches, counters: int) -> Batches:
    """Yield up to `counters` digests whose `weight` undercounts by at most n / (counters + 1)."""
    summary = pa.schema({"digest": pa.binary(), "weight": pa.int64()}).empty_table()
    for batch in batches:
        new_rows = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        merged = pa.concat_tables([summary, new_rows]).group_by(
            "digest", use_threads=False
        )
        merged = merged.aggregate([("weight", "sum")])
        weights = merged["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table([merged["digest"], weights], schema=summary.schema).filter(
            weights > 0
        )
    yield from summary.to_batches()


def find_heavy_hitters(
    digests: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return digest, keep_id and group_size for groups with over 1 / (counters + 1) of all rows."""
    if counters < 1:
        raise ValueError("there has to be at least one counter")
    summarise = partial(misra_gries, counters=counters)
    summaries = map_partitions(
        digests.select("digest"), summarise, "digest binary, weight bigint"
    )
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = (
        merged.orderBy(desc("weight"), "digest").limit(counters).select("digest")
    )
    groups = digests.join(broadcast(candidates), "digest", "semi").groupBy("digest")
    group_stats = groups.agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    threshold = max(1, digests.count() // (counters + 1))
    return materialize(group_stats.filter(col("group_size") > threshold))


def flag_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return doc_id, keep_id, group_size, kept and text_sha256 for every row.

    Rows are grouped by identical text, with null treated as empty. A group's `keep_id` is its
    largest doc_id, with null ids ranked lowest. Duplicate rows each count towards `group_size`, and
    all rows with the `keep_id` are marked `kept` because they represent the same document.
    """
    digests = materialize(docs.select("doc_id", _digest()))
    heavy_hitters = broadcast(find_heavy_hitters(digests, counters))
    window = Window.partitionBy("digest")
    non_skewed = digests.join(heavy_hitters, "digest", "anti").withColumns(
        {"keep_id": F.max("doc_id").over(window), "group_size": count("*").over(window)}
    )
    return non_skewed.unionByName(digests.join(heavy_hitters, "digest")).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Deduplicate `docs` by text, keeping the row that `flag_exact_duplicates` marks `kept`.

    If several rows share that id, keep the one whose other columns sort first as JSON.
    """
    heavy_hitters = find_heavy_hitters(
        materialize(docs.select("doc_id", _digest())), counters
    )
    keyed_docs = docs.select(struct("*").alias("row"), "doc_id", _digest())
    candidates = keyed_docs.join(broadcast(heavy_hitters), "digest", "left").filter(
        "group_size IS NULL OR doc_id <=> keep_id"
    )
    tiebreaker = to_json(col("row").withField("text", isnull("row.text")))
    window = Window.partitionBy("digest").orderBy(desc("doc_id"), tiebreaker)
    ranked = candidates.select("row", row_number().over(window).alias("place"))
    return ranked.filter("place = 1").select("row.*")
