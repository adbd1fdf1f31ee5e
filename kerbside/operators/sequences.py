"""Skew-resistant window operations for keys that are too large for one task.

A window over `partitionBy(key)` sorts all rows of a key in one task, and one vehicle id, site or
topic partition can hold a third of a table. These operators split each key's rows into ordered
slices, for example one per hour, and process the slices in parallel. A second window then
propagates state across slice boundaries; it reads only one or two rows per slice.

`slice_of` may be any expression that is non-decreasing in the sort order. It affects how the work
is distributed, never the result. Keys and slices must not be null.
"""

from collections.abc import Callable, Mapping, Sequence
from math import inf

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnull,
    lag,
    lead,
    least,
    lit,
    log1p,
    max_by,
    signum,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

_MIN_EVEN_SLICES = 128
_SAMPLES_PER_SLICE = 100

# Below this limit, a double represents epoch microseconds with half-microsecond precision.
_MAX_EXACT_MICROS = 2**52


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _slice_count(rows: DataFrame) -> int:
    return max(_MIN_EVEN_SLICES, 4 * rows.sparkSession.sparkContext.defaultParallelism)


def sample_for_slicing(rows: DataFrame) -> DataFrame:
    """Return a sample for `with_even_slices`, sized by cluster parallelism, not by row count."""
    fraction = _SAMPLES_PER_SLICE * _slice_count(rows) / max(rows.count(), 1)
    return rows.sample(min(1.0, fraction), seed=0)


def with_even_slices(
    rows: DataFrame,
    time_col: str,
    sequence_col: str,
    sample_df: DataFrame,
    key: str | None = None,
) -> DataFrame:
    """Add `slice`, a range bucket of bounded size over `time_col`, then `sequence_col`.

    Only hot keys, those with more rows than one slice, are split; all other rows get slice 0. The
    split points are quantiles of the hot keys' rows in `sample_df`. A timestamp on a split point is
    subdivided by sequence number, so even a burst with a single timestamp is distributed. The
    quantiles are approximate, which affects slice sizes but never the ordering.
    """
    num_slices = _slice_count(rows)
    key_hash = xxhash64(key) if key else lit(0)
    bucket_inputs = {
        "_at": unix_micros(time_col).cast("double"),
        "_no": col(sequence_col).cast("double"),
    }
    sample_table = (
        sample_df.withColumns(bucket_inputs)
        .select(key_hash.alias("_owner"), *bucket_inputs)
        .toArrow()
    )
    key_hashes, timestamps, sequence_numbers = (
        column.to_numpy() for column in sample_table.columns
    )
    unique_hashes, counts = np.unique(key_hashes, return_counts=True)
    hot_hashes = unique_hashes[counts * num_slices > len(key_hashes)]

    def quantiles(values: np.ndarray) -> set[float]:
        sorted_values = np.sort(values[np.isin(key_hashes, hot_hashes)])
        return {
            0.0,
            *sorted_values[:: max(1, len(sorted_values) // num_slices)].tolist(),
        }

    exact_splits = {
        split for split in quantiles(timestamps) if abs(split) < _MAX_EXACT_MICROS
    }
    # Give each exact split point its own bucket. These buckets have odd indices.
    time_splits = exact_splits | {split + 0.5 for split in exact_splits}
    bucketizer = Bucketizer(
        splitsArray=[
            [-inf, *sorted(splits), inf]
            for splits in (time_splits, quantiles(sequence_numbers))
        ],
        inputCols=list(bucket_inputs),
        outputCols=["_period", "_part"],
    )
    bucket_id = F.expr(f"bigint(_period * {2 * num_slices + 2} + _period % 2 * _part)")
    slice_of = coalesce(when(key_hash.isin(hot_hashes.tolist()), bucket_id), lit(0))
    bucketed = bucketizer.transform(rows.withColumns(bucket_inputs))
    return bucketed.select(*rows.columns, slice_of.alias("slice"))


def _slice_key(keys: Sequence[str]) -> list[str]:
    """Return a slice's key columns. The leading 8-byte hash resolves most sort comparisons."""
    return ["_hash", *keys, "_slice"]


def _cross_slice_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_slice")


def _struct_field_names(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[str]:
    return [*order, *(name for name in rows.columns if name not in (*keys, *order))]


def _assign_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], slice_of: Column
) -> tuple[DataFrame, WindowSpec]:
    """Return the rows with their slice key, and a window that orders the rows of each slice.

    The window references every column, so downstream branches read the same columns with the same
    filter. That lets Spark reuse one shuffle for two branches.
    """
    sliced = rows.withColumns({"_hash": xxhash64(*keys, slice_of), "_slice": slice_of})
    non_null_rows = sliced.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in _slice_key(keys))
    )
    return non_null_rows, Window.partitionBy(*_slice_key(keys)).orderBy(
        *_struct_field_names(rows, keys, order)
    )


def _pair_within_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], slice_of: Column
) -> DataFrame:
    """Pair each row with its predecessor in the slice, as the structs `current` and `previous`."""
    sliced, slice_window = _assign_slices(rows, keys, order, slice_of)
    row_struct = struct(*_struct_field_names(rows, keys, order))
    return sliced.select(
        *_slice_key(keys),
        row_struct.alias("current"),
        lag(row_struct).over(slice_window).alias("previous"),
        lead(lit(False), default=True).over(slice_window).alias("_closes"),
    )


def pair_consecutive_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], slice_of: Column
) -> DataFrame:
    """Return every pair of consecutive rows per key, as the structs `previous` and `current`."""
    pairs = _pair_within_slices(rows, keys, order, slice_of)
    is_slice_start = isnull("previous")
    boundary_lag = lag("current").over(Window.partitionBy(*keys).orderBy("current"))
    boundary_pairs = pairs.filter(is_slice_start | col("_closes")).select(
        *keys, when(is_slice_start, boundary_lag).alias("previous"), "current"
    )
    return (
        pairs.select(*keys, "previous", "current")
        .union(boundary_pairs)
        .filter(~is_slice_start)
    )


def sum_consecutive_pairs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    measures: Mapping[str, Column],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return, per key and slice, the `last` row and sums over the consecutive pairs ending in it.

    `measures` are the expressions to sum, defined over the structs `previous` and `current`. They
    must be null when there is no previous row. `aggregates` are extra aggregations over `current`.
    """

    def select_row_where(condition: str) -> Column:
        names = _struct_field_names(rows, keys, order)
        fields = [
            f"max(if({condition}, current.{name}, NULL)) AS {name}" for name in names
        ]
        return F.expr(f"struct({', '.join(fields)})")

    return (
        _pair_within_slices(rows, keys, order, slice_of)
        .groupBy(*_slice_key(keys))
        .agg(
            select_row_where("previous IS NULL").alias("first"),
            select_row_where("_closes").alias("last"),
            *[F.sum(expr).alias(name) for name, expr in measures.items()],
            *aggregates,
        )
        .withColumnRenamed("first", "current")
        .withColumn("previous", lag("last").over(_cross_slice_window(keys)))
        .withColumns(
            {
                name: zeroifnull(name) + zeroifnull(expr)
                for name, expr in measures.items()
            }
        )
        .drop("_hash", "_slice", "previous", "current")
    )


def with_run_start(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    slice_of: Column,
    reach: str,
    start: str,
) -> DataFrame:
    """Sessionize rows into runs and add `run_start`, the `start` value of each run's first row.

    A row starts a new run when its `time` exceeds the previous row's `reach`. Within a key, `time`
    must be unique and `start` must be non-decreasing in `time`.
    """
    sliced, slice_window = _assign_slices(rows, keys, [time], slice_of)
    is_run_start = col(time) > lag(reach).over(slice_window)
    flagged = sliced.withColumn("_opened", when(is_run_start, col(start)))

    continues_run = col(time) <= lag(reach).over(_cross_slice_window(keys))
    previous_run_start = F.max(coalesce("_opened", "_opened_first")).over(
        preceding_frame(_cross_slice_window(keys))
    )
    initial_run_starts = (
        flagged.groupBy(*_slice_key(keys))
        .agg(F.min(time), F.min(start), max_by(reach, time), F.max("_opened"))
        .toDF(*_slice_key(keys), time, start, reach, "_opened")
        .withColumn("_opened_first", when(~continues_run.eqNullSafe(True), col(start)))
        .select(
            *_slice_key(keys),
            coalesce("_opened_first", previous_run_start).alias("_inherited"),
        )
    )
    return (
        flagged.withColumn(
            "_own", F.max("_opened").over(cumulative_frame(slice_window))
        )
        .join(initial_run_starts, _slice_key(keys))
        .select(*rows.columns, coalesce("_own", "_inherited").alias("run_start"))
    )


def _with_running_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    agg_func: Callable[[str], Column],
    value_col: str,
) -> DataFrame:
    """Aggregate a column over earlier rows in the slice (`_inside`) and before it (`_carried`)."""
    sliced, slice_window = _assign_slices(rows, keys, order, slice_of)
    slice_aggregates = (
        sliced.groupBy(*_slice_key(keys))
        .agg(agg_func(value_col).alias("_whole"))
        .withColumn(
            "_carried",
            agg_func("_whole").over(preceding_frame(_cross_slice_window(keys))),
        )
    )
    running = sliced.withColumn(
        "_inside", agg_func(value_col).over(preceding_frame(slice_window))
    )
    return running.join(slice_aggregates, _slice_key(keys))


def with_total_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    value_col: str,
) -> DataFrame:
    """Add `total_before`: the running sum of `value_col` per key, excluding the current row."""
    total_expr = "zeroifnull(_carried) + zeroifnull(_inside) AS total_before"
    running = _with_running_aggregate(rows, keys, order, slice_of, F.sum, value_col)
    return running.selectExpr(*rows.columns, total_expr)


def with_max_before(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_of: Column,
    value_col: str,
) -> DataFrame:
    """Add `max_before`: the maximum `value_col` in the key's earlier rows, or null if none."""
    max_expr = "greatest(_carried, _inside) AS max_before"
    return _with_running_aggregate(
        rows, keys, order, slice_of, F.max, value_col
    ).selectExpr(*rows.columns, max_expr)


def with_rank(rows: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add the global rank by `value_col`: 1 plus the number of rows with a smaller value.

    Ties are counted before sorting. Slices are logarithmic, each about 0.1% of its value wide, so
    the slice count stays small for any range of values.
    """
    value_counts = rows.groupBy(value_col).agg(count("*").alias("_ties"))
    capped_magnitude = least(F.abs(value_col), lit(1e300))
    log_bucket = floor(signum(value_col) * log1p(capped_magnitude) * 1000)
    ranks = with_total_before(
        value_counts, [], [value_col], log_bucket, "_ties"
    ).select(value_col, (col("total_before") + 1).alias(rank_col))
    # Spark only splits a skewed join key once it has shuffle statistics for both sides.
    return rows.join(ranks.hint("rebalance"), value_col).select(*rows.columns, rank_col)
