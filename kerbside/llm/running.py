"""Global prefix sums that avoid shuffling the whole table into a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, shiftright

_BLOCK_BITS = 12


def with_prefix_sums(df: DataFrame, position: Column, **sum_exprs: str) -> DataFrame:
    """Add a column per keyword with the exclusive prefix sum of its SQL expression, by `position`.

    Positions must be distinct integers. Sums are computed within blocks of 4,096 positions, and
    only the block totals go through a single partition. `df` is read twice.
    """

    def sum_preceding(window: Window, value: Column) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(frame), lit(0))

    blocked_df = df.withColumn("_block", shiftright(position, _BLOCK_BITS))
    offset_cols = {name: f"_{name}_carried" for name in sum_exprs}
    block_totals = blocked_df.groupBy("_block").agg(
        *(expr(f"sum({sum_exprs[n]}) AS {n}") for n in sum_exprs)
    )
    global_window = Window.partitionBy(lit(0)).orderBy("_block")
    block_offsets = block_totals.select(
        "_block",
        *(
            sum_preceding(global_window, col(n)).alias(offset_cols[n])
            for n in sum_exprs
        ),
    )
    block_window = Window.partitionBy("_block").orderBy(position)
    prefix_sums = {
        n: col(offset_cols[n]) + sum_preceding(block_window, expr(sum_exprs[n]))
        for n in sum_exprs
    }
    return (
        blocked_df.join(block_offsets, "_block")
        .withColumns(prefix_sums)
        .drop("_block", *offset_cols.values())
    )
