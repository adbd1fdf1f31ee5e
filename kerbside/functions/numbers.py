"""Validation, parsing, formatting and aggregation of numeric measurements."""

from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    concat,
    expr,
    floor,
    get,
    greatest,
    left,
    lit,
    log2,
    lpad,
    ltrim,
    percentile_approx,
    regexp_extract_all,
    rpad,
    substr,
    transform,
    when,
)

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# Doubles >= 2**53 are formatted in nine-digit groups. The largest double needs 35 groups.
_GROUP, _GROUPS = 10**9, 35

_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"


def is_finite(column: str) -> Column:
    """Check that a value is finite. NaN also fails, because Spark orders it above infinity."""
    return expr(f"{column} > double('-Infinity') AND {column} < double('Infinity')")


def is_finite_non_negative(column: str) -> Column:
    """Check that a value, such as a speed, amount or duration, is finite and non-negative."""
    return expr(f"{column} >= 0 AND {column} < double('Infinity')")


def parse_number(text: Column) -> Column:
    """Parse a decimal number. Other input returns null, even "12d", which a plain cast accepts."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def _format_large_integer(value: Column) -> Column:
    """Return the exact decimal digits of a value >= 2**53 by repeatedly doubling its mantissa."""
    exponent = greatest(floor(log2(value)) - 55, lit(0)).cast("int")
    mantissa = lpad((value / F.pow(lit(2), exponent)).cast("bigint"), 9 * _GROUPS, "0")
    digit_groups = regexp_extract_all(mantissa, lit(r"(\d{9})")).cast("array<int>")

    def double_groups(acc: Column, _: Column) -> Column:
        def double_with_carry(group: Column, index: Column) -> Column:
            carry = (2 * get(acc, index + 1) >= _GROUP).cast("int")
            return 2 * group % _GROUP + coalesce(carry, lit(0))

        return transform(acc, double_with_carry)

    result = aggregate(array_repeat(lit(2), exponent), digit_groups, double_groups)
    padded = array_join(transform(result, lambda group: lpad(group, 9, "0")), "")
    return ltrim(padded, lit("0"))


def format_fixed_point(value: Column, decimals: Column) -> Column:
    """Format a double's exact value to `decimals` places (HALF_EVEN), or as +Inf or -Inf."""
    pattern = rpad(lit("0."), when(decimals > 0, decimals + 2).otherwise(1), "0")
    sign = when(value < 0, "-").otherwise("")
    magnitude = F.abs(value)
    # format_number is only exact to about 15 digits, so pass it just the remainder modulo 2.
    remainder = call_function("format_number", magnitude % 2, pattern)
    int_part = (magnitude - magnitude % 2).cast("bigint") + left(
        remainder, lit(1)
    ).cast("int")
    int_digits = when(magnitude < 2**53, int_part.cast("string")).otherwise(
        _format_large_integer(magnitude)
    )
    formatted = when(
        magnitude < inf, concat(sign, int_digits, substr(remainder, lit(2)))
    )
    return formatted.when(magnitude == inf, when(value < 0, "-Inf").otherwise("+Inf"))


def percentiles(column: Column | str, unit: str, *percents: int) -> list[Column]:
    """Build percentile aggregates (p50_<unit>, etc.) that share one mergeable sketch per group."""
    quantiles = percentile_approx(
        column, [p / 100 for p in percents], PERCENTILE_ACCURACY
    )
    return [
        quantiles[i].alias(f"p{percent}_{unit}") for i, percent in enumerate(percents)
    ]
