"""Decimal arithmetic on monetary amounts stored as doubles.

In floating point, 0.1 + 0.2 exceeds 0.3, which would turn a break-even day into a loss, and sums
depend on task completion order. Each amount is therefore converted to its shortest decimal
representation for exact arithmetic, and only the result is cast back to double.

Most amounts are whole cents, which are converted to decimal via integers rather than strings.
Decimals have a scale of 18. Digits beyond that scale, amounts >= 1e19 and sums >= 1e20 fall back to
floating-point addition instead of failing the job.

Amounts are passed as column names.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DECIMAL_TYPE = "DECIMAL(37, 18)"
_MILLIONTHS = 1_000_000


def _cents_sql(amount: str) -> str:
    return f"rint({amount} * 100)"


def _is_whole_cents_sql(*amounts: str) -> str:
    return " AND ".join(
        f"abs({a}) < 1e11 AND {_cents_sql(a)} / 100 = {a}" for a in amounts
    )


def _decimal_sql(amount: str) -> str:
    """Build SQL that casts the amount to decimal, yielding null if the cast would lose digits."""
    decimal_sql = f"try_cast({amount} AS {_DECIMAL_TYPE})"
    return f"if(double({decimal_sql}) = {amount}, {decimal_sql}, NULL)"


def to_exact_cents(amount: str) -> Column:
    """Convert the amount to integer cents, or null if it cannot be represented exactly."""
    return expr(
        f"if({_is_whole_cents_sql(amount)}, bigint({_cents_sql(amount)}), NULL)"
    )


def total(amount: str, over: str = "") -> Column:
    """Return the exact sum over a group or an OVER clause's frame, or 0 if there are no values."""
    is_whole_cents = _is_whole_cents_sql(amount)
    decimal_sql = f"try_cast({amount} AS {_DECIMAL_TYPE})"
    fast_path = f"CAST(bigint({_cents_sql(amount)}) AS DECIMAL(15)) * 0.01"
    exact_sum = f"try_sum(if({is_whole_cents}, {fast_path}, {decimal_sql}))"
    residual = (
        f"sum(if({is_whole_cents}, 0, {amount} - coalesce(double({decimal_sql}), 0)))"
    )
    return expr(
        f"coalesce(double({exact_sum} {over}) + {residual} {over}, sum({amount}) {over}, 0)"
    )


def _combine_amounts(left: str, op: str, right: str) -> Column:
    fast_path = f"({_cents_sql(left)} {op} {_cents_sql(right)}) / 100"
    fallback = f"coalesce(double({_decimal_sql(left)} {op} {_decimal_sql(right)}), {left} {op} {right})"
    return expr(f"if({_is_whole_cents_sql(left, right)}, {fast_path}, {fallback})")


def add(left: str, right: str) -> Column:
    return _combine_amounts(left, "+", right)


def subtract(left: str, right: str) -> Column:
    return _combine_amounts(left, "-", right)


def percent(part: str, whole: str) -> Column:
    """Return 100 * part / whole, or null if `whole` is 0.

    Both operands are scaled to integers first, so the division is the only inexact step. A margin
    of exactly 10 or 12.345 evaluates to that value, and therefore compares and rounds correctly.
    """
    fast_path = f"try_divide(100 * {_cents_sql(part)}, {_cents_sql(whole)})"
    numerator = f"double({_decimal_sql(part)} * {100 * _MILLIONTHS})"
    denominator = f"double({_decimal_sql(whole)} * {_MILLIONTHS})"
    fallback = f"coalesce(try_divide({numerator}, {denominator}), try_divide({part}, {whole}) * 100)"
    return expr(f"if({_is_whole_cents_sql(part, whole)}, {fast_path}, {fallback})")


def round_to_cents(amount: str) -> Column:
    """Round to two decimal places, with ties rounded away from zero (HALF_UP)."""
    return expr(f"round({amount}, 2)")


def format_amount(amount: str) -> Column:
    """Round like `round_to_cents` and format with two decimals and no exponent, where possible."""
    return expr(
        f"coalesce(string(try_cast({amount} AS DECIMAL(38, 2))), string({amount}))"
    )
