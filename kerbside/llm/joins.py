"""Join helpers that handle data skew from hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit

from kerbside.session import materialize

# Limited to 64 so a key's salts fit in a bitmask stored in one long.
_SALT_BUCKETS = 64
MAX_BROADCAST_ROWS = 1_000_000


def salt(column: str) -> str:
    """Return a SQL expression that hashes `column` to a salt bucket to spread a hot key's rows."""
    return f"CAST(pmod(xxhash64({column}), {_SALT_BUCKETS}) AS INT)"


def aggregate_with_salt(
    rows: DataFrame, key: str, salt_by: str, *agg_exprs: str
) -> DataFrame:
    """Compute SQL aggregates per key, replicated for each `salt` present in the key's rows.

    Joining back on key and salt spreads a hot key over many tasks, while a rare key still needs
    only one row. The aggregation itself shuffles one row per key and task.
    """
    salt_mask_expr = f"bit_or(shiftleft(1L, {salt(salt_by)})) AS _salts"
    aggregated = rows.groupBy(key).agg(*map(expr, (salt_mask_expr, *agg_exprs)))
    salts = explode(lit(list(range(_SALT_BUCKETS))))
    return (
        aggregated.withColumn("salt", salts)
        .filter("bit_get(_salts, salt) = 1")
        .drop("_salts")
    )


def with_aggregates(
    rows: DataFrame, key: str, salt_by: str, *agg_exprs: str
) -> DataFrame:
    """Add per-key aggregates with a salted join. Unlike a window, this splits keys across tasks."""
    salted = rows.withColumn("salt", expr(salt(salt_by)))
    return salted.join(
        aggregate_with_salt(rows, key, salt_by, *agg_exprs), [key, "salt"]
    ).drop("salt")


def filter_multi_member_keys(rows: DataFrame, key: str, member: str) -> DataFrame:
    """Keep rows whose key has multiple distinct members, adding the minimum member as `lowest`."""
    min_max_exprs = f"min({member}) AS lowest", f"max({member}) AS highest"
    return (
        with_aggregates(rows, key, member, *min_max_exprs)
        .filter("lowest < highest")
        .drop("highest")
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize fixed-width keys and choose a join strategy based on their row count.

    Up to `MAX_BROADCAST_ROWS` keys are broadcast, which avoids shuffling the texts they are joined
    with. Larger inputs use a sort-merge join, which shuffles both sides.
    """
    keys = materialize(keys)
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys.hint("merge")
