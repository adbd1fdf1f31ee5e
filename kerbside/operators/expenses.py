"""Parse, validate and deduplicate daily expense claims from three sources.

IDs are matched exactly: vehicle IDs that differ in whitespace or case are different vehicles.
"""

from collections.abc import Sequence
from datetime import date
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    from_csv,
    isnotnull,
    isnull,
    lit,
    struct,
    trim,
    when,
)

from kerbside import schemas
from kerbside.domain import SERVICE_REQUIRED
from kerbside.functions import json_text, money, times
from kerbside.functions.numbers import is_finite_non_negative, parse_number
from kerbside.operators.rows import (
    aggregate_by_id,
    last_per_key,
    find_duplicate_keys,
    with_computed,
)
from kerbside.operators.telemetry import ARRIVAL_ORDER

CLAIM_KEY = ("vehicle_id", "expense_date")
CLAIM_COLUMNS = tuple(schemas.names(schemas.CLAIM))
CLAIM_ORDER = tuple(schemas.names(schemas.CLAIM_ORIGIN))
AMOUNTS = ("fuel_cost", "maintenance_cost", "distance_covered")

_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
_CSV_CLAIM_PATTERN = (
    rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{len(CLAIM_COLUMNS) - 1}}}\z"
)


class ClaimSource(IntEnum):
    """Claim sources, in ascending order of precedence.

    Fixed precedence makes the table independent of load order. To correct an archive or topic claim
    from a file, publish the file to the topic.
    """

    DEPOT_FILE = 0
    ARCHIVE = 1
    TOPIC = 2


def operating_cost() -> Column:
    return money.add("fuel_cost", "maintenance_cost")


def needs_service() -> Column:
    return col("service_flag") == SERVICE_REQUIRED


def decode(messages: DataFrame) -> DataFrame:
    """Deserialize topic messages into raw claims. A malformed message yields eight null fields."""
    body = json_text.parse_object(
        col("msg_value"), schemas.types(schemas.EXPENSE_MESSAGE)
    )
    return with_computed(messages, "body", body).select(
        "message_id", "received_at", "body.*"
    )


def encode(claims: DataFrame) -> DataFrame:
    """Serialize each claim to a message keyed by vehicle, retaining the `expense_date` column."""
    return claims.select(
        "expense_date",
        col("vehicle_id").alias("msg_key"),
        json_text.encode_object(*CLAIM_COLUMNS).alias("msg_value"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into raw claims, skipping headers and lines without exactly eight fields."""
    string_schema = ", ".join(f"{name} string" for name in CLAIM_COLUMNS)
    data_lines = lines.filter(
        (col("line_no") != 1) & col("line_text").rlike(_CSV_CLAIM_PATTERN)
    )
    return (
        with_computed(
            data_lines, "fields", from_csv("line_text", string_schema, {"escape": '"'})
        )
        .select("fields.*", "file_name", "line_no")
        .withColumns({name: parse_number(col(name)) for name in AMOUNTS})
    )


def filter_by_days(raw_claims: DataFrame, days: Sequence[date]) -> DataFrame:
    """Filter raw claims to the given days, comparing date strings to avoid parsing other rows."""
    return raw_claims.filter(
        trim("expense_date").isin([day.isoformat() for day in days])
    )


def validate(raw_claims: DataFrame) -> DataFrame:
    """Parse dates and timestamps, and set `reject_reason` to the first invalid column, or null."""
    rules = {
        name: isnotnull(name) for name in ("expense_id", "vehicle_id", "expense_date")
    }
    rules |= {name: is_finite_non_negative(name) for name in AMOUNTS}
    violations = [when(rule, None).otherwise(name) for name, rule in rules.items()]
    return with_computed(
        raw_claims, "expense_date", times.parse_date("expense_date")
    ).withColumns(
        {
            "generated_at": times.parse_timestamp("generated_at"),
            "reject_reason": coalesce(*violations),
        }
    )


def get_valid_claims(
    raw_claims: DataFrame, feed: ClaimSource = ClaimSource.ARCHIVE
) -> DataFrame:
    """Return valid claims with source metadata in the expense table schema. Supports streaming."""
    missing_origin_columns = {
        name: expr(f"CAST(NULL AS {data_type})")
        for name, data_type in schemas.types(schemas.CLAIM_ORIGIN).items()
        if name not in raw_claims.columns
    }
    return (
        validate(raw_claims)
        .filter(isnull("reject_reason"))
        .withColumns(missing_origin_columns | {"feed": lit(feed.value)})
        .select(*CLAIM_COLUMNS, *CLAIM_ORDER)
    )


def get_latest_claims(
    raw_claims: DataFrame, feed: ClaimSource = ClaimSource.ARCHIVE
) -> DataFrame:
    """Return the latest valid claim for each vehicle and day. Amounts are never summed."""
    return last_per_key(get_valid_claims(raw_claims, feed), CLAIM_KEY, CLAIM_ORDER)


def summarize_batches(raw_claims: DataFrame) -> DataFrame:
    """Count received, rejected and superseded claims per day, and total the current claims."""
    messages = validate(raw_claims).select(
        *CLAIM_KEY,
        *ARRIVAL_ORDER,
        *AMOUNTS,
        needs_service().alias("needs_service"),
        isnull("reject_reason").alias("accepted"),
    )
    claim = struct(*ARRIVAL_ORDER, "needs_service", *AMOUNTS)
    vehicle_days = aggregate_by_id(
        messages.distinct(),
        CLAIM_KEY,
        count("*").alias("claims"),
        count_if("accepted").alias("valid"),
        F.max(when(col("accepted"), claim)).alias("current"),
    )
    return vehicle_days.groupBy("expense_date").agg(
        F.sum("claims").alias("claims"),
        F.sum(col("claims") - col("valid")).alias("rejected"),
        (F.sum("valid") - count("current")).alias("superseded"),
        count("current").alias("vehicles"),
        count_if("current.needs_service").alias("service_required"),
        *[money.total(f"current.{name}").alias(name) for name in AMOUNTS],
    )


def check_claim_counts(claims: DataFrame, roster: DataFrame) -> DataFrame:
    """Check whether each day has at least as many current claims as the roster has vehicles."""
    return _compare_to_fleet_size(
        claims.groupBy("expense_date").agg(_landed_count()), roster
    )


def check_completeness(claims: DataFrame, roster: DataFrame) -> DataFrame:
    """Extend `check_claim_counts` with counts of missing and unknown vehicles.

    The two can cancel out in the overall claim count.
    """
    roster_vehicles = roster.select("vehicle_id", lit(True).alias("listed"))
    daily_counts = (
        claims.join(roster_vehicles, "vehicle_id", "left")
        .groupBy("expense_date")
        .agg(_landed_count(), count("listed").alias("known"))
    )
    return (
        _compare_to_fleet_size(daily_counts, roster)
        .withColumn("missing_vehicles", col("expected") - col("known"))
        .withColumn("unknown_vehicles", col("landed") - col("known"))
        .drop("known")
    )


def _landed_count() -> Column:
    return count("*").alias("landed")


def _compare_to_fleet_size(daily_counts: DataFrame, roster: DataFrame) -> DataFrame:
    with_expected = daily_counts.withColumn("expected", roster.agg(count("*")).scalar())
    return with_expected.withColumn("complete", col("landed") >= col("expected"))


def find_id_conflicts(claims: DataFrame) -> DataFrame:
    """Find current claims whose expense ID is also used for another vehicle or day."""
    return claims.join(find_duplicate_keys(claims, "expense_id"), "expense_id").select(
        "expense_id", *CLAIM_KEY, operating_cost().alias("operating_cost"), "uses"
    )
