"""Convert tracker messages to clean events. Decoding and cleaning support batch and streaming."""

import operator
from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    when,
)

from kerbside import schemas
from kerbside.domain import COLOMBO, VEHICLE_STATUSES, ServiceArea
from kerbside.functions import geo, json_text, times
from kerbside.functions.numbers import is_finite_non_negative
from kerbside.operators.rows import find_duplicate_keys, with_computed

# Sort columns for event-time order and arrival-time order.
EVENT_ORDER = ("event_timestamp", "message_id")
ARRIVAL_ORDER = ("received_at", "message_id")

_READING_COLUMNS = [
    name for name in schemas.names(schemas.TELEMETRY_MESSAGE) if name != "timestamp"
]

# SQL for a raw row's normalised vehicle id and status, and the key hashed into its event id.
_VEHICLE_ID_EXPR = "trim(vehicle_id)"
_STATUS_EXPR = "lower(trim(status))"
_EVENT_KEY_EXPR = f"concat_ws('|', {_VEHICLE_ID_EXPR}, event_time, coalesce(trip_id, ''), {_STATUS_EXPR})"


def decode(messages: DataFrame) -> DataFrame:
    """Parse each topic message into a raw row. A malformed one yields null in all nine fields."""
    body = json_text.parse_object(
        col("msg_value"), schemas.types(schemas.TELEMETRY_MESSAGE)
    )
    parsed = with_computed(messages, "body", body).select(
        "message_id", "received_at", "body.*"
    )
    return parsed.withColumnRenamed("timestamp", "event_time")


def encode(raw: DataFrame, *extra_cols: Column) -> DataFrame:
    """Serialise one message per archived message id, keyed by vehicle. Reversed by `decode`."""
    payload = json_text.encode_object(
        *_READING_COLUMNS, col("event_time").alias("timestamp")
    )
    return raw.dropDuplicates(["message_id"]).select(
        "message_id",
        col("vehicle_id").alias("msg_key"),
        payload.alias("msg_value"),
        *extra_cols,
    )


def status_or_other() -> Column:
    """Return the normalised status of a raw row, or "other" if it is missing or unknown."""
    return expr(f"if({_STATUS_EXPR} IN {VEHICLE_STATUSES}, {_STATUS_EXPR}, 'other')")


def _with_event_timestamp(raw: DataFrame) -> DataFrame:
    return with_computed(raw, "event_timestamp", times.parse_timestamp("event_time"))


def _validation_rules() -> dict[str, Column]:
    """Return the validation rules by raw column name. A null result counts as a failure."""
    return {
        "vehicle_id": expr(f"{_VEHICLE_ID_EXPR} != ''"),
        "event_time": expr("event_timestamp IS NOT NULL"),
        "status": expr(f"{_STATUS_EXPR} IN {VEHICLE_STATUSES}"),
        "lat": expr("lat BETWEEN -90 AND 90"),
        "lon": expr("lon BETWEEN -180 AND 180"),
        "speed": isnull("speed") | is_finite_non_negative("speed"),
        "fare": isnull("fare") | is_finite_non_negative("fare"),
    }


def _is_valid() -> Column:
    return reduce(operator.and_, _validation_rules().values())


def clean(raw: DataFrame, area: ServiceArea = COLOMBO) -> DataFrame:
    """Return valid rows, normalised and with zone, time of day and event id. Duplicates are kept.

    The event id is a hash of the vehicle id, raw timestamp string, trip id and status, so a resent
    message gets the same id wherever and whenever it is processed.
    """
    derived_cols = {
        "zone": geo.zone("lat", "lon", area),
        "time_of_day": times.time_of_day("event_timestamp"),
    }
    return (
        _with_event_timestamp(raw)
        .filter(_is_valid())
        .withColumns(derived_cols)
        .selectExpr(
            "message_id",
            "received_at",
            f"sha2({_EVENT_KEY_EXPR}, 256) AS event_id",
            "trip_id",
            "trim(driver_id) AS driver_id",
            f"{_VEHICLE_ID_EXPR} AS vehicle_id",
            "lat AS latitude",
            "lon AS longitude",
            "coalesce(speed, 0) AS speed",
            f"{_STATUS_EXPR} AS status",
            "coalesce(fare, 0) AS fare",
            *derived_cols,
            "event_timestamp",
        )
    )


def clean_days(
    raw: DataFrame, days: Sequence[date], area: ServiceArea = COLOMBO
) -> DataFrame:
    """Return the clean events for the given UTC days.

    A UTC offset shifts the tracker's date by at most one day, so rows outside that margin are
    dropped by a string filter that is pushed down to the scan, before any timestamp is parsed.
    """
    if not days:
        return clean(raw.limit(0), area)
    start_date = date.fromordinal(max(min(days).toordinal() - 1, date.min.toordinal()))
    end_date = date.fromordinal(min(max(days).toordinal() + 1, date.max.toordinal()))
    raw_time = col("event_time")
    candidates = raw.filter(
        raw_time.between(f"{start_date}", f"{end_date}T24") | raw_time.startswith(" ")
    )
    return clean(candidates, area).filter(
        times.is_in_dates(times.utc_date("event_timestamp"), days)
    )


def find_duplicate_candidates(raw: DataFrame) -> DataFrame:
    """Return the raw rows that may share their event id with another row.

    Most events are unique. Counting 64-bit hashes filters those out before cleaning.
    """
    hashed = raw.withColumn("id_hash", expr(f"xxhash64({_EVENT_KEY_EXPR})"))
    return hashed.join(
        find_duplicate_keys(hashed, "id_hash"), "id_hash", "left_semi"
    ).drop("id_hash")


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that `clean` drops, unchanged, with `reasons` listing the invalid columns."""
    failed_cols = [
        when(rule, None).otherwise(name) for name, rule in _validation_rules().items()
    ]
    return (
        _with_event_timestamp(raw)
        .filter(~_is_valid().eqNullSafe(True))
        .select(*raw.columns, array_compact(array(*failed_cols)).alias("reasons"))
    )


def event_sort_key() -> Column:
    """Encode `EVENT_ORDER` as a single numeric sort key.

    Spark uses hash aggregation for numbers, but falls back to sort aggregation for structs.
    """
    micros = "CAST(unix_micros(event_timestamp) AS DECIMAL(18, 0))"
    return expr(f"{micros} * {2**64}BD + message_id")


def status_ordinal() -> Column:
    """Return the 1-based index of an event's status in `VEHICLE_STATUSES`."""
    return expr(f"array_position(array{VEHICLE_STATUSES}, status)")


def count_by_status(suffix: str) -> list[Column]:
    """Return a count aggregate per `status`: idle_<suffix>, enroute_<suffix>, on_trip_<suffix>."""
    return [
        count_if(col("status") == status).alias(f"{status}_{suffix}")
        for status in VEHICLE_STATUSES
    ]


def compute_throughput(raw: DataFrame) -> DataFrame:
    """Count received, replayed, stored and dropped rows per arrival minute, with status counts."""
    message_counts = (
        _with_event_timestamp(raw)
        .groupBy(
            times.period_start("received_at", times.MINUTE).alias("minute_start"),
            "message_id",
            when(_is_valid(), expr(_STATUS_EXPR)).alias("stored_as"),
        )
        .agg(count("*").alias("copies"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    return message_counts.groupBy("minute_start").agg(
        F.sum("copies").alias("received_rows"),
        F.sum(col("copies") - 1).alias("replayed_rows"),
        count_rows_where(isnotnull("stored_as")).alias("stored_rows"),
        count_rows_where(isnull("stored_as")).alias("dropped_rows"),
        *[
            count_rows_where(col("stored_as") == s).alias(f"{s}_rows")
            for s in VEHICLE_STATUSES
        ],
    )
