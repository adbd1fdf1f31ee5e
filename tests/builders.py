"""Builders for valid synthetic input rows. Each test overrides only the fields it exercises."""

import itertools
import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbside import schemas
from kerbside.operators import expenses, telemetry

DAY = date(2026, 3, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_id_counter = itertools.count(1)


def at(time_str: str) -> datetime:
    """Parse a UTC timestamp. The date defaults to `DAY` if only a time is given."""
    text = time_str if "-" in time_str else f"{DAY} {time_str}"
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_reading(time_str: str = "08:30", **changes: object) -> dict:
    """Build a raw telemetry row. Message IDs increase with each call."""
    row = {
        "message_id": next(_id_counter),
        "received_at": at(time_str) + timedelta(seconds=1),
        "trip_id": "T1",
        "driver_id": "D1",
        "vehicle_id": "V1",
        "lat": 6.94,
        "lon": 79.88,
        "speed": 25.0,
        "status": "on_trip",
        "fare": 5.0,
        "event_time": at(time_str).isoformat(),
    }
    return row | changes


def make_idle_reading(time_str: str, **changes: object) -> dict:
    return make_reading(time_str, status="idle", trip_id=None) | changes


def claim(vehicle: str = "V1", day: date = DAY, **changes: object) -> dict:
    """Build a raw expense claim received one hour after the end of `day`."""
    row = {
        "message_id": next(_id_counter),
        "received_at": at(f"{day} 01:00") + timedelta(days=1),
        "expense_id": f"E-{day}-{vehicle}",
        "vehicle_id": vehicle,
        "fuel_cost": 2.0,
        "maintenance_cost": 0.0,
        "distance_covered": 30.0,
        "service_flag": "OK",
        "expense_date": str(day),
        "generated_at": f"{day}T23:00:00Z",
    }
    return row | changes


def message(row: dict, **changes: object) -> dict:
    """Serialize a reading or claim as a topic message."""
    payload = {
        "timestamp" if name == "event_time" else name: value
        for name, value in row.items()
    }
    envelope = {name: payload.pop(name) for name in ("message_id", "received_at")}
    position = {"topic_partition": 0, "topic_offset": row["message_id"]}
    content = {"msg_key": row["vehicle_id"], "msg_value": json.dumps(payload)}
    return envelope | position | content | changes


def text_line(text: str, site: str = "north") -> dict:
    return {
        "line_id": next(_id_counter),
        "site": site,
        "log_source": "console",
        "line_text": text,
    }


def make_log_line(
    event: object, time_str: str = "08:30", site: str = "north", **fields: object
) -> dict:
    labels = {"level": "INFO", "service": "api", "stage": "serving", "event": event}
    return text_line(
        json.dumps({"ts": at(time_str).isoformat()} | labels | fields), site
    )


def sample(
    offset_seconds: float, value: float, metric: str = "load", **changes: object
) -> dict:
    """Build a metric sample taken `offset_seconds` after 08:00."""
    series = {"site": "north", "metric": metric, "label_set": ""}
    measurement = {
        "sampled_at": at("08:00") + timedelta(seconds=offset_seconds),
        "sample_value": float(value),
    }
    return series | measurement | changes


def rule(name: str = "overload", **changes: object) -> dict:
    """Build an alert rule that fires when `load` has been above 10 for ten seconds."""
    row = {
        "rule_name": name,
        "rule_kind": "plain",
        "metric": "load",
        "comparator": ">",
        "threshold": 10.0,
        "hold_seconds": 10,
        "severity": "warning",
    }
    return row | changes


def make_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. `schema` is a DDL string or the name of an input table."""
    columns = schemas.types(schemas.INPUTS.get(schema, schema))
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}
    )
    return pa.Table.from_pylist(list(rows), arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def events(spark: SparkSession, *readings: dict) -> DataFrame:
    return telemetry.clean(make_df(spark, "telemetry_raw", readings))


def claims(spark: SparkSession, *raw_claims: dict) -> DataFrame:
    return expenses.get_latest_claims(make_df(spark, "expense_raw", raw_claims))


def write_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table in schemas.INPUTS:
        pq.write_table(
            make_arrow_table(table, rows.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)


def write_stream_file(folder: Path, schema: str, rows: Iterable[dict]) -> None:
    """Write a new Parquet file to a streaming source folder."""
    folder.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(schema, rows), folder / f"part-{next(_id_counter)}.parquet"
    )
