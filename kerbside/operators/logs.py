"""Structured log records: one JSON object per line with ts, level, service, stage and event."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    nullif,
    struct,
    substring_index,
    when,
)

from kerbside.domain import UNKNOWN
from kerbside.functions import json_text, times
from kerbside.operators.rows import with_computed

LABELS = ("level", "service", "stage", "event")
RECORD_ORDER = ("ts", "line_id")

# In ascending order of severity. Unrecognized levels rank as INFO.
LEVELS = ("INFO", "WARNING", "ERROR")

# Field types that `parse_records` can extract. A type mismatch yields null.
TEXT = json_text.STRING
INTEGER = json_text.INTEGER
NUMBER = json_text.NUMBER

DEFAULT_SINCE = timedelta(minutes=5)
DEFAULT_TAIL = 40


def _prefilter_lines(lines: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Drop lines that cannot contain any of the plain-text keywords, before parsing.

    JSON can also encode a letter as a Unicode escape, so lines containing one are always kept.
    """
    text = col("line_text")
    may_match = text.contains("\\u")
    for keyword in keywords:
        may_match |= text.contains(keyword)
    return lines.filter(may_match)


def parse_records(lines: DataFrame, **fields: str) -> DataFrame:
    """Parse log lines into records with a timestamp, labels and the requested `fields`.

    Lines are skipped unless they are complete JSON objects with an event and a valid timestamp.
    """
    field_types = dict.fromkeys(("ts", *LABELS), json_text.ANY_TEXT) | fields
    record = col("record")
    parsed = with_computed(
        lines, "record", json_text.parse_object(_stripped_line(), field_types)
    )
    return (
        with_computed(parsed, "ts", times.parse_timestamp("record.ts"))
        .filter(isnotnull("ts") & record["event"].isNotNull())
        .select(
            *lines.columns,
            "ts",
            *[record[name].alias(name) for name in (*LABELS, *fields)],
        )
    )


def parse_event_records(
    lines: DataFrame, events: Sequence[str], /, **fields: str
) -> DataFrame:
    """Parse log lines with `parse_records`, keeping only the given events."""
    return parse_records(_prefilter_lines(lines, events), **fields).filter(
        col("event").isin(*events)
    )


def _stripped_line() -> Column:
    """Strip surrounding whitespace from the line. Trimming is slow, so it only runs if needed."""
    text = col("line_text")
    is_trimmed = text.startswith("{") & text.endswith("}")
    return when(is_trimmed, text).otherwise(btrim(text, lit(" \t\n\v\f\r")))


def _details() -> Column:
    return json_text.drop_fields(_stripped_line(), ("ts", *LABELS)).alias("details")


def parse(lines: DataFrame) -> DataFrame:
    """Parse all records, preserving their remaining fields as a JSON object in `details`."""
    return parse_records(lines).select(
        "line_id", "site", "log_source", "ts", *LABELS, _details()
    )


def build_timeline(
    lines: DataFrame,
    now: datetime,
    since: timedelta = DEFAULT_SINCE,
    level: str = LEVELS[0],
    service: str | None = None,
    stage: str | None = None,
    event: str | None = None,
    tail: int = DEFAULT_TAIL,
) -> DataFrame:
    """Return the last `tail` recent records at or above `level`, with `seq_no` oldest first."""
    if level not in LEVELS:
        raise ValueError(f"the level must be one of {', '.join(LEVELS)}, not {level!r}")
    if tail < 1:
        raise ValueError(f"the tail must be 1 or more, not {tail}")

    predicate = col("ts") >= times.shift_timestamp(lit(now), -since)
    if level != LEVELS[0]:
        included_levels = LEVELS[LEVELS.index(level) :]
        lines = _prefilter_lines(lines, included_levels)
        predicate &= col("level").isin(*included_levels)
    for label, value in {"service": service, "stage": stage, "event": event}.items():
        if value is not None:
            predicate &= col(label) == value

    latest = (
        parse_records(lines)
        .filter(predicate)
        .orderBy(*map(desc, RECORD_ORDER))
        .limit(tail)
    )
    row_number = F.row_number().over(Window.orderBy(*RECORD_ORDER))
    return latest.select(
        row_number.alias("seq_no"), "line_id", "site", "ts", *LABELS, _details()
    )


def summarize_errors(lines: DataFrame) -> DataFrame:
    """Aggregate warnings and errors by label: record and site counts, time range and last error."""
    included_levels = LEVELS[1:]
    filled_labels = {
        n: coalesce(nullif(n, lit("")), lit(UNKNOWN)) for n in ("service", "stage")
    }
    first_line = substring_index("error", "\n", 1).alias("error")
    return (
        parse_records(_prefilter_lines(lines, included_levels), error=TEXT)
        .filter(col("level").isin(*included_levels))
        .withColumns(filled_labels)
        .groupBy(*LABELS)
        .agg(
            count("*").alias("records"),
            count_distinct("site").alias("sites"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
            F.max(struct(*RECORD_ORDER, first_line))["error"].alias("last_error"),
        )
    )
