"""Traffic, error and latency metrics for the serving API, derived from its request log."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    when,
)

from kerbside.functions import times
from kerbside.functions.numbers import is_finite_non_negative, percentiles
from kerbside.operators import logs
from kerbside.operators.series import RATE_WINDOW

SLOW_REQUEST_MS = 2000
P95_TARGET_MS = 1000

# Upper bounds of the latency histogram buckets in seconds, formatted as in the `le` label.
LATENCY_BOUNDS = (
    "0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0 +Inf".split()
)


def parse_requests(lines: DataFrame) -> DataFrame:
    """Parse HTTP request logs. `duration_ms` is null unless it is a finite, nonnegative number."""
    records = logs.parse_event_records(
        lines,
        ["http_request"],
        method=logs.TEXT,
        path=logs.TEXT,
        status=logs.INTEGER,
        duration_ms=logs.NUMBER,
    )
    return records.select(
        "site",
        "ts",
        "method",
        "path",
        col("status").try_cast("int").alias("status"),
        when(is_finite_non_negative("duration_ms"), col("duration_ms")).alias(
            "duration_ms"
        ),
    ).dropna(subset=["method", "path", "status"])


def _filter_with_duration(requests: DataFrame) -> DataFrame:
    return requests.filter(isnotnull("duration_ms"))


def summarize_requests(requests: DataFrame) -> DataFrame:
    """Aggregate request counts, slow request counts and durations by method, path and status."""
    return requests.groupBy("method", "path", "status").agg(
        count("*").alias("requests"),
        count_if(col("duration_ms") > SLOW_REQUEST_MS).alias("slow_requests"),
        avg("duration_ms").alias("mean_ms"),
        F.max("duration_ms").alias("max_ms"),
    )


def compute_error_rates(requests: DataFrame) -> DataFrame:
    """Compute request rate and server error percentage per site, path and five-minute window."""
    window_start = times.period_start("ts", RATE_WINDOW).alias("window_start")
    request_count = count("*")
    error_count = count_if(col("status") >= 500)
    return requests.groupBy("site", "path", window_start).agg(
        request_count.alias("requests"),
        error_count.alias("server_errors"),
        (request_count / RATE_WINDOW.total_seconds()).alias("requests_per_second"),
        (100 * error_count / request_count).alias("error_percent"),
    )


def compute_latency_histogram(requests: DataFrame) -> DataFrame:
    """Compute a cumulative latency histogram per method and path, with total count and duration."""
    bounds_ms = {bound: Decimal(bound) * 1000 for bound in LATENCY_BOUNDS}
    buckets = ", ".join(
        f"struct('{bound}' AS le, count_if(duration_ms <= double('{ms}')) AS requests)"
        for bound, ms in bounds_ms.items()
    )
    return (
        _filter_with_duration(requests)
        .groupBy("method", "path")
        .agg(
            expr(f"array({buckets})").alias("buckets"),
            count("*").alias("total_requests"),
            (F.sum("duration_ms") / 1000).alias("total_seconds"),
        )
        .select("method", "path", inline("buckets"), "total_requests", "total_seconds")
    )


def compute_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Compute median, P95 and P99 latency per path, and flag paths whose P95 exceeds the target."""
    return (
        _filter_with_duration(requests)
        .groupBy("path")
        .agg(
            count("*").alias("requests"), *percentiles("duration_ms", "ms", 50, 95, 99)
        )
        .withColumn("over_target", col("p95_ms") > P95_TARGET_MS)
    )
