"""Downsample scraped metric series for dashboards. Duplicate samples are counted once."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnan, max_by, when

from kerbside.functions import times
from kerbside.functions.numbers import is_finite
from kerbside.operators.sequences import sum_consecutive_pairs

REQUEST_COUNTER = "api_requests_total"
RATE_WINDOW = timedelta(minutes=5)


def aggregate_per_minute(samples: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean and latest value per series and minute, ignoring NaN."""
    value = col("sample_value")
    minute_start = times.period_start("sampled_at", times.MINUTE).alias("minute_start")
    return (
        samples.filter(~isnan(value))
        .distinct()
        .groupBy("site", "metric", "label_set", minute_start)
        .agg(
            count("*").alias("samples"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(when(is_finite("sample_value"), value)).alias("mean_value"),
            max_by(value, "sampled_at").alias("latest_value"),
        )
    )


def compute_counter_rates(
    samples: DataFrame, counter: str = REQUEST_COUNTER, window: timedelta = RATE_WINDOW
) -> DataFrame:
    """Compute a counter's increase and per-second rate for each series and window.

    A decrease means a restart reset the counter, so the whole new value counts as the increase.
    """
    series_keys = ["site", "label_set"]
    counter_samples = (
        samples.filter((col("metric") == counter) & is_finite("sample_value"))
        .select(*series_keys, "sampled_at", "sample_value")
        .distinct()
    )
    window_number = times.period_number("sampled_at", window)
    previous_value = col("previous.sample_value")
    value = col("current.sample_value")
    measures = {
        "increase": when(value < previous_value, value).otherwise(
            value - previous_value
        ),
        "resets": (value < previous_value).cast("bigint"),
    }
    return sum_consecutive_pairs(
        counter_samples, series_keys, ["sampled_at"], window_number, measures
    ).select(
        *series_keys,
        times.period_start("last.sampled_at", window).alias("window_start"),
        "increase",
        "resets",
        (col("increase") / window.total_seconds()).alias("per_second"),
    )
