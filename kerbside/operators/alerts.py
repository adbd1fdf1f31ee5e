"""Evaluate table-driven alert rules against scraped metric samples.

An alert is keyed by site, rule and label set. It is pending from the first breach, fires once the
breach has lasted the rule's hold time, and resets after a healthy sample or a missed scrape.
"""

import operator
from collections.abc import Callable, Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    isnotnull,
    lag,
    lead,
    max_by,
    struct,
    try_divide,
    unix_micros,
    when,
    xxhash64,
)

from kerbside.functions import times
from kerbside.operators.rows import union_all
from kerbside.operators.sequences import with_run_start

ALERT_KEY = ["site", "rule_name", "label_set"]
_SCRAPE_COLUMNS = ["sampled_at", "observed", "breached"]
INACTIVE = "inactive"
PENDING = "pending"
FIRING = "firing"

# The scrape interval is five seconds; a gap longer than this indicates a missed scrape.
MAX_SCRAPE_GAP = timedelta(seconds=8)
SLICE_LENGTH = timedelta(minutes=30)

COMPARATORS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
    "!=": operator.ne,
}

# A plain rule evaluates one metric. The other rule kinds combine the sums of two metrics.
PLAIN = "plain"
COMBINATIONS = {
    "percent": lambda numerator, denominator: try_divide(100 * numerator, denominator),
    "difference": operator.sub,
}


def _dispatch_by_column(selector: str, handlers: dict, *args: Column) -> Column:
    """Apply the handler named in the `selector` column, returning null for unknown names."""
    cases = [
        when(expr(f"{selector} = '{name}'"), f(*args)) for name, f in handlers.items()
    ]
    return coalesce(*cases)


def filter_required_samples(rules: DataFrame, samples: DataFrame) -> DataFrame:
    """Keep only samples of metrics referenced by at least one rule."""
    metrics = rules.select(explode(array("metric", "other_metric")).alias("metric"))
    return samples.join(metrics, "metric", "left_semi")


def _join_matching_rules(rules: DataFrame, samples: DataFrame) -> DataFrame:
    predicate = (
        "NOT isnan(sample_value) AND label_set = coalesce(label_filter, label_set)"
    )
    return samples.join(rules, "metric").filter(predicate)


def _plain_values(samples: DataFrame, rules: DataFrame) -> DataFrame:
    matched = _join_matching_rules(rules.filter(col("rule_kind") == PLAIN), samples)
    # Adding zero normalizes -0.0 to 0.0.
    return matched.selectExpr(*ALERT_KEY, "sampled_at", "sample_value + 0 AS observed")


def _combined_values(samples: DataFrame, rules: DataFrame) -> DataFrame:
    operands = rules.filter(col("rule_kind").isin(*COMBINATIONS)).selectExpr(
        "rule_name",
        "rule_kind",
        "label_filter",
        "posexplode(array(metric, other_metric)) AS (operand, metric)",
    )
    sums = [
        expr(f"sum(if(operand = {operand}, sample_value, NULL))") for operand in (0, 1)
    ]
    return (
        _join_matching_rules(operands, samples)
        .selectExpr(*ALERT_KEY, "rule_kind", "operand", "sampled_at", "sample_value")
        .distinct()
        .groupBy("site", "rule_name", "rule_kind", "sampled_at")
        .agg(_dispatch_by_column("rule_kind", COMBINATIONS, *sums).alias("observed"))
        .filter("observed IS NOT NULL AND NOT isnan(observed)")
        .selectExpr("site", "rule_name", "'' AS label_set", "sampled_at", "observed")
    )


def evaluate_conditions(
    samples: DataFrame, rules: DataFrame, keep_repeats: bool = False
) -> DataFrame:
    """Return each alert's `observed` value per scrape and whether it `breached` the threshold.

    Plain rules are evaluated per label set; the other kinds sum over all label sets. Samples are
    deduplicated and NaN is treated as missing. `keep_repeats` skips deduplication for plain rules,
    which saves a shuffle if the caller deduplicates as part of its own shuffle.
    """
    plain = _plain_values(samples, rules)
    breached = _dispatch_by_column(
        "comparator", COMPARATORS, col("observed"), col("threshold")
    )
    return (
        union_all(
            [
                plain if keep_repeats else plain.distinct(),
                _combined_values(samples, rules),
            ]
        )
        .join(rules, "rule_name")
        .select(
            *ALERT_KEY,
            "sampled_at",
            "observed",
            breached.eqNullSafe(True).alias("breached"),
        )
    )


def find_breaches(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the breached rows of `evaluate_conditions` with each rule's threshold and severity."""
    rule_metadata = rules.select("rule_name", "comparator", "threshold", "severity")
    return (
        evaluate_conditions(samples, rules)
        .filter("breached")
        .drop("breached")
        .join(rule_metadata, "rule_name")
    )


def find_unevaluated_rules(
    rules: DataFrame, missing_metrics: Collection[str]
) -> DataFrame:
    """Return the rules that cannot be evaluated because they depend on a missing metric."""
    uses_missing_metric = col("metric").isin(list(missing_metrics)) | (
        col("other_metric").isin(list(missing_metrics))
        & col("rule_kind").isin(*COMBINATIONS)
    )
    return rules.filter(uses_missing_metric).selectExpr(
        "rule_name", "'' AS label_set", "comparator", "threshold", "severity"
    )


def _scrapes_to_checks(scrapes: DataFrame) -> DataFrame:
    return scrapes.selectExpr("*", "sampled_at AS since")


def _group_by_slice(scrapes: DataFrame, slice_length: timedelta) -> DataFrame:
    """Collect `evaluate_conditions` rows into one `scrapes` set per alert and time `slice`.

    Like `distinct`, this deduplicates before the shuffle, but ordered processing of a slice needs no
    second shuffle. Set size is bounded by the scrapes per slice, regardless of batch size.
    """
    slice_key = times.period_number("sampled_at", slice_length).alias("slice")
    distinct_scrapes = collect_set(struct(*_SCRAPE_COLUMNS)).alias("scrapes")
    return scrapes.groupBy(*ALERT_KEY, slice_key).agg(distinct_scrapes)


def _run_boundaries(scrapes: DataFrame, max_gap: timedelta) -> DataFrame:
    """Keep the first and last row of each run of breached or healthy scrapes within a `slice`.

    Interior rows affect neither the latest state nor whether a run fired. The first row represents
    them, with `until` set to the timestamp of the last row.
    """
    partition_cols = [*ALERT_KEY, "slice"]
    # Leading with a hash lets the sort resolve most comparisons on the first key.
    window = Window.partitionBy(xxhash64(*partition_cols), *partition_cols).orderBy(
        *_SCRAPE_COLUMNS
    )
    breached = col("breached")
    sampled_at = col("sampled_at")

    def is_same_run(offset_fn: Callable[[Column], Column]) -> Column:
        gap = F.abs(
            unix_micros(offset_fn(sampled_at).over(window)) - unix_micros(sampled_at)
        )
        has_same_status = offset_fn(breached).over(window).eqNullSafe(breached)
        return has_same_status & (~breached | (gap <= times.to_micros(max_gap)))

    return (
        scrapes.withColumns({"follows": is_same_run(lag), "goes_on": is_same_run(lead)})
        .filter("NOT (follows AND goes_on)")
        .withColumn(
            "until",
            when(col("goes_on"), lead(sampled_at).over(window)).otherwise(sampled_at),
        )
        .select(*ALERT_KEY, *_SCRAPE_COLUMNS, "until")
    )


def _with_states(
    checks: DataFrame,
    rules: DataFrame,
    max_gap: timedelta,
    slice_length: timedelta,
    end_col: str = "sampled_at",
) -> DataFrame:
    """Add `active_since`, `alert_state` and `run_start`, using `since` as a new run's start time.

    `end_col` names the timestamp up to which a breach is known to last. The healthy sample that
    resolves a run keeps that run's `run_start`.
    """
    slice_key = times.period_number("sampled_at", slice_length)
    breached = col("breached")
    sampled_at = col("sampled_at")
    expires_at = when(breached, times.shift_timestamp(end_col, max_gap)).otherwise(
        sampled_at
    )
    runs = with_run_start(
        checks.withColumn("reach", expires_at),
        ALERT_KEY,
        "sampled_at",
        slice_key,
        "reach",
        "since",
    )
    hold_elapsed = times.elapsed("run_start", "sampled_at", times.SECOND) >= col(
        "hold_seconds"
    )
    rule_metadata = rules.select("rule_name", "hold_seconds", "severity")
    return runs.join(rule_metadata, "rule_name").withColumns(
        {
            "active_since": when(breached, col("run_start")),
            "alert_state": when(~breached, INACTIVE)
            .when(hold_elapsed, FIRING)
            .otherwise(PENDING),
        }
    )


def evaluate(
    samples: DataFrame,
    rules: DataFrame,
    max_gap: timedelta = MAX_SCRAPE_GAP,
    slice_length: timedelta = SLICE_LENGTH,
) -> DataFrame:
    """Return the state of every alert at every scrape: inactive, pending or firing."""
    checks = _scrapes_to_checks(evaluate_conditions(samples, rules))
    return _with_states(checks, rules, max_gap, slice_length).select(
        *ALERT_KEY, "sampled_at", "observed", "severity", "active_since", "alert_state"
    )


def find_firing_episodes(
    samples: DataFrame,
    rules: DataFrame,
    max_gap: timedelta = MAX_SCRAPE_GAP,
    slice_length: timedelta = SLICE_LENGTH,
) -> DataFrame:
    """Return one row per run of breaches that fired.

    `resolved_at` is null unless a healthy sample followed within `max_gap`.
    """
    is_firing = f"alert_state = '{FIRING}'"
    is_resolved = "NOT breached AND run_start < sampled_at"
    start_sql, end_sql = (
        f"{agg_fn}(if({is_firing}, sampled_at, NULL))" for agg_fn in ("min", "max")
    )
    return (
        _with_states(
            _scrapes_to_checks(evaluate_conditions(samples, rules)),
            rules,
            max_gap,
            slice_length,
        )
        .filter(f"({is_firing}) OR ({is_resolved})")
        .groupBy(*ALERT_KEY, col("run_start").alias("active_since"), "severity")
        .agg(
            expr(start_sql).alias("fired_at"),
            expr(end_sql).alias("last_firing_at"),
            times.elapsed(start_sql, end_sql, times.SECOND).alias("firing_seconds"),
            expr(f"max(if({is_resolved}, sampled_at, NULL))").alias("resolved_at"),
        )
        .filter(isnotnull("fired_at"))
    )


def update_states(
    states: DataFrame,
    samples: DataFrame,
    rules: DataFrame,
    max_gap: timedelta = MAX_SCRAPE_GAP,
    slice_length: timedelta = SLICE_LENGTH,
) -> DataFrame:
    """Update alert states with new samples, dropping alerts whose rules no longer exist.

    Each stored state is evaluated as an extra check that retains its run's start time, so hold
    times carry over. Samples at or before `last_sampled_at` are ignored, making replays idempotent.
    """
    new_scrapes = (
        _group_by_slice(
            evaluate_conditions(samples, rules, keep_repeats=True), slice_length
        )
        .join(states.select(*ALERT_KEY, "last_sampled_at"), ALERT_KEY, "left")
        .select(*ALERT_KEY, "slice", "last_sampled_at", inline("scrapes"))
        .filter("last_sampled_at IS NULL OR sampled_at > last_sampled_at")
        .drop("last_sampled_at")
    )
    is_firing = f"alert_state = '{FIRING}'"
    previous_checks = states.selectExpr(
        *ALERT_KEY,
        "last_sampled_at AS sampled_at",
        "observed",
        "active_since IS NOT NULL AS breached",
        "coalesce(active_since, last_sampled_at) AS since",
        "last_sampled_at AS until",
        f"{is_firing} AS was_firing",
        # A run that is already firing is counted again below; subtract it to avoid double counting.
        f"times_fired - bigint({is_firing}) AS fired_before",
    )
    new_checks = _scrapes_to_checks(_run_boundaries(new_scrapes, max_gap))
    checks = _with_states(
        union_all([previous_checks, new_checks]), rules, max_gap, slice_length, "until"
    )
    non_firing_state = f"if(active_since IS NULL, '{INACTIVE}', '{PENDING}')"
    return (
        checks.groupBy(*ALERT_KEY)
        .agg(
            F.max("sampled_at").alias("last_sampled_at"),
            *[
                max_by(name, "sampled_at").alias(name)
                for name in ("observed", "active_since")
            ],
            expr(f"max_by({is_firing}, sampled_at) AS is_firing"),
            expr(
                f"count(DISTINCT if({is_firing} OR was_firing, active_since, NULL)) AS fired"
            ),
            F.max("fired_before").alias("fired_before"),
        )
        .selectExpr(
            *ALERT_KEY,
            "last_sampled_at",
            "observed",
            "active_since",
            f"if(is_firing, '{FIRING}', {non_firing_state}) AS alert_state",
            "zeroifnull(fired_before) + fired AS times_fired",
        )
    )


def active(states: DataFrame) -> DataFrame:
    """Return the alerts that were pending or firing at their site's latest scrape."""
    latest_scrapes = states.groupBy("site").agg(
        F.max("last_sampled_at").alias("last_sampled_at")
    )
    alerting = states.filter(col("alert_state") != INACTIVE)
    return alerting.join(
        latest_scrapes, ["site", "last_sampled_at"], "left_semi"
    ).select(*states.columns)
