"""Reports on reconciled vehicle-days, either freshly computed or read from the profitability table.

The input has one row per vehicle and day, so per-vehicle windows are bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from kerbside import schemas
from kerbside.domain import AT_RISK, PROFITABILITY_STATUSES, SERVICE_OK, UNPROFITABLE
from kerbside.functions import money
from kerbside.operators.expenses import needs_service
from kerbside.operators.profitability import PROFITABILITY_COLUMNS, VEHICLE_DAY_KEY
from kerbside.operators.sequences import with_rank

DEFAULT_LISTING_ROWS = 25
MAX_LISTING_ROWS = 100

# Sort by unrounded profit, least profitable first.
REPORT_ORDER = ("profit", "vehicle_id")

METRIC_COLUMNS = [
    name
    for name, data_type in schemas.types(schemas.PROFITABILITY).items()
    if data_type == "double"
]


def has_status(status: str) -> Column:
    return col("profitability_status") == status


def status_counts() -> list[Column]:
    """Return count aggregates aliased as profitable, at_risk and unprofitable."""
    return [count_if(has_status(s)).alias(s.lower()) for s in PROFITABILITY_STATUSES]


def collect_vehicles_by_profit(status: str) -> Column:
    """Return an aggregate collecting vehicle IDs with the given status, least profitable first."""
    vehicles = collect_list(when(has_status(status), struct(*REPORT_ORDER)))
    return sort_array(vehicles)["vehicle_id"]


def _sum_amounts(*names: str) -> list[Column]:
    return [money.total(name).alias(name) for name in names]


def round_metrics(vehicle_days: DataFrame) -> DataFrame:
    """Round metric columns to two decimal places without recomputing the status."""
    return vehicle_days.withColumns(
        {name: money.round_to_cents(name) for name in METRIC_COLUMNS}
    )


def get_latest_rows(df: DataFrame, date_column: str, limit: int) -> DataFrame:
    """Return the first `limit` rows ordered by `date_column` descending, then by vehicle ID."""
    if not 1 <= limit <= MAX_LISTING_ROWS:
        raise ValueError(f"the limit must be from 1 to {MAX_LISTING_ROWS}, not {limit}")
    return df.orderBy(desc(date_column), "vehicle_id").limit(limit)


def build_listing(
    vehicle_days: DataFrame, limit: int = DEFAULT_LISTING_ROWS
) -> DataFrame:
    """Return the latest rows with a 1-based row number in `seq_no`."""
    row_number = F.row_number().over(Window.orderBy(desc("report_date"), "vehicle_id"))
    page = get_latest_rows(vehicle_days, "report_date", limit)
    return page.select(row_number.alias("seq_no"), *PROFITABILITY_COLUMNS)


def build_attention_list(vehicle_days: DataFrame) -> DataFrame:
    """Return vehicle-days that are flagged for service, at risk or unprofitable."""
    is_flagged = col("service_flag") != SERVICE_OK
    return vehicle_days.filter(
        is_flagged | col("profitability_status").isin(AT_RISK, UNPROFITABLE)
    ).select(
        *VEHICLE_DAY_KEY,
        "service_flag",
        "profitability_status",
        "profit",
        "profit_margin",
    )


def build_consolidated_report(vehicle_days: DataFrame) -> DataFrame:
    """Build one row per day with totals, status counts, and unprofitable and at-risk vehicles.

    Amounts are rounded before summing, so totals match `build_report_detail` to the cent. Both
    vehicle lists are arrays in a single row, sorted by ascending profit. If the fleet is too large
    for that, `build_report_detail` provides the same data as separate rows.
    """
    counts = [count_if(has_status(status)) for status in PROFITABILITY_STATUSES]
    return (
        vehicle_days.withColumns(
            {
                name: money.round_to_cents(name)
                for name in ("earnings", "operating_cost")
            }
        )
        .groupBy("report_date")
        .agg(
            count("*").alias("vehicles"),
            money.total("earnings").alias("fleet_earnings"),
            money.total("operating_cost").alias("fleet_operating_cost"),
            array(*counts).alias("counts"),
            collect_vehicles_by_profit(UNPROFITABLE).alias("unprofitable_vehicles"),
            collect_vehicles_by_profit(AT_RISK).alias("at_risk_vehicles"),
        )
        .select(
            "report_date",
            "vehicles",
            "fleet_earnings",
            "fleet_operating_cost",
            money.subtract("fleet_earnings", "fleet_operating_cost").alias(
                "fleet_profit"
            ),
            map_from_arrays(lit(list(PROFITABILITY_STATUSES)), "counts").alias(
                "status_counts"
            ),
            "unprofitable_vehicles",
            "at_risk_vehicles",
        )
    )


def build_report_detail(vehicle_days: DataFrame) -> DataFrame:
    """Build the per-vehicle detail rows of the consolidated report, rounded to cents."""
    return round_metrics(vehicle_days).select(*schemas.names(schemas.REPORT_DETAIL))


def compute_daily_totals(vehicle_days: DataFrame) -> DataFrame:
    """Compute daily fleet totals, including the number of losses caused solely by maintenance."""
    covers_fuel_cost = col("earnings") >= col("fuel_cost")
    totals = vehicle_days.groupBy("report_date").agg(
        count("*").alias("vehicles"),
        *_sum_amounts("earnings", "operating_cost", "profit"),
        *status_counts(),
        count_if(needs_service()).alias("service_required"),
        count_if(has_status(UNPROFITABLE) & covers_fuel_cost).alias(
            "lost_to_maintenance"
        ),
    )
    return totals.withColumn("fleet_loss", col("profit") < 0)


def compute_vehicle_totals(vehicle_days: DataFrame) -> DataFrame:
    """Aggregate each vehicle's metrics across all days."""
    totals = vehicle_days.groupBy("vehicle_id").agg(
        count("*").alias("days"),
        count_if(has_status(UNPROFITABLE)).alias("unprofitable_days"),
        count_if(needs_service()).alias("service_days"),
        *_sum_amounts("earnings", "fuel_cost", "maintenance_cost", "profit"),
        *_sum_amounts("operating_cost", "distance_covered"),
    )
    return (
        totals.withColumn("profit_margin", money.percent("profit", "earnings"))
        .withColumn("cost_per_km", try_divide("operating_cost", "distance_covered"))
        .drop("operating_cost", "distance_covered")
    )


def build_scorecard(totals: DataFrame) -> DataFrame:
    """Rank the output of `compute_vehicle_totals` by ascending profit. Ties share a rank."""
    return with_rank(totals, "profit", "profit_rank")


def find_losing_streaks(vehicle_days: DataFrame, min_days: int = 2) -> DataFrame:
    """Find runs of consecutive calendar days on which a vehicle was unprofitable."""
    latest_date = vehicle_days.agg(F.max("report_date")).scalar()
    row_number = F.row_number().over(
        Window.partitionBy("vehicle_id").orderBy("report_date")
    )
    return (
        vehicle_days.filter(has_status(UNPROFITABLE))
        .withColumn("streak", unix_date("report_date") - row_number)
        .groupBy("vehicle_id", "streak")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            count("*").alias("days"),
            (-money.total("profit")).alias("loss"),
            *_sum_amounts("maintenance_cost"),
        )
        .filter(col("days") >= min_days)
        .drop("streak")
        .withColumn("ongoing", col("last_date") == latest_date)
    )


def compute_weekly_trend(vehicle_days: DataFrame) -> DataFrame:
    """Compare each vehicle's rolling 7-day profit to the prior week, flagging when it turns negative."""
    window_spec = "PARTITION BY vehicle_id ORDER BY unix_date(report_date)"
    week = f"OVER ({window_spec} RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    prior_week = f"OVER ({window_spec} RANGE BETWEEN 13 PRECEDING AND 7 PRECEDING)"
    prior_profit = when(
        expr(f"count(*) {prior_week} > 0"), money.total("profit", prior_week)
    )
    turned_unprofitable = (col("week_profit") < 0) & (col("prior_week_profit") >= 0)
    return vehicle_days.select(
        *VEHICLE_DAY_KEY,
        expr(f"count(*) {week}").alias("week_days"),
        money.total("profit", week).alias("week_profit"),
        prior_profit.alias("prior_week_profit"),
    ).withColumn("turning_unprofitable", turned_unprofitable.eqNullSafe(True))
