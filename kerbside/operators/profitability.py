"""Reconcile each vehicle's daily earnings against its expense claims."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from kerbside import schemas
from kerbside.domain import (
    AT_RISK,
    AT_RISK_MARGIN,
    PROFITABLE,
    SERVICE_OK,
    SERVICE_REQUIRED,
    UNKNOWN,
    UNPROFITABLE,
)
from kerbside.functions import money
from kerbside.operators import expenses, trips
from kerbside.operators.rows import last_per_key, with_computed

VEHICLE_DAY_KEY = ["vehicle_id", "report_date"]
PROFITABILITY_COLUMNS = tuple(schemas.names(schemas.PROFITABILITY))


def _with_report_date(claims: DataFrame) -> DataFrame:
    return claims.withColumnRenamed("expense_date", "report_date")


def reconcile(events: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute profit, margin and status for each current claim using `compute_profitability`."""
    return compute_profitability(trips.compute_daily_revenue(events), claims)


def compute_profitability(revenue: DataFrame, claims: DataFrame) -> DataFrame:
    """Join current claims to revenue by vehicle and day, and compute profit, margin and status.

    This is a left join from claims, so revenue without a claim is dropped. A day without earnings
    has a null margin, so it is classified as profitable if it also has no costs.
    """
    service_flag = when(expenses.needs_service(), SERVICE_REQUIRED).otherwise(
        SERVICE_OK
    )
    status = f"""
        CASE WHEN profit < 0 THEN '{UNPROFITABLE}'
             WHEN profit_margin < {AT_RISK_MARGIN} THEN '{AT_RISK}'
             ELSE '{PROFITABLE}' END"""
    input_columns = {
        "earnings": zeroifnull("earnings"),
        "operating_cost": expenses.operating_cost(),
        "service_flag": service_flag,
    }
    vehicle_days = _with_report_date(claims).join(revenue, VEHICLE_DAY_KEY, "left")
    profit = money.subtract("earnings", "operating_cost")
    return (
        with_computed(vehicle_days.withColumns(input_columns), "profit", profit)
        .withColumn("profit_margin", money.percent("profit", "earnings"))
        .withColumn("profitability_status", expr(status))
        .selectExpr(*PROFITABILITY_COLUMNS)
    )


def find_changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Find vehicle-days that are new, or whose earnings, cost or service flag have changed."""

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *VEHICLE_DAY_KEY,
            struct("earnings", "operating_cost", "service_flag").alias(
                f"{prefix}_inputs"
            ),
            col("earnings").alias(f"{prefix}_earnings"),
            col("profit").alias(f"{prefix}_profit"),
            col("profitability_status").alias(f"{prefix}_status"),
        )

    output_fields = ("earnings", "profit", "status")
    return (
        select_with_prefix(new, "new")
        .join(select_with_prefix(old, "old"), VEHICLE_DAY_KEY, "left")
        .filter(~col("new_inputs").eqNullSafe(col("old_inputs")))
        .select(
            *VEHICLE_DAY_KEY,
            when(isnull("old_inputs"), "added")
            .otherwise("changed")
            .alias("change_kind"),
            *[
                f"{prefix}_{field}"
                for field in output_fields
                for prefix in ("old", "new")
            ],
        )
    )


def find_unreconciled(
    events: DataFrame, claims: DataFrame, roster: DataFrame
) -> DataFrame:
    """Find vehicle-days with trips but no claim, or with a claimed distance but no telemetry."""
    daily_claims = _with_report_date(claims).select(
        *VEHICLE_DAY_KEY,
        "distance_covered",
        expenses.operating_cost().alias("operating_cost"),
    )
    no_expense = isnull("operating_cost") & (col("trips") > 0)
    no_telemetry = isnull("trips") & (col("distance_covered") > 0)
    return (
        trips.compute_daily_activity(events)
        .join(daily_claims, VEHICLE_DAY_KEY, "full")
        .filter(no_expense | no_telemetry)
        .join(
            roster.select("vehicle_id", lit(True).alias("listed")), "vehicle_id", "left"
        )
        .select(
            *VEHICLE_DAY_KEY,
            when(no_expense, "no_expense").otherwise("no_telemetry").alias("issue"),
            "earnings",
            "operating_cost",
            isnotnull("listed").alias("in_roster"),
        )
    )


def compute_zone_profit(events: DataFrame, claims: DataFrame) -> DataFrame:
    """Compute daily profit by zone and time of day.

    Each vehicle-day's cost is allocated across zones and times of day in proportion to its fares.
    The cost of a day without earnings is allocated to the "unknown" zone and time of day.
    """
    dimensions = ["zone", "time_of_day"]
    fare_events = trips.filter_trip_events(events.filter(col("fare") > 0)).select(
        "vehicle_id", trips.report_date(), "trip_id", *trips.FARE_ORDER, *dimensions
    )
    zone_earnings = (
        last_per_key(fare_events, [*VEHICLE_DAY_KEY, "trip_id"], trips.FARE_ORDER)
        .groupBy(*VEHICLE_DAY_KEY, *dimensions)
        .agg(money.total("fare").alias("earnings"))
    )
    # After aggregation, each window partition has at most one row per zone and time of day.
    share = col("earnings") / F.sum("earnings").over(
        Window.partitionBy(*VEHICLE_DAY_KEY)
    )
    return (
        _with_report_date(claims)
        .select(*VEHICLE_DAY_KEY, expenses.operating_cost().alias("operating_cost"))
        .join(zone_earnings, VEHICLE_DAY_KEY, "left")
        .withColumn("operating_cost", col("operating_cost") * coalesce(share, lit(1.0)))
        .fillna(UNKNOWN, dimensions)
        .groupBy("report_date", *dimensions)
        .agg(
            *[money.total(name).alias(name) for name in ("earnings", "operating_cost")]
        )
        .withColumn("profit", money.subtract("earnings", "operating_cost"))
    )
