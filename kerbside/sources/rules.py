"""Alert rules and message templates, from built-in defaults or deployment-specific tables."""

from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from kerbside import schemas
from kerbside.domain import IDLE_ALERT_MINUTES, UNPROFITABLE
from kerbside.files import Folder
from kerbside.operators.alerts import PLAIN
from kerbside.operators.rows import create_literal_df

MAX_BROADCAST_BYTES = 1024 * 1024

_SCHEMA = schemas.INPUTS["alert_rules"]


class Rule(NamedTuple):
    """A row of the alert rules table. See `operators.alerts` for what each rule kind computes."""

    rule_name: str
    severity: str
    metric: str
    comparator: str
    threshold: float
    hold_seconds: int
    label_filter: str | None = None
    rule_kind: str = PLAIN
    other_metric: str | None = None


# Default alerts, ordered by category: availability, data freshness, then business metrics.
DEFAULT_RULES = (
    Rule("api_unhealthy", "critical", "api_health_status", "==", 0, 15),
    Rule("store_unreachable", "critical", "api_database_status", "==", 0, 15),
    Rule(
        "api_unreachable", "critical", "up", "==", 0, 15, label_filter="job=fleet-api"
    ),
    Rule(
        "stale_telemetry", "critical", "telemetry_last_event_age_seconds", ">", 60, 30
    ),
    Rule("stale_report", "warning", "profitability_last_run_age_seconds", ">", 900, 60),
    Rule(
        "long_idle_vehicle",
        "warning",
        "vehicle_idle_minutes",
        ">",
        IDLE_ALERT_MINUTES,
        10,
    ),
    Rule(
        "high_idle_share",
        "warning",
        rule_kind="percent",
        metric="fleet_idle_vehicles",
        other_metric="fleet_active_vehicles",
        comparator=">",
        threshold=60,
        hold_seconds=60,
    ),
    Rule(
        "many_unprofitable",
        "warning",
        metric="vehicles_by_profitability_status",
        label_filter=f"status={UNPROFITABLE}",
        comparator=">=",
        threshold=5,
        hold_seconds=10,
    ),
    Rule(
        "fleet_loss",
        "critical",
        rule_kind="difference",
        metric="fleet_daily_earnings",
        other_metric="fleet_daily_operating_cost",
        comparator="<",
        threshold=0,
        hold_seconds=10,
    ),
)

# Maps each default rule to (summary template, description template, decimal places of the value).
DEFAULT_TEMPLATES = {
    "api_unhealthy": (
        "API health check failed",
        "The API reports that it is not healthy.",
        0,
    ),
    "store_unreachable": (
        "API database unavailable",
        "The API cannot reach its tables.",
        0,
    ),
    "api_unreachable": (
        "API scrape target is down",
        "The API does not answer scrapes.",
        0,
    ),
    "stale_telemetry": (
        "No telemetry received for over 1 minute",
        "The newest event was stored {value_text} s ago. Check the producer, broker and streams.",
        0,
    ),
    "stale_report": (
        "Daily profitability reconciliation is stale",
        "A day was last reconciled {value_text} s ago. Check the daily close.",
        0,
    ),
    "long_idle_vehicle": (
        "Vehicle {vehicle_id} idle for too long",
        "{vehicle_id} has had no work for {value_text} minutes, and is waiting in {zone}.",
        0,
    ),
    "high_idle_share": (
        "More than 60% of the fleet is idle",
        "{value_text}% of the active vehicles are waiting for work.",
        0,
    ),
    "many_unprofitable": (
        "{value_text} vehicles unprofitable on the latest day",
        "They cost more than they earned. The daily report names them.",
        0,
    ),
    "fleet_loss": (
        "Fleet made a loss on the latest reconciled day",
        "Earnings less operating costs came to {value_text}.",
        2,
    ),
}


def build_default_rules(spark: SparkSession) -> DataFrame:
    rows = map(attrgetter(*schemas.names(_SCHEMA)), DEFAULT_RULES)
    return broadcast(create_literal_df(spark, rows, _SCHEMA))


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read alert rules from a Parquet table."""
    return _broadcast_if_small(spark.read.schema(_SCHEMA).parquet(path), path)


def load_alert_templates(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Load the default templates, or a JSON Lines file with one `schemas.ALERT_TEXT` per rule."""
    if path:
        return _broadcast_if_small(
            spark.read.json(path, schemas.ALERT_TEXT, mode="FAILFAST"), path
        )
    rows = [(rule, *template) for rule, template in DEFAULT_TEMPLATES.items()]
    return broadcast(create_literal_df(spark, rows, schemas.ALERT_TEXT))


def _broadcast_if_small(df: DataFrame, path: str) -> DataFrame:
    """Add a broadcast hint if the files at `path` total at most `MAX_BROADCAST_BYTES`."""
    is_small = Folder(df.sparkSession, path).size() <= MAX_BROADCAST_BYTES
    return broadcast(df) if is_small else df
