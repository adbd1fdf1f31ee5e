"""Streams that maintain one current-state row per vehicle or alert.

Every tracker and metric series reports in nearly every batch, so the state table is about the size
of a batch and most of its rows change. Each batch is merged with the table, which is then
overwritten and serves as the stream's state store. The merge is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.domain import IDLE_ALERT_MINUTES
from kerbside.operators import alerts, vehicles
from kerbside.operators.rows import union_all
from kerbside.streaming.ingest import parse_events
from kerbside.streaming.runner import Batch, Stream
from kerbside.warehouse import Warehouse


def vehicle_state_stream(
    messages: DataFrame,
    warehouse: Warehouse,
    threshold_minutes: float = IDLE_ALERT_MINUTES,
) -> Stream:
    """Maintain each vehicle's state, idle time and idle alert. Late events are never dropped."""
    vehicles.check_idle_threshold(threshold_minutes)
    table = warehouse.vehicle_state
    exceeds_threshold = col("idle_minutes") > threshold_minutes

    def process_batch(batch: Batch) -> None:
        merged = vehicles.merge_states(
            union_all([table.read(), vehicles.compute_last_seen(batch.rows)])
        )
        batch.replace(table, merged.withColumn("idle_too_long", exceeds_threshold))

    return Stream("vehicle_state", parse_events(messages), process_batch)


def current_vehicles(warehouse: Warehouse) -> DataFrame:
    """Return the stored state of every vehicle as of the last completed batch."""
    return warehouse.vehicle_state.read().drop("message_id")


def alert_state_stream(
    samples: DataFrame, warehouse: Warehouse, rules: DataFrame
) -> Stream:
    """Maintain each alert's state and elapsed hold time. Samples must arrive in time order."""
    table = warehouse.alert_state

    def process_batch(batch: Batch) -> None:
        batch.replace(table, alerts.update_states(table.read(), batch.rows, rules))

    return Stream("alert_state", samples, process_batch)
