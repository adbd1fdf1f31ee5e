"""Central definitions of the output tables and folders, including their keys and partitioning."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64

from kerbside import schemas
from kerbside.files import Folder
from kerbside.functions import times
from kerbside.operators import trips
from kerbside.operators.expenses import CLAIM_KEY, CLAIM_ORDER
from kerbside.operators.profitability import VEHICLE_DAY_KEY
from kerbside.operators.rows import first_per_key, last_per_key
from kerbside.operators.telemetry import ARRIVAL_ORDER
from kerbside.operators.windows import METRICS_KEY
from kerbside.session import new_temp_path
from kerbside.sinks.exports import DailyExports
from kerbside.sinks.ledgers import LoadPartitionedTable
from kerbside.sinks.receipts import WriteAuditLog
from kerbside.sinks.snapshots import Snapshot
from kerbside.sinks.tables import KeyedTable, Partitioning, Table

# Number of hash buckets for the trip tables. Their storage layout depends on this value.
BUCKETS = 8

_BY_REPORT_DATE = Partitioning("report_date", "date")


def _partition_by_day(timestamp_col: str, name: str) -> Partitioning:
    return Partitioning(name, "date", times.utc_date(timestamp_col))


def _hash_bucket(key: str) -> Column:
    return pmod(xxhash64(key), lit(BUCKETS)).cast("int")


def _partition_by_day_and_part(
    name: str, day: Column, subpartition: Column
) -> Partitioning:
    return Partitioning(
        name, "string", concat_ws("_", day.cast("string"), subpartition.cast("string"))
    )


@dataclass(frozen=True)
class Warehouse:
    """A catalog of datasets, each stored at <root>/<name> unless overridden in `locations`."""

    spark: SparkSession
    root: str
    locations: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at `root`, or a new, empty one in the cluster's shared folder."""
        return cls(spark, root or new_temp_path(spark, "warehouse"))

    def folder(self, name: str) -> Folder:
        return Folder(self.spark, self.locations.get(name, f"{self.root}/{name}"))

    def _table(self, name: str, schema: str, partitioning: Partitioning) -> Table:
        return Table(name, self.folder(name), schema, partitioning)

    def _keyed(
        self, name: str, schema: str, partitioning: Partitioning, **key_options
    ) -> KeyedTable:
        return KeyedTable(name, self.folder(name), schema, partitioning, **key_options)

    def _ledger(
        self, name: str, schema: str, partitioning: Partitioning, **compaction_options
    ) -> LoadPartitionedTable:
        return LoadPartitionedTable(
            name, self.folder(name), schema, partitioning, **compaction_options
        )

    def _snapshot(self, name: str, schema: str) -> Snapshot:
        return Snapshot(name, self.folder(name), schema)

    @property
    def checkpoints(self) -> str:
        """The checkpoint root, with a subfolder named after each stream."""
        return self.folder("checkpoints").path

    @property
    def logs(self) -> Folder:
        """The folder for logs that are too large for a job's regular output."""
        return self.folder("logs")

    @property
    def events(self) -> LoadPartitionedTable:
        """All valid telemetry messages, including duplicates."""
        schema = f"{schemas.EVENT}, processed_at timestamp"
        return self._ledger(
            "telemetry_events",
            schema,
            _partition_by_day("event_timestamp", "event_date"),
        )

    @property
    def event_receipts(self) -> WriteAuditLog:
        return WriteAuditLog(self.folder("event_receipts"))

    @property
    def reconciliation_receipts(self) -> WriteAuditLog:
        return WriteAuditLog(self.folder("reconciliation_receipts"))

    @property
    def distinct_events(self) -> LoadPartitionedTable:
        """Deduplicated events, keeping the first message of each, partitioned by event hour."""
        hour = pmod(times.period_number("event_timestamp", times.HOUR), lit(24))
        by_hour = _partition_by_day_and_part(
            "event_hour", times.utc_date("event_timestamp"), hour
        )
        deduplicate = partial(first_per_key, keys=["event_id"], order=ARRIVAL_ORDER)
        return self._ledger(
            "distinct_events", schemas.EVENT, by_hour, condense=deduplicate
        )

    @property
    def quarantine(self) -> Table:
        """Telemetry that failed validation, with the rejection reasons."""
        schema = f"{schemas.INPUTS['telemetry_raw']}, reasons array<string>"
        by_day = _partition_by_day("received_at", "received_date")
        return self._table("telemetry_quarantine", schema, by_day)

    @property
    def fleet_metrics(self) -> KeyedTable:
        by_day = _partition_by_day("window_start", "window_date")
        return self._keyed(
            "fleet_metrics", schemas.FLEET_METRICS, by_day, keys=METRICS_KEY
        )

    @property
    def expenses(self) -> KeyedTable:
        """The latest claim per vehicle and day. Source metadata is stored so that a stale claim
        never overwrites a newer one, whichever batch it arrives in. Line numbers are excluded from
        the precedence order because they are not comparable across versions of a file.
        """
        return self._keyed(
            "vehicle_expenses",
            f"{schemas.CLAIM}, {schemas.CLAIM_ORIGIN}",
            Partitioning("expense_date", "date"),
            keys=CLAIM_KEY,
            precedence=[name for name in CLAIM_ORDER if name != "line_no"],
        )

    @property
    def profitability(self) -> KeyedTable:
        schema = f"{schemas.PROFITABILITY}, calculated_at timestamp"
        return self._keyed(
            "vehicle_profitability", schema, _BY_REPORT_DATE, keys=VEHICLE_DAY_KEY
        )

    @property
    def report_detail(self) -> Table:
        """Per-vehicle rows of the consolidated daily report."""
        return self._table(
            "daily_report_detail", schemas.REPORT_DETAIL, _BY_REPORT_DATE
        )

    @property
    def vehicle_state(self) -> Snapshot:
        """One row per vehicle, with its latest message ID as a tiebreaker for later merges."""
        schema = f"{schemas.IDLE_TIME}, idle_too_long boolean, message_id bigint"
        return self._snapshot("vehicle_state", schema)

    @property
    def alert_state(self) -> Snapshot:
        """One row per site, rule and label set."""
        return self._snapshot("alert_state", schemas.ALERT_STATE)

    @property
    def best_readings(self) -> LoadPartitionedTable:
        """The max-fare reading per trip. Superseded readings remain until the next compaction."""
        by_trip = Partitioning("bucket", "int", _hash_bucket("trip_id"))
        keep_max_fare = partial(last_per_key, keys=["trip_id"], order=trips.FARE_ORDER)
        return self._ledger(
            "best_readings", schemas.MAX_FARE_READING, by_trip, condense=keep_max_fare
        )

    @property
    def earnings(self) -> Snapshot:
        """Trip counts and unrounded earnings from the max-fare readings, by zone and time of day."""
        return self._snapshot("fleet_earnings", schemas.EARNINGS)

    @property
    def daily_fares(self) -> LoadPartitionedTable:
        """The max fare per vehicle, day and trip. Lower fares remain until the next compaction."""
        by_vehicle = _partition_by_day_and_part(
            "day_bucket", col("report_date"), _hash_bucket("vehicle_id")
        )
        return self._ledger(
            "daily_fares", schemas.DAILY_FARE, by_vehicle, condense=trips.top_fares
        )

    @property
    def gauges(self) -> Snapshot:
        """The latest value of every gauge."""
        return self._snapshot("metrics_snapshot", schemas.GAUGE)

    @property
    def samples(self) -> Table:
        """Historical gauge samples."""
        by_day = _partition_by_day("sampled_at", "sample_date")
        return self._table("metric_samples", schemas.INPUTS["metric_samples"], by_day)

    @property
    def expense_exports(self) -> DailyExports:
        folder = self.folder("expense_exports")
        return DailyExports(folder, "vehicle_expenses_", schemas.CLAIM, "expense_date")

    @property
    def reports(self) -> DailyExports:
        folder = self.folder("reports")
        return DailyExports(
            folder, "profitability_report_", schemas.PROFITABILITY, "report_date"
        )
