"""A directory of raw input tables, each a Parquet file or directory named <table>.parquet."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import schemas
from kerbside.files import Folder
from kerbside.operators import expenses, profitability, telemetry
from kerbside.operators.sequences import sample_for_slicing
from kerbside.sources.replay import Replay, stream_in_batches
from kerbside.sources.rules import read_rules
from kerbside.sources.topics import FolderTopic

BATCH_BYTES = 16 * 1024**3
MIN_BATCHES = 3

# Spark's minimum input split size. Messages and samples compress so well that a much smaller
# input already justifies its own task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 96 * 1024


@dataclass(frozen=True)
class Archive:
    """Reads the raw tables with their declared schemas, and the three views most jobs start from.

    Where a method takes `days`, None means all days.
    """

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def table(self, table: str) -> DataFrame:
        return self.spark.read.schema(schemas.INPUTS[table]).parquet(self.path(table))

    def spread(self, table: str) -> DataFrame:
        """Read a table, repartitioning if needed for CPU-heavy work such as JSON parsing."""
        df = self.table(table)
        return self._on_all_cores(df, table, df.columns[0])

    def backlog(self, topic: str) -> DataFrame:
        """Stream an archived topic with all of its messages available in the first micro-batch."""
        messages = FolderTopic(self.path(topic)).stream(self.spark)
        return self._on_all_cores(messages, topic, "message_id")

    def in_batches(self, topic: str, batch_bytes: int) -> DataFrame:
        """Stream an archived topic in several micro-batches, with no ordering guarantee."""
        size = math.ceil(self._size(topic) / self.batches(topic, batch_bytes))
        return stream_in_batches(
            self.spark, self.path(topic), schemas.TOPIC, max(size, 1)
        )

    def batches(self, table: str, batch_bytes: int) -> int:
        """Return how many batches of up to `batch_bytes` a table needs, at least `MIN_BATCHES`."""
        if batch_bytes < 1:
            raise ValueError(f"a batch needs at least one byte, not {batch_bytes}")
        return max(MIN_BATCHES, math.ceil(self._size(table) / batch_bytes))

    def replay(self, topic: str, split_points: Sequence[datetime]) -> Replay:
        """Create a replay of an archived topic, starting a new batch at each split point."""
        return Replay.cut_at(
            self._on_all_cores(self.table(topic), topic), "received_at", split_points
        )

    def rules(self) -> DataFrame:
        return read_rules(self.spark, self.path("alert_rules"))

    def events(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the cleaned telemetry events."""
        raw = self.table("telemetry_raw")
        return telemetry.clean(raw) if days is None else telemetry.clean_days(raw, days)

    def event_probes(self) -> DataFrame:
        """Return a small sample of cleaned events, parsing only the sampled rows."""
        return telemetry.clean(sample_for_slicing(self.table("telemetry_raw")))

    def claims(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the latest valid claim for each vehicle and day."""
        raw = self.table("expense_raw")
        return expenses.get_latest_claims(
            raw if days is None else expenses.filter_by_days(raw, days)
        )

    def profitability(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the reconciled profitability for each vehicle and day."""
        return profitability.reconcile(self.events(days), self.claims(days))

    def latest_profitability(self) -> DataFrame:
        """Return profitability for the latest day with a valid claim, parsing only that day."""
        valid_claims = expenses.get_valid_claims(self.table("expense_raw"))
        (latest_date,) = valid_claims.agg(F.max("expense_date")).first()
        return self.profitability([latest_date] if latest_date else [])

    def _size(self, table: str) -> int:
        return Folder(self.spark, self.path(table)).size()

    def _on_all_cores(self, df: DataFrame, table: str, *unique_cols: str) -> DataFrame:
        """Repartition a table only if it has so few input splits that most cores would be idle."""
        size = self._size(table)
        num_tasks = min(
            self.spark.sparkContext.defaultParallelism, size // _MIN_BYTES_PER_TASK
        )
        num_splits = size // _MIN_SPLIT_BYTES + 1
        return (
            df.repartition(num_tasks, *unique_cols)
            if 2 * num_splits <= num_tasks
            else df
        )
