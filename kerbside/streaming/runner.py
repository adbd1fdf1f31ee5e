"""Run named, checkpointed streams concurrently and log the writes of each micro-batch."""

import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions import times
from kerbside.journal import STREAMING_LOGGER
from kerbside.operators.diagnostics import JOB_STARTED
from kerbside.session import is_local
from kerbside.sinks.snapshots import Snapshot
from kerbside.sinks.tables import KeyedTable, Table, Tally
from kerbside.streaming.progress import ProgressLogger

_POLL_SECONDS = 0.5
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_STREAMING = "org.apache.spark.sql.execution.streaming"

# A cluster may start with few executors, but the state partition count cannot be changed later.
MIN_CLUSTER_STATE_PARTITIONS = 200

# On a cluster, use RocksDB to keep state on disk so that it can exceed executor memory.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, Spark's default checkpoint file manager spawns several processes per rename.
LOCAL_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    )
}


@dataclass(frozen=True)
class Batch:
    """A single micro-batch. Spark replays the same batch after a failure."""

    rows: DataFrame
    number: int
    stream_id: str

    @property
    def label(self) -> str:
        """A batch identifier that is stable across replays and unique across checkpoints."""
        return f"{self.stream_id}-{self.number}"

    def logged(self, action: str, table: str, write_fn: Callable[[], Tally]) -> Tally:
        """Run a write and log its row count and duration, or its error. Empty writes aren't logged."""
        log_fields = {"table": table, "batch_id": self.number}
        start_time = time.monotonic()
        try:
            write_stats = write_fn()
        except Exception as exc:
            STREAMING_LOGGER.error(
                "storage", f"table_{action}_failed", exc, **log_fields
            )
            raise
        if write_stats.rows:
            elapsed_ms = int(1000 * (time.monotonic() - start_time))
            STREAMING_LOGGER.info(
                "storage",
                f"table_{action}",
                rows=write_stats.rows,
                write_ms=elapsed_ms,
                **log_fields,
            )
        return write_stats

    def append(self, table: Table, rows: DataFrame) -> Tally:
        """Append rows idempotently: a replayed batch overwrites the rows it wrote before."""
        return self.logged(
            "write", table.name, lambda: table.append_load(rows, self.label)
        )

    def upsert(self, table: KeyedTable, rows: DataFrame) -> Tally:
        return self.logged("upsert", table.name, lambda: table.upsert(rows))

    def replace(self, table: Snapshot, rows: DataFrame) -> Tally:
        return self.logged("write", table.name, lambda: table.replace(rows, self.label))


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame and its micro-batch handler."""

    name: str
    rows: DataFrame
    store: Callable[[Batch], None]
    output_mode: str = "append"

    def start(self, checkpoint_root: str, every: timedelta | None) -> StreamingQuery:
        query_manager = self.rows.sparkSession.streams

        def process_batch(rows: DataFrame, batch_id: int) -> None:
            (stream_id,) = [
                query.id for query in query_manager.active if query.name == self.name
            ]
            self.store(Batch(rows, batch_id, stream_id))

        writer = self.rows.writeStream.queryName(self.name).outputMode(self.output_mode)
        if every is None:
            writer.trigger(availableNow=True)
        else:
            writer.trigger(processingTime=times.format_interval(every))
        return writer.foreachBatch(process_batch).start(
            checkpointLocation=f"{checkpoint_root}/{self.name}"
        )


def run(
    streams: Sequence[Stream],
    checkpoint_root: str,
    every: timedelta | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Run the streams from their checkpoints and return the terminated queries.

    By default, the streams process all available data and stop. If `every` is set, they keep
    running with that trigger interval. If one fails, the others are stopped and its error is
    raised. `state_partitions` is fixed when a checkpoint is created and cannot be changed later.
    """
    spark = streams[0].rows.sparkSession
    names = [stream.name for stream in streams]
    listener, queries = ProgressLogger(names), []
    STREAMING_LOGGER.info("processing", JOB_STARTED, queries=names)
    with ExitStack() as cleanup:
        spark.streams.addListener(listener)
        cleanup.callback(spark.streams.removeListener, listener)
        cleanup.callback(listener.flush)
        with _override_settings(spark, stream_settings(spark, state_partitions)):
            for stream in streams:
                queries.append(stream.start(checkpoint_root, every))
                cleanup.callback(queries[-1].stop)
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    return queries


def stream_settings(
    spark: SparkSession, state_partitions: int | None = None
) -> dict[str, str]:
    """Return streaming defaults for unset session settings, plus any `state_partitions` override."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        defaults = LOCAL_DEFAULTS | {_SHUFFLE_PARTITIONS_SETTING: str(cores)}
    else:
        defaults = CLUSTER_DEFAULTS | {
            _SHUFFLE_PARTITIONS_SETTING: str(max(cores, MIN_CLUSTER_STATE_PARTITIONS))
        }
    settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    return (
        settings
        if state_partitions is None
        else settings | {_SHUFFLE_PARTITIONS_SETTING: str(state_partitions)}
    )


@contextmanager
def _override_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Queries started in this block keep their own copy."""
    with ExitStack() as cleanup:
        for name, value in settings.items():
            if (original_value := spark.conf.get(name, None)) is None:
                cleanup.callback(spark.conf.unset, name)
            else:
                cleanup.callback(spark.conf.set, name, original_value)
            spark.conf.set(name, value)
        yield
