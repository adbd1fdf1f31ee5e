"""Streaming jobs that run over the recorded topics until all input is consumed.

Each query returns its stream's output table. Input that must arrive in time order is split into
chunks (instalments); the stream stops after each chunk and resumes from its checkpoint.
"""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions import money, times
from kerbside.jobs import compaction, reconciliation
from kerbside.journal import STREAMING_LOGGER
from kerbside.operators import alerts, expenses, telemetry
from kerbside.operators.profitability import PROFITABILITY_COLUMNS
from kerbside.operators.rows import create_literal_df, union_all
from kerbside.plans import period
from kerbside.session import materialize, new_temp_path, side_by_side
from kerbside.sinks.ledgers import TARGET_FILE_BYTES
from kerbside.sources.archive import BATCH_BYTES, Archive
from kerbside.sources.replay import Replay, compute_split_points
from kerbside.streaming import earnings, ingest, profitability, states
from kerbside.streaming.runner import Stream, run
from kerbside.streaming.service import INGEST_STREAMS, choose_streams
from kerbside.warehouse import Warehouse

_TOPICS = ("telemetry_topic", "expense_topic")


def _replay_instalment(
    streams: list[Stream], replays: list[Replay], instalment: int
) -> list[StreamingQuery]:
    """Deliver the given instalment of each replay and run the streams until it is consumed."""
    for replay in replays:
        replay.deliver(instalment)
    return run(streams, replays[0].checkpoints)


def _run_to_completion(stream: Stream) -> None:
    """Run a stream over `Archive.in_batches` with a fresh checkpoint, as offsets can't be reused."""
    run([stream], new_temp_path(stream.rows.sparkSession, "replay"))


def telemetry_ingest_stream(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Decode and clean the telemetry topic and stream it into the event table."""
    archive = Archive(spark, data_dir)
    store = Warehouse.at(spark, warehouse)
    run(
        [ingest.event_stream(archive.backlog("telemetry_topic"), store)],
        store.checkpoints,
    )
    return store.events.read()


def fleet_metrics_stream(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Aggregate the telemetry topic into five-minute windows, writing each when it closes."""
    archive = Archive(spark, data_dir)
    store = Warehouse.at(spark, warehouse)
    run(
        [ingest.metrics_stream(archive.backlog("telemetry_topic"), store)],
        store.checkpoints,
    )
    return store.fleet_metrics.read()


def expense_ingest_stream(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Stream the expense topic into the expense table, upserting one claim per vehicle and day."""
    archive = Archive(spark, data_dir)
    store = Warehouse.at(spark, warehouse)
    run(
        [ingest.expense_stream(archive.backlog("expense_topic"), store)],
        store.checkpoints,
    )
    return store.expenses.read().select(*expenses.CLAIM_COLUMNS)


def telemetry_dedupe_stream(
    spark: SparkSession,
    data_dir: str,
    batch_bytes: int = BATCH_BYTES,
    warehouse: str | None = None,
) -> DataFrame:
    """Store events, deduplicating across tracker resends and replayed batches."""
    archive = Archive(spark, data_dir)
    store = Warehouse.at(spark, warehouse)
    _run_to_completion(
        ingest.distinct_event_stream(
            archive.in_batches("telemetry_topic", batch_bytes), store
        )
    )
    return store.distinct_events.read()


def vehicle_state_stream(
    spark: SparkSession,
    data_dir: str,
    batch_bytes: int = BATCH_BYTES,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain each vehicle's current state, idle time and idle alert."""
    archive = Archive(spark, data_dir)
    store = Warehouse.at(spark, warehouse)
    _run_to_completion(
        states.vehicle_state_stream(
            archive.in_batches("telemetry_topic", batch_bytes), store
        )
    )
    return states.current_vehicles(store)


def fleet_earnings_stream(
    spark: SparkSession,
    data_dir: str,
    batch_bytes: int = BATCH_BYTES,
    warehouse: str | None = None,
) -> DataFrame:
    """Maintain trip counts and earnings by zone and time of day, including trips in progress."""
    archive = Archive(spark, data_dir)
    store = Warehouse.at(spark, warehouse)
    _run_to_completion(
        earnings.earnings_stream(
            archive.in_batches("telemetry_topic", batch_bytes), store
        )
    )
    return earnings.current_earnings(store)


def alert_state_stream(
    spark: SparkSession,
    data_dir: str,
    batch_bytes: int = BATCH_BYTES,
    warehouse: str | None = None,
) -> DataFrame:
    """Evaluate the alert rules on a stream of samples, maintaining the state of every alert.

    Recorded samples may be out of order, so those the rules need are replayed in instalments.
    """
    archive = Archive(spark, data_dir)
    store = Warehouse.at(spark, warehouse)
    rules = archive.rules()
    samples = alerts.filter_required_samples(rules, archive.table("metric_samples"))
    split_points = compute_split_points(
        samples, "sampled_at", archive.batches("metric_samples", batch_bytes)
    )
    replay = Replay.cut_at(samples, "sampled_at", split_points)
    stream = states.alert_state_stream(replay.rows, store, rules)
    for instalment in range(replay.instalments):
        _replay_instalment([stream], [replay], instalment)
    return store.alert_state.read()


def profitability_stream(
    spark: SparkSession,
    data_dir: str,
    batch_bytes: int = BATCH_BYTES,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill from the archives, then update the profitability table from both topics."""
    archive = Archive(spark, data_dir)
    store = Warehouse.at(spark, warehouse)
    events = telemetry.clean(archive.spread("telemetry_raw"))
    claims = expenses.get_valid_claims(archive.table("expense_raw"))
    _, *topics = side_by_side(
        spark,
        partial(profitability.load_history, events, claims, store),
        *[partial(archive.in_batches, topic, batch_bytes) for topic in _TOPICS],
    )
    _run_to_completion(profitability.profitability_stream(*topics, store))
    return store.profitability.read().select(*PROFITABILITY_COLUMNS)


def topics_to_profitability(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rebuild events, expenses, profitability and reports using only the two topics."""
    archive = Archive(spark, data_dir)
    store = Warehouse.at(spark, warehouse)
    streams = [
        ingest.event_stream(archive.backlog("telemetry_topic"), store),
        ingest.expense_stream(archive.backlog("expense_topic"), store),
    ]
    run(streams, store.checkpoints)
    reconciliation.store(
        reconciliation.reconcile_from_warehouse(store, store.expenses.partitions()),
        store,
    )
    profitability_df = store.profitability.read().select(*PROFITABILITY_COLUMNS)
    reconciliation.export_reports(profitability_df, store)
    return profitability_df


def fleet_metrics_late_data(
    spark: SparkSession,
    data_dir: str,
    restart_at: datetime = period.RESTART_AT,
    warehouse: str | None = None,
) -> DataFrame:
    """Restart the metrics stream at `restart_at` and log the number of late events dropped.

    Open windows resume from their state; closed windows keep their stored values.
    """
    archive = Archive(spark, data_dir)
    store = Warehouse.at(spark, warehouse)
    replay = archive.replay("telemetry_topic", [restart_at])
    (first_run,) = _replay_instalment(
        [ingest.metrics_stream(replay.rows, store)], [replay], instalment=0
    )
    raw_watermark = first_run.lastProgress and first_run.lastProgress.eventTime.get(
        "watermark"
    )
    watermark = datetime.fromisoformat(raw_watermark) if raw_watermark else times.EPOCH

    resumed_stream = ingest.metrics_stream(replay.rows, store, closed_until=watermark)
    (second_run,) = _replay_instalment([resumed_stream], [replay], instalment=1)
    batch_metrics = (
        batch.observedMetrics.get(ingest.LATENESS)
        for batch in second_run.recentProgress
    )
    counts = [metrics for metrics in batch_metrics if metrics]
    event_count, late_count = (
        sum(count[name] for count in counts) for name in ("events", "late")
    )
    STREAMING_LOGGER.info(
        "processing",
        "late_events_dropped",
        events=event_count,
        late=late_count,
        watermark=watermark,
    )
    return store.fleet_metrics.read()


def event_table_compaction(
    spark: SparkSession,
    data_dir: str,
    first_open_day: date = period.FIRST_OPEN_DAY,
    file_bytes: int = TARGET_FILE_BYTES,
    restart_at: datetime = period.RESTART_AT,
    warehouse: str | None = None,
) -> DataFrame:
    """Ingest the telemetry in two runs split at `restart_at`, compacting after each run.

    Returns event counts, and file counts before and after compaction, per run and day.
    """
    archive = Archive(spark, data_dir)
    store = Warehouse.at(spark, warehouse)
    pre_restart_df = archive.table("telemetry_topic").filter(
        col("received_at") < lit(restart_at)
    )
    num_batches = archive.batches("telemetry_topic", BATCH_BYTES)
    split_points = [
        *compute_split_points(pre_restart_df, "received_at", num_batches),
        restart_at,
    ]
    replay = archive.replay("telemetry_topic", split_points)
    stream = ingest.event_stream(replay.rows, store)
    run_summaries = []
    for run_no, instalments in enumerate([range(num_batches), [num_batches]], start=1):
        for instalment in instalments:
            _replay_instalment([stream], [replay], instalment)
        file_counts = compaction.compact_events(store, first_open_day, file_bytes)
        events_by_day = store.events.read().groupBy(
            times.utc_date("event_timestamp").alias("event_date")
        )
        event_counts = events_by_day.agg(
            F.count("*").alias("events"), count_distinct("event_id").alias("ids")
        )
        run_summaries.append(
            materialize(
                event_counts.join(file_counts, "event_date").withColumn(
                    "run", lit(run_no)
                )
            )
        )
    return union_all(run_summaries).selectExpr(
        "run AS run_no",
        "event_date",
        "closed",
        "events",
        "ids AS event_ids",
        "files_before",
        "files_after",
    )


def streaming_service_restart(
    spark: SparkSession,
    data_dir: str,
    restart_at: datetime = period.RESTART_AT,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the three service streams up to `restart_at`, then restart them twice.

    Returns each table's row count and total amount after each run. The third run has no new input,
    so its results must match the second.
    """
    archive = Archive(spark, data_dir)
    store = Warehouse.at(spark, warehouse)
    replays = side_by_side(
        spark, *[partial(archive.replay, topic, [restart_at]) for topic in _TOPICS]
    )
    streams = choose_streams(
        *(replay.rows for replay in replays), store, INGEST_STREAMS
    )

    summary_rows = []
    for run_no in (1, 2, 3):
        _replay_instalment(streams, replays, instalment=run_no - 1)
        summary_rows += [(run_no, *row) for row in _summarize_tables(store).collect()]
    schema = "run_no int, table_name string, row_count bigint, amount double"
    return create_literal_df(spark, summary_rows, schema)


def _summarize_tables(store: Warehouse) -> DataFrame:
    table_amounts = [
        (store.events, col("fare")),
        (store.fleet_metrics, col("earnings")),
        (store.expenses, expenses.operating_cost()),
    ]
    return union_all(
        table.read()
        .select(amount.alias("amount"))
        .agg(lit(table.name), F.count("*"), money.total("amount"))
        .toDF("table_name", "row_count", "amount")
        for table, amount in table_amounts
    )
