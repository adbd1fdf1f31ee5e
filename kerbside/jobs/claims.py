"""Export and publish expense claims, and upsert new claims into the expense table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, struct

from kerbside.journal import BATCH_LOGGER
from kerbside.operators import expenses
from kerbside.session import materialize, side_by_side
from kerbside.sources.topics import Topic
from kerbside.warehouse import Warehouse


def export_and_publish(
    claims_df: DataFrame, warehouse: Warehouse, topic: Topic
) -> DataFrame:
    """Export the current claims as daily CSVs, publish them and return the published messages.

    `claims_df` is scanned several times, so read it from storage or `materialize` it first.
    """
    exports = warehouse.expense_exports
    daily_counts_df = claims_df.groupBy("expense_date").agg(
        count("*").alias("records"),
        count_if(expenses.needs_service()).alias("service_required"),
    )
    daily_counts, published_df, _ = side_by_side(
        warehouse.spark,
        daily_counts_df.collect,
        lambda: topic.publish(expenses.encode(claims_df)),
        lambda: exports.write(exports.named(claims_df).hint("rebalance", "export")),
    )
    for row in sorted(daily_counts):
        path = exports.path(row["expense_date"])
        BATCH_LOGGER.info(
            "ingestion", "expense_file_written", path=path, **row.asDict()
        )
        BATCH_LOGGER.info("ingestion", "expenses_published", **row.asDict())
    export_name = exports.name().alias("export_name")
    return published_df.select("expense_date", "msg_key", export_name, "msg_value")


def store(claims_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert accepted claims into the expense table."""
    stats = warehouse.expenses.upsert(claims_df)
    BATCH_LOGGER.info(
        "storage", "expenses_stored", days=len(stats.partitions), rows=stats.rows
    )


def _parse_current_claims(lines_df: DataFrame) -> DataFrame:
    return expenses.get_latest_claims(
        expenses.parse_lines(lines_df), expenses.ClaimSource.DEPOT_FILE
    )


def load_lines(lines_df: DataFrame, warehouse: Warehouse) -> None:
    """Parse numbered lines from depot CSV files and upsert the valid claims.

    Duplicates within a load resolve to the last line of the last file. That claim overwrites an
    existing one from an earlier file or from the same file, so corrected files take effect.
    Existing claims from a later file, the archive or the topic take precedence, and their count is
    logged as `outranked`.
    """
    table = warehouse.expenses
    claims_df = _parse_current_claims(lines_df)
    table.recover()
    existing_df = table.read().select(
        *table.keys, struct(*table.precedence).alias("stored")
    )
    matched_df = claims_df.join(existing_df, list(table.keys))
    skipped_count = matched_df.filter(col("stored") > struct(*table.precedence)).count()
    stats = table.upsert(claims_df)
    metrics = {"days": len(stats.partitions), "rows": stats.rows - skipped_count}
    BATCH_LOGGER.info("storage", "expenses_stored", **metrics, outranked=skipped_count)


def publish_lines(lines_df: DataFrame, topic: Topic) -> None:
    """Publish the latest valid claim per vehicle and day from numbered depot CSV lines."""
    messages_df = materialize(expenses.encode(_parse_current_claims(lines_df)))
    topic.publish(messages_df)
    BATCH_LOGGER.info("ingestion", "expenses_published", records=messages_df.count())


def merge(claims_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the current claims and return the full table with a `merge_action` column.

    The action is "inserted", "updated", or "kept" if the vehicle and day had no incoming claim.
    """
    table = warehouse.expenses
    join_keys = list(expenses.CLAIM_KEY)
    table.recover()
    claims_df = materialize(claims_df)
    existing_df = table.read(table.tally(claims_df).partitions)
    existing_keys_df = existing_df.select(
        *join_keys, lit("updated").alias("merge_action")
    )
    actions_df = claims_df.select(*join_keys).join(existing_keys_df, join_keys, "left")
    actions_df = materialize(actions_df.fillna("inserted", ["merge_action"]))
    store(claims_df, warehouse)
    merged_df = (
        table.read()
        .join(actions_df, join_keys, "left")
        .fillna("kept", ["merge_action"])
    )
    return merged_df.select(*expenses.CLAIM_COLUMNS, "merge_action")
