"""Replay archived data as a stream, in size-limited or time-ordered batches."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros

from kerbside.files import Folder
from kerbside.functions import times
from kerbside.session import new_temp_path
from kerbside.sources.topics import stream_files


def stream_in_batches(
    spark: SparkSession, path: str, schema: str, batch_bytes: int
) -> DataFrame:
    """Stream the files at `path` in micro-batches of about `batch_bytes`, in no particular order.

    Files are read in place. Spark never splits a file across batches, so only files larger than
    a batch are first rewritten as smaller chunks in the shared directory.
    """
    source_df = spark.read.schema(schema).parquet(path)
    chunks_path = new_temp_path(spark, "pieces")
    rows_per_batch = math.ceil(
        source_df.count() * batch_bytes / max(Folder(spark, path).size(), 1)
    )
    too_large = col("_metadata.file_size") > batch_bytes
    source_df.filter(too_large).write.option(
        "maxRecordsPerFile", rows_per_batch
    ).parquet(chunks_path)
    rate_limit = {"maxBytesPerTrigger": str(batch_bytes)}
    small_files_df = stream_files(spark, path, schema, **rate_limit).filter(~too_large)
    return small_files_df.union(stream_files(spark, chunks_path, schema, **rate_limit))


def compute_split_points(
    df: DataFrame, time_col: str, num_batches: int
) -> list[datetime]:
    """Return the timestamps that split `df` into batches of roughly equal size."""
    if num_batches < 1:
        raise ValueError(f"a replay needs at least one instalment, not {num_batches}")
    quantiles = [i / num_batches for i in range(num_batches)]
    (starts,) = df.agg(percentile_approx(unix_micros(time_col), quantiles, 100)).first()
    return [
        times.EPOCH + start * times.MICROSECOND for start in starts or [0] * num_batches
    ][1:]


@dataclass(frozen=True)
class Replay:
    """A stream of archived `rows` and the batches pending delivery to it."""

    rows: DataFrame
    folder: Folder
    instalments: int

    @classmethod
    def cut_at(
        cls, df: DataFrame, time_col: str, split_points: Sequence[datetime]
    ) -> "Replay":
        """Start a new batch at each split point, writing all in one job without a shuffle."""
        folder = Folder(df.sparkSession, new_temp_path(df.sparkSession, "replay"))
        batch_index = sum(
            ((col(time_col) >= lit(ts)).cast("int") for ts in split_points), lit(0)
        )
        writer = df.withColumn("instalment", batch_index).write.partitionBy(
            "instalment"
        )
        writer.parquet((folder / "waiting").path)
        (folder / "inbox").create()
        stream_df = stream_files(
            folder.spark, (folder / "inbox").path, df.schema.toDDL()
        )
        return cls(stream_df, folder, len(split_points) + 1)

    @property
    def checkpoints(self) -> str:
        """The checkpoint location for this replay. Checkpoints are not valid across replays."""
        return (self.folder / "checkpoints").path

    def deliver(self, batch_index: int) -> None:
        """Deliver a batch to the stream by zero-based index. An index past the end is a no-op."""
        pending_dir = self.folder / "waiting" / f"instalment={batch_index}"
        if pending_dir.exists():
            pending_dir.move_to(self.folder / "inbox" / f"instalment-{batch_index}")
