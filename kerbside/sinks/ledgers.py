"""Tables that append one load per batch and periodically compact their loads."""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, concat_ws, lit

from kerbside import schemas
from kerbside.files import Folder
from kerbside.session import cached, side_by_side
from kerbside.sinks.tables import Table, Tally

TARGET_FILE_BYTES = 128 * 1024 * 1024

# A partition that is still receiving appends is compacted once it has this many loads.
LOADS_PER_MERGE = 8

# Rewriting a large partition only pays off above this multiple of its target file count.
_SIZE_TOLERANCE = 1.25
_MERGED = "merged"
_LOAD_COLUMN_DDL = "load string"


def _parse_load_id(load: str) -> tuple[str, int]:
    """Parse a streaming load id, <series>-<number>. Any other id is its own series, numbered 0."""
    series, _, sequence_no = load.rpartition("-")
    return (
        (series, int(sequence_no)) if series and sequence_no.isdecimal() else (load, 0)
    )


@dataclass(frozen=True)
class LoadPartitionedTable(Table):
    """A table that is subpartitioned by load id.

    Compacting a partition applies `condense` to its rows. It also writes the marker
    _merged/<series>/<partition>=<number> for the last compacted load of each series. A retried
    load skips the partitions that already contain it, which makes appends idempotent.
    """

    condense: Callable[[DataFrame], DataFrame] = lambda rows: rows

    def append_load(self, rows: DataFrame, load: str) -> Tally:
        self.recover()
        series, sequence_no = _parse_load_id(load)
        if already_merged := [
            name
            for name, last_no in self._last_merged(series).items()
            if last_no >= sequence_no
        ]:
            partition = col(self.partitioning.column).cast("string")
            rows = self._conform(rows).filter(~partition.isin(already_merged))
        return super().append_load(rows, load)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance the rows so that a load spanning many partitions writes few files to each."""
        return self._balanced(self._conform(rows))

    def read_without(self, load: str, partitions: Iterable[object]) -> DataFrame:
        """Read rows with their `load` column, excluding any earlier attempt at the given load."""
        existing_df = self._read_with_partition(partitions, _LOAD_COLUMN_DDL)
        return existing_df.filter(col("load") != load).selectExpr(
            *schemas.names(self.schema), "load"
        )

    def amend(self, rows: DataFrame, key: str) -> Tally:
        """Upsert each row by `key` into the load given by its `load` column.

        Only the affected loads are rewritten, and only in the partitions that the rows belong to.
        """
        self.recover()
        subpartition = concat_ws("/", self.partitioning.column, "load")
        with cached(self._placed(rows).selectExpr(*self._types, "load")) as updates_df:
            stats = self.tally(updates_df, collect_set(subpartition).alias("places"))
            if stats.rows:
                existing_df = self._read_with_partition(
                    stats.partitions, _LOAD_COLUMN_DDL
                )
                affected_df = existing_df.filter(
                    subpartition.isin(stats.figures["places"])
                )
                unchanged_df = affected_df.join(updates_df, key, "left_anti")
                self._replace_safely(
                    unchanged_df.unionByName(self._balanced(updates_df)),
                    {"amends": True},
                )
        return stats

    def file_sizes(self, partition: object) -> list[int]:
        """Return the size in bytes of each data file in a partition."""
        return self._folder_of(partition).sizes_of("*/*.parquet")

    def compact(
        self, partitions: Iterable[object], file_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Compact any of the given partitions that have too many files for their total size."""
        self.recover()

        def needs_compaction(partition: object) -> bool:
            sizes = self.file_sizes(partition)
            return len(sizes) > _SIZE_TOLERANCE * math.ceil(sum(sizes) / file_bytes)

        self.merge(filter(needs_compaction, partitions), file_bytes)

    def tidy(self, partitions: Iterable[object]) -> None:
        """Compact any of the given partitions that have at least `LOADS_PER_MERGE` loads."""
        self.merge(p for p in partitions if len(self._loads(p)) >= LOADS_PER_MERGE)

    def merge(
        self, partitions: Iterable[object], file_bytes: int = TARGET_FILE_BYTES
    ) -> None:
        """Compact each partition into a single load, with files of about `file_bytes`."""
        merge_actions = [
            partial(self._merge_one, partition, file_bytes) for partition in partitions
        ]
        side_by_side(self.folder.spark, *merge_actions)

    def _loads(self, partition: object) -> list[str]:
        names = self._folder_of(partition).names()
        return [
            name.removeprefix("load=") for name in names if name.startswith("load=")
        ]

    def _marks(self, series: str) -> Folder:
        return self.folder / f"_{_MERGED}" / series

    def _last_merged(self, series: str) -> dict[str, int]:
        markers = (name.rpartition("=") for name in self._marks(series).names())
        return {partition: int(sequence_no) for partition, _, sequence_no in markers}

    def _mark(self, series: str, partition: str, sequence_no: int) -> None:
        """Create the partition's marker, or advance it by renaming so markers don't accumulate."""
        marker_dir = self._marks(series)
        previous_no = self._last_merged(series).get(partition)
        if previous_no is None:
            (marker_dir / f"{partition}={sequence_no}").create()
        elif previous_no < sequence_no:
            (marker_dir / f"{partition}={previous_no}").move_to(
                marker_dir / f"{partition}={sequence_no}"
            )

    def _merge_one(self, partition: object, file_bytes: int) -> None:
        sizes = self.file_sizes(partition)
        num_files = min(len(sizes), math.ceil(sum(sizes) / file_bytes))
        unmerged_loads = [load for load in self._loads(partition) if load != _MERGED]
        last_no_by_series = dict(sorted(map(_parse_load_id, unmerged_loads)))
        plan = {
            "partition": str(partition),
            "files": num_files,
            "last_numbers": last_no_by_series,
        }
        self._replace_safely(self.condense(self.read([partition])), plan)

    def _put_in_place(self, staging_dir: Folder, plan: dict) -> None:
        if plan.get("amends"):
            reader = self.folder.spark.read.schema(
                f"{self._stored_schema}, {_LOAD_COLUMN_DDL}"
            )
            self._overwrite(reader.parquet(staging_dir.path), "load")
            return
        rows = self.folder.spark.read.schema(self.schema).parquet(staging_dir.path)
        merged_df = rows.drop(self.partitioning.column).withColumn("load", lit(_MERGED))
        writer = merged_df.repartition(plan["files"]).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            self._folder_of(plan["partition"]).path, "overwrite", partitionBy="load"
        )
        for series, sequence_no in plan["last_numbers"].items():
            self._mark(series, plan["partition"], sequence_no)
