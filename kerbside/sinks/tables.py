"""Partitioned Parquet tables with idempotent writes. Each table assumes a single writer."""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, lit

from kerbside import schemas
from kerbside.files import Folder, Staging
from kerbside.operators.rows import last_per_key, create_empty_df
from kerbside.session import cached

# Staging directory markers: the data is fully staged, and it has been committed to the table.
_READY, _APPLIED = "_ready", "_applied"
_PLAN = "plan.json"

# Upserts into at most this many partitions skip a shuffle: each task writes a file per partition.
_FEW_PARTITIONS = 8


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column, its data type and an optional expression to derive it."""

    column: str
    kind: str
    computed_as: Column | None = None


@dataclass(frozen=True)
class Tally:
    """The row count, affected partitions and any extra aggregates of a table's incoming rows."""

    rows: int = 0
    partitions: Sequence[str] = ()
    figures: dict[str, object] = field(default_factory=dict)

    @classmethod
    def of(
        cls, rows: int = 0, partitions: Sequence[str] = (), **aggregates: object
    ) -> "Tally":
        return cls(rows, sorted(partitions), aggregates)


@dataclass(frozen=True)
class Table:
    """A table with a declared schema and one directory per partition."""

    name: str
    folder: Folder
    schema: str
    partitioning: Partitioning

    def partitions(self) -> list[str]:
        """Return the existing partition values as sorted strings."""
        prefix = f"{self.partitioning.column}="
        return [
            n.removeprefix(prefix) for n in self.folder.names() if n.startswith(prefix)
        ]

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Pruned partitions' files are not listed."""
        return self._read_with_partition(partitions).selectExpr(
            *schemas.names(self.schema)
        )

    def tally(self, rows: DataFrame, *aggregates: Column) -> Tally:
        """Compute the count, partitions and aggregates of rows (or their keys) without writing."""
        return Tally.of(
            **self._placed(rows).agg(*self._tallied(), *aggregates).first().asDict()
        )

    def falling_into(self, rows: DataFrame, partitions: Iterable[str]) -> DataFrame:
        """Filter `rows` to those that belong to the given partitions."""
        partition_col = col(self.partitioning.column).cast("string")
        return (
            self._placed(rows)
            .filter(partition_col.isin(list(partitions)))
            .select(*rows.columns)
        )

    def append_load(self, rows: DataFrame, load_id: str) -> Tally:
        """Append rows under a load ID, in a single pass without a shuffle.

        Rewriting the same load replaces it. Empty input writes no files.
        """
        load_df = self._conform(rows).withColumn("load", lit(load_id))
        return self._tally_while(lambda df: self._overwrite(df, "load"), load_df)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows`."""
        self._overwrite(self._balanced(self._conform(rows)))

    def recover(self) -> None:
        """Complete any interrupted partition overwrite.

        The earlier run owns the staging directory, so it is marked as applied but not deleted.
        """
        for name in self.folder.names():
            if (
                name.startswith(Staging.PREFIX)
                and (self.folder / name / _READY).exists()
            ):
                self._apply(self.folder / name)

    @contextmanager
    def set_aside(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Materialize rows derived from the table in a staging directory while it is modified.

        A cache would be invalidated by the first write. Staging also lets Spark plan joins using
        actual file sizes.
        """
        staging = Staging.inside(self.folder)
        try:
            rows.write.parquet((staging / "rows").path)
            yield self.folder.spark.read.schema(rows.schema).parquet(
                (staging / "rows").path
            )
        finally:
            staging.discard()

    @property
    def _types(self) -> dict[str, str]:
        return schemas.types(self.schema) | {
            self.partitioning.column: self.partitioning.kind
        }

    @property
    def _stored_schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self._types.items()
        )

    def _folder_of(self, partition: object) -> Folder:
        return self.folder / f"{self.partitioning.column}={partition}"

    def _read_with_partition(
        self, partitions: Iterable[object] | None, *extra_fields: str
    ) -> DataFrame:
        """Read rows with the partition column and any subpartition `extra_fields`, given as DDL."""
        selected, schema = self.partitions(), ", ".join(
            [self._stored_schema, *extra_fields]
        )
        if partitions is not None:
            selected = sorted(set(selected) & set(map(str, partitions)))
        if not selected:
            return create_empty_df(self.folder.spark, schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*[self._folder_of(value).path for value in selected])

    def _placed(self, rows: DataFrame) -> DataFrame:
        if self.partitioning.computed_as is None:
            return rows
        return rows.withColumn(self.partitioning.column, self.partitioning.computed_as)

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns from `rows`, including the partition column."""
        return self._placed(rows).selectExpr(*self._types)

    def _tallied(self) -> list[Column]:
        partitions = collect_set(self.partitioning.column).cast("array<string>")
        return [count("*").alias("rows"), partitions.alias("partitions")]

    def _tally_while(
        self, write: Callable[[DataFrame], None], rows: DataFrame, *aggregates: Column
    ) -> Tally:
        observation = Observation()
        write(rows.observe(observation, *self._tallied(), *aggregates))
        return Tally.of(**observation.get)

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition column; Spark splits skewed partitions across tasks."""
        return rows.hint("rebalance", self.partitioning.column)

    def _overwrite(self, rows: DataFrame, *subpartition_cols: str) -> None:
        writer = rows.write.partitionBy(self.partitioning.column, *subpartition_cols)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.path, "overwrite"
        )

    def _replace_safely(self, merged: DataFrame, plan: dict | None = None) -> None:
        """Overwrite partitions via a staging directory that is kept until the commit completes.

        Spark deletes a partition before moving its replacement in, so without a staged copy a
        crash in between would lose data. The `plan` is saved with the copy for `_put_in_place`.
        """
        staging = Staging.inside(self.folder)
        try:
            merged.write.parquet((staging / "rows").path)
            (staging / _PLAN).write_bytes(json.dumps(plan or {}).encode())
        except Exception:
            staging.discard()
            raise
        (staging / _READY).create()
        self._apply(staging)
        staging.discard()

    def _apply(self, staging: Folder) -> None:
        self._put_in_place(staging / "rows", json.loads((staging / _PLAN).read_bytes()))
        (staging / _READY).move_to(staging / _APPLIED)

    def _put_in_place(self, staged: Folder, plan: dict) -> None:
        self._overwrite(
            self.folder.spark.read.schema(self._stored_schema).parquet(staged.path)
        )


@dataclass(frozen=True)
class KeyedTable(Table):
    """A table with one row per key. The key must determine the partition.

    On a key conflict, the row with the highest `precedence` is kept. Ties favor the incoming row.
    """

    keys: Sequence[str]
    precedence: Sequence[str] = ()

    def upsert(self, rows: DataFrame, *aggregates: Column) -> Tally:
        """Upsert rows by key and return their statistics, including any extra `aggregates`.

        Only the affected partitions are read and rewritten. Empty input writes no files.
        """
        self.recover()
        incoming = self._conform(rows)
        if not self.partitions():
            return self._tally_while(self._fill, incoming, *aggregates)
        with cached(incoming):
            stats = self.tally(incoming, *aggregates)
            if stats.rows:
                self._merge(incoming, stats.partitions)
        return stats

    def _winners(
        self, incoming: DataFrame, partitions: Iterable[str] = ()
    ) -> DataFrame:
        """Union `incoming` with the stored `partitions`, then deduplicate by key and precedence."""
        rows = incoming.selectExpr("*", "true AS _incoming")
        if partitions:
            rows = rows.unionByName(
                self._read_with_partition(partitions), allowMissingColumns=True
            )
        return last_per_key(rows, self.keys, [*self.precedence, "_incoming"]).drop(
            "_incoming"
        )

    def _fill(self, incoming: DataFrame) -> None:
        self._overwrite(self._balanced(self._winners(incoming)))

    def _merge(self, incoming: DataFrame, partitions: Sequence[str]) -> None:
        overlapping_partitions = set(partitions) & set(self.partitions())
        merged = self._winners(incoming, overlapping_partitions)
        write = self._replace_safely if overlapping_partitions else self._overwrite
        write(self._balanced(merged) if len(partitions) > _FEW_PARTITIONS else merged)
