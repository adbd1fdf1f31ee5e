"""Random-access Parquet storage for a tokenized corpus.

    <path>/tokens   one row per document, range-partitioned into shards by doc_id
    <path>/shards   one row per shard, with its offset in the token stream; written last

Token ids are stored in a dictionary- or delta-encoded list column. Document ids, lengths and
offsets are separate columns, so reading them scans no token data. Ids and offsets are sorted, so
predicate pushdown can use row group statistics and page indexes to read only the required pages.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, struct, xxhash64
from pyspark.sql.types import StructType

from kerbside.llm import texts as arrays
from kerbside.llm.joins import broadcast_if_small
from kerbside.llm.running import with_prefix_sums
from kerbside.llm.tokenizer import Encoder
from kerbside.llm.workers import Batches, map_partitions, sanitized_text

_ADDED_COLUMNS_SCHEMA = (
    "n_tokens bigint, shard_start bigint, shard_end bigint, token_ids array<int>"
)
_INTEGER_COLUMNS = ("doc_id", "shard", "n_tokens", "shard_start", "shard_end")
_RESERVED_COLUMNS = {*_INTEGER_COLUMNS, "token_ids", "text", "start", "first_token"}


@dataclass(frozen=True)
class FileLayout:
    """Parquet encoding and sizing options. Smaller pages make selective reads cheaper."""

    encoding: str = "dictionary"
    row_group_bytes: int = 32 * 1024 * 1024
    page_bytes: int = 256 * 1024
    page_rows: int = 1024
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding is dictionary or delta, not {self.encoding}"
            )
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            **{
                f"parquet.enable.dictionary#{column}": False
                for column in _INTEGER_COLUMNS
            },
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Check the page size often: document lengths vary too much for the writer's estimate.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 8,
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reads and writes a corpus's token stream in a directory accessible to all executors."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        encoder: Encoder,
        end_id: int,
        metadata: Sequence[str] = (),
        layout: FileLayout = FileLayout(),
    ) -> None:
        """Write each row's token ids plus `end_id` to a new directory, in ascending doc_id order.

        A null or empty text is stored as just `end_id`. Null doc_ids sort first, ties are broken
        by a hash of the text, and duplicate rows are preserved. Other columns are kept only if
        listed in `metadata`. Each shuffle partition produces one shard.
        """
        if conflicts := _RESERVED_COLUMNS.intersection(
            name.lower() for name in metadata
        ):
            raise ValueError(
                f"the format has its own use for {', '.join(sorted(conflicts))}"
            )
        sort_keys = ["doc_id", xxhash64("text")]
        input_df = docs.select(col("doc_id").cast("bigint"), *metadata, "text")
        sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        base_cols = ["doc_id", *metadata, spark_partition_id().alias("shard")]
        # Broadcast the encoder so each worker reuses it and its fragment cache across tasks.
        broadcast_encoder = self.spark.sparkContext.broadcast(encoder)

        def encode_shard(batches: Batches) -> Batches:
            shard_offset = 0
            for batch in batches:
                ids = broadcast_encoder.value.ids(batch["text"])
                offsets = ids.offsets.to_numpy().astype(np.int64)
                tokens = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
                offsets += np.arange(len(offsets))
                columns = {name: batch[name] for name in batch.schema.names[:-1]} | {
                    "n_tokens": np.diff(offsets),
                    "shard_start": shard_offset + offsets[:-1],
                    "shard_end": shard_offset + offsets[1:],
                    "token_ids": arrays.to_list_array(tokens, offsets),
                }
                shard_offset += len(tokens)
                yield pa.record_batch(columns)

        schema = StructType(
            [
                *sorted_df.select(*base_cols).schema,
                *StructType.fromDDL(_ADDED_COLUMNS_SCHEMA),
            ]
        )
        encoded = map_partitions(
            sorted_df.select(*base_cols, sanitized_text()), encode_shard, schema
        )
        encoded.write.options(**layout.options()).parquet(f"{self.path}/tokens")
        self._write_shards()

    def _write_shards(self) -> None:
        shards = self._tokens().groupBy("shard")
        shards = shards.agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        shard_index = with_prefix_sums(shards, col("shard"), first_token="n_tokens")
        shard_index.write.parquet(f"{self.path}/shards")

    def _tokens(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/tokens")

    def shards(self) -> DataFrame:
        """Read each shard's doc_id range, document and token counts, and `first_token` offset."""
        return self.spark.read.parquet(f"{self.path}/shards")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        shard_offsets = broadcast_if_small(self.shards().select("shard", "first_token"))
        start = col("first_token") + col("shard_start")
        joined = tokens.join(shard_offsets, "shard").withColumn("start", start)
        return joined.drop("shard", "first_token", "shard_start", "shard_end")

    def documents(self) -> DataFrame:
        """Read doc_id, metadata columns, n_tokens, token_ids and `start`, the global token offset.

        Filters on doc_id skip shards, row groups and pages, and unused columns are pruned.
        """
        return self._placed(self._tokens())

    def between(self, start: int, end: int) -> DataFrame:
        """Read the range [start, end) of the token stream as rows of doc_id, start, token_ids."""
        offset = col("first_token")
        overlapping = self.shards().filter(
            (offset < end) & (offset + col("n_tokens") > start)
        )
        shard_position = struct("shard", "first_token")
        low, high = overlapping.agg(
            F.min(shard_position), F.max(shard_position)
        ).first()
        predicate = "false"
        if low and start < end:
            lower = f"shard = {low.shard} AND shard_end > {start - low.first_token}"
            upper = f"shard = {high.shard} AND shard_start < {end - high.first_token}"
            predicate = f"(shard > {low.shard} OR {lower}) AND (shard < {high.shard} OR {upper})"
        slice_offset = f"greatest({start} - start, 0)"
        slice_length = f"least({end} - start, n_tokens) - {slice_offset}"
        return self._placed(self._tokens().filter(predicate)).selectExpr(
            "doc_id",
            f"start + {slice_offset} AS start",
            f"slice(token_ids, {slice_offset} + 1, {slice_length}) AS token_ids",
        )
