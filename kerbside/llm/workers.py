"""Helpers for running this package's vectorized code in the executors' Python workers."""

import io
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

import kerbside
from kerbside.files import Folder
from kerbside.llm.texts import CHUNK_BYTES, iter_chunks
from kerbside.session import new_temp_path

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]

_prepared_app_ids: set[str] = set()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the workers, and cap the Arrow batch size unless already configured."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, CHUNK_BYTES)
    sc = spark.sparkContext
    package_dir = Path(kerbside.__file__).parent
    # If the package is not a directory, it came from an archive that spark-submit already shipped.
    if sc.applicationId not in _prepared_app_ids and package_dir.is_dir():
        archive = Folder(spark, new_temp_path(spark, "kerbside") + ".zip")
        archive.write_bytes(_zip_package(package_dir))
        sc.addPyFile(archive.url())
        _prepared_app_ids.add(sc.applicationId)


def sanitized_text() -> Column:
    """Return the `text` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def map_texts(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, in size-bounded chunks of whole texts.

    The function is broadcast, so each worker deserializes its model once and reuses it across tasks.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    @arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.value(chunk) for chunk in iter_chunks(texts)]
        )

    return apply_in_chunks(sanitized_text())


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` to each partition's iterator of Arrow record batches."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)
