"""Audit log of table writes, used to check freshness without scanning the table."""

import json
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from kerbside.files import Folder
from kerbside.operators.rows import create_empty_df

_SCHEMA = "written_at timestamp, rows bigint"


def _format_hour(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).isoformat(timespec="hours").removesuffix("+00:00")


@dataclass(frozen=True)
class WriteAuditLog:
    """An audit log with one small JSON file per write, grouped into hourly directories."""

    folder: Folder

    def add(self, row_count: int) -> None:
        """Record a write of `row_count` rows at the current time. Empty writes are not logged."""
        if row_count:
            now = datetime.now(UTC)
            entry = json.dumps({"written_at": now.isoformat(), "rows": row_count})
            (self.folder / _format_hour(now) / f"{uuid.uuid4().hex}.json").write_bytes(
                entry.encode()
            )

    def latest(self, now: datetime) -> DataFrame:
        """Read `written_at` and `rows` for the last two hours with writes, up to the hour of `now`."""
        hours = [hour for hour in self.folder.names() if hour <= _format_hour(now)][-2:]
        if not hours:
            return create_empty_df(self.folder.spark, _SCHEMA)
        return self.folder.spark.read.json(
            [(self.folder / hour).path for hour in hours], _SCHEMA
        )
