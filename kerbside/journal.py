"""Structured logging for the jobs: JSON Lines in the format that `operators.logs` reads.

Records go to the "kerbside" logger, or to stderr if that logger has no handlers.
"""

import json
import logging
import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from kerbside.files import Folder
from kerbside.functions.json_text import encode_object

LOGGER = logging.getLogger("kerbside")
LOGGER.setLevel(logging.INFO)


@dataclass(frozen=True)
class StructuredLogger:
    """JSON logger for one service. If `copies` is set, each record is also saved there as a file."""

    service: str
    copies: Folder | None = None

    def info(self, stage: str, event: str, **fields: object) -> None:
        self._write(logging.INFO, stage, event, fields)

    def error(self, stage: str, event: str, error: object, **fields: object) -> None:
        """Log the first line of an error message. Reporting the stack trace is up to the caller."""
        summary = str(error).strip().partition("\n")[0] or type(error).__name__
        self._write(logging.ERROR, stage, event, fields | {"error": summary})

    @contextmanager
    def task(self, task_id: str) -> Iterator[None]:
        """Log the outcome of a workflow task. Exceptions are logged and re-raised."""
        try:
            yield
        except Exception as exc:
            self.error("orchestration", "task_failed", exc, task_id=task_id)
            raise
        self.info("orchestration", "task_finished", task_id=task_id)

    def warn_of_each(
        self, rows: DataFrame, stage: str, event: str, log_dir: Folder
    ) -> str:
        """Write one warning per row with Spark to a new folder in `log_dir` and return its path."""
        header = self._header(logging.WARNING, stage, event)
        line = encode_object(
            *[lit(header[name]).alias(name) for name in header], *rows.columns
        )
        path = (log_dir / f"{event}-{uuid.uuid4().hex}").path
        rows.select(line).write.text(path)
        return path

    def _header(self, level: int, stage: str, event: str) -> dict[str, str]:
        return dict(
            ts=datetime.now(UTC).isoformat(),
            level=logging.getLevelName(level),
            service=self.service,
            stage=stage,
            event=event,
        )

    def _write(
        self, level: int, stage: str, event: str, fields: dict[str, object]
    ) -> None:
        line = json.dumps(self._header(level, stage, event) | fields, default=str)
        if self.copies:
            (self.copies / f"{uuid.uuid4().hex}.jsonl").write_bytes(
                f"{line}\n".encode()
            )
        if LOGGER.handlers:
            LOGGER.log(level, line)
        else:
            sys.stderr.write(line + "\n")


BATCH_LOGGER = StructuredLogger("fleet-batch")
STREAMING_LOGGER = StructuredLogger("fleet-streaming")
PRODUCER_LOGGER = StructuredLogger("telemetry-producer")
