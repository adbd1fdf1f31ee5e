"""JDBC sink that copies results for dashboards that can only query a relational database."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class JdbcSink:
    """A JDBC database sink. The JDBC driver must be on Spark's classpath.

    `options`, such as user and password, are passed to Spark's JDBC writer. `connections` caps the
    number of concurrent connections, regardless of the job's task count.
    """

    url: str = field(repr=False)
    options: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to a table. Not idempotent: a retried task or batch writes duplicates."""
        default_options = {
            "batchsize": "1000",
            "isolationLevel": "READ_COMMITTED",
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(self.url, table, "append", default_options | self.options)
