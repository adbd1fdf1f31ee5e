"""Daily CSV exports for users and downstream systems."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from kerbside import schemas
from kerbside.files import Folder

# RFC 4180 in UTF-8: a header row, embedded quotes doubled, and whitespace preserved.
CSV_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}


@dataclass(frozen=True)
class DailyExports:
    """One export per day, in the partition directory export=<prefix><date>.

    An export is a directory of part files, each with a header, so that no task has to write a whole
    day. Sort order is preserved when the part files are read in filename order.
    """

    folder: Folder
    prefix: str
    schema: str
    day_column: str

    def name(self) -> Column:
        """Return a column expression for each row's export name."""
        return concat(lit(self.prefix), col(self.day_column).cast("string"))

    def path(self, day: date) -> str:
        return (self.folder / f"export={self.prefix}{day}").path

    def named(self, df: DataFrame) -> DataFrame:
        """Add the `export` partition column required by `write`. Any sort must start with it."""
        return df.withColumn("export", self.name())

    def write(self, df: DataFrame) -> None:
        """Write the output of `named` in one job, overwriting only the days it contains."""
        writer = df.select("export", *schemas.names(self.schema)).write.partitionBy(
            "export"
        )
        writer.options(partitionOverwriteMode="dynamic", **CSV_FORMAT)
        writer.csv(self.folder.path, "overwrite")

    def write_empty(self, day: date) -> None:
        """Overwrite a day's export with a header-only file."""
        placeholder_columns = [
            lit("").alias(name) for name in schemas.names(self.schema)
        ]
        empty_df = self.folder.spark.range(0).select(*placeholder_columns)
        empty_df.write.options(**CSV_FORMAT).csv(self.path(day), "overwrite")

    def read(self, day: date) -> DataFrame:
        """Read a day's export with its schema. Empty strings become null, except in `vehicle_id`."""
        reader = self.folder.spark.read.schema(self.schema).options(**CSV_FORMAT)
        return reader.csv(self.path(day), multiLine=True).fillna("", ["vehicle_id"])
