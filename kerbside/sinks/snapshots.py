"""Single-writer snapshot tables that hold current state and are always overwritten in full."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from kerbside import schemas
from kerbside.files import Folder
from kerbside.operators.rows import create_empty_df
from kerbside.sinks.tables import Tally

_SLOTS = ("even", "odd")
_VERSION_PREFIX = "_version-"


@dataclass(frozen=True)
class Snapshot:
    """A table whose versions alternate between two directories and are committed by a marker.

    A new version can therefore be computed from the current one, a failed write loses no data, and
    readers never see a partial write.
    """

    name: str
    folder: Folder
    schema: str

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame stays valid only through the next `replace`."""
        spark = self.folder.spark
        version = self._version()
        if not version:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(self._slot(version).path)

    def label(self) -> str:
        """Return the current version's label, which lets the writer detect a repeated write."""
        return max(self._marks(), default=(0, ""))[1]

    def replace(self, df: DataFrame, label: str = "") -> Tally:
        version = self._version() + 1
        observation = Observation()
        output_df = df.selectExpr(*schemas.names(self.schema))
        observed_df = output_df.observe(observation, count("*").alias("rows"))
        observed_df.write.parquet(self._slot(version).path, "overwrite")
        (self._slot(version) / f"{_VERSION_PREFIX}{version}-{label}").create()
        return Tally.of(**observation.get)

    def _slot(self, version: int) -> Folder:
        return self.folder / _SLOTS[version % len(_SLOTS)]

    def _marks(self) -> list[tuple[int, str]]:
        """Return the version number and label of each committed version."""
        names = [name for slot in _SLOTS for name in (self.folder / slot).names()]
        markers = [
            n.removeprefix(_VERSION_PREFIX)
            for n in names
            if n.startswith(_VERSION_PREFIX)
        ]
        return [
            (int(version), label)
            for version, _, label in (m.partition("-") for m in markers)
        ]

    def _version(self) -> int:
        return max(self._marks(), default=(0, ""))[0]
