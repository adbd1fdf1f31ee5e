"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path whose file system is resolved from its URI scheme and the session's Hadoop config."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _open(self):
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def url(self) -> str:
        """Return the fully qualified URI, including the scheme even on the default file system."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._open()
        if not fs.exists(path):
            return []
        # Fetch all paths in one Py4J call instead of making three calls per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(
            entry.rpartition("/")[2] for entry in listing.split("\0") if entry
        )

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def sizes_of(self, pattern: str) -> list[int]:
        """Return the size in bytes of each file matching a glob relative to this folder."""
        fs, path = (self / pattern)._open()
        return [status.getLen() for status in fs.globStatus(path) or ()]

    def read_bytes(self) -> bytes:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self) -> None:
        fs, path = self._open()
        if not fs.mkdirs(path):
            raise OSError(f"could not create {self.path}")

    def write_bytes(self, content: bytes) -> None:
        """Write `content` to a new file at this path, failing if it already exists."""
        fs, path = self._open()
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        fs, path = self._open()
        if target.exists() or not fs.rename(path, target._open()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")


@dataclass(frozen=True)
class Staging(Folder):
    """A uniquely named staging folder owned by this run. Only staging folders may be deleted."""

    # Table readers ignore subfolders whose names start with an underscore.
    PREFIX = "_staging-"

    @classmethod
    def inside(cls, parent: Folder) -> "Staging":
        return cls(parent.spark, f"{parent.path}/{cls.PREFIX}{uuid.uuid4().hex}")

    def discard(self) -> None:
        fs, path = self._open()
        fs.delete(path, True)
