"""A minimal Hadoop FileSystem wrapper that works on any file system Spark is configured for."""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


class Location:
    """A local or remote file or directory. ``location / "name"`` returns a child location."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(
            self.spark,
            self._file_system.makeQualified(self._hadoop_path).getParent().toString(),
        )

    @property
    def depth(self) -> int:
        """The number of slash-separated segments in the qualified URI, and so the segment index of a child's name."""
        return len(
            re.split(
                "/+", self._file_system.makeQualified(self._hadoop_path).toString()
            )
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._file_system.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """List the directory's entry names, sorted and without those Spark treats as hidden. Empty if it is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> "Location":
        """Create the directory and its parents if they don't exist."""
        if not self.exists():
            self._file_system.mkdirs(self._hadoop_path)
        return self

    def write_text(self, text: str) -> None:
        """Create a small text file, which must not exist yet."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Return the contents of a small text file."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory."""
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def create_once(self, write_fn: Callable[[str], None]) -> "CreatedLocation | None":
        """Create this location, unless it exists, by calling ``write_fn`` with a staging path.

        The output is written to a hidden path and then renamed, so readers never see partial data and a failed
        write is safe to retry. Returns None if the location already exists.
        """
        if self.exists():
            return None
        staging = CreatedLocation(
            self.spark, f"{self.parent.path}/_staged-{uuid.uuid4().hex}"
        )
        try:
            write_fn(staging.path)
            staging.move_to(self)
        except Exception:
            staging.remove()
            raise
        return CreatedLocation(self.spark, self.path)


class CreatedLocation(Location):
    """A location created by this process. Only these locations may be deleted."""

    def remove(self) -> None:
        """Delete the location recursively."""
        self._file_system.delete(self._hadoop_path, True)
