"""File operations for tables and checkpoints on any file system that Spark supports."""

import re
import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system. Deleting and overwriting are not supported."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def partitions(self, column: str) -> list[str]:
        """Return the sorted partition values from the ``<column>=<value>`` subdirectories."""
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        # Concatenate the paths in the JVM to avoid one Py4J call per path.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(re.findall(rf"/{column}=([\w.+-]+)[,}}]", listing))

    def move_to(self, target: "Location") -> None:
        """Rename atomically so that readers never see partial contents."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_if_absent(self, text: str) -> str:
        """Create a small text file if it does not exist, and return the file's contents."""
        if self.exists():
            return self.read_text()
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)
        return text

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
