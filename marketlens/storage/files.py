"""Small-file I/O on any file system that Spark supports: local, HDFS or an object store."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved through the Hadoop FileSystem API as Spark does."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is the same for equivalent forms of the path."""
        return self._system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._system.exists(self._handle)

    def is_complete(self) -> bool:
        """Check for the ``_SUCCESS`` marker that Spark adds when it finishes a write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )

    def numbers(self, suffix: str) -> list[int]:
        """Return the sorted numbers of the directory entries named ``<number><suffix>``."""
        stems = [
            name.removesuffix(suffix) for name in self.names() if name.endswith(suffix)
        ]
        return sorted(int(stem) for stem in stems if stem.isdecimal())

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files in the directory."""
        return self._system.getContentSummary(self._handle).getLength()

    def signature(self) -> str:
        """Return a fingerprint that changes when the file or directory contents are replaced."""
        if not self.exists():
            return "absent"
        summary = self._system.getContentSummary(self._handle)
        modified_at = self._system.getFileStatus(self._handle).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, modified {modified_at}"

    def read_text(self) -> str:
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._handle, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
