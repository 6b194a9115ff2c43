"""Streaming file I/O between tasks and shared storage, for formats Spark has no writer for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from marketlens.storage.files import Location

BUFFER_BYTES = 2**20


class TaskFolder:
    """A directory accessible from tasks, on a mounted file system, HDFS or an object store."""

    def __init__(self, uri: str) -> None:
        encoded_uri = quote(uri.replace("s3a://", "s3://", 1), safe="/:@")
        self._system, self._path = fs.FileSystem.from_uri(encoded_uri)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temp file and rename on success, so failed tasks never expose partial data."""
        self._system.create_dir(self._path)
        temp_path = f"{self._path}/.{name}.{uuid.uuid4().hex}"
        with self._system.open_output_stream(temp_path, None, BUFFER_BYTES) as stream:
            yield stream
        self._system.move(temp_path, f"{self._path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        return self._system.open_input_file(f"{self._path}/{name}")

    def read(self, name: str, offset: int, length: int) -> bytes:
        with self.open(name) as file:
            return file.read_at(length, offset)


def resolve_folder(spark: SparkSession, path: str) -> TaskFolder:
    """Return a ``TaskFolder`` for the path, resolved the same way Spark resolves it."""
    return TaskFolder(Location(spark, path).uri())


def require_empty_folder(spark: SparkSession, path: str) -> TaskFolder:
    """Return an output ``TaskFolder``, raising ``FileExistsError`` if it is not empty."""
    if Location(spark, path).names():
        raise FileExistsError(f"{path} is not empty.")
    return resolve_folder(spark, path)
