"""File system operations that the DataFrame API does not provide."""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

import pyarrow.fs
from pyspark.sql import SparkSession


class Location:
    """A path on the Hadoop file system resolved from the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def modified_at(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def create_temporary_folder(self) -> None:
        """Create a new directory at this path and mark it for deletion on application exit."""
        if self.exists():
            raise FileExistsError(str(self))
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    @contextmanager
    def as_temporary_folder(self) -> Iterator[None]:
        """Create a new directory at this path and delete it when the context exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self._files.mkdirs(self._path)
        try:
            yield
        finally:
            self._files.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str, via: str) -> None:
        """Create this file atomically by writing to the temporary path `via` and renaming it."""
        temp_path = Location(self._spark, via)._path
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(str(self))


def open_in_task(qualified_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and path for use in a Python task."""
    scheme, authority = urlsplit(qualified_path)[:2]
    path = "/" + qualified_path.split(":", 1)[1].removeprefix(f"//{authority}").lstrip(
        "/"
    )
    scheme = "s3" if scheme == "s3a" else scheme
    fs, root = pyarrow.fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    return fs, root.rstrip("/") + path


def is_arrow_accessible(qualified_path: str) -> bool:
    """Return whether the file system of a Hadoop path is also accessible through Arrow."""
    try:
        fs, path = open_in_task(qualified_path)
        fs.get_file_info(path)
    except (OSError, pyarrow.ArrowException):
        return False
    return True


def read_range(qualified_path: str, start: int, stop: int) -> bytes:
    """Read the byte range `[start, stop)` of a file, stopping early at EOF."""
    fs, path = open_in_task(qualified_path)
    with fs.open_input_file(path) as file:
        return file.read_at(stop - start, start)
