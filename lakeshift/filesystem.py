"""Helpers for small control files and single directories on any filesystem the session can access.

Table data never passes through this module; it is read and written by Spark tasks.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, uri: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a path under ``parent`` that is unique across runs."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex[:16]}"


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified path, with scheme and authority and without dot segments."""
    fs, path = _get_filesystem_and_path(spark, uri)
    return fs.makeQualified(path).toString()


def working_dir(spark: SparkSession) -> str:
    """Return the fully qualified directory against which Spark resolves paths without a scheme."""
    return qualify_path(spark, ".")


def exists(spark: SparkSession, uri: str) -> bool:
    fs, path = _get_filesystem_and_path(spark, uri)
    return fs.exists(path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def read_text(spark: SparkSession, uri: str) -> str:
    fs, path = _get_filesystem_and_path(spark, uri)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, uri: str, text: str) -> None:
    """Write a new file atomically by writing to a temporary file and renaming it."""
    fs, path = _get_filesystem_and_path(spark, uri)
    _, temp_path = _get_filesystem_and_path(
        spark, make_unique_path(path.getParent().toString(), "_draft")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, path):
        raise OSError(f"could not publish {uri}")


class ScratchDirectory:
    """A uniquely named temporary directory. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self._path = make_unique_path(parent, prefix)

    @property
    def path(self) -> str:
        return self._path

    def hand_over(self, uri: str) -> None:
        """Rename the directory to ``uri``, which must not exist. ``remove`` then has no effect."""
        fs, path = _get_filesystem_and_path(self._spark, self._path)
        _, final_path = _get_filesystem_and_path(self._spark, uri)
        fs.mkdirs(final_path.getParent())
        if fs.exists(final_path) or not fs.rename(path, final_path):
            raise OSError(f"could not move {self._path} to {uri}")

    def remove(self) -> None:
        fs, path = _get_filesystem_and_path(self._spark, self._path)
        fs.delete(path, True)


@contextmanager
def drafted(spark: SparkSession, folder: str) -> Iterator[ScratchDirectory]:
    """Yield a temporary sibling of ``folder``, renamed to it on success and deleted on failure."""
    temp_dir = ScratchDirectory(spark, folder.rpartition("/")[0], "loading")
    try:
        yield temp_dir
        temp_dir.hand_over(folder)
    finally:
        temp_dir.remove()
