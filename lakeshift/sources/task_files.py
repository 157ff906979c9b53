"""Executor-side operations on individual files and directories.

Spark has no operator for copying a file or listing the directories named in a column. This module
is pickled by value with the tasks that use it, so executors need pyarrow but not this package.
"""

import hashlib
import os
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from datetime import UTC, datetime

from pyarrow import fs
from pyspark import cloudpickle

_BLOCK_BYTES = 8 * 1024 * 1024

#: File name suffix for a copy that has not been verified yet.
IN_PROGRESS_SUFFIX = ".copying"

# Maps each Hadoop URI scheme supported in tasks to its Arrow equivalent.
SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "s3n": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
    "wasb": "abfs",
    "wasbs": "abfss",
}

_URI_PATTERN = re.compile(r"(?s)(?:([\w+.-]+):(?://([^/]*))?)?(.*)")


def _decode_name(name: bytes) -> str:
    try:
        return name.decode()
    except UnicodeDecodeError as error:
        raise OSError(f"the name {name} is no UTF-8") from error


def _get_size_and_mtime(info: fs.FileInfo) -> tuple[int | None, datetime | None]:
    return info.size, info.mtime and info.mtime.astimezone(UTC)


class TaskFileSystems:
    """File operations backed by a per-task cache of filesystem clients.

    Paths without a scheme resolve as in Spark: they use the filesystem of ``working_dir``, and
    relative paths resolve against that directory.
    """

    def __init__(self, working_dir: str = "file:/"):
        self._default = _URI_PATTERN.fullmatch(working_dir).groups()
        self._opened = {}

    def locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        """Resolve a URI to a filesystem and path. Percent signs are literal, as in Hadoop."""
        scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups()
        if scheme is None:
            scheme, authority, working_dir = self._default
            path = os.path.join(working_dir, path)
        if scheme == "file":
            return fs.LocalFileSystem(), path
        root = f"{SCHEMES.get(scheme, scheme)}://{authority or ''}/"
        if root not in self._opened:
            self._opened[root] = fs.FileSystem.from_uri(root)
        filesystem, base_path = self._opened[root]
        return filesystem, base_path.rstrip("/") + path

    def _info(self, uri: str) -> fs.FileInfo:
        filesystem, path = self.locate(uri)
        return filesystem.get_file_info(path)

    def exists(self, uri: str) -> bool:
        return self._info(uri).type != fs.FileType.NotFound

    def is_vacant(self, uri: str) -> bool:
        """Return whether the path is missing or is an empty directory."""
        return (
            not any(self.entries(uri)) if self.is_folder(uri) else not self.exists(uri)
        )

    def is_folder(self, uri: str) -> bool:
        return self._info(uri).type == fs.FileType.Directory

    def size(self, uri: str) -> int | None:
        """Return the file size in bytes, or None if there is no such file."""
        return self._info(uri).size

    def measure(self, uri: str) -> tuple[int | None, datetime | None]:
        return _get_size_and_mtime(self._info(uri))

    def entries(
        self, directory: str
    ) -> Iterator[tuple[str, bool, int | None, datetime | None]]:
        """Yield (name, is_dir, size, mtime) for each direct child of a directory, if it exists.

        Local and mounted directories are streamed without size or mtime, which would cost a request
        per entry. Other Arrow filesystems return the full listing at once.
        """
        if not self.is_folder(directory):
            return
        filesystem, path = self.locate(directory)
        if isinstance(filesystem, fs.LocalFileSystem):
            with os.scandir(os.fsencode(path)) as listing:
                yield from (
                    (_decode_name(entry.name), entry.is_dir(), None, None)
                    for entry in listing
                )
            return
        for info in filesystem.get_file_info(fs.FileSelector(path)):
            yield info.base_name, info.type == fs.FileType.Directory, *_get_size_and_mtime(
                info
            )

    def create_folder(self, uri: str) -> None:
        filesystem, path = self.locate(uri)
        filesystem.create_dir(path)

    def write(self, uri: str, content: Iterable[bytes] = ()) -> None:
        """Write a file, creating parent directories as needed."""
        self.create_folder(uri.rpartition("/")[0])
        filesystem, path = self.locate(uri)
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=1 << 16
        ) as stream:
            for chunk in content:
                stream.write(chunk)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory created by this run. No-op if it was already moved."""
        if self.exists(source) or not self.exists(target):
            self.create_folder(target.rpartition("/")[0])
            filesystem, path = self.locate(source)
            filesystem.move(path, self.locate(target)[1])

    def publish_folder(self, staging_dir: str | None, target_dir: str) -> None:
        """Commit a flat staging directory to ``target_dir``, or create an empty one if given None.

        Falls back to copying the files if the rename fails (as on object stores) or the target
        already exists. In that case, the target must not contain any other files.
        """
        if staging_dir is None:
            return self.create_folder(target_dir)
        if not self.exists(staging_dir):
            return self.move(staging_dir, target_dir)
        if not self.exists(target_dir):
            with suppress(OSError, NotImplementedError):
                return self.move(staging_dir, target_dir)
        pending_names = {name for name, *_ in self.entries(staging_dir)}
        for name in {
            name
            for name, *_ in self.entries(target_dir)
            if not name.endswith(IN_PROGRESS_SUFFIX)
        }:
            if (
                self.compare(f"{staging_dir}/{name}", f"{target_dir}/{name}")[0]
                != "EQUAL"
            ):
                raise FileExistsError(f"{target_dir} is in use")
            pending_names.remove(name)
        for name in pending_names:
            self.copy(f"{staging_dir}/{name}", f"{target_dir}/{name}")

    def withdraw(self, uri: str) -> None:
        """Delete a file or directory created by this run. Directories containing files are kept."""
        filesystem, path = self.locate(uri)
        with suppress(FileNotFoundError):
            if not self.is_folder(uri):
                return filesystem.delete_file(path)
            listing = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            if not any(info.is_file for info in listing):
                filesystem.delete_dir(path)

    def _blocks(self, uri: str) -> Iterator[bytes]:
        filesystem, path = self.locate(uri)
        with filesystem.open_input_stream(path, compression=None) as stream:
            while block := stream.read(_BLOCK_BYTES):
                yield block

    def checksum(self, uri: str) -> str:
        digest = hashlib.sha256()
        for block in self._blocks(uri):
            digest.update(block)
        return digest.hexdigest()

    def compare(
        self, source: str, target: str, source_checksum: str | None = None
    ) -> tuple[str, str | None]:
        """Return MISSING, DIFFERENT or EQUAL, plus the source checksum if given or computed.

        Contents are read only if the sizes match. Passing ``source_checksum`` skips the source read.
        """
        target_size = self.size(target)
        if target_size is None:
            both_dirs = self.is_folder(target) and self.is_folder(source)
            return (
                "EQUAL" if both_dirs and self.is_vacant(source) else "MISSING"
            ), source_checksum
        if target_size != self.size(source):
            return "DIFFERENT", source_checksum
        checksum = source_checksum or self.checksum(source)
        return "EQUAL" if self.checksum(target) == checksum else "DIFFERENT", checksum

    def copy(self, source: str, target: str) -> str | None:
        """Copy to a hidden temporary file, verify it, then rename it to ``target``.

        Returns the checksum. A source directory must be empty, and readable so this can be checked.
        """
        if self.is_folder(source):
            if not self.is_vacant(source):
                raise IsADirectoryError(f"{source} has files that weren't listed")
            return self.create_folder(target)
        if self.size(source) is None:
            raise FileNotFoundError(f"{source} doesn't exist")
        target_dir = target.rpartition("/")[0]
        temp_uri = f"{target_dir}/.{uuid.uuid4().hex}{IN_PROGRESS_SUFFIX}"
        filesystem, temp_path = self.locate(temp_uri)
        self.create_folder(target_dir)
        digest = hashlib.sha256()
        stream = filesystem.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                for block in self._blocks(source):
                    digest.update(block)
                    stream.write(block)
            if self.compare(source, temp_uri, digest.hexdigest())[0] != "EQUAL":
                raise OSError(f"the copy of {source} differs from it")
            filesystem.move(temp_path, self.locate(target)[1])
        except OSError:
            filesystem.delete_file(temp_path)
            raise
        return digest.hexdigest()

    def _range_blocks(self, uri: str, offset: int, length: int) -> Iterator[bytes]:
        """Yield a byte range in blocks, stopping early at end of file."""
        filesystem, path = self.locate(uri)
        with filesystem.open_input_file(path) as file:
            end = min(offset + length, file.size())
            for start in range(offset, end, _BLOCK_BYTES):
                yield file.read_at(min(_BLOCK_BYTES, end - start), start)

    def range_digest(
        self, uri: str, offset: int, length: int
    ) -> tuple[str | None, int]:
        """Return (SHA-256, bytes read) for a byte range, or (None, 0) if the file is missing."""
        if not self.exists(uri):
            return None, 0
        digest, bytes_read = hashlib.sha256(), 0
        for block in self._range_blocks(uri, offset, length):
            digest.update(block)
            bytes_read += len(block)
        return digest.hexdigest(), bytes_read

    def compare_range(
        self, source: str, target: str, offset: int, length: int
    ) -> tuple:
        """Return a byte range's source and target digests, plus EQUAL, DAMAGED or INCOMPLETE."""
        source_digest, source_length = self.range_digest(source, offset, length)
        if source_length < length:
            raise OSError(f"{source} has shrunk")
        target_digest, target_length = self.range_digest(target, offset, length)
        status = "EQUAL" if target_digest == source_digest else "DAMAGED"
        return (
            source_digest,
            target_digest,
            "INCOMPLETE" if target_length < length else status,
        )

    def begin_repair(self, source: str, target: str) -> bool:
        """Prepare ``target`` for byte-range writes and return whether they are supported.

        If they are not, the whole file is recopied instead. An incomplete target is never padded,
        so its size can't be mistaken for that of a complete copy.
        """
        filesystem, path = self.locate(target)
        if not isinstance(filesystem, fs.LocalFileSystem):
            self.copy(source, target)
            return False
        if not self.exists(target):
            self.write(target)
        if (source_size := self.size(source)) is not None and os.path.getsize(
            path
        ) > source_size:
            os.truncate(path, source_size)
        return True

    def copy_range(self, source: str, target: str, offset: int, length: int) -> None:
        with open(self.locate(target)[1], "r+b") as file:
            file.seek(offset)
            file.writelines(self._range_blocks(source, offset, length))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
