"""Files of concatenated gzip members, as tasks write them and read them by range."""

import gzip
import uuid
from contextlib import AbstractContextManager

from lakeshift.sources.task_files import TaskFileSystems

_COMPRESSION_LEVEL = 4


class GzipMemberWriter(AbstractContextManager):
    """A new file that gets its name, which no other attempt uses, only once it is complete."""

    def __init__(self, folder: str, suffix: str):
        name = uuid.uuid4().hex
        self.uri = f"{folder}/{name}{suffix}"
        self.size = 0
        self._store, path = TaskFileSystems().locate(folder)
        self._draft = f"{path}/.{name}.open"
        self._path = f"{path}/{name}{suffix}"
        self._store.create_dir(path)
        self._stream = self._store.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )

    def append(self, content: bytes) -> tuple[int, int]:
        """Add a member, and return its offset and length."""
        member = gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)
        self._stream.write(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def __exit__(self, failure, *_):
        self._stream.close()
        if failure:
            self._store.delete_file(self._draft)
        else:
            self._store.move(self._draft, self._path)


class GzipMemberReader(AbstractContextManager):
    """Reads single members, and keeps the last file open for the next one."""

    def __init__(self):
        self._stores = TaskFileSystems()
        self._uri = None
        self._file = None

    def read(self, uri: str, offset: int, length: int) -> bytes:
        if uri != self._uri:
            self.__exit__()
            store, path = self._stores.locate(uri)
            self._uri, self._file = uri, store.open_input_file(path)
        return gzip.decompress(self._file.read_at(length, offset))

    def __exit__(self, *_):
        if self._file is not None:
            self._file.close()
