"""Files on storage that all machines share, for tasks that write or read formats Spark has no writer or reader for.

Locations are plain paths or URIs, as in ``spark.checkpoint.dir``. Arrow's file systems reach local and mounted
folders, HDFS, S3, GCS and Azure storage from every task."""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyarrow import fs

# Hadoop's names of schemes that Arrow calls otherwise.
_SCHEMES = {"s3a": "s3", "s3n": "s3", "gs": "gs", "wasbs": "abfss"}


def open_storage(location: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``location``, and the path within it."""
    scheme, colon, rest = location.partition(":")
    if not colon or "/" in scheme:
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + unquote(rest).lstrip("/")
    return fs.FileSystem.from_uri(f"{_SCHEMES.get(scheme, scheme)}:{rest}")


class _Readable(io.RawIOBase):
    """An Arrow file that refuses a position before its start the way Python's own files do."""

    def __init__(self, file):
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        return self._file.readinto(buffer)

    def tell(self) -> int:
        return self._file.tell()

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        start = {io.SEEK_SET: 0, io.SEEK_CUR: self._file.tell(), io.SEEK_END: self._file.size()}[whence]
        if start + offset < 0:
            raise OSError("position before the start of the file")
        return self._file.seek(start + offset)

    def close(self) -> None:
        self._file.close()
        super().close()


def open_to_read(location: str) -> io.BufferedReader:
    """A file to read from any position, for libraries that expect one of Python's own."""
    storage, path = open_storage(location)
    return io.BufferedReader(_Readable(storage.open_input_file(path)))


@contextmanager
def whole_file(location: str) -> Iterator:
    """A stream to a file that appears under its name only once it is complete.

    A task that fails leaves nothing under that name, and one that is run again replaces what it wrote before."""
    storage, path = open_storage(location)
    folder, _, name = path.rpartition("/")
    storage.create_dir(folder, recursive=True)
    unfinished = f"{folder}/.{name}.{uuid.uuid4().hex}"
    try:
        with storage.open_output_stream(unfinished) as stream:
            yield stream
        storage.move(unfinished, path)
    except BaseException:
        if storage.get_file_info(unfinished).type != fs.FileType.NotFound:
            storage.delete_file(unfinished)
        raise


def files_in(location: str, suffixes: tuple[str, ...]) -> list[tuple[str, int]]:
    """Path and size of each finished file under a folder (or of the one file named), by name."""
    storage, path = open_storage(location)
    info = storage.get_file_info(path)
    found = [info] if info.type == fs.FileType.File else storage.get_file_info(fs.FileSelector(path, recursive=True))
    return sorted((f.path, f.size) for f in found
                  if f.type == fs.FileType.File and not f.base_name.startswith((".", "_")) and f.base_name.endswith(suffixes))
