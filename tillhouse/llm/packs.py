"""Pack files of concatenated gzip members, written and read by byte range on any Arrow-supported file system.

Each task attempt writes to unique file names, and only files referenced by a committed Spark table are read,
so a failed or retried task leaves at worst an orphan file.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyarrow import NativeFile
from pyarrow.fs import FileSystem

TARGET_FILE_BYTES = 1 << 30
LOCATION_SCHEMA = "file string, offset bigint, length bigint"
_GZIP_WBITS = 16 + zlib.MAX_WBITS


class Location(NamedTuple):
    file: str
    offset: int
    length: int


class _PackStore:
    """Base class for accessing a directory of pack files, with at most one file open at a time."""

    def __init__(self, folder_uri: str):
        self._system, self._folder = FileSystem.from_uri(folder_uri)
        self._name: str | None = None
        self._file: NativeFile | None = None

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        self._name = self._file = None


class PackWriter(_PackStore):
    def __init__(
        self, folder_uri: str, suffix: str, file_bytes: int = TARGET_FILE_BYTES
    ):
        super().__init__(folder_uri)
        self._suffix = suffix
        self._file_bytes = file_bytes

    def append(self, content: bytes) -> Location:
        if self._file is None or self._file.tell() >= self._file_bytes:
            self.close()
            self._name = uuid.uuid4().hex + self._suffix
            self._file = self._system.open_output_stream(
                f"{self._folder}/{self._name}", compression=None
            )
        compressor = zlib.compressobj(4, wbits=_GZIP_WBITS)
        member = compressor.compress(content) + compressor.flush()
        offset = self._file.tell()
        self._file.write(member)
        return Location(self._name, offset, len(member))


class PackReader(_PackStore):
    def read(self, locations: Sequence[Location]) -> Iterator[bytes]:
        """Fetch nearby gzip members from one file in a single range read and yield their decompressed contents."""
        if locations[0].file != self._name:
            self.close()
            self._name = locations[0].file
            self._file = self._system.open_input_file(f"{self._folder}/{self._name}")
        start = min(member.offset for member in locations)
        buffer = self._file.read_at(
            max(member.offset + member.length for member in locations) - start, start
        )
        for _, offset, length in locations:
            yield zlib.decompress(
                buffer[offset - start : offset - start + length], _GZIP_WBITS
            )
