"""Read individual records from a WARC file (ISO 28500), uncompressed or gzipped per record."""

import io
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow.fs import FileSystem

RECORD_END = b"\r\n\r\n"

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_VERSION_BYTES = 10
_GZIP = re.compile(rb"\x1f\x8b\x08")
_READ_BYTES = 1 << 14


class WarcReader:
    """Random-access reader for an open WARC file."""

    def __init__(self, file: BinaryIO, size: int):
        self._file = file
        self._size = size
        self._gzipped = bool(_GZIP.match(file.read(3)))

    def candidates(self, start: int, stop: int) -> Iterator[tuple[int, int]]:
        """Yield ``(offset, next_offset)`` for each well-formed record starting in a byte range.

        A candidate may be a false positive: a record embedded in another record's payload.
        """
        self._file.seek(start)
        buffer = self._file.read(stop - start + _VERSION_BYTES)
        for magic_match in (_GZIP if self._gzipped else _VERSION).finditer(buffer):
            offset = start + magic_match.start()
            if offset < stop and (record := self.record_at(offset, with_block=False)):
                yield offset, record[2]

    def record_at(
        self, offset: int, with_block: bool = True
    ) -> tuple[dict, bytes, int] | None:
        """Return ``(fields, block, next_offset)``, or None if no valid record starts at ``offset``.

        Header fields are keyed by lowercase name.
        """
        self._file.seek(offset)
        stream, size = self._file, self._size
        if self._gzipped:
            member = self._inflate_member()
            stream, size = io.BytesIO(member), len(member)
        fields = _read_fields(stream)
        content_length = fields.get("content-length", "")
        if (
            not re.fullmatch(r"[0-9]{1,15}", content_length)
            or stream.tell() + int(content_length) > size
        ):
            return None
        block = stream.read(int(content_length)) if with_block else b""
        stream.seek(int(content_length) - len(block), io.SEEK_CUR)
        if stream.read(len(RECORD_END)) != RECORD_END or (
            self._gzipped and stream.read(1)
        ):
            return None
        return fields, block, self._file.tell()

    def _inflate_member(self) -> bytes:
        """Decompress the current gzip member and seek to its end. Return empty bytes if corrupt."""
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        try:
            while not decompressor.eof and (data := self._file.read(_READ_BYTES)):
                chunks.append(decompressor.decompress(data))
        except zlib.error:
            return b""
        self._file.seek(-len(decompressor.unused_data), io.SEEK_CUR)
        return b"".join(chunks) if decompressor.eof else b""


@contextmanager
def open_archive(uri: str) -> Iterator[WarcReader]:
    """Open a WARC file on any filesystem supported by Arrow."""
    filesystem, path = FileSystem.from_uri(uri)
    with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as file:
        yield WarcReader(file, file.raw.size())


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    if not _VERSION.fullmatch(stream.read(_VERSION_BYTES)):
        return {}
    fields, name = {}, None
    while (line := stream.readline().decode(errors="replace")) != "\r\n":
        if name and line.startswith((" ", "\t")):
            fields[name] += f" {line.strip()}"
            continue
        name, colon, value = line.partition(":")
        if not colon:
            return {}
        name = name.lower()
        fields[name] = value.strip()
    return fields
