"""Streaming file decompression with automatic codec detection."""

import bz2
import gzip
import io
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

_CHUNK_BYTES = 1 << 20


class CorruptFileError(ValueError):
    """Raised when a file cannot be fully decompressed."""


def iter_decompressed_chunks(file: BinaryIO) -> Iterator[bytes]:
    """Yield the contents of a seekable gzip, bzip2 or uncompressed file in chunks of up to 1 MiB.

    The codec is detected from the magic bytes. Concatenated members are read as one stream, and zero bytes after a
    member are treated as block padding.
    """
    magic = file.read(3)
    file.seek(0)
    if magic == b"BZh":
        yield from _iter_bzip2_chunks(file)
        return
    stream = (
        gzip.GzipFile(fileobj=file, mode="rb")
        if magic.startswith(b"\x1f\x8b")
        else file
    )
    try:
        yield from iter(partial(stream.read, _CHUNK_BYTES), b"")
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        raise CorruptFileError(error) from error


def unpack(data: bytes) -> bytes | None:
    """Decompress `data` in full using `iter_decompressed_chunks`, or return None if it is corrupt."""
    try:
        return b"".join(iter_decompressed_chunks(io.BytesIO(data)))
    except CorruptFileError:
        return None


def _iter_bzip2_chunks(file: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed bzip2 chunks. Unlike `bz2.open`, this rejects trailing garbage after the last member."""
    decompressor, buffer = None, b""
    while (decompressor and not decompressor.needs_input) or (
        buffer := buffer or file.read(_CHUNK_BYTES)
    ):
        if decompressor is None and not (buffer := buffer.lstrip(b"\0")):
            continue
        decompressor = decompressor or bz2.BZ2Decompressor()
        try:
            yield decompressor.decompress(buffer, _CHUNK_BYTES)
        except OSError as error:
            raise CorruptFileError(error) from error
        decompressor, buffer = (
            (None, decompressor.unused_data)
            if decompressor.eof
            else (decompressor, b"")
        )
    if decompressor:
        raise CorruptFileError("the last member is cut off")
