"""Executor-side helpers for listing the members of a zip archive and reading them individually.

Members are streamed rather than extracted to disk, so no member path is ever written to and memory usage
grows only with the longest record.
"""

import codecs
import hashlib
import io
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator
from itertools import dropwhile

from pyspark import cloudpickle

from wakeline.files import open_in_task
from wakeline.functions.csv_text import UNTERMINATED_RECORD, WELL_QUOTED_RECORD

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 2**20
# An entry embeds the member's compressed bytes unless they can be read from the archive's location.
ZIP_ENTRY_SCHEMA = """
    member_no int, member_path string, method int, crc bigint, n_bytes bigint, n_packed bigint,
    location string, start bigint, packed binary"""

# Exceptions the zip reader raises for truncated, corrupt, encrypted or unsupported content.
CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_LINE_PATTERN = re.compile(rb"[^\n]*+\n|[^\n]++")
_INCOMPLETE_RECORD_PATTERN = re.compile(UNTERMINATED_RECORD.encode())
_COMPLETE_RECORD_PATTERN = re.compile(rf"{WELL_QUOTED_RECORD}\r?(?:\n|\Z)".encode())
_RECORD_PATTERN = re.compile(
    rb'(?!\Z)(?:[^"\n]*+\n|%b|%b\Z|%b)'
    % (
        _COMPLETE_RECORD_PATTERN.pattern,
        _INCOMPLETE_RECORD_PATTERN.pattern,
        _LINE_PATTERN.pattern,
    )
)


class StorageError(Exception):
    """Raised when an archive cannot be read from storage. This does not imply that it is corrupt."""


class _ArchiveReader(io.RawIOBase):
    def __init__(self, location: str):
        self._location, self._position = location, 0
        self._file = self._fetch(open_in_task, location)

    def _fetch(self, func, *args):
        try:
            return func(*args)
        except (OSError, ValueError) as error:
            raise StorageError(self._location) from error

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if (position := offset + (0, self._position, self._file.size())[whence]) < 0:
            raise OSError("before the start of the archive")
        self._position = min(position, self._file.size())
        return self._position

    def readinto(self, buffer) -> int:
        data = self._fetch(self._file.read_at, len(buffer), self._position)
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _open_archive(location: str | None, content: bytes | None) -> io.IOBase:
    return io.BytesIO(content) if location is None else _ArchiveReader(location)


def entries(archive: dict) -> Iterator[dict]:
    """Yield a ``ZIP_ENTRY_SCHEMA`` row for each member of an archive, given its ``location`` or ``zip_bytes``."""
    location = archive.get("location")
    with _open_archive(location, archive.get("zip_bytes")) as file, zipfile.ZipFile(
        file
    ) as zip_file:
        for member_no, info in enumerate(zip_file.infolist(), 1):
            # Opening a member validates its local header and positions the file at its compressed data.
            zip_file.open(info).close()
            data_source = (
                {"start": file.tell()}
                if location
                else {"packed": file.read(info.compress_size)}
            )
            if max(info.file_size, info.compress_size) > sys.maxsize:
                raise zipfile.BadZipFile("impossible size")
            compression = {
                "method": info.compress_type,
                "crc": info.CRC,
                "n_packed": info.compress_size,
            }
            member = {
                "member_no": member_no,
                "member_path": info.orig_filename,
                "n_bytes": info.file_size,
            }
            yield member | compression | data_source | {"location": location}


def _open_member(entry: dict) -> zipfile.ZipExtFile:
    """Open a member for reading. Its checksum is verified when it is read to the end."""
    info = zipfile.ZipInfo(entry["member_path"])
    file = _open_archive(entry["location"], entry["packed"])
    info.compress_type, info.CRC = entry["method"], entry["crc"]
    info.file_size, info.compress_size = entry["n_bytes"], entry["n_packed"]
    file.seek(entry["start"] or 0)
    return zipfile.ZipExtFile(file, "r", info, close_fileobj=True)


def fingerprint(entry: dict) -> dict:
    """Return a member's ``sha256`` digest and its actual uncompressed size as ``n_bytes``."""
    digest, size = hashlib.sha256(), 0
    with _open_member(entry) as member:
        while block := member.read(BLOCK_BYTES):
            digest.update(block)
            size += len(block)
    return {"n_bytes": size, "sha256": digest.hexdigest()}


def _count_remaining_record_bytes(lookahead: zipfile.ZipExtFile, start: int) -> int:
    """Count the bytes from ``start``, inside a quoted field, to the record's end; 0 if malformed or unterminated."""
    lookahead.seek(start)
    for line in lookahead:
        if not _INCOMPLETE_RECORD_PATTERN.fullmatch(b'"' + line):
            return (
                lookahead.tell() - start
                if _COMPLETE_RECORD_PATTERN.fullmatch(b'"' + line)
                else 0
            )
    return 0


def _iter_record_blocks(entry: dict) -> Iterator[list[bytes]]:
    """Yield blocks of a member's records, including line endings, split by the same rules as ``csv_files``."""
    with _open_member(entry) as member, _open_member(entry) as lookahead:
        block, pending = member.readline().removeprefix(codecs.BOM_UTF8), b""
        while block := block + member.read(BLOCK_BYTES) + member.readline():
            records, block = _RECORD_PATTERN.findall(pending + block), b""
            pending = (
                records.pop()
                if _INCOMPLETE_RECORD_PATTERN.fullmatch(records[-1])
                else b""
            )
            if len(pending) > BLOCK_BYTES:
                # Look ahead instead of buffering, or one unmatched quote could load the whole member into memory.
                remainder = member.read(
                    _count_remaining_record_bytes(lookahead, member.tell())
                )
                records, pending = (
                    records
                    + (
                        [pending + remainder]
                        if remainder
                        else _LINE_PATTERN.findall(pending)
                    ),
                    b"",
                )
            yield records
        yield _LINE_PATTERN.findall(pending)


def iter_csv_chunks(entry: dict) -> Iterator[dict]:
    """Yield a member's ``header_line``, then chunks of records (``texts``) numbered from ``first_no``, as bytes."""
    next_record_no = 0
    for records in _iter_record_blocks(entry):
        if not next_record_no and (
            records := list(
                dropwhile(lambda record: not record.strip(b" \r\n"), records)
            )
        ):
            yield {"header_line": records.pop(0)}
            next_record_no = 1
        if records:
            yield {"first_no": next_record_no, "texts": records}
            next_record_no += len(records)
