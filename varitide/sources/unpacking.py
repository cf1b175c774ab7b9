"""Decompress, extract and parse dump files, which Spark cannot read natively.

Files are streamed, so a task holds one record batch at a time regardless of dump size. Field
interpretation and file validation are handled in `varitide.sources.dumps`.
"""

from __future__ import annotations

import bz2
import codecs
import gzip
import io
import lzma
import math
import tarfile
import zipfile
import zlib
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from itertools import chain
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from varitide.schema import SAMPLE_FIELDS
from varitide.sources.records import LineBlock, RecordBlock, parse_records

BLOCK_BYTES = 4 * 2**20
_DRAIN_BYTES = 2**20

# Each file or split yields its records followed by a status row, the only row with `file_status`.
UNPACKED_SCHEMA = pa.schema(
    [
        ("file_id", pa.int64()),
        *[(field.name, pa.string()) for field in SAMPLE_FIELDS],
        ("other_columns", pa.map_(pa.string(), pa.string())),
        ("file_name", pa.string()),
        ("file_status", pa.string()),
        ("problem", pa.string()),
        ("headers", pa.list_(pa.string())),
        ("rows_read", pa.int64()),
    ]
)

_DAMAGE = (
    EOFError,
    OSError,
    ValueError,
    NotImplementedError,
    lzma.LZMAError,
    tarfile.TarError,
    zipfile.BadZipFile,
    zlib.error,
)


class DumpLayout(NamedTuple):
    """Read options that locate the table in a dump and select its columns.

    Attributes:
        member: The name of the archive member that contains the table.
        headers: The columns to read. Defaults to all columns.
        keep_repeats: Whether duplicate headers are kept with a suffix (``Note.1``) or ignored.
    """

    member: str = "metadata.tsv"
    separator: str = "\t"
    headers: Collection[str] | None = None
    keep_repeats: bool = True


class InvalidDumpError(Exception):
    """Raised when a file is not a valid dump. The arguments are the file status and the reason."""


class StorageReadError(Exception):
    """Raised on a storage failure, which must trigger a task retry rather than reject the dump."""


class _StorageReader(io.RawIOBase):
    """A file wrapper that distinguishes storage read errors from corrupt content."""

    def __init__(self, handle: pa.NativeFile):
        self._handle = handle

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._handle.seek(offset, whence)

    def readinto(self, buffer) -> int:
        try:
            return self._handle.readinto(buffer)
        except OSError as error:
            raise StorageReadError(str(error)) from error


class _CountingReader:
    """A stream wrapper that counts bytes read, since not all decompressors report a position."""

    def __init__(self, stream: BinaryIO):
        self._stream, self.position = stream, 0

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        self.position += len(data)
        return data


def _open_decompressed(raw_stream: BinaryIO, suffix: str) -> BinaryIO:
    if suffix == "zip":
        archive = zipfile.ZipFile(raw_stream)
        members = [member for member in archive.infolist() if not member.is_dir()]
        if len(members) != 1 or members[0].flag_bits & 1:
            raise ValueError(
                "a zipped dump must hold exactly one file, without a password"
            )
        return archive.open(members[0])
    if suffix == "zst":
        return io.BufferedReader(pa.CompressedInputStream(raw_stream, "zstd"))
    codec = {"gz": gzip, "bz2": bz2, "xz": lzma}.get(suffix)
    return codec.open(raw_stream) if codec else raw_stream


def _read_line_blocks(table: BinaryIO, size: float = math.inf) -> Iterator[bytes]:
    """Yield blocks of newline-terminated lines that start within the next `size` bytes."""
    while size > 0 and (block := table.read(min(BLOCK_BYTES, size))):
        block += b"" if block.endswith(b"\n") else table.readline()
        size -= len(block)
        yield block if block.endswith(b"\n") else block + b"\n"


def _read_member_blocks(stream: BinaryIO, member: str) -> Iterator[bytes]:
    """Yield line blocks from a tar member, then drain the archive to verify its integrity."""
    found, reader = False, _CountingReader(stream)
    with tarfile.open(fileobj=reader, mode="r|") as archive:
        for entry in archive:
            if entry.name == member and entry.isfile() and not found:
                found = True
                yield from _read_line_blocks(archive.extractfile(entry))
    while reader.read(_DRAIN_BYTES):
        pass
    if reader.position < archive.offset + tarfile.BLOCKSIZE:
        raise EOFError("the archive ends before its end-of-archive block")
    if not found:
        raise InvalidDumpError("missing_member", f"the archive has no member {member}")


def _table(
    file: dict, raw_stream: BinaryIO, layout: DumpLayout
) -> tuple[list[str], Iterator[RecordBlock]]:
    """Return a file's header and records, limited to the byte range in ``piece`` if it is set."""
    suffixes = file["file_name"].rsplit("/", 1)[-1].lstrip(".").split(".")[1:]
    if not {"tar", "tsv", "csv"}.intersection(suffixes):
        raise InvalidDumpError(
            "bad_suffix", "the name has no .tar, .tsv or .csv suffix"
        )
    stream = _open_decompressed(raw_stream, suffixes[-1])
    start, stop = file.get("piece") or (0, math.inf)
    blocks = (
        _read_member_blocks(stream, layout.member)
        if "tar" in suffixes
        else _read_line_blocks(stream, stop)
    )
    first_block = next(blocks, b"").removeprefix(codecs.BOM_UTF8)
    records = parse_records(chain([first_block], blocks), layout.separator)
    if (first_records := next(records, None)) is None:
        raise ValueError("the table has no header")
    header = first_records.pop_first()
    if not start:
        return header, chain([first_records], records)
    stream.seek(start)
    return header, parse_records(
        _read_line_blocks(stream, stop - start), layout.separator
    )


def _map_column_positions(header: list[str], keep_repeats: bool) -> dict[str, int]:
    """Map column names to positions, giving retained duplicates a non-colliding numeric suffix."""
    positions, original_names = {}, set(header)
    for index, base_name in enumerate(header):
        name, suffix = base_name, 0
        while keep_repeats and (name in positions or suffix and name in original_names):
            suffix += 1
            name = f"{base_name}.{suffix}"
        positions.setdefault(name, index)
    return positions


def _build_unpacked_batch(num_rows: int, columns: dict) -> pa.RecordBatch:
    arrays = [
        columns.get(field.name) or pa.nulls(num_rows, field.type)
        for field in UNPACKED_SCHEMA
    ]
    return pa.record_batch(arrays, schema=UNPACKED_SCHEMA)


def _build_record_batch(
    file_id: int, positions: dict[str, int], records: RecordBlock
) -> pa.RecordBatch:
    num_rows = len(records)
    other_columns = {name: records.column(index) for name, index in positions.items()}
    columns = {
        field.name: other_columns.pop(field.header, None) for field in SAMPLE_FIELDS
    }
    if other_columns:
        row_indices, key_indices = np.divmod(
            np.arange(num_rows * len(other_columns)), len(other_columns)
        )
        columns["other_columns"] = pa.MapArray.from_arrays(
            np.arange(num_rows + 1, dtype=np.int32) * len(other_columns),
            pa.array(list(other_columns)).take(key_indices),
            pa.concat_arrays(other_columns.values()).take(
                key_indices * num_rows + row_indices
            ),
        )
    return _build_unpacked_batch(
        num_rows, {**columns, "file_id": pa.repeat(file_id, num_rows)}
    )


def _unpack_file(
    file: dict, raw_stream: BinaryIO, layout: DumpLayout, header_only: bool
) -> Iterator[pa.RecordBatch]:
    file_id = file["file_id"]
    file_name = file["file_name"]
    status_row = {
        "file_id": file_id,
        "file_name": file_name,
        "file_status": "ok",
        "rows_read": 0,
    }
    try:
        header, batches = _table(file, raw_stream, layout)
        positions = _map_column_positions(header, layout.keep_repeats)
        status_row["headers"] = list(positions)
        if layout.headers is not None:
            positions = {
                name: index
                for name, index in positions.items()
                if name in layout.headers
            }
        for records in [] if header_only else filter(len, batches):
            if records.widths.max() > len(header):
                raise ValueError("a record has more cells than the header")
            yield _build_record_batch(file_id, positions, records)
            status_row["rows_read"] += len(records)
    except InvalidDumpError as error:
        status_row["file_status"], status_row["problem"] = error.args
    except _DAMAGE as error:
        status_row["file_status"], status_row["problem"] = "unreadable", str(
            error
        ) or repr(error)
    yield _build_unpacked_batch(
        1, {column: [value] for column, value in status_row.items()}
    )


@contextmanager
def opened(file: dict) -> Iterator[BinaryIO]:
    """Open a row's ``file_bytes`` as a binary stream, falling back to its ``file_uri``."""
    if file.get("file_bytes") is not None:
        yield io.BytesIO(file["file_bytes"])
        return
    # Arrow uses the s3 URI scheme where Hadoop uses s3a.
    file_system, path = FileSystem.from_uri(
        file["file_uri"].replace("s3a://", "s3://", 1)
    )
    with file_system.open_input_file(path) as handle:
        yield io.BufferedReader(_StorageReader(handle), _DRAIN_BYTES)


def unpack_files(
    layout: DumpLayout, batches: Iterator[pa.RecordBatch], header_only: bool = False
) -> Iterator[pa.RecordBatch]:
    """Parse each file's ``file_bytes``, or else its ``file_uri``, into `UNPACKED_SCHEMA` rows."""
    for batch in batches:
        for file in batch.to_pylist():
            with opened(file) as raw_stream:
                yield from _unpack_file(file, raw_stream, layout, header_only)


def probe_quoting(file: dict, start: int, stop: int, separator: str) -> dict[str, list]:
    """Scan the quote state of the lines that start in a byte range of an uncompressed file.

    The initial state is unknown, so each result has two entries: one for starting outside a quoted
    field and one for starting inside. ``ends_quoted`` is the final quote state, and ``first_cut``
    is the offset of the first record boundary, or None if there is none.
    """
    quote_states = [False, True]
    boundaries = [None, None]
    with opened(file) as stream:
        stream.seek(max(start - 1, 0))
        if start:
            stream.readline()
        elif stream.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
            stream.seek(0)
        position = stream.tell()
        for block in _read_line_blocks(stream, max(stop - position, 0 if start else 1)):
            for index in range(len(quote_states)):
                lines = LineBlock(block, separator, quote_states[index])
                if boundaries[index] is None:
                    # Skip leading blank lines so that the first split always contains the header.
                    line_ends = lines.unquoted(ord("\n"))
                    line_ends = line_ends[
                        line_ends >= len(block) - len(block.lstrip(b"\r\n"))
                    ]
                    boundaries[index] = (
                        position + int(line_ends[0]) + 1 if len(line_ends) else None
                    )
                quote_states[index] = lines.ends_quoted
            position += len(block)
    return {"ends_quoted": quote_states, "first_cut": boundaries}


def compute_split_ranges(probes: list[dict], size: int) -> list[list[int]]:
    """Compute record-aligned byte ranges from all of a file's `probe_quoting` results, in order."""
    boundaries, in_quotes = [], False
    for probe in probes:
        boundaries.append(probe["first_cut"][in_quotes])
        in_quotes = probe["ends_quoted"][in_quotes]
    boundaries = [
        offset for offset in boundaries[1:] if offset is not None and offset < size
    ]
    return [[start, stop] for start, stop in zip([0, *boundaries], [*boundaries, size])]
