"""Vectorized parsing of delimited text into records and fields, one block of lines at a time.

Spark's CSV reader cannot detect unterminated quotes or split files with multiline fields, and
Arrow's rejects records with missing fields. Here a quote opens a quoted field only at the start of
the field, so each run of quotes preserves, toggles or resets the quote state regardless of earlier
input. This gives the state of every byte in a few array operations, and allows the states of
independently read splits to be composed exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_QUOTE, _LF, _CR = b'"\n\r'
# Treat a longer record as an unterminated quote to avoid buffering the rest of the file.
MAX_RECORD_BYTES = 2**28


class LineBlock:
    """A block of complete lines and its quoted regions, given the initial quote state."""

    def __init__(self, text: bytes, separator: str, starts_quoted: bool = False):
        self.data = np.frombuffer(text, np.uint8)
        self.separator = ord(separator)
        quote_offsets = np.flatnonzero(self.data == _QUOTE)
        self._starts = quote_offsets[np.diff(quote_offsets, prepend=-2) > 1]
        run_ends = quote_offsets[np.diff(quote_offsets, append=len(text) + 1) > 1] + 1
        # At offset 0, index -1 wraps around to the last byte, which is always a newline.
        at_field_start = np.isin(self.data[self._starts - 1], (self.separator, _LF))
        is_odd = (run_ends - self._starts) % 2 == 1
        toggle_counts = np.cumsum(is_odd & at_field_start) + starts_quoted
        toggle_counts -= np.maximum.accumulate(
            np.where(is_odd & ~at_field_start, toggle_counts, 0)
        )
        self._quoted = np.append(starts_quoted, toggle_counts % 2 == 1)
        self.ends_quoted = bool(self._quoted[-1])
        self.after_closing = run_ends[
            (self._quoted[:-1] | at_field_start) & ~self._quoted[1:]
        ]

    def unquoted(self, byte: int) -> np.ndarray:
        """Return the offsets at which `byte` occurs outside quoted fields."""
        offsets = np.flatnonzero(self.data == byte)
        return offsets[~self._quoted[np.searchsorted(self._starts, offsets)]]


class RecordBlock:
    """The complete records in a `LineBlock`. Skips blank lines and raises on malformed input."""

    def __init__(self, lines: LineBlock):
        data, line_ends = lines.data, lines.unquoted(_LF)
        if not np.isin(data[lines.after_closing], (lines.separator, _LF, _CR)).all():
            raise ValueError("a quoted cell goes on after its closing quote")
        if (data[lines.unquoted(_CR) + 1] != _LF).any():
            raise ValueError("an unquoted cell holds a carriage return")
        self.size = int(line_ends.max(initial=-1)) + 1
        str(data[: self.size], "utf-8")

        separators = lines.unquoted(lines.separator)
        stops = np.sort(np.append(separators[separators < self.size], line_ends))
        starts = np.append(0, stops + 1)[:-1]
        last_fields = np.searchsorted(stops, line_ends)
        stops[last_fields] -= data[line_ends - 1] == _CR
        field_counts = np.diff(last_fields, prepend=-1)
        is_nonblank = (field_counts > 1) | (stops[last_fields] > starts[last_fields])
        self.first = (last_fields - field_counts + 1)[is_nonblank]
        self.widths = field_counts[is_nonblank]

        self._is_quoted = data[starts] == _QUOTE
        bounds = np.stack([starts + self._is_quoted, stops - self._is_quoted], axis=1)
        # Even indices hold field values; odd indices hold the bytes between fields.
        buffers = [np.append(bounds, self.size).astype(np.int32), data]
        self._values = pa.StringArray.from_buffers(
            bounds.size, *map(pa.py_buffer, buffers)
        )

    def __len__(self) -> int:
        return len(self.first)

    def pop_first(self) -> list[str]:
        values = self._cells(self.first[0] + np.arange(self.widths[0]))
        self.first, self.widths = self.first[1:], self.widths[1:]
        return values.to_pylist()

    def column(self, index: int) -> pa.Array:
        """Return the column at `index`, with nulls for records that have too few fields."""
        return self._cells(
            self.first + np.minimum(index, self.widths - 1), index >= self.widths
        )

    def _cells(
        self, indices: np.ndarray, null_mask: np.ndarray | None = None
    ) -> pa.Array:
        values = self._values.take(pa.array(2 * indices, mask=null_mask))
        is_quoted = self._is_quoted[indices]
        if not is_quoted.any():
            return values
        return pc.if_else(is_quoted, pc.replace_substring(values, '""', '"'), values)


def parse_records(blocks: Iterable[bytes], separator: str) -> Iterator[RecordBlock]:
    """Parse blocks of complete lines. The first block must start at a record boundary."""
    remainder = b""
    for block in blocks:
        text = remainder + block
        records = RecordBlock(LineBlock(text, separator))
        remainder = text[records.size :]
        if len(remainder) > MAX_RECORD_BYTES:
            break
        if len(records):
            yield records
    if remainder:
        raise ValueError("a quoted cell is never closed")
