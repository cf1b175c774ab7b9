"""Parse one sheet of an ``.xlsx`` workbook into string cells, which Spark cannot do natively."""

from __future__ import annotations

import io
import lzma
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Container, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import count, islice
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Exceptions that reading a corrupt or truncated workbook can raise.
CORRUPT_WORKBOOK_ERRORS = (
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    ElementTree.ParseError,
    lzma.LZMAError,
    zipfile.BadZipFile,
    zlib.error,
)

_EPOCH_1900 = date(1899, 12, 30)
_EPOCH_1904 = date(1904, 1, 1)
_BUILT_IN_DATE_FORMATS = {14, 15, 16, 17, 22, *range(27, 32), 36, *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile("_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


@dataclass(frozen=True)
class SheetLayout:
    """Read options that locate a source's table within a workbook.

    Attributes:
        usecols: The headers of the columns to read.
        sheet_name: The sheet name or zero-based index.
        skiprows: The number of leading rows to skip, or the zero-based indices of rows to skip.
        header: The zero-based index of the header row after applying `skiprows`.
        nrows: The maximum number of data rows to read. Defaults to all rows.
    """

    usecols: Sequence[str]
    sheet_name: str | int = 0
    skiprows: int | Sequence[int] = 0
    header: int = 0
    nrows: int | None = None

    def __post_init__(self) -> None:
        skiprows = (
            self.skiprows
            if isinstance(self.skiprows, (list, tuple))
            else [self.skiprows]
        )
        int_options = {
            "skiprows": skiprows,
            "header": [self.header],
            "nrows": [] if self.nrows is None else [self.nrows],
            "sheet_name": [] if isinstance(self.sheet_name, str) else [self.sheet_name],
        }
        for option, values in int_options.items():
            if not all(type(value) is int and value >= 0 for value in values):
                raise ValueError(
                    f"the read option {option} can't be {getattr(self, option)!r}"
                )
        is_list = isinstance(self.usecols, (list, tuple))
        if not is_list or not all(isinstance(header, str) for header in self.usecols):
            raise ValueError(
                f"the read option usecols must list headers, not {self.usecols!r}"
            )

    def skipped_rows(self) -> Container[int]:
        """Return the one-based sheet row numbers to skip."""
        if isinstance(self.skiprows, int):
            return range(1, self.skiprows + 1)
        return {row + 1 for row in self.skiprows}


def _parse_string_item(item: Element) -> str:
    runs = [*item.findall("{*}t"), *item.findall("{*}r/{*}t")]
    text = "".join(run.text or "" for run in runs)
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _is_date_format(format_code: str) -> bool:
    letters = set(_FORMAT_LITERALS.sub("", format_code).lower())
    return bool(letters & {"d", "y"}) or ("m" in letters and not letters & {"h", "s"})


def _column_index(cell_ref: str) -> int:
    index = 0
    for letter in cell_ref.rstrip("0123456789"):
        index = 26 * index + ord(letter) - ord("A") + 1
    return index


class _Workbook:
    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._book = ElementTree.fromstring(self._archive.read("xl/workbook.xml"))
        self._parts = {}
        for rel in ElementTree.fromstring(
            self._archive.read("xl/_rels/workbook.xml.rels")
        ):
            part_path = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            self._parts[rel.attrib["Id"]] = part_path
            self._parts[posixpath.basename(rel.attrib["Type"])] = part_path
        date1904_flags = {
            item.get("date1904") for item in self._book.findall("{*}workbookPr")
        }
        self._epoch = _EPOCH_1904 if date1904_flags & {"1", "true"} else _EPOCH_1900
        self._strings = [
            _parse_string_item(item) for item in self._elements("sharedStrings", "si")
        ]
        self._date_styles = set(self._find_date_styles())

    def _elements(self, part_key: str, tag: str) -> Iterator[Element]:
        if part_key in self._parts:
            for _, element in ElementTree.iterparse(
                self._archive.open(self._parts[part_key])
            ):
                if element.tag.rpartition("}")[2] == tag:
                    yield element
                    element.clear()

    def _find_date_styles(self) -> Iterator[int]:
        for styles in self._elements("styles", "styleSheet"):
            is_date = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
            for num_fmt in styles.findall("{*}numFmts/{*}numFmt"):
                is_date[int(num_fmt.attrib["numFmtId"])] = _is_date_format(
                    num_fmt.attrib["formatCode"]
                )
            for index, style in enumerate(styles.findall("{*}cellXfs/{*}xf")):
                if is_date.get(int(style.get("numFmtId", 0))):
                    yield index

    def _cell_text(self, cell: Element) -> str:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            return "".join(map(_parse_string_item, cell.findall("{*}is")))
        if not value or cell_type == "e":
            return ""
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return str(value in ("1", "true"))
        if cell_type != "n":
            return value.partition("T")[0] if cell_type == "d" else value
        number = int(value) if value.lstrip("-").isdecimal() else float(value)
        if int(cell.get("s", 0)) in self._date_styles:
            # Out-of-range values, such as a sample number entered in a date column, stay numeric.
            if (
                (date.min - self._epoch).days
                <= number
                < (date.max - self._epoch).days + 1
            ):
                return (self._epoch + timedelta(math.floor(number))).isoformat()
        return str(int(number) if number == int(number) else number)

    def rows(self, sheet_name: str | int) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each stored row's one-based number and its cells keyed by column index."""
        sheets = dict(enumerate(self._book.findall("{*}sheets/{*}sheet")))
        sheets.update({sheet.get("name"): sheet for sheet in sheets.values()})
        if sheet_name not in sheets:
            raise ValueError(f"the workbook has no sheet {sheet_name!r}")
        attributes = {
            key.rpartition("}")[2]: value for key, value in sheets[sheet_name].items()
        }
        row_no = 0
        for row in self._elements(attributes["id"], "row"):
            row_no = int(row.get("r", row_no + 1))
            column = 0
            cells = {}
            for cell in row.findall("{*}c"):
                column = _column_index(cell.get("r", "")) or column + 1
                cells[column] = self._cell_text(cell)
            yield row_no, cells


def read_sheet(content: bytes, layout: SheetLayout) -> list[tuple[int, list[str]]]:
    """Return the row number and cells, in `usecols` order, of each non-blank data row.

    XLSX limits a sheet to about a million rows, so the result fits in a task's memory.
    """
    skipped = layout.skipped_rows()
    header_row = next(
        islice((row for row in count(1) if row not in skipped), layout.header, None)
    )
    rows = (
        row
        for row in _Workbook(content).rows(layout.sheet_name)
        if row[0] not in skipped
    )
    row_no, headers = next((row for row in rows if row[0] >= header_row), (0, {}))
    positions = {
        text: column
        for column, text in reversed(headers.items())
        if row_no == header_row
    }
    missing_columns = [name for name in layout.usecols if name not in positions]
    if missing_columns:
        raise ValueError(f"row {header_row} lacks the column(s) {missing_columns}")
    nonblank_rows = (row for row in rows if any(row[1].values()))
    return [
        (row_no, [cells.get(positions[name], "") for name in layout.usecols])
        for row_no, cells in islice(nonblank_rows, layout.nrows)
    ]
