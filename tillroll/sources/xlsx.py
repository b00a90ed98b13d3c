"""Extract raw cell text from an ``.xlsx`` file. Runs on executors; all type casting is left to Spark."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from typing import IO
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa

LOADED = "loaded"
MISSING_SHEET = "missing_sheet"
UNREADABLE = "unreadable"
NUMBER, TEXT, ISO_DATE, ERROR = "n", "s", "d", "e"

BLOCK_BYTES = 1 << 18
BATCH_ROWS = 8192

Cell = tuple[str, str | None]

_ESCAPE = re.compile("_x([0-9A-Fa-f]{4})_")
_UP_TO_LAST_ROW_END = re.compile(rb".*</(?:[\w.-]+:)?row>", re.DOTALL)


def _unescape(text: str | None) -> str:
    """Decode ``_xHHHH_`` escapes, which represent UTF-16 code units that are not allowed in XML."""
    if not text or "_x" not in text:
        return text or ""
    code_units = _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _extract_text(item: ElementTree.Element) -> str:
    """Concatenate the plain text and rich text runs of a string item, ignoring phonetic hints."""
    fragments = []
    for child in item:
        if child.tag.endswith("}t"):
            fragments.append(child.text)
        elif child.tag.endswith("}r"):
            fragments.extend(
                element.text for element in child if element.tag.endswith("}t")
            )
    return "".join(map(_unescape, fragments))


def _parse_column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _validate_xml(stream: IO[bytes]) -> None:
    """Raise if the XML is malformed or has a DOCTYPE, which could declare entities. Builds no tree, so it is fast."""

    def reject_doctype(*_):
        raise ValueError("a sheet may not have a document type")

    parser = expat.ParserCreate(namespace_separator="}")
    parser.StartDoctypeDeclHandler = reject_doctype
    parser.ParseFile(stream)


class Workbook:
    """An open workbook. Validates the requested sheets up front to detect corruption before any row is emitted."""

    def __init__(self, content: bytes, sheet_names: Sequence[str]):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        main_part = next(
            (part for _, kind, part in self._links("") if kind == "officeDocument"),
            "xl/workbook.xml",
        )
        root = ElementTree.fromstring(self._archive.read(main_part))
        rels = self._links(main_part)
        parts_by_id = {rel_id: part for rel_id, _, part in rels}
        self.sheets = {}
        for sheet in root.iterfind("{*}sheets/{*}sheet"):
            attributes = {
                name.rpartition("}")[2]: value for name, value in sheet.items()
            }
            if attributes["name"] in sheet_names:
                self.sheets[attributes["name"]] = parts_by_id[attributes["id"]]
        for part in self.sheets.values():
            _validate_xml(self._archive.open(part))
        self.dates_from_1904 = any(
            properties.get("date1904") in ("1", "true")
            for properties in root.iterfind("{*}workbookPr")
        )
        self._strings = [
            text
            for _, kind, part in rels
            if kind == "sharedStrings"
            for text in self._texts(part)
        ]

    def _texts(self, part: str) -> Iterator[str]:
        for _, item in ElementTree.iterparse(self._archive.open(part)):
            if item.tag.endswith("}si"):
                yield _extract_text(item)
                item.clear()

    def _links(self, part: str) -> list[tuple[str, str, str]]:
        """Return the ID, type and target archive path of each relationship of ``part``."""
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        if rels_path not in self._archive.namelist():
            return []
        return [
            (
                rel.get("Id"),
                posixpath.basename(rel.get("Type")),
                posixpath.normpath(
                    posixpath.join("/", folder, rel.get("Target"))
                ).lstrip("/"),
            )
            for rel in ElementTree.fromstring(self._archive.read(rels_path))
        ]

    def rows(
        self, sheet: str, headers: Sequence[str], split_id: int, num_splits: int
    ) -> Iterator[list[Cell | None]]:
        """Yield the cells under ``headers`` for each non-empty row in every ``num_splits``-th block of a sheet."""
        # Build the tree under a synthetic root element, so rows can be consumed as each block is parsed.
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        columns, at_row_boundary = None, True
        for block_id, chunk, ends_block in self._blocks(self.sheets[sheet]):
            in_split = block_id % num_splits == split_id
            if not in_split and columns is not None and at_row_boundary:
                continue
            parser.feed(chunk)
            at_row_boundary = ends_block
            if ends_block and hasattr(parser, "flush"):
                parser.flush()
            complete_rows = slice(None if ends_block else -1)
            for sheet_data in document.findall("*/{*}sheetData"):
                for row in sheet_data[complete_rows]:
                    cells = dict(self._cells(row))
                    is_header = columns is None and row.get("r", "1") == "1"
                    if columns is None:
                        column_by_header = {
                            text: column
                            for column, (_, text) in reversed(cells.items())
                            if is_header
                        }
                        columns = [column_by_header.get(header) for header in headers]
                    if cells and in_split and not is_header:
                        yield [cells.get(column) for column in columns]
                del sheet_data[complete_rows]

    def _blocks(self, part: str) -> Iterator[tuple[int, bytes, bool]]:
        """Yield chunks of sheet XML, each with its block ID and whether it ends that block.

        Blocks end on row boundaries. Splitting is disabled where a closing row tag could be a false match: in
        UTF-16, after a comment or similar markup, or after the second ``sheetData`` tag.
        """
        stream = self._archive.open(part)
        block_id = 0
        tag_count = 0
        can_split = True
        overlap = b""
        while chunk := stream.read(BLOCK_BYTES):
            markup = overlap + chunk if overlap else chunk.replace(b"<?xml ", b"", 1)
            tag_count = tag_count + markup.count(b"sheetData")
            overlap = chunk[-8:]
            can_split = (
                can_split
                and tag_count < 2
                and not any(marker in markup for marker in (b"<!", b"<?", b"\0"))
            )
            if can_split and (match := _UP_TO_LAST_ROW_END.match(chunk)):
                yield block_id, match[0], True
                block_id = block_id + 1
                chunk = chunk[match.end() :]
            yield block_id, chunk, False
        yield block_id, b"", True

    def _cells(self, row: ElementTree.Element) -> Iterator[tuple[int, Cell]]:
        column = 0
        for cell in row:
            cell_ref = cell.get("r")
            kind = cell.get("t", NUMBER)
            text = None
            column = _parse_column_number(cell_ref) if cell_ref else column + 1
            for child in cell:
                if child.tag.endswith("}v"):
                    text = child.text
                elif child.tag.endswith("}is"):
                    kind, text = "inlineStr", _extract_text(child)
            if kind == "s" and text:
                is_valid_index = (
                    text.strip().isdecimal()
                    and len(text) < 20
                    and int(text) < len(self._strings)
                )
                kind, text = (
                    (TEXT, self._strings[int(text)])
                    if is_valid_index
                    else (ERROR, None)
                )
            elif kind == "str":
                text = _unescape(text)
            elif kind == "b" and text:
                text = "TRUE" if text == "1" else "FALSE"
            if kind == ERROR:
                yield column, (ERROR, None)
            elif text:
                yield column, (kind if kind in (NUMBER, ISO_DATE) else TEXT, text)


def _extract_records(
    file_split: dict, sheets: Sequence[str], headers: Sequence[str]
) -> Iterator[dict]:
    """Yield the file's load status record (first split only), followed by this split's rows."""
    metadata = {
        "workbook_id": file_split["workbook_id"],
        "file_name": file_split["file_name"],
    }
    try:
        workbook = Workbook(file_split["content"], sheets)
    except MemoryError:
        raise
    except Exception as error:
        status, reason = UNREADABLE, f"{type(error).__name__}: {error}"
    else:
        missing = [sheet for sheet in sheets if sheet not in workbook.sheets]
        status, reason = (
            (MISSING_SHEET, f"No sheet named {' or '.join(missing)}")
            if missing
            else (LOADED, None)
        )
    if file_split["share"] == 0:
        yield {
            **metadata,
            "status": status,
            "reason": reason,
            "content": file_split["content"] if reason else None,
        }
    if status == LOADED:
        for sheet in sheets:
            for cells in workbook.rows(
                sheet, headers, file_split["share"], file_split["shares"]
            ):
                yield {
                    **metadata,
                    "sheet": sheet,
                    "dates_from_1904": workbook.dates_from_1904,
                    "cells": cells,
                }


def extract_cells(
    batches: Iterable[pa.RecordBatch],
    sheets: Sequence[str],
    headers: Sequence[str],
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Convert batches of files into batches of load status and data rows, materializing one file at a time."""
    file_splits = (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    )
    records = (
        record
        for file_split in file_splits
        for record in _extract_records(file_split, sheets, headers)
    )
    while rows := list(islice(records, BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(rows, schema)
