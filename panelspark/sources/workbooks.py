"""Decoding a folder of spreadsheet workbooks (.xlsx) into the cell table.

An .xlsx file is a zip archive of XML parts.  Files are read with Spark's ``binaryFile``
source and decoded on the executors by ``mapInPandas``: one task per file (a zip archive cannot
be split), cells emitted in bounded chunks, so a large workbook never sits in memory as rows.
Cached values of formula cells are taken as they were saved; cells the file omits give no row.

Cell values: numbers become ``number``; shared, inline and formula strings become ``text``;
booleans become ``number`` 1 or 0; error values (such as ``#DIV/0!``) become ``text``.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from typing import Iterator
from urllib.parse import urlparse
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from panelspark.sources.tables import CELL_COLUMNS, CELL_SCHEMA

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
CHUNK_ROWS = 50_000
_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _column_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text_of(elem) -> str:
    """Concatenated text of a string item: plain <t> or rich-text runs, phonetic runs left out."""
    parts = []
    for child in elem:
        if child.tag == f"{MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{MAIN}r":
            t = child.find(f"{MAIN}t")
            if t is not None:
                parts.append(t.text or "")
    return "".join(parts)


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    name = "xl/sharedStrings.xml"
    if name not in z.namelist():
        return []
    out = []
    with z.open(name) as f:
        for _, elem in ET.iterparse(f, events=("end",)):
            if elem.tag == f"{MAIN}si":
                out.append(_text_of(elem))
                elem.clear()
    return out


def _sheet_parts(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {}
    for rel in rels.iter(f"{PKG_REL}Relationship"):
        target = rel.get("Target")
        path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        targets[rel.get("Id")] = path
    book = ET.fromstring(z.read("xl/workbook.xml"))
    return [(s.get("name"), targets[s.get(f"{DOC_REL}id")]) for s in book.iter(f"{MAIN}sheet")]


def decode_workbook(content: bytes, source: str, sheets: set[str] | None = None) -> Iterator[tuple]:
    """Yield (source, sheet, row, col, text, number) for every cell the workbook stores."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        strings = _shared_strings(z)
        for sheet, part in _sheet_parts(z):
            if sheets is not None and sheet not in sheets:
                continue
            with z.open(part) as f:
                row = col = 0  # a row or cell without a position follows the one before it
                for event, elem in ET.iterparse(f, events=("start", "end")):
                    if event == "start":
                        if elem.tag == f"{MAIN}row":
                            row, col = int(elem.get("r") or row + 1), 0
                        continue
                    if elem.tag != f"{MAIN}c":
                        continue
                    m = _REF.fullmatch(elem.get("r") or "")
                    col = _column_number(m.group(1)) if m else col + 1
                    kind = elem.get("t", "n")
                    v = elem.find(f"{MAIN}v")
                    value = v.text if v is not None else None
                    text = number = None
                    if kind == "s" and value is not None:
                        text = strings[int(value)]
                    elif kind == "inlineStr":
                        inline = elem.find(f"{MAIN}is")
                        text = _text_of(inline) if inline is not None else ""
                    elif kind in ("str", "e", "d"):
                        text = value if value is not None else ""
                    elif kind == "b" and value is not None:
                        number = 1.0 if value.strip() in ("1", "true") else 0.0
                    elif value is not None:
                        number = float(value)
                    elem.clear()
                    if text is None and number is None:
                        continue
                    yield (source, sheet, row, col, text, number)


def decode_workbooks(spark: SparkSession, folder: str, sheets: list[str] | None = None) -> DataFrame:
    """The cell table of every ``.xlsx`` under ``folder``; source is the path below ``folder``.

    ``sheets`` restricts decoding to the named sheets, which is where a sheet filter must go:
    it cannot be pushed through the decoder.
    """
    root = folder.rstrip("/")
    prefix = urlparse(root).path.rstrip("/") + "/"
    wanted = set(sheets) if sheets else None
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "content")
    )

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                local = urlparse(path).path
                rel = local[len(prefix):] if local.startswith(prefix) else local
                chunk = []
                for cell in decode_workbook(bytes(content), rel, wanted):
                    chunk.append(cell)
                    if len(chunk) >= CHUNK_ROWS:
                        yield pd.DataFrame(chunk, columns=CELL_COLUMNS)
                        chunk = []
                if chunk:
                    yield pd.DataFrame(chunk, columns=CELL_COLUMNS)

    return files.mapInPandas(decode, CELL_SCHEMA)
