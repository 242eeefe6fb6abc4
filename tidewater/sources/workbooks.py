"""Read a folder tree of ``.xlsx`` workbooks into long cells.

Spark lists and reads the files (``binaryFile`` with recursive lookup); each
workbook is then unpacked inside its task with the standard library's
``zipfile`` and ``xml.etree``: shared strings, inline strings, sparse cells
and date-formatted serial numbers are handled.  A file that is not a
readable workbook yields one row with its error instead of cells.  Scale
comes from the number of files; one workbook must fit in a task's memory.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that display dates or times.
DATE_FORMAT_IDS = set(range(14, 23)) | set(range(45, 48))
EXCEL_EPOCH = dt.datetime(1899, 12, 30)

CELL_SCHEMA = "source_file string, sheet string, row_no int, col_no int, value string, error string"

_REF = re.compile(r"([A-Z]+)([0-9]+)")


def _col_number(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Indexes of cell styles whose number format shows a date."""
    try:
        root = ElementTree.fromstring(z.read("xl/styles.xml"))
    except KeyError:
        return set()
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in root.iterfind("m:numFmts/m:numFmt", NS)}
    dated = set()
    for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", NS)):
        fid = int(xf.get("numFmtId", "0"))
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", custom.get(fid, "")).lower()
        if fid in DATE_FORMAT_IDS or (fid in custom and re.search(r"[dy]|m{1,2}[^a-z]*[dy]", code)):
            dated.add(i)
    return dated


def _serial_text(serial: str) -> str:
    value = EXCEL_EPOCH + dt.timedelta(days=float(serial))
    return value.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")


def workbook_cells(path: str, content: bytes) -> list[tuple]:
    """(sheet, row_no, col_no, value) of every non-empty cell of one workbook."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).iterfind("m:si", NS)]
    rels = {r.get("Id"): r.get("Target") for r in
            ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")).iterfind("pr:Relationship", NS)}
    dated = _date_styles(z)
    out = []
    for sheet in ElementTree.fromstring(z.read("xl/workbook.xml")).iterfind("m:sheets/m:sheet", NS):
        target = rels[sheet.get(f"{{{NS['r']}}}id")].lstrip("/")
        target = target if target.startswith("xl/") else f"xl/{target}"
        root = ElementTree.fromstring(z.read(target))
        for c in root.iter(f"{{{NS['m']}}}c"):
            m = _REF.fullmatch(c.get("r", ""))
            if not m:
                continue
            kind, v = c.get("t"), c.find("m:v", NS)
            if kind == "s" and v is not None:
                value = shared[int(v.text)]
            elif kind == "inlineStr":
                value = _text(c)
            elif v is None or v.text is None:
                continue
            elif kind is None and int(c.get("s", "0")) in dated:
                value = _serial_text(v.text)
            else:
                value = v.text
            if value != "":
                out.append((sheet.get("name"), int(m.group(2)), _col_number(m.group(1)), value))
    return out


def _cells_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        rows = []
        for path, content in zip(files["path"], files["content"]):
            try:
                rows += [(path, *cell, None) for cell in workbook_cells(path, bytes(content))]
            except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, ValueError) as err:
                rows.append((path, None, None, None, None, f"{type(err).__name__}: {err}"))
        yield pd.DataFrame(rows, columns=["source_file", "sheet", "row_no", "col_no", "value", "error"])


def read_workbooks(spark: SparkSession, root: str, relative_to: str | None = None) -> DataFrame:
    """Cells of every ``.xlsx`` file under ``root`` (recursively).

    ``source_file`` is the path relative to ``relative_to`` (default ``root``).
    Rows with a non-null ``error`` are files that could not be read.
    """
    base = (relative_to or root).rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.xlsx").load(root).select("path", "content"))
    cells = files.mapInPandas(_cells_of_files, CELL_SCHEMA)
    rel = F.regexp_replace("source_file", "^(file:)?" + re.escape(base.replace("file:", "")), "")
    return cells.withColumn("source_file", rel)


def readable_cells(cells: DataFrame) -> DataFrame:
    """The cells of workbooks that could be read, in the ``sheet_cells`` layout."""
    return cells.filter(F.col("error").isNull()).drop("error")


def rejected_workbooks(cells: DataFrame) -> DataFrame:
    """One row per workbook that could not be read, with the reason."""
    return cells.filter(F.col("error").isNotNull()).select("source_file", "error")
