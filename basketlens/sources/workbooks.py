"""Spreadsheet uploads (.xlsx) read in parallel, one task per file.

A workbook is a zip of XML parts; its first sheet is the first ``<sheet>`` of
``xl/workbook.xml``, resolved through the workbook relationships. Each task
parses its files with the standard library and emits one row per sheet row
with the cells keyed by the header text, so the rest of the work (picking
columns, completeness, typing) is ordinary Spark expressions:

    path string, row int, header array<string>,
    cells map<string, struct<kind string, text string, number double>>

``kind`` is 's' (text), 'n' (number), 'd' (a number with a date style: a
serial day count), or 'b' (boolean). Empty cells are absent from ``cells``.
A header text that occurs again is numbered: 'Notes', 'Notes.1', 'Notes.2'.
A single workbook cannot be split; files are the unit of parallelism. Its rows
are read and handed on in portions, so a long sheet is never held as a whole.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Collection
from functools import partial
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Task code of this module travels with the job, so executors need no install of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELL = "struct<kind:string,text:string,number:double>"
LISTING = "path string, modificationTime timestamp, length long, content binary"
ROWS_SCHEMA = f"path string, row int, header array<string>, cells map<string,{CELL}>"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))
# Sheet rows handed on at once.
_ROWS_AT_ONCE = 5_000
# Bytes of workbooks that a task should parse.
_TASK_BYTES = 32 << 20
# Serial day 25569 is 1970-01-01 in the 1900 date system.
EPOCH_SERIAL = 25569.0


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    """All text of a node but its phonetic guides."""
    spoken = {t for guide in node.iter(f"{_MAIN}rPh") for t in guide.iter(f"{_MAIN}t")}
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t") if t not in spoken)


def _date_styles(zf: zipfile.ZipFile) -> set:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    custom = {}
    fmts = root.find(f"{_MAIN}numFmts")
    if fmts is not None:
        for f in fmts:
            code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", ""))
            custom[int(f.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code, re.I))
    styles = set()
    xfs = root.find(f"{_MAIN}cellXfs")
    for i, xf in enumerate(xfs if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
            styles.add(i)
    return styles


def _first_sheet_part(zf: zipfile.ZipFile) -> str:
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    first = book.find(f"{_MAIN}sheets")[0]
    rid = first.get(f"{_REL}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("workbook has no first sheet")


def sheet_rows(content: bytes, headers: Collection[str] | None = None):
    """Yield (row number, [(column index, kind, text, number), ...]) of the first sheet.

    Rows and cells without a reference follow the one before them. With
    ``headers``, cells below any other header text are passed over.
    """
    zf = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in zf.namelist():
        shared = [_text_of(si) for si in ET.fromstring(zf.read("xl/sharedStrings.xml")).iter(f"{_MAIN}si")]
    dates = _date_styles(zf)
    number, columns = 0, None
    for _, row in ET.iterparse(zf.open(_first_sheet_part(zf))):
        if row.tag != f"{_MAIN}row":
            continue
        number = int(row.get("r", number + 1))
        cells, col = [], -1
        for c in row.iter(f"{_MAIN}c"):
            col = _column_index(c.get("r")) if c.get("r") else col + 1
            if columns is not None and col not in columns:
                continue
            t = c.get("t", "n")
            v = c.find(f"{_MAIN}v")
            if t == "inlineStr":
                cells.append((col, "s", _text_of(c), None))
            elif t == "s" and v is not None:
                cells.append((col, "s", shared[int(v.text)], None))
            elif t in ("str", "e") and v is not None:
                cells.append((col, "s", v.text or "", None))
            elif t == "b" and v is not None:
                cells.append((col, "b", v.text, float(v.text)))
            elif v is not None and v.text not in (None, ""):
                kind = "d" if int(c.get("s", "0")) in dates else "n"
                cells.append((col, kind, v.text, float(v.text)))
        row.clear()
        if headers is not None and columns is None:
            columns = {col for col, name in _column_names(cells).items() if name in headers}
            cells = [c for c in cells if c[0] in columns]
        yield number, cells


def _column_names(header_cells) -> dict[int, str]:
    """Header text by column index, with repeated texts numbered."""
    names: dict[int, str] = {}
    taken = set()
    for col, _, text, _ in sorted(header_cells, key=lambda cell: cell[0]):
        name, again = text, 0
        while name in taken:
            again += 1
            name = f"{text}.{again}"
        taken.add(name)
        names[col] = name
    return names


def _keyed_row(path, number, header, names, cells) -> dict:
    filled = {header[col]: {"kind": k, "text": t, "number": n} for col, k, t, n in cells if col in header and (t or "") != ""}
    return {"path": path, "row": number, "header": names, "cells": filled}


def _parse_files(batches, headers=None):
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows = sheet_rows(bytes(content), headers)
            first = next(rows, None)
            if first is None:
                continue
            header = _column_names(first[1])
            names = list(header.values())
            while portion := list(islice(rows, _ROWS_AT_ONCE)):
                yield pd.DataFrame([_keyed_row(path, number, header, names, cells) for number, cells in portion])


def read_workbooks(files: DataFrame, spread: bool = True, headers: Collection[str] | None = None) -> DataFrame:
    """Sheet rows of every workbook in a binary-file listing (path, content, ...).

    ``headers`` names the columns to read; the cells of others are not parsed,
    and ``header`` lists only those that the file has. By default all are read.

    ``spread`` hash-partitions the listing by path first, for listings stored
    in few files (a table of uploads); a ``binaryFile`` scan of a folder is
    already split across tasks and needs no shuffle (``spread=False``).
    """
    listing = files.select("path", "content")
    if spread:
        # An explicit partition count: adaptive execution keeps it instead of
        # merging small files' partitions into one task.
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        size = files.agg(F.sum("length")).first()[0] or 0 if "length" in files.columns else 0
        listing = listing.repartition(max(2 * parallelism, size // _TASK_BYTES), F.col("path"))
    return listing.mapInPandas(partial(_parse_files, headers=headers), ROWS_SCHEMA)


_UPLOADS = {"pathGlobFilter": "*.xlsx", "recursiveFileLookup": "true"}


def list_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """The ``.xlsx`` files under a folder as a binary-file listing (read with ``spread=False``)."""
    return spark.read.format("binaryFile").options(**_UPLOADS).load(folder)


def stream_workbooks(spark: SparkSession, folder: str, files_per_batch: int = 1_000) -> DataFrame:
    """The same listing as a stream: every workbook once, as it is uploaded."""
    reader = spark.readStream.format("binaryFile").schema(LISTING).options(**_UPLOADS)
    return reader.option("maxFilesPerTrigger", files_per_batch).load(folder)


def cell(name: str) -> Column:
    return F.col("cells")[name]


def serial_to_timestamp(serial: Column) -> Column:
    """A serial day count of the 1900 date system as a timestamp, to the nearest millisecond."""
    return F.timestamp_millis(F.round((serial - F.lit(EPOCH_SERIAL)) * F.lit(86_400_000.0)).cast("long"))
