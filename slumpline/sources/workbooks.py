"""Bulk ingestion of spreadsheet workbooks (.xlsx) into cell-grid rows, one sheet per file.

A workbook is a zip of XML parts.  The files are scanned with Spark's
``binaryFile`` source (a ``tenant=<id>`` folder level becomes the ``tenant``
column), and each task parses its workbooks with the standard library inside
``mapInPandas``, emitting Arrow batches of rows: (tenant, source_file,
sheet_name, row_num, cells).  Per file, the sheet read is the first whose name
contains mix, material or data (any case), else the second sheet, else the only one.
Row 0 is the sheet's first row; cells keep their text (numbers as written in the
file), gaps are empty strings and trailing empty cells are dropped.
"""

from __future__ import annotations

import io
import os
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
PREFERRED_SHEET_WORDS = ("mix", "material", "data")
ROWS_PER_BATCH = 10_000

# The parsing functions run in Python workers; shipping this module's code with them
# means workers need not import the package from their own path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_SCHEMA = T.StructType([
    T.StructField("tenant", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet_name", T.StringType()),
    T.StructField("row_num", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])


def choose_sheet(names: list[str]) -> int | None:
    """Index of the sheet to read: first named mix/material/data, else the second, else the only one."""
    for i, name in enumerate(names):
        if any(word in name.lower() for word in PREFERRED_SHEET_WORDS):
            return i
    if len(names) >= 2:
        return 1
    return 0 if names else None


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _cell_text(c: ET.Element, shared: list[str]) -> str:
    kind = c.get("t")
    if kind == "inlineStr":
        return "".join(t.text or "" for t in c.iter(f"{{{MAIN_NS}}}t"))
    v = c.find(f"{{{MAIN_NS}}}v")
    if v is None or v.text is None:
        return ""
    if kind == "s":
        return shared[int(v.text)]
    return v.text


def workbook_rows(content: bytes) -> tuple[str | None, Iterator[tuple[int, list[str]]]]:
    """(chosen sheet name, iterator of (row_num, cells)) for one workbook's bytes."""
    zf = zipfile.ZipFile(io.BytesIO(content))
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    sheets = [(s.get("name"), s.get(f"{{{REL_NS}}}id")) for s in book.iter(f"{{{MAIN_NS}}}sheet")]
    pick = choose_sheet([name for name, _ in sheets])
    if pick is None:
        return None, iter(())
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{{{PKG_REL_NS}}}Relationship")}
    target = targets[sheets[pick][1]].lstrip("/")
    part = target if target.startswith("xl/") else f"xl/{target}"
    shared: list[str] = []
    if "xl/sharedStrings.xml" in zf.namelist():
        sst = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = ["".join(t.text or "" for t in si.iter(f"{{{MAIN_NS}}}t")) for si in sst.iter(f"{{{MAIN_NS}}}si")]

    def rows() -> Iterator[tuple[int, list[str]]]:
        sheet = ET.fromstring(zf.read(part))
        for r in sheet.iter(f"{{{MAIN_NS}}}row"):
            values: dict[int, str] = {}
            for c in r.iter(f"{{{MAIN_NS}}}c"):
                values[_column_index(c.get("r"))] = _cell_text(c, shared)
            width = max((i + 1 for i, v in values.items() if v != ""), default=0)
            yield int(r.get("r")) - 1, [values.get(i, "") for i in range(width)]

    return sheets[pick][0], rows()


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    out: list[tuple] = []
    for batch in batches:
        for rec in batch.itertuples(index=False):
            name, rows = workbook_rows(bytes(rec.content))
            source = os.path.basename(rec.path)
            for row_num, cells in rows:
                out.append((rec.tenant, source, name, row_num, cells))
                if len(out) >= ROWS_PER_BATCH:
                    yield pd.DataFrame(out, columns=ROW_SCHEMA.fieldNames())
                    out = []
    if out:
        yield pd.DataFrame(out, columns=ROW_SCHEMA.fieldNames())


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Cell-grid rows of every ``.xlsx`` under ``path`` (``tenant=<id>`` folders), one chosen sheet per file."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    tenant = F.col("tenant").cast("string") if "tenant" in files.columns else F.lit(None).cast("string")
    return files.select(tenant.alias("tenant"), "path", "content").mapInPandas(_parse_batches, ROW_SCHEMA)
