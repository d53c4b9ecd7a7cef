"""Uploaded CSV exports: every file by its own header line, every value as the text that was written."""

from __future__ import annotations

import base64
import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_BATCH = 10_000
PARSED = pa.schema([
    ("file_id", pa.int64()), ("tenant", pa.string()), ("file_name", pa.string()), ("row_num", pa.int64()),
    ("header", pa.list_(pa.string())), ("cells", pa.list_(pa.string())), ("problem", pa.string()),
])
DDL = "file_id long, tenant string, file_name string, row_num long, header array<string>, cells array<string>, problem string"

# Functions travel with their tasks, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def csv_rows(content: str) -> Iterator[list[str]]:
    """The lines of a base64-encoded CSV file that hold any character, cells as written."""
    csv.field_size_limit(sys.maxsize)
    text = base64.b64decode(content, validate=True).decode("utf-8-sig")
    return (row for row in csv.reader(io.StringIO(text, newline="")) if row)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            key = (file["file_id"], file["tenant"], file["file_name"])
            out: list[tuple] = []
            try:
                rows = csv_rows(file["content"] or "")
                header = next(rows, [])
                for number, row in enumerate(rows, 1):
                    cells = [c or None for c in row] + [None] * (len(header) - len(row))
                    out.append((*key, number, header, cells, None))
            except (ValueError, csv.Error) as error:
                out = [(*key, None, None, None, str(error))]
            for at in range(0, len(out), ROWS_PER_BATCH):
                columns = zip(*out[at : at + ROWS_PER_BATCH], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PARSED, strict=True)], schema=PARSED)


def _parsed(uploaded_files: DataFrame) -> DataFrame:
    files = uploaded_files.filter(F.lower("file_name").endswith(".csv"))
    return files.select("file_id", "tenant", "file_name", "content").mapInArrow(_parse, DDL)


def read_csv_exports(uploaded_files: DataFrame) -> DataFrame:
    """(file_id, tenant, file_name, row_num, header, cells) per data line, numbered from 1 in file order.

    Empty cells are null and short lines are padded with nulls to the header's length; surplus cells stay.
    Files that can't be read give no rows here; ``unreadable_csv_exports`` lists them.
    """
    return _parsed(uploaded_files).filter("problem IS NULL").drop("problem")


def unreadable_csv_exports(uploaded_files: DataFrame) -> DataFrame:
    """(file_id, tenant, file_name, problem) for the CSV files that can't be read."""
    return _parsed(uploaded_files).filter("problem IS NOT NULL").select("file_id", "tenant", "file_name", "problem")
