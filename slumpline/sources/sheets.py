"""Uploaded sheets stored as cell grids: header binding and file roles.

``sheet_rows`` holds one row per sheet row: (tenant, source_file, row_num,
cells); row 0 is the header.  Cells bind to header names by position, and a
cell past the end of a short row is blank.  Header lookups are computed once
per file (a small table) and joined to the data rows, so each data row only
pays for ``element_at`` by a known position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpline.operators.common import lookup

LOOKUP_FILE = "MaterialImport-Converted.xlsx"
FILE_KEY = ["tenant", "source_file"]
ROW_KEY = ["tenant", "source_file", "row_num"]
# Headers of up to this many files are sent to every task (tens of megabytes); beyond it, rows are shuffled to their headers.
BROADCAST_FILES = 10_000


def _trimmed_header() -> Column:
    return F.transform(F.col("header"), lambda x: F.regexp_replace(x, r"(?U)^\s+|\s+$", ""))


def headers(sheet_rows: DataFrame) -> DataFrame:
    """One row per file: its header cells as written and trimmed."""
    return (
        sheet_rows.filter(F.col("row_num") == 0)
        .select(*FILE_KEY, F.col("cells").alias("header"))
        .withColumn("header_trim", _trimmed_header())
    )


def position_of(name: str) -> Column:
    """1-based position of the first header cell equal to ``name`` (trimmed); 0 if absent."""
    return F.array_position(F.col("header_trim"), name).cast("int")


def position_containing(text: str) -> Column:
    """1-based position of the first header cell containing ``text``; null if none."""
    hits = F.filter(
        F.transform(F.col("header_trim"), lambda x, i: F.when(F.instr(x, text) > 0, i + 1)),
        lambda p: p.isNotNull(),
    )
    return F.try_element_at(hits, F.lit(1)).cast("int")


def cell_at(pos: Column) -> Column:
    """Cell text at a 1-based position of ``cells``; blank (empty string) when absent."""
    value = F.when(pos > 0, F.try_element_at(F.col("cells"), pos))
    return F.coalesce(value, F.lit(""))


def is_mix_header() -> Column:
    return F.array_contains(F.col("header_trim"), "MixId") & F.array_contains(F.col("header_trim"), "Name")


def has_mix_id() -> Column:
    return F.array_contains(F.col("header_trim"), "MixId")


def mix_sheet_files(sheet_rows: DataFrame) -> DataFrame:
    """Files whose header has both MixId and Name cells."""
    return headers(sheet_rows).filter(is_mix_header())


def material_files(sheet_rows: DataFrame) -> DataFrame:
    """Files that are neither a mix sheet (header has MixId) nor the material lookup file."""
    return headers(sheet_rows).filter(~has_mix_id() & (F.col("source_file") != LOOKUP_FILE))


def lookup_files(sheet_rows: DataFrame) -> DataFrame:
    return headers(sheet_rows).filter(F.col("source_file") == LOOKUP_FILE)


def bind(sheet_rows: DataFrame, files: DataFrame, names, include_header_row: bool = False) -> DataFrame:
    """Data rows of ``files`` with one string column per header name (blank when absent).

    ``names`` is a list of header names, or a dict of output alias -> header name (needed
    when names differ only in case, since column names resolve case-insensitively).
    Positions are resolved on the per-file table before the join.  That table goes to the rows, so the rows of a large file stay
    in many tasks.
    """
    mapping = dict(names) if isinstance(names, dict) else {n: n for n in names}
    aliases = list(mapping)
    positioned = files.select(
        *FILE_KEY, "header", "header_trim", *[position_of(mapping[a]).alias(f"_pos_{i}") for i, a in enumerate(aliases)]
    )
    rows = sheet_rows if include_header_row else sheet_rows.filter(F.col("row_num") >= 1)
    joined = rows.join(lookup(positioned, BROADCAST_FILES), FILE_KEY, "inner")
    return joined.select(
        *ROW_KEY, "cells", "header", "header_trim", *[cell_at(F.col(f"_pos_{i}")).alias(a) for i, a in enumerate(aliases)]
    )
