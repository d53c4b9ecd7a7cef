"""Sheet conversion jobs over the uploaded-sheet tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from slumpline.operators import sheets as SH
from slumpline.session import cut_lineage, scratch_dir
from slumpline.sources import csv_exports
from slumpline.sources import exports as EX
from slumpline.sources.tables import Tables


def convert_mix_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix-import rows from each tenant's wide mix sheet and material lookup file."""
    return SH.convert_mix_sheets(Tables(spark, base_dir).sheet_rows)


def convert_material_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Material-import rows from each tenant's material sheets."""
    return SH.convert_material_sheets(Tables(spark, base_dir).sheet_rows)


def filter_batchable_mixes(spark: SparkSession, base_dir: str) -> DataFrame:
    return SH.filter_batchable_mixes(Tables(spark, base_dir).sheet_rows)


def extract_mix_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    return SH.extract_mix_attributes(Tables(spark, base_dir).sheet_rows)


def unpivot_constituents(spark: SparkSession, base_dir: str) -> DataFrame:
    return SH.unpivot_constituents(Tables(spark, base_dir).sheet_rows)


def lookup_item_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return SH.lookup_item_codes(Tables(spark, base_dir).sheet_rows)


def replicate_to_plants(spark: SparkSession, base_dir: str) -> DataFrame:
    return SH.replicate_to_plants(Tables(spark, base_dir).sheet_rows)


def route_material_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return SH.route_material_files(Tables(spark, base_dir).sheet_rows)


def infer_family(spark: SparkSession, base_dir: str) -> DataFrame:
    return SH.infer_family(Tables(spark, base_dir).sheet_rows)


def patch_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return SH.patch_cells(t.sheet_rows, t.cell_patches)


def diff_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return SH.diff_summary(t.sheet_rows, SH.patch_cells(t.sheet_rows, t.cell_patches))


def parse_air_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return SH.parse_air_ranges(Tables(spark, base_dir).sheet_rows)


# Edits a reviewer might apply to a converted mix import before download: drop water rows
# whose quantity is blank, tag admixture descriptions, and add a source column.
EXAMPLE_EDITS = (
    {"op": "drop_rows", "where": "item_code = 'WATER' AND (quantity IS NULL OR trim(quantity) = '')"},
    {"op": "append", "column": "item_description", "text": " (admixture)", "where": "unit_name = 'mL/100kg CM'"},
    {"op": "set_where", "column": "item_category", "value": "UNCATEGORIZED", "where": "item_category = ''"},
    {"op": "add_column", "column": "source_system", "value": "wide_sheet"},
)


def apply_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """The converted mix import with an ordered list of declarative edits applied."""
    rows = SH.convert_mix_sheets(Tables(spark, base_dir).sheet_rows)
    return SH.apply_edits(rows, list(EXAMPLE_EDITS))


def mix_sheet_problems(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenants whose mix conversion fails, with the reason."""
    return SH.mix_sheet_problems(Tables(spark, base_dir).sheet_rows)


def read_csv_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The data lines of all uploaded CSV files, each with its file's header."""
    return csv_exports.read_csv_exports(Tables(spark, base_dir).uploaded_files)


def export_import_sheets(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Write each tenant's converted mixes and materials as import CSV files; returns their lines.

    The files lie in a new folder under the checkpoint folder, with a list of the tenants whose mix sheet can't be converted.
    """
    t = Tables(spark, base_dir)
    folder = scratch_dir(spark, f"import-sheets-{uuid.uuid4().hex}")
    mixes = cut_lineage(EX.mix_import_sheet(SH.convert_mix_sheets(t.sheet_rows)))
    materials = cut_lineage(EX.material_import_sheet(SH.convert_material_sheets(t.sheet_rows), as_of))
    EX.export_import_sheets(mixes, f"{folder}/{EX.MIX_FOLDER}")
    EX.export_import_sheets(materials, f"{folder}/{EX.MATERIAL_FOLDER}")
    mix_sheet_problems(spark, base_dir).write.option("header", True).csv(f"{folder}/problems")
    return EX.sheet_lines(mixes, t.tenant_settings, "mix", f"{EX.MIX_FOLDER}.csv").unionByName(
        EX.sheet_lines(materials, t.tenant_settings, "material", f"{EX.MATERIAL_FOLDER}.csv")
    )
