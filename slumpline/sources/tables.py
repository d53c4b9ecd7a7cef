"""Readers for the stored staging, catalog and source tables (one Parquet file or folder each)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "tenant_settings",
    "material_types",
    "catalog_plants",
    "catalog_materials",
    "catalog_mixes",
    "catalog_recipes",
    "sheet_rows",
    "cell_patches",
    "staged_materials",
    "mix_lines",
    "xml_items",
    "tickets",
    "uploaded_files",
)


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir`` (``name.parquet``, or a folder ``name``)."""
    candidate = os.path.join(base_dir, f"{name}.parquet")
    if os.path.exists(candidate) or "://" in base_dir:
        return candidate
    return os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base_dir).mix_lines`` reads on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
