"""Nested XML exports of a dispatch system: six kinds of records, landed in one table each.

Every kind has its own element and schema.  Locations, plants, item categories and item types give one row per record,
materials one per location of an item, and mixes one per constituent at each location.  A record that breaks off or doesn't fit the
schema is set aside with its document and text; the records before and behind it still land.

A landing can be repeated: what an earlier run landed is skipped.  Files lie in one folder per kind, below a
``tenant=<id>`` folder that gives the tenant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slumpline.session import cut_lineage
from slumpline.sources.flat_xml import landing_text

ITEM = """
RecordID long, ID long, Code string, Description string, CategoryCode string, UOM struct<PurchaseUnit string>,
Mix struct<DaysToStrength double, Strength double, PercentAirVolume double, Slump string, WaterCementRatio double, MaximumWater double>,
Locations struct<Location array<struct<LocationID long, LocationCode string, Cost struct<StandardCost double>,
  Batching struct<SpecificGravity double, MoisturePercent double>, Pricings struct<Pricing array<struct<Price double>>>,
  MixDesign struct<Material array<struct<Sort int, Code string, Description string, Quantity double, DosageQuantity double, Unit string>>>>>>
"""
ITEM_COLUMNS = {
    "id": "ID", "code": "Code", "description": "Description", "category_code": "CategoryCode", "purchase_unit": "UOM.PurchaseUnit",
    "days_to_strength": "Mix.DaysToStrength", "strength": "Mix.Strength", "percent_air_volume": "Mix.PercentAirVolume", "slump": "Mix.Slump",
    "water_cement_ratio": "Mix.WaterCementRatio", "maximum_water": "Mix.MaximumWater",
    "location_id": "loc.LocationID", "location_code": "loc.LocationCode", "cost": "loc.Cost.StandardCost",
    "specific_gravity": "loc.Batching.SpecificGravity", "moisture_percent": "loc.Batching.MoisturePercent",
    **{f"price{i + 1}": f"get(loc.Pricings.Pricing, {i}).Price" for i in range(3)},
}


@dataclass(frozen=True)
class RecordKind:
    """A kind of record: its element, schema and landing columns (name: expression), the lists to unfold, and what tells its rows apart."""

    element: str
    schema: str
    columns: dict[str, str]
    key: tuple[str, ...]
    unfold: tuple[tuple[str, str], ...] = ()


KINDS = {
    "location": RecordKind("LocationRet", "ID long, Code string, Name string", {"id": "ID", "code": "Code", "description": "Name"}, ("id",)),
    "plant": RecordKind(
        "PlantRet", "ID long, Code string, Description string, MaxBatchSize double",
        {"id": "ID", "code": "Code", "description": "Description", "max_batch_size": "MaxBatchSize"}, ("id",),
    ),
    "category": RecordKind("ItemCategoryRet", "ID long, Code string, Description string", {"id": "ID", "code": "Code", "description": "Description"}, ("id", "code")),
    "item_type": RecordKind("ItemTypeRet", "ID long, Name string, Description string", {"id": "ID", "code": "Name", "description": "Description"}, ("id", "code")),
    "material": RecordKind("ItemRet", ITEM, ITEM_COLUMNS, ("id", "location_id"), (("Locations.Location", "loc"),)),
    "mix": RecordKind(
        "ItemRet", ITEM, {
            **ITEM_COLUMNS, "sort": "part.Sort", "material_code": "part.Code", "quantity": "part.Quantity",
            "dosage_quantity": "part.DosageQuantity", "unit": "part.Unit",
        }, ("record_id",), (("Locations.Location", "loc"), ("loc.MixDesign.Material", "part")),
    ),
}
COLUMNS = """
tenant string, doc_kind string, id bigint, code string, description string, category_code string, location_id bigint, location_code string,
max_batch_size double, purchase_unit string, days_to_strength double, strength double, percent_air_volume double, slump string,
water_cement_ratio double, maximum_water double, cost double, specific_gravity double, moisture_percent double, price1 double, price2 double,
price3 double, sort int, material_code string, quantity double, dosage_quantity double, unit string
"""


def read_records(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The records of a kind as nested rows, with ``tenant``, ``document`` (file name) and, for broken ones, ``broken`` (their text)."""
    of = KINDS[kind]
    reader = spark.read.format("xml").option("rowTag", of.element).option("columnNameOfCorruptRecord", "broken").option("ignoreSurroundingSpaces", "false")
    return reader.schema(f"{of.schema}, broken string, tenant string").load(path).withColumn("document", F.col("_metadata.file_name"))


def record_rows(records: DataFrame, kind: str) -> DataFrame:
    """The landing rows of sound records.  Texts are trimmed and blank ones null; a missing list gives no row."""
    of = KINDS[kind]
    rows = records.where("broken IS NULL")
    for items, name in of.unfold:
        rows = rows.withColumn(name, F.explode(items))
    rows = rows.select("tenant", F.col("RecordID").alias("record_id") if of.unfold else F.lit(None).cast("long").alias("record_id"), *[F.expr(e).alias(c) for c, e in of.columns.items()])

    def text(column: str) -> Column:
        return F.nullif(landing_text(column), F.lit(""))

    return rows.withColumns({c: text(c) for c, dtype in rows.dtypes if dtype == "string" and c != "tenant"})


def _first_of_each(rows: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` without those whose key an earlier record has; a key with a null is never the same as another."""
    known = rows.where(" AND ".join(f"{c} IS NOT NULL" for c in key))
    firsts = known.groupBy(*key).agg(F.min("record_id").alias("_first"))
    return rows.join(firsts, key, "left").where("_first IS NULL OR record_id IS NULL OR record_id = _first").drop("_first")


def landed(spark: SparkSession, landing_dir: str, name: str) -> DataFrame | None:
    """A landing table, or None before anything landed there."""
    try:
        return spark.read.parquet(f"{landing_dir}/{name}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def new_rows(rows: DataFrame, before: DataFrame | None, key: tuple[str, ...]) -> DataFrame:
    """``rows`` whose tenant and key (nulls included) aren't in ``before``."""
    if before is None:
        return rows
    columns = ["tenant", *key]
    known = before.select(*[F.col(c).alias(f"_{c}") for c in columns]).distinct()
    same = F.lit(True)
    for c in columns:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(known, same, "left_anti")


def land_documents(spark: SparkSession, paths: dict[str, str], landing_dir: str) -> None:
    """Land the documents of each kind (``paths``: kind to folder) in ``landing_dir/<kind>``, and broken records in ``landing_dir/broken``.

    Locations, plants, categories, item types and materials land once per id; of materials that were sent again, the earliest record lands.
    """
    for kind, path in paths.items():
        records = cut_lineage(read_records(spark, path, kind))
        rows = record_rows(records, kind)
        if kind == "material":
            rows = _first_of_each(rows, ["tenant", *KINDS[kind].key])
        new_rows(rows, landed(spark, landing_dir, kind), KINDS[kind].key).write.mode("append").parquet(f"{landing_dir}/{kind}")
        broken = records.where("broken IS NOT NULL").select("tenant", F.lit(kind).alias("doc_kind"), "document", F.col("broken").alias("text"))
        new_rows(broken, landed(spark, landing_dir, "broken"), ("doc_kind", "document", "text")).write.mode("append").parquet(f"{landing_dir}/broken")


def landed_records(spark: SparkSession, landing_dir: str) -> DataFrame:
    """All landing tables as one, with the kind in ``doc_kind`` and nulls in columns that a kind lacks."""
    out = spark.createDataFrame([], COLUMNS)
    for kind in KINDS:
        rows = landed(spark, landing_dir, kind)
        if rows is not None:
            out = out.unionByName(rows.drop("record_id").withColumn("doc_kind", F.lit(kind)), allowMissingColumns=True)
    return out
