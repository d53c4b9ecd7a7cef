"""End-to-end migration of one or many tenants: sources to staging, cleaning, validation, load, reconciliation.

The chain is a composition of the stage operators.  Uploaded mix and material
sheets (with their cell corrections applied) and nested XML items are reshaped
into the staging model and appended where their keys are not staged yet, so a
run can be repeated.  The staged tables are then cleaned, validated, loaded into
the catalog (materials first, so mixes resolve against them) and reconciled.

Each stage boundary is a reliable checkpoint in ``spark.checkpoint.dir``: a lost
executor recomputes one stage, and the plans stay small.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slumpline.functions.text import clean, key, leading_number
from slumpline.operators import common as C
from slumpline.operators import load as LD
from slumpline.operators import materials as MA
from slumpline.operators import mixes as MX
from slumpline.operators import reconcile as RC
from slumpline.operators import sheets as SH
from slumpline.operators import validate as V
from slumpline.session import cut_lineage, stored
from slumpline.sources import xml as XML

CATALOG_MATERIAL_COLUMNS = (
    "material_id", "tenant", "code", "plant_id", "item_code", "trade_name", "family_id", "type_id", "material_date", "sg",
    "cost", "moisture", "manufacturer", "panel_code", "inactive", "allowed_in_recipes", "status",
)
# Family of each wide-sheet constituent slot: 1-6 aggregates, 7-10 cements, 11-18 admixtures, 19 water.
SLOT_FAMILIES = ((6, "Aggregate"), (10, "Cement"), (18, "Admixture & Fiber"), (19, "Water"))


def align(df: DataFrame, like: DataFrame) -> DataFrame:
    """``df`` with exactly the columns of ``like``, cast to its types; missing columns are null."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name) for f in like.schema.fields
    ])


def append_rows(existing: DataFrame, incoming: DataFrame, order: list[str]) -> DataFrame:
    """``incoming`` numbered with ``seq`` after the existing maximum, in ``order``.

    A global sort range-partitions the rows; ``monotonically_increasing_id`` then
    grows with the sort order (partition index in the high bits), so the numbers are
    unique and ordered without funnelling a tenant through one window task.  They
    need not be dense: "first wins" only compares them.  The numbered rows are
    checkpointed so a recomputation cannot renumber them.  The sort reads its input up to
    three times (twice to find the ranges), so that is stored first.
    """
    base = existing.agg(F.coalesce(F.max("seq"), F.lit(0)).alias("_base")).withColumn("_one", F.lit(1))
    numbered = cut_lineage(stored(incoming).orderBy(*order).withColumn("_mono", F.monotonically_increasing_id()))
    return (
        numbered.withColumn("_one", F.lit(1)).join(F.broadcast(base), "_one")
        .withColumn("seq", F.col("_base") + 1 + F.col("_mono")).drop("_one", "_base", "_mono")
    )


def sheet_mix_rows(sheet_rows: DataFrame) -> DataFrame:
    """Mix-import rows of the (corrected) wide mix sheets in the mix-line layout."""
    rows = SH.convert_mix_sheets(sheet_rows)
    family = F.lit(None).cast("string")
    for top, name in reversed(SLOT_FAMILIES):
        family = F.when(F.col("slot") <= top, F.lit(name)).otherwise(family)
    return rows.select(
        "tenant", "source_file", "row_num", "slot", "plant_code", F.col("mix_name").alias("mix_code"),
        F.col("description").alias("mix_description"), "item_category", F.col("strength_age").cast("double").alias("strength_age"),
        "strength", F.col("air").try_cast("double").alias("air_content"), "slump",
        leading_number(F.col("max_water")).alias("maximum_water"), F.col("item_code").alias("material_item_code"),
        family.alias("family_material_type_name"), F.col("item_description").alias("material_item_description"),
        leading_number(F.col("quantity")).alias("quantity"), F.col("unit_name").alias("quantity_unit_name"),
        F.col("slot").cast("int").alias("sort_number"),
    )


def sheet_material_rows(sheet_rows: DataFrame, catalog_plants: DataFrame) -> DataFrame:
    """Material-import rows of the (corrected) material sheets in the staged-material layout.

    The sheet names plants by code; staging names them, so the catalog plant of that
    code supplies the name (the code itself when the catalog has no such plant).
    """
    rows = SH.convert_material_sheets(sheet_rows)
    names = C.batch_plants(catalog_plants).groupBy("tenant", "_code_key").agg(F.min_by("name", F.col("plant_id")).alias("_plant"))
    j = rows.withColumn("_code_key", key("plant_code")).join(names, ["tenant", "_code_key"], "left")
    return j.select(
        "tenant", "source_file", "row_num", F.coalesce(F.col("_plant"), F.col("plant_code")).alias("plant_name"), "item_code",
        "trade_name", F.col("family").alias("family_material_type_name"), F.col("material_type").alias("material_type_name"),
        F.col("sg").try_cast("double").alias("specific_gravity"), F.col("is_liquid").alias("is_liquid_admix"),
        F.col("description").alias("item_description"), F.col("short_description").alias("item_short_description"),
    )


def not_staged(incoming: DataFrame, staged: DataFrame, columns: list[str]) -> DataFrame:
    """Incoming rows whose key (trimmed, case-insensitive ``columns``) is not staged yet; blank and null keys are the same."""
    keys = [f"_k{i}" for i in range(len(columns))]
    named = [F.coalesce(key(F.col(c)), F.lit("")).alias(k) for c, k in zip(columns, keys)]
    return incoming.select("*", *named).join(staged.select("tenant", *named).distinct(), ["tenant", *keys], "left_anti").drop(*keys)


def append_missing(staged: DataFrame, incoming: DataFrame, columns: list[str], order: list[str]) -> DataFrame:
    """``incoming`` rows to append to ``staged``: those not staged yet, ``seq`` continuing after the maximum in ``order``.

    Rows of one key that come in together all stay.  A second run appends nothing.
    """
    return append_rows(staged, not_staged(incoming, staged, columns), order)


def stage_sources(
    staged_materials: DataFrame, mix_lines: DataFrame, sheet_rows: DataFrame, cell_patches: DataFrame, xml_items: DataFrame,
    catalog_plants: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Staged materials and mix lines with the uploaded sheets and XML items appended where new."""
    corrected = SH.patch_cells(sheet_rows, cell_patches).drop("patched_cells")
    sheet_mats = sheet_material_rows(corrected, catalog_plants)
    xml_mats = XML.stage_xml_materials(xml_items, staged_materials, catalog_plants).select(
        "tenant", F.lit("xml").alias("source_file"), F.col("id").alias("row_num"), "plant_name", "item_code", "trade_name",
        "family_material_type_name", "specific_gravity", "cost", "cost_unit_name", "moisture_pct",
    )
    new_mats = align(sheet_mats, sheet_mats.unionByName(xml_mats, allowMissingColumns=True)).unionByName(
        align(xml_mats, sheet_mats.unionByName(xml_mats, allowMissingColumns=True))
    )
    new_mats = append_missing(staged_materials, new_mats, ["plant_name", "item_code"], ["tenant", "source_file", "row_num", "plant_name"])
    materials = staged_materials.unionByName(align(new_mats, staged_materials))

    sheet_lines = sheet_mix_rows(corrected).withColumn("_line", F.col("slot").cast("long"))
    xml_lines = XML.stage_xml_mix_lines(xml_items).select(
        "tenant", F.lit("xml").alias("source_file"), F.col("id").alias("row_num"), F.col("line_no").cast("long").alias("_line"),
        F.col("location_code").alias("plant_code"), "mix_code", "mix_description", "strength", "strength_age", "air_content",
        "slump", "maximum_water", "max_wc_ratio", "material_item_code", "quantity", "quantity_unit_name", "dosage_quantity",
        "sort_number",
    )
    both = sheet_lines.unionByName(xml_lines, allowMissingColumns=True)
    new_lines = append_missing(mix_lines, both, ["plant_code", "mix_code"], ["tenant", "source_file", "row_num", "plant_code", "_line"])
    lines = mix_lines.unionByName(align(new_lines, mix_lines))
    # Each is a stored-table scan plus rows already checkpointed when numbered: small plans, no further cut.
    return materials, lines


def load_catalog(t: dict[str, DataFrame], materials: DataFrame, lines: DataFrame, as_of: dt.date = LD.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The catalog after loading cleaned materials, then cleaned mix lines, which are matched to them."""
    new_materials = cut_lineage(
        LD.load_materials(materials, t["catalog_materials"], t["catalog_plants"], t["material_types"], t["tenant_settings"], as_of)
    )
    refreshed = LD.refreshed_materials(materials, t["catalog_materials"], t["catalog_plants"], t["material_types"])
    catalog_materials = cut_lineage(refreshed.select(*CATALOG_MATERIAL_COLUMNS).unionByName(new_materials.select(*CATALOG_MATERIAL_COLUMNS)))
    return {
        "new_materials": new_materials,
        "catalog_materials": catalog_materials,
        "items": LD.sync_item_master(materials, lines, t["tenant_settings"]),
        "dictionaries": LD.upsert_dimension(LD.dictionary_values(materials, lines)),
        **LD.load_mixes(
            lines, t["catalog_mixes"], t["catalog_recipes"], catalog_materials, t["catalog_plants"], t["tenant_settings"], as_of
        ),
    }


def run_migration(
    tables: dict[str, DataFrame], tenants: tuple[str, ...] = (), as_of: dt.date = LD.DEFAULT_AS_OF,
) -> dict[str, DataFrame]:
    """Migrate the chosen tenants (all when empty) end to end; returns every result table.

    ``tables`` maps the stored table names to DataFrames.  Results: the cleaned
    staging (``staged_materials``, ``mix_lines``), ``findings`` of every check, the
    loaded catalog rows (``new_materials``, ``catalog_materials`` with updated costs and
    properties, shared ``items`` and ``dictionaries``, ``catalog_mixes``, ``catalog_recipes``,
    specs, classes, attachments, report fields), ``rejects`` and the post-load
    ``differences``.
    """
    t = dict(tables)
    if tenants:
        chosen = t["tenant_settings"].sparkSession.createDataFrame([(x,) for x in tenants], "tenant string")
        for name, df in t.items():
            if "tenant" in df.columns:
                t[name] = df.join(F.broadcast(chosen), "tenant", "left_semi")

    staged, lines = stage_sources(
        t["staged_materials"], t["mix_lines"], t["sheet_rows"], t["cell_patches"], t["xml_items"], t["catalog_plants"]
    )
    cleaned = cut_lineage(MA.clean_staged_materials(staged, t["catalog_materials"], t["catalog_plants"], t["material_types"]))
    clean_lines = cut_lineage(MX.clean_mix_lines(lines, cleaned, t["tenant_settings"], t["catalog_plants"]))
    findings = cut_lineage(V.validate_staging(
        cleaned, clean_lines, t["catalog_materials"], t["catalog_plants"], t["catalog_mixes"], t["material_types"], t["tenant_settings"]
    ))
    loaded = load_catalog(t, cleaned, clean_lines, as_of)
    # Several comparisons read these; stored, they don't bring their plans into each.
    loaded |= {name: cut_lineage(loaded[name]) for name in ("catalog_mixes", "mix_specs", "ratio_specs", "items")}
    found = RC.catalog_differences(
        cleaned, clean_lines, loaded["catalog_materials"], loaded["catalog_mixes"], loaded["catalog_recipes"], t["catalog_plants"],
        t["material_types"], t["tenant_settings"], loaded["mix_specs"], loaded["ratio_specs"], loaded["items"],
    )
    differences = reduce(DataFrame.unionByName, map(cut_lineage, found))
    return {
        "staged_materials": cleaned,
        "mix_lines": clean_lines,
        "findings": findings,
        **loaded,
        "differences": differences,
    }


# Result tables counted per tenant in the run summary, in pipeline order.
SUMMARY_STEPS = (
    ("staging", "staged_materials"),
    ("staging", "mix_lines"),
    ("validation", "findings"),
    ("load", "new_materials"),
    ("load", "catalog_mixes"),
    ("load", "rejects"),
    ("reconciliation", "differences"),
)


def migration_summary(results: dict[str, DataFrame], tenant_settings: DataFrame) -> DataFrame:
    """(tenant, stage, table_name, rows): one row per tenant and result table, zero counts included."""
    parts = None
    for order, (stage, name) in enumerate(SUMMARY_STEPS):
        counts = results[name].groupBy("tenant").agg(F.count("*").alias("rows")).select(
            "tenant", F.lit(order).alias("step"), F.lit(stage).alias("stage"), F.lit(name).alias("table_name"), "rows"
        )
        parts = counts if parts is None else parts.unionByName(counts)
    grid = tenant_settings.select("tenant", F.explode(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(s).alias("stage"), F.lit(n).alias("table_name")) for i, (s, n) in enumerate(SUMMARY_STEPS)
    ])).alias("_s")).select("tenant", "_s.*")
    out = grid.join(parts.select("tenant", "step", "rows"), ["tenant", "step"], "left")
    return out.select("tenant", "step", "stage", "table_name", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def write_results(results: dict[str, DataFrame], out_dir: str) -> None:
    """Write every result table to ``out_dir/<name>`` as Parquet, then a completion marker, ``out_dir/_COMPLETE``.

    ``out_dir`` must be new: a folder that already has one of the tables is an error.  Readers treat a folder without the marker
    as incomplete, so a run counts whole or not at all, and the input tables stay as they are.
    """
    for name, df in results.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    spark = next(iter(results.values())).sparkSession
    marker = spark.createDataFrame([(dt.datetime.now(dt.timezone.utc).isoformat(),)], "finished_at string")
    marker.write.mode("errorifexists").json(f"{out_dir}/_COMPLETE")
