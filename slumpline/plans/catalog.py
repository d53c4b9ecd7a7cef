"""Catalog load and maintenance jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slumpline.functions.text import key
from slumpline.operators import common as C
from slumpline.operators import cost_history as CH
from slumpline.operators import load as LD
from slumpline.operators import maintenance as MT
from slumpline.operators.mixes import catalog_mix_keys
from slumpline.session import cut_lineage
from slumpline.sources.tables import Tables


def normalize_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    return LD.normalize_costs(Tables(spark, base_dir).staged_materials)


def select_loadable_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.select_loadable_materials(t.staged_materials, t.catalog_plants, t.material_types)


def place_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.place_materials(t.staged_materials, t.catalog_plants, t.catalog_materials, t.tenant_settings, t.material_types)


def assign_material_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    placed = LD.place_materials(t.staged_materials, t.catalog_plants, t.catalog_materials, t.tenant_settings, t.material_types)
    return LD.assign_material_codes(placed, t.catalog_materials).select("tenant", "plant_id", "family_id", "item_code", "code")


def assign_mix_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.assign_mix_codes(t.mix_lines, t.catalog_mixes, t.catalog_plants).select(
        "tenant", "plant_code", "mix_code", "code", "name_code"
    )


def load_plants(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.load_plants(t.staged_materials, t.catalog_plants, t.tenant_settings)


def sync_item_master(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.sync_item_master(t.staged_materials, t.mix_lines, t.tenant_settings)


def update_material_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.update_material_costs(t.staged_materials, t.catalog_materials, t.catalog_plants)


def recalculate_mix_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weight, volume and material cost of every catalog mix and batch, before and after the staged costs are taken over."""
    t = Tables(spark, base_dir)
    return LD.recalculate_mix_costs(t.staged_materials, t.catalog_materials, t.catalog_plants, t.catalog_mixes, t.catalog_recipes)


def find_impacted_recipes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog mixes and batches whose recipe uses a material whose gravity or cost the load changes."""
    t = Tables(spark, base_dir)
    return LD.find_impacted_recipes(t.staged_materials, t.catalog_materials, t.catalog_plants, t.catalog_recipes, t.catalog_mixes)


def update_material_properties(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.update_material_properties(t.staged_materials, t.catalog_materials, t.catalog_plants, t.material_types)


def resolve_recipe_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.resolve_recipe_materials(t.catalog_materials, t.catalog_plants).select(
        "tenant", "plant_id", "item_code", "material_id", "from_yard"
    )


def select_loadable_mixes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.select_loadable_mixes(t.mix_lines, t.catalog_plants, t.catalog_materials, t.catalog_mixes).select(
        "tenant", "plant_code", "mix_code", "accepted", "reason"
    )


def convert_quantities(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.convert_quantities(t.mix_lines, t.catalog_materials, t.catalog_plants, t.tenant_settings).select("seq", "quantity_kg")


def convert_dosages(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = LD.convert_dosages(t.mix_lines, t.catalog_materials, t.catalog_plants, t.tenant_settings)
    return out.filter(F.col("is_dose")).select("seq", F.col("dose_kg").alias("quantity_kg"))


def upsert_mix_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.mix_spec_rows(t.mix_lines, t.tenant_settings)


def upsert_ratio_specs(spark: SparkSession, base_dir: str) -> DataFrame:
    return LD.ratio_spec_rows(Tables(spark, base_dir).mix_lines)


def replace_recipes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.replace_recipes(t.mix_lines, t.catalog_mixes, t.catalog_recipes, t.catalog_materials, t.catalog_plants, t.tenant_settings)


def compute_sack_content(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.compute_sack_content(t.catalog_mixes, t.catalog_recipes, t.catalog_materials)


def link_mix_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    return LD.link_mix_classes(Tables(spark, base_dir).mix_lines)


def link_attachments(spark: SparkSession, base_dir: str) -> DataFrame:
    return LD.link_attachments(Tables(spark, base_dir).mix_lines)


def mix_report_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.mix_report_fields(t.mix_lines, t.tenant_settings)


def upsert_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shared dictionaries of names, descriptions, categories, manufacturers, sources, usages and classes.

    One row per tenant, dictionary and value, with the roles in which staging uses it.
    """
    t = Tables(spark, base_dir)
    return LD.upsert_dimension(LD.dictionary_values(t.staged_materials, t.mix_lines))


def upsert_mix_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return LD.upsert_mix_headers(t.mix_lines, t.catalog_mixes, t.catalog_plants, t.tenant_settings)


def load_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    """New catalog material rows for the staged materials (the cleaning stage runs first)."""
    from slumpline.operators.materials import clean_staged_materials

    t = Tables(spark, base_dir)
    cleaned = clean_staged_materials(t.staged_materials, t.catalog_materials, t.catalog_plants, t.material_types)
    return LD.load_materials(cleaned, t.catalog_materials, t.catalog_plants, t.material_types, t.tenant_settings)


def _cost_history(t: Tables, new_materials: DataFrame | None = None) -> DataFrame:
    """The catalog's cost periods after the staged costs, and those of ``new_materials``, take force on the load date."""
    sites = t.catalog_materials.groupBy("material_id").agg(F.min("plant_id").alias("plant_id"))
    changes = LD.update_material_costs(t.staged_materials, t.catalog_materials, t.catalog_plants).join(sites, "material_id")
    costs = changes.select("material_id", "plant_id", F.col("new_cost").alias("cost"))
    if new_materials is not None:
        costs = costs.unionByName(new_materials.select("material_id", "plant_id", "cost"))
    return CH.recorded(CH.opened(t.catalog_materials, LD.DEFAULT_AS_OF), costs, LD.DEFAULT_AS_OF)


def material_cost_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost periods of all materials after a load, at the plants that yards are folded into."""
    t = Tables(spark, base_dir)
    history = _cost_history(t, load_materials(spark, base_dir))
    return CH.moved(history, MT.fold_yards_into_plants(t.catalog_plants, t.catalog_materials))


def ticket_material_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The material behind each weighed ticket line and its cost on the day of the ticket."""
    t = Tables(spark, base_dir)
    sites = C.plant_by_code(t.catalog_plants).select("tenant", F.col("_code_key").alias("_pk"), "plant_id")
    used = LD.resolve_recipe_materials(t.catalog_materials, t.catalog_plants, allow_inactive=True).select("tenant", "plant_id", "_ik", "material_id")
    lines = t.tickets.select("ticket_line_id", "tenant", "tkt_date", key("plant_code").alias("_pk"), key("const_prod_code").alias("_ik"))
    found = lines.join(sites, ["tenant", "_pk"], "left").join(used, ["tenant", "plant_id", "_ik"], "left")
    return CH.with_cost_on(found, _cost_history(t), "tkt_date").select("ticket_line_id", "tenant", "plant_id", "material_id", "tkt_date", "cost")


def load_mixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The new catalog mix table after loading the cleaned mix lines."""
    t = Tables(spark, base_dir)
    return load_cleaned_mixes(t, cleaned_mix_lines(t))["catalog_mixes"]


def cleaned_mix_lines(tables: Tables) -> DataFrame:
    """The cleaned mix lines, stored, since the steps of a load read them several times."""
    from slumpline.operators.mixes import clean_mix_lines

    return cut_lineage(clean_mix_lines(tables.mix_lines, tables.staged_materials, tables.tenant_settings, tables.catalog_plants))


def load_cleaned_mixes(tables: Tables, lines: DataFrame) -> dict[str, DataFrame]:
    """The tables that a load of cleaned mix lines writes."""
    t = tables
    return LD.load_mixes(lines, t.catalog_mixes, t.catalog_recipes, t.catalog_materials, t.catalog_plants, t.tenant_settings)


# ---------------------------------------------------------------- maintenance


def delete_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared items, measurements, data points and texts (from staging) that no catalog material or mix leads to."""
    t = Tables(spark, base_dir)
    items = LD.sync_item_master(t.staged_materials, t.mix_lines, t.tenant_settings)
    texts = ("name", "description", "manufacturer")
    terms = LD.upsert_dimension(LD.dictionary_values(t.staged_materials, t.mix_lines)).where(F.col("dictionary").isin(*texts)).select("tenant", "value").distinct()
    mixes = catalog_mix_keys(t.catalog_mixes, t.catalog_plants)
    return MT.delete_orphans(items, LD.mix_spec_rows(t.mix_lines, t.tenant_settings), t.catalog_materials, t.catalog_mixes, mixes, terms)


def deactivate_unused_admixtures(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return MT.deactivate_unused_admixtures(t.catalog_materials, t.catalog_recipes)


def find_protected_mixes(spark: SparkSession, base_dir: str) -> DataFrame:
    return MT.find_protected_mixes(Tables(spark, base_dir).catalog_mixes)


def fold_yards_into_plants(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return MT.fold_yards_into_plants(t.catalog_plants, t.catalog_materials)


CATALOG_LINKS = (
    MT.Link("catalog_mixes", "plant_id", "catalog_plants", "plant_id"),
    MT.Link("catalog_materials", "plant_id", "catalog_plants", "plant_id"),
    MT.Link("catalog_recipes", "entity_id", "catalog_mixes", "mix_id"),
    MT.Link("catalog_recipes", "material_id", "catalog_materials", "material_id"),
    MT.Link("catalog_plants", "yard_id", "catalog_plants", "plant_id", required=False),
)
CATALOG_KEYS = {"catalog_plants": "plant_id", "catalog_mixes": "mix_id", "catalog_materials": "material_id"}


def cascade_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows that go, or lose a reference, when everything out of use is purged from the catalog.

    Purged are inactive designs with their batches, and sites (plants or yards) whose mixes all go and whose materials
    are all inactive and in no remaining recipe.  Returns (table_name, action, key, material_id) with action ``deleted`` or
    ``cleared``; a recipe row has its mix's or batch's id as key, and its material.
    """
    t = Tables(spark, base_dir)
    mixes, materials, recipes = t.catalog_mixes, t.catalog_materials, t.catalog_recipes
    doomed = mixes.filter((F.col("kind") == "mix") & F.col("inactive")).select("tenant", "name_code").distinct()
    old_mixes = mixes.join(doomed, ["tenant", "name_code"], "left_semi").select("mix_id")
    mixes_left = mixes.join(doomed, ["tenant", "name_code"], "left_anti")
    in_recipes = recipes.join(mixes_left.select(F.col("mix_id").alias("entity_id")), "entity_id", "left_semi").select("material_id").distinct()
    in_use = (
        mixes_left.select("plant_id")
        .unionByName(materials.filter(~F.coalesce("inactive", F.lit(False))).select("plant_id"))
        .unionByName(materials.join(in_recipes, "material_id", "left_semi").select("plant_id")).distinct()
    )
    filled = mixes.select("plant_id").unionByName(materials.select("plant_id")).distinct()
    tables = {"catalog_plants": t.catalog_plants, "catalog_mixes": mixes, "catalog_materials": materials, "catalog_recipes": recipes}
    roots = {"catalog_plants": filled.join(in_use, "plant_id", "left_anti"), "catalog_mixes": old_mixes}
    out = MT.cascade_delete(tables, CATALOG_KEYS, roots, list(CATALOG_LINKS))

    none = F.lit(None).cast("long")
    cleared = t.catalog_plants.filter("yard_id IS NOT NULL").join(
        out["catalog_plants:kept"].filter("yard_id IS NULL").select("plant_id"), "plant_id", "left_semi"
    )
    result = cleared.select(F.lit("catalog_plants").alias("table_name"), F.lit("cleared").alias("action"), F.col("plant_id").alias("key"), none.alias("material_id"))
    for name in tables:
        key_col, material = (CATALOG_KEYS[name], none) if name in CATALOG_KEYS else ("entity_id", F.col("material_id"))
        result = result.unionByName(out[name].select(
            F.lit(name).alias("table_name"), F.lit("deleted").alias("action"), F.col(key_col).alias("key"), material.alias("material_id")
        ))
    return result
