"""Staging jobs: landing XML, cleaning materials and mix lines, categories and plants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slumpline.operators import adapters as AD
from slumpline.operators import materials as MA
from slumpline.operators import mixes as MX
from slumpline.operators import recodes as RE
from slumpline.operators import types as TY
from slumpline.sources import xml as XML
from slumpline.sources.tables import Tables



def stage_xml_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return XML.stage_xml_materials(t.xml_items, t.staged_materials, t.catalog_plants)


def stage_xml_mix_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return XML.stage_xml_mix_lines(Tables(spark, base_dir).xml_items)


# ---------------------------------------------------------------- materials


def normalize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """(table_name, seq, column_name, value) for every text value the cleaning changes."""
    t = Tables(spark, base_dir)
    return MA.text_changes("staged_materials", t.staged_materials).unionByName(MA.text_changes("mix_lines", t.mix_lines))


def impute_gravity(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return MA.impute_gravity(t.staged_materials, t.catalog_materials, t.catalog_plants)


def backfill_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    out = MA.backfill_materials(t.staged_materials, t.mix_lines)
    return out.select(
        "tenant", "plant_name", "item_code", "donor_seq", "trade_name", "family_material_type_name", "specific_gravity",
        "cost", "moisture_pct", "manufacturer_name",
    )


def build_material_master(spark: SparkSession, base_dir: str) -> DataFrame:
    return MA.build_material_master(Tables(spark, base_dir).staged_materials)


def apply_family_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    master = MA.build_material_master(Tables(spark, base_dir).staged_materials)
    return MA.apply_family_defaults(master).select("tenant", "item_code", "specific_gravity", "is_liquid_admix", "moisture_pct")


def resolve_trade_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return MA.resolve_trade_names(t.staged_materials, t.catalog_materials, t.catalog_plants).select("seq", "trade_name", "changed")


def fit_name_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    out = MA.fit_name_lengths(Tables(spark, base_dir).staged_materials)
    return out.select("seq", "trade_name", "manufacturer_source_name", "item_code")


def prune_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return MA.prune_materials(t.staged_materials, t.mix_lines, t.catalog_materials, t.catalog_plants)


def resolve_family(spark: SparkSession, base_dir: str) -> DataFrame:
    return TY.resolve_family(Tables(spark, base_dir).material_types)


def resolve_report_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return TY.resolve_report_type(Tables(spark, base_dir).material_types)


def enrich_from_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged materials merged field by field with their catalog rows (two tiers)."""
    t = Tables(spark, base_dir)
    return MA.enrich_from_catalog(t.staged_materials, t.catalog_materials, t.catalog_plants, t.material_types)


def propagate_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged row with the master's family, type, liquid flag, moisture and (if needed) gravity."""
    st = Tables(spark, base_dir).staged_materials
    master = MA.apply_family_defaults(MA.build_material_master(st))
    return MA.propagate_master(st, master)


def fill_from_lookup(spark: SparkSession, base_dir: str, mix_changes: DataFrame | None = None) -> DataFrame:
    """Cells that recodes change, as (table_name, seq, column_name, old, new).

    Blank categories, admixture types and units are filled from other rows of the item, costs per piece are cleared, and
    ``mix_changes`` are a customer's own values for mixes (see ``recodes.recoded_lines``).
    """
    t = Tables(spark, base_dir)
    materials = RE.changed_cells("staged_materials", t.staged_materials, RE.recoded_materials, RE.MATERIAL_COLUMNS)
    lines = RE.changed_cells("mix_lines", t.mix_lines, lambda rows: RE.recoded_lines(rows, mix_changes), RE.LINE_COLUMNS)
    return materials.unionByName(lines)


def clean_staged_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return MA.clean_staged_materials(t.staged_materials, t.catalog_materials, t.catalog_plants, t.material_types)


# ---------------------------------------------------------------- mix lines


def fill_down_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    out = MX.fill_down_headers(Tables(spark, base_dir).mix_lines)
    return out.select("seq", "mix_code", "mix_description", "strength", "air_content", "slump", "filled")


def null_sentinels(spark: SparkSession, base_dir: str) -> DataFrame:
    out = MX.null_sentinels(Tables(spark, base_dir).mix_lines)
    return out.select(
        "seq", "min_air_content", "max_air_content", "min_slump", "max_slump", "slump", "max_load_size", "sack_content",
        "price", "strength", "strength_age",
    )


def infer_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return MX.infer_strength(t.mix_lines, t.tenant_settings).select("seq", "strength", "strength_age")


def derive_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return MX.derive_ranges(t.mix_lines, t.tenant_settings).select(
        "seq", "air_content", "min_air_content", "max_air_content", "slump", "min_slump", "max_slump"
    )


def dispatch_slump_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return MX.dispatch_slump_label(Tables(spark, base_dir).mix_lines).select("seq", "dispatch_slump_range")


def dedupe_recipe_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return MX.dedupe_flags(Tables(spark, base_dir).mix_lines).select("seq", "kept_all", "kept_zero_only")


def convert_spec_units(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return MX.convert_spec_units(t.mix_lines, t.tenant_settings).select("seq", "strength", "slump", "min_slump", "max_slump")


def drop_name_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return MX.drop_name_collisions(t.mix_lines, t.staged_materials, t.catalog_materials)


def drop_new_inactive(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return MX.drop_new_inactive(t.mix_lines, t.catalog_mixes, t.catalog_plants)


def recipe_only_for_existing(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return MX.recipe_only_for_existing(t.mix_lines, t.catalog_mixes, t.catalog_plants).select(
        "seq", "existing", "mix_description", "strength", "air_content", "dosage_quantity", "sort_number"
    )


def remap_constituents(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return MX.remap_constituents(t.mix_lines, t.staged_materials, t.catalog_plants)


def slump_to_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return MX.slump_to_spread(t.mix_lines, t.tenant_settings)


def clean_mix_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return MX.clean_mix_lines(t.mix_lines, t.staged_materials, t.tenant_settings, t.catalog_plants)


# ---------------------------------------------------------------- categories, plants, tickets, scope


def mix_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return AD.mix_categories(t.mix_lines, t.xml_items)


def material_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return AD.material_categories(t.staged_materials, t.mix_lines, t.xml_items)


def categories_in_recipes(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return AD.categories_in_recipes(t.staged_materials, t.mix_lines)


def derive_plants(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return AD.derive_plants(t.mix_lines, t.xml_items, t.catalog_plants)


def recently_batched(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return AD.recently_batched(t.tickets, t.staged_materials)


def scope_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines kept for a run; every line, unless plants, item codes or existing mixes are given to limit it."""
    t = Tables(spark, base_dir)
    return AD.scope_rows(t.mix_lines, t.catalog_mixes, t.catalog_plants)
