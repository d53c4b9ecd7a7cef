"""Reconciliation after a load, reports over staging, and catalog lookups.

Reconciliation compares each staged value with what the catalog holds, using
left joins so rows that never loaded show up as ``missing`` instead of
disappearing.  Reports are aggregates and filters; paging sorts only the
groups that overlap the requested page.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slumpline.functions import units as U
from slumpline.functions.text import blank, clean, key, key_or_null, truthy
from slumpline.operators import common as C
from slumpline.operators.load import (
    GALLONS_PER_LITRE,
    MM_PER_INCH,
    MPA_PER_PSI,
    SHORT_DESCRIPTION_ITEM_MASTER,
    lines_with_materials,
    loaded_specs,
    price_per_m3,
    ratio_spec_rows,
    upsert_mix_headers,
)
from slumpline.operators.materials import catalog_at_sites
from slumpline.operators.mixes import catalog_mix_keys, slump_to_spread, with_spread
from slumpline.operators.types import type_closure

PAGE_SIZE = 100


def _txt(c: Column) -> Column:
    return c.cast("string")


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def reconcile_materials(materials: DataFrame, catalog_materials: DataFrame, catalog_plants: DataFrame, types: DataFrame) -> DataFrame:
    """(seq, field, staged_value, catalog_value) for staged materials whose catalog row is missing or differs.

    A row without a plant or an item code has no catalog row, so it is missing.
    """
    st = C.staged_keys(materials).filter(~F.col("_plant_key").eqNullSafe(F.lit(C.ALL_PLANTS)))
    firsts = C.first_rows(st, ["tenant", "_plant_key", "_code_key"])
    site = C.site_by_name(catalog_plants)
    staged = firsts.join(site, ["tenant", "_plant_key"], "left")
    names = types.select(F.col("type_id").alias("_tid"), F.col("name").alias("_type_name"))
    cat = catalog_materials.withColumn("_code_key", key("item_code")).join(
        names, F.col("type_id") == F.col("_tid"), "left"
    )
    fields = F.struct("material_id", "_type_name", "sg", "cost", "manufacturer", "panel_code")
    by_site = cat.groupBy("tenant", "plant_id", "_code_key").agg(F.min_by(fields, F.col("material_id")).alias("_c"))
    by_yard = cat.filter(F.col("family_id") == 1).groupBy("tenant", "plant_id", "_code_key").agg(
        F.min_by(fields, F.col("material_id")).alias("_y")
    )
    j = staged.join(
        by_site.withColumnRenamed("plant_id", "site_id"), ["tenant", "site_id", "_code_key"], "left"
    ).join(by_yard.withColumnRenamed("plant_id", "site_yard_id"), ["tenant", "site_yard_id", "_code_key"], "left")
    pick = F.when(
        F.col("_c").isNotNull() & F.col("_y").isNotNull(),
        F.when(F.col("_c.material_id") <= F.col("_y.material_id"), F.col("_c")).otherwise(F.col("_y")),
    ).otherwise(F.coalesce(F.col("_c"), F.col("_y")))
    j = j.withColumn("_m", pick)
    cost = U.cost_per_ton(F.col("cost"), F.col("cost_unit_name"), F.col("specific_gravity"))
    checks = [
        ("type", _differs(key("material_type_name"), key(F.col("_m._type_name"))), F.col("material_type_name"), F.col("_m._type_name")),
        ("sg", _differs(F.round("specific_gravity", 6), F.round(F.col("_m.sg"), 6)), _txt(F.col("specific_gravity")), _txt(F.col("_m.sg"))),
        (
            "cost",
            F.col("cost").isNotNull() & _differs(F.round(cost, 6), F.round(F.col("_m.cost"), 6)),
            _txt(cost), _txt(F.col("_m.cost")),
        ),
        ("manufacturer", _differs(key("manufacturer_name"), key(F.col("_m.manufacturer"))), F.col("manufacturer_name"), F.col("_m.manufacturer")),
        (
            "panel_code",
            ~blank("batch_panel_code") & _differs(key("batch_panel_code"), key(F.col("_m.panel_code"))),
            F.col("batch_panel_code"), F.col("_m.panel_code"),
        ),
    ]
    found = F.col("_m").isNotNull()
    items = [
        F.struct(F.lit(name).alias("field"), sv.alias("staged_value"), cv.alias("catalog_value"), (found & F.coalesce(cond, F.lit(False))).alias("_hit"))
        for name, cond, sv, cv in checks
    ]
    items.append(
        F.struct(F.lit("missing").alias("field"), F.col("item_code").alias("staged_value"), F.lit(None).cast("string").alias("catalog_value"), (~found).alias("_hit"))
    )
    return j.select("seq", F.inline(F.filter(F.array(*items), lambda s: s["_hit"]))).drop("_hit")


def _unit_factor() -> Column:
    """Kilograms per entered unit of a line, mass/volume first, then doses by the binder totals of the mix."""
    dose = U.dose_factor(F.col("_dose_unit"), F.col("_dose_sg"), F.coalesce("_cm", F.lit(0.0)), F.coalesce("_c", F.lit(0.0)))
    return F.coalesce("_kg_factor", dose)


def reconcile_quantities(
    lines: DataFrame, catalog_mixes: DataFrame, catalog_recipes: DataFrame, catalog_materials: DataFrame,
    catalog_plants: DataFrame, tenant_settings: DataFrame, show_matches: bool = False,
) -> DataFrame:
    """Staged quantity per (mix, material) against the catalog recipe converted back to the entered unit.

    Lines whose material or unit doesn't resolve are left out before quantities are added up.
    The catalog's mixes are joined with the binder totals, one row per mix, so lines meet both in one join.
    """
    j = lines_with_materials(lines, catalog_materials, catalog_plants, tenant_settings)
    unit = F.col("quantity_unit_name")
    kg = U.quantity_kg(F.col("quantity"), unit, F.col("_sg"), F.col("is_us"), F.col("_liquid"))
    totals = j.withColumn("_kg", kg).groupBy(*C.MIX_KEY).agg(
        F.sum(F.when(F.col("_family").isin(2, 4), F.col("_kg"))).alias("_cm"),
        F.sum(F.when(F.col("_family") == 2, F.col("_kg"))).alias("_c"),
    )
    mixes = catalog_mix_keys(catalog_mixes, catalog_plants).select(*C.MIX_KEY, "mix_id")
    per_mix = totals.join(mixes, C.MIX_KEY, "left")
    # Only doses are converted with the totals of their mix, so only they keep their unit and gravity.
    dose = U.is_dosage_unit(unit)
    known = j.filter(F.col("material_id").isNotNull()).select(
        *C.MIX_KEY, "material_id", "seq", "quantity", U.kg_factor(unit, F.col("_sg"), F.col("is_us"), F.col("_liquid")).alias("_kg_factor"),
        F.when(dose, unit).alias("_dose_unit"), F.when(dose, F.col("_sg")).alias("_dose_sg"),
    ).filter(F.col("_kg_factor").isNotNull() | F.col("_dose_unit").isNotNull())
    known = C.join_keys_null_safe(known, per_mix, C.MIX_KEY, "left").withColumn("_factor", _unit_factor())
    per = known.filter(F.col("_factor").isNotNull() & (F.col("_factor") != 0)).groupBy(*C.MIX_KEY, "mix_id", "material_id").agg(
        F.sum("quantity").alias("staged_quantity"), F.min_by("_factor", "seq").alias("_factor"), F.min("seq").alias("_first")
    )
    rec = catalog_recipes.filter(F.col("entity_type") == "mix").groupBy(F.col("entity_id").alias("mix_id"), "material_id").agg(
        F.sum("quantity_kg").alias("_cat_kg")
    )
    out = per.join(rec, ["mix_id", "material_id"], "left")
    catalog_q = F.col("_cat_kg") / F.col("_factor")
    status = (
        F.when(F.col("mix_id").isNull(), F.lit("missing_mix"))
        .when(F.col("_cat_kg").isNull(), F.lit("missing_line"))
        .when(F.round("staged_quantity", 6) != F.round(catalog_q, 6), F.lit("mismatch"))
        .otherwise(F.lit("match"))
    )
    out = out.withColumn("status", status).withColumn("catalog_quantity", catalog_q)
    if not show_matches:
        out = out.filter(F.col("status") != "match")
    heads = lines.select(F.col("seq").alias("_first"), "plant_code", "mix_code")
    return out.join(heads, "_first").select(
        "tenant", "plant_code", "mix_code", "material_id", "status", "staged_quantity", "catalog_quantity"
    )


def reconcile_mix_headers(
    lines: DataFrame, catalog_mixes: DataFrame, catalog_plants: DataFrame, tenant_settings: DataFrame
) -> DataFrame:
    """(tenant, plant_code, mix_code, mix_id, field, staged_value, catalog_value) per differing header field.

    Staged headers are converted to catalog units the same way a load converts them, and
    compared at 6 decimals; a mix the catalog lacks gives field ``missing``.
    """
    heads = C.with_settings(with_spread(C.mix_headers(lines), tenant_settings), tenant_settings)
    us = F.coalesce(F.col("is_us"), F.lit(True))
    staged = heads.select(
        *C.MIX_KEY, "plant_code", "mix_code",
        F.when(us, F.col("slump") * MM_PER_INCH).otherwise(F.col("slump")).alias("_slump_mm"),
        F.when(us, F.col("maximum_water") / GALLONS_PER_LITRE).otherwise(F.col("maximum_water")).alias("_water_l"),
        F.col("air_content").alias("_air"), F.col("sack_content").alias("_sack"), truthy("mix_inactive").alias("_inactive"),
        price_per_m3(us).alias("_price"),
    )
    cat = catalog_mix_keys(catalog_mixes, catalog_plants).select(*C.MIX_KEY, "mix_id").join(
        catalog_mixes.select("mix_id", "slump_mm", "max_water_l", "air", "sack_content", "price", "inactive"), "mix_id"
    )
    j = staged.join(cat, C.MIX_KEY, "left")
    found = F.col("mix_id").isNotNull()

    def cmp(name: str, sv: Column, cv: Column) -> Column:
        hit = found & sv.isNotNull() & _differs(F.round(sv, 6), F.round(cv, 6))
        return F.struct(F.lit(name).alias("field"), _txt(sv).alias("staged_value"), _txt(cv).alias("catalog_value"), hit.alias("_hit"))

    items = [
        cmp("slump_mm", F.col("_slump_mm"), F.col("slump_mm")),
        cmp("max_water_l", F.col("_water_l"), F.col("max_water_l")),
        cmp("air", F.col("_air"), F.col("air")),
        cmp("sack_content", F.col("_sack"), F.col("sack_content")),
        cmp("price", F.col("_price"), F.col("price")),
        F.struct(
            F.lit("inactive").alias("field"), _txt(F.col("_inactive")).alias("staged_value"), _txt(F.col("inactive")).alias("catalog_value"),
            (found & _differs(F.col("_inactive"), F.col("inactive"))).alias("_hit"),
        ),
        F.struct(F.lit("missing").alias("field"), F.col("mix_code").alias("staged_value"), F.lit(None).cast("string").alias("catalog_value"), (~found).alias("_hit")),
    ]
    return j.select("tenant", "plant_code", "mix_code", "mix_id", F.inline(F.filter(F.array(*items), lambda s: s["_hit"]))).drop("_hit")


MEASURES = {2: "age", 22: "strength", 10: "air", 28: "slump", 32: "spread", 31: "aggregate_size"}
# Unit id: factor to the metric unit and the difference in it that rounding may cause.
SPEC_UNITS = {4: (1.0, 1e-6), 5: (1.0, 1e-6), 6: (MPA_PER_PSI, 1e-6), 7: (1.0, 1e-6), 8: (1.0, 1e-5), 9: (MM_PER_INCH, 1e-5)}
RATIO_TOLERANCE = 1e-8


def _by_unit(place: int) -> Column:
    """A property of a spec row's unit; null for a unit that isn't known."""
    return F.create_map(*[F.lit(x) for unit, values in SPEC_UNITS.items() for x in (unit, values[place])])[F.col("unit")]


def spec_values(specs: DataFrame, ratios: DataFrame) -> DataFrame:
    """(tenant, _pk, _mk, field, value, tolerance): each bound of spec and ratio rows by itself, in metric units.

    A strength's field has its age, so strengths of different ages aren't compared.
    """
    name = F.coalesce(F.create_map(*[F.lit(x) for pair in MEASURES.items() for x in pair])[F.col("measure")], F.col("measure").cast("string"))
    age = F.when(F.col("age").isNotNull(), F.concat(F.lit("_"), F.format_string("%.0f", "age"), F.lit("d"))).otherwise("")
    of_specs = C.with_mix_key(specs).select(
        *C.MIX_KEY, F.concat(name, age).alias("_name"), (F.col("min_value") * _by_unit(0)).alias("_min"), (F.col("max_value") * _by_unit(0)).alias("_max"), _by_unit(1).alias("tolerance"),
    )
    of_ratios = C.with_mix_key(ratios).select(
        *C.MIX_KEY, F.concat("ratio", F.lit("_ratio")).alias("_name"), F.col("min_ratio").alias("_min"), F.col("max_ratio").alias("_max"), F.lit(RATIO_TOLERANCE).alias("tolerance"),
    )
    bounds = F.array(*[F.struct(F.concat(F.lit(b), F.col("_name")).alias("field"), F.col(c).alias("value")) for b, c in (("min_", "_min"), ("max_", "_max"))])
    rows = of_specs.unionByName(of_ratios).select(*C.MIX_KEY, "tolerance", F.inline(bounds)).where("value IS NOT NULL")
    # A mix has one row for each measure and age; of repeated ones, any shows whether it was loaded.
    return rows.groupBy(*C.MIX_KEY, "field").agg(F.max("value").alias("value"), F.max("tolerance").alias("tolerance"))


def reconcile_mix_specs(
    lines: DataFrame, specs: DataFrame, ratios: DataFrame, items: DataFrame, catalog_mixes: DataFrame, catalog_plants: DataFrame, tenant_settings: DataFrame
) -> DataFrame:
    """(tenant, plant_code, mix_code, mix_id, field, staged_value, catalog_value) per spec, ratio limit or text that differs.

    ``specs`` and ``ratios`` are the catalog's rows in the layout that a load writes, ``items`` its shared items.  A value that only one side has
    is a difference; values in different units are compared in the metric one.  Mixes that the catalog lacks aren't compared.
    """
    headers = C.mix_headers(lines)
    known = catalog_mix_keys(catalog_mixes, catalog_plants).select(*C.MIX_KEY, "mix_id")
    heads = headers.join(known, C.MIX_KEY).select(*C.MIX_KEY, "plant_code", "mix_code", "mix_id", "mix_description", "mix_short_description")
    ours = spec_values(loaded_specs(headers, tenant_settings), ratio_spec_rows(headers)).withColumnRenamed("value", "_staged")
    theirs = spec_values(specs, ratios).select(*C.MIX_KEY, "field", F.col("value").alias("_catalog"), F.col("tolerance").alias("_other"))
    both = ours.join(theirs, [*C.MIX_KEY, "field"], "full").where(
        "_staged IS NULL OR _catalog IS NULL OR abs(_staged - _catalog) > coalesce(tolerance, _other)"
    )
    out = heads.join(both, C.MIX_KEY).select("tenant", "plant_code", "mix_code", "mix_id", "field", _txt(F.col("_staged")).alias("staged_value"), _txt(F.col("_catalog")).alias("catalog_value"))

    texts = items.where("kind = 'mix'").select("tenant", key("item_code").alias("_mk"), "description", "short_description")
    # Tenants with an item master hold short texts only up to its limit.
    limited = F.when(F.coalesce("item_master", F.lit(False)), F.substring("mix_short_description", 1, SHORT_DESCRIPTION_ITEM_MASTER)).otherwise(F.col("mix_short_description"))
    heads = heads.join(C.settings(tenant_settings).select("tenant", "item_master"), "tenant", "left").withColumn("mix_short_description", limited)
    pairs = F.array(*[
        F.struct(F.lit(name).alias("field"), F.col(staged).alias("staged_value"), F.col(name).alias("catalog_value"))
        for name, staged in (("description", "mix_description"), ("short_description", "mix_short_description"))
    ])
    found = heads.join(texts, ["tenant", "_mk"], "left").select("tenant", "plant_code", "mix_code", "mix_id", F.inline(pairs))
    return out.unionByName(found.where(~blank("staged_value") & _differs(clean("staged_value"), clean("catalog_value"))))


def reconcile_catalog(
    materials: DataFrame, lines: DataFrame, catalog_materials: DataFrame, catalog_mixes: DataFrame, catalog_recipes: DataFrame,
    catalog_plants: DataFrame, types: DataFrame, tenant_settings: DataFrame,
    specs: DataFrame | None = None, ratios: DataFrame | None = None, items: DataFrame | None = None,
) -> DataFrame:
    """Every difference between staging and the catalog: materials, mix headers and recipe quantities.

    With the catalog's ``specs``, ``ratios`` and ``items``, strengths, ranges, ratio limits and texts are compared, too.
    """
    found = catalog_differences(
        materials, lines, catalog_materials, catalog_mixes, catalog_recipes, catalog_plants, types, tenant_settings, specs, ratios, items
    )
    return reduce(DataFrame.unionByName, found)


def catalog_differences(
    materials: DataFrame, lines: DataFrame, catalog_materials: DataFrame, catalog_mixes: DataFrame, catalog_recipes: DataFrame,
    catalog_plants: DataFrame, types: DataFrame, tenant_settings: DataFrame,
    specs: DataFrame | None = None, ratios: DataFrame | None = None, items: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """The parts of ``reconcile_catalog`` one by one, so that a caller can store each before the next is planned."""
    mat_keys = materials.select("seq", "tenant", F.col("plant_name").alias("plant"), F.col("item_code").alias("code"))
    yield reconcile_materials(materials, catalog_materials, catalog_plants, types).join(mat_keys, "seq").select(
        F.lit("material").alias("kind"), "tenant", "plant", "code", "field", "staged_value", "catalog_value"
    )
    of_header = [
        F.lit("mix_header").alias("kind"), "tenant", F.col("plant_code").alias("plant"), F.col("mix_code").alias("code"),
        "field", "staged_value", "catalog_value",
    ]
    yield reconcile_mix_headers(lines, catalog_mixes, catalog_plants, tenant_settings).select(*of_header)
    if specs is not None and ratios is not None and items is not None:
        yield reconcile_mix_specs(lines, specs, ratios, items, catalog_mixes, catalog_plants, tenant_settings).select(*of_header)
    yield reconcile_quantities(lines, catalog_mixes, catalog_recipes, catalog_materials, catalog_plants, tenant_settings).select(
        F.lit("recipe_quantity").alias("kind"), "tenant", F.col("plant_code").alias("plant"), F.col("mix_code").alias("code"),
        F.concat(F.lit("material "), _txt(F.col("material_id")), F.lit(": "), F.col("status")).alias("field"),
        _txt(F.col("staged_quantity")).alias("staged_value"), _txt(F.col("catalog_quantity")).alias("catalog_value"),
    )


# ---------------------------------------------------------------- previews and flattening


def _blank_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def preview_new_rows(materials: DataFrame, catalog_materials: DataFrame, catalog_plants: DataFrame, sg_places: int = 4, cost_places: int = 4) -> DataFrame:
    """Staged materials the catalog lacks at their plant (or its yard), as import-sheet text."""
    st = C.staged_keys(materials)
    site = C.site_by_name(catalog_plants).join(
        C.plants(catalog_plants).select(F.col("plant_id").alias("site_id"), F.col("code").alias("_site_code")), "site_id"
    )
    j = st.join(site, ["tenant", "_plant_key"], "left")
    have = catalog_materials.select("tenant", F.col("plant_id").alias("_at"), key("item_code").alias("_code_key")).distinct()
    at_site = j.join(have, (j["tenant"] == have["tenant"]) & (j["_code_key"] == have["_code_key"]) & (have["_at"] == j["site_id"]), "left_semi")
    at_yard = j.join(have, (j["tenant"] == have["tenant"]) & (j["_code_key"] == have["_code_key"]) & (have["_at"] == j["site_yard_id"]), "left_semi")
    new = j.join(at_site.select("seq"), "seq", "left_anti").join(at_yard.select("seq"), "seq", "left_anti")

    def fixed(c: str, places: int) -> Column:
        return _blank_text(F.col(c).cast(f"decimal(38,{places})"))

    return new.select(
        "seq", _blank_text(F.col("_site_code")).alias("plant_code"), _blank_text(F.col("trade_name")).alias("trade_name"),
        _blank_text(F.col("family_material_type_name")).alias("family"), _blank_text(F.col("material_type_name")).alias("material_type"),
        fixed("specific_gravity", sg_places).alias("specific_gravity"), fixed("cost", cost_places).alias("cost"),
        _blank_text(F.col("cost_unit_name")).alias("cost_units"), _blank_text(F.col("item_code")).alias("item_code"),
    )


def flatten_materials(catalog_materials: DataFrame, catalog_plants: DataFrame, types: DataFrame) -> DataFrame:
    """Staging-shaped rows rebuilt from the normalized catalog."""
    names = types.select("type_id", "name")
    pl = catalog_plants.select(F.col("plant_id").alias("_pid"), F.col("name").alias("plant_name"))
    fam = names.select(F.col("type_id").alias("_fid"), F.col("name").alias("family"))
    typ = names.select(F.col("type_id").alias("_tid"), F.col("name").alias("material_type"))
    j = (
        catalog_materials.join(pl, F.col("plant_id") == F.col("_pid"), "left")
        .join(fam, F.col("family_id") == F.col("_fid"), "left")
        .join(typ, F.col("type_id") == F.col("_tid"), "left")
    )
    return j.select(
        "material_id", "tenant", "plant_name", "item_code", "trade_name", "family", "material_type", "sg", "cost",
        F.when(F.coalesce(F.col("moisture") > 0, F.lit(False)), F.lit("Yes")).otherwise(F.lit("No")).alias("is_liquid"),
        F.when(F.col("moisture") > 1e-8, F.col("moisture") * 100).otherwise(F.lit(0.0)).alias("moisture_pct"),
        "manufacturer", "panel_code", "inactive",
    )


# ---------------------------------------------------------------- staging reports


def find_inconsistent_descriptions(lines: DataFrame) -> DataFrame:
    """Mix codes carrying more than one description across plants."""
    src = lines.select("tenant", key_or_null(F.col("mix_code")).alias("_mk"), "mix_code", "seq", clean("mix_description").alias("_d")).filter(
        F.col("_mk").isNotNull()
    )
    code = src.groupBy("tenant", "_mk").agg(F.min_by("mix_code", F.col("seq")).alias("mix_code"))
    desc = src.filter(F.col("_d") != "").withColumn("_dk", F.lower("_d"))
    per = desc.groupBy("tenant", "_mk", "_dk").agg(F.min("_d").alias("_dmin"), F.max("_d").alias("_dmax"))
    agg = per.groupBy("tenant", "_mk").agg(
        F.count("*").alias("n_descriptions"), F.min("_dmin").alias("least"), F.max("_dmax").alias("greatest")
    ).filter(F.col("n_descriptions") > 1)
    return agg.join(code, ["tenant", "_mk"]).select("tenant", clean("mix_code").alias("mix_code"), "n_descriptions", "least", "greatest")


def find_status_drift(lines: DataFrame, catalog_mixes: DataFrame, catalog_plants: DataFrame) -> DataFrame:
    """Mixes whose staged inactive flag disagrees with the catalog's."""
    heads = C.mix_headers(lines).withColumn("staged_inactive", truthy("mix_inactive"))
    cat = catalog_mix_keys(catalog_mixes, catalog_plants)
    return heads.join(cat, C.MIX_KEY).filter(F.col("staged_inactive") != F.col("catalog_inactive")).select(
        "tenant", "plant_code", "mix_code", "mix_id", "staged_inactive", "catalog_inactive"
    )


def find_incomplete_mixes(lines: DataFrame, tenant_settings: DataFrame) -> DataFrame:
    """(seq, reason) for lines lacking ranges or a plausible strength."""
    j = C.with_settings(lines, tenant_settings)
    us = F.coalesce(F.col("is_us"), F.lit(True))
    s = F.col("strength")
    reasons = [
        ("no_air_range", F.col("min_air_content").isNull() & F.col("max_air_content").isNull()),
        ("no_slump_range", F.col("min_slump").isNull() & F.col("max_slump").isNull()),
        ("strength_missing", s.isNull()),
        ("strength_implausible", (s == 1) | (us & (s < 100))),
        ("flex_without_strength", s.isNull() & F.coalesce(F.lower("mix_description").contains("flex"), F.lit(False))),
    ]
    arr = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in reasons]))
    return j.select("seq", F.explode(arr).alias("reason"))


def find_duplicate_ingredients(lines: DataFrame) -> DataFrame:
    """Per mix and repeated item: line count and max - min of its quantities."""
    keyed = C.with_mix_key(lines).withColumn("_ik", key_or_null(F.col("material_item_code"))).filter(F.col("_ik").isNotNull())
    per = keyed.groupBy(*C.MIX_KEY, "_ik").agg(
        F.count("*").alias("lines"), (F.max("quantity") - F.min("quantity")).alias("quantity_spread"),
        F.min_by(clean("material_item_code"), F.col("seq")).alias("item_code"),
    ).filter(F.col("lines") > 1)
    heads = C.mix_headers(C.with_mix_key(lines)).select(*C.MIX_KEY, "plant_code", "mix_code")
    return C.join_keys_null_safe(per, heads, C.MIX_KEY, "inner").select("tenant", "plant_code", "mix_code", "item_code", "lines", "quantity_spread")


def profile_units(lines: DataFrame) -> DataFrame:
    """Recipe lines per quantity unit and tenant; units counted per each are flagged."""
    keyed = lines.select("tenant", "seq", key_or_null(F.col("quantity_unit_name")).alias("_uk"), clean("quantity_unit_name").alias("_u"))
    agg = keyed.groupBy("tenant", "_uk").agg(F.count("*").alias("lines"), F.min_by("_u", F.col("seq")).alias("unit"))
    return agg.select(
        "tenant", F.when(F.col("_uk").isNotNull(), F.col("unit")).alias("unit"), "lines",
        F.coalesce(F.col("_uk").isin("ea", "each"), F.lit(False)).alias("is_each"),
    )


def profile_gravity(catalog_materials: DataFrame, types: DataFrame) -> DataFrame:
    """Per (tenant, type): material count, distinct SG at 3 decimals, mean SG over the type's subtree."""
    direct = catalog_materials.groupBy("tenant", "type_id").agg(
        F.count("*").alias("materials"), F.countDistinct(F.round("sg", 3)).alias("distinct_sg")
    )
    closure = type_closure(types).select("type_id", F.col("ancestor_id"))
    mats = catalog_materials.select("tenant", "type_id", "sg")
    up = mats.join(closure, "type_id", "left").withColumn("_anc", F.coalesce(F.col("ancestor_id"), F.col("type_id")))
    sub = up.groupBy("tenant", F.col("_anc").alias("type_id")).agg(F.avg("sg").alias("subtree_mean_sg"))
    return direct.join(sub, ["tenant", "type_id"], "left").select(
        "tenant", "type_id", F.col("materials").cast("long"), F.col("distinct_sg").cast("long"), "subtree_mean_sg"
    )


def where_used(lines: DataFrame, item_code: str, page: int = 1, size: int = PAGE_SIZE) -> DataFrame:
    """(seq, position) of the lines using ``item_code``, one page in (tenant, plant, mix, seq) order.

    Each task keeps only its first rows up to the page's end, so a busy plant is never sorted whole.
    """
    hits = lines.filter(key("material_item_code") == item_code.strip().lower()).select(
        "seq", "tenant", F.coalesce("plant_code", F.lit("")).alias("_pc"), F.coalesce("mix_code", F.lit("")).alias("_mc")
    )
    order = ["tenant", "_pc", "_mc", "seq"]
    before = size * (page - 1)
    shown = hits.orderBy(*order).offset(before).limit(size)
    # The window sees one page.
    return shown.select("seq", (F.row_number().over(Window.orderBy(*order)) + before).cast("long").alias("position"))


def mix_spec_views(lines: DataFrame, tenant_settings: DataFrame) -> DataFrame:
    """Per mix: minimum, maximum and unit of spread, aggregate size and unit weight specs.

    Spread comes from flowing mixes' slumps (slump_to_spread); aggregate size is a single
    value; unit weight is not staged, so it stays empty.
    """
    spread = slump_to_spread(lines, tenant_settings).join(C.settings(tenant_settings).select("tenant", "is_us"), "tenant", "left")
    heads = C.mix_headers(lines).select("tenant", "plant_code", "mix_code", "aggregate_size")
    j = spread.join(heads, ["tenant", "plant_code", "mix_code"], "left")
    length_unit = F.when(F.coalesce(F.col("is_us"), F.lit(True)), F.lit(9)).otherwise(F.lit(8))
    return j.select(
        "tenant", "plant_code", "mix_code",
        F.col("min_spread").alias("spread_min"), F.col("max_spread").alias("spread_max"),
        F.when(F.col("spread").isNotNull(), length_unit).alias("spread_unit"),
        F.col("aggregate_size").alias("aggregate_size_min"), F.col("aggregate_size").alias("aggregate_size_max"),
        F.when(F.col("aggregate_size").isNotNull(), length_unit).alias("aggregate_size_unit"),
        F.lit(None).cast("double").alias("unit_weight_min"), F.lit(None).cast("double").alias("unit_weight_max"),
        F.lit(None).cast("int").alias("unit_weight_unit"),
    )
