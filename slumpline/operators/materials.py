"""Cleaning and enrichment of staged materials.

Every step is a DataFrame -> DataFrame function over the staged-materials
schema (one row per plant and item, ``seq`` = arrival order).  First-wins
choices are ``min``/``min_by`` aggregates per key joined back, so map-side
partial aggregation absorbs hot keys; numbering inside clash groups is the
only window, partitioned by the clash key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slumpline.functions.text import blank, clean, key, key_or_null
from slumpline.operators import common as C
from slumpline.session import cut_lineage

ADMIX = "admixture & fiber"
SG_VALID = 0.4
TRADE_NAME_MAX = 70
SOURCE_NAME_MAX = 50
CLASH_PREFIX = 67

# Default specific gravity by family when none is valid; colour and fibre admixtures differ.
SG_DEFAULTS = {"aggregate": 2.65, "cement": 3.15, "mineral": 2.6, "water": 0.9982}
SG_ADMIX_DEFAULT = 1.0
SG_COLOUR = 1.5
SG_FIBRE = 0.91


# ---------------------------------------------------------------- text


def _control_to_space(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(c, "\r\n", " "), "[\\x00-\\x1f\\x7f]", " ")


def clean_text(c: Column, strict: bool = False) -> Column:
    """U+00A0 to space, (strict: CR LF and control characters to space), then trim spaces."""
    out = F.translate(c, "\u00a0", " ")
    if strict:
        out = _control_to_space(out)
    return F.regexp_replace(out, "^ +| +$", "")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def normalize_text(df: DataFrame, strict: bool = False, skip: tuple[str, ...] = ("tenant",)) -> DataFrame:
    """Every string column cleaned; other columns unchanged.  Idempotent."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and f.name not in skip:
            cols.append(clean_text(F.col(f.name), strict).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def text_changes(table_name: str, df: DataFrame, strict: bool = False, skip: tuple[str, ...] = ()) -> DataFrame:
    """(table_name, seq, column_name, value) for every string value that cleaning changes."""
    names = [n for n in string_columns(df) if n not in skip]
    items = [
        F.struct(
            F.lit(n).alias("column_name"),
            clean_text(F.col(n), strict).alias("value"),
            (~F.col(n).eqNullSafe(clean_text(F.col(n), strict))).alias("_changed"),
        )
        for n in names
    ]
    out = df.select("seq", F.inline(F.filter(F.array(*items), lambda s: s["_changed"])))
    return out.select(F.lit(table_name).alias("table_name"), "seq", "column_name", "value")


# ---------------------------------------------------------------- gravity


def _sg_valid(c: Column) -> Column:
    return c.isNotNull() & (c >= SG_VALID)


def catalog_at_sites(catalog_materials: DataFrame, catalog_plants: DataFrame) -> DataFrame:
    """Catalog materials with their site's name key, code key, kind and yard."""
    sites = C.plants(catalog_plants).select(
        F.col("plant_id").alias("_site"), F.col("_name_key").alias("_site_name_key"), F.col("kind").alias("_site_kind"),
        F.col("yard_id").alias("_site_yard"), F.col("code").alias("_site_code"),
    )
    return catalog_materials.withColumn("_code_key", key("item_code")).join(
        sites, catalog_materials["plant_id"] == sites["_site"], "left"
    ).drop("_site")


def impute_gravity(materials: DataFrame, catalog_materials: DataFrame, catalog_plants: DataFrame) -> DataFrame:
    """(seq, specific_gravity, source): missing SG from the catalog at the plant, then a staged sibling."""
    staged = C.staged_keys(materials)
    cat = catalog_at_sites(catalog_materials, catalog_plants).filter(_sg_valid(F.col("sg")))
    from_catalog = cat.groupBy("tenant", F.col("_site_name_key").alias("_plant_key"), "_code_key").agg(
        F.min_by("sg", F.col("material_id")).alias("_cat_sg")
    )
    siblings = (
        staged.filter(_sg_valid(F.col("specific_gravity")) & F.col("_code_key").isNotNull())
        .groupBy("tenant", "_code_key")
        .agg(F.min_by("specific_gravity", F.col("seq")).alias("_sib_sg"))
    )
    joined = staged.join(from_catalog, ["tenant", "_plant_key", "_code_key"], "left").join(
        siblings, ["tenant", "_code_key"], "left"
    )
    ok = _sg_valid(F.col("specific_gravity"))
    sg = F.when(ok, F.col("specific_gravity")).otherwise(F.coalesce(F.col("_cat_sg"), F.col("_sib_sg")))
    source = (
        F.when(ok, F.lit("staged"))
        .when(F.col("_cat_sg").isNotNull(), F.lit("catalog"))
        .when(F.col("_sib_sg").isNotNull(), F.lit("sibling"))
        .otherwise(F.lit("none"))
    )
    return joined.select("seq", sg.alias("specific_gravity"), source.alias("source"))


# ---------------------------------------------------------------- backfill


def used_pairs(lines: DataFrame) -> DataFrame:
    """Distinct (tenant, plant key, item key) used by recipe lines, with lowest-seq spellings."""
    keyed = lines.filter(~blank(F.col("material_item_code"))).select(
        "tenant", "seq", key("plant_code").alias("_plant_key"), key("material_item_code").alias("_code_key"),
        clean("plant_code").alias("_plant"), clean("material_item_code").alias("_code"),
        F.col("plant_code").alias("_plant_raw"), F.col("material_item_code").alias("_code_raw"),
        "material_item_description",
    )
    return keyed.groupBy("tenant", "_plant_key", "_code_key").agg(
        F.min_by(F.struct("_plant", "_code", "_plant_raw", "_code_raw", "material_item_description"), F.col("seq")).alias("_first"),
        F.count("*").alias("_lines"),
    ).select("tenant", "_plant_key", "_code_key", "_first.*", "_lines")


def backfill_materials(materials: DataFrame, lines: DataFrame) -> DataFrame:
    """A cloned staged row for each (plant, item) a recipe uses but staging lacks."""
    staged = C.staged_keys(materials)
    pairs = used_pairs(lines)
    missing = pairs.join(staged.select("tenant", "_plant_key", "_code_key").distinct(), ["tenant", "_plant_key", "_code_key"], "left_anti")
    donors = C.first_rows(staged.filter(F.col("_code_key").isNotNull()), ["tenant", "_code_key"])
    fam = key("family_material_type_name")
    d = donors.select(
        "tenant", "_code_key", F.col("seq").alias("donor_seq"), F.col("trade_name").alias("_donor_name"),
        "family_material_type_name", "material_type_name", "specific_gravity", "is_liquid_admix", "material_date",
        "item_category_name",
        F.when(fam == ADMIX, F.col("moisture_pct")).alias("moisture_pct"),
        F.when(~fam.eqNullSafe(F.lit("aggregate")), F.col("cost")).alias("cost"),
        F.when(~fam.eqNullSafe(F.lit("aggregate")), F.col("cost_unit_name")).alias("cost_unit_name"),
        F.when(fam.isin(ADMIX, "cement", "mineral"), F.col("manufacturer_name")).alias("manufacturer_name"),
    )
    out = missing.join(d, ["tenant", "_code_key"], "inner")
    trade = F.coalesce(
        F.when(~blank(F.col("_donor_name")), F.col("_donor_name")),
        F.when(~blank(F.col("material_item_description")), F.col("material_item_description")),
        F.col("_code_raw"),
    )
    return out.select(
        "tenant", F.col("_plant_raw").alias("plant_name"), F.col("_code_raw").alias("item_code"), "donor_seq",
        trade.alias("trade_name"), "family_material_type_name", "material_type_name", "specific_gravity", "cost",
        "cost_unit_name", "moisture_pct", "manufacturer_name", "is_liquid_admix", "material_date", "item_category_name",
    )


# ---------------------------------------------------------------- master


def build_material_master(materials: DataFrame) -> DataFrame:
    """One row per (tenant, item code): the first-arrived row, SG from the first valid sibling if needed."""
    staged = C.staged_keys(materials).filter(F.col("_code_key").isNotNull() & (F.col("_code_key") != ""))
    firsts = C.first_rows(staged, ["tenant", "_code_key"])
    sib = staged.filter(_sg_valid(F.col("specific_gravity"))).groupBy("tenant", "_code_key").agg(
        F.min_by("specific_gravity", F.col("seq")).alias("_sib_sg")
    )
    joined = firsts.join(sib, ["tenant", "_code_key"], "left")
    admix = key("family_material_type_name") == ADMIX
    sg = F.when(_sg_valid(F.col("specific_gravity")), F.col("specific_gravity")).otherwise(
        F.coalesce(F.col("_sib_sg"), F.col("specific_gravity"))
    )
    return joined.select(
        "tenant",
        clean("item_code").alias("item_code"),
        F.col("seq").alias("first_seq"),
        "trade_name",
        "family_material_type_name",
        "material_type_name",
        sg.alias("specific_gravity"),
        F.when(F.coalesce(admix, F.lit(False)), F.col("moisture_pct")).otherwise(F.lit(0.0)).alias("moisture_pct"),
        F.when(F.coalesce(admix, F.lit(False)), F.col("is_liquid_admix")).otherwise(F.lit("No")).alias("is_liquid_admix"),
    )


def _contains_any(c: Column, words) -> Column:
    out = None
    for w in words:
        t = F.instr(c, w) > 0
        out = t if out is None else (out | t)
    return F.coalesce(out, F.lit(False))


def apply_family_defaults(master: DataFrame) -> DataFrame:
    """Missing SG, liquid flag and moisture of master rows filled by family and type defaults."""
    fam = key("family_material_type_name")
    typ = key("material_type_name")
    colour = _contains_any(typ, ("colour", "color"))
    fibre = _contains_any(typ, ("fibre", "fiber"))
    admix = F.coalesce(fam == ADMIX, F.lit(False))
    default_sg = F.when(admix & colour, F.lit(SG_COLOUR)).when(admix & fibre, F.lit(SG_FIBRE)).when(admix, F.lit(SG_ADMIX_DEFAULT))
    for name, value in SG_DEFAULTS.items():
        default_sg = default_sg.when(fam == name, F.lit(value))
    sg = F.when(_sg_valid(F.col("specific_gravity")), F.col("specific_gravity")).otherwise(default_sg)
    flag = key("is_liquid_admix")
    liquid = F.when(admix & flag.isin("yes", "no"), F.col("is_liquid_admix")).when(
        admix, F.when(colour | fibre, F.lit("No")).otherwise(F.lit("Yes"))
    ).otherwise(F.col("is_liquid_admix"))
    moisture = F.when(admix, F.coalesce(F.col("moisture_pct"), F.lit(0.0)))
    return master.withColumns({"specific_gravity": sg, "is_liquid_admix": liquid, "moisture_pct": moisture})


# ---------------------------------------------------------------- names


def _rename_all_but(df: DataFrame, group: list[str], name_col: str, keep_highest: bool) -> DataFrame:
    """In each group of equal (group keys, name key), all rows but one take their item code as name."""
    k = key_or_null(F.col(name_col))
    keyed = df.withColumn("_nk", k)
    agg = F.max("seq") if keep_highest else F.min("seq")
    keepers = keyed.filter(F.col("_nk").isNotNull()).groupBy(*group, "_nk").agg(agg.alias("_keep"))
    joined = keyed.join(keepers, [*group, "_nk"], "left")
    renamed = F.when(F.col("_keep").isNotNull() & (F.col("seq") != F.col("_keep")), F.col("item_code")).otherwise(F.col(name_col))
    return joined.withColumn(name_col, renamed).drop("_nk", "_keep")


def resolve_trade_names(
    materials: DataFrame, catalog_materials: DataFrame | None = None, catalog_plants: DataFrame | None = None
) -> DataFrame:
    """Unique trade names per plant: two passes (first row keeps, then last row keeps), then the catalog.

    Returns the input rows with ``trade_name`` resolved and ``changed`` added.
    """
    base = materials.withColumn("_orig_name", F.col("trade_name")).withColumn("_plant_key", key("plant_name"))
    group = ["tenant", "_plant_key"]
    step = _rename_all_but(base, group, "trade_name", keep_highest=False)
    step = _rename_all_but(step, group, "trade_name", keep_highest=True)
    if catalog_materials is not None and catalog_plants is not None:
        cat = catalog_at_sites(catalog_materials, catalog_plants).select(
            "tenant", F.col("_site_name_key").alias("_plant_key"), key("trade_name").alias("_nk"), F.col("_code_key").alias("_cat_code")
        ).filter(F.col("_nk").isNotNull() & (F.col("_nk") != ""))
        step = step.withColumn("_nk", key_or_null(F.col("trade_name"))).withColumn("_ck", key("item_code"))
        clash = (
            step.select("seq", "tenant", "_plant_key", "_nk", "_ck")
            .join(cat, ["tenant", "_plant_key", "_nk"])
            .filter(~F.col("_cat_code").eqNullSafe(F.col("_ck")))
            .select("seq")
            .distinct()
            .withColumn("_clash", F.lit(True))
        )
        step = step.join(clash, "seq", "left").withColumn(
            "trade_name", F.when(F.col("_clash"), F.col("item_code")).otherwise(F.col("trade_name"))
        ).drop("_nk", "_ck", "_clash")
    changed = ~F.col("trade_name").eqNullSafe(F.col("_orig_name"))
    return step.withColumn("changed", changed).drop("_orig_name", "_plant_key")


def fit_name_lengths(materials: DataFrame) -> DataFrame:
    """Trade names to 70 and source names to 50 characters; numbered clashes; repeated codes nulled."""
    cut = materials.withColumn("trade_name", F.substring("trade_name", 1, TRADE_NAME_MAX)).withColumn(
        "manufacturer_source_name", F.substring("manufacturer_source_name", 1, SOURCE_NAME_MAX)
    )
    keyed = cut.withColumn("_plant_key", key("plant_name")).withColumn(
        "_prefix_key", key_or_null(F.substring("trade_name", 1, CLASH_PREFIX))
    )
    group = ["tenant", "_plant_key", "_prefix_key"]
    sizes = keyed.filter(F.col("_prefix_key").isNotNull()).groupBy(*group).agg(F.count("*").alias("_n"))
    clashing = C.join_keys_null_safe(keyed.select("seq", *group), sizes.filter(F.col("_n") > 1), group, "left_semi")
    # Numbering inside a clash group is distributed: a name shared by many rows is not one task.
    numbered = C.dense_row_numbers_per(clashing, group, ["seq"], "_rank").select("seq", "_rank")
    with_rank = keyed.join(numbered, "seq", "left")
    rank_text = F.when(F.col("_rank") < 100, F.lpad(F.col("_rank").cast("string"), 2, "0")).otherwise(F.col("_rank").cast("string"))
    new_name = F.when(
        F.col("_rank").isNotNull(), F.concat(F.substring("trade_name", 1, CLASH_PREFIX), F.lit("_"), rank_text),
    ).otherwise(F.col("trade_name"))
    codes = with_rank.withColumn("_code_key", key_or_null(F.col("item_code")))
    first_code = codes.filter(F.col("_code_key").isNotNull()).groupBy("tenant", "_plant_key", "_code_key").agg(
        F.min("seq").alias("_first")
    )
    out = C.join_keys_null_safe(codes, first_code, ["tenant", "_plant_key", "_code_key"], "left")
    item = F.when(F.col("_first").isNotNull() & (F.col("seq") != F.col("_first")), F.lit(None).cast("string")).otherwise(
        F.col("item_code")
    )
    return out.withColumn("trade_name", new_name).withColumn("item_code", item).drop(
        "_plant_key", "_prefix_key", "_rank", "_code_key", "_first"
    )


# ---------------------------------------------------------------- pruning


def prune_materials(
    materials: DataFrame, lines: DataFrame, catalog_materials: DataFrame, catalog_plants: DataFrame
) -> DataFrame:
    """Staged rows some staged mix uses (plant matched by catalog name and code) and the catalog lacks."""
    staged = C.staged_keys(materials)
    sites = C.plants(catalog_plants).select(
        "tenant", F.col("_name_key").alias("_plant_key"), F.col("_code_key").alias("_site_code_key"),
        F.col("plant_id").alias("_site_id"), F.col("yard_id").alias("_site_yard"),
    )
    with_site = staged.join(sites, ["tenant", "_plant_key"], "inner")
    pairs = used_pairs(lines).select("tenant", F.col("_plant_key").alias("_site_code_key"), "_code_key")
    used = with_site.join(pairs, ["tenant", "_site_code_key", "_code_key"], "left_semi")
    cat = catalog_materials.select("tenant", F.col("plant_id").alias("_cat_site"), key("item_code").alias("_code_key"))
    at_site = used.join(
        cat,
        (used["tenant"] == cat["tenant"]) & (used["_code_key"] == cat["_code_key"])
        & ((cat["_cat_site"] == used["_site_id"]) | (cat["_cat_site"] == used["_site_yard"])),
        "left_anti",
    )
    return at_site.select("seq").distinct()


# ---------------------------------------------------------------- enrichment from the catalog


def catalog_material_rows(catalog_materials: DataFrame, catalog_plants: DataFrame, types: DataFrame) -> DataFrame:
    """Catalog materials with site name key, family and type names, liquid flag and moisture percent."""
    tw = types.select("type_id", "name")
    fam_names = tw.select(F.col("type_id").alias("_fid"), F.col("name").alias("_family_name"))
    typ_names = tw.select(F.col("type_id").alias("_tid"), F.col("name").alias("_type_name"))
    cat = catalog_at_sites(catalog_materials, catalog_plants)
    cat = cat.join(fam_names, cat["family_id"] == F.col("_fid"), "left").join(
        typ_names, cat["type_id"] == F.col("_tid"), "left"
    )
    liquid = F.coalesce(F.col("moisture") > 0, F.lit(False))
    return cat.withColumn("_is_liquid", F.when(liquid, F.lit("Yes")).otherwise(F.lit("No"))).withColumn(
        "_moisture_pct", F.when(F.col("moisture") > 1e-8, F.col("moisture") * 100).otherwise(F.lit(0.0))
    )


def enrich_from_catalog(
    materials: DataFrame,
    catalog_materials: DataFrame,
    catalog_plants: DataFrame,
    types: DataFrame,
    keep_staged_types: bool = False,
    date_format: str = "MM/dd/yyyy",
) -> DataFrame:
    """Merge staged rows with the catalog in two tiers, field by field.

    Tier 1 is the catalog material at the staged plant with the same code (lowest id);
    tier 2 the same code at any plant (highest id), which leaves cost, manufacturer and
    panel code alone.  The catalog wins trade name, family and type (unless
    ``keep_staged_types``) and the liquid flag; staging wins a valid date, SG at least
    0.4, moisture at least 0.01, cost at least 0.0001 with its unit, and non-blank
    manufacturer, category, batching order and panel code.  Rows repeating a (plant,
    code) take the code as trade name.  Adds ``enriched_from`` (plant, code or null).
    """
    staged = C.staged_keys(materials)
    cat = catalog_material_rows(catalog_materials, catalog_plants, types)
    fields = F.struct(
        "trade_name", "_family_name", "_type_name", "_is_liquid", "_moisture_pct", "sg", "cost", "manufacturer",
        "panel_code", "material_date",
    )
    tier1 = cat.groupBy("tenant", F.col("_site_name_key").alias("_plant_key"), "_code_key").agg(
        F.min_by(fields, F.col("material_id")).alias("_t1")
    )
    tier2 = cat.groupBy("tenant", "_code_key").agg(F.max_by(fields, F.col("material_id")).alias("_t2"))
    j = staged.join(tier1, ["tenant", "_plant_key", "_code_key"], "left").join(tier2, ["tenant", "_code_key"], "left")
    has1 = F.col("_t1").isNotNull()
    has2 = F.col("_t2").isNotNull()

    def cat_field(name: str, tier2_too: bool = True) -> Column:
        if tier2_too:
            return F.when(has1, F.col(f"_t1.{name}")).when(has2, F.col(f"_t2.{name}"))
        return F.when(has1, F.col(f"_t1.{name}"))

    matched = has1 | has2
    date_ok = F.try_to_timestamp(clean("material_date"), F.lit(date_format)).isNotNull()
    cat_date = F.date_format(cat_field("material_date"), date_format)
    cost_ok = F.col("cost").isNotNull() & (F.col("cost") >= 0.0001)
    cat_cost = cat_field("cost", tier2_too=False)
    out = j.withColumns(
        {
            "trade_name": F.when(matched & ~blank(cat_field("trade_name")), cat_field("trade_name")).otherwise(F.col("trade_name")),
            "family_material_type_name": F.col("family_material_type_name")
            if keep_staged_types
            else F.when(matched & cat_field("_family_name").isNotNull(), cat_field("_family_name")).otherwise(
                F.col("family_material_type_name")
            ),
            "material_type_name": F.col("material_type_name")
            if keep_staged_types
            else F.when(matched & cat_field("_type_name").isNotNull(), cat_field("_type_name")).otherwise(
                F.col("material_type_name")
            ),
            "is_liquid_admix": F.when(matched, cat_field("_is_liquid")).otherwise(F.col("is_liquid_admix")),
            "material_date": F.when(date_ok | ~matched, F.col("material_date")).otherwise(cat_date),
            "specific_gravity": F.when(_sg_valid(F.col("specific_gravity")) | ~matched, F.col("specific_gravity")).otherwise(
                cat_field("sg")
            ),
            "moisture_pct": F.when((F.col("moisture_pct") >= 0.01) | ~matched, F.col("moisture_pct")).otherwise(
                cat_field("_moisture_pct")
            ),
            "cost_unit_name": F.when(cost_ok | cat_cost.isNull(), F.col("cost_unit_name")).otherwise(F.lit("MT")),
            "cost": F.when(cost_ok | cat_cost.isNull(), F.col("cost")).otherwise(cat_cost),
            "manufacturer_name": F.when(~blank("manufacturer_name") | ~has1, F.col("manufacturer_name")).otherwise(
                cat_field("manufacturer", tier2_too=False)
            ),
            "batch_panel_code": F.when(~blank("batch_panel_code") | ~has1, F.col("batch_panel_code")).otherwise(
                cat_field("panel_code", tier2_too=False)
            ),
            "enriched_from": F.when(has1, F.lit("plant")).when(has2, F.lit("code")),
        }
    )
    first = C.first_seq(out.filter(F.col("_code_key").isNotNull()), ["tenant", "_plant_key", "_code_key"]).select(
        F.col("seq").alias("_first_seq"), "tenant", "_plant_key", "_code_key"
    )
    out = out.join(first, ["tenant", "_plant_key", "_code_key"], "left").withColumn(
        "trade_name",
        F.when(F.col("_first_seq").isNotNull() & (F.col("seq") != F.col("_first_seq")), F.col("item_code")).otherwise(
            F.col("trade_name")
        ),
    )
    return out.drop("_t1", "_t2", "_plant_key", "_code_key", "_first_seq")


def propagate_master(materials: DataFrame, master: DataFrame) -> DataFrame:
    """Master family, type, liquid flag and moisture pushed to every plant row; plant SG kept when valid.

    Water keeps the master SG when the plant's is 2 or more.  Names are re-resolved afterwards.
    """
    m = master.select(
        "tenant", key("item_code").alias("_code_key"),
        F.col("family_material_type_name").alias("_m_family"), F.col("material_type_name").alias("_m_type"),
        F.col("is_liquid_admix").alias("_m_liquid"), F.col("moisture_pct").alias("_m_moisture"),
        F.col("specific_gravity").alias("_m_sg"),
    )
    j = C.staged_keys(materials).join(m, ["tenant", "_code_key"], "left")
    has = F.col("_m_family").isNotNull() | F.col("_m_type").isNotNull() | F.col("_m_sg").isNotNull()
    water = key("_m_family") == "water"
    keep_sg = _sg_valid(F.col("specific_gravity")) & ~(F.coalesce(water, F.lit(False)) & (F.col("specific_gravity") >= 2))
    out = j.withColumns(
        {
            "family_material_type_name": F.when(has, F.col("_m_family")).otherwise(F.col("family_material_type_name")),
            "material_type_name": F.when(has, F.col("_m_type")).otherwise(F.col("material_type_name")),
            "is_liquid_admix": F.when(has, F.col("_m_liquid")).otherwise(F.col("is_liquid_admix")),
            "moisture_pct": F.when(has, F.col("_m_moisture")).otherwise(F.col("moisture_pct")),
            "specific_gravity": F.when(~has | keep_sg, F.col("specific_gravity")).otherwise(F.col("_m_sg")),
        }
    ).drop("_m_family", "_m_type", "_m_liquid", "_m_moisture", "_m_sg", "_plant_key", "_code_key")
    return resolve_trade_names(out).drop("changed")


def clean_staged_materials(
    materials: DataFrame, catalog_materials: DataFrame, catalog_plants: DataFrame, types: DataFrame
) -> DataFrame:
    """The whole material cleaning stage, returning staged-shaped rows.

    Trim text, enrich from the catalog, build the master (first arrival per code),
    apply family defaults, push the master down to plant rows, resolve trade names
    against each other and the catalog, then fit name lengths.
    """
    trimmed = normalize_text(materials)
    enriched = cut_lineage(enrich_from_catalog(trimmed, catalog_materials, catalog_plants, types))
    master = cut_lineage(apply_family_defaults(build_material_master(enriched)))
    pushed = cut_lineage(propagate_master(enriched, master))
    named = cut_lineage(resolve_trade_names(pushed, catalog_materials, catalog_plants).drop("changed"))
    return fit_name_lengths(named)
