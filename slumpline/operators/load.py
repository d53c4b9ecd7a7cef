"""Loading staged plants, materials and mixes into the catalog.

A load is a pure function from (catalog, staging) to new catalog rows; writing
them is a separate sink step, so a dry run is simply not writing.  Upserts are
joins; gap-free numbering runs per tenant and code prefix, a group bounded by
the code space itself (100,000 codes per prefix and day, 456,976 name codes),
and overflow raises inside the plan.  A load of mixes goes on with longer codes instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slumpline.functions import units as U
from slumpline.functions.text import blank, clean, key, key_or_null, truthy
from slumpline.operators import common as C
from slumpline.operators.materials import catalog_at_sites
from slumpline.operators.mixes import catalog_mix_keys, with_spread
from slumpline.operators.types import types_with_family
from slumpline.session import cut_lineage

FAMILY_LETTERS = {1: "A", 2: "C", 3: "H", 4: "M", 5: "W"}
MIX_LETTER = "B"
CODE_DIGITS = 5
PREFIX_WIDTH = 7
CODE_LIMIT = 100000
LONGEST_CODE_DIGITS = 9
NAME_CODE_LETTERS = 4
NAME_CODE_LIMIT = 26 ** NAME_CODE_LETTERS
PLANT_CODE_PREFIX = "P-"
PLANT_CODE_DIGITS = 7
SG_LOADABLE = 0.01
DEFAULT_AS_OF = dt.date(2026, 12, 31)
SHORT_DESCRIPTION_ITEM_MASTER = 16
# Physical constants stored on new materials.
SPECIFIC_HEAT_LIQUID = 4.18600005676216
SPECIFIC_HEAT_SOLID = 0.837200011352432
CEMENT_FINENESS = 61.4448430867566
LIQUID_WITHOUT_MOISTURE = 1e-8
DEFAULT_AIR = 1.5
# Header conversions of US input into the catalog's metric units.
GALLONS_PER_LITRE = 0.26417205
CUBIC_YARD_PRICE = 1.307950547
SI_PRICE_UNITS = ("metres", "m^3", "m3")
SACK_KG = 94 * U.LB
MPA_PER_PSI = 0.006894757
MM_PER_INCH = 25.4
# The same factors as exact decimal text, for printed report values.
MPA_PER_PSI_TEXT = "0.006894757"
MM_PER_INCH_TEXT = "25.4"


def _yymmdd(as_of: dt.date) -> str:
    return as_of.strftime("%y%m%d")


# ---------------------------------------------------------------- costs


def normalize_costs(materials: DataFrame) -> DataFrame:
    """(seq, cost_per_ton) by the cost unit table."""
    return materials.select("seq", U.cost_per_ton(F.col("cost"), F.col("cost_unit_name"), F.col("specific_gravity")).alias("cost_per_ton"))


# ---------------------------------------------------------------- material selection and placement


def select_loadable_materials(materials: DataFrame, catalog_plants: DataFrame, types: DataFrame) -> DataFrame:
    """(seq, family_id): first qualifying row per (tenant, plant, family, code)."""
    sites = C.plants(catalog_plants).select("tenant", F.col("_name_key").alias("_plant_key")).distinct().withColumn("_site", F.lit(True))
    tw = types_with_family(types).select("_type_key", F.col("family_id").alias("_tf")).dropna().distinct()
    st = C.staged_keys(materials).withColumn("_type_key", key("material_type_name")).withColumn(
        "family_id", C.family_id_of(F.col("family_material_type_name"))
    )
    typed = st.join(tw, (st["_type_key"] == tw["_type_key"]) & (st["family_id"] == tw["_tf"]), "left_semi")
    ok = typed.join(sites, ["tenant", "_plant_key"], "left").filter(
        ((F.col("_plant_key") == C.ALL_PLANTS) | F.col("_site").isNotNull())
        & ~blank("trade_name") & ~blank("item_code") & (F.col("specific_gravity") >= SG_LOADABLE)
    )
    firsts = C.first_seq(ok, ["tenant", "_plant_key", "family_id", "_code_key"])
    return firsts.select("seq", F.col("family_id").cast("long").alias("family_id"))


def place_materials(
    materials: DataFrame, catalog_plants: DataFrame, catalog_materials: DataFrame, tenant_settings: DataFrame, types: DataFrame
) -> DataFrame:
    """(tenant, plant_id, family_id, item_code, seq): loadable rows at their concrete sites."""
    chosen = select_loadable_materials(materials, catalog_plants, types)
    st = C.staged_keys(materials).join(chosen, "seq").join(C.settings(tenant_settings).select("tenant", "use_yards"), "tenant", "left")
    by_name = C.site_by_name(catalog_plants)
    named = st.filter(F.col("_plant_key") != C.ALL_PLANTS).join(by_name, ["tenant", "_plant_key"]).select(
        "tenant", "seq", "family_id", "_code_key", "item_code", "use_yards", F.col("site_id").alias("_site"),
        F.col("site_yard_id").alias("_yard"), F.lit(0).alias("_from_all"),
    )
    every = C.batch_plants(catalog_plants).select("tenant", F.col("plant_id").alias("_site"), F.col("yard_id").alias("_yard"))
    expanded = st.filter(F.col("_plant_key") == C.ALL_PLANTS).join(every, "tenant").select(
        "tenant", "seq", "family_id", "_code_key", "item_code", "use_yards", "_site", "_yard", F.lit(1).alias("_from_all"),
    )
    rows = named.unionByName(expanded)
    to_yard = F.coalesce(F.col("use_yards"), F.lit(False)) & (F.col("family_id") == 1) & F.col("_yard").isNotNull()
    rows = rows.withColumn("plant_id", F.when(to_yard, F.col("_yard")).otherwise(F.col("_site")))
    best = rows.groupBy("tenant", "plant_id", "family_id", "_code_key").agg(
        F.min_by(F.struct("seq", "item_code"), F.struct("_from_all", "seq")).alias("_w")
    )
    existing = catalog_materials.select(
        "tenant", "plant_id", "family_id", key("item_code").alias("_code_key")
    ).distinct()
    kept = best.join(existing, ["tenant", "plant_id", "family_id", "_code_key"], "left_anti")
    return kept.select(
        "tenant", "plant_id", F.col("family_id").cast("long").alias("family_id"), clean(F.col("_w.item_code")).alias("item_code"),
        F.col("_w.seq").alias("seq"),
    )


def _suffix_max(catalog_codes: DataFrame, prefixes: DataFrame, longest: int = CODE_DIGITS) -> DataFrame:
    """(tenant, _prefix, _max): highest numeric suffix, of 5 to ``longest`` digits, of catalog codes with each prefix.

    Every prefix is one letter and a yyMMdd date, so codes are matched by an equi-join on
    their first seven characters.
    """
    width = PREFIX_WIDTH
    codes = catalog_codes.select(
        "tenant", F.substring("code", 1, width).alias("_prefix"), F.substring("code", width + 1, longest + 1).alias("_suffix")
    ).filter(F.col("_suffix").rlike(f"^[0-9]{{{CODE_DIGITS},{longest}}}$"))
    wanted = prefixes.select("tenant", "_prefix").distinct()
    return codes.join(wanted, ["tenant", "_prefix"], "left_semi").groupBy("tenant", "_prefix").agg(
        F.max(F.col("_suffix").cast("int")).alias("_max")
    )


def _numbered_codes(partition: list[str], order: list[Column], start: Column, what: str) -> Column:
    rank = F.row_number().over(Window.partitionBy(*partition).orderBy(*order))
    n = start + rank - 1
    return F.when(n < CODE_LIMIT, F.lpad(n.cast("string"), CODE_DIGITS, "0")).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} code space exhausted for prefix "), F.col("_prefix")))
    )


def assign_material_codes(placed: DataFrame, catalog_materials: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Adds ``code``: family letter + yyMMdd + a gap-free 5-digit counter per tenant and prefix."""
    letter = F.lit(None).cast("string")
    for fid, ch in FAMILY_LETTERS.items():
        letter = F.when(F.col("family_id") == fid, F.lit(ch)).otherwise(letter)
    rows = placed.withColumn("_prefix", F.concat(letter, F.lit(_yymmdd(as_of))))
    maxes = _suffix_max(catalog_materials, rows)
    j = rows.join(maxes, ["tenant", "_prefix"], "left")
    start = F.coalesce(F.col("_max") + 1, F.lit(0))
    code = F.concat(F.col("_prefix"), _numbered_codes(["tenant", "_prefix"], [F.col("plant_id"), F.col("item_code")], start, "material"))
    return j.withColumn("code", code).drop("_prefix", "_max")


def name_code_text(n: Column, width: int = NAME_CODE_LETTERS) -> Column:
    """``width`` letters in base 26 with A = 0 (AAAA = 0, AAAZ = 25, AABA = 26)."""
    letters = [F.chr(F.lit(65) + F.pmod(F.floor(n / F.lit(26 ** p)), F.lit(26))) for p in range(width - 1, -1, -1)]
    return F.concat(*letters)


def name_code_value(code: Column, width: int = NAME_CODE_LETTERS) -> Column:
    """The number a name code of ``width`` letters stands for; null when not that many capital letters."""
    total = None
    for i in range(width):
        digit = (F.ascii(F.substring(code, i + 1, 1)) - 65) * F.lit(26 ** (width - 1 - i))
        total = digit if total is None else total + digit
    return F.when(code.rlike(f"^[A-Z]{{{width}}}$"), total)


def new_mixes(lines: DataFrame, catalog_mixes: DataFrame, catalog_plants: DataFrame) -> DataFrame:
    """Mix headers (lowest-seq line per mix) that the catalog does not hold yet."""
    heads = C.mix_headers(lines)
    return heads.join(catalog_mix_keys(catalog_mixes, catalog_plants), C.MIX_KEY, "left_anti")


def assign_mix_codes(
    lines: DataFrame, catalog_mixes: DataFrame, catalog_plants: DataFrame, as_of: dt.date = DEFAULT_AS_OF, longer: bool = False
) -> DataFrame:
    """(tenant, plant_code, mix_code, code, name_code) for each new staged mix, gap-free per tenant.

    When five digits or four letters are used up, that is an error.  With ``longer``, numbering goes on
    with more digits (99999, 100000) and a fifth letter (ZZZZ, BAAAA).
    """
    digits, letters = (LONGEST_CODE_DIGITS, NAME_CODE_LETTERS + 1) if longer else (CODE_DIGITS, NAME_CODE_LETTERS)
    fresh = new_mixes(lines, catalog_mixes, catalog_plants).withColumn("_prefix", F.lit(MIX_LETTER + _yymmdd(as_of)))
    code_max = _suffix_max(catalog_mixes, fresh, digits)
    named = F.coalesce(*[name_code_value(F.col("name_code"), n) for n in range(NAME_CODE_LETTERS, letters + 1)])
    name_max = catalog_mixes.groupBy("tenant").agg(F.max(named).alias("_name_max"))
    j = fresh.join(code_max, ["tenant", "_prefix"], "left").join(name_max, "tenant", "left")
    order = [F.col("_pk"), F.col("_mk")]
    w = Window.partitionBy("tenant").orderBy(*order)
    rank = F.row_number().over(w)
    code_n = F.coalesce(F.col("_max") + 1, F.lit(0)) + rank - 1
    name_n = F.coalesce(F.col("_name_max") + 1, F.lit(0)) + rank - 1
    number = F.when(code_n < CODE_LIMIT, F.lpad(code_n.cast("string"), CODE_DIGITS, "0")).when(code_n < 10**digits, code_n.cast("string"))
    code = F.concat(F.col("_prefix"), number.otherwise(F.raise_error(F.lit("mix code space exhausted"))))
    name_code = F.when(name_n < NAME_CODE_LIMIT, name_code_text(name_n)).when(name_n < 26**letters, name_code_text(name_n, letters)).otherwise(
        F.raise_error(F.lit("mix name codes exhausted"))
    )
    return j.select("tenant", "plant_code", "mix_code", code.alias("code"), name_code.alias("name_code"), "seq", "_pk", "_mk")


# ---------------------------------------------------------------- plants


def load_plants(materials: DataFrame, catalog_plants: DataFrame, tenant_settings: DataFrame) -> DataFrame:
    """New plants (and yards when the tenant uses them) with P- codes, yards numbered first."""
    st = materials.withColumn("_name_key", key_or_null(F.col("plant_name"))).filter(
        F.col("_name_key").isNotNull() & (F.col("_name_key") != C.ALL_PLANTS)
    )
    firsts = st.groupBy("tenant", "_name_key").agg(F.min_by(clean("plant_name"), F.col("seq")).alias("name"), F.min("seq").alias("_first"))
    known = C.plants(catalog_plants).select("tenant", "_name_key").distinct()
    fresh = firsts.join(known, ["tenant", "_name_key"], "left_anti").join(C.settings(tenant_settings).select("tenant", "use_yards"), "tenant", "left")
    district = catalog_plants.groupBy("tenant").agg(F.min("district_id").alias("district_id"))
    pattern = r"^P-[0-9]{7}$"
    existing = catalog_plants.filter(F.col("code").rlike(pattern)).groupBy("tenant").agg(
        F.max(F.substring("code", 3, PLANT_CODE_DIGITS).cast("long")).alias("_max")
    )
    yards = fresh.filter(F.coalesce(F.col("use_yards"), F.lit(False))).select(
        "tenant", F.concat(F.col("name"), F.lit(" Yard")).alias("name"), F.lit("yard").alias("kind"),
        F.lit(None).cast("string").alias("yard_name"), "_first", F.lit(0).alias("_order"),
    )
    plants_ = fresh.select(
        "tenant", "name", F.lit("plant").alias("kind"),
        F.when(F.coalesce(F.col("use_yards"), F.lit(False)), F.concat(F.col("name"), F.lit(" Yard"))).alias("yard_name"),
        "_first", F.lit(1).alias("_order"),
    )
    sites = yards.unionByName(plants_).join(district, "tenant", "left").join(existing, "tenant", "left")
    rank = F.row_number().over(Window.partitionBy("tenant").orderBy("_order", "_first"))
    n = F.coalesce(F.col("_max"), F.lit(0)) + rank
    fits = n < 10**PLANT_CODE_DIGITS
    number = F.when(fits, F.lpad(n.cast("string"), PLANT_CODE_DIGITS, "0")).otherwise(F.raise_error(F.lit("no plant codes left")))
    code = F.concat(F.lit(PLANT_CODE_PREFIX), number)
    return sites.select("tenant", "name", "kind", code.alias("code"), "district_id", "yard_name")


# ---------------------------------------------------------------- items


def sync_item_master(materials: DataFrame, lines: DataFrame, tenant_settings: DataFrame) -> DataFrame:
    """One shared item per code and kind: materials from the last staged row, mixes from the first line."""
    st = materials.withColumn("_ck", key_or_null(F.col("item_code"))).filter(F.col("_ck").isNotNull())
    mat = st.groupBy("tenant", "_ck").agg(
        F.max_by(F.struct(clean("item_code").alias("item_code"), "item_description", "item_short_description"), F.col("seq")).alias("_r")
    ).select(
        "tenant", F.col("_r.item_code").alias("item_code"), F.lit("material").alias("kind"),
        F.col("_r.item_description").alias("description"),
        F.coalesce(F.col("_r.item_short_description"), F.col("_r.item_description")).alias("short_description"),
    )
    ln = lines.withColumn("_ck", key_or_null(F.col("mix_code"))).filter(F.col("_ck").isNotNull())
    mix = ln.groupBy("tenant", "_ck").agg(
        F.min_by(F.struct(clean("mix_code").alias("item_code"), "mix_description", "mix_short_description"), F.col("seq")).alias("_r")
    ).select(
        "tenant", F.col("_r.item_code").alias("item_code"), F.lit("mix").alias("kind"),
        F.col("_r.mix_description").alias("description"),
        F.coalesce(F.when(~blank(F.col("_r.mix_short_description")), F.col("_r.mix_short_description")), F.col("_r.mix_description")).alias("short_description"),
    )
    items = mat.unionByName(mix).join(C.settings(tenant_settings).select("tenant", "item_master"), "tenant", "left")
    short = F.when(F.coalesce(F.col("item_master"), F.lit(False)), F.substring("short_description", 1, SHORT_DESCRIPTION_ITEM_MASTER)).otherwise(
        F.col("short_description")
    )
    return items.select("tenant", "item_code", "kind", "description", short.alias("short_description"))


def out_of_sync_owners(catalog_materials: DataFrame, changed_items: DataFrame) -> DataFrame:
    """Catalog materials whose shared item changed go from InSync or Sent to OutOfSync."""
    changed = changed_items.select("tenant", key("item_code").alias("_ck")).distinct().withColumn("_chg", F.lit(True))
    j = catalog_materials.withColumn("_ck", key("item_code")).join(changed, ["tenant", "_ck"], "left")
    status = F.when(F.col("_chg") & F.col("status").isin("InSync", "Sent"), F.lit("OutOfSync")).otherwise(F.col("status"))
    return j.withColumn("status", status).select(*catalog_materials.columns)


# ---------------------------------------------------------------- cost and property updates


def staged_catalog_matches(
    materials: DataFrame, catalog_materials: DataFrame, catalog_plants: DataFrame
) -> DataFrame:
    """Catalog materials matched to the lowest-seq staged row of (tenant, plant name, item code).

    The match is the material with that item code at the site of that name, or a
    family-1 material at that site's yard.  Columns: the catalog row plus ``seq``.
    """
    st = C.staged_keys(materials)
    firsts = C.first_rows(st.filter(F.col("_code_key").isNotNull()), ["tenant", "_plant_key", "_code_key"])
    site = C.site_by_name(catalog_plants)
    staged_site = firsts.join(site, ["tenant", "_plant_key"]).select(
        "seq", "tenant", "_code_key", "site_id", "site_yard_id", "specific_gravity", "cost", "cost_unit_name",
    )
    cat = catalog_materials.withColumn("_code_key", key("item_code"))
    at_site = cat.join(staged_site, (cat["tenant"] == staged_site["tenant"]) & (cat["_code_key"] == staged_site["_code_key"]) & (cat["plant_id"] == staged_site["site_id"]))
    at_yard = cat.filter(F.col("family_id") == 1).join(
        staged_site,
        (cat["tenant"] == staged_site["tenant"]) & (cat["_code_key"] == staged_site["_code_key"]) & (cat["plant_id"] == staged_site["site_yard_id"]),
    )
    cols = [cat[c] for c in catalog_materials.columns] + [
        staged_site["seq"], staged_site["specific_gravity"].alias("staged_sg"), staged_site["cost"].alias("staged_cost"),
        staged_site["cost_unit_name"].alias("staged_cost_unit"),
    ]
    return at_site.select(*cols).unionByName(at_yard.select(*cols))


def update_material_costs(materials: DataFrame, catalog_materials: DataFrame, catalog_plants: DataFrame) -> DataFrame:
    """(material_id, old_cost, new_cost) for catalog materials whose cost the load changes."""
    m = staged_catalog_matches(materials, catalog_materials, catalog_plants)
    new = U.cost_per_ton(F.col("staged_cost"), F.col("staged_cost_unit"), F.col("staged_sg"))
    m = m.withColumn("new_cost", new)
    keep_old = F.col("new_cost").isNull() | (F.col("new_cost") < 0) | (
        (F.col("new_cost") <= 0.0001) & F.coalesce(F.col("cost") > 0.0001, F.lit(False))
    )
    changed = m.filter(~keep_old & ~F.round("new_cost", 6).eqNullSafe(F.round("cost", 6)))
    best = changed.groupBy("material_id").agg(F.min_by(F.struct("cost", "new_cost"), F.col("seq")).alias("_c"))
    return best.select("material_id", F.col("_c.cost").alias("old_cost"), F.col("_c.new_cost").alias("new_cost"))


AIR_PERCENT_WHERE_IMPLAUSIBLE = 1.5


def recalculate_mix_costs(
    materials: DataFrame, catalog_materials: DataFrame, catalog_plants: DataFrame, catalog_mixes: DataFrame, catalog_recipes: DataFrame,
) -> DataFrame:
    """(mix_id, kind, weight_kg, volume_m3, unit_weight, old_cost, new_cost) per catalog mix or batch with a recipe.

    Costs are per cubic metre, before and after the staged material costs are taken over.  A line
    without a material or a gravity leaves volume and costs unknown; one without a cost, that cost.
    """
    changed = update_material_costs(materials, catalog_materials, catalog_plants).select("material_id", "new_cost")
    known = catalog_materials.select("material_id", "sg", "cost").join(changed, "material_id", "left").select(
        "material_id", "sg", "cost", F.coalesce("new_cost", "cost").alias("new_cost")
    )
    owners = catalog_mixes.select(F.col("mix_id").alias("entity_id"), F.col("kind").alias("entity_type"), "air")
    lines = catalog_recipes.filter("quantity_kg > 0").join(owners, ["entity_id", "entity_type"]).join(known, "material_id", "left")
    good = F.coalesce(F.col("sg") > 0, F.lit(False))

    def total(cost: str) -> Column:
        paid = F.coalesce(F.col(cost) >= 0, F.lit(False))
        return F.when(F.bool_and(paid), F.sum(F.when(paid, F.col("quantity_kg") / 1000 * F.col(cost))))

    sums = lines.groupBy("entity_id", "entity_type").agg(
        F.sum("quantity_kg").alias("weight_kg"), F.first("air").alias("air"),
        F.when(F.bool_and(good), F.sum(F.when(good, F.col("quantity_kg") / (1000 * F.col("sg"))))).alias("solid"),
        total("cost").alias("old"), total("new_cost").alias("new"),
    )
    air = F.when(F.col("air").between(0, 90), F.col("air")).otherwise(AIR_PERCENT_WHERE_IMPLAUSIBLE)
    volume = F.col("solid") / (1 - air / 100)
    return sums.select(
        F.col("entity_id").alias("mix_id"), F.col("entity_type").alias("kind"), "weight_kg", volume.alias("volume_m3"),
        (F.col("weight_kg") / volume).alias("unit_weight"), (F.col("old") / volume).alias("old_cost"), (F.col("new") / volume).alias("new_cost"),
    )


SG_CHANGE_MIN = 0.1
COST_CHANGE_MIN = 0.001


def find_impacted_recipes(
    materials: DataFrame, catalog_materials: DataFrame, catalog_plants: DataFrame, catalog_recipes: DataFrame,
    catalog_mixes: DataFrame,
) -> DataFrame:
    """(entity_id, entity_type, sg_changed, cost_changed): recipes using a material this load revalues.

    A catalog material changes gravity when it is an aggregate, cement or mineral and its
    lowest-seq staged match brings a gravity of at least 0.1 that differs at 6 decimals;
    it changes cost when the staged cost is at least 0.001 and its per-ton value differs
    at 6 decimals.  Recipes join the (small) changed set on material id, and the flags
    are ORed per mix or batch with a partial aggregation, so a hot entity costs one row
    per task before the shuffle.
    """
    m = staged_catalog_matches(materials, catalog_materials, catalog_plants)
    first = m.groupBy("material_id").agg(
        F.min_by(F.struct("family_id", "sg", "cost", "staged_sg", "staged_cost", "staged_cost_unit"), F.col("seq")).alias("_m")
    ).select("material_id", "_m.*")
    new_cost = U.cost_per_ton(F.col("staged_cost"), F.col("staged_cost_unit"), F.col("staged_sg"))
    sg_changed = (
        F.col("family_id").isin(1, 2, 4) & (F.col("staged_sg") >= SG_CHANGE_MIN)
        & ~F.round("staged_sg", 6).eqNullSafe(F.round("sg", 6))
    )
    cost_changed = (
        (F.col("staged_cost") >= COST_CHANGE_MIN) & new_cost.isNotNull()
        & ~F.round(new_cost, 6).eqNullSafe(F.round("cost", 6))
    )
    changed = first.select(
        "material_id", F.coalesce(sg_changed, F.lit(False)).alias("sg_changed"),
        F.coalesce(cost_changed, F.lit(False)).alias("cost_changed"),
    ).filter(F.col("sg_changed") | F.col("cost_changed"))
    entities = catalog_mixes.select(F.col("mix_id").alias("entity_id"))
    used = catalog_recipes.join(changed, "material_id").join(entities, "entity_id", "left_semi")
    return used.groupBy("entity_id", "entity_type").agg(
        F.bool_or("sg_changed").alias("sg_changed"), F.bool_or("cost_changed").alias("cost_changed")
    )


def update_material_properties(materials: DataFrame, catalog_materials: DataFrame, catalog_plants: DataFrame, types: DataFrame) -> DataFrame:
    """Catalog materials with names, type, manufacturer, panel code and SG updated from staging where supplied.

    SG changes only for families 1, 2 and 4 and when the staged value is at least 0.1.
    A material matched through its plant and its yard takes the earlier staged row.
    Returns the changed catalog rows with ``changed_fields``.
    """
    m = staged_catalog_matches(materials, catalog_materials, catalog_plants)
    m = m.groupBy("material_id").agg(F.min_by(F.struct(*[c for c in m.columns if c != "material_id"]), "seq").alias("_m")).select("material_id", "_m.*")
    st = materials.select(
        "seq", F.col("trade_name").alias("_s_name"), key("material_type_name").alias("_s_type_key"),
        F.col("manufacturer_name").alias("_s_mfr"), F.col("batch_panel_code").alias("_s_panel"),
    )
    tw = types.groupBy(key("name").alias("_s_type_key")).agg(F.min("type_id").alias("_s_type_id"))
    j = m.join(st, "seq").join(tw, "_s_type_key", "left")
    sg_ok = F.col("family_id").isin(1, 2, 4) & (F.col("staged_sg") >= 0.1)
    new = {
        "trade_name": F.when(~blank("_s_name"), clean("_s_name")).otherwise(F.col("trade_name")),
        "type_id": F.coalesce(F.col("_s_type_id"), F.col("type_id")),
        "manufacturer": F.when(~blank("_s_mfr"), clean("_s_mfr")).otherwise(F.col("manufacturer")),
        "panel_code": F.when(~blank("_s_panel"), clean("_s_panel")).otherwise(F.col("panel_code")),
        "sg": F.when(sg_ok, F.col("staged_sg")).otherwise(F.col("sg")),
    }
    diffs = F.array_compact(F.array(*[F.when(~v.eqNullSafe(F.col(k)), F.lit(k)) for k, v in new.items()]))
    out = j.withColumn("changed_fields", diffs).withColumns(new)
    out = out.filter(F.size("changed_fields") > 0)
    return out.select(*catalog_materials.columns, "changed_fields")


def refreshed_materials(materials: DataFrame, catalog_materials: DataFrame, catalog_plants: DataFrame, types: DataFrame) -> DataFrame:
    """The catalog materials with the properties and costs that staging brings.

    A change to one material changes its shared item, so all materials of that item are marked for synchronization.
    """
    changed = cut_lineage(update_material_properties(materials, catalog_materials, catalog_plants, types))
    taken = ["trade_name", "type_id", "manufacturer", "panel_code", "sg"]
    news = changed.select("material_id", F.struct(*taken).alias("_new"))
    costs = update_material_costs(materials, catalog_materials, catalog_plants).select("material_id", F.col("new_cost").alias("_cost"))
    rows = catalog_materials.join(news, "material_id", "left").join(costs, "material_id", "left")
    rows = rows.withColumns({c: F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)) for c in taken})
    rows = rows.withColumn("cost", F.coalesce("_cost", "cost")).select(*catalog_materials.columns)
    return out_of_sync_owners(rows, changed.select("tenant", "item_code"))


# ---------------------------------------------------------------- recipe materials and unit conversion


def resolve_recipe_materials(catalog_materials: DataFrame, catalog_plants: DataFrame, allow_inactive: bool = False) -> DataFrame:
    """(tenant, plant_id, item_code, material_id, from_yard): the material recipes at a batch plant use."""
    usable = catalog_materials.filter(F.col("allowed_in_recipes") & (F.lit(allow_inactive) | ~F.col("inactive")))
    best = usable.groupBy("tenant", F.col("plant_id").alias("_site"), key("item_code").alias("_ik")).agg(
        F.max("material_id").alias("_mid"), F.max_by(clean("item_code"), F.col("material_id")).alias("_code")
    )
    plants_ = C.batch_plants(catalog_plants).select("tenant", "plant_id", "yard_id")
    own = plants_.join(best, (plants_["tenant"] == best["tenant"]) & (plants_["plant_id"] == best["_site"])).select(
        plants_["tenant"], "plant_id", "_ik", F.col("_code").alias("item_code"), F.col("_mid").alias("material_id"), F.lit(False).alias("from_yard")
    )
    yard = plants_.join(best, (plants_["tenant"] == best["tenant"]) & (plants_["yard_id"] == best["_site"])).select(
        plants_["tenant"], "plant_id", "_ik", F.col("_code").alias("item_code"), F.col("_mid").alias("material_id"), F.lit(True).alias("from_yard")
    )
    yard_only = yard.join(own.select("tenant", "plant_id", "_ik"), ["tenant", "plant_id", "_ik"], "left_anti")
    return own.unionByName(yard_only)


def lines_with_materials(
    lines: DataFrame, catalog_materials: DataFrame, catalog_plants: DataFrame, tenant_settings: DataFrame | None,
    allow_inactive: bool = False,
) -> DataFrame:
    """Lines with their resolved catalog material: ``material_id``, ``_sg``, ``_family``, ``_liquid``, ``is_us``.

    Materials get their properties before the lines are joined with them, so the lines meet one table of plants and one of materials.
    """
    keyed = C.with_mix_key(lines).withColumn("_ik", key("material_item_code"))
    plant = C.plant_by_code(catalog_plants).select("tenant", F.col("_code_key").alias("_pk"), "plant_id")
    resolved = resolve_recipe_materials(catalog_materials, catalog_plants, allow_inactive).select("tenant", "plant_id", "_ik", "material_id")
    props = catalog_materials.select(
        "material_id", F.col("sg").alias("_sg"), F.col("family_id").alias("_family"),
        F.coalesce(F.col("moisture") > 0, F.lit(False)).alias("_liquid"),
    )
    usable = C.lookup(resolved.join(props, "material_id", "left"))
    j = keyed.join(C.lookup(plant), ["tenant", "_pk"], "left").join(usable, ["tenant", "plant_id", "_ik"], "left")
    if tenant_settings is None:
        return j
    return j.join(C.settings(tenant_settings).select("tenant", "is_us"), "tenant", "left").withColumn(
        "is_us", F.coalesce(F.col("is_us"), F.lit(True))
    )


def convert_quantities(lines: DataFrame, catalog_materials: DataFrame, catalog_plants: DataFrame, tenant_settings: DataFrame) -> DataFrame:
    """Lines with ``quantity_kg`` for mass and volume units (null for doses and unknown units)."""
    j = lines_with_materials(lines, catalog_materials, catalog_plants, tenant_settings)
    kg = U.quantity_kg(F.col("quantity"), F.col("quantity_unit_name"), F.col("_sg"), F.col("is_us"), F.col("_liquid"))
    return j.withColumn("quantity_kg", kg)


def convert_dosages(lines: DataFrame, catalog_materials: DataFrame, catalog_plants: DataFrame, tenant_settings: DataFrame) -> DataFrame:
    """Lines with ``quantity_kg`` for every line: mass/volume first, then doses from the mix's binder totals."""
    q = convert_quantities(lines, catalog_materials, catalog_plants, tenant_settings)
    totals = q.groupBy(*C.MIX_KEY).agg(
        F.sum(F.when(F.col("_family").isin(2, 4), F.col("quantity_kg"))).alias("_cm"),
        F.sum(F.when(F.col("_family") == 2, F.col("quantity_kg"))).alias("_c"),
    )
    j = C.join_keys_null_safe(q, totals, C.MIX_KEY, "left")
    dose = U.dosage_kg(F.col("quantity"), F.col("quantity_unit_name"), F.col("_sg"), F.coalesce("_cm", F.lit(0.0)), F.coalesce("_c", F.lit(0.0)))
    return j.withColumn("dose_kg", dose).withColumn("is_dose", U.is_dosage_unit(F.col("quantity_unit_name")))


# ---------------------------------------------------------------- mix acceptance


def select_loadable_mixes(
    lines: DataFrame, catalog_plants: DataFrame, catalog_materials: DataFrame, catalog_mixes: DataFrame, overwrite: bool = True,
    allow_inactive: bool = False,
) -> DataFrame:
    """(tenant, plant_code, mix_code, accepted, reason): each mix accepted or rejected whole."""
    j = lines_with_materials(lines, catalog_materials, catalog_plants, None, allow_inactive)
    j = j.withColumn("_ikn", key_or_null(F.col("material_item_code")))
    per_item = j.filter(F.col("_ikn").isNotNull()).groupBy(*C.MIX_KEY, "_ikn").agg(F.count("*").alias("_n"))
    repeated = per_item.filter(F.col("_n") > 1).select(*C.MIX_KEY).distinct().withColumn("_rep", F.lit(True))
    oz_cwt_c = U.unit_key(F.col("quantity_unit_name")) == "oz/cwt c"
    per_mix = j.groupBy(*C.MIX_KEY).agg(
        F.min("seq").alias("seq"),
        F.max(F.col("plant_id").isNotNull().cast("int")).alias("_plant_ok"),
        F.bool_or(F.col("material_id").isNull()).alias("_unresolved"),
        F.bool_or(F.col("_family") == 3).alias("_admix"),
        F.sum(F.when(F.col("_family").isin(2, 4), F.col("quantity"))).alias("_cm"),
        F.sum(F.when(F.col("_family") == 2, F.col("quantity"))).alias("_c"),
        F.bool_or((F.col("_family") == 3) & oz_cwt_c).alias("_oz_c"),
    )
    existing = catalog_mix_keys(catalog_mixes, catalog_plants).select(*C.MIX_KEY).withColumn("_exists", F.lit(True))
    m = C.join_keys_null_safe(per_mix, repeated, C.MIX_KEY, "left").join(existing, C.MIX_KEY, "left")
    reason = (
        F.when(F.col("_plant_ok") == 0, F.lit("plant_unknown"))
        .when(F.col("_mk").isNull() | (F.col("_mk") == ""), F.lit("code_blank"))
        .when(F.coalesce(F.col("_rep"), F.lit(False)), F.lit("item_repeated"))
        .when(F.col("_unresolved"), F.lit("item_unresolved"))
        .when(F.coalesce(F.col("_admix"), F.lit(False)) & ~(F.coalesce(F.col("_cm"), F.lit(0.0)) > 0), F.lit("no_binder"))
        .when(F.coalesce(F.col("_oz_c"), F.lit(False)) & ~(F.coalesce(F.col("_c"), F.lit(0.0)) > 0), F.lit("no_cement"))
    )
    if not overwrite:
        reason = reason.when(F.coalesce(F.col("_exists"), F.lit(False)), F.lit("exists"))
    heads = lines.select("seq", "plant_code", "mix_code")
    return m.withColumn("reason", reason).join(heads, "seq").select(
        "tenant", "plant_code", "mix_code", F.col("reason").isNull().alias("accepted"), "reason", *C.MIX_KEY[1:]
    )


# ---------------------------------------------------------------- specs and links


def mix_spec_rows(lines: DataFrame, tenant_settings: DataFrame) -> DataFrame:
    """(tenant, plant_code, mix_code, measure, age, min_value, max_value, unit) per mix header."""
    heads = C.with_settings(C.mix_headers(lines), tenant_settings)
    us = F.coalesce(F.col("is_us"), F.lit(True))
    length_unit = F.when(us, F.lit(9)).otherwise(F.lit(8))

    def spec(measure: int, age: Column, lo: Column, hi: Column, unit: Column, present: Column) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"), age.cast("double").alias("age"), lo.cast("double").alias("min_value"),
            hi.cast("double").alias("max_value"), unit.cast("int").alias("unit"), F.coalesce(present, F.lit(False)).alias("_keep"),
        )

    def ranged(lo: str, hi: str) -> Column:
        return (F.col(lo) >= 0) | (F.col(hi) >= 0)

    none = F.lit(None).cast("double")
    specs = F.array(
        spec(2, none, F.col("strength_age"), F.col("strength_age"), F.lit(7), F.col("strength_age").isNotNull()),
        spec(22, F.col("strength_age"), F.col("strength"), none, F.when(us, F.lit(6)).otherwise(F.lit(5)), F.col("strength").isNotNull()),
        spec(10, none, F.col("min_air_content"), F.col("max_air_content"), F.lit(4), ranged("min_air_content", "max_air_content")),
        spec(28, none, F.col("min_slump"), F.col("max_slump"), length_unit, ranged("min_slump", "max_slump")),
        spec(31, none, F.col("aggregate_size"), F.col("aggregate_size"), length_unit, F.col("aggregate_size").isNotNull()),
    )
    out = heads.select("tenant", "plant_code", "mix_code", F.inline(F.filter(specs, lambda s: s["_keep"])))
    return out.drop("_keep")


SPREAD_MEASURE = 32


def spread_spec_rows(headers: DataFrame, tenant_settings: DataFrame) -> DataFrame:
    """Spec rows of the spread ranges that ``with_spread`` gives, in the layout of ``mix_spec_rows``."""
    heads = C.with_settings(headers, tenant_settings).where("min_spread >= 0 OR max_spread >= 0")
    return heads.select(
        "tenant", "plant_code", "mix_code", F.lit(SPREAD_MEASURE).alias("measure"), F.lit(None).cast("double").alias("age"),
        F.col("min_spread").alias("min_value"), F.col("max_spread").alias("max_value"),
        F.when(F.coalesce("is_us", F.lit(True)), 9).otherwise(8).alias("unit"),
    )


def upsert_mix_specs(catalog_specs: DataFrame, new_specs: DataFrame, keys: list[str]) -> DataFrame:
    """Keyed upsert: new rows replace old ones with the same key; old rows absent from the input stay."""
    return catalog_specs.join(new_specs.select(*keys), keys, "left_anti").unionByName(new_specs, allowMissingColumns=True)


def ratio_spec_rows(lines: DataFrame) -> DataFrame:
    """Water/cement (5 over 2) and water/cementitious (5 over 2 and 4) limits per mix header."""
    heads = C.mix_headers(lines)

    def row(name: str, lo: str, hi: str, denominator: list[int]) -> Column:
        keep = F.coalesce((F.col(lo) >= 0) | (F.col(hi) >= 0), F.lit(False))
        return F.struct(
            F.lit(name).alias("ratio"), F.array(F.lit(5)).alias("numerator"), F.array(*[F.lit(d) for d in denominator]).alias("denominator"),
            F.when(F.col(lo) >= 0, F.col(lo)).alias("min_ratio"), F.when(F.col(hi) >= 0, F.col(hi)).alias("max_ratio"), keep.alias("_keep"),
        )

    arr = F.array(row("wc", "min_wc_ratio", "max_wc_ratio", [2]), row("wcm", "min_wcm_ratio", "max_wcm_ratio", [2, 4]))
    return heads.select("tenant", "plant_code", "mix_code", F.inline(F.filter(arr, lambda s: s["_keep"]))).drop("_keep")


def _split_list(text: Column, sep: str) -> Column:
    """Parts of a delimited list, trimmed, blanks dropped, case-insensitive repeats dropped (first kept)."""
    parts = F.filter(F.transform(F.split(text, F.lit(sep)), lambda p: clean(p)), lambda p: p != "")
    indexed = F.transform(parts, lambda p, i: F.struct(p.alias("p"), F.lower(p).alias("k"), i.alias("i")))
    return F.transform(
        F.filter(indexed, lambda s: ~F.exists(F.slice(indexed, F.lit(1), s["i"]), lambda t: t["k"] == s["k"]) | (s["i"] == 0)),
        lambda s: s["p"],
    )


def link_mix_classes(lines: DataFrame) -> DataFrame:
    """One row per mix header and distinct class name, with its 1-based position."""
    heads = C.mix_headers(lines)
    return heads.select(
        "tenant", "plant_code", "mix_code", F.posexplode(_split_list(F.col("mix_class_names"), ";")).alias("_pos", "class_name")
    ).select("tenant", "plant_code", "mix_code", "class_name", (F.col("_pos") + 1).cast("int").alias("position"))


def link_attachments(lines: DataFrame, existing_orders: DataFrame | None = None) -> DataFrame:
    """One row per mix header and distinct attachment file, kind by extension, ordered by name."""
    heads = C.mix_headers(lines)
    names = F.array_sort(_split_list(F.col("attachment_file_names"), ":"))
    out = heads.select(
        "tenant", "plant_code", "mix_code", "_pk", "_mk", F.posexplode(names).alias("_pos", "file_name")
    )
    base = F.lit(0)
    if existing_orders is not None:
        out = out.join(existing_orders, C.MIX_KEY, "left")
        base = F.coalesce(F.col("max_order"), F.lit(0))
    return out.select(
        "tenant", "plant_code", "mix_code", "file_name", F.lower(F.substring("file_name", -3, 3)).alias("kind"),
        (base + F.col("_pos") + 1).cast("int").alias("stated_order"),
    )


def _exact(c: Column) -> Column:
    """A measured value as an exact decimal with 6 places (so printing is free of binary noise)."""
    return c.cast("decimal(20,6)")


def _fixed(c: Column, places: int) -> Column:
    """A decimal or double printed with exactly ``places`` decimals, rounded half away from zero."""
    return c.cast(f"decimal(38,{places})").cast("string")


def mix_report_fields(lines: DataFrame, tenant_settings: DataFrame) -> DataFrame:
    """Report texts per mix header: 28-day strength in MPa, air and slump ranges."""
    heads = C.with_settings(C.mix_headers(lines), tenant_settings)
    us = F.coalesce(F.col("is_us"), F.lit(True))
    # Decimal arithmetic: psi (6 places) times the exact factor has 15 places and prints without noise.
    mpa = F.when(us, _exact(F.col("strength")) * F.lit(MPA_PER_PSI_TEXT).cast("decimal(10,9)")).otherwise(_exact(F.col("strength")))
    strength_text = F.when((F.col("strength_age") == 28) & F.col("strength").isNotNull(), _fixed(mpa, 15))

    def range_text(lo: Column, hi: Column) -> Column:
        return F.when(lo.isNotNull() & hi.isNotNull(), F.concat(_fixed(lo, 2), F.lit(" To "), _fixed(hi, 2))).when(
            lo.isNotNull(), _fixed(lo, 2)
        ).when(hi.isNotNull(), _fixed(hi, 2))

    factor = F.when(us, F.lit(MM_PER_INCH_TEXT).cast("decimal(4,1)")).otherwise(F.lit("1").cast("decimal(4,1)"))
    return heads.select(
        "tenant", "plant_code", "mix_code", strength_text.alias("strength_text"),
        range_text(_exact(F.col("min_air_content")), _exact(F.col("max_air_content"))).alias("air_text"),
        range_text(_exact(F.col("min_slump")) * factor, _exact(F.col("max_slump")) * factor).alias("slump_text"),
    )


# ---------------------------------------------------------------- catalog mix writes


def compute_sack_content(catalog_mixes: DataFrame, catalog_recipes: DataFrame, catalog_materials: DataFrame) -> DataFrame:
    """(mix_id, sack_content) for designs without one: cementitious kg over a 94 lb sack."""
    cm = catalog_recipes.filter(F.col("entity_type") == "mix").join(
        catalog_materials.select("material_id", "family_id"), "material_id"
    ).groupBy(F.col("entity_id").alias("mix_id")).agg(
        F.sum(F.when(F.col("family_id").isin(*C.CEMENTITIOUS), F.col("quantity_kg"))).alias("_kg")
    )
    targets = catalog_mixes.filter((F.col("kind") == "mix") & F.col("sack_content").isNull()).select("mix_id")
    return targets.join(cm, "mix_id", "left").select("mix_id", (F.coalesce(F.col("_kg"), F.lit(0.0)) / F.lit(SACK_KG)).alias("sack_content"))


def staged_recipe_rows(
    lines: DataFrame, catalog_materials: DataFrame, catalog_plants: DataFrame, tenant_settings: DataFrame
) -> DataFrame:
    """Per staged line with a resolved material and a kg value: mix key, material_id, quantity_kg."""
    conv = convert_dosages(lines, catalog_materials, catalog_plants, tenant_settings)
    kg = F.coalesce(F.col("quantity_kg"), F.col("dose_kg"))
    return conv.filter(F.col("material_id").isNotNull() & kg.isNotNull()).select(*C.MIX_KEY, "seq", "material_id", kg.alias("quantity_kg"))


def replace_recipes(
    lines: DataFrame, catalog_mixes: DataFrame, catalog_recipes: DataFrame, catalog_materials: DataFrame,
    catalog_plants: DataFrame, tenant_settings: DataFrame,
) -> DataFrame:
    """The whole new recipes table: loaded existing mixes get their staged lines, others stay."""
    accepted = select_loadable_mixes(lines, catalog_plants, catalog_materials, catalog_mixes).filter("accepted").select(*C.MIX_KEY)
    target = catalog_mix_keys(catalog_mixes, catalog_plants).join(accepted, C.MIX_KEY).select(*C.MIX_KEY, "mix_id")
    rows = staged_recipe_rows(lines, catalog_materials, catalog_plants, tenant_settings).join(target, C.MIX_KEY)
    new = rows.select(
        F.col("mix_id").alias("entity_id"), F.lit("mix").alias("entity_type"), "material_id", "quantity_kg"
    )
    replaced = target.select(F.col("mix_id").alias("entity_id"), F.lit("mix").alias("entity_type"))
    kept = catalog_recipes.join(replaced, ["entity_id", "entity_type"], "left_anti")
    return kept.select("entity_id", "entity_type", "material_id", "quantity_kg").unionByName(new)


def price_per_m3(us) -> Column:
    """A staged mix header's price per cubic metre; null for a metric price in another unit."""
    per_yard = key("price_unit_name") == "cu yards"
    return F.when(us, F.when(per_yard, F.col("price") * CUBIC_YARD_PRICE).otherwise(F.col("price"))).otherwise(
        F.when(key("price_unit_name").isin(*SI_PRICE_UNITS), F.col("price"))
    )


def upsert_mix_headers(
    lines: DataFrame, catalog_mixes: DataFrame, catalog_plants: DataFrame, tenant_settings: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF, deactivate_new: bool = False, deactivate_existing: bool = False,
) -> DataFrame:
    """The new catalog_mixes table: new designs inserted, existing designs updated, batches following.

    US headers convert slump (in to mm), water (gal to L) and price (per cubic yard to per
    m3); SI prices need a cubic-metre unit.  Existing designs keep old values where the new
    one is missing, turn OutOfSync when synced, and may be deactivated but never reactivated.
    """
    headers = cut_lineage(C.mix_headers(lines))
    return _upserted_headers(headers, catalog_mixes, catalog_plants, tenant_settings, as_of, deactivate_new, deactivate_existing)


def _upserted_headers(
    headers: DataFrame, catalog_mixes: DataFrame, catalog_plants: DataFrame, tenant_settings: DataFrame,
    as_of: dt.date, deactivate_new: bool = False, deactivate_existing: bool = False,
) -> DataFrame:
    """``upsert_mix_headers`` from the stored header lines, one per mix.  The spread of a flowing mix is no slump."""
    heads = C.with_settings(with_spread(headers, tenant_settings), tenant_settings)
    us = F.coalesce(F.col("is_us"), F.lit(True))
    staged = heads.select(
        *C.MIX_KEY, "plant_code", "mix_code",
        F.when(us, F.col("slump") * MM_PER_INCH).otherwise(F.col("slump")).alias("_slump_mm"),
        F.when(us, F.col("maximum_water") / GALLONS_PER_LITRE).otherwise(F.col("maximum_water")).alias("_water_l"),
        price_per_m3(us).alias("_price"), F.col("air_content").alias("_air"), F.col("sack_content").alias("_sack"),
        truthy("mix_inactive").alias("_inactive"),
    )
    cat = catalog_mix_keys(catalog_mixes, catalog_plants).select(*C.MIX_KEY, "mix_id")
    matched = staged.join(cat, C.MIX_KEY, "left")
    upd = matched.filter(F.col("mix_id").isNotNull())
    deactivate = F.col("_inactive") | F.lit(deactivate_existing)
    changes = upd.select(
        "mix_id", "_slump_mm", "_water_l", "_price", "_air", "_sack", deactivate.alias("_deactivate")
    )
    cm = catalog_mixes.join(changes, "mix_id", "left")
    is_upd = F.col("_deactivate").isNotNull()
    updated = cm.withColumns(
        {
            "slump_mm": F.coalesce(F.col("_slump_mm"), F.col("slump_mm")),
            "max_water_l": F.coalesce(F.col("_water_l"), F.col("max_water_l")),
            "price": F.coalesce(F.col("_price"), F.col("price")),
            "air": F.coalesce(F.col("_air"), F.col("air")),
            "sack_content": F.coalesce(F.col("_sack"), F.col("sack_content")),
            "inactive": F.col("inactive") | F.coalesce(F.col("_deactivate"), F.lit(False)),
            "status": F.when(is_upd & F.col("status").isin("InSync", "Sent"), F.lit("OutOfSync")).otherwise(F.col("status")),
        }
    ).drop("_slump_mm", "_water_l", "_price", "_air", "_sack", "_deactivate")
    # Batches share their design's name code and take its deactivation.
    design_flags = updated.filter(F.col("kind") == "mix").groupBy("tenant", "name_code").agg(F.bool_or("inactive").alias("_design_inactive"))
    updated = updated.join(design_flags, ["tenant", "name_code"], "left").withColumn(
        "inactive",
        F.when(F.col("kind") == "batch", F.col("inactive") | F.coalesce(F.col("_design_inactive"), F.lit(False))).otherwise(F.col("inactive")),
    ).drop("_design_inactive")
    codes = assign_mix_codes(headers, catalog_mixes, catalog_plants, as_of, longer=True).select(*C.MIX_KEY, "code", "name_code")
    fresh = matched.filter(F.col("mix_id").isNull()).join(codes, C.MIX_KEY)
    plant = C.plant_by_code(catalog_plants).select("tenant", F.col("_code_key").alias("_pk"), "plant_id")
    fresh = fresh.join(plant, ["tenant", "_pk"])
    inserted = new_ids(fresh, catalog_mixes, "mix_id", ["code"]).select(
        "mix_id", "tenant", "code", "name_code", F.col("mix_code").alias("name"), "plant_id", F.lit("mix").alias("kind"),
        F.coalesce(F.col("_air"), F.lit(DEFAULT_AIR)).alias("air"), F.col("_slump_mm").alias("slump_mm"),
        F.col("_water_l").alias("max_water_l"), F.col("_sack").alias("sack_content"), F.col("_price").alias("price"),
        (F.col("_inactive") | F.lit(deactivate_new)).alias("inactive"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("int").alias("test_count"),
    )
    return updated.select(*catalog_mixes.columns).unionByName(inserted.select(*catalog_mixes.columns))


def new_ids(rows: DataFrame, existing: DataFrame, id_col: str, order: list[str]) -> DataFrame:
    """Adds ``id_col``: ids after the current maximum, numbered per tenant and offset by earlier tenants.

    The per-tenant count table is small (one row per tenant), so the offsets come from a
    window over it and the current maximum joins it on a constant key; the numbering
    inside a tenant covers its new rows only.
    """
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("_base")).withColumn("_one", F.lit(1))
    counts = rows.groupBy("tenant").agg(F.count("*").alias("_n")).withColumn("_one", F.lit(1))
    before = Window.partitionBy("_one").orderBy("tenant").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.join(F.broadcast(base), "_one").select(
        "tenant", (F.col("_base") + F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_offset")
    )
    rank = F.row_number().over(Window.partitionBy("tenant").orderBy(*order))
    return rows.join(offsets, "tenant").withColumn(id_col, F.col("_offset") + rank).drop("_offset")


# ---------------------------------------------------------------- material load


def load_materials(
    materials: DataFrame, catalog_materials: DataFrame, catalog_plants: DataFrame, types: DataFrame, tenant_settings: DataFrame,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """New catalog material rows: select, place, normalize costs, assign codes, then build rows.

    Moisture encodes the liquid flag: percent / 100 for a liquid admixture with a moisture of
    at least 0.01 %, 1e-8 for another liquid, else 0.
    """
    placed = cut_lineage(place_materials(materials, catalog_plants, catalog_materials, tenant_settings, types))
    coded = cut_lineage(assign_material_codes(placed, catalog_materials, as_of))
    tw = types.groupBy(key("name").alias("_type_key")).agg(F.min("type_id").alias("type_id"))
    st = materials.select(
        "seq", "trade_name", "material_date", "specific_gravity", "is_liquid_admix", "moisture_pct", "cost", "cost_unit_name",
        "manufacturer_name", "batch_panel_code", "is_inactive", "batchable", key("material_type_name").alias("_type_key"),
    )
    j = coded.join(st, "seq").join(tw, "_type_key", "left").join(C.settings(tenant_settings).select("tenant", "date_format"), "tenant", "left")
    liquid = truthy("is_liquid_admix")
    moisture = F.when(liquid & (F.col("moisture_pct") >= 0.01), F.col("moisture_pct") / 100).when(liquid, F.lit(LIQUID_WITHOUT_MOISTURE)).otherwise(F.lit(0.0))
    cost = U.cost_per_ton(F.col("cost"), F.col("cost_unit_name"), F.col("specific_gravity"))
    date = F.coalesce(F.try_to_timestamp(clean("material_date"), F.coalesce(F.col("date_format"), F.lit("MM/dd/yyyy"))), F.lit(as_of).cast("timestamp"))
    rows = new_ids(j, catalog_materials, "material_id", ["code"])
    return rows.select(
        "material_id", "tenant", "code", "plant_id", "item_code", clean("trade_name").alias("trade_name"), "family_id",
        F.coalesce(F.col("type_id"), F.col("family_id")).cast("long").alias("type_id"), date.alias("material_date"),
        F.col("specific_gravity").alias("sg"), cost.alias("cost"), moisture.alias("moisture"),
        clean("manufacturer_name").alias("manufacturer"), clean("batch_panel_code").alias("panel_code"),
        truthy("is_inactive").alias("inactive"), F.coalesce(F.col("batchable"), F.lit(True)).alias("allowed_in_recipes"),
        F.lit(None).cast("string").alias("status"),
        F.when(F.col("family_id").isin(3, 5), F.lit(SPECIFIC_HEAT_LIQUID)).otherwise(F.lit(SPECIFIC_HEAT_SOLID)).alias("specific_heat"),
        F.when(F.col("family_id") == 2, F.lit(CEMENT_FINENESS)).alias("fineness"),
    )


def loaded_specs(headers: DataFrame, tenant_settings: DataFrame) -> DataFrame:
    """All spec rows that a load writes for mix headers: a flowing mix gets a spread range in place of a slump range."""
    heads = with_spread(headers, tenant_settings)
    return mix_spec_rows(heads, tenant_settings).unionByName(spread_spec_rows(heads, tenant_settings))


def load_mixes(
    lines: DataFrame, catalog_mixes: DataFrame, catalog_recipes: DataFrame, catalog_materials: DataFrame,
    catalog_plants: DataFrame, tenant_settings: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
) -> dict[str, DataFrame]:
    """The whole mix load as new catalog tables plus the rejects.

    Accepted mixes (select_loadable_mixes) write headers (new codes for new designs),
    recipes in kilograms, specs, ratio limits, classes, attachments and report texts;
    sack contents are computed where none was given.
    """
    decisions = cut_lineage(select_loadable_mixes(lines, catalog_plants, catalog_materials, catalog_mixes))
    accepted = decisions.filter("accepted").select(*C.MIX_KEY)
    keyed = C.with_mix_key(lines)
    ok_lines = cut_lineage(keyed.join(accepted, C.MIX_KEY, "left_semi").drop("_pk", "_mk"))
    # A header line is its own mix's header, so the steps below take this small table in place of all lines.
    headers = cut_lineage(C.mix_headers(ok_lines))
    mixes = cut_lineage(_upserted_headers(headers, catalog_mixes, catalog_plants, tenant_settings, as_of))
    designs = catalog_mix_keys(mixes, catalog_plants).join(accepted, C.MIX_KEY, "left_semi").select(*C.MIX_KEY, "mix_id")
    rows = staged_recipe_rows(ok_lines, catalog_materials, catalog_plants, tenant_settings).join(designs, C.MIX_KEY)
    loaded = rows.select(F.col("mix_id").alias("entity_id"), F.lit("mix").alias("entity_type"), "material_id", "quantity_kg")
    replaced = designs.select(F.col("mix_id").alias("entity_id"), F.lit("mix").alias("entity_type"))
    recipes = catalog_recipes.join(replaced, ["entity_id", "entity_type"], "left_anti").select(
        "entity_id", "entity_type", "material_id", "quantity_kg"
    ).unionByName(loaded)
    recipes = cut_lineage(recipes)
    sacks = compute_sack_content(mixes, recipes, catalog_materials)
    mixes = mixes.join(sacks.withColumnRenamed("sack_content", "_sack"), "mix_id", "left").withColumn(
        "sack_content", F.coalesce(F.col("sack_content"), F.col("_sack"))
    ).drop("_sack")
    return {
        "catalog_mixes": mixes,
        "catalog_recipes": recipes,
        "mix_specs": loaded_specs(headers, tenant_settings),
        "ratio_specs": ratio_spec_rows(headers),
        "mix_classes": link_mix_classes(headers),
        "attachments": link_attachments(headers),
        "report_fields": mix_report_fields(headers, tenant_settings),
        "rejects": decisions.filter(~F.col("accepted")).select("tenant", "plant_code", "mix_code", "reason"),
    }


# Dictionary, role and staged column; within a dictionary, an earlier role decides the spelling.
MATERIAL_TERMS = (
    ("name", "item_code", "item_code"), ("name", "panel_code", "batch_panel_code"), ("name", "trade_name", "trade_name"),
    ("description", "item", "item_description"), ("description", "item_short", "item_short_description"),
    ("category", "material", "item_category_name"), ("manufacturer", "manufacturer", "manufacturer_name"),
    ("source", "source", "manufacturer_source_name"),
)
MIX_TERMS = (
    ("name", "mix_name", "mix_code"), ("description", "mix", "mix_description"), ("description", "mix_short", "mix_short_description"),
    ("category", "mix", "item_category"), ("usage", "usage", "mix_usage"), ("class", "class", "mix_class_names"),
)


def dictionary_values(materials: DataFrame, lines: DataFrame) -> DataFrame:
    """(tenant, seq, dictionary, place, role, value): every staged value that belongs in a shared dictionary.

    ``place`` orders the roles; a list of classes gives one row per class.
    """

    def values(rows: DataFrame, terms: tuple, first: int) -> DataFrame:
        each = [
            F.struct(
                F.lit(d).alias("dictionary"), F.lit(first + i).alias("place"), F.lit(role).alias("role"),
                (_split_list(F.col(c), ";") if d == "class" else F.array(F.col(c))).alias("values"),
            ) for i, (d, role, c) in enumerate(terms)
        ]
        found = rows.select("tenant", "seq", F.inline(F.array(*each)))
        return found.select("tenant", "seq", "dictionary", "place", "role", F.explode("values").alias("value"))

    return values(materials, MATERIAL_TERMS, 0).unionByName(values(lines, MIX_TERMS, len(MATERIAL_TERMS)))


def upsert_dimension(values: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Shared dictionaries (tenant, dictionary, value, roles) with the missing ones of ``values`` inserted.

    ``values`` is as ``dictionary_values`` returns it.  Blanks are skipped.  A value already in the dictionary keeps its
    spelling and gains the role; of new ones, the first spelling of the first role is kept.  One partial
    aggregation covers all dictionaries, so a value on very many lines costs one row per task.
    """
    rows = values.select("tenant", "dictionary", "value", "place", "seq", "role")
    if existing is not None:
        rows = rows.unionByName(existing.select(
            "tenant", "dictionary", "value", F.lit(-1).alias("place"), F.lit(0).cast("long").alias("seq"), F.explode_outer("roles").alias("role")
        ))
    found = rows.filter(~blank("value")).groupBy("tenant", "dictionary", key("value").alias("_vk")).agg(
        F.min_by(clean("value"), F.struct("place", "seq")).alias("value"), F.array_sort(F.collect_set(F.struct("place", "role"))).alias("_roles")
    )
    return found.select("tenant", "dictionary", "value", F.array_compact(F.array_distinct(F.col("_roles.role"))).alias("roles"))
