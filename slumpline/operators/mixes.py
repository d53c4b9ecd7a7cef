"""Cleaning and enrichment of staged mix lines.

``mix_lines`` holds one row per recipe line with the mix header repeated on
every line.  Per-line rules are column expressions (no shuffle).  Per-mix
rules read the header (lowest-seq line) through a ``min(seq)`` aggregate.
Fill-down runs as a blocked prefix scan over line numbers so that no task ever
holds a whole tenant: each seq block is scanned on its own and a small per-block
table carries the last coded line across block boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slumpline.functions.text import PLAIN_NUMBER, blank, clean, key, key_or_null, truthy
from slumpline.operators import common as C
from slumpline.session import cut_lineage

# Header columns of a mix line: everything from mix_code to attachment_file_names except plant_code.
HEADER_COLUMNS = (
    "mix_code", "mix_description", "mix_short_description", "item_category", "strength_age", "strength",
    "air_content", "min_air_content", "max_air_content", "slump", "min_slump", "max_slump", "dispatch_slump_range",
    "aggregate_size", "max_load_size", "maximum_water", "sack_content", "price", "price_unit_name", "mix_inactive",
    "min_wc_ratio", "max_wc_ratio", "min_wcm_ratio", "max_wcm_ratio", "mix_class_names", "mix_usage",
    "attachment_file_names",
)
# Rows per block of the fill-down scan; bounds the rows one task sorts.
FILL_BLOCK = 1 << 12

US_STRENGTHS = tuple(range(1000, 9501, 500))
SLUMP_CAP_US = 12.0
SLUMP_CAP_SI = 305.0
SPREAD_CAP_US = 12.0
SPREAD_CAP_SI = 304.8
SLUMP_MARGIN_US = 2.0
SLUMP_MARGIN_SI = 30.0
AIR_MARGIN = 1.5
MM_PER_INCH = 25.4
PSI_PER_MPA = 145.037743897283


# ---------------------------------------------------------------- fill down


def fill_down_headers(lines: DataFrame, block: int = FILL_BLOCK) -> DataFrame:
    """Lines with a blank mix code take every header column from the nearest earlier coded line.

    Returns all lines with the header columns filled and ``filled`` telling which changed.
    The nearest coded line is found from line numbers alone, so coded lines pass through as
    they are and only blank ones are joined with a header.
    """
    coded = ~blank(F.col("mix_code"))
    sources = header_sources(lines.select("tenant", "seq", F.when(coded, F.col("seq")).alias("_coded")), block)
    used = sources.select("tenant", F.col("_source").alias("seq")).distinct()
    # The narrow side is hashed, so the lines are neither sorted nor held.
    headers = lines.filter(coded).join(used.hint("shuffle_hash"), ["tenant", "seq"], "left_semi").groupBy(
        "tenant", F.col("seq").alias("_source")
    ).agg(*[F.first(c).alias(f"_h_{c}") for c in HEADER_COLUMNS])
    blanks = lines.filter(~coded).join(sources.hint("shuffle_hash"), ["tenant", "seq"], "left").join(headers, ["tenant", "_source"], "left")
    filled = F.col("_source").isNotNull()
    taken = [F.when(filled, F.col(f"_h_{c}")).otherwise(F.col(c)).alias(c) if c in HEADER_COLUMNS else F.col(c) for c in lines.columns]
    return lines.filter(coded).withColumn("filled", F.lit(False)).unionByName(blanks.select(*taken, filled.alias("filled")))


def header_sources(numbers: DataFrame, block: int) -> DataFrame:
    """(tenant, seq, _source): for each blank line with an earlier coded one, the ``seq`` of the nearest.

    ``numbers`` has tenant, seq and ``_coded``, which is ``seq`` for a coded line and null for a blank one.
    Lines are cut into seq blocks of at most ``block`` rows, each with its own window.  A table of
    one row per block that has lines supplies the coded line carried in from earlier blocks.
    """
    rows = numbers.withColumn("_block", F.floor(F.col("seq") / F.lit(block)))
    earlier = Window.partitionBy("tenant").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("tenant", "_block").agg(F.max("_coded").alias("_last")).select(
        "tenant", "_block", F.max("_last").over(earlier).alias("_carry")
    )
    within = Window.partitionBy("tenant", "_block").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = rows.withColumn("_near", F.max("_coded").over(within)).filter(F.col("_coded").isNull())
    found = near.join(carried, ["tenant", "_block"]).withColumn("_source", F.coalesce("_near", "_carry"))
    return found.filter(F.col("_source").isNotNull()).groupBy("tenant", "seq").agg(F.max("_source").alias("_source"))


# ---------------------------------------------------------------- sentinels


def _round0(c: Column) -> Column:
    return F.round(c, 0)


def null_sentinels(lines: DataFrame) -> DataFrame:
    """Placeholder header values to null: empty ranges, non-positive sizes, negative price, strength 0 or 1."""
    def empty_range(lo: str, hi: str) -> Column:
        lo_c, hi_c = F.col(lo), F.col(hi)
        both_null = lo_c.isNull() & hi_c.isNull()
        both_low = (_round0(lo_c) <= 0) & (_round0(hi_c) <= 0)
        return F.coalesce(both_null | both_low, F.lit(False))

    air_empty = empty_range("min_air_content", "max_air_content")
    slump_empty = empty_range("min_slump", "max_slump")
    bad_strength = F.coalesce(F.col("strength").isin(0.0, 1.0), F.lit(False))
    return lines.withColumns(
        {
            "min_air_content": F.when(~air_empty, F.col("min_air_content")),
            "max_air_content": F.when(~air_empty, F.col("max_air_content")),
            "min_slump": F.when(~slump_empty, F.col("min_slump")),
            "max_slump": F.when(~slump_empty, F.col("max_slump")),
            "slump": F.when(~(F.col("slump") <= 0), F.col("slump")),
            "max_load_size": F.when(~(F.col("max_load_size") <= 0), F.col("max_load_size")),
            "sack_content": F.when(~(F.col("sack_content") <= 0), F.col("sack_content")),
            "price": F.when(~(F.col("price") < 0), F.col("price")),
            "strength": F.when(~bad_strength, F.col("strength")),
            "strength_age": F.when(~bad_strength, F.col("strength_age")),
        }
    )


# ---------------------------------------------------------------- strength


def _numeric(text: Column) -> Column:
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def _before(text: Column, token: str, width: int) -> Column:
    """The trimmed text before the first ``token`` when it is a number of ``width`` characters."""
    pos = F.instr(text, token)
    head = F.trim(F.substring_index(text, token, 1))
    return F.when((pos > 0) & (F.length(head) == width), _numeric(head))


def us_strength_from_text(desc: Column, short: Column, category: Column) -> Column:
    """Smallest standard psi value named in any field without a trailing 0 after it."""
    fields = [F.lower(F.coalesce(c, F.lit(""))) for c in (desc, short, category)]
    candidates = []
    for v in US_STRENGTHS:
        s = str(v)
        hit = None
        for f in fields:
            t = (F.instr(f, s) > 0) & (F.instr(f, s + "0") == 0)
            hit = t if hit is None else (hit | t)
        candidates.append(F.when(hit, F.lit(float(v))))
    return F.least(*candidates)


def infer_strength(lines: DataFrame, tenant_settings: DataFrame, clear_low: bool = False) -> DataFrame:
    """Null strengths filled from descriptions by unit system; ages follow the strength."""
    j = C.with_settings(lines, tenant_settings)
    desc = F.lower(F.col("mix_description"))
    short = F.lower(F.col("mix_short_description"))
    listed = us_strength_from_text(F.col("mix_description"), F.col("mix_short_description"), F.col("item_category"))
    us_prefix = F.coalesce(_before(desc, " ", 4), _before(desc, "psi", 4))
    mpa_pos = F.instr(desc, "mpa")
    inner = F.substring(desc, mpa_pos - 2, 2)
    inner_ok = (mpa_pos - 3 >= 2) & (F.substring(desc, mpa_pos - 3, 1) == " ") & (_numeric(inner) > 0)
    si_value = F.coalesce(_before(short, "mpa", 2), _before(desc, "mpa", 2), F.when((mpa_pos > 0) & inner_ok, _numeric(inner)))
    is_us = F.coalesce(F.col("is_us"), F.lit(True))
    missing = F.col("strength").isNull()
    strength = F.when(~missing, F.col("strength")).when(is_us, F.coalesce(listed, us_prefix)).otherwise(si_value)
    age = F.when(missing & is_us & listed.isNotNull(), F.lit(28.0)).otherwise(F.col("strength_age"))
    if clear_low:
        low = strength < 49.0
        strength = F.when(~F.coalesce(low, F.lit(False)), strength)
    # Both from the incoming values: the age rule tests the strength before it is filled.
    out = j.withColumns({"strength": strength, "strength_age": age})
    out = out.withColumn(
        "strength_age",
        F.when(F.col("strength").isNull(), F.lit(None).cast("double"))
        .when(F.col("strength_age").isNull(), F.lit(28.0))
        .otherwise(F.col("strength_age")),
    )
    return out.drop("is_us", "use_yards", "item_master", "date_format")


# ---------------------------------------------------------------- ranges


def derive_ranges(lines: DataFrame, tenant_settings: DataFrame) -> DataFrame:
    """Air and slump ranges cleaned and filled around the design value, by unit system."""
    j = C.with_settings(lines, tenant_settings)
    is_us = F.coalesce(F.col("is_us"), F.lit(True))
    air = F.when((F.col("air_content") >= 0) & (F.col("air_content") <= 90), F.col("air_content"))
    amin = F.when((F.col("min_air_content") >= 0) & (F.col("min_air_content") <= 100), F.col("min_air_content"))
    amax = F.when((F.col("max_air_content") >= 0) & (F.col("max_air_content") <= 100), F.col("max_air_content"))
    slump = F.when(~(F.col("slump") < 0), F.col("slump"))
    smin = F.when(~(F.col("min_slump") < 0), F.col("min_slump"))
    smax = F.when(~(F.col("max_slump") < 0), F.col("max_slump"))
    j = j.withColumns({"air_content": air, "min_air_content": amin, "max_air_content": amax, "slump": slump, "min_slump": smin, "max_slump": smax})
    zero_air = F.coalesce((F.col("min_air_content") == 0) & (F.col("max_air_content") == 0), F.lit(False))
    zero_slump = F.coalesce((F.col("min_slump") == 0) & (F.col("max_slump") == 0), F.lit(False))
    j = j.withColumns(
        {
            "min_air_content": F.when(~zero_air, F.col("min_air_content")),
            "max_air_content": F.when(~zero_air, F.col("max_air_content")),
            "min_slump": F.when(~zero_slump, F.col("min_slump")),
            "max_slump": F.when(~zero_slump, F.col("max_slump")),
        }
    )
    air_fill = F.col("min_air_content").isNull() & F.col("max_air_content").isNull() & F.col("air_content").isNotNull()
    margin = F.when(is_us, F.lit(SLUMP_MARGIN_US)).otherwise(F.lit(SLUMP_MARGIN_SI))
    slump_fill = F.col("min_slump").isNull() & F.col("max_slump").isNull() & F.col("slump").isNotNull()
    j = j.withColumns(
        {
            "min_air_content": F.when(air_fill, F.col("air_content") - AIR_MARGIN).otherwise(F.col("min_air_content")),
            "max_air_content": F.when(air_fill, F.col("air_content") + AIR_MARGIN).otherwise(F.col("max_air_content")),
            "min_slump": F.when(slump_fill, F.col("slump") - margin).otherwise(F.col("min_slump")),
            "max_slump": F.when(slump_fill, F.col("slump") + margin).otherwise(F.col("max_slump")),
        }
    )
    cap = F.when(is_us, F.lit(SLUMP_CAP_US)).otherwise(F.lit(SLUMP_CAP_SI))
    j = j.withColumns(
        {
            "min_air_content": F.when(F.col("min_air_content") <= 0.01, F.lit(0.0)).otherwise(F.col("min_air_content")),
            "max_air_content": F.when(F.col("max_air_content") >= 99.9, F.lit(100.0)).otherwise(F.col("max_air_content")),
            "min_slump": F.when(F.col("min_slump") <= 0.01, F.lit(0.0)).otherwise(F.col("min_slump")),
            "max_slump": F.when(
                (F.col("max_slump") >= cap - 0.1) & F.coalesce(F.col("slump") <= cap, F.lit(False)), cap
            ).otherwise(F.col("max_slump")),
        }
    )
    return j.drop("is_us", "use_yards", "item_master", "date_format")


def dispatch_slump_label(lines: DataFrame) -> DataFrame:
    """A label such as 4+-2 where none is given and the design slump is at least 0.1."""
    s, lo, hi = F.col("slump"), F.col("min_slump"), F.col("max_slump")

    def whole(c: Column) -> Column:
        return F.round(c, 0).cast("long").cast("string")

    below = F.concat(whole(s), F.lit("+-"), whole(s - lo))
    above = F.concat(whole(s), F.lit("+-"), whole(hi - s))
    label = F.when((lo >= 0.1) & (lo <= s), below).when(hi >= s, above)
    fill = blank(F.col("dispatch_slump_range")) & (s >= 0.1)
    return lines.withColumn(
        "dispatch_slump_range", F.when(F.coalesce(fill, F.lit(False)) & label.isNotNull(), label).otherwise(F.col("dispatch_slump_range"))
    )


# ---------------------------------------------------------------- recipe lines


def dedupe_flags(lines: DataFrame) -> DataFrame:
    """Adds ``kept_all`` and ``kept_zero_only`` (first line per mix and item code)."""
    keyed = C.with_mix_key(lines).withColumn("_ik", key_or_null(F.col("material_item_code")))
    group = [*C.MIX_KEY, "_ik"]
    firsts = keyed.filter(F.col("_ik").isNotNull()).groupBy(*group).agg(
        F.min("seq").alias("_first"),
        F.min(F.when(F.col("quantity") == 0, F.col("seq"))).alias("_first_zero"),
    )
    j = C.join_keys_null_safe(keyed, firsts, group, "left")
    kept_all = F.col("_ik").isNull() | (F.col("seq") == F.col("_first"))
    zero = F.coalesce(F.col("quantity") == 0, F.lit(False))
    kept_zero = F.col("_ik").isNull() | ~zero | (F.col("seq") == F.col("_first_zero"))
    return j.withColumn("kept_all", kept_all).withColumn("kept_zero_only", kept_zero).drop("_ik", "_first", "_first_zero", "_pk", "_mk")


def dedupe_recipe_lines(lines: DataFrame, zero_only: bool = False) -> DataFrame:
    """The first line per mix and item code (of lines with quantity 0 only, if ``zero_only``) and all lines without an item.

    Repeated lines are found by their keys, so whole lines are never sorted.
    """
    rows = lines.filter(F.col("quantity") == 0) if zero_only else lines
    group = [*C.MIX_KEY, "_ik"]
    keyed = C.with_mix_key(rows).withColumn("_ik", key_or_null(F.col("material_item_code"))).filter(F.col("_ik").isNotNull()).select(*group, "seq")
    repeated = keyed.groupBy(*group).agg(F.min("seq").alias("_first"), F.max("seq").alias("_last")).filter(F.col("_first") < F.col("_last")).drop("_last")
    later = C.join_keys_null_safe(keyed, repeated, group, "inner").filter(F.col("seq") > F.col("_first")).select("seq")
    return lines.join(later, "seq", "left_anti")


def convert_spec_units(lines: DataFrame, tenant_settings: DataFrame) -> DataFrame:
    """SI lines with slumps in inches (4 places) and strength in psi (2 places)."""
    si = lines.join(tenant_settings.filter(F.upper("unit_system") == "SI").select("tenant"), "tenant", "left_semi")

    def pos(c: str) -> Column:
        return F.when(F.col(c) > 0, F.col(c))

    return si.withColumns(
        {
            "slump": F.round(pos("slump") / MM_PER_INCH, 4),
            "min_slump": F.round(pos("min_slump") / MM_PER_INCH, 4),
            "max_slump": F.round(pos("max_slump") / MM_PER_INCH, 4),
            "strength": F.round(pos("strength") * PSI_PER_MPA, 2),
        }
    )


def catalog_mix_keys(catalog_mixes: DataFrame, catalog_plants: DataFrame) -> DataFrame:
    """Catalog designs (kind mix) keyed by (tenant, plant code key, name key), lowest mix_id."""
    pl = C.plants(catalog_plants).select(F.col("plant_id").alias("_pid"), F.col("_code_key").alias("_pk"))
    mixes = catalog_mixes.filter(F.col("kind") == "mix").join(pl, F.col("plant_id") == F.col("_pid"))
    return mixes.groupBy("tenant", "_pk", key("name").alias("_mk")).agg(
        F.min("mix_id").alias("mix_id"),
        F.min_by("inactive", F.col("mix_id")).alias("catalog_inactive"),
    )


def drop_name_collisions(lines: DataFrame, materials: DataFrame, catalog_materials: DataFrame) -> DataFrame:
    """(tenant, mix_code) of mixes whose code is also a material name, with the three flags."""
    keyed = lines.withColumn("_mk", key_or_null(F.col("mix_code")))
    codes = keyed.filter(F.col("_mk").isNotNull()).groupBy("tenant", "_mk").agg(F.min_by("mix_code", F.col("seq")).alias("mix_code"))
    cons = lines.select("tenant", key_or_null(F.col("material_item_code")).alias("_mk")).dropna().distinct().withColumn("as_constituent", F.lit(True))
    staged = materials.select("tenant", key_or_null(F.col("item_code")).alias("_mk")).dropna().distinct().withColumn("as_staged_item", F.lit(True))
    cat = catalog_materials.select("tenant", key_or_null(F.col("trade_name")).alias("_mk")).dropna().distinct().withColumn("as_catalog_name", F.lit(True))
    j = codes.join(cons, ["tenant", "_mk"], "left").join(staged, ["tenant", "_mk"], "left").join(cat, ["tenant", "_mk"], "left")
    flags = {c: F.coalesce(F.col(c), F.lit(False)) for c in ("as_constituent", "as_staged_item", "as_catalog_name")}
    out = j.withColumns(flags)
    return out.filter(F.col("as_constituent") | F.col("as_staged_item") | F.col("as_catalog_name")).select(
        "tenant", "mix_code", "as_constituent", "as_staged_item", "as_catalog_name"
    )


def drop_new_inactive(lines: DataFrame, catalog_mixes: DataFrame, catalog_plants: DataFrame) -> DataFrame:
    """(tenant, plant_code, mix_code) of inactive staged mixes the catalog does not have."""
    heads = C.mix_headers(lines).filter(truthy("mix_inactive"))
    cat = catalog_mix_keys(catalog_mixes, catalog_plants)
    return heads.join(cat, C.MIX_KEY, "left_anti").select("tenant", "plant_code", "mix_code")


def recipe_only_for_existing(lines: DataFrame, catalog_mixes: DataFrame, catalog_plants: DataFrame) -> DataFrame:
    """Lines of mixes already in the catalog with header fields (and dose, sort) cleared; adds ``existing``."""
    keyed = C.with_mix_key(lines)
    cat = catalog_mix_keys(catalog_mixes, catalog_plants).select(*C.MIX_KEY, F.lit(True).alias("existing"))
    j = keyed.join(cat, C.MIX_KEY, "left").withColumn("existing", F.coalesce(F.col("existing"), F.lit(False)))
    cleared = [c for c in HEADER_COLUMNS if c not in ("mix_code", "mix_inactive")] + ["dosage_quantity", "sort_number"]
    return j.withColumns({c: F.when(~F.col("existing"), F.col(c)) for c in cleared}).drop("_pk", "_mk")


def remap_constituents(lines: DataFrame, materials: DataFrame, catalog_plants: DataFrame) -> DataFrame:
    """(seq, old_code, new_code) for lines naming a staged category instead of an item code at their plant."""
    sites = C.plants(catalog_plants).select("tenant", "plant_id", "_name_key", "_code_key")
    line_site = lines.withColumn("_pk", key("plant_code")).join(
        sites.select("tenant", F.col("_code_key").alias("_pk"), F.col("plant_id").alias("_site")), ["tenant", "_pk"]
    ).withColumn("_ik", key_or_null(F.col("material_item_code")))
    staged = materials.withColumn("_plant_key", key("plant_name")).join(
        sites.select("tenant", F.col("_name_key").alias("_plant_key"), F.col("plant_id").alias("_site")), ["tenant", "_plant_key"]
    )
    items = staged.select("tenant", "_site", key_or_null(F.col("item_code")).alias("_ik")).dropna().distinct()
    cats = staged.filter(~blank(F.col("item_category_name"))).groupBy(
        "tenant", "_site", key("item_category_name").alias("_ik")
    ).agg(F.min_by("item_code", F.col("seq")).alias("new_code"))
    unmatched = line_site.filter(F.col("_ik").isNotNull()).join(items, ["tenant", "_site", "_ik"], "left_anti")
    return unmatched.join(cats, ["tenant", "_site", "_ik"]).select(
        "seq", F.col("material_item_code").alias("old_code"), "new_code"
    )


def apply_remaps(lines: DataFrame, materials: DataFrame, catalog_plants: DataFrame) -> DataFrame:
    remaps = remap_constituents(lines, materials, catalog_plants).select("seq", "new_code")
    return lines.join(remaps, "seq", "left").withColumn(
        "material_item_code", F.coalesce(F.col("new_code"), F.col("material_item_code"))
    ).drop("new_code")


SLUMPS = {"slump": "spread", "min_slump": "min_spread", "max_slump": "max_spread"}


def with_spread(headers: DataFrame, tenant_settings: DataFrame) -> DataFrame:
    """Mix headers with ``spread``, ``min_spread`` and ``max_spread``: a flowing mix has its slump values there, and none as slump.

    A mix flows when any of its slump values exceeds 12 in (304.8 mm).
    """
    heads = C.with_settings(headers, tenant_settings)
    cap = F.when(F.coalesce(F.col("is_us"), F.lit(True)), F.lit(SPREAD_CAP_US)).otherwise(F.lit(SPREAD_CAP_SI))
    over = F.coalesce((F.col("slump") > cap) | (F.col("min_slump") > cap) | (F.col("max_slump") > cap), F.lit(False))
    moved = {spread: F.when(over, F.col(slump)) for slump, spread in SLUMPS.items()} | {slump: F.when(~over, F.col(slump)) for slump in SLUMPS}
    return heads.withColumns(moved).select(*headers.columns, *SLUMPS.values())


def slump_to_spread(lines: DataFrame, tenant_settings: DataFrame) -> DataFrame:
    """Per mix: slump values moved to spread columns when any exceeds 12 in (304.8 mm)."""
    return with_spread(C.mix_headers(lines), tenant_settings).select("tenant", "plant_code", "mix_code", *SLUMPS, *SLUMPS.values())


def clean_mix_lines(lines: DataFrame, materials: DataFrame, tenant_settings: DataFrame, catalog_plants: DataFrame) -> DataFrame:
    """The whole mix cleaning stage, returning line-shaped rows.

    Fill down headers, null placeholders, infer strengths, derive ranges, write
    dispatch labels, keep the first line per mix and item, then remap category
    names to item codes.
    """
    filled = cut_lineage(fill_down_headers(lines).drop("filled"))
    step = null_sentinels(filled)
    step = infer_strength(step, tenant_settings)
    step = derive_ranges(step, tenant_settings)
    step = dispatch_slump_label(step)
    step = cut_lineage(dedupe_recipe_lines(step))
    return apply_remaps(step, materials, catalog_plants)
