"""Wide mix sheets and material sheets to import rows, plus cell corrections.

All work is column expressions over ``sheet_rows`` (one row per sheet row,
cells as ``array<string>``).  Header positions are resolved once per file on a
small per-file table and joined back, slots are unpivoted with one
``inline(filter(array(struct...)))`` (no shuffle), and plant replication is a
``posexplode`` of a literal plant list.  The only shuffles are the per-file
header join, the lookup join and the per-tenant routing aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slumpline.functions.text import LEADING_NUMBER, cell_blank, cell_trim
from slumpline.sources import sheets as S

# Plants every converted row is copied to, in output order.
DEFAULT_PLANTS = ("01", "02", "03", "05", "06")

# Constituent slots of the wide mix sheet: (prefix, count, family).
SLOT_GROUPS = (("Agg", 6, "Aggregate"), ("Cem", 4, "Cement"), ("Adm", 8, "Admixture"))
# Import unit per constituent family.
FAMILY_UNITS = {"Aggregate": "kg/m^3", "Cement": "kg/m^3", "Admixture": "mL/100kg CM", "Water": "L"}
WATER_SLOT = 19
WATER_ID = "WATER"
WATER_NAME = "Water"
MIX_HEADER_COLUMNS = ("MixId", "Name", "ExternalId", "AirFactor", "Slump", "WaterTarget")

# Material sheet families as the material converter names them.
FAMILY_ADMIX = "Admixture & Fiber"
FAMILY_AGGREGATE = "Aggregate"
FAMILY_CEMENT = "Cement"
FAMILY_DEFAULT = "Material"

# Header keywords that decide a material file's family when no row names it.
HEADER_FAMILY_RULES = (
    (("admix", "fiber"), FAMILY_ADMIX),
    (("aggregate", "sand", "stone"), FAMILY_AGGREGATE),
    (("cement", "slag"), FAMILY_CEMENT),
)
# File-name keywords that route an uploaded material file to a family slot, tested in order.
FILE_ROUTES = ((("admix", "fiber"), "Admixture"), (("agg",), "Aggregate"), (("cem",), "Cement"))
ROUTE_ORDER = ("Admixture", "Aggregate", "Cement")

STRENGTH_PREFIX = r"^([0-9]+\.?[0-9]*)"
SLUMP_QUOTED = r"'([0-9]+)'mm"
SLUMP_WORD = r"(?i)slump\s+([0-9]+)mm"


def slots() -> list[tuple[int, str, str]]:
    """(slot number, family, column prefix) for the 18 constituent slots, in sheet order."""
    out = []
    n = 0
    for prefix, count, family in SLOT_GROUPS:
        for i in range(1, count + 1):
            n += 1
            out.append((n, family, f"{prefix}{i}"))
    return out


def slot_columns() -> list[str]:
    cols = []
    for _, _, p in slots():
        cols += [f"{p}Id", f"{p}Name", f"{p}Target"]
    return cols


def distinct_rows(sheet_rows: DataFrame) -> DataFrame:
    """One row per (tenant, source_file, row_num); repeated keys are identical copies."""
    return sheet_rows.dropDuplicates(S.ROW_KEY)


def mix_sheet(sheet_rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Data rows of each tenant's mix sheet with its named cells bound and trimmed."""
    names = list(MIX_HEADER_COLUMNS) + slot_columns() + list(extra or [])
    rows = distinct_rows(sheet_rows)
    bound = S.bind(rows, S.mix_sheet_files(rows), names)
    return bound.select(*S.ROW_KEY, *[cell_trim(F.col(n)).alias(n) for n in names])


def _number_start(c: Column, pattern: str = LEADING_NUMBER) -> Column:
    found = F.regexp_extract(c, pattern, 1)
    return F.when(found != F.lit(""), found.try_cast("double"))


def _numeric_zero(c: Column) -> Column:
    return F.coalesce(c.try_cast("double") == F.lit(0.0), F.lit(False))


def filter_batchable_mixes(sheet_rows: DataFrame) -> DataFrame:
    """Mix-sheet rows whose WaterTarget starts with a number above zero."""
    rows = mix_sheet(sheet_rows)
    water = _number_start(F.col("WaterTarget"))
    return rows.select(*S.ROW_KEY, F.col("MixId").alias("mix_id"), water.alias("water_target")).filter(
        F.col("water_target") > 0
    )


def mix_sheet_problems(sheet_rows: DataFrame) -> DataFrame:
    """Tenants whose mix conversion fails: no file with MixId and Name, or no batchable row.

    One row per failing tenant with the reason; a tenant with no sheets at all is not listed.
    """
    rows = distinct_rows(sheet_rows)
    tenants = rows.select("tenant").distinct()
    mix_files = S.mix_sheet_files(rows).select("tenant").distinct()
    survivors = filter_batchable_mixes(rows).select("tenant").distinct()
    no_file = tenants.join(mix_files, "tenant", "left_anti").withColumn("reason", F.lit("no_mix_sheet"))
    no_rows = mix_files.join(survivors, "tenant", "left_anti").withColumn("reason", F.lit("no_batchable_mix"))
    return no_file.unionByName(no_rows)


def mix_attributes(name: Column, slump: Column) -> tuple[Column, Column]:
    """Design strength from the text that starts the mix name, slump from the slump cell."""
    strength = _number_start(name, STRENGTH_PREFIX)
    slump_value = F.coalesce(
        _number_start(slump, SLUMP_QUOTED), _number_start(slump, SLUMP_WORD), _number_start(slump, LEADING_NUMBER)
    )
    return strength, slump_value


def extract_mix_attributes(sheet_rows: DataFrame) -> DataFrame:
    rows = mix_sheet(sheet_rows)
    strength, slump = mix_attributes(F.col("Name"), F.col("Slump"))
    return rows.select(*S.ROW_KEY, strength.alias("strength"), slump.alias("slump"))


def _constituent_array() -> Column:
    """Every slot plus water as structs with a keep flag, in slot order."""
    items = []
    for n, family, p in slots():
        ident, name, target = F.col(f"{p}Id"), F.col(f"{p}Name"), F.col(f"{p}Target")
        keep = ~cell_blank(ident) & ~cell_blank(target) & ~_numeric_zero(target)
        items.append(
            F.struct(
                F.lit(n).alias("slot"),
                F.lit(family).alias("family"),
                ident.alias("item_id"),
                name.alias("item_name"),
                target.alias("target"),
                F.lit(FAMILY_UNITS[family]).alias("unit"),
                keep.alias("keep"),
            )
        )
    water = F.col("WaterTarget")
    items.append(
        F.struct(
            F.lit(WATER_SLOT).alias("slot"),
            F.lit("Water").alias("family"),
            F.lit(WATER_ID).alias("item_id"),
            F.lit(WATER_NAME).alias("item_name"),
            water.alias("target"),
            F.lit(FAMILY_UNITS["Water"]).alias("unit"),
            (~cell_blank(water) & ~_numeric_zero(water)).alias("keep"),
        )
    )
    return F.filter(F.array(*items), lambda s: s["keep"])


def unpivot_rows(rows: DataFrame, keep_columns: list[str]) -> DataFrame:
    """One row per kept constituent of each bound mix row (no shuffle)."""
    exploded = rows.select(*keep_columns, F.inline(_constituent_array()))
    return exploded.drop("keep")


def unpivot_constituents(sheet_rows: DataFrame) -> DataFrame:
    rows = mix_sheet(sheet_rows)
    out = unpivot_rows(rows, S.ROW_KEY)
    return out.select(*S.ROW_KEY, "slot", "family", "item_id", "item_name", "target", "unit")


def material_lookup(sheet_rows: DataFrame, type_header: str | None = None, type_contains: str = "Material Type") -> DataFrame:
    """Per tenant, material type name -> production item code from the lookup file.

    The type column is the header cell equal to ``type_header`` when given, else the first
    header cell containing ``type_contains``; the code column is the first containing
    ``Production Item Code``.  Rows with either cell blank are ignored; for a repeated
    type the lowest row_num wins (a partial aggregate, so a hot type does not skew).
    """
    rows = distinct_rows(sheet_rows)
    files = S.lookup_files(rows)
    type_pos = S.position_of(type_header) if type_header else F.coalesce(S.position_containing(type_contains), F.lit(0))
    positioned = files.select(
        *S.FILE_KEY,
        type_pos.alias("_type_pos"),
        F.coalesce(S.position_containing("Production Item Code"), F.lit(0)).alias("_code_pos"),
    ).filter((F.col("_type_pos") > 0) & (F.col("_code_pos") > 0))
    data = rows.filter(F.col("row_num") >= 1).join(positioned, S.FILE_KEY)
    pairs = data.select(
        "tenant",
        "row_num",
        cell_trim(S.cell_at(F.col("_type_pos"))).alias("material_type"),
        cell_trim(S.cell_at(F.col("_code_pos"))).alias("code"),
    ).filter((F.col("material_type") != "") & (F.col("code") != ""))
    return pairs.groupBy("tenant", "material_type").agg(
        F.min_by("code", F.struct("row_num")).alias("production_code")
    )


def map_item_codes(constituents: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds item_code and mapped: the lookup's code for the trimmed name (case kept), else the raw id."""
    keyed = constituents.withColumn("_name_key", cell_trim(F.col("item_name")))
    lk = lookup.select(
        F.col("tenant").alias("_lk_tenant"), F.col("material_type").alias("_lk_name"), "production_code"
    )
    joined = keyed.join(
        lk, (keyed["tenant"] == lk["_lk_tenant"]) & (keyed["_name_key"] == lk["_lk_name"]), "left"
    )
    return joined.withColumn("mapped", F.col("production_code").isNotNull()).withColumn(
        "item_code", F.coalesce(F.col("production_code"), F.col("item_id"))
    ).drop("_name_key", "_lk_tenant", "_lk_name", "production_code")


def lookup_item_codes(sheet_rows: DataFrame) -> DataFrame:
    """Each constituent's production item code via the first lookup column containing 'Material Type'."""
    cons = unpivot_constituents(sheet_rows)
    mapped = map_item_codes(cons, material_lookup(sheet_rows))
    return mapped.select(*S.ROW_KEY, "slot", "item_code", "mapped")


def plant_array(plants) -> Column:
    return F.array(*[F.lit(p) for p in plants])


def convert_mix_sheets(sheet_rows: DataFrame, plants=DEFAULT_PLANTS) -> DataFrame:
    """Mix-import rows: one per plant, batchable mix row and kept constituent.

    Filter first (WaterTarget above 0), unpivot, map item codes through the tenant's
    lookup (column ``Material Type (Required)``), then replicate to the plant list.
    """
    rows = mix_sheet(sheet_rows)
    water = _number_start(F.col("WaterTarget"))
    batchable = rows.filter(water > 0)
    strength, slump = mix_attributes(F.col("Name"), F.col("Slump"))
    air = F.when(~cell_blank(F.col("AirFactor")) & ~_numeric_zero(F.col("AirFactor")), F.col("AirFactor"))
    headers = batchable.select(
        *S.ROW_KEY,
        F.col("MixId").alias("mix_name"),
        F.col("Name").alias("description"),
        F.col("ExternalId").alias("item_category"),
        F.lit(28).alias("strength_age"),
        strength.alias("strength"),
        air.alias("air"),
        slump.alias("slump"),
        F.col("WaterTarget").alias("max_water"),
        *[F.col(c) for c in slot_columns()],
        F.col("WaterTarget"),
    )
    keep = [*S.ROW_KEY, "mix_name", "description", "item_category", "strength_age", "strength", "air", "slump", "max_water"]
    cons = unpivot_rows(headers, keep)
    lookup = material_lookup(sheet_rows, type_header="Material Type (Required)")
    mapped = map_item_codes(cons, lookup)
    out = mapped.select(
        *keep,
        "slot",
        "item_code",
        F.col("item_name").alias("item_description"),
        F.col("target").alias("quantity"),
        F.col("unit").alias("unit_name"),
        F.posexplode(plant_array(plants)).alias("_plant_pos", "plant_code"),
    )
    return out.select(
        "tenant", "source_file", "row_num", "plant_code", F.col("slot").cast("int").alias("slot"), "mix_name",
        "description", "item_category", F.col("strength_age").cast("int").alias("strength_age"), "strength", "air",
        "slump", "max_water", "item_code", "item_description", "quantity", "unit_name",
    )


# ---------------------------------------------------------------- material sheets


def material_file_headers(sheet_rows: DataFrame) -> DataFrame:
    """Per-file header table of every material file (not the mix sheet, not the lookup)."""
    return S.material_files(distinct_rows(sheet_rows))


def _header_family(header_trim: Column) -> Column:
    text = F.lower(F.array_join(header_trim, " "))
    expr = None
    for words, family in HEADER_FAMILY_RULES:
        test = None
        for w in words:
            t = F.instr(text, w) > 0
            test = t if test is None else (test | t)
        expr = F.when(test, F.lit(family)) if expr is None else expr.when(test, F.lit(family))
    return expr.otherwise(F.lit(FAMILY_DEFAULT))


def infer_family(sheet_rows: DataFrame) -> DataFrame:
    """One family per material file: row 1's Type/MaterialType/Family cell, else header keywords."""
    rows = distinct_rows(sheet_rows)
    files = material_file_headers(rows)
    names = ["Type", "MaterialType", "Family"]
    first = S.bind(rows.filter(F.col("row_num") == 1), files, {f"t{i}": n for i, n in enumerate(names)}).select(
        *S.FILE_KEY, F.coalesce(*[F.when(~cell_blank(F.col(f"t{i}")), cell_trim(F.col(f"t{i}"))) for i in range(len(names))]).alias("_row_family")
    )
    joined = files.join(first, S.FILE_KEY, "left")
    row_family = F.col("_row_family")
    return joined.select(
        *S.FILE_KEY,
        F.coalesce(row_family, _header_family(F.col("header_trim"))).alias("family"),
        F.when(row_family.isNotNull(), F.lit("row"))
        .when(_header_family(F.col("header_trim")) != F.lit(FAMILY_DEFAULT), F.lit("header"))
        .otherwise(F.lit("default"))
        .alias("source"),
    )


def replicate_rows(rows: DataFrame, plants=DEFAULT_PLANTS) -> DataFrame:
    """Copies every row once per plant, adding plant_code and its 1-based plant_order."""
    return rows.select("*", F.posexplode(plant_array(plants)).alias("_pos", "plant_code")).withColumn(
        "plant_order", (F.col("_pos") + 1).cast("int")
    ).drop("_pos")


def material_data_rows(sheet_rows: DataFrame) -> DataFrame:
    """Data rows of material files, rows whose cells are all blank left out."""
    rows = distinct_rows(sheet_rows)
    files = material_file_headers(rows).select(*S.FILE_KEY)
    data = rows.filter(F.col("row_num") >= 1).join(files, S.FILE_KEY, "left_semi")
    any_cell = F.exists(F.col("cells"), lambda c: ~cell_blank(c))
    return data.filter(any_cell)


def replicate_to_plants(sheet_rows: DataFrame, plants=DEFAULT_PLANTS) -> DataFrame:
    out = replicate_rows(material_data_rows(sheet_rows), plants)
    return out.select(*S.ROW_KEY, "plant_code", "plant_order", "cells")


def route_material_files(sheet_rows: DataFrame) -> DataFrame:
    """Family slot per material file by file name; unmatched files fill free slots in name order.

    Matching is a column expression; filling free slots needs the tenant's ordered list of
    unmatched files, which is one small array per tenant (one entry per uploaded file).
    """
    files = material_file_headers(sheet_rows).select(*S.FILE_KEY)
    name = F.lower(F.col("source_file"))
    match = None
    for words, family in FILE_ROUTES:
        test = None
        for w in words:
            t = F.instr(name, w) > 0
            test = t if test is None else (test | t)
        match = F.when(test, F.lit(family)) if match is None else match.when(test, F.lit(family))
    matched = files.withColumn("_match", match)
    per_tenant = matched.groupBy("tenant").agg(
        F.array_distinct(F.collect_list("_match")).alias("_held"),
        F.array_sort(F.collect_list(F.when(F.col("_match").isNull(), F.col("source_file")))).alias("_free_files"),
    )
    free_slots = F.filter(F.array(*[F.lit(f) for f in ROUTE_ORDER]), lambda s: ~F.array_contains(F.col("_held"), s))
    per_tenant = per_tenant.select("tenant", "_free_files", free_slots.alias("_free_slots"))
    joined = matched.join(per_tenant, "tenant")
    rank = F.array_position(F.col("_free_files"), F.col("source_file"))
    family = F.coalesce(F.col("_match"), F.try_element_at(F.col("_free_slots"), rank.cast("int")))
    return joined.select(*S.FILE_KEY, family.alias("family"), family.isNotNull().alias("routed"))


def convert_material_sheets(sheet_rows: DataFrame, plants=DEFAULT_PLANTS) -> DataFrame:
    """Material-import rows: one per plant and named material row, family from its file."""
    rows = distinct_rows(sheet_rows)
    files = material_file_headers(rows)
    names = {
        "id_1": "Id", "id_2": "ID", "id_3": "id", "name_1": "Name", "name_2": "name",
        "sg_1": "SpecificGravity", "sg_2": "Specific Gravity",
    }
    bound = S.bind(rows, files, names)
    fam = infer_family(rows).select(*S.FILE_KEY, "family")
    name = F.coalesce(
        F.when(~cell_blank(F.col("name_1")), cell_trim(F.col("name_1"))),
        F.when(~cell_blank(F.col("name_2")), cell_trim(F.col("name_2"))),
    )
    first_cell = F.coalesce(F.try_element_at(F.col("cells"), F.lit(1)), F.lit(""))
    code = F.coalesce(
        *[F.when(~cell_blank(F.col(n)), cell_trim(F.col(n))) for n in ("id_1", "id_2", "id_3")], cell_trim(first_cell)
    )
    sg_text = F.when(~cell_blank(F.col("sg_1")), F.col("sg_1")).otherwise(F.col("sg_2"))
    sg_num = cell_trim(sg_text).try_cast("double")
    sg = F.when(sg_num.isNull() | (sg_num == 0), F.lit(1.0)).otherwise(sg_num)
    named = bound.select(*S.ROW_KEY, name.alias("_name"), code.alias("item_code"), sg.alias("sg")).filter(
        F.col("_name").isNotNull()
    )
    with_family = named.join(fam, S.FILE_KEY)
    liquid = F.when(F.col("family") == FAMILY_ADMIX, F.lit("Yes")).otherwise(F.lit("No"))
    out = with_family.select(
        *S.ROW_KEY,
        F.col("_name").alias("trade_name"),
        "family",
        F.col("_name").alias("material_type"),
        "sg",
        liquid.alias("is_liquid"),
        "item_code",
        F.col("_name").alias("description"),
        F.substring(F.col("_name"), 1, 10).alias("short_description"),
    )
    out = replicate_rows(out, plants)
    return out.select(
        *S.ROW_KEY, "plant_code", "trade_name", "family", "material_type", "sg", "is_liquid", "item_code",
        "description", "short_description",
    )


# ---------------------------------------------------------------- corrections


def parse_air_ranges(sheet_rows: DataFrame) -> DataFrame:
    """Air text `a-b` gives (a, mean, b); a single x gives (max(0, x-1.5), x, min(100, x+1.5))."""
    rows = mix_sheet(sheet_rows)
    text = F.regexp_replace(F.col("AirFactor"), r"[%\s]", "")
    num = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"
    is_range = text.rlike(rf"^{num}-{num}$")
    lo = F.regexp_extract(text, rf"^({num})-({num})$", 1).try_cast("double")
    hi = F.regexp_extract(text, rf"^({num})-({num})$", 2).try_cast("double")
    single = F.when(text.rlike(rf"^{num}$"), text.try_cast("double"))
    air_min = F.when(is_range, lo).when(single.isNotNull(), F.greatest(F.lit(0.0), single - 1.5))
    air_max = F.when(is_range, hi).when(single.isNotNull(), F.least(F.lit(100.0), single + 1.5))
    design = F.when(is_range, (lo + hi) / 2).otherwise(single)
    return rows.select(
        *S.ROW_KEY,
        F.when(single.isNotNull() | is_range, air_min).alias("air_min"),
        design.alias("air_design"),
        F.when(single.isNotNull() | is_range, air_max).alias("air_max"),
    )


def winning_patches(sheet_rows: DataFrame, cell_patches: DataFrame) -> DataFrame:
    """Per target cell (row key, 1-based header position) the latest edit, ties to the highest patch_id."""
    rows = distinct_rows(sheet_rows)
    hdr = S.headers(rows).select(*S.FILE_KEY, "header_trim")
    pos = F.array_position(F.col("header_trim"), cell_trim(F.col("column_name"))).cast("int")
    targeted = (
        cell_patches.filter(F.col("row_num") >= 1)
        .join(hdr, S.FILE_KEY)
        .withColumn("_pos", pos)
        .filter(F.col("_pos") > 0)
        .join(rows.select(*S.ROW_KEY), S.ROW_KEY, "left_semi")
    )
    return targeted.groupBy(*S.ROW_KEY, "_pos").agg(
        F.max_by("value", F.struct("edited_at", "patch_id")).alias("_value")
    )


def patch_cells(sheet_rows: DataFrame, cell_patches: DataFrame) -> DataFrame:
    """Every sheet row with winning corrections applied; short rows padded with empty strings."""
    rows = distinct_rows(sheet_rows)
    wins = winning_patches(rows, cell_patches)
    per_row = wins.groupBy(*S.ROW_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("_pos", "_value"))).alias("_patch"),
        F.max("_pos").alias("_max_pos"),
        F.count("*").cast("int").alias("patched_cells"),
    )
    joined = rows.join(per_row, S.ROW_KEY, "left")
    width = F.greatest(F.size("cells"), F.coalesce(F.col("_max_pos"), F.lit(0)))
    positions = F.sequence(F.lit(1), width)
    patched = F.transform(
        positions,
        lambda p: F.coalesce(
            F.try_element_at(F.col("_patch"), p),
            F.try_element_at(F.col("cells"), p),
            F.lit(""),
        ),
    )
    cells = F.when(F.col("_patch").isNull(), F.col("cells")).otherwise(
        F.when(width > 0, patched).otherwise(F.col("cells"))
    )
    return joined.select(
        *S.ROW_KEY, cells.alias("cells"), F.coalesce(F.col("patched_cells"), F.lit(0)).alias("patched_cells")
    )


def diff_summary(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changed rows and cells per file between two versions of the same sheets."""
    b = distinct_rows(before).select(*S.ROW_KEY, F.col("cells").alias("_b"))
    a = after.select(*S.ROW_KEY, F.col("cells").alias("_a"))
    joined = b.join(a, S.ROW_KEY, "full")
    width = F.greatest(F.coalesce(F.size("_b"), F.lit(0)), F.coalesce(F.size("_a"), F.lit(0)))
    diffs = F.size(
        F.filter(
            F.sequence(F.lit(1), F.greatest(width, F.lit(1))),
            lambda p: (p <= width)
            & (
                F.coalesce(F.try_element_at(F.col("_b"), p), F.lit(""))
                != F.coalesce(F.try_element_at(F.col("_a"), p), F.lit(""))
            ),
        )
    )
    per_row = joined.select(*S.FILE_KEY, diffs.alias("_cells"))
    files = b.select(*S.FILE_KEY).distinct()
    agg = per_row.groupBy(*S.FILE_KEY).agg(
        F.sum(F.when(F.col("_cells") > 0, 1).otherwise(0)).cast("long").alias("changed_rows"),
        F.sum("_cells").cast("long").alias("changed_cells"),
    )
    return files.join(agg, S.FILE_KEY, "left").select(
        *S.FILE_KEY,
        F.coalesce("changed_rows", F.lit(0)).cast("long").alias("changed_rows"),
        F.coalesce("changed_cells", F.lit(0)).cast("long").alias("changed_cells"),
    )


# ---------------------------------------------------------------- declarative edits


def apply_edits(df: DataFrame, rules: list[dict]) -> DataFrame:
    """Apply ordered edit rules to an import sheet; each rule is one DataFrame step.

    Rule forms (``op`` key): ``set`` (column, value), ``set_where`` (column, value, where:
    SQL predicate), ``append`` (column, text, optional where), ``add_column`` (column,
    value), ``drop_column`` (column), ``drop_rows`` (where), ``keep_rows`` (where).
    Values are literals; ``where`` is a Spark SQL boolean expression over the sheet's
    columns.  Reverting is keeping the input DataFrame.
    """
    out = df
    for rule in rules:
        op = rule["op"]
        if op in ("set", "add_column"):
            out = out.withColumn(rule["column"], F.lit(rule.get("value")).cast(
                out.schema[rule["column"]].dataType if rule["column"] in out.columns else T.StringType()
            ))
        elif op == "set_where":
            c = rule["column"]
            out = out.withColumn(
                c, F.when(F.coalesce(F.expr(rule["where"]), F.lit(False)), F.lit(rule.get("value")).cast(out.schema[c].dataType)).otherwise(F.col(c))
            )
        elif op == "append":
            c = rule["column"]
            cond = F.coalesce(F.expr(rule["where"]), F.lit(False)) if rule.get("where") else F.lit(True)
            out = out.withColumn(
                c, F.when(cond, F.concat(F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(rule["text"]))).otherwise(F.col(c).cast("string"))
            )
        elif op == "drop_column":
            out = out.drop(rule["column"])
        elif op == "drop_rows":
            out = out.filter(~F.coalesce(F.expr(rule["where"]), F.lit(False)))
        elif op == "keep_rows":
            out = out.filter(F.coalesce(F.expr(rule["where"]), F.lit(False)))
        else:
            raise ValueError(f"unknown edit rule {op!r}")
    return out
