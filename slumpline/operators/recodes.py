"""Recodes of staged rows: cells are filled, replaced or cleared by a table of rules.

A rule names one column and its new value.  It holds for the rows that match its keys, where a null key matches every row, so
one table can hold a general rule and its exceptions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from slumpline.functions.text import blank, key, key_or_null
from slumpline.operators import common as C

MATERIAL_COLUMNS = ["item_category_name", "material_type_name", "is_liquid_admix", "cost", "cost_unit_name"]
MIX_CHANGE_COLUMNS = ["mix_description", "strength_age", "strength", "slump", "air_content"]
LINE_COLUMNS = ["quantity_unit_name", *MIX_CHANGE_COLUMNS]
UNITS_WITHOUT_COST = ("EA",)  # a price per piece says nothing about the price of a mass


def _empty(df: DataFrame, column: str) -> Column:
    return blank(column) if isinstance(df.schema[column].dataType, StringType) else F.col(column).isNull()


def fill_from_lookup(df: DataFrame, rules: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``df`` with ``columns`` recoded by ``rules``; all rows and other columns stay as they are.

    ``rules`` has the ``keys`` (compared as text keys; null matches any row), ``column_name``, ``value`` as text (null clears the cell)
    and ``only_blank`` (true: cells with a value keep it).  Of the rules that apply to a cell, the one with the most keys wins, then the one
    whose first keys are set, then the greatest value.  Values that aren't of the column's type are ignored.

    Rules meet the distinct keys of the rows, not the rows, so wildcards don't multiply a large table.
    """
    own, bits = [f"_k{i}" for i in range(len(keys))], [1 << i for i in reversed(range(len(keys)))]
    keyed = df.withColumns({o: key(k) for o, k in zip(own, keys, strict=True)})
    masks = F.explode(F.array(*[F.lit(m) for m in range(1 << len(keys))]))
    asked = keyed.select(*own).distinct().withColumn("_mask", masks)
    asked = asked.select(*own, "_mask", *[F.when(F.col("_mask").bitwiseAND(b) != 0, F.col(o)).alias(f"_t{o}") for o, b in zip(own, bits, strict=True)])

    fits = [(F.col("column_name") == c) & (F.col("value").isNull() | F.col("value").try_cast(df.schema[c].dataType).isNotNull()) for c in columns]
    given = rules.where(reduce(Column.__or__, fits)).select(
        reduce(Column.__add__, [F.when(F.col(k).isNotNull(), b).otherwise(0) for k, b in zip(keys, bits, strict=True)]).alias("_mask"),
        *[key(k).alias(f"_t{o}") for o, k in zip(own, keys, strict=True)], "column_name", "value", F.coalesce("only_blank", F.lit(False)).alias("only_blank"),
    )
    met = C.join_keys_null_safe(asked, given, ["_mask", *[f"_t{o}" for o in own]], "inner")
    rank, value = F.struct(F.bit_count("_mask"), "_mask", "value"), F.struct("value")
    won = met.groupBy(*own).agg(*[
        F.max_by(value, F.when((F.col("column_name") == c) & (F.lit(blanks) | ~F.col("only_blank")), rank)).alias(f"_{'fill' if blanks else 'set'}{i}")
        for i, c in enumerate(columns) for blanks in (True, False)
    ])
    out = C.join_keys_null_safe(keyed, won, own)
    new = {}
    for i, c in enumerate(columns):
        rule = F.when(_empty(df, c), F.col(f"_fill{i}")).otherwise(F.col(f"_set{i}"))
        new[c] = F.when(rule.isNotNull(), rule["value"].cast(df.schema[c].dataType)).otherwise(F.col(c))
    return out.withColumns(new).select(*df.columns)


def _rules(found: DataFrame, keys: dict[str, str | None], values: dict[str, str], only_blank: bool = True) -> DataFrame:
    """Rules from a wide table: ``keys`` maps each key to its column (None: any), ``values`` each target to the column with its value."""
    cells = F.inline(F.array(*[F.struct(F.lit(t).alias("column_name"), F.col(v).cast("string").alias("value")) for t, v in values.items()]))
    named = [(F.lit(None).cast("string") if c is None else F.col(c)).alias(k) for k, c in keys.items()]
    return found.select(*named, F.lit(only_blank).alias("only_blank"), cells).where("value IS NOT NULL")


def _first_values(rows: DataFrame, code: str, columns: list[str]) -> DataFrame:
    """Per tenant and code, the first value of each column that isn't blank."""
    found = rows.withColumn("_code", key_or_null(F.col(code))).where("_code IS NOT NULL")
    return found.groupBy("tenant", "_code").agg(*[F.min_by(c, F.when(~blank(c), F.col("seq"))).alias(c) for c in columns])


def recoded_materials(materials: DataFrame) -> DataFrame:
    """Staged materials with blank categories and admixture types filled, and costs per piece cleared.

    A blank category is that of the first row with the same item code.  An admixture without a type or liquid flag takes them from the
    first row with its code, else from its category if all admixtures of the category agree.
    """
    by_item = _rules(_first_values(materials, "item_code", ["item_category_name"]), {"tenant": "tenant", "item_code": "_code"}, {"item_category_name": "item_category_name"})
    filled = fill_from_lookup(materials, by_item, ["tenant", "item_code"], ["item_category_name"])

    admixtures = filled.where(key("family_material_type_name") == C.FAMILY_NAMES[3].lower())
    types = {c: c for c in ("material_type_name", "is_liquid_admix")}
    keys = ["tenant", "family_material_type_name", "item_code", "item_category_name"]
    family = F.lit(C.FAMILY_NAMES[3])
    of_item = _first_values(admixtures, "item_code", list(types)).withColumn("_family", family)
    same = [F.when(F.min(key_or_null(F.col(c))) == F.max(key_or_null(F.col(c))), F.min_by(c, F.when(~blank(c), F.col("seq")))).alias(c) for c in types]
    of_category = admixtures.withColumn("_category", key_or_null(F.col("item_category_name"))).where("_category IS NOT NULL")
    of_category = of_category.groupBy("tenant", "_category").agg(*same).withColumn("_family", family)
    rules = _rules(of_item, dict(zip(keys, ("tenant", "_family", "_code", None), strict=True)), types).unionByName(
        _rules(of_category, dict(zip(keys, ("tenant", "_family", None, "_category"), strict=True)), types)
    )
    typed = fill_from_lookup(filled, rules, keys, list(types))

    cleared = materials.sparkSession.createDataFrame(
        [(unit, column, None, False) for unit in UNITS_WITHOUT_COST for column in ("cost", "cost_unit_name")],
        "cost_unit_name string, column_name string, value string, only_blank boolean",
    )
    return fill_from_lookup(typed, cleared, ["cost_unit_name"], ["cost", "cost_unit_name"])


def recoded_lines(lines: DataFrame, changes: DataFrame | None = None) -> DataFrame:
    """Mix lines with missing units filled from the first line of the same item, and with a customer's changes to mixes.

    ``changes`` has tenant, plant_code (null: every plant), mix_code and ``MIX_CHANGE_COLUMNS``, null where nothing changes.
    """
    unit = {"quantity_unit_name": "quantity_unit_name"}
    units = _rules(_first_values(lines, "material_item_code", list(unit)), {"tenant": "tenant", "material_item_code": "_code"}, unit)
    filled = fill_from_lookup(lines, units, ["tenant", "material_item_code"], list(unit))
    if changes is None:
        return filled
    keys = ["tenant", "plant_code", "mix_code"]
    # A change without a mix code would otherwise hold for every mix.
    rules = _rules(changes.where(~blank("mix_code")), {k: k for k in keys}, {c: c for c in MIX_CHANGE_COLUMNS}, only_blank=False)
    return fill_from_lookup(filled, rules, keys, MIX_CHANGE_COLUMNS)


def changed_cells(name: str, before: DataFrame, recode, columns: list[str]) -> DataFrame:
    """(table_name, seq, column_name, old, new) for every cell of ``columns`` that ``recode`` changes."""
    after = recode(before.withColumns({f"_old_{c}": F.col(c) for c in columns}))
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"_old_{c}").cast("string").alias("old"), F.col(c).cast("string").alias("new")) for c in columns]
    changed = F.filter(F.array(*cells), lambda s: ~s["old"].eqNullSafe(s["new"]))
    return after.select(F.lit(name).alias("table_name"), "seq", F.inline(changed))
