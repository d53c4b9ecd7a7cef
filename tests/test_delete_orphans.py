"""Orphans of the catalog, checked on built rows with odd spellings, nulls, chains and cycles."""

from __future__ import annotations

from slumpline.operators.maintenance import delete_orphans, unreachable

ITEMS = "tenant string, item_code string, kind string, description string, short_description string"
SPECS = "tenant string, plant_code string, mix_code string, age double, measure int, min_value double, max_value double"


def _removed(spark, items=(), specs=(), terms=()):
    materials = spark.createDataFrame(
        [("t", " cem-1", "Cement", None, None), ("t", "SAND", "Sand", "Quarry", None)],
        "tenant string, item_code string, trade_name string, manufacturer string, panel_code string",
    )
    mixes = spark.createDataFrame([("t", "m-100"), ("t", None)], "tenant string, name string")
    keys = spark.createDataFrame([("t", "01", "m-100")], "tenant string, _pk string, _mk string")
    out = delete_orphans(
        spark.createDataFrame(list(items), ITEMS), spark.createDataFrame(list(specs), SPECS), materials, mixes, keys,
        spark.createDataFrame(list(terms), "tenant string, value string"),
    )
    return {tuple(r) for r in out.collect()}


def test_items_no_material_or_mix_uses_are_orphans(spark):
    codes = [("t", "CEM-1", "material"), ("t", "sand ", "material"), ("t", "M-100", "mix"), ("t", "GONE", "material"), ("u", "CEM-1", "material"), ("t", None, "material")]
    # Codes compare trimmed and case-insensitive within a tenant; another tenant's use does not count.
    assert _removed(spark, items=[(*c, None, None) for c in codes]) == {("item", "t", "gone"), ("item", "u", "cem-1"), ("item", "t", "")}


def test_untyped_measurements_go_and_then_empty_data_points(spark):
    specs = [
        ("t", "01", "M-100", 28.0, 22, 4000.0, None), ("t", "01", "M-100", 28.0, None, 1.0, 2.0), ("t", "01", "M-100", 7.0, None, 1.0, None),
        ("t", "01", "M-100", None, 10, None, None), ("t", "02", "M-100", 28.0, 22, 1.0, 1.0),
    ]
    assert _removed(spark, specs=specs) == {
        ("measurement", "t", "01/m-100/28.0/untyped"), ("measurement", "t", "01/m-100/7.0/untyped"), ("data point", "t", "01/m-100/7.0"),
        ("measurement", "t", "01/m-100/any/10"), ("data point", "t", "01/m-100/any"), ("measurement", "t", "02/m-100/28.0/22"), ("data point", "t", "02/m-100/28.0"),
    }


def test_texts_of_orphans_are_orphans(spark):
    items = [("t", "CEM-1", "material", "Grey cement", None), ("t", "GONE", "material", "Old dust", "grey cement")]
    terms = [("t", "Grey Cement"), ("t", "Old dust"), ("t", "QUARRY"), ("t", "nowhere"), ("u", "Quarry")]
    assert _removed(spark, items=items, terms=terms) == {("item", "t", "gone"), ("text", "t", "old dust"), ("text", "t", "nowhere"), ("text", "u", "quarry")}


def test_use_is_passed_on_over_chains_but_not_inside_cycles(spark):
    """a0 is in use and leads to a1, a2 ... a6; b0 to b2 only need each other."""
    records = [("x", "t", f"a{i}", i == 0) for i in range(7)] + [("x", "t", f"b{i}", False) for i in range(3)] + [("x", None, "a0", True), ("y", "t", "a1", False)]
    uses = [("x", "t", f"a{i}", "x", f"a{i + 1}") for i in range(6)] + [("x", "t", f"b{i}", "x", f"b{(i + 1) % 3}") for i in range(3)]
    out = unreachable(
        spark.createDataFrame(records, "kind string, tenant string, key string, root boolean"),
        spark.createDataFrame(uses, "kind string, tenant string, key string, used_kind string, used_key string"),
    )
    assert {tuple(r) for r in out.collect()} == {("x", "t", "b0"), ("x", "t", "b1"), ("x", "t", "b2"), ("y", "t", "a1")}
