"""Shared dictionaries: missing values inserted once (first spelling), existing ones tagged with the role."""

from __future__ import annotations

from slumpline.operators.load import dictionary_values, upsert_dimension

VALUES = "tenant string, seq long, dictionary string, place int, role string, value string"


def _entries(df) -> dict:
    rows = df.collect()
    found = {(r.tenant, r.dictionary, r.value): sorted(r.roles) for r in rows}
    assert len(found) == len(rows)
    return found


def test_insert_missing_and_tag_existing(spark):
    terms = [("t", 3, "Pump "), ("t", 1, "pump"), ("t", 2, "Exposed"), ("t", 4, " "), ("t", 5, None), ("u", 6, "Pump")]
    values = spark.createDataFrame([(t, seq, "term", 0, "usage", v) for t, seq, v in terms], VALUES)
    dictionary = spark.createDataFrame(
        [("t", "term", "EXPOSED", ["class"]), ("t", "term", "Fibre", ["usage"]), ("t", "source", "Pump", [])],
        "tenant string, dictionary string, value string, roles array<string>",
    )
    assert _entries(upsert_dimension(values, dictionary)) == {
        ("t", "term", "EXPOSED"): ["class", "usage"],
        ("t", "term", "Fibre"): ["usage"],
        ("t", "source", "Pump"): [],
        ("t", "term", "pump"): ["usage"],
        ("u", "term", "Pump"): ["usage"],
    }
    assert _entries(upsert_dimension(values)).keys() == {("t", "term", "pump"), ("t", "term", "Exposed"), ("u", "term", "Pump")}


def test_every_dictionary_is_filled_from_staging(spark):
    materials = spark.createDataFrame(
        [("t", 1, "SAND", "P1", "River sand", "Sand", None, "Fine", "Quarry Ltd", "Pit 4")],
        "tenant string, seq long, item_code string, batch_panel_code string, trade_name string, item_description string,"
        " item_short_description string, item_category_name string, manufacturer_name string, manufacturer_source_name string",
    )
    lines = spark.createDataFrame(
        [("t", 1, "river SAND", "Slab mix", "Slab", "Floors", "Slab", "C1; C2;c1")],
        "tenant string, seq long, mix_code string, mix_description string, mix_short_description string, item_category string,"
        " mix_usage string, mix_class_names string",
    )
    assert _entries(upsert_dimension(dictionary_values(materials, lines))) == {
        ("t", "name", "SAND"): ["item_code"],
        ("t", "name", "P1"): ["panel_code"],
        ("t", "name", "River sand"): ["mix_name", "trade_name"],
        ("t", "description", "Sand"): ["item"],
        ("t", "description", "Slab mix"): ["mix"],
        ("t", "description", "Slab"): ["mix_short"],
        ("t", "category", "Fine"): ["material"],
        ("t", "category", "Floors"): ["mix"],
        ("t", "manufacturer", "Quarry Ltd"): ["manufacturer"],
        ("t", "source", "Pit 4"): ["source"],
        ("t", "usage", "Slab"): ["usage"],
        ("t", "class", "C1"): ["class"],
        ("t", "class", "C2"): ["class"],
    }
