"""Staged recipe quantities against the catalog's recipes."""

from __future__ import annotations

import pytest

from slumpline.operators.reconcile import reconcile_quantities
from tests.shuffles import shuffled_columns

LINE = "seq long, tenant string, plant_code string, mix_code string, material_item_code string, quantity double, quantity_unit_name string"


@pytest.fixture
def reconciled(spark):
    def table(rows, columns):
        return spark.createDataFrame(rows, columns)

    plants = table(
        [(7, "a", "P1", "North", "plant", None, None, 1)],
        "plant_id long, tenant string, code string, name string, kind string, yard_id long, max_batch_size double, district_id long",
    )
    materials = table(
        [(70, "a", 7, "cem", 2, 3.0, 0.0, False, True), (71, "a", 7, "admix", 3, 1.0, 0.1, False, True)],
        "material_id long, tenant string, plant_id long, item_code string, family_id long, sg double, moisture double, inactive boolean, allowed_in_recipes boolean",
    )
    mixes = table([(1, "a", 7, "m1", "mix", False), (2, "a", 7, "", "mix", False)], "mix_id long, tenant string, plant_id long, name string, kind string, inactive boolean")
    recipes = table([(1, "mix", 70, 60.0), (1, "mix", 70, 40.0), (1, "batch", 71, 9.0)], "entity_id long, entity_type string, material_id long, quantity_kg double")
    settings = table([("a", "SI", False, False, None)], "tenant string, unit_system string, use_yards boolean, item_master boolean, date_format string")
    return lambda rows, **how: reconcile_quantities(table(rows, LINE), mixes, recipes, materials, plants, settings, **how)


def test_null_codes_doses_and_repeated_numbers(reconciled):
    rows = [
        (1, "a", " p1", "M1 ", "cem", 60.0, "KG"), (2, "a", "P1", "m1", "CEM", 40.0, "kg"), (3, "a", "P1", "m1", "admix", 5.0, "ml/100kg"),
        (4, "a", "P1", None, "cem", 10.0, "KG"), (5, "a", "P1", None, "admix", 1.0, "ml/100kg"),  # no code is not the code ""
        (6, "a", "P1", "", "cem", 10.0, "KG"), (7, "a", "P1", "m2", "admix", 1.0, "ml/100kg"),  # no binder, so the dose has no weight
        (8, "a", "P1", "m2", "none", 1.0, "KG"), (9, "a", "P1", "m2", "cem", 1.0, "scoops"), (10, "a", None, "m1", "cem", 1.0, "KG"),
        (11, "a", "P1", "m3", "cem", 1.0, "KG"), (11, "a", "P1", "m3", "cem", 1.0, "KG"),
    ]
    found = sorted(map(tuple, reconciled(rows, show_matches=True).collect()), key=str)
    assert found == sorted([
        ("a", " p1", "M1 ", 70, "match", 100.0, 100.0), ("a", "P1", "m1", 71, "missing_line", 5.0, None),
        ("a", "P1", None, 70, "missing_mix", 10.0, None), ("a", "P1", None, 71, "missing_mix", 1.0, None),
        ("a", "P1", "", 70, "missing_line", 10.0, None),
        ("a", "P1", "m3", 70, "missing_mix", 2.0, None), ("a", "P1", "m3", 70, "missing_mix", 2.0, None),
    ], key=str)
    assert reconciled([]).collect() == []


def test_quantities_are_not_shuffled_again_for_the_catalog_mix(spark, reconciled):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        moved = shuffled_columns(reconciled([(1, "a", "P1", "m1", "cem", 60.0, "KG")]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert any("staged_quantity" in columns for columns in moved)
    assert not any({"_mk", "staged_quantity"} <= columns for columns in moved)
