"""Counts per tenant of staged rows, findings and accepted mixes."""

from __future__ import annotations

import pytest

from slumpline.plans.checks import tenant_readiness
from tests.shuffles import shuffled_columns

PLANT = "plant_id long, tenant string, code string, name string, kind string, yard_id long, max_batch_size double, district_id long"
MATERIAL = (
    "material_id long, tenant string, plant_id long, item_code string, family_id long, sg double, moisture double, inactive boolean, "
    "allowed_in_recipes boolean"
)
STAGED = (
    "seq long, tenant string, plant_name string, trade_name string, item_code string, material_date string, family_material_type_name string, "
    "material_type_name string, specific_gravity double, cost double, cost_unit_name string, batching_order_number string"
)
LINE = (
    "seq long, tenant string, plant_code string, mix_code string, material_item_code string, material_item_description string, quantity double, "
    "quantity_unit_name string"
)


@pytest.fixture
def tables(spark, tmp_path):
    def save(name, rows, columns):
        spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / f"{name}.parquet"))

    save("tenant_settings", [("a", "US", False, False, None)], "tenant string, unit_system string, use_yards boolean, item_master boolean, date_format string")
    save("material_types", [(2, None, "Cement", True)], "type_id long, parent_id long, name string, standard_active boolean")
    save("catalog_plants", [(7, "a", "P1", "North", "plant", None, None, 1)], PLANT)
    save("catalog_materials", [(70, "a", 7, "cem", 2, 3.0, 0.0, False, True)], MATERIAL)
    save("catalog_mixes", [(1, "a", 7, "m1", "mix", False)], "mix_id long, tenant string, plant_id long, name string, kind string, inactive boolean")
    good = ("North", "Cement I", "cem", None, "Cement", "Cement", 3.0, 1.0, None, None)
    save("staged_materials", [(1, "a", *good), (2, "c", None, None, None, None, None, None, None, None, None, None)], STAGED)
    save("mix_lines", [
        (1, "a", "P1", "m1", "cem", None, 1.0, "LB"), (2, "a", "P1", "m2", "cem", None, 1.0, "LB"), (3, "a", "p1", "M2", "CEM", None, 1.0, "LB"),
        (4, "a", "P1", None, "cem", None, None, "LB"), (5, "a", "P1", "m3", "sand", None, 1.0, "LB"),
        (6, "a", "P1", "m4", "cem", None, -1.0, "LB"), (6, "a", "P1", "m5", "cem", None, 1.0, "LB"),  # a number used twice
        (7, "b", "P1", "m1", None, None, 1.0, None), (8, "b", None, None, "cem", None, 1.0, "LB"),
    ], LINE)
    return str(tmp_path)


def test_null_codes_repeated_numbers_and_tenants_without_accepted_mixes(spark, tables):
    found = sorted(map(tuple, tenant_readiness(spark, tables).collect()))
    assert found == [("a", 1, 7, 0, 5, 1, 8, 5), ("b", 0, 2, 0, 2, 1, 2, 0), ("c", 1, 0, 5, 0, 0, 0, 0)]


def test_mixes_are_decided_once(spark, tables):
    moved = shuffled_columns(tenant_readiness(spark, tables))
    assert len([columns for columns in moved if {"_mk", "min"} <= columns]) == 1
