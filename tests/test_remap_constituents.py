"""Recipe lines naming a material category get the plant's first item of that category."""

from __future__ import annotations

from slumpline.operators import mixes as MX


def test_category_names_map_to_first_item_at_the_plant(spark):
    plants = spark.createDataFrame(
        [("t", 1, "01", "North", "plant", None), ("t", 2, "02", "South", "plant", None)],
        "tenant string, plant_id long, code string, name string, kind string, yard_id long",
    ).selectExpr("*", "CAST(NULL AS string) AS description", "CAST(1 AS long) AS district_id", "CAST(NULL AS double) AS max_batch_size")
    materials = spark.createDataFrame(
        [
            (10, "t", "North", "CEM-2", "Cement"),
            (11, "t", "north ", "CEM-1", "cement"),
            (12, "t", "South", "CEM-9", "Cement"),
            (13, "t", "North", "Cement", "Other"),
        ],
        "seq long, tenant string, plant_name string, item_code string, item_category_name string",
    )
    lines = spark.createDataFrame(
        [
            (1, "t", "01", "M1", "CEMENT "),  # North stages an item coded "Cement": an item code, unchanged
            (2, "t", "02", "M2", "Cement"),   # at South it maps to that plant's item
            (3, "t", "01", "M1", "CEM-1"),    # already an item code: unchanged
            (4, "t", "01", "M1", ""),         # blank: unchanged
            (5, "t", "09", "M9", "Cement"),   # unknown plant: unchanged
        ],
        "seq long, tenant string, plant_code string, mix_code string, material_item_code string",
    )
    out = {r.seq: (r.old_code, r.new_code) for r in MX.remap_constituents(lines, materials, plants).collect()}
    assert out == {2: ("Cement", "CEM-9")}


def test_category_without_matching_item_code_is_remapped(spark):
    plants = spark.createDataFrame(
        [("t", 1, "01", "North", "plant", None)], "tenant string, plant_id long, code string, name string, kind string, yard_id long"
    ).selectExpr("*", "CAST(NULL AS string) AS description", "CAST(1 AS long) AS district_id", "CAST(NULL AS double) AS max_batch_size")
    materials = spark.createDataFrame(
        [(10, "t", "North", "CEM-2", "Cement"), (11, "t", "north ", "CEM-1", "cement")],
        "seq long, tenant string, plant_name string, item_code string, item_category_name string",
    )
    lines = spark.createDataFrame([(1, "t", "01", "M1", "CEMENT ")], "seq long, tenant string, plant_code string, mix_code string, material_item_code string")
    out = {r.seq: (r.old_code, r.new_code) for r in MX.remap_constituents(lines, materials, plants).collect()}
    assert out == {1: ("CEMENT ", "CEM-2")}
