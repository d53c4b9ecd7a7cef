"""Recipe lines meet the catalog's materials without being shuffled."""

from __future__ import annotations

from slumpline.operators.load import lines_with_materials


def test_lines_are_not_shuffled_for_their_materials(spark):
    lines = spark.createDataFrame(
        [(1, "a", " p1", "m", "SAND"), (2, "a", "P1", "m", "none"), (3, "a", "P9", "m", "sand"), (4, "a", None, "m", None)],
        "seq long, tenant string, plant_code string, mix_code string, material_item_code string",
    )
    plants = spark.createDataFrame(
        [(7, "a", "P1", "North", "plant", None, None, 1)],
        "plant_id long, tenant string, code string, name string, kind string, yard_id long, max_batch_size double, district_id long",
    )
    materials = spark.createDataFrame(
        [(70, "a", 7, "sand", 1, 2.6, 0.0, False, True), (71, "a", 7, "sand", 1, 2.7, 0.1, False, True)],
        "material_id long, tenant string, plant_id long, item_code string, family_id long, sg double, moisture double, inactive boolean, allowed_in_recipes boolean",
    )
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = lines_with_materials(lines, materials, plants, None)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        rows = found.orderBy("seq").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert [(r.seq, r.plant_id, r.material_id, r._sg, r._family, r._liquid) for r in rows] == [
        (1, 7, 71, 2.7, 1, True), (2, 7, None, None, None, None), (3, None, None, None, None, None), (4, None, None, None, None, None)
    ]
