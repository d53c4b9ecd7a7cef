"""Staged properties and costs taken over by the catalog materials that a load meets."""

from __future__ import annotations

from slumpline.operators.load import refreshed_materials

STAGED = (
    "seq long, tenant string, plant_name string, item_code string, trade_name string, material_type_name string, specific_gravity double,"
    " cost double, cost_unit_name string, manufacturer_name string, batch_panel_code string"
)
CATALOG = (
    "material_id long, tenant string, plant_id long, item_code string, trade_name string, family_id long, type_id long, sg double,"
    " cost double, manufacturer string, panel_code string, status string"
)
PLANTS = "plant_id long, tenant string, code string, name string, kind string, yard_id long, max_batch_size double, district_id long"


def test_changed_items_are_updated_and_marked(spark):
    plants = spark.createDataFrame(
        [(1, "t", "01", "North", "plant", 2, None, 1), (2, "t", "Y01", "North Yard", "yard", None, None, 1), (3, "t", "02", "South", "plant", None, None, 1)],
        PLANTS,
    )
    types = spark.createDataFrame([(1, None, "Aggregate", True), (6, 1, "Sand", True)], "type_id long, parent_id long, name string, standard_active boolean")
    catalog = spark.createDataFrame(
        [
            (10, "t", 2, "S1", "Old sand", 1, 6, 2.6, 5.0, None, None, "InSync"),  # at the yard of North
            (11, "t", 3, "s1 ", "Sand", 1, 6, 2.6, 5.0, None, None, "Sent"),  # same item, not staged at South
            (12, "t", 1, "W1", "Water", 5, 5, 1.0, 1.0, None, None, "InSync"),  # staged without a change
        ],
        CATALOG,
    )
    staged = spark.createDataFrame(
        [
            (2, "t", "north yard", "S1", "Later sand", "Sand", 2.7, 9.0, None, None, None),
            (1, "t", "North", "S1", "New sand", "Sand", 2.65, None, None, "Quarry Ltd", None),
            (3, "t", "North", "W1", "Water", None, 0.5, None, None, None, None),
        ],
        STAGED,
    )
    got = {r.material_id: r for r in refreshed_materials(staged, catalog, plants, types).collect()}
    assert len(got) == 3
    assert (got[10].trade_name, got[10].sg, got[10].manufacturer, got[10].status) == ("New sand", 2.65, "Quarry Ltd", "OutOfSync")
    assert (got[11].trade_name, got[11].sg, got[11].status) == ("Sand", 2.6, "OutOfSync")
    assert tuple(got[12]) == tuple(catalog.filter("material_id = 12").first())
