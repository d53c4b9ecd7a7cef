"""Cost per cubic metre of catalog mixes, on small made-up recipes."""

from __future__ import annotations

import pytest

from slumpline.operators.load import recalculate_mix_costs
from slumpline.sources.tables import Tables


def test_costs_before_and_after(spark, small_dir):
    t = Tables(spark, small_dir)
    materials = spark.createDataFrame([(1, 2.0, 10.0), (2, 1.0, 100.0), (3, None, 5.0), (4, 1.0, None)], "material_id long, sg double, cost double")
    known = t.catalog_materials.drop("material_id", "sg", "cost").limit(1).crossJoin(materials)
    mixes = spark.createDataFrame([(1, "mix", 2.0), (2, "mix", 95.0), (3, "batch", None), (4, "mix", 0.0), (5, "mix", 0.0)], "mix_id long, kind string, air double")
    recipes = spark.createDataFrame(
        [(1, "mix", 1, 1000.0), (1, "mix", 1, 1000.0), (1, "mix", 2, 500.0), (1, "mix", 2, 0.0), (1, "batch", 2, 9.0),
         (2, "mix", 2, 1000.0), (3, "batch", 3, 10.0), (4, "mix", 4, 1000.0)],
        "entity_id long, entity_type string, material_id long, quantity_kg double",
    )
    none = t.staged_materials.limit(0)
    rows = {r.mix_id: r for r in recalculate_mix_costs(none, known, t.catalog_plants, mixes, recipes).collect()}
    assert set(rows) == {1, 2, 3, 4}
    volume = 1.5 / 0.98
    assert (rows[1].weight_kg, rows[1].volume_m3) == pytest.approx((2500, volume))
    assert (rows[1].unit_weight, rows[1].old_cost, rows[1].new_cost) == pytest.approx((2500 / volume, 70 / volume, 70 / volume))
    assert rows[2].volume_m3 == pytest.approx(1 / 0.985)
    assert rows[3].weight_kg == 10 and rows[3].volume_m3 is None and rows[3].old_cost is None
    assert rows[4].volume_m3 == 1 and rows[4].old_cost is None
