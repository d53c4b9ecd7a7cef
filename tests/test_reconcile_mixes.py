"""Mix headers, specs, ratios and texts after a load, on built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from slumpline.operators import load as LD
from slumpline.operators import reconcile as RC
from slumpline.sources.tables import Tables

HEADER = {
    "strength_age": 28.0, "strength": 4000.0, "min_air_content": 4.0, "max_air_content": 7.0, "air_content": 5.5, "slump": 4.0, "min_slump": 3.0, "max_slump": 5.0,
    "aggregate_size": 0.75, "min_wc_ratio": 0.3, "max_wc_ratio": 0.45, "maximum_water": 30.0, "mix_description": "Footing", "mix_short_description": "FTG",
}


@pytest.fixture
def staged(spark, small_dir):
    """One US mix that the catalog has, with a header made up for the test, the catalog's tables and what a load makes of them."""
    t = Tables(spark, small_dir)
    us = t.tenant_settings.where("unit_system = 'US'").select("tenant")
    plant = t.catalog_plants.where("kind = 'plant'").select("tenant", "plant_id", F.col("code").alias("_plant"))
    mix = t.catalog_mixes.where("kind = 'mix' AND name IS NOT NULL").join(us, "tenant", "left_semi").join(plant, ["tenant", "plant_id"]).orderBy("mix_id").first()

    def lines(**changed):
        values = {"seq": 1, "tenant": mix.tenant, "plant_code": mix["_plant"], "mix_code": f" {mix['name'].lower()} ", **HEADER, **changed}
        return t.mix_lines.sparkSession.range(1).select(*[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in t.mix_lines.schema.fields])

    def tables(rows):
        return LD.loaded_specs(rows, t.tenant_settings), LD.ratio_spec_rows(rows), LD.sync_item_master(t.staged_materials.limit(0), rows, t.tenant_settings)

    def differences(rows, specs, ratios, items):
        found = RC.reconcile_mix_specs(rows, specs, ratios, items, t.catalog_mixes, t.catalog_plants, t.tenant_settings).collect()
        assert all(r.mix_id == mix.mix_id for r in found)
        return {r.field: (r.staged_value, r.catalog_value) for r in found}

    return t, lines, tables, differences


def test_every_field_is_compared(staged):
    _, lines, tables, differences = staged
    loaded = tables(lines())
    assert differences(lines(), *loaded) == {}
    changes = {
        "strength": ({"strength": 4500.0}, {"min_strength_28d"}), "age": ({"strength_age": 7.0}, {"min_age", "max_age", "min_strength_7d", "min_strength_28d"}),
        "air": ({"max_air_content": 8.0}, {"max_air"}), "slump": ({"min_slump": None}, {"min_slump"}), "size": ({"aggregate_size": 1.0}, {"min_aggregate_size", "max_aggregate_size"}),
        "ratio": ({"max_wc_ratio": 0.45001}, {"max_wc_ratio"}), "text": ({"mix_description": "Wall", "mix_short_description": "W"}, {"description", "short_description"}),
        "spread": ({"slump": 22.0, "min_slump": 20.0, "max_slump": 24.0}, {"min_slump", "max_slump", "min_spread", "max_spread"}),
    }
    for changed, fields in changes.values():
        assert set(differences(lines(**changed), *loaded)) == fields


def test_units_are_compared_by_their_size(staged):
    _, lines, tables, differences = staged
    specs, ratios, items = tables(lines())
    metric = specs.withColumn("_f", F.when(F.col("unit") == 6, LD.MPA_PER_PSI).when(F.col("unit") == 9, LD.MM_PER_INCH).otherwise(1.0)).select(
        "tenant", "plant_code", "mix_code", "measure", "age", (F.col("min_value") * F.col("_f")).alias("min_value"), (F.col("max_value") * F.col("_f")).alias("max_value"),
        F.when(F.col("unit") == 6, 5).when(F.col("unit") == 9, 8).otherwise(F.col("unit")).alias("unit"),
    )
    assert differences(lines(), metric, ratios, items) == {}


def test_a_flowing_mix_loads_a_spread_and_no_slump(staged):
    t, lines, tables, _ = staged
    flowing = lines(slump=22.0, min_slump=20.0, max_slump=24.0, mix_code="NEW-FLOW")
    specs = {r.measure: (r.min_value, r.max_value, r.unit) for r in tables(flowing)[0].collect()}
    assert specs[LD.SPREAD_MEASURE] == (20.0, 24.0, 9) and 28 not in specs
    headers = LD.upsert_mix_headers(flowing, t.catalog_mixes, t.catalog_plants, t.tenant_settings).where("name = 'NEW-FLOW'").collect()
    assert [r.slump_mm for r in headers] == [None]
