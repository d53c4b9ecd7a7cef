"""Numbering of new mixes beyond the last five-digit code and four-letter name code, on rows built for the test."""

from __future__ import annotations

import pytest

from slumpline.operators import load as LD
from slumpline.operators.mixes import HEADER_COLUMNS

NUMBERS = {
    "strength_age", "strength", "air_content", "min_air_content", "max_air_content", "slump", "min_slump", "max_slump", "maximum_water", "sack_content", "price",
}
PLANT = "tenant string, plant_id long, code string, name string, kind string, yard_id long, max_batch_size double, district_id long"
MIX = (
    "mix_id long, tenant string, code string, name_code string, name string, plant_id long, kind string, air double, slump_mm double, "
    "max_water_l double, sack_content double, price double, inactive boolean, status string, test_count int"
)
SETTINGS = "tenant string, unit_system string, use_yards boolean, item_master boolean, date_format string"


def _lines(spark, codes: list[str]):
    schema = "tenant string, seq long, plant_code string, " + ", ".join(f"{c} {'double' if c in NUMBERS else 'string'}" for c in HEADER_COLUMNS)
    return spark.createDataFrame([("a", i, "1", code, *[None] * (len(HEADER_COLUMNS) - 1)) for i, code in enumerate(codes)], schema)


def test_a_load_goes_on_with_longer_codes(spark):
    plants = spark.createDataFrame([("a", 1, "1", "One", "plant", None, None, 1)], PLANT)
    settings = spark.createDataFrame([("a", "US", False, False, "MM/dd/yyyy")], SETTINGS)
    last = (1, "a", "B26123199998", "ZZZY", "old", 1, "mix", *[None] * 5, False, None, None)
    mixes = spark.createDataFrame([last], MIX)
    first = LD.upsert_mix_headers(_lines(spark, ["m1", "m2"]), mixes, plants, settings)
    again = LD.upsert_mix_headers(_lines(spark, ["m3"]), first, plants, settings)
    assert {r.name: (r.code, r.name_code) for r in again.collect()} == {
        "old": ("B26123199998", "ZZZY"), "m1": ("B26123199999", "ZZZZ"), "m2": ("B261231100000", "BAAAA"), "m3": ("B261231100001", "BAAAB"),
    }
    with pytest.raises(Exception, match="exhausted"):
        LD.assign_mix_codes(_lines(spark, ["m1", "m2"]), mixes, plants).collect()
