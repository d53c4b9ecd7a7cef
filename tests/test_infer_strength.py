"""Design strength read from mix texts, US and SI, with the age rules."""

from __future__ import annotations

from slumpline.operators import mixes as MX

SCHEMA = ("seq long, tenant string, mix_description string, mix_short_description string, item_category string, "
          "strength double, strength_age double")


def test_strength_from_descriptions(spark):
    rows = [
        (1, "us", "4000 or 3000 Pump", None, None, None, 56.0),
        (2, "us", "10000 PSI Special", None, None, None, None),
        (3, "us", "3250 psi Footing", None, None, None, None),
        (4, "us", "Flex", "flex", "3500", None, 7.0),
        (5, "us", "anything", None, None, 4100.0, None),
        (6, "si", "Base", "32MPA base", None, None, None),
        (7, "si", "Pump 25mpa", None, None, None, None),
        (8, "si", "Pump 25 mpa", None, None, None, 28.0),
    ]
    settings = spark.createDataFrame(
        [("us", "US", False, False, "MM/dd/yyyy"), ("si", "SI", False, False, "dd/MM/yyyy")],
        "tenant string, unit_system string, use_yards boolean, item_master boolean, date_format string",
    )
    lines = spark.createDataFrame(rows, SCHEMA)
    got = {r.seq: (r.strength, r.strength_age) for r in MX.infer_strength(lines, settings).collect()}
    assert got[1] == (3000.0, 28.0)
    assert got[2] == (None, None)
    assert got[3] == (3250.0, 28.0)
    assert got[4] == (3500.0, 28.0)
    assert got[5] == (4100.0, 28.0)
    assert got[6] == (32.0, 28.0)
    assert got[7] == (25.0, 28.0)
    assert got[8] == (None, None)
