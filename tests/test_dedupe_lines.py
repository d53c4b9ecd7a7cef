"""Repeated items of a mix on rows built for the test."""

from __future__ import annotations

import pytest

from slumpline.operators.mixes import dedupe_flags, dedupe_recipe_lines

ROWS = [
    (1, "a", "1", "M1", "sand", 5.0), (2, "a", "1", "m1 ", "SAND", 0.0), (3, "a", "1", "M1", "sand", 0.0), (4, "a", "1", "M1", None, 1.0),
    (5, "a", "1", "M1", " ", 1.0), (6, "a", None, "M1", "sand", 0.0), (7, "a", None, "M1", "sand", None), (8, "b", "1", "M1", "sand", 1.0),
]


@pytest.mark.parametrize(("zero_only", "kept"), [(False, [1, 4, 5, 6, 8]), (True, [1, 2, 4, 5, 6, 7, 8])])
def test_first_line_per_mix_and_item_stays(spark, zero_only, kept):
    lines = spark.createDataFrame(ROWS, "seq long, tenant string, plant_code string, mix_code string, material_item_code string, quantity double")
    out = dedupe_recipe_lines(lines, zero_only)
    assert sorted(r.seq for r in out.collect()) == kept
    flagged = dedupe_flags(lines).filter("kept_zero_only" if zero_only else "kept_all")
    assert sorted(r.seq for r in flagged.collect()) == kept
