"""Fill-down of blank mix codes on rows built for the test."""

from __future__ import annotations

import pytest

from slumpline.operators.mixes import HEADER_COLUMNS, fill_down_headers

FAR = 10**15


@pytest.mark.parametrize("block", [2, 1 << 12])
def test_blank_lines_take_the_nearest_earlier_header(spark, block):
    """Also over very wide gaps between line numbers, and only within a tenant."""
    given = [
        ("a", 1, None, "before any"), ("a", 2, "M1", "one"), ("a", 3, "M2", None), ("a", 4, "  ", "lost"), ("a", 9, None, "lost"),
        ("a", FAR, "", "lost"), ("a", FAR + 1, "M3", "three"), ("a", 3 * FAR, None, "lost"), ("b", 5, None, "kept"), ("b", 6, "M4", "four"),
    ]
    columns = ["tenant", "seq", "item", *HEADER_COLUMNS]
    rows = [(tenant, seq, f"i{seq}", code, text, *[text] * (len(HEADER_COLUMNS) - 2)) for tenant, seq, code, text in given]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} {'long' if c == 'seq' else 'string'}" for c in columns))
    out = fill_down_headers(lines, block)
    assert out.columns == [*columns, "filled"]
    taken = {4: ("M2", None), 9: ("M2", None), FAR: ("M2", None), 3 * FAR: ("M3", "three")}
    expected = []
    for tenant, seq, code, text in given:
        filled = tenant == "a" and seq in taken
        code, text = taken[seq] if filled else (code, text)
        expected.append((tenant, seq, f"i{seq}", code, *[text] * (len(HEADER_COLUMNS) - 1), filled))
    assert [tuple(r) for r in out.orderBy("seq").collect()] == sorted(expected, key=lambda r: r[1])
