"""Trade-name length rules on odd rows: null plants, long clash groups, repeated codes."""

from __future__ import annotations

from slumpline.operators import materials as MA

SCHEMA = "seq long, tenant string, plant_name string, trade_name string, manufacturer_source_name string, item_code string"


def test_clashing_names_are_numbered_even_without_a_plant(spark):
    long_name = "Crushed Limestone " * 5
    rows = [(i, "t", None, long_name + str(i), "S" * 60, f"C{i}") for i in range(1, 4)]
    rows += [(10 + i, "t", "P1", "Sand", None, "SAND") for i in range(1, 102)]
    rows += [(500, "t", "P1", None, None, None)]
    out = {r.seq: r for r in MA.fit_name_lengths(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [out[i].trade_name for i in (1, 2, 3)] == [long_name[:67] + f"_0{i}" for i in (1, 2, 3)]
    assert len(out[1].manufacturer_source_name) == 50
    assert out[11].trade_name == "Sand_01" and out[111].trade_name == "Sand_101"
    assert out[11].item_code == "SAND" and out[12].item_code is None
    assert out[500].trade_name is None
