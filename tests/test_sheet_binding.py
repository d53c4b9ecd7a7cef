"""Cells of uploaded sheets bound to their file's header."""

from __future__ import annotations

from slumpline.sources import sheets as S


def test_rows_of_a_file_are_not_gathered(spark):
    """The headers go to the rows, so a large file isn't one task's work."""
    cells = [("t", "a.xlsx", 0, ["Id", " Name "]), ("t", "a.xlsx", 1, ["1", "Sand"]), ("t", "a.xlsx", 2, ["2"]), ("t", "b.xlsx", 0, ["Name"]), ("t", "b.xlsx", 1, ["Lime"])]
    rows = spark.createDataFrame(cells, "tenant string, source_file string, row_num long, cells array<string>")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bound = S.bind(rows, S.headers(rows), ["Name"])
        plan = bound._jdf.queryExecution().executedPlan().toString()
        got = sorted(tuple(r) for r in bound.select("source_file", "row_num", "Name").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [("a.xlsx", 1, "Sand"), ("a.xlsx", 2, ""), ("b.xlsx", 1, "Lime")]
    assert "hashpartitioning" not in plan
