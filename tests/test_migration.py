"""End-to-end migration: staging keeps every stored row, numbers new rows uniquely, and re-staging adds nothing."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from slumpline.operators import migration as MG
from slumpline.sources.tables import TABLES, Tables


def test_staging_appends_new_rows_once(spark, small_dir):
    t = Tables(spark, small_dir)
    args = (t.sheet_rows, t.cell_patches, t.xml_items, t.catalog_plants)
    materials, lines = MG.stage_sources(t.staged_materials, t.mix_lines, *args)
    assert materials.select("seq").distinct().count() == materials.count()
    assert lines.select("seq").distinct().count() == lines.count()
    assert materials.join(t.staged_materials.select("seq"), "seq", "left_semi").count() == t.staged_materials.count()
    assert lines.count() > t.mix_lines.count()
    # Staging the same uploads again over the result appends nothing.
    again_m, again_l = MG.stage_sources(materials, lines, *args)
    assert again_m.count() == materials.count()
    assert again_l.count() == lines.count()


def test_new_seq_follows_source_order(spark):
    existing = spark.createDataFrame([(5, "a")], "seq long, tenant string")
    incoming = spark.createDataFrame(
        [("a", "f", 3), ("a", "f", 1), ("b", "f", 2), ("a", "e", 9)], "tenant string, source_file string, row_num long"
    )
    out = MG.append_rows(existing, incoming, ["tenant", "source_file", "row_num"]).orderBy("seq").collect()
    assert [(r.tenant, r.source_file, r.row_num) for r in out] == [("a", "e", 9), ("a", "f", 1), ("a", "f", 3), ("b", "f", 2)]
    assert all(r.seq > 5 for r in out)


def test_rows_of_unknown_plants_are_appended_once(spark):
    staged = spark.createDataFrame([(5, "a", "North", "x1")], "seq long, tenant string, plant string, code string")
    incoming = spark.createDataFrame(
        [("a", None, "x1"), ("a", None, "x1"), ("a", " NORTH ", "X1"), ("b", "North", "x1"), ("a", " ", None)], "tenant string, plant string, code string"
    )
    new = MG.append_missing(staged, incoming, ["plant", "code"], ["tenant", "plant", "code"])
    assert sorted((r.tenant, r.plant or "", r.code or "") for r in new.collect()) == [("a", "", "x1"), ("a", "", "x1"), ("a", " ", ""), ("b", "North", "x1")]
    assert min(r.seq for r in new.collect()) > 5
    both = staged.unionByName(new.select(*staged.columns))
    assert MG.append_missing(both, incoming, ["plant", "code"], ["tenant"]).count() == 0


def test_run_migration_summary_covers_every_tenant_and_step(spark, small_dir):
    t = Tables(spark, small_dir)
    results = MG.run_migration({name: getattr(t, name) for name in TABLES})
    summary = MG.migration_summary(results, t.tenant_settings)
    tenants = t.tenant_settings.count()
    assert summary.count() == tenants * len(MG.SUMMARY_STEPS)
    loaded = results["catalog_mixes"].join(t.catalog_mixes.select("mix_id"), "mix_id", "left_anti")
    assert loaded.filter(F.col("code").isNull()).count() == 0
    # Each comparison is stored, so the summary isn't planned together with all of them.
    assert "Join" not in results["differences"]._jdf.queryExecution().executedPlan().toString()


def test_results_are_marked_complete_and_never_overwritten(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a")], "id long, tenant string")
    out = str(tmp_path / "catalog")
    MG.write_results({"plants": rows}, out)
    assert spark.read.parquet(f"{out}/plants").collect() == rows.collect()
    assert spark.read.json(f"{out}/_COMPLETE").count() == 1
    with pytest.raises(AnalysisException):
        MG.write_results({"plants": rows}, out)


def test_appended_rows_are_computed_once(spark):
    """Sorting samples its input first; rows read from files must not be parsed again for it."""
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    incoming = spark.range(100, numPartitions=4).mapInArrow(counted, "id long")
    existing = spark.createDataFrame([(7,)], "seq long")
    got = MG.append_rows(existing, incoming, ["id"]).orderBy("seq").collect()
    assert [r.id for r in got] == list(range(100)) and got[0].seq == 8
    assert computed.value == 100
