"""A mix load replaces the recipes of the mixes it loads and leaves all others alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from slumpline.operators import common as C
from slumpline.operators.load import load_mixes, select_loadable_mixes
from slumpline.operators.mixes import catalog_mix_keys
from slumpline.plans.catalog import cleaned_mix_lines
from slumpline.sources.tables import Tables


def _by_mix(recipes) -> dict:
    out: dict = {}
    for r in recipes.filter("entity_type = 'mix'").collect():
        out.setdefault(r.entity_id, []).append((r.material_id, r.quantity_kg))
    return {k: sorted(v, key=str) for k, v in out.items()}


def test_other_mixes_keep_recipes_and_sacks(spark, small_dir):
    t = Tables(spark, small_dir)
    known = catalog_mix_keys(t.catalog_mixes, t.catalog_plants)
    accepted = select_loadable_mixes(t.mix_lines, t.catalog_plants, t.catalog_materials, t.catalog_mixes).filter("accepted")
    one = accepted.join(known, C.MIX_KEY).select(*C.MIX_KEY, "mix_id").orderBy("mix_id").first()
    lines = C.with_mix_key(t.mix_lines).filter(
        (F.col("tenant") == one.tenant) & (F.col("_pk") == one._pk) & (F.col("_mk") == one._mk)
    ).drop("_pk", "_mk")

    loaded = load_mixes(lines, t.catalog_mixes, t.catalog_recipes, t.catalog_materials, t.catalog_plants, t.tenant_settings)
    before, after = _by_mix(t.catalog_recipes), _by_mix(loaded["catalog_recipes"])
    assert len(before) > 10
    assert {k for k in before | after if before.get(k) != after.get(k)} <= {one.mix_id}
    sacks = {r.mix_id: r.sack_content for r in t.catalog_mixes.filter("sack_content IS NOT NULL").collect()}
    now = {r.mix_id: r.sack_content for r in loaded["catalog_mixes"].collect()}
    assert {k for k, v in sacks.items() if now[k] != v} <= {one.mix_id}


def test_cleaned_lines_are_stored(spark, small_dir):
    assert "Join" not in cleaned_mix_lines(Tables(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
