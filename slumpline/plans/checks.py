"""Validation jobs: rule violations and readiness per tenant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slumpline.operators import load as LD
from slumpline.operators import validate as V
from slumpline.sources.tables import Tables


def validate_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return V.validate_materials(t.staged_materials, t.catalog_plants, t.material_types, t.tenant_settings)


def find_material_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.find_material_key_conflicts(Tables(spark, base_dir).staged_materials)


def validate_names(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return V.validate_names(t.staged_materials, t.mix_lines, t.material_types)


def validate_mix_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return V.validate_mix_headers(t.mix_lines, t.catalog_plants, t.tenant_settings)


def find_missing_materials(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return V.find_missing_materials(t.mix_lines, t.staged_materials, t.catalog_materials, t.catalog_plants)


def validate_recipe_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.validate_recipe_lines(Tables(spark, base_dir).mix_lines)


def find_admixture_without_binder(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return V.find_admixture_without_binder(t.mix_lines, t.staged_materials, t.catalog_materials, t.catalog_plants)


def validate_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return V.validate_staging(
        t.staged_materials, t.mix_lines, t.catalog_materials, t.catalog_plants, t.catalog_mixes, t.material_types, t.tenant_settings
    )


def tenant_readiness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tenant with staged rows: counts of rows, findings, missing pairs and accepted mixes."""
    t = Tables(spark, base_dir)
    st, ln = t.staged_materials, t.mix_lines

    def count_by_tenant(df: DataFrame, name: str, where=None) -> DataFrame:
        src = df if where is None else df.filter(where)
        return src.groupBy("tenant").agg(F.count("*").alias(name))

    mat_findings = V.validate_materials(st, t.catalog_plants, t.material_types, t.tenant_settings).join(st.select("seq", "tenant"), "seq")
    line_findings = V.validate_recipe_lines(ln).join(ln.select("seq", "tenant"), "seq")
    missing = V.find_missing_materials(ln, st, t.catalog_materials, t.catalog_plants)
    decisions = LD.select_loadable_mixes(ln, t.catalog_plants, t.catalog_materials, t.catalog_mixes)
    tenants = st.select("tenant").unionByName(ln.select("tenant")).distinct()
    parts = [
        count_by_tenant(st, "staged_materials"),
        count_by_tenant(ln, "mix_lines"),
        count_by_tenant(mat_findings, "material_findings"),
        count_by_tenant(line_findings, "line_findings"),
        count_by_tenant(missing, "missing_pairs", ~F.col("in_staging")),
        decisions.groupBy("tenant").agg(F.count("*").alias("mixes"), F.count_if("accepted").alias("accepted_mixes")),
    ]
    out = tenants
    for p in parts:
        out = out.join(p, "tenant", "left")
    cols = ["staged_materials", "mix_lines", "material_findings", "line_findings", "missing_pairs", "mixes", "accepted_mixes"]
    return out.select("tenant", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])
