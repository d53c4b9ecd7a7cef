"""Keys and lookups shared by the staging, validation, load and report operators.

Conventions:

* Text keys compare trimmed of spaces and U+00A0 and case-insensitive
  (``functions.text.key``); outputs keep the original spelling.
* "First wins" is the lowest ``seq``.  It is computed as a ``min`` aggregate per
  key (map-side partial aggregation, so a hot key costs one row per task) and
  joined back on ``seq`` (unique per staging table), never as a window over a
  possibly huge group.
* A mix is (tenant, plant_code, mix_code) by key; its header is its lowest-seq line.
* Small dimensions (plants, settings, the type tree) are joined plainly; adaptive
  execution broadcasts them when their measured size is under the broadcast
  threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slumpline.functions.text import blank, clean, key, key_or_null
from slumpline.session import cut_lineage

ALL_PLANTS = "all"
# A lookup table is broadcast up to this many narrow rows (tens of megabytes); beyond it both sides are shuffled.
BROADCAST_ROWS = 250_000

# Family ids of the material-type tree roots and the names staging uses for them.
FAMILY_IDS = {"aggregate": 1, "cement": 2, "admixture & fiber": 3, "mineral": 4, "water": 5}
FAMILY_NAMES = {1: "Aggregate", 2: "Cement", 3: "Admixture & Fiber", 4: "Mineral", 5: "Water"}
CEMENTITIOUS = (2, 4)


def family_id_of(name) -> Column:
    """Family id (1-5) of a staged family name, null when not one of the five."""
    k = key(name)
    expr = None
    for n, i in FAMILY_IDS.items():
        expr = F.when(k == n, F.lit(i)) if expr is None else expr.when(k == n, F.lit(i))
    return expr.cast("long")


def family_name_of(fid) -> Column:
    c = F.col(fid) if isinstance(fid, str) else fid
    expr = None
    for i, n in FAMILY_NAMES.items():
        expr = F.when(c == i, F.lit(n)) if expr is None else expr.when(c == i, F.lit(n))
    return expr


def with_mix_key(lines: DataFrame) -> DataFrame:
    """Adds ``_pk`` and ``_mk``: the plant and mix code keys of each line."""
    return lines.withColumn("_pk", key("plant_code")).withColumn("_mk", key("mix_code"))


MIX_KEY = ["tenant", "_pk", "_mk"]


def join_keys_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` where null matches null, as the grouping that built ``right`` treats it.

    Spark plans ``<=>`` keys as an ordinary equi-join (hash or sort-merge), so this
    costs no more than a plain key join.  The right side's copies of the keys are dropped.
    """
    renamed = right.select(*[F.col(k).alias(f"_r{i}") for i, k in enumerate(keys)], *[c for c in right.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        term = left[k].eqNullSafe(renamed[f"_r{i}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r{i}" for i in range(len(keys))])


def first_seq(df: DataFrame, keys: list[str], where: Column | None = None) -> DataFrame:
    """(keys..., seq) of the lowest-seq row per key (rows failing ``where`` do not compete)."""
    src = df if where is None else df.filter(where)
    return src.groupBy(*keys).agg(F.min("seq").alias("seq"))


def first_rows(df: DataFrame, keys: list[str], where: Column | None = None) -> DataFrame:
    """The lowest-seq row per key, every column kept (semi join on the unique seq)."""
    firsts = first_seq(df, keys, where).select("seq")
    return df.join(firsts, "seq", "left_semi")


def mix_headers(lines: DataFrame) -> DataFrame:
    """One row per mix: its lowest-seq line (with ``_pk``/``_mk``)."""
    keyed = lines if "_mk" in lines.columns else with_mix_key(lines)
    return first_rows(keyed, MIX_KEY)


def header_values(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Per line, the listed columns of its mix header, renamed ``h_<col>`` (plus the mix key)."""
    keyed = lines if "_mk" in lines.columns else with_mix_key(lines)
    heads = mix_headers(keyed).select(*MIX_KEY, *[F.col(c).alias(f"h_{c}") for c in columns])
    return join_keys_null_safe(keyed, heads, MIX_KEY, "left")


def plants(catalog_plants: DataFrame) -> DataFrame:
    """Catalog plants with name and code keys, and their yard's id."""
    return catalog_plants.select(
        "tenant", "plant_id", "code", "name", "kind", "yard_id", "max_batch_size", "district_id",
        key("name").alias("_name_key"), key("code").alias("_code_key"),
    )


def batch_plants(catalog_plants: DataFrame) -> DataFrame:
    return plants(catalog_plants).filter(F.col("kind") == "plant")


def site_by_name(catalog_plants: DataFrame) -> DataFrame:
    """(tenant, _plant_key) -> site (plant or yard) id; the lowest id wins for a repeated name.

    ``_plant_key`` is the site's name key, matching the staged plant-name key.
    """
    return plants(catalog_plants).groupBy("tenant", F.col("_name_key").alias("_plant_key")).agg(
        F.min("plant_id").alias("site_id"),
        F.min_by("yard_id", F.col("plant_id")).alias("site_yard_id"),
        F.min_by("kind", F.col("plant_id")).alias("site_kind"),
    )


def plant_by_code(catalog_plants: DataFrame) -> DataFrame:
    """(tenant, _code_key) -> batch plant id, name and yard (lowest id for a repeated code)."""
    return batch_plants(catalog_plants).groupBy("tenant", "_code_key").agg(
        F.min("plant_id").alias("plant_id"),
        F.min_by("name", F.col("plant_id")).alias("plant_name"),
        F.min_by("yard_id", F.col("plant_id")).alias("yard_id"),
    )


def settings(tenant_settings: DataFrame) -> DataFrame:
    """Per tenant: ``is_us``, ``use_yards``, ``item_master``, ``date_format``."""
    return tenant_settings.select(
        "tenant",
        (F.upper(F.col("unit_system")) == "US").alias("is_us"),
        F.coalesce(F.col("use_yards"), F.lit(False)).alias("use_yards"),
        F.coalesce(F.col("item_master"), F.lit(False)).alias("item_master"),
        "date_format",
    )


def with_settings(df: DataFrame, tenant_settings: DataFrame) -> DataFrame:
    return df.join(settings(tenant_settings), "tenant", "left")


def lookup(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """A narrow lookup table, stored, and marked for broadcast when it holds at most ``max_rows`` rows.

    Lines joined with it are then neither shuffled nor sorted.  A larger table gives the same result by a shuffle.
    """
    stored = cut_lineage(rows)
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def staged_keys(materials: DataFrame) -> DataFrame:
    """Staged materials with ``_plant_key`` and ``_code_key``."""
    return materials.withColumn("_plant_key", key("plant_name")).withColumn("_code_key", key("item_code"))


def is_blank(c) -> Column:
    return blank(c)


def trimmed(c) -> Column:
    return clean(c)


def nkey(c) -> Column:
    return key_or_null(c)


def round6(c: Column) -> Column:
    return F.round(c, 6)


def dense_row_numbers(df: DataFrame, order: list, name: str = "row_number") -> DataFrame:
    """``df`` with a 1-based dense number in ``order``, computed without a single-partition window."""
    low_bits = (1 << 33) - 1
    sorted_rows = cut_lineage(df.orderBy(*order).withColumn("_mono", F.monotonically_increasing_id()))
    with_part = sorted_rows.withColumn("_part", F.shiftright(F.col("_mono"), 33)).withColumn("_idx", F.col("_mono").bitwiseAND(F.lit(low_bits)))
    counts = with_part.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return with_part.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_idx") + 1).cast("long")
    ).drop("_mono", "_part", "_idx", "_offset")


def dense_row_numbers_per(df: DataFrame, group, order: list, name: str = "row_number") -> DataFrame:
    """Dense 1-based numbers in ``order`` restarting per ``group`` (the global number minus the group's first).

    The per-group minimum is a partial aggregate and the join back is on the group
    key (null-safe), so a group holding a large share of the rows is numbered by
    many tasks, not one.
    """
    groups = [group] if isinstance(group, str) else list(group)
    numbered = dense_row_numbers(df, [*groups, *order], "_global")
    firsts = numbered.groupBy(*groups).agg(F.min("_global").alias("_first"))
    joined = join_keys_null_safe(numbered, firsts, groups, "inner")
    return joined.withColumn(name, F.col("_global") - F.col("_first") + 1).drop("_global", "_first")
