"""Catalog maintenance: orphans, unused admixtures, protected mixes, cascades, yard folding.

Each job computes the keys to change as a DataFrame (anti and semi joins
against distinct reference sets); applying the change is a join that writes a
new version of the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpline.functions.text import key
from slumpline.session import cut_lineage


RECORD = ["kind", "tenant", "key"]


def unreachable(records: DataFrame, uses: DataFrame) -> DataFrame:
    """(kind, tenant, key) of the records that nothing in use leads to.

    ``records`` has kind, tenant, key and ``root``, true for those in use by themselves; ``uses`` has a record's kind, tenant and key
    with the ``used_kind`` and ``used_key`` of one it needs.  Use is passed on from the roots over any number of steps, so
    what only orphans need is an orphan too, and so are records that only need each other.
    """
    tenant = F.coalesce("tenant", F.lit("")).alias("tenant")
    links = cut_lineage(uses.select("kind", tenant, "key", "used_kind", "used_key").distinct())
    nodes = records.select("kind", tenant, "key", F.col("tenant").alias("_given"), "root")
    reached = latest = cut_lineage(nodes.where("root").select(*RECORD).distinct())
    while not latest.isEmpty():
        needed = links.join(latest, RECORD, "left_semi").select(F.col("used_kind").alias("kind"), "tenant", F.col("used_key").alias("key")).distinct()
        latest = cut_lineage(needed.join(reached, RECORD, "left_anti"))
        reached = reached.unionByName(latest)
    return nodes.where("NOT root").join(reached, RECORD, "left_anti").select("kind", F.col("_given").alias("tenant"), "key").distinct()


def delete_orphans(
    items: DataFrame, specs: DataFrame, catalog_materials: DataFrame, catalog_mixes: DataFrame, mix_keys: DataFrame, terms: DataFrame | None = None
) -> DataFrame:
    """(kind, tenant, key) of catalog records to remove: items, measurements, data points and shared texts.

    An item stays while a material's item code or a mix's name uses it.  A measurement stays if it has a type and a value and
    its mix (in ``mix_keys``: tenant, plant and mix code as keys) exists; a data point (a mix's age) stays while it has a measurement.  ``terms`` are
    shared texts (tenant, value), which stay while an item that stays, a material or a mix has them.
    """
    def used_by(rows: DataFrame, kind: str, own: str, column: str, used_kind: str) -> DataFrame:
        found = rows.select(F.lit(kind).alias("kind"), "tenant", key(own).alias("key"), F.lit(used_kind).alias("used_kind"), key(column).alias("used_key"))
        return found.where("used_key != ''")

    def nodes(rows: DataFrame, kind: str, own: str, root: Column) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), "tenant", F.coalesce(key(own), F.lit("")).alias("key"), root.alias("root"))

    age = F.coalesce(F.col("age").cast("string"), F.lit("any"))
    plant, mix = F.coalesce(key("plant_code"), F.lit("")), F.coalesce(key("mix_code"), F.lit(""))
    known = mix_keys.select("tenant", F.col("_pk"), F.col("_mk"), F.lit(True).alias("_known")).distinct()
    measured = specs.select("tenant", plant.alias("_pk"), mix.alias("_mk"), "measure", "min_value", "max_value", age.alias("_age")).join(known, ["tenant", "_pk", "_mk"], "left")
    point = F.concat_ws("/", "_pk", "_mk", "_age")
    sound = F.col("_known").isNotNull() & F.col("measure").isNotNull() & F.coalesce("min_value", "max_value").isNotNull()
    measured = measured.select(
        "tenant", point.alias("point"), F.concat_ws("/", point, F.coalesce(F.col("measure").cast("string"), F.lit("untyped"))).alias("measurement"), sound.alias("sound")
    )
    measured = measured.groupBy("tenant", "point", "measurement").agg(F.bool_or("sound").alias("sound"))
    no, yes = F.lit(False), F.lit(True)
    records = nodes(items, "item", "item_code", no).unionByName(nodes(catalog_materials, "material", "item_code", yes)).unionByName(nodes(catalog_mixes.where("name IS NOT NULL"), "mix", "name", yes))
    records = records.unionByName(nodes(measured, "measurement", "measurement", F.col("sound"))).unionByName(nodes(measured, "data point", "point", no))
    uses = used_by(catalog_materials, "material", "item_code", "item_code", "item").unionByName(used_by(catalog_mixes, "mix", "name", "name", "item"))
    uses = uses.unionByName(used_by(measured, "measurement", "measurement", "point", "data point"))
    if terms is not None:
        records = records.unionByName(nodes(terms, "text", "value", no))
        for rows, kind, own, columns in (
            (items, "item", "item_code", ("item_code", "description", "short_description")),
            (catalog_materials, "material", "item_code", ("trade_name", "manufacturer", "panel_code")), (catalog_mixes, "mix", "name", ("name",)),
        ):
            for column in columns:
                uses = uses.unionByName(used_by(rows, kind, own, column, "text"))
    return unreachable(records, uses)


def deactivate_unused_admixtures(catalog_materials: DataFrame, catalog_recipes: DataFrame) -> DataFrame:
    """(material_id) of active admixtures whose item code no recipe in the tenant uses."""
    used_ids = catalog_recipes.select("material_id").distinct()
    used_codes = (
        catalog_materials.join(used_ids, "material_id", "left_semi")
        .select("tenant", key("item_code").alias("_k"))
        .distinct()
    )
    admix = catalog_materials.filter((F.col("family_id") == 3) & ~F.col("inactive")).withColumn("_k", key("item_code"))
    return admix.join(used_codes, ["tenant", "_k"], "left_anti").select("material_id")


def find_protected_mixes(catalog_mixes: DataFrame) -> DataFrame:
    """(mix_id, tested_batches) of designs with at least one batch tested."""
    tested = (
        catalog_mixes.filter((F.col("kind") == "batch") & (F.col("test_count") > 0))
        .groupBy("tenant", "name_code")
        .agg(F.count("*").alias("tested_batches"))
    )
    designs = catalog_mixes.filter(F.col("kind") == "mix").select("mix_id", "tenant", "name_code")
    return designs.join(tested, ["tenant", "name_code"]).select("mix_id", "tested_batches")


def fold_yards_into_plants(catalog_plants: DataFrame, catalog_materials: DataFrame) -> DataFrame:
    """(material_id, new_plant_id) for yard materials of tenants whose every yard serves exactly one plant."""
    yards = catalog_plants.filter(F.col("kind") == "yard").select("tenant", F.col("plant_id").alias("yard"))
    served = (
        catalog_plants.filter((F.col("kind") == "plant") & F.col("yard_id").isNotNull())
        .groupBy("tenant", F.col("yard_id").alias("yard"))
        .agg(F.count("*").alias("_n"), F.min("plant_id").alias("new_plant_id"))
    )
    per_yard = yards.join(served, ["tenant", "yard"], "left")
    foldable = per_yard.groupBy("tenant").agg(F.bool_and(F.coalesce(F.col("_n") == 1, F.lit(False))).alias("_ok")).filter("_ok")
    moves = per_yard.join(foldable.select("tenant"), "tenant", "left_semi").select("tenant", "yard", "new_plant_id")
    return catalog_materials.join(
        moves, (catalog_materials["tenant"] == moves["tenant"]) & (catalog_materials["plant_id"] == moves["yard"])
    ).select("material_id", "new_plant_id")


@dataclass(frozen=True)
class Link:
    """A foreign key: ``child.child_col`` references ``parent.parent_col``.

    A required link deletes the child with its parent; an optional one clears the reference.
    """

    child: str
    child_col: str
    parent: str
    parent_col: str
    required: bool = True


def _flagged(rows: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    """``rows`` with ``flag`` set where ``column`` is one of ``ids`` (one column)."""
    found = ids.select(F.col(ids.columns[0]).alias("_id")).distinct().withColumn("_hit", F.lit(True))
    return rows.join(found, F.col(column) == F.col("_id"), "left").withColumn(
        flag, F.col(flag) | F.coalesce("_hit", F.lit(False))
    ).drop("_id", "_hit")


def doomed_keys(tables: dict[str, DataFrame], keys: dict[str, str], roots: dict[str, DataFrame], links: list[Link]) -> dict[str, DataFrame]:
    """Per table with a key, the keys of all rows that go with ``roots`` over any number of required links, cycles included.

    Each step follows the links from the rows found last, until no new ones are found.
    """
    latest = {name: cut_lineage(ids.select(keys[name]).distinct()) for name, ids in roots.items()}
    gone = dict(latest)
    while latest:
        found: dict[str, DataFrame] = {}
        for link in links:
            if link.required and link.parent in latest and link.child in keys:
                own = keys[link.child]
                ids = latest[link.parent].select(F.col(keys[link.parent]).alias("_id"))
                rows = tables[link.child].select(F.col(own).alias("_own"), F.col(link.child_col).alias("_to"))
                hit = rows.join(ids, F.col("_to") == F.col("_id"), "left_semi").select(F.col("_own").alias(own))
                found[link.child] = found[link.child].unionByName(hit) if link.child in found else hit
        latest = {}
        for name, ids in found.items():
            new = ids.distinct() if name not in gone else ids.distinct().join(gone[name], keys[name], "left_anti")
            new = cut_lineage(new)
            if not new.isEmpty():
                latest[name] = new
                gone[name] = gone[name].unionByName(new) if name in gone else new
    return gone


def cascade_delete(tables: dict[str, DataFrame], keys: dict[str, str], roots: dict[str, DataFrame], links: list[Link]) -> dict[str, DataFrame]:
    """Delete root rows and everything depending on them, driven by a foreign-key list.

    ``tables`` are given parents first; only those that others refer to need a key column in ``keys``.  Required links may also lead
    back, to the same or a later table: then the rows to delete are searched step by step first.  ``roots``
    holds, per table, the keys of the rows chosen for deletion.  Returns, per table with deletions, the deleted
    rows (``<table>``), and for every table the remaining rows, references to deleted ones cleared (``<table>:kept``).
    """
    gone: dict[str, DataFrame] = {}
    place = {name: at for at, name in enumerate(tables)}
    if any(link.required and place[link.child] <= place[link.parent] for link in links):
        roots = gone = doomed_keys(tables, keys, roots, links)
    out: dict[str, DataFrame] = {}
    for name, kept in tables.items():
        causes = [(keys[name], roots[name].select(keys[name]))] if name in roots else []
        causes += [(link.child_col, gone[link.parent]) for link in links if link.child == name and link.required and link.parent in gone]
        if causes:
            marked = kept.withColumn("_gone", F.lit(False))
            for column, ids in causes:
                marked = _flagged(marked, column, ids, "_gone")
            out[name] = marked.filter("_gone").drop("_gone")
            kept = marked.filter("NOT _gone").drop("_gone")
            if name in keys and name not in gone:
                gone[name] = out[name].select(keys[name])
        for link in links:
            if link.child == name and not link.required and link.parent in gone:
                marked = _flagged(kept.withColumn("_lost", F.lit(False)), link.child_col, gone[link.parent], "_lost")
                kept = marked.withColumn(link.child_col, F.when(~F.col("_lost"), F.col(link.child_col))).drop("_lost")
        out[f"{name}:kept"] = kept
    return out
