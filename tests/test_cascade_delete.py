"""Cascade deletes driven by a foreign-key list, checked against a plain Python walk of the same rows."""

from __future__ import annotations

from slumpline.operators.maintenance import Link, cascade_delete


def _brute(rows: dict[str, list[dict]], keys: dict[str, str], roots: dict[str, set], links: list[Link]):
    deleted = {name: set(v) for name, v in roots.items()}
    for link in links:
        if link.required and link.parent in deleted:
            hit = {r[keys[link.child]] for r in rows[link.child] if r[link.child_col] in deleted[link.parent]}
            deleted.setdefault(link.child, set()).update(hit)
    kept = {}
    for name, table in rows.items():
        out = []
        for r in table:
            if r[keys[name]] in deleted.get(name, set()):
                continue
            r = dict(r)
            for link in links:
                if link.child == name and not link.required and r[link.child_col] in deleted.get(link.parent, set()):
                    r[link.child_col] = None
            out.append(r)
        kept[name] = out
    return deleted, kept


def test_cascade_matches_a_plain_walk(spark):
    rows = {
        "plants": [{"plant_id": 1}, {"plant_id": 2}, {"plant_id": 3}],
        "mixes": [
            {"mix_id": 10, "plant_id": 1, "alt_plant_id": 2},
            {"mix_id": 11, "plant_id": 2, "alt_plant_id": 1},
            {"mix_id": 12, "plant_id": 2, "alt_plant_id": None},
            {"mix_id": 13, "plant_id": 3, "alt_plant_id": 1},
        ],
        "recipes": [
            {"rec_id": 100, "mix_id": 10}, {"rec_id": 101, "mix_id": 10}, {"rec_id": 102, "mix_id": 11},
            {"rec_id": 103, "mix_id": 13}, {"rec_id": 104, "mix_id": 13},
        ],
    }
    schemas = {
        "plants": "plant_id long",
        "mixes": "mix_id long, plant_id long, alt_plant_id long",
        "recipes": "rec_id long, mix_id long",
    }
    keys = {"plants": "plant_id", "mixes": "mix_id", "recipes": "rec_id"}
    links = [
        Link("mixes", "plant_id", "plants", "plant_id"),
        Link("mixes", "alt_plant_id", "plants", "plant_id", required=False),
        Link("recipes", "mix_id", "mixes", "mix_id"),
    ]
    tables = {n: spark.createDataFrame([tuple(r.values()) for r in rs], schemas[n]) for n, rs in rows.items()}
    roots = {"plants": spark.createDataFrame([(1,), (3,)], "plant_id long"), "mixes": spark.createDataFrame([(12,)], "mix_id long")}
    out = cascade_delete(tables, keys, roots, links)
    want_deleted, want_kept = _brute(rows, keys, {"plants": {1, 3}, "mixes": {12}}, links)
    for name in rows:
        got_deleted = {r[0] for r in out[name].collect()} if name in out else set()
        assert got_deleted == want_deleted.get(name, set()), name
        got_kept = sorted((r.asDict() for r in out[f"{name}:kept"].collect()), key=lambda d: d[keys[name]])
        assert got_kept == sorted(want_kept[name], key=lambda d: d[keys[name]]), name


def test_rows_without_a_key_go_one_by_one(spark):
    tables = {
        "yards": spark.createDataFrame([(1, None), (2, 1), (3, 3)], "site_id long, yard_id long"),
        "materials": spark.createDataFrame([(7, 1), (8, 2)], "material_id long, site_id long"),
        "recipes": spark.createDataFrame([(10, 7), (10, 8), (10, 8), (11, 7), (12, None)], "mix_id long, material_id long"),
    }
    links = [
        Link("materials", "site_id", "yards", "site_id"), Link("recipes", "material_id", "materials", "material_id"),
        Link("yards", "yard_id", "yards", "site_id", required=False),
    ]
    out = cascade_delete(tables, {"yards": "site_id", "materials": "material_id"}, {"yards": spark.createDataFrame([(1,)], "site_id long")}, links)
    assert sorted(map(tuple, out["recipes"].collect())) == [(10, 7), (11, 7)]
    assert sorted(map(tuple, out["recipes:kept"].collect()), key=str) == [(10, 8), (10, 8), (12, None)]
    assert sorted(map(tuple, out["yards:kept"].collect())) == [(2, None), (3, 3)]


def test_cycles_and_self_references_end(spark):
    tables = {
        # 1 -> 2 -> 3 -> 1 is a cycle of sites, 4 hangs on it through a mix, and 5 refers to itself.
        "sites": spark.createDataFrame([(1, 3, None), (2, 1, None), (3, 2, None), (4, None, 10), (5, 5, None), (6, None, None)], "site_id long, parent_id long, main_mix long"),
        "mixes": spark.createDataFrame([(10, 2, 12), (11, 4, 10), (12, 6, None), (13, 6, 11)], "mix_id long, site_id long, like_id long"),
        "recipes": spark.createDataFrame([(10, "a"), (11, "b"), (12, "c"), (12, "c"), (None, "d")], "mix_id long, item string"),
    }
    links = [
        Link("sites", "parent_id", "sites", "site_id"), Link("sites", "main_mix", "mixes", "mix_id"), Link("mixes", "site_id", "sites", "site_id"),
        Link("mixes", "like_id", "mixes", "mix_id", required=False), Link("recipes", "mix_id", "mixes", "mix_id"),
    ]
    keys = {"sites": "site_id", "mixes": "mix_id"}
    out = cascade_delete(tables, keys, {"sites": spark.createDataFrame([(3,)], "site_id long")}, links)
    assert sorted(r.site_id for r in out["sites"].collect()) == [1, 2, 3, 4]
    assert sorted(r.site_id for r in out["sites:kept"].collect()) == [5, 6]
    assert sorted(r.mix_id for r in out["mixes"].collect()) == [10, 11]
    assert sorted(map(tuple, out["mixes:kept"].collect())) == [(12, 6, None), (13, 6, None)]
    assert sorted(r.item for r in out["recipes:kept"].collect()) == ["c", "c", "d"]
    alone = cascade_delete(tables, keys, {"sites": spark.createDataFrame([(5,)], "site_id long")}, links)
    assert [r.site_id for r in alone["sites"].collect()] == [5]
