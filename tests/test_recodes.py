"""Recodes by rules with wildcard keys, compared with a plain loop over rows and rules."""

from __future__ import annotations

import itertools

from slumpline.operators.recodes import MIX_CHANGE_COLUMNS, fill_from_lookup, recoded_lines, recoded_materials

ROWS = "seq long, plant string, mix string, name string, age double"
RULES = "plant string, mix string, column_name string, value string, only_blank boolean"


def test_the_most_specific_rule_wins(spark):
    cells = itertools.product(("P1", " p1", "P2", "", None), ("M1", "m2 ", None), ("old", "", None), (28.0, None))
    rows = [(i, *cell) for i, cell in enumerate(cells)]
    rules = [
        (None, None, "name", "any", True), ("p1", None, "name", "plant", False), (None, "M1", "name", "mix", False), ("P1", "M1", "name", "both", True),
        ("", "m2", "name", "no plant", False), ("P2", "M2", "name", None, False), (None, "m2", "age", "56", None), ("P2", None, "age", "7", True),
        ("P1", "M2", "age", "soon", False), ("P2", None, "age", "3", True), ("P1", None, "seq", "0", False),
    ]

    def same(rule, own):
        return rule is None or own is not None and rule.strip().lower() == own.strip().lower()

    def recoded(row, column, old):
        fit = [
            (sum(k is not None for k in r[:2]), r[0] is not None, r[3] or "", r[3]) for r in rules
            if r[2] == column and same(r[0], row[1]) and same(r[1], row[2]) and not (r[4] and old not in ("", None)) and r[3] != "soon"
        ]
        if not fit:
            return old
        value = max(fit)[3]
        return float(value) if column == "age" and value else value

    want = [(*r[:3], recoded(r, "name", r[3]), recoded(r, "age", r[4])) for r in rows]
    got = fill_from_lookup(spark.createDataFrame(rows, ROWS), spark.createDataFrame(rules, RULES), ["plant", "mix"], ["name", "age"])
    assert sorted(map(tuple, got.collect())) == want
    unchanged = fill_from_lookup(spark.createDataFrame(rows, ROWS), spark.createDataFrame([], RULES), ["plant", "mix"], ["name", "age"])
    assert sorted(map(tuple, unchanged.collect())) == rows


def test_materials_take_categories_types_and_lose_costs_per_piece(spark):
    admix = "Admixture & Fiber"
    rows = spark.createDataFrame(
        [
            (1, "t", "A1", admix, "Retarder", "Yes", "SET", 5.0, "L"), (2, "t", "a1 ", admix, None, None, None, 5.0, "ea "),
            (3, "t", "A2", admix, "", None, "set", None, None),  # all typed admixtures of the category are retarders
            (4, "t", "A3", admix, "Colour", "No", "MISC", 1.0, "TN"), (5, "t", "A4", admix, "Steel Fibre", "No", "MISC", 1.0, "TN"),
            (6, "t", "A5", admix, None, None, "MISC", 1.0, "TN"), (7, "t", "C1", "Cement", None, None, "SET", 1.0, "TN"), (8, "u", "A1", admix, None, None, None, 1.0, None),
            (9, "t", None, admix, None, None, None, None, None), (10, "t", "", None, None, None, "", None, None),
        ],
        "seq long, tenant string, item_code string, family_material_type_name string, material_type_name string, is_liquid_admix string,"
        " item_category_name string, cost double, cost_unit_name string",
    )
    got = {r.seq: tuple(r)[4:] for r in recoded_materials(rows).collect()}
    want = {r.seq: tuple(r)[4:] for r in rows.collect()}
    want |= {2: ("Retarder", "Yes", "SET", None, None), 3: ("Retarder", "Yes", "set", None, None), 6: (None, "No", "MISC", 1.0, "TN")}
    assert got == want


def test_lines_take_units_and_customer_changes(spark):
    lines = spark.createDataFrame(
        [
            (1, "t", "01", "M", "Old", 28.0, 20.0, 100.0, 2.0, "W", "GAL"), (2, "t", "02", "m", None, 28.0, 20.0, 100.0, 2.0, "w", None),
            (3, "t", None, "N", "Other", None, None, None, None, None, ""), (4, "u", "01", "M", "Theirs", None, None, None, None, "W", None),
        ],
        "seq long, tenant string, plant_code string, mix_code string, mix_description string, strength_age double, strength double, slump double,"
        " air_content double, material_item_code string, quantity_unit_name string",
    )
    changes = spark.createDataFrame(
        [("t", None, "M", "New", 56.0, None, None, None), ("t", "02", "M", None, 7.0, 25.0, 80.5, 0.0), ("t", "01", None, "Lost", None, None, None, None)],
        "tenant string, plant_code string, mix_code string, mix_description string, strength_age double, strength double, slump double, air_content double",
    )
    got = {r.seq: r for r in recoded_lines(lines, changes).collect()}
    assert {s: r.quantity_unit_name for s, r in got.items()} == {1: "GAL", 2: "GAL", 3: "", 4: None}
    values = {s: tuple(r[c] for c in MIX_CHANGE_COLUMNS) for s, r in got.items()}
    assert values == {
        1: ("New", 56.0, 20.0, 100.0, 2.0), 2: ("New", 7.0, 25.0, 80.5, 0.0), 3: ("Other", None, None, None, None), 4: ("Theirs", None, None, None, None),
    }
