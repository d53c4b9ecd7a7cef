"""Cost periods of materials, checked day by day against the list of changes."""

from __future__ import annotations

import datetime as dt
import random

from slumpline.operators import cost_history as CH

DAY = dt.date(2026, 1, 1)


def _day(n: int) -> dt.date:
    return DAY + dt.timedelta(days=n)


def _materials(spark):
    return spark.createDataFrame(
        [(1, 10, 5.0, dt.datetime(2026, 1, 1)), (2, 11, None, None), (3, 10, 7.0, dt.datetime(2030, 1, 1)), (None, 1, 1.0, None)],
        "material_id long, plant_id long, cost double, material_date timestamp",
    )


def _load(spark, costs: dict[int, float | None]):
    return spark.createDataFrame([(m, 10, c) for m, c in costs.items()], "material_id long, plant_id long, cost double")


def test_a_change_closes_one_period_and_opens_the_next(spark):
    history = CH.opened(_materials(spark), _day(5))
    history = CH.recorded(history, _load(spark, {1: 6.0, 2: 9.0, 3: 7.0, 4: 2.0}), _day(5))
    history = CH.recorded(history, _load(spark, {1: None, 2: 9.5}), _day(8))
    got = sorted((r.material_id, r.cost, r.valid_from, r.valid_to) for r in history.where("valid_from IS NOT NULL").collect())
    assert got == [(1, 5.0, DAY, _day(5)), (1, 6.0, _day(5), None), (2, 9.0, _day(5), _day(8)), (2, 9.5, _day(8), None), (4, 2.0, _day(5), None)]
    assert {(r.material_id, r.cost, r.valid_to) for r in history.where("valid_from IS NULL").collect()} == {(2, None, _day(5)), (3, 7.0, None)}


def test_every_day_has_the_cost_last_loaded_for_it(spark):
    draw = random.Random(1)
    history, in_force = CH.opened(_materials(spark).where("material_id = 1"), _day(30)), dict.fromkeys(range(31), 5.0)
    starts = {0}
    for _ in range(7):
        at, cost = draw.randrange(31), float(draw.randint(1, 4))
        history = CH.recorded(history, _load(spark, {1: cost}), _day(at))
        until = min((s for s in starts if s > at), default=31)
        in_force |= dict.fromkeys(range(at, until), cost)
        starts.add(at)
        starts = {s for s in starts if s == 0 or in_force[s] != in_force[s - 1]}
    days = spark.createDataFrame([(1, _day(d)) for d in range(31)] + [(1, _day(-1)), (5, DAY)], "material_id long, day date")
    rows = CH.with_cost_on(days, history, "day").collect()
    assert len(rows) == 33
    assert {(r.material_id, r.day): r.cost for r in rows} == {(1, _day(d)): c for d, c in in_force.items()} | {(1, _day(-1)): None, (5, DAY): None}


def test_a_folded_yard_takes_its_cost_history_along(spark):
    history = CH.recorded(CH.opened(_materials(spark), _day(5)), _load(spark, {1: 6.0}), _day(5))
    out = CH.moved(history, spark.createDataFrame([(1, 99)], "material_id long, new_plant_id long"))
    assert {(r.material_id, r.plant_id) for r in out.collect()} == {(1, 99), (2, 11), (3, 10)} and out.count() == history.count()
