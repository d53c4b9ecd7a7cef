"""Material costs over time: one row per material and period, each period ending where the next begins.

A history has ``material_id``, ``plant_id``, ``cost`` (per metric ton), ``valid_from`` and ``valid_to`` (dates; from is
included, to isn't).  A null ``valid_from`` reaches back without limit, a null ``valid_to`` marks the cost now in force.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COLUMNS = ["material_id", "plant_id", "cost", "valid_from", "valid_to"]


def _periods(points: DataFrame) -> DataFrame:
    """Periods from change points (material_id, plant_id, cost, valid_from, loaded).

    Of several changes on one day, the one loaded last counts; a change to the same cost is none.
    """
    # A material has a handful of cost changes, so the window's groups stay small however many materials there are.
    days = points.groupBy("material_id", "valid_from").agg(F.max_by(F.struct("plant_id", "cost"), F.col("loaded")).alias("_last"))
    order = Window.partitionBy("material_id").orderBy(F.col("valid_from").asc_nulls_first())
    changes = days.select("material_id", "_last.plant_id", "_last.cost", "valid_from").withColumn("_before", F.lag("cost").over(order)).withColumn("_n", F.row_number().over(order))
    changes = changes.where((F.col("_n") == 1) | ~F.col("cost").eqNullSafe(F.col("_before")))
    return changes.withColumn("valid_to", F.lead("valid_from").over(order)).select(*COLUMNS)


def opened(catalog_materials: DataFrame, as_of: dt.date) -> DataFrame:
    """The history of a catalog that has none yet: its costs, in force since each material's date (always, if that is missing or after ``as_of``)."""
    since = F.col("material_date").cast("date")
    firsts = catalog_materials.where("material_id IS NOT NULL").groupBy("material_id").agg(F.max_by(F.struct("plant_id", "cost", F.when(since <= as_of, since).alias("valid_from")), F.struct("material_date", "cost")).alias("_m"))
    return firsts.select("material_id", "_m.*", F.lit(None).cast("date").alias("valid_to")).select(*COLUMNS)


def recorded(history: DataFrame, costs: DataFrame, as_of: dt.date) -> DataFrame:
    """The history after ``costs`` (material_id, plant_id, cost) take force on ``as_of``.

    The period then in force ends there and a new one begins.  An unknown cost and one that is the same change nothing.
    Costs of an earlier day than the last change are fitted in between: they hold until the next change.
    """
    new = costs.where("material_id IS NOT NULL AND cost IS NOT NULL").select("material_id", "plant_id", "cost", F.lit(as_of).alias("valid_from"), F.lit(1).alias("loaded"))
    old = history.select("material_id", "plant_id", "cost", "valid_from", F.lit(0).alias("loaded"))
    return _periods(old.unionByName(new))


def moved(history: DataFrame, moves: DataFrame) -> DataFrame:
    """The history with materials at their new sites; ``moves`` has material_id and new_plant_id."""
    to = moves.groupBy("material_id").agg(F.min("new_plant_id").alias("_to"))
    return history.join(to, "material_id", "left").withColumn("plant_id", F.coalesce("_to", "plant_id")).select(*COLUMNS)


def with_cost_on(rows: DataFrame, history: DataFrame, date_col: str) -> DataFrame:
    """``rows`` (with material_id) and the ``cost`` in force on their date; null where no period covers it."""
    periods = history.select(F.col("material_id").alias("_m"), "cost", "valid_from", "valid_to")
    day = F.col(date_col).cast("date")
    inside = (F.col("valid_from").isNull() | (F.col("valid_from") <= day)) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    return rows.join(periods, (F.col("material_id") == F.col("_m")) & inside, "left").drop("_m", "valid_from", "valid_to")
