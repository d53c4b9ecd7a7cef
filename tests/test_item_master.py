"""Item-master dumps: dense row numbers, and staging materials and mixes from the seven tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F
from slumpline.sources import item_master as IM

STAGED = (
    "seq long, tenant string, plant_name string, trade_name string, material_date string, specific_gravity double, "
    "moisture_pct double, cost double, cost_unit_name string, item_code string, item_description string, "
    "item_short_description string, item_category_name string, batch_panel_code string, batchable boolean, "
    "family_material_type_name string, material_type_name string, is_liquid_admix string, is_inactive string"
)
LINES = (
    "seq long, tenant string, plant_code string, mix_code string, mix_description string, mix_short_description string, "
    "item_category string, strength_age double, strength double, air_content double, slump double, min_slump double, "
    "max_slump double, dispatch_slump_range string, max_load_size double, maximum_water double, max_wcm_ratio double, "
    "mix_inactive string, material_item_code string, material_item_description string, quantity double, "
    "quantity_unit_name string, sort_number int"
)


def test_dense_row_numbers_match_a_plain_window(spark):
    rows = [("a", f"k{i % 7}", i) for i in range(40)] + [("b", None, 1), ("b", "k1", 2), ("c", "z", 3)]
    df = spark.createDataFrame(rows, "tenant string, k string, v long").repartition(5)
    got = IM.dense_row_numbers_per(df, "tenant", ["k", "v"]).select("tenant", "k", "v", "row_number")
    want = df.withColumn("row_number", F.row_number().over(Window.partitionBy("tenant").orderBy("k", "v")).cast("long"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _tables(spark):
    # Made-up dump for the test: one tenant, two locations, three materials and two mixes.
    iloc = spark.createDataFrame([
        ("t", "01", "CEM", 3.15, 100.0, "0", None, None, None, None, None, None),
        ("t", "01", "SAND", 0.2, 20.0, "", None, None, None, None, None, None),
        ("t", "01", "OLD", 2.6, 5.0, "1", None, None, None, None, None, None),
        ("t", "01", "FEE", 1.0, 9.0, "0", None, None, None, None, None, None),
        ("t", "01", "MIX1", None, None, "0", 4.5, "5", None, None, 9.0, 0.45),
        ("t", "02", "MIX2", None, None, "00", None, "wet", "2", "x", None, None),
    ], "tenant string, loc_code string, item_code string, spec_grav double, curr_std_cost double, inactive_code string, "
       "air_pct double, slump string, min_slump string, max_slump string, max_batch_size double, water_cem_ratio double")
    imst = spark.createDataFrame([
        ("t", "CEM", "Cement I", "Cem", "CEMENT", "60001", None, None, None, None, None, None, None, None, None),
        ("t", "SAND", "", None, "AGG", "U2", None, None, None, None, None, None, None, None, None),
        ("t", "OLD", "Old Rock", None, "AGG", "U2", None, None, None, None, None, None, None, None, None),
        ("t", "FEE", "Fuel Fee", None, "CHARGES", "U2", None, None, None, None, None, None, None, None, None),
        ("t", "MIX1", "4000 Pump", "4000", "RM", None, 4000.0, None, 6.0, "4", "3", "5", 10.0, 150.0, None),
        ("t", "MIX2", "3000", "3000", "RM", None, 0.05, 56.0, 5.0, "3", "1", "4", None, None, 0.5),
    ], "tenant string, item_code string, descr string, short_descr string, item_cat string, purch_uom string, strgth double, "
       "days_to_strgth double, air_pct double, slump string, min_slump string, max_slump string, max_load_size double, "
       "max_water double, water_cem_ratio double")
    cats = spark.createDataFrame([
        ("t", "CEMENT", "Cement", None, "Cement", "Type I", 3.1, "No"),
        ("t", "AGG", "Aggregate", None, "Aggregate", "Natural Sand", 2.65, "No"),
        ("t", "CHARGES", "Charges", None, None, None, None, None),
    ], "tenant string, name string, description string, short_description string, family_material_type_name string, "
       "material_type_name string, specific_gravity double, is_liquid_admix string")
    uoms = spark.createDataFrame([("t", "60001", "oz", "Ounces"), ("t", "U2", "TN", "Tons"), ("t", "U3", "LB", "Pounds")],
                                 "tenant string, uom string, abbr string, descr string")
    imlb = spark.createDataFrame([("t", "01", "CEM", "B2"), ("t", "01", "CEM", "A7"), ("t", "01", "CEM", " ")],
                                 "tenant string, loc_code string, item_code string, batch_code string")
    icst = spark.createDataFrame([
        ("t", "01", "MIX1", "CEM", 564.0, "U3", 1), ("t", "01", "MIX1", "OLD", None, "U3", 2),
        ("t", "02", "MIX2", "CEM", 500.0, "U3", 1), ("t", "02", "MIX2", "GONE", 10.0, "U3", 2),
    ], "tenant string, loc_code string, item_code string, const_item_code string, qty double, qty_uom string, sort_num int")
    settings = spark.createDataFrame([("t", "MM/dd/yyyy")], "tenant string, date_format string")
    return iloc, imst, cats, uoms, imlb, icst, settings
