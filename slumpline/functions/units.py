"""Unit tables: recipe quantities to kilograms and material costs to cost per metric ton.

The tables are data (alias lists with a formula each).  They compile to one
``CASE`` expression over the normalized unit text, so conversion stays inside
generated code with no join.  Aliases compare trimmed and case-insensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from slumpline.functions.text import key

# Pounds to kilograms and fluid ounces to the density-scaled factor used by the loaders.
LB = 0.45359240000781
OZ = 0.0651984837440621
GALLONS_PER_LITRE = 0.26417205
LITRES_PER_CUBIC_YARD = 201.974026
SACK_KG = 94 * LB

# Recipe quantity units, grouped by the conversion they share.
QTY_POUNDS = ("LB", "Pounds")
QTY_KILOGRAMS = ("KG", "Kilograms", "kg/m^3")
QTY_GRAMS = ("GR",)
QTY_OUNCES = ("OZ", "LQ OZ", "Ounces", "Fluid Oz", "fl oz", "FO")
QTY_GALLONS = ("GL", "GA", "GAL", "Gallons")
QTY_CUBIC_YARDS = ("CY", "CYD", "Cubic Yards")
QTY_LITRES = ("L", "LT", "LI", "Liters", "Litre")
QTY_MILLILITRES = ("ML", "Ml-liter", "Milliliters", "ml/m3", "ml/m^3", "CC")
QTY_PER_CUBIC_YARD = ("Per Cubic Yard",)
QTY_BAGS = ("DS", "BG", "BAG", "BAGS")
QTY_EACH = ("EA", "Each")

# Per-hundredweight admixture doses, converted with the mix's own binder totals.
DOSE_OZ_CWT_CM = ("CW", "oz/cwt CM", "OZ/CWT")
DOSE_OZ_CWT_C = ("oz/cwt C",)
DOSE_ML_CKG_CM = ("ML/CKg", "ML/CKg CM", "ml/100kg", "mL/100kg CM")
DOSE_ML_CKG_C = ("mL/100kg C",)

QUANTITY_ALIASES = (
    QTY_POUNDS + QTY_KILOGRAMS + QTY_GRAMS + QTY_OUNCES + QTY_GALLONS + QTY_CUBIC_YARDS + QTY_LITRES
    + QTY_MILLILITRES + QTY_PER_CUBIC_YARD + QTY_BAGS + QTY_EACH
)
DOSAGE_ALIASES = DOSE_OZ_CWT_CM + DOSE_OZ_CWT_C + DOSE_ML_CKG_CM + DOSE_ML_CKG_C
ALL_QUANTITY_ALIASES = QUANTITY_ALIASES + DOSAGE_ALIASES

# Cost units to cost per metric ton.
COST_CUBIC_YARD = ("CY", "$/CY", "$//YD^3", "/y")
COST_GALLON = ("GA", "GL", "$/gal", "$/GL", "Gallons")
COST_OUNCE = ("OZ", "$/oz", "Fluid Oz")
COST_POUND = ("LB", "$/lb", "Pounds")
COST_DRY_OUNCE = ("Dry Oz", "$/Dry Oz")
COST_SHORT_TON = ("TN", "TON", "Tons", "$/Ton", "$/TN")
COST_LITRE = ("L", "LT", "LL", "li", "Liter", "Liters", "Litres", "$/liter")
COST_MILLILITRE = ("ml", "Ml-liter")
COST_CUBIC_METRE = ("/m", "m3", "/m3", "$/m3")
COST_KILOGRAM = ("KG", "$/Kg")
COST_METRIC_TON = ("MT", "TM", "to", "$/MTon", "$/Metric Ton")

COST_ALIASES = (
    COST_CUBIC_YARD + COST_GALLON + COST_OUNCE + COST_POUND + COST_DRY_OUNCE + COST_SHORT_TON + COST_LITRE
    + COST_MILLILITRE + COST_CUBIC_METRE + COST_KILOGRAM + COST_METRIC_TON
)


def _lower(aliases) -> list[str]:
    return [a.lower() for a in aliases]


def _in(unit_key: Column, aliases) -> Column:
    return unit_key.isin(*_lower(aliases))


def unit_key(c) -> Column:
    return key(c)


def is_quantity_unit(unit) -> Column:
    """True for any alias convert_quantities or convert_dosages knows."""
    return F.coalesce(_in(unit_key(unit), ALL_QUANTITY_ALIASES), F.lit(False))


def is_dosage_unit(unit) -> Column:
    return F.coalesce(_in(unit_key(unit), DOSAGE_ALIASES), F.lit(False))


def quantity_kg(q: Column, unit, sg: Column, us: Column, liquid: Column) -> Column:
    """Mass or volume quantity ``q`` in ``unit`` to kilograms; null for other units.

    ``us`` is true for US tenants, ``liquid`` for a liquid admixture (moisture above 0).
    """
    u = unit_key(unit)
    pounds = q * F.lit(LB)
    ounces = q * sg * F.lit(OZ) * F.lit(LB)
    millilitres = q * sg / F.lit(1000.0)
    return (
        F.when(_in(u, QTY_POUNDS), pounds)
        .when(_in(u, QTY_KILOGRAMS), q)
        .when(_in(u, QTY_GRAMS), q / F.lit(1000.0))
        .when(_in(u, QTY_OUNCES), ounces)
        .when(_in(u, QTY_GALLONS), q * sg / F.lit(GALLONS_PER_LITRE))
        .when(_in(u, QTY_CUBIC_YARDS), q * F.lit(LITRES_PER_CUBIC_YARD) * sg / F.lit(GALLONS_PER_LITRE))
        .when(_in(u, QTY_LITRES), q * sg)
        .when(_in(u, QTY_MILLILITRES), millilitres)
        .when(_in(u, QTY_PER_CUBIC_YARD) & us, F.when(F.coalesce(liquid, F.lit(False)), ounces).otherwise(pounds))
        .when(_in(u, QTY_BAGS), F.when(us, ounces).otherwise(millilitres))
        .when(_in(u, QTY_EACH), F.when(us, pounds).otherwise(q))
    )


def dosage_kg(q: Column, unit, sg: Column, cm: Column, c: Column) -> Column:
    """Per-hundredweight dose to kilograms from the mix's cementitious (cm) and cement (c) kg.

    Null unless the binder total used rounds above 0 at 2 decimals.
    """
    u = unit_key(unit)
    cm_ok = F.round(cm, 2) > 0
    c_ok = F.round(c, 2) > 0
    return (
        F.when(_in(u, DOSE_OZ_CWT_CM) & cm_ok, q * sg * F.lit(OZ) * cm / F.lit(100.0))
        .when(_in(u, DOSE_OZ_CWT_C) & c_ok, q * sg * F.lit(OZ) * c / F.lit(100.0))
        .when(_in(u, DOSE_ML_CKG_CM) & cm_ok, q * sg * cm / F.lit(100000.0))
        .when(_in(u, DOSE_ML_CKG_C) & c_ok, q * sg * F.lit(0.00001) * c)
    )


def cost_per_ton(c: Column, unit, sg: Column) -> Column:
    """Cost in ``unit`` to cost per metric ton; null for unknown units or negative cost.

    Units priced by volume need a specific gravity above 0.
    """
    u = unit_key(unit)
    sg_ok = sg.isNotNull() & (sg > 0)
    converted = (
        F.when(_in(u, COST_CUBIC_YARD) & sg_ok, c / F.lit(LITRES_PER_CUBIC_YARD) * F.lit(264.17205) / sg)
        .when(_in(u, COST_GALLON) & sg_ok, c * F.lit(264.17205) / sg)
        .when(_in(u, COST_OUNCE) & sg_ok, c * F.lit(128.0) * F.lit(264.17205) / sg)
        .when(_in(u, COST_POUND), c * F.lit(2204.622719056))
        .when(_in(u, COST_DRY_OUNCE), c * F.lit(16.0) * F.lit(2204.622719056))
        .when(_in(u, COST_SHORT_TON), c * F.lit(1.102311359528))
        .when(_in(u, COST_LITRE) & sg_ok, c * F.lit(1000.0) / sg)
        .when(_in(u, COST_MILLILITRE) & sg_ok, c * F.lit(1000000.0) / sg)
        .when(_in(u, COST_CUBIC_METRE) & sg_ok, c / sg)
        .when(_in(u, COST_KILOGRAM), c * F.lit(1000.0))
        .when(_in(u, COST_METRIC_TON), c)
    )
    return F.when(c.isNotNull() & (c >= 0), converted)


def is_cost_unit(unit) -> Column:
    return F.coalesce(_in(unit_key(unit), COST_ALIASES), F.lit(False))


def is_mass_volume_unit(unit) -> Column:
    """True for the mass and volume aliases convert_quantities converts (not per-hundredweight doses)."""
    return F.coalesce(_in(unit_key(unit), QUANTITY_ALIASES), F.lit(False))


def kg_factor(unit, sg: Column, us: Column, liquid: Column) -> Column:
    """Kilograms per entered unit of a mass or volume quantity (``quantity_kg`` of one unit)."""
    return quantity_kg(F.lit(1.0), unit, sg, us, liquid)


def dose_factor(unit, sg: Column, cm: Column, c: Column) -> Column:
    """Kilograms per entered unit of a per-hundredweight dose, given the mix's binder totals."""
    return dosage_kg(F.lit(1.0), unit, sg, cm, c)
