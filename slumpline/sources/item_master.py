"""Item-master dumps of a dispatch database: seven relational tables extracted into landing form.

Tables and their key columns (every table also carries ``tenant``):

* ``locn``  locations (plants): ``loc_code``, ``descr``
* ``imst``  items, materials and mixes alike: ``item_code``, ``descr``, ``short_descr``, ``item_cat``,
  ``purch_uom``; mix items also ``strgth``, ``days_to_strgth``, ``air_pct``, ``slump``, ``min_slump``,
  ``max_slump`` (text), ``max_load_size``, ``max_water``, ``water_cem_ratio``
* ``iloc``  item at location: ``loc_code``, ``item_code``, ``spec_grav``, ``curr_std_cost``,
  ``inactive_code`` and the plant overrides ``air_pct``, ``slump``, ``min_slump``, ``max_slump``,
  ``max_batch_size``, ``water_cem_ratio``
* ``icst``  mix constituents: ``loc_code``, ``item_code`` (the mix), ``const_item_code``, ``qty``,
  ``qty_uom``, ``sort_num``
* ``imlb``  batch panel codes: ``loc_code``, ``item_code``, ``batch_code``
* ``icat``  item categories: ``item_cat``, ``descr``, ``short_descr``, ``item_type``
* ``uoms``  units: ``uom``, ``abbr``, ``descr``

Extraction cleans every text column (U+00A0 to a space, trimmed), tags each row
with its table name and numbers the rows of each table in key order.  The
numbering is dense and distributed: a global sort range-partitions the rows,
each row's position inside its partition comes from
``monotonically_increasing_id``, and a table with one row per partition supplies
the offsets.  No window runs over a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slumpline.operators.common import dense_row_numbers, dense_row_numbers_per
from slumpline.sources.flat_xml import landing_text

KEY_ORDER = {
    "locn": ["loc_code"],
    "imst": ["item_code"],
    "iloc": ["loc_code", "item_code"],
    "icst": ["loc_code", "item_code", "const_item_code"],
    "imlb": ["loc_code", "item_code", "batch_code"],
    "icat": ["item_cat"],
    "uoms": ["uom"],
}
TABLE_LABELS = {"locn": "LOCN", "imst": "IMST", "iloc": "ILOC", "icst": "ICST", "imlb": "IMLB", "icat": "ICAT", "uoms": "UOMS"}


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Every string column with U+00A0 replaced by a space and trimmed."""
    return df.select(*[
        landing_text(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields
    ])


def extract_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven landing tables: cleaned text, ``table_name`` and ``row_number`` in key order per tenant."""
    out = {}
    for name, order in KEY_ORDER.items():
        cleaned = clean_text_columns(tables[name]).withColumn("table_name", F.lit(TABLE_LABELS[name]))
        out[name] = dense_row_numbers_per(cleaned, "tenant", order)
    return out


def landing_records(extracted: dict[str, DataFrame]) -> DataFrame:
    """All seven landing tables as one long table: (tenant, table_name, row_number, record as JSON)."""
    parts = None
    for name, df in extracted.items():
        rec = df.select(
            "tenant", "table_name", "row_number",
            F.to_json(F.struct(*[c for c in df.columns if c not in ("tenant", "table_name", "row_number")])).alias("record"),
        )
        parts = rec if parts is None else parts.unionByName(rec)
    return parts
