"""Compare a Spark job's result with its SQL statement run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "tenant_settings", "material_types", "catalog_plants", "catalog_materials", "catalog_mixes", "catalog_recipes",
    "sheet_rows", "cell_patches", "staged_materials", "mix_lines", "xml_items", "tickets",
)


def duckdb_result(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return None
        return round(float(v), 6) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, str):
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _sort_key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) if not isinstance(x, tuple) else (False, "tuple", str(x)) for x in row)


def compare(spark_df, expected: pd.DataFrame) -> list[str]:
    """Differences between the Spark result and the expected rows (empty when equal as multisets)."""
    got = spark_df.toPandas()
    problems = []
    if list(got.columns) != list(expected.columns):
        return [f"columns differ: spark {list(got.columns)} sql {list(expected.columns)}"]
    cols = list(got.columns)
    a = sorted(rows_of(got, cols), key=_sort_key)
    b = sorted(rows_of(expected, cols), key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} sql {len(b)}")
    sa, sb = set(map(repr, a)), set(map(repr, b))
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"first difference: spark {x} sql {y}")
            break
    only_a = [r for r in a if repr(r) not in sb][:3]
    only_b = [r for r in b if repr(r) not in sa][:3]
    if problems and (only_a or only_b):
        problems.append(f"only in spark: {only_a}; only in sql: {only_b}")
    return problems
