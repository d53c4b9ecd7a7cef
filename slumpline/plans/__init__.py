"""Jobs bound to stored tables: each function takes (spark, base_dir) and returns a DataFrame.

``base_dir`` is a folder holding one Parquet table per name (``<name>.parquet``).
The functions read only the tables they need; column pruning and filters reach
the Parquet scans.

``sql/`` holds, for some jobs, an independent statement of the same result in
plain SQL over the stored tables (one ``<job>.sql`` file each).  The tests run
it on DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def result_sql() -> dict[str, str]:
    """Job name -> SQL text stating its result, for every ``sql/<job>.sql`` file."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as fh:
                out[name[: -len(".sql")]] = fh.read()
    return out


PLAN_MODULES = ("sheets", "staging", "checks", "catalog", "sources", "streams", "migration")


def jobs() -> dict:
    """Job name -> function(spark, base_dir) for every public job in the plan modules."""
    import importlib
    import inspect

    out = {}
    for mod_name in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"{__name__}.{mod_name}")
        except ModuleNotFoundError:
            continue
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base_dir"]:
                out[name] = fn
    return out


def job(name: str):
    """The job function registered under ``name``."""
    found = jobs()
    if name not in found:
        raise KeyError(f"unknown job {name!r}")
    return found[name]
