"""Streaming jobs: a stop and restart from the checkpoint, and a re-run, give the batch answer."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from slumpline.sources.tables import read_table
from slumpline.streaming import landing
from tests.sqlcheck import compare

SINCE = dt.datetime(2026, 1, 1)


def _write_parts(df, folder: str, order: str, parts: int) -> list[str]:
    """Split ``df`` into ``parts`` files by ``order`` (arrival order), one folder per part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    out = []
    for i in range(1, parts + 1):
        path = os.path.join(folder, f"part-{i}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        out.append(path)
    return out


def _stage_files(staged: list[str], incoming: str) -> None:
    """Link the listed part files into the watched folder (as an uploader would add them)."""
    for path in staged:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name), os.path.join(incoming, f"{os.path.basename(path)}-{name}"))


def test_landing_lands_each_item_once_across_restarts_and_reruns(spark, small_dir, tmp_path):
    items = read_table(spark, small_dir, "xml_items")
    parts = _write_parts(items, str(tmp_path / "parts"), "record_id", 3)
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    landed = str(tmp_path / "landed")

    _stage_files(parts[:1], str(incoming))
    stream = spark.readStream.schema(items.schema).option("maxFilesPerTrigger", 1).parquet(str(incoming))
    landing.start_landing(stream, landed, str(tmp_path / "ckpt")).awaitTermination()
    _stage_files(parts[1:], str(incoming))
    stream = spark.readStream.schema(items.schema).option("maxFilesPerTrigger", 1).parquet(str(incoming))
    landing.start_landing(stream, landed, str(tmp_path / "ckpt")).awaitTermination()
    # Re-run the whole stream from the start with a fresh checkpoint: nothing lands twice.
    landing.start_landing(stream, landed, str(tmp_path / "ckpt-rerun")).awaitTermination()

    got = landing.read_landed(spark, landed)
    firsts = items.groupBy("tenant", "doc_kind", "id").agg(F.min("record_id").alias("record_id"))
    want = firsts.withColumn(
        "landed_seq", F.row_number().over(Window.partitionBy("tenant").orderBy("record_id")).cast("long")
    ).toPandas()
    assert got.count() == got.select("tenant", "doc_kind", "id").distinct().count()
    assert not compare(got, want)
