"""Streaming jobs over the stored tables, run to completion (available-now trigger).

Each job streams one stored table as its source and keeps its sink and streaming
checkpoint in a fresh folder under ``spark.checkpoint.dir``.  It returns the sink
as it stands once every available line has been processed.  A long-running
deployment calls the ``slumpline.streaming`` starters with a processing-time
trigger and fixed folders instead.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from slumpline.session import scratch_dir
from slumpline.sources.tables import Tables, table_path
from slumpline.streaming import batched, landing

DEFAULT_SINCE = dt.datetime(2026, 1, 1)


def _stream_of(spark: SparkSession, base_dir: str, name: str, **options) -> DataFrame:
    """``name`` as a file stream: a table folder is streamed as is, a one-file table through a file filter."""
    schema = Tables(spark, base_dir).__getattr__(name).schema
    reader = spark.readStream.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    path = table_path(base_dir, name)
    if path.endswith(".parquet") and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def recently_batched_stream(spark: SparkSession, base_dir: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Items weighed on tickets since ``since``, kept current by a stream over the ticket lines."""
    run = scratch_dir(spark, f"recently-batched-{uuid.uuid4().hex}")
    lines = _stream_of(spark, base_dir, "tickets")
    query = batched.start_item_counts(lines, since, f"{run}/items", f"{run}/checkpoint")
    query.awaitTermination()
    return batched.read_item_counts(spark, f"{run}/items", Tables(spark, base_dir).staged_materials)


def land_xml_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tenant's XML item landed once, by a stream over the item records."""
    run = scratch_dir(spark, f"xml-landing-{uuid.uuid4().hex}")
    records = _stream_of(spark, base_dir, "xml_items")
    query = landing.start_landing(records, f"{run}/landed", f"{run}/checkpoint")
    query.awaitTermination()
    return landing.read_landed(spark, f"{run}/landed")
