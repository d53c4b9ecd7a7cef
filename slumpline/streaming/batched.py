"""Keep the recently-batched item list current while batch ticket lines stream in.

Ticket lines arrive in ``loaded_at`` order.  A line can come months after its
ticket date, and about one in a hundred is a re-sent copy that arrives later than
the original.  The stream therefore:

1. keeps lines with a ticket date on or after ``since`` and a non-blank item code;
2. drops re-sent copies with ``dropDuplicatesWithinWatermark`` keyed by tenant,
   ticket (order date, order code, ticket code) and item key, with the watermark on
   ``loaded_at``.  The arrival clock only moves forward, so no line is ever late
   for it, and state for a ticket is kept for ``lateness`` after it was first seen;
3. aggregates the surviving weighings per (tenant, item key): distinct tickets,
   first and last ticket date and the first spelling of the code.  That state holds
   one row per item, bounded by the item count and not by ticket volume;
4. writes the whole item table in complete mode on every micro-batch.  A replayed
   batch rewrites the same rows, so a restart from the checkpoint never
   double-counts.

The staged category of each item joins the stored table afterwards, as a static
lookup.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slumpline.functions.text import clean, key_or_null
from slumpline.operators.adapters import attach_category

TICKET_KEY = ["order_date", "order_code", "tkt_code"]
DEFAULT_LATENESS = "120 days"


def weighings(lines: DataFrame, since: dt.datetime) -> DataFrame:
    """Ticket lines since ``since`` with their item key and trimmed code (blank codes dropped)."""
    return lines.filter(F.col("tkt_date") >= F.lit(since).cast("timestamp")).select(
        "tenant", *TICKET_KEY, "tkt_date", "loaded_at",
        key_or_null(F.col("const_prod_code")).alias("_ik"), clean("const_prod_code").alias("_code"),
    ).filter(F.col("_ik").isNotNull())


def item_counts(lines: DataFrame, since: dt.datetime, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Streaming per-item aggregate of distinct tickets since ``since`` (re-sent copies dropped)."""
    unique = (
        weighings(lines, since)
        .withWatermark("loaded_at", lateness)
        .dropDuplicatesWithinWatermark(["tenant", "_ik", *TICKET_KEY])
    )
    return unique.groupBy("tenant", "_ik").agg(
        F.count("*").alias("tickets"),
        F.min("tkt_date").alias("first_batched"),
        F.max("tkt_date").alias("last_batched"),
        F.min("_code").alias("item_code"),
    )


def start_item_counts(
    lines: DataFrame, since: dt.datetime, sink_dir: str, checkpoint_dir: str, lateness: str = DEFAULT_LATENESS,
    available_now: bool = True, processing_time: str | None = None,
):
    """Start the stream that keeps ``sink_dir`` equal to the per-item counts so far; returns the query.

    Each micro-batch replaces ``sink_dir`` with the complete item table (one row per item).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink_dir)

    writer = (
        item_counts(lines, since, lateness)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_item_counts(spark: SparkSession, sink_dir: str, materials: DataFrame) -> DataFrame:
    """The current recently-batched list: the stream's item table with staged categories."""
    return attach_category(spark.read.parquet(sink_dir), materials)
