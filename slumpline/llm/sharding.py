"""Contiguous shards of nearly equal size, cut from a running total of bytes over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slumpline.session import cut_lineage

PARTITION_SHIFT = 33  # monotonically_increasing_id: partition number above, row number below


def sharded(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) per row, in the order in which the table is read.

    ``size`` is the UTF-8 length of the text (0 for null) plus 1.  Each partition's rows and bytes are added up; a
    small table of these totals gives every partition its offset.  A row goes to the shard in whose
    equal share of all bytes its middle lies, so shards differ by less than the largest document.
    ``slot`` numbers the rows of a shard from 0.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("row"),
    )
    rows = cut_lineage(rows).withColumn("part", F.shiftright("row", PARTITION_SHIFT))

    # One row for each partition, so that the window and the broadcast stay small whatever the number of documents.
    totals = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"), F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("running", F.sum("size").over(inside)).withColumn("number", F.row_number().over(inside))
    placed = placed.join(F.broadcast(offsets), "part")
    middle = F.col("bytes_before") + F.col("running") - F.col("size") / 2
    placed = placed.withColumn("shard", F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int"))
    placed = placed.withColumn("number", F.col("rows_before") + F.col("number"))
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).cast("long").alias("slot")
    )
