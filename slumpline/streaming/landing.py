"""Land nested XML item records incrementally, each (tenant, kind, id) once.

Records stream in ``record_id`` order and re-sent documents repeat an item id.
Every micro-batch (``foreachBatch``):

1. keeps the lowest ``record_id`` per (tenant, doc_kind, id) inside the batch;
2. drops keys the landing table already holds (left anti join on the key);
3. numbers the new records per tenant after that tenant's highest ``landed_seq``,
   in ``record_id`` order, and appends them to the landing table.

Whether a record lands depends only on the landing table's content, not on the
batch id.  A batch replayed after a stop, or a re-run of the whole stream with a
fresh checkpoint, therefore lands nothing twice.  A Parquet append becomes
visible only when its job commits, so a batch that fails halfway lands nothing
and is simply repeated.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slumpline.operators.common import dense_row_numbers_per

KEY = ["tenant", "doc_kind", "id"]
LANDED_SCHEMA = T.StructType([
    T.StructField("tenant", T.StringType()),
    T.StructField("doc_kind", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("landed_seq", T.LongType()),
])


def _landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing table, or an empty one before the first record lands."""
    try:
        return spark.read.schema(LANDED_SCHEMA).parquet(landing_dir).select(*LANDED_SCHEMA.fieldNames())
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LANDED_SCHEMA)


def new_landings(batch: DataFrame, landed: DataFrame) -> DataFrame:
    """Records of ``batch`` whose key is not landed yet, numbered after each tenant's last landed_seq."""
    firsts = batch.groupBy(*KEY).agg(F.min("record_id").alias("record_id"))
    fresh = firsts.join(landed.select(*KEY), KEY, "left_anti")
    tops = landed.groupBy("tenant").agg(F.max("landed_seq").alias("_top"))
    # The first run lands a tenant's whole backlog, so the numbers come from a global sort, not from a window per tenant.
    numbered = dense_row_numbers_per(fresh, "tenant", ["record_id"], "_rank")
    return numbered.join(tops, "tenant", "left").select(
        *KEY, "record_id", (F.coalesce(F.col("_top"), F.lit(0)) + F.col("_rank")).cast("long").alias("landed_seq")
    )


def start_landing(
    records: DataFrame, landing_dir: str, checkpoint_dir: str, available_now: bool = True, processing_time: str | None = None
):
    """Start the landing stream over ``records`` (a streaming DataFrame of XML item records)."""

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = new_landings(batch.select(*KEY, "record_id"), _landed(spark, landing_dir))
        # Partitioned by tenant, so the anti-join against landed keys can prune to the batch's tenants.
        rows.write.mode("append").partitionBy("tenant").parquet(landing_dir)

    writer = records.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(land)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_landed(spark: SparkSession, landing_dir: str) -> DataFrame:
    return _landed(spark, landing_dir)
