"""Exact nearest neighbours of binary codes by Hamming distance, with an incremental multi-index.

Codes are cut into segments, each with an index of its own.  A query looks up its segments exactly, then with one bit
flipped, two, and so on.  After radius ``r`` in all ``m`` segments, every code within ``m * (r + 1) - 1`` bits has been seen.  A query ends
when its k-th best verified distance is inside that, so the result is exact for any data.

Equal codes are searched once, under their smallest id, and expanded at the end, to at most ``k`` members each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slumpline.session import cut_lineage

BITS = 64


def sign_codes(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, code): one bit for each of the first 64 numbers, set if it is above zero.

    Null vectors and numbers count as zeros.
    """
    bits = f"transform(slice(coalesce(`{vector_col}`, array()), 1, {BITS}), (x, i) -> if(x > 0, shiftleft(1L, i), 0L))"
    return vectors.select(F.col(id_col).alias("id"), F.expr(f"aggregate({bits}, 0L, (a, b) -> a | b)").alias("code"))


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, segments: int = 4) -> DataFrame:
    """(query_id, id, distance, rank): the ``k`` nearest rows of ``codes`` to each query, ties by id.

    Both tables have ``id`` and ``code``.  A table of fewer than ``k`` rows gives all of them.
    """
    first = Window.partitionBy("code").orderBy("id")
    members = cut_lineage(codes.withColumn("member", F.row_number().over(first)).where(F.col("member") <= k))
    distinct = cut_lineage(members.where("member = 1").select("code", F.col("id").alias("first")))
    total = distinct.count()
    open_ = cut_lineage(queries.select(F.col("code").alias("query")).distinct())
    width = BITS // segments
    low = (1 << width) - 1

    def part(code: str, i: int) -> Column:
        return F.shiftrightunsigned(code, i * width).bitwiseAND(F.lit(low))

    index = distinct.select("code", "first", F.explode(F.array(*[F.struct(F.lit(i).alias("part"), part("code", i).alias("value")) for i in range(segments)])).alias("at"))
    index = cut_lineage(index.select("code", "first", "at.part", "at.value"))
    # All bit patterns of each segment; a radius takes those with so many bits set.
    patterns = codes.sparkSession.range(segments << width).select(F.shiftright("id", width).cast("int").alias("part"), F.col("id").bitwiseAND(F.lit(low)).alias("flip"))
    best = Window.partitionBy("query").orderBy("distance", "first")
    found = codes.where("false").select(F.col("code").alias("query"), "code", F.col("id").alias("first"), F.lit(0).alias("distance"))
    done = found
    worst = open_.withColumn("most", F.lit(BITS + 1))
    for radius in range(width + 1):
        flips = patterns.where(F.bit_count("flip") == radius)
        probes = worst.select("query", "most", F.explode(F.array(*[F.struct(F.lit(i).alias("part"), part("query", i).alias("own")) for i in range(segments)])).alias("at"))
        probes = probes.select("query", "most", "at.part", "at.own").join(flips, "part").withColumn("value", F.col("own").bitwiseXOR(F.col("flip")))
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        met = probes.join(index, ["part", "value"]).where(distance <= F.col("most")).select("query", "code", "first", distance.alias("distance")).distinct()
        merged = found.unionByName(met).distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        merged = cut_lineage(merged.select("query", "code", "first", "distance"))
        reached = merged.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("far"))
        state = worst.select("query").join(reached, "query", "left").select(
            "query", F.when(F.col("n") >= min(k, total), F.col("far")).otherwise(BITS + 1).alias("most")
        )
        covered = segments * (radius + 1) - 1
        worst = cut_lineage(state.where(F.col("most") > covered))
        done = done.unionByName(merged.join(worst, "query", "left_anti"))
        if not worst.count():
            break
        found = merged.join(worst, "query", "left_semi")
    rows = done.join(members, "code").select("query", "id", "distance")
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))).where(F.col("rank") <= k)
    return queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(ranked, "query").select("query_id", "id", "distance", "rank")
