"""Mixing sources to target weights by temperature, realised as whole and partial passes over each source.

A source's weight is its share of all tokens to the power ``exponent``, normalised: 1 keeps the shares, 0 makes all sources equal.
The exponent is found by bisection, as the flattest mixture within a repetition limit or the one with a
target entropy.  The weights times a token budget then say how often each source is passed.  Every pass is a new permutation of
the source's documents, dealt in blocks; the last pass ends in the middle, where the budget does.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slumpline.llm.common import fields, sized, unpacked
from slumpline.session import cut_lineage

BLOCKS = 4096
BLOCK_BITS = 12
# Exponents tried in one pass over the sources: five halvings at a time.
STEPS = 32


def source_tokens(documents: DataFrame, source_col: str, tokens: Column) -> DataFrame:
    """(source, tokens) per source; a null source is one of its own."""
    return documents.groupBy(F.col(source_col).alias("source")).agg(F.sum(tokens).cast("double").alias("tokens"))


def mixing_exponent(totals: DataFrame, most_passes: float | None = 2.0, entropy: float | None = None) -> float:
    """The exponent in 0 to 1 that meets the target, from the table of source totals.

    With ``entropy`` (in nats): the largest exponent whose weights have at least that entropy, or 0.
    Else: the smallest exponent with which no source is passed more than ``most_passes`` times as
    often as the largest one.  Each Spark job evaluates the next five halvings at once, on the executors.
    """
    total, least, most = totals.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if not total or least == most:
        return 1.0
    low, high = 0.0, 1.0
    share = F.col("tokens") / F.lit(total)
    for _ in range(6):
        tried = [low + (high - low) * i / STEPS for i in range(1, STEPS)]
        if entropy is None:
            # the passes of a source relative to the largest one are (most / tokens) ** (1 - exponent)
            good = [(most / least) ** (1 - x) <= most_passes for x in tried]
            at = next((i for i, g in enumerate(good) if g), len(good))
        else:
            sums = totals.agg(*[F.sum(F.pow(share, x)) for x in tried], *[F.sum(F.pow(share, x) * x * F.log(share)) for x in tried]).first()
            n = len(tried)
            at = next((i for i in range(n) if math.log(sums[i]) - sums[n + i] / sums[i] < entropy), n)
        low, high = ([low, *tried])[at], ([*tried, high])[at]
    return high if entropy is None else low


def mixed(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    most_passes: float | None = 2.0, entropy: float | None = None, budget_tokens: float | None = None, seed: int = 0,
) -> DataFrame:
    """The rows of the mixture: a struct ``row`` of all columns, with source, weight, pass_number, block and place.

    ``place`` (0 to 1) is the row's point in the whole mixture; read in its order, every stretch has the
    sources in proportion to their weights.  ``block`` numbers ``BLOCKS`` equal stretches.  A document's
    tokens are taken as a quarter of its UTF-8 bytes, at least 1.  Without ``budget_tokens`` the
    budget is the smallest that uses every document at least once.  Repeated rows share a place.
    """
    tokens = F.ceil(F.coalesce(F.octet_length(text_col), F.lit(0)) / 4 + F.lit(0.25))
    rows = documents.select(
        fields(documents), F.col(source_col).alias("source"),
        tokens.alias("tokens"), F.xxhash64(F.lit(seed), id_col, F.octet_length(text_col)).alias("mark"),
    )
    totals = cut_lineage(source_tokens(documents, source_col, tokens))
    exponent = mixing_exponent(totals, most_passes, entropy)
    powers = totals.agg(F.sum(F.pow("tokens", F.lit(exponent))), F.max(F.pow("tokens", F.lit(1 - exponent)))).first()
    weight = F.pow("tokens", F.lit(exponent)) / F.lit(powers[0] or 1.0)
    budget = budget_tokens if budget_tokens is not None else (powers[0] or 0.0) * (powers[1] or 0.0)
    passes = F.round(weight * F.lit(float(budget)) / F.col("tokens"), 9)
    plan = cut_lineage(totals.select(
        F.col("source").alias("of"), weight.alias("weight"), passes.alias("passes"), F.floor(passes).alias("whole"),
        (F.col("tokens") * (passes - F.floor(passes))).alias("rest"),
    ))
    same = F.col("source").eqNullSafe(F.col("of"))

    # Where the last pass ends: the block in which the running total reaches the budget, then the document in it.
    # Rows of this table are narrow: no texts.
    light = rows.select("source", "tokens", "mark").join(sized(plan.where("rest > 0")), same)
    key = _order("mark", F.col("whole"))
    light = light.select("source", "tokens", "rest", key.alias("key"), _block(key).alias("block"))
    blocks = light.groupBy("source", "block").agg(F.sum("tokens").alias("n"), F.max("rest").alias("rest"))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = blocks.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).where("before < rest AND before + n >= rest")
    ends = cut_lineage(ends.select(F.col("source").alias("of"), F.col("block").alias("end"), "before"))
    last = light.join(sized(ends), same & (F.col("block") == F.col("end")))
    running = F.sum("tokens").over(Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, 0))
    cuts = last.withColumn("sum", F.col("before") + running).where("sum - tokens / 2 <= rest").groupBy("of").agg(F.max("key").alias("cut"))
    ends = ends.join(cuts.withColumnRenamed("of", "cut_of"), F.col("of").eqNullSafe(F.col("cut_of")), "left").select(
        F.col("of").alias("end_of"), F.coalesce("cut", _first_key("end") - 1).alias("cut")
    )
    plan = cut_lineage(plan.join(ends, F.col("of").eqNullSafe(F.col("end_of")), "left").drop("end_of"))

    found = rows.join(sized(plan), same)
    extra = F.when(_order("mark", F.col("whole")) <= F.col("cut"), 1).otherwise(0)
    found = found.withColumn("times", (F.col("whole") + extra).cast("int")).where("times > 0")
    found = found.select("row", "source", "weight", "passes", "mark", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("pass_number"))
    point = (F.col("pass_number") + _order("mark", F.col("pass_number")) / F.lit(2.0**62)) / F.greatest("passes", F.col("pass_number") + 1e-9)
    place = F.least(point, F.lit(1 - 1e-12))
    return found.select("row", "source", "weight", "pass_number", F.floor(place * BLOCKS).alias("block"), place.alias("place"))


def _order(mark: str, number: Column) -> Column:
    """A document's place (0 to 2**62) in the permutation of pass ``number``."""
    return F.shiftrightunsigned(F.xxhash64(mark, number.cast("long")), 2)


def _block(key: Column) -> Column:
    return F.shiftright(key, 62 - BLOCK_BITS)


def _first_key(block: str) -> Column:
    return F.shiftleft(F.col(block), 62 - BLOCK_BITS)


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mixture in its order, with the columns of ``documents``; a document comes once for each pass that has it.

    Written to files, each file is a stretch of the mixture with all sources in proportion.
    """
    return unpacked(mixed(documents, **options).orderBy("place"), documents.columns)
