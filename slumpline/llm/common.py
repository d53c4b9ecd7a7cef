"""Helpers shared by the text operators: sized joins, connected components and Arrow mapping."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slumpline.session import cut_lineage

# A side of a join is broadcast up to this many narrow rows (tens of megabytes); beyond it both sides are shuffled.
BROADCAST_ROWS = 500_000


def sized(stored: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``stored`` (a checkpointed table of narrow rows) marked for broadcast when it holds at most ``max_rows`` rows.

    It spares the shuffle of the wide side.  A larger table is joined by a shuffle, with the same result.
    """
    return F.broadcast(stored) if stored.count() <= max_rows else stored


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType) -> DataFrame:
    """``df`` through ``work``, one iterator of Arrow batches per partition."""
    return df.mapInArrow(work, schema)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in slices of a few rows, so that what is made of their texts never piles up for a whole batch."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def fields(documents: DataFrame, without: str | None = None) -> Column:
    """All columns of ``documents`` but one as a struct ``row``, so that no name can clash with those of an operator."""
    return F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != without]).alias("row")


def unpacked(rows: DataFrame, columns: list[str], **replaced: Column) -> DataFrame:
    """``rows`` with the columns packed by ``fields``; ``replaced`` gives new values for some."""
    return rows.select(*[F.lit(replaced[c]).alias(c) if c in replaced else F.col("row")[c].alias(c) for c in columns])


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; a null text counts as empty."""
    return [t or b"" for t in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: longs) that isn't the smallest of its component.

    Alternates two steps until nothing changes: each node links its larger neighbours to its smallest
    neighbour, then its smaller ones.  Minima are partial aggregates and the joins on a node can be split,
    so a node with very many links isn't handled by one task.  The number of steps grows with the
    logarithm of the longest chain.
    """
    edges = cut_lineage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = None
    while True:
        seen = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == before or not seen[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = seen
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = cut_lineage(small.unionByName(low.select("a", F.col("low").alias("b"))).distinct())


def laid_out(text: str) -> Column:
    """Whether lines carry meaning by their order and repetition, as in code, tables and verse: four or more, few of which end a sentence."""
    lines = F.regexp_count(text, F.lit(r"(?md)\S[^\S\n]*$"))
    sentences = F.regexp_count(text, F.lit(r"""(?md)[.!?\u2026\u3002]["'\u201d\u2019\u00bb)\]]*[^\S\n]*$"""))
    return F.coalesce((lines >= 4) & (sentences * 2 < lines), F.lit(False))
