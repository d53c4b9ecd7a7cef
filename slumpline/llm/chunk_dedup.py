"""Removing passages that repeat across documents, by content-defined chunks.

A rolling gear hash over the bytes of a text decides where chunks end, so that the ends depend on the last few bytes only.  An
insertion moves the ends near it and no others, and a repeated passage falls into the same chunks wherever
it stands.  Chunks are compared by digest.  The first document with a chunk keeps it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from slumpline.llm.common import map_batches, sized, text_bytes
from slumpline.session import cut_lineage

GEAR = np.random.default_rng(2024).integers(0, 1 << 32, 256, dtype=np.uint32)
LEAST_BYTES = 16
CUT_BITS = 4  # a chunk ends at one byte in 16, so chunks are LEAST_BYTES + 16 bytes on average
MOST_BYTES = 256


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end (exclusive), always between characters.

    The hash shifts by one bit a byte and adds the byte's gear value, so 32 bytes decide
    it; it is built for all places at once by doubling the reach.
    """
    if not text:
        return []
    raw = np.frombuffer(text, np.uint8)
    rolled = GEAR[raw]
    for reach in (1, 2, 4, 8, 16):
        rolled[reach:] += rolled[:-reach] << np.uint32(reach)
    starts = np.append((raw[1:] & 0xC0) != 0x80, True)  # the next byte begins a character
    cuts = np.flatnonzero((rolled >> np.uint32(32 - CUT_BITS) == 0) & starts) + 1
    ends, last = [], 0
    for end in [*cuts.tolist(), len(text)]:
        while end - last > MOST_BYTES:
            last += MOST_BYTES
            while last > 0 and last < len(text) and not starts[last - 1]:
                last += 1
            ends.append(last)
        if end - last >= LEAST_BYTES or end == len(text) and end > last:
            ends.append(end)
            last = end
    return ends


def chunk_digests(text: bytes, ends: list[int]) -> np.ndarray:
    """The 64-bit digest of each chunk."""
    return np.frombuffer(b"".join([xxhash.xxh3_64_digest(text[a:b]) for a, b in zip([0, *ends[:-1]], ends, strict=False)]), "<i8")


def repeated_chunks(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, gone): the (chunk, digest) pairs that an earlier place already has, for documents with any.

    Places are ordered by document id, then by position.  An id may stand for several texts; the digest tells which
    of them has the chunk.
    """
    schema = StructType([StructField("doc_id", documents.schema[id_col].dataType), StructField("digests", ArrayType(LongType()))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [chunk_digests(text, chunk_ends(text)) for text in text_bytes(batch.column(1))]
            at = np.cumsum([0, *map(len, found)]).astype(np.int32)
            digests = pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(found) if found else np.zeros(0, "<i8")))
            yield pa.RecordBatch.from_arrays([batch.column(0), digests], schema.fieldNames())

    rows = cut_lineage(map_batches(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), work, schema))
    twice = rows.select(F.explode("digests").alias("digest")).groupBy("digest").agg(F.count("*").alias("n")).where("n > 1")
    twice = sized(cut_lineage(twice.select("digest")))
    places = rows.select("doc_id", F.posexplode("digests").alias("chunk", "digest")).join(twice, "digest", "left_semi")
    at = F.struct("doc_id", "chunk")
    firsts = places.groupBy("digest").agg(F.min(at).alias("first"))
    again = places.join(firsts, "digest").where(at != F.col("first"))
    return again.groupBy("doc_id").agg(F.collect_set(F.struct("chunk", "digest")).alias("gone"))


def without_repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_bytes: int = 128) -> DataFrame:
    """(doc_id, text, removed_bytes, removed) per row: the text without repeated passages, and their byte spans.

    A passage is a run of repeated chunks of at least ``least_bytes``; shorter ones stay.  Null texts come out null.
    Equal rows count as one document.
    """
    gone = repeated_chunks(documents, id_col, text_col).select(F.col("doc_id").alias("of"), "gone")
    rows = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.join(gone, F.col("doc_id").eqNullSafe(F.col("of")), "left").select("doc_id", "text", "gone")
    span = ArrayType(ArrayType(IntegerType()))
    schema = StructType([rows.schema["doc_id"], StructField("text", StringType()), StructField("removed_bytes", LongType()), StructField("removed", span)])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = [], []
            for text, chunks in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
                runs: list[list[int]] = []
                if chunks and text:
                    ends = chunk_ends(text)
                    own, ends = chunk_digests(text, ends), [0, *ends]
                    for c in sorted(g["chunk"] for g in chunks if g["chunk"] < len(own) and own[g["chunk"]] == g["digest"]):
                        if runs and runs[-1][1] == ends[c]:
                            runs[-1][1] = ends[c + 1]
                        else:
                            runs.append([ends[c], ends[c + 1]])
                    runs = [r for r in runs if r[1] - r[0] >= least_bytes]
                    edges = [0, *[x for r in runs for x in r], len(text)]
                    text = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                texts.append(text)
                spans.append(runs)
            total = [sum(b - a for a, b in runs) for runs in spans]
            columns = [batch.column(0), pc.cast(pa.array(texts, pa.binary()), pa.string()), pa.array(total, pa.int64()), pa.array(spans, pa.list_(pa.list_(pa.int32())))]
            yield pa.RecordBatch.from_arrays(columns, schema.fieldNames())

    return map_batches(rows, work, schema)
