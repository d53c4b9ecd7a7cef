"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

A 64-bit fingerprint is the majority vote, bit by bit, over the hashes of a text's word shingles.
Fingerprints within ``max_bits`` of each other are linked, and documents reachable over links form a group.

The search uses the generalised pigeonhole principle.  The 64 bits are split into parts, correlated bits together, and each part
gets a threshold of its own such that ``sum(threshold + 1) = max_bits + 1``.  Two fingerprints within
``max_bits`` then agree up to the threshold on at least one part.  A dynamic program picks the thresholds with the fewest
estimated candidates.  The estimate comes from a bounded sample and steers the cost only; the links
found are the same for any choice.

Many near copies can share one part.  Such crowded buckets aren't compared pair by pair: their
fingerprints are grouped by the points half-way between them, of which each belongs to a few fingerprints only.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from slumpline.llm.common import connected_components, fields, map_batches, sized, text_bytes, unpacked
from slumpline.session import cut_lineage

BITS = 64
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The text's fingerprint as a signed long; 0 for a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_digest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        some = b"".join([digest(joined[a:b], 42) for a, b in zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE], strict=False)])
        ones += np.unpackbits(np.frombuffer(some, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big", signed=True)


def fingerprints(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_key, fingerprint) for every row of ``documents``; ``text_key`` is a hash of the exact text."""
    schema = StructType([StructField("doc_id", documents.schema[id_col].dataType), StructField("text_key", LongType()), StructField("fingerprint", LongType())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t, shingle_words) for t in text_bytes(batch.column(2))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], schema.fieldNames())

    return map_batches(documents.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")), work, schema)


def _masks(sample: np.ndarray, parts: int) -> list[list[int]]:
    """The bit numbers of each part: the most correlated bits are put together."""
    bits = ((sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)).astype(float)
    bits -= bits.mean(axis=0)
    spread = np.sqrt((bits**2).sum(axis=0)) + 1e-9
    close = np.abs(bits.T @ bits) / spread[:, None] / spread[None, :]
    left, out = list(range(BITS)), []
    for i in range(parts):
        width = len(left) // (parts - i)
        part = [left.pop(int(np.argmax(close[np.ix_(left, left)].sum(axis=0))))]
        while len(part) < width:
            part.append(left.pop(int(np.argmax(close[np.ix_(part, left)].sum(axis=0)))))
        out.append(sorted(part))
    return out


def search_plan(sample: np.ndarray, total: int, max_bits: int = 2, most_parts: int = 4) -> list[tuple[list[int], int]]:
    """The parts to search, as (bit numbers, threshold); parts that need no search are left out.

    For each number of parts, a dynamic program over the parts minimises probes plus expected
    candidates, estimated from the pairs of ``sample`` and never below what random bits would give.
    """
    best = (math.inf, [])
    for parts in range(1, most_parts + 1):
        masks = _masks(sample, parts)
        costs = []
        for bits in masks:
            mask = np.uint64(sum(1 << b for b in bits))
            off = np.bitwise_count((sample[:, None] ^ sample[None, :]) & mask)
            pairs, row = max(1, len(sample) * (len(sample) - 1)), [0.0]
            for t in range(max_bits + 1):
                probes = sum(math.comb(len(bits), k) for k in range(t + 1))
                share = max((np.count_nonzero(off <= t) - len(sample)) / pairs, probes / 2.0 ** len(bits))
                row.append(total * probes + total * total * share / 2)
            costs.append(row)
        # table[s]: the least cost with thresholds + 1 adding up to s so far, and the thresholds
        table = {0: (0.0, [])}
        for row in costs:
            step: dict[int, tuple[float, list[int]]] = {}
            for s, (cost, chosen) in table.items():
                for up in range(max_bits + 2 - s):
                    new = (cost + row[up], [*chosen, up - 1])
                    if s + up not in step or new[0] < step[s + up][0]:
                        step[s + up] = new
            table = step
        cost, chosen = table[max_bits + 1]
        if cost < best[0]:
            best = (cost, [(bits, t) for bits, t in zip(masks, chosen, strict=True) if t >= 0])
    return best[1]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _flips(bits: list[int], radius: int) -> list[int]:
    """All differences of up to ``radius`` of the given bits, as signed longs."""
    found = [sum(1 << b for b in some) for k in range(radius + 1) for some in itertools.combinations(bits, k)]
    return [_signed(x) for x in found]


def links(distinct: DataFrame, max_bits: int = 2, sample_rows: int = 2048, crowded: int = 64) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``distinct`` has one row per ``fingerprint``.  Pairs are emitted as found in buckets of up to
    ``crowded`` fingerprints; in larger ones a set of links with the same connected groups is.
    """
    total = distinct.count()
    rows = distinct.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(sample_rows).collect()
    if len(rows) < 2:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).where("a <> b")
    plan = search_plan(np.array([r[0] for r in rows], np.int64).view(np.uint64), total, max_bits)

    def keys(probing: bool) -> DataFrame:
        each = []
        for i, (bits, radius) in enumerate(plan):
            own = F.col("fingerprint").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
            flips = _flips(bits, radius) if probing else [0]
            each += [F.struct(F.lit(i).alias("part"), own.bitwiseXOR(F.lit(x)).alias("value")) for x in flips]
        return distinct.select("fingerprint", F.explode(F.array(*each)).alias("key")).select("fingerprint", "key.part", "key.value")

    index = keys(False)
    sizes = index.groupBy("part", "value").agg(F.count("*").alias("n")).where("n > 1")
    full = sized(cut_lineage(sizes.where(F.col("n") > crowded).select("part", "value")))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    right = index.join(full, ["part", "value"], "left_anti").withColumnRenamed("fingerprint", "b")
    pairs = keys(True).withColumnRenamed("fingerprint", "a").join(right, ["part", "value"]).where((F.col("a") < F.col("b")) & near)

    # Two fingerprints within max_bits share a point at most half of that, rounded up, away from both.
    # A point has few fingerprints so close to it, however many near copies there are.
    packed = keys(True).join(full, ["part", "value"], "left_semi").select("fingerprint").distinct()
    half = (max_bits + 1) // 2
    points = packed.select("fingerprint", F.explode(F.lit(_flips(list(range(BITS)), half))).alias("flip"))
    around = points.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point")).agg(
        F.sort_array(F.collect_list("fingerprint")).alias("near")
    ).where(F.size("near") > 1)
    if max_bits % 2 == 0:
        starred = around.select(F.col("near")[0].alias("a"), F.explode("near").alias("b")).where("a <> b")
    else:
        starred = around.select(F.explode("near").alias("a"), "near").select("a", F.explode("near").alias("b")).where((F.col("a") < F.col("b")) & near)
    return pairs.select("a", "b").unionByName(starred)


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row: component_id is the smallest doc_id reachable over links.

    Texts are lower-cased (A-Z) and split at ASCII white space.  A text of fewer words than a shingle is
    one shingle; a null, empty or blank text has fingerprint 0 and is linked like any other.  Repeated
    rows come out as often as they came in.  A group whose ids are all null has a null component_id.
    """
    marked, groups = _grouped(documents, id_col, text_col, shingle_words, max_bits)
    least = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = groups.join(least, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _first(doc_id: str, text_key: str) -> list[Column]:
    """The smallest id with the hash of its text; rows without an id count only if there are no others."""
    return [F.min(doc_id).alias("first"), F.coalesce(F.min_by(text_key, doc_id), F.min(text_key)).alias("first_key")]


def _grouped(documents: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprints of all rows, and (fingerprint, first, first_key, root) of the different ones.

    ``first`` and ``first_key`` are the smallest id and the hash of its text; ``root`` is the same in all of a group.
    """
    marked = cut_lineage(fingerprints(documents, id_col, text_col, shingle_words))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(*_first("doc_id", "text_key")))
    found = connected_components(links(distinct, max_bits))
    return marked, distinct.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", "first_key", F.coalesce("component", "fingerprint").alias("root")
    )


def one_of_each(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, all columns kept; repeated rows once.

    An id may stand for several texts; those of different groups all stay.
    """
    _, groups = _grouped(documents, id_col, text_col, shingle_words, max_bits)
    kept = groups.groupBy("root").agg(*_first("first", "first_key")).select(F.col("first").alias("of"), F.col("first_key").alias("kept_key"))
    rows = documents.select(fields(documents), F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"))
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_key") == F.col("kept_key")), "left_semi")
    return unpacked(rows.dropDuplicates(["doc_id", "text_key"]), documents.columns)
