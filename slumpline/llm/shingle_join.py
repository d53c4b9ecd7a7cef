"""Documents whose sets of word shingles are nearly the same, found by an exact join with signature trees.

Two sets are similar if their intersection is at least ``percent`` of their union.  Documents reachable over similar sets form a group.

First the work is split into blocks.  Every set is cut into parts by the hashes of its shingles, into more parts than similar sets
of about that size can have differences.  So similar sets have a part in common, and sets connected over
common parts make up a block.  Most documents share no part with any other and drop out here.

Each block is then joined by signature trees.  A leaf is a set with a bitmap of its shingles.  An inner node has its
children's bitmaps combined by OR and the range of their sizes.  Pairs of nodes are followed from the roots down, and
a pair is left as soon as the bits that both have can't make up the overlap that its sizes call for.  What is left at the leaves is compared exactly.
Only connections count, so pairs already connected are skipped and a group of thousands of near copies gives no more links than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from slumpline.llm.common import connected_components, map_batches, sized, text_bytes
from slumpline.session import cut_lineage

SHINGLES_AT_ONCE = 1 << 16
WELL_FILLED = 4  # shingles of a part that is still telling without one of them
FAN_OUT = 8
BITS_PER_SHINGLE = 32
MOST_BITS = 1 << 28  # of all leaves of a task; fewer bits only make the bounds looser
PAIR_WORDS = 1 << 20  # bitmap words compared at once
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: bytes, shingle_words: int = 5) -> np.ndarray:
    """The sorted distinct hashes of the text's shingles; a text of fewer words is one shingle, one without words has none."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest, found = xxhash.xxh64_digest, []
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        some = zip(starts[at : at + SHINGLES_AT_ONCE], ends[at : at + SHINGLES_AT_ONCE], strict=False)
        found.append(np.unique(np.frombuffer(b"".join([digest(joined[a:b]) for a, b in some]), np.uint64)))
    return found[0] if len(found) == 1 else np.unique(np.concatenate(found))


def size_bands(largest: int, percent: int) -> list[int]:
    """The first sizes of successive bands, up to the second one beyond ``largest``; similar sets lie in one band or in neighbouring ones."""
    firsts = [1]
    while len(firsts) < 3 or firsts[-3] <= largest:
        firsts.append(max(firsts[-1] + 1, 100 * (firsts[-1] - 1) // percent + 1))
    return firsts


def part_keys(shingles: np.ndarray, percent: int = 80) -> np.ndarray:
    """Keys of which any two similar sets have one in common.

    For its own band and the one below, a set is cut into one part more than similar sets of these bands can have differences, so one part is
    the same in both.  If that can only be one of ``empty`` empty parts, fewer than ``empty`` others have two differences or more.  So of
    ``empty`` well-filled parts one has a single difference, and keys of these parts without each of their shingles are enough.
    A set with too few such parts has its lowest hashes as keys: similar sets share one.  Single shingles are a last resort, since common ones connect unlike sets.
    """
    if not len(shingles):
        return np.empty(0, np.int64)
    firsts = size_bands(len(shingles), percent)
    band = int(np.searchsorted(firsts, len(shingles), side="right")) - 1
    mixed, found = (shingles ^ (shingles >> np.uint64(29))) * MIX, []
    for at in range(max(0, band - 1), band + 1):
        most = (firsts[at + 1] + firsts[at + 2] - 2) * (100 - percent) // (100 + percent)
        part = (shingles >> np.uint64(32)) * np.uint64(most + 1) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        label = np.full(1, at + 1, np.uint64) * MIX
        sums = np.add.reduceat(mixed, first)
        found.append((sums ^ part[first]) * MIX ^ label)
        if empty := most + 1 - len(first):
            sizes = np.diff(first, append=len(shingles))
            filled = (sizes >= WELL_FILLED) & (part[first] < 8 + most // 16)
            inside = np.repeat(filled, sizes)
            found.append(((np.repeat(sums, sizes) - mixed)[inside] ^ part[inside]) * MIX ^ label)
            if filled.sum() < empty:
                found.append(~shingles[: most + 1] * MIX ^ label)
    return np.concatenate(found).view(np.int64)


class SignatureTree:
    """Sets in the order of their lowest hashes, which similar sets tend to share, under nodes of ``FAN_OUT`` children."""

    def __init__(self, ids: list[int], sets: list[np.ndarray], bits: int, height: int = 0):
        order = sorted(range(len(sets)), key=lambda i: (sets[i][:2].tolist(), len(sets[i])))
        self.ids, self.sets = [ids[i] for i in order], [sets[i] for i in order]
        maps, row = np.empty((len(sets), bits // 64), np.uint64), np.zeros(bits, bool)
        for i, s in enumerate(self.sets):
            at = s & np.uint64(bits - 1)
            row[at] = True
            maps[i] = np.packbits(row).view(np.uint64)
            row[at] = False
        sizes = np.array([len(s) for s in self.sets])
        #: By level, from the leaves up: bitmaps, least and largest sizes, and the most shingles that a set has beyond its bits.
        self.levels = [(maps, sizes, sizes, sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64))]
        while len(self.levels[-1][1]) > 1 or len(self.levels) < height:
            own, least, largest, beyond = self.levels[-1]
            at = np.arange(0, len(least), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(own, at), np.minimum.reduceat(least, at), np.maximum.reduceat(largest, at), np.maximum.reduceat(beyond, at)))


def _may_overlap(x: tuple, y: tuple, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether nodes ``i`` of level ``x`` and ``j`` of ``y`` can hold similar sets."""
    least_i, least_j, most_i, most_j = x[1][i], y[1][j], x[2][i], y[2][j]
    fits = (100 * most_i >= percent * least_j) & (100 * most_j >= percent * least_i)
    both = np.bitwise_count(x[0][i] & y[0][j]).sum(axis=1, dtype=np.int64) + np.minimum(x[3][i], y[3][j])
    return fits & ((100 + percent) * np.minimum(both, np.minimum(most_i, most_j)) >= percent * (least_i + least_j))


def tree_links(left: SignatureTree, right: SignatureTree, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of the two trees (or of one, given twice) with one another."""
    same, found = left is right, []
    group = np.arange(len(left.ids) + (0 if same else len(right.ids)))
    shift = 0 if same else len(left.ids)
    step = max(1, PAIR_WORDS // (FAN_OUT**2 * left.levels[0][0].shape[1]))
    todo = [(len(left.levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while todo:
        level, i, j = todo.pop()
        if len(i) > step * FAN_OUT**2:
            todo += [(level, i[: -step * FAN_OUT**2], j[: -step * FAN_OUT**2])]
            i, j = i[-step * FAN_OUT**2 :], j[-step * FAN_OUT**2 :]
        width = FAN_OUT**level
        own, other = group[: len(left.ids)], group[shift:]
        at, to = np.arange(0, len(own), width), np.arange(0, len(other), width)
        low, high = np.minimum.reduceat(own, at)[i], np.maximum.reduceat(other, to)[j]
        apart = (low != high) | (np.maximum.reduceat(own, at)[i] != low) | (np.minimum.reduceat(other, to)[j] != high)
        i, j = i[apart], j[apart]
        near = _may_overlap(left.levels[level], right.levels[level], i, j, percent)
        i, j = i[near], j[near]
        if level:
            child = np.arange(FAN_OUT)
            i, j = ((FAN_OUT * i)[:, None, None] + child[:, None] + 0 * child).ravel(), ((FAN_OUT * j)[:, None, None] + child + 0 * child[:, None]).ravel()
            there = (i < len(left.levels[level - 1][1])) & (j < len(right.levels[level - 1][1])) & ((i <= j) | (not same))
            i, j = i[there], j[there]
            order = np.argsort(-np.abs(i - j), kind="stable")  # neighbours come first: what they connect is skipped later
            if len(i):
                todo.append((level - 1, i[order], j[order]))
            continue
        for a, b in zip(i[::-1].tolist(), j[::-1].tolist(), strict=True):
            if (one := group[a]) == (two := group[b + shift]):
                continue
            x, y = left.sets[a], right.sets[b]
            both = len(x) + len(y) - len(np.union1d(x, y))
            if 100 * both >= percent * (len(x) + len(y) - both):
                found.append((left.ids[a], right.ids[b]))
                group[group == two] = one
    return found


def _joined(rows: Iterator[tuple[int, int, list[int]]], percent: int) -> list[tuple[int, int]]:
    """The links of one task: of the sets of one side (0), or between two sides."""
    sides: dict[int, tuple[list[int], list[np.ndarray]]] = {}
    for side, set_id, shingles in rows:
        ids, sets = sides.setdefault(side, ([], []))
        ids.append(set_id)
        sets.append(shingles)
    largest, total = max(len(s) for _, sets in sides.values() for s in sets), sum(len(sets) for _, sets in sides.values())
    bits = 1 << max(8, min(BITS_PER_SHINGLE * largest, MOST_BITS // total).bit_length())
    trees = [SignatureTree(*side, bits) for side in sides.values()]
    height = max(len(t.levels) for t in trees)
    trees = [t if len(t.levels) == height else SignatureTree(t.ids, t.sets, bits, height) for t in trees]
    return tree_links(trees[0], trees[-1], percent)


def similar_sets(sets: DataFrame, percent: int = 80, most_sets: int = 2048, most_shingles: int = 1 << 20) -> DataFrame:
    """Links (a, b) that connect all similar sets; ``sets`` has block, set_id, n and shingles, one row per set.

    A block with more than ``most_sets`` sets or ``most_shingles`` shingles is dealt out to several trees.  Each pair of
    trees is a task of its own, so that no task holds more than two trees, however large the block.
    """
    trees = F.ceil(F.greatest(F.count("*") / most_sets, F.sum("n") / most_shingles)).cast("int")
    counts = sets.groupBy("block").agg(trees.alias("trees"))
    own = F.pmod(F.xxhash64("set_id"), F.col("trees")).cast("int")
    rows = sets.join(counts, "block").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
    rows = rows.select(
        F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("task"),
        F.when(F.col("own") > F.col("other"), 1).otherwise(0).alias("side"), "set_id", "shingles",
    )
    schema = StructType([StructField("a", LongType()), StructField("b", LongType())])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, int, np.ndarray]]:
        for batch in batches:
            columns = [batch.column(i).to_pylist() for i in range(3)]
            shingles = batch.column(3)
            for k, (task, side, set_id) in enumerate(zip(*columns, strict=True)):
                yield task, side, set_id, np.array(shingles[k].values).view(np.uint64)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(tasks(batches), key=lambda r: r[0]):
            if found := _joined((r[1:] for r in rows), percent):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"])

    return map_batches(rows.repartition("task").sortWithinPartitions("task", "side"), work, schema)


def marked_documents(documents: DataFrame, id_col: str, text_col: str, shingle_words: int, percent: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, set_id, keys) per row; ``set_id`` is a hash of the set, null for an empty one."""
    schema = StructType([
        StructField("doc_id", documents.schema[id_col].dataType), StructField("text_key", LongType()), StructField("n_shingles", IntegerType()),
        StructField("set_id", LongType()), StructField("keys", ArrayType(LongType())),
    ])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in text_bytes(batch.column(2))]
            ids = [xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
            keys = pa.array([part_keys(s, percent) for s in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array([len(s) for s in sets], pa.int32()), pa.array(ids, pa.int64()), keys], schema.fieldNames())

    return map_batches(documents.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")), work, schema)


def near_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) per row: ``component_id`` is the smallest doc_id reachable over similar sets.

    Texts are lower-cased (A-Z) and split at ASCII white space.  A text of fewer words than a shingle is one shingle.  A
    null, empty or blank text has no shingles and forms a group of its own.  Repeated rows come out as often as
    they came in.  A group whose ids are all null has a null component_id.  An empty table gives an empty result.
    """
    marked = cut_lineage(marked_documents(documents, id_col, text_col, shingle_words, percent))
    keys = marked.where("set_id IS NOT NULL").select("set_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high").select("key", "low")
    edges = keys.join(shared, "key").select(F.col("set_id").alias("a"), F.col("low").alias("b"))
    blocks = connected_components(edges)
    blocks = cut_lineage(blocks.unionByName(blocks.select(F.col("component").alias("node"), "component")).distinct())

    # One text for each set in a block.
    texts = marked.join(sized(blocks), F.col("set_id") == F.col("node")).groupBy("set_id").agg(F.min("text_key").alias("of_text"), F.first("component").alias("block"), F.first("n_shingles").alias("n"))
    given = documents.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    found = given.join(sized(cut_lineage(texts)), F.col("text_key") == F.col("of_text")).groupBy("set_id", "block", "n").agg(F.first("text").alias("text"))
    schema = StructType([StructField("set_id", LongType()), StructField("block", LongType()), StructField("n", IntegerType()), StructField("shingles", ArrayType(LongType()))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, shingle_words).view(np.int64) for t in text_bytes(batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sets, pa.list_(pa.int64()))], schema.fieldNames())

    sets = cut_lineage(map_batches(found, work, schema))
    roots = connected_components(similar_sets(sets, percent)).withColumnRenamed("node", "of")
    distinct = marked.where("set_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    distinct = distinct.join(roots, F.col("set_id") == F.col("of"), "left").select("set_id", "first", F.coalesce("component", "set_id").alias("root"))
    least = distinct.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = distinct.join(least, "root").select(F.col("set_id").alias("of_set"), "component_id")
    rows = marked.join(groups, F.col("set_id") == F.col("of_set"), "left")
    component = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return rows.select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"), component.alias("component_id"))
