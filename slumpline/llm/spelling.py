"""Spelling variants: frequent words that differ by one letter, and the form that each rare variant stands for.

Words are points whose coordinates count their letters.  One inserted or deleted letter moves a point by one, a replaced one by
two, so the variants of a word are found by a range search among the words of each length that they can have.  A K-d tree of a
bounded sample cuts the space into cells of a few thousand words.  A word is indexed in its own cell and
looked up in every cell that comes near enough.  Inside a cell a second tree leaves few candidates, whose letters are compared in order.

A lookup returns counts and the best variant, never pairs, so that its result stays small however many variants a word has.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from slumpline.llm.common import in_slices, map_batches, text_bytes
from slumpline.session import cut_lineage

WORD = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")  # a to z and U+00C0 to U+00FF
AXES = 32  # letters beyond z share the last ones; that never makes two words look farther apart
AXIS = np.array([c - 97 if 97 <= c < 123 else 26 + c % (AXES - 26) for c in range(256)], np.uint8)
LEAF_WORDS = 32
LOOKUPS_AT_ONCE = 10_000
CELLS_AT_ONCE = 1 << 21


def word_counts(documents: DataFrame, text_col: str = "text", least_chars: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n): words of at least ``least_chars`` letters and how often they occur in all texts, if at least ``least_count`` times.

    A word is a run of the letters A to Z, a to z and U+00C0 to U+00FF; only A to Z are lower-cased.  Null texts have no words.
    """
    schema = StructType([StructField("word", StringType()), StructField("n", LongType())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found: Counter[bytes] = Counter()
            for text in text_bytes(batch.column(0)):
                found.update(WORD.findall(text.lower()))
            kept = {w: n for w, n in found.items() if len(w) >= least_chars and (w.isascii() or len(w.decode()) >= least_chars)}
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.binary()).cast(pa.string()), pa.array(kept.values(), pa.int64())], schema.fieldNames())

    counted = map_batches(documents.select(F.col(text_col).alias("text")), work, schema)
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """A row for each word: how often it has the letters of each axis."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(owner * AXES + AXIS[letters], minlength=len(words) * AXES).reshape(-1, AXES).astype(np.int16)


class LetterTree:
    """A K-d tree over letter counts.

    Its leaves are regions that cover all points, also those it wasn't built from; with ``tight``, boxes around its own points only.
    """

    def __init__(self, points: np.ndarray, leaf_size: float, tight: bool = False):
        self.low, self.high, self.split, self.leaves = [np.zeros(AXES, np.int16)], [np.full(AXES, 1 << 14, np.int16)], {}, {}
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, own = todo.pop()
            some = points[own]
            if tight:
                self.low[node], self.high[node] = some.min(axis=0), some.max(axis=0)
            spread = some.max(axis=0) - some.min(axis=0) if len(own) > leaf_size else np.zeros(1)
            if not spread.max():
                self.leaves[node] = own
                continue
            axis = int(np.argmax(some.std(axis=0)))
            at = min(int(np.median(some[:, axis])), int(some[:, axis].max()) - 1)
            children = len(self.low), len(self.low) + 1
            self.split[node] = children
            self.low += [self.low[node], self.low[node].copy()]
            self.high += [self.high[node].copy(), self.high[node]]
            self.high[-2][axis], self.low[-1][axis] = at, at + 1
            under = some[:, axis] <= at
            todo += [(children[0], own[under]), (children[1], own[~under])]

    def near(self, points: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """The leaves within ``radius`` (sum of differences) of any of the points, each with the numbers of those points."""
        todo = [(0, np.arange(len(points)))]
        while todo:
            node, own = todo.pop()
            some = points[own]
            away = np.maximum(self.low[node] - some, 0).sum(axis=1) + np.maximum(some - self.high[node], 0).sum(axis=1)
            own = own[away <= radius]
            if not len(own):
                continue
            if node in self.leaves:
                yield node, own
            else:
                todo += [(child, own) for child in self.split[node]]


def spelt(words: list[str]) -> np.ndarray:
    """The letters of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether exactly one inserted, deleted or replaced letter turns a row of ``a`` into that of ``b``."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    before = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return before + behind >= short.shape[1]


def _cells(words: DataFrame, most_words: int, sample_rows: int) -> dict[int, LetterTree]:
    """A tree for each length of word, whose leaves are to hold about ``most_words`` words each."""
    total = words.count()
    sample = [r.word for r in words.select("word").orderBy(F.xxhash64("word")).limit(sample_rows).collect()]
    leaf = max(1.0, most_words * len(sample) / max(1, total))
    by_length: dict[int, list[str]] = {}
    for word in sample:
        by_length.setdefault(len(word), []).append(word)
    return {length: LetterTree(letter_counts(some), leaf) for length, some in by_length.items()}


def _looked_up(rows: Iterator[tuple[str, int, bool]]) -> Iterator[tuple[str, int, int, str]]:
    """(word, variants, count and spelling of the best one) for the words of one cell, of which those indexed come first."""
    home: list[tuple[str, int]] = []
    tree = points = letters = None
    for indexed, some in groupby(rows, key=lambda r: r[2]):
        if indexed:
            home += [r[:2] for r in some]
            continue
        if tree is None:
            words = [w for w, _ in home]
            points, letters = letter_counts(words), spelt(words)
            tree = LetterTree(points, LEAF_WORDS, tight=True)
        while queries := [r[0] for _, r in zip(range(LOOKUPS_AT_ONCE), some, strict=False)]:
            best: dict[str, tuple[int, int, str]] = {}
            for length in set(map(len, queries)):
                asked = [w for w in queries if len(w) == length]
                places, own_letters, radius = letter_counts(asked), spelt(asked), 2 if length == letters.shape[1] else 1
                for leaf, near in tree.near(places, radius):
                    members = tree.leaves[leaf]
                    step = max(1, CELLS_AT_ONCE // (AXES * len(members)))
                    for own in (near[at : at + step] for at in range(0, len(near), step)):
                        i, j = np.nonzero(np.abs(places[own][:, None] - points[members]).sum(axis=2) <= radius)
                        i, j = own[i], members[j]
                        right = one_edit(own_letters[i], letters[j])
                        for word, (other, n) in zip((asked[x] for x in i[right]), (home[x] for x in j[right]), strict=True):
                            count, less, spelling = best.get(word, (0, 0, ""))
                            better = not count or (-n, other) < (less, spelling)
                            best[word] = (count + 1, *((-n, other) if better else (less, spelling)))
            yield from ((word, count, -less, spelling) for word, (count, less, spelling) in best.items())


def variants(words: DataFrame, most_words: int = 30_000, sample_rows: int = 1 << 16) -> DataFrame:
    """(word, n_near, near_n, near): how many other words are one edit away, and the most frequent of them (ties: the first in code-point order).

    ``words`` has ``word`` and ``n``, each word once.  Cells that hold more than ``most_words`` words are shared among several tasks.
    """
    cells = _cells(words, most_words, sample_rows)
    numbers = {(length, leaf): i for i, (length, leaf) in enumerate((length, leaf) for length, tree in cells.items() for leaf in tree.leaves)}
    schema = StructType([StructField("cell", IntegerType()), StructField("indexed", BooleanType()), StructField("word", StringType()), StructField("n", LongType())])
    rest = LetterTree(np.zeros((1, AXES), np.int16), 1)  # for lengths that the sample lacks

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_length: dict[int, list[int]] = {}
            spelt = batch.column(0).to_pylist()
            for i, word in enumerate(spelt):
                by_length.setdefault(len(word), []).append(i)
            for length, own in by_length.items():
                points = letter_counts([spelt[i] for i in own])
                for other in (length - 1, length, length + 1):
                    for indexed in (True, False) if other == length else (False,):
                        radius = 0 if indexed else 2 if other == length else 1
                        for leaf, near in cells.get(other, rest).near(points, radius):
                            at = pa.array(np.array(own)[near])
                            cell = pa.array(np.full(len(near), numbers.get((other, leaf), -other)), pa.int32())
                            yield pa.RecordBatch.from_arrays([cell, pa.array([indexed] * len(near)), batch.column(0).take(at), batch.column(1).take(at)], schema.fieldNames())

    routed = cut_lineage(map_batches(words.select("word", "n"), route, schema))
    shares = routed.where("indexed").groupBy("cell").agg(F.ceil(F.count("*") / most_words).cast("int").alias("shares"))
    share = F.when(F.col("indexed"), F.array(F.pmod(F.xxhash64("word"), F.col("shares")).cast("int"))).otherwise(F.sequence(F.lit(0), F.col("shares") - 1))
    tasks = routed.join(shares, "cell").select("cell", F.explode(share).alias("share"), "indexed", "word", "n")
    found = StructType([StructField("word", StringType()), StructField("n_near", LongType()), StructField("near_n", LongType()), StructField("near", StringType())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, own in groupby(rows, key=lambda r: r[:2]):
            if out := list(_looked_up((word, n, indexed) for _, _, indexed, word, n in own)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.string(), pa.int64(), pa.int64(), pa.string()], strict=True)], found.fieldNames())

    each = map_batches(tasks.repartition("cell", "share").sortWithinPartitions("cell", "share", F.desc("indexed")), search, found)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return each.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near").alias("near"))


def spelling_forms(documents: DataFrame, text_col: str = "text", least_chars: int = 6, least_count: int = 5, least_ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word that ``word_counts`` gives.

    ``form`` is the most frequent word one edit away, if it occurs at least ``least_ratio`` times as often, else null; ``form_n`` is its
    count.  ``root`` is the last word reached by following forms, the word itself if it has none.  An empty table gives no words.
    """
    words = cut_lineage(word_counts(documents, text_col, least_chars, least_count))
    near = variants(words).withColumnRenamed("word", "of")
    counts = F.col("near_n") >= least_ratio * F.col("n")
    forms = cut_lineage(words.join(near, F.col("word") == F.col("of"), "left").select(
        "word", F.when(counts, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(counts, F.col("near_n")).alias("form_n"),
    ))
    # Every step leads to a more frequent word, and each round doubles the steps, so a few rounds reach all roots.
    roots = cut_lineage(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("at"), F.col("root").alias("further"))
        ahead = cut_lineage(roots.join(further, F.col("root") == F.col("at"), "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
