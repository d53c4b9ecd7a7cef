"""Quality rules: word statistics of each text, and lines that many documents of one host share.

A line that several different texts of a host carry is boilerplate (menus, notices, licence
lines).  It is removed, and a document that is little else is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from slumpline.llm.common import fields, laid_out, map_batches, sized, text_bytes, unpacked
from slumpline.session import cut_lineage

WINDOW_WORDS = 8
LEAST_WORDS = 20
LEAST_DOCUMENTS = 10  # of a host, with the same line
MOST_REPEATED_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
DIGITS = re.compile(rb"[0-9]+")

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def line_key(line: bytes) -> int | None:
    """The hash of a line, letter case, white space and the digits of numbers aside; None for a blank line."""
    words = line.lower().split()
    return xxhash.xxh64_intdigest(DIGITS.sub(b"0", b" ".join(words))) - (1 << 63) if words else None


def repeated_words(words: list[bytes], width: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of ``width`` words that occurs twice or more in the text."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = np.zeros(n, np.uint64)
    for i in range(width):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + n]
    order = np.argsort(rolled, kind="stable")
    same = rolled[order[1:]] == rolled[order[:-1]]
    if not same.any():
        return 0
    edge = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(edge)))


def word_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows (``STATISTICS``)."""
    words = text.split()
    chars = len(text.translate(None, SPACES + bytes(range(0x80, 0xC0))))  # bytes that continue a character don't count
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words)


def common_lines(documents: DataFrame, host_col: str = "source", text_col: str = "text", least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """(host, text_key, lines): for each text that has any, the keys of its lines that ``least_documents`` texts of its host have.

    Copies of a text count once, so a much-copied document doesn't turn into boilerplate.  ``text_key`` is Spark's hash of the text.
    """
    schema = StructType([StructField("host", StringType()), StructField("text_key", LongType()), StructField("lines", ArrayType(LongType()))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [list({k for line in t.split(b"\n") if (k := line_key(line)) is not None}) for t in text_bytes(batch.column(2))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(lines, pa.list_(pa.int64()))], schema.fieldNames())

    given = documents.select(F.col(host_col).cast("string").alias("host"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    rows = map_batches(given, work, schema).select("host", "text_key", F.explode("lines").alias("line"))
    counts = rows.distinct().groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_documents)
    common = sized(cut_lineage(counts.select(F.col("host").alias("of"), F.col("line").alias("common"))))
    found = rows.join(common, F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("common")), "left_semi")
    return found.groupBy("host", "text_key").agg(F.collect_set("line").alias("lines"))


def judged(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    least_documents: int = LEAST_DOCUMENTS, least_left: float = 0.3,
) -> DataFrame:
    """One row per document: its id, the statistics, ``base_failed``, ``n_common_words``, ``kept`` and ``clean_text``.

    A document fails the base rules with under 20 words, or with over 30 % of its words in repeated
    windows.  ``clean_text`` lacks the lines common to its host; ``kept`` is also false when under ``least_left`` of the words
    are left.  A null text has no words, so it fails; rows with a null host form one host.
    """
    return _judge(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(host_col).cast("string").alias("host")), documents, host_col, text_col, least_documents, least_left)


def _judge(rows: DataFrame, documents: DataFrame, host_col: str, text_col: str, least_documents: int, least_left: float) -> DataFrame:
    """``rows`` (its own columns, then text and host last) with the verdict's columns in place of text and host."""
    common = cut_lineage(common_lines(documents, host_col, text_col, least_documents)).select(F.col("host").alias("of"), F.col("text_key").alias("of_text"), "lines")
    same = F.col("host").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("of_text"))
    own = rows.schema.fields[:-2]
    schema = StructType([
        *own, *(StructField(c, LongType()) for c in STATISTICS), StructField("base_failed", BooleanType()),
        StructField("n_common_words", LongType()), StructField("kept", BooleanType()), StructField("clean_text", StringType()),
    ])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k, out = len(own), []
            for text, common_keys in zip(text_bytes(batch.column(k)), batch.column(k + 2).to_pylist(), strict=True):
                stats, gone, clean = word_statistics(text), 0, text
                if common_keys:
                    keys = set(common_keys)
                    lines = text.split(b"\n")
                    marks = [line_key(line) in keys for line in lines]
                    if any(marks):
                        gone = sum(len(line.split()) for line, m in zip(lines, marks, strict=True) if m)
                        clean = b"\n".join(line for line, m in zip(lines, marks, strict=True) if not m)
                failed = stats[0] < LEAST_WORDS or 100 * stats[4] > MOST_REPEATED_PERCENT * stats[0]
                out.append((*stats, failed, gone, not failed and stats[0] - gone >= least_left * stats[0], clean))
            made = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), [*[pa.int64()] * 5, pa.bool_(), pa.int64(), pa.bool_(), pa.binary()], strict=True)] if out else []
            if made:
                made[-1] = pc.cast(made[-1], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns[:k], *made], schema.fieldNames())

    return map_batches(rows.join(sized(common), same, "left").drop("of", "of_text"), work, schema)


def without_poor_documents(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source",
    least_documents: int = LEAST_DOCUMENTS, least_left: float = 0.3, keep_laid_out: bool = False,
) -> DataFrame:
    """The documents that ``judged`` keeps, common lines removed, with the columns of ``documents``.

    With ``keep_laid_out``, code, tables and verse keep all their lines, and these don't count for other texts.
    """
    rows = documents.select(fields(documents, text_col), F.col(text_col).alias("text"), F.col(host_col).cast("string").alias("host"))
    given = documents.where(~laid_out(text_col)) if keep_laid_out else documents
    found = _judge(rows, given, host_col, text_col, least_documents, least_left).where("kept")
    return unpacked(found, documents.columns, **{text_col: F.col("clean_text")})
