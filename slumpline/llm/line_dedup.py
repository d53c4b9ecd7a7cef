"""Removing lines that an earlier document already has, exactly or within a few character edits.

How many edits two lines may differ by grows with the length of the shorter one; very short lines must be equal.

The search for similar lines is a segment-partition join.  A line that may differ by ``k`` edits is split into ``k + 1`` segments.  If
two lines are within ``k`` edits, one segment of the one occurs unchanged in the other, at nearly the
same position.  So each line is indexed by its length and segments, and probes the lengths up to ``k`` shorter
with its own substrings at the positions that the edits allow.  Lines that meet are compared by banded edit distance.

Everything is DataFrame functions.  Only hashes are shuffled until few lines are left.  A
line needs one earlier partner to go, so the comparison is a semi join: it stops at
the first partner and never lists the pairs of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slumpline.llm.common import fields, laid_out, sized, unpacked
from slumpline.session import cut_lineage

AT = ["doc_id", "text_key", "line_no"]


def document_lines(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, text_key, line_no, line, line_key) for the lines that aren't blank."""
    lines = documents.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("line_key", F.xxhash64("line"))


def allowed_edits(chars: Column, max_edits: int, chars_per_edit: int) -> Column:
    """The edits by which a line of ``chars`` characters and one that isn't shorter may differ."""
    return F.least(F.lit(max_edits), F.floor(chars / chars_per_edit).cast("int"))


def segment_entries(lines: DataFrame, max_edits: int, chars_per_edit: int) -> DataFrame:
    """(line_key, key, probing): the index and probe entries of each line.

    A key hashes the length of the indexed line, the segment's number and its characters.  The segments of
    a line of ``n`` characters that may differ by ``k`` edits start at ``i * n // (k + 1)``.  A line that is ``d`` longer probes
    segment ``i`` at the offsets that leave at most ``i`` edits before it and ``k - i`` behind.
    """
    places = [
        F.struct(*[F.lit(v).alias(name) for name, v in (("edits", k), ("longer", d), ("part", i), ("moved", off))])
        for k in range(1, max_edits + 1) for d in range(k + 1) for i in range(k + 1) for off in range(-k, k + 1)
        if abs(off) <= i and abs(d - off) <= k - i
    ]
    # One row for each place keeps the generated code small; as one large expression it wouldn't be compiled to machine code.
    # In lines of one byte per character, segments are cut from the bytes, which needs no count of the characters before them.
    rows = lines.select("line_key", "line", F.char_length("line").alias("chars"), F.explode(F.array(*places)).alias("at"))
    rows = rows.where(f"least({max_edits}, (chars - at.longer) div {chars_per_edit}) = at.edits")
    size, first = "(chars - at.longer)", "int((chars - at.longer) * at.part div (at.edits + 1))"
    span = f"{first} + at.moved + 1, int({size} * (at.part + 1) div (at.edits + 1)) - {first}"
    key = f"if(octet_length(line) = chars, xxhash64({size}, at.part, substring(binary(line), {span})), xxhash64({size}, at.part, substring(line, {span})))"
    return rows.selectExpr("line_key", f"{key} AS key", "at.longer != 0 OR at.moved != 0 AS probing")


def repeated_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = 2, chars_per_edit: int = 20) -> DataFrame:
    """(doc_id, text_key, gone): the numbers of the lines that an earlier line repeats, for documents that have any.

    Lines are ordered by document id and position.  A line goes if any earlier one, itself gone
    or not, equals it or is within the allowed edits: one for each ``chars_per_edit`` characters of the shorter line, up to ``max_edits``.
    """
    lines = document_lines(documents, id_col, text_col)
    at = F.struct(*AT)
    firsts = lines.groupBy("line_key").agg(F.min(at).alias("first"), F.count("*").alias("n"))

    # Keys under which different lines meet.  A line's own entry counts for lines of its length, too.
    entries = segment_entries(lines, max_edits, chars_per_edit)
    shared = entries.groupBy("key").agg(F.min("line_key").alias("low"), F.max("line_key").alias("high")).where("low < high")
    shared = sized(cut_lineage(shared.select("key")))
    members = cut_lineage(entries.join(shared, "key", "left_semi").distinct())
    texts = lines.join(sized(cut_lineage(members.select("line_key").distinct())), "line_key", "left_semi")
    texts = texts.groupBy("line_key").agg(F.min(F.struct(*AT, "line")).alias("found"))
    full = members.join(texts, "line_key").select("key", "probing", "line_key", F.struct(*[F.col("found")[c].alias(c) for c in AT]).alias("first"), F.col("found.line").alias("line"))
    left, right = full.alias("l"), full.alias("r")
    similar = F.levenshtein("l.line", "r.line", max_edits).between(0, allowed_edits(F.least(F.char_length("l.line"), F.char_length("r.line")), max_edits, chars_per_edit))
    earlier = (F.col("l.first") > F.col("r.first")) & ~(F.col("l.probing") & F.col("r.probing"))
    near = left.join(right, (F.col("l.key") == F.col("r.key")) & earlier & similar, "left_semi").select("line_key").distinct()

    known = firsts.join(near.withColumn("near", F.lit(True)), "line_key", "left").where("n > 1 OR near")
    known = sized(cut_lineage(known.select("line_key", "first", F.coalesce("near", F.lit(False)).alias("near"))))
    again = lines.select(*AT, "line_key").join(known, "line_key").where(F.col("near") | (at != F.col("first")))
    return again.groupBy("doc_id", "text_key").agg(F.collect_set("line_no").alias("gone"))


def without_repeated_lines(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int = 2, chars_per_edit: int = 20, counted: bool = False,
    keep_laid_out: bool = False,
) -> DataFrame:
    """``documents`` with repeated lines cut from the texts; with ``counted``, only id, text and ``n_lines_removed``.

    With ``keep_laid_out``, code, tables and verse keep all their lines, and other texts keep what only those have.
    Blank lines stay.  Null and empty texts stay as they are.  Equal
    rows count as one document: neither removes the other's lines.
    """
    given = documents.where(~laid_out(text_col)) if keep_laid_out else documents
    gone = repeated_lines(given, id_col, text_col, max_edits, chars_per_edit).withColumnRenamed("doc_id", "of")
    rows = documents.select(id_col, text_col) if counted else documents
    rows = rows.select(fields(rows, text_col), F.col(text_col).alias("text"))
    joined = rows.join(gone, F.col("row")[id_col].eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("text_key")), "left")
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    if counted:
        return joined.select(F.col("row")[id_col].alias(id_col), text.alias(text_col), F.coalesce(F.array_size("gone"), F.lit(0)).alias("n_lines_removed"))
    return unpacked(joined, documents.columns, **{text_col: text})
