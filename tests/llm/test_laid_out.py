"""Code, tables and verse keep their repeated lines, while prose loses them; all texts are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from slumpline.llm import line_dedup, quality
from slumpline.llm.common import laid_out
from tests.llm.rows import documents, words


def _code(n: int) -> str:
    body = "\n".join(f"    try:\n        {words(50 * n + i, 5).replace(' ', '_')}()\n    except ValueError:\n        return None" for i in range(6))
    return f"import os\n\ndef run_{words(n, 1)}():\n{body}\n"


def test_code_tables_and_verse_stay_whole(spark):
    notice = "All rights reserved by the made-up press."
    table = "| name | known |\n| --- | --- |\n" + "\n".join("| total | 0 |" if i % 6 == 5 else f"| {words(900 + i, 5)} | yes |" for i in range(12))
    verse = "\n".join(f"{words(700 + i, 6)}\nand the rain fell on the sea" for i in range(8))
    texts: dict[int, str | None] = {i: _code(i) for i in range(12)} | {20: table, 21: verse}
    texts |= {i: f"{notice}\n{words(i, 40)}.\n{words(i + 500, 30)}." for i in range(30, 45)}
    df = documents(spark, texts)
    for out in (quality.without_poor_documents(df, least_documents=4, keep_laid_out=True), line_dedup.without_repeated_lines(df, keep_laid_out=True)):
        assert out.columns == df.columns
        got = {r.doc_id: r.text for r in out.where(F.col("doc_id").between(0, 44)).collect() if r.doc_id in texts}
        assert {i: got.get(i) for i in texts if i < 30} == {i: t for i, t in texts.items() if i < 30}
        assert all(notice not in got[i] for i in range(31, 45))


def test_what_counts_as_laid_out(spark):
    cases = {
        "a\nb\nc\nd": True, "a\nb\nc": False, "One.\nTwo!\nthree\nfour": False, "One.\r\nb\r\nc \r\nd\r\n": True, "\n\n\n \n": False, "": False, None: False,
        'He said "no."\n(Yes.)\n\nx\ny': False,
    }
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(cases)], "n int, text string").select("n", laid_out("text").alias("found")).collect()
    assert {r.n: r.found for r in rows} == dict(enumerate(cases.values()))
