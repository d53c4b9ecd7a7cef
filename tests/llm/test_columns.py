"""Extra columns may have any name, also those that the operators use themselves."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slumpline.llm import chunk_dedup, line_dedup, mixing, packing, quality, secret_scan, sharding, shingle_join, simhash
from tests.llm.rows import documents, words

NAMES = ["row", "of", "gone", "text_key", "host", "lines", "line", "first", "root", "tokens", "mark", "place", "fingerprint", "kept_key", "size", "found", "with.dot"]


@pytest.fixture
def crowded(spark):
    df = documents(spark, {i: words(i, 60) for i in range(30)} | {40: words(7, 60), 41: words(8, 60) + "\n" + words(9, 60)})
    return df.select("*", *[F.lit(i).alias(name) for i, name in enumerate(NAMES)])


@pytest.mark.parametrize("stage", [quality.without_poor_documents, line_dedup.without_repeated_lines, simhash.one_of_each, mixing.mixed_documents])
def test_filters_keep_all_columns(crowded, stage):
    out = stage(crowded)
    assert out.columns == crowded.columns
    rows = out.collect()
    assert rows and all(list(r)[-len(NAMES) :] == list(range(len(NAMES))) for r in rows)


@pytest.mark.parametrize("job", [chunk_dedup.without_repeated_passages, quality.judged, secret_scan.secrets, sharding.sharded, simhash.near_duplicates, shingle_join.near_copies, mixing.mixed])
def test_reports_ignore_other_columns(crowded, job):
    assert job(crowded).count() >= crowded.count()


def test_mixed_documents_come_in_the_order_of_the_mixture(spark):
    df = documents(spark, {i: words(i, 30) for i in range(300)}, odd=False).withColumn("source", F.when(F.col("doc_id") < 200, "a").otherwise("b"))
    sources = [r.source for r in mixing.mixed_documents(df).collect()]
    half = len(sources) // 2
    assert abs(sources[:half].count("b") - sources[half:].count("b")) < 0.2 * half


def test_words_part_alike_around_very_long_blanks():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, packing.RANKS_FILE), "rb") as file:
        encode = packing.tokenizer(file.read())
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    long = " " * 1_100_001
    for text in (f"ab{long}x y", f"q{long}", f"{long}<|endoftext|>\n{long}", f"{long}\x1fx"):
        assert encode(text) == plain.encode(text, add_special_tokens=False).ids
