"""Mixtures, packed sequences, shards and code search on small invented rows."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slumpline.llm import hamming_search, mixing, packing, sharding
from tests.llm.rows import SCHEMA, documents, words


def test_every_token_lies_in_one_piece(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = {i: words(i, random.Random(i).randint(1, 900)) for i in range(60)} | {70: "a<|endoftext|>b", 71: "x" * 20_000}
    df = documents(spark, texts)
    made = packing.packed(df, folder, buffer_tokens=20_000)
    rows = made.collect()
    sums = {(r.doc_id, r.start, r.length): r.ids_crc32 for r in packing.with_checksums(made).collect()}
    coder = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for d in df.dropDuplicates(["doc_id"]).collect():
        ids = np.array([*coder.encode(d.text or "", add_special_tokens=False).ids, 0], "<u4")
        covered = Counter()
        for r in pieces[d.doc_id]:
            assert r.doc_tokens == len(ids) and r.ids == ids[r.start : r.start + r.length].tolist()
            assert sums[r.doc_id, r.start, r.length] == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
            covered.update(range(r.start, r.start + r.length))
        assert covered == dict.fromkeys(range(len(ids)), 2 if d.doc_id == 904 else 1)
    padded = 0
    for found in sequences.values():
        at = 0
        for r in sorted(found, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= found[0].sequence_length
        padded += at < found[0].sequence_length
    assert padded <= df.rdd.getNumPartitions()
    assert packing.packed(spark.createDataFrame([], SCHEMA), folder).count() == 0


@pytest.mark.parametrize("target", [{"most_passes": 2.0}, {"entropy": 0.9}])
def test_mixture_meets_its_target(spark, target):
    texts = {i: words(i, 30) for i in range(0, 600)}
    df = documents(spark, texts, odd=False).withColumn("source", F.when(F.col("doc_id") < 480, "a").when(F.col("doc_id") < 580, "b").otherwise("c"))
    rows = mixing.mixed(df, **target).select("row.doc_id", "row.text", "source", "weight", "pass_number", "place").collect()
    assert {r.doc_id for r in rows} == set(texts)
    tokens = Counter()
    for r in rows:
        tokens[r.source] += max(1, len(r.text) / 4)
    total = sum(tokens.values())
    weight = {r.source: r.weight for r in rows}
    assert abs(sum(weight.values()) - 1) < 1e-9
    assert all(abs(tokens[s] / total - w) < 0.01 for s, w in weight.items())
    if "entropy" in target:
        assert abs(-sum(w * np.log(w) for w in weight.values()) - 0.9) < 1e-3
    else:
        assert max(Counter(r.doc_id for r in rows).values()) == 2
    first = Counter(r.source for r in rows if r.place < 0.5)
    assert all(abs(first[s] / sum(first.values()) - w) < 0.1 for s, w in weight.items())
    assert len({(r.doc_id, r.pass_number) for r in rows}) == len(rows)


def test_mixture_with_a_budget_and_odd_rows(spark):
    df = documents(spark, {i: words(i, 30) for i in range(90)})
    out = mixing.mixed_documents(df)
    assert out.columns == df.columns and out.select("doc_id").distinct().count() == df.select("doc_id").distinct().count()
    half = mixing.mixed(documents(spark, {i: words(i, 30) for i in range(300)}, odd=False), budget_tokens=8000.0)
    size = half.agg(F.sum(F.octet_length("row.text") / 4)).first()[0]
    assert abs(size - 8000) < 400
    assert mixing.mixed_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shards_are_contiguous_and_balanced(spark):
    df = documents(spark, {i: words(i, 5 + i % 50) for i in range(800)}, odd=False).repartition(7, "doc_id")
    df = df.unionByName(spark.createDataFrame([(900, None, None, None, None, None), (901, "é", None, None, None, None)], SCHEMA))
    rows = sharding.sharded(df, shards=5).collect()
    assert len(rows) == 802
    text = {r.doc_id: (r.text or "").encode() for r in df.collect()}
    assert all((r.size, r.text_crc32) == (len(text[r.doc_id]) + 1, zlib.crc32(text[r.doc_id])) for r in rows)
    size = Counter()
    for r in rows:
        size[r.shard] += r.size
    largest = max(r.size for r in rows)
    assert set(size) == set(range(5)) and max(size.values()) - min(size.values()) <= 2 * largest
    for s in range(5):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert sharding.sharded(spark.createDataFrame([], SCHEMA)).count() == 0


def test_nearest_codes_are_exact(spark):
    draw = random.Random(8)
    centres = [draw.getrandbits(63) for _ in range(6)]
    codes = [(i, draw.choice(centres) ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63))) for i in range(150)]
    codes += [(200 + i, centres[0]) for i in range(30)] + [(300 + i, draw.getrandbits(63)) for i in range(20)]
    df = spark.createDataFrame(codes, "id long, code long")
    got = defaultdict(list)
    for r in hamming_search.nearest_codes(df, df.where("id % 10 = 0"), k=7).orderBy("rank").collect():
        got[r.query_id].append((r.distance, r.id))
    for i, c in codes:
        if i % 10 == 0:
            assert got[i] == sorted(((c ^ d).bit_count(), j) for j, d in codes)[:7]
    few = df.limit(3)
    assert hamming_search.nearest_codes(few, few.limit(1), k=7).count() == 3


def test_sign_codes(spark):
    df = spark.createDataFrame([(1, [0.5, -1.0, 2.0]), (2, None), (3, [None, 1.0])], "vec_id long, v array<float>")
    assert {r.id: r.code for r in hamming_search.sign_codes(df, "vec_id", "v").collect()} == {1: 5, 2: 0, 3: 2}
