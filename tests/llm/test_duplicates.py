"""Near duplicates, repeated lines and repeated passages against brute force on small invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from slumpline.llm import chunk_dedup, line_dedup, simhash
from slumpline.llm.common import connected_components
from tests.llm.rows import SCHEMA, documents, words


def _plain_fingerprint(text: str | None) -> int:
    found = (text or "").lower().split()
    if not found:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i : i + 3]).encode(), 42) for i in range(max(1, len(found) - 2))]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def _groups(points: list[int], most: int) -> list[int]:
    """The smallest position reachable from each point."""
    group = list(range(len(points)))
    while True:
        new = [min(group[j] for j in range(len(points)) if (points[i] ^ points[j]).bit_count() <= most) for i in range(len(points))]
        if new == group:
            return group
        group = new


def test_fingerprints_and_groups(spark):
    base = words(1, 300).split()
    texts: dict[int, str | None] = {i: words(i, 40) for i in range(1, 12)}
    for i in range(20, 45):
        copy = list(base)
        copy[i] = "changed"
        texts[i] = " ".join(copy)
    texts[60] = texts[3].upper()
    df = documents(spark, texts)
    rows = simhash.near_duplicates(df).collect()
    given = df.select("doc_id", "text").collect()
    assert len(rows) == len(given)
    marks = [_plain_fingerprint(r.text) for r in given]
    assert sorted((str(r.doc_id), r.fingerprint) for r in rows) == sorted((str(g.doc_id), m) for g, m in zip(given, marks, strict=True))
    unsigned = [m % (1 << 64) for m in marks]
    group = _groups(unsigned, 2)
    least = {g: min((given[i].doc_id for i in range(len(given)) if group[i] == g and given[i].doc_id is not None), default=None) for g in set(group)}
    expected = {(given[i].doc_id, least[group[i]]) for i in range(len(given))}
    assert {(r.doc_id, r.component_id) for r in rows} == expected
    kept = simhash.one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(str(x) for x in set(least.values()))


@pytest.mark.parametrize("most", [1, 2, 3])
def test_links_connect_what_is_near_also_in_crowded_buckets(spark, most):
    draw = random.Random(most)
    centre = draw.getrandbits(63)
    points = {centre ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) ^ (1 << draw.randrange(63)) for _ in range(120)}
    points = sorted(points | {draw.getrandbits(63) for _ in range(60)})
    df = spark.createDataFrame([(p,) for p in points], "fingerprint long")
    found = simhash.links(df, most, crowded=8)
    roots = {r.node: r.component for r in connected_components(found).collect()}
    group = _groups(points, most)
    assert [roots.get(p, p) for p in points] == [points[g] for g in group]


def test_search_plan_covers_the_distance():
    sample = np.random.default_rng(0).integers(0, 1 << 63, 500).astype(np.uint64)
    for total in (1_000, 10**7, 10**10):
        plan = simhash.search_plan(sample, total, 2)
        assert sum(t + 1 for _, t in plan) == 3
        assert len({b for bits, _ in plan for b in bits}) == sum(len(bits) for bits, _ in plan)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repeated_lines(spark):
    draw = random.Random(5)
    lines = [words(i, 9)[:size] for i, size in enumerate([60, 60, 60, 60, 60, 42, 41, 40, 39, 30, 21, 20, 19, 12])]
    texts: dict[int, str | None] = {}
    for i in range(30):
        some = []
        for line in draw.sample(lines, 3):
            for _ in range(draw.randint(0, 3)):
                at = draw.randrange(len(line))
                line = draw.choice([line[:at] + "é" + line[at:], line[:at] + line[at + 1 :], line[:at] + "X" + line[at + 1 :]])
            some.append(line)
        texts[i] = "\n".join([*some, "short", "", " "])
    df = documents(spark, texts, odd=False)
    before: list[str] = []
    expected = {}
    for i, text in texts.items():
        kept = []
        for line in text.split("\n"):
            if not line.strip() or all(_edits(line, b) > min(2, len(line) // 20, len(b) // 20) for b in before):
                kept.append(line)
            before.append(line)
        expected[i] = "\n".join(kept)
    assert {r.doc_id: r.text for r in line_dedup.without_repeated_lines(df).collect()} == expected
    assert any(expected[i] != texts[i] for i in texts)


def test_repeated_lines_with_odd_rows(spark):
    df = documents(spark, {1: words(1, 30), 2: words(1, 30) + "\nnew"})
    out = line_dedup.without_repeated_lines(df)
    assert out.columns == df.columns
    got = {(r.doc_id, r.text) for r in out.collect()}
    assert (1, words(1, 30)) in got and (2, "new") in got and (900, None) in got and (901, "") in got
    assert out.where("doc_id = 904").count() == 2 and out.where("doc_id = 904 AND text = ''").count() == 0
    assert line_dedup.without_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0


def test_chunks_resist_insertions():
    text = words(7, 4000).encode()
    ends = chunk_dedup.chunk_ends(text)
    assert ends[-1] == len(text) and all(a < b for a, b in zip(ends, ends[1:], strict=False))
    moved = chunk_dedup.chunk_ends(b"something new " + text)
    shifted = {e - 14 for e in moved}
    assert len(set(ends) - shifted) <= 5
    for odd in ("", "a" * 5000, "é" * 3000, "日本語の文" * 700):
        raw, last = odd.encode(), 0
        for end in chunk_dedup.chunk_ends(raw):
            raw[last:end].decode()
            last = end
        assert last == len(raw)


def test_repeated_passages(spark):
    passage = words(50, 60)
    texts: dict[int, str | None] = {i: words(i + 100, 80) for i in range(8)}
    texts[3] = words(203, 50) + " " + passage + " " + words(204, 50)
    texts[6] = words(206, 10) + " " + passage
    texts[7] = texts[1]
    df = documents(spark, texts)
    rows = chunk_dedup.without_repeated_passages(df).collect()
    out = {r.doc_id: r for r in rows}
    assert len(rows) == df.count()
    for i in (0, 1, 2, 3, 4, 5):
        assert out[i].text == texts[i] and out[i].removed_bytes == 0
    assert out[7].text == "" and out[900].text is None and out[904].removed_bytes == 0
    assert out[6].removed_bytes > 0.6 * len(passage)
    raw = texts[6].encode()
    left = b"".join(raw[a:b] for a, b in zip([0, *[s[1] for s in out[6].removed]], [*[s[0] for s in out[6].removed], len(raw)], strict=True))
    assert left.decode() == out[6].text


def test_one_id_with_two_texts_loses_no_text(spark):
    shared = words(1, 80)
    rows = [(1, shared), (2, words(2, 40) + " " + shared), (2, words(3, 200))]
    out = chunk_dedup.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.text for r in out} >= {shared, words(3, 200)}
    assert sum(r.removed_bytes > 0 for r in out) == 1


def test_one_id_with_texts_of_two_groups_keeps_both(spark):
    rows = [(1, words(1, 80)), (1, words(2, 80)), (2, words(2, 80)), (None, words(3, 80)), (3, words(3, 80)), (None, words(4, 80))]
    out = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.text) for r in out) == sorted((str(i), t) for i, t in [rows[0], rows[1], rows[4], rows[5]])
