"""Groups of nearly equal shingle sets against brute force on small invented texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from slumpline.llm import shingle_join
from tests.llm.rows import SCHEMA, documents, words


def _shingles(text: str | None, width: int) -> frozenset[str]:
    found = (text or "").lower().split()
    return frozenset(" ".join(found[i : i + width]) for i in range(max(1, len(found) - width + 1))) if found else frozenset()


def _groups(sets: list[frozenset], percent: int) -> list[int]:
    """The smallest position reachable from each set; an empty set is alone."""
    group = list(range(len(sets)))
    linked = [[j for j, b in enumerate(sets) if a and 100 * len(a & b) >= percent * len(a | b)] for a in sets]
    while True:
        new = [min([group[i], *(group[j] for j in linked[i])]) for i in range(len(sets))]
        if new == group:
            return group
        group = new


def _near_texts(draw: random.Random) -> dict[int, str | None]:
    """Texts of 1 to 400 words with copies that differ in up to a tenth of the words, and texts of a few words only."""
    texts: dict[int, str | None] = {}
    for size in (1, 2, 3, 5, 11, 12, 20, 40, 90, 400):
        base = words(size, size).split()
        for _ in range(14):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, size // 25))):
                at = draw.randrange(len(copy) + 1)
                copy[at : at + draw.randint(0, 1)] = [draw.choice("abcde")] * draw.randint(0, 1)
            texts[len(texts)] = " ".join(copy)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_groups_are_those_of_all_pairs(spark, width, percent):
    df = documents(spark, _near_texts(random.Random(width)))
    given = df.select("doc_id", "text").collect()
    sets = [_shingles(r.text, width) for r in given]
    group = _groups(sets, percent)
    least = {g: min((r.doc_id for r, x in zip(given, group, strict=True) if x == g and r.doc_id is not None), default=None) for g in set(group)}
    expected = [(r.doc_id, len(s), least[g]) for r, s, g in zip(given, sets, group, strict=True)]
    got = [tuple(r) for r in shingle_join.near_copies(df, shingle_words=width, percent=percent).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert len(set(group)) < len({s for s in sets if s})


@pytest.mark.parametrize("most_sets", [5, 2048])
def test_trees_connect_a_crowded_block(spark, most_sets):
    """Sets around one centre: nearly all pairs are close to the limit."""
    draw = np.random.default_rng(2)
    centre = draw.integers(0, 1 << 63, 60)
    sets = [np.unique(np.concatenate([centre[draw.random(60) > 0.07], draw.integers(0, 1 << 63, draw.integers(0, 5))])) for _ in range(60)]
    rows = [(0, i, len(s), s.tolist()) for i, s in enumerate(sets)]
    df = spark.createDataFrame(rows, "block long, set_id long, n int, shingles array<long>")
    found = [tuple(r) for r in shingle_join.similar_sets(df, 90, most_sets=most_sets).collect()]
    group, linked = list(range(60)), [frozenset(s.tolist()) for s in sets]
    assert all(100 * len(linked[a] & linked[b]) >= 90 * len(linked[a] | linked[b]) for a, b in found)
    for _ in range(60):
        for a, b in found:
            group[a] = group[b] = min(group[a], group[b])
    assert group == _groups(linked, 90) and len(set(group)) > 1
    assert most_sets == 5 or len(found) == 60 - len(set(group))


@pytest.mark.parametrize("percent", [60, 80, 90])
def test_similar_sets_share_a_key(percent):
    draw = np.random.default_rng(percent)
    for _ in range(3000):
        size = int(draw.integers(1, 90))
        both = draw.integers(0, 1 << 63, size).astype(np.uint64)
        most = size * 100 // percent - size
        own = int(draw.integers(0, most + 1))
        a, b = np.unique(np.r_[both, draw.integers(0, 1 << 63, own).astype(np.uint64)]), np.unique(np.r_[both, draw.integers(0, 1 << 63, most - own).astype(np.uint64)])
        assert set(shingle_join.part_keys(a, percent).tolist()) & set(shingle_join.part_keys(b, percent).tolist())


def test_common_shingles_do_not_connect_long_sets():
    """Long sets with a tenth of their shingles in common aren't similar, also those of which a part is empty."""
    draw = np.random.default_rng(1)
    common = draw.integers(0, 1 << 63, 1000).astype(np.uint64) * np.uint64(2)
    sets = [np.unique(np.r_[common, draw.integers(0, 1 << 63, 9000).astype(np.uint64) * np.uint64(2)]) for _ in range(60)]
    keys = [np.unique(shingle_join.part_keys(s, 90)) for s in sets]
    assert len(np.unique(np.concatenate(keys))) == sum(map(len, keys))


def test_empty_table(spark):
    out = shingle_join.near_copies(spark.createDataFrame([], SCHEMA))
    assert out.columns == ["doc_id", "n_shingles", "component_id"] and out.count() == 0
