"""Spelling forms against brute force on small invented words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from slumpline.llm import spelling
from tests.llm.rows import SCHEMA, documents


def _edits(word: str) -> set[str]:
    """All that one edit makes of a word, by the letters used here."""
    letters, at = "abcéÿ", range(len(word) + 1)
    return {word[:i] + c + word[i:] for i in at for c in letters} | {word[:i] + c + word[i + 1 :] for i in at[:-1] for c in ["", *letters]} - {word}


def _forms(counts: dict[str, int], ratio: int = 5) -> dict[str, tuple]:
    out = {}
    for word, n in counts.items():
        near = sorted((-counts[w], w) for w in _edits(word) if w in counts)
        form = near[0][1] if near and -near[0][0] >= ratio * n else None
        out[word] = (form, len(near), counts[form] if form else None)
    for word, found in out.items():
        root = word
        while out[root][0]:
            root = out[root][0]
        out[word] = (*found[:1], root, counts[word], *found[1:3])
    return out


def _crowd(draw: random.Random) -> dict[str, int]:
    """Words of five letters' alphabet, many of them rearrangements of others, with a few very frequent ones."""
    return {"".join(draw.choices("abcéÿ", k=draw.randint(6, 9))): draw.choice([5, 5, 6, 30, 200, 5000]) for _ in range(2500)} | {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 130, "aaaaaaab": 130}


@pytest.mark.parametrize(("most_words", "sample_rows"), [(100_000, 1 << 16), (60, 500), (60, 1)])
def test_variants_are_those_of_all_pairs(spark, most_words, sample_rows):
    counts = _crowd(random.Random(4))
    rows = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long"), most_words, sample_rows).collect()
    expected = {}
    for word in counts:
        if near := sorted((-counts[w], w) for w in _edits(word) if w in counts):
            expected[word] = (len(near), -near[0][0], near[0][1])
    assert {r.word: (r.n_near, r.near_n, r.near) for r in rows} == expected
    assert len(rows) == len(expected)


def test_forms_of_the_words_of_texts(spark):
    draw = random.Random(9)
    counts = {w: min(n, 130) for w, n in draw.sample(sorted(_crowd(draw).items()), 400)} | {"aaaaaa": 5, "aaaaaaa": 25, "aaaaaaaa": 125, "éaaaaa": 4, "abcab": 50}
    words = [w for w, n in counts.items() for _ in range(n)]
    draw.shuffle(words)
    texts: dict[int, str | None] = {i: draw.choice(["-", " ", "1\n", "Ā"]).join(words[i::40]).replace("a", "A") for i in range(40)}
    df = documents(spark, texts)
    found = Counter(w for r in df.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")))
    kept = {w: n for w, n in found.items() if n >= 5 and len(w) >= 6 and set(w) <= set("abcéÿ")}
    rows = {r.word: tuple(r)[1:] for r in spelling.spelling_forms(df).collect()}
    assert {w: r for w, r in rows.items() if set(w) <= set("abcéÿ")} == _forms(kept)
    assert rows["aaaaaa"][:2] == ("aaaaaaa", "aaaaaaaa") and "éaaaaa" not in rows


def test_one_edit():
    yes = [("abc", "abd"), ("abc", "ab"), ("abc", "bc"), ("abc", "xabc"), ("aab", "ab")]
    no = [("abc", "abc"), ("abc", "acb"), ("abcd", "bcde"), ("abcd", "dcb")]
    for pairs, expected in ((yes, True), (no, False)):
        for a, b in pairs:
            a, b = spelling.spelt([a]), spelling.spelt([b])
            assert spelling.one_edit(a, b)[0] == spelling.one_edit(b, a)[0] == expected


def test_texts_without_words(spark):
    assert spelling.spelling_forms(spark.createDataFrame([], SCHEMA)).count() == 0
    assert spelling.spelling_forms(documents(spark, {1: "no long words"}, odd=False)).count() == 0
