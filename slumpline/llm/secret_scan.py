"""Finding secrets in texts: known key formats, and values in a credential context that are hard to guess.

Whether a value after "pwd:" or "login =" is a secret or a placeholder shows in how many guesses it takes.
The value is segmented into common words (the most frequent ones of the collection itself), dates, repeated characters, alphabet and number runs,
keyboard walks and spans that only brute force finds.  A dynamic program finds the cheapest segmentation.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from slumpline.llm.common import map_batches, text_bytes

KINDS = ("assign", "access", "hex", "guess")
FIXED = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
ASSIGN_WORDS = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
CONTEXT_WORDS = re.compile(r"pwd|pass|credential|auth|bearer|login|secret|token|(?:api|private|access)[_-]?key", re.IGNORECASE | re.ASCII)
CONTEXT = re.compile(
    r"""(?:\b(?:\w*_)?(?:pwd|pass|passphrase|credentials?|auth|bearer|login)|password|passwd|secret|token|(?:api|private|access|secret)[_-]?key)"""
    r"""["']?\x20*(?:[:=]\x20*|(?<=bearer)\x20+)(["']?)(?=[!-~]{6})""",
    re.IGNORECASE | re.ASCII,
)
VALUE = re.compile(r"[!-~]+")
CREDENTIAL_VALUES = re.compile(CONTEXT.pattern.encode() + rb"([!-~]+)", re.IGNORECASE)
CREDENTIAL_WORDS = (b"pwd", b"pass", b"credential", b"auth", b"bearer", b"login", b"secret", b"token", b"key")
CLOSING = {q: re.compile(rf"(?<!\\){q}(?=[,;:.)\]}}>]|$)") for q in "\"'"}

# Addresses are no secrets.  A link, path or piece of code is one only if one of its names is: together they always take many guesses.
ADDRESS = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)*\.[a-z]{2,}(?![\w@])", re.IGNORECASE | re.ASCII)
NAMES = re.compile(
    r"""[a-z][a-z0-9+.-]*://(?![^/]*:[^/]*@)[^"'<>?=]*|(?:[a-z]:)?[\w.~-]*(?:[/\\][\w.~-]+)+[/\\]?(?![^,;:)\]}>"'?#])"""
    r"""|[a-z_$][\w$]*(?:(?:\.|::|->)[a-z_$][\w$]*)*(?=[(\[])|[a-z_$][\w$]*(?:(?:\.|::|->)[a-z_$][\w$]*)+(?![^,;)\]}])|[a-z]+(?:_[a-z]+)+(?![^,;)\]}])""",
    re.IGNORECASE | re.ASCII,
)
NAME = re.compile(r"[A-Za-z0-9]+")

# Common in passwords and placeholders, the most frequent first.
WORDS = (
    "password pass word admin user login welcome test example changeme secret hello love monkey dragon master letmein sunshine "
    "princess football baseball shadow summer winter spring autumn qwerty iloveyou superman batman trustno access root guest default "
    "sample demo your my the key token here none null true false insert placeholder redacted hidden"
).split()
RANKS = {w: i + 1 for i, w in enumerate(WORDS)}
MOST_WORDS = 50_000
LONGEST_WORD = 20
LEAST_DOCUMENTS = 5  # a word of fewer documents may be somebody's password
PUNCTUATION = bytes.maketrans(b".,;:!?()\"'", b" " * 10)
SUBSTITUTES = str.maketrans("@4310$5!7", "aaeiossit")
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
NEXT_KEYS = {
    a: {b for s, t in ((0, -1), (0, 1), (1, -1), (1, 0), (-1, 0), (-1, 1)) if 0 <= r + s < 4 and 0 <= c + t < len(KEY_ROWS[r + s]) for b in KEY_ROWS[r + s][c + t]}
    for r, row in enumerate(KEY_ROWS) for c, a in enumerate(row)
}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
LEAST_BITS = 40.0


def _charset_bits(c: str) -> float:
    return math.log2(10 if c.isdigit() else 26 if c.isalpha() else 33)


def _same(a: str, b: str) -> bool:
    return a == b


def _up(a: str, b: str) -> bool:
    return ord(b.lower()) - ord(a.lower()) == 1 and a.isalnum() and b.isalnum()


def _down(a: str, b: str) -> bool:
    return _up(b, a)


def _beside(a: str, b: str) -> bool:
    return b.lower() in NEXT_KEYS.get(a.lower(), ())


def _run_end(value: str, at: int, end: int, follows) -> int:
    """The end of the run around ``at`` in which each character follows the one before; ``end`` is that of the last run found."""
    if at >= end:
        end = at + 1
        while end < len(value) and follows(value[end - 1], value[end]):
            end += 1
    return end


def word_ranks(documents: DataFrame, text_col: str = "text", most: int = MOST_WORDS, least_documents: int = LEAST_DOCUMENTS) -> dict[str, int]:
    """The ranks of ``WORDS`` and of the ``most`` words that the most documents have, from ``least_documents`` on.

    A document doesn't count for words of its values in a credential context, so a password stays rare however often it is copied.
    """
    schema = StructType([StructField("word", StringType()), StructField("n", LongType())])

    def told(counts: Counter[bytes]) -> pa.RecordBatch:
        words = {w.decode(): n for w, n in counts.items() if w.isalpha() and 3 <= len(w) <= LONGEST_WORD}
        return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], schema.fieldNames())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in text_bytes(batch.column(0)):
                text = text.lower()
                words = set(text.translate(PUNCTUATION).split())
                if any(w in text for w in CREDENTIAL_WORDS):
                    words.difference_update(*(m[2].translate(PUNCTUATION).split() for m in CREDENTIAL_VALUES.finditer(text)))
                counts.update(words)
                if len(counts) > 500_000:
                    yield told(counts)
                    counts.clear()
        yield told(counts)

    counts = map_batches(documents.select(F.col(text_col).alias("text")), work, schema).groupBy("word").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") >= least_documents).orderBy(F.desc("n"), "word").limit(most).collect()
    ranks = {r.word: i + 1 for i, r in enumerate(found)}
    return ranks | {w: min(i, ranks.get(w, i)) for w, i in RANKS.items()}


def guess_bits(value: str, enough: float = math.inf, ranks: dict[str, int] = RANKS) -> float:
    """The logarithm (base 2) of the guesses that the cheapest segmentation of ``value`` takes.

    Once it is sure to be ``enough`` or more, the rest of a long value isn't looked at, and a lower bound is returned.
    """
    best = {0: 0.0}
    same = up = down = keys = far = 0
    for at in range(len(value)):
        found = [(at + 1, _charset_bits(value[at]))]
        near = value[at : at + LONGEST_WORD]
        plain = near.lower().translate(SUBSTITUTES)
        for n in range(2, len(near) + 1):
            if rank := ranks.get(plain[:n]):
                odd = sum(a != b for a, b in zip(near[:n], plain[:n], strict=True))
                found.append((at + n, math.log2(rank + 1) + 1 + odd))
        if m := DATE.match(value, at):
            found.append((m.end(), math.log2(365 * 100) if m.end() - at > 4 else math.log2(100)))
        same, up, down = _run_end(value, at, same, _same), _run_end(value, at, up, _up), _run_end(value, at, down, _down)
        keys = _run_end(value, at, keys, _beside)
        if same - at >= 3:
            found.append((same, _charset_bits(value[at]) + math.log2(same - at)))
        for end in (up, down):
            if end - at >= 3:
                found.append((end, 3 + math.log2(end - at)))
        if keys - at >= 4:
            found.append((keys, math.log2(len(NEXT_KEYS)) + 2.3 * (keys - at - 1) / 2))
        so_far = best.pop(at)
        for end, bits in found:
            best[end] = min(best.get(end, math.inf), so_far + bits + 0.5)  # half a bit for where the segment ends
            far = max(far, end)
        # Every segmentation has an end among the next positions reached so far.
        if at % 16 == 15 and far - at <= 64 and (least := min(best.values())) >= enough:
            return least
    return best[len(value)]


def hard_to_guess(value: str, least_bits: float, ranks: dict[str, int]) -> bool:
    """Whether ``value``, or a name in it if it is a link, a path or code, takes at least ``least_bits`` to guess."""
    if ADDRESS.match(value):
        return False
    names = NAME.findall(m[0]) if (m := NAMES.match(value)) else [value]
    return any(guess_bits(name, least_bits, ranks) >= least_bits for name in names)


def secret_spans(text: str, least_bits: float = LEAST_BITS, ranks: dict[str, int] = RANKS) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start; ends are exclusive.

    Spans of the key formats are all kept.  A value in a credential context is added whole if it takes at least ``least_bits``
    to guess, unless one of them covers it: key formats end at the first symbol, passwords don't.
    """
    out = []
    for kind, (pattern, group, least) in FIXED.items():
        if kind == "access" and "AKIA" not in text or kind == "assign" and not ASSIGN_WORDS.search(text):
            continue
        out += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    fixed, passed, covered = sorted((a, b) for _, a, b in out), 0, 0
    at = run_end = bare_end = 0
    closing: dict[str, int] = {}
    while CONTEXT_WORDS.search(text, at) and (m := CONTEXT.search(text, at)):
        start = m.end()
        if start >= run_end:  # a run without blanks may hold many values; its ends are found once
            run_end = VALUE.match(text, start).end()
            bare_end, closing = start + len(text[start:run_end].rstrip("\"'`,;.)>")), {}
        end = bare_end
        if m[1]:
            if closing.get(m[1], -1) < start:
                close = CLOSING[m[1]].search(text, start, run_end)
                closing[m[1]] = close.start() if close else run_end
            if closing[m[1]] < run_end:
                end = closing[m[1]]
        while passed < len(fixed) and fixed[passed][0] <= start:
            covered = max(covered, fixed[passed][1])
            passed += 1
        at = start  # a value that is no secret may hold the next keyword
        if end <= covered:
            at = max(start, end)
        elif end - start >= 6 and hard_to_guess(text[start:end], least_bits, ranks):
            out.append(("guess", start, end))
            at = end
    return sorted(out, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_bits: float = LEAST_BITS) -> DataFrame:
    """(doc_id, found) per row: the spans of its text as an array of (kind, start, end); none for a null text."""
    span = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
    schema = StructType([StructField("doc_id", documents.schema[id_col].dataType), StructField("found", ArrayType(span))])
    ranks = word_ranks(documents, text_col)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t or "", least_bits, ranks)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, spans)], ["doc_id", "found"])

    return map_batches(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), work, schema)


def spans_text(found, kinds: tuple[str, ...] = KINDS):
    """The spans of the given kinds as ``kind:start:end``, comma-joined."""
    some = F.filter(found, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
