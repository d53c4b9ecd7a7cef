"""Packing tokenized documents into training sequences of a few lengths, with next to no padding.

Whole windows of the longest length are cut from long documents first.  What is left of each document goes to the smallest
tier (window length) that holds it.  Tiers are packed from the longest down: a window
starts with the longest piece of its tier, and the gap is filled with the best fitting pieces of
shorter tiers.  Only where nothing fits is a short piece cut in two.  Sequences are dealt to
training steps so that steps carry nearly the same number of tokens.

Spark deals out the documents, and each task packs those it reads, a bounded buffer at a time.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from slumpline.llm.common import map_batches

TIERS = (1024, 512, 256, 128)
RANKS_FILE = "byte_bpe_50k.tiktoken"
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# The word pattern can't look back over much more white space than this.
LONG_BLANK = re.compile(r"[^\S\x1c-\x1f]{100000,}+")
END_OF_TEXT = "<|endoftext|>"
END_ID = 0
COLUMNS = ["start", "length", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_id"]


def tokenizer(ranks: bytes) -> Callable[[str], list[int]]:
    """The function from a text to its token ids, from the lines of a rank file (base64 token, rank)."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    coder = tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})

    def encode(text: str) -> list[int]:
        # Words part before the last blank of a run, so cutting the text there changes no token.
        blanks = LONG_BLANK.finditer(text) if len(text) > 100_000 else ()
        cuts = [m.end() - 1 for m in blanks if m.end() < len(text) and not text.startswith(END_OF_TEXT, m.end())]
        if cuts:
            return [i for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True) for i in encode(text[a:b])]
        return coder.encode(text, allowed_special="all") if END_OF_TEXT in text else coder.encode_ordinary(text)

    return encode


class Packer:
    """Packs pieces (document, start, length) given by and by into sequences; what doesn't fill one waits."""

    def __init__(self, tiers: tuple[int, ...] = TIERS, step_tokens: int = 65_536):
        self.tiers = tuple(sorted(tiers, reverse=True))
        self.step_tokens = step_tokens
        self.waiting: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by length: (document, start)
        self.lengths = 0  # bit n is set if a piece of n tokens waits
        self.tokens = 0  # that wait

    def _put(self, doc: int, start: int, length: int) -> None:
        if length:
            self.waiting[length].append((doc, start))
            self.lengths |= 1 << length
            self.tokens += length

    def _take(self, length: int) -> tuple[int, int, int]:
        doc, start = self.waiting[length].pop()
        if not self.waiting[length]:
            self.lengths &= ~(1 << length)
        self.tokens -= length
        return doc, start, length

    def _longest(self, most: int) -> int:
        """The longest waiting length up to ``most``; 0 if there is none."""
        return max(0, (self.lengths & ((1 << (most + 1)) - 1)).bit_length() - 1)

    def _fill(self, size: int) -> list[tuple[int, int, int]]:
        """The pieces of one window; ``size`` tokens must wait."""
        pieces, gap = [], size
        while gap:
            if best := self._longest(gap):
                pieces.append(self._take(best))
            else:  # every piece is longer than the gap: cut the shortest
                shortest = (self.lengths & -self.lengths).bit_length() - 1
                doc, start, length = self._take(shortest)
                pieces.append((doc, start, gap))
                self._put(doc, start + gap, length - gap)
            gap -= pieces[-1][2]
        return pieces

    def pack(self, documents: list[tuple[int, int]], last: bool = False) -> list[tuple[int, list[tuple[int, int, int]]]]:
        """Sequences (tier length, pieces) of ``documents`` (number, tokens) and the pieces that waited."""
        top, out = self.tiers[0], []
        for doc, tokens in documents:
            whole = tokens - tokens % top
            out += [(top, [(doc, at, top)]) for at in range(0, whole, top)]
            self._put(doc, whole, tokens - whole)
        for size, below in zip(self.tiers, [*self.tiers[1:], 0], strict=True):
            while self.tokens >= size and self._longest(size) > below:
                out.append((size, self._fill(size)))
        if last:
            for size in self.tiers:
                while self.tokens >= size:
                    out.append((size, self._fill(size)))
            if self.tokens:
                out.append((top, self._fill(self.tokens)))
        return out

    def steps(self, sequences: list[tuple[int, list[tuple[int, int, int]]]]) -> list[int]:
        """The number of each sequence's training step: long ones first, each to the step with the fewest tokens."""
        used = [sum(p[2] for p in pieces) for _, pieces in sequences]
        loads = [(0, i) for i in range(max(1, round(sum(used) / self.step_tokens)))]
        out = [0] * len(used)
        for i in sorted(range(len(used)), key=lambda i: -used[i]):
            load, step = loads[0]
            out[i] = step
            heapq.heapreplace(loads, (load + used[i], step))
        return out


def packed(
    documents: DataFrame, tokenizer_dir: str, id_col: str = "doc_id", text_col: str = "text",
    tiers: tuple[int, ...] = TIERS, step_tokens: int = 65_536, buffer_tokens: int = 2_000_000,
) -> DataFrame:
    """One row per piece: (doc_id, start, length) of a document, its place (sequence_id, offset) and its token ``ids``.

    A document's tokens are those of its text (none for a null text), then id 0.  Every token lies in
    exactly one piece.  Sequences are exactly as long as their tier but for one of each task, which is padded.
    Repeated rows are packed as often as they occur.
    """
    with open(os.path.join(tokenizer_dir, RANKS_FILE), "rb") as file:
        ranks = file.read()
    schema = StructType([StructField("doc_id", documents.schema[id_col].dataType), *(StructField(c, LongType()) for c in COLUMNS), StructField("ids", ArrayType(IntegerType()))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = tokenizer(ranks), Packer(tiers, step_tokens)
        base = TaskContext.get().partitionId() << 32
        docs: dict[int, tuple[object, np.ndarray]] = {}  # by number in this task, while pieces of it wait
        made = steps = seen = held = 0
        fresh: list[tuple[int, int]] = []

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal made, steps, held, fresh, docs
            sequences = packer.pack(fresh, last)
            dealt = packer.steps(sequences)
            ids, rows, parts = [], [], [np.empty(0, "<u4")]
            for (size, pieces), step in zip(sequences, dealt, strict=True):
                at = 0
                for doc, start, length in pieces:
                    doc_id, tokens = docs[doc]
                    ids.append(doc_id)
                    parts.append(tokens[start : start + length])
                    rows.append((start, length, len(tokens), base + made, at, size, base + steps + step))
                    at += length
                made += 1
            steps += max(dealt, default=-1) + 1
            wait = {doc for pieces in packer.waiting.values() for doc, _ in pieces}
            docs = {doc: docs[doc] for doc in wait}
            fresh, held = [], 0
            table = np.array(rows, np.int64).reshape(-1, len(COLUMNS))
            id_type = schema_type
            ends = np.cumsum([len(p) for p in parts], dtype=np.int32)
            pieces = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).astype(np.int32)))
            return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *(pa.array(c) for c in table.T.copy()), pieces], schema.fieldNames())

        schema_type = None
        for batch in batches:
            schema_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                tokens = np.array([*encode(text or ""), END_ID], "<u4")
                docs[seen] = (doc_id, tokens)
                fresh.append((seen, len(tokens)))
                seen, held = seen + 1, held + len(tokens)
                if held >= buffer_tokens:
                    yield flush(False)
        if schema_type is not None:
            yield flush(True)

    return map_batches(documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), work, schema)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``ids_crc32``, the checksum of the ids as little-endian 32-bit numbers, in place of ``ids``."""
    rest = [c for c in pieces.columns if c != "ids"]
    schema = StructType([*(pieces.schema[c] for c in rest), StructField("ids_crc32", LongType())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(len(rest))
            values, ends = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_pylist()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], schema.fieldNames())

    return map_batches(pieces.select(*rest, "ids"), work, schema)
