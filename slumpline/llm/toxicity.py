"""Toxicity scores from confirmed toxic examples and unlabelled text.

Labels are often positive only: a moderator confirmed that a text is toxic, and nobody looked at the others.
The classifier is trained with the non-negative risk estimator for positive and
unlabelled data.  The share of toxic texts (the class prior) corrects the loss on unlabelled text for
the toxic ones among it.  Where that correction turns the negative part of the risk below
zero, the model overfits, and the step is taken backwards.

The model is linear over the hashed words and word beginnings that a text contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, IntegerType, StructField, StructType

from slumpline.llm.common import map_batches, text_bytes

FEATURE_BITS = 18
STEM_BYTES = 5
KNOWN_WORDS = 500_000
# Letters in lower case; digits and punctuation part words.  Bytes of other scripts stay as they are.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() or b == 0x27 else 0x20 for b in range(256)).lower()


class Features(dict):
    """Word -> its two feature numbers; forgets all words when it knows too many."""

    def __missing__(self, word: bytes) -> tuple[int, int]:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        low = (1 << FEATURE_BITS) - 1
        found = self[word] = (xxhash.xxh32_intdigest(word) & low, xxhash.xxh32_intdigest(word[:STEM_BYTES], 1) & low)
        return found

    def of(self, text: bytes) -> np.ndarray:
        """The different features of a text."""
        words = set(text.translate(LETTERS).split())
        return np.unique(np.array([self[w] for w in words], np.int32)) if words else np.zeros(0, np.int32)


class Model:
    """Weights and bias; ``score`` is the probability of toxic text."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[features].sum(dtype=np.float64) + self.bias, -30, 30))))


def without_copies(texts: list[np.ndarray]) -> list[np.ndarray]:
    """One of each set of texts with the same four smallest feature hashes: near copies would pass chance words off as telling."""
    hashes = np.random.default_rng(1).permutation(1 << FEATURE_BITS)
    return list({tuple(np.sort(hashes[x])[:4].tolist()): x for x in texts}.values())


def telling_features(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Which features are so much more frequent in toxic texts that chance doesn't explain it.

    The evidence is the log-likelihood ratio of the feature's count in the toxic texts, against the
    logarithm of the number of features that had the chance.
    """
    size = 1 << FEATURE_BITS
    in_toxic, in_all = (np.bincount(np.concatenate(x), minlength=size) for x in (toxic, unlabelled))
    ratio = in_toxic / len(toxic) / (np.maximum(in_all, 1) / len(unlabelled))
    return in_toxic * np.log(np.maximum(ratio, 1)) > np.log(np.count_nonzero(in_all + in_toxic) + 1)


def train(
    toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400, batch: int = 2048,
    rate: float = 0.1, shrink: float = 2e-3, seed: int = 0,
) -> Model:
    """Minimises the non-negative positive-unlabelled risk by gradient steps with per-weight rates.

    ``shrink`` pulls weights to zero at each step, so that common words without a meaning for the
    class don't add up in long texts.
    """
    size = 1 << FEATURE_BITS
    weights, bias, seen, seen_bias = np.zeros(size), 0.0, np.full(size, 1e-8), 1e-8
    if not toxic or not unlabelled:
        return Model(weights.astype(np.float32), -1.0)
    draw = np.random.default_rng(seed)
    toxic, unlabelled = without_copies(toxic), without_copies(unlabelled)
    telling = telling_features(toxic, unlabelled)
    toxic, unlabelled = [x[telling[x]] for x in toxic], [x[telling[x]] for x in unlabelled]
    for _ in range(steps):
        rows = [unlabelled[i] for i in draw.permutation(len(unlabelled))[:batch]]
        n_u, n_p = len(rows), min(len(toxic), batch)
        rows += [toxic[i] for i in draw.choice(len(toxic), n_p, replace=False)]
        lengths = np.array([len(r) for r in rows])
        columns, owner = np.concatenate(rows), np.repeat(np.arange(len(rows)), lengths)
        z = np.clip(np.bincount(owner, weights[columns], len(rows)) + bias, -30, 30)
        p = 1 / (1 + np.exp(-z))  # also the slope of the loss of calling a text harmless
        loss = np.log1p(np.exp(z))
        negative = loss[:n_u].mean() - prior * loss[n_u:].mean()
        slope = np.concatenate([p[:n_u] / n_u, -prior * p[n_u:] / n_p])
        if negative >= 0:
            slope[n_u:] += prior * (p[n_u:] - 1) / n_p
        else:
            slope = -slope
        step, step_bias = np.bincount(columns, slope[owner], size), slope.sum()
        seen += step**2
        seen_bias += step_bias**2
        weights -= rate * step / np.sqrt(seen)
        bias -= rate * step_bias / np.sqrt(seen_bias)
        touched = np.abs(weights) > 0
        weights[touched] = np.sign(weights[touched]) * np.maximum(np.abs(weights[touched]) - shrink * rate, 0)
    return Model(weights.astype(np.float32), float(bias))


def examples(documents: DataFrame, ids: DataFrame, id_col: str, text_col: str) -> list[np.ndarray]:
    """The features of the documents whose ids are in ``ids`` (a bounded table)."""
    chosen = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).join(F.broadcast(ids), "doc_id", "left_semi").select("text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Features()
        for batch in batches:
            found = [known.of(t).tobytes() for t in text_bytes(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["features"])

    rows = map_batches(chosen, work, StructType([StructField("features", BinaryType())])).orderBy(F.xxhash64("features"))
    return [np.frombuffer(bytes(r[0]), np.int32) for r in rows.toLocalIterator()]


def held_out(id_col: str = "doc_id"):
    """True for the fifth of the ids that training never sees."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fitted(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    prior: float | None = None, most_toxic: int = 4_000, most_unlabelled: int = 8_000,
) -> Model:
    """A model trained on up to ``most_toxic`` confirmed toxic and ``most_unlabelled`` other documents.

    Both samples are chosen by a hash of the id among documents that aren't held out.  Without ``prior``, the toxic share of the labelled
    ones is taken.
    """
    told = labels.where(~held_out(id_col)).select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label"))
    if prior is None:
        prior = told.agg(F.avg("label")).first()[0] or 0.01
    toxic = told.where("label = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(most_toxic)
    others = documents.where(~held_out(id_col)).select(F.col(id_col).alias("doc_id")).orderBy(F.xxhash64("doc_id")).limit(most_unlabelled)
    return train(examples(documents, toxic, id_col, text_col), examples(documents, others, id_col, text_col), min(max(float(prior), 1e-4), 0.9))


def scored(documents: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, score, predicted) per row; a null text is scored as an empty one."""
    id_type = documents.schema[id_col].dataType
    schema = StructType([
        StructField("doc_id", id_type), StructField("held_out", BooleanType()), StructField("score", DoubleType()), StructField("predicted", IntegerType()),
    ])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Features()
        for batch in batches:
            scores = np.array([model.score(known.of(t)) for t in text_bytes(batch.column(2))])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))], schema.fieldNames())

    rows = documents.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"), F.col(text_col).alias("text"))
    return map_batches(rows, work, schema)
