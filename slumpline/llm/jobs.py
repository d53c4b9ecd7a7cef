"""The text operators bound to stored tables, with the parameters used in production.

Each job takes (spark, base_dir), where ``base_dir`` holds one Parquet table per name, reads whole tables and
returns one row per document, piece or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slumpline.llm import chunk_dedup, hamming_search, line_dedup, mixing, packing, quality, secret_scan, sharding, shingle_join, simhash, toxicity, whitening


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has, and the byte spans removed."""
    return chunk_dedup.without_repeated_passages(_table(spark, base_dir, "documents"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score per document, from a model of the confirmed toxic and the unlabelled ones."""
    documents = _table(spark, base_dir, "documents")
    model = toxicity.fitted(documents, _table(spark, base_dir, "labels"))
    return toxicity.scored(documents, model)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings by sign code for every hundredth id."""
    codes = hamming_search.sign_codes(_table(spark, base_dir, "embeddings"), "vec_id", "embedding")
    return hamming_search.nearest_codes(codes, codes.where("id % 100 = 0"))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document stands in the temperature mixture of the sources, once for each pass."""
    found = mixing.mixed(_table(spark, base_dir, "documents"))
    return found.select(F.col("row.doc_id").alias("doc_id"), "source", "weight", "pass_number", "block", "place")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the pieces of all documents lie in training sequences of up to 1024 tokens, with a checksum of each piece's ids."""
    found = packing.with_checksums(packing.packed(_table(spark, base_dir, "documents"), os.environ["TOKENIZER_DIR"]))
    return found.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_length", "step_id")


def byte_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents in 16 contiguous shards of nearly equal bytes."""
    found = sharding.sharded(_table(spark, base_dir, "documents"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word statistics of each document, and whether it passes the quality rules."""
    return quality.judged(_table(spark, base_dir, "documents")).drop("clean_text")


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets in each document: counts by key format, a digest of those spans, and all spans."""
    found = secret_scan.secrets(_table(spark, base_dir, "documents"))
    fixed = tuple(secret_scan.FIXED)
    counts = [F.expr(f"size(filter(found, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in fixed]
    return found.select(
        "doc_id", *counts, F.sha2(secret_scan.spans_text("found", fixed).cast("binary"), 256).alias("base_sha256"),
        secret_scan.spans_text("found").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one has, exactly or within two edits."""
    return line_dedup.without_repeated_lines(_table(spark, base_dir, "documents"), counted=True)


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of each document whose three-word shingles are at least nine tenths the same."""
    return shingle_join.near_copies(_table(spark, base_dir, "documents"), shingle_words=3, percent=90)


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each embedding along the 32 leading components of all embeddings, in standard deviations, one row per component."""
    rows = whitening.usable_vectors(_table(spark, base_dir, "embeddings"))
    fit = whitening.fitted(rows)
    shares = [] if fit is None or not fit.total_variance else (fit.variances / fit.total_variance).tolist()
    found = whitening.whitened(rows, fit).select("vec_id", "square_deviation", F.posexplode("whitened").alias("place", "whitened"))
    return found.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n if fit else 0).cast("long").alias("n"), F.col("square_deviation").alias("deviation"), "whitened",
        F.lit(shares).cast("array<double>")[F.col("place")].alias("explained"), F.lit(fit.identity_error if fit else 0.0).alias("identity_error"),
    )
