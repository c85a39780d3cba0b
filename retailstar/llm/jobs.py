"""Jobs over a folder of training-data tables; each takes (spark, folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import (
    hashing,
    mixing,
    pieces,
    quality,
    simhash,
    surrogates,
    threshold,
    tokens,
    transducer,
    urls,
    whitening,
)
from retailstar.session import scratch_path

#: Key of the surrogates where the caller has no secret of their own.
DEFAULT_KEY = "retailstar"

#: Tokens that a document may have to fit one training window.
TOKEN_LIMIT = 4096

#: Hosts and paths whose pages are taken or left whatever they look like.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def piece_model() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def word_tokenizer() -> str:
    """The definition of the word tokenizer in the folder TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def site_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality from its text and its site, and the verdict."""
    docs = _table(spark, folder, "documents")
    judged = quality.with_quality(docs, _table(spark, folder, "labels"))
    return judged.select("doc_id", "source", "lang", "text_quality", "site_quality", "quality", "keep")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near copies."""
    return simhash.with_components(_table(spark, folder, "documents"))


def surrogate_pii(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by surrogates."""
    return surrogates.with_surrogates(_table(spark, folder, "documents"), DEFAULT_KEY)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes, and where
    each copy goes."""
    drawn = mixing.with_draws(_table(spark, folder, "documents"))
    taken = (F.size("shards") * F.col("size")).alias("taken")
    return drawn.select("doc_id", "size", "source_size", "target", taken, "source", "shards")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its
    very text."""
    model = piece_model()
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    read = pieces.with_decoded(pieces.with_ids(docs, model), model)
    same = F.col("decoded").eqNullSafe(F.col("text"))
    return read.select("doc_id", F.size("ids").alias("n_ids"), "ids", same.alias("round_trip"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return hashing.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty largest inner products of every twentieth vector."""
    return threshold.largest_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and verdict by rules and path templates."""
    return urls.judged(_table(spark, folder, "pages"), URL_RULES)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token files, read them back and
    report each document's place, size and checksum."""
    path = scratch_path(spark, "token-files")
    tokens.write_token_files(_table(spark, folder, "documents"), path, word_tokenizer())
    return tokens.read_documents(spark, path)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds the limit."""
    counts = transducer.token_counts(_table(spark, folder, "documents"), piece_model())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors in fixed point, whitened along their first components."""
    return whitening.whitened(whitening.fixed_point(_table(spark, folder, "embeddings")))
