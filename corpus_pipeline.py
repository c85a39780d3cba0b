"""From raw documents to encoded training text, stage by stage.

Each stage takes (spark, docs, folder): the documents that the stage before
kept and the folder with the other tables.  ``run`` writes every stage's
result as Parquet and gives it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.llm import jobs, mixing, pieces, quality, simhash, surrogates
from retailstar.llm.scratch import saved


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents of low quality."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.with_quality(docs, labels).where("keep").select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With one document of each group of near copies."""
    return simhash.one_of_each(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With surrogates for personal data."""
    return surrogates.with_surrogates(docs, jobs.DEFAULT_KEY)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drawn so that the sources have their target weights."""
    return mixing.mixed(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """With the SentencePiece ids of every text."""
    return pieces.with_ids(docs, jobs.piece_model())


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
