"""A training corpus from raw documents: filter, deduplicate, mix and encode.

Each stage takes the documents that the stage before kept and is written as Parquet before
the next one starts, so a lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm import lines, mixing, pieces, quality, simhash
from filmlake.llm.documents import free_name, own_columns, read_documents
from filmlake.storage.scratch import leaving_only, store


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts (a score of 0.5 or more)."""
    score = free_name(docs, "score")
    model = quality.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.score_quality(docs, model, score).where(F.col(score) >= 0.5).select(*own_columns(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many others repeat; ``n_chars`` follows the text."""
    kept = lines.drop_repeated_lines(docs).select(*own_columns(docs))
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the mix, one row for every time that the mix takes them."""
    return mixing.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their token ids."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_near_duplicate),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder. Only the last stage's table is left."""
    docs, before = read_documents(spark, folder), None
    for name, stage in STAGES:
        kept = []
        with leaving_only(kept):
            kept.append(store(stage(spark, docs, folder), name.replace(" ", "-")))
        if before:
            before.drop()
        (before,) = kept
        docs = before.df
    return docs
