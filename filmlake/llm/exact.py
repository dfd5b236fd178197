"""Exact dedup by chunk recipes.

Texts are cut into chunks at places that their content defines, so equal passages give
equal chunks wherever they stand. Equal chunks get one identifier: a 64-bit hash, verified
by SHA-256 digests, with a number added where different chunks share a hash. A document
becomes its recipe, the ordered list of its chunks' identifiers, and documents are equal
exactly if their recipes are. Only identifiers and digests, a few per cent of the text, are
shuffled; long documents never move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.llm.documents import read_documents
from filmlake.storage.scratch import store

#: A chunk has at least 512 characters and ends before a word that starts with a, b, c or d,
#: or after 4,096 characters; a text's last chunk may be shorter.
CHUNK = r"(?s).{512,4095}?[ \n](?=[a-d])|.{1,4096}"


def duplicate_groups(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Group rows with equal texts; a null text counts as empty.

    Returns a row for each row of ``docs``, which must be a stored table: doc_id, its position
    ``row``, ``keep_id`` (the largest doc_id of the group; a null is smallest), ``group_size``,
    ``kept`` (true for one row of the group, the last one with that doc_id) and ``text_sha256``.
    Chunk hashes may be cut to fewer bits.
    """
    text = F.coalesce("text", F.lit(""))
    cut = F.transform(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)),
                      lambda c: F.struct(
        F.shiftrightunsigned(F.xxhash64(c), 64 - hash_bits).alias("hash"),
        F.unhex(F.sha2(c.cast("binary"), 256)).alias("digest")))
    read = store(docs.select("doc_id", F.monotonically_increasing_id().alias("row"), cut.alias("chunks"),
                             F.sha2(text.cast("binary"), 256).alias("text_sha256")), "recipes").df
    chunks = read.select("row", F.posexplode("chunks").alias("at", "chunk")).select("row", "at", "chunk.*")
    # One entry for each different chunk; the second and later ones of a hash need a number.
    number = F.row_number().over(Window.partitionBy("hash").orderBy("digest")) - 1
    clashes = store(chunks.select("hash", "digest").distinct().withColumn("number", number)
                    .where("number > 0"), "hash-clashes").df
    numbered = (chunks.join(clashes, ["hash", "digest"]).groupBy("row")
                .agg(F.sort_array(F.collect_list(F.struct("at", "number"))).alias("numbers")))
    recipes = store(read.join(numbered, "row", "left").select(
        "doc_id", "row", "text_sha256", F.col("chunks.hash").alias("hashes"),
        F.coalesce("numbers", F.array().cast("array<struct<at:int,number:int>>")).alias("numbers")), "recipes").df
    groups = store(recipes.groupBy("hashes", "numbers").agg(
        F.max(F.struct("doc_id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"), "copies").df
    alone = F.col("group_size").isNull()
    # A third of all rows may be copies of one text. Both sides are stored tables here, so the
    # join broadcasts the groups or splits the rows of such a text.
    return recipes.join(groups, ["hashes", "numbers"], "left").select(
        "doc_id", "row", F.when(alone, F.col("doc_id")).otherwise(F.col("last.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("last.row"))).alias("kept"), "text_sha256")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays: doc_id, keep_id, group_size, kept
    and the text's SHA-256."""
    return duplicate_groups(read_documents(spark, folder).select("doc_id", "text")).drop("row")
