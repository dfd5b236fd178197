"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits.

Bits of a fingerprint are majority votes over the hashes of a document's word shingles, so
documents with nearly the same shingles get nearly the same fingerprint. Close pairs are
found by pigeonhole: split into four blocks, two fingerprints that differ in at most two bits
have two whole blocks in common, so only fingerprints that share two blocks are compared.

Copies cost nothing extra, as work is done on distinct fingerprints. Where very many distinct
ones share the same blocks (a large family of near copies), comparing all pairs would grow
with the square of the family. Those are linked through midpoints instead: two fingerprints
are within two bits exactly when some value is within one bit of both, and at most 65
fingerprints are within one bit of a value. Both ways find the same links.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.documents import free_name, number_rows, read_documents, small_batches, text_bytes
from filmlake.operators.graph import components_of_edges
from filmlake.storage.scratch import Stored, store

#: Most differing bits that the two-of-four-blocks rule covers.
MAX_BITS = 2
#: Fingerprints sharing two blocks are compared in pairs up to this many.
CROWD = 32
_SEED = 42
_AT_ONCE = 1 << 16  # shingles voting at a time, which bounds memory on very long texts


def _fingerprint(text: bytes, words_each: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < words_each:
        words = [b" ".join(words)]
    else:
        words = list(map(b" ".join, zip(*(words[i:] for i in range(words_each)))))
    votes = np.zeros(64, np.int64)
    for start in range(0, len(words), _AT_ONCE):
        some = words[start:start + _AT_ONCE]
        hashes = np.array([xxhash.xxh64_intdigest(w, _SEED) for w in some], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * votes > len(words), bitorder="little").view("<i8")[0])


def fingerprints(words_each: int = 3):
    """A function of a column of texts (as bytes) giving their fingerprints as signed 64-bit
    numbers. Texts with fewer words than a shingle have one shingle; without words, 0."""
    @F.pandas_udf("long")
    def simhash(text: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, words_each) for t in text], dtype="int64")
    return simhash


def _block_pairs() -> list:
    """Each choice of two of the four 16-bit blocks, as (choice, the bits of both)."""
    out = []
    for i, j in combinations(range(4), 2):
        mask = (0xFFFF << 16 * i) | (0xFFFF << 16 * j)
        mask -= (mask >> 63) << 64
        out.append(F.struct(F.lit(4 * i + j).alias("blocks"), F.col("fp").bitwiseAND(F.lit(mask)).alias("bits")))
    return out


def close_pairs(distinct: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect every two fingerprints within ``max_bits`` (1 or 2).

    ``distinct`` has a column ``fp`` without repeats. In crowded blocks a link may be given
    through a third fingerprint that is as close to both.
    """
    if not 1 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 1 to {MAX_BITS}")
    keyed = distinct.select("fp", F.explode(F.array(*_block_pairs())).alias("k")).select("fp", "k.*")
    shared = store(keyed.groupBy("blocks", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "blocks")
    members = store(keyed.join(shared.df, ["blocks", "bits"]), "block-members")
    few = members.df.where(F.col("n") <= crowd)
    pairs = (few.select("blocks", "bits", F.col("fp").alias("a"))
             .join(few.select("blocks", "bits", F.col("fp").alias("b")), ["blocks", "bits"])
             .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
             .select("a", "b"))
    many = members.df.where(F.col("n") > crowd).select("fp").distinct()
    flips = [0] + [(1 << i) - (1 << 64 if i == 63 else 0) for i in range(64)]
    near = many.select("fp", F.explode(F.array(*[F.lit(f) for f in flips])).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("middle"))
    if max_bits == 2:
        through = (near.groupBy("middle").agg(F.collect_set("fp").alias("around"))
                   .select(F.array_min("around").alias("a"), F.explode("around").alias("b")))
    else:  # one bit apart: one of both is the other's flip
        through = near.join(many.select(F.col("fp").alias("middle")), "middle").select(
            F.col("fp").alias("a"), F.col("middle").alias("b"))
    through = through.where("a <> b")
    return pairs.unionByName(through).distinct()


def near_duplicate_groups(docs: DataFrame, words_each: int = 3, max_bits: int = MAX_BITS,
                          row: Column | None = None) -> Stored:
    """Group documents that are linked by close fingerprints, directly or through others.

    Returns, for each row of ``docs``, its ``doc_id``, number ``row``, fingerprint ``fp``,
    ``root``, a fingerprint that stands for its group, and ``component_id``, the smallest
    doc_id of the group. As ids can be null or repeated, only ``root`` tells groups apart. Null
    texts count as empty; all texts without words share fingerprint 0 and link like any others.
    Rows are numbered here unless ``row`` gives their numbers; to find rows again, number them
    first.
    """
    small_batches(docs)
    prints = store(docs.select("doc_id", (F.monotonically_increasing_id() if row is None else row).alias("row"),
                               fingerprints(words_each)(text_bytes()).alias("fp")), "fingerprints")
    distinct = store(prints.df.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct")
    roots = components_of_edges(close_pairs(distinct.df.select("fp"), max_bits))
    placed = store(distinct.df.join(roots, F.col("fp") == F.col("node"), "left")
                   .select("fp", "least", F.coalesce("component", "fp").alias("root")), "placed")
    named = store(placed.df.groupBy("root").agg(F.min("least").alias("component_id")), "named")
    labels = store(placed.df.join(named.df, "root").select("fp", "root", "component_id"), "labels")
    # Half of all documents may share a fingerprint: with both sides stored, the join
    # broadcasts the labels or splits such a fingerprint's rows.
    return store(prints.df.join(labels.df, "fp").select("doc_id", "row", "fp", "root", "component_id"), "near-groups")


def keep_one_of_each(docs: DataFrame, words_each: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest doc_id (then row number) of every near-duplicate group."""
    docs, row = number_rows(docs)
    groups = near_duplicate_groups(docs, words_each, max_bits, F.col(row)).df
    first = groups.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first"))
    kept = free_name(docs, "kept_row")
    stays = first.select(F.col("first.row").alias(kept))
    return docs.join(stays, F.col(row) == F.col(kept), "left_semi").drop(row)


def simhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint (16 hexadecimal digits) and the smallest doc_id that can
    be reached from it over fingerprints two bits apart at most."""
    groups = near_duplicate_groups(read_documents(spark, folder)).df
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
