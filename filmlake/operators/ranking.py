"""Ranking within groups and top-k cuts.

``rank()`` over a window sorted descending gives "1 + number of rows with a strictly
higher score": ties share a rank and leave gaps. Spark sorts NULL last for a
descending order, so a NULL score ranks at 1 + the group's non-NULL rows.

Filtering the rank against a literal lets Catalyst insert ``WindowGroupLimit``
before and after the shuffle, so each task keeps only k candidates per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.session import working_partitions
from filmlake.storage.scratch import store


def rank_within(df: DataFrame, by: Sequence[str], score: str, rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: competition rank of ``score`` descending within ``by``."""
    w = Window.partitionBy(*by).orderBy(F.col(score).desc_nulls_last())
    return df.withColumn(rank_col, F.rank().over(w).cast("int"))


def top_k_per_group(df: DataFrame, by: Sequence[str], score: str, k: int = 5,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group; ties at the cut can give more than k rows."""
    return rank_within(df, by, score, rank_col).where(F.col(rank_col) <= F.lit(int(k)))


def top_k_overall(df: DataFrame, score: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Global top-k by ``score`` descending, ties at the cut kept.

    No single task ever sorts the table: the k-th best score comes from a partial
    ``orderBy(...).limit(k)`` (each task keeps k rows), rows at or above it are kept,
    and ranks are computed over their distinct scores, of which there are at most k.
    The score-to-rank table is therefore bounded by k and safe to broadcast.
    NULL scores are never in the top k unless fewer than k scores exist.
    """
    k = int(k)
    best = (df.where(F.col(score).isNotNull()).select(score)
              .orderBy(F.col(score).desc()).limit(k))
    kth_value = best.select(F.min(score)).scalar()
    n_scored = df.where(F.col(score).isNotNull()).select(F.count(F.lit(1))).scalar()
    cut = df.where((F.col(score) >= kth_value) | (F.col(score).isNull() & (n_scored < F.lit(k))))
    per_score = cut.groupBy(score).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col(score).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_score.select(
        F.col(score).alias("_score"),
        (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias(rank_col))
    return (cut.join(F.broadcast(ranks), F.col(score).eqNullSafe(F.col("_score")), "inner")
               .drop("_score")
               .where(F.col(rank_col) <= F.lit(k)))


def rank_by_counting(df: DataFrame, by: Sequence[str], score: str, rank_col: str = "rank",
                     descending: bool = True) -> DataFrame:
    """Competition rank of ``score`` within ``by`` for every row, without sorting a
    whole group in one task.

    Rows are first counted per (group, score) with a map-side combine. A rank is 1 +
    the rows of the group ordered strictly before the score (NULL scores last, at 1 +
    the group's non-NULL rows), which is a running sum over those counts. The running
    sum is computed in range-partitioned pieces: each piece sums its own slice of a
    group, and a small table of piece totals (at most pieces x groups rows) supplies
    the offset of every earlier piece. The (group, score, rank) table is then joined
    back. So neither a group holding a third of all rows nor a score column with as
    many values as rows ever lands whole on one task.
    """
    counts = df.groupBy(*by, score).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(score).desc_nulls_last() if descending else F.col(score).asc_nulls_last()
    pieces = working_partitions(df.sparkSession)
    ranged = (counts.repartitionByRange(pieces, *[F.col(b).asc_nulls_first() for b in by], order)
              .withColumn("_piece", F.spark_partition_id()))
    before_here = Window.partitionBy("_piece", *by).orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    # Range cut points come from a sample. Stored, the pieces are the same for both uses below.
    ranged = store(ranged.withColumn("_local", F.coalesce(F.sum("_n").over(before_here), F.lit(0))),
                   "ranked-pieces").df
    earlier_pieces = Window.partitionBy(*by).orderBy("_piece").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_piece", *by).agg(F.sum("_n").alias("_total"))
               .withColumn("_offset", F.coalesce(F.sum("_total").over(earlier_pieces), F.lit(0)))
               .select(F.col("_piece").alias("_op"), *[F.col(b).alias(f"_ob_{i}") for i, b in enumerate(by)],
                       "_offset"))
    piece_cond = F.col("_piece") == F.col("_op")
    for i, b in enumerate(by):
        piece_cond = piece_cond & F.col(b).eqNullSafe(F.col(f"_ob_{i}"))
    ranks = ranged.join(offsets, piece_cond, "inner").select(
        *[F.col(b).alias(f"_by_{i}") for i, b in enumerate(by)],
        F.col(score).alias("_score"),
        (F.lit(1) + F.col("_offset") + F.col("_local")).cast("int").alias(rank_col))
    cond = F.col(score).eqNullSafe(F.col("_score"))
    for i, b in enumerate(by):
        cond = cond & F.col(b).eqNullSafe(F.col(f"_by_{i}"))
    out = df.join(ranks, cond, "inner")
    return out.drop("_score", *[f"_by_{i}" for i in range(len(by))])
