"""The daily rating-change feed: validation, upsert, history and growth.

Change rows are picked per key with ``max`` over a struct of the tie-break columns,
which Spark combines map-side before the shuffle; no per-key list is ever built.
Per-title windows only see one kept row per title and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.functions.columns import rating_is_valid

SECONDS_PER_DAY = 86400


def valid_changes(changes: DataFrame) -> DataFrame:
    return changes.where(rating_is_valid("averageRating"))


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Rows set aside by the merge: rating NULL or outside 1.0..10.0."""
    return changes.where(~rating_is_valid("averageRating"))


def latest_change_per_title(changes: DataFrame) -> DataFrame:
    """The winning valid change per title: newest dump, then latest arrival, then most votes."""
    best = valid_changes(changes).groupBy("tconst").agg(F.max(F.struct(
        "dump_date", "landed_at", "numVotes", "averageRating")).alias("b"))
    return best.select("tconst", "b.averageRating", "b.numVotes", "b.dump_date", "b.landed_at")


def merge_changes(ratings_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert changes into ratings: one current row per titleId, with ``as_of``.

    ``ratings_df`` may have been merged before and carry ``as_of``: a change older than that
    never replaces the stored row. Titles without a newer valid change keep their base row
    (newest, then most votes, then highest rating, NULL lowest). So merging the same changes
    again changes nothing, and merging day by day gives what merging all days at once does.
    """
    as_of = F.col("as_of") if "as_of" in ratings_df.columns else F.lit(None).cast("date")
    stored = ratings_df.where(F.col("titleId").isNotNull()).select(
        "titleId", as_of.alias("as_of"), F.lit(False).alias("new"), "numVotes", "averageRating")
    changed = latest_change_per_title(changes).select(
        F.col("tconst").alias("titleId"), F.col("dump_date").alias("as_of"), F.lit(True).alias("new"),
        "numVotes", "averageRating")
    best = stored.unionByName(changed).groupBy("titleId").agg(
        F.max(F.struct("as_of", "new", "numVotes", "averageRating")).alias("b"))
    return best.select("titleId", F.col("b.averageRating").cast("double").alias("averageRating"),
                       F.col("b.numVotes").cast("int").alias("numVotes"), "b.as_of")


def kept_daily(changes: DataFrame) -> DataFrame:
    """One valid row per (title, dump): latest arrival, then most votes, then highest rating."""
    best = valid_changes(changes).groupBy("tconst", "dump_date").agg(F.max(F.struct(
        "landed_at", "numVotes", "averageRating")).alias("b"))
    return best.select("tconst", "dump_date", "b.landed_at", "b.numVotes", "b.averageRating")


def rating_history(changes: DataFrame) -> DataFrame:
    """Type-2 history: a validity interval per kept (title, dump), ordered by dump date."""
    k = kept_daily(changes)
    w = Window.partitionBy("tconst").orderBy("dump_date")
    nxt = F.lead("dump_date").over(w)
    return k.select("tconst", F.col("dump_date").alias("valid_from"), nxt.alias("valid_to"),
                    "averageRating", "numVotes", nxt.isNull().alias("is_current"))


def vote_growth(changes: DataFrame) -> DataFrame:
    k = kept_daily(changes)
    w = Window.partitionBy("tconst").orderBy("dump_date")
    return k.select("tconst", "dump_date", "numVotes",
                    F.lag("dump_date").over(w).alias("prev_date"),
                    F.lag("numVotes").over(w).alias("prev_votes")).withColumn(
        "gain", (F.col("numVotes").cast("bigint") - F.col("prev_votes")).cast("bigint"))


def window_gain(changes: DataFrame, days: int = 7, end_date=None) -> DataFrame:
    """Vote gain per title over the last ``days`` dumps up to ``end_date``.

    ``end_date`` defaults to the newest dump present, even if none of its rows is valid. A title needs a kept row
    inside the window and one before it; the gain is between the last of each.
    """
    k = kept_daily(changes)
    end = F.lit(end_date).cast("date") if end_date is not None else \
        changes.select(F.max("dump_date")).scalar()
    start = F.date_sub(end, int(days) - 1)
    inside = F.col("dump_date").between(start, end)
    before = F.col("dump_date") < start
    agg = k.groupBy("tconst").agg(
        F.max(F.when(inside, F.struct("dump_date", "numVotes"))).alias("last_in"),
        F.max(F.when(before, F.struct("dump_date", "numVotes"))).alias("last_before"))
    return agg.where(F.col("last_in").isNotNull() & F.col("last_before").isNotNull()).select(
        "tconst",
        (F.col("last_in.numVotes").cast("bigint") - F.col("last_before.numVotes")).alias("gain"))


def hours_since_dump(dump_date="dump_date", landed_at="landed_at"):
    """Whole seconds from midnight UTC starting ``dump_date`` to ``landed_at``."""
    return F.unix_seconds(F.col(landed_at)) - F.unix_date(F.col(dump_date)).cast("bigint") * SECONDS_PER_DAY


def late_rows(changes: DataFrame) -> DataFrame:
    secs = hours_since_dump()
    return changes.where(secs >= SECONDS_PER_DAY).select(
        "tconst", "dump_date", "landed_at", F.floor(secs / 3600).cast("bigint").alias("hours_late"))


def dump_coverage(changes: DataFrame) -> DataFrame:
    late = hours_since_dump() >= SECONDS_PER_DAY
    agg = changes.groupBy("dump_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("tconst").alias("titles"),
        F.count_if(late).alias("late"), F.count_if(~rating_is_valid("averageRating")).alias("invalid"))
    return agg.select("dump_date", "rows", "titles",
                      (F.col("rows") - F.col("titles")).alias("redelivered"), "late", "invalid")


def rating_jumps(changes: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Kept title-days whose rating moved by at least ``threshold`` from the previous one.

    Ratings are compared as one-decimal numbers, so 7.1 - 6.1 is exactly 1.0.
    """
    k = kept_daily(changes).withColumn("_r", F.round("averageRating", 1).cast("decimal(6,1)"))
    w = Window.partitionBy("tconst").orderBy("dump_date")
    j = k.select("tconst", "dump_date", "averageRating", "_r",
                 F.lag("averageRating").over(w).alias("prev_rating"),
                 F.lag("_r").over(w).alias("_p"))
    d = F.col("_r") - F.col("_p")
    return j.where(F.col("_p").isNotNull() & (F.abs(d) >= F.lit(threshold).cast("decimal(6,1)"))).select(
        "tconst", "dump_date", "prev_rating", "averageRating", d.cast("double").alias("delta"))
