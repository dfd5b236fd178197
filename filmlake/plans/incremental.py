"""Upkeep of stored summaries after a change, without computing them afresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.plans import catalogue as cat
from filmlake.plans import pipeline as pl
from filmlake.plans.changes import merge_changes
from filmlake.storage.scratch import store
from filmlake.storage.versions import replace_partitions


def is_one_of(column: str, values: list) -> Column:
    """Whether a column has one of the values, of which None is one like any other."""
    listed = F.col(column).isin([v for v in values if v is not None])
    return F.coalesce(listed, F.lit(None in values))


def changed_ratings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids of titles whose rating or votes differ, or that only one side rates; one row per title a side."""
    a, b = (df.select("titleId", F.struct("averageRating", "numVotes").alias(side)) for df, side in
            ((before, "before"), (after, "after")))
    return a.join(b, "titleId", "full").where(~F.col("before").eqNullSafe(F.col("after"))).select("titleId")


def update_genre_years(spark: SparkSession, dest: str, changes: DataFrame) -> list[int | None]:
    """Merge rating changes into the warehouse at ``dest`` and bring its genre-by-year table up to date.

    Only start years with a title whose rating changed are computed and written; the files of
    all others stay as they are. Returns those years. The ratings are committed last, so a run that
    stops before that can be repeated; repeating a finished one changes nothing.
    """
    ratings, titles = pl.read_table(spark, dest, "title_ratings"), pl.read_table(spark, dest, "titles")
    merged = store(merge_changes(ratings, changes), "merged-ratings")
    changed = changed_ratings(ratings, merged.df)
    years = [r.startYear for r in titles.join(changed, "titleId", "left_semi").select("startYear").distinct().collect()]
    if years:
        summary = cat.genre_year_ratings(titles.where(is_one_of("startYear", years)), merged.df,
                                         pl.read_table(spark, dest, "titles_genres"))
        replace_partitions(summary, pl.table_dir(dest, "titles_genres_ratings"), years)
    if not changed.isEmpty():
        pl.write_table(merged.df, dest, "title_ratings")
    merged.drop()
    return years
