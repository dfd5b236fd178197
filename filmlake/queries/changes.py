"""Jobs over the daily rating-change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators.ranking import top_k_overall
from filmlake.plans import catalogue as cat
from filmlake.plans import changes as ch
from filmlake.plans import pipeline as pl
from filmlake.sources.feeds import read_landed
from filmlake.storage.fs import fresh_dir

from filmlake.queries.catalogue import LOAD_RATINGS_SQL, LOAD_TITLES_SQL


def merge_rating_changes(spark: SparkSession, base: str) -> DataFrame:
    """Upsert today's changes into the stored ratings and commit the result.

    The base ratings become version 0 of the ratings table, the merge version 1;
    invalid change rows are committed to a quarantine table beside it.
    """
    dest = fresh_dir(spark, "merge")
    ratings_df = cat.ratings(read_landed(spark, base, "title_ratings"))
    changes = read_landed(spark, base, "rating_changes")
    pl.write_tables({"title_ratings": ratings_df,
                     "rating_changes_quarantine": ch.invalid_changes(changes)}, dest)
    stored = pl.read_table(spark, dest, "title_ratings")
    pl.write_table(ch.merge_changes(stored, changes), dest, "title_ratings")
    return pl.read_table(spark, dest, "title_ratings")


def rating_history_scd2(spark: SparkSession, base: str) -> DataFrame:
    """One validity interval per kept (title, dump): the full history of each title's rating."""
    return ch.rating_history(read_landed(spark, base, "rating_changes"))


def daily_vote_growth(spark: SparkSession, base: str) -> DataFrame:
    """Vote gain of each title between consecutive kept daily changes; corrections show as negative gains."""
    return ch.vote_growth(read_landed(spark, base, "rating_changes"))


def trending_titles_7d(spark: SparkSession, base: str, days: int = 7, k: int = 10) -> DataFrame:
    """The k titles gaining most votes over the last ``days`` dumps, ties at the cut kept."""
    gains = ch.window_gain(read_landed(spark, base, "rating_changes"), days)
    top = top_k_overall(gains, "gain", k)
    names = read_landed(spark, base, "title_basics").select(
        F.col("tconst").alias("_t"), "primaryTitle")
    return top.join(names, top["tconst"] == names["_t"], "left").select(
        "tconst", "primaryTitle", "gain", "rank")


def late_rating_rows(spark: SparkSession, base: str) -> DataFrame:
    """Change rows landing on or after the day after their dump, with whole hours late."""
    return ch.late_rows(read_landed(spark, base, "rating_changes"))


def dump_coverage_by_day(spark: SparkSession, base: str) -> DataFrame:
    """Per dump day: rows, distinct titles, redeliveries, late and invalid rows."""
    return ch.dump_coverage(read_landed(spark, base, "rating_changes"))


def rating_jumps(spark: SparkSession, base: str, threshold: float = 1.0) -> DataFrame:
    """Title-days whose rating moved by at least ``threshold`` from the title's previous change."""
    return ch.rating_jumps(read_landed(spark, base, "rating_changes"), threshold)


def current_top_movies(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Top-k movies per type and year on the ratings after today's changes are merged."""
    dest = fresh_dir(spark, "current-top")
    titles_df = cat.titles(read_landed(spark, base, "title_basics"))
    merged = ch.merge_changes(cat.ratings(read_landed(spark, base, "title_ratings")),
                              read_landed(spark, base, "rating_changes"))
    pl.write_table(cat.top_movies_by_year(titles_df, merged.drop("as_of"), k), dest,
                   "current_top_movies")
    return pl.read_table(spark, dest, "current_top_movies")


VALID_CHANGES_SQL = """
SELECT * FROM rating_changes WHERE averageRating IS NOT NULL AND averageRating BETWEEN 1.0 AND 10.0
"""

KEPT_DAILY_SQL = f"""
SELECT tconst, dump_date, landed_at, numVotes, averageRating FROM (
  SELECT *, row_number() OVER (PARTITION BY tconst, dump_date
                               ORDER BY landed_at DESC, numVotes DESC, averageRating DESC) AS rn
  FROM ({VALID_CHANGES_SQL})) WHERE rn = 1
"""

MERGE_RATING_CHANGES_SQL = f"""
WITH c AS (
  SELECT tconst AS titleId, averageRating, numVotes, dump_date AS as_of FROM (
    SELECT *, row_number() OVER (PARTITION BY tconst
                                 ORDER BY dump_date DESC, landed_at DESC, numVotes DESC,
                                          averageRating DESC) AS rn
    FROM ({VALID_CHANGES_SQL})) WHERE rn = 1),
b AS (
  SELECT titleId, averageRating, numVotes, CAST(NULL AS DATE) AS as_of FROM (
    SELECT *, row_number() OVER (PARTITION BY titleId
                                 ORDER BY numVotes DESC NULLS LAST,
                                          averageRating DESC NULLS LAST) AS rn
    FROM ({LOAD_RATINGS_SQL}) WHERE titleId IS NOT NULL) WHERE rn = 1)
SELECT * FROM c
UNION ALL
SELECT * FROM b WHERE titleId NOT IN (SELECT titleId FROM c)
"""

RATING_HISTORY_SCD2_SQL = f"""
SELECT tconst, dump_date AS valid_from,
       lead(dump_date) OVER (PARTITION BY tconst ORDER BY dump_date) AS valid_to,
       averageRating, numVotes,
       lead(dump_date) OVER (PARTITION BY tconst ORDER BY dump_date) IS NULL AS is_current
FROM ({KEPT_DAILY_SQL})
"""

DAILY_VOTE_GROWTH_SQL = f"""
SELECT tconst, dump_date, numVotes,
       lag(dump_date) OVER w AS prev_date, lag(numVotes) OVER w AS prev_votes,
       CAST(numVotes AS BIGINT) - lag(numVotes) OVER w AS gain
FROM ({KEPT_DAILY_SQL})
WINDOW w AS (PARTITION BY tconst ORDER BY dump_date)
"""

TRENDING_TITLES_7D_SQL = f"""
WITH k AS ({KEPT_DAILY_SQL}),
e AS (SELECT max(dump_date) AS end_date FROM rating_changes),
g AS (
  SELECT k.tconst,
         arg_max(numVotes, dump_date) FILTER (WHERE dump_date BETWEEN e.end_date - 6 AND e.end_date) AS v_in,
         arg_max(numVotes, dump_date) FILTER (WHERE dump_date < e.end_date - 6) AS v_before,
         count(*) FILTER (WHERE dump_date BETWEEN e.end_date - 6 AND e.end_date) AS n_in,
         count(*) FILTER (WHERE dump_date < e.end_date - 6) AS n_before
  FROM k, e GROUP BY k.tconst),
r AS (SELECT tconst, CAST(v_in AS BIGINT) - v_before AS gain FROM g WHERE n_in > 0 AND n_before > 0),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY gain DESC) AS INTEGER) AS rank FROM r)
SELECT ranked.tconst, t.primaryTitle, ranked.gain, ranked.rank
FROM ranked LEFT JOIN title_basics t ON ranked.tconst = t.tconst
WHERE ranked.rank <= 10
"""

LATE_RATING_ROWS_SQL = """
SELECT tconst, dump_date, landed_at,
       CAST(floor((epoch(landed_at) - epoch(CAST(dump_date AS TIMESTAMP))) / 3600) AS BIGINT) AS hours_late
FROM rating_changes
WHERE epoch(landed_at) - epoch(CAST(dump_date AS TIMESTAMP)) >= 86400
"""

DUMP_COVERAGE_BY_DAY_SQL = """
SELECT dump_date, count(*) AS rows, count(DISTINCT tconst) AS titles,
       count(*) - count(DISTINCT tconst) AS redelivered,
       count(*) FILTER (WHERE epoch(landed_at) - epoch(CAST(dump_date AS TIMESTAMP)) >= 86400) AS late,
       count(*) FILTER (WHERE averageRating IS NULL OR averageRating NOT BETWEEN 1.0 AND 10.0) AS invalid
FROM rating_changes GROUP BY dump_date
"""

RATING_JUMPS_SQL = f"""
WITH j AS (
  SELECT tconst, dump_date, averageRating,
         lag(averageRating) OVER (PARTITION BY tconst ORDER BY dump_date) AS prev_rating
  FROM ({KEPT_DAILY_SQL}))
SELECT tconst, dump_date, prev_rating, averageRating,
       CAST(CAST(round(averageRating, 1) AS DECIMAL(6,1)) - CAST(round(prev_rating, 1) AS DECIMAL(6,1))
            AS DOUBLE) AS delta
FROM j
WHERE prev_rating IS NOT NULL
  AND abs(CAST(round(averageRating, 1) AS DECIMAL(6,1)) - CAST(round(prev_rating, 1) AS DECIMAL(6,1))) >= 1.0
"""

CURRENT_TOP_MOVIES_SQL = f"""
WITH t AS ({LOAD_TITLES_SQL}), r AS ({MERGE_RATING_CHANGES_SQL}),
ranked AS (
  SELECT t.titleId, t.titleType, t.startYear, t.primaryTitle, r.averageRating, r.numVotes,
         CAST(rank() OVER (PARTITION BY t.titleType, t.startYear
                           ORDER BY r.averageRating DESC NULLS LAST) AS INTEGER) AS rank
  FROM t JOIN r ON t.titleId = r.titleId
  WHERE t.titleType IN ('movie', 'tvMovie'))
SELECT * FROM ranked WHERE rank <= 5
"""
