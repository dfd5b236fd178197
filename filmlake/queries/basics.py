"""Single building blocks shown on the catalogue feeds.

Each job applies one projection, filter, join, aggregate or scalar rule the
catalogue is built from, to the whole landed tables, so the rule can be read,
timed and checked on its own. The SQL beside each states the same result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.columns import clean_year, current_year, split_list
from filmlake.plans import catalogue as cat
from filmlake.sources.feeds import read_landed

from filmlake.queries.catalogue import LOAD_RATINGS_SQL, LOAD_TITLES_SQL, TITLE_GENRES_SQL


def _titles(spark, base):
    return cat.titles(read_landed(spark, base, "title_basics"))


def _ratings(spark, base):
    return cat.ratings(read_landed(spark, base, "title_ratings"))


def project(spark: SparkSession, base: str) -> DataFrame:
    """Every column of the ratings side of a join, then picked title columns."""
    t = _titles(spark, base).alias("t")
    tr = _ratings(spark, base).alias("tr")
    j = tr.join(t, F.col("tr.titleId") == F.col("t.titleId"), "inner")
    return j.select("tr.*", "t.titleType", "t.startYear")


def rename(spark: SparkSession, base: str) -> DataFrame:
    """Source key renamed; aggregate outputs named."""
    r = read_landed(spark, base, "title_ratings").withColumnsRenamed({"tconst": "titleId"})
    return r.groupBy("titleId").agg(F.count(F.lit(1)).alias("ratingRows"),
                                    F.max("numVotes").alias("maxVotes"))


def replace_column(spark: SparkSession, base: str, max_year: int | None = None) -> DataFrame:
    """The people feed with birthYear replaced, in place, by its cleaned value."""
    nb = read_landed(spark, base, "name_basics")
    return nb.withColumns({"birthYear": clean_year("birthYear", max_year).cast("int")})


def filter_compare(spark: SparkSession, base: str) -> DataFrame:
    """People whose birth year is below 1000 (a NULL comparison is not true)."""
    return read_landed(spark, base, "name_basics").where(F.col("birthYear") < 1000)


def filter_in(spark: SparkSession, base: str) -> DataFrame:
    """Titles of type movie or tvMovie, case-sensitive; pushed to the scan as ``IN``."""
    return read_landed(spark, base, "title_basics").where(F.col("titleType").isin("movie", "tvMovie"))


def filter_null(spark: SparkSession, base: str) -> DataFrame:
    """Titles with no start year."""
    return read_landed(spark, base, "title_basics").where(F.col("startYear").isNull())


def sql_views(spark: SparkSession, base: str) -> DataFrame:
    """How lopsided attention is within each title type, in SQL over named views: titles that
    draw more votes than their type's mean, beside all rated ones."""
    suffix = uuid.uuid4().hex[:8]
    views = {"titles": f"titles_{suffix}", "ratings": f"ratings_{suffix}"}
    _titles(spark, base).createOrReplaceTempView(views["titles"])
    _ratings(spark, base).createOrReplaceTempView(views["ratings"])
    return spark.sql(ABOVE_MEAN_VOTES_SQL.format(**views))


def join_using(spark: SparkSession, base: str) -> DataFrame:
    """Ratings joined to titles on their shared key, which appears once."""
    return _ratings(spark, base).join(_titles(spark, base), "titleId", "inner")


def join_on(spark: SparkSession, base: str) -> DataFrame:
    """Titles joined to ratings on a condition between aliased tables."""
    t = _titles(spark, base).alias("t")
    tr = _ratings(spark, base).alias("tr")
    return t.join(tr, F.col("t.titleId") == F.col("tr.titleId"), "inner").select(
        F.col("t.titleId"), F.col("t.primaryTitle"), F.col("tr.titleId").alias("ratedTitleId"),
        F.col("tr.averageRating"))


def join_three_way(spark: SparkSession, base: str) -> DataFrame:
    """One row per rated title, rating row and genre piece."""
    tb = read_landed(spark, base, "title_basics")
    return (_ratings(spark, base).join(cat.titles(tb), "titleId", "inner")
            .join(cat.title_genres(tb), "titleId", "inner")
            .select("titleId", "startYear", "genres", "averageRating", "numVotes"))


def count_where(spark: SparkSession, base: str, max_year: int | None = None) -> DataFrame:
    """Several conditional counts in one scan of the people feed."""
    top = current_year() if max_year is None else int(max_year)
    return read_landed(spark, base, "name_basics").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("birthYear") < 1000).alias("birth_below_1000"),
        F.count_if(F.col("deathYear") < 1000).alias("death_below_1000"),
        F.count_if(F.col("birthYear") > top).alias("birth_in_future"),
        F.count_if(F.col("birthYear").isNull()).alias("birth_missing"))


def distinct_values(spark: SparkSession, base: str) -> DataFrame:
    """The distinct title types as landed, NULL included."""
    return read_landed(spark, base, "title_basics").select("titleType").distinct()


def count_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Exact distinct counts; NULL is not counted."""
    r = read_landed(spark, base, "title_ratings")
    return r.agg(F.count_distinct("tconst").alias("titles"),
                 F.count_distinct("averageRating").alias("ratings"))


def group_aggregate(spark: SparkSession, base: str) -> DataFrame:
    """Mean runtime, summed runtime and title count per type and start year (NULLs group)."""
    tb = read_landed(spark, base, "title_basics")
    return tb.groupBy("titleType", "startYear").agg(
        F.avg("runtimeMinutes").alias("meanRuntime"),
        F.sum("runtimeMinutes").cast("bigint").alias("totalRuntime"),
        F.count(F.lit(1)).alias("titles"))


def case_when(spark: SparkSession, base: str) -> DataFrame:
    """Runtime class per title: several branches, a NULL result and a default."""
    rt = F.col("runtimeMinutes")
    klass = (F.when(rt.isNull(), F.lit(None).cast("string"))
              .when(rt <= 0, "invalid")
              .when(rt < 40, "short")
              .when(rt <= 180, "feature")
              .otherwise("long"))
    return read_landed(spark, base, "title_basics").select("tconst", klass.alias("runtimeClass"))


def clean_years(spark: SparkSession, base: str, max_year: int | None = None) -> DataFrame:
    """Birth and death years with impossible values nulled; every row stays."""
    nb = read_landed(spark, base, "name_basics")
    return nb.select("nconst", clean_year("birthYear", max_year).cast("int").alias("birthYear"),
                     clean_year("deathYear", max_year).cast("int").alias("deathYear"))


def split_lists(spark: SparkSession, base: str) -> DataFrame:
    """Each genre list split on commas, as its size, first and last piece."""
    tb = read_landed(spark, base, "title_basics").where(F.col("genres").isNotNull())
    parts = split_list("genres")
    return tb.select("tconst", F.size(parts).alias("pieces"), parts[0].alias("first"),
                     F.element_at(parts, -1).alias("last"))


def scan_range(spark: SparkSession, base: str) -> DataFrame:
    """Every start year from the first to the last with its number of titles, 0 for years without any."""
    per_year = (read_landed(spark, base, "title_basics").where("startYear is not null")
                .groupBy(F.col("startYear").cast("long").alias("id")).agg(F.count(F.lit(1)).alias("titles")))
    first, last = per_year.agg(F.min("id"), F.max("id")).first()
    years = spark.range(first, last + 1) if first is not None else spark.range(0)
    return years.join(per_year, "id", "left").select("id", F.coalesce("titles", F.lit(0)).alias("titles"))


PROJECT_SQL = f"""
SELECT tr.*, t.titleType, t.startYear
FROM ({LOAD_RATINGS_SQL}) tr JOIN ({LOAD_TITLES_SQL}) t ON tr.titleId = t.titleId
"""

RENAME_SQL = """
SELECT tconst AS titleId, count(*) AS ratingRows, max(numVotes) AS maxVotes
FROM title_ratings GROUP BY tconst
"""

REPLACE_COLUMN_SQL = """
SELECT nconst, primaryName,
       CASE WHEN birthYear BETWEEN 1000 AND {max_year} THEN birthYear END AS birthYear,
       deathYear, primaryProfession, knownForTitles
FROM name_basics
"""

FILTER_COMPARE_SQL = "SELECT * FROM name_basics WHERE birthYear < 1000"

FILTER_IN_SQL = "SELECT * FROM title_basics WHERE titleType IN ('movie', 'tvMovie')"

FILTER_NULL_SQL = "SELECT * FROM title_basics WHERE startYear IS NULL"

ABOVE_MEAN_VOTES_SQL = """
WITH typical AS (
  SELECT titleType AS kind, avg(numVotes) AS mean_votes
  FROM {titles} JOIN {ratings} USING (titleId) GROUP BY titleType)
SELECT kind, mean_votes, count(*) AS rated_titles,
       count(CASE WHEN numVotes > mean_votes THEN 1 END) AS above_mean
FROM {titles} JOIN {ratings} USING (titleId) JOIN typical ON titleType = kind
GROUP BY kind, mean_votes
"""
SQL_VIEWS_SQL = ABOVE_MEAN_VOTES_SQL.format(titles=f"({LOAD_TITLES_SQL}) AS t", ratings=f"({LOAD_RATINGS_SQL}) AS r")

JOIN_USING_SQL = f"""
SELECT r.titleId, r.averageRating, r.numVotes, t.titleType, t.primaryTitle, t.originalTitle,
       t.isAdult, t.startYear, t.endYear, t.runtimeMinutes
FROM ({LOAD_RATINGS_SQL}) r JOIN ({LOAD_TITLES_SQL}) t ON r.titleId = t.titleId
"""

JOIN_ON_SQL = f"""
SELECT t.titleId, t.primaryTitle, r.titleId AS ratedTitleId, r.averageRating
FROM ({LOAD_TITLES_SQL}) t JOIN ({LOAD_RATINGS_SQL}) r ON t.titleId = r.titleId
"""

JOIN_THREE_WAY_SQL = f"""
SELECT r.titleId, t.startYear, g.genres, r.averageRating, r.numVotes
FROM ({LOAD_RATINGS_SQL}) r JOIN ({LOAD_TITLES_SQL}) t ON r.titleId = t.titleId
JOIN ({TITLE_GENRES_SQL}) g ON g.titleId = t.titleId
"""

COUNT_WHERE_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE birthYear < 1000) AS birth_below_1000,
       count(*) FILTER (WHERE deathYear < 1000) AS death_below_1000,
       count(*) FILTER (WHERE birthYear > {max_year}) AS birth_in_future,
       count(*) FILTER (WHERE birthYear IS NULL) AS birth_missing
FROM name_basics
"""

DISTINCT_VALUES_SQL = "SELECT DISTINCT titleType FROM title_basics"

COUNT_DISTINCT_SQL = """
SELECT count(DISTINCT tconst) AS titles, count(DISTINCT averageRating) AS ratings FROM title_ratings
"""

GROUP_AGGREGATE_SQL = """
SELECT titleType, startYear, avg(runtimeMinutes) AS meanRuntime,
       CAST(sum(runtimeMinutes) AS BIGINT) AS totalRuntime, count(*) AS titles
FROM title_basics GROUP BY titleType, startYear
"""

CASE_WHEN_SQL = """
SELECT tconst, CASE WHEN runtimeMinutes IS NULL THEN NULL WHEN runtimeMinutes <= 0 THEN 'invalid'
                    WHEN runtimeMinutes < 40 THEN 'short' WHEN runtimeMinutes <= 180 THEN 'feature'
                    ELSE 'long' END AS runtimeClass
FROM title_basics
"""

CLEAN_YEARS_SQL = """
SELECT nconst, CASE WHEN birthYear BETWEEN 1000 AND {max_year} THEN birthYear END AS birthYear,
       CASE WHEN deathYear BETWEEN 1000 AND {max_year} THEN deathYear END AS deathYear
FROM name_basics
"""

SPLIT_LISTS_SQL = """
SELECT tconst, len(string_split(genres, ',')) AS pieces, string_split(genres, ',')[1] AS first,
       string_split(genres, ',')[-1] AS last
FROM title_basics WHERE genres IS NOT NULL
"""

SCAN_RANGE_SQL = """
SELECT range AS id, count(tconst) AS titles
FROM range((SELECT min(startYear) FROM title_basics), (SELECT max(startYear) + 1 FROM title_basics))
LEFT JOIN title_basics ON startYear = range GROUP BY range
"""
