"""Catalogue jobs over landed feeds in a folder, one function per stored table.

Each job takes the session and the folder holding the landed ``<table>.parquet``
feeds, writes what it must as a new table version under a fresh folder of the
session's shared work area, and returns the committed rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlake.operators.quality import bad_year_report, join_completeness_report
from filmlake.plans import catalogue as cat
from filmlake.plans import pipeline as pl
from filmlake.sources.feeds import read_landed
from filmlake.storage.fs import fresh_dir


def feeds_from(spark: SparkSession, base: str) -> pl.Feeds:
    """The three feeds a refresh reads, from a folder of landed tables."""
    return pl.Feeds(read_landed(spark, base, "name_basics"),
                    read_landed(spark, base, "title_basics"),
                    read_landed(spark, base, "title_ratings"))


def _store_titles_and_ratings(spark: SparkSession, base: str, dest: str) -> None:
    """Commit titles, their genre bridge and the ratings, as concurrent writes."""
    tb = read_landed(spark, base, "title_basics")
    pl.write_tables({"titles": cat.titles(tb), "titles_genres": cat.title_genres(tb),
                     "title_ratings": cat.ratings(read_landed(spark, base, "title_ratings"))}, dest)


def load_artists(spark: SparkSession, base: str, max_year: int | None = None) -> DataFrame:
    """Gate the people feed, write artists and both bridges as new versions, return the artists."""
    dest = fresh_dir(spark, "artists")
    pl.load_artists(read_landed(spark, base, "name_basics"), dest, max_year)
    return pl.read_table(spark, dest, "artists")


def artist_professions(spark: SparkSession, base: str) -> DataFrame:
    """Write the artist-to-profession bridge as a new version and return it."""
    dest = fresh_dir(spark, "professions")
    pl.write_table(cat.artist_professions(read_landed(spark, base, "name_basics")), dest,
                   "artists_prmry_profession")
    return pl.read_table(spark, dest, "artists_prmry_profession")


def artist_known_for_titles(spark: SparkSession, base: str) -> DataFrame:
    """Write the artist-to-known-for-title bridge as a new version and return it."""
    dest = fresh_dir(spark, "known-for")
    pl.write_table(cat.artist_known_for_titles(read_landed(spark, base, "name_basics")), dest,
                   "artists_knwnfor_titles")
    return pl.read_table(spark, dest, "artists_knwnfor_titles")


def load_titles(spark: SparkSession, base: str) -> DataFrame:
    """Write the titles (partitioned by start year) and their genre bridge, return the titles."""
    dest = fresh_dir(spark, "titles")
    pl.load_titles(read_landed(spark, base, "title_basics"), dest)
    return pl.read_table(spark, dest, "titles")


def title_genres(spark: SparkSession, base: str) -> DataFrame:
    """Write the title-to-genre bridge as a new version and return it."""
    dest = fresh_dir(spark, "genres")
    pl.write_table(cat.title_genres(read_landed(spark, base, "title_basics")), dest, "titles_genres")
    return pl.read_table(spark, dest, "titles_genres")


def load_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Write the ratings fact table as a new version and return it."""
    dest = fresh_dir(spark, "ratings")
    pl.load_ratings(read_landed(spark, base, "title_ratings"), dest)
    return pl.read_table(spark, dest, "title_ratings")


def top_5_movies_by_year(spark: SparkSession, base: str, k: int = 5,
                         gate: str = "enforce") -> DataFrame:
    """Gate the join, load titles and ratings, write the top-k table and return it.

    The gate looks at the incoming rows, so a refused load writes no table. Landed ratings
    may carry orphan, id-less and repeated rows; ``gate='report'`` records the verdict beside
    the tables instead and ranks what joins.
    """
    titles, ratings = (cat.titles(read_landed(spark, base, "title_basics")),
                       cat.ratings(read_landed(spark, base, "title_ratings")))
    report = pl.check_join(ratings, titles, gate)
    dest = fresh_dir(spark, "top-movies")
    pl.record_gate(spark, dest, "join_completeness_gate", report)
    pl.write_tables({"titles": titles, "title_ratings": ratings}, dest)
    pl.write_table(cat.top_movies_by_year(pl.read_table(spark, dest, "titles"),
                                          pl.read_table(spark, dest, "title_ratings"), k),
                   dest, "top_5_movies_by_year")
    return pl.read_table(spark, dest, "top_5_movies_by_year")


def titles_genres_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Load titles and ratings, write the genre-by-year summary and return it."""
    dest = fresh_dir(spark, "genre-year")
    _store_titles_and_ratings(spark, base, dest)
    pl.process_genre_summary(spark, dest)
    return pl.read_table(spark, dest, "titles_genres_ratings")


def refresh_all(spark: SparkSession, base: str, max_year: int | None = None, k: int = 5,
                gate: str = "enforce", limit: int = 20) -> DataFrame:
    """Full refresh of the eight stored tables into a fresh folder; one row per commit.

    More than ``limit`` bad years, or ratings that don't join exactly one title each, stop the
    load before it writes; ``gate='report'`` records both verdicts beside the tables instead.
    """
    dest = fresh_dir(spark, "refresh")
    return pl.refresh_all(spark, feeds_from(spark, base), dest, max_year=max_year, k=k, limit=limit,
                          gate=gate)


def bad_year_gate(spark: SparkSession, base: str, limit: int = 20) -> DataFrame:
    """The people-feed year gate's report: values below 1000 per column against the limit."""
    return bad_year_report(read_landed(spark, base, "name_basics"), limit=limit)


def join_completeness_gate(spark: SparkSession, base: str) -> DataFrame:
    """Whether every rating joins exactly one title, under the count rule and the strict rule."""
    f = feeds_from(spark, base)
    return join_completeness_report(cat.ratings(f.title_ratings), cat.titles(f.title_basics), "titleId")


# DuckDB statements restating what the catalogue jobs return, over the landed
# tables registered as views under their own names.

LOAD_TITLES_SQL = """
SELECT tconst AS titleId,
       nullif(trim(titleType, ' ' || chr(9)), '') AS titleType,
       nullif(trim(primaryTitle, ' ' || chr(9)), '') AS primaryTitle,
       nullif(trim(originalTitle, ' ' || chr(9)), '') AS originalTitle,
       isAdult, startYear, endYear, runtimeMinutes
FROM title_basics
"""

LOAD_RATINGS_SQL = """
SELECT nullif(trim(tconst, ' ' || chr(9)), '') AS titleId, averageRating, numVotes
FROM title_ratings
"""

ARTIST_PROFESSIONS_SQL = """
SELECT nconst AS artistId, unnest(string_split(p, ',')) AS primaryProfession
FROM (SELECT nconst, nullif(trim(primaryProfession, ' ' || chr(9)), '') AS p FROM name_basics)
WHERE p IS NOT NULL
"""

ARTIST_KNOWN_FOR_TITLES_SQL = """
SELECT nconst AS artistId, unnest(string_split(k, ',')) AS knownForTitles
FROM (SELECT nconst, nullif(trim(knownForTitles, ' ' || chr(9)), '') AS k FROM name_basics)
WHERE k IS NOT NULL
"""

TITLE_GENRES_SQL = """
SELECT tconst AS titleId, unnest(string_split(g, ',')) AS genres
FROM (SELECT tconst, nullif(trim(genres, ' ' || chr(9)), '') AS g FROM title_basics)
WHERE g IS NOT NULL
"""

TOP_5_MOVIES_BY_YEAR_SQL = f"""
WITH t AS ({LOAD_TITLES_SQL}), r AS ({LOAD_RATINGS_SQL}),
ranked AS (
  SELECT t.titleId, t.titleType, t.startYear, t.primaryTitle, r.averageRating, r.numVotes,
         CAST(rank() OVER (PARTITION BY t.titleType, t.startYear
                           ORDER BY r.averageRating DESC NULLS LAST) AS INTEGER) AS rank
  FROM t JOIN r ON t.titleId = r.titleId
  WHERE t.titleType IN ('movie', 'tvMovie'))
SELECT * FROM ranked WHERE rank <= 5
"""

TITLES_GENRES_RATINGS_SQL = f"""
WITH t AS ({LOAD_TITLES_SQL}), r AS ({LOAD_RATINGS_SQL}), g AS ({TITLE_GENRES_SQL})
SELECT t.startYear, g.genres,
       CAST(sum(CAST(r.averageRating AS DECIMAL(20,4))) AS DOUBLE) / count(r.averageRating)
         AS averageRating,
       CAST(sum(r.numVotes) AS BIGINT) AS numVotes,
       count(*) AS numTitles
FROM r JOIN t ON r.titleId = t.titleId JOIN g ON g.titleId = t.titleId
GROUP BY t.startYear, g.genres
"""

BAD_YEAR_GATE_SQL = """
SELECT 'birthYear' AS "column", count(*) FILTER (WHERE birthYear < 1000) AS below,
       20 AS "limit", count(*) FILTER (WHERE birthYear < 1000) <= 20 AS passed
FROM name_basics
UNION ALL
SELECT 'deathYear', count(*) FILTER (WHERE deathYear < 1000), 20,
       count(*) FILTER (WHERE deathYear < 1000) <= 20
FROM name_basics
"""

JOIN_COMPLETENESS_GATE_SQL = f"""
WITH t AS ({LOAD_TITLES_SQL}), r AS ({LOAD_RATINGS_SQL}),
keys AS (SELECT titleId, count(*) AS n FROM r GROUP BY titleId),
counts AS (
  SELECT (SELECT count(*) FROM keys) AS rating_keys,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM r JOIN t USING (titleId))) AS joined_rows,
         (SELECT count(*) FROM keys WHERE NOT EXISTS
              (SELECT 1 FROM t WHERE t.titleId = keys.titleId)) AS orphan_keys,
         (SELECT count(*) FROM keys WHERE titleId IS NOT NULL AND n > 1) AS duplicate_keys)
SELECT rating_keys, joined_rows, orphan_keys, duplicate_keys,
       rating_keys = joined_rows AS reference_pass,
       orphan_keys = 0 AND duplicate_keys = 0 AS strict_pass
FROM counts
"""

LOAD_ARTISTS_SQL = """
SELECT nconst AS artistId, nullif(trim(primaryName, ' ' || chr(9)), '') AS primaryName,
       CASE WHEN birthYear BETWEEN 1000 AND {max_year} THEN birthYear END AS birthYear,
       CASE WHEN deathYear BETWEEN 1000 AND {max_year} THEN deathYear END AS deathYear
FROM name_basics
"""


def _refresh_sql(versions: dict[str, int]) -> str:
    counts = {
        "artists_prmry_profession": f"SELECT count(*) FROM ({ARTIST_PROFESSIONS_SQL})",
        "artists_knwnfor_titles": f"SELECT count(*) FROM ({ARTIST_KNOWN_FOR_TITLES_SQL})",
        "artists": "SELECT count(*) FROM name_basics",
        "titles": "SELECT count(*) FROM title_basics",
        "titles_genres": f"SELECT count(*) FROM ({TITLE_GENRES_SQL})",
        "title_ratings": "SELECT count(*) FROM title_ratings",
        "top_5_movies_by_year": f"SELECT count(*) FROM ({TOP_5_MOVIES_BY_YEAR_SQL})",
        "titles_genres_ratings": f"SELECT count(*) FROM ({TITLES_GENRES_RATINGS_SQL})",
    }
    return " UNION ALL ".join(
        f"SELECT '{t}' AS \"table\", CAST({versions.get(t, 0)} AS BIGINT) AS version, ({q}) AS rows"
        for t, q in counts.items())


# What a refresh into an empty destination commits: version 0 of every table.
REFRESH_ALL_SQL = _refresh_sql({})

# What the rerun commits where a stopped refresh left the three artist tables at
# version 0 and an unfinished version 0 of the titles.
RESUME_REFRESH_SQL = _refresh_sql({"artists_prmry_profession": 1, "artists_knwnfor_titles": 1,
                                   "artists": 1, "titles": 1})
