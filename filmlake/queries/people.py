"""Reports on people: professions, known-for titles, credits and careers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.columns import clean_year, current_year, decade, decimal_mean, trim_blank
from filmlake.functions.text import normalise_title
from filmlake.operators.edits import one_edit_pairs
from filmlake.operators.ranking import top_k_overall
from filmlake.plans import catalogue as cat
from filmlake.plans import pipeline as pl
from filmlake.plans.segments import artist_year_ratings
from filmlake.sources.feeds import read_landed
from filmlake.storage.fs import fresh_dir
from filmlake.storage.scratch import store

from filmlake.queries.catalogue import (ARTIST_KNOWN_FOR_TITLES_SQL, ARTIST_PROFESSIONS_SQL,
                                        LOAD_RATINGS_SQL)

# Credit categories counted as performing.
PERFORMER_CATEGORIES = ("actor", "actress", "self")
ACTING_CATEGORIES = ("actor", "actress")


def artist_known_for_rating(spark: SparkSession, base: str) -> DataFrame:
    """Per artist: rated known-for titles, their plain mean rating and total votes."""
    pairs = cat.artist_known_for_titles(read_landed(spark, base, "name_basics")).distinct()
    r = cat.ratings(read_landed(spark, base, "title_ratings"))
    j = pairs.join(r, pairs["knownForTitles"] == r["titleId"], "inner")
    return j.groupBy("artistId").agg(
        F.count_distinct("knownForTitles").alias("rated_titles"),
        decimal_mean("averageRating").alias("mean_rating"),
        F.sum("numVotes").cast("bigint").alias("votes"))


def artists_ratings_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Store mean rating, votes and rated titles per start year and credited artist, and return them."""
    dest = fresh_dir(spark, "artist-years")
    pl.write_table(artist_year_ratings(*(read_landed(spark, base, t) for t in (
        "title_basics", "title_ratings", "title_principals"))), dest, "artists_ratings_by_year")
    return pl.read_table(spark, dest, "artists_ratings_by_year")


def consolidate_artists(spark: SparkSession, base: str, max_year: int | None = None) -> DataFrame:
    """Store one record per artist, with repeated and conflicting rows reconciled, and return them."""
    dest = fresh_dir(spark, "one-per-artist")
    pl.write_table(cat.consolidated_artists(read_landed(spark, base, "name_basics"), max_year), dest, "artist_records")
    return pl.read_table(spark, dest, "artist_records")


def duplicate_artist_candidates(spark: SparkSession, base: str, max_year: int | None = None) -> DataFrame:
    """Pairs of artist ids that look like one person entered twice.

    Their names, normalised like titles, are at most one edit apart; they share a known-for
    title; and they share a birth year, unless one of them has none. A person has the names, titles
    and years of all rows with their id. ``distance`` is the least edit distance between the names,
    ``shared_titles`` the number of known-for titles in common.
    """
    people = read_landed(spark, base, "name_basics")
    known_for = cat.artist_known_for_titles(people).where("knownForTitles <> ''").distinct()
    names = (people.where(F.col("primaryName").isNotNull())
             .select(F.col("nconst").alias("artistId"), normalise_title("primaryName").alias("name"))
             .where("name <> ''").distinct())
    # Storing the names keeps Python out of the join, which reads them on both sides.
    pairs = one_edit_pairs(store(names.join(known_for, "artistId"), "known-names").df, "artistId", "name", "knownForTitles")
    years = cat.artists(people, max_year).groupBy("artistId").agg(F.collect_set("birthYear").alias("years"))
    a, b = (years.select(F.col("artistId").alias(side), F.col("years").alias(f"years_{side}")) for side in "ab")
    fits = (F.size("years_a") == 0) | (F.size("years_b") == 0) | F.arrays_overlap("years_a", "years_b")
    return pairs.join(a, "a").join(b, "b").where(fits).select(
        F.col("a").alias("person_a"), F.col("b").alias("person_b"), F.col("distance").cast("int").alias("distance"),
        F.col("shared").alias("shared_titles"))


def profession_population(spark: SparkSession, base: str, max_year: int | None = None) -> DataFrame:
    """Per profession: distinct artists, those with a known birth year and those who have died."""
    nb = read_landed(spark, base, "name_basics")
    flags = cat.artists(nb, max_year).groupBy("artistId").agg(
        F.max(F.col("birthYear").isNotNull().cast("int")).alias("_born"),
        F.max(F.col("deathYear").isNotNull().cast("int")).alias("_died"))
    pairs = cat.artist_professions(nb).distinct()
    j = pairs.join(flags, "artistId", "inner")
    return j.groupBy("primaryProfession").agg(
        F.count(F.lit(1)).alias("artists"),
        F.sum("_born").cast("bigint").alias("with_birth_year"),
        F.sum("_died").cast("bigint").alias("deceased"))


def approx_distinct_artists_by_profession(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct artists per profession (relative error ``rsd``).

    Each task keeps one fixed-size sketch per profession, so the shuffle carries
    sketches, not artist ids.
    """
    pairs = cat.artist_professions(read_landed(spark, base, "name_basics"))
    return pairs.groupBy("primaryProfession").agg(
        F.approx_count_distinct("artistId", rsd).cast("double").alias("artists"))


def most_credited_artists(spark: SparkSession, base: str, k: int = 100) -> DataFrame:
    """People credited on the most distinct titles, ranks 1..k with ties kept."""
    credits = (read_landed(spark, base, "title_principals").select("nconst", "tconst").distinct()
               .groupBy("nconst").agg(F.count(F.lit(1)).alias("credits")))
    top = top_k_overall(credits, "credits", k)
    names = (read_landed(spark, base, "name_basics")
             .select("nconst", trim_blank("primaryName").alias("n"))
             .groupBy("nconst").agg(F.min("n").alias("primaryName")))
    return (top.join(names, "nconst", "left")
               .select("nconst", "primaryName", F.col("credits").cast("bigint").alias("credits"), "rank"))


def artist_career_span(spark: SparkSession, base: str) -> DataFrame:
    """Per credited person: distinct titles and the first and last start year among them."""
    credits = read_landed(spark, base, "title_principals").select("nconst", "tconst").distinct()
    years = read_landed(spark, base, "title_basics").select("tconst", "startYear")
    j = credits.join(years, "tconst", "left")
    agg = j.groupBy("nconst").agg(F.count(F.lit(1)).alias("titles"),
                                  F.min("startYear").cast("int").alias("first_year"),
                                  F.max("startYear").cast("int").alias("last_year"))
    return agg.select("nconst", "titles", "first_year", "last_year",
                      (F.col("last_year") - F.col("first_year")).cast("int").alias("span"))


def years_nulled_report(spark: SparkSession, base: str, max_year: int | None = None) -> DataFrame:
    """Which birth and death years the artist load sets to NULL, and why."""
    top = current_year() if max_year is None else int(max_year)
    nb = read_landed(spark, base, "name_basics")
    cells = nb.select("nconst", F.explode(F.array(
        F.struct(F.lit("birthYear").alias("column"), F.col("birthYear").alias("value")),
        F.struct(F.lit("deathYear").alias("column"), F.col("deathYear").alias("value")))).alias("c"))
    bad = cells.select(F.col("nconst").alias("artistId"), "c.column", "c.value").where(
        F.col("value").isNotNull() & ~F.col("value").between(1000, top))
    return bad.groupBy("artistId", "column", "value").agg(F.count(F.lit(1)).alias("rows")).select(
        "artistId", "column", F.col("value").cast("int").alias("value"),
        F.when(F.col("value") < 1000, "below_1000").otherwise("after_max_year").alias("reason"),
        "rows")


def performer_age_by_decade(spark: SparkSession, base: str, max_year: int | None = None) -> DataFrame:
    """Age of actors and actresses at a title's start, per decade and category.

    A person's birth year counts only when all their rows agree on it (NULL-safe).
    Ages outside 0..120 are left out.
    """
    people = (read_landed(spark, base, "name_basics")
              .select("nconst", clean_year("birthYear", max_year).alias("b"))
              .groupBy("nconst").agg(F.count(F.lit(1)).alias("_rows"), F.count("b").alias("_known"),
                                     F.min("b").alias("_lo"), F.max("b").alias("_hi"))
              .where((F.col("_rows") == F.col("_known")) & (F.col("_lo") == F.col("_hi")))
              .select("nconst", F.col("_lo").alias("birth")))
    credits = (read_landed(spark, base, "title_principals")
               .where(F.col("category").isin(*ACTING_CATEGORIES))
               .select("tconst", "ordering", "nconst", "category").distinct())
    years = read_landed(spark, base, "title_basics").where(F.col("startYear").isNotNull()) \
        .select("tconst", "startYear")
    j = credits.join(years, "tconst", "inner").join(people, "nconst", "inner")
    j = j.withColumn("age", F.col("startYear") - F.col("birth")).where(F.col("age").between(0, 120))
    return j.groupBy(decade("startYear").alias("decade"), "category").agg(
        F.count(F.lit(1)).alias("credits"), decimal_mean("age", 0).alias("mean_age"),
        F.min("age").cast("int").alias("min_age"), F.max("age").cast("int").alias("max_age"))


ARTISTS_RATINGS_BY_YEAR_SQL = f"""
WITH r AS ({LOAD_RATINGS_SQL}), c AS (SELECT DISTINCT nconst, tconst FROM title_principals)
SELECT t.startYear, c.nconst AS artistId,
       CAST(sum(CAST(r.averageRating AS DECIMAL(38,4))) AS DOUBLE) / nullif(count(r.averageRating), 0) AS averageRating,
       CAST(sum(r.numVotes) AS BIGINT) AS numVotes, count(DISTINCT t.tconst) AS numTitles
FROM c JOIN title_basics t ON c.tconst = t.tconst JOIN r ON r.titleId = t.tconst
GROUP BY t.startYear, c.nconst
"""

CONSOLIDATE_ARTISTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM name_basics),
p AS (
  SELECT nconst, nullif(trim(primaryName, ' ' || chr(9)), '') AS name,
         CASE WHEN birthYear BETWEEN 1000 AND {max_year} THEN birthYear END AS birth,
         CASE WHEN deathYear BETWEEN 1000 AND {max_year} THEN deathYear END AS death,
         string_split(primaryProfession, ',') AS professions, string_split(knownForTitles, ',') AS known_for
  FROM d),
names AS (SELECT nconst, name, row_number() OVER (PARTITION BY nconst ORDER BY count(*) DESC, name) AS n
          FROM p WHERE name IS NOT NULL GROUP BY nconst, name),
births AS (SELECT nconst, birth, row_number() OVER (PARTITION BY nconst ORDER BY count(*) DESC, birth) AS n
           FROM p WHERE birth IS NOT NULL GROUP BY nconst, birth),
deaths AS (SELECT nconst, death, row_number() OVER (PARTITION BY nconst ORDER BY count(*) DESC, death) AS n
           FROM p WHERE death IS NOT NULL GROUP BY nconst, death),
g AS (
  SELECT nconst, flatten(coalesce(list(professions) FILTER (professions IS NOT NULL), [])) AS professions,
         flatten(coalesce(list(known_for) FILTER (known_for IS NOT NULL), [])) AS known_for,
         [CASE WHEN count(DISTINCT name) > 1 THEN 'primaryName' END,
          CASE WHEN count(DISTINCT birth) > 1 THEN 'birthYear' END,
          CASE WHEN count(DISTINCT death) > 1 THEN 'deathYear' END] AS conflicts
  FROM p GROUP BY nconst)
SELECT g.nconst AS artistId, names.name AS primaryName, births.birth AS birthYear, deaths.death AS deathYear,
       list_sort(list_distinct(list_filter(g.professions, lambda x: x <> ''))) AS professions,
       list_sort(list_distinct(list_filter(g.known_for, lambda x: x <> ''))) AS known_for,
       list_filter(g.conflicts, lambda x: x IS NOT NULL) AS conflicts
FROM g LEFT JOIN names ON names.nconst = g.nconst AND names.n = 1
       LEFT JOIN births ON births.nconst = g.nconst AND births.n = 1
       LEFT JOIN deaths ON deaths.nconst = g.nconst AND deaths.n = 1
"""

ARTIST_KNOWN_FOR_RATING_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM ({ARTIST_KNOWN_FOR_TITLES_SQL})), r AS ({LOAD_RATINGS_SQL})
SELECT p.artistId, count(DISTINCT p.knownForTitles) AS rated_titles,
       CAST(sum(CAST(r.averageRating AS DECIMAL(38,4))) AS DOUBLE) / nullif(count(r.averageRating), 0)
         AS mean_rating,
       CAST(sum(r.numVotes) AS BIGINT) AS votes
FROM p JOIN r ON p.knownForTitles = r.titleId
GROUP BY p.artistId
"""

PROFESSION_POPULATION_SQL = """
WITH a AS (
  SELECT nconst,
         max(CASE WHEN birthYear BETWEEN 1000 AND {max_year} THEN 1 ELSE 0 END) AS born,
         max(CASE WHEN deathYear BETWEEN 1000 AND {max_year} THEN 1 ELSE 0 END) AS died
  FROM name_basics GROUP BY nconst),
p AS (SELECT DISTINCT * FROM ({professions}))
SELECT p.primaryProfession, count(*) AS artists, CAST(sum(a.born) AS BIGINT) AS with_birth_year,
       CAST(sum(a.died) AS BIGINT) AS deceased
FROM p JOIN a ON p.artistId = a.nconst
GROUP BY p.primaryProfession
""".replace("{professions}", ARTIST_PROFESSIONS_SQL)

MOST_CREDITED_ARTISTS_SQL = """
WITH c AS (SELECT nconst, count(DISTINCT tconst) AS credits FROM title_principals GROUP BY nconst),
r AS (SELECT nconst, credits, CAST(rank() OVER (ORDER BY credits DESC) AS INTEGER) AS rank FROM c),
n AS (SELECT nconst, min(nullif(trim(primaryName, ' ' || chr(9)), '')) AS primaryName
      FROM name_basics GROUP BY nconst)
SELECT r.nconst, n.primaryName, r.credits, r.rank
FROM r LEFT JOIN n ON r.nconst = n.nconst
WHERE r.rank <= 100
"""

ARTIST_CAREER_SPAN_SQL = """
WITH c AS (SELECT DISTINCT nconst, tconst FROM title_principals)
SELECT c.nconst, count(*) AS titles, min(t.startYear) AS first_year, max(t.startYear) AS last_year,
       max(t.startYear) - min(t.startYear) AS span
FROM c LEFT JOIN title_basics t ON c.tconst = t.tconst
GROUP BY c.nconst
"""

YEARS_NULLED_REPORT_SQL = """
WITH cells AS (
  SELECT nconst, 'birthYear' AS "column", birthYear AS value FROM name_basics
  UNION ALL SELECT nconst, 'deathYear', deathYear FROM name_basics)
SELECT nconst AS artistId, "column", value,
       CASE WHEN value < 1000 THEN 'below_1000' ELSE 'after_max_year' END AS reason,
       count(*) AS rows
FROM cells
WHERE value IS NOT NULL AND NOT (value BETWEEN 1000 AND {max_year})
GROUP BY 1, 2, 3
"""

PERFORMER_AGE_BY_DECADE_SQL = """
WITH people AS (
  SELECT nconst, min(b) AS birth FROM (
    SELECT nconst, CASE WHEN birthYear BETWEEN 1000 AND {max_year} THEN birthYear END AS b
    FROM name_basics)
  GROUP BY nconst HAVING count(*) = count(b) AND min(b) = max(b)),
c AS (SELECT DISTINCT tconst, ordering, nconst, category FROM title_principals
      WHERE category IN ('actor', 'actress')),
j AS (SELECT t.startYear, c.category, t.startYear - p.birth AS age
      FROM c JOIN title_basics t ON c.tconst = t.tconst JOIN people p ON c.nconst = p.nconst
      WHERE t.startYear IS NOT NULL)
SELECT CAST(startYear - (startYear % 10) AS INTEGER) AS decade, category, count(*) AS credits,
       CAST(sum(age) AS DOUBLE) / count(age) AS mean_age,
       CAST(min(age) AS INTEGER) AS min_age, CAST(max(age) AS INTEGER) AS max_age
FROM j WHERE age BETWEEN 0 AND 120
GROUP BY 1, 2
"""


def with_max_year(sql: str, max_year: int | None = None) -> str:
    """Fill the ``{max_year}`` placeholder of a statement with the year in force."""
    return sql.replace("{max_year}", str(current_year() if max_year is None else int(max_year)))
