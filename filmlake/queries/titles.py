"""Reports on titles, genres and ratings for the trends pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.functions.columns import decade, decimal_mean, trim_blank
from filmlake.functions.text import names_differ, normalise_title
from filmlake.operators.lists import explode_list
from filmlake.operators.python_filter import filter_python
from filmlake.operators.ranking import rank_by_counting, rank_within
from filmlake.plans import catalogue as cat
from filmlake.sources.feeds import LANDED_TABLES, read_landed
from filmlake.storage.fs import work_root

from filmlake.queries.catalogue import (LOAD_RATINGS_SQL, LOAD_TITLES_SQL,
                                        TITLE_GENRES_SQL, TITLES_GENRES_RATINGS_SQL)


def _titles(spark, base):
    return cat.titles(read_landed(spark, base, "title_basics"))


def _ratings(spark, base):
    return cat.ratings(read_landed(spark, base, "title_ratings"))


def _genres(spark, base):
    return cat.title_genres(read_landed(spark, base, "title_basics"))


def feed_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Row count of every landed table (Parquet counts come from file footers)."""
    parts = [read_landed(spark, base, t).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(t).alias("table"), F.col("rows").cast("bigint").alias("rows"))
             for t in LANDED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_title_types(spark: SparkSession, base: str) -> DataFrame:
    """The distinct (trimmed) title types, NULL included, with how many titles each has."""
    return _titles(spark, base).groupBy("titleType").agg(F.count(F.lit(1)).alias("titles"))


def rated_title_count(spark: SparkSession, base: str) -> DataFrame:
    """Rating rows, distinct rated title ids and rows without an id."""
    r = _ratings(spark, base)
    return r.agg(F.count(F.lit(1)).alias("rating_rows"),
                 F.count_distinct("titleId").alias("rated_titles"),
                 F.count_if(F.col("titleId").isNull()).alias("null_ids"))


def dedupe_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Ratings with exact repeated rows removed; conflicting rows for one title all stay."""
    return _ratings(spark, base).distinct()


def rank_titles_within_genre(spark: SparkSession, base: str) -> DataFrame:
    """Every (genre piece, rating row) ranked by rating within its genre.

    Ranks come from counting rows per (genre, rating) rather than sorting each genre
    in one task, so a genre holding a third of all rows does not become one task.
    """
    joined = _genres(spark, base).join(_ratings(spark, base), "titleId", "inner")
    ranked = rank_by_counting(joined, ["genres"], "averageRating")
    return ranked.select("genres", "titleId", "averageRating", "numVotes", "rank")


def first_titles_by_id(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """The n smallest title ids: each task keeps its own n best, then they are merged."""
    return _titles(spark, base).orderBy("titleId").limit(int(n))


def retitled_titles(spark: SparkSession, base: str) -> DataFrame:
    """Titles whose primary and original names differ beyond case, spacing and Unicode form.

    The comparison needs NFKC and full case folding, which run as an Arrow-batched
    Python predicate; identical names are filtered out before it by a plain comparison.
    """
    tb = read_landed(spark, base, "title_basics").where(
        F.col("primaryTitle").isNotNull() & F.col("originalTitle").isNotNull()
        & (F.col("primaryTitle") != F.col("originalTitle")))
    kept = filter_python(tb, names_differ, ["primaryTitle", "originalTitle"])
    return kept.select("tconst", "primaryTitle", "originalTitle")


def retitled_release_regions(spark: SparkSession, base: str) -> DataFrame:
    """In how many regions each retitled title ran under its new, its original or another name.

    Names are compared like those of :func:`retitled_titles`. A region with several names can count
    more than once; a title without regional names has zeros.
    """
    plain = [normalise_title(c).alias(c) for c in ("primaryTitle", "originalTitle")]
    # Regional names are normalised once each, and only those of retitled titles.
    retitled = retitled_titles(spark, base).select("tconst", *plain)
    releases = read_landed(spark, base, "title_akas").select(
        F.col("titleId").alias("tconst"), "title", F.upper(trim_blank("region")).alias("region")).where(
        F.col("title").isNotNull() & F.col("region").isNotNull()).join(retitled.select("tconst"), "tconst", "left_semi")
    named = retitled.join(releases.select("tconst", "region", normalise_title("title").alias("name")), "tconst", "left")
    new, original = (F.col("name") == F.col(c) for c in ("primaryTitle", "originalTitle"))
    per_region = named.groupBy("tconst", "region").agg(
        F.max(new).alias("new"), F.max(original).alias("original"), F.max(~new & ~original).alias("other"))
    return per_region.groupBy("tconst").agg(
        F.count("region").alias("regions"), F.count_if("new").alias("primary_regions"),
        F.count_if("original").alias("original_regions"), F.count_if("other").alias("other_regions")).withColumn(
        "confirmed", F.col("primary_regions") > 0)


def titles_without_year(spark: SparkSession, base: str) -> DataFrame:
    """Titles with no start year: the rows stored in the NULL-year partition."""
    return (read_landed(spark, base, "title_basics").where(F.col("startYear").isNull())
            .select("tconst", "titleType", "primaryTitle"))


def genre_year_trend(spark: SparkSession, base: str) -> DataFrame:
    """Year-over-year change of each genre's mean rating.

    The input is the genre-by-year summary (one row per genre and year), so each
    genre's window holds at most one row per year.
    """
    s = cat.genre_year_ratings(_titles(spark, base), _ratings(spark, base), _genres(spark, base))
    s = s.where(F.col("startYear").isNotNull())
    w = Window.partitionBy("genres").orderBy("startYear")
    prev_year = F.lag("startYear").over(w)
    prev_avg = F.lag("averageRating").over(w)
    return s.select("genres", "startYear", "averageRating", "numTitles",
                    prev_year.cast("int").alias("prev_year"),
                    (F.col("averageRating") - prev_avg).alias("delta"))


def title_type_year_counts(spark: SparkSession, base: str) -> DataFrame:
    """Titles and rated titles per type and start year (NULL year a group)."""
    rated_ids = (_ratings(spark, base).where(F.col("titleId").isNotNull())
                 .select("titleId").distinct().withColumn("_rated", F.lit(1)))
    t = _titles(spark, base).join(rated_ids, "titleId", "left")
    return t.groupBy("titleType", "startYear").agg(
        F.count(F.lit(1)).alias("titles"), F.count("_rated").alias("rated"))


def runtime_by_genre(spark: SparkSession, base: str) -> DataFrame:
    """Runtime statistics per genre piece.

    Title ids are unique in the titles feed, so the runtime is carried through the
    genre split instead of joining the bridge back to the titles.
    """
    tb = read_landed(spark, base, "title_basics").select("tconst", "genres", "runtimeMinutes")
    g = (tb.select("runtimeMinutes", trim_blank("genres").alias("_g"))
           .where(F.col("_g").isNotNull())
           .select("runtimeMinutes", F.explode(F.split("_g", ",", -1)).alias("genres")))
    return g.groupBy("genres").agg(
        F.count("runtimeMinutes").alias("titles"),
        decimal_mean("runtimeMinutes", 0).alias("mean_minutes"),
        F.min("runtimeMinutes").cast("int").alias("min_minutes"),
        F.max("runtimeMinutes").cast("int").alias("max_minutes"))


def top_genres_by_decade(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The k most common genres of each decade by title count, ties kept."""
    tb = read_landed(spark, base, "title_basics").where(F.col("startYear").isNotNull())
    g = explode_list(tb.withColumn("decade", decade("startYear")), "decade", "genres")
    counts = g.groupBy("decade", "genres").agg(F.count(F.lit(1)).alias("titles"))
    ranked = rank_within(counts, ["decade"], "titles")
    return ranked.where(F.col("rank") <= int(k)).select("decade", "genres", "titles", "rank")


def adult_share_by_year(spark: SparkSession, base: str) -> DataFrame:
    """Share of titles flagged adult (exactly 1) per start year."""
    tb = read_landed(spark, base, "title_basics")
    agg = tb.groupBy("startYear").agg(F.count(F.lit(1)).alias("titles"),
                                      F.count_if(F.col("isAdult") == 1).alias("adult"))
    return agg.select("startYear", "titles", "adult",
                      (F.col("adult").cast("double") / F.col("titles")).alias("share"))


def genre_pair_counts(spark: SparkSession, base: str) -> DataFrame:
    """How many titles carry each pair of distinct genres.

    Pairs are formed within one title's own genre list (a handful of pieces), then
    counted with a map-side combine.
    """
    tb = read_landed(spark, base, "title_basics")
    pieces = (tb.select("tconst", F.array_distinct(F.split(trim_blank("genres"), ",", -1)).alias("g"))
                .where(F.col("g").isNotNull())
                .select("tconst", F.array_sort(F.filter("g", lambda x: x != "")).alias("g")))
    pairs = pieces.select(F.explode(F.expr(
        "flatten(transform(sequence(0, size(g) - 1), i -> "
        "transform(slice(g, i + 2, size(g)), b -> named_struct('a', g[i], 'b', b))))")).alias("p"))
    return (pairs.groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b"))
                 .agg(F.count(F.lit(1)).alias("titles")))


FEED_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS \"table\", count(*) AS rows FROM {t}" for t in LANDED_TABLES)

DISTINCT_TITLE_TYPES_SQL = f"""
SELECT titleType, count(*) AS titles FROM ({LOAD_TITLES_SQL}) GROUP BY titleType
"""

RATED_TITLE_COUNT_SQL = f"""
SELECT count(*) AS rating_rows, count(DISTINCT titleId) AS rated_titles,
       count(*) FILTER (WHERE titleId IS NULL) AS null_ids
FROM ({LOAD_RATINGS_SQL})
"""

DEDUPE_RATINGS_SQL = f"SELECT DISTINCT * FROM ({LOAD_RATINGS_SQL})"

RANK_TITLES_WITHIN_GENRE_SQL = f"""
SELECT g.genres, r.titleId, r.averageRating, r.numVotes,
       CAST(rank() OVER (PARTITION BY g.genres ORDER BY r.averageRating DESC NULLS LAST) AS INTEGER) AS rank
FROM ({TITLE_GENRES_SQL}) g JOIN ({LOAD_RATINGS_SQL}) r ON g.titleId = r.titleId
"""

FIRST_TITLES_BY_ID_SQL = f"SELECT * FROM ({LOAD_TITLES_SQL}) ORDER BY titleId LIMIT 100"

TITLES_WITHOUT_YEAR_SQL = """
SELECT tconst, titleType, primaryTitle FROM title_basics WHERE startYear IS NULL
"""

GENRE_YEAR_TREND_SQL = f"""
SELECT genres, startYear, averageRating, numTitles,
       CAST(lag(startYear) OVER w AS INTEGER) AS prev_year,
       averageRating - lag(averageRating) OVER w AS delta
FROM ({TITLES_GENRES_RATINGS_SQL}) s
WHERE startYear IS NOT NULL
WINDOW w AS (PARTITION BY genres ORDER BY startYear)
"""

TITLE_TYPE_YEAR_COUNTS_SQL = f"""
SELECT t.titleType, t.startYear, count(*) AS titles,
       count(*) FILTER (WHERE t.titleId IN (SELECT titleId FROM ({LOAD_RATINGS_SQL})
                                            WHERE titleId IS NOT NULL)) AS rated
FROM ({LOAD_TITLES_SQL}) t
GROUP BY t.titleType, t.startYear
"""

RUNTIME_BY_GENRE_SQL = f"""
SELECT g.genres, count(t.runtimeMinutes) AS titles,
       CAST(sum(t.runtimeMinutes) AS DOUBLE) / nullif(count(t.runtimeMinutes), 0) AS mean_minutes,
       min(t.runtimeMinutes) AS min_minutes, max(t.runtimeMinutes) AS max_minutes
FROM ({TITLE_GENRES_SQL}) g JOIN ({LOAD_TITLES_SQL}) t ON g.titleId = t.titleId
GROUP BY g.genres
"""

TOP_GENRES_BY_DECADE_SQL = f"""
WITH c AS (
  SELECT CAST(t.startYear - (t.startYear % 10) AS INTEGER) AS decade, g.genres, count(*) AS titles
  FROM ({TITLE_GENRES_SQL}) g JOIN title_basics t ON g.titleId = t.tconst
  WHERE t.startYear IS NOT NULL
  GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY decade ORDER BY titles DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""

ADULT_SHARE_BY_YEAR_SQL = """
SELECT startYear, count(*) AS titles, count(*) FILTER (WHERE isAdult = 1) AS adult,
       CAST(count(*) FILTER (WHERE isAdult = 1) AS DOUBLE) / count(*) AS share
FROM title_basics GROUP BY startYear
"""

GENRE_PAIR_COUNTS_SQL = f"""
WITH p AS (SELECT DISTINCT titleId, genres FROM ({TITLE_GENRES_SQL}) WHERE genres <> '')
SELECT a.genres AS genre_a, b.genres AS genre_b, count(*) AS titles
FROM p a JOIN p b ON a.titleId = b.titleId AND a.genres < b.genres
GROUP BY 1, 2
"""


def duplicate_title_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Titles sharing a normalised title, type and start year with at least one other.

    Group sizes come from a map-side-combined count joined back on the group key, so
    a large group (thousands of episodes titled alike in one year) is never gathered
    into one task, as it would be under a window.
    """
    tb = read_landed(spark, base, "title_basics").where(
        F.col("primaryTitle").isNotNull() & F.col("startYear").isNotNull())
    keyed = tb.select("tconst", normalise_title("primaryTitle").alias("match_key"),
                      "titleType", "startYear")
    # The normalised key is computed once (in Python, batched) and kept in the shared
    # checkpoint folder: both the group count and the join back read it.
    work_root(spark)
    keyed = keyed.checkpoint(eager=True)
    sizes = (keyed.groupBy("match_key", "titleType", "startYear")
             .agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2))
    out = keyed.join(sizes, ["match_key", "titleType", "startYear"], "inner")
    return out.select("tconst", "match_key", "titleType", "startYear", "group_size")


def title_rating_percentile(spark: SparkSession, base: str) -> DataFrame:
    """Each rated title's percentile of averageRating within its type and start year.

    percentile = (rank - 1) / (rows - 1) with rank ascending (ties share the lowest
    rank), 0 for a group of one; NULL ratings take no part. Ranks and group sizes
    come from counts, so a large (type, year) group is never sorted in one task.
    """
    j = (_ratings(spark, base).where(F.col("averageRating").isNotNull())
         .join(_titles(spark, base).select("titleId", "titleType", "startYear"), "titleId"))
    ranked = rank_by_counting(j, ["titleType", "startYear"], "averageRating", "_rank", descending=False)
    sizes = j.groupBy("titleType", "startYear").agg(F.count(F.lit(1)).alias("_n"))
    out = ranked.join(sizes, (ranked["titleType"].eqNullSafe(sizes["titleType"]))
                      & (ranked["startYear"].eqNullSafe(sizes["startYear"])))
    pct = F.when(F.col("_n") > 1, (F.col("_rank") - 1) / (F.col("_n") - 1)).otherwise(F.lit(0.0))
    return out.select("titleId", ranked["titleType"], ranked["startYear"], "averageRating",
                      pct.cast("double").alias("percentile"))


TITLE_RATING_PERCENTILE_SQL = f"""
SELECT r.titleId, t.titleType, t.startYear, r.averageRating,
       CASE WHEN count(*) OVER w > 1
            THEN (rank() OVER (w ORDER BY r.averageRating) - 1) / (count(*) OVER w - 1)
            ELSE 0.0 END AS percentile
FROM ({LOAD_RATINGS_SQL}) r JOIN ({LOAD_TITLES_SQL}) t ON r.titleId = t.titleId
WHERE r.averageRating IS NOT NULL
WINDOW w AS (PARTITION BY t.titleType, t.startYear)
"""


def votes_concentration_by_year(spark: SparkSession, base: str, top_share: float = 0.01) -> DataFrame:
    """How concentrated each year's votes are: the share taken by its most-voted titles.

    A title's votes are the largest numVotes among its rating rows. Per start year
    (NULL a group): rated titles, total votes, ``top_titles`` = ceil(top_share x
    titles) and ``top_votes_share`` = votes of titles ranked within that many (ties at
    the cut included) over all votes. Ranks come from (year, votes) counts, so a
    crowded year is never sorted in one task.
    """
    votes = (_ratings(spark, base).where(F.col("titleId").isNotNull() & F.col("numVotes").isNotNull())
             .groupBy("titleId").agg(F.max("numVotes").cast("bigint").alias("votes")))
    per_title = votes.join(_titles(spark, base).select("titleId", "startYear"), "titleId")
    ranked = rank_by_counting(per_title, ["startYear"], "votes", "_rank")
    years = per_title.groupBy("startYear").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("votes").alias("total_votes"))
    years = years.withColumn("top_titles", F.ceil(F.col("titles") * F.lit(float(top_share))).cast("bigint"))
    top = (ranked.join(years.select(F.col("startYear").alias("_y"), "top_titles"),
                       F.col("startYear").eqNullSafe(F.col("_y")))
           .where(F.col("_rank") <= F.col("top_titles"))
           .groupBy("startYear").agg(F.sum("votes").alias("_top_votes")))
    out = years.join(top, years["startYear"].eqNullSafe(top["startYear"]), "left").select(
        years["startYear"].cast("int").alias("startYear"), "titles", "total_votes", "top_titles",
        F.try_divide(F.coalesce("_top_votes", F.lit(0)).cast("double"),
                     F.col("total_votes").cast("double")).alias("top_votes_share"))
    return out


VOTES_CONCENTRATION_BY_YEAR_SQL = f"""
WITH v AS (SELECT titleId, CAST(max(numVotes) AS BIGINT) AS votes FROM ({LOAD_RATINGS_SQL})
           WHERE titleId IS NOT NULL AND numVotes IS NOT NULL GROUP BY titleId),
p AS (SELECT v.titleId, v.votes, t.startYear FROM v JOIN ({LOAD_TITLES_SQL}) t ON v.titleId = t.titleId),
r AS (SELECT *, rank() OVER (PARTITION BY startYear ORDER BY votes DESC) AS rk,
             count(*) OVER (PARTITION BY startYear) AS n FROM p)
SELECT startYear, count(*) AS titles, CAST(sum(votes) AS BIGINT) AS total_votes,
       CAST(ceil(count(*) * 0.01) AS BIGINT) AS top_titles,
       CAST(sum(votes) FILTER (WHERE rk <= ceil(n * 0.01)) AS DOUBLE) / CAST(sum(votes) AS DOUBLE)
         AS top_votes_share
FROM r GROUP BY startYear
"""
