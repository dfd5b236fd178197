"""Reports on credits, crews and episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.functions.columns import decade, decimal_mean, trim_blank
from filmlake.operators.lists import explode_list
from filmlake.plans import catalogue as cat
from filmlake.sources.feeds import read_landed
from filmlake.storage.scratch import in_small_tasks, store

from filmlake.queries.catalogue import LOAD_RATINGS_SQL
from filmlake.queries.people import PERFORMER_CATEGORIES

# Title types that may own episodes.
SERIES_TYPES = ("tvSeries", "tvMiniSeries")


def director_mean_rating(spark: SparkSession, base: str) -> DataFrame:
    """Per director: rated titles, plain mean rating and total votes."""
    pairs = explode_list(read_landed(spark, base, "title_crew"), "tconst", "directors",
                         out_col="director").distinct()
    r = cat.ratings(read_landed(spark, base, "title_ratings"))
    j = pairs.join(r, pairs["tconst"] == r["titleId"], "inner")
    return j.groupBy("director").agg(
        F.count_distinct("tconst").alias("rated_titles"),
        decimal_mean("averageRating").alias("mean_rating"),
        F.sum("numVotes").cast("bigint").alias("votes"))


def performers(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (title, person) pairs of performing credits."""
    return (read_landed(spark, base, "title_principals")
            .where(F.col("category").isin(*PERFORMER_CATEGORIES))
            .select("tconst", "nconst").distinct())


def costar_pair_counts(spark: SparkSession, base: str, min_shared: int = 2) -> DataFrame:
    """Pairs of performers sharing at least ``min_shared`` titles.

    Pairs are built within each title (a title has a handful of principal credits,
    so this is bounded per title), then counted with a map-side combine; the stock
    credit id that sits on half the titles only makes its pairs' counts larger.
    """
    p = performers(spark, base)
    a, b = p.alias("a"), p.alias("b")
    pairs = a.join(b, (F.col("a.tconst") == F.col("b.tconst")) & (F.col("a.nconst") < F.col("b.nconst")))
    counts = pairs.groupBy(F.col("a.nconst").alias("person_a"), F.col("b.nconst").alias("person_b")) \
        .agg(F.count(F.lit(1)).alias("shared"))
    return counts.where(F.col("shared") >= int(min_shared))


def series_episode_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per series id: episodes, seasons and the first and last years its episodes started."""
    ep = read_landed(spark, base, "title_episode")
    tb = read_landed(spark, base, "title_basics")
    years = tb.select(F.col("tconst").alias("_ep"), F.col("startYear"))
    j = ep.join(years, ep["tconst"] == years["_ep"], "left")
    agg = j.groupBy("parentTconst").agg(
        F.count_distinct("tconst").alias("episodes"),
        F.count_distinct("seasonNumber").alias("seasons"),
        F.min("startYear").cast("int").alias("first_year"),
        F.max("startYear").cast("int").alias("last_year"))
    names = tb.select(F.col("tconst").alias("_s"), F.col("primaryTitle").alias("series_title"))
    out = agg.join(names, agg["parentTconst"] == names["_s"], "left")
    return out.select("parentTconst", "series_title", "episodes", "seasons", "first_year", "last_year")


def series_rating_from_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Each series' own mean rating beside the vote-weighted rating of its episodes."""
    ep = read_landed(spark, base, "title_episode").select("tconst", "parentTconst")
    r = cat.ratings(read_landed(spark, base, "title_ratings"))
    j = ep.join(r, ep["tconst"] == r["titleId"], "inner")
    both = F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull()
    w_votes = F.sum(F.when(both, F.col("numVotes")))
    w_sum = F.sum(F.when(both, F.col("averageRating").cast("decimal(38,4)") * F.col("numVotes")))
    agg = j.groupBy("parentTconst").agg(
        F.count_distinct("tconst").alias("rated_episodes"),
        F.sum("numVotes").cast("bigint").alias("episode_votes"),
        F.try_divide(w_sum.cast("double"), F.when(w_votes != 0, w_votes)).alias("weighted_rating"))
    own = (r.where(F.col("titleId").isNotNull()).groupBy(F.col("titleId").alias("_p"))
           .agg(decimal_mean("averageRating").alias("series_rating")))
    out = agg.join(own, agg["parentTconst"] == own["_p"], "left")
    return out.select("parentTconst", "rated_episodes", "episode_votes", "weighted_rating",
                      "series_rating")


def episodes_missing_parent(spark: SparkSession, base: str) -> DataFrame:
    """Episodes whose parent is missing from the titles or is not a series."""
    ep = read_landed(spark, base, "title_episode").select("tconst", "parentTconst")
    parents = read_landed(spark, base, "title_basics").select(
        F.col("tconst").alias("_p"), trim_blank("titleType").alias("_type"))
    j = ep.join(parents, ep["parentTconst"] == parents["_p"], "left")
    reason = (F.when(F.col("_p").isNull(), "missing")
               .when(~F.coalesce(F.col("_type").isin(*SERIES_TYPES), F.lit(False)), "not_series"))
    return j.select("tconst", "parentTconst", reason.alias("reason")).where(F.col("reason").isNotNull())


# A JSON array of strings and nothing else.
_STRING = r'"(?:[^"\\]++|\\.)*+"\s*'
STRING_ARRAY = rf"\A\s*\[\s*(?:{_STRING}(?:,\s*{_STRING})*+)?\]\s*\z"


def character_names(spark: SparkSession, base: str) -> DataFrame:
    """Role names from the credits' JSON character lists, one row per element.

    Only valid JSON arrays of strings give rows. Spark's parser is more lenient (single
    quotes, text after the array, numbers as strings), so the form is tested first.
    """
    credits = (read_landed(spark, base, "title_principals")
               .where(F.col("characters").rlike(STRING_ARRAY))
               .select("tconst", "ordering", "nconst", "characters").distinct())
    parsed = credits.select("tconst", "ordering", "nconst",
                            F.from_json("characters", "array<string>").alias("roles"))
    return parsed.select("tconst", "ordering", "nconst",
                         F.posexplode("roles").alias("pos", "character")).select(
        "tconst", "ordering", "nconst", (F.col("pos") + 1).cast("int").alias("position"), "character")


def series_cast_turnover(spark: SparkSession, base: str) -> DataFrame:
    """Per series and season, how many principal performers return in the next season.

    A season's cast is everyone credited as a performer on any of its episodes; the next
    season is the series' next higher number, gaps stepped over. ``retention`` is NULL for a
    season without performers.
    """
    episodes = (read_landed(spark, base, "title_episode").where("seasonNumber is not null and parentTconst is not null")
                .select("tconst", "parentTconst", "seasonNumber").distinct())
    following = Window.partitionBy("parentTconst").orderBy("seasonNumber")
    seasons = (episodes.select("parentTconst", "seasonNumber").distinct()
               .withColumn("next_season", F.lead("seasonNumber").over(following)))
    cast = (read_landed(spark, base, "title_principals")
            .where(F.col("category").isin("actor", "actress", "self") & F.col("nconst").isNotNull())
            .select("tconst", "nconst").join(episodes, "tconst")
            .select("parentTconst", "seasonNumber", "nconst").distinct())
    later = cast.select("parentTconst", F.col("seasonNumber").alias("next_season"), "nconst",
                        F.lit(True).alias("returns"))
    counts = (cast.join(seasons, ["parentTconst", "seasonNumber"])
              .join(later, ["parentTconst", "next_season", "nconst"], "left")
              .groupBy("parentTconst", "seasonNumber")
              .agg(F.count(F.lit(1)).alias("cast_size"), F.count("returns").alias("returning_cast")))
    size, returning = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("cast_size", "returning_cast"))
    return (seasons.where("next_season is not null").join(counts, ["parentTconst", "seasonNumber"], "left")
            .select("parentTconst", "seasonNumber", "next_season", size.alias("cast_size"),
                    returning.alias("returning_cast"),
                    F.when(size > 0, returning / size).alias("retention")))


SERIES_CAST_TURNOVER_SQL = """
WITH e AS (SELECT DISTINCT tconst, parentTconst AS series, seasonNumber AS season FROM title_episode
           WHERE seasonNumber IS NOT NULL AND parentTconst IS NOT NULL),
c AS (SELECT DISTINCT series, season, nconst FROM e JOIN title_principals USING (tconst)
      WHERE category IN ('actor', 'actress', 'self') AND nconst IS NOT NULL),
s AS (SELECT a.series, a.season, min(b.season) AS later
      FROM e a JOIN e b ON a.series = b.series AND a.season < b.season GROUP BY ALL),
n AS (SELECT *, (SELECT count(*) FROM c WHERE c.series = s.series AND c.season = s.season) AS size,
             (SELECT count(*) FROM c JOIN c d ON c.series = d.series AND c.nconst = d.nconst
              WHERE c.series = s.series AND c.season = s.season AND d.season = s.later) AS back FROM s)
SELECT series, season, later, size, back, CASE WHEN size > 0 THEN back / size END FROM n
"""


def writer_director_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Titles on which one person is listed both as director and as writer."""
    crew = read_landed(spark, base, "title_crew")
    d = explode_list(crew, "tconst", "directors", out_col="person").where(F.col("person") != "")
    w = explode_list(crew, "tconst", "writers", out_col="person").where(F.col("person") != "")
    return d.distinct().join(w.distinct(), ["tconst", "person"], "left_semi")


def credit_category_by_decade(spark: SparkSession, base: str) -> DataFrame:
    """Distinct credits and people per credit category and decade of the title."""
    # Both figures are distinct counts, so repeated credit rows need no separate
    # de-duplication; only the four columns used are read.
    credits = read_landed(spark, base, "title_principals").select("tconst", "ordering", "nconst",
                                                                 "category")
    years = read_landed(spark, base, "title_basics").select("tconst", "startYear")
    j = credits.join(years, "tconst", "inner")
    with in_small_tasks(spark, credits.count()):
        return store(j.groupBy(decade("startYear").alias("decade"), "category").agg(
            F.count_distinct("tconst", "ordering").alias("credits"),
            F.count_distinct("nconst").alias("people")), "credits-by-decade").df


def known_for_without_credit(spark: SparkSession, base: str) -> DataFrame:
    """Known-for titles that exist but on which the artist holds no principal credit."""
    pairs = cat.artist_known_for_titles(read_landed(spark, base, "name_basics")).distinct()
    titles = read_landed(spark, base, "title_basics").select(F.col("tconst").alias("_t"))
    existing = pairs.join(titles, pairs["knownForTitles"] == titles["_t"], "left_semi")
    credits = read_landed(spark, base, "title_principals").select(
        F.col("tconst").alias("_ct"), F.col("nconst").alias("_cn")).distinct()
    return existing.join(credits, (existing["knownForTitles"] == credits["_ct"])
                         & (existing["artistId"] == credits["_cn"]), "left_anti")


def multi_role_credits(spark: SparkSession, base: str) -> DataFrame:
    """People credited on one title in two or more categories, with the sorted categories."""
    p = read_landed(spark, base, "title_principals").select("tconst", "nconst", "category").distinct()
    agg = p.groupBy("tconst", "nconst").agg(F.array_sort(F.collect_list("category")).alias("categories"))
    return agg.where(F.size("categories") >= 2)


def dangling_credits(spark: SparkSession, base: str) -> DataFrame:
    """Credits whose person or title is missing, one row per missing side."""
    credits = read_landed(spark, base, "title_principals").select("tconst", "ordering", "nconst").distinct()
    people = read_landed(spark, base, "name_basics").select(F.col("nconst").alias("_n")).distinct()
    titles = read_landed(spark, base, "title_basics").select(F.col("tconst").alias("_t"))
    no_person = credits.join(people, credits["nconst"] == people["_n"], "left_anti") \
        .withColumn("missing", F.lit("person"))
    no_title = credits.join(titles, credits["tconst"] == titles["_t"], "left_anti") \
        .withColumn("missing", F.lit("title"))
    return no_person.unionByName(no_title)


def dangling_known_for_titles(spark: SparkSession, base: str) -> DataFrame:
    """Artists' known-for title ids that name no existing title."""
    pairs = cat.artist_known_for_titles(read_landed(spark, base, "name_basics")).distinct()
    titles = read_landed(spark, base, "title_basics").select(F.col("tconst").alias("_t"))
    return pairs.join(titles, pairs["knownForTitles"] == titles["_t"], "left_anti")


DIRECTOR_MEAN_RATING_SQL = f"""
WITH d AS (
  SELECT DISTINCT tconst, unnest(string_split(x, ',')) AS director
  FROM (SELECT tconst, nullif(trim(directors, ' ' || chr(9)), '') AS x FROM title_crew)
  WHERE x IS NOT NULL),
r AS ({LOAD_RATINGS_SQL})
SELECT d.director, count(DISTINCT d.tconst) AS rated_titles,
       CAST(sum(CAST(r.averageRating AS DECIMAL(38,4))) AS DOUBLE) / nullif(count(r.averageRating), 0)
         AS mean_rating,
       CAST(sum(r.numVotes) AS BIGINT) AS votes
FROM d JOIN r ON d.tconst = r.titleId
GROUP BY d.director
"""

COSTAR_PAIR_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT tconst, nconst FROM title_principals
           WHERE category IN ('actor', 'actress', 'self'))
SELECT a.nconst AS person_a, b.nconst AS person_b, count(*) AS shared
FROM p a JOIN p b ON a.tconst = b.tconst AND a.nconst < b.nconst
GROUP BY 1, 2 HAVING count(*) >= 2
"""

SERIES_EPISODE_SUMMARY_SQL = """
SELECT e.parentTconst, s.primaryTitle AS series_title, count(DISTINCT e.tconst) AS episodes,
       count(DISTINCT e.seasonNumber) AS seasons, min(t.startYear) AS first_year,
       max(t.startYear) AS last_year
FROM title_episode e
LEFT JOIN title_basics t ON e.tconst = t.tconst
LEFT JOIN title_basics s ON e.parentTconst = s.tconst
GROUP BY e.parentTconst, s.primaryTitle
"""

SERIES_RATING_FROM_EPISODES_SQL = f"""
WITH r AS ({LOAD_RATINGS_SQL}),
e AS (
  SELECT e.parentTconst, count(DISTINCT e.tconst) AS rated_episodes,
         CAST(sum(r.numVotes) AS BIGINT) AS episode_votes,
         CAST(sum(CASE WHEN r.averageRating IS NOT NULL AND r.numVotes IS NOT NULL
                       THEN CAST(r.averageRating AS DECIMAL(38,4)) * r.numVotes END) AS DOUBLE)
           / nullif(sum(CASE WHEN r.averageRating IS NOT NULL AND r.numVotes IS NOT NULL
                             THEN r.numVotes END), 0) AS weighted_rating
  FROM title_episode e JOIN r ON e.tconst = r.titleId
  GROUP BY e.parentTconst),
s AS (SELECT titleId, CAST(sum(CAST(averageRating AS DECIMAL(38,4))) AS DOUBLE)
                      / nullif(count(averageRating), 0) AS series_rating
      FROM r WHERE titleId IS NOT NULL GROUP BY titleId)
SELECT e.*, s.series_rating FROM e LEFT JOIN s ON e.parentTconst = s.titleId
"""

EPISODES_MISSING_PARENT_SQL = """
SELECT e.tconst, e.parentTconst,
       CASE WHEN t.tconst IS NULL THEN 'missing' ELSE 'not_series' END AS reason
FROM title_episode e LEFT JOIN title_basics t ON e.parentTconst = t.tconst
WHERE t.tconst IS NULL
   OR coalesce(nullif(trim(t.titleType, ' ' || chr(9)), '') NOT IN ('tvSeries', 'tvMiniSeries'), true)
"""

WRITER_DIRECTOR_OVERLAP_SQL = """
WITH d AS (SELECT DISTINCT tconst, unnest(string_split(directors, ',')) AS person FROM title_crew
           WHERE nullif(trim(directors, ' ' || chr(9)), '') IS NOT NULL),
w AS (SELECT DISTINCT tconst, unnest(string_split(writers, ',')) AS person FROM title_crew
      WHERE nullif(trim(writers, ' ' || chr(9)), '') IS NOT NULL)
SELECT DISTINCT d.tconst, d.person FROM d JOIN w ON d.tconst = w.tconst AND d.person = w.person
WHERE d.person <> ''
"""

CREDIT_CATEGORY_BY_DECADE_SQL = """
WITH c AS (SELECT DISTINCT * FROM title_principals)
SELECT CAST(t.startYear - (t.startYear % 10) AS INTEGER) AS decade, c.category,
       count(DISTINCT (c.tconst, c.ordering)) AS credits, count(DISTINCT c.nconst) AS people
FROM c JOIN title_basics t ON c.tconst = t.tconst
GROUP BY 1, 2
"""

MULTI_ROLE_CREDITS_SQL = """
SELECT tconst, nconst, list_sort(list(DISTINCT category)) AS categories
FROM title_principals GROUP BY tconst, nconst HAVING count(DISTINCT category) >= 2
"""

DANGLING_CREDITS_SQL = """
WITH c AS (SELECT DISTINCT tconst, ordering, nconst FROM title_principals)
SELECT tconst, ordering, nconst, 'person' AS missing FROM c
WHERE nconst NOT IN (SELECT nconst FROM name_basics)
UNION ALL
SELECT tconst, ordering, nconst, 'title' FROM c
WHERE tconst NOT IN (SELECT tconst FROM title_basics)
"""


def crew_missing_people(spark: SparkSession, base: str) -> DataFrame:
    """Director and writer ids in the crew feed that name no person in the people feed."""
    crew = read_landed(spark, base, "title_crew")
    roles = (explode_list(crew, "tconst", "directors", out_col="person").withColumn("role", F.lit("director"))
             .unionByName(explode_list(crew, "tconst", "writers", out_col="person")
                          .withColumn("role", F.lit("writer"))))
    people = read_landed(spark, base, "name_basics").select(F.col("nconst").alias("_n"))
    return (roles.where(F.col("person") != "").distinct()
            .join(people, F.col("person") == F.col("_n"), "left_anti")
            .select("tconst", "role", "person"))


def season_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per series and season (NULL season a group): episodes, rated episodes, mean and
    vote-weighted episode rating."""
    ep = read_landed(spark, base, "title_episode").select("tconst", "parentTconst", "seasonNumber")
    r = cat.ratings(read_landed(spark, base, "title_ratings"))
    j = ep.join(r, ep["tconst"] == r["titleId"], "left")
    both = F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull()
    w_votes = F.sum(F.when(both, F.col("numVotes")))
    w_sum = F.sum(F.when(both, F.col("averageRating").cast("decimal(38,4)") * F.col("numVotes")))
    return j.groupBy("parentTconst", "seasonNumber").agg(
        F.count_distinct("tconst").alias("episodes"),
        F.count_distinct("titleId").alias("rated_episodes"),
        decimal_mean("averageRating").alias("mean_rating"),
        F.try_divide(w_sum.cast("double"), F.when(w_votes != 0, w_votes)).alias("weighted_rating"))


CREW_MISSING_PEOPLE_SQL = """
WITH r AS (
  SELECT DISTINCT tconst, 'director' AS role, unnest(string_split(directors, ',')) AS person
  FROM title_crew WHERE nullif(trim(directors, ' ' || chr(9)), '') IS NOT NULL
  UNION
  SELECT DISTINCT tconst, 'writer', unnest(string_split(writers, ','))
  FROM title_crew WHERE nullif(trim(writers, ' ' || chr(9)), '') IS NOT NULL)
SELECT DISTINCT tconst, role, person FROM r
WHERE person <> '' AND person NOT IN (SELECT nconst FROM name_basics)
"""

SEASON_RATING_SUMMARY_SQL = f"""
WITH r AS ({LOAD_RATINGS_SQL})
SELECT e.parentTconst, e.seasonNumber, count(DISTINCT e.tconst) AS episodes,
       count(DISTINCT r.titleId) AS rated_episodes,
       CAST(sum(CAST(r.averageRating AS DECIMAL(38,4))) AS DOUBLE) / nullif(count(r.averageRating), 0)
         AS mean_rating,
       CAST(sum(CASE WHEN r.averageRating IS NOT NULL AND r.numVotes IS NOT NULL
                     THEN CAST(r.averageRating AS DECIMAL(38,4)) * r.numVotes END) AS DOUBLE)
         / nullif(sum(CASE WHEN r.averageRating IS NOT NULL AND r.numVotes IS NOT NULL
                           THEN r.numVotes END), 0) AS weighted_rating
FROM title_episode e LEFT JOIN r ON e.tconst = r.titleId
GROUP BY e.parentTconst, e.seasonNumber
"""
