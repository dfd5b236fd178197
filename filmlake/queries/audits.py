"""Audits of the landed feeds: orphans, duplicates, rule breaks and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.columns import current_year, trim_blank
from filmlake.operators.quality import duplicate_report, numeric_profile, orphans, reconcile
from filmlake.plans import catalogue as cat
from filmlake.sources.feeds import read_landed

from filmlake.queries.catalogue import LOAD_RATINGS_SQL, LOAD_TITLES_SQL

# Key columns of each keyed landed feed.
FEED_KEYS = {
    "name_basics": ("nconst",),
    "title_basics": ("tconst",),
    "title_ratings": ("tconst",),
    "title_principals": ("tconst", "ordering"),
    "title_crew": ("tconst",),
    "title_episode": ("tconst",),
    "rating_changes": ("tconst", "dump_date"),
}

# Numeric feed columns profiled by describe_numeric_columns.
NUMERIC_COLUMNS = {
    "name_basics": ("birthYear", "deathYear"),
    "title_basics": ("isAdult", "startYear", "endYear", "runtimeMinutes"),
    "title_ratings": ("averageRating", "numVotes"),
}

# Title types allowed to carry an end year.
SERIES_TYPES = ("tvSeries", "tvMiniSeries")


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def orphan_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Rating rows whose title id matches no title; NULL ids never match, so they are listed."""
    r = cat.ratings(read_landed(spark, base, "title_ratings"))
    t = cat.titles(read_landed(spark, base, "title_basics"))
    return orphans(r, t, "titleId")


def reconcile_rating_join(spark: SparkSession, base: str) -> DataFrame:
    """Row and key counts on each side of the ratings-to-titles join and after it, showing loss and fan-out."""
    r = cat.ratings(read_landed(spark, base, "title_ratings")).select("titleId")
    t = cat.titles(read_landed(spark, base, "title_basics")).select("titleId")
    return reconcile(r, t, "titleId")


def duplicate_key_report(spark: SparkSession, base: str) -> DataFrame:
    """Per keyed feed: rows, NULL keys, distinct keys, exact repeats and keys with conflicting rows."""
    return _union([duplicate_report(read_landed(spark, base, t), t, keys)
                   for t, keys in FEED_KEYS.items()])


def describe_numeric_columns(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of every numeric feed column, typed."""
    return _union([numeric_profile(read_landed(spark, base, t), t, cols)
                   for t, cols in NUMERIC_COLUMNS.items()])


def title_rule_violations(spark: SparkSession, base: str, max_year: int | None = None,
                          max_runtime: int = 1440) -> DataFrame:
    """One row per title and broken plausibility rule; NULLs break nothing."""
    top = current_year() if max_year is None else int(max_year)
    tb = read_landed(spark, base, "title_basics")
    s, e, rt, ad = F.col("startYear"), F.col("endYear"), F.col("runtimeMinutes"), F.col("isAdult")
    rules = [
        ("end_before_start", e < s),
        ("future_start", s > top),
        ("year_below_1000", (s < 1000) | (e < 1000)),
        ("runtime_not_positive", rt <= 0),
        ("runtime_too_long", rt > int(max_runtime)),
        ("adult_flag", ad.isNotNull() & ~ad.isin(0, 1)),
        ("end_year_not_series", e.isNotNull()
         & ~F.coalesce(trim_blank("titleType").isin(*SERIES_TYPES), F.lit(False))),
    ]
    broken = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]),
                      lambda x: x.isNotNull())
    return tb.select("tconst", F.explode(broken).alias("rule"))


ORPHAN_RATINGS_SQL = f"""
SELECT * FROM ({LOAD_RATINGS_SQL}) r
WHERE r.titleId IS NULL OR r.titleId NOT IN (SELECT titleId FROM ({LOAD_TITLES_SQL}))
"""

RECONCILE_RATING_JOIN_SQL = f"""
WITH l AS ({LOAD_RATINGS_SQL}), r AS ({LOAD_TITLES_SQL}),
lk AS (SELECT titleId, count(*) AS n FROM l WHERE titleId IS NOT NULL GROUP BY titleId),
rk AS (SELECT titleId, count(*) AS n FROM r WHERE titleId IS NOT NULL GROUP BY titleId)
SELECT (SELECT count(*) FROM l) AS left_rows, (SELECT count(*) FROM r) AS right_rows,
       (SELECT count(*) FROM lk) AS left_keys, (SELECT count(*) FROM rk) AS right_keys,
       (SELECT count(*) FROM l JOIN r ON l.titleId = r.titleId) AS joined_rows,
       (SELECT count(DISTINCT l.titleId) FROM l JOIN r ON l.titleId = r.titleId) AS joined_keys,
       (SELECT count(*) FROM lk WHERE titleId NOT IN (SELECT titleId FROM rk)) AS left_only_keys,
       (SELECT count(*) FROM rk WHERE titleId NOT IN (SELECT titleId FROM lk)) AS right_only_keys,
       (SELECT count(*) FROM l WHERE titleId IS NULL) AS left_null_rows
"""


def _dup_sql(table: str, keys) -> str:
    key_list = ", ".join(keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""
SELECT '{table}' AS "table", count(*) AS rows,
       count(*) FILTER (WHERE {any_null}) AS null_keys,
       (SELECT count(*) FROM (SELECT DISTINCT {key_list} FROM {table} WHERE NOT ({any_null}))) AS distinct_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS exact_repeats,
       (SELECT count(*) FROM (SELECT {key_list} FROM (SELECT DISTINCT * FROM {table})
                              WHERE NOT ({any_null}) GROUP BY {key_list} HAVING count(*) >= 2))
         AS conflicting_keys
FROM {table}"""


DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(_dup_sql(t, k) for t, k in FEED_KEYS.items())


def _describe_sql(table: str, col: str) -> str:
    return f"""
SELECT '{table}' AS "table", '{col}' AS "column", count({col}) AS n, avg({col}) AS mean,
       CASE WHEN count({col}) >= 2 THEN stddev_samp({col}) END AS stddev,
       CAST(min({col}) AS DOUBLE) AS min, CAST(max({col}) AS DOUBLE) AS max
FROM {table}"""


DESCRIBE_NUMERIC_COLUMNS_SQL = " UNION ALL ".join(
    _describe_sql(t, c) for t, cols in NUMERIC_COLUMNS.items() for c in cols)

TITLE_RULE_VIOLATIONS_SQL = """
SELECT tconst, 'end_before_start' AS rule FROM title_basics WHERE endYear < startYear
UNION ALL SELECT tconst, 'future_start' FROM title_basics WHERE startYear > {max_year}
UNION ALL SELECT tconst, 'year_below_1000' FROM title_basics WHERE startYear < 1000 OR endYear < 1000
UNION ALL SELECT tconst, 'runtime_not_positive' FROM title_basics WHERE runtimeMinutes <= 0
UNION ALL SELECT tconst, 'runtime_too_long' FROM title_basics WHERE runtimeMinutes > 1440
UNION ALL SELECT tconst, 'adult_flag' FROM title_basics WHERE isAdult NOT IN (0, 1)
UNION ALL SELECT tconst, 'end_year_not_series' FROM title_basics
  WHERE endYear IS NOT NULL
    AND coalesce(nullif(trim(titleType, ' ' || chr(9)), '') NOT IN ('tvSeries', 'tvMiniSeries'), true)
"""
