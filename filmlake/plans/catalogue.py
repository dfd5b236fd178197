"""The film catalogue: dimension, bridge, fact and summary tables.

Each function is a pure DataFrame-to-DataFrame step; writing and gating live in
:mod:`filmlake.plans.pipeline`. Column names, odd spellings included, are those of
the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.columns import clean_year, trim_blank
from filmlake.operators.lists import explode_list
from filmlake.operators.ranking import top_k_per_group

# Title types ranked in the top-movies table (case-sensitive).
TOP_MOVIE_TYPES = ("movie", "tvMovie")

ARTIST_COLUMNS = ("artistId", "primaryName", "birthYear", "deathYear")
TITLE_COLUMNS = ("titleId", "titleType", "primaryTitle", "originalTitle", "isAdult",
                 "startYear", "endYear", "runtimeMinutes")
RATING_COLUMNS = ("titleId", "averageRating", "numVotes")
TOP_MOVIE_COLUMNS = ("titleId", "titleType", "startYear", "primaryTitle", "averageRating",
                     "numVotes", "rank")
GENRE_YEAR_COLUMNS = ("startYear", "genres", "averageRating", "numVotes", "numTitles")


def artists(name_basics: DataFrame, max_year: int | None = None, *others: str) -> DataFrame:
    """Artist dimension: one row per input row, name trimmed, impossible years nulled; ``others``
    are columns to keep beside it."""
    return name_basics.select(
        F.col("nconst").alias("artistId"),
        trim_blank("primaryName").alias("primaryName"),
        clean_year("birthYear", max_year).cast("int").alias("birthYear"),
        clean_year("deathYear", max_year).cast("int").alias("deathYear"),
        *others)


def consolidated_artists(name_basics: DataFrame, max_year: int | None = None) -> DataFrame:
    """One row per artist id, whatever the people feed says more than once.

    Of the cleaned name and years, the value that most of a person's different rows hold wins, the
    smallest on a tie; ``conflicts`` names those columns that hold more than one value. Professions
    and known-for titles are gathered from all rows, sorted.
    """
    cleaned = ARTIST_COLUMNS[1:]
    rows = name_basics.distinct()
    facts = artists(rows.withColumn("_lists", F.struct("primaryProfession", "knownForTitles")), max_year, "_lists")
    pieces = lambda field: F.array_sort(F.array_distinct(F.filter(
        F.flatten(F.collect_set(F.split(F.col(f"_lists.{field}"), ",", -1))), lambda piece: piece != "")))
    return facts.groupBy("artistId").agg(
        *[F.mode(c, True).alias(c) for c in cleaned],
        pieces("primaryProfession").alias("professions"), pieces("knownForTitles").alias("known_for"),
        F.array_compact(F.array(*[F.when(F.min(c) != F.max(c), F.lit(c)) for c in cleaned])).alias("conflicts"))


def artist_professions(name_basics: DataFrame) -> DataFrame:
    """Artist-to-profession bridge (stored as ``artists_prmry_profession``)."""
    return explode_list(name_basics, "nconst", "primaryProfession", out_key="artistId")


def artist_known_for_titles(name_basics: DataFrame) -> DataFrame:
    """Artist-to-title bridge (stored as ``artists_knwnfor_titles``); ids are not checked."""
    return explode_list(name_basics, "nconst", "knownForTitles", out_key="artistId")


def titles(title_basics: DataFrame) -> DataFrame:
    """Title dimension: text trimmed, numbers copied unchanged, genres left out."""
    return title_basics.select(
        F.col("tconst").alias("titleId"),
        trim_blank("titleType").alias("titleType"),
        trim_blank("primaryTitle").alias("primaryTitle"),
        trim_blank("originalTitle").alias("originalTitle"),
        F.col("isAdult").cast("int").alias("isAdult"),
        F.col("startYear").cast("int").alias("startYear"),
        F.col("endYear").cast("int").alias("endYear"),
        F.col("runtimeMinutes").cast("int").alias("runtimeMinutes"),
    )


def title_genres(title_basics: DataFrame) -> DataFrame:
    """Title-to-genre bridge (stored as ``titles_genres``)."""
    return explode_list(title_basics, "tconst", "genres", out_key="titleId")


def ratings(title_ratings: DataFrame) -> DataFrame:
    """Ratings fact table: the id renamed and trimmed, nothing else checked."""
    return title_ratings.select(
        trim_blank("tconst").alias("titleId"),
        F.col("averageRating").cast("double").alias("averageRating"),
        F.col("numVotes").cast("int").alias("numVotes"),
    )


def top_movies_by_year(titles_df: DataFrame, ratings_df: DataFrame, k: int = 5,
                       types: tuple[str, ...] = TOP_MOVIE_TYPES) -> DataFrame:
    """Best-rated titles of each type and start year, ranks 1..k with ties kept.

    The type filter is applied to the titles before the join, so it reaches the scan
    as a pushed ``IN`` filter. Every joined row counts, so a repeated rating row
    appears twice. A NULL start year is a group of its own.
    """
    t = titles_df.where(F.col("titleType").isin(*types)).select(
        "titleId", "titleType", "startYear", "primaryTitle")
    joined = t.join(ratings_df.select(*RATING_COLUMNS), "titleId", "inner")
    ranked = top_k_per_group(joined, ["titleType", "startYear"], "averageRating", k)
    return ranked.select(*TOP_MOVIE_COLUMNS)


def genre_year_ratings(titles_df: DataFrame, ratings_df: DataFrame,
                       genres_df: DataFrame) -> DataFrame:
    """Mean rating, total votes and joined-row count per start year and genre.

    The mean is unweighted by votes. Ratings are summed as exact decimals and the
    sum divided once, so the mean does not depend on the order rows are added in.
    The ratings side is joined first: it is the smallest of the three inputs.
    """
    rated = ratings_df.select("titleId", "averageRating", "numVotes").join(
        titles_df.select("titleId", "startYear"), "titleId", "inner")
    joined = rated.join(genres_df.select("titleId", "genres"), "titleId", "inner")
    agg = joined.groupBy("startYear", "genres").agg(
        F.sum(F.col("averageRating").cast("decimal(20,4)")).alias("_sum"),
        F.count("averageRating").alias("_n"),
        F.sum("numVotes").cast("bigint").alias("numVotes"),
        F.count(F.lit(1)).alias("numTitles"),
    )
    return agg.select(
        F.col("startYear").cast("int").alias("startYear"),
        "genres",
        F.try_divide(F.col("_sum").cast("double"), F.col("_n")).alias("averageRating"),
        "numVotes",
        F.col("numTitles").cast("bigint").alias("numTitles"),
    )
