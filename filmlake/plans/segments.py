"""Yearly rating trends by segment: by artist, and by any mix of title type, genre and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.columns import trim_blank
from filmlake.plans import catalogue as cat


def _figures(titles: Column) -> list[Column]:
    """The published figures of a segment, from the sums over its titles."""
    return [F.try_divide(F.sum("rating_sum").cast("double"), F.sum("rating_count")).alias("averageRating"),
            F.sum("votes").cast("bigint").alias("numVotes"), titles.cast("bigint").alias("numTitles")]


def artist_year_ratings(title_basics: DataFrame, title_ratings: DataFrame, title_principals: DataFrame) -> DataFrame:
    """Mean rating, votes and rated titles per start year and credited artist.

    A title's repeated rating rows all count in the mean and the votes; its repeated credits don't.
    Ratings are summed per title first, so credits meet one row per title.
    """
    per_title = cat.ratings(title_ratings).groupBy("titleId").agg(
        F.sum(F.col("averageRating").cast("decimal(20,4)")).alias("rating_sum"),
        F.count("averageRating").alias("rating_count"), F.sum("numVotes").alias("votes"))
    rated = per_title.join(title_basics.select(F.col("tconst").alias("titleId"), F.col("startYear").cast("int").alias("startYear")),
                           "titleId")
    credits = title_principals.select(F.col("tconst").alias("titleId"), F.col("nconst").alias("artistId"))
    return (credits.join(rated, "titleId").distinct().groupBy("startYear", "artistId")
            .agg(*_figures(F.count(F.lit(1)))))


def segment_trends(title_basics: DataFrame, title_ratings: DataFrame, title_akas: DataFrame) -> DataFrame:
    """Rated titles, mean rating and votes per start year, title type, genre and release region.

    NULL in one of the last three means all of them, so every subtotal is a row of its own. A title
    counts once in each segment it fits, with its rating row of most votes. Only genres and regions,
    of which a title has several, are repeated per title; subtotals over types add up those sums.
    """
    rating = (cat.ratings(title_ratings).where(F.col("titleId").isNotNull()).groupBy("titleId")
              .agg(F.max(F.struct("numVotes", "averageRating")).alias("r")))
    genres = F.filter(F.split(trim_blank("genres"), ",", -1), lambda g: g != "")
    titles = title_basics.select(F.col("tconst").alias("titleId"), F.col("startYear").cast("int").alias("startYear"),
                                 "titleType", F.array_distinct(genres).alias("genres"))
    regions = (title_akas.select("titleId", F.upper(trim_blank("region")).alias("region"))
               .groupBy("titleId").agg(F.collect_set("region").alias("regions")))
    every = F.array(F.lit(None).cast("string"))
    with_all = lambda values: F.concat(every, F.coalesce(values, F.array().cast("array<string>")))
    rated = titles.join(rating, "titleId").join(regions, "titleId", "left").select(
        "startYear", "titleType", F.explode(with_all("genres")).alias("genre"), "regions",
        F.col("r.averageRating").cast("decimal(20,4)").alias("rating"), F.col("r.numVotes").alias("votes"))
    cells = (rated.withColumn("region", F.explode(with_all("regions")))
             .groupBy("startYear", "titleType", "genre", "region")
             .agg(F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_count"),
                  F.sum("votes").alias("votes"), F.count(F.lit(1)).alias("titles")))
    types = F.array_distinct(F.array(F.lit(None).cast("string"), F.col("titleType")))
    return (cells.withColumn("titleType", F.explode(types)).groupBy("startYear", "titleType", "genre", "region")
            .agg(*_figures(F.sum("titles")))
            .select("startYear", "titleType", "genre", "region", "numTitles", "averageRating", "numVotes"))
