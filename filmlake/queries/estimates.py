"""Approximate summaries, samples and learned models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.columns import decade
from filmlake.operators.sampling import keyed_sample
from filmlake.operators.sketches import heavy_hitters
from filmlake.plans import catalogue as cat
from filmlake.plans import models
from filmlake.sources.feeds import read_landed
from filmlake.storage import fs


def approx_rating_quantiles_by_genre(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Quartiles of ratings per genre from a Greenwald-Khanna summary (rank error 1/accuracy).

    Each task builds a fixed-size summary per genre; summaries merge in the shuffle.
    """
    tb = read_landed(spark, base, "title_basics")
    j = (cat.title_genres(tb).join(cat.ratings(read_landed(spark, base, "title_ratings")), "titleId")
         .where(F.col("averageRating").isNotNull()))
    q = F.percentile_approx("averageRating", [0.25, 0.5, 0.75], int(accuracy))
    agg = j.groupBy("genres").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("genres", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                      F.col("q")[2].alias("q75"))


def approx_heavy_hitter_credits(spark: SparkSession, base: str, support: float = 0.01) -> DataFrame:
    """People holding at least ``support`` of all credit rows, from one pass of mergeable sketches."""
    hh = heavy_hitters(read_landed(spark, base, "title_principals"), "nconst", support)
    return hh.select("nconst", F.col("count").alias("credits"))


def stratified_title_sample(spark: SparkSession, base: str, fraction: float = 0.01,
                            seed: int = 42) -> DataFrame:
    """A repeatable sample of titles: each kept with probability ``fraction`` from the seed and its id alone."""
    return keyed_sample(read_landed(spark, base, "title_basics"), "tconst", fraction, seed)


def predict_title_rating(spark: SparkSession, base: str, reg: float = 0.1) -> DataFrame:
    """Held-out predictions; the error report is committed beside them."""
    tb = read_landed(spark, base, "title_basics")
    tr = read_landed(spark, base, "title_ratings")
    out = fs.fresh_dir(spark, "rating-model")
    models.predict_ratings(tb, tr, reg).write.parquet(fs.join(out, "predictions"))
    preds = spark.read.parquet(fs.join(out, "predictions"))
    models.held_out_error(tb, tr, preds).write.json(fs.join(out, "error"))
    return preds


def rating_model_drift(spark: SparkSession, base: str, reg: float = 0.1) -> DataFrame:
    """Per monthly ratings dump, the error of a model fitted on the first one, to tell when to refit it."""
    return models.rating_drift(read_landed(spark, base, "title_basics"), read_landed(spark, base, "rating_archive"), reg)


def cluster_artists_by_genre(spark: SparkSession, base: str, k: int = 8, seed: int = 7) -> DataFrame:
    """K-means groups of people by the genre mix of their credited titles, for similar-artist browsing."""
    return models.cluster_artists(read_landed(spark, base, "title_principals"),
                                  read_landed(spark, base, "title_basics"), k, seed)


def genre_rating_spread(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Where opinion on a genre is most divided: the interquartile range of its ratings
    per decade, from mergeable quantile summaries (rank error 1/accuracy).

    Rows are (genre piece, rating row) pairs with a rating and a start year; one row
    per (decade, genre) with n, q25, q75 and iqr = q75 - q25.
    """
    tb = read_landed(spark, base, "title_basics").where(F.col("startYear").isNotNull())
    j = (cat.title_genres(tb).join(cat.ratings(read_landed(spark, base, "title_ratings")), "titleId")
         .join(cat.titles(tb).select("titleId", "startYear"), "titleId")
         .where(F.col("averageRating").isNotNull()))
    q = F.percentile_approx("averageRating", [0.25, 0.75], int(accuracy))
    agg = j.groupBy(decade("startYear").alias("decade"), "genres").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("decade", "genres", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q75"),
                      (F.col("q")[1] - F.col("q")[0]).alias("iqr"))
