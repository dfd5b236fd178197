"""Learned models over the catalogue, with Spark ML.

Each genre, type and bucket has a feature of its own, by a vocabulary that training counts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.columns import trim_blank
from filmlake.storage.fs import work_root
from filmlake.storage.scratch import store


def rating_labels(title_basics: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Titles whose non-NULL rating rows exist and all agree: (tconst, label)."""
    r = (title_ratings.select(trim_blank("tconst").alias("tconst"), "averageRating")
         .where(F.col("tconst").isNotNull() & F.col("averageRating").isNotNull())
         .groupBy("tconst").agg(F.min("averageRating").alias("lo"), F.max("averageRating").alias("hi"))
         .where(F.col("lo") == F.col("hi")).select("tconst", F.col("lo").alias("label")))
    return title_basics.select("tconst").join(r, "tconst", "inner")


def title_features(title_basics: DataFrame) -> DataFrame:
    """Numeric and categorical features from the title columns alone."""
    year = F.col("startYear").cast("double")
    runtime = F.col("runtimeMinutes").cast("double")
    runtime_bucket = F.when(runtime.isNull(), F.lit("none")).otherwise(
        F.least(F.floor(runtime / 30), F.lit(8)).cast("string"))
    tokens = F.concat(
        F.array(F.concat(F.lit("type="), F.coalesce(trim_blank("titleType"), F.lit("?"))),
                F.concat(F.lit("runtime="), runtime_bucket),
                F.concat(F.lit("decade="), F.coalesce((F.floor(year / 10) * 10).cast("string"), F.lit("?"))),
                F.concat(F.lit("adult="), F.coalesce(F.col("isAdult").cast("string"), F.lit("?")))),
        F.transform(F.coalesce(F.split(F.lower(trim_blank("genres")), ",", -1), F.array()),
                    lambda g: F.concat(F.lit("genre="), g)))
    return title_basics.select(
        "tconst",
        F.coalesce(year, F.lit(-1.0)).alias("f_year"),
        year.isNull().cast("double").alias("f_year_missing"),
        F.coalesce(F.log1p(F.greatest(runtime, F.lit(0.0))), F.lit(-1.0)).alias("f_runtime"),
        runtime.isNull().cast("double").alias("f_runtime_missing"),
        F.coalesce(F.col("isAdult").cast("double"), F.lit(-1.0)).alias("f_adult"),
        tokens.alias("f_tokens"))


def rating_model_pipeline(reg: float = 0.1) -> Pipeline:
    """Ridge regression on indicator tokens plus the raw numbers.

    Indicators (type, runtime bucket, decade, adult flag, each genre) let a linear
    model follow effects that are not straight lines, such as runtime; the ridge
    penalty keeps rare tokens from being fitted to noise. Training is deterministic.
    """
    known = CountVectorizer(inputCol="f_tokens", outputCol="f_known", binary=True)
    assemble = VectorAssembler(
        inputCols=["f_year", "f_year_missing", "f_runtime", "f_runtime_missing", "f_adult", "f_known"],
        outputCol="features")
    ridge = LinearRegression(featuresCol="features", labelCol="label", predictionCol="raw_prediction",
                             regParam=reg, elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[known, assemble, ridge])


def is_held_out(tconst: str = "tconst"):
    """Titles whose id ends in the digit 0 are held out from training."""
    return F.col(tconst).endswith("0")


def predict_ratings(title_basics: DataFrame, title_ratings: DataFrame, reg: float = 0.1) -> DataFrame:
    """Fit on training titles only and score the held-out ones: (tconst, actual, predicted)."""
    data = title_features(title_basics).join(rating_labels(title_basics, title_ratings), "tconst")
    train = data.where(~is_held_out())
    test = data.where(is_held_out())
    scored = rating_model_pipeline(reg).fit(train).transform(test)
    return scored.select("tconst", F.col("label").alias("actual"), _as_rating("raw_prediction").alias("predicted"))


def _as_rating(c: str) -> Column:
    """A prediction, moved into the range of ratings."""
    return F.least(F.greatest(F.col(c), F.lit(1.0)), F.lit(10.0))


def first_ratings(title_basics: DataFrame, rating_archive: DataFrame) -> DataFrame:
    """The first rating that the monthly dumps hold of each title: (tconst, month, label)."""
    first = (rating_archive.where(F.col("averageRating").isNotNull()).groupBy("tconst")
             .agg(F.min(F.struct("dump_date", "averageRating")).alias("r"))
             .select("tconst", F.col("r.dump_date").alias("month"), F.col("r.averageRating").alias("label")))
    return title_basics.select("tconst").join(first, "tconst")


def rating_drift(title_basics: DataFrame, rating_archive: DataFrame, reg: float = 0.1) -> DataFrame:
    """How well a rating model fitted once, on the earliest dump, predicts titles first rated later.

    One row per month with held-out titles: how many, the model's root mean squared error, and that
    of always predicting the training titles' mean. A growing error says that it is time to refit.
    Titles of the earliest month with an id that ends in 0 are held out too, for comparison.
    """
    in_training = ((F.col("month") == rating_archive.select(F.min("dump_date")).scalar()) & ~is_held_out())
    data = store(title_features(title_basics).join(first_ratings(title_basics, rating_archive), "tconst")
                 .withColumn("in_training", in_training), "first-ratings").df
    train, held_out = data.where("in_training"), data.where("not in_training")
    error = lambda guess: F.sqrt(F.avg((guess - F.col("label")) ** 2))
    return (rating_model_pipeline(reg).fit(train).transform(held_out)
            .withColumn("mean_label", train.select(F.avg("label")).scalar()).groupBy("month")
            .agg(F.count(F.lit(1)).alias("titles"), error(_as_rating("raw_prediction")).alias("rmse"),
                 error(F.col("mean_label")).alias("baseline_rmse")))


def held_out_error(title_basics: DataFrame, title_ratings: DataFrame,
                   predictions: DataFrame) -> DataFrame:
    """RMSE of the predictions beside that of predicting the training labels' mean."""
    data = rating_labels(title_basics, title_ratings)
    train_mean = data.where(~is_held_out()).select(F.avg("label")).scalar()
    p = predictions.select("actual", "predicted", train_mean.alias("_b"))
    return p.agg(F.sqrt(F.avg((F.col("predicted") - F.col("actual")) ** 2)).alias("rmse"),
                 F.sqrt(F.avg((F.col("_b") - F.col("actual")) ** 2)).alias("baseline_rmse"),
                 F.count(F.lit(1)).alias("titles"))


def artist_genre_mix(title_principals: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Per credited person: the share of each genre among their titles' genre pieces.

    Counts are combined per (person, genre) before they are gathered, so a person on half of
    all titles still yields one entry per genre. People whose titles have no genre have
    0 pieces, no main genre and a mix of zeros. Ties for the main genre go to the last by name.
    """
    credits = title_principals.where(F.col("nconst").isNotNull()).select("tconst", "nconst").distinct()
    genres = (title_basics.select("tconst", F.explode(F.split(F.lower(trim_blank("genres")), ",", -1))
                                  .alias("g")).where(F.col("g") != ""))
    names = F.array(*[F.lit(r.g) for r in genres.select("g").distinct().orderBy("g").collect()] or [F.lit("")])
    per = (credits.join(genres, "tconst", "left").groupBy("nconst", "g")
           .agg(F.count(F.lit(1)).alias("n")))
    known = F.when(F.col("g").isNotNull(), F.struct("g", "n"))
    person = per.groupBy("nconst").agg(
        F.map_from_entries(F.collect_list(known)).alias("m"),
        F.coalesce(F.sum(F.when(F.col("g").isNotNull(), F.col("n"))), F.lit(0)).alias("pieces"),
        F.max(F.when(F.col("g").isNotNull(), F.struct("n", "g")))["g"].alias("main_genre"))
    mix = F.transform(names, lambda g: F.coalesce(F.element_at("m", g), F.lit(0)).cast("double")
                      / F.greatest("pieces", F.lit(1)))
    return person.select("nconst", "pieces", "main_genre", array_to_vector(mix).alias("features"))


def cluster_artists(title_principals: DataFrame, title_basics: DataFrame, k: int = 8,
                    seed: int = 7) -> DataFrame:
    """K-means clusters of people by genre mix: (nconst, cluster, genre_pieces, main_genre).

    The mix vectors are checkpointed once to the shared checkpoint folder: every
    k-means pass and the final assignment read them instead of redoing the joins.
    """
    work_root(title_principals.sparkSession)
    mix = artist_genre_mix(title_principals, title_basics).checkpoint(eager=True)
    model = KMeans(k=int(k), seed=seed, featuresCol="features", predictionCol="cluster",
                   maxIter=20, initSteps=2, tol=1e-4).fit(mix)
    return model.transform(mix).select("nconst", F.col("cluster").cast("int"),
                                       F.col("pieces").cast("bigint").alias("genre_pieces"),
                                       "main_genre")
