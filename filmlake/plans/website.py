"""Tables that the movie-trends website reads: one page per title, and the search index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.columns import split_list, trim_blank
from filmlake.functions.text import search_terms, search_terms_of
from filmlake.plans import catalogue as cat
from filmlake.storage.scratch import store
from filmlake.storage.versions import Commit, read_snapshot, write_snapshot

#: Partitions of the search index; a lookup reads one.
SHARDS = 64


def title_pages(title_basics: DataFrame, title_ratings: DataFrame, title_principals: DataFrame,
                name_basics: DataFrame) -> DataFrame:
    """One nested record per title: facts, genres in list order, rating, and people in billing order.

    A title with several rating rows takes the one with most votes, then the highest rating. A
    person with several names takes the first by code point; one without stays, nameless.
    Repeated rows of credits, ratings or people change nothing.
    """
    genres = F.coalesce(split_list(trim_blank("genres")), F.array().cast("array<string>"))
    facts = cat.titles(title_basics).select("titleId", "titleType", "primaryTitle", "startYear").join(
        title_basics.select(F.col("tconst").alias("titleId"), genres.alias("genres")), "titleId")
    rating = (cat.ratings(title_ratings).where(F.col("titleId").isNotNull()).groupBy("titleId")
              .agg(F.max(F.struct("numVotes", "averageRating")).alias("rating"))
              .select("titleId", "rating.averageRating", "rating.numVotes"))
    names = name_basics.select(F.col("nconst").alias("artistId"), trim_blank("primaryName").alias("name")).groupBy(
        "artistId").agg(F.min("name").alias("name"))
    credits = title_principals.select(F.col("tconst").alias("titleId"), "ordering", F.col("nconst").alias("artistId"),
                                      "category").distinct()
    # Credits are listed per title, which has few; the stock credit id is only a key of the join
    # with names, where adaptive execution splits it.
    billed = credits.join(names, "artistId", "left").groupBy("titleId").agg(F.array_sort(F.collect_list(
        F.struct("ordering", "artistId", "name", "category"))).alias("credits"))
    return facts.join(rating, "titleId", "left").join(billed, "titleId", "left").select(
        "titleId", "titleType", "primaryTitle", "startYear", "genres", "averageRating", "numVotes",
        F.coalesce("credits", F.array().cast(billed.schema["credits"].dataType)).alias("credits"))


def write_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per line and title to a new folder, and read the documents back."""
    pages.write.json(path, compression="gzip", ignoreNullFields=False)
    return pages.sparkSession.read.schema(pages.schema).json(path)


def search_index(title_basics: DataFrame, title_akas: DataFrame) -> DataFrame:
    """Every word of a title's names with the titles that it finds.

    One row per ``term`` and ``tconst``: ``in_primary`` (the primary title has the term), ``names``
    (different names of the title that have it, names with the same words counting once) and
    ``titles`` (how many titles it finds at all). Alternative names without a title are left out.
    """
    own = title_basics.select("tconst", F.explode(F.array(
        F.struct(F.col("primaryTitle").alias("name"), F.lit(True).alias("primary")),
        F.struct(F.col("originalTitle").alias("name"), F.lit(False).alias("primary")))).alias("n")).select("tconst", "n.*")
    others = (title_akas.select(F.col("titleId").alias("tconst"), F.col("title").alias("name"), F.lit(False).alias("primary"))
              .join(title_basics.select("tconst"), "tconst", "left_semi"))
    worded = (own.unionByName(others).where(F.col("name").isNotNull())
              .select("tconst", "primary", search_terms("name").alias("terms")))
    found = (worded.groupBy("tconst", "terms").agg(F.max("primary").alias("primary"))
             .select("tconst", "primary", F.explode(F.array_distinct("terms")).alias("term"))
             .groupBy("term", "tconst").agg(F.max("primary").alias("in_primary"), F.count(F.lit(1)).alias("names")))
    # Stored, as the count of titles reads it too: with plain tables on both sides, the join
    # splits a word that very many titles have.
    found = store(found, "found-terms").df
    return found.join(found.groupBy("term").agg(F.count(F.lit(1)).alias("titles")), "term")


def _shard(term: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(shards)).cast("int")


def write_search_index(index: DataFrame, path: str, shards: int = SHARDS) -> Commit:
    """Store a search index so that looking up a word reads little: words are spread over ``shards``
    partitions by a hash, and each file is sorted by word."""
    return write_snapshot(index.withColumn("shard", _shard(F.col("term"), shards)), path, ["shard"], sort_by=["term"])


def look_up(spark: SparkSession, path: str, text: str, shards: int = SHARDS) -> DataFrame:
    """Titles that have every word of ``text``, from a stored search index, with the number of those words
    that are in the primary title. Only the words' partitions are read, and of them only the row
    groups that can hold the words."""
    words = list(dict.fromkeys(search_terms_of(text)))
    of_word = lambda w: (F.col("shard") == _shard(F.lit(w), shards)) & (F.col("term") == w)
    wanted = F.lit(False)
    for w in words:
        wanted = wanted | of_word(w)
    return (read_snapshot(spark, path).where(wanted).groupBy("tconst")
            .agg(F.count(F.lit(1)).alias("_words"), F.count_if("in_primary").alias("in_primary"))
            .where(F.col("_words") == len(words)).drop("_words"))
