"""Jobs that write tables and read them back: exports and stored versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlake.operators.setops import multiset_diff
from filmlake.plans import catalogue as cat
from filmlake.plans import pipeline as pl
from filmlake.sources.feeds import read_landed
from filmlake.storage import fs
from filmlake.storage.versions import read_parquet, read_snapshot, write_parquet


def export_titles_parquet(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Replace a plain Parquet copy of the titles at ``path`` and read it back."""
    path = path or fs.join(fs.fresh_dir(spark, "export"), "titles")
    df = cat.titles(read_landed(spark, base, "title_basics"))
    write_parquet(df, path, mode="overwrite")
    return read_parquet(spark, path, df.schema)


def export_genre_year_partitioned(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Write the genre-by-year summary with one directory per start year, then read it whole.

    Static overwrite removes every partition written earlier at the path, years no
    longer present included; reading with the declared schema brings the NULL year
    back as NULL and keeps ``startYear`` first and typed.
    """
    path = path or fs.join(fs.fresh_dir(spark, "export"), "titles_genres_ratings")
    tb = read_landed(spark, base, "title_basics")
    df = cat.genre_year_ratings(cat.titles(tb), cat.ratings(read_landed(spark, base, "title_ratings")),
                                cat.title_genres(tb))
    write_parquet(df, path, partition_by=["startYear"], mode="overwrite")
    return read_parquet(spark, path, df.schema)


def read_partitioned_titles(spark: SparkSession, base: str) -> DataFrame:
    """Store the titles partitioned by start year, then read the latest version back."""
    dest = fs.fresh_dir(spark, "titles")
    pl.load_titles(read_landed(spark, base, "title_basics"), dest)
    return pl.read_table(spark, dest, "titles")


def version_diff(spark: SparkSession, path: str, old_version: int, new_version: int) -> DataFrame:
    """Rows added and removed between two versions of a stored table, as multisets."""
    return multiset_diff(read_snapshot(spark, path, old_version), read_snapshot(spark, path, new_version))
