"""A refresh straight from landed, gzipped feed files into a named warehouse.

Every file of each feed is read once and its lines are classified. Good lines feed the
eight catalogue tables; malformed ones are kept in a quarantine table beside them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.plans import catalogue as cat
from filmlake.plans import pipeline as pl
from filmlake.sources import lines as ln
from filmlake.storage.scratch import Stored, store

QUARANTINE_TABLE = "quarantine"


def read_feed_files(spark: SparkSession, source: str) -> Stored:
    """The lines of all gzipped files below ``source``, numbered from 1 in each file.

    The last feed name in a file's path (such as ``name.basics``) says which feed it belongs
    to; other files are left out. Spark reads a gzipped file in one task and in order, so a
    line's number is its distance from the file's first line. Returns line_id, feed,
    file_name, line_no and line.
    """
    feeds = "|".join(f.replace(".", r"\.") for f in ln.FEED_COLUMNS)
    read = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.gz")
            .option("lineSep", "\n").text(source)
            .select(F.monotonically_increasing_id().alias("line_id"),
                    F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
            .withColumn("feed", F.regexp_extract("file_name", f".*({feeds})", 1)))
    landed = store(read, "landed-lines")
    first = landed.df.groupBy("file_name").agg(F.min("line_id").alias("first"))
    numbered = landed.df.where("feed <> ''").join(first, "file_name").select(
        "line_id", "feed", "file_name", (F.col("line_id") - F.col("first") + 1).alias("line_no"), "line")
    return Stored(numbered, landed.path)


def refresh_from_files(spark: SparkSession, source: str, warehouse: str, max_year: int | None = None,
                       limit: int = 20, k: int = 5, gate: str = "enforce") -> DataFrame:
    """Refresh all stored tables from the gzipped feed files in a folder.

    With ``gate='enforce'`` more than ``limit`` bad years, or ratings that don't join exactly
    one title each, stop the job before it writes to the warehouse; ``'report'`` only records
    both verdicts there. Returns (table, version, rows) for each table, the quarantine last.
    """
    lines = read_feed_files(spark, source)
    classified = {f: store(ln.classify(lines.df, f), "classified") for f in ln.FEED_COLUMNS}
    lines.drop()
    feeds = pl.Feeds(*[ln.parsed_records(classified[f].df, f).drop("file_name", "line_no")
                       for f in ("name.basics", "title.basics", "title.ratings")])
    join = pl.check_join(cat.ratings(feeds.title_ratings), cat.titles(feeds.title_basics), gate)
    years = pl.check_bad_years(feeds.name_basics, limit, gate)
    pl.record_gate(spark, warehouse, "join_completeness_gate", join)
    pl.record_gate(spark, warehouse, "bad_year_gate", years)
    commits = pl.write_all(spark, feeds, warehouse, max_year, k)
    bad = [ln.quarantined(c.df) for c in classified.values()]
    commits.append((QUARANTINE_TABLE, pl.write_table(bad[0].unionByName(bad[1]).unionByName(bad[2]),
                                                     warehouse, QUARANTINE_TABLE)))
    for c in classified.values():
        c.drop()
    return pl.commits_frame(spark, commits)
