"""Jobs over raw landed feed lines: parsing, quarantine, inference and file reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmlake.plans.landing import QUARANTINE_TABLE, landed_table, load_feed_lines
from filmlake.sources import lines as ln
from filmlake.sources.feeds import read_landed
from filmlake.storage.fs import fresh_dir

FEEDS = tuple(ln.FEED_COLUMNS)


def _classified(spark: SparkSession, base: str, feed: str, quoted: bool = False) -> DataFrame:
    return ln.classify(read_landed(spark, base, "feed_lines"), feed, quoted)


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def parse_name_feed(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed people records from the landed lines, typed by the declared schema."""
    return ln.parsed_records(_classified(spark, base, "name.basics"), "name.basics")


def parse_title_feed(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed title records from the landed lines, typed by the declared schema."""
    return ln.parsed_records(_classified(spark, base, "title.basics"), "title.basics")


def parse_rating_feed(spark: SparkSession, base: str) -> DataFrame:
    """Well-formed rating records from the landed lines, typed by the declared schema."""
    return ln.parsed_records(_classified(spark, base, "title.ratings"), "title.ratings")


def parse_name_feed_quoted(spark: SparkSession, base: str) -> DataFrame:
    """People records read with double quotes enclosing fields (tabs inside quotes belong to the value)."""
    return ln.parsed_records(_classified(spark, base, "name.basics", quoted=True), "name.basics")


def quarantine_feed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every malformed data line of the three feeds, raw, with the reason it was set aside.

    The lines are landed: each feed's parsed table and the quarantine are committed
    side by side, and the committed quarantine is returned.
    """
    dest = fresh_dir(spark, "landing")
    load_feed_lines(read_landed(spark, base, "feed_lines"), dest)
    return landed_table(spark, dest, QUARANTINE_TABLE)


def feed_file_report(spark: SparkSession, base: str) -> DataFrame:
    """Per landed file: lines, blank, parsed and quarantined counts, and whether its header is the declared one."""
    return _union([ln.file_report(_classified(spark, base, f), f) for f in FEEDS])


def infer_feed_schema(spark: SparkSession, base: str) -> DataFrame:
    """The column types each feed's data implies, showing where stray tokens break typed loading."""
    src = read_landed(spark, base, "feed_lines")
    return _union([ln.infer_types(src, f) for f in FEEDS])


def preview_title_feed(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    """First n well-formed title records by file and line: each task keeps its own n."""
    return parse_title_feed(spark, base).orderBy("file_name", "line_no").limit(int(n))
