"""Landing raw feed lines: typed tables for the good lines, a quarantine for the rest.

Each feed's lines are classified once and the classification is checkpointed, so
the parsed table and that feed's share of the quarantine are written from the same
pass; both are committed as versions beside each other.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from filmlake.sources import lines as ln
from filmlake.storage import fs
from filmlake.storage.versions import Commit, read_snapshot, write_snapshot

# Stored table of each feed's parsed records, and of the quarantined lines of all feeds.
PARSED_TABLES = {"name.basics": "parsed_name_basics", "title.basics": "parsed_title_basics",
                 "title.ratings": "parsed_title_ratings"}
QUARANTINE_TABLE = "feed_quarantine"


def load_feed_lines(lines: DataFrame, dest: str, quoted: bool = False) -> list[tuple[str, Commit]]:
    """Write every feed's parsed records and one quarantine of all malformed lines.

    Feeds are independent, so each is classified, checkpointed and written as its own
    concurrent job; the quarantine is written from the three checkpoints.
    """
    fs.work_root(lines.sparkSession)

    def land_feed(feed: str, table: str):
        classified = ln.classify(lines, feed, quoted).checkpoint(eager=True)
        commit = write_snapshot(ln.parsed_records(classified, feed), fs.join(dest, table))
        return (table, commit), ln.quarantined(classified)

    with ThreadPoolExecutor(max_workers=len(PARSED_TABLES)) as pool:
        landed = [f.result() for f in [pool.submit(land_feed, feed, table)
                                       for feed, table in PARSED_TABLES.items()]]
    bad = landed[0][1]
    for _, part in landed[1:]:
        bad = bad.unionByName(part)
    commits = [c for c, _ in landed]
    commits.append((QUARANTINE_TABLE, write_snapshot(bad, fs.join(dest, QUARANTINE_TABLE))))
    return commits


def landed_table(spark: SparkSession, dest: str, table: str) -> DataFrame:
    return read_snapshot(spark, fs.join(dest, table))
