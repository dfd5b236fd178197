"""The refresh job: landed feeds to versioned catalogue tables, gates first.

Every stored table is written as a new snapshot (:mod:`filmlake.storage.versions`),
so earlier versions stay readable and a stopped run leaves only unfinished,
invisible snapshots behind. Both gates run before the first write, so a refused
load writes nothing at all.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators.quality import (GateFailed, bad_year_report, enforce,
                                        join_completeness_report)
from filmlake.plans import catalogue as cat
from filmlake.storage import fs
from filmlake.storage.versions import Commit, read_snapshot, write_snapshot

# Stored table names, in the order a refresh commits them.
ARTIST_TABLES = ("artists_prmry_profession", "artists_knwnfor_titles", "artists")
TITLE_TABLES = ("titles", "titles_genres")
RATING_TABLES = ("title_ratings",)
SUMMARY_TABLES = ("top_5_movies_by_year", "titles_genres_ratings")
ALL_TABLES = ARTIST_TABLES + TITLE_TABLES + RATING_TABLES + SUMMARY_TABLES

# Partition column of each partitioned stored table.
PARTITIONS = {"artists": ("birthYear",), "titles": ("startYear",),
              "top_5_movies_by_year": ("startYear",), "titles_genres_ratings": ("startYear",),
              "current_top_movies": ("startYear",), "artists_ratings_by_year": ("startYear",),
              "segment_trends": ("startYear",)}

GATE_MODES = ("enforce", "report")
# Verdict column of the join-completeness report each rule reads: "count" compares
# distinct keys with distinct joined rows, "strict" forbids orphans and duplicates.
GATE_RULES = {"strict": "strict_pass", "count": "reference_pass"}


@dataclass(frozen=True)
class Feeds:
    """The three landed feeds a refresh reads."""
    name_basics: DataFrame
    title_basics: DataFrame
    title_ratings: DataFrame


def table_dir(dest: str, table: str) -> str:
    return fs.join(dest, table)


def write_table(df: DataFrame, dest: str, table: str) -> Commit:
    return write_snapshot(df, table_dir(dest, table), PARTITIONS.get(table, ()))


def write_tables(frames: dict[str, DataFrame], dest: str, parallel: int = 4) -> dict[str, Commit]:
    """Write independent tables as concurrent jobs; every table commits on its own."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(frames)))) as pool:
        futures = {name: pool.submit(write_table, df, dest, name) for name, df in frames.items()}
        return {name: f.result() for name, f in futures.items()}


def read_table(spark: SparkSession, dest: str, table: str, version: int | None = None) -> DataFrame:
    return read_snapshot(spark, table_dir(dest, table), version)


def check_bad_years(name_basics: DataFrame, limit: int = 20, gate: str = "enforce") -> dict:
    """Run the bad-year gate: both year columns may have at most ``limit`` values below 1000.

    Stops on failure unless ``gate == 'report'``. Returns the verdict by column.
    """
    report = bad_year_report(name_basics, limit=limit)
    rows = enforce(report, "passed", "bad-year gate") if gate == "enforce" else report.collect()
    return {r["column"]: r.asDict() for r in rows}


def check_join(ratings_df: DataFrame, titles_df: DataFrame, gate: str = "enforce",
               rule: str = "strict") -> dict:
    """Run the join-completeness gate; stop on failure unless ``gate == 'report'``."""
    if gate not in GATE_MODES or rule not in GATE_RULES:
        raise ValueError(f"gate must be one of {GATE_MODES}, rule one of {tuple(GATE_RULES)}")
    report = join_completeness_report(ratings_df, titles_df, "titleId").first().asDict()
    if gate == "enforce" and not report[GATE_RULES[rule]]:
        raise GateFailed(f"join-completeness gate failed ({rule} rule): {report}")
    return report


def load_artists(name_basics: DataFrame, dest: str, max_year: int | None = None,
                 limit: int = 20) -> list[Commit]:
    """Gate on years below 1000, then write the artist dimension and both bridges."""
    check_bad_years(name_basics, limit)
    done = write_tables({"artists_prmry_profession": cat.artist_professions(name_basics),
                         "artists_knwnfor_titles": cat.artist_known_for_titles(name_basics),
                         "artists": cat.artists(name_basics, max_year)}, dest)
    return list(done.values())


def load_titles(title_basics: DataFrame, dest: str) -> list[Commit]:
    done = write_tables({"titles": cat.titles(title_basics),
                         "titles_genres": cat.title_genres(title_basics)}, dest)
    return list(done.values())


def load_ratings(title_ratings: DataFrame, dest: str) -> list[Commit]:
    return [write_table(cat.ratings(title_ratings), dest, "title_ratings")]


def process_genre_summary(spark: SparkSession, dest: str) -> Commit:
    titles_df = read_table(spark, dest, "titles")
    ratings_df = read_table(spark, dest, "title_ratings")
    genres_df = read_table(spark, dest, "titles_genres")
    return write_table(cat.genre_year_ratings(titles_df, ratings_df, genres_df), dest,
                       "titles_genres_ratings")


def record_gate(spark: SparkSession, dest: str, gate_name: str, report: dict) -> None:
    """Keep the gate's verdict beside the tables it guarded."""
    fs.write_json(spark, fs.join(dest, "_gates", f"{gate_name}.json"), report)


def commits_frame(spark: SparkSession, commits: list[tuple[str, Commit]]) -> DataFrame:
    rows = [(name, c.version, c.rows) for name, c in commits]
    return spark.createDataFrame(rows, "table STRING, version BIGINT, rows BIGINT")


def write_all(spark: SparkSession, feeds: Feeds, dest: str, max_year: int | None = None,
              k: int = 5) -> list[tuple[str, Commit]]:
    """Write the eight tables from feeds that have passed the gates."""
    # Tables that do not read each other are written as concurrent Spark jobs; each
    # still commits on its own, and the summaries read the committed snapshots.
    loads = {
        "artists_prmry_profession": cat.artist_professions(feeds.name_basics),
        "artists_knwnfor_titles": cat.artist_known_for_titles(feeds.name_basics),
        "artists": cat.artists(feeds.name_basics, max_year),
        "titles": cat.titles(feeds.title_basics),
        "titles_genres": cat.title_genres(feeds.title_basics),
        "title_ratings": cat.ratings(feeds.title_ratings),
    }
    done = write_tables(loads, dest)
    titles_df = read_table(spark, dest, "titles")
    ratings_df = read_table(spark, dest, "title_ratings")
    genres_df = read_table(spark, dest, "titles_genres")
    done.update(write_tables({
        "top_5_movies_by_year": cat.top_movies_by_year(titles_df, ratings_df, k),
        "titles_genres_ratings": cat.genre_year_ratings(titles_df, ratings_df, genres_df),
    }, dest))
    return [(t, done[t]) for t in ALL_TABLES]


def refresh_all(spark: SparkSession, feeds: Feeds, dest: str, max_year: int | None = None,
                k: int = 5, limit: int = 20, gate: str = "enforce",
                rule: str = "strict") -> DataFrame:
    """Full refresh of all eight stored tables; returns (table, version, rows) per write.

    Both gates run on the incoming data before anything is written. With ``gate='report'``
    their verdicts are only recorded beside the tables. The top-k and genre tables are then
    built from the snapshots just committed, as a reader of the warehouse would see them.
    """
    join = check_join(cat.ratings(feeds.title_ratings), cat.titles(feeds.title_basics), gate, rule)
    years = check_bad_years(feeds.name_basics, limit, gate)
    record_gate(spark, dest, "join_completeness_gate", join)
    record_gate(spark, dest, "bad_year_gate", years)
    return commits_frame(spark, write_all(spark, feeds, dest, max_year, k))


def resume_refresh(spark: SparkSession, feeds: Feeds, dest: str, max_year: int | None = None,
                   k: int = 5, limit: int = 20, gate: str = "enforce",
                   rule: str = "strict") -> DataFrame:
    """Rerun a refresh into a destination where an earlier run stopped part-way.

    Nothing needs repairing first: an unfinished snapshot has no completion mark, so
    latest-version reads never return it, and new snapshots are numbered above it.
    Every table is rewritten from the same inputs, which leaves each one's latest
    committed version equal to a clean run; running it again changes contents of no
    table, only version numbers.
    """
    return refresh_all(spark, feeds, dest, max_year=max_year, k=k, limit=limit, gate=gate, rule=rule)
