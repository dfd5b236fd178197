"""Structured Streaming jobs over landed feeds.

Each job reads a folder that a lander fills with Parquet files, keeps its progress
in a checkpoint folder, and can be stopped and restarted at any point:

* sinks written with ``foreachBatch`` write one folder per micro-batch id and
  replace that folder when a batch is replayed after a failure, so every input row
  is reflected exactly once;
* the keyed upsert logs each batch's newest row per key; readers and compaction take an
  order-independent maximum over table and log, so replaying a batch changes nothing;
* the daily counter uses a watermark and Spark's own state store, emitting each
  day's counts once, when the day has closed. A heartbeat tells it the time when no
  changes arrive.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from filmlake.functions.columns import rating_is_valid
from filmlake.sources import lines as ln
from filmlake.sources.feeds import schema_of
from filmlake.storage import fs
from filmlake.storage.versions import committed_versions, read_snapshot, write_snapshot

SECONDS_PER_DAY = 86400


def read_landing(spark: SparkSession, path: str, schema: StructType | str,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files landed in ``path``, oldest first."""
    r = spark.readStream.schema(schema)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", int(files_per_batch))
    return r.parquet(path)


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _batch_dir(root: str, batch_id: int) -> str:
    return fs.join(root, f"batch={int(batch_id):012d}")


# ---------------------------------------------------------------- feed ingest

def start_feed_ingest(lines_stream: DataFrame, out_dir: str, checkpoint: str,
                      feed: str = "name.basics", available_now: bool = True) -> StreamingQuery:
    """Parse landed feed lines into ``out_dir/parsed`` and ``out_dir/quarantine``.

    Each line is classified on its own (header, blank, parsed or quarantined), so a
    micro-batch needs no state; both outputs of a batch are written to folders named
    by its id, replaced if the batch is replayed.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = ln.classify(batch, feed).persist()
        ln.parsed_records(classified, feed).write.mode("overwrite").parquet(
            _batch_dir(fs.join(out_dir, "parsed"), batch_id))
        ln.quarantined(classified).write.mode("overwrite").parquet(
            _batch_dir(fs.join(out_dir, "quarantine"), batch_id))
        classified.unpersist()

    w = lines_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(w, available_now)


def ingested(spark: SparkSession, out_dir: str, part: str = "parsed") -> DataFrame:
    """The parsed table (or the quarantine) accumulated by :func:`start_feed_ingest`.

    Batch folders are named like partitions (``batch=<id>``); the id is dropped.
    """
    return spark.read.parquet(fs.join(out_dir, part)).drop("batch")


# ------------------------------------------------------------ latest ratings

LATEST_COLUMNS = ("tconst", "averageRating", "numVotes", "dump_date")


def _newest(df: DataFrame) -> DataFrame:
    best = df.groupBy("tconst").agg(F.max(F.struct("dump_date", "landed_at", "numVotes",
                                                   "averageRating")).alias("b"))
    return best.select("tconst", "b.averageRating", "b.numVotes", "b.dump_date", "b.landed_at")


def start_latest_ratings(changes_stream: DataFrame, table_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep one row per title, the newest valid change, at ``table_path``.

    A micro-batch drops invalid rows and writes its newest row per title to a log, in a
    folder of its own that a replay replaces: what it costs depends on the batch, not on
    the table. :func:`latest_ratings` reads table and log together, and
    :func:`compact_latest_ratings` merges the log into the table now and then. Use one
    checkpoint folder for the whole life of a table.
    """
    def log_batch(batch: DataFrame, batch_id: int) -> None:
        _newest(batch.where(rating_is_valid("averageRating"))).write.mode("overwrite").parquet(
            _batch_dir(fs.join(table_path, "log"), batch_id))

    w = changes_stream.writeStream.foreachBatch(log_batch).option("checkpointLocation", checkpoint)
    return _run(w, available_now)


def _table_and_log(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest change of each title, from the compacted table and the batches logged since."""
    merged = fs.read_json(spark, fs.join(table_path, "compacted.json")) or {"through": -1}
    log = spark.read.schema(
        "tconst STRING, averageRating DOUBLE, numVotes INT, dump_date DATE, landed_at TIMESTAMP, batch BIGINT").parquet(
        fs.join(table_path, "log")).where(F.col("batch") > merged["through"]).drop("batch")
    base = fs.join(table_path, "table")
    return _newest(read_snapshot(spark, base).unionByName(log) if committed_versions(spark, base) else log)


def compact_latest_ratings(spark: SparkSession, table_path: str) -> None:
    """Merge the logged changes into the table, as a new version of it.

    The batches that it holds are noted afterwards; if a run stops in between, the next one
    merges them again, which changes nothing. May run beside the stream.
    """
    batches = [int(d.partition("=")[2]) for d in fs.list_dirs(spark, fs.join(table_path, "log"))]
    # The newest batch may still be in the making.
    through = max(batches, default=0) - 1
    write_snapshot(_table_and_log(spark, table_path), fs.join(table_path, "table"))
    fs.write_json(spark, fs.join(table_path, "compacted.json"), {"through": through})


def latest_ratings(spark: SparkSession, table_path: str) -> DataFrame:
    """Each title's newest valid change, as of the last finished batch."""
    return _table_and_log(spark, table_path).select(*LATEST_COLUMNS)


# -------------------------------------------------------- daily change counts

def closing_seconds(close_after_hours: int = 48):
    """Epoch second at which a dump day closes: its end plus ``close_after_hours``."""
    return (F.unix_date("dump_date").cast("bigint") + 1) * SECONDS_PER_DAY + int(close_after_hours) * 3600


def mark_late(changes: DataFrame, close_after_hours: int = 48) -> DataFrame:
    """Add ``_open_s``: seconds the row's day stays open after it lands (<= 0 is too late)."""
    return changes.withColumn("_open_s", closing_seconds(close_after_hours) - F.unix_seconds("landed_at"))


def start_daily_counts(changes_stream: DataFrame, out_dir: str, checkpoint: str,
                       close_after_hours: int = 48, available_now: bool = True) -> list[StreamingQuery]:
    """Count changed titles per dump day, emitting each day's result once, when it closes.

    Rows landing at or after their day's close are too late: they go to
    ``out_dir/dropped`` instead of being lost. The others feed a session window per
    (day, title) whose gap reaches exactly to the day's close; a second, chained
    aggregation counts those groups per day. With a watermark on arrival time both
    are final as soon as arrivals pass the close, and the day's row (titles, rows) is
    appended to ``out_dir/closed`` once. State is one small row per open (day, title)
    and per open day.

    Days close by the arrival time of later rows. Where none may come, land
    :func:`heartbeat` rows, which move the clock and count nowhere.
    """
    marked = mark_late(changes_stream, close_after_hours)
    # The watermark comes before anything else, so that it sees heartbeats too: Spark moves a
    # filter below it, unless the filter depends on the arrival time taken from above it.
    per_title = (mark_late(changes_stream.withWatermark("landed_at", "0 seconds"), close_after_hours)
                 .where(F.col("_open_s") > 0)
                 .groupBy("dump_date", "tconst",
                          F.session_window("landed_at", F.make_interval(secs=F.col("_open_s"))))
                 .agg(F.count(F.lit(1)).alias("rows")))
    per_day = (per_title.groupBy("dump_date", F.window(F.window_time("session_window"), "1 day"))
               .agg(F.count(F.lit(1)).alias("titles"), F.sum("rows").alias("rows"))
               .select("dump_date", F.col("titles").cast("bigint"), F.col("rows").cast("bigint")))
    dropped = marked.where((F.col("_open_s") <= 0) & F.col("tconst").isNotNull()).select("tconst", "dump_date", "landed_at")
    q1 = _run(per_day.writeStream.format("parquet").outputMode("append")
              .option("path", fs.join(out_dir, "closed"))
              .option("checkpointLocation", fs.join(checkpoint, "closed")), available_now)
    q2 = _run(dropped.writeStream.format("parquet").outputMode("append")
              .option("path", fs.join(out_dir, "dropped"))
              .option("checkpointLocation", fs.join(checkpoint, "dropped")), available_now)
    return [q1, q2]


def heartbeat(spark: SparkSession, at: datetime.datetime) -> DataFrame:
    """A row without a title that says that it is ``at`` by the lander's clock.

    Its day closed long ago. Without a day, Spark would filter it out before its time is seen.
    """
    return spark.createDataFrame([(None, None, None, datetime.date(1970, 1, 1), at)], schema_of("rating_changes"))


def daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per closed dump day: distinct titles and rows counted, and rows dropped as too late."""
    closed = spark.read.schema("dump_date DATE, titles BIGINT, rows BIGINT").parquet(
        fs.join(out_dir, "closed"))
    dropped = spark.read.schema("tconst STRING, dump_date DATE, landed_at TIMESTAMP").parquet(
        fs.join(out_dir, "dropped"))
    late = dropped.groupBy("dump_date").agg(F.count(F.lit(1)).alias("dropped"))
    j = closed.join(late, "dump_date", "full_outer")
    return j.select("dump_date", F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"),
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("dropped", F.lit(0)).cast("bigint").alias("dropped"))
