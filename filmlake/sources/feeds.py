"""Landed feeds: declared schemas and readers.

Feeds arrive as tab-separated text (gzipped, header line, ``\\N`` for NULL) or as
Parquet tables already landed by an earlier job. Either way the reader returns a
DataFrame with the declared schema, so typed loads never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Declared schemas of the landed feeds, by table name.
FEED_SCHEMAS: dict[str, str] = {
    "name_basics": "nconst STRING, primaryName STRING, birthYear INT, deathYear INT, "
                   "primaryProfession STRING, knownForTitles STRING",
    "title_basics": "tconst STRING, titleType STRING, primaryTitle STRING, originalTitle STRING, "
                    "isAdult INT, startYear INT, endYear INT, runtimeMinutes INT, genres STRING",
    "title_ratings": "tconst STRING, averageRating DOUBLE, numVotes INT",
    "title_principals": "tconst STRING, ordering INT, nconst STRING, category STRING, "
                        "job STRING, characters STRING",
    "title_crew": "tconst STRING, directors STRING, writers STRING",
    "title_episode": "tconst STRING, parentTconst STRING, seasonNumber INT, episodeNumber INT",
    "title_akas": "titleId STRING, ordering INT, title STRING, region STRING, language STRING, "
                  "types STRING, isOriginalTitle INT",
    "feed_lines": "line_id BIGINT, feed STRING, file_name STRING, line_no BIGINT, line STRING",
    "rating_changes": "tconst STRING, averageRating DOUBLE, numVotes INT, dump_date DATE, "
                      "landed_at TIMESTAMP",
}

LANDED_TABLES = ("name_basics", "title_basics", "title_ratings", "title_principals",
                 "title_crew", "title_episode", "feed_lines", "rating_changes")


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(FEED_SCHEMAS[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a landed Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_tsv(spark: SparkSession, path: str, schema: StructType | str | None = None, *,
             quoted: bool = False, infer: bool = False,
             corrupt_column: str | None = None, partitions: int | None = None) -> DataFrame:
    """Read tab-separated feed files (any Hadoop path or glob, gzip or plain).

    Fields are trimmed before NULL matching, so a padded ``\\N`` and an empty field
    both read as NULL. Quotes are ordinary characters unless ``quoted``. With
    ``corrupt_column`` the schema gains a string column holding each malformed line
    (and NULL for good ones). The lines are then read as text and parsed by an expression:
    nothing is cached, any columns may be asked for, and a limit stops the read early.

    Gzip files do not split, so each file is one task: land many files, or pass a
    glob, for parallel reads. ``partitions`` spreads the parsed rows over that many
    partitions right after the read, so the steps that follow run in parallel even
    when one large gzip file arrives.
    """
    options = {"sep": "\t", "nullValue": "\\N", "ignoreLeadingWhiteSpace": "true",
               "ignoreTrailingWhiteSpace": "true", "quote": '"' if quoted else "", "mode": "PERMISSIVE"}
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if infer or st is None:
        df = spark.read.options(**options).csv(path, header=True, inferSchema=True)
    elif corrupt_column:
        df = _parsed_lines(spark.read.text(path), st, corrupt_column, options)
    else:
        df = spark.read.options(**options).schema(st).csv(path, header=True)
    if partitions:
        df = df.repartition(int(partitions))
    return df


def _parsed_lines(lines: DataFrame, schema: StructType, corrupt_column: str, options: dict) -> DataFrame:
    """Text lines as rows of ``schema``; blank lines and the header, which every file repeats, are left out."""
    header = lines.first()
    if header:
        lines = lines.where((F.col("value") != header.value) & F.col("value").rlike(r"[^\x00-\x20]"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                       for f in [*schema.fields, StructField(corrupt_column, StringType())])
    record = F.from_csv("value", fields, {**options, "columnNameOfCorruptRecord": corrupt_column})
    # Spark doesn't move filters below ``inline``, so every line is parsed once only.
    return lines.select(F.inline(F.array(record)))


def inferred_types(df: DataFrame) -> DataFrame:
    """The schema of ``df`` as rows (position, column, type)."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position INT, column STRING, type STRING")


def good_rows(df: DataFrame, corrupt_column: str) -> DataFrame:
    """Rows of a permissive read that parsed cleanly, without the corrupt column."""
    return df.where(F.col(corrupt_column).isNull()).drop(corrupt_column)


def preview_tsv(spark: SparkSession, path: str, schema: StructType | str, n: int = 100) -> DataFrame:
    """Up to ``n`` well-formed rows of a feed, whichever are read first. Malformed lines are skipped,
    and every task stops at its first ``n`` rows."""
    return good_rows(read_tsv(spark, path, schema, corrupt_column="_broken"), "_broken").limit(n)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON lines with types inferred from the data (whole numbers as BIGINT).

    Columns are the union of keys, in the alphabetical order inference gives them;
    a key missing from an object reads as NULL.
    """
    return spark.read.json(path)
