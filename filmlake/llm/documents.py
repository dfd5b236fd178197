"""Reading documents, and rules on their text that several operators share.

White space means the six ASCII characters space, tab, line feed, vertical tab, form feed
and carriage return; letters are lower-cased for A to Z only. Python's ``bytes.split``,
``bytes.strip`` and ``bytes.lower`` follow exactly these rules on UTF-8.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.storage.scratch import store

#: A word: a run of characters other than white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def small_batches(df: DataFrame, rows: int = 500) -> None:
    """Let Python tasks of the session get at most ``rows`` rows at a time.

    Spark's default of 10,000 rows suits numbers; as many whole texts, and what is made of
    them, would fill a worker's memory. A smaller setting stays.
    """
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= rows:
        conf.set(name, str(rows))


def text_bytes(text: str | Column = "text") -> Column:
    """A text as UTF-8 bytes; a null counts as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")).cast("binary")


def remainder_is(doc_id: str, divisor: int, remainder: int) -> Column:
    """Whether the CRC-32 of an id's text leaves ``remainder``; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % divisor == remainder, F.lit(False))


def number_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` stored with a number for each row, and the name of that column.

    Spark numbers rows by how it splits the files, which changes with the number of cores. Only
    stored numbers are the same for everything that reads them later.
    """
    row = free_name(docs, "row")
    return store(docs.withColumn(row, F.monotonically_increasing_id()), "numbered").df, row


def own_columns(df: DataFrame) -> list[Column]:
    """All columns of ``df``, to select by; names may hold dots."""
    return [F.col(f"`{c.replace('`', '``')}`") for c in df.columns]


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted
