"""Intermediate tables in the session's shared folder.

Writing a step's result and reading it back cuts the lineage, so a lost executor costs at
most the step in progress, and lets later joins size and split what they read.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from filmlake.storage.fs import fresh_dir, remove_tree

#: Rows that an even task has within :func:`in_small_tasks`.
ROWS_EACH = 1_000_000


@dataclass(frozen=True)
class Stored:
    """A table written for a later step, and the folder that holds it."""

    df: DataFrame
    path: str

    def drop(self) -> None:
        """Delete the files of this table; nothing may read it afterwards."""
        remove_tree(self.df.sparkSession, self.path.removesuffix("/table"))


_open: list[list[Stored]] = []  # tables stored within each open `leaving_only`


@contextmanager
def leaving_only(kept: list[Stored]) -> Iterator[None]:
    """Delete, at the end of this block, the tables stored within it that are not put into ``kept``.

    For steps whose result has been written by then, so that nothing reads the others again. If the
    block fails, they stay for a look at what went wrong.
    """
    _open.append([])
    try:
        yield
        paths = {k.path for k in kept}
        for table in _open[-1]:
            if table.path not in paths:
                table.drop()
    finally:
        _open.pop()


def store(df: DataFrame, label: str) -> Stored:
    """Write ``df`` as Parquet into a new folder of the shared work folder and reread it."""
    spark = df.sparkSession
    path = fresh_dir(spark, label) + "/table"
    df.write.parquet(path)
    stored = Stored(spark.read.schema(df.schema).parquet(path), path)
    if _open:
        _open[-1].append(stored)
    return stored


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query as it ends, within this block.

    Otherwise they stay until the driver happens to collect its garbage, and the rounds of a loop
    fill the disks. For blocks that store what they read again.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def in_small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Keep every task small within this block, for steps over about ``rows`` rows.

    Ids compress to a few bytes each, so a task of the usual size holds tens of millions of rows, and
    its sorts and hash tables take memory to match. Here tasks have a million at most or so, however large
    the tables are, and joins split keys that have more. This goes for what runs within the block, so store its result there.
    """
    settings = {"spark.sql.shuffle.partitions": max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                                                    -(-rows // ROWS_EACH)),
                "spark.sql.files.maxPartitionBytes": "16m",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
