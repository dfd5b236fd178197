"""Versioned tables as numbered Parquet snapshots.

Layout of a table at ``path``::

    path/v0/            Parquet files (and partition directories, if any)
    path/v0/_COMMITTED  JSON marker: schema, partition columns, row count
    path/v1/ ...

A snapshot is visible only once its ``_COMMITTED`` marker exists, which is written
after Spark's job commit has finished. A new snapshot is numbered above every
existing directory, finished or not, so a half-written snapshot from a stopped
run is never reused and never read. Older snapshots stay readable ("time travel").

The declared schema is saved in the marker and used on read: a partition column
comes back in its declared position and type, an all-NULL partition keeps its
type, and an empty table still has a schema. This assumes one writer per table.

A snapshot may also replace some partitions only. Its marker then names the partition
directories of earlier snapshots that still count, and their files are not written again.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmlake.storage import fs

MARKER = "_COMMITTED"
_VERSION_DIR = re.compile(r"^v(\d+)$")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Folders that this process wrote: the only ones that :func:`expire_versions` may delete.
_written: set[str] = set()


class TableExistsError(RuntimeError):
    """Raised when creating a table that already has a snapshot."""


class NoSuchVersionError(LookupError):
    """Raised when a requested snapshot is missing or was never completed."""


@dataclass(frozen=True)
class Commit:
    path: str
    version: int
    rows: int


def _version_dirs(spark: SparkSession, path: str) -> list[int]:
    out = []
    for name in fs.list_dirs(spark, path):
        m = _VERSION_DIR.match(name)
        if m:
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(path: str, version: int) -> str:
    return fs.join(path, f"v{int(version)}")


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    return [v for v in _version_dirs(spark, path)
            if fs.exists(spark, fs.join(version_path(path, v), MARKER))]


def next_version(spark: SparkSession, path: str) -> int:
    dirs = _version_dirs(spark, path)
    return (max(dirs) + 1) if dirs else 0


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  mode: str = "errorifexists", max_records_per_file: int = 5_000_000,
                  sort_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet at ``path``; an existing path is refused unless ``mode``
    says otherwise (``"overwrite"`` replaces every file and partition there).

    With partition columns, rows are first rebalanced on them. ``REBALANCE`` lets
    adaptive execution split a hot partition value (one year holding a third of the
    rows) into several tasks instead of sending it to one, and it avoids every task
    writing a small file for every value it happens to hold. With ``sort_by``, each file is
    sorted, so that a reader who looks for one value skips most row groups.
    """
    partition_by = list(partition_by)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode(mode).option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if not fs.exists(df.sparkSession, path):
        _written.add(fs.qualified(df.sparkSession, path))
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet directory; with a schema, restore declared column order and types."""
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def _commit(spark: SparkSession, path: str, version: int, schema: StructType, partition_by: Sequence[str],
            kept: dict[str, list[str]] | None = None) -> Commit:
    """Make a written snapshot visible."""
    info = {"version": version, "partition_by": list(partition_by), "schema": schema.jsonValue(), "kept": kept or {}}
    rows = _read(spark, path, info).count()
    fs.write_json(spark, fs.join(version_path(path, version), MARKER), info | {"rows": rows})
    return Commit(path=path, version=version, rows=rows)


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                   create_only: bool = False, sort_by: Sequence[str] = ()) -> Commit:
    """Write ``df`` as the next snapshot of the table at ``path`` and commit it.

    With ``create_only`` the write is refused when the table already has any
    snapshot directory; the table is left unchanged.
    """
    spark = df.sparkSession
    if create_only and _version_dirs(spark, path):
        raise TableExistsError(f"table already exists: {path}")
    version = next_version(spark, path)
    write_parquet(df, version_path(path, version), partition_by, mode="errorifexists", sort_by=sort_by)
    return _commit(spark, path, version, df.schema, partition_by)


def _partition_dir(column: str, value: int | str | None) -> str:
    text = _NULL_PARTITION if value is None else str(value)
    if not re.fullmatch(r"[\w.-]+", text, re.ASCII):
        raise ValueError(f"not supported as a partition to replace: {value!r}")
    return f"{column}={text}"


def replace_partitions(df: DataFrame, path: str, values: Sequence[int | str | None]) -> Commit:
    """Commit a snapshot in which ``df`` takes the place of the partitions with these values.

    ``df`` holds rows of those partitions only; one without rows is gone afterwards. All other
    partitions stay as the newest snapshot has them, in the same files. The table must have
    exactly one partition column.
    """
    spark = df.sparkSession
    info = _committed_info(spark, path)
    (column,) = info["partition_by"]
    replaced = {_partition_dir(column, v) for v in values}
    kept = {str(v): [d for d in dirs if d not in replaced] for v, dirs in _partitions(spark, path, info).items()}
    version, schema = next_version(spark, path), StructType.fromJson(info["schema"])
    write_parquet(df.select(*schema.names), version_path(path, version), [column], mode="errorifexists")
    return _commit(spark, path, version, schema, [column], {v: dirs for v, dirs in kept.items() if dirs})


def _partitions(spark: SparkSession, path: str, info: dict) -> dict[int, list[str]]:
    """The partition directories that a snapshot consists of, by the version whose files they hold."""
    own = [d for d in fs.list_dirs(spark, version_path(path, info["version"])) if "=" in d]
    return {int(v): dirs for v, dirs in info.get("kept", {}).items()} | {info["version"]: own}


def snapshot_info(spark: SparkSession, path: str, version: int) -> dict | None:
    return fs.read_json(spark, fs.join(version_path(path, version), MARKER))


def _committed_info(spark: SparkSession, path: str, version: int | None = None) -> dict:
    if version is None:
        committed = committed_versions(spark, path)
        if not committed:
            raise NoSuchVersionError(f"no committed version at {path}")
        version = committed[-1]
    info = snapshot_info(spark, path, version)
    if info is None:
        raise NoSuchVersionError(f"version {version} of {path} is missing or unfinished")
    return info


def _read(spark: SparkSession, path: str, info: dict) -> DataFrame:
    schema, own = StructType.fromJson(info["schema"]), version_path(path, info["version"])
    if not info.get("kept"):
        return read_parquet(spark, own, schema)
    parts = [spark.read.schema(schema).option("basePath", version_path(path, v))
             .parquet(*[fs.join(version_path(path, v), d) for d in dirs]).select(*schema.names)
             for v, dirs in sorted(_partitions(spark, path, info).items()) if dirs]
    return reduce(DataFrame.unionByName, parts)


def read_snapshot(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Read the newest committed snapshot, or snapshot ``version`` when given."""
    return _read(spark, path, _committed_info(spark, path, version))


def expire_versions(spark: SparkSession, path: str, keep: int = 2) -> DataFrame:
    """Delete old snapshots, but never the newest ``keep`` committed ones.

    Unfinished snapshots below the newest committed one go too; one above it may still be in the
    making. A snapshot stays while a kept one still counts on its files. Only folders that this
    process wrote are deleted: snapshots of earlier runs are left to whoever looks after the
    storage, and show ``removed`` as false. As the newest snapshot always stays, no number is ever
    used again. Returns (version, committed, rows, removed) for each snapshot that there was.
    """
    if keep < 1:
        raise ValueError("keep must be 1 or more")
    infos = {v: snapshot_info(spark, path, v) for v in _version_dirs(spark, path)}
    committed = [v for v, info in infos.items() if info]
    stay = set(committed[-keep:])
    stay |= {int(v) for s in stay for v in infos[s].get("kept", {})}
    newest, rows = max(committed, default=-1), []
    for version, info in infos.items():
        folder = fs.qualified(spark, version_path(path, version))
        gone = version < newest and version not in stay and folder in _written
        if gone:
            # Without its marker, a half-deleted snapshot is an unfinished one.
            fs.remove_tree(spark, fs.join(folder, MARKER))
            fs.remove_tree(spark, folder)
            _written.discard(folder)
        rows.append((version, info is not None, info and int(info["rows"]), gone))
    return spark.createDataFrame(rows, "version BIGINT, committed BOOLEAN, rows BIGINT, removed BOOLEAN")


def version_history(spark: SparkSession, path: str) -> DataFrame:
    """One row per snapshot directory: version, committed, rows (NULL if unfinished).

    Built from the markers alone, so listing never scans data files.
    """
    rows = []
    for v in _version_dirs(spark, path):
        info = snapshot_info(spark, path, v)
        rows.append((v, info is not None, None if info is None else int(info["rows"])))
    return spark.createDataFrame(rows, "version BIGINT, committed BOOLEAN, rows BIGINT")
