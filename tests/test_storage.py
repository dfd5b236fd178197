"""Round trips through the versioned store and the Parquet exports."""

import os

import pytest
from pyspark.sql import functions as F

from filmlake.operators.setops import multiset_diff
from filmlake.storage import versions
from filmlake.storage.versions import (NoSuchVersionError, TableExistsError, committed_versions, expire_versions,
                                       read_parquet, read_snapshot, replace_partitions, version_history,
                                       version_path, write_parquet, write_snapshot)

SCHEMA = "titleId STRING, startYear INT, rating DOUBLE"


def test_versions_time_travel_and_unfinished(spark, tmp_out):
    path = os.path.join(tmp_out, "t")
    v0 = write_snapshot(spark.range(0, 5), path)
    v1 = write_snapshot(spark.range(5, 10), path)
    assert (v0.version, v1.version) == (0, 1)
    write_parquet(spark.range(100, 101), version_path(path, 2), mode="errorifexists")
    assert committed_versions(spark, path) == [0, 1]
    assert sorted(r.id for r in read_snapshot(spark, path).collect()) == list(range(5, 10))
    assert sorted(r.id for r in read_snapshot(spark, path, 0).collect()) == list(range(5))
    with pytest.raises(NoSuchVersionError):
        read_snapshot(spark, path, 2)
    hist = {r.version: (r.committed, r.rows) for r in version_history(spark, path).collect()}
    assert hist == {0: (True, 5), 1: (True, 5), 2: (False, None)}
    assert write_snapshot(spark.range(1), path).version == 3


def test_create_refuses_existing_table(spark, tmp_out):
    path = os.path.join(tmp_out, "c")
    write_snapshot(spark.range(3), path, create_only=True)
    with pytest.raises(TableExistsError):
        write_snapshot(spark.range(10), path, create_only=True)
    assert read_snapshot(spark, path).count() == 3
    assert committed_versions(spark, path) == [0]


def test_partitioned_snapshot_keeps_schema_null_and_empty(spark, tmp_out):
    rows = [("tt1", 2000, 1.0), ("tt2", None, None), ("tt3", 2001, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(tmp_out, "p")
    write_snapshot(df, path, ["startYear"])
    back = read_snapshot(spark, path)
    assert back.schema == df.schema
    assert sorted(back.collect(), key=lambda r: r.titleId) == sorted(df.collect(), key=lambda r: r.titleId)
    only_null = spark.createDataFrame([("tt9", None, None)], SCHEMA)
    write_snapshot(only_null, path, ["startYear"])
    assert read_snapshot(spark, path).schema == df.schema
    write_snapshot(df.where(F.lit(False)), path, ["startYear"])
    empty = read_snapshot(spark, path)
    assert empty.count() == 0 and empty.schema == df.schema


def test_overwrite_replaces_every_partition(spark, tmp_out):
    path = os.path.join(tmp_out, "e")
    old = spark.createDataFrame([("x", 1990, 1.0), ("y", 1991, 2.0)], SCHEMA)
    new = spark.createDataFrame([("a", 2000, 3.0), ("b", None, 4.0)], SCHEMA)
    write_parquet(old, path, ["startYear"])
    write_parquet(new, path, ["startYear"], mode="overwrite")
    back = read_parquet(spark, path, new.schema)
    assert back.columns == new.columns
    assert sorted(back.collect()) == sorted(new.collect())
    assert not any(d.startswith("startYear=199") for d in os.listdir(path))


def _files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(path) for f in names}


def test_replaced_partitions_leave_the_others_files_alone(spark, tmp_out):
    path = os.path.join(tmp_out, "r")
    rows = [("a", 1990, 1.0), ("b", 1991, 2.0), ("c", None, 3.0), ("d", 1992, None)]
    write_snapshot(spark.createDataFrame(rows, SCHEMA), path, ["startYear"])
    before = _files(path)
    new = [("x", 1991, 9.0), ("y", None, 8.0)]
    assert replace_partitions(spark.createDataFrame(new, SCHEMA), path, [1991, None, 1992]).rows == 3
    assert before.items() <= _files(path).items()
    after = sorted([rows[0], *new])
    assert sorted(map(tuple, read_snapshot(spark, path).collect())) == after
    assert read_snapshot(spark, path).schema == spark.createDataFrame([], SCHEMA).schema
    assert sorted(map(tuple, read_snapshot(spark, path, 0).collect())) == sorted(rows)
    replace_partitions(spark.createDataFrame([("z", 2000, 0.0)], SCHEMA), path, [2000, 1990])
    assert sorted(map(tuple, read_snapshot(spark, path).collect())) == sorted([*new, ("z", 2000, 0.0)])
    replace_partitions(spark.createDataFrame([], SCHEMA), path, [2000, 1991, None])
    assert read_snapshot(spark, path).count() == 0
    with pytest.raises(ValueError):
        replace_partitions(spark.createDataFrame([], SCHEMA), path, ["a/b"])


def test_expired_versions(spark, tmp_out):
    path = os.path.join(tmp_out, "x")
    for v in range(5):
        write_snapshot(spark.range(v), path)
    write_parquet(spark.range(9), version_path(path, 5))
    latest = read_snapshot(spark, path).collect()
    removed = [r.removed for r in expire_versions(spark, path, keep=2).orderBy("version").collect()]
    assert removed == [True, True, True, False, False, False]
    assert sorted(os.listdir(path)) == ["v3", "v4", "v5"] and read_snapshot(spark, path).collect() == latest
    assert not any(r.removed for r in expire_versions(spark, path, keep=2).collect())
    assert read_snapshot(spark, path, 3).count() == 3 and write_snapshot(spark.range(1), path).version == 6


def test_expiry_keeps_what_it_must(spark, tmp_out):
    path = os.path.join(tmp_out, "k")
    write_snapshot(spark.createDataFrame([("a", 1990, 1.0), ("b", 1991, 2.0)], SCHEMA), path, ["startYear"])
    for rating in (3.0, 4.0):
        replace_partitions(spark.createDataFrame([("c", 1991, rating)], SCHEMA), path, [1991])
    assert [r.removed for r in expire_versions(spark, path, keep=1).orderBy("version").collect()] == [False, True, False]
    assert read_snapshot(spark, path).count() == 2
    versions._written.clear()  # as in a later run
    write_snapshot(spark.range(1), path)
    assert not any(r.removed for r in expire_versions(spark, path, keep=1).collect())


def test_multiset_diff_counts_copies(spark):
    old = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", None), ("c", 2.0)], "k STRING, v DOUBLE")
    new = spark.createDataFrame([("a", 1.0), ("b", None), ("b", None), ("d", 3.0)], "k STRING, v DOUBLE")
    got = {(r.k, r.v, r.change, r.copies) for r in multiset_diff(old, new).collect()}
    assert got == {("a", 1.0, "removed", 1), ("b", None, "added", 1),
                   ("c", 2.0, "removed", 1), ("d", 3.0, "added", 1)}
