"""Small file-system helpers over Hadoop's ``FileSystem``.

Going through Hadoop (not ``os``) means every path may be any URI the cluster can
reach (``hdfs://``, ``s3a://``, ``file://``, a plain path), and listing happens on
the driver without reading data files.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system, so that one folder always has one name."""
    fs, p = _fs_and_path(spark, path)
    return fs.makeQualified(p).toString()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the immediate sub-directories of ``path`` (empty if it is missing)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing any file already there."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def write_json(spark: SparkSession, path: str, obj) -> None:
    write_text(spark, path, json.dumps(obj, sort_keys=True))


def read_json(spark: SparkSession, path: str):
    text = read_text(spark, path)
    return None if text is None else json.loads(text)


def join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes on its own behalf.

    Taken from the session's checkpoint directory, which on a cluster names a folder
    every executor can reach. Only a local session without one gets a fresh folder
    of its own, registered as the checkpoint directory for the rest of the session.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
            import tempfile
            base = tempfile.mkdtemp(prefix="filmlake-")
        sc.setCheckpointDir(base)
        base = sc.getCheckpointDir() or base
    return base


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under :func:`work_root`, one per call."""
    path = join(work_root(spark), f"filmlake-{label}-{uuid.uuid4().hex[:12]}")
    mkdirs(spark, path)
    return path
