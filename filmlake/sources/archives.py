"""Zip archives of landed files, expanded into one row per member without extracting.

An archive's directory at its end says where each member lies. Tasks first read the
directories, then the members are dealt over all tasks, and each task opens only its own
ones and reads them piece by piece. Neither archives nor members need to fit in memory.

Arrow opens the archives, as Spark has no reader that starts in the middle of a file. In a
store that Arrow doesn't know, ``binaryFile`` loads each archive whole into one row instead
(up to 2 GB, which must fit in a task).
"""

from __future__ import annotations

import hashlib
import io
import logging
import zipfile
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.session import working_partitions

MEMBER_SCHEMA = "archive STRING, member STRING, size BIGINT, md5 STRING, lines BIGINT"
_log = logging.getLogger(__name__)
_PIECE = 1 << 20  # bytes of a member read at a time
_ROWS = 1000  # rows returned at a time


def arrow_fs(path: str) -> tuple[pafs.FileSystem, str]:
    """Arrow file system and path for a Hadoop-style path (``file:/x``, ``hdfs://``, ``s3a://``)."""
    if path.startswith("file:") or "://" not in path:
        return pafs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def _name(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _describe(archive: str, zf: zipfile.ZipFile, members: Iterable[zipfile.ZipInfo]) -> Iterator[pd.DataFrame]:
    def row(info: zipfile.ZipInfo) -> tuple:
        size, breaks, md5 = 0, 0, hashlib.md5()
        with zf.open(info) as member:
            while piece := member.read(_PIECE):
                size += len(piece)
                breaks += piece.count(b"\n")
                md5.update(piece)
        return archive, info.filename, size, md5.hexdigest(), breaks + 1 if size else 0

    rows = map(row, members)
    while some := list(islice(rows, _ROWS)):
        yield pd.DataFrame(some, columns=["archive", "member", "size", "md5", "lines"])


def _whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for path, content in chain.from_iterable(zip(b["path"], b["content"]) for b in batches):
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            yield from _describe(_name(path), zf, (i for i in zf.infolist() if not i.is_dir()))


def _list(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for path in chain.from_iterable(b["path"] for b in batches):
        store, at = arrow_fs(path)
        with store.open_input_file(at) as file, zipfile.ZipFile(file) as zf:
            places = [i for i, info in enumerate(zf.infolist()) if not info.is_dir()]
        for k in range(0, len(places), _ROWS):
            yield pd.DataFrame({"path": path, "place": places[k:k + _ROWS]})


def _open(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = chain.from_iterable(zip(b["path"], b["place"]) for b in batches)
    for path, own in groupby(rows, lambda r: r[0]):
        store, at = arrow_fs(path)
        with store.open_input_file(at) as file, zipfile.ZipFile(file) as zf:
            members = zf.infolist()
            yield from _describe(_name(path), zf, (members[place] for _, place in own))


def read_zip_members(spark: SparkSession, path_glob: str) -> DataFrame:
    """One row per member: archive name, member name, size, MD5 hex and line count."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path_glob)
    first = files.select("path").first()
    try:
        if first:
            arrow_fs(first.path)
    except (OSError, ValueError, NotImplementedError) as unknown:
        _log.warning("Arrow can't reach this store, so archives are read whole: %s", unknown)
        return files.select("path", "content").mapInPandas(_whole, MEMBER_SCHEMA)
    members = files.select("path").mapInPandas(_list, "path STRING, place BIGINT")
    return (members.repartition(working_partitions(spark)).sortWithinPartitions("path", "place")
            .mapInPandas(_open, MEMBER_SCHEMA))
