"""Line dedup: lines that many documents repeat stay in the newest document only.

A store of *runs* remembers the lines seen so far. A run is a table of line hashes, sorted
by hash, with the number of documents holding the line and the newest of them. Documents
arrive in batches, newest first. Each batch is anti-joined with the lines that the runs have
already found common, and adds the rest as a run of its own. When a level holds ``fanout``
runs, they are merged into one run of the next level, so there are never more than a few
runs to read. As a line counts as common only from a number of documents on, texts are cut
after the last batch has been added.
"""

from __future__ import annotations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.documents import free_name, own_columns, read_documents, small_batches, text_bytes
from filmlake.storage.scratch import Stored, store


def _characters(line: bytes) -> int:
    return len(line) if line.isascii() else len(line.decode("utf-8", "replace"))


def _key(line: bytes, least: int) -> bytes | None:
    """128-bit hash of a line's key, or None for a key under ``least`` characters."""
    key = line.strip()
    if len(key) < least or _characters(key) < least:
        return None
    return xxhash.xxh3_128_digest(key.lower())


def _line_keys(least: int):
    @F.pandas_udf("array<binary>")
    def keys(text: pd.Series) -> pd.Series:
        return pd.Series([list({k for line in t.split(b"\n") if (k := _key(line, least))}) for t in text],
                         dtype=object)
    return keys


def _cut(least: int):
    @F.pandas_udf("text binary, n_lines long, n_dropped long")
    def cut(text: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for t, gone in zip(text, drops):
            lines = t.split(b"\n")
            if gone is None or not len(gone):
                rows.append((t, len(lines), 0))
                continue
            gone = {bytes(g) for g in gone}
            kept = [line for line in lines if _key(line, least) not in gone]
            rows.append((b"\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])
    return cut


class LineRuns:
    """The levelled runs of line hashes: (key, n_docs, newest)."""

    def __init__(self, min_docs: int, fanout: int = 4):
        self.min_docs, self.fanout, self.levels = min_docs, fanout, [[]]  # lists of Stored, by level

    def _merged(self, runs: list[Stored]) -> DataFrame:
        together = runs[0].df
        for r in runs[1:]:
            together = together.unionByName(r.df)
        return together.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("newest").alias("newest"))

    def _write(self, run: DataFrame) -> Stored:
        return store(run.sortWithinPartitions("key"), "line-run")

    def _all(self) -> list[Stored]:
        return [r for level in self.levels for r in level]

    def common(self) -> DataFrame | None:
        """Lines that at least ``min_docs`` documents of the batches so far hold."""
        runs = self._all()
        return self._merged(runs).where(F.col("n_docs") >= self.min_docs) if runs else None

    def add(self, batch: DataFrame) -> None:
        """Add a batch of (key, doc_id) rows, all older than the batches before it."""
        own = batch.groupBy("key").agg(F.count_distinct(F.coalesce("doc_id", F.lit(-1))).alias("n_docs"),
                                       F.max("doc_id").alias("newest"))
        known = self.common()
        if known is not None:
            own = own.join(known, "key", "left_anti")
        self.levels[0].append(self._write(own))
        self._compact()

    def _compact(self) -> None:
        for i, level in enumerate(self.levels):
            if len(level) >= self.fanout:
                merged = self._write(self._merged(level))
                for run in level:
                    run.drop()
                self.levels[i] = []
                if i + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[i + 1].append(merged)
                return self._compact()

    def drop(self) -> None:
        for run in self._all():
            run.drop()


def drop_repeated_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4) -> DataFrame:
    """Remove lines that at least ``min_docs`` documents hold from all but the newest of them.

    A line's key is the line without white space at its ends, with A to Z lower-cased. Keys of
    fewer than ``min_chars`` characters always stay. The newest document is the one with the
    largest ``doc_id``; documents with a null id count as one, older than all others. A null
    text counts as one empty line. Returns the columns of ``docs`` with the remaining text, and
    ``n_lines`` (before) and ``n_dropped``.
    """
    small_batches(docs)
    found = store(docs.select("doc_id", F.explode(_line_keys(min_chars)(text_bytes())).alias("key")), "line-keys")
    cuts = found.df.where("doc_id is not null").approxQuantile(
        "doc_id", [i / batches for i in range(1, batches)], 0.01)
    ends = [None, *sorted({int(c) for c in cuts}, reverse=True), None]
    runs = LineRuns(min_docs)
    for newer, older in zip(ends, ends[1:]):
        batch = found.df
        if newer is not None:
            batch = batch.where((F.col("doc_id") <= newer) | F.col("doc_id").isNull() if older is None
                                else F.col("doc_id") <= newer)
        if older is not None:
            batch = batch.where(F.col("doc_id") > older)
        runs.add(batch)
    common = store(runs.common(), "common-lines")
    runs.drop()
    # A common line can sit in a third of all documents: both sides are plain stored tables
    # here, so the join broadcasts the lines or splits the crowded ones.
    gone, gone_from, cut = (free_name(docs, c) for c in ("gone", "gone_from", "cut"))
    drops = (found.df.join(common.df, "key")
             .where(F.col("doc_id").isNull() & F.col("newest").isNotNull() | (F.col("doc_id") < F.col("newest")))
             .groupBy(F.col("doc_id").alias(gone_from)).agg(F.collect_set("key").alias(gone)))
    joined = docs.join(drops, F.col("doc_id").eqNullSafe(F.col(gone_from)), "left")
    joined = joined.withColumn(cut, _cut(min_chars)(text_bytes(), F.col(gone)))
    return joined.select(
        *[F.col(cut)["text"].cast("string").alias(name) if name == "text" else column
          for name, column in zip(docs.columns, own_columns(docs))],
        *[F.col(cut)[c].alias(free_name(docs, c)) for c in ("n_lines", "n_dropped")])


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once common lines stay in one document each: doc_id,
    n_lines, n_dropped and the SHA-256 of the remaining text."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
