"""Mixing sources to target weights: take as many words from each source as its weight asks.

Every document gets a random but repeatable key from a hash. Within each source, documents
are ordered by that key and their word counts summed up; the mix takes the documents up to
the point where the sum meets the source's budget. A budget above the source's size takes
whole epochs first. Sources are cut into ranges of keys, each sorted on its own, and a small
table of range totals says where each range starts, so no task ever sorts a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.llm.documents import WORD, free_name, number_rows, own_columns, read_documents
from filmlake.storage.scratch import store

#: Ranges of keys that each source is cut into.
RANGES = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source, from rows of (source, source_size).

    Sources in code point order, null last, weigh ``weights``, repeating. Together they get
    ``share`` times all words, by weight. No source gets more than ``most`` times its size; what
    it can't use goes to the others by weight, until none is above its limit. Sources below
    their limit then all stand at one level, words per weight. Taking sources to be full in the
    order in which they reach their limits, the level of the rest rises as long as that is
    true and falls afterwards, so the highest one is right. Adds ``target``.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    everything = Window.partitionBy(F.lit(0))
    fills = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fills.rowsBetween(Window.unboundedPreceding, -1)
    left = (F.sum("source_size").over(everything) * float(share)
            - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = limited.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levels.select("source", "source_size",
                         F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
             seed: int = 42, row: Column | None = None) -> DataFrame:
    """How much of every document the mix takes.

    Returns a row for each row of ``docs``: doc_id, its number ``row``, ``size`` in words (0
    for a null text), ``source_size``, its source's ``target`` and ``taken``, the words taken
    with repeats counted. All of a source's ``taken`` add up to its target, rounded down: the
    document on the cut is taken in part. Rows are numbered here unless ``row`` gives their
    numbers; to find rows again, number them first.
    """
    sized = store(docs.select(
        "doc_id", (F.monotonically_increasing_id() if row is None else row).alias("row"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .withColumn("key", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("range", F.shiftrightunsigned("key", 64 - (RANGES - 1).bit_length()).cast("int")), "sizes").df
    totals = store(sized.groupBy("source", "range").agg(F.sum("size").alias("total")), "totals").df
    targets = source_targets(totals.groupBy("source").agg(F.sum("total").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("start", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    starts = starts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("range").alias("of_range"), "start", "source_size", "target")
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("of_range"))))
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("start") - F.col("before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select("doc_id", "row", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed documents: each appears once for every time that the mix takes it.

    Documents stay whole, so one that is taken in part appears if at least half of it is.
    Documents without words are never taken.
    """
    columns = own_columns(docs)
    docs, row = number_rows(docs)
    planned, times, copy = (free_name(docs, c) for c in ("planned_row", "times", "copy"))
    plan = plan_mix(docs, row=F.col(row), **settings).where("size > 0").select(
        F.col("row").alias(planned), F.round(F.col("taken") / F.col("size")).cast("int").alias(times))
    taken = docs.join(plan.where(F.col(times) > 0), F.col(row) == F.col(planned))
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*columns)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2 and 1 in turn and
    give 150% of all words together: doc_id, size, source_size, target and taken."""
    docs = read_documents(spark, folder).select("doc_id", "source", "text")
    return plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken")
