"""Pairs of strings at most one edit apart, without comparing all pairs.

Two strings differ by at most one inserted, deleted or replaced character only if they become
equal once at most one character is left out of each. So every string is listed under itself
and under each form with one character left out, and strings that meet there are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.storage.scratch import store


def one_left_out(text: str | Column) -> Column:
    """Hashes of a string and of all its forms with one character left out, without repeats."""
    c = F.col(text) if isinstance(text, str) else text
    shorter = F.transform(F.sequence(F.lit(1), F.length(c)), lambda i: F.xxhash64(
        F.concat(F.substring(c, F.lit(1), i - 1), F.substring(c, i + 1, F.length(c)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(c)), F.when(F.length(c) > 0, shorter).otherwise(
        F.array().cast("array<bigint>"))))


def one_edit_pairs(names: DataFrame, key: str, text: str, within: str, few: int = 50) -> DataFrame:
    """Pairs of keys, ``a`` < ``b``, that share a value of ``within`` and have texts at most one edit apart.

    ``names`` may give a key several texts and several values; each of its texts goes with each
    of its values. Returns for each pair the least ``distance`` (0 or 1) and the number
    ``shared`` of distinct values that they share. Strings only meet under one value of ``within``,
    so neither a common text nor a common value alone brings rows together: those of a value with at
    most ``few`` rows are compared at once, while under other values only those with a common form are.
    """
    rows = names.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(within).alias("w"))
    crowded = store(rows.groupBy("w").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > few).select("w"), "crowded").df
    near = (_met(rows.join(crowded, "w", "left_anti"), "w")
            .unionByName(_met(rows.join(crowded, "w", "left_semi").distinct().withColumn("form", F.explode(one_left_out("t"))),
                              "w", "form")))
    return near.groupBy("a", "b").agg(F.min("distance").alias("distance"), F.count_distinct("w").alias("shared"))


def _met(rows: DataFrame, *shared: str) -> DataFrame:
    """Pairs of rows with equal values in ``shared`` whose texts are at most one edit apart."""
    x, y = rows.alias("x"), rows.alias("y")
    meet = F.col("x.k") < F.col("y.k")
    for c in shared:
        meet = meet & (F.col(f"x.{c}") == F.col(f"y.{c}"))
    distance = F.levenshtein("x.t", "y.t", 1)  # -1 beyond 1
    return x.join(y, meet & (distance >= 0)).select(
        F.col("x.k").alias("a"), F.col("y.k").alias("b"), F.col("x.w").alias("w"), distance.alias("distance"))
