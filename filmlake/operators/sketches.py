"""Bounded-error summaries computed in one pass."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, col: str, support: float, counters: int = 10_000) -> DataFrame:
    """Values holding at least ``support`` of all rows, with estimated counts.

    Each task summarises its rows in a frequent-items sketch of ``counters`` entries, and
    sketches merge in the shuffle. Fewer than 1 / support values can reach the support, which
    bounds the answer. Returns (value, count estimate).
    """
    most = min(math.ceil(1 / support) + 1, counters)
    top = df.agg(F.expr(f"approx_top_k(`{col}`, {most}, {counters})").alias("top"),
                 F.count(F.lit(1)).alias("rows"))
    return (top.select("rows", F.explode("top").alias("t"))
            .where(F.col("t.count") >= F.lit(support) * F.col("rows"))
            .select(F.col("t.item").alias(col), F.col("t.count").cast("double").alias("count")))
