"""Set operations on whole rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between ``old`` and ``new``.

    Each side is reduced to (row, copies) with a map-side combine, then the two are
    joined NULL-safely on every column. Returns the row's columns, ``change``
    ('added' when ``new`` holds more copies, 'removed' when fewer) and ``copies``,
    the absolute difference.
    """
    cols = old.columns
    o = old.groupBy(*cols).agg(F.count(F.lit(1)).alias("_old"))
    n = new.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("_new"))
    o = o.select(*[F.col(c).alias(f"_o_{i}") for i, c in enumerate(cols)], "_old")
    cond = None
    for i, c in enumerate(cols):
        term = F.col(f"_o_{i}").eqNullSafe(F.col(c))
        cond = term if cond is None else cond & term
    j = n.join(o, cond, "full_outer")
    diff = F.coalesce(F.col("_new"), F.lit(0)) - F.coalesce(F.col("_old"), F.lit(0))
    out = j.select(*[F.when(F.col("_new").isNotNull(), F.col(c)).otherwise(F.col(f"_o_{i}")).alias(c)
                     for i, c in enumerate(cols)], diff.alias("_d"))
    return out.where(F.col("_d") != 0).select(
        *cols, F.when(F.col("_d") > 0, "added").otherwise("removed").alias("change"),
        F.abs("_d").cast("bigint").alias("copies"))
