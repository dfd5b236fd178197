"""Bridge tables: one row per element of a comma-joined list column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.columns import split_list, trim_blank


def explode_list(df: DataFrame, key: str, list_col: str, out_key: str | None = None,
                 out_col: str | None = None, sep: str = ",") -> DataFrame:
    """Emit (key, piece) for every piece of ``list_col``.

    The whole field is trimmed first and an empty field counts as NULL; a NULL list
    gives no row (``explode``, not ``explode_outer``). Pieces themselves are not
    trimmed, folded or de-duplicated, so ``a,,b`` gives three rows.
    """
    out_key = out_key or key
    out_col = out_col or list_col
    return (df.select(F.col(key).alias(out_key), trim_blank(list_col).alias("_list"))
              .where(F.col("_list").isNotNull())
              .select(out_key, F.explode(split_list("_list", sep)).alias(out_col)))
