"""Filtering rows with a caller's Python predicate.

The predicate gets whole columns of a batch, as Arrow hands them over, and returns a boolean for
each row; Spark still plans the scan, projection and pushdown around it. Use it only when no
built-in expression can state the test.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_python(df: DataFrame, predicate: Callable[..., pd.Series], cols: Sequence[str]) -> DataFrame:
    """Keep rows for which ``predicate``, called with the columns ``cols`` as pandas Series, is true."""

    @F.pandas_udf("boolean")
    def _test(*columns: pd.Series) -> pd.Series:
        return predicate(*columns).astype(bool)

    return df.where(_test(*cols))
