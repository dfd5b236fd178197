"""Reproducible sampling decided per row from a seed and the row's key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def unit_hash(key: str | Column, seed: int) -> Column:
    """A uniform value in [0, 1) from 64-bit xxHash of (seed, key)."""
    k = F.col(key) if isinstance(key, str) else key
    h = F.xxhash64(F.lit(int(seed)), k)
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The decision depends only on the seed and the key, so the same seed gives the
    same sample however the data is partitioned or ordered, and every stratum (for
    example each title type) is sampled at the same rate without a shuffle.
    """
    return df.where(unit_hash(key, seed) < F.lit(float(fraction)))
