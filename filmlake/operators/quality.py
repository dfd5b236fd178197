"""Data-quality gates and reports.

Each gate returns a small report DataFrame computed with one aggregation pass, and
:func:`enforce` turns a report into a stop. Reports are tiny (a row per rule), so
collecting them to the driver is safe at any scale.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.columns import MIN_YEAR
from filmlake.storage.scratch import store


class GateFailed(AssertionError):
    """A data-quality gate refused the load; nothing was written."""


def bad_year_report(df: DataFrame, columns: Sequence[str] = ("birthYear", "deathYear"),
                    limit: int = 20, floor: int = MIN_YEAR) -> DataFrame:
    """Per column, rows whose value is present and below ``floor``, against ``limit``.

    All columns are counted in one scan (one ``count_if`` each). Future years and
    NULLs are not counted; the limit is per column and strict (``below <= limit``).
    """
    counts = df.agg(*[F.count_if(F.col(c) < floor).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("below"))
        for c in columns])).alias("r")).select("r.*")
    return stacked.select(
        "column", "below", F.lit(int(limit)).cast("int").alias("limit"),
        (F.col("below") <= F.lit(int(limit))).alias("passed"))


def join_completeness_report(child: DataFrame, parent: DataFrame, key: str = "titleId") -> DataFrame:
    """Whether every child row joins exactly one parent row, under two rules.

    * ``rating_keys``: distinct child keys, NULL counted as one value;
    * ``joined_rows``: distinct whole rows of ``child`` inner-joined to ``parent``;
    * ``orphan_keys``: distinct child keys (NULL included) with no parent;
    * ``duplicate_keys``: non-NULL keys on more than one child row.

    ``reference_pass`` compares the first two counts (an orphan and a conflicting
    duplicate cancel out under it); ``strict_pass`` needs no orphans and no
    duplicates. Both sides are reduced to one row per key before the join, so the
    distinct count of joined rows is a sum of per-key products and never shuffles
    the joined rows themselves.
    """
    child_cols = child.columns
    parent_cols = [c for c in parent.columns if c != key]
    per_child_key = (child.groupBy(*child_cols).agg(F.count(F.lit(1)).alias("_copies"))
                     .groupBy(key).agg(F.count(F.lit(1)).alias("_distinct_rows"),
                                       F.sum("_copies").alias("_rows")))
    # Only parent keys that some child row carries can contribute, so the parent is
    # cut down to those keys before its whole rows are de-duplicated.
    child_keys = per_child_key.select(key).where(F.col(key).isNotNull())
    per_parent_key = (parent.select(key, *parent_cols).join(child_keys, key, "left_semi")
                      .distinct()
                      .groupBy(key).agg(F.count(F.lit(1)).alias("_parent_rows")))
    j = per_child_key.join(per_parent_key, key, "left")
    return j.agg(
        F.count(F.lit(1)).alias("rating_keys"),
        F.coalesce(F.sum(F.col("_distinct_rows") * F.col("_parent_rows")), F.lit(0))
         .cast("bigint").alias("joined_rows"),
        F.count_if(F.col("_parent_rows").isNull()).alias("orphan_keys"),
        F.count_if(F.col(key).isNotNull() & (F.col("_rows") > 1)).alias("duplicate_keys"),
    ).select(
        "rating_keys", "joined_rows", "orphan_keys", "duplicate_keys",
        (F.col("rating_keys") == F.col("joined_rows")).alias("reference_pass"),
        ((F.col("orphan_keys") == 0) & (F.col("duplicate_keys") == 0)).alias("strict_pass"),
    )


def enforce(report: DataFrame, passed_col: str, what: str) -> list:
    """Raise :class:`GateFailed` unless every row of ``report`` passed; return its rows."""
    rows = report.collect()
    failed = [r for r in rows if not r[passed_col]]
    if failed:
        raise GateFailed(f"{what} failed: {[r.asDict() for r in failed]}")
    return rows


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Child rows whose key matches no parent key; a NULL key never matches."""
    parent_key = parent_key or child_key
    keys = parent.select(F.col(parent_key).alias("_pk")).distinct()
    return child.join(keys, F.col(child_key) == F.col("_pk"), "left_anti")


def reconcile(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Row and key counts on each side of an inner join on ``key`` and after it.

    Each side is reduced to (key, rows) first; the joined row count is then the sum
    over shared keys of left count x right count, so the join itself is never run.
    """
    l = left.groupBy(key).agg(F.count(F.lit(1)).alias("_l"))
    r = right.groupBy(key).agg(F.count(F.lit(1)).alias("_r"))
    j = l.join(r, l[key].eqNullSafe(r[key]), "full_outer").select(
        F.coalesce(l[key], r[key]).alias("_k"), "_l", "_r")
    shared = F.col("_k").isNotNull() & F.col("_l").isNotNull() & F.col("_r").isNotNull()
    return j.agg(
        F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("right_rows"),
        F.count_if(F.col("_k").isNotNull() & F.col("_l").isNotNull()).alias("left_keys"),
        F.count_if(F.col("_k").isNotNull() & F.col("_r").isNotNull()).alias("right_keys"),
        F.coalesce(F.sum(F.when(shared, F.col("_l") * F.col("_r"))), F.lit(0))
         .cast("bigint").alias("joined_rows"),
        F.count_if(shared).alias("joined_keys"),
        F.count_if(F.col("_k").isNotNull() & F.col("_l").isNotNull() & F.col("_r").isNull())
         .alias("left_only_keys"),
        F.count_if(F.col("_k").isNotNull() & F.col("_r").isNotNull() & F.col("_l").isNull())
         .alias("right_only_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_l"))), F.lit(0))
         .cast("bigint").alias("left_null_rows"),
    )


def numeric_profile(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """n, mean, sample deviation, min and max of each column, typed, in one scan."""
    aggs = []
    for c in columns:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                 F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"),
                 F.max(v).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"),
                 F.col(f"{c}__n").cast("bigint").alias("n"), F.col(f"{c}__mean").alias("mean"),
                 F.when(F.col(f"{c}__n") >= 2, F.col(f"{c}__sd")).alias("stddev"),
                 F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in columns]))
    return wide.select(rows.alias("r")).select("r.*")


def duplicate_report(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """rows, null_keys, distinct_keys, exact_repeats and conflicting_keys of a keyed table.

    Rows are counted per key first, which shuffles the keys alone, and the keys that come again are
    stored. Only their rows are then compared as a whole (NULL equal to NULL, as grouping does). As the
    size of the stored keys is known, the join broadcasts them unless they are very many, and all
    other rows are dropped where they are read.
    """
    repeated = store(df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1"), "repeated-keys").df
    again = repeated.select(*[F.col(k).alias(f"_again_{k}") for k in keys])
    same, key_null = F.lit(True), F.lit(False)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_again_{k}"))
        key_null = key_null | F.col(k).isNull()
    variants = (df.join(again, same, "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_rows")))
    # Each key has one row that is not a repeat of the key.
    counted = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(key_null).alias("null_keys"),
                     F.count_if(~key_null).alias("distinct_keys"))
    repeats = repeated.where(~key_null).agg((-F.sum(F.col("_rows") - 1)).alias("distinct_keys"))
    compared = variants.agg(F.sum(F.col("_rows") - F.col("_variants")).alias("exact_repeats"),
                            F.count_if(~key_null & (F.col("_variants") >= 2)).alias("conflicting_keys"))
    figures = ("rows", "null_keys", "distinct_keys", "exact_repeats", "conflicting_keys")
    parts = counted.unionByName(repeats, allowMissingColumns=True).unionByName(compared, allowMissingColumns=True)
    return parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in figures]).select(
        F.lit(table).alias("table"), *figures)
