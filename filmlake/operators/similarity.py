"""Near-duplicate sets by an exact, prefix-filtered similarity join.

Pairs are only ever formed between sets that share a rare item near the front of
both, so an item held by a large share of all sets never becomes a join key on its
own, and every pair above the threshold is found and scored exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_sets_exact(members: DataFrame, set_col: str, item_col: str, min_items: int = 3,
                       min_jaccard: float = 0.6) -> DataFrame:
    """All pairs (a, b), a < b, of sets with Jaccard similarity >= ``min_jaccard``, exactly.

    Prefix filtering: order every set's items by how many sets hold them (rarest
    first, ties by item). If J(A, B) >= t the sets share at least o items, o bounded
    from below by their sizes, so the first |A| - o + 1 items of A and the first
    |B| - o + 1 items of B share an item; candidates are pairs sharing a prefix item
    whose sizes allow similarity t, and each is then checked exactly. Frequent items sort last and almost never sit in a prefix, so an item
    held by half of all sets does not pair those sets up, as it would as a bucket
    key. Nothing similar is missed and nothing below the threshold is returned.
    """
    t = float(min_jaccard)
    m = members.select(F.col(set_col).alias("s"), F.col(item_col).alias("i")).distinct()
    freq = m.groupBy("i").agg(F.count(F.lit(1)).alias("f"))
    ordered = (m.join(freq, "i").groupBy("s")
               .agg(F.array_sort(F.collect_list(F.struct("f", "i"))).alias("o"))
               .where(F.size("o") >= int(min_items)))
    # A partner of a set of n items holds at least max(min_items, t * n) items, so the
    # two share at least o = ceil(t / (1 + t) * (n + that size)) items, and the first
    # n - o + 1 items of each hold a shared one. Counting the partner's least size
    # keeps prefixes short for the smallest sets.
    n = F.size("o")
    partner = F.greatest(F.lit(int(min_items)), F.ceil(F.lit(t) * n - F.lit(1e-9)))
    overlap = F.ceil(F.lit(t / (1.0 + t)) * (n + partner) - F.lit(1e-9))
    prefix_len = (n - overlap + 1).cast("int")
    sets = ordered.select("s", n.alias("n"),
                          F.array_sort(F.transform("o", lambda x: x["i"])).alias("items"),
                          F.slice(F.transform("o", lambda x: x["i"]), 1, prefix_len).alias("prefix"))
    tokens = sets.select("s", "n", F.explode("prefix").alias("tok"))
    x, y = tokens.alias("x"), tokens.alias("y")
    sizes_ok = ((F.col("y.n") >= F.lit(t) * F.col("x.n") - F.lit(1e-9))
                & (F.col("x.n") >= F.lit(t) * F.col("y.n") - F.lit(1e-9)))
    cand = (x.join(y, (F.col("x.tok") == F.col("y.tok")) & (F.col("x.s") < F.col("y.s")) & sizes_ok)
             .select(F.col("x.s").alias("a"), F.col("y.s").alias("b")).distinct())
    ia = sets.select(F.col("s").alias("a"), F.col("items").alias("ia"))
    ib = sets.select(F.col("s").alias("b"), F.col("items").alias("ib"))
    scored = cand.join(ia, "a").join(ib, "b").select(
        "a", "b", (F.size(F.array_intersect("ia", "ib")).cast("double")
                   / F.size(F.array_union("ia", "ib"))).alias("jaccard"))
    return scored.where(F.col("jaccard") >= t)
