"""Document fingerprints from prefix polynomial hashes.

For every text, an array holds the polynomial hash of each of its prefixes. The difference of
two entries is the hash of the span between them, so any two spans compare in one step, and
the longest common extension of two places is found by binary search over its length.

A fingerprint keeps the smallest of the mixed hashes of all spans of a fixed length, each
once. Two texts' fingerprints agree in about the share of spans that the texts have in
common, wherever those stand; equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.llm.documents import read_documents, small_batches
from filmlake.storage.scratch import store

#: Characters in a span, and spans in a fingerprint.
SPAN, KEPT = 24, 64
#: Two primes below 2**31 and a base for each: products fit in 64 bits.
_MODULI = (2_147_483_647, 2_147_483_629)
_BASES = (911_382_323, 972_663_749)
_powers = [np.ones(1, np.uint64) for _ in _MODULI]


def _power(k: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a base; the table doubles when a longer text comes."""
    while len(_powers[k]) < n:
        last = len(_powers[k])
        step = np.uint64(pow(_BASES[k], last, _MODULI[k]))
        _powers[k] = np.concatenate([_powers[k], _powers[k] * step % np.uint64(_MODULI[k])])
    return _powers[k][:n]


class PrefixHashes:
    """Prefix hashes of one text, given as its code points."""

    def __init__(self, points: np.ndarray):
        self.length, self.sums = len(points), []
        for k, modulus in enumerate(_MODULI):
            # Sums of fewer than 2**33 terms below 2**31 fit in 64 bits.
            terms = (points.astype(np.uint64) + np.uint64(1)) * _power(k, len(points)) % np.uint64(modulus)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)]) % np.uint64(modulus))

    def spans(self, length: int) -> np.ndarray:
        """A 62-bit hash of every span of a length, the same wherever the span stands."""
        places = self.length - length + 1
        parts = []
        for k, (sums, modulus) in enumerate(zip(self.sums, _MODULI)):
            raw = sums[length:] + np.uint64(modulus) - sums[:places]
            # Raise all spans to the power of the last place, so that places drop out.
            parts.append(raw % np.uint64(modulus) * _inverse(k, places) % np.uint64(modulus))
        return parts[0] << np.uint64(31) | parts[1]

    def span(self, start: int, length: int) -> tuple[int, ...]:
        """The hash of one span."""
        return tuple((int(s[start + length]) - int(s[start])) * pow(b, -start, m) % m
                     for s, b, m in zip(self.sums, _BASES, _MODULI))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How far two texts agree from two places on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, middle) == other.span(other_start, middle):
                low = middle
            else:
                high = middle - 1
        return low


_inverses = [np.ones(1, np.uint64) for _ in _MODULI]


def _inverse(k: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a base's inverse."""
    while len(_inverses[k]) < n:
        last = len(_inverses[k])
        step = np.uint64(pow(_BASES[k], -last, _MODULI[k]))
        _inverses[k] = np.concatenate([_inverses[k], _inverses[k] * step % np.uint64(_MODULI[k])])
    return _inverses[k][:n]


def sketch(hashes: PrefixHashes) -> np.ndarray:
    """The smallest mixed hashes of a text's spans, sorted, each once. A text shorter than a
    span is one span; an empty text has none."""
    if not hashes.length:
        return np.zeros(0, np.uint32)
    mixed = hashes.spans(min(SPAN, hashes.length)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)
    share = 4 * KEPT / len(mixed)
    if share < 1:  # most are too large to be kept, so only the smallest are sorted
        small = np.unique(mixed[mixed < np.uint64(share * 2**32)])
        if len(small) >= KEPT:
            return small[:KEPT].astype(np.uint32)
    return np.unique(mixed)[:KEPT].astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common spans among all spans of two texts, from their sketches."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    together = np.union1d(a, b)[:KEPT]
    return float(np.isin(together, a, assume_unique=True)[np.isin(together, b, assume_unique=True)].sum() / len(together))


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _text_of(values: np.ndarray) -> str:
    return values.astype(">u4").tobytes().hex()


def _compare(docs: Iterator[tuple]) -> Iterator[tuple]:
    """A result for each document of one range, from (doc_id, text, guard) in order; the guard
    is the document after the range."""
    before = None
    for doc_id, text, guard in docs:
        hashes = PrefixHashes(_points(text))
        now = (doc_id, text, hashes, sketch(hashes))
        if before is not None:
            own_id, own, own_hashes, own_sketch = before
            half = len(own) // 2
            edited = own[:len(own) - half] + text[:half]
            edited_hashes = PrefixHashes(_points(edited))
            edited_sketch = sketch(edited_hashes)
            yield (own_id, len(own), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(),
                   _text_of(own_sketch), _text_of(edited_sketch), likeness(own_sketch, edited_sketch),
                   likeness(own_sketch, now[3]), own_hashes.common_extension(0, edited_hashes, 0))
        if guard:
            return
        before = now


_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double, common_prefix long")


def compare_with_edits(docs: DataFrame, ranges_each: int = 8) -> DataFrame:
    """Fingerprint every document, an edited copy of it, and the next document.

    The next document is the one after it by doc_id (nulls first, then by a hash of the text);
    the first follows the last. The edited copy has its last half replaced by as much of the
    next text's start. Returns doc_id, n_chars, edited_sha256, both fingerprints (hexadecimal),
    their likeness, that to the next document's, and the length of the prefix that the text
    and its edited copy have in common. A null text counts as empty; empty texts are alike.

    Documents are dealt out in ranges of doc_id, ``ranges_each`` for each shuffle partition.
    Each range also gets the first document of the next one, so no text is needed twice
    elsewhere and no task holds more than two texts at a time.
    """
    small_batches(docs)
    spark = docs.sparkSession
    ranges = ranges_each * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = np.unique(np.array(docs.where("doc_id is not null").approxQuantile(
        "doc_id", [i / ranges for i in range(1, ranges)], 0.25 / ranges), "float64"))

    @F.pandas_udf("int")
    def range_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, doc_id.fillna(-np.inf).to_numpy("float64"), side="right"), dtype="int32")

    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(text).alias("at"))
    firsts = sorted(keyed.select("doc_id", "at", range_of("doc_id").alias("range")).groupBy("range")
                    .agg(F.min(F.struct("doc_id", "at")).alias("first")).collect())
    guards = [(firsts[i - 1].range, r.first.doc_id, r.first["at"]) for i, r in enumerate(firsts)]
    guards = spark.createDataFrame(guards, "range int, first_id long, first_at long")
    # One row for each range, so this table is as small as the number of ranges.
    after = keyed.join(F.broadcast(guards), F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("at") == F.col("first_at")))
    dealt = (keyed.select("*", range_of("doc_id").alias("range"), F.lit(False).alias("guard"))
             .unionByName(after.select("doc_id", "text", "at", "range", F.lit(True).alias("guard")))
             .repartition("range").sortWithinPartitions("range", "guard", F.col("doc_id").asc_nulls_first(), "at"))

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> Iterator[tuple]:
            for b in batches:
                yield from zip(b["range"], b["doc_id"].astype("object").where(b["doc_id"].notna(), None), b["text"], b["guard"])

        out = []
        for _, group in groupby(rows(), key=lambda r: r[0]):
            for result in _compare(r[1:] for r in group):
                out.append(result)
                if len(out) == 1000:
                    yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})
                    out = []
        if out:
            yield pd.DataFrame(out, columns=names).astype({"doc_id": "Int64"})

    names = [c.split()[0] for c in _RESULT.split(", ")]
    return dealt.select("range", "doc_id", "text", "guard").mapInPandas(compare, _RESULT)


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return compare_with_edits(read_documents(spark, folder).select("doc_id", "text"))
