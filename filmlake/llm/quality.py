"""Quality classifier: a sparse ensemble of rules over text statistics.

A small random forest on labelled documents proposes rules: every path from a root to a
node is a conjunction of bounds on statistics. Logistic regression with an L1 penalty keeps
the few rules that matter and weighs them. The kept rules become one Spark column
expression, so scoring needs no model object and runs inside the scan's stage.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from filmlake.llm.documents import free_name, read_documents, remainder_is, small_batches, text_bytes
from filmlake.storage.scratch import store

#: What is measured of a text: the logarithm of its words, then shares and means, all 0 for an
#: empty text. ``repeated`` is the share of words equal to the one before, ``marks`` of ASCII
#: punctuation among characters, ``symbols`` of punctuation that prose rarely uses.
STATISTICS = ("words", "word_length", "distinct", "repeated", "upper", "digits", "marks",
              "symbols", "line_words")

_CODES = np.arange(128)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_MARK = np.array([chr(c).isprintable() and not chr(c).isalnum() and c != 32 for c in _CODES])
_SYMBOL = _MARK & ~np.isin(_CODES, [ord(c) for c in ".,;:'\"()-?"])


def _measure(text: bytes) -> tuple[float, ...]:
    words = text.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    ascii_counts, letters = counts[:128], counts[65:91].sum() + counts[97:123].sum()
    characters = len(text) - counts[128:192].sum()  # UTF-8 continuation bytes
    n = len(words)
    return (math.log1p(n), characters / n, len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, ascii_counts[_UPPER].sum() / max(letters, 1),
            ascii_counts[_DIGIT].sum() / characters, ascii_counts[_MARK].sum() / characters,
            ascii_counts[_SYMBOL].sum() / characters, math.log1p(n / (text.count(b"\n") + 1)))


@F.pandas_udf(StructType([StructField(s, DoubleType()) for s in STATISTICS]))
def statistics(text: pd.Series) -> pd.DataFrame:
    """The :data:`STATISTICS` of whole texts, given as bytes."""
    return pd.DataFrame([_measure(t) for t in text], columns=STATISTICS, dtype="float64")


@dataclass(frozen=True)
class Rule:
    """Bounds on statistics that must all hold, and the rule's weight in the log odds."""

    bounds: tuple[tuple[str, float, float], ...]  # statistic, above, at most
    weight: float = 0.0

    def holds(self, measured: Column) -> Column:
        out = F.lit(True)
        for name, above, most in self.bounds:
            if above > -math.inf:
                out = out & (measured[name] > above)
            if most < math.inf:
                out = out & (measured[name] <= most)
        return out


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    rules: tuple[Rule, ...]

    def score(self, measured: Column) -> Column:
        """Probability of label 1 as a column expression over a statistics column."""
        odds = F.lit(self.intercept)
        for r in self.rules:
            odds = odds + F.when(r.holds(measured), r.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def _paths(node, bounds: dict) -> list[dict]:
    """The bounds at every node below the root of a fitted tree."""
    if node.subtreeDepth() == 0:
        return []
    name, cut = STATISTICS[node.split().featureIndex()], node.split().threshold()
    above, most = bounds.get(name, (-math.inf, math.inf))
    left, right = bounds | {name: (above, min(most, cut))}, bounds | {name: (max(above, cut), most)}
    return [left, right, *_paths(node.leftChild(), left), *_paths(node.rightChild(), right)]


def fit(labelled: DataFrame, max_rows: int = 20_000, trees: int = 12, depth: int = 3,
        penalty: float = 0.001, seed: int = 7) -> RuleEnsemble:
    """Learn an ensemble from rows of (measured, label), label being 0 or 1.

    At most ``max_rows`` rows are used, chosen by a hash of their statistics. With no rows, or
    one label only, the ensemble has no rules and scores every text by the smoothed share of
    label 1.
    """
    rows = labelled.where("label in (0, 1) and measured is not null").select(
        F.array(*[F.col("measured")[s] for s in STATISTICS]).alias("values"), F.col("label").cast("double"))
    sample = store(rows.orderBy(F.xxhash64("values"), "values", "label").limit(max_rows), "labelled")
    n, ones = sample.df.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        sample.drop()
        return RuleEnsemble(math.log((ones + 1) / (n - ones + 1)), ())
    table = sample.df.select("values", array_to_vector("values").alias("features"), "label")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=5,
                                    featureSubsetStrategy="0.5").fit(table)
    found = {tuple(sorted((k, *v) for k, v in p.items()))
             for tree in forest.trees for p in _paths(tree._call_java("rootNode"), {})}
    rules = [Rule(b) for b in sorted(found)]
    if not rules:
        sample.drop()
        return RuleEnsemble(math.log((ones + 1) / (n - ones + 1)), ())
    measured = F.struct(*[F.col("values")[i].alias(s) for i, s in enumerate(STATISTICS)])
    held = table.select("label", measured.alias("m")).select(
        "label", array_to_vector(F.array(*[r.holds(F.col("m")).cast("double") for r in rules])).alias("features"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=100).fit(held.cache())
    held.unpersist()
    sample.drop()
    return RuleEnsemble(model.intercept, tuple(
        Rule(r.bounds, float(w)) for r, w in zip(rules, model.coefficients.toArray()) if w))


def learn(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, **settings) -> RuleEnsemble:
    """Learn from the documents that ``labels`` (doc_id, quality) marks.

    A third of the ids, by hash, is held out. A document whose labels disagree is left out. At most
    ``max_rows`` ids are chosen, by another hash, before any text is read, so only theirs are measured.
    """
    small_batches(docs)
    marked = (labels.where("doc_id is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("label"), F.max("quality").alias("_most"))
              .where("label = _most").where(~remainder_is("doc_id", 3, 1)))
    chosen = store(marked.join(docs.select("doc_id"), "doc_id", "left_semi").select("doc_id", "label")
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows), "chosen")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen.df), "doc_id")
    model = fit(texts.select(statistics(text_bytes()).alias("measured"), "label"), max_rows, **settings)
    chosen.drop()
    return model


def score_quality(docs: DataFrame, model: RuleEnsemble, into: str | None = None) -> DataFrame:
    """Add the probability (0 to 1) that a document is of good quality, as ``score`` or ``into``.

    Whole texts are measured; a null text counts as empty, and an empty one is scored too.
    """
    held = free_name(docs, "measured")
    # One pass of Python measures a row; the rules then read the struct it returned.
    return (docs.withColumn(held, statistics(text_bytes()))
            .withColumn(into or free_name(docs, "score"), model.score(F.col(held))).drop(held))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, learnt from the ``labels`` table: doc_id, held_out
    (not learnt from), score and predicted (1 from a score of 0.5)."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    model = learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", remainder_is("doc_id", 3, 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
