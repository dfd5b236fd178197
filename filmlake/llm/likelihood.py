"""Language-model scoring: the likelihood of a text over all ways to cut it into pieces.

An existing piece vocabulary gives a unigram model of subwords. A text's probability is the
sum over all its segmentations of the product of their pieces' probabilities, found by a
forward recursion in log space. Pieces start with probabilities by their place in the
vocabulary, most frequent first; the expected use of each piece over all training words then
refits them. A word's lattice also has one arc for the whole word, weighted by its count in
the training texts; the pieces share what a new word can expect (the share of first
occurrences among all words). Texts are scored with A to Z in lower case and without their
white space.

As pieces never span words, a word's lattice is scored once, however often it occurs. Word
counts are gathered from all documents. The most frequent words, at most a fixed number of
them, are sent to every task, which scores most of each text where it lies. Only the rare
words are shuffled to meet their counts and scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from filmlake.llm.documents import number_rows, read_documents, remainder_is, small_batches, text_bytes
from filmlake.llm.pieces import SPACE, read_model
from filmlake.storage.scratch import store

#: The end of a text as a word; no other word is empty.
END = b""
#: Most words that every task gets a table of.
FREQUENT = 200_000
_COUNTED_AT_ONCE = 300_000  # different words that a task counts before it passes them on
#: Weight, in uses, of the vocabulary's own order when pieces are refitted.
_PRIOR = 1_000.0
_LOG2 = math.log10(2)
#: Longer words, in characters, are summed one by one instead of many of one length together.
_LONGEST = 128


class PieceModel:
    """A unigram model: natural log probabilities of pieces, of bytes and of the text's end."""

    def __init__(self, vocabulary: bytes, uses: tuple[float, ...] | None = None):
        own = SentencePieceProcessor(model_proto=vocabulary)
        ids = range(own.get_piece_size())
        order = sorted((i for i in ids if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i))),
                       key=lambda i: (-own.get_score(i), i))
        prior = np.full(len(ids) + 1, 1e-7)  # bytes; the last entry is the end of a text
        prior[order] = 1 / (np.arange(len(order)) + 3)
        prior[-1] = 0.01
        shares = prior / prior.sum()
        if uses is not None:
            shares = (np.array(uses) + _PRIOR * shares) / (sum(uses) + _PRIOR)
        self.logs = np.append(np.log(shares), -np.inf)  # the last entry stands for no piece
        self.size, self.end = len(shares), self.logs[-2]
        self.pieces = {own.id_to_piece(i): i for i in order}
        self.longest = max(map(len, self.pieces))
        self.byte_ids = [i for i in ids if own.is_byte(i)]

    def _lattices(self, words: Sequence[str]) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """Arcs of words of one length: (from, to, each word's piece or -1, log probability), by
        end. A character that is no piece takes the path of its bytes, as one arc."""
        arcs, length = [], len(words[0])
        for end in range(1, length + 1):
            for start in range(max(0, end - self.longest), end):
                parts = [w[start:end] for w in words]
                pieces = np.array([self.pieces.get(p, -1) for p in parts])
                logs = self.logs[pieces]
                if end - start == 1:
                    for i in np.flatnonzero(pieces < 0):
                        logs[i] = sum(self.logs[self.byte_ids[b]] for b in parts[i].encode("utf-8", "replace"))
                elif (pieces < 0).all():
                    continue
                arcs.append((start, end, pieces, logs))
        return arcs

    @staticmethod
    def _forward(arcs: list, length: int, n: int) -> np.ndarray:
        """Log of the summed probability of all paths to each place (row) of each word."""
        reached = np.full((length + 1, n), -np.inf)
        reached[0] = 0.0
        for start, end, _, logs in arcs:
            reached[end] = np.logaddexp(reached[end], reached[start] + logs)
        return reached

    @staticmethod
    def _by_length(words: list[bytes]) -> Iterator[tuple[list[int], list[str]]]:
        """Places and marked texts of the words other than the end, by length, some at a time."""
        lengths: dict[int, list] = {}
        for i, word in enumerate(words):
            if word != END:
                text = SPACE + word.decode("utf-8", "replace")
                lengths.setdefault(len(text), []).append((i, text))
        for some in lengths.values():
            for k in range(0, len(some), 4096):
                places, texts = zip(*some[k:k + 4096])
                yield list(places), list(texts)

    def _into(self, text: str, end: int) -> Iterator[tuple[int, int, float]]:
        """Arcs of one text that end at a place: (from, piece or -1, log probability)."""
        for start in range(max(0, end - self.longest), end):
            if (piece := self.pieces.get(text[start:end], -1)) >= 0:
                yield start, piece, self.logs[piece]
            elif end - start == 1:
                yield start, -1, sum(self.logs[self.byte_ids[b]] for b in text[start].encode("utf-8", "replace"))

    def _reached(self, text: str) -> list[float]:
        """Log of the summed probability of all paths to each place of one long text."""
        out = [0.0]
        for end in range(1, len(text) + 1):
            paths = [out[start] + log for start, _, log in self._into(text, end)]
            most = max(paths)
            out.append(most + math.log(sum(math.exp(p - most) for p in paths)))
        return out

    def _long_uses(self, text: str, times: float, out: np.ndarray) -> None:
        """Add how often each piece is expected in one long text."""
        before, after = self._reached(text), np.full(len(text) + 1, -np.inf)
        after[-1] = 0.0
        for end in range(len(text), 0, -1):
            for start, piece, log in self._into(text, end):
                if piece >= 0:
                    out[piece] += times * math.exp(before[start] + log + after[end] - before[-1])
                after[start] = np.logaddexp(after[start], after[end] + log)

    def log10(self, words: list[bytes]) -> np.ndarray:
        """Log10 of each word's probability over all its segmentations."""
        out = np.array([self.end if w == END else 0.0 for w in words])
        for places, texts in self._by_length(words):
            if len(texts[0]) > _LONGEST:
                out[places] = [self._reached(t)[-1] for t in texts]
            else:
                out[places] = self._forward(self._lattices(texts), len(texts[0]), len(texts))[-1]
        return out / math.log(10)

    def uses(self, words: list[bytes], times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in words that occur so many times."""
        out = np.zeros(self.size)
        out[-1] = sum(t for w, t in zip(words, times) if w == END)
        for places, texts in self._by_length(words):
            if len(texts[0]) > _LONGEST:
                for place, text in zip(places, texts):
                    self._long_uses(text, times[place], out)
                continue
            arcs, length = self._lattices(texts), len(texts[0])
            before = self._forward(arcs, length, len(texts))
            after = np.full((length + 1, len(texts)), -np.inf)
            after[-1] = 0.0
            for start, end, pieces, logs in reversed(arcs):
                share = np.exp(before[start] + logs + after[end] - before[-1]) * times[places]
                known = pieces >= 0
                np.add.at(out, pieces[known], share[known])
                after[start] = np.logaddexp(after[start], after[end] + logs)
        return out


@lru_cache(maxsize=2)
def _model(vocabulary: bytes, uses: tuple[float, ...] | None = None) -> PieceModel:
    """A model built once in each Python process."""
    return PieceModel(vocabulary, uses)


def count_words(docs: DataFrame, learnt: Column) -> DataFrame:
    """Every word of all texts with its count ``c`` in the ``learnt`` ones, maybe 0."""
    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for text, use in chain.from_iterable(zip(b["text"], b["learnt"]) for b in batches):
            words = text.lower().split()
            words.append(END)
            if use:
                counts.update(words)
            else:
                for w in words:
                    counts.setdefault(w, 0)
            if len(counts) > _COUNTED_AT_ONCE:
                yield pd.DataFrame({"word": list(counts), "c": list(counts.values())})
                counts = Counter()
        if counts:
            yield pd.DataFrame({"word": list(counts), "c": list(counts.values())})

    parts = docs.select(text_bytes().alias("text"), learnt.alias("learnt")).mapInPandas(count, "word binary, c long")
    return parts.groupBy("word").agg(F.sum("c").alias("c"))


def refitted(words: DataFrame, vocabulary: bytes) -> tuple[float, ...]:
    """How often each piece is expected over all learnt words, under the vocabulary's order."""
    def expect(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = _model(vocabulary)
        uses = sum((model.uses(b["word"].tolist(), b["c"].to_numpy()) for b in batches), np.zeros(model.size))
        used = np.flatnonzero(uses)
        yield pd.DataFrame({"piece": used, "uses": uses[used]})

    out = np.zeros(_model(vocabulary).size)
    for r in (words.where("c > 0").mapInPandas(expect, "piece long, uses double")
              .groupBy("piece").agg(F.sum("uses").alias("uses")).collect()):
        out[r.piece] = round(r.uses, 3)
    return tuple(out.tolist())


def _frequent(words: DataFrame, most: int) -> dict[bytes, tuple[int, float]]:
    """At most ``most`` of the most frequent words, by classes of similar counts."""
    words = words.where("c > 0").withColumn("class", F.floor(8 * F.log2("c")).cast("int"))
    room, least = most, None
    for r in words.groupBy("class").count().orderBy(F.desc("class")).collect():
        room -= r["count"]
        if room < 0:
            break
        least = r["class"]
    if least is None:
        return {}
    return {bytes(r.word): (r.c, r.log10) for r in words.where(F.col("class") >= least).toLocalIterator()}


def score_texts(docs: DataFrame, learnt: Column, vocabulary: bytes | None = None,
                frequent: int = FREQUENT) -> DataFrame:
    """Log10 probability of every text, learnt from the texts for which ``learnt`` is true.

    Returns a row for each row of ``docs``: doc_id, its number ``row``,
    ``n_tokens`` (words and one end), ``n_known`` (of them, those in learnt texts),
    ``train_tokens``, ``base_score`` (words scored by their counts, plus one each) and ``score``
    (all segmentations). A null text counts as empty; with nothing to learn from,
    the vocabulary's order alone counts.
    """
    small_batches(docs, 2000)  # words pass through Python too, and are short
    vocabulary = vocabulary or read_model()
    counted = store(count_words(docs, learnt), "word-counts")
    n, v = counted.df.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count_if(F.col("c") > 0)).first()
    uses = refitted(counted.df, vocabulary) if n else None

    new = v / (n + v) if n else 1.0

    @F.pandas_udf("double")
    def log10(word: pd.Series, c: pd.Series) -> pd.Series:
        by_pieces = _model(vocabulary, uses).log10(word.tolist()) + math.log10(new)
        with np.errstate(divide="ignore"):
            whole = np.log10(c.to_numpy("float64") / max(n + v, 1))
        return pd.Series(np.logaddexp2(by_pieces / _LOG2, whole / _LOG2) * _LOG2)

    words = store(counted.df.select("word", "c", log10("word", "c").alias("log10")), "word-scores")
    counted.drop()
    table = _frequent(words.df, frequent)
    place = {w: i for i, w in enumerate(table)}
    # What a word adds: known or not, log10 of its count plus one, and its pieces. The last
    # entry stands for all rare words, which add nothing yet.
    adds = np.array([(1, math.log10(c + 1), log) for c, log in table.values()] + [(0, 0.0, 0.0)])

    def look_up(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rare = len(place)
        for batch in batches:
            out: list[tuple] = []
            for row, text in zip(batch["row"], batch["text"]):
                found = text.lower().split()
                found.append(END)
                at = [place.get(w, rare) for w in found]
                known, logs, pieces = adds[at].sum(0)
                # A row of its own, under a word that no text can hold, so that it meets no other.
                out.append((b" %d" % row, row, 1, len(found), int(known), logs, pieces))
                out += [(w, row, times, 0, 0, 0.0, 0.0)
                        for w, times in Counter(w for w, i in zip(found, at) if i == rare).items()]
                if len(out) > 100_000:
                    yield pd.DataFrame(out, columns=columns)
                    out = []
            if out:
                yield pd.DataFrame(out, columns=columns)

    columns = ["word", "row", "times", "n_tokens", "known", "logs", "pieces"]
    numbered, _ = number_rows(docs.select("doc_id", text_bytes().alias("text")))
    looked_up = numbered.select("row", "text").mapInPandas(
        look_up, "word binary, row long, times long, n_tokens long, known long, logs double, pieces double")
    # Rare words are spread evenly: none of them is frequent.
    sums = (looked_up.join(words.df, "word", "left").groupBy("row").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("logs") + F.coalesce(F.col("times") * F.log10(F.col("c") + 1), F.lit(0.0))).alias("logs"),
        F.sum(F.col("pieces") + F.coalesce(F.col("times") * F.col("log10"), F.lit(0.0))).alias("score")))
    return numbered.select("doc_id", "row").join(sums, "row").select(
        "doc_id", "row", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * math.log10(n + v + 1)).alias("base_score"), "score")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability under models learnt from six sevenths of them: doc_id,
    held_out (not learnt from), token counts, base_score and score."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    held_out = remainder_is("doc_id", 7, 2)
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
