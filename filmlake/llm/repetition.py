"""Periodic runs: stretches of a text in which the same words come round again and again.

A run is a stretch of words with a period q, at least two periods long, that no neighbouring
word extends. Machines that get stuck, templates and pasted menus leave such runs.

A suffix automaton holds all stretches of a text; the suffix links of its states form a tree,
where the ends of a state's occurrences lie below it. Words are appended one by one. Each
recolours the path from its prefix's state to the root with its own place, so that a state's
colour is where its stretches ended last. The path falls apart into few segments of one colour,
which link-cut access visits in logarithmic time on average. In a segment that ended last d
words ago and whose longest stretch has at least d words, the text repeats itself at distance
d: a square. Squares with one start and period are one run, which ends at the last of them.

Every word of a run of n words lies in some n/2 words that come again within the run. Only
stretches made of such words, few in most texts, go through the automaton; each is as whole as
in the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.documents import free_name, own_columns, small_batches, text_bytes

#: Shortest run, in words.
MIN_WORDS = 12


def _suffix_links(codes: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Of the suffix automaton of ``codes``: the link and the longest stretch of every state, and
    the state of every prefix. State 1 is the empty stretch; 0 is none."""
    moves, link, longest, prefixes, last = [{}, {}], [0, 0], [0, 0], [], 1
    for code in codes:
        new, state = len(moves), last
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(1)
        while state and code not in moves[state]:
            moves[state][code] = new
            state = link[state]
        if state:
            target = moves[state][code]
            if longest[target] != longest[state] + 1:
                split = len(moves)
                moves.append(moves[target].copy())
                longest.append(longest[state] + 1)
                link.append(link[target])
                link[target] = split
                while state and moves[state].get(code) == target:
                    moves[state][code] = split
                    state = link[state]
                target = split
            link[new] = target
        prefixes.append(new)
        last = new
    return link, longest, prefixes


class _Paths:
    """A rooted tree cut into paths of one colour each. A path is a splay tree ordered by depth,
    whose root knows the colour and the node above the path."""

    def __init__(self, parents: list[int]):
        self.up, self.shallower, self.deeper = parents.copy(), [0] * len(parents), [0] * len(parents)
        self.colour = [-1] * len(parents)

    def _rotate(self, node: int) -> None:
        up, shallower, deeper = self.up, self.shallower, self.deeper
        above = up[node]
        top = up[above]
        if shallower[top] == above:
            shallower[top] = node
        elif deeper[top] == above:
            deeper[top] = node
        if shallower[above] == node:
            moved = shallower[above] = deeper[node]
            deeper[node] = above
        else:
            moved = deeper[above] = shallower[node]
            shallower[node] = above
        if moved:
            up[moved] = above
        up[above], up[node] = node, top

    def _splay(self, node: int) -> None:
        up, shallower, deeper, colour = self.up, self.shallower, self.deeper, self.colour
        while (above := up[node]) and node in (shallower[above], deeper[above]):
            top = up[above]
            if top and above in (shallower[top], deeper[top]):
                colour[node] = colour[top]
                self._rotate(above if (shallower[top] == above) == (shallower[above] == node) else node)
            else:
                colour[node] = colour[above]
            self._rotate(node)

    def recolour(self, node: int, colour: int) -> Iterator[tuple[int, int]]:
        """Give the path from a node to the root a new colour. Yields the deepest node and the old
        colour of each segment that had one."""
        below = 0
        while node:
            self._splay(node)
            old = self.colour[node]
            if old >= 0:
                yield node, old
                self.colour[self.deeper[node]] = old  # the part below leaves the path
            self.deeper[node] = below
            below, node = node, self.up[node]
        self.colour[below] = colour


def periodic_runs(codes: list[int]) -> dict[tuple[int, int], int]:
    """The last place of every run of a sequence, by (start, smallest period)."""
    link, longest, prefixes = _suffix_links(codes)
    paths, runs = _Paths(link), {}
    for place, state in enumerate(prefixes):
        for node, ended in paths.recolour(state, place):
            period = place - ended
            if period <= longest[node]:
                runs[place - longest[node] - period + 1, period] = place
    return runs


def _repeating_stretches(codes: np.ndarray, owner: np.ndarray, words: int) -> list[tuple[int, int]]:
    """Stretches (start, end) of one owner's codes in which every code lies in some ``words`` codes
    that occur twice in the stretch. Equal hashes may let a stretch pass for nothing."""
    places, label = np.arange(len(codes)), owner.astype(np.uint64)
    while len(places) >= 2 * words:
        n = len(places) - words + 1
        within = np.flatnonzero(label[:n] == label[words - 1:])
        hashes = label[:n] * np.uint64(0x9E3779B97F4A7C15)
        for k in range(words):
            hashes = (hashes ^ codes[places[k:k + n]]) * np.uint64(0xD6E8FEB86659FD93)
            hashes ^= hashes >> np.uint64(32)
        order = within[np.argsort(hashes[within])]
        twice = hashes[order[1:]] == hashes[order[:-1]]
        borders = np.zeros(len(places) + 1, np.int32)
        starts = np.union1d(order[1:][twice], order[:-1][twice])
        borders[starts] += 1
        borders[starts + words] -= 1
        kept = np.flatnonzero(np.cumsum(borders[:-1]))
        cut = (np.diff(kept, prepend=-2) > 1) | (np.diff(label[kept], prepend=label[:1] + 1) != 0)
        label, before, places = np.cumsum(cut).astype(np.uint64), len(places), places[kept]
        if len(places) == before:
            firsts = np.flatnonzero(np.diff(label, prepend=0))
            return list(zip(places[firsts].tolist(), (places[np.append(firsts[1:], before) - 1] + 1).tolist()))
    return []


def _runs_of_texts(texts: list[list[bytes]], min_words: int) -> list[list[tuple[int, int, int]]]:
    """Runs (start, length, period) of at least ``min_words`` words of every text, in order."""
    known: dict[bytes, int] = {}
    codes = np.array([known.setdefault(w, len(known)) for words in texts for w in words], np.uint64)
    sizes = [len(words) for words in texts]
    firsts, owner = np.cumsum([0, *sizes]), np.repeat(np.arange(len(texts)), sizes)
    out: list[list] = [[] for _ in texts]
    for start, end in _repeating_stretches(codes, owner, min_words // 2):
        text = owner[start]
        out[text] += [(int(start - firsts[text]) + first, last - first + 1, period)
                      for (first, period), last in periodic_runs(codes[start:end].tolist()).items()
                      if last - first + 1 >= min_words]
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words outside the runs and those of each run's first period, unless another run drops them."""
    if not runs:
        return b" ".join(words)
    borders = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        borders[start + period] += 1
        borders[start + length] -= 1
    return b" ".join(map(words.__getitem__, np.flatnonzero(np.cumsum(borders[:-1]) == 0).tolist()))


def find_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Add each text's ``runs``, an array of (start, length, period) in words, and ``collapsed``, the
    text with each run reduced to one period.

    Words are separated by white space and numbered from 0. Runs have at least ``min_words``
    words and come by start, then period, which is the smallest one. ``collapsed`` joins its
    words with single spaces. A null text counts as empty: it has no runs, and its collapsed
    text is empty. Memory grows with the longest repeating stretch, by about 1 KB a word.
    """
    if min_words < 2:
        raise ValueError("min_words must be 2 or more")

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    def find(text: pd.Series) -> pd.DataFrame:
        texts = [t.split() for t in text]
        runs = _runs_of_texts(texts, min_words)
        return pd.DataFrame({"runs": [[dict(zip(("start", "length", "period"), r)) for r in some] for some in runs],
                             "collapsed": list(map(_collapsed, texts, runs))})

    small_batches(docs)
    found = free_name(docs, "found")
    return docs.withColumn(found, find(text_bytes())).select(
        *own_columns(docs), F.col(found)["runs"].alias(free_name(docs, "runs")),
        F.col(found)["collapsed"].cast("string").alias(free_name(docs, "collapsed")))


def report_periodic_runs(docs: DataFrame) -> DataFrame:
    """The runs of every document in figures: how many there are, the longest (of equals, the first to
    start, then the one with the smallest period), its exponent (length over period, in
    thousandths), and SHA-256 digests of the list of runs and of the collapsed text."""
    found = find_periodic_runs(docs.select("doc_id", "text"))
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    found = found.withColumn("best", best)
    length = -F.col("best.shorter")
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
        length.alias("length"), F.col("best.period").alias("period"),
        F.floor(1000 * length / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
