"""Language identification by cross-parsing entropy.

A text is parsed into phrases, each the longest piece that occurs somewhere in a language's
labelled text. The language whose text explains the document in the fewest phrases, each
times the bits that point to a place in that text, wins. A suffix automaton of the labelled
text finds the longest matches in one step per character.

Documents are parsed side by side: their characters are cut into blocks, and one NumPy
operation moves all blocks of a batch ahead by one character. A phrase may run on into the next
block. That block is then parsed again from where the phrase stood, until both parses agree.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from filmlake.llm.documents import free_name, own_columns, read_documents, remainder_is, small_batches

#: The answer for a text without letters.
UNDETERMINED = "und"
_UNKNOWN, _SPACE = 0, 1  # codes of a letter outside the alphabet, and of all that is no letter
_DENSE = 200  # most frequent letters, whose arcs are kept in a table
_BLOCK = 256  # characters that one lane parses
_AT_ONCE = 4096 * _BLOCK  # characters parsed together, which bounds memory
#: Phrases next to each other aren't independent evidence, so their bits count this little.
_TRUST = 0.1


class SuffixAutomaton:
    """Transitions (state, letter) -> state over all substrings of a text, given as letter codes.

    State 1 is the empty string; 0 means that no such substring exists. Codes below ``dense``
    have a table; the arcs of rarer letters, which are few, are found by binary search.
    """

    def __init__(self, codes: list[int], letters: int, dense: int = _DENSE):
        moves, link, length = [{}, {}], [0, 0], [0, 0]
        last = 1
        for c in codes:
            new, state = len(moves), last
            moves.append({})
            length.append(length[last] + 1)
            link.append(1)
            while state and c not in moves[state]:
                moves[state][c] = new
                state = link[state]
            if state:
                follows = moves[state][c]
                if length[follows] == length[state] + 1:
                    link[new] = follows
                else:
                    part = len(moves)
                    moves.append(dict(moves[follows]))
                    length.append(length[state] + 1)
                    link.append(link[follows])
                    link[follows] = link[new] = part
                    while state and moves[state].get(c) == follows:
                        moves[state][c] = part
                        state = link[state]
            last = new
        self.letters, self.dense = letters, (dense := min(dense, letters))
        self.table = np.zeros(len(moves) * dense, np.int32)
        rare = [(state << 32 | c, to) for state, arcs in enumerate(moves) for c, to in arcs.items() if c >= dense]
        self.rare_arcs = dict(rare)
        self.rare, self.rare_to = np.array([*sorted(rare), (2**63 - 1, 0)], np.int64).T.copy()  # the last one is no arc
        for state, arcs in enumerate(moves):
            for c, to in arcs.items():
                if c < dense:
                    self.table[state * dense + c] = to

    def _move(self, state: np.ndarray, code: np.ndarray) -> np.ndarray:
        if self.dense == self.letters:
            return self.table[state * self.dense + code]
        out = self.table[state * self.dense + np.minimum(code, self.dense - 1)]
        at = np.flatnonzero(code >= self.dense)
        keys = state[at].astype(np.int64) << 32 | code[at]
        found = np.searchsorted(self.rare, keys)
        out[at] = np.where(self.rare[found] == keys, self.rare_to[found], 0)
        return out

    def advance(self, state: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after one more letter each, and the places where a phrase ended before it."""
        ahead = self._move(state, code)
        ended = np.flatnonzero(ahead == 0)
        # The next phrase starts with this letter, or after it if no text has it.
        ahead[ended] = np.maximum(self._move(np.ones(len(ended), np.int32), code[ended]), 1)
        return ahead, ended

    def phrase_ends(self, codes: list[int]) -> int:
        """How many phrases end within one text, parsed letter by letter."""
        table, dense, rare = memoryview(self.table), self.dense, self.rare_arcs
        state, ends = 1, 0
        for c in codes:
            ahead = table[state * dense + c] if c < dense else rare.get(state << 32 | c, 0)
            if not ahead:
                ends += 1
                ahead = (table[dense + c] if c < dense else rare.get(1 << 32 | c, 0)) or 1
            state = ahead
        return ends


@dataclass(frozen=True)
class LanguageModel:
    """Labelled text of each language, and the letters that are told apart."""

    languages: tuple[str, ...]
    samples: tuple[str, ...]
    alphabet: str


class _Parser:
    def __init__(self, model: LanguageModel):
        self.codes = np.full(0x110000, _SPACE, np.int32)
        self.codes[[i for i in range(0x110000) if chr(i).isalpha()]] = _UNKNOWN
        for code, letter in enumerate(model.alphabet, 2):
            self.codes[[ord(c) for c in (letter, letter.upper()) if len(c) == 1]] = code
        letters = len(model.alphabet) + 2
        self.automata, self.bits = [], []
        for sample in model.samples:
            codes, _ = self.letters([sample])
            self.automata.append(SuffixAutomaton(codes.tolist(), letters))
            self.bits.append(np.log2(len(codes) + 2))

    def letters(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Codes of all texts, one after the other, with one space for each run of anything but
        letters, and the number of codes of each text."""
        owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
        codes = self.codes[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
        space = codes == _SPACE
        keep = ~space
        keep[1:] |= ~space[:-1] & (owner[1:] == owner[:-1])
        return codes[keep], np.bincount(owner[keep], minlength=len(texts))

    def phrases(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of phrases of each text (row) against each language (column)."""
        blocks = -(-lengths // _BLOCK)
        lanes = np.full(int(blocks.sum()) * _BLOCK, -1, np.int32)
        lanes[np.arange(len(codes)) + np.repeat((np.cumsum(blocks) - blocks) * _BLOCK
                                                - (np.cumsum(lengths) - lengths), lengths)] = codes
        lanes = lanes.reshape(-1, _BLOCK)
        filled = (lanes >= 0).sum(1)
        order = np.argsort(-filled, kind="stable")  # blocks with text left come first at every step
        steps = np.ascontiguousarray(lanes[order].T)
        live = len(filled) - np.searchsorted(np.sort(filled), np.arange(_BLOCK), side="right")
        owner = np.repeat(np.arange(len(lengths)), blocks)
        goes_on = np.diff(owner, prepend=-1) == 0  # all blocks of a text but its first
        starts = np.cumsum(lengths) - lengths
        out = np.zeros((len(lengths), len(self.automata)))
        for k, automaton in enumerate(self.automata):
            state, ends = np.ones(len(owner), np.int32), np.zeros(len(owner), np.int64)
            for codes_now, n in zip(steps, live):
                if not n:
                    break
                state[:n], ended = automaton.advance(state[:n], codes_now[:n])
                ends[ended] += 1
            last, count = np.empty_like(state), np.empty_like(ends)
            last[order], count[order] = state, ends
            apart = self._join(automaton, lanes, goes_on, last, count)
            out[:, k] = np.bincount(owner, count, len(lengths)) + (lengths > 0)
            for text in np.unique(owner[apart]):  # such as texts that repeat themselves
                out[text, k] = 1 + automaton.phrase_ends(codes[starts[text]:starts[text] + lengths[text]].tolist())
        return out

    @staticmethod
    def _join(automaton: SuffixAutomaton, lanes: np.ndarray, goes_on: np.ndarray, last: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Correct the phrase ends counted in the blocks that go on with a text. Each was parsed as if a
        phrase began with it; now the phrase that was open goes on. Two parses in one state go on
        alike. Returns the blocks before which that didn't happen: their texts need one parse."""
        at = np.flatnonzero(goes_on)
        assumed, true = np.ones(len(at), np.int32), last[at - 1]
        for step in range(lanes.shape[1]):
            differ = (assumed != true) & (lanes[at, step] >= 0)
            assumed, true, at = assumed[differ], true[differ], at[differ]
            if not len(at):
                return at
            assumed, ended = automaton.advance(assumed, lanes[at, step])
            count[at[ended]] -= 1
            true, ended = automaton.advance(true, lanes[at, step])
            count[at[ended]] += 1
        return at[(assumed != true) & np.append(goes_on, False)[at + 1]] + 1

    def total_bits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits that each language needs for each text, and whether the text has a letter."""
        bits, lettered = np.zeros((len(texts), len(self.automata))), np.zeros(len(texts), bool)
        parts, owners, size = [], [], 0

        def parse() -> None:
            codes, lengths = self.letters(parts)
            np.add.at(bits, owners, self.phrases(codes, lengths) * self.bits)
            starts = np.repeat(np.arange(len(parts)), lengths)
            lettered[np.array(owners)[starts[codes != _SPACE]]] = True

        for i, text in enumerate(texts):
            for start in range(0, len(text), _AT_ONCE):
                parts.append(text[start:start + _AT_ONCE])
                owners.append(i)
                size += len(parts[-1])
                if size >= _AT_ONCE:
                    parse()
                    parts, owners, size = [], [], 0
        if parts:
            parse()
        return bits, lettered


@lru_cache(maxsize=2)
def _parser(model: LanguageModel) -> _Parser:
    """The automata of a model, built once in each Python process."""
    return _Parser(model)


def fit(samples: dict[str, str]) -> LanguageModel:
    """A model from labelled text by language, which tells all of its letters apart."""
    counts = Counter(c for s in samples.values() for c in s.lower() if c.isalpha())
    alphabet = "".join(c for c, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0])))
    return LanguageModel(tuple(sorted(samples)), tuple(samples[k] for k in sorted(samples)), alphabet)


def learn(docs: DataFrame, max_docs: int = 100, max_chars: int = 60_000) -> LanguageModel:
    """Fit a model to documents with ``text`` and a non-null ``lang``.

    The sample is bounded: of each language, the ``max_docs`` different texts whose hashes are
    smallest, joined and cut at ``max_chars``. Of a text longer than that, only its start counts.
    """
    usable = (docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
              .select("lang", F.substring("text", 1, max_chars).alias("text"))
              .select("lang", "text", F.xxhash64("text").alias("at")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("at"))
    # Texts are read again by hash once the hashes are chosen, so that only chosen texts are shuffled.
    chosen = [r.at for r in usable.select("lang", "at").distinct().withColumn("n", place)
              .where(F.col("n") <= max_docs).select("at").distinct().collect()]
    texts: dict[str, set] = {}
    once = usable.where(F.col("at").isin(chosen)).groupBy("lang", "at").agg(F.min("text").alias("text"))
    for r in once.toLocalIterator():
        texts.setdefault(r.lang, set()).add((r["at"], r.text))
    return fit({k: "\n".join(t for _, t in sorted(v))[:max_chars] for k, v in texts.items()})


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to documents, from their whole texts.

    A null text, one without letters, and any text under a model without languages get
    ``und`` and 0. Of equally good languages the first by name wins.
    """
    @F.pandas_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType())]))
    def predict(text: pd.Series) -> pd.DataFrame:
        bits, lettered = _parser(model).total_bits([t or "" for t in text])
        if not model.languages:
            return pd.DataFrame({"lang": [UNDETERMINED] * len(text), "score": 0.0})
        least = bits.min(1)
        scores = 1 / np.exp2((least[:, None] - bits) * _TRUST).sum(1)
        names = np.array(model.languages, object)[bits.argmin(1)]
        return pd.DataFrame({"lang": np.where(lettered, names, UNDETERMINED), "score": np.where(lettered, scores, 0.0)})

    small_batches(docs)
    found = free_name(docs, "found")
    return (docs.withColumn(found, predict("text"))
            .select(*own_columns(docs), F.col(found)["lang"].alias(free_name(docs, "lang_pred")),
                    F.col(found)["score"].alias(free_name(docs, "score"))))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from two thirds of the labelled documents: doc_id,
    held_out (not learnt from), lang_pred and score."""
    docs = read_documents(spark, folder)
    model = learn(docs.where(~remainder_is("doc_id", 3, 1)))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", remainder_is("doc_id", 3, 1).alias("held_out"), "lang_pred", "score")
