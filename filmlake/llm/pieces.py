"""SentencePiece encoding and decoding with a weighted finite-state transducer.

A model file is compiled into a transducer: its normaliser marks spaces, its pieces are arcs
from text to ids, and characters outside the vocabulary leave through one arc per byte. A
text composed with it is a lattice of segmentations, of which the shortest path in the
tropical semiring (weights add along a path, the least path wins) is the encoding.

In a *unigram* model an arc weighs the piece's negative score. A *BPE* model defines its
encoding by merges instead, which a weight per piece can't express, but a state can: an
encoding is what the merges give exactly if every two neighbouring pieces are what they
give for those two alone. So the state after an arc is its piece, and a next arc weighs 0
when the merges leave the two side by side, and infinity otherwise. One path has weight 0.

Pieces never cross the start of a word, a line break or, in most vocabularies, the border
between letters and other characters. There the lattice falls apart into short ones, and the
paths of words are remembered.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from filmlake.llm.documents import free_name, own_columns, read_documents, small_batches

SPACE = "▁"  # stands for a space in pieces
_WORD = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: The same with letters and other characters apart, for vocabularies that never mix them.
_LETTER = r"[^\W\d_¹²³]"  # raised digits count as word characters, but not as digits
_LETTERS_APART = re.compile(rf"{SPACE}*{_LETTER}+|{SPACE}*(?:[^\w{SPACE}\n]|[\d_¹²³])+|{SPACE}+|\n")
_REMEMBERED = 400_000  # words per Python process whose path is kept


class Transducer:
    """The compiled model: :meth:`encode` and :meth:`decode` whole texts."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        normalizer, kinds = spec.normalizer_spec, sentencepiece_model_pb2.ModelProto.SentencePiece
        if normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces or not spec.trainer_spec.byte_fallback:
            raise ValueError("needs a model with the identity normaliser and byte fallback")
        self.prefix = SPACE if normalizer.add_dummy_prefix else ""
        self.bpe = spec.trainer_spec.model_type == sentencepiece_model_pb2.TrainerSpec.BPE
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == kinds.NORMAL}
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == kinds.NORMAL}
        self.byte_ids = [i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE]
        self.longest = max(map(len, self.ids), default=1)
        mixed = any(len({bool(re.match(_LETTER, c)) for c in p.lstrip(SPACE)}) > 1 for p in self.ids)
        self.segment = _WORD if mixed else _LETTERS_APART
        self.outside = -min(self.scores.values(), default=0.0) + 10  # weight of an unknown character
        self.surfaces = [p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"" for p in spec.pieces]
        for byte, i in enumerate(self.byte_ids):
            self.surfaces[i] = bytes([byte])
        self.paths: dict[str, bytes] = {}
        self.neighbours: dict[str, dict[str, bool]] = {"": {}}  # whether merges leave two pieces side by side
        self.built: dict[str, tuple[list, list] | None] = {}

    def merged(self, text: str, whole: bool = True) -> list[str]:
        """What the model's merges make of a text: the best-scored pair first, the leftmost of
        equals. Without ``whole``, the merge that would give all of the text is left out."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (both := parts[i] + parts[after[i]]) in self.scores \
                    and (whole or len(both) < len(text)):
                heapq.heappush(waiting, (-self.scores[both], i, both))

        for i in range(len(parts)):
            offer(i)
        while waiting:
            _, i, both = heapq.heappop(waiting)
            if parts[i] is None or after[i] >= len(parts) or parts[i] + parts[after[i]] != both:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = both, None, after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(i)
            offer(before[i])
        return [p for p in parts if p is not None]

    def _growth(self, piece: str) -> tuple[list, list] | None:
        """What stands at a piece's start, and at its end, while merges build it: parts, each
        with the score of the merge that takes it up. None for a piece that merges don't
        build, or not in the order of scores."""
        if piece not in self.built:
            grown = [(piece, -math.inf)], [(piece, -math.inf)]
            if len(piece) > 1:
                halves, score = self.merged(piece, whole=False), self.scores[piece]
                sides = [self._growth(h) for h in halves]
                if len(halves) != 2 or None in sides or any(len(h) > 1 and self.scores[h] < score for h in halves):
                    grown = None
                else:
                    grown = tuple([*side[:-1], (side[-1][0], score), (piece, -math.inf)]
                                  for side in (sides[0][0], sides[1][1]))
            self.built[piece] = grown
        return self.built[piece]

    def _stay_apart(self, last: str, piece: str) -> bool:
        """Whether merges leave two pieces side by side: no part at the end of the first merges
        with one at the start of the second before either is taken up on its own side."""
        left, right = self._growth(last) if last else None, self._growth(piece)
        if left is None or right is None:
            return self.merged(last + piece) == [p for p in (last, piece) if p]
        ends, starts, i, j = left[1], right[0], 0, 0
        while True:
            (end, end_until), (start, start_until) = ends[i], starts[j]
            score = self.scores.get(end + start, -math.inf)
            if score > end_until and score >= start_until and score > -math.inf:
                return False  # of equal scores the leftmost merge comes first
            if end_until == start_until == -math.inf:
                return True
            if end_until >= start_until:
                i += 1
            else:
                j += 1

    def weight(self, last: str, piece: str) -> float:
        """Weight of the arc for ``piece`` (in the vocabulary or one character) after ``last``."""
        if not self.bpe:
            return -self.scores.get(piece, -self.outside)
        return 0.0 if self._stay_apart(last, piece) else math.inf

    def shortest(self, text: str) -> list[str]:
        """The pieces on the shortest path through a text's lattice."""
        if self.bpe:
            return self._free_path(text)
        distance, last, start = [0.0] + [math.inf] * len(text), [""] * (len(text) + 1), [0] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            for begin in range(max(0, end - self.longest), end):
                piece = text[begin:end]
                if piece in self.ids or end - begin == 1:
                    if (far := distance[begin] + self.weight(last[begin], piece)) < distance[end]:
                        distance[end], last[end], start[end] = far, piece, begin
        out, end = [], len(text)
        while end:
            out.append(last[end])
            end = start[end]
        return out[::-1]

    def _free_path(self, text: str) -> list[str]:
        """The one path of weight 0. With weights of 0 and infinity only, the first path that
        gets through is the shortest, so long pieces are tried first. Only one path of weight 0
        leads to any place, so a place that once led nowhere always does."""
        ids, neighbours, out = self.ids, self.neighbours, [""]
        at, size, blocked = 0, len(text), set()
        while at < len(text):
            size = min(size, self.longest, len(text) - at)
            last = out[-1]
            if (known := neighbours.get(last)) is None:
                known = {}
                if last in ids:  # characters outside the vocabulary are too many to remember
                    neighbours[last] = known
            while size:
                piece = text[at:at + size]
                if (piece in ids or size == 1) and at + size not in blocked:
                    if (apart := known.get(piece)) is None:
                        apart = not self.weight(last, piece)
                        if piece in ids:
                            known[piece] = apart
                    if apart:
                        break
                size -= 1
            if size:
                out.append(piece)
                at, size = at + size, self.longest
            else:
                blocked.add(at)
                size = len(out.pop())
                at, size = at - size, size - 1
        return out[1:]

    def _path(self, segment: str) -> bytes:
        """Ids of a word with the spaces before it, as packed 32-bit numbers."""
        word = segment.lstrip(SPACE)
        spaces = len(segment) - len(word)
        pieces = self.shortest(SPACE * bool(spaces) + word) if word else []
        if self.bpe:  # runs of spaces merge last, and only with each other
            if spaces and pieces and pieces[0] != SPACE:
                spaces -= 1
            elif spaces and pieces:
                pieces = pieces[1:]
            if spaces:
                pieces = self.merged(SPACE * spaces) + pieces
        elif spaces > bool(word):
            pieces = self.shortest(segment)
        ids: list[int] = []
        for p in pieces:
            ids += [self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.encode("utf-8", "replace")]
        return pack(f"<{len(ids)}i", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as packed 32-bit numbers."""
        if not text:
            return b""
        segments = self.segment.findall(self.prefix + text.replace(" ", SPACE))
        out = list(map(self.paths.get, segments))
        for i in [i for i, path in enumerate(out) if path is None]:
            segment = segments[i]
            if (path := self.paths.get(segment)) is None:  # it may have come up since
                path = self._path(segment)
                if len(self.paths) < _REMEMBERED and len(segment) < 64:
                    self.paths[segment] = path
            out[i] = path
        return b"".join(out)

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def compiled(model: bytes) -> Transducer:
    """The transducer of a model file's content, built once in each Python process."""
    return Transducer(model)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _lists(packed: list[bytes | None]) -> pa.ListArray:
    """Packed ids of many texts as lists; None gives null."""
    ends = np.cumsum([0] + [len(p or b"") // 4 for p in packed])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32(), mask=np.array([p is None for p in packed] + [False])),
                                    pa.array(np.frombuffer(b"".join(p or b"" for p in packed), "<i4")))


def encoder(model: bytes):
    """A function of a text column giving its ids, ``array<int>``; null stays null, and an
    empty text has no ids."""
    @F.arrow_udf("array<int>")
    def encode(text: pa.Array) -> pa.Array:
        transducer = compiled(model)
        return _lists([None if t is None else transducer.encode(t) for t in text.to_pylist()])
    return encode


def decoder(model: bytes):
    """A function of a column of ids giving their text; null stays null."""
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        transducer = compiled(model)
        return pa.array([None if i.values is None else transducer.decode(i.values.to_numpy(zero_copy_only=False).tolist())
                         for i in ids], pa.string())
    return decode


def round_trip(model: bytes):
    """A function of a text column giving its ``ids`` and whether they decode to the same text.

    One function does both, as Spark would encode again for a decoder that reads an encoder's
    result in the same stage.
    """
    @F.arrow_udf("ids array<int>, exact boolean")
    def code(text: pa.Array) -> pa.Array:
        transducer, packed, exact = compiled(model), [], []
        for t in text:
            t = t.as_py()
            packed.append(None if t is None else transducer.encode(t))
            exact.append(t is None or transducer.decode(np.frombuffer(packed[-1], "<i4").tolist()) == t)
        return pa.StructArray.from_arrays([_lists(packed), pa.array(exact, pa.bool_())], ["ids", "exact"])
    return code


def encode_documents(docs: DataFrame, model: bytes | None = None) -> DataFrame:
    """Add each text's ``ids``, their number ``n_ids``, and ``exact``: whether decoding the ids
    gives the text back. The only texts that can't come back exactly hold the space mark
    itself, which decodes as a space. A null text gives null ids and counts as 0 ids."""
    small_batches(docs)
    coded = free_name(docs, "coded")
    ids, exact = F.col(coded)["ids"], F.col(coded)["exact"]
    # A null array has a size of null or -1, depending on the session.
    return docs.withColumn(coded, round_trip(model or read_model())("text")).select(
        *own_columns(docs), ids.alias(free_name(docs, "ids")), F.greatest(F.size(ids), F.lit(0)).alias(free_name(docs, "n_ids")),
        exact.alias(free_name(docs, "exact")))


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, their number, and whether they decode to the same text."""
    return encode_documents(read_documents(spark, folder).select("doc_id", "text")).drop("text")
