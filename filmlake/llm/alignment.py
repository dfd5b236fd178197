"""Cross-tokenizer alignment: which tokens of two tokenizers cover the same bytes.

Two tokenizers cut one text at different places. Where both cut, the text falls into groups,
each with a few tokens of one (A) and of the other (B). All tokens are sorted by their start,
and the running maximum of their ends tells the groups apart: a token that starts where
everything before it has ended opens a group. Within a group, tokens whose bytes overlap are
linked. How often the whole corpus links two ids tells which id of A stands for an id of B, for
carrying embeddings or scores from one vocabulary over to the other.

Alignment is a matter of one text, and NumPy does it for a batch of texts at once. Where no token
of either vocabulary crosses a single space between words, each different word of a batch is
encoded once. Spark counts the links of the corpus by id pair and joins the counts back to the
documents' own pairs.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from filmlake.llm.documents import free_name, number_rows, own_columns, read_documents, small_batches
from filmlake.llm.pieces import SPACE, read_model
from filmlake.storage.scratch import store

_ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups string, "
            "links array<struct<a:int,b:int,times:int>>")


def byte_of_symbol() -> dict[str, int]:
    """The byte that each symbol of a byte-level vocabulary stands for: visible Latin-1 characters
    are their own code, and the other bytes, in order, have the symbols from 256 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


#: How a byte-level vocabulary of this kind cuts a text before its merges apply.
_CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words of characters that every version of Unicode puts into the same classes.
_PLAIN = re.compile(r"[!-~À-ɏ]+").fullmatch


def fast_encoding(byte_level: str, surfaces: list[bytes]) -> tiktoken.Encoding | None:
    """An encoder that gives a tokenizer file's ids for plain words, several times faster. None for a
    file with rules of its own, or whose ids don't follow its merges."""
    spec = json.loads(byte_level)
    model, cuts = spec["model"], spec["pre_tokenizer"] or {}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model.get("merges", [])]
    if (model["type"] != "BPE" or spec["normalizer"] or model.get("ignore_merges") or cuts.get("type") != "ByteLevel"
            or cuts.get("add_prefix_space") or not cuts.get("use_regex", True) or merged != sorted(set(merged))
            or any(i >= merged[0] for i in range(len(surfaces)) if len(surfaces[i]) == 1)):
        return None
    special = {t["id"] for t in spec["added_tokens"]}
    ranks = {s: i for i, s in enumerate(surfaces) if s and i not in special}
    return tiktoken.Encoding("plain", pat_str=_CUTS, mergeable_ranks=ranks, special_tokens={})


class _Side:
    """One tokenizer's ids: the bytes that each stands for, and how many."""

    def __init__(self, surfaces: list[bytes]):
        self.surfaces = surfaces
        self.sizes = np.array([len(s) for s in surfaces])

    def exact(self, words: list[bytes], ids: list[list[int]]) -> np.ndarray:
        """Whether each word's ids give the word back."""
        return np.array([b"".join(map(self.surfaces.__getitem__, i)) == w for w, i in zip(words, ids)], bool)

    @staticmethod
    def gather(ids: list[list[int]], words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a sequence of words, one after the other, and their number for each word."""
        sizes = np.array(list(map(len, ids)), np.int64)
        flat, each = np.fromiter(chain.from_iterable(ids), np.int64, sizes.sum()), sizes[words]
        before = np.cumsum(sizes)[words] - np.cumsum(each)  # both ends, so the sizes cancel out
        return flat[np.arange(each.sum()) + np.repeat(before, each)], each


class Aligner:
    """Two tokenizers: A, byte-level BPE from its JSON file's content, which sees a space and the
    text, and B, a SentencePiece model's content, which adds that space itself."""

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
        self.a_tokenizer = Tokenizer.from_str(byte_level)
        self.a_tokenizer.encode_special_tokens = True  # their strings in a text are plain text
        symbols = byte_of_symbol()
        names = map(self.a_tokenizer.id_to_token, range(self.a_tokenizer.get_vocab_size()))
        self.a = _Side([bytes(map(symbols.get, t)) if t and set(t) <= symbols.keys() else b"" for t in names])
        self.fast = fast_encoding(byte_level, self.a.surfaces)
        self.b_tokenizer = own = SentencePieceProcessor(model_proto=pieces)
        self.b = _Side([bytes([int(own.id_to_piece(i)[1:-1], 16)]) if own.is_byte(i)
                        else b"" if own.is_control(i) or own.is_unknown(i)
                        else own.id_to_piece(i).replace(SPACE, " ").encode() for i in range(own.get_piece_size())])
        crossing = any(re.search(r"\S ", s.decode("utf-8", "replace")) for side in (self.a, self.b) for s in side.surfaces)
        self.border = re.compile(r"(?!)" if crossing else r"(?<=\S) (?=\S)")
        # Every id as text with the mark that may follow it: inside a side, after A, after a group.
        self.written = [f"{i}{mark}" for side, marks in ((self.a, ",|"), (self.b, ",;"))
                        for mark in marks for i in range(len(side.surfaces))]

    def encode_a(self, words: list[str]) -> list[list[int]]:
        """A's ids of words, each with a space before it."""
        plain = [self.fast is not None and _PLAIN(w) is not None for w in words]
        others = iter(self.a_tokenizer.encode_batch([" " + w for w, p in zip(words, plain) if not p],
                                                    add_special_tokens=False))
        return [self.fast.encode_ordinary(" " + w) if p else next(others).ids for w, p in zip(words, plain)]

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """Counts, groups and links of every text; zeros for texts without tokens."""
        split = [self.border.split(t) if t else [] for t in texts]
        known: dict[str, int] = {}
        words = np.array([known.setdefault(w, len(known)) for some in split for w in some], np.int64)
        owner = np.repeat(np.arange(len(texts)), list(map(len, split)))
        a_ids, b_ids = self.encode_a(list(known)), self.b_tokenizer.encode(list(known), num_threads=1)
        spaced = [(" " + w).encode("utf-8", "replace") for w in known]  # both see a space before every word
        exact = self.a.exact(spaced, a_ids) & self.b.exact(spaced, b_ids)
        whole = np.bincount(owner, ~exact[words], len(texts)) == 0
        words, owner = words[whole[owner]], owner[whole[owner]]
        (a, a_each), (b, b_each) = self.a.gather(a_ids, words), self.b.gather(b_ids, words)
        a_text, b_text = np.repeat(owner, a_each), np.repeat(owner, b_each)
        n_a, n_b = (np.bincount(t, minlength=len(texts)) for t in (a_text, b_text))
        # Texts follow each other, so that one place in bytes serves for all of them.
        a_ends, b_ends = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        a_starts, b_starts = a_ends - self.a.sizes[a], b_ends - self.b.sizes[b]

        starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
        order = np.lexsort((ends, starts))
        reached = np.maximum.accumulate(ends[order])
        opens = np.ones(len(order), bool)
        opens[1:] = starts[order[1:]] >= reached[:-1]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(opens) - 1
        a_group, b_group = group[:len(a)], group[len(a):]
        a_closes, b_closes = (np.diff(g, append=-1) != 0 for g in (a_group, b_group))
        n_groups = np.bincount(a_text[a_closes], minlength=len(texts))

        # A's tokens of a group are written before B's.
        written = np.empty(len(order), np.int64)
        written[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a + len(self.a.sizes) * a_closes
        written[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = (
            b + len(self.b.sizes) * b_closes + 2 * len(self.a.sizes))
        parts = list(map(self.written.__getitem__, written.tolist()))
        cuts = np.cumsum(np.append(0, n_a + n_b)).tolist()
        groups = ["".join(parts[i:j])[:-1] for i, j in zip(cuts, cuts[1:])]

        first, after = np.searchsorted(b_ends, a_starts, "right"), np.searchsorted(b_starts, a_ends)
        each = after - first
        linked_a = np.repeat(np.arange(len(a)), each)
        linked_b = np.arange(len(linked_a)) + np.repeat(first - np.cumsum(each) + each, each)
        pairs, times = np.unique((a_text[linked_a] * len(self.a.sizes) + a[linked_a]) * len(self.b.sizes)
                                 + b[linked_b], return_counts=True)
        a_and_text, pair_b = np.divmod(pairs, len(self.b.sizes))
        owner, pair_a = np.divmod(a_and_text, len(self.a.sizes))
        links = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(v, pa.int32()) for v in (pair_a, pair_b, times)], ["a", "b", "times"]))
        n_links = np.bincount(a_text[linked_a], minlength=len(texts))
        return pa.StructArray.from_arrays(
            [*[pa.array(v, pa.int64()) for v in (n_a, n_b, n_groups, n_links)], pa.array(groups, pa.string()), links],
            ["n_a", "n_b", "n_groups", "n_links", "groups", "links"])


@lru_cache(maxsize=2)
def _aligner(byte_level: str, pieces: bytes) -> Aligner:
    """An aligner built once in each Python process."""
    return Aligner(byte_level, pieces)


def read_byte_level(path: str | None = None) -> str:
    """A tokenizer file's content; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def align_tokens(docs: DataFrame, byte_level: str | None = None, pieces: bytes | None = None) -> DataFrame:
    """Add how two tokenizers' tokens of each text go together.

    ``n_a`` and ``n_b`` count the tokens, ``n_groups`` the groups and ``n_links`` the pairs of
    tokens with bytes in common. ``groups`` lists ids as ``a1,a2|b1;a3|b2,b3``, groups being
    separated by semicolons. ``links`` has each linked pair of ids and how often the text has it.
    Null and empty texts, and texts that either tokenizer's tokens don't give back exactly (such
    as one with SentencePiece's own space mark), have no tokens: zeros, no groups and no links.
    """
    byte_level, pieces = byte_level or read_byte_level(), pieces or read_model()

    @F.arrow_udf(_ALIGNED)
    def align(text: pa.Array) -> pa.Array:
        return _aligner(byte_level, pieces).align(text.to_pylist())

    small_batches(docs)
    aligned = free_name(docs, "aligned")
    added = ("n_a", "n_b", "n_groups", "n_links", "groups", "links")
    return docs.withColumn(aligned, align("text")).select(
        *own_columns(docs), *[F.col(aligned)[c].alias(free_name(docs, c)) for c in added])


def count_links(links: DataFrame) -> DataFrame:
    """How often the corpus links each pair of ids (``a``, ``b``), and whether no other id of A is
    linked with that id of B more often (``best``), from rows of (a, b, times)."""
    counts = store(links.groupBy("a", "b").agg(F.sum("times").alias("count")), "link-counts").df
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of every document align: counts, the digest of its groups, how many links are
    the corpus's most frequent ones of their B id, and the sum of all links' corpus-wide counts."""
    docs, row = number_rows(read_documents(spark, folder).select("doc_id", "text"))
    figures = ["n_a", "n_b", "n_groups", "n_links"]
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned = store(align_tokens(docs).select("doc_id", row, *figures, digest.alias("groups_sha256"), "links"),
                    "aligned").df
    links = aligned.select(row, F.explode("links").alias("link")).select(row, "link.*")
    counts = store(count_links(links.drop(row)), "counted-links").df
    sums = links.join(counts, ["a", "b"]).groupBy(row).agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return aligned.drop("links").join(sums, row, "left").select(
        "doc_id", *figures, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")],
        "groups_sha256")
