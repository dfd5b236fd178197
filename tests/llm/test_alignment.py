import os
import random
from collections import Counter

from filmlake.llm import alignment
from filmlake.llm.pieces import read_model
from sentencepiece import SentencePieceProcessor
from tests.llm.odd_rows import documents, frame
from tokenizers import Tokenizer

ODD = ["", None, "a", " lead", "two  spaces ", "tab\tand\nline\r\n", "<s>", "<|endoftext|> text", "x▁y", "    a",
       "naïve café 漢字かな交じり", "👩‍👩‍👧 🇫🇷 family", "\x00\x01 zero", "it's we'll 'd", "1234567890 3.14", "é é", "\x1c a \x85 b",
       "def f(x):\n    return x  # comment", "word" * 50, "ﬁ ½ ²", "-" * 70 + " " + "=" * 40]


def _plain(text):
    """Tokens of a whole text at once, their groups, and all overlapping pairs, by definition."""
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_proto=read_model())
    symbols = alignment.byte_of_symbol()
    if not text:
        return [], [], "", Counter()

    def spans(ids, surfaces):
        out, at = [], 0
        for i, s in zip(ids, surfaces):
            out.append((i, at, at + len(s)))
            at += len(s)
        return out
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    a_bytes = [bytes(symbols[c] for c in a.id_to_token(i)) for i in a_ids]
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
               for i in b_ids]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], [], "", Counter()
    a_spans, b_spans = spans(a_ids, a_bytes), spans(b_ids, b_bytes)
    borders = sorted({e for *_, e in a_spans} & {e for *_, e in b_spans})
    groups = [tuple(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a_spans, b_spans))
              for start, end in zip([0, *borders], borders)]
    links = Counter((i, j) for i, s, e in a_spans for j, t, f in b_spans if s < f and t < e)
    return a_ids, b_ids, ";".join("|".join(g) for g in groups), links


def _texts():
    rng = random.Random(4)
    parts = ["the ", "river", " stone,", "\n", "  ", "é", "漢字", " x1", "'s", " ", "…", "Zürich ", "\t", "👍", "=="]
    return ODD + ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(80)]


def test_alignment_equals_its_definition(spark):
    rows = list(enumerate(_texts()))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in alignment.align_tokens(docs).collect()}
    for i, text in rows:
        a, b, groups, links = _plain(text)
        r = got[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (
            len(a), len(b), groups.count("|"), sum(links.values()), groups), text
        assert {(x.a, x.b): x.times for x in r.links} == links


def test_fast_ids_are_the_tokenizers_own():
    aligner = alignment.Aligner(alignment.read_byte_level(), read_model())
    assert aligner.fast is not None
    rng = random.Random(6)
    letters = [chr(c) for c in [*range(0x21, 0x7F), *range(0xC0, 0x250)]]
    words = ["".join(rng.choices(letters[:rng.choice([94, 94, 500])], k=rng.randrange(1, 12))) for _ in range(20_000)]
    own = aligner.a_tokenizer.encode_batch([" " + w for w in words], add_special_tokens=False)
    assert aligner.encode_a(words) == [e.ids for e in own]


def test_corpus_counts(spark, tmp_out):
    rows = [(i, t) for i, t in enumerate(_texts())] + [(5, "the river"), (5, "the river")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_out}/documents.parquet")
    plain = [(i, _plain(t)[3]) for i, t in rows]
    counts = sum((links for _, links in plain), Counter())
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    want = sorted((i, sum(n for p, n in links.items() if counts[p] == most[p[1]]),
                   sum(n * counts[p] for p, n in links.items())) for i, links in plain)
    found = alignment.align_documents(spark, tmp_out).collect()
    assert sorted((r.doc_id, r.n_best, r.count_sum) for r in found) == want
    assert all((r.groups_sha256 == "") == (r.n_a == 0) for r in found)


def test_odd_rows(spark):
    docs = frame(spark)
    found = alignment.align_tokens(docs)
    assert found.columns[:len(docs.columns)] == docs.columns and found.count() == len(documents())
    assert alignment.align_tokens(frame(spark, [])).count() == 0
    clash = spark.createDataFrame([("a b", 1, 2)], ["text", "links", "meta.url"])
    row = alignment.align_tokens(clash).first().asDict()
    assert (row["links"], row["meta.url"], row["n_groups"], len(row["_links"])) == (1, 2, 2, 2)
