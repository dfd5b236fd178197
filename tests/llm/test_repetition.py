import random
import zlib

from filmlake.llm import repetition
from tests.llm.odd_rows import documents, frame


def _runs(words, least=12):
    """All runs, by trying every period and every place."""
    found = {}
    n = len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= 2 * period:
                found.setdefault((start, end), period)  # smaller periods come first
            start = end - period + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items() if e - s >= max(least, 2 * p)),
                  key=lambda r: (r[0], r[2]))


def _collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts(n=300):
    """Texts made up for the test: random words, periodic tails, repeats of repeats."""
    rng = random.Random(3)
    out = []
    for _ in range(n):
        words = [rng.choice("abcd"[:rng.randrange(1, 5)]) for _ in range(rng.randrange(0, 60))]
        if rng.random() < 0.5:
            unit = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 12))]
            words += (unit * 9)[:rng.randrange(1, 80)] + [rng.choice("ab")] * rng.randrange(0, 3)
        out.append(" ".join(words * rng.choice([1, 1, 2, 3])))
    return out


def test_runs_equal_a_search_of_every_period(spark):
    rows = [(i, t) for i, t in enumerate(_texts())]
    for least in (12, 5):
        got = {r.doc_id: r for r in repetition.find_periodic_runs(
            spark.createDataFrame(rows, "doc_id long, text string"), least).collect()}
        for i, text in rows:
            want = _runs(text.split(), least)
            assert [tuple(r) for r in got[i].runs] == want, text
            assert got[i].collapsed == _collapsed(text.split(), want)


def test_long_periodic_text():
    rng = random.Random(1)
    codes = [rng.randrange(50) for _ in range(700)]
    codes = [rng.randrange(50, 90) for _ in range(500)] + (codes * 30)[:20_000]
    assert {k: v for k, v in repetition.periodic_runs(codes).items() if v - k[0] > 1_000} == {(500, 700): 20_499}


def test_odd_rows(spark):
    docs = frame(spark)
    found = repetition.find_periodic_runs(docs)
    assert found.columns == [*docs.columns, "runs", "collapsed"]
    got = {(r.doc_id, zlib.crc32((r.text or "").encode())): r for r in found.collect()}
    for doc_id, text, *_ in documents():
        r = got[doc_id, zlib.crc32((text or "").encode())]
        words = (text or "").encode().split()
        if len(words) > 1000:  # one word, repeated
            assert [tuple(x) for x in r.runs] == [(0, len(words), 1)] and r.collapsed == "word"
        else:
            assert [tuple(x) for x in r.runs] == _runs(words)
    assert repetition.report_periodic_runs(frame(spark, [])).count() == 0


def test_clashing_and_dotted_columns(spark):
    docs = spark.createDataFrame([("a " * 20, 1, 2)], ["text", "runs", "meta.url"])
    row = repetition.find_periodic_runs(docs).first().asDict()
    assert (row["runs"], row["meta.url"], row["collapsed"]) == (1, 2, "a")
    assert [tuple(r) for r in row["_runs"]] == [(0, 20, 1)]
