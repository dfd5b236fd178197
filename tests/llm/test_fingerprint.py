import hashlib
import random

import numpy as np
import pytest
from filmlake.llm import fingerprint
from tests.conftest import sf_dir
from tests.llm.odd_rows import documents, frame


def test_spans_and_common_extensions_equal_comparing_text():
    rng = random.Random(2)
    a, b = ("".join(rng.choices("ab", k=300)) for _ in range(2))
    b = b[:100] + a[50:200] + b[100:]
    one, two = (fingerprint.PrefixHashes(fingerprint._points(t)) for t in (a, b))
    ours, theirs = one.spans(12), two.spans(12)
    for _ in range(2000):
        i, j, n = rng.randrange(289), rng.randrange(289), rng.randrange(12)
        assert (ours[i] == theirs[j]) == (a[i:i + 12] == b[j:j + 12])
        assert (one.span(i, n) == two.span(j, n)) == (a[i:i + n] == b[j:j + n])
        common = next((k for k, (x, y) in enumerate(zip(a[i:], b[j:])) if x != y), min(len(a) - i, len(b) - j))
        assert one.common_extension(i, two, j) == common


def test_likeness_estimates_common_spans():
    rng = random.Random(3)
    text = "".join(rng.choices("abcdefghij ", k=20_000))
    other = text[:10_000] + "".join(rng.choices("abcdefghij ", k=10_000))
    prints = [fingerprint.sketch(fingerprint.PrefixHashes(fingerprint._points(t))) for t in (text, other)]
    assert fingerprint.likeness(*prints) == pytest.approx(1 / 3, abs=0.2)
    assert fingerprint.likeness(prints[0], prints[0]) == 1
    assert fingerprint.likeness(np.zeros(0), prints[0]) == 0 and fingerprint.likeness(np.zeros(0), np.zeros(0)) == 1


def _edited(texts):
    for own, after in zip(texts, texts[1:] + texts[:1]):
        half = len(own) // 2
        yield hashlib.sha256((own[:len(own) - half] + after[:half]).encode()).hexdigest(), len(own)


def test_next_documents_are_found_across_ranges(spark):
    docs = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet").select("doc_id", "text")
    rows = docs.orderBy("doc_id").collect()
    got = fingerprint.compare_with_edits(docs).orderBy("doc_id").collect()
    assert [(r.edited_sha256, r.n_chars) for r in got] == list(_edited([r.text for r in rows]))
    assert all(r.common_prefix >= r.n_chars - r.n_chars // 2 for r in got)
    prints = {}
    assert all(prints.setdefault(t.text, r.fingerprint) == r.fingerprint for r, t in zip(got, rows))


def test_odd_rows(spark):
    got = fingerprint.compare_with_edits(frame(spark)).collect()
    assert len(got) == len(documents())
    assert sorted(r.n_chars for r in got) == sorted(len(r[1] or "") for r in documents())
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert fingerprint.compare_with_edits(frame(spark, [])).count() == 0
    alone = fingerprint.compare_with_edits(frame(spark, [(7, "alone", None, None, None, 1, "")])).collect()
    assert [(r.doc_id, r.edited_sha256, r.near_next) for r in alone] == [(7, hashlib.sha256(b"aloal").hexdigest(), 1.0)]
