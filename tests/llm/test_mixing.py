import re
from collections import Counter, defaultdict

import pytest
from filmlake.llm import mixing
from tests.llm.odd_rows import documents, frame, split_finely


def _targets(sizes):
    """Share 150% by weight; cut at twice the size; share the excess again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, full = 1.5 * sum(sizes.values()), set()
    while True:
        free = total - sum(2 * sizes[s] for s in full)
        weights = sum(weight[s] for s in names if s not in full)
        out = {s: 2 * sizes[s] if s in full else free * weight[s] / weights for s in names}
        above = {s for s in names if s not in full and out[s] > 2 * sizes[s]}
        if not above:
            return out
        full |= above


def test_every_source_gets_its_target(spark):
    rows = documents()
    got = mixing.plan_mix(frame(spark)).collect()
    source_of = defaultdict(Counter)
    sizes = Counter()
    for r in rows:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
        sizes[r[3]] += size
        source_of[r[0], size][r[3]] += 1
    want = _targets(sizes)
    taken = Counter()
    for r in got:
        source = next(iter(source_of[r.doc_id, r["size"]]))
        assert r.source_size == sizes[source] and r.target == pytest.approx(want[source])
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source] += r.taken
    assert len(got) == len(rows)
    assert all(taken[s] == pytest.approx(want[s], abs=1) for s in sizes)


def test_reruns_agree_and_seeds_differ(spark):
    def once(**settings):
        return sorted(map(repr, mixing.plan_mix(frame(spark), **settings).drop("row").collect()))
    assert once() == once()
    assert once() != once(seed=7)


def test_mixed_documents_are_whole_and_repeat(spark):
    docs = frame(spark)
    out = mixing.mix_documents(docs)
    assert out.columns == docs.columns
    times = Counter(tuple(r) for r in out.collect())
    assert set(times) <= {tuple(r) for r in docs.collect()} and max(times.values()) >= 2


def test_mixed_documents_do_not_follow_the_split_of_files(spark):
    docs = frame(spark)
    want = sorted(map(repr, mixing.mix_documents(docs).collect()))
    mixed = mixing.mix_documents(docs)
    with split_finely(spark):
        assert sorted(map(repr, mixed.collect())) == want


def test_empty_tables(spark):
    assert mixing.plan_mix(frame(spark, [])).count() == 0
    assert mixing.mix_documents(frame(spark, [])).count() == 0
    assert [r.taken for r in mixing.plan_mix(frame(spark, [(1, None, None, None, None, 1, "")])).collect()] == [0]
