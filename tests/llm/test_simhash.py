import random

import xxhash
from filmlake.llm import simhash
from filmlake.llm.documents import text_bytes
from tests.llm.odd_rows import documents, frame, split_finely


def _fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints):
    """Smallest id reachable over values at most two bits apart, by comparing all pairs."""
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p
    values = sorted(prints)
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    return {p: find(p) for p in prints}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    got = simhash.near_duplicate_groups(frame(spark)).df.collect()
    rows = documents()
    prints = [_fingerprint(r[1]) for r in rows]
    roots = _groups(set(prints))
    least = {}
    for r, p in zip(rows, prints):
        if r[0] is not None:
            least[roots[p]] = min(r[0], least.get(roots[p], r[0]))
    want = [(r[0], p, least.get(roots[p])) for r, p in zip(rows, prints)]
    assert sorted(((r.doc_id, r.fp % 2**64, r.component_id) for r in got), key=repr) == sorted(want, key=repr)


def test_crowded_blocks_give_the_same_links(spark):
    rng = random.Random(8)
    base = [rng.getrandbits(64) for _ in range(4)]
    prints = {b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(20))
              for b in base for _ in range(60)}
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    for most in (1, 2):
        close = {tuple(sorted((a[0], b[0]))) for a in signed for b in signed
                 if a < b and ((a[0] ^ b[0]) % 2**64).bit_count() <= most}
        for crowd in (3, 1000):
            links = simhash.close_pairs(spark.createDataFrame(signed, "fp long"), most, crowd)
            found = {r.node: r.component for r in simhash.components_of_edges(links).collect()}
            assert all(found[a] == found[b] for a, b in close)
            want = simhash.components_of_edges(spark.createDataFrame(list(close), "a long, b long")).collect()
            assert found == {r.node: r.component for r in want}


def test_one_document_of_each_group_stays(spark):
    docs = frame(spark)
    prints = [_fingerprint(r[1]) for r in documents()]
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    roots = _groups(set(prints))
    assert sorted(roots[_fingerprint(r.text)] for r in kept.collect()) == sorted(set(roots.values()))
    assert simhash.keep_one_of_each(frame(spark, [])).count() == 0


def test_unrelated_documents_stay_under_null_and_repeated_ids(spark):
    rows = [(i, text, None, None, None, 1, "k") for i, text in [
        (None, "rivers carry stones to the sea"), (None, "a lamp burns in the old tower"),
        (7, "nobody counted the white horses"), (7, "bread and salt were on the table"),
        (7, "nobody counted the white horses")]]
    kept = simhash.keep_one_of_each(frame(spark, rows)).collect()
    assert sorted(r.text for r in kept) == sorted({r[1] for r in rows})


def test_kept_documents_do_not_follow_the_split_of_files(spark):
    docs = frame(spark)
    want = sorted(map(repr, simhash.keep_one_of_each(docs).collect()))
    kept = simhash.keep_one_of_each(docs)
    with split_finely(spark):
        assert sorted(map(repr, kept.collect())) == want


def test_very_long_texts_vote_in_parts(spark):
    text = " ".join(str(i) for i in range(70_000))
    df = spark.createDataFrame([(text,)], "text string").select(simhash.fingerprints(3)(text_bytes()).alias("fp"))
    assert df.first().fp % 2**64 == _fingerprint(text)
