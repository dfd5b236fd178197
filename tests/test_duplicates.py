"""People entered twice: the edit-distance join finds what a comparison of all pairs finds."""

import random
from itertools import combinations

import pytest

from filmlake.functions.text import normalise_title_text
from filmlake.operators.edits import one_edit_pairs
from filmlake.queries.people import duplicate_artist_candidates
from tests.conftest import sf_dir

MAX_YEAR = 2026


def _distance(a, b):
    """Edit distance if it is at most 1, else 2."""
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if len(b) - len(a) <= 1 and b[at + 1:] == a[at + (len(a) == len(b)):] else 2


def _candidates(rows):
    people = {}
    for key, name, birth, known in rows:
        names, years, titles = people.setdefault(key, (set(), set(), set()))
        if name and (plain := normalise_title_text(name)):
            names.add(plain)
        if birth is not None and 1000 <= birth <= MAX_YEAR:
            years.add(birth)
        titles.update(t for t in (known or "").strip(" \t").split(",") if t)
    by_title = {}
    for key, (_, _, titles) in people.items():
        for t in titles:
            by_title.setdefault(t, []).append(key)
    out = []
    for a, b in {tuple(sorted(p)) for keys in by_title.values() for p in combinations(keys, 2)}:
        (names_a, years_a, titles_a), (names_b, years_b, titles_b) = people[a], people[b]
        near = min((_distance(x, y) for x in names_a for y in names_b), default=2)
        if near < 2 and (not years_a or not years_b or years_a & years_b):
            out.append((a, b, near, len(titles_a & titles_b)))
    return sorted(out)


def _made_up_people():
    """People made up for the test, many with nearly the same name and few known-for titles."""
    rng = random.Random(11)
    names = ["Ana Lima", "ana  lima", "Ana Lina", "An Lima", "Ana Limaa", "Aan Lima", "Ånä Lima", "Straße", "STRASSE", "", None,
             "aa", "a", "aaa", "漢字", "漢", " ", "\"Ana Lima", "Ana Lima " * 30]
    known = ["tt1", "tt1,tt2", "tt2,tt2", ",tt3,", " tt1", None, "", "tt4,tt5,tt1"]
    return [(f"nm{rng.randrange(120):03}", rng.choice(names), rng.choice([None, None, 1950, 1951, 900, 9999]), rng.choice(known))
            for _ in range(220)]


def test_candidates_equal_a_comparison_of_all_pairs(spark, tmp_out):
    rows = _made_up_people()
    spark.createDataFrame([(k, n, b, None, None, t) for k, n, b, t in rows],
                          "nconst STRING, primaryName STRING, birthYear INT, deathYear INT, primaryProfession STRING, "
                          "knownForTitles STRING").write.parquet(f"{tmp_out}/name_basics.parquet")
    got = sorted(tuple(r) for r in duplicate_artist_candidates(spark, tmp_out, MAX_YEAR).collect())
    assert got == _candidates(rows) and len(got) > 50


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_candidates_on_landed_people(spark, scale):
    base = sf_dir(scale)
    rows = spark.read.parquet(f"{base}/name_basics.parquet").select(
        "nconst", "primaryName", "birthYear", "knownForTitles").collect()
    got = sorted(tuple(r) for r in duplicate_artist_candidates(spark, base, MAX_YEAR).collect())
    assert got == _candidates([tuple(r) for r in rows if r.nconst is not None])


def test_no_cross_join(spark):
    df = spark.createDataFrame([("a", "x", "t")], "k STRING, n STRING, w STRING")
    plan = one_edit_pairs(df, "k", "n", "w")._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


@pytest.mark.parametrize("few", [0, 3, 1000])
def test_pairs_under_values_with_few_or_many_rows(spark, few):
    rng = random.Random(5)
    rows = [(f"k{rng.randrange(60):02}", "".join(rng.choices("ab", k=rng.randrange(5))), f"w{int(rng.random() ** 2 * 40)}")
            for _ in range(200)]
    want = {}
    for (a, x, v), (b, y, w) in combinations(sorted(rows), 2):
        if a != b and v == w and _distance(x, y) < 2:
            least, values = want.get((a, b), (2, set()))
            want[a, b] = min(least, _distance(x, y)), values | {w}
    got = one_edit_pairs(spark.createDataFrame(rows, "k STRING, t STRING, w STRING"), "k", "t", "w", few).collect()
    assert sorted(tuple(r) for r in got) == sorted((a, b, d, len(ws)) for (a, b), (d, ws) in want.items())
