"""Properties: list splitting, year cleaning and independence from partitioning."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from filmlake.plans import catalogue as cat
from filmlake.queries import audits, credits, titles
from tests.conftest import rows_of, sf_dir

# Made-up list fields: short pieces, empty pieces, padding and NULL.
piece = st.sampled_from(["actor", "writer", "", " a ", "Drama", "x"])
list_field = st.one_of(st.none(), st.lists(piece, min_size=1, max_size=4).map(",".join),
                       st.just("   "))
year = st.one_of(st.none(), st.integers(min_value=-5, max_value=10000))

SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(list_field, min_size=0, max_size=12))
def test_bridge_rows_equal_summed_list_lengths(spark, fields):
    rows = [(f"nm{i}", f) for i, f in enumerate(fields)]
    df = spark.createDataFrame(rows, "nconst STRING, primaryProfession STRING")
    expected = sum(f.count(",") + 1 for f in fields if f is not None and f.strip(" \t"))
    assert cat.artist_professions(df).count() == expected


@SETTINGS
@given(st.lists(st.tuples(year, year), min_size=1, max_size=12), st.integers(1000, 2100))
def test_cleaning_twice_equals_once(spark, years, max_year):
    rows = [(f"nm{i}", "n", b, d) for i, (b, d) in enumerate(years)]
    df = spark.createDataFrame(rows, "nconst STRING, primaryName STRING, birthYear INT, deathYear INT")
    once = cat.artists(df, max_year)
    twice = cat.artists(once.withColumnRenamed("artistId", "nconst"), max_year)
    assert rows_of(once) == rows_of(twice)
    for r in once.collect():
        for v in (r.birthYear, r.deathYear):
            assert v is None or 1000 <= v <= max_year


@pytest.mark.parametrize("job", [titles.rank_titles_within_genre, titles.genre_pair_counts,
                                 credits.costar_pair_counts, audits.duplicate_key_report,
                                 titles.top_genres_by_decade])
def test_results_do_not_depend_on_partitioning(spark, job):
    base = sf_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = rows_of(job(spark, base))
        spark.conf.set("spark.sql.shuffle.partitions", "29")
        many = rows_of(job(spark, base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert few == many


# Made-up membership lists: a few sets over a small universe with one item in most sets.
membership = st.lists(
    st.tuples(st.integers(0, 14), st.sampled_from(["hub", "a", "b", "c", "d", "e", "f", "g"])),
    min_size=0, max_size=60)


@SETTINGS
@given(membership, st.sampled_from([0.5, 0.6, 0.8, 1.0]))
def test_exact_similarity_join_matches_all_pairs(spark, rows, threshold):
    from itertools import combinations

    from filmlake.operators.similarity import similar_sets_exact
    sets = {}
    for s, item in rows:
        sets.setdefault(f"s{s:02d}", set()).add(item)
    sets = {k: v for k, v in sets.items() if len(v) >= 3}
    want = set()
    for a, b in combinations(sorted(sets), 2):
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold:
            want.add((a, b))
    df = spark.createDataFrame([(f"s{s:02d}", i) for s, i in rows] or [("s99", "x")],
                               "s STRING, i STRING")
    got = {(r.a, r.b) for r in similar_sets_exact(df, "s", "i", 3, threshold).collect()}
    assert got == want


scored_rows = st.lists(st.tuples(st.sampled_from(["Drama", "Comedy", None]),
                                 st.one_of(st.none(), st.sampled_from([1.0, 5.5, 7.0, 9.9]))),
                       min_size=0, max_size=40)


@SETTINGS
@given(scored_rows)
def test_ranks_from_counts_equal_window_ranks(spark, rows):
    from filmlake.operators.ranking import rank_by_counting, rank_within
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)] or [(0, None, None)],
                               "id INT, g STRING, v DOUBLE")
    by_counts = {r.id: r["rank"] for r in rank_by_counting(df, ["g"], "v").collect()}
    by_window = {r.id: r["rank"] for r in rank_within(df, ["g"], "v").collect()}
    assert by_counts == by_window


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(0, 6)), min_size=0, max_size=30), st.integers(1, 8))
def test_global_top_k_keeps_ties(spark, scores, k):
    from filmlake.operators.ranking import top_k_overall
    df = spark.createDataFrame([(i, v) for i, v in enumerate(scores)] or [(0, None)],
                               "id INT, v INT")
    rows = [(i, v) for i, v in enumerate(scores)] or [(0, None)]
    present = [v for _, v in rows if v is not None]
    want = {}
    for i, v in rows:
        rank = 1 + sum(1 for x in present if x > v) if v is not None else 1 + len(present)
        if rank <= k:
            want[i] = rank
    got = {r.id: r["rank"] for r in top_k_overall(df, "v", k).collect()}
    assert got == want


@SETTINGS
@given(st.lists(st.sampled_from(["p0", "p0", "p0", "p1", "p2", "p3", "p4", "p5", "p6", "p7"]),
                min_size=1, max_size=300), st.integers(1, 6))
def test_heavy_hitter_bounds_with_few_counters(spark, people, parts):
    from collections import Counter

    from filmlake.operators.sketches import heavy_hitters
    counters, support = 16, 0.3
    df = spark.createDataFrame([(p,) for p in people], "nconst STRING").repartition(parts)
    got = {r.nconst: r["count"] for r in heavy_hitters(df, "nconst", support, counters).collect()}
    n, exact = len(people), Counter(people)
    slack = 3.5 * n / counters
    for p, c in exact.items():
        if c >= support * n:
            assert p in got
        if p in got:
            assert exact[p] <= got[p] <= exact[p] + slack
            assert exact[p] >= support * n - slack


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 5)), min_size=1, max_size=5))
def test_latest_version_is_the_last_committed(spark, steps):
    import os
    import tempfile

    from filmlake.storage.versions import (committed_versions, read_snapshot, version_path,
                                           write_parquet, write_snapshot)
    path = os.path.join(tempfile.mkdtemp(prefix="filmlake-versions-"), "t")
    last, numbers = None, []
    for finished, n in steps:
        if finished:
            c = write_snapshot(spark.range(n), path)
            last = n
            numbers.append(c.version)
        else:
            v = len(os.listdir(path)) if os.path.exists(path) else 0
            write_parquet(spark.range(n + 100), version_path(path, v), mode="errorifexists")
    assert committed_versions(spark, path) == numbers
    assert numbers == sorted(numbers) and len(set(numbers)) == len(numbers)
    if last is not None:
        assert sorted(r.id for r in read_snapshot(spark, path).collect()) == list(range(last))
