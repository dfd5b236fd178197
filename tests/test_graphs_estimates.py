"""Graph, sketch, sampling and model jobs checked against plain-Python computations."""

import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from filmlake.queries import estimates
from filmlake.queries.people import approx_distinct_artists_by_profession, profession_population
from tests.conftest import sf_dir

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def credits():
    t = pq.read_table(os.path.join(sf_dir(SCALE), "title_principals.parquet"),
                      columns=["tconst", "nconst"]).to_pylist()
    by_title = defaultdict(set)
    for r in t:
        by_title[r["tconst"]].add(r["nconst"])
    return by_title


def _adjacency(by_title):
    adj = defaultdict(set)
    for people in by_title.values():
        for p in people:
            adj[p] |= people - {p}
    return adj


def _credit_sets(scale):
    t = pq.read_table(os.path.join(sf_dir(scale), "title_principals.parquet"),
                      columns=["tconst", "nconst"]).to_pylist()
    by_title = defaultdict(set)
    for r in t:
        by_title[r["tconst"]].add(r["nconst"])
    return by_title


def test_quantiles_rank_error(spark):
    from filmlake.queries.titles import _genres, _ratings
    base = sf_dir(SCALE)
    j = _genres(spark, base).join(_ratings(spark, base), "titleId").where("averageRating IS NOT NULL")
    by_genre = defaultdict(list)
    for r in j.collect():
        by_genre[r.genres].append(r.averageRating)
    got = estimates.approx_rating_quantiles_by_genre(spark, base).collect()
    assert {r.genres for r in got} == set(by_genre)
    for r in got:
        vals = by_genre[r.genres]
        n = len(vals)
        assert r.n == n and r.q25 <= r.q50 <= r.q75
        for q, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert v in vals
            assert sum(x < v for x in vals) <= q * n + 0.01 * n
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n


def test_stratified_sample_bounds_and_repeatable(spark):
    base = sf_dir("sf0.1")
    titles = pq.read_table(os.path.join(base, "title_basics.parquet"), columns=["titleType"]).to_pylist()
    per_type = defaultdict(int)
    for r in titles:
        per_type[r["titleType"]] += 1
    a = estimates.stratified_title_sample(spark, base)
    b = estimates.stratified_title_sample(spark, base).repartition(7)
    got = defaultdict(int)
    for r in a.collect():
        got[r.titleType] += 1
    for t, n in per_type.items():
        assert abs(got[t] - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
    assert sorted(a.collect()) == sorted(b.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rating_model_beats_constant(spark, scale):
    from filmlake.plans import models
    from filmlake.sources.feeds import read_landed
    base = sf_dir(scale)
    tb, tr = read_landed(spark, base, "title_basics"), read_landed(spark, base, "title_ratings")
    preds = models.predict_ratings(tb, tr).cache()
    rep = models.held_out_error(tb, tr, preds).first()
    assert preds.where("predicted IS NULL OR predicted < 1 OR predicted > 10").count() == 0
    assert rep.rmse <= 0.98 * rep.baseline_rmse, rep
    again = models.predict_ratings(tb, tr)
    assert sorted(preds.collect()) == sorted(again.collect())


def test_approx_distinct_within_five_percent(spark):
    base = sf_dir(SCALE)
    exact = {r.primaryProfession: r.artists for r in profession_population(spark, base).collect()}
    got = {r.primaryProfession: r.artists for r in approx_distinct_artists_by_profession(spark, base).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_artist_clusters_cover_everyone_once(spark):
    base = sf_dir(SCALE)
    a = estimates.cluster_artists_by_genre(spark, base).collect()
    b = estimates.cluster_artists_by_genre(spark, base).collect()
    assert len({r.nconst for r in a}) == len(a)
    everyone = spark.read.parquet(f"{base}/title_principals.parquet").where("nconst is not null")
    assert {r.nconst for r in a} == {r.nconst for r in everyone.select("nconst").distinct().collect()}
    assert all(0 <= r.cluster < 8 and (r.genre_pieces > 0) == (r.main_genre is not None) for r in a)
    assert sorted(a) == sorted(b)
    assert len({r.cluster for r in a}) > 1


def test_genre_rating_spread_within_rank_error(spark):
    from filmlake.functions.columns import decade
    from filmlake.queries.titles import _genres, _ratings, _titles
    base = sf_dir(SCALE)
    j = (_genres(spark, base).join(_ratings(spark, base), "titleId")
         .join(_titles(spark, base).select("titleId", "startYear"), "titleId")
         .where("averageRating IS NOT NULL AND startYear IS NOT NULL")
         .select(decade("startYear").alias("decade"), "genres", "averageRating"))
    groups = defaultdict(list)
    for r in j.collect():
        groups[(r.decade, r.genres)].append(r.averageRating)
    got = estimates.genre_rating_spread(spark, base).collect()
    assert {(r.decade, r.genres) for r in got} == set(groups)
    for r in got:
        vals = groups[(r.decade, r.genres)]
        n = len(vals)
        assert r.n == n and r.iqr == r.q75 - r.q25 >= 0
        for q, v in ((0.25, r.q25), (0.75, r.q75)):
            assert sum(x < v for x in vals) <= q * n + 0.01 * n + 1
            assert sum(x <= v for x in vals) >= q * n - 0.01 * n - 1
