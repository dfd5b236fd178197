"""Results that must not depend on the size or shape of the data, or on how Spark runs a plan."""

import json

import pytest
from pyspark.sql import functions as F

from filmlake.operators.graph import connected_components, count_pieces, hop_distances, in_pieces, pagerank
from filmlake.operators.ranking import rank_by_counting, rank_within
from filmlake.plans.models import artist_genre_mix
from filmlake.queries import credits
from filmlake.storage import fs
from tests.conftest import assert_same_rows, sf_dir


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_counted_ranks_do_not_rely_on_reused_shuffles(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(120_000).select(F.col("id"), (F.col("id") % 2).alias("g"),
                                         (F.xxhash64("id") % 100_000_007).alias("score"))
        counted, window = (f(df, ["g"], "score") for f in (rank_by_counting, rank_within))
        assert counted.count() == 120_000
        assert counted.select("id", "rank").exceptAll(window.select("id", "rank")).count() == 0
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_long_chains_are_one_component_and_fully_reached(spark):
    links = [(f"n{i + j:03d}", f"t{i}") for i in range(300) for j in (0, 1)]
    df = spark.createDataFrame(links, "nconst string, tconst string")
    assert {(r.component, r["size"]) for r in connected_components(df).collect()} == {("n000", 301)}
    short = df.where("tconst in ('t0', 't1', 't2', 't3', 't4')")
    assert {r.nconst: r.distance for r in hop_distances(short, "n000").collect()} == {f"n00{i}": i for i in range(6)}


def test_every_genre_counts_apart(spark):
    titles = spark.createDataFrame([(f"t{i}", f"Genre{i}") for i in range(80)] + [("none", None)], "tconst string, genres string")
    people = spark.createDataFrame([("p", f"t{i}") for i in range(80)] + [("q", "none")], "nconst string, tconst string")
    mix = {r.nconst: r for r in artist_genre_mix(people, titles).collect()}
    assert list(mix["p"].features) == [1 / 80] * 80
    assert (mix["q"].pieces, mix["q"].main_genre, sum(mix["q"].features)) == (0, None, 0)


def test_only_arrays_of_strings_are_character_names(spark):
    good = ['["A"]', ' [ "A" , "b\\"c" ] ', "[]", '["é\\n"]']
    bad = ["['A']", "[1]", "[true]", '["A"] junk', '["A",null]', '[["B"]]', '[{"a":1}]', '["A"', "", '"A"', '["A",]']
    df = spark.createDataFrame([(s,) for s in good + bad], "s string")
    assert [r.s for r in df.where(F.col("s").rlike(credits.STRING_ARRAY)).collect()] == good
    assert all(isinstance(json.loads(s), list) for s in good)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_series_cast_turnover_matches_sql(spark, scale):
    base = sf_dir(scale)
    assert_same_rows(credits.series_cast_turnover(spark, base), credits.SERIES_CAST_TURNOVER_SQL, base)


def test_links_of_one_busy_person_lie_in_many_partitions(spark):
    # Half of all links belong to person 0.
    links = spark.range(40_000).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("n"),
                                       F.col("id").alias("v"))
    laid = in_pieces(count_pieces(links, "n"), "n", "v")
    sizes = [r["count"] for r in laid.groupBy(F.spark_partition_id()).count().collect()]
    laid.unpersist()
    assert sum(sizes) == 40_000 and max(sizes) <= 1.5 * sum(sizes) / len(sizes)


def test_busy_person_and_people_alone_have_their_distance_and_rank(spark):
    # Person "hub" shares a title with each of 300 others; "alone" and a null id share none.
    rows = [(p, f"t{i}") for i in range(300) for p in ("hub", f"p{i:03}")] + [("alone", "t-1"), (None, "t-2")]
    links = spark.createDataFrame(rows, "nconst string, tconst string")
    far = {r.nconst: r.distance for r in hop_distances(links, "p000").collect()}
    assert far == {"p000": 0, "hub": 1, **{f"p{i:03}": 2 for i in range(1, 300)}}
    score = {r.nconst: r.score for r in pagerank(links).collect()}
    # With c for a node without links: hub = c + 0.85 * 300 p, and p = c + 0.85 * hub / 300.
    c = 0.15 / (303 - 0.85 * 2)
    hub = c * (1 + 0.85 * 300) / (1 - 0.85 ** 2)
    assert abs(score["alone"] - c) < 1e-12 and abs(score["hub"] - hub) < 1e-8
    assert abs(sum(score.values()) - 1) < 1e-9


def test_graph_without_links_ranks_all_alike(spark):
    links = spark.createDataFrame([("a", "t1"), ("b", "t2")], "nconst string, tconst string")
    assert {tuple(r) for r in pagerank(links).collect()} == {("a", 0.5), ("b", 0.5)}


def test_pagerank_keeps_only_its_last_round(spark):
    links = spark.createDataFrame([(f"p{i + j}", f"t{i}") for i in range(40) for j in (0, 1)], "nconst STRING, tconst STRING")
    before = set(fs.list_dirs(spark, fs.work_root(spark)))
    assert abs(sum(r.score for r in pagerank(links).collect()) - 1) < 1e-9
    assert len(set(fs.list_dirs(spark, fs.work_root(spark))) - before) <= 4
