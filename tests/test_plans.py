"""Physical-plan checks: pushdown, pruning, top-k limits and where Python runs."""

import os

import pytest

from filmlake.plans import catalogue as cat
from filmlake.plans import pipeline as pl
from filmlake.queries import audits, catalogue, changes, credits, feeds, people, titles
from filmlake.sources.feeds import read_landed
from tests.conftest import sf_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_pushes_type_filter_and_limits_before_shuffle(spark, tmp_out):
    base = sf_dir("sf0.01")
    dest = os.path.join(tmp_out, "wh")
    pl.load_titles(read_landed(spark, base, "title_basics"), dest)
    pl.load_ratings(read_landed(spark, base, "title_ratings"), dest)
    df = cat.top_movies_by_year(pl.read_table(spark, dest, "titles"), pl.read_table(spark, dest, "title_ratings"))
    plan = plan_of(df)
    assert "In(titleType, [movie,tvMovie])" in plan
    assert plan.count("WindowGroupLimit") >= 2


def test_gate_reads_only_the_year_columns(spark):
    df = catalogue.bad_year_gate(spark, sf_dir("sf0.01"))
    plan = plan_of(df)
    assert "ReadSchema: struct<birthYear:int,deathYear:int>" in plan


@pytest.mark.parametrize("job", [
    catalogue.join_completeness_gate, titles.rank_titles_within_genre, titles.genre_pair_counts,
    people.most_credited_artists, credits.costar_pair_counts, credits.character_names,
    audits.duplicate_key_report, changes.merge_rating_changes, feeds.quarantine_feed_lines,
    titles.runtime_by_genre, changes.trending_titles_7d,
])
def test_no_python_in_builtin_jobs(spark, job):
    plan = plan_of(job(spark, sf_dir("sf0.01")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_full_rank_is_computed_from_counts(spark):
    plan = plan_of(titles.rank_titles_within_genre(spark, sf_dir("sf0.01")))
    assert "HashAggregate" in plan


def test_python_only_where_needed(spark):
    assert "ArrowEvalPython" in plan_of(titles.retitled_titles(spark, sf_dir("sf0.01")))


def test_first_page_keeps_n_rows_per_task(spark):
    assert "TakeOrderedAndProject" in plan_of(titles.first_titles_by_id(spark, sf_dir("sf0.01")))


def test_global_top_k_broadcasts_only_the_k_bounded_ranks(spark):
    plan = plan_of(people.most_credited_artists(spark, sf_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan and "BroadcastExchange" in plan


def test_counted_ranks_use_range_pieces(spark):
    plan = plan_of(titles.rank_titles_within_genre(spark, sf_dir("sf0.01")))
    # The range pieces are stored with their own sums, so the only windows left run over piece totals.
    windows = [line for line in plan.splitlines() if "- Window [" in line]
    assert windows and all("_total" in w and "_piece" in w for w in windows)


def test_rebalance_hint_reaches_the_plan(spark):
    df = cat.titles(read_landed(spark, sf_dir("sf0.01"), "title_basics")).hint("rebalance", "startYear")
    assert "RebalancePartitions" in df._jdf.queryExecution().optimizedPlan().toString()
