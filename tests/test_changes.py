import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from filmlake.plans import catalogue as cat
from filmlake.plans import pipeline as pl
from filmlake.plans.changes import merge_changes, window_gain
from filmlake.plans.incremental import update_genre_years
from filmlake.queries import changes as q
from filmlake.sources.feeds import read_landed
from tests.conftest import assert_same_rows, rows_of, sf_dir

CASES = [
    (q.merge_rating_changes, q.MERGE_RATING_CHANGES_SQL),
    (q.rating_history_scd2, q.RATING_HISTORY_SCD2_SQL),
    (q.daily_vote_growth, q.DAILY_VOTE_GROWTH_SQL),
    (q.trending_titles_7d, q.TRENDING_TITLES_7D_SQL),
    (q.late_rating_rows, q.LATE_RATING_ROWS_SQL),
    (q.dump_coverage_by_day, q.DUMP_COVERAGE_BY_DAY_SQL),
    (q.rating_jumps, q.RATING_JUMPS_SQL),
    (q.current_top_movies, q.CURRENT_TOP_MOVIES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    base = sf_dir(scale)
    assert_same_rows(job(spark, base), sql, base)


def test_merging_day_by_day_equals_merging_at_once(spark):
    ratings = spark.createDataFrame([("t1", 5.0, 10), ("t2", 6.0, 20), ("t9", 1.0, 1)],
                                    "titleId string, averageRating double, numVotes int")
    days = [[("t1", 7.0, 12, 10)], [("t1", 2.0, 99, 5), ("t2", 8.0, 30, 4)], [("t2", 8.5, 31, 6)]]

    def changes(rows):
        return spark.createDataFrame(
            [(t, r, v, datetime.date(2024, 12, d), datetime.datetime(2024, 12, 20)) for t, r, v, d in rows],
            "tconst string, averageRating double, numVotes int, dump_date date, landed_at timestamp")

    step = ratings
    for day in days:
        step = merge_changes(step, changes(day))
    want = rows_of(merge_changes(ratings, changes([row for day in days for row in day])))
    assert rows_of(step) == want == rows_of(merge_changes(step, changes(days[1])))


def test_window_ends_with_the_newest_dump_even_if_it_is_invalid(spark):
    day = lambda d: datetime.date(2024, 12, d)
    rows = [("t1", 5.0, 10, day(1)), ("t1", 5.0, 30, day(9)), ("t2", 6.0, 10, day(2)), ("t2", 6.0, 90, day(4)),
            ("t3", 0.0, 1, day(11)), ("t3", None, 1, day(11))]
    changes = spark.createDataFrame([(*r, datetime.datetime(2024, 12, 20)) for r in rows],
                                    "tconst string, averageRating double, numVotes int, dump_date date, landed_at timestamp")
    # The window is the 5th to the 11th; one that ended on the 9th would start on the 3rd.
    assert [tuple(r) for r in window_gain(changes, 7).collect()] == [("t1", 20)]


def _warehouse(spark, base, dest):
    """Tables as they were before the last day of changes, and that day's changes."""
    titles, changes = read_landed(spark, base, "title_basics"), read_landed(spark, base, "rating_changes")
    day = changes.agg(F.max("dump_date")).first()[0]
    ratings = merge_changes(cat.ratings(read_landed(spark, base, "title_ratings")), changes.where(F.col("dump_date") < day))
    pl.write_tables({"titles": cat.titles(titles), "titles_genres": cat.title_genres(titles), "title_ratings": ratings}, dest)
    pl.process_genre_summary(spark, dest)
    return changes.where(F.col("dump_date") == day), merge_changes(
        cat.ratings(read_landed(spark, base, "title_ratings")), changes), ratings


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_updated_genre_years_equal_a_fresh_computation(spark, tmp_out, scale):
    changes, after, before = _warehouse(spark, sf_dir(scale), tmp_out)
    read = lambda name: pl.read_table(spark, tmp_out, name)
    years = update_genre_years(spark, tmp_out, changes)
    fresh = cat.genre_year_ratings(read("titles"), after, read("titles_genres"))
    assert rows_of(read("titles_genres_ratings")) == rows_of(fresh)
    assert rows_of(read("title_ratings")) == rows_of(after)
    old, new = ({r.titleId: (r.averageRating, r.numVotes) for r in df.collect()} for df in (before, after))
    differ = {t for t in old.keys() | new.keys() if old.get(t) != new.get(t)}
    assert set(years) == {r.startYear for r in read("titles").collect() if r.titleId in differ} and len(years) == len(set(years))
    written = {d.name for d in (Path(tmp_out) / "titles_genres_ratings" / "v1").iterdir() if "=" in d.name}
    assert len(written) <= len(years) < read("titles").select("startYear").distinct().count()
    assert update_genre_years(spark, tmp_out, changes) == []
    assert len(list((Path(tmp_out) / "titles_genres_ratings").iterdir())) == 2
