"""Trends by segment, reconciled artists, regional names and titles that share people."""

import random

import pytest

from filmlake.functions.text import normalise_title_text
from filmlake.queries import people, titles
from tests.conftest import assert_same_rows, rows_of, sf_dir

MAX_YEAR = 2026


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [
    (people.artists_ratings_by_year, people.ARTISTS_RATINGS_BY_YEAR_SQL)
    ])
def test_jobs_equal_their_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, sf_dir(scale)), sql, sf_dir(scale))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_record_per_artist(spark, scale):
    got = people.consolidate_artists(spark, sf_dir(scale), MAX_YEAR)
    assert_same_rows(got, people.with_max_year(people.CONSOLIDATE_ARTISTS_SQL, MAX_YEAR), sf_dir(scale))


def test_artist_values_by_majority_then_order(spark, tmp_out):
    rows = [("nm1", "Bo", 1950, None, "b,a,,", "tt2"), ("nm1", " Bo ", 1951, None, "a", None),
            ("nm1", "Al", 1951, 999, None, "tt1"), ("nm1", "Al", 1951, 999, None, "tt1"),
            ("nm2", "", None, 2000, "", ""), ("nm2", "Zed", None, 1999, None, None)]
    spark.createDataFrame(rows, "nconst STRING, primaryName STRING, birthYear INT, deathYear INT, primaryProfession STRING, "
                                "knownForTitles STRING").write.parquet(f"{tmp_out}/name_basics.parquet")
    assert rows_of(people.consolidate_artists(spark, tmp_out, MAX_YEAR)) == [
        ("nm1", "Bo", 1951, None, ["a", "b"], ["tt1", "tt2"], ["primaryName", "birthYear"]),
        ("nm2", "Zed", None, 1999, [], [], ["deathYear"])]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_regions_of_retitled_titles(spark, scale):
    base = sf_dir(scale)
    want = {r.tconst: (normalise_title_text(r.primaryTitle), normalise_title_text(r.originalTitle), {}, {}, {}, {})
            for r in titles.retitled_titles(spark, base).collect()}
    for r in spark.read.parquet(f"{base}/title_akas.parquet").collect():
        region = (r.region or "").strip(" \t").upper()
        if r.titleId in want and r.title is not None and region:
            new, old, every, as_new, as_old, as_other = want[r.titleId]
            name = normalise_title_text(r.title)
            for hit, found in ((True, every), (name == new, as_new), (name == old, as_old), (name not in (new, old), as_other)):
                if hit:
                    found[region] = True
    expected = sorted((t, *map(len, w[2:]), len(w[3]) > 0) for t, w in want.items())
    got = sorted(tuple(r) for r in titles.retitled_release_regions(spark, base).collect())
    assert got == expected and any(r[-1] for r in got) and any(r[4] for r in got)
