import pytest

from filmlake.operators.quality import GateFailed
from filmlake.queries import catalogue as q
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    (q.load_titles, q.LOAD_TITLES_SQL),
    (q.load_ratings, q.LOAD_RATINGS_SQL),
    (q.artist_professions, q.ARTIST_PROFESSIONS_SQL),
    (q.artist_known_for_titles, q.ARTIST_KNOWN_FOR_TITLES_SQL),
    (q.title_genres, q.TITLE_GENRES_SQL),
    (q.titles_genres_ratings, q.TITLES_GENRES_RATINGS_SQL),
    (q.bad_year_gate, q.BAD_YEAR_GATE_SQL),
    (q.join_completeness_gate, q.JOIN_COMPLETENESS_GATE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    base = sf_dir(scale)
    assert_same_rows(job(spark, base), sql, base)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_movies_match_sql(spark, scale):
    base = sf_dir(scale)
    assert_same_rows(q.top_5_movies_by_year(spark, base, gate="report"), q.TOP_5_MOVIES_BY_YEAR_SQL, base)


def test_a_refused_load_writes_no_table(spark, monkeypatch):
    written = []
    monkeypatch.setattr(q.pl, "write_tables", lambda *a, **k: written.append(a))
    for job in (q.top_5_movies_by_year, q.refresh_all):
        with pytest.raises(GateFailed):
            job(spark, sf_dir("sf0.01"))
    assert not written
