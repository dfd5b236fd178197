import pytest

from filmlake.queries import audits, credits, people, titles
from tests.conftest import assert_same_rows, sf_dir

MAX_YEAR = 2019

CASES = [
    (titles.feed_row_counts, titles.FEED_ROW_COUNTS_SQL),
    (titles.distinct_title_types, titles.DISTINCT_TITLE_TYPES_SQL),
    (titles.rated_title_count, titles.RATED_TITLE_COUNT_SQL),
    (titles.dedupe_ratings, titles.DEDUPE_RATINGS_SQL),
    (titles.rank_titles_within_genre, titles.RANK_TITLES_WITHIN_GENRE_SQL),
    (titles.first_titles_by_id, titles.FIRST_TITLES_BY_ID_SQL),
    (titles.titles_without_year, titles.TITLES_WITHOUT_YEAR_SQL),
    (titles.genre_year_trend, titles.GENRE_YEAR_TREND_SQL),
    (titles.title_type_year_counts, titles.TITLE_TYPE_YEAR_COUNTS_SQL),
    (titles.runtime_by_genre, titles.RUNTIME_BY_GENRE_SQL),
    (titles.top_genres_by_decade, titles.TOP_GENRES_BY_DECADE_SQL),
    (titles.adult_share_by_year, titles.ADULT_SHARE_BY_YEAR_SQL),
    (titles.genre_pair_counts, titles.GENRE_PAIR_COUNTS_SQL),
    (people.artist_known_for_rating, people.ARTIST_KNOWN_FOR_RATING_SQL),
    (people.most_credited_artists, people.MOST_CREDITED_ARTISTS_SQL),
    (people.artist_career_span, people.ARTIST_CAREER_SPAN_SQL),
    (credits.director_mean_rating, credits.DIRECTOR_MEAN_RATING_SQL),
    (credits.costar_pair_counts, credits.COSTAR_PAIR_COUNTS_SQL),
    (credits.series_episode_summary, credits.SERIES_EPISODE_SUMMARY_SQL),
    (credits.series_rating_from_episodes, credits.SERIES_RATING_FROM_EPISODES_SQL),
    (credits.episodes_missing_parent, credits.EPISODES_MISSING_PARENT_SQL),
    (credits.writer_director_overlap, credits.WRITER_DIRECTOR_OVERLAP_SQL),
    (credits.credit_category_by_decade, credits.CREDIT_CATEGORY_BY_DECADE_SQL),
    (credits.multi_role_credits, credits.MULTI_ROLE_CREDITS_SQL),
    (credits.dangling_credits, credits.DANGLING_CREDITS_SQL),
    (audits.orphan_ratings, audits.ORPHAN_RATINGS_SQL),
    (audits.reconcile_rating_join, audits.RECONCILE_RATING_JOIN_SQL),
    (audits.duplicate_key_report, audits.DUPLICATE_KEY_REPORT_SQL),
    (audits.describe_numeric_columns, audits.DESCRIBE_NUMERIC_COLUMNS_SQL),
]

YEAR_CASES = [
    (people.profession_population, people.PROFESSION_POPULATION_SQL),
    (people.years_nulled_report, people.YEARS_NULLED_REPORT_SQL),
    (people.performer_age_by_decade, people.PERFORMER_AGE_BY_DECADE_SQL),
    (audits.title_rule_violations, audits.TITLE_RULE_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, scale):
    base = sf_dir(scale)
    assert_same_rows(job(spark, base), sql, base)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", YEAR_CASES, ids=[c[0].__name__ for c in YEAR_CASES])
def test_year_dependent_matches_sql(spark, job, sql, scale):
    base = sf_dir(scale)
    assert_same_rows(job(spark, base, max_year=MAX_YEAR), people.with_max_year(sql, MAX_YEAR), base)


ADDED = [
    (titles.title_rating_percentile, titles.TITLE_RATING_PERCENTILE_SQL),
    (credits.crew_missing_people, credits.CREW_MISSING_PEOPLE_SQL),
    (credits.season_rating_summary, credits.SEASON_RATING_SUMMARY_SQL),
    (titles.votes_concentration_by_year, titles.VOTES_CONCENTRATION_BY_YEAR_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", ADDED, ids=[c[0].__name__ for c in ADDED])
def test_added_reports_match_sql(spark, job, sql, scale):
    base = sf_dir(scale)
    assert_same_rows(job(spark, base), sql, base)
