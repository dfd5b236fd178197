import pytest

from filmlake.queries import basics
from filmlake.queries.people import with_max_year
from tests.conftest import assert_same_rows, sf_dir

CASES = [
    (basics.project, basics.PROJECT_SQL),
    (basics.rename, basics.RENAME_SQL),
    (basics.filter_compare, basics.FILTER_COMPARE_SQL),
    (basics.filter_in, basics.FILTER_IN_SQL),
    (basics.filter_null, basics.FILTER_NULL_SQL),
    (basics.sql_views, basics.SQL_VIEWS_SQL),
    (basics.join_using, basics.JOIN_USING_SQL),
    (basics.join_on, basics.JOIN_ON_SQL),
    (basics.join_three_way, basics.JOIN_THREE_WAY_SQL),
    (basics.distinct_values, basics.DISTINCT_VALUES_SQL),
    (basics.count_distinct, basics.COUNT_DISTINCT_SQL),
    (basics.group_aggregate, basics.GROUP_AGGREGATE_SQL),
    (basics.case_when, basics.CASE_WHEN_SQL),
    (basics.split_lists, basics.SPLIT_LISTS_SQL),
    (basics.scan_range, basics.SCAN_RANGE_SQL),
]

YEAR_CASES = [
    (basics.replace_column, basics.REPLACE_COLUMN_SQL),
    (basics.count_where, basics.COUNT_WHERE_SQL),
    (basics.clean_years, basics.CLEAN_YEARS_SQL),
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
    assert_same_rows(job(spark, base, max_year=2019), with_max_year(sql, 2019), base)
