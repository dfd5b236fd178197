"""The rating model's error by month of first rating."""

import pytest

from filmlake.queries.estimates import rating_model_drift
from tests.conftest import duck_rows, sf_dir

# Months with held-out titles, how many there are, and the error of predicting the training mean.
HELD_OUT_SQL = """
WITH f AS (SELECT tconst, min(dump_date) AS month, arg_min(averageRating, dump_date) AS label
           FROM rating_archive WHERE averageRating IS NOT NULL AND tconst IN (SELECT tconst FROM title_basics) GROUP BY tconst),
t AS (SELECT *, month = (SELECT min(dump_date) FROM rating_archive) AND tconst NOT LIKE '%0' AS training FROM f)
SELECT month, count(*), sqrt(avg((label - (SELECT avg(label) FROM t WHERE training)) ** 2))
FROM t WHERE NOT training GROUP BY month
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_held_out_title_counts_and_the_model_beats_the_mean(spark, scale):
    got = sorted(tuple(r) for r in rating_model_drift(spark, sf_dir(scale)).collect())
    want = sorted(duck_rows(HELD_OUT_SQL, sf_dir(scale)))
    assert [(m, n) for m, n, _, _ in got] == [(m, n) for m, n, _ in want]
    assert [b for *_, b in got] == pytest.approx([b for *_, b in want])
    _, titles, rmse, baseline = got[0]
    assert titles >= 100 and rmse <= 0.98 * baseline


def test_repeated_rows_change_nothing(spark, tmp_out):
    base = sf_dir("sf0.001")
    spark.read.parquet(f"{base}/title_basics.parquet").write.parquet(f"{tmp_out}/title_basics.parquet")
    archive = spark.read.parquet(f"{base}/rating_archive.parquet")
    archive.unionByName(archive).write.parquet(f"{tmp_out}/rating_archive.parquet")
    once, twice = (sorted(tuple(r) for r in rating_model_drift(spark, b).collect()) for b in (base, tmp_out))
    assert [r[:2] for r in once] == [r[:2] for r in twice]
    assert [x for r in once for x in r[2:]] == pytest.approx([x for r in twice for x in r[2:]])
