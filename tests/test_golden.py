"""The catalogue jobs on small hand-written feeds read from gzipped TSV files."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from filmlake.operators.quality import GateFailed, bad_year_report, join_completeness_report
from filmlake.plans import catalogue as cat
from filmlake.plans import pipeline as pl
from filmlake.sources.feeds import schema_of, read_tsv
from filmlake.storage import fs

# Feeds made up for the test: a quote, padding, a year below 1000 and a dangling id.
NAME_FEED = """nconst|primaryName|birthYear|deathYear|primaryProfession|knownForTitles
nm1|Ada Vale|1950|\\N|actor,writer|tt1,tt2
nm2|  Bo Reed  |999|1000|director|\\N
nm3|"Cy Open|2019|2020|\\N|tt3
nm4|Di Moss|\\N|17|actor,actor|tt99
"""

TITLE_FEED = """tconst|titleType|primaryTitle|originalTitle|isAdult|startYear|endYear|runtimeMinutes|genres
tt1|movie|"One|"One|0|2000|\\N|90|Drama,Comedy
tt2|movie|Two|Deux|0|2000|\\N|\\N|Drama
tt3|movie|Three|Three|0|2000|\\N|80|\\N
tt4|movie|Four|Four|0|2000|\\N|80|Comedy
tt5|movie|Five|Five|0|2000|\\N|80|\\N
tt6|movie|Six|Six|1|2000|\\N|80|\\N
tt7|movie|Seven|Seven|0|2000|\\N|80|\\N
tt8|tvMovie|Eight|Eight|0|2000|\\N|60|\\N
tt9|movie|Nine|Nine|0|\\N|\\N|70|Drama
tt10|tvSeries|Ten|Ten|0|2000|2003|30|Drama
tt11|movie|Eleven|Eleven|0|2000|\\N|95|Drama
"""

RATING_FEED = """tconst|averageRating|numVotes
tt1|9.0|10
tt2|9.0|1000
tt3|8.0|5
tt4|7.0|20
tt5|6.0|5
tt6|6.0|7
tt7|5.0|9
tt8|4.0|5
tt9|3.0|6
tt10|6.0|100
"""


def _land(tmp, name, text):
    path = os.path.join(tmp, name)
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write(text.replace("|", "\t"))
    return path


@pytest.fixture()
def feeds(spark, tmp_out):
    return pl.Feeds(
        read_tsv(spark, _land(tmp_out, "name.basics.tsv.gz", NAME_FEED), schema_of("name_basics")),
        read_tsv(spark, _land(tmp_out, "title.basics.tsv.gz", TITLE_FEED), schema_of("title_basics")),
        read_tsv(spark, _land(tmp_out, "title.ratings.tsv.gz", RATING_FEED), schema_of("title_ratings")))


def test_artists_trim_quote_and_year_bounds(feeds):
    got = {tuple(r) for r in cat.artists(feeds.name_basics, max_year=2019).collect()}
    assert got == {("nm1", "Ada Vale", 1950, None), ("nm2", "Bo Reed", None, 1000),
                   ("nm3", '"Cy Open', 2019, None), ("nm4", "Di Moss", None, None)}


def test_bridges_keep_repeats_and_dangling_ids(feeds):
    prof = sorted(tuple(r) for r in cat.artist_professions(feeds.name_basics).collect())
    assert prof == [("nm1", "actor"), ("nm1", "writer"), ("nm2", "director"),
                    ("nm4", "actor"), ("nm4", "actor")]
    known = sorted(tuple(r) for r in cat.artist_known_for_titles(feeds.name_basics).collect())
    assert known == [("nm1", "tt1"), ("nm1", "tt2"), ("nm3", "tt3"), ("nm4", "tt99")]


def test_top_five_ties_types_and_null_year(feeds):
    top = cat.top_movies_by_year(cat.titles(feeds.title_basics), cat.ratings(feeds.title_ratings))
    got = {r.titleId: r.rank for r in top.collect()}
    assert got == {"tt1": 1, "tt2": 1, "tt3": 3, "tt4": 4, "tt5": 5, "tt6": 5, "tt8": 1, "tt9": 1}


def test_genre_year_means_are_unweighted(feeds):
    t = cat.titles(feeds.title_basics)
    got = {tuple(r) for r in cat.genre_year_ratings(t, cat.ratings(feeds.title_ratings),
                                                    cat.title_genres(feeds.title_basics)).collect()}
    assert got == {(2000, "Drama", 8.0, 1110, 3), (2000, "Comedy", 8.0, 30, 2), (None, "Drama", 3.0, 6, 1)}


def test_table_sizes(feeds):
    assert cat.titles(feeds.title_basics).count() == 11
    assert cat.title_genres(feeds.title_basics).count() == 7
    assert cat.ratings(feeds.title_ratings).count() == 10


def _years(spark, below_birth, below_death, extra_future=0):
    rows = [(f"nm{i}", 500, None) for i in range(below_birth)]
    rows += [(f"nd{i}", None, 500) for i in range(below_death)]
    rows += [(f"nf{i}", 9999, None) for i in range(extra_future)]
    return spark.createDataFrame(rows, "nconst STRING, birthYear INT, deathYear INT")


@pytest.mark.parametrize("birth,death,future,passed", [
    (20, 20, 0, True), (21, 0, 0, False), (0, 21, 0, False), (0, 0, 100, True)])
def test_bad_year_gate_cases(spark, birth, death, future, passed):
    rep = bad_year_report(_years(spark, birth, death, future)).collect()
    assert all(r.passed for r in rep) == passed
    if not passed:
        with pytest.raises(GateFailed):
            pl.check_bad_years(_years(spark, birth, death, future))


@pytest.mark.parametrize("extra,ref_pass,strict_pass", [
    ([], True, True),
    ([("tt99", 5.0, 1)], False, False),
    ([(None, 5.0, 1)], False, False),
    ([("tt1", 2.0, 1)], False, False),
    ([("tt1", 9.0, 10)], True, False),
    ([("tt99", 5.0, 1), ("tt1", 2.0, 1)], True, False),
])
def test_join_gate_cases(spark, feeds, extra, ref_pass, strict_pass):
    ratings = cat.ratings(feeds.title_ratings.unionByName(
        spark.createDataFrame(extra, "tconst STRING, averageRating DOUBLE, numVotes INT")))
    rep = join_completeness_report(ratings, cat.titles(feeds.title_basics)).first()
    assert (rep.reference_pass, rep.strict_pass) == (ref_pass, strict_pass)


def test_failed_gate_writes_nothing(spark, feeds, tmp_out):
    dest = os.path.join(tmp_out, "wh")
    bad = feeds.title_ratings.unionByName(
        spark.createDataFrame([("tt99", 5.0, 1)], "tconst STRING, averageRating DOUBLE, numVotes INT"))
    with pytest.raises(GateFailed):
        pl.refresh_all(spark, pl.Feeds(feeds.name_basics, feeds.title_basics, bad), dest, max_year=2019)
    assert not os.path.exists(dest) or set(os.listdir(dest)) <= {"_gates"}


def test_report_mode_records_both_gates_and_loads(spark, feeds, tmp_out):
    dest = os.path.join(tmp_out, "wh")
    people = feeds.name_basics.unionByName(spark.range(21).select(
        F.format_string("nm9%02d", "id").alias("nconst"), F.lit(17).alias("birthYear")), allowMissingColumns=True)
    bad = pl.Feeds(people, feeds.title_basics, feeds.title_ratings)
    with pytest.raises(GateFailed):
        pl.refresh_all(spark, bad, dest, max_year=2019)
    for refresh in (pl.refresh_all, pl.resume_refresh):
        rows = {r.table: r.rows for r in refresh(spark, bad, dest, max_year=2019, gate="report").collect()}
        assert set(rows) == set(pl.ALL_TABLES) and rows["artists"] == 4 + 21
    years = fs.read_json(spark, os.path.join(dest, "_gates", "bad_year_gate.json"))
    assert {c: (y["below"], y["passed"]) for c, y in years.items()} == {"birthYear": (22, False), "deathYear": (1, True)}


def test_refresh_twice_adds_versions(spark, feeds, tmp_out):
    dest = os.path.join(tmp_out, "wh")
    first = {r.table: (r.version, r.rows) for r in pl.refresh_all(spark, feeds, dest, max_year=2019).collect()}
    second = {r.table: (r.version, r.rows) for r in pl.refresh_all(spark, feeds, dest, max_year=2019).collect()}
    assert set(first) == set(pl.ALL_TABLES)
    assert all(v == 0 for v, _ in first.values()) and all(v == 1 for v, _ in second.values())
    assert first["top_5_movies_by_year"][1] == 8 and first["titles_genres_ratings"][1] == 3
    assert pl.read_table(spark, dest, "titles", 0).count() == 11


def test_cleaning_twice_equals_once(feeds):
    once = cat.artists(feeds.name_basics, 2019)
    twice = cat.artists(once.withColumnRenamed("artistId", "nconst"), 2019)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_bridge_rows_equal_summed_list_lengths(spark):
    rows = [("a", "x,y"), ("b", "a,,b"), ("c", None), ("d", "z,"), ("e", "  ")]
    df = spark.createDataFrame(rows, "nconst STRING, primaryProfession STRING")
    assert cat.artist_professions(df).count() == 2 + 3 + 2
    assert cat.artist_professions(df).where(F.col("primaryProfession") == "").count() == 2


def test_gate_rules_choose_the_verdict(spark, feeds):
    copy = feeds.title_ratings.unionByName(
        spark.createDataFrame([("tt1", 9.0, 10)], "tconst STRING, averageRating DOUBLE, numVotes INT"))
    ratings, titles_df = cat.ratings(copy), cat.titles(feeds.title_basics)
    assert pl.check_join(ratings, titles_df, rule="count")["reference_pass"]
    with pytest.raises(GateFailed):
        pl.check_join(ratings, titles_df, rule="strict")
    assert not pl.check_join(ratings, titles_df, gate="report")["strict_pass"]
    with pytest.raises(ValueError):
        pl.check_join(ratings, titles_df, rule="other")


def test_list_separator_is_plain_text(spark):
    from filmlake.operators.lists import explode_list
    df = spark.createDataFrame([("k1", "a|b||c"), ("k2", "a.b")], "k STRING, v STRING")
    got = sorted(tuple(r) for r in explode_list(df, "k", "v", sep="|").collect())
    assert got == [("k1", ""), ("k1", "a"), ("k1", "b"), ("k1", "c"), ("k2", "a.b")]
    dots = sorted(r.v for r in explode_list(df, "k", "v", sep=".").where("k = 'k2'").collect())
    assert dots == ["a", "b"]


def test_tsv_rows_spread_after_reading(spark, tmp_out):
    from pyspark.sql import functions as F
    path = _land(tmp_out, "title.basics.tsv.gz", TITLE_FEED)
    df = read_tsv(spark, path, schema_of("title_basics"), partitions=3)
    assert df.count() == 11
    assert df.select(F.spark_partition_id()).distinct().count() == 3
