import gzip
import os

import pytest
from filmlake.operators.quality import GateFailed
from filmlake.plans import pipeline as pl
from filmlake.plans.landed_files import refresh_from_files

NAMES = "nconst\tprimaryName\tbirthYear\tdeathYear\tprimaryProfession\tknownForTitles"
TITLES = "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres"
RATINGS = "tconst\taverageRating\tnumVotes"
# Invented rows: a carriage return, a blank line, a repeated header, a missing field, a stray token.
FILES = {
    "name.basics.1.tsv.gz": [NAMES, "nm0000002\tAda\t1950\t\\N\tactor,writer\ttt0000002\r", "", NAMES],
    "name.basics.2.tsv.gz": [NAMES, "nm0000003\tBo\t900\t\\N\tactor"],
    "title.basics.1.tsv.gz": [TITLES, "tt0000002\tmovie\tOne\tOne\t0\t2001\t\\N\t90\tDrama,Comedy"],
    "title.ratings.1.tsv.gz": [RATINGS, "tt0000002\t7.5\t100", "tt0000002\t7.5\tmany"],
    "notes.gz": ["not a feed"],
}
ROWS = {"artists": 1, "artists_prmry_profession": 2, "artists_knwnfor_titles": 1, "titles": 1, "titles_genres": 2,
        "title_ratings": 1, "top_5_movies_by_year": 1, "titles_genres_ratings": 2, "quarantine": 3}


def land(folder, files):
    os.makedirs(folder)
    for name, lines in files.items():
        with gzip.open(os.path.join(folder, name), "wb") as f:
            f.write("\n".join(lines).encode() + b"\n")
    return folder


def test_files_become_tables_and_versions(spark, tmp_out):
    source, warehouse = land(os.path.join(tmp_out, "in"), FILES), os.path.join(tmp_out, "films")
    for version in (0, 1):
        done = refresh_from_files(spark, source, warehouse).collect()
        assert {r.table: r.rows for r in done} == ROWS
        assert {r.version for r in done} == {version}
    bad = pl.read_table(spark, warehouse, "quarantine").collect()
    assert sorted((r.feed, r.line_no, r.reason) for r in bad) == [
        ("name.basics", 2, "field_count"), ("name.basics", 4, "bad_number"), ("title.ratings", 3, "bad_number")]


def test_refused_load_writes_nothing(spark, tmp_out):
    orphan = FILES | {"title.ratings.2.tsv.gz": [RATINGS, "tt0000009\t5.0\t10"]}
    source, warehouse = land(os.path.join(tmp_out, "in"), orphan), os.path.join(tmp_out, "films")
    with pytest.raises(GateFailed):
        refresh_from_files(spark, source, warehouse)
    assert not os.path.exists(warehouse)
    assert refresh_from_files(spark, source, warehouse, gate="report").count() == 9
