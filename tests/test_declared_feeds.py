"""Feeds read against a declared schema, on lines made up for these tests."""

from pathlib import Path

from filmlake.sources.feeds import preview_tsv, read_tsv

SCHEMA = "tconst STRING, averageRating DOUBLE, numVotes INT"
HEADER = "tconst\taverageRating\tnumVotes"


def _land(folder: str, *files: list) -> str:
    for i, lines in enumerate(files):
        Path(folder, f"part-{i}.tsv").write_text("\n".join([HEADER, *lines]) + "\n")
    return folder


def test_malformed_lines_are_set_aside_and_nothing_is_cached(spark, tmp_out):
    bad = ["tt2\tx\t5", "tt3\t7.5", "tt4\t7.5\t5\tmore"]
    path = _land(tmp_out, ["tt1\t 7.5 \t\\N", "", *bad], ['tt5\t\t"6', '"tt6"\t1\t2'])
    df = read_tsv(spark, path, SCHEMA, corrupt_column="broken")
    assert df.columns == ["tconst", "averageRating", "numVotes", "broken"]
    assert df.storageLevel.useMemory is False and df.storageLevel.useDisk is False
    assert {r.broken for r in df.select("broken").collect()} == {None, *bad, 'tt5\t\t"6'}
    good = {tuple(r)[:3] for r in df.where("broken IS NULL").collect()}
    assert good == {("tt1", 7.5, None), ('"tt6"', 1.0, 2)}


def test_declared_and_plain_reads_agree(spark, tmp_out):
    path = _land(tmp_out, [f" tt{i}\t{i / 10}\t{i}" for i in range(50)], [], ["\\N\t\\N\t"])
    declared = read_tsv(spark, path, SCHEMA, corrupt_column="broken").drop("broken")
    plain = read_tsv(spark, path, SCHEMA)
    assert declared.count() == 51 and declared.exceptAll(plain).count() == 0


def test_preview_stops_early_and_skips_bad_lines(spark, tmp_out):
    path = _land(tmp_out, *[[f"tt{i}\t5.0\t{'x' if i % 2 else i}" for i in range(40)]] * 2)
    got = preview_tsv(spark, path, SCHEMA, 30)
    assert got.count() == 30 and got.where("numVotes IS NULL").count() == 0
    assert "Sort" not in got._jdf.queryExecution().toString()
    assert preview_tsv(spark, path, SCHEMA, 500).count() == 40


def test_an_empty_feed_has_no_rows(spark, tmp_out):
    assert preview_tsv(spark, _land(tmp_out, []), SCHEMA).collect() == []
