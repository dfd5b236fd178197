import gzip

from filmlake.plans import pipeline as pl
from filmlake.plans.detail_feeds import load_detail_feeds


def test_values_come_through_unchanged(spark, tmp_out):
    lines = ["tconst\tordering\tnconst\tcategory\tjob\tcharacters",
             'tt1\t1\tnm1\tactor\t\\N\t["A \\"quoted\\" one"]', 'tt1\t2\tnm2\tself\t "odd\t["open', "tt1\t2\tnm2\tself\t\t \\N "]
    with gzip.open(f"{tmp_out}/credits.tsv.gz", "wt", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")
    report = load_detail_feeds(spark, {"title_principals": f"{tmp_out}/credits.tsv.gz"}, f"{tmp_out}/stored").collect()
    stored = pl.read_table(spark, f"{tmp_out}/stored", "title_principals")
    assert stored.columns == ["titleId", "ordering", "artistId", "category", "job", "characters"]
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted([
        ("tt1", 1, "nm1", "actor", None, '["A \\"quoted\\" one"]'), ("tt1", 2, "nm2", "self", '"odd', '["open'),
        ("tt1", 2, "nm2", "self", None, None)], key=repr)
    assert [(r.column, r.position, r.type, r.rows, r.filled) for r in report][1:5:3] == [
        ("ordering", 2, "INT", 3, 3), ("job", 5, "STRING", 3, 1)]
