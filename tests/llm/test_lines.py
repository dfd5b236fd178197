from collections import defaultdict

from filmlake.llm import lines
from tests.llm.odd_rows import documents, frame

SPACES = " \t\n\x0b\f\r"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACES))


def _expected(rows, min_docs=5):
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(_key(line)) >= 40:
                holders[_key(line)].add(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text, *_ in rows:
        all_lines = (text or "").split("\n")
        kept = [s for s in all_lines if len(holders[_key(s)]) < min_docs
                or max(holders[_key(s)]) == (-1 if doc_id is None else doc_id)]
        out.append((doc_id, "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    return sorted(out, key=repr)


def test_common_lines_stay_in_the_newest_document_only(spark):
    got = lines.drop_repeated_lines(frame(spark)).select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert sorted(map(tuple, got), key=repr) == _expected(documents())
    assert sum(r.n_dropped for r in got) > 10


def test_empty_table_and_extra_columns(spark):
    none = lines.drop_repeated_lines(frame(spark, []))
    assert none.count() == 0 and none.columns[-2:] == ["n_lines", "n_dropped"]
    clash = frame(spark).withColumnRenamed("row", "n_lines").withColumnRenamed("key", "gone")
    assert lines.drop_repeated_lines(clash).columns == [*clash.columns, "_n_lines", "n_dropped"]


def test_runs_are_compacted_and_count_across_batches(spark):
    runs = lines.LineRuns(min_docs=3, fanout=2)
    for newest in (50, 40, 30, 20):
        runs.add(spark.createDataFrame([(b"a", newest), (b"a", newest - 1), (bytes([newest]), newest)],
                                       "key binary, doc_id long"))
        assert all(len(level) < 2 for level in runs.levels)
    assert [(bytes(r.key), r.newest) for r in runs.common().collect()] == [(b"a", 50)]
