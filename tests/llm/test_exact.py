import hashlib
from collections import defaultdict

from filmlake.llm import exact
from tests.llm.odd_rows import documents, frame


def _expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    return sorted(((i, max((x for x in ids if x is not None), default=None), len(ids),
                    hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids), key=repr)


def test_groups_equal_grouping_by_text(spark):
    rows = documents() + [(200 + i, ("letters and words " * 99 + "xy"[i // 2]) * 2, None, None, None, 1, "") for i in range(4)]
    for bits in (64, 2):  # with 2 bits, nearly all chunks share a hash with another one
        got = exact.duplicate_groups(frame(spark, rows), bits).collect()
        assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == _expected(rows)
        assert sum(r.kept for r in got) == len({r[1] or "" for r in rows})


def test_empty_table(spark):
    assert exact.duplicate_groups(frame(spark, [])).count() == 0
