"""Line parsing checked against a plain-Python reading of the same rules."""

import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from filmlake.queries import feeds as q
from filmlake.sources.lines import FEED_COLUMNS
from tests.conftest import rows_of, sf_dir

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _clean(f):
    f = f.strip(" \t")
    return None if f in ("", "\\N") else f


def _as_int(v):
    if v is None:
        return True, None
    if not re.fullmatch(r"[+-]?[0-9]+", v):
        return False, None
    n = int(v)
    return (INT_MIN <= n <= INT_MAX), n


def _as_double(v):
    if v is None:
        return True, None
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v):
        return False, None
    return True, float(v)


def _quoted_fields(body):
    out, i, n = [], 0, len(body)
    while True:
        j = i
        while j < n and body[j] == " ":
            j += 1
        if j < n and body[j] == '"':
            k = j + 1
            end = None
            while True:
                k = body.find('"', k)
                if k < 0:
                    break
                if k + 1 == n or body[k + 1] == "\t":
                    end = k
                    break
                k += 1
            if end is None:
                out.append(("open", body[j + 1:]))
                return out
            out.append(("closed", body[j + 1:end]))
            i = end + 1
        else:
            k = body.find("\t", i)
            out.append(("plain", body[i:] if k < 0 else body[i:k]))
            if k < 0:
                return out
            i = k
        if i >= n:
            return out
        i += 1  # skip the tab
        if i == n:
            out.append(("plain", ""))
            return out


def classify_py(rows, feed, quoted=False):
    cols = FEED_COLUMNS[feed]
    parsed, bad = [], []
    for r in rows:
        if r["feed"] != feed or r["line_no"] == 1:
            continue
        body = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if body == "":
            continue
        if quoted:
            vals = [v if kind == "closed" else (v if kind == "open" else _clean(v))
                    for kind, v in _quoted_fields(body)]
        else:
            vals = [_clean(f) for f in body.split("\t")]
        if len(vals) != len(cols):
            bad.append((r["line_id"], feed, r["file_name"], r["line_no"], r["line"], "field_count"))
            continue
        out, ok = [], True
        for v, (_, typ) in zip(vals, cols):
            if typ == "int":
                good, x = _as_int(v)
            elif typ == "double":
                good, x = _as_double(v)
            else:
                good, x = True, v
            ok &= good
            out.append(x)
        if ok:
            parsed.append((r["file_name"], r["line_no"], *out))
        else:
            bad.append((r["line_id"], feed, r["file_name"], r["line_no"], r["line"], "bad_number"))
    return parsed, bad


def _lines(scale):
    return pq.read_table(f"{sf_dir(scale)}/feed_lines.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("feed,job", [("name.basics", q.parse_name_feed),
                                      ("title.basics", q.parse_title_feed),
                                      ("title.ratings", q.parse_rating_feed)])
def test_parse_matches_python(spark, scale, feed, job):
    parsed, _ = classify_py(_lines(scale), feed)
    assert rows_of(job(spark, sf_dir(scale))) == sorted(parsed, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quoted_parse_matches_python(spark, scale):
    parsed, _ = classify_py(_lines(scale), "name.basics", quoted=True)
    assert rows_of(q.parse_name_feed_quoted(spark, sf_dir(scale))) == sorted(parsed, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_and_report_laws(spark, scale):
    rows = _lines(scale)
    want = []
    for feed in FEED_COLUMNS:
        want += classify_py(rows, feed)[1]
    got = q.quarantine_feed_lines(spark, sf_dir(scale))
    assert rows_of(got) == sorted(want, key=repr)
    rep = q.feed_file_report(spark, sf_dir(scale)).collect()
    assert {r.file_name for r in rep} == {r["file_name"] for r in rows}
    for r in rep:
        assert r.lines == 1 + r.blank + r.parsed + r.quarantined


def test_preview_is_first_parsed_rows(spark):
    base = sf_dir("sf0.01")
    parsed, _ = classify_py(_lines("sf0.01"), "title.basics")
    want = sorted(parsed, key=lambda r: (r[0], r[1]))[:100]
    assert [tuple(r) for r in q.preview_title_feed(spark, base).collect()] == want


def test_inferred_types_flag_stray_tokens(spark):
    got = {(r.feed, r.column): r.type for r in q.infer_feed_schema(spark, sf_dir("sf0.01")).collect()}
    assert got[("name.basics", "nconst")] == "STRING"
    assert set(got) >= {("title.ratings", "averageRating"), ("title.basics", "startYear")}


def _infer_py(rows, feed):
    files = sorted({r["file_name"] for r in rows if r["feed"] == feed})
    header = next(r["line"] for r in rows if r["feed"] == feed and r["file_name"] == files[0]
                  and r["line_no"] == 1)
    names = header.lstrip("\ufeff").split("\t")
    names[-1] = names[-1][:-1] if names[-1].endswith("\r") else names[-1]
    cols = defaultdict(list)
    for r in rows:
        if r["feed"] != feed or r["line_no"] == 1:
            continue
        body = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if body == "":
            continue
        for i, f in enumerate(body.split("\t")):
            v = _clean(f)
            if v is not None and i < len(names):
                cols[i].append(v)
    out = {}
    for i, name in enumerate(names):
        vals = cols[i]
        whole = all(re.fullmatch(r"[+-]?[0-9]+", v) for v in vals)
        if not vals:
            t = "STRING"
        elif whole and all(INT_MIN <= int(v) <= INT_MAX for v in vals):
            t = "INT"
        elif whole and all(-(2 ** 63) <= int(v) < 2 ** 63 for v in vals):
            t = "BIGINT"
        elif all(re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v) for v in vals):
            t = "DOUBLE"
        else:
            t = "STRING"
        out[(feed, i + 1)] = (name, t)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_inferred_types_match_python(spark, scale):
    rows = _lines(scale)
    want = {}
    for feed in FEED_COLUMNS:
        want.update(_infer_py(rows, feed))
    got = {(r.feed, r.position): (r.column, r.type) for r in q.infer_feed_schema(spark, sf_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_report_matches_python(spark, scale):
    from filmlake.sources.lines import expected_header
    rows = _lines(scale)
    want = {}
    for feed in FEED_COLUMNS:
        parsed, bad = classify_py(rows, feed)
        for fname in {r["file_name"] for r in rows if r["feed"] == feed}:
            mine = [r for r in rows if r["file_name"] == fname]
            head = [r["line"] for r in mine if r["line_no"] == 1]
            blank = sum(1 for r in mine if r["line_no"] != 1
                        and (r["line"][:-1] if r["line"].endswith("\r") else r["line"]) == "")
            want[fname] = (feed, len(mine), blank, sum(1 for p in parsed if p[0] == fname),
                           sum(1 for b in bad if b[2] == fname),
                           bool(head) and head[0].lstrip("\ufeff") == expected_header(feed))
    got = {r.file_name: (r.feed, r.lines, r.blank, r.parsed, r.quarantined, r.header_ok)
           for r in q.feed_file_report(spark, sf_dir(scale)).collect()}
    assert got == want


def test_landing_commits_parsed_tables_beside_the_quarantine(spark, tmp_out):
    from filmlake.plans.landing import PARSED_TABLES, QUARANTINE_TABLE, landed_table, load_feed_lines
    base = sf_dir("odd")
    lines = spark.read.parquet(f"{base}/feed_lines.parquet")
    commits = dict(load_feed_lines(lines, tmp_out))
    assert set(commits) == set(PARSED_TABLES.values()) | {QUARANTINE_TABLE}
    assert rows_of(landed_table(spark, tmp_out, "parsed_name_basics")) == rows_of(q.parse_name_feed(spark, base))
    total = sum(c.rows for c in commits.values())
    data_lines = lines.where("line_no > 1 AND regexp_replace(line, '\\\\r$', '') <> ''").count()
    assert total == data_lines
