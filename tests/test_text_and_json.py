"""Per-row text rules checked against plain Python."""

import json
import os
import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from filmlake.functions import text
from filmlake.functions.text import normalise_title_text
from filmlake.queries import credits, titles
from tests.conftest import assert_same_rows, rows_of, sf_dir


def _norm(s):
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


def test_normalisation_laws():
    # Made-up titles exercising case, spacing and composed versus decomposed accents.
    assert normalise_title_text("  Café   Noir ") == normalise_title_text("café noir")
    assert normalise_title_text("STRASSE") == normalise_title_text("straße")
    assert normalise_title_text(None) is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_retitled_matches_python(spark, scale):
    rows = pq.read_table(os.path.join(sf_dir(scale), "title_basics.parquet")).to_pylist()
    want = sorted((r["tconst"], r["primaryTitle"], r["originalTitle"]) for r in rows
                  if r["primaryTitle"] is not None and r["originalTitle"] is not None
                  and _norm(r["primaryTitle"]) != _norm(r["originalTitle"]))
    assert rows_of(titles.retitled_titles(spark, sf_dir(scale))) == sorted(want, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_duplicate_candidates_match_python(spark, scale):
    rows = pq.read_table(os.path.join(sf_dir(scale), "title_basics.parquet")).to_pylist()
    groups = defaultdict(list)
    for r in rows:
        if r["primaryTitle"] is not None and r["startYear"] is not None:
            groups[(_norm(r["primaryTitle"]), r["titleType"], r["startYear"])].append(r["tconst"])
    want = [(t, k[0], k[1], k[2], len(ts)) for k, ts in groups.items() if len(ts) >= 2 for t in ts]
    assert rows_of(titles.duplicate_title_candidates(spark, sf_dir(scale))) == sorted(want, key=repr)


def _roles(text):
    try:
        v = json.loads(text)
    except (ValueError, TypeError):
        return None
    if not isinstance(v, list) or not all(isinstance(x, str) for x in v):
        return None
    return v


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_character_names_match_python(spark, scale):
    rows = pq.read_table(os.path.join(sf_dir(scale), "title_principals.parquet")).to_pylist()
    seen, want = set(), []
    for r in rows:
        key = (r["tconst"], r["ordering"], r["nconst"], r["characters"])
        if r["characters"] is None or key in seen:
            continue
        seen.add(key)
        for i, name in enumerate(_roles(r["characters"]) or [], start=1):
            want.append((r["tconst"], r["ordering"], r["nconst"], i, name))
    assert rows_of(credits.character_names(spark, sf_dir(scale))) == sorted(want, key=repr)


KNOWN_FOR_WITHOUT_CREDIT_SQL = """
WITH p AS (SELECT DISTINCT nconst AS artistId, unnest(string_split(k, ',')) AS knownForTitles
           FROM (SELECT nconst, nullif(trim(knownForTitles, ' ' || chr(9)), '') AS k FROM name_basics)
           WHERE k IS NOT NULL)
SELECT * FROM p
WHERE knownForTitles IN (SELECT tconst FROM title_basics)
  AND NOT EXISTS (SELECT 1 FROM title_principals c WHERE c.tconst = p.knownForTitles AND c.nconst = p.artistId)
"""

DANGLING_KNOWN_FOR_SQL = """
WITH p AS (SELECT DISTINCT nconst AS artistId, unnest(string_split(k, ',')) AS knownForTitles
           FROM (SELECT nconst, nullif(trim(knownForTitles, ' ' || chr(9)), '') AS k FROM name_basics)
           WHERE k IS NOT NULL)
SELECT * FROM p WHERE knownForTitles NOT IN (SELECT tconst FROM title_basics)
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_known_for_checks_match_sql(spark, scale):
    base = sf_dir(scale)
    assert_same_rows(credits.known_for_without_credit(spark, base), KNOWN_FOR_WITHOUT_CREDIT_SQL, base)
    assert_same_rows(credits.dangling_known_for_titles(spark, base), DANGLING_KNOWN_FOR_SQL, base)


def test_title_column_equals_text_rule(spark):
    titles = [None, "", " A\tB  c ", "Straße", "ﬁn X", "é É", "end\n", *(f"a{chr(c)}{chr(c)}B{chr(c)}" for c in range(1, 300))]
    got = spark.createDataFrame([(t,) for t in titles], "t string").select("t", text.normalise_title("t").alias("n"))
    assert all(r.n == text.normalise_title_text(r.t) for r in got.collect())
