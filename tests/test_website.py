"""Title pages and the search index against plain Python versions."""

import json
import re
import unicodedata
from collections import Counter
from glob import glob

import pytest

from filmlake.plans import website
from tests.conftest import sf_dir

TITLE = ("tconst STRING, titleType STRING, primaryTitle STRING, originalTitle STRING, isAdult INT, startYear INT, "
         "endYear INT, runtimeMinutes INT, genres STRING")


def _rows(spark, base, name):
    return spark.read.parquet(f"{base}/{name}.parquet").collect()


def _trim(text):
    return (text or "").strip(" \t") or None


def _pages(spark, base):
    lowest = lambda *values: tuple((v is not None, v or 0) for v in values)
    names, ratings, credits = {}, {}, {}
    for r in _rows(spark, base, "name_basics"):
        if name := _trim(r.primaryName):
            names[r.nconst] = min(name.encode(), names.get(r.nconst, name.encode()))
    for r in _rows(spark, base, "title_ratings"):
        ratings.setdefault(_trim(r.tconst), []).append((r.numVotes, r.averageRating))
    for r in _rows(spark, base, "title_principals"):
        name = names[r.nconst].decode() if r.nconst in names else None
        credits.setdefault(r.tconst, set()).add((r.ordering, r.nconst, name, r.category))
    for t in _rows(spark, base, "title_basics"):
        votes, rating = max(ratings.get(t.tconst, [(None, None)]), key=lambda r: lowest(*r))
        genres = _trim(t.genres)
        yield (t.tconst, _trim(t.titleType), _trim(t.primaryTitle), t.startYear, genres.split(",") if genres else [],
               rating, votes, sorted(credits.get(t.tconst, ()), key=lambda c: c[0]))


def test_pages_are_json_documents_and_ignore_repeated_rows(spark, tmp_out):
    base = sf_dir("sf0.001")
    feeds = [spark.read.parquet(f"{base}/{t}.parquet") for t in ("title_basics", "title_ratings", "title_principals", "name_basics")]
    twice = [feeds[0], *[f.unionByName(f) for f in feeds[1:]]]
    once = website.write_pages(website.title_pages(*feeds), f"{tmp_out}/pages")
    again = website.title_pages(*twice)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, again.collect()))
    import gzip
    lines = [line for f in glob(f"{tmp_out}/pages/*.json.gz") for line in gzip.open(f, "rt", encoding="utf-8")]
    assert len(lines) == once.count() and all(isinstance(json.loads(line)["credits"], list) for line in lines)


def _terms(name):
    nfkc = lambda s: unicodedata.normalize("NFKC", s)
    text = nfkc(nfkc(name).casefold())
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in text)
    return tuple(re.findall("[^ ]+", kept))


def _index(spark, base):
    names, primary = {}, {}
    for t in _rows(spark, base, "title_basics"):
        names[t.tconst] = {_terms(n) for n in (t.primaryTitle, t.originalTitle) if n is not None}
        primary[t.tconst] = set(_terms(t.primaryTitle or ""))
    for a in _rows(spark, base, "title_akas"):
        if a.titleId in names and a.title is not None:
            names[a.titleId].add(_terms(a.title))
    found = {(term, t): sum(term in n for n in all_names) for t, all_names in names.items() for term in set().union(*all_names)}
    titles = Counter(term for term, _ in found)
    return {(term, t, term in primary[t], n, titles[term]) for (term, t), n in found.items()}


def test_lookup_reads_one_partition(spark, tmp_out):
    # Titles made up for the test.
    rows = [("t1", "The Café of Straße", "Café 2"), ("t2", "CAFÉ: the end", None), ("t3", "!?", "the the"), ("t4", None, None)]
    titles = spark.createDataFrame([(t, "movie", p, o, 0, 2000, None, None, None) for t, p, o in rows], TITLE)
    akas = spark.createDataFrame([("t3", "Ende  im CAFÉ"), ("t3", "ende im café!"), ("t9", "café"), ("t2", None)], "titleId STRING, title STRING")
    index = website.search_index(titles, akas)
    website.write_search_index(index, f"{tmp_out}/index")
    find = lambda text: {(r.tconst, r.in_primary) for r in website.look_up(spark, f"{tmp_out}/index", text).collect()}
    assert find("café") == {("t1", 1), ("t2", 1), ("t3", 0)}
    assert find("The café") == {("t1", 2), ("t2", 2), ("t3", 0)}
    assert find("STRASSE") == {("t1", 1)} and find("nothing") == find("?!") == set()
    assert {r.names for r in index.where("term = 'ende'").collect()} == {1}
    plan = website.look_up(spark, f"{tmp_out}/index", "café")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*shard", plan) and re.search(r"PushedFilters: \[[^]]*EqualTo\(term", plan)
    assert len([d for d in glob(f"{tmp_out}/index/v0/shard=*")]) > 1
