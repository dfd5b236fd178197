"""Every stage of the corpus pipeline on odd rows, and what a finished run leaves behind."""

import os
import random
from collections import Counter

import corpus_pipeline
import pytest
from filmlake.storage.fs import work_root
from tests.llm.odd_rows import SCHEMA, documents, frame


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Odd documents, prose and junk made up for the test, and labels that tell the two apart."""
    rng = random.Random(1)
    rows = documents()
    for i in range(200):
        good = i % 2
        words = rng.choices(["river", "stone", "light", "tower", "evening", "quiet"], k=60) if good else rng.choices(["$$$", "!!", "7#7", "@"], k=60)
        rows.append((1000 + i, " ".join(words), "en", f"s{i % 3}", None, 1, "k"))
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1000 + i, i % 2, 0) for i in range(200)] + [(3, 1, 0), (3, 0, 0), (None, 1, 0)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_junk_goes(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = _stage("quality classifier")(spark, docs, folder)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect() if r.doc_id and r.doc_id >= 1000}
    assert ids == {i for i in range(1000, 1200) if i % 2}


def test_repeated_lines_stay_once(spark, folder):
    docs = frame(spark)
    kept = _stage("line dedup")(spark, docs, folder)
    line = "this line of more than forty characters is found in many documents"
    assert kept.columns == docs.columns and kept.count() == docs.count()
    rows = kept.collect()
    assert all(r.n_chars == len(r.text) for r in rows)
    holders = {r.doc_id for r in rows if line in r.text.lower()}
    assert holders == {max(r[0] for r in documents() if r[0] is not None and line in (r[1] or "").lower())}


def test_copies_stay_once(spark, folder):
    docs = frame(spark)
    kept = _stage("near dedup")(spark, docs, folder)
    texts = Counter(r.text for r in kept.collect())
    assert kept.columns == docs.columns and set(texts.values()) == {1}
    assert "word " * 30_000 in texts


def test_mix_and_encoding(spark, folder):
    docs = frame(spark)
    mixed = _stage("mixing")(spark, docs, folder)
    assert mixed.columns == docs.columns
    assert {r.text for r in mixed.collect()} <= {r[1] for r in documents()}
    encoded = _stage("encoding")(spark, docs, folder)
    assert encoded.count() == docs.count() and all(r.exact and (r.n_ids > 0) == bool(r.text) for r in encoded.collect())


def test_a_run_leaves_only_its_result(spark, folder):
    root = work_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    result = corpus_pipeline.run(spark, folder)
    assert 0 < result.count() and result.where("text like '%$$$%'").count() == 0
    (left,) = (name for name in set(os.listdir(root)) - before if name.startswith("filmlake-"))
    assert "encoding" in left


def test_empty_tables(spark, tmp_path):
    frame(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
