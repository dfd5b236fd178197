import math

from filmlake.llm import quality
from filmlake.llm.documents import read_documents, remainder_is
from pyspark.sql import functions as F
from tests.conftest import sf_dir
from tests.llm.odd_rows import documents, frame


def test_held_out_documents_are_told_apart(spark):
    folder = sf_dir("sf0.1")
    got = quality.quality_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held = got.where("held_out").join(labels, "doc_id")
    right, n = held.agg(F.sum((F.col("predicted") == F.col("quality")).cast("int")), F.count(F.lit(1))).first()
    assert n > 1000 and right / n > 0.97


def test_labels_of_held_out_documents_do_not_matter(spark):
    folder = sf_dir("sf0.01")
    docs, labels = read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    turned = labels.withColumn("quality", F.when(remainder_is("doc_id", 3, 1), 1 - F.col("quality")).otherwise(F.col("quality")))
    assert quality.learn(docs, labels) == quality.learn(docs, turned)


def test_odd_rows_and_missing_labels(spark):
    docs = frame(spark).withColumnRenamed("row", "measured")
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1)], "doc_id long, quality int")
    model = quality.learn(docs, labels)
    assert model.rules == ()
    out = quality.score_quality(docs, model)
    assert out.columns == [*docs.columns, "score"]
    assert all(0 <= r.score <= 1 for r in out.collect()) and out.count() == docs.count()
    assert quality.score_quality(frame(spark, []), model).count() == 0


def _plain_statistics(text):
    """The statistics counted character by character."""
    spaces, words, word = " \t\n\x0b\f\r", [], ""
    for c in text + " ":
        if c not in spaces:
            word += c
        elif word:
            words.append(word)
            word = ""
    if not words:
        return [0.0] * 9
    n, letters = len(words), [c for c in text if "a" <= c.lower() <= "z" and c.isascii()]
    marks = [c for c in text if c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]
    return [math.log(1 + n), len(text) / n, len(set(words)) / n,
            len([i for i in range(1, n) if words[i] == words[i - 1]]) / n,
            len([c for c in letters if c.isupper()]) / max(1, len(letters)),
            len([c for c in text if c in "0123456789"]) / len(text), len(marks) / len(text),
            len([c for c in marks if c not in ".,;:'\"()-?"]) / len(text), math.log(1 + n / len(text.split("\n")))]


def test_statistics_and_rules_match_plain_python(spark):
    folder = sf_dir("sf0.001")
    model = quality.learn(read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
    assert model.rules
    texts = [r[1] for r in documents()] + [r.text for r in read_documents(spark, folder).limit(200).collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    measured = docs.select("doc_id", quality.statistics(quality.text_bytes()).alias("m")).select("doc_id", "m.*")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).select("doc_id", "score").collect()}
    for row in measured.collect():
        want = _plain_statistics(texts[row.doc_id] or "")
        assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(row[1:], want)), (texts[row.doc_id], row, want)
        named = dict(zip(quality.STATISTICS, row[1:]))
        odds = model.intercept + sum(r.weight for r in model.rules
                                     if all(above < named[s] <= most for s, above, most in r.bounds))
        assert math.isclose(scores[row.doc_id], 1 / (1 + math.exp(-odds)), rel_tol=1e-9)


def test_only_chosen_documents_are_learnt_from(spark):
    folder = sf_dir("sf0.01")
    docs, labels = read_documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet")
    few = quality.learn(docs, labels, max_rows=300)
    assert few == quality.learn(docs.repartition(7), labels.repartition(3), max_rows=300)
    # One id on very many rows adds no more rows than the bound.
    same = docs.withColumn("doc_id", F.lit(2).cast("long"))
    assert quality.learn(same, labels, max_rows=10).rules == ()
