import random

import numpy as np
from filmlake.llm import language
from filmlake.llm.documents import remainder_is
from pyspark.sql import functions as F
from tests.conftest import sf_dir
from tests.llm.odd_rows import frame


def test_phrases_equal_a_search_for_longest_matches():
    rng = random.Random(4)
    samples = {k: "".join(rng.choices("abc ", w, k=1500)) for k, w in (("x", (5, 2, 1, 1)), ("y", (1, 2, 5, 1)))}
    parser = language._parser(language.fit(samples))
    texts = ["".join(rng.choices("abcd,  ", k=rng.choice([250, 255, 256, 257, 512, rng.randrange(1, 3000)]))) for _ in range(60)]
    texts += [sample[i:i + 900] * 2 for sample in samples.values() for i in (0, 7)]
    codes, lengths = parser.letters(texts)
    got = parser.phrases(codes, lengths)
    ends = np.cumsum(lengths)
    for k, sample in enumerate(samples.values()):
        known = bytes(parser.letters([sample])[0].tolist())
        for i, end in enumerate(ends):
            phrases, match = int(lengths[i] > 0), b""
            for c in codes[end - lengths[i]:end]:
                match += bytes([c])
                if match not in known:
                    phrases, match = phrases + 1, bytes([c]) if bytes([c]) in known else b""
            assert got[i, k] == phrases


def test_large_alphabets_are_told_apart():
    """Two made-up scripts of 900 letters each, which share half of them."""
    rng = random.Random(7)
    scripts = {"one": [chr(0x4E00 + i) for i in range(900)], "two": [chr(0x4E00 + i) for i in range(450, 1350)]}
    words = {k: ["".join(rng.choices(v, k=3)) for _ in range(400)] for k, v in scripts.items()}
    write = lambda k, n: " ".join(rng.choices(words[k], k=n))
    parser = language._parser(language.fit({k: write(k, 3000) for k in scripts}))
    texts = [write(k, n) for k in scripts for n in (5, 50, 500)]
    bits, _ = parser.total_bits(texts)
    assert bits.argmin(1).tolist() == [0, 0, 0, 1, 1, 1]


def test_long_texts_teach_by_their_start(spark):
    docs = spark.createDataFrame([("stone river " * 9000, "en"), ("pierre", "fr")], "text string, lang string")
    model = language.learn(docs, max_chars=1000)
    assert dict(zip(model.languages, map(len, model.samples))) == {"en": 1000, "fr": 6}


def test_held_out_documents_get_their_language(spark):
    folder = sf_dir("sf0.01")
    got = language.identify_languages(spark, folder).where("held_out and lang_pred <> 'und'")
    both = got.join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, n = both.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count(F.lit(1))).first()
    assert n > 250 and right / n > 0.98


def test_copies_take_one_place_in_the_sample(spark):
    texts = ["river stone", "old tower", "white horse", "bread and salt"]
    docs = spark.createDataFrame([(t, "en") for t in texts * 5], "text string, lang string")
    (sample,) = language.learn(docs, max_docs=4).samples
    assert sorted(sample.split("\n")) == sorted(texts)


def test_odd_rows(spark):
    docs = frame(spark).withColumnRenamed("row", "score")
    out = language.identify(docs, language.learn(docs))
    assert out.columns == [*docs.columns, "lang_pred", "_score"]
    for r in out.collect():
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or "")) and 0 <= r["_score"] <= 1
    nothing = language.learn(frame(spark, []))
    assert {r.lang_pred for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(frame(spark, []), nothing).count() == 0


def test_held_out_rows_are_no_lesson(spark):
    docs = frame(spark)
    changed = docs.withColumn("lang", F.when(remainder_is("doc_id", 3, 1), "zz").otherwise(F.col("lang")))
    assert "zz" not in language.learn(changed.where(~remainder_is("doc_id", 3, 1))).languages
