import random

import sentencepiece
from filmlake.llm import pieces
from tests.llm.odd_rows import frame


def test_ids_equal_the_model_s_own_encoder(spark):
    model = pieces.read_model()
    own = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(3)
    parts = ["  ", " ", "\n", "the ", "ing", "é", "漢字", "1", "\t", "▁", "!", "\0", "🙂", "th", " of", "Stone"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(50))) for _ in range(500)] + [" " * 500 + "x", "ab" * 2000]
    df = spark.createDataFrame([(t,) for t in texts], "text string").select("text", pieces.encoder(model)("text").alias("ids"))
    assert all(r.ids == own.encode(r.text) for r in df.collect())


def test_round_trip_and_odd_rows(spark):
    docs = frame(spark).withColumnRenamed("row", "ids")
    out = pieces.encode_documents(docs)
    assert out.columns == [*docs.columns, "_ids", "n_ids", "exact"]
    rows = out.collect()
    assert all(r.exact for r in rows)
    assert all((r["_ids"] is None) == (r.text is None) and r.n_ids == len(r["_ids"] or []) for r in rows)
    assert pieces.encode_documents(frame(spark, [])).count() == 0


def test_unigram_weights_take_the_likeliest_segmentation():
    transducer = pieces.Transducer(pieces.read_model())
    transducer.bpe = False
    transducer.scores = {"a": -2.0, "b": -2.0, "ab": -3.0, "aba": -6.0}
    transducer.ids = {p: i for i, p in enumerate(transducer.scores)}
    assert transducer.shortest("abab") == ["ab", "ab"]
    assert transducer.shortest("aba") == ["ab", "a"]


def test_neighbours_are_judged_as_the_merges_would():
    transducer = pieces.compiled(pieces.read_model())
    some = [p for p in transducer.ids if len(p) > 1][::997] + ["a", "e", "▁", "\n", "ß", "☃"]
    for last in some:
        for piece in some:
            assert transducer._stay_apart(last, piece) == (transducer.merged(last + piece) == [last, piece])


def test_each_text_passes_through_python_once(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    plan = pieces.encode_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("pythonUDF1") == 0 and plan.count("ArrowEvalPython") == 1
