import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from filmlake.llm import likelihood
from filmlake.llm.pieces import SPACE, read_model
from pyspark.sql import functions as F
from tests.conftest import sf_dir
from tests.llm.odd_rows import documents, frame


def test_a_word_s_probability_is_the_sum_over_all_segmentations():
    model = likelihood.PieceModel(read_model())
    for word in ("the", "thing", "rivers", "漢é"):
        text, total = SPACE + word, 0.0
        logs = {(a, b): log[0] for a, b, _, log in model._lattices([text])}
        for n in range(len(text)):
            for cuts in combinations(range(1, len(text)), n):
                ends = [0, *cuts, len(text)]
                parts = [logs.get(p, -math.inf) for p in zip(ends, ends[1:])]
                total += math.exp(sum(parts))
        assert model.log10([word.encode()])[0] == pytest.approx(math.log10(total))


def test_expected_uses_equal_a_numeric_derivative():
    """The expected use of a piece is how fast the log likelihood grows with its log probability."""
    words, times = [b"the", b"thing", b"other", b""], np.array([3, 1, 2, 5])
    model = likelihood.PieceModel(read_model())
    uses = model.uses(words, times)
    total = (model.log10(words) * times).sum()
    for piece in ("th", "e", SPACE + "the", "ing"):
        i = model.pieces[piece]
        model.logs[i] += 1e-5
        assert uses[i] == pytest.approx(((model.log10(words) * times).sum() - total) * math.log(10) / 1e-5, abs=1e-3)
        model.logs[i] -= 1e-5
    assert uses[-1] == 5


def test_long_words_are_one_lattice(monkeypatch):
    """Words are summed alike one by one and together, whatever their length."""
    model = likelihood.PieceModel(read_model())
    words, times = [b"thingriver" * 40, b"the", "漢é".encode() * 90, b"y" * 3000], np.array([2, 1, 3, 1])
    alone = model.log10(words), model.uses(words, times)
    monkeypatch.setattr(likelihood, "_LONGEST", 10_000)
    assert model.log10(words) == pytest.approx(alone[0]) and model.uses(words, times) == pytest.approx(alone[1])


def test_base_scores_and_counts(spark):
    rows = documents()
    docs = frame(spark, rows)
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in r[1] or "")), ""]
             for r in rows]
    held = [r[0] is not None and r[0] % 4 == 1 for r in rows]
    counts = Counter(w for ws, h in zip(words, held) if not h for w in ws)
    n, v = sum(counts.values()), len(counts)
    want = [(r[0], len(ws), sum(w in counts for w in ws), n, pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in ws)))
            for r, ws in sorted(zip(rows, words), key=lambda x: (x[0][0] or -1, len(x[1])))]
    learnt = ~F.coalesce(F.col("doc_id") % 4 == 1, F.lit(False))
    scores = []
    for frequent in (0, 5, 1000):
        got = likelihood.score_texts(docs, learnt, frequent=frequent).collect()
        got.sort(key=lambda r: (r.doc_id or -1, r.n_tokens))
        assert [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got] == want
        scores.append([r.score for r in got])
    assert scores[0] == pytest.approx(scores[1]) and scores[1] == pytest.approx(scores[2])
    assert all(s < 0 for s in scores[0])


def test_learning_makes_held_out_texts_likelier(spark):
    docs = spark.read.parquet(sf_dir("sf0.01") + "/documents.parquet")
    held = F.col("doc_id") % 5 == 0
    total = F.sum("score") / F.sum("n_tokens")
    (learnt,) = likelihood.score_texts(docs, ~held).where(held).agg(total).first()
    (unlearnt,) = likelihood.score_texts(docs, F.lit(False)).where(held).agg(total).first()
    assert learnt > 0.7 * unlearnt


def test_rows_are_numbered_once(spark):
    plan = likelihood.score_texts(frame(spark), F.lit(True))._jdf.queryExecution().toString()
    assert "monotonically_increasing_id" not in plan


def test_nothing_to_learn_from(spark):
    assert likelihood.score_texts(frame(spark, []), F.lit(True)).count() == 0
    got = likelihood.score_texts(frame(spark), F.lit(False)).collect()
    assert len(got) == len(documents()) and all(r.n_known == 0 and r.score < 0 for r in got)
