from itertools import product

import numpy as np
import pytest

from marketfeed.llm.toxicity import WEIGHTS, ToxicityModel, learn_toxicity, score_texts, score_toxicity, tokenize


def prose(rng, toxic):
    """Made up for the test: plain words, and in toxic texts some invented insults among them."""
    words = ["".join(rng.choice(list("abcdefgé"), 4)) for _ in range(rng.integers(10, 90))]
    for _ in range(rng.integers(1, 4) if toxic else 0):
        words.insert(rng.integers(len(words)), str(rng.choice(["Zonk", "zonker!", "zonkhead", "vrilled", "vrillish"])))
    return " ".join(words)


def table(spark, seed, n):
    rng = np.random.default_rng(seed)
    rows = [(i, prose(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs = table(spark, 1, 600)
    odd = spark.createDataFrame([(9000, None), (9001, 1), (9002, 1)], "doc_id long, toxic int")
    return learn_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic").union(odd))


def test_held_out_documents(spark, model):
    got = score_toxicity(table(spark, 2, 300), model).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in got]) > 0.98
    for r in got:
        assert 0 <= r.score <= 1 and bool(r.toxic_spans) == (r.score >= 0.5)


def test_spans_and_odd_texts(spark, model):
    texts = ["é " * 70 + "Zonkhead! ça", None, "", "12 --", "zonker zonk fine", "fine " * 50_000]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()}
    assert [texts[0][s.start : s.start + s.length] for s in got[0].toxic_spans] == ["Zonkhead"]
    assert [got[i].score for i in (1, 2, 3)] == [0, 0, 0]
    assert [texts[4][s.start : s.start + s.length] for s in got[4].toxic_spans] == ["zonker zonk"]
    assert got[5].score < 0.5


def test_without_labels(spark):
    docs = table(spark, 1, 20)
    model = learn_toxicity(docs, docs.select("doc_id", "toxic").where("toxic = 0"))
    assert all(r.score < 0.5 for r in score_toxicity(docs, model).collect())
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_marginals_match_all_labelings():
    rng = np.random.default_rng(0)
    model = ToxicityModel(rng.normal(size=WEIGHTS), rng.normal(size=(2, 2)))
    tokens = tokenize([b"one two three", b"", b"four five six seven eight"])
    chance, pairs = model.marginals(tokens, pairs=True)
    want, expected = [], np.zeros((2, 2))
    for text in (0, 2):
        score = model.weights[tokens.features[:, tokens.owner == text]].sum(0)
        total, ones = 0, np.zeros(len(score))
        moves = np.zeros((2, 2))
        for labels in product((0, 1), repeat=len(score)):
            weight = np.exp(sum(s * y for s, y in zip(score, labels)) + sum(model.transitions[a, b] for a, b in zip((0, *labels), labels)))
            total += weight
            ones += weight * np.array(labels)
            for a, b in zip((0, *labels), labels):
                moves[a, b] += weight
        want += (ones / total).tolist()
        expected += moves / total
    assert np.allclose(chance, want) and np.allclose(pairs, expected)


def test_no_span_without_a_likely_word():
    assert list(score_texts(ToxicityModel(np.full(WEIGHTS, -10.0), np.zeros((2, 2))), [b"a b", b""]))[1] == (0.0, [])
