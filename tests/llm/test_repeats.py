import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketfeed.llm import repeats
from marketfeed.llm.repeats import EnhancedSuffixArray, extents, maximal_repeats, may_repeat, remove_repeats, repeated_runs


def plain(texts, length):
    """For each text which of its bytes lie in a string of so many bytes that begins twice or more."""
    seen = {}
    for i, t in enumerate(texts):
        for j in range(len(t) - length + 1):
            seen.setdefault(t[j : j + length], []).append((i, j))
    covered = [np.zeros(len(t), bool) for t in texts]
    for places in seen.values():
        for i, j in places if len(places) > 1 else ():
            covered[i][j : j + length] = True
    return covered


texts_of = lambda letters, size, n: st.lists(st.text(letters, min_size=1, max_size=size).map(str.encode), min_size=1, max_size=n)


@settings(max_examples=400, deadline=None)
@given(texts_of("ab", 30, 5) | texts_of("a\0", 12, 3) | texts_of("abcd", 60, 6), st.integers(1, 9))
def test_runs_match_all_pairs(texts, length):
    got = [np.zeros(len(t), bool) for t in texts]
    for covered, runs in zip(got, repeated_runs(texts, length)):
        for a, b in runs:
            covered[a:b] = True
    want = plain(texts, length)
    assert [g.tolist() for g in got] == [w.tolist() for w in want]
    assert may_repeat(texts, length).tolist() == [bool(w.any()) for w in want]


def test_repeats_come_with_all_places():
    texts = [b"xabcdey", b"zabcdew", b"abcdq", b"1abc2"]
    array = EnhancedSuffixArray(texts, 3)
    joined = b"".join(texts)
    found = {joined[array.order[a] : array.order[a] + n]: b - a for n, a, b in maximal_repeats(array)}
    assert found == {b"abcde": 2, b"abcd": 3, b"abc": 4}


@settings(max_examples=200, deadline=None)
@given(st.text("ab", max_size=80).map(str.encode), st.integers(1, 20))
def test_equal_passages_lie_in_extents_of_one_hash(data, length):
    start, size, gram, twice = extents(data, length)
    owner = {}
    for a, n, g, t in zip(start, size, gram, twice):
        for j in range(a, a + n - length + 1):
            owner.setdefault(data[j : j + length], []).append((int(g), int(a), bool(t)))
    assert sum(map(len, owner.values())) == max(0, len(data) - length + 1)
    for places in owner.values():
        assert len({g for g, _, _ in places}) == 1
        assert len({a for _, a, _ in places}) == len(places) or places[0][2] or any(t for _, _, t in places)


@pytest.mark.parametrize("crowd", [16 << 20, 900])
def test_corpus(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD_BYTES", crowd)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 5000)
    rng = np.random.default_rng(4)
    word = lambda n: "".join(rng.choice(list("abcdefgé \n"), n))
    shared, long = word(90), word(300)
    docs = [None, "", "short", shared[:40], word(200) + shared + word(50), shared, word(30) + shared[5:80] + word(99), long, long,
            long[:150] + "X" + long[151:], "ab" * 600, "ab" * 70, word(5000) + shared + shared + "end", word(2000), long + shared]
    rows = [(7 * i, t, "x", "y") for i, t in enumerate(docs)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, id string, kept string").repartition(3)
    got = {r.doc_id // 7: r for r in remove_repeats(frame, length=60).collect()}
    datas = [(t or "").encode() for t in docs]
    for i, (data, covered) in enumerate(zip(datas, plain(datas, 60))):
        assert got[i].n_bytes == len(data) and got[i].n_removed == covered.sum()
        assert got[i].kept == np.frombuffer(data, np.uint8)[~covered].tobytes()
        assert got[i].n_spans == (np.diff(np.concatenate([[0], covered]).astype(int)) == 1).sum()
    assert got[0].id == "x"


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
