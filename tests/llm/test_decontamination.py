import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketfeed.llm import decontamination
from marketfeed.llm.decontamination import BenchmarkSuffixes, find_benchmark_passages, remove_contaminated, search_documents, suffix_array

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(text, items, window):
    words = words_of(text)
    hit, found = set(), set()
    for name, item in items:
        w = words_of(item)
        size = min(window, len(w))
        for j in range(len(w) - size + 1 if w else 0):
            for i in range(len(words) - size + 1):
                if words[i : i + size] == w[j : j + size]:
                    hit |= set(range(i, i + size))
                    found.add(name)
    return len(words), hit, sorted(found)


def covered(spans):
    return {i for s in spans for i in range(s["start"], s["start"] + s["length"])}


texts = st.lists(st.sampled_from("a b c".split()), max_size=25).map(" ".join)


@settings(max_examples=150, deadline=None)
@given(st.lists(texts, max_size=4), st.lists(texts, max_size=4), st.integers(1, 4))
def test_matches_a_plain_search(docs, items, window):
    items = [(str(i), t) for i, t in enumerate(items)]
    got = search_documents(BenchmarkSuffixes(items, window), [d.encode() for d in docs])
    assert [(n, covered(spans), found) for n, spans, found, _ in got] == [plain(d, items, window) for d in docs]


@given(st.lists(st.integers(0, 3), max_size=40))
def test_suffix_array_is_sorted(values):
    order = suffix_array(np.array(values, np.int64), len(values))
    suffixes = [values[i:] for i in order]
    assert suffixes == sorted(suffixes)


ITEMS = [(1, "The quick brown fox, jumps over the lazy dog today again."), (2, "Zwölf Boxkämpfer"), (3, None), (4, "..."),
         (5, "the quick brown fox jumps over the lazy dog today"), (1, "other rows of one item count as it, as they share the id"), (None, "two words")]
DOCS = [None, "", "x " * 50, "say: THE QUICK brown-fox jumps over the lazy dog today!", "zwölf boxkämpfer zwölf", "two words",
        "quick brown fox jumps over the lazy dog today again and more", "the quick brown fox", "the quick brown fox jumps over the lazy dog today again " * 3000]


@pytest.mark.parametrize("part", [1 << 20, 40])
def test_documents_and_passes(spark, monkeypatch, part):
    monkeypatch.setattr(decontamination, "BENCHMARK_BYTES", part)
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(DOCS)], "doc_id long, text string, items string")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    items = [(str(i), t) for i, t in ITEMS if i is not None]
    got = find_benchmark_passages(docs, bench).collect()
    for r in got:
        if r.doc_id < 8:
            assert (r.n_words, covered(r.spans), r["items"]) == plain(DOCS[r.doc_id], items, 10)
    assert {r.doc_id: r.longest for r in got} == {0: 0, 1: 0, 2: 0, 3: 10, 4: 2, 5: 0, 6: 10, 7: 0, 8: 11}
    kept = remove_contaminated(docs, bench)
    assert kept.columns == ["doc_id", "text", "items"]
    assert sorted((r[0], r[2]) for r in kept.collect()) == [(i, "kept") for i in (0, 1, 2, 5, 7)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, none).first()["items"] == []
    assert find_benchmark_passages(docs.limit(0), none).collect() == []
