import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketfeed.llm import packing
from marketfeed.llm.packing import ShardIndex, WordTokenizer, cut_points, pack_documents, packing_order

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", " \n", "The dog's bone; naïve \"CAFÉ\"... 3,14!!", "a<|endoftext|>b <|startoftext|>", "x\x1cy z", "é ́a İstanbul ΣΑΣ 東京 ###the$$$",
    "don't they'll we've 's 'S I'm. ''", "<|", "repeat me " * 3000, "😀".encode("utf-16", "surrogatepass").decode("utf-16"), "it's.' x'. 5'. -'s",
]


@pytest.fixture(scope="module")
def exact():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module")
def words():
    return WordTokenizer(PATH)


def test_ids_are_the_tokenizers(exact, words):
    assert words.by_word
    assert [x.tolist() for x in words.encode(TEXTS, 1)] == [exact(t) for t in TEXTS]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("aZ's.,-5é́ \n\xa0<|>_ß"), max_size=30), max_size=5))
def test_ids_of_odd_texts(exact, words, texts):
    assert [x.tolist() for x in words.encode(texts, 1)] == [exact(t) for t in texts]


def test_forgets_words_when_full(exact, monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 5)
    words = WordTokenizer(PATH)
    for text in ["one two three four five six seven", "one eight nine", "two ten one one"]:
        assert words.encode([text], 1)[0].tolist() == exact(text)


@given(st.integers(0, 10_000))
def test_only_the_last_sequences_are_short(total):
    sizes = np.diff(cut_points(total, 256)).tolist()
    assert sum(sizes) == total and sorted(sizes, reverse=True) == sizes
    assert all(s == 256 or s & (s - 1) == 0 for s in sizes)


def test_neighbours_share_rare_tokens():
    rng = np.random.default_rng(3)
    docs = [np.concatenate([rng.integers(0, 50, 90), np.full(10, 100 + i % 4)]).astype(np.uint32) for i in range(40)]
    index = ShardIndex(docs)
    index.unused[0] = False
    near = list(index.neighbours(0))
    assert {i % 4 for i in near[:9]} == {0} and 0 not in near
    order = packing_order(docs, 1000)
    assert sorted(order) == list(range(40))
    assert sum(a % 4 == b % 4 for a, b in zip(order, order[1:])) > 30


@pytest.mark.parametrize("shard", [1 << 22, 3000])
def test_every_id_is_packed_once(spark, exact, monkeypatch, shard):
    monkeypatch.setattr(packing, "SHARD_TOKENS", shard)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS + TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    pieces = sorted(pack_documents(docs, PATH, size=256).collect(), key=lambda r: (r.doc_id, r.start))
    ids, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert (p.start, p.length) == (len(ids[p.doc_id]), len(p.ids) // 4)
        ids[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
    assert dict(ids) == {i: exact(t) for i, t, _ in rows}
    assert all(p.doc_tokens == len(ids[p.doc_id]) for p in pieces)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256 and at & (at - 1) == 0


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
