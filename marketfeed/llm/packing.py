"""Pack tokenized documents into training sequences, next to documents with rare words in common.

Each task packs its documents a shard at a time. A shard has an inverted index with BM25 weights.
A seed document opens a sequence; the index returns its nearest unused neighbours, which fill the
sequence one after the other. The one that runs over the end goes on in the next sequence and seeds
it. Every sequence is full but the last of a shard, which is cut at powers of two, so that nothing
is padded. No text is shuffled and no shard waits for another.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketfeed.llm.memory import give_back_memory

#: Tokens of documents that share an index.
SHARD_TOKENS = 1 << 21
#: A seed is looked up by so many of its tokens with the highest BM25 weight.
QUERY_TOKENS = 24
#: BM25's saturation of repeated tokens, and how much a document's length counts.
K1, B = 1.2, 0.75
#: Distinct words whose ids a Python worker remembers.
REMEMBERED_WORDS = 200_000
#: Characters that are white space to str.split() alone.
CONTROL = re.compile(r"[\x1c-\x1f]")
ALNUM = frozenset("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")
TAIL = "!\"#$%&()*+,-./:;=?@[]^_`{|}~'"


class WordTokenizer:
    """A tokenizer that drops white space, run once for each distinct word instead of each word.

    The ids are those that the tokenizer gives for whole texts. Texts that this can't be said of, as
    they may hold special tokens, go through it whole, and so does every text if the tokenizer treats words by their neighbours.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        special = [t for t in self.tokenizer.get_added_tokens_decoder().items() if t[1].special]
        self.end_id, self.end = (special[-1][0], special[-1][1].content) if special else (None, "")
        sample = ["Some words, it's 2024:", "naïve", "--x"]
        self.by_word = bool(special) and self.whole(" \n".join(sample)) == b"".join(map(self.whole, sample))
        self.words: dict[str, bytes] = {}
        self.stems: dict[str, bytes] = {"": b""}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def learn(self, words: list[str]) -> None:
        """Remember the ids of these words. A word's end of ASCII signs is a token run of its own."""
        stems = [w.rstrip(TAIL) for w in words]
        # Only behind an ASCII letter or digit do signs surely begin a new run.
        stems = [s if s and s[-1] in ALNUM else w for s, w in zip(stems, words)]
        tails = [w[len(s) :] for s, w in zip(stems, words)]
        stems = [s.lower() if s.isascii() else s for s in stems]
        known = self.stems
        if new := [part for part in {*stems, *tails} if part not in known]:
            ids = np.array(self.tokenizer.encode_batch_fast([self.end.join(new)], add_special_tokens=False)[0].ids, "<u4")
            data, cuts = ids.tobytes(), (4 * np.flatnonzero(ids == self.end_id)).tolist()
            known.update(zip(new, map(data.__getitem__, map(slice, [0, *(c + 4 for c in cuts)], [*cuts, len(data)]))))
        self.words.update(zip(words, [known[s] + known[t] if t else known[s] for s, t in zip(stems, tails)]))

    def encode(self, texts: list[str | None], end: int) -> list[np.ndarray]:
        """The ids of each text with ``end`` after them; a null text counts as empty."""
        last = np.array([end], "<u4").tobytes()
        usual = [t.split() if t and self.by_word and not ("<|" in t or CONTROL.search(t)) else None for t in texts]
        out = []
        for start in range(0, len(texts), 256):
            group = usual[start : start + 256]
            if len(self.words) > REMEMBERED_WORDS:
                self.words = {}
            if len(self.stems) > REMEMBERED_WORDS:
                self.stems = {"": b""}
            self.learn([w for w in set().union(*filter(None, group)) if w not in self.words])
            for text, words in zip(texts[start : start + 256], group):
                ids = self.whole(text or "") if words is None else b"".join(map(self.words.__getitem__, words))
                out.append(np.frombuffer(ids + last, "<u4"))
        return out


class ShardIndex:
    """A BM25 inverted index over token ids that returns each document once."""

    def __init__(self, docs: list[np.ndarray]):
        n = len(docs)
        lengths = np.array([len(d) for d in docs])
        keys = np.repeat(np.arange(n, dtype=np.int64) << 32, lengths) + np.concatenate(docs)
        keys.sort()
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        count = np.diff(np.append(first, len(keys)))
        doc, term = keys[first] >> 32, keys[first] & 0xFFFFFFFF
        self.found = np.bincount(term)
        rarity = np.log1p((n - self.found + 0.5) / (self.found + 0.5))
        weight = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * lengths[doc] / lengths.mean()))
        self.ends, self.terms, self.weights = np.searchsorted(doc, np.arange(n + 1)), term, weight
        by_term = np.argsort(term, kind="stable")
        self.docs, self.impacts = doc[by_term], weight[by_term]
        self.postings = np.concatenate([[0], np.cumsum(self.found)])
        self.unused = np.ones(n, bool)

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents that share weighty tokens with the seed, nearest first."""
        own = slice(self.ends[seed], self.ends[seed + 1])
        terms, weights = self.terms[own], self.weights[own]
        shared = np.flatnonzero(self.found[terms] > 1)
        best = terms[shared[np.argsort(-weights[shared], kind="stable")[:QUERY_TOKENS]]]
        lists = [slice(self.postings[t], self.postings[t + 1]) for t in best]
        if not lists:
            return
        scores = np.bincount(np.concatenate([self.docs[x] for x in lists]), np.concatenate([self.impacts[x] for x in lists]), len(self.unused))
        scores *= self.unused
        while scores[near := int(scores.argmax())] > 0:
            scores[near] = 0
            yield near


def packing_order(docs: list[np.ndarray], size: int) -> list[int]:
    """The order in which a shard's documents fill sequences of ``size`` ids."""
    index, order, filled = ShardIndex(docs), [], 0

    def place(doc: int) -> None:
        nonlocal filled
        index.unused[doc] = False
        order.append(doc)
        filled += len(docs[doc])

    for first in range(len(docs)):
        if not index.unused[first]:
            continue
        place(first)
        seed = first
        while filled % size:
            sequence = filled // size
            for near in index.neighbours(seed):
                place(near)
                if filled // size > sequence:
                    seed = near
                    break
            else:
                break
    return order


def cut_points(total: int, size: int) -> np.ndarray:
    """Where sequences start and the last one ends: full ones, then falling powers of two."""
    ends, rest = list(range(0, total + 1, size)), total % size
    while rest:
        ends.append(ends[-1] + (1 << (rest.bit_length() - 1)))
        rest = total - ends[-1]
    return np.array(ends)


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", size: int = 2048, end: int = 1) -> DataFrame:
    """Every document's ids, cut into pieces that fill sequences of ``size`` ids.

    ``tokenizer`` is the path of a tokenizer's JSON file on every machine. ``end`` is put after each
    document, so a null or empty text is that id alone. Columns: the key; ``start``, the document's
    ids before the piece; ``length``; ``doc_tokens``, the document's ids in all; ``sequence_id`` and
    ``offset``, where the piece lies; ``ids``, its ids as little-endian unsigned 32-bit integers.
    Rows with equal keys are packed like others.
    """
    fields = docs.select(F.col(key)).schema.simpleString()[7:-1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back_memory()
        words = WordTokenizer(tokenizer)
        sequences = TaskContext.get().partitionId() << 40
        keys, held, tokens = [], [], 0

        def flush() -> pa.RecordBatch:
            nonlocal sequences
            order = np.array(packing_order(held, size))
            lengths = np.array([len(held[i]) for i in order])
            ends = np.cumsum(lengths)
            cuts = cut_points(int(ends[-1]), size)
            begin = np.unique(np.concatenate([ends - lengths, cuts[:-1]]))
            length = np.diff(np.append(begin, ends[-1]))
            doc, sequence = np.searchsorted(ends, begin, "right"), np.searchsorted(cuts, begin, "right") - 1
            ids = memoryview(np.concatenate([held[i] for i in order])).cast("B")
            out = pa.RecordBatch.from_arrays([
                pa.concat_arrays(keys).take(pa.array(order[doc])), pa.array(begin - (ends - lengths)[doc]), pa.array(length),
                pa.array(lengths[doc]), pa.array(sequences + sequence), pa.array(begin - cuts[sequence]),
                pa.array([bytes(ids[4 * a : 4 * (a + n)]) for a, n in zip(begin.tolist(), length.tolist())], pa.binary()),
            ], [key, "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            sequences += len(cuts) - 1
            return out

        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                keys.append(part.column(0))
                held += words.encode(part.column(1).to_pylist(), end)
                tokens += sum(map(len, held[-len(part) :]))
                if tokens >= SHARD_TOKENS:
                    yield flush()
                    keys, held, tokens = [], [], 0
                    give_back_memory()
        if held:
            yield flush()
        words, keys, held = None, [], []
        give_back_memory()

    schema = f"{fields}, start: long, length: long, doc_tokens: long, sequence_id: long, offset: long, ids: binary"
    return docs.select(key, text).mapInArrow(pack, f"struct<{schema}>")
