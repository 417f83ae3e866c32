"""Find benchmark passages in training documents with suffix arrays, and remove such documents.

Each task sorts the suffixes of the documents it reads, a shard at a time, and looks up every suffix
of the benchmark by binary search. What a search finds is a range of the suffix array: all places
of the shard where the passage stands, from which each match is followed to its full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfeed.workspace import materialize

#: Words are runs of 0-9, letters in lower case, and characters beyond ASCII.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Words of documents whose suffixes are sorted together.
SHARD_WORDS = 1 << 20
#: What is known of a document after each pass.
FOUND = "struct<n_words: int, spans: array<struct<start: int, length: int>>, items: array<string>, longest: int>"
#: Bytes of benchmark text sent to the executors at once; a larger benchmark takes several passes.
BENCHMARK_BYTES = 32 << 20


def suffix_array(text: np.ndarray, longest: int) -> np.ndarray:
    """Positions of a text of integers, in the order of the suffixes that start there.

    Suffixes that agree in their first ``longest`` values may be in any order. Doubles the length
    compared in each round.
    """
    order = np.argsort(text, kind="stable")
    rank, length = np.unique(text, return_inverse=True)[1].astype(np.int64), 1
    while length < longest and len(text) > length:
        after = np.zeros(len(text), np.int64)
        after[:-length] = rank[length:] + 1
        both = rank * (len(text) + 1) + after
        order = np.argsort(both, kind="stable")
        rank[order] = np.cumsum(np.concatenate([[0], np.diff(both[order]) != 0]))
        length *= 2
    return order


class BenchmarkSuffixes:
    """The suffixes of the benchmark's items, as word numbers, that can start a window."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        texts, owners, starts, sizes, at = [], [], [], [], 0
        for i, (_, text) in enumerate(items):
            words = text.encode("utf-8", "surrogatepass").translate(FOLD).split()
            texts.append(np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words] + [0], np.int64))
            size = min(window, len(words))
            n = len(words) - size + 1 if words else 0
            starts.append(np.arange(at, at + n))
            owners.append(np.full(n, i))
            sizes.append(np.full(n, size))
            at += len(words) + 1
        join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts]).astype(np.int64)
        self.text, self.owner, self.start, self.size = join(texts), join(owners), join(starts), join(sizes)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place of a window in a text of word numbers: positions, and which suffix stands there.

        Words outside the benchmark are 0 and match nothing.
        """
        if not len(self.start) or not text.any():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        # Only runs of benchmark words that are long enough hold a window.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], text != 0, [0]]).astype(np.int8)))
        begin, end = edges[::2], edges[1::2]
        long = end - begin >= self.size.min()
        begin, end = begin[long], end[long]
        if not len(begin):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        lengths = end - begin + 1  # with one 0 after each run
        shift = np.repeat(begin - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)
        origin = np.arange(len(shift)) + shift
        runs = np.append(text, 0)[origin]
        array = suffix_array(runs, int(self.size.max()))
        runs = np.concatenate([runs, np.zeros(int(self.size.max()), np.int64)])

        def bound(low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray, right: bool) -> np.ndarray:
            low, high = low.copy(), high.copy()
            while (open_ := low < high).any():
                middle = np.minimum((low + high) // 2, len(array) - 1)
                found = runs[array[middle] + depth]
                less = (found <= word if right else found < word) & open_
                low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
            return low

        query, low = np.arange(len(self.start)), np.zeros(len(self.start), np.int64)
        high = np.full(len(self.start), len(array))
        hits = []
        for depth in range(int(self.size.max())):
            word = self.text[self.start[query] + depth]
            low, high = bound(low, high, depth, word, False), bound(low, high, depth, word, True)
            there = low < high
            query, low, high = query[there], low[there], high[there]
            whole = self.size[query] == depth + 1
            hits.append((query[whole], low[whole], high[whole]))
            query, low, high = query[~whole], low[~whole], high[~whole]
        query, low, high = (np.concatenate(x) for x in zip(*hits))
        n = high - low
        ranges = np.arange(n.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]), n) if len(n) else low
        return origin[array[ranges]], np.repeat(query, n)

    def match_lengths(self, text: np.ndarray, at: np.ndarray, query: np.ndarray) -> np.ndarray:
        """For how many words the text at each place agrees with the benchmark's."""
        text, length, open_ = np.append(text, -1), self.size[query].copy(), np.arange(len(at))
        while len(open_):
            word = self.text[self.start[query[open_]] + length[open_]]
            open_ = open_[(word != 0) & (word == text[at[open_] + length[open_]])]
            length[open_] += 1
        return length


def passage_finder(tests: Broadcast):
    """A function of texts and what is known of them that adds the passages of one part of the benchmark."""

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, before in batches:
            yield pd.DataFrame(search_documents(tests.value, texts.tolist(), before), columns=["n_words", "spans", "items", "longest"])

    return find


def with_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``_found``, what passages of ``window`` words each document holds, one part of the benchmark after the other.

    What a part has found is written before the next one is sent out, so tasks hold one part at a time.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BENCHMARK_BYTES
    spark = docs.sparkSession
    docs = docs.withColumn("_found", F.lit(None).cast(FOUND))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        tests = spark.sparkContext.broadcast(BenchmarkSuffixes([(r[0], r[1]) for r in rows], window))
        docs = docs.withColumn("_found", passage_finder(tests)(F.col(text).cast("binary"), "_found"))
        if part < parts - 1:
            docs = materialize(docs)
            tests.destroy()
    return docs


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Add to every document where it holds passages of benchmark items.

    Options are those of ``with_passages``. A passage is any ``window`` successive words of an item, or the whole of a shorter item.
    Columns: ``n_words``; ``spans``, the runs of words that passages cover, as start and length;
    ``items``, the ids of the items as sorted strings without repeats; ``longest``, the words of
    the longest verbatim match. A null text has no words. Items without an id or a word are left
    out; rows with one id are one item. Columns of the input with these names are replaced.
    """
    found = with_passages(docs, benchmark, **options)
    return found.withColumns({name: F.col(f"_found.{name}") for name in ("n_words", "spans", "items", "longest")}).drop("_found")


def search_documents(tests: BenchmarkSuffixes, texts: list[bytes | None], before: pd.DataFrame | None = None) -> list[tuple]:
    """(words, spans, items, longest match) of each text, joined with what earlier passes found."""
    out: list[tuple] = []
    number, shard, held = tests.vocabulary.get, [], 0

    def search() -> None:
        ends = np.cumsum([len(x) for x in shard])
        text = np.concatenate(shard)
        at, query = tests.search(text)
        length = tests.match_lengths(text, at, query)
        doc = np.searchsorted(ends, at, "right")
        order = np.argsort(doc, kind="stable")
        cuts = np.searchsorted(doc[order], np.arange(len(shard) + 1))
        for i, words in enumerate(shard):
            mine = order[cuts[i] : cuts[i + 1]]
            start, items, longest = at[mine] - (ends[i] - len(words)), {tests.names[x] for x in tests.owner[query[mine]]}, length[mine].max(initial=0)
            covered, n = np.zeros(len(words) + 1, np.int32), len(words) - 1
            if len(mine):
                np.add.at(covered, start, 1)
                np.add.at(covered, start + tests.size[query[mine]], -1)
                covered = np.cumsum(covered)
            if before is not None and (old := before["spans"].iloc[len(out)]) is not None:
                for span in old:
                    covered[span["start"] : span["start"] + span["length"]] += 1
                items |= set(before["items"].iloc[len(out)])
                longest = max(longest, before["longest"].iloc[len(out)])
            edges = np.flatnonzero(np.diff(np.concatenate([[0], covered > 0, [0]]).astype(np.int8))).tolist() if items else []
            out.append((n, [{"start": a, "length": b - a} for a, b in zip(edges[::2], edges[1::2])], sorted(items), int(longest)))

    for text in texts:
        words = text.translate(FOLD).split() if text else []
        shard.append(np.array([number(w, 0) for w in words] + [0], np.int64))  # the 0 parts documents
        held += len(words)
        if held >= SHARD_WORDS:
            search()
            shard, held = [], 0
    if shard:
        search()
    return out


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no passage of the benchmark, with their own columns."""
    return with_passages(docs, benchmark, **options).where(F.size("_found.items") == 0).drop("_found")
