"""Find and remove passages that occur more than once in a corpus, byte for byte.

A passage is any string of ``length`` bytes. Sorting all suffixes of a corpus in one place is out of
the question, so the corpus is cut into extents first: neighbouring passages with the same smallest
hash of GRAM bytes within them. Equal passages lie in extents with an equal hash, wherever they
stand. Extents that agree as a whole are settled by their digests. Of those that agree in part, one
of each kind meets the others in an enhanced suffix array, whose common-prefix intervals are walked
with a stack: an interval whose suffixes are preceded by different bytes is a maximal repeat, and
its members are all the places where it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfeed.llm.memory import give_back_memory
from marketfeed.llm.shingles import BYTE_VALUES, mix, powers
from marketfeed.workspace import materialize

#: Bytes whose smallest hash decides on a passage's extent.
GRAM = 48
#: Bytes of extents that share a suffix array.
SHARD_BYTES = 2 << 20
#: Extents of one hash with more distinct bytes than this are compared passage by passage.
CROWD_BYTES = 16 << 20


def rolling_hashes(data: np.ndarray, size: int, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of every string of ``size`` bytes; another one with other random ``values`` of bytes."""
    power, inverse = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * power[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * inverse[: len(data) - size + 1])


def extents(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, size, gram, twice) of a text's extents; ``twice`` if one may hold a passage twice."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, bool),)
    gram = min(GRAM, length)
    hashes = rolling_hashes(np.frombuffer(data, np.uint8), gram)
    window, least, size = length - gram + 1, hashes, 1
    while 2 * size <= window:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[: len(data) - length + 1], least[window - size :])
    start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    end = np.append(start[1:], len(least)) - 1
    value, twice = least[start], np.zeros(len(start), bool)
    ordered = np.sort(hashes)
    if (ordered[1:] == ordered[:-1]).any():
        for i, (a, b, v) in enumerate(zip(start.tolist(), end.tolist(), value)):
            twice[i] = np.count_nonzero(hashes[a : b + window] == v) > 1
    return start, end - start + length, value.view(np.int64), twice


def ranks(keys: np.ndarray) -> np.ndarray:
    """The place of each key among the distinct ones."""
    order = np.argsort(keys)
    ordered, out = keys[order], np.empty(len(keys), np.int64)
    out[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
    return out


class EnhancedSuffixArray:
    """The passages of several texts in the order of the suffixes they begin, with common prefixes."""

    def __init__(self, texts: list[bytes], length: int):
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        n = int(ends[-1])
        data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
        left = np.repeat(ends, sizes) - np.arange(n)  # bytes to the end of the text
        # Seven bytes and how many of them belong to the text; then twice as many in each round.
        key = np.zeros(n, np.uint64)
        for i in range(7):
            key = key << np.uint64(8) | np.where(left > i, data[i : n + i], 0).astype(np.uint64)
        levels, width = [ranks(key << np.uint64(8) | np.minimum(left, 7).astype(np.uint64)).astype(np.int32)], 7
        while width < sizes.max() and levels[-1].max() < n - 1:
            after = np.zeros(n, np.int64)
            after[: n - width] = np.where(left[: n - width] > width, levels[-1][width:] + 1, 0)
            levels.append(ranks(levels[-1] * np.int64(n + 1) + after).astype(np.int32))
            width *= 2
        starts = np.flatnonzero(left >= length)
        self.order = starts[np.argsort(levels[-1][starts], kind="stable")]
        a, b = self.order[:-1], self.order[1:]
        common, most = np.zeros(len(a), np.int64), np.minimum(left[a], left[b])
        for level in reversed(levels):
            open_ = common < most
            same = level[np.where(open_, a + common, 0)] == level[np.where(open_, b + common, 0)]
            common += np.where(open_ & same, width, 0)
            width //= 2
        for _ in range(7):
            at = common < most
            common += at & (data[np.where(at, a + common, 0)] == data[np.where(at, b + common, 0)])
        #: Of each suffix with the one before it.
        self.common = np.concatenate([[0], np.minimum(common, most)])
        first = np.isin(self.order, ends - sizes)
        #: The byte before each suffix; one that begins a text differs from all others.
        self.before = np.where(first, -1 - self.order, data[np.maximum(self.order - 1, 0)].astype(np.int64))
        self.length = length


def maximal_repeats(array: EnhancedSuffixArray) -> Iterator[tuple[int, int, int]]:
    """(length, first, last + 1) of each maximal repeat of at least the array's length, inner ones first.

    ``order[first:last + 1]`` holds every place where it occurs.
    """
    if not len(array.order):
        return
    inside = array.common >= array.length
    groups = np.cumsum(~inside)
    # What all suffixes of a group continue to the left is found where it begins.
    heads = np.flatnonzero(~inside)
    diverse = np.minimum.reduceat(array.before, heads) != np.maximum.reduceat(array.before, heads)
    for g in np.flatnonzero(diverse).tolist():
        low = int(heads[g])
        high = int(heads[g + 1]) if g + 1 < len(heads) else len(groups)
        common, before = array.common[low + 1 : high].tolist() + [0], array.before[low:high].tolist()
        stack: list[list] = []  # of open intervals: length, first suffix, the byte before all of them or None
        for i, shared in enumerate(common):
            first, byte = i, before[i]
            while stack and stack[-1][0] > shared:
                size, first, other = stack.pop()
                byte = byte if byte == other else None
                if byte is None:
                    yield size, low + first, low + i + 1
            if shared >= array.length:
                if stack and stack[-1][0] == shared:
                    stack[-1][2] = byte if stack[-1][2] == byte else None
                else:
                    stack.append([shared, first, byte])


def may_repeat(texts: list[bytes], length: int) -> np.ndarray:
    """Which texts hold a passage whose hash occurs twice; the others need no sorting."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    inside = np.repeat(ends, sizes) - np.arange(ends[-1]) >= length
    starts = np.flatnonzero(inside)
    found = np.zeros(len(texts), bool)
    if len(starts):
        hashes = rolling_hashes(np.frombuffer(b"".join(texts), np.uint8), length)[starts]
        order = np.argsort(hashes)
        twin = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
        found[np.searchsorted(ends, starts[order[np.concatenate([twin, twin + 1])]], "right")] = True
    return found


def repeated_runs(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each text the runs of bytes, as start and end, that repeats among all of them cover."""
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    array = EnhancedSuffixArray(texts, length)
    reach = np.zeros(len(array.order), np.int64)
    next_free = {}
    for size, first, end in maximal_repeats(array):
        at = first
        while at < end:  # an inner, longer repeat has covered some already
            if at in next_free:
                at = next_free[at]
            else:
                reach[at] = size
                at += 1
        next_free[first] = end
    hit = reach > 0
    change = np.zeros(int(sizes.sum()) + 1, np.int64)
    np.add.at(change, array.order[hit], 1)
    np.add.at(change, array.order[hit] + reach[hit], -1)
    covered = np.cumsum(change) > 0
    out = []
    for begin, size in zip(begins.tolist(), sizes.tolist()):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], covered[begin : begin + size], [0]]).astype(np.int8))).tolist()
        out.append(list(zip(edges[::2], edges[1::2])))
    return out


def corpus_extents(docs: DataFrame, length: int) -> DataFrame:
    """(id, start, size, gram, digest, twice) of every extent of (id, data)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part, columns = batch.slice(at, 256), []
                for data in part.column(1).to_pylist():
                    start, size, gram, twice = extents(data or b"", length)
                    digests = [xxhash.xxh3_64_intdigest(data[a : a + n]) for a, n in zip(start.tolist(), size.tolist())]
                    columns.append((start, size, gram, np.array(digests, np.uint64).view(np.int64), twice))
                start, size, gram, digest, twice = map(np.concatenate, zip(*columns))
                ids = part.column(0).take(pa.array(np.repeat(np.arange(len(columns)), [len(c[0]) for c in columns])))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(start.astype(np.int32)), pa.array(size.astype(np.int32)), pa.array(gram), pa.array(digest), pa.array(twice)],
                    ["id", "start", "size", "gram", "digest", "twice"])

    return docs.mapInArrow(cut, "id long, start int, size int, gram long, digest long, twice boolean")


def runs_in_groups(extent_texts: DataFrame, length: int) -> DataFrame:
    """(id, start, end) of the repeated runs of extents (gram, id, start, data), found hash by hash."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def search() -> pd.DataFrame:
            rows = pd.concat(held)
            rows = rows[may_repeat(rows["data"].tolist(), length)]
            runs = repeated_runs(rows["data"].tolist(), length) if len(rows) else []
            return pd.DataFrame([(i, s + a, s + b) for i, s, found in zip(rows["id"], rows["start"], runs) for a, b in found],
                                columns=["id", "start", "end"])

        for batch in batches:
            grams = batch["gram"].to_numpy()
            cuts = [0, *(np.flatnonzero(grams[1:] != grams[:-1]) + 1).tolist(), len(grams)]
            for a, b in zip(cuts, cuts[1:]):
                if size >= SHARD_BYTES and held[-1]["gram"].iloc[-1] != grams[a]:
                    yield search()
                    held, size = [], 0
                    give_back_memory()
                held.append(batch.iloc[a:b])
                size += int(held[-1]["data"].str.len().sum())
        if held:
            yield search()
        held.clear()
        give_back_memory()

    ordered = extent_texts.repartition("gram").sortWithinPartitions("gram")
    return ordered.mapInPandas(find, "id long, start int, end int")


def runs_by_passage(extent_texts: DataFrame, length: int) -> DataFrame:
    """The same for hashes with too many extents for one task: their passages are counted one by one.

    Passages are equal if two independent 64-bit hashes of all their bytes are.
    """

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for id_, start, data in zip(batch["id"], batch["start"], batch["data"]):
                chars = np.frombuffer(data, np.uint8)
                values = [rolling_hashes(chars, length, v).view(np.int64) for v in (BYTE_VALUES, BYTE_VALUES[::-1])]
                yield pd.DataFrame({"id": id_, "start": np.arange(start, start + len(values[0])), "passage": values[0], "check": values[1]})

    passages = extent_texts.select("id", "start", "data").mapInPandas(hashes, "id long, start int, passage long, check long")
    repeated = passages.groupBy("passage", "check").count().where("count > 1").select("passage", "check")
    return passages.join(repeated, ["passage", "check"]).select("id", "start", (F.col("start") + length).alias("end"))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """(id, spans) for every document of (id, data) with repeated passages; spans may overlap."""
    every = materialize(corpus_extents(docs, length))
    shared = every.groupBy("gram").agg(F.count("*").alias("_n"), F.max("twice").alias("_twice")).where("_n > 1 or _twice")
    every = materialize(every.join(shared.select("gram"), "gram"))
    # Extents that agree as a whole: all their bytes repeat. The first stands for them from here on.
    kinds = every.groupBy("gram", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "start", "size")).alias("first"), F.max("twice").alias("twice"))
    kinds = materialize(kinds.select("gram", "digest", "copies", "first.*", "twice"))
    whole = every.join(kinds.where("copies > 1").select("gram", "digest"), ["gram", "digest"])
    spans = whole.select("id", "start", (F.col("start") + F.col("size")).alias("end"))
    crowds = kinds.groupBy("gram").agg(F.count("*").alias("_kinds"), F.max("twice").alias("_twice"), F.sum("size").alias("_bytes"))
    partly = kinds.join(crowds.where("_kinds > 1 or _twice").select("gram", "_bytes"), "gram")
    wanted = partly.groupBy("id").agg(F.collect_list(F.struct("gram", "start", "size", "_bytes")).alias("_e"))
    texts = docs.join(wanted.hint("shuffle_hash"), "id").select("id", "data", F.explode("_e").alias("_e"))
    texts = texts.select(
        "id", "_e.gram", "_e.start", "_e._bytes", F.substring("data", F.col("_e.start") + 1, F.col("_e.size")).alias("data"))
    texts = materialize(texts)
    spans = spans.union(runs_in_groups(texts.where(F.col("_bytes") <= CROWD_BYTES), length))
    spans = spans.union(runs_by_passage(texts.where(F.col("_bytes") > CROWD_BYTES), length))
    return spans.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def cut_spans(data: bytes, spans) -> tuple[bytes, int]:
    """The data without the spans, and how many runs that removed."""
    kept, at, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at or not runs:  # spans that touch are one run
            kept.append(data[at:start])
            runs += 1
        at = max(at, end)
    return b"".join(kept) + data[at:], runs


def remove_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text", whole_characters: bool = False) -> DataFrame:
    """Add what is left of every document without the passages that the corpus holds more than once.

    A passage is any string of ``length`` bytes of the UTF-8 text that also begins elsewhere, in the
    same or another document; every copy goes, the first as well. Columns: ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``, the remaining bytes, which may
    begin or end within a character; with ``whole_characters`` it is text, without the rests of
    characters that were cut. Keys are integers without repeats. A null text counts as empty.
    Columns of the input with these names are replaced.
    """
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("binary").alias("data"))
    spans = repeated_spans(texts, length)

    @F.pandas_udf(f"kept {'string' if whole_characters else 'binary'}, n_spans long, n_removed long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for datas, found in batches:
            rows = pd.DataFrame([cut_spans(d, s) for d, s in zip(datas, found)], columns=["kept", "n_spans"])
            rows["n_removed"] = datas.str.len() - rows["kept"].str.len()
            if whole_characters:
                rows["kept"] = [part.decode("utf-8", "ignore") for part in rows["kept"]]
            yield rows

    # Else Spark cuts every text again for each filter on the result, in a Python worker of its own.
    cut = cut.asNondeterministic()
    data = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    joined = docs.join(spans.select(F.col("id").alias("_id"), F.col("spans").alias("_spans")).hint("shuffle_hash"), F.col(key) == F.col("_id"), "left")
    joined = joined.withColumns({"_data": data, "_spans": F.coalesce("_spans", F.array().cast("array<struct<start:int,end:int>>"))})
    joined = joined.withColumn("_cut", cut("_data", "_spans"))
    return joined.withColumns({
        "n_bytes": F.length("_data").cast("long"), "n_removed": F.col("_cut.n_removed"),
        "n_spans": F.col("_cut.n_spans"), "kept": F.col("_cut.kept"),
    }).drop("_id", "_spans", "_data", "_cut")
