"""Find phrases whose words belong together, by the stripes pattern.

Every prefix, the first words of a phrase, keys a stripe: a counter of the words that come next. Tasks
build the stripes of the texts they read; Spark adds them up element by element, so a stripe with very
many next words is spread over tasks. The merged stripes hold all that scores need: how often a
phrase and each of its parts occur, and how much of it a longer phrase makes up.

Nearly all runs of words are rare, and a run is no more frequent than any part of it. So passes over
the texts first count single words, then pairs of frequent words, then triples of frequent pairs, each
by its hash. The frequent ones are put in a bitmap, and stripes hold no others. The bitmap has a fixed
size; hashes that share a bit only let rare phrases through, which the counts then tell apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfeed.llm.shingles import BYTE_VALUES, mix, powers
from marketfeed.workspace import materialize

#: A-Z become a-z, tabs become blanks, and signs and line ends, which part pieces, become line feeds.
FOLD = bytes(10 if chr(c) in ".,;:!?" or 10 <= c <= 13 else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Bytes of text whose runs of words are counted together.
GROUP_BYTES = 1 << 22
#: Words of the longest phrases.
LONGEST = 4
#: Bits of the bitmap of frequent runs: 32 MB, which part about 100 million runs from others.
BITS = 1 << 28
#: Runs are counted by this many bits of their hash: BUCKET_BITS for the bucket, 32 for the place in it.
BUCKET_BITS = 12
#: Bits that one value of Spark's bitmap functions holds.
CHUNK = 8 * 4096
#: Text that is hashed at once, which fits a processor's cache.
BLOCK_BYTES = 1 << 17


def hash_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hash, start and end of each word of a folded text, and whether it opens a piece."""
    chars = np.frombuffer(data, np.uint8)
    line = chars == 10
    blank = line | (chars == 32)
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    power, inverse = powers(len(chars) + 1)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[chars] * power[:-1], out=sums[1:])
    piece = np.cumsum(line, dtype=np.int32)[start]
    return mix((sums[end] - sums[start]) * inverse[start]), start, end, np.diff(piece, prepend=0) != 0


class Runs:
    """The runs of up to LONGEST words of several texts of one language.

    ``hash[k]`` has that of the k words from each place on, ``inside[k]`` whether a piece holds them.
    """

    def __init__(self, texts: list[bytes], lang: str):
        blocks, block, held = [], [b""], 0
        for text in texts:
            block.append(text)
            held += len(text)
            if held >= BLOCK_BYTES:
                blocks.append(block)
                block, held = [b""], 0
        data = [b"\n".join([*x, b""]).translate(FOLD) for x in [*blocks, block]]
        begins = np.cumsum([0, *map(len, data)])
        words, start, end, opens = (list(x) for x in zip(*map(hash_words, data)))
        self.data = b"".join(data)
        self.start = np.concatenate([x + begin for x, begin in zip(start, begins)])
        self.end = np.concatenate([x + begin for x, begin in zip(end, begins)])
        word, opens = np.concatenate(words), np.concatenate(opens)
        salt = np.uint64(int.from_bytes(lang.encode()[:7].ljust(7), "little"))
        self.hash = {1: mix(word + salt)}
        self.inside = {1: np.ones(len(word), bool)}
        for size in range(2, LONGEST + 1):
            rest = word[size - 1 :]
            self.hash[size] = mix(self.hash[size - 1][: len(rest)] * np.uint64(0x9E3779B97F4A7C15) + rest)
            self.inside[size] = self.inside[size - 1][: len(rest)] & ~opens[size - 1 :]

    def keep(self, size: int, bitmap: np.ndarray) -> None:
        """Keep only runs of up to ``size`` words that the bitmap has, and longer ones made up of such."""
        for k in range(1, LONGEST + 1):
            if k > 1:
                shorter = self.inside[k - 1]
                self.inside[k] &= shorter[: len(self.inside[k])] & shorter[1 : len(self.inside[k]) + 1]
            if k <= size:
                bit = (self.hash[k] >> np.uint64(65 - BITS.bit_length())).astype(np.int64)
                self.inside[k] &= (bitmap[bit >> 3] >> (bit & 7) & 1).astype(bool)

    def distinct(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first place of every distinct run of ``size`` words, and its count."""
        place = np.flatnonzero(self.inside[size])
        _, first, count = np.unique(self.hash[size][place], return_index=True, return_counts=True)
        return place[first], count


def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Texts of one language at a time, up to about GROUP_BYTES, from rows of (language, text)."""
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if text:
                held.setdefault(lang, []).append(text)
                size += len(text)
                if size >= GROUP_BYTES:
                    yield from held.items()
                    held, size = {}, 0
    yield from held.items()


def frequent_runs(texts: DataFrame, least: int, size: int, known: np.ndarray) -> np.ndarray:
    """The bitmap with the runs of ``size`` words, too, that a language has ``least`` times or more.

    Hashes travel in buckets, as arrays of what tells them apart there, and are counted where their
    bucket arrives.
    """
    shorter = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, group in groups(batches):
            runs = Runs(group, lang)
            runs.keep(size - 1, shorter.value)
            run, n = np.unique(runs.hash[size][runs.inside[size]] >> np.uint64(32 - BUCKET_BITS), return_counts=True)
            bucket, place = (run >> np.uint64(32)).astype(np.int32), run.astype(np.uint32).view(np.int32)
            first = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends = pa.array(np.append(first, len(run)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                pa.array(bucket[first]), pa.ListArray.from_arrays(ends, pa.array(place)), pa.ListArray.from_arrays(ends, pa.array(n.astype(np.int32))),
            ], ["bucket", "place", "n"])

    held = texts.mapInArrow(count, "bucket int, place array<int>, n array<int>").repartition("bucket")
    runs = held.select("bucket", F.explode(F.arrays_zip("place", "n")).alias("_r")).groupBy("bucket", "_r.place").agg(F.sum("_r.n").alias("n"))
    run = F.shiftleft(F.col("bucket").cast("long"), 32) + F.pmod(F.col("place").cast("long"), F.lit(1 << 32))
    bit = F.shiftright(run, 33 + BUCKET_BITS - BITS.bit_length())
    chunks = runs.where(F.col("n") >= least).groupBy(F.floor(bit / CHUNK).cast("int").alias("chunk")).agg(
        F.bitmap_construct_agg(F.pmod(bit, F.lit(CHUNK))).alias("bits"))
    found, bitmap = chunks.toArrow(), known.reshape(-1, CHUNK // 8).copy()
    bitmap[found["chunk"].to_numpy()] |= np.frombuffer(b"".join(found["bits"].to_pylist()), np.uint8).reshape(-1, CHUNK // 8)
    return bitmap.ravel()


def merged_stripes(texts: DataFrame, least: int) -> DataFrame:
    """(lang, prefix, next, n): how often each next word follows a prefix, if ``least`` times or more.

    Single words follow the empty prefix. The empty word after it stands for all words.
    """
    bitmap = np.zeros(BITS // 8, np.uint8)
    for size in range(1, LONGEST):
        bitmap = frequent_runs(texts, least, size, bitmap)
    frequent = texts.sparkSession.sparkContext.broadcast(bitmap)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, group in groups(batches):
            runs = Runs(group, lang)
            runs.keep(LONGEST - 1, frequent.value)
            tail = b"\n" + lang.encode()
            yield stripe_rows([b"\n" + tail], np.array([len(runs.start)]))
            for size in range(1, LONGEST + 1):
                place, n = runs.distinct(size)
                cut = lambda first, last: [runs.data[a:b] for a, b in zip(runs.start[first].tolist(), runs.end[last].tolist())]
                words = cut(place + size - 1, place + size - 1)
                if size == 1:
                    yield stripe_rows([b"\n" + word + tail for word in words], n)
                else:
                    prefixes = (b" ".join(filter(None, x.split(b" "))) for x in cut(place, place + size - 2))
                    yield stripe_rows([prefix + b"\n" + word + tail for prefix, word in zip(prefixes, words)], n)

    # An entry is one short value until it is merged; words hold no line feeds.
    merged = texts.mapInArrow(build, "entry binary, n long").groupBy("entry").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    entry = F.col("entry").cast("string")
    return merged.select(
        F.expr("substring(cast(entry as string), locate('\\n', cast(entry as string), locate('\\n', cast(entry as string)) + 1) + 1)").alias("lang"),
        F.substring_index(entry, "\n", 1).alias("prefix"), F.substring_index(F.substring_index(entry, "\n", 2), "\n", -1).alias("next"), "n")


def stripe_rows(entries: list[bytes], n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(entries, pa.binary()), pa.array(n.astype(np.int64))], ["entry", "n"])


def find_phrases(docs: DataFrame, least: int = 30, top: int = 2000, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of two to four words, by how often their words stand together.

    Texts are split at ``.,;:!?`` and line ends, then at blanks and tabs; A-Z count as a-z. Phrases
    with fewer than ``least`` occurrences are left out. A phrase is cut into two parts where its score,
    2,000,000 * a / (l + r) rounded down, is lowest, the first of such cuts on a tie. A phrase also goes
    if a longer one holds at least 80 % of its occurrences.

    Columns: ``lang`` ("und" if null), ``rank`` from 1, ``phrase``, ``a`` (its occurrences), ``l`` and
    ``r`` (those of its parts), ``n`` (all words of the language) and ``score``. Null and empty texts
    have no words.
    """
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.col(text).cast("binary").alias("text"))
    stripes = materialize(merged_stripes(texts, least))
    totals = stripes.where("next = ''").select("lang", F.col("n").alias("words"))
    phrase = F.concat_ws(" ", F.nullif("prefix", F.lit("")), "next")
    counts = stripes.where("next <> ''").select("lang", phrase.alias("phrase"), F.size(F.split(phrase, " ")).alias("size"), F.col("n").alias("a"))
    part = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    # A longer phrase that holds this one occurs no more often than the one with just one more word.
    inner = F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")))
    longer = counts.where("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    candidates = counts.where("size > 1").join(longer, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 80 * a")
    cuts = candidates.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), "size")
    cuts = cuts.withColumns({"first": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")})
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First the best of parts of a language, so that no task sorts all phrases of one.
    share = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(256))).orderBy(*order)
    best = scored.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
