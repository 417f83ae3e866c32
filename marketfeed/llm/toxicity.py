"""Toxic spans by a linear-chain conditional random field, and document scores from them.

A token's features are its word and the word's first letters. Only documents have labels, so tokens
are labelled first: the features that single out toxic documents mark the offending tokens in them.
The field learns from these labels. Forward-backward marginals then tell for every token of a text
how likely it offends in its context; they add up to the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketfeed.llm.language import LETTERS
from marketfeed.llm.shingles import BYTE_VALUES, GROUP_BYTES, mix, powers

#: About how many toxic and how many other documents are learned from.
SAMPLE_PER_LABEL = 1200
#: Lengths in bytes of the beginnings of words that are features, besides whole words.
PREFIXES = (3, 4, 5, 6, 7, 8, 9, 10)
#: Features share this many weights by their hash. The last is that of every token, and the one
#: before it stays 0, for words that are too short to have a beginning of some length.
WEIGHTS = 1 << 20
EVERY, NONE = WEIGHTS - 1, WEIGHTS - 2
#: The field's sequences: so many successive words of a text.
SEQUENCE = 64
#: A feature marks tokens as offending if this share of the documents with it is toxic, and the odds
#: that so many toxic ones have it by chance are one to this power of ten.
LEAST_PRECISION, CHANCE = 0.97, 6


@dataclass
class Tokens:
    """The words of several texts: where each lies, of which text, and its features."""

    owner: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray


def tokenize(texts: list[bytes]) -> Tokens:
    """Runs of letters and of characters beyond ASCII, in lower case, with byte offsets in each text."""
    chars = np.frombuffer(b" ".join([b"", *texts, b""]).translate(LETTERS), np.uint8).copy()
    # Capital letters with accents: the second byte of U+00C0 to U+00DE but for the multiplication sign.
    chars[1:][(chars[:-1] == 0xC3) & (chars[1:] <= 0x9E) & (chars[1:] >= 0x80) & (chars[1:] != 0x97)] += 32
    blank = chars == 32
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    begins = np.cumsum([1, *[len(t) + 1 for t in texts]])[:-1]
    owner = np.searchsorted(begins, start, "right") - 1
    power, inverse = powers(len(chars) + 1)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[chars] * power[:-1], out=sums[1:])
    features = np.full((len(PREFIXES) + 2, len(start)), EVERY, np.int32)
    for i, size in enumerate((0, *PREFIXES)):
        last = np.minimum(end, start + size) if size else end
        hashes = mix((sums[last] - sums[start]) * inverse[start] + np.uint64(size))
        features[i] = hashes >> np.uint64(44)
        if size:
            features[i][end - start < size] = NONE
    return Tokens(owner, start - begins[owner], end - begins[owner], features)


@dataclass
class ToxicityModel:
    """Weights of features, and of going on from a clean or an offending token to either.

    A sequence begins as after a clean token.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, tokens: Tokens, pairs: bool = False):
        """Each token's chance to offend; with ``pairs`` also how often each transition is expected."""
        n = len(tokens.owner)
        if not n:
            return (np.zeros(0), np.zeros((2, 2))) if pairs else np.zeros(0)
        first = np.searchsorted(tokens.owner, tokens.owner)
        place = np.arange(n) - first
        opens = np.flatnonzero(place % SEQUENCE == 0)
        row, column = np.cumsum(place % SEQUENCE == 0) - 1, place % SEQUENCE
        length = np.diff(np.append(opens, n))
        odds = np.zeros((SEQUENCE, len(opens)))
        odds[column, row] = np.exp(np.clip(sum(self.weights[row] for row in tokens.features), -30, 30))
        (t00, t01), (t10, t11) = np.exp(self.transitions)
        forward, backward = np.empty_like(odds), np.ones_like(odds)
        forward[0] = odds[0] * t01 / t00
        for t in range(1, SEQUENCE):
            forward[t] = odds[t] * (t01 + forward[t - 1] * t11) / (t00 + forward[t - 1] * t10)
        for t in range(SEQUENCE - 2, -1, -1):
            ahead = odds[t + 1] * backward[t + 1]
            backward[t] = np.where(t + 1 < length, (t10 + t11 * ahead) / (t00 + t01 * ahead), 1)
        both = (forward * backward)[column, row]
        chance = both / (1 + both)
        if not pairs:
            return chance
        inner = np.arange(1, SEQUENCE)[:, None] < length
        ahead = (odds * backward)[1:]
        joint = np.array([[t00 + 0 * ahead, t01 * ahead], [t10 * forward[:-1], t11 * forward[:-1] * ahead]])
        moves = (joint / joint.sum((0, 1)) * inner).sum((2, 3))
        moves[0] += (1 - chance[opens]).sum(), chance[opens].sum()
        return chance, moves


def without_copies(tokens: Tokens, texts: int) -> np.ndarray:
    """Which texts share none of six minwise word pairs with an earlier one.

    Near-copies of a text have its rare words in common, which would look like a sign of their label.
    """
    first = np.ones(texts, bool)
    begins = np.flatnonzero(np.diff(tokens.owner, prepend=-1))
    if len(begins):
        word = tokens.features[0].astype(np.uint64)
        pairs = mix(word << np.uint64(20) | np.roll(word, -1))
        for i in range(6):
            least = np.minimum.reduceat(mix(pairs + np.uint64(i)), begins)
            again = np.ones(len(least), bool)
            again[np.unique(least, return_index=True)[1]] = False
            first[tokens.owner[begins[again]]] = False
    return first


def label_tokens(tokens: Tokens, toxic: np.ndarray, prior: float) -> np.ndarray:
    """Which tokens offend, given which texts are toxic and how many are where these were drawn from."""
    keys = np.unique(tokens.owner * np.int64(WEIGHTS) + tokens.features[:-1])
    text, feature = keys // WEIGHTS, keys % WEIGHTS
    first = without_copies(tokens, len(toxic))
    found = np.bincount(feature[(toxic & first)[text]], minlength=WEIGHTS)
    clean = np.bincount(feature[(~toxic & first)[text]], minlength=WEIGHTS)
    share = prior * found / max(1, (toxic & first).sum())
    rest = (1 - prior) * clean / max(1, (~toxic & first).sum())
    drawn = min((toxic & first).sum() / first.sum(), 0.9)
    offending = (share >= LEAST_PRECISION * (share + rest)) & (found * -np.log10(drawn) >= CHANCE)
    offending[[EVERY, NONE]] = False
    return offending[tokens.features].any(0) & toxic[tokens.owner]


def fit(tokens: Tokens, labels: np.ndarray, steps: int = 40) -> ToxicityModel:
    """The weights that make the labels likeliest, by Adam over all sequences at once."""
    model = ToxicityModel(np.zeros(WEIGHTS), np.zeros((2, 2)))
    # Only weights of features that occur, under smaller numbers.
    number = np.zeros(WEIGHTS, np.int32)
    for row in tokens.features:
        number[row] = 1
    used = np.flatnonzero(number)
    number[used] = np.arange(len(used))
    index = number[tokens.features]
    small = Tokens(tokens.owner, tokens.start, tokens.end, index)
    values, place = np.zeros(len(used) + 4), np.arange(len(labels)) - np.searchsorted(tokens.owner, tokens.owner)
    before = np.where(place % SEQUENCE, np.roll(labels, 1), 0)
    seen = np.bincount(2 * before + labels, minlength=4)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        chance, pairs = ToxicityModel(values[:-4], values[-4:].reshape(2, 2)).marginals(small, pairs=True)
        slope = np.concatenate([sum(np.bincount(i, chance - labels, len(used)) for i in index), pairs.ravel() - seen])
        slope += 0.1 * values
        slope[:-4][used == NONE] = 0
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-3)
    model.weights[used], model.transitions = values[:-4], values[-4:].reshape(2, 2)
    model.weights = model.weights.astype(np.float32)
    return model


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn from labelled documents: about SAMPLE_PER_LABEL toxic and as many others, by their key's hash.

    Rows without a text or label are left out. Without toxic documents nothing offends.
    """
    labels = labels.select(F.col(key), (F.col(toxic) > 0).alias("_toxic")).dropna()
    counts = {r[0]: r[1] for r in labels.groupBy("_toxic").count().collect()}
    share = {label: min(1.0, SAMPLE_PER_LABEL / n) for label, n in counts.items()}
    limit = F.when(F.col("_toxic"), int(share.get(True, 0) * (1 << 20))).otherwise(int(share.get(False, 0) * (1 << 20)))
    sample = F.broadcast(labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < limit))
    rows = docs.select(key, F.col(text).cast("binary").alias("_text")).dropna().join(sample, key).select("_text", "_toxic").collect()
    if not any(r[1] for r in rows):
        return ToxicityModel(np.full(WEIGHTS, -10, np.float32), np.zeros((2, 2)))
    tokens = tokenize([bytes(r[0]) for r in rows])
    return fit(tokens, label_tokens(tokens, np.array([r[1] for r in rows]), counts[True] / sum(counts.values())).astype(np.int64))


def score_texts(model: ToxicityModel, texts: list[bytes]) -> Iterator[tuple[float, list[dict]]]:
    """Score and offending spans, in characters, of each text.

    The score is the chance that at least one of the likely offending words does offend; without
    any, that of the likeliest word.
    """
    tokens = tokenize(texts)
    chance = model.marginals(tokens)
    cuts = np.searchsorted(tokens.owner, np.arange(len(texts) + 1)).tolist()
    for text, a, b in zip(texts, cuts, cuts[1:]):
        likely = np.flatnonzero(chance[a:b] >= 0.5)
        if not len(likely):
            yield float(chance[a:b].max(initial=0)), []
            continue
        runs = np.split(likely, np.flatnonzero(np.diff(likely) > 1) + 1)
        spans = []
        for run in runs:
            start, end = tokens.start[a + run[0]], tokens.end[a + run[-1]]
            before = len(text[:start].decode("utf-8", "replace"))
            spans.append({"start": before, "length": len(text[start:end].decode("utf-8", "replace"))})
        yield float(1 - np.prod(1 - chance[a:b][likely])), spans


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, and ``toxic_spans``, the offending passages as start and length.

    Offsets count characters. A text that is null or has no word scores 0. Columns of the input
    with one of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, spans array<struct<start: int, length: int>>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows, group, held = [], [], 0
            for data in texts:
                group.append(data or b"")
                held += len(group[-1])
                if held >= GROUP_BYTES:
                    rows += score_texts(shared.value, group)
                    group, held = [], 0
            yield pd.DataFrame([*rows, *(score_texts(shared.value, group) if group else [])], columns=["score", "spans"])

    scored = docs.withColumn("_toxicity", score(F.col(text).cast("binary")))
    return scored.withColumns({"score": F.col("_toxicity.score"), "toxic_spans": F.col("_toxicity.spans")}).drop("_toxicity")
