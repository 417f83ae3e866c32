"""Language identification in two steps: the language family first, then the language within it.

Both steps use linear support vector machines over hashed letter trigrams. Families are told apart
one against the rest; the closely related languages of a family one against one, by majority.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Languages by family; any other is a family of its own.
FAMILIES = {
    "germanic": "da de en is nl no sv", "romance": "ca es fr gl it pt ro", "slavic": "bg cs hr pl ru sk sl sr uk",
    "uralic": "et fi hu", "turkic": "az kk tr uz", "indic": "bn hi mr ne ur",
}
#: About how many documents of each language are learned from.
SAMPLE_PER_LANGUAGE = 1500
FEATURES = 2048
UNKNOWN = "und"
#: ASCII letters become lower case and all other ASCII characters a blank.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def family(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang in members.split()), lang)


def trigram_shares(text: str) -> np.ndarray | None:
    """Roots of the shares of a text's hashed letter trigrams; None if it has no letter."""
    data = text.encode("utf-8", "surrogatepass").translate(LETTERS)
    if data.isspace() or not data or not any(97 <= c <= 122 for c in data[:4096]) and not any(map(str.isalpha, text)):
        return None
    c = np.frombuffer(b" " + data + b" ", np.uint8).astype(np.uint32)
    hashed = (c[:-2] * 961 + c[1:-1] * 31 + c[2:]) * np.uint32(2654435761) >> np.uint32(21)
    counts = np.bincount(hashed[(c[:-2] != 32) | (c[1:-1] != 32) | (c[2:] != 32)], minlength=FEATURES)
    return np.sqrt(counts / counts.sum()).astype(np.float32)


def linear_svm(x: np.ndarray, y: np.ndarray, cost: float = 20.0, steps: int = 150) -> np.ndarray:
    """Weights, the last one the offset, that minimise squared hinge loss; y holds 1 and -1.

    Both classes weigh the same in all, and Nesterov's method does the minimising.
    """
    x, y = np.hstack([x, np.ones((len(x), 1), np.float32)]), y.astype(np.float32)
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    w = ahead = np.zeros(x.shape[1], np.float32)
    rate = np.float32(1 / (1 + 4 * cost))
    for step in range(steps):
        gap = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (ahead - np.float32(2 * cost) * ((share * y * gap) @ x))
        w, ahead = new, new + np.float32(step / (step + 3)) * (new - w)
    return w


@dataclass
class LanguageModel:
    """The learned machines; families and pairs of languages with their weights."""

    languages: list[str]
    families: dict[str, np.ndarray] = field(default_factory=dict)
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A language and a confidence from 0 to 1 for each row of features."""
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        sure = lambda margin: 1 / (1 + np.exp(-3 * np.clip(margin, -10, 10)))
        groups = sorted({family(lang) for lang in self.languages})
        margins = np.stack([x @ self.families[g] if g in self.families else np.ones(len(x)) for g in groups])
        chosen, score = margins.argmax(0), sure(margins.max(0))
        best = np.full(len(x), UNKNOWN, object)
        for i, group in enumerate(groups):
            rows, members = np.flatnonzero(chosen == i), [lang for lang in self.languages if family(lang) == group]
            duels = {pair: sure(x[rows] @ self.pairs[pair]) for pair in combinations(members, 2)}
            wins = np.stack([sum([np.where(p >= 0.5, name == a, name == b) for (a, b), p in duels.items() if name in (a, b)],
                                 np.zeros(len(rows))) for name in members])
            best[rows] = np.array(members, object)[wins.argmax(0)]
            for (a, b), p in duels.items():  # the winner's closest duel bounds the confidence
                score[rows] = np.minimum(score[rows], np.where(best[rows] == a, p, np.where(best[rows] == b, 1 - p, 1)))
        return best, score


def learn_languages(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from documents whose ``lang`` is known: about SAMPLE_PER_LANGUAGE of each, by their key's hash.

    Rows without a text, a letter or a language are left out. Without any other row the model knows
    no language and calls every text ``und``.
    """
    docs = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    share = {r[0]: min(1.0, SAMPLE_PER_LANGUAGE / r[1]) for r in docs.groupBy(lang).count().collect()}
    if not share:
        return LanguageModel([])
    limits = F.create_map(*[F.lit(x) for name, s in share.items() for x in (name, int(s * (1 << 20)))])
    sample = docs.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < F.element_at(limits, F.col(lang)))
    rows = [(r[1], x) for r in sample.select(text, lang).toLocalIterator() if (x := trigram_shares(r[0])) is not None]
    if not rows:
        return LanguageModel([])
    known, x = np.array([r[0] for r in rows], object), np.stack([r[1] for r in rows])
    model = LanguageModel(sorted(set(known)))
    groups = np.array([family(name) for name in known], object)
    if len(set(groups)) > 1:
        model.families = {g: linear_svm(x, np.where(groups == g, 1, -1)) for g in set(groups)}
    for a, b in combinations(model.languages, 2):
        if family(a) == family(b):
            both = (known == a) | (known == b)
            model.pairs[a, b] = linear_svm(x[both], np.where(known[both] == a, 1, -1))
    return model


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the confidence from 0 to 1, to every row.

    A text that is null, empty or without a letter is ``und`` with score 0. Columns of the input
    with one of the two names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            pred, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            values = texts.tolist()
            for start in range(0, len(values) if model.languages else 0, 512):
                shares = [(i, x) for i, t in enumerate(values[start : start + 512], start) if t and (x := trigram_shares(t)) is not None]
                if shares:
                    rows = [i for i, _ in shares]
                    pred[rows], score[rows] = model.predict(np.stack([x for _, x in shares]))
            yield pd.DataFrame({"lang_pred": pred, "score": score})

    judged = docs.withColumn("_language", identify(text))
    return judged.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")
