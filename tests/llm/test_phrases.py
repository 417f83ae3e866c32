import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketfeed.llm import phrases
from marketfeed.llm.phrases import find_phrases


def plain_phrases(docs, least, top):
    """(lang, rank, phrase, a, l, r, n, score) by counting all runs of words."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        folded = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i : i + size])] += 1
    rows = []
    for lang, seen in counts.items():
        candidates = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        inside = lambda p, q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(p, q) for q, b in candidates.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (seen[p[:k]] + seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        rows += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(rows)


@pytest.mark.parametrize("group", [1 << 22, 300])
def test_matches_a_plain_version(spark, monkeypatch, group):
    monkeypatch.setattr(phrases, "GROUP_BYTES", group)
    rng = np.random.default_rng(2)
    words = "new New York city the of a\x01 à b!c x,y it's\tis end. \n 漢字 \x0bv".split(" ")
    odds = 1 / np.arange(1, len(words) + 1)
    texts = [" ".join(rng.choice(words, rng.integers(0, 80), p=odds / odds.sum())) for _ in range(120)]
    texts += ["the new york city of the  new\t york city", "same " * 300, "once upon a time", None, "", " . ", "p q r s t " * 12]
    docs = [((None, "en", "und", "de")[i % 4], t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(*row, 1) for row in docs], "lang string, text string, size int").repartition(6)
    rows = sorted(tuple(r) for r in find_phrases(df, least=5, top=40).collect())
    assert rows == plain_phrases(docs, 5, 40)


def test_pairs_that_share_a_bit(spark, monkeypatch):
    """A full bitmap lets every phrase through and changes no result."""
    monkeypatch.setattr(phrases, "BITS", phrases.CHUNK)
    rng = np.random.default_rng(4)
    docs = [("en", " ".join(map(str, rng.integers(0, 400, 2000)))) for _ in range(20)] + [("en", "big red dog " * 9)]
    df = spark.createDataFrame(docs, "lang string, text string")
    assert sorted(tuple(r) for r in find_phrases(df, least=4, top=10**6).collect()) == plain_phrases(docs, 4, 10**6)


def test_no_rows(spark):
    assert find_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []
