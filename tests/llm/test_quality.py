import re
from collections import Counter

import numpy as np

from marketfeed.llm.quality import FUNCTION_WORDS, js_distance, judge_quality
from pyspark.sql import functions as F

PROSE = "The sun was low, and it lit the road to the mill. That is where we met with a friend of the house. "


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))


TEXTS = [
    None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 7, "x " * 9, "x " * 30,
    "same line\nsame line\n \n \nother\n same line", "\x0bä€𝄞 # * $ %&|<>\x0c", "w " + " ".join(map(str, range(60))) + " 3 4 5 6 7 8 9 10 11",
    PROSE * 3, " nbsp wide", " ".join(f"w{i % 50}" for i in range(120)), "long " * 20000,
]


def test_counts_match_a_plain_version(spark):
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, lang string, n_words string")
    got = {r[0]: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in judge_quality(docs).collect()}
    assert got == {i: plain_counts(t) for i, t in enumerate(TEXTS)}


def test_rejects_what_differs_from_its_language(spark):
    rng = np.random.default_rng(1)
    prose = [" ".join(rng.permutation((PROSE * 3).split())) for _ in range(60)]
    symbols = " ".join(w + "###$$$%%%" for w in prose[0].split())
    foreign = " ".join(f"qu{chr(97 + i % 26)}{chr(97 + i // 26)}ux" for i in range(80))
    rows = [(i, t, "en") for i, t in enumerate([*prose, symbols, foreign])]
    # Without a language there are no function words to miss, but characters still count.
    rows += [(97, prose[5], None), (98, symbols, None), (99, foreign, None), (100, prose[3], "xx")]
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert {i for i, k in kept.items() if not k} == {60, 61, 98}


def test_rejects_texts_without_function_words(spark):
    """Also where these are but 17 % of the words."""
    rare = [[f"{chr(97 + i % 26)}word" + "x" * (j % 7) + chr(97 + j % 26) for j in range(83)] for i in range(40)]
    prose = [" ".join(FUNCTION_WORDS["en"].split() + words) for words in rare]
    rows = [(i, t, "en") for i, t in enumerate([*prose, prose[0].upper(), " ".join(rare[0])])]
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert {i for i, k in kept.items() if not k} == {41}


def test_judges_characters_of_any_language(spark):
    prose = [f"{PROSE} {i} " + " ".join(PROSE.split()[::-1]) for i in range(30)]
    symbols = " ".join(f"{w}###$$$%%%{i}" for i, w in enumerate(prose[0].split()))
    rows = [(i, t, "xx") for i, t in enumerate([*prose, symbols])]
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert {i for i, k in kept.items() if not k} == {30}


def test_distance(spark):
    one = lambda p, q: spark.range(1).select(js_distance(F.array(*map(F.lit, p)), F.array(*map(F.lit, q)))).first()[0]
    assert one([0.5, 0.5], [0.5, 0.5]) == 0
    assert one([1.0, 0.0], [0.0, 1.0]) == 1


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string")).collect() == []
