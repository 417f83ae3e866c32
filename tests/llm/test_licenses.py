import re

import numpy as np

from marketfeed.llm.jobs import licensed_documents
from marketfeed.llm.licenses import NAMES, NOTICES, count_words, find_licenses
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_places(text):
    """(label, first word) of every licence name in a text."""
    words = words_of(text)
    names = [(label, words_of(name)) for label, name in NAMES]
    return sorted((label, i) for label, name in names for i in range(len(words)) if words[i : i + len(name)] == name)


def test_names_match_a_plain_version(spark):
    rng = np.random.default_rng(11)
    pool = "mit MIT apache license License. general public (public) gnu naïve 2.0 x".split()
    texts = [" ".join(rng.choice(pool, rng.integers(0, 60))) for _ in range(300)]
    texts += [None, "", "license", "MIT\nLicense", "mit-license mit_license mit license", "general public public license", "x " * 200_000 + "Apache License"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    found = {}
    for r in find_licenses(docs, NAMES).collect():
        found.setdefault(r.doc_id, []).append((r.label, r.start))
        assert r.share == 1
    assert {i: sorted(v) for i, v in found.items()} == {i: p for i, t in enumerate(texts) if (p := plain_places(t))}
    counted = docs.select("doc_id", count_words(F.col("text").cast("binary"))).collect()
    assert {r[0]: r[1] for r in counted} == {i: len(words_of(t)) for i, t in enumerate(texts)}


def test_notices_with_changed_words(spark):
    text = dict(NOTICES)["bsd"]
    words = text.split()
    texts = [
        "before it " + text + " and after",
        " ".join(words[:8] + ["hereby", "also"] + words[8:]),  # added words
        " ".join(words[:9] + words[10:]),  # a word left out
        " ".join(words[:7]),  # too little of it
        " ".join(sorted(words)),  # the same words, but not the text
        text.upper() + " filler" * 50 + " " + text,  # twice
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.start, r.end) for r in find_licenses(docs, NOTICES).collect())
    n = len(words_of(text))
    assert found == [(0, 2, n + 2), (1, 0, n + 2), (2, 0, n - 1), (5, 0, n), (5, n + 50, 2 * n + 50)]


def test_no_rows(spark):
    assert find_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_every_document_of_a_table(spark, odd):
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = licensed_documents(spark, odd).collect()
    assert {r.doc_id for r in rows} == set(docs)
    for r in rows:
        places = plain_places(docs[r.doc_id])
        starts = [i for _, i in places]
        assert (r.n_words, r.n_base) == (len(words_of(docs[r.doc_id])), len(places))
        assert (r.first_word, r.last_word) == ((min(starts), max(starts)) if places else (None, None))
        assert r.base_labels == ",".join(sorted({x for x, _ in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1
        assert ("cc-by-nc" in r.labels) == ("Licensed under CC BY-NC 4.0" in (docs[r.doc_id] or ""))
