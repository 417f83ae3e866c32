"""Rule-based text quality: counts, repetition, and divergence from how a language is written.

Everything is a DataFrame expression. Each language's reference comes from the corpus itself: how
its characters split over classes, and how often its function words occur. A document whose
own histograms lie too far from its reference, by Jensen-Shannon distance, is not prose in that
language.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfeed.workspace import materialize

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Function words by language, whose shares show whether a text is written in it.
FUNCTION_WORDS = {
    "de": "das den der des die ein eine in ist mit nicht sich und von zu",
    "en": "a and are in is it of on or that the this to was with",
    "es": "de del el en es la las los para por que se un una y",
    "fr": "dans de des du en est et la le les pour que qui un une",
    "it": "che con da del della di e è il in la le per un una",
    "nl": "dat de een en het in is met niet op te van voor zich zijn",
    "pt": "a as com da de do e em o os para que se um uma",
}
#: A histogram of fewer characters or words than this says too little to judge a document by.
LEAST_CHARS, LEAST_WORDS = 200, 40
#: The distance between character histograms beyond which a document is rejected.
MOST_CHAR_DISTANCE = 0.3
#: The same for function words, as a share of the distance that a text without any has from the reference.
MOST_WORD_SHARE = 0.9


def total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)


def shares(counts: Column) -> Column:
    """Counts over their sum; null without any."""
    n = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
    return F.when(n > 0, F.transform(counts, lambda c: c / n))


def js_distance(p: Column, q: Column) -> Column:
    """The root of the Jensen-Shannon divergence in bits: 0 for equal shares, 1 for disjoint ones."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2))


def words(text: str) -> Column:
    """Runs of characters other than ASCII white space."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def with_repeated_words(docs: DataFrame, digests: str, out: str) -> DataFrame:
    """Add how many words lie in windows of 8 words that the array holds twice or more."""
    last = digests
    for step in (1, 2, 4):  # digests of 2, 4 and 8 words; those past the end pair with null and equal no other
        rest = F.slice(last, step + 1, F.size(last))
        docs = docs.withColumn(f"_{step}", F.zip_with(last, rest, lambda a, b: F.xxhash64(a, b)))
        last = f"_{step}"
    # Only texts with equal windows are worth sorting.
    ordered = F.sort_array(F.transform("_4", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    docs = docs.withColumn("_ordered", F.when(F.size(F.array_distinct("_4")) < F.size("_4"), ordered))
    same = lambda x, i: F.coalesce(x["h"] == F.get("_ordered", i)["h"], F.lit(False))
    twins = F.transform("_ordered", lambda x, i: F.when(same(x, i - 1) | same(x, i + 1), x["i"]))
    docs = docs.withColumn("_twins", F.sort_array(F.filter(twins, lambda i: i.isNotNull())))
    fresh = F.transform("_twins", lambda p, i: F.least(F.lit(8), F.coalesce(F.get("_twins", i + 1) - p, F.lit(8))).cast("long"))
    return docs.withColumn(out, F.coalesce(total(fresh), F.lit(0))).drop("_1", "_2", "_4", "_ordered", "_twins")


def text_counts(docs: DataFrame, key: str, text: str, lang: str) -> DataFrame:
    """One row per document: the counts that the rules and histograms are made of."""
    docs = docs.select(F.col(key), F.coalesce(text, F.lit("")).alias("_text"), F.col(lang).alias("_lang"))
    docs = docs.withColumn("_words", words("_text"))
    docs = docs.withColumns({
        "_digests": F.transform("_words", lambda w: F.xxhash64(w)),
        "_lines": F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != ""),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
    })
    docs = with_repeated_words(docs, "_digests", "n_repeat_words")
    any_language = sorted({w for listed in FUNCTION_WORDS.values() for w in listed.split()})
    own = reduce(lambda rest, lang: rest.when(F.col("_lang") == lang, F.split(F.lit(FUNCTION_WORDS[lang]), " ")), FUNCTION_WORDS, F)
    docs = docs.withColumns({"_known": F.filter(F.transform("_words", F.lower), lambda w: w.isin(any_language)), "_own": own})
    per_word = F.transform("_own", lambda w: (F.size("_known") - F.size(F.array_remove("_known", w))).cast("long"))
    plain = reduce(lambda left, symbol: F.replace(left, F.lit(symbol), F.lit("")), SYMBOLS, F.col("_text"))
    letters = F.length(F.regexp_replace("_text", r"\P{L}+", "")).cast("long")
    counted = docs.select(
        key, "_lang", F.size("_words").cast("long").alias("n_words"), "word_chars",
        (F.length("_text") - F.length(plain)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.length("_text").cast("long").alias("_chars"), letters.alias("_letters"),
        F.concat(per_word, F.array(F.size("_words") - total(per_word))).alias("_by_word"),
    )
    classes = F.array("_letters", "n_symbols", F.col("_chars") - F.col("word_chars"),
                      F.col("word_chars") - F.col("_letters") - F.col("n_symbols"))
    return counted.withColumn("_by_class", classes).drop("_letters")


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per document: its counts, its distances from its language, and whether to keep it.

    Columns: the key, ``n_words`` (runs of characters other than white space), ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in 8-word windows that occur twice or more), ``char_distance``,
    ``word_distance``, ``base_failed`` (under 20 words, or over 30 % repeated) and ``kept``.

    The distances compare a document with all documents of its language: letters, symbols, white
    space and other characters; and the language's function words in any case. A null text counts as
    empty and fails. A distance is null, and doesn't count against the document, if the text is too
    short to judge; that of words also if the language isn't given or has no list. Documents without a
    language are compared with the characters of all documents.
    """
    counts = materialize(text_counts(docs, key, text, lang))
    by_word = F.coalesce("_by_word", F.array().cast("array<long>"))
    added = counts.select("_lang", F.posexplode(F.concat("_by_class", by_word)).alias("_i", "_n"))
    added = added.groupBy("_lang", "_i").agg(F.sum("_n").alias("_n"))
    # The characters of all languages stand under the null one.
    everyone = added.where("_i < 4").groupBy("_i").agg(F.sum("_n").alias("_n")).withColumn("_lang", F.lit(None).cast("string"))
    references = added.where("_lang is not null").unionByName(everyone).groupBy("_lang").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_i", "_n"))), lambda x: x["_n"]).alias("_ref"))
    references = references.select("_lang", shares(F.slice("_ref", 1, 4)).alias("_q"), shares(F.filter("_ref", lambda n, i: i >= 4)).alias("_w"))
    without = F.transform("_w", lambda share, i: F.when(i == F.size("_w") - 1, 1.0).otherwise(0.0))
    references = references.withColumn("_most", MOST_WORD_SHARE * js_distance(without, F.col("_w")))
    references = references.withColumnRenamed("_lang", "_of")
    joined = counts.join(references, F.col("_lang").eqNullSafe(F.col("_of")), "left").withColumns({
        "_p": shares(F.col("_by_class")), "_v": shares(F.col("_by_word")),
    })
    judged = joined.select(
        key, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.when(F.col("_chars") >= LEAST_CHARS, js_distance(F.col("_p"), F.col("_q"))).alias("char_distance"),
        F.when(F.col("n_words") >= LEAST_WORDS, js_distance(F.col("_v"), F.col("_w"))).alias("word_distance"),
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"), "_most",
    )
    far = (F.col("char_distance") > MOST_CHAR_DISTANCE) | (F.col("word_distance") > F.col("_most"))
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).drop("_most")
