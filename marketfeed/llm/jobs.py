"""The jobs of this package over a folder of tables, each a function of (spark, tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfeed.llm import decontamination, language, licenses, near_duplicates, packing, phrases, quality, quotations, repeats, toxicity, url_rules, warc, whitening
from marketfeed.sources.tables import read_table
from marketfeed.workspace import new_run_folder

#: Which hosts and paths the crawl takes, as (verdict, host and path).
URL_RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's host, path, the URL rule that decides on it, and the verdict."""
    pages = read_table(spark, tables, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's counts, its distances from its language, and whether it is kept."""
    return quality.judge_quality(read_table(spark, tables, "documents"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page as a WARC record, read the archives back, and list the records."""
    folder = new_run_folder(spark, "page_archive")
    warc.write_archives(read_table(spark, tables, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def fold(key: str, folds: int) -> Column:
    """A key's part of the data, for keeping rows out of what a model learns from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's predicted language; the third of four folds is held out of the learning."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang").withColumn("held_out", fold("doc_id", 4) == 2)
    model = language.learn_languages(docs.where("not held_out"))
    return language.identify_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark_passages(docs, read_table(spark, tables, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["length"])
    return found.select(
        "doc_id", F.col("n_words").cast("long"), hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "longest")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's group of near-duplicates, and whether it is the one to keep."""
    groups = near_duplicates.near_duplicates(read_table(spark, tables, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences.

    ``tokenizer`` is a tokenizer's JSON file; without it, the one in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, tables, "documents"), tokenizer)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that the corpus holds twice or more."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs, 400).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity; the first of five folds is held out of the learning."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    labels = read_table(spark, tables, "labels").select("doc_id", "toxic")
    model = toxicity.learn_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def linked_messages(messages: DataFrame) -> DataFrame:
    """Every message's place in its conversation, and its text without quotations."""
    return quotations.link_quotations(messages).select("conversation_id", "place", "message_id", "parent_id", "role", "own_text")


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's first eight whitened components, on a grid of 1024 steps, one per row.

    Embeddings that are null or hold a null or non-finite entry are left out.
    """
    vectors = read_table(spark, tables, "embeddings").where(whitening.is_finite(F.col("embedding")))
    vectors = vectors.select("vec_id", whitening.to_grid(F.col("embedding"), 1024, 100_000).alias("steps"))
    model = whitening.learn_whitening(vectors, "steps", 8)
    rows = whitening.whiten(vectors, "steps", model).select("vec_id", "deviation", F.posexplode("whitened").alias("_i", "whitened"))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select(
        "vec_id", (F.col("_i") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("_i")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def licensed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which licences every document names or quotes, and where it names them."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    name = licenses.is_name(F.col("template"))
    labels = lambda label: F.array_join(F.array_sort(F.collect_set(label)), ",")
    found = licenses.find_licenses(docs).groupBy("doc_id").agg(
        F.count_if(name).alias("n_base"), F.min(F.when(name, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(name, F.col("start"))).cast("long").alias("last_word"),
        labels(F.when(name, F.col("label"))).alias("base_labels"), labels(F.col("label")).alias("labels"), F.max("share").alias("score"))
    words = docs.select("doc_id", licenses.count_words(F.col("text").cast("binary")).alias("n_words"))
    return words.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def common_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Each language's phrases whose words belong together, best first."""
    return phrases.find_phrases(read_table(spark, tables, "documents"))
