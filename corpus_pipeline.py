"""From raw documents to packed training sequences, in stages that hand on a table each.

``run(spark, tables)`` takes the ``documents`` and ``benchmark`` tables of a folder. Every stage's
result is written to the cluster's shared folder and read again, so that a lost executor costs the
work of one stage at most.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfeed.llm import decontamination, language, near_duplicates, packing, repeats
from marketfeed.sources.tables import read_table
from marketfeed.workspace import new_run_folder


#: Documents in a batch for Python.
BATCH_ROWS = 1000


def with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns and the whole row as ``_row``, safe from operators that add columns of its names."""
    return docs.select(*columns, F.struct("*").alias("_row"))


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that are clearly written in a known language; the others go."""
    judged = language.identify_language(with_row(docs, "text"), language.learn_languages(docs))
    return judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5)).select("_row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group that are 80 % alike or more, that with the smallest id."""
    groups = near_duplicates.near_duplicates(docs, percent=80)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(kept.hint("shuffle_hash"), "doc_id", "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents without passages of 400 bytes that the corpus repeats.

    A cut can go through a character, whose rest is dropped. Documents that lose all their text go.
    """
    cut = repeats.remove_repeats(with_row(docs, "doc_id", "text"), 400, whole_characters=True)
    changed = F.col("n_removed") > 0
    cut = cut.withColumn("text", F.when(changed, F.col("kept")).otherwise(F.col("text")))
    cut = cut.where(~changed | (F.trim("text") != ""))
    row = F.col("_row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.when(changed, F.length("text")).otherwise(F.col("_row.n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.select(row.alias("_row")).select("_row.*")


def not_in_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that hold no passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, tables, "benchmark")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' tokens in sequences of 2048, by the tokenizer in the folder TOKENIZER_DIR."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def in_small_batches(stage):
    """The stage, with fewer rows handed to Python at a time: the default counts on short rows, and texts are long."""

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, tables)

    return run_stage


STAGES = [
    ("language", in_small_batches(known_language)),
    ("near_duplicates", in_small_batches(one_of_each)),
    ("repeated_passages", in_small_batches(without_repeats)),
    ("benchmark", in_small_batches(not_in_benchmark)),
    ("packing", in_small_batches(packed)),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The packed sequences of a folder's documents."""
    docs, folder = read_table(spark, tables, "documents"), new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
