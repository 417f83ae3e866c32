"""Turn messages that quote each other into conversations without quotes.

A reply repeats what it answers behind ``>`` signs, one more for each message in between. Every
quoted passage is hashed in a form that line breaks and case don't change, and joined to the latest
earlier message that has it as its own text. These links join messages to conversations.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketfeed.llm.components import connected_components
from marketfeed.operators.ranking import global_row_index
from marketfeed.workspace import materialize

QUOTE = re.compile(r"(?:[ \t]?>)+")
#: The line that mail programs put before a quotation.
ATTRIBUTION = re.compile(r"^.*\b(?:wrote|schrieb|escribió|a écrit)\s*:\s*$", re.IGNORECASE)


def split_levels(text: str) -> list[tuple[int, str]]:
    """The passages of a message in order: how deeply each is quoted, and its text.

    A passage ends at an empty line and where the quote level changes. Lines that introduce a
    quotation are left out.
    """
    lines = []
    for line in text.splitlines():
        mark = QUOTE.match(line)
        level = mark.group().count(">") if mark else 0
        rest = line[mark.end() :] if mark else line
        # The introduction of a quotation stands one level above it.
        if level and lines and lines[-1][0] == level - 1 and ATTRIBUTION.match(lines[-1][1]):
            lines[-1] = (level - 1, "")
        lines.append((level, rest.strip()))
    found = []
    for (level, filled), part in groupby(lines, lambda x: (x[0], bool(x[1]))):
        if filled:
            found.append((level, "\n".join(line for _, line in part)))
    return found


def passage_hash(passage: str) -> int:
    """A signed 64-bit hash that doesn't depend on case and white space."""
    value = xxhash.xxh3_64_intdigest(" ".join(passage.casefold().split()).encode("utf-8", "surrogatepass"))
    return value - (1 << 64) if value >> 63 else value


def parse_quotes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(id, own, said, quoted) of messages (id, text): own text, its passages' hashes, and those quoted."""
    for batch in batches:
        rows = []
        for id_, text in zip(batch["id"], batch["text"]):
            passages = split_levels(text or "")
            own = [p for level, p in passages if not level]
            quoted = [{"level": level, "hash": passage_hash(p), "words": len(p.split())} for level, p in passages if level]
            rows.append((id_, "\n\n".join(own), [passage_hash(p) for p in own], quoted))
        yield pd.DataFrame(rows, columns=["id", "own", "said", "quoted"])


def latest_before(said: DataFrame, asked: DataFrame) -> DataFrame:
    """Add to each row of ``asked`` (hash, id, ...) the latest smaller id of ``said`` with its hash, as ``source``.

    Both are sorted together by hash and id over all tasks, so a hash that very many rows share is
    spread like any other. In that order the row that is sought is the last one said before.
    """
    names = [c for c in asked.columns if c not in ("hash", "id")]
    rows = said.select("hash", "id", F.lit(1).alias("_said")).unionByName(asked.withColumn("_said", F.lit(0)), allowMissingColumns=True)
    order = ["hash", "id", "_said"]  # what a message says itself comes after what it asks for
    parts = int(said.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = materialize(rows.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()))
    last = F.max(F.when(F.col("_said") == 1, F.struct("hash", "id")))
    ends = rows.groupBy("_part").agg(last.alias("_end"))
    carried = ends.select("_part", F.max("_end").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"))
    rows = rows.join(F.broadcast(carried), "_part")  # one row per task
    here = last.over(Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_last", F.coalesce(here, "_carried")).where("_said = 0")
    return rows.select("hash", "id", *names, F.when(F.col("_last.hash") == F.col("hash"), F.col("_last.id")).alias("source"))


def link_quotations(messages: DataFrame, id: str = "message_id", text: str = "text") -> DataFrame:
    """Add to every message where it belongs, and its own text without quotations.

    Ids are integers without repeats that grow with time. Columns: ``own_text``; ``parent_id``, the
    message it answers, else null; ``conversation_id``, the smallest id of its conversation;
    ``place``, from 0, its position there, so that every reply comes after what it answers.

    A message answers the latest earlier one whose text it quotes least deeply; of several, that
    with the most quoted words, then the latest. Quoted passages that no earlier message has as its
    own are dropped without a link. A null text counts as empty. Columns of the input with these
    names are replaced.
    """
    parsed = materialize(messages.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInPandas(
        parse_quotes, "id long, own string, said array<long>, quoted array<struct<level: int, hash: long, words: int>>"))
    said = parsed.select("id", F.explode(F.array_distinct("said")).alias("hash"))
    asked = parsed.select("id", F.explode("quoted").alias("_q")).select("id", "_q.*")
    found = latest_before(said, asked).where("source is not null")
    votes = found.groupBy("id", "source").agg(F.min("level").alias("level"), F.sum("words").alias("words"))
    parents = votes.groupBy("id").agg(F.max(F.struct(-F.col("level"), "words", "source"))["source"].alias("parent_id"))
    parents = materialize(parents)
    roots = connected_components(parents.select(F.col("id").alias("a"), F.col("parent_id").alias("b")))
    linked = parsed.select("id", F.col("own").alias("own_text")).join(parents, "id", "left").join(roots, "id", "left")
    linked = linked.withColumn("conversation_id", F.coalesce("root", "id")).drop("root")
    placed = materialize(global_row_index(linked, [F.col("conversation_id"), F.col("id")], "_row"))
    first = placed.groupBy("conversation_id").agg(F.min("_row").alias("_first"))
    placed = placed.join(first, "conversation_id").withColumn("place", F.col("_row") - F.col("_first")).drop("_row", "_first")
    kept = messages.drop("own_text", "parent_id", "conversation_id", "place")
    return kept.join(placed.withColumnRenamed("id", "_id"), F.col(id) == F.col("_id")).drop("_id")
