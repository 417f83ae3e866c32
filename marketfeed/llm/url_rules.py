"""Allow and block lists for URLs, held as a sorted digest array.

The list becomes one file: the 64-bit xxhash of every rule in ascending order, then the rules
themselves. Executors receive the file once and memory-map it, so all Python workers of a machine
share one copy. A batch of URLs is judged by one vectorised binary search over the digests; the
stored rule is then compared in full, so that two strings with one digest are never mixed up.
"""

from __future__ import annotations

import os
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfeed.workspace import new_run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def digest(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"))


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def digest_array(rules: Iterable[tuple[str, str]]) -> bytes:
    """The list as one file: count, sorted digests, end offsets, then verdict letter and rule.

    A rule given with both verdicts blocks.
    """
    verdicts: dict[str, str] = {}
    for verdict, rule in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"verdict must be allow or block: {verdict!r}")
        host, slash, path = rule.partition("/")
        rule = host.translate(str.maketrans(UPPER, LOWER)) + slash + path
        if verdicts.get(rule) != "block":
            verdicts[rule] = verdict
    ordered = sorted((digest(rule), rule) for rule in verdicts)
    records = [(verdicts[rule][0] + rule).encode("utf-8", "surrogatepass") for _, rule in ordered]
    return b"".join([
        np.array([len(ordered)], np.uint64).tobytes(),
        np.array([d for d, _ in ordered], np.uint64).tobytes(),
        np.cumsum([0, *map(len, records)]).astype(np.uint64).tobytes(),
        *records,
    ])


class DigestArray:
    """A memory-mapped list that answers for many candidate rules at once."""

    def __init__(self, file: str):
        data = np.memmap(file, np.uint8, "r")
        n = int(data[:8].view(np.uint64)[0])
        self.digests = data[8 : 8 + 8 * n].view(np.uint64)
        self.ends = data[8 + 8 * n : 16 + 16 * n].view(np.uint64)
        self.records = data[16 + 16 * n :]

    def find(self, candidates: list[str]) -> list[str | None]:
        """The verdict of each candidate that is a rule, else None."""
        found: list[str | None] = [None] * len(candidates)
        wanted = np.fromiter(map(digest, candidates), np.uint64, len(candidates))
        at = np.searchsorted(self.digests, wanted)
        open_ = np.arange(len(candidates))
        while len(open_ := open_[at[open_] < len(self.digests)]):
            open_ = open_[self.digests[at[open_]] == wanted[open_]]
            rest = []
            for i in open_.tolist():
                record = self.records[int(self.ends[at[i]]) : int(self.ends[at[i] + 1])].tobytes()
                if record[1:] == candidates[i].encode("utf-8", "surrogatepass"):
                    found[i] = "allow" if record[:1] == b"a" else "block"
                else:
                    rest.append(i)
            open_ = np.array(rest, np.int64)
            at[open_] += 1
        return found


def share_file(spark: SparkSession, data: bytes) -> str:
    """Put bytes in the cluster's shared folder, let executors fetch them, and return the file's name."""
    name = f"{uuid.uuid4().hex}.digests"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(os.path.join(new_run_folder(spark, "url_rules"), name))
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    ``rules`` are (verdict, rule) pairs such as ``("block", "example.com/en/")``. A rule fits its
    host and all subdomains if the URL's path starts with the rule's path. The longest fitting rule
    decides; of two equally long ones, that with the longer host. A URL that no rule fits, a null
    URL and one without ``://`` have a null ``rule`` and the ``default`` verdict. Columns of the
    input with one of the four names are replaced.
    """
    rules = list(rules)
    name = share_file(pages.sparkSession, digest_array(rules))
    # Only host suffixes and path prefixes of lengths that some rule has can be rules.
    lengths: dict[int, set[int]] = defaultdict(set)
    for _, rule in rules:
        lengths[len(rule.partition("/")[0])].add(len(rule) - len(rule.partition("/")[0]))
    shapes = {host: sorted(paths) for host, paths in lengths.items()}

    def candidates(host: str, path: str) -> list[tuple[int, int, str]]:
        found, start = [], 0
        while True:
            suffix = len(host) - start
            for prefix in shapes.get(suffix, ()):
                if prefix <= len(path):
                    found.append((suffix + prefix, suffix, host[start:] + path[:prefix]))
            dot = host.find(".", start)
            if dot < 0:
                return sorted(found, reverse=True)
            start = dot + 1

    @F.pandas_udf("rule string, verdict string")
    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        index = DigestArray(SparkFiles.get(name))
        for hosts, paths in batches:
            rows, texts = [], []
            for row, (host, path) in enumerate(zip(hosts, paths)):
                for _, _, text in candidates(host, path):
                    rows.append(row)
                    texts.append(text)
            rule: list[str | None] = [None] * len(hosts)
            verdict = [default] * len(hosts)
            for row, text, found in zip(rows, texts, index.find(texts)):
                if found and rule[row] is None:
                    rule[row], verdict[row] = text, found
            yield pd.DataFrame({"rule": rule, "verdict": verdict})

    parts = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    judged = parts.withColumn("_judged", judge("host", "path"))
    return judged.withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")}).drop("_judged")
