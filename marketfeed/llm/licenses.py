"""Find licence notices in documents by diagonal voting.

All runs of a few words in all documents are hashed and joined with those of the licence templates.
A match votes for a diagonal, the offset between its places in the document and in the template.
Matches of one passage lie on one diagonal, or on neighbouring ones where words were added or left
out; these are merged. A passage counts if it holds enough of its template.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from marketfeed.llm.decontamination import FOLD
from marketfeed.llm.shingles import BYTE_VALUES, GROUP_BYTES, mix, powers

#: Names by which texts refer to a licence.
NAMES = (("mit", "MIT License"), ("apache", "Apache License"), ("gpl", "General Public License"))
#: What licences have their users write, or the beginning of their own text.
NOTICES = (
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"""),
    ("apache", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
     General Public License as published by the Free Software Foundation"""),
    ("lgpl", """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
     Lesser General Public License as published by the Free Software Foundation"""),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
     that the following conditions are met"""),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("isc", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted"""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
)
#: Templates of fewer words are names, which must stand whole and unchanged.
NAME_WORDS = 5
#: Words that are hashed together, for names and for notices.
NAME_RUN, NOTICE_RUN = 2, 3
#: Diagonals this close are one passage of a notice.
NEAR = 4
#: The share of a notice's word runs that a passage must hold.
LEAST_SHARE = 0.6


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of the texts, one after the other, and the number of words of each."""
    chars = np.frombuffer(b" ".join([b"", *texts, b""]).translate(FOLD), np.uint8)
    blank = chars == 32
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    power, inverse = powers(len(chars) + 1)
    sums = np.zeros(len(chars) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[chars] * power[:-1], out=sums[1:])
    before = np.searchsorted(start, np.cumsum([len(t) + 1 for t in texts]))
    return mix((sums[end] - sums[start]) * inverse[start]), np.diff(before, prepend=0)


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` successive words."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n])
    return out


def run_hashes(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """For each text the hashes of its runs of NAME_RUN words, then of those of NOTICE_RUN words."""
    group: list[bytes] = []
    held = 0
    for i, text in enumerate(texts):
        group.append(text or b"")
        held += len(group[-1])
        if held >= GROUP_BYTES or i == len(texts) - 1:
            hashes, counts = word_hashes(group)
            names, notices = runs(hashes, NAME_RUN), runs(hashes, NOTICE_RUN)
            for end, n in zip(np.cumsum(counts).tolist(), counts.tolist()):
                yield np.concatenate([part[end - n : max(end - n, end - size + 1)] for part, size in ((names, NAME_RUN), (notices, NOTICE_RUN))])
            group, held = [], 0


@F.arrow_udf(ArrayType(LongType()))
def document_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        found = list(run_hashes(batch.to_pylist()))
        ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
        yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)))


@F.pandas_udf(LongType())
def count_words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The words of each text: runs of 0-9, letters and characters beyond ASCII."""
    for texts in batches:
        yield pd.Series([len((text or b"").translate(FOLD).split()) for text in texts], dtype="int64")


def template_runs(templates: Iterable[tuple[str, str]]) -> list[tuple[int, int, int, int, str, str]]:
    """(hash, place, runs, size, label, template) of every word run of the templates."""
    rows = []
    for label, template in templates:
        hashes, (n,) = word_hashes([template.encode()])
        if n < NAME_RUN:
            raise ValueError(f"a template has two words or more, unlike {template!r}")
        size = NAME_RUN if n < NAME_WORDS else NOTICE_RUN
        found = runs(hashes, size).view(np.int64).tolist()
        rows += [(h, i, len(found), size, label, template) for i, h in enumerate(found)]
    return rows


def find_licenses(docs: DataFrame, templates: Iterable[tuple[str, str]] = NAMES + NOTICES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every passage that agrees with a template: one row per document and passage.

    ``templates`` are (label, text) pairs of two words or more; case and signs don't count. One of
    fewer than NAME_WORDS words is a name, found wherever its words stand one after the other. Of a
    longer one a passage must hold LEAST_SHARE of the word runs, on neighbouring diagonals.

    Columns: the key, ``label``, ``template``, ``start`` and ``end`` (the passage's first word and the
    one behind it, counted from 0) and ``share`` of the template. Documents without a passage, with a
    null text or without words have no rows. Rows with one key count as one document.

    Words are compared by 64-bit hashes. In 10^13 words of text, a false match of a name has a chance
    of about one in 100,000.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame(template_runs(templates), "hash long, place int, runs int, size int, label string, template string")
    rows = docs.select(F.col(key), document_runs(F.col(text).cast("binary")).alias("_runs"))
    # The array holds n - 1 runs of two words, then n - 2 of three.
    names = F.ceil(F.size("_runs") / 2).cast("int")
    rows = rows.select(key, names.alias("_names"), F.posexplode("_runs").alias("_i", "hash")).join(F.broadcast(known), "hash")
    at = F.col("_i") - F.when(F.col("size") == NAME_RUN, 0).otherwise(F.col("_names"))
    passage = [key, "label", "template", "size", "runs"]
    voted = rows.withColumn("_at", at).groupBy(*passage, (F.col("_at") - F.col("place")).alias("_diagonal")).agg(
        F.min("_at").alias("start"), F.max("_at").alias("_last"), F.collect_set("place").alias("_places"))
    # A name's diagonal is complete or nothing.
    voted = voted.where((F.col("size") == NOTICE_RUN) | (F.size("_places") == F.col("runs")))
    along = Window.partitionBy(*passage).orderBy("_diagonal")
    apart = F.col("_diagonal") - F.lag("_diagonal").over(along) > F.when(F.col("size") == NOTICE_RUN, NEAR).otherwise(0)
    banded = voted.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_band", F.sum("_new").over(along))
    merged = banded.groupBy(*passage, "_band").agg(
        F.min("start").alias("start"), (F.max("_last") + F.col("size")).alias("end"),
        (F.size(F.array_distinct(F.flatten(F.collect_list("_places")))) / F.col("runs")).alias("share"))
    return merged.where(F.col("share") >= LEAST_SHARE).select(key, "label", "template", "start", "end", "share")


def is_name(template: Column, names: Iterable[tuple[str, str]] = NAMES) -> Column:
    """Whether a template is one of the names."""
    return template.isin([name for _, name in names])
