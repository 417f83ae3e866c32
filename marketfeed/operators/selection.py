"""Picking one row per group by an ordering, with partial aggregation.

``max(struct(order..., payload...))`` is an ordinary aggregate: each map task
keeps one candidate per key before the shuffle, so a hot key (one pair with a
third of all records) costs one row per task instead of a skewed partition,
which a ``row_number`` window over the raw rows would create.  Struct ordering
puts NULL below every value, so "greatest, NULLs last" is ``max`` and
"smallest, NULLs first" is ``min``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def best_struct(order: list[Column], payload: list[str], newest: bool = True) -> Column:
    """The winning row of a group as a struct with fields ``_o0..`` then ``payload``."""
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(p).alias(p) for p in payload]
    s = F.struct(*fields)
    return F.max(s) if newest else F.min(s)


def pick_per_group(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    payload: list[str],
    newest: bool = True,
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``keys``: the row greatest (or least) by ``order``, with ``payload``."""
    aggs = [best_struct(order, payload, newest).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(k) for k in keys] + [F.col(f"_best.{p}").alias(p) for p in payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)
