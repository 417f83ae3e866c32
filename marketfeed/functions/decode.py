"""Decoding topic payloads into typed ticker fields.

One ``from_json`` call per record, in PERMISSIVE mode with an explicit
corrupt-record field: keys are case sensitive, unknown keys are ignored, a
repeated key keeps its last value, decimals accept quoted or bare numbers with
thousands commas and exponents and round half up to 8 places, integers accept
only bare JSON integers.  A field that cannot be coerced becomes NULL and the
record is flagged ``corrupt``; a missing key is NULL without the flag.

Bytes that are not valid UTF-8 are decoded as nothing at all and flagged, so a
replacement character never reaches a symbol.  NULL or empty payloads decode to
all-NULL fields without the flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfeed.schema import (
    TICKER_DECIMAL_KEYS,
    snake_case,
    wire_schema,
)

CORRUPT_FIELD = "_corrupt_record"

# Options of the permissive parse: the corrupt-record field is named
# explicitly, which also keeps the optimizer from pruning the parse down to
# the selected fields (a pruned parse would miss damaged decimals).
PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD}

# Reasons a record cannot be loaded, in the order they are tested.
REJECTION_REASONS = (
    "null_payload",
    "empty_payload",
    "not_utf8",
    "not_json_object",
    "missing_symbol",
)


def payload_to_text(value: Column) -> Column:
    """Message bytes as text.  A cast, not ``decode``, which fails on bad UTF-8."""
    return value.cast("string")


def decode_messages(
    messages: DataFrame,
    value: str = "value",
    keep: list[str] | tuple[str, ...] | None = None,
    with_reason: bool = False,
    keep_value: bool = False,
) -> DataFrame:
    """Decode the JSON ticker in column ``value`` of every row.

    Returns the ``keep`` columns (default: all but ``value``), then ``symbol``,
    the 15 decimal fields in snake case, ``open_time``, ``close_time_ms``,
    ``first_id``, ``last_id``, ``count`` and ``corrupt``.  With
    ``with_reason`` a ``reason`` column says why a record with a NULL symbol
    cannot be loaded (NULL for loadable records).  With ``keep_value`` the raw
    payload stays as ``value``.
    """
    if keep is None:
        keep = [c for c in messages.columns if c != value]
    raw = F.col(value)
    text = payload_to_text(raw)
    # The parse runs inside a generator: filters on decoded fields cannot be
    # pushed below it, so Catalyst never inlines (and repeats) the parse.
    parsed = F.struct(
        F.is_valid_utf8(text).alias("_utf8"),
        F.from_json(text, wire_schema(CORRUPT_FIELD), PARSE_OPTIONS).alias("_r"),
    )
    staged = messages.select(
        *[F.col(c) for c in keep], raw.alias("_value"), F.inline(F.array(parsed))
    )
    usable = F.coalesce(F.col("_utf8"), F.lit(False))

    def field(key: str) -> Column:
        return F.when(usable, F.col(f"_r.{key}"))

    empty = F.col("_value").isNull() | (F.length("_value") == 0)
    corrupt = (
        F.when(empty, F.lit(False))
        .when(~usable, F.lit(True))
        .otherwise(F.col(f"_r.{CORRUPT_FIELD}").isNotNull())
    )
    out = [F.col(c) for c in keep]
    if keep_value:
        out.append(F.col("_value").alias("value"))
    out.append(field("symbol").alias("symbol"))
    out += [field(k).alias(snake_case(k)) for k in TICKER_DECIMAL_KEYS]
    out += [
        field("openTime").alias("open_time"),
        field("closeTime").alias("close_time_ms"),
        field("firstId").alias("first_id"),
        field("lastId").alias("last_id"),
        field("count").alias("count"),
        corrupt.alias("corrupt"),
    ]
    if with_reason:
        out.append(
            rejection_reason(
                F.col("_value"), F.col("_utf8"), field("symbol")
            ).alias("reason")
        )
    return staged.select(*out)


def rejection_reason(value: Column, utf8: Column, symbol: Column) -> Column:
    """First reason a record cannot be loaded, NULL when it has a symbol.

    The object test re-reads only the rejected payloads: CASE branches are
    evaluated lazily, so loadable records are parsed once.
    """
    return (
        F.when(symbol.isNotNull(), F.lit(None).cast("string"))
        .when(value.isNull(), F.lit("null_payload"))
        .when(F.length(value) == 0, F.lit("empty_payload"))
        .when(~utf8, F.lit("not_utf8"))
        .when(
            F.json_object_keys(payload_to_text(value)).isNull(),
            F.lit("not_json_object"),
        )
        .otherwise(F.lit("missing_symbol"))
    )
