"""Operators over the typed history table: duplicates, rule checks, merges, purges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketfeed.functions.symbols import normalize_symbol
from marketfeed.operators.transforms import trend_flag
from marketfeed.schema import DECIMAL_COLUMNS, HISTORY_COLUMNS


def count_copies(history: DataFrame) -> DataFrame:
    """One row per distinct history row (NULL equal to NULL) with its number of copies."""
    return history.groupBy(*HISTORY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


# Internal rules of a ticker row: name and the test of a violation.  Each test
# applies only when its inputs are all present.
def consistency_rules() -> list[tuple[str, Column]]:
    c = F.col
    needed = list(DECIMAL_COLUMNS) + ["close_time", "first_id", "last_id", "count"]
    no_trades = (c("first_id") == -1) & (c("last_id") == -1) & (c("count") == 0)
    return [
        ("high_below_low", c("high_price") < c("low_price")),
        (
            "last_outside_range",
            c("last_price").isNotNull()
            & c("low_price").isNotNull()
            & c("high_price").isNotNull()
            & ((c("last_price") < c("low_price")) | (c("last_price") > c("high_price"))),
        ),
        ("crossed_quote", c("bid_price") > c("ask_price")),
        ("change_mismatch", c("price_change") != c("last_price") - c("open_price")),
        ("count_mismatch", (c("count") != c("last_id") - c("first_id") + 1) & ~no_trades),
        ("trend_mismatch", c("trend") != trend_flag(c("price_change"))),
        ("null_fields", F.greatest(*[c(n).isNull() for n in needed])),
        ("symbol_not_canonical", c("symbol") != normalize_symbol(c("symbol"))),
    ]


def consistency_violations(history: DataFrame) -> DataFrame:
    """Rows counted per (symbol as stored, close_time, last_id, broken rule)."""
    broken = F.filter(
        F.array(*[F.when(F.coalesce(test, F.lit(False)), F.lit(name)) for name, test in consistency_rules()]),
        lambda r: r.isNotNull(),
    )
    exploded = history.select("symbol", "close_time", "last_id", F.explode(broken).alias("rule"))
    return exploded.groupBy("symbol", "close_time", "last_id", "rule").agg(
        F.count(F.lit(1)).alias("rows")
    )


def trend_counts(history: DataFrame) -> DataFrame:
    """Rows that closed up, flat or down, and distinct symbols, per close day."""
    up = F.col("trend") == F.lit(True)
    down = ~F.coalesce(up, F.lit(False)) & (F.col("price_change") < 0)
    return history.groupBy(F.to_date("close_time").alias("day")).agg(
        F.count(F.when(up, 1)).alias("up"),
        F.count(F.when(~F.coalesce(up, F.lit(False)) & ~F.coalesce(down, F.lit(False)), 1)).alias("flat"),
        F.count(F.when(down, 1)).alias("down"),
        F.count_distinct(normalize_symbol(F.col("symbol"))).alias("symbols"),
    )


def merge_candidates(history: DataFrame, topic_rows: DataFrame) -> DataFrame:
    """Upsert by (symbol, close_time): the newest topic delivery wins, else a history row.

    ``topic_rows`` are history columns plus ``timestamp``, ``partition`` and
    ``offset`` of their record.  Candidates are ranked in one aggregation:
    topic rows above history rows, then broker time, partition and offset for
    topic rows, and last trade id then last price (NULLs last) for history rows.
    """
    payload = [c for c in HISTORY_COLUMNS if c not in ("symbol", "close_time")]
    norm = normalize_symbol(F.col("symbol")).alias("symbol")
    t = topic_rows.select(
        norm, "close_time", F.lit(1).alias("_src"), "timestamp", "partition", "offset", *payload
    )
    h = history.select(
        norm,
        "close_time",
        F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"),
        *payload,
    )
    both = t.unionByName(h).where(F.col("close_time").isNotNull())
    order = F.struct(
        F.col("_src"),
        F.col("timestamp").alias("_ts"),
        F.col("partition").alias("_part"),
        F.col("offset").alias("_off"),
        F.col("last_id").alias("_last_id"),
        F.col("last_price").alias("_last_price"),
        *[F.col(p) for p in payload],
    )
    best = both.groupBy("symbol", "close_time").agg(F.max(order).alias("_b"))
    return best.select(
        *[F.col(c) if c in ("symbol", "close_time") else F.col(f"_b.{c}").alias(c) for c in HISTORY_COLUMNS]
    )


#: Columns that can be restored: all but what names a row, and the trend, which follows from the change.
REPAIRABLE = [c for c in HISTORY_COLUMNS if c not in ("symbol", "close_time", "trend")]


def _missing(*columns: str) -> Column:
    """How many of the columns are NULL."""
    return sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))


def fill_from_donors(history: DataFrame, donors: DataFrame) -> DataFrame:
    """Fill NULLs with the one value that all donors of a row agree on.

    Donors have the row's close time and its symbol in canonical spelling.  Only rows
    with a gap are looked up, and only donors of such rows are aggregated.
    """
    key = ["_symbol", "close_time"]
    named = lambda df: df.withColumn("_symbol", normalize_symbol(F.col("symbol")))
    open_ = (_missing(*REPAIRABLE) > 0) & F.col("close_time").isNotNull()
    damaged = named(history.where(open_))
    wanted = named(donors).join(damaged.select(*key).distinct(), key, "left_semi")
    agreed = wanted.groupBy(*key).agg(*[F.when(F.min(c) == F.max(c), F.min(c)).alias(f"_{c}") for c in REPAIRABLE])
    filled = damaged.join(agreed, key, "left").withColumns({c: F.coalesce(c, f"_{c}") for c in REPAIRABLE})
    return history.where(~open_).unionByName(filled.select(*history.columns))


def fill_from_row(history: DataFrame) -> DataFrame:
    """Fill the one NULL among prices and change, or among trade ids and count, that the others determine.

    A trade id of -1 stands for a day without trades: both ids are -1 and the count is 0.
    """
    price, whole = history.schema["last_price"].dataType.simpleString(), "decimal(20,0)"
    last, open_, change = (F.col(c) for c in ("last_price", "open_price", "price_change"))
    first_id, last_id, count = (F.col(c).cast(whole) for c in ("first_id", "last_id", "count"))
    idle = F.coalesce(first_id == -1, F.lit(False)) | F.coalesce(last_id == -1, F.lit(False))
    one_price = _missing("last_price", "open_price", "price_change") == 1
    one_id = _missing("first_id", "last_id", "count") == 1
    found = {"last_price": open_ + change, "open_price": last - change, "price_change": last - open_}
    ids = {"first_id": (-1, last_id - count + 1), "last_id": (-1, first_id + count - 1), "count": (0, last_id - first_id + 1)}
    return history.withColumns(
        {c: F.coalesce(c, F.when(one_price, value.try_cast(price))) for c, value in found.items()}
        | {c: F.coalesce(c, F.when(one_id, F.when(idle, F.lit(none)).otherwise(value.try_cast("bigint")))) for c, (none, value) in ids.items()})


def repair(history: DataFrame, donors: DataFrame) -> DataFrame:
    """Restore NULL columns from ``donors`` or the row itself, and set the trend by the change.

    ``repaired`` counts the columns of a row that went from NULL to a value.
    """
    counted = history.select(*HISTORY_COLUMNS, _missing(*REPAIRABLE).alias("repaired"))
    filled = fill_from_row(fill_from_donors(counted, donors))
    return filled.withColumns({"trend": trend_flag(F.col("price_change")), "repaired": F.col("repaired") - _missing(*REPAIRABLE)})
