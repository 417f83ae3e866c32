"""Time conversions that do not depend on the session time zone.

All times of the feed are UTC.  Instants (``timestamp``) are turned into UTC
wall-clock values (``timestamp_ntz``) and dates through epoch arithmetic, so a
job gives the same answer whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59 UTC, the range
# a timestamp column can hold.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

_MICROS_PER_DAY = 86_400_000_000


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds -> UTC wall clock, cut toward zero to whole seconds.

    NULL when the input is NULL or lies outside years 1-9999 (instead of the
    overflow error a bare conversion raises).
    """
    lo = MIN_EPOCH_SECOND * 1000 - 999
    hi = MAX_EPOCH_SECOND * 1000 + 999
    whole = ms - ms % 1000  # Java remainder: cuts toward zero
    seconds = (whole / 1000).cast("long")  # exact: |whole| < 2^53 inside the guard
    return F.when(
        ms.between(lo, hi),
        F.timestamp_add("SECOND", seconds, _epoch_ntz()),
    )


def utc_wall_clock(instant: Column) -> Column:
    """A ``timestamp`` instant as its UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch_ntz())


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of a ``timestamp`` instant."""
    days = F.floor(F.unix_micros(instant) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a string or naive datetime."""
    if isinstance(value, _dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(str(value)))


def utc_instant(value) -> Column:
    """A ``timestamp`` literal for a UTC wall-clock string or naive datetime."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(round(value.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def ntz_epoch_ms(ntz: Column) -> Column:
    """Epoch milliseconds of a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), ntz)


def floor_ntz(ntz: Column, unit: str, step: int = 1) -> Column:
    """Floor a ``timestamp_ntz`` to a multiple of ``step`` units since the epoch.

    ``unit`` is HOUR, MINUTE, SECOND or DAY; the result stays ``timestamp_ntz``
    (``date_trunc`` would turn it into a zoned ``timestamp``).
    """
    epoch = _epoch_ntz()
    n = F.timestamp_diff(unit, epoch, ntz)
    # timestamp_diff cuts toward zero; step back once for instants before the epoch
    n = F.when(F.timestamp_add(unit, n, epoch) > ntz, n - 1).otherwise(n)
    if step != 1:
        n = n - F.pmod(n, F.lit(step))
    return F.timestamp_add(unit, n, epoch)
