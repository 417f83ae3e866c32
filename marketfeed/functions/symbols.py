"""Symbol spelling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_symbol(symbol: Column) -> Column:
    """Canonical pair code: surrounding white space removed, upper case."""
    return F.upper(F.regexp_replace(symbol, r"^\s+|\s+$", ""))
