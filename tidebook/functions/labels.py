"""Column helpers for instrument symbols, order size labels and keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel value for an unset key in account and market records.
PLACEHOLDER_KEY = "11111111111111111111111111111111"


def base_asset(symbol: Column | str) -> Column:
    """Return the part of the symbol before the first '-' or '/', or the whole symbol if it contains neither."""
    return F.substring_index(F.substring_index(symbol, "-", 1), "/", 1)


def format_order_size(order_size: Column) -> Column:
    """Format an order size as a chart label: 25000 becomes $25K and 2500 becomes $2500."""
    thousands_label = F.concat(
        (order_size / 1000).cast("long").cast("string"), F.lit("K")
    )
    return F.concat(
        F.lit("$"),
        F.when(order_size % 1000 == 0, thousands_label).otherwise(
            order_size.cast("string")
        ),
    )


def null_if_placeholder(key: Column | str) -> Column:
    """Replace the placeholder key with null."""
    return F.nullif(key, F.lit(PLACEHOLDER_KEY))


def optional_isin(column: str, values: Sequence | None) -> Column:
    """Return an `isin` predicate on the column, or an always-true predicate if `values` is None."""
    return F.lit(True) if values is None else F.col(column).isin(list(values))
