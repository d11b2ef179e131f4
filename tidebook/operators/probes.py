"""Swap router trading costs by order size, computed from the polling log of its price API."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.defaults import PROBE_ORDER_SIZES
from tidebook.functions.decimals import safe_percent
from tidebook.functions.documents import as_double, parse_json_object
from tidebook.functions.times import in_time_range, truncate_to_minute
from tidebook.plans.joins import lookup_join
from tidebook.plans.scans import with_columns_once

POLL_KEY = ("symbol", "polled_at")


def _extract_query_parameter(name: str) -> Column:
    """Extract a raw query parameter from `url`. Uses a regex because a URL parser would reject unencoded values."""
    return F.get(F.regexp_extract_all("url", F.lit(f"[?&]{name}=([^&#]*)")), 0)


def parse_quote_probes(poll_log: DataFrame, since: datetime | None = None) -> DataFrame:
    """Parse successful responses into (symbol, order_size, polled_at, price), dropping rows with no symbol or price."""
    responses = with_columns_once(
        poll_log.filter((F.col("status") == 200) & in_time_range("polled_at", since)),
        symbol=_extract_query_parameter("id"),
        order_size=_extract_query_parameter("vsAmount").try_cast("long"),
        price=parse_json_object("response", "struct<data struct<price string>>")[
            "data"
        ]["price"],
    )
    probes = responses.withColumn("price", as_double(F.col("price")))
    return probes.dropna(subset=["symbol", "price"]).select(
        "symbol", "order_size", "polled_at", "price"
    )


def get_best_prices(probes: DataFrame) -> DataFrame:
    """Return the lowest price per symbol and poll, across all order sizes, as `best`."""
    return probes.groupBy(*POLL_KEY).agg(F.min("price").alias("best"))


def cost_pct() -> Column:
    """Return a probe's premium over its poll's `best` price, as a percentage of the probe's `price`."""
    return safe_percent(F.col("price") - F.col("best"), F.col("price")).alias(
        "cost_pct"
    )


def cost_of_trade(
    probes: DataFrame, sizes: Sequence[int] = PROBE_ORDER_SIZES
) -> DataFrame:
    """Return the cost of each probe of the given sizes. The best price covers all sizes, even those not in `sizes`."""
    with_best_price = lookup_join(
        probes.filter(F.col("order_size").isin(*sizes)),
        get_best_prices(probes),
        POLL_KEY,
        "inner",
    )
    return with_best_price.select(
        "symbol",
        "order_size",
        "polled_at",
        truncate_to_minute("polled_at").alias("minute"),
        cost_pct(),
    )


def get_latest_probes(probes: DataFrame) -> DataFrame:
    """Return the latest poll time, and the lowest price in that poll, per symbol and order size."""
    latest_price = F.max_by("price", F.struct("polled_at", -F.col("price")))
    return probes.groupBy("symbol", "order_size").agg(
        F.max("polled_at").alias("polled_at"), latest_price.alias("price")
    )
