"""Incrementally maintained aggregates that tolerate out-of-order input."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.defaults import LIVE_GROUP, PROBE_ORDER_SIZES, PROBES_SINCE
from tidebook.functions.times import to_utc_date, truncate_to_month
from tidebook.operators import probes, rates, referrals, volumes
from tidebook.operators.catalog import with_market
from tidebook.plans.staging import materialize
from tidebook.sources.layouts import Layout, make_sum_reducer
from tidebook.sources.raw import read_raw
from tidebook.sources.tables import Batch
from tidebook.streaming.runner import AVAILABLE_NOW, Pace, StreamRun

HOURLY_FUNDING = Layout(
    "hourly_funding",
    """
    market string, hour timestamp, avg_funding_rate_pct double, avg_oracle_price double, avg_open_interest double,
    month date
    """,
    partition_by=("month",),
    sort_by=("market", "hour"),
)

# Volumes are stored as exact decimals so that the totals do not depend on how the fills were batched.
DAILY_VOLUME = Layout(
    "daily_account_volume",
    """
    day date, instrument string, account string, trades_count bigint,
    maker_volume decimal(38,14), taker_volume decimal(38,14)
    """,
    partition_by=("day",),
    sort_by=("instrument", "account"),
    fold=make_sum_reducer("trades_count", "maker_volume", "taker_volume"),
)

REFERRAL_EDGES = Layout(
    "referral_edges",
    "referrer string, referee string, first_seen timestamp, accruals bigint, fees decimal(38,9)",
    sort_by=referrals.REFERRAL_KEY,
    fold=referrals.combined_edges,
)

BEST_PRICES = Layout(
    "best_swap_prices",
    "symbol string, polled_at timestamp, day date, best double",
    partition_by=("day",),
    fold=lambda df: df.groupBy(*probes.POLL_KEY, "day").agg(
        F.min("best").alias("best")
    ),
)
LATEST_COSTS = Layout(
    "cost_of_trade",
    "symbol string, order_size bigint, polled_at timestamp, price double, best double, cost_pct double",
    sort_by=("symbol", "order_size"),
)


def stream_hourly_funding(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
    group_id: str = LIVE_GROUP,
) -> DataFrame:
    """Upsert hourly funding rates into `<output>/hourly_funding` as `perp_stats` records arrive.

    The state is one narrow row per market and hour, which is small enough for a streaming aggregation.
    """
    run = StreamRun(spark, data_dir, output, progress, trigger)
    table = run.table(HOURLY_FUNDING)

    def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates, ["market", "hour"], "left_anti").unionByName(
            updates
        )

    def process_batch(hourly_stats: DataFrame, batch: Batch) -> None:
        # Spark commits a batch's state only if its rows are consumed, so materialize even an already applied batch.
        updates = rates.funding_rates(
            materialize(hourly_stats),
            read_raw(hourly_stats.sparkSession, data_dir, "markets"),
        )
        table.merge(
            updates.withColumn("month", truncate_to_month("hour")), upsert, batch
        )

    perp_stats = run.source("perp_stats").filter(F.col("group_id") == group_id)
    run.for_each_batch(
        HOURLY_FUNDING.name, rates.funding_hours(perp_stats), process_batch
    )
    return table.read().drop("month")


def stream_daily_account_volume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain maker and taker volume per day, instrument and account in `<output>/daily_account_volume`."""
    run = StreamRun(spark, data_dir, output, progress, trigger)
    table = run.table(DAILY_VOLUME)

    def process_batch(fills: DataFrame, batch: Batch) -> None:
        trades = with_market(
            fills, read_raw(fills.sparkSession, data_dir, "markets")
        ).withColumn("day", to_utc_date("ts"))
        table.append(
            volumes.aggregate_volume_by_account(volumes.sides(trades, "day"), "day"),
            batch,
        )

    fills = run.source("perp_fills").select(
        "address", "ts", "maker", "taker", "price", "quantity"
    )
    run.for_each_batch(DAILY_VOLUME.name, fills, process_batch)
    return table.read().withColumns(
        {name: F.col(name).cast("double") for name in ("maker_volume", "taker_volume")}
    )


def stream_referral_edges(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the first-seen timestamp and fees of each (referrer, referee) pair in `<output>/referral_edges`."""
    run = StreamRun(spark, data_dir, output, progress, trigger)
    table = run.table(REFERRAL_EDGES)

    def process_batch(events: DataFrame, batch: Batch) -> None:
        table.append(referrals.referral_edges(events), batch)

    run.for_each_batch(
        REFERRAL_EDGES.name, run.source("referral_events"), process_batch
    )
    return table.read()


def stream_cost_of_trade(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    progress: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
    since: datetime = PROBES_SINCE,
    sizes: Sequence[int] = PROBE_ORDER_SIZES,
) -> DataFrame:
    """Maintain the latest swap cost per asset and order size in `<output>/cost_of_trade`.

    A poll's best price may arrive before or after the probe it is compared with, so each poll's best price
    is also stored, in `<output>/best_swap_prices`.
    """
    run = StreamRun(spark, data_dir, output, progress, trigger)
    best_prices_table = run.table(BEST_PRICES)
    costs_table = run.table(LATEST_COSTS)

    def process_batch(new_probes: DataFrame, batch: Batch) -> None:
        if costs_table.has_applied(batch):
            return
        new_probes = materialize(new_probes)
        best_prices_table.append(
            probes.get_best_prices(new_probes).withColumn(
                "day", to_utc_date("polled_at")
            ),
            batch,
        )
        candidates = (
            costs_table.read()
            .select(*new_probes.columns)
            .unionByName(new_probes.filter(F.col("order_size").isin(*sizes)))
        )
        latest_probes = materialize(probes.get_latest_probes(candidates))
        best_prices = best_prices_table.read(
            latest_probes.select(to_utc_date("polled_at")).distinct().collect()
        )
        costs_table.replace(
            latest_probes.join(best_prices, list(probes.POLL_KEY)).select(
                "*", probes.cost_pct()
            ),
            batch,
        )

    run.for_each_batch(
        LATEST_COSTS.name,
        probes.parse_quote_probes(run.source("quote_log"), since),
        process_batch,
    )
    return costs_table.read()
