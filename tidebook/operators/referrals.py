"""Referral programme metrics, computed from the log of link and fee accrual events.

An event of either kind establishes a referrer-referee relationship. One referee may have several referrers.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.decimals import total
from tidebook.functions.labels import optional_isin
from tidebook.functions.times import (
    in_time_range,
    to_utc_datetime,
    truncate_to_month,
    truncate_to_week,
)
from tidebook.operators.accounts import deposits
from tidebook.plans.blocks import compute_block_bounds, with_block, with_previous_value
from tidebook.plans.graphs import count_reachable_by_level
from tidebook.plans.joins import lookup_join

REFERRAL_KEY = ("referrer", "referee")


def get_recent_weeks(as_of: datetime, weeks_back: int) -> list[date]:
    """Return the Mondays of the week containing `as_of` and the preceding `weeks_back` weeks, oldest first."""
    day = to_utc_datetime(as_of).date()
    return [
        day - timedelta(days=day.weekday(), weeks=offset)
        for offset in range(weeks_back, -1, -1)
    ]


def _is_fee() -> Column:
    return F.col("kind") == "fee"


def _is_in_weeks(weeks: list[date]) -> Column:
    return in_time_range("ts", weeks[0], weeks[-1] + timedelta(weeks=1))


def referral_edges(events: DataFrame) -> DataFrame:
    """Aggregate events per referrer-referee pair into `first_seen`, a count of fee `accruals` and total `fees`."""
    return events.groupBy(*REFERRAL_KEY).agg(
        F.min("ts").alias("first_seen"),
        F.count_if(_is_fee()).alias("accruals"),
        F.sum(F.when(_is_fee(), F.col("fee"))).alias("fees"),
    )


def combined_edges(edges: DataFrame) -> DataFrame:
    """Merge partial `referral_edges` results into one row per pair. `fees` is 0 for pairs with no fees."""
    sums = [total(column).alias(column) for column in ("accruals", "fees")]
    return edges.groupBy(*REFERRAL_KEY).agg(
        F.min("first_seen").alias("first_seen"), *sums
    )


def summarize_referrals(edges: DataFrame) -> DataFrame:
    """Return each referrer's referee count and all-time fees, which are null if it has earned none."""
    return edges.groupBy("referrer").agg(
        F.count("*").alias("referees"), F.sum("fees").alias("fees")
    )


def _get_first_deposit_weeks(transfers: DataFrame, weeks: list[date]) -> DataFrame:
    first_deposits = (
        deposits(transfers)
        .groupBy(F.col("account").alias("referee"))
        .agg(F.min("ts").alias("ts"))
    )
    return first_deposits.filter(_is_in_weeks(weeks)).select(
        "referee", truncate_to_week("ts").alias("cohort")
    )


def _join_referrers(events: DataFrame, referees: DataFrame) -> DataFrame:
    """Join each referee's rows to all of its referrers. Expects few rows per referee."""
    return lookup_join(
        events.select(*REFERRAL_KEY).distinct(), referees, ["referee"], "inner"
    )


def build_referral_cohorts(
    events: DataFrame, transfers: DataFrame, weeks: list[date]
) -> DataFrame:
    """Return the pairs whose referee made its first-ever deposit in one of `weeks`, with that week as `cohort`."""
    return _join_referrers(events, _get_first_deposit_weeks(transfers, weeks)).select(
        *REFERRAL_KEY, "cohort"
    )


def count_weekly_new_referrals(cohorts: DataFrame) -> DataFrame:
    """Count referees per referrer and week of first deposit, regardless of when they were referred."""
    return cohorts.groupBy("referrer", F.col("cohort").alias("week")).agg(
        F.count("*").alias("new_referrals")
    )


def sum_weekly_referral_fees(events: DataFrame) -> DataFrame:
    """Return unrounded fees and the number of referees with a fee accrual, per referrer and week."""
    grouped = events.filter(_is_fee()).groupBy(
        "referrer", truncate_to_week("ts").alias("week")
    )
    return grouped.agg(
        F.sum("fee").alias("fees"),
        F.count_distinct("referee").alias("active_referrals"),
    )


def weekly_referral_activity(
    events: DataFrame, transfers: DataFrame, weeks: list[date]
) -> DataFrame:
    """Return fees, active referees and new referees for every referrer and week, filling gaps with 0."""
    grid = (
        events.select("referrer").distinct().withColumn("week", F.explode(F.lit(weeks)))
    )
    fees = sum_weekly_referral_fees(events.filter(_is_in_weeks(weeks)))
    new_referrals = count_weekly_new_referrals(
        build_referral_cohorts(events, transfers, weeks)
    )
    return (
        grid.unionByName(fees, allowMissingColumns=True)
        .unionByName(new_referrals, allowMissingColumns=True)
        .groupBy("referrer", "week")
        .agg(
            F.round(total("fees"), 2).cast("decimal(28,2)").alias("fees"),
            total("active_referrals").alias("active_referrals"),
            total("new_referrals").alias("new_referrals"),
        )
    )


def cohort_retention(
    events: DataFrame,
    transfers: DataFrame,
    accounts: DataFrame,
    fills: DataFrame,
    weeks: list[date],
) -> DataFrame:
    """Count the referees that traded per referrer, cohort and week from the cohort week on, filling gaps with 0.

    Only referees that still have an account are counted. Fills are deduplicated by trader and week before the
    join to avoid skew: even the busiest maker contributes at most one row per week.
    """
    trading_weeks = (
        fills.filter(_is_in_weeks(weeks))
        .select(
            F.explode(F.array("maker", "taker")).alias("referee"),
            truncate_to_week("ts").alias("week"),
        )
        .distinct()
    )
    active_referees = (
        _get_first_deposit_weeks(transfers, weeks)
        .join(
            accounts.select(F.col("account").alias("referee")), "referee", "left_semi"
        )
        .join(trading_weeks, "referee")
        .filter(F.col("week") >= F.col("cohort"))
    )
    grid = (
        events.select("referrer")
        .distinct()
        .withColumn("cohort", F.explode(F.lit(weeks)))
        .withColumn(
            "week",
            F.explode(F.filter(F.lit(weeks), lambda week: week >= F.col("cohort"))),
        )
    )

    def weeks_between(start: Column, end: Column) -> Column:
        return (F.datediff(end, start) / 7).cast("int")

    return (
        grid.unionByName(
            _join_referrers(events, active_referees), allowMissingColumns=True
        )
        .groupBy(
            "referrer",
            "cohort",
            weeks_between(F.lit(weeks[0]), F.col("cohort")).alias("cohort_index"),
            weeks_between(F.col("cohort"), F.col("week")).alias("week_offset"),
        )
        .agg(F.count("referee").alias("active_traders"))
    )


def compute_referral_downlines(events: DataFrame) -> DataFrame:
    """Count downline accounts per referrer and level, the shortest-path distance in the referral graph."""
    reachable_counts = count_reachable_by_level(
        events.select(F.col("referrer").alias("src"), F.col("referee").alias("dst"))
    )
    return reachable_counts.select(
        F.col("src").alias("referrer"), "level", F.col("nodes").alias("accounts")
    )


def build_referrer_statement(
    events: DataFrame, legs: DataFrame, referrers: Sequence[str] | None = None
) -> DataFrame:
    """Return monthly `legs`, `volume` and `fees` per pair, attributing each leg to the latest referrer at trade time.

    Timestamp ties go to the smallest referrer. The as-of join of legs to events is partitioned into time blocks,
    so the busiest trader's history is never sorted in a single task.
    """
    selected_events = events.filter(optional_isin("referrer", referrers))
    legs = legs.selectExpr("account AS referee", "ts", "volume")
    bounds = compute_block_bounds(
        legs.select(F.unix_seconds("ts").alias("second")), "second"
    )
    referrer_updates = events.groupBy("referee", "ts").agg(
        F.min("referrer").alias("turn")
    )
    # Keep a referee's unselected referrers too, because their events end the selected referrer's attribution period.
    timeline = lookup_join(
        legs.unionByName(referrer_updates, True),
        selected_events.select("referee").distinct(),
        ["referee"],
        "inner",
    )
    sort_key = F.struct("ts", F.isnull("turn").alias("is_leg"))
    timeline = with_block(
        timeline.withColumns({"second": F.unix_seconds("ts"), "place": sort_key}),
        "second",
        bounds,
    )
    attributed = with_previous_value(
        timeline.drop("second"), ["referee"], "block", "place", "turn", "referrer"
    )
    attributed = attributed.filter(
        F.expr("turn IS NULL AND referrer IS NOT NULL")
        & optional_isin("referrer", referrers)
    )
    line_items = attributed.unionByName(
        selected_events.filter(_is_fee()), allowMissingColumns=True
    )
    return line_items.groupBy(
        *REFERRAL_KEY, truncate_to_month("ts").alias("month")
    ).agg(
        F.count("block").alias("legs"),
        total("volume").cast("double").alias("volume"),
        total("fee").alias("fees"),
    )
