"""Referral programme reports and exports."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidebook.defaults import AS_OF, LIVE_GROUP
from tidebook.functions.labels import optional_isin
from tidebook.jobs.volumes import TRADE_LEGS, trade_legs
from tidebook.operators import referrals
from tidebook.plans.staging import new_staging_path
from tidebook.sources.layouts import Layout
from tidebook.sources.publications import Publication
from tidebook.sources.raw import read_exchange_group, read_raw

REFERRAL_EXPORT = Layout(
    "referral_export",
    "referee string, referrer string, first_seen timestamp",
    format="csv",
    sort_by=("referrer", "first_seen", "referee"),
    total_order=True,
)

# Weekly reports cover the current week plus this many previous weeks.
COHORT_LOOKBACK_WEEKS = 6


def _read_referral_events(
    spark: SparkSession, data_dir: str, referrers: Sequence[str] | None
) -> DataFrame:
    return read_raw(spark, data_dir, "referral_events").filter(
        optional_isin("referrer", referrers)
    )


def referral_summary(
    spark: SparkSession, data_dir: str, referrers: Sequence[str] | None = None
) -> DataFrame:
    """Report each referrer's referee count and all-time fees."""
    return referrals.summarize_referrals(
        referrals.referral_edges(_read_referral_events(spark, data_dir, referrers))
    )


def export_referrals_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    referrers: Sequence[str] | None = None,
) -> DataFrame:
    """Export referrer-referee pairs with their first-seen timestamp as CSV, sorted by referrer."""
    edges = referrals.referral_edges(_read_referral_events(spark, data_dir, referrers))
    return Publication(spark, output, REFERRAL_EXPORT).replace(edges)


def referral_cohorts(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    group: str = LIVE_GROUP,
    weeks_back: int = COHORT_LOOKBACK_WEEKS,
    referrers: Sequence[str] | None = None,
) -> DataFrame:
    """Group each referrer's recently acquired referees into cohorts by the week of their first deposit."""
    return referrals.build_referral_cohorts(
        _read_referral_events(spark, data_dir, referrers),
        read_exchange_group(spark, data_dir, "transfers", group),
        referrals.get_recent_weeks(as_of, weeks_back),
    )


def weekly_referral_activity(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    group: str = LIVE_GROUP,
    weeks_back: int = COHORT_LOOKBACK_WEEKS,
    referrers: Sequence[str] | None = None,
) -> DataFrame:
    """Report each referrer's weekly fees, active referees and new referees."""
    return referrals.weekly_referral_activity(
        _read_referral_events(spark, data_dir, referrers),
        read_exchange_group(spark, data_dir, "transfers", group),
        referrals.get_recent_weeks(as_of, weeks_back),
    )


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    group: str = LIVE_GROUP,
    weeks_back: int = COHORT_LOOKBACK_WEEKS,
    referrers: Sequence[str] | None = None,
) -> DataFrame:
    """Compute weekly retention per referrer: how many referees trade in each week after their first deposit."""
    return referrals.cohort_retention(
        _read_referral_events(spark, data_dir, referrers),
        read_exchange_group(spark, data_dir, "transfers", group),
        read_raw(spark, data_dir, "margin_accounts"),
        read_raw(spark, data_dir, "perp_fills"),
        referrals.get_recent_weeks(as_of, weeks_back),
    )


def referral_downlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each referrer's downline: all direct and indirect referees at any depth."""
    return referrals.compute_referral_downlines(
        read_raw(spark, data_dir, "referral_events")
    )


def referrer_statement(
    spark: SparkSession,
    data_dir: str,
    referrers: Sequence[str] | None = None,
    published: str | None = None,
) -> DataFrame:
    """Build a monthly statement for each referrer with trade legs, volume and fees per referee.

    Trade legs are read from `<published>/trade_legs`. If `published` is omitted, they are first written to a new
    staging directory.
    """
    if published is None:
        published = new_staging_path(spark, "published")
        trade_legs(spark, data_dir, f"{published}/{TRADE_LEGS.name}")
    legs = Publication.within(spark, published, TRADE_LEGS).read()
    return referrals.build_referrer_statement(
        read_raw(spark, data_dir, "referral_events"), legs, referrers
    )
