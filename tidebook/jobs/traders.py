"""Trader modelling jobs: liquidation risk, churn prediction and segmentation."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.defaults import AS_OF
from tidebook.functions.times import to_utc_datetime, utc_midnight
from tidebook.models import forecasts, segments
from tidebook.sources.layouts import Layout
from tidebook.sources.publications import Publication
from tidebook.sources.raw import read_raw

log = logging.getLogger(__name__)

QUALITY_REPORT = Layout(
    "forecast_quality",
    "cutoff timestamp, accounts bigint, true_rate double, mean_probability double, auc double",
    format="json",
)


def liquidation_risk_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime | None = None,
    as_of: datetime = AS_OF,
    training_periods: int = forecasts.TRAINING_PERIODS,
) -> DataFrame:
    """Predict which recently active traders will be liquidated in the two weeks from the cutoff.

    Defaults to the latest cutoff with complete labels. Evaluation metrics on those labels are written to `output`.
    """
    cutoff = cutoff or utc_midnight(as_of, forecasts.HORIZON_DAYS)
    fills = read_raw(spark, data_dir, "perp_fills")
    liquidations = read_raw(spark, data_dir, "liquidation_events")
    return _run_forecast(
        forecasts.build_liquidation_examples(
            fills, liquidations, cutoff, training_periods
        ),
        output,
        cutoff,
    )


def referee_churn_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime | None = None,
    as_of: datetime = AS_OF,
    training_periods: int = forecasts.TRAINING_PERIODS,
) -> DataFrame:
    """Predict which referred traders will not trade in the two weeks from the cutoff.

    Defaults to the latest cutoff with complete labels. Evaluation metrics on those labels are written to `output`.
    """
    cutoff = cutoff or utc_midnight(as_of, forecasts.HORIZON_DAYS)
    fills = read_raw(spark, data_dir, "perp_fills")
    referral_events = read_raw(spark, data_dir, "referral_events")
    examples = forecasts.build_churn_examples(
        fills, referral_events, cutoff, training_periods
    )
    return _run_forecast(examples, output, cutoff).withColumnRenamed(
        "account", "referee"
    )


def _run_forecast(
    examples: DataFrame, output: str | None, cutoff: datetime
) -> DataFrame:
    predictions = forecasts.forecast(examples)
    metrics = forecasts.forecast_quality(predictions).withColumn(
        "cutoff", F.lit(to_utc_datetime(cutoff))
    )
    report = Publication(examples.sparkSession, output, QUALITY_REPORT).replace(metrics)
    log.info("Forecast quality: %s", report.first().asDict())
    return predictions.drop("label")


def trader_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign traders to five behavioural segments, from occasional users to market makers."""
    return segments.assign_trader_segments(
        segments.build_trader_profiles(read_raw(spark, data_dir, "perp_fills"))
    )
