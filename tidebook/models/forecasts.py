"""Forecast liquidation and churn of recently active traders over the two weeks following a cutoff.

Examples are built at the cutoff and at earlier forecast *origins*, whose labels were already known at the cutoff.
A logistic regression is trained on the earlier origins only, so data from the cutoff onward cannot leak into a forecast.
"""

from datetime import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.decimals import coalesce_zero, safe_divide, total
from tidebook.functions.times import SECONDS_PER_DAY, to_utc_datetime
from tidebook.operators.trades import legs
from tidebook.plans.staging import materialize

# The lookback window within which a trader counts as active, and the forecast horizon.
ACTIVITY_WINDOW_DAYS = 28
HORIZON_DAYS = 14

# Number of horizon-length periods before the cutoff used for training, each with its own origin.
TRAINING_PERIODS = 2

L2_REG_PARAM = 0.01

FEATURE_COLUMNS = (
    "log_legs",
    "log_last_week_legs",
    "log_older_legs",
    "log_leg_size",
    "maker_share",
    "imbalance",
    "active_weeks",
    "idle_weeks",
    "log_recent_events",
    "log_past_events",
)


def build_liquidation_examples(
    fills: DataFrame,
    liquidations: DataFrame,
    cutoff: datetime,
    periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Return the active traders at each origin, labelled by whether they were liquidated within the horizon."""
    events = liquidations.select(F.col("liquidatee").alias("account"), "ts")
    return _build_examples(fills, events, cutoff, periods).withColumn(
        "label", (F.col("later_events") > 0).cast("double")
    )


def build_churn_examples(
    fills: DataFrame,
    referral_events: DataFrame,
    cutoff: datetime,
    periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Return the active traders referred before each origin, labelled by whether they had no trades in the horizon."""
    events = referral_events.select(F.col("referee").alias("account"), "ts")
    referred = _build_examples(fills, events, cutoff, periods).filter(
        F.col("log_past_events") > 0
    )
    return referred.withColumn("label", (F.col("later_legs") == 0).cast("double"))


def forecast(examples: DataFrame) -> DataFrame:
    """Return the predicted `probability` and observed `label` for each account active at the cutoff."""
    examples = materialize(examples)
    training_df = examples.filter(F.col("origin") < 0)
    scoring_df = examples.filter(F.col("origin") == 0)
    num_rows, num_positives = training_df.agg(F.count("*"), total("label")).first()
    if num_positives in (0, num_rows):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate for every account.
        return scoring_df.select(
            "account",
            F.lit((num_positives + 1) / (num_rows + 2)).alias("probability"),
            "label",
        )
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    regression = GeneralizedLinearRegression(
        family="binomial", regParam=L2_REG_PARAM, predictionCol="probability"
    )
    model = regression.fit(assembler.transform(training_df))
    return model.transform(assembler.transform(scoring_df)).select(
        "account", "probability", "label"
    )


def forecast_quality(forecasts: DataFrame) -> DataFrame:
    """Return one row with the account count, observed and predicted positive rates, and ROC AUC (null if undefined)."""
    auc = None
    if forecasts.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
            forecasts
        )
    return forecasts.agg(
        F.count("*").alias("accounts"),
        F.avg("label").alias("true_rate"),
        F.avg("probability").alias("mean_probability"),
        F.lit(auc).cast("double").alias("auc"),
    )


def _aggregate_daily_activity(
    fills: DataFrame, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Aggregate legs, maker legs, volume, net buy volume and events by account and day relative to the cutoff."""
    micros_since_cutoff = F.unix_micros("ts") - F.unix_micros(
        F.lit(to_utc_datetime(cutoff))
    )
    day = F.floor(micros_since_cutoff / (SECONDS_PER_DAY * 10**6)).alias("day")
    volume = F.abs(F.col("price").cast("double") * F.col("quantity").cast("double"))
    is_buy = F.col("is_maker") == (F.col("taker_side") == "sell")
    trade_activity = legs(fills).select(
        "account",
        day,
        F.lit(1).alias("legs"),
        F.col("is_maker").cast("int").alias("maker_legs"),
        volume.alias("volume"),
        F.when(is_buy, volume).when(~is_buy, -volume).alias("bought"),
    )
    activity = trade_activity.unionByName(
        events.select("account", day, F.lit(1).alias("events")),
        allowMissingColumns=True,
    )
    return (
        activity.filter(F.col("account").isNotNull() & (F.col("day") < HORIZON_DAYS))
        .groupBy("account", "day")
        .agg(
            *(
                total(column).alias(column)
                for column in ("legs", "maker_legs", "volume", "bought", "events")
            )
        )
    )


def _build_examples(
    fills: DataFrame, events: DataFrame, cutoff: datetime, periods: int
) -> DataFrame:
    """Compute `FEATURE_COLUMNS` and the horizon's leg and event counts for each origin and account active before it."""
    day_offset = F.col("day") - F.col("origin")
    is_past = day_offset < 0
    in_horizon = day_offset.between(0, HORIZON_DAYS - 1)
    is_recent = day_offset.between(-ACTIVITY_WINDOW_DAYS, -1)
    in_last_week = day_offset.between(-7, -1)
    is_active_day = is_recent & (F.col("legs") > 0)

    def sum_if(condition: Column, column: str) -> Column:
        return total(F.when(condition, F.col(column)))

    recent_legs = sum_if(is_recent, "legs")
    recent_volume = sum_if(is_recent, "volume")
    return (
        _aggregate_daily_activity(fills, events, cutoff)
        .withColumn(
            "origin",
            F.explode(F.lit([-lag * HORIZON_DAYS for lag in range(periods + 1)])),
        )
        .groupBy("account", "origin")
        .agg(
            F.log1p(recent_legs).alias("log_legs"),
            F.log1p(sum_if(in_last_week, "legs")).alias("log_last_week_legs"),
            F.log1p(sum_if(is_past & ~is_recent, "legs")).alias("log_older_legs"),
            F.log1p(safe_divide(recent_volume, recent_legs)).alias("log_leg_size"),
            safe_divide(sum_if(is_recent, "maker_legs"), recent_legs).alias(
                "maker_share"
            ),
            coalesce_zero(
                safe_divide(F.abs(sum_if(is_recent, "bought")), recent_volume)
            ).alias("imbalance"),
            (F.count_if(is_active_day) / 7).alias("active_weeks"),
            (-F.max(F.when(is_active_day, day_offset)) / 7).alias("idle_weeks"),
            F.log1p(sum_if(is_recent, "events")).alias("log_recent_events"),
            F.log1p(sum_if(is_past, "events")).alias("log_past_events"),
            sum_if(in_horizon, "legs").alias("later_legs"),
            sum_if(in_horizon, "events").alias("later_events"),
        )
        .filter(F.col("log_legs") > 0)
    )
