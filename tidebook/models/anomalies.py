"""Detect minutes in which an order book's liquidity is abnormally low relative to its own history.

Each metric's baseline is its median and its dispersion is estimated from the interquartile range, so both are robust
to the anomalies being detected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.decimals import coalesce_zero, safe_percent
from tidebook.operators.books import BOOK_KEY
from tidebook.plans.joins import lookup_join
from tidebook.plans.staging import materialize

# Robust z-score above which a minute is anomalous (Iglewicz and Hoaglin, 1993).
ANOMALY_THRESHOLD = 3.5

# Lower bound on the log-scale deviation, so that a very stable book is not flagged for a small change.
MIN_DEVIATION = 0.2

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def detect_liquidity_anomalies(
    top_of_book: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Score each `quotes.top_of_book` sample against its book's baseline. Anomalies have a non-null `reason`.

    `depth` is the notional on the thinner side and `spread_pct` is the bid-ask spread as a percentage of the mid.
    `score` is the larger of their log-scale robust z-scores. A book missing a side that it normally has is flagged
    as `one_sided` and has a null score. `samples` is the number of samples in the book's baseline.
    """
    samples = materialize(
        top_of_book.select(
            *BOOK_KEY,
            "minute",
            F.least(coalesce_zero("bids"), coalesce_zero("asks")).alias("depth"),
            safe_percent(F.col("best_ask") - F.col("best_bid"), F.col("mid")).alias(
                "spread_pct"
            ),
        )
    )
    quartiles = [
        F.percentile_approx(c, [0.25, 0.5, 0.75]).alias(f"{c}_quartiles")
        for c in ("depth", "spread_pct")
    ]
    baselines = samples.groupBy(*BOOK_KEY).agg(
        F.count("*").alias("samples"), *quartiles
    )

    def robust_z_score(metric: str) -> Column:
        q1, median, q3 = (F.log(F.col(f"{metric}_quartiles")[i]) for i in range(3))
        return (F.log(metric) - median) / F.greatest(
            (q3 - q1) / NORMAL_IQR, F.lit(MIN_DEVIATION)
        )

    low_depth_score = -robust_z_score("depth")
    wide_spread_score = robust_z_score("spread_pct")
    median_depth = F.col("depth_quartiles")[1]
    reason = (
        F.when((F.col("depth") == 0) & (median_depth > 0), "one_sided")
        .when(
            (low_depth_score > threshold) & (wide_spread_score > threshold),
            "thin_and_wide",
        )
        .when(low_depth_score > threshold, "thin")
        .when(wide_spread_score > threshold, "wide")
    )
    return lookup_join(samples, baselines, BOOK_KEY, "inner").select(
        *BOOK_KEY,
        "minute",
        reason.alias("reason"),
        F.greatest(low_depth_score, wide_spread_score).alias("score"),
        "depth",
        median_depth.alias("usual_depth"),
        "spread_pct",
        F.col("spread_pct_quartiles")[1].alias("usual_spread_pct"),
        "samples",
    )
