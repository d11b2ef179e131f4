"""Behavioural segmentation of traders, using k-means on leg count, volume, maker share and active days."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.decimals import total
from tidebook.functions.times import to_utc_date
from tidebook.operators.trades import legs
from tidebook.plans.staging import materialize

NUM_SEGMENTS = 5

# Maximum number of k-means attempts. A fit that leaves a cluster empty is retried with different initial centroids.
NUM_RESTARTS = 8


def build_trader_profiles(fills: DataFrame) -> DataFrame:
    """Aggregate each account's leg count, absolute volume, share of maker legs and number of active days."""
    return (
        legs(fills)
        .filter(F.col("account").isNotNull())
        .groupBy("account")
        .agg(
            F.count("*").alias("legs"),
            total(F.abs("volume")).cast("double").alias("volume"),
            (F.count_if("is_maker") / F.count("*")).alias("maker_share"),
            F.count_distinct(to_utc_date("ts")).alias("active_days"),
        )
    )


def assign_trader_segments(
    profiles: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add a `segment` column, numbered from 0 for the cluster of traders with the fewest legs."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features_df = _standardise_features(profiles)
    model = _fit_kmeans(features_df, num_segments)
    centroids = model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)), key=lambda cluster: tuple(centroids[cluster])
    )
    segment = F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )


def _standardise_features(profiles: DataFrame) -> DataFrame:
    """Add a `features` vector scaled to zero mean and unit variance across accounts. Constant features are set to 0."""
    raw_features = [
        F.log("legs"),
        F.log1p("volume"),
        F.col("maker_share"),
        F.col("active_days"),
    ]
    stats = profiles.agg(
        *(
            F.struct(F.avg(c), F.stddev_pop(c), F.min(c) < F.max(c))
            for c in raw_features
        )
    ).first()

    def standardise(
        feature: Column, mean: float, stddev: float, has_variance: bool
    ) -> Column:
        return (feature - mean) / stddev if has_variance else F.lit(0.0)

    scaled_features = {
        f"x{i}": standardise(feature, *stats[i])
        for i, feature in enumerate(raw_features)
    }
    assembler = VectorAssembler(inputCols=list(scaled_features), outputCol="features")
    return assembler.transform(profiles.withColumns(scaled_features))


def _fit_kmeans(features_df: DataFrame, num_segments: int) -> KMeansModel:
    for attempt in range(NUM_RESTARTS):
        model = KMeans(
            k=num_segments, seed=attempt, initSteps=2 + attempt, maxIter=100, tol=5e-3
        ).fit(features_df)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == num_segments
            or num_nonempty == features_df.select("features").distinct().count()
        ):
            break
    return model
