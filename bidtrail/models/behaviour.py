"""Bid timing clustering and anomaly detection."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.operators.keyed import salted_join
from bidtrail.operators.prices import get_price_points, apply_window_steps
from bidtrail.operators.sequences import lead_struct, lag_struct
from bidtrail.schemas import LOT_ID_COLUMNS, LOT_KEY
from bidtrail.session import run_concurrently
from bidtrail.sources.workspace import checkpoint

SHARE_COLUMNS = ["share_1", "share_2", "share_3", "share_4"]

# A bid that rises or falls by at least this factor likely has an extra or missing digit.
TYPO_FACTOR = 6.0
# A raise must multiply the bid by more than this to be outsized, even in a low-variance market.
OUTSIZED_FACTOR = 2.0
# Score contribution of one occurrence of each signal. Repeats are scaled logarithmically.
SIGNAL_WEIGHTS = {
    "mistyped_amount": 3.0,
    "pushed_and_withdrawn": 2.0,
    "outsized_raise": 1.0,
    "withdrawn": 0.5,
}


def compute_timing_shares(prices: DataFrame, min_timestamps: int = 5) -> DataFrame:
    """Compute the share of each lot's distinct price timestamps in each quarter of its time span.

    Lots with fewer than ``min_timestamps`` timestamps are excluded.
    """
    timestamps = prices.select(*LOT_KEY, "scraped_at").distinct()
    spans = timestamps.groupBy(*LOT_KEY).agg(
        F.min("scraped_at").alias("first"),
        F.max("scraped_at").alias("last"),
        F.count("*").alias("n"),
    )
    elapsed = F.col("scraped_at") - F.col("first")
    span = F.col("last") - F.col("first")
    quarter = sum(
        (elapsed * 4 >= span * boundary).cast("int") for boundary in (1, 2, 3)
    )
    return (
        salted_join(
            timestamps,
            spans.filter(F.col("n") >= min_timestamps),
            LOT_KEY,
            ["scraped_at"],
            salts=4,
        )
        .groupBy(*LOT_ID_COLUMNS)
        .agg(
            *(
                F.avg((quarter == q).cast("int")).alias(name)
                for q, name in enumerate(SHARE_COLUMNS)
            )
        )
    )


def timing_clusters(
    prices: DataFrame, clusters: int = 4, restarts: int = 3
) -> DataFrame:
    """Cluster lots by timing shares with k-means, e.g. into early, steady or last-minute bidding."""
    shares = checkpoint(compute_timing_shares(prices))
    features = array_to_vector(F.array(*SHARE_COLUMNS)).alias("features")
    # Shares are ratios of small integers, so many lots collapse into a few weighted feature vectors.
    patterns = checkpoint(
        shares.groupBy(*SHARE_COLUMNS).count().select(features, "count")
    )
    if patterns.count() < 2:
        return shares.withColumn("cluster", F.lit(0))
    # With very few distinct vectors, each initialisation step only guarantees one new centroid.
    params = {"k": clusters, "initSteps": clusters - 1, "weightCol": "count"}
    estimators = [KMeans(seed=seed, **params) for seed in range(restarts)]
    models = run_concurrently(
        prices.sparkSession, *(partial(kmeans.fit, patterns) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    predictions = best_model.transform(shares.select("*", features))
    return predictions.select(*shares.columns, F.col("prediction").alias("cluster"))


def suspicion_scores(lots: DataFrame, prices: DataFrame) -> DataFrame:
    """Score each lot with price rows for anomalous bidding and report the contributing signals.

    A score of 0 means no signal was detected. An outsized raise is an outlier among all raises in
    the market: more than three interquartile ranges above the upper quartile.
    """
    bid = F.col("bid")
    prev_bid = F.col("before.bid")
    next_bid = F.col("after.bid")
    points = apply_window_steps(
        get_price_points(prices), before=lag_struct("bid"), after=lead_struct("bid")
    )
    falls_next = (
        F.col("after").isNotNull()
        & bid.isNotNull()
        & (next_bid.isNull() | (next_bid < bid))
    )
    bid_changes = checkpoint(
        points.select(
            *LOT_KEY,
            bid,
            _log_ratio(bid, prev_bid).alias("rise"),
            _log_ratio(bid, next_bid).alias("fall"),
            falls_next.alias("falls_next"),
        )
    )

    rise = F.col("rise")
    typo_threshold = math.log(TYPO_FACTOR)
    quartiles = F.percentile_approx(rise, [0.25, 0.75])
    upper_fence = (
        bid_changes.filter(rise > 0)
        .agg(quartiles[1] + 3 * (quartiles[1] - quartiles[0]))
        .scalar()
    )
    signal = (
        F.when(F.greatest(rise, "fall") >= typo_threshold, "mistyped_amount")
        .when((rise > 0) & (F.col("fall") > 0), "pushed_and_withdrawn")
        .when(F.col("falls_next"), "withdrawn")
        .when(
            (rise > upper_fence) & (rise > math.log(OUTSIZED_FACTOR)), "outsized_raise"
        )
    )
    signal_counts = (
        bid_changes.withColumn("sign", signal)
        .groupBy(*LOT_KEY)
        .agg(
            F.count("*").alias("points"),
            F.max(bid).alias("peak_bid"),
            *(F.count_if(F.col("sign") == name).alias(name) for name in SIGNAL_WEIGHTS),
        )
    )
    score = sum(
        weight * F.log2(F.col(name) + 1) for name, weight in SIGNAL_WEIGHTS.items()
    )
    reason = F.coalesce(*(F.when(F.col(name) > 0, name) for name in SIGNAL_WEIGHTS))
    return signal_counts.join(
        lots.select(*LOT_KEY, "title", "url"), LOT_KEY, "left"
    ).select(
        *LOT_ID_COLUMNS,
        *["title", "url", "points", "peak_bid"],
        *SIGNAL_WEIGHTS,
        score.alias("score"),
        reason.alias("main_reason"),
    )


def _log_ratio(bid: Column, other_bid: Column) -> Column:
    """Return log(bid / other_bid), or null unless both bids are positive."""
    return F.log(bid) - F.log(other_bid)
