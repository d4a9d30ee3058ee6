"""Approximate aggregations and models, validated against error bounds rather than exact values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bidtrail.models import behaviour, listing, price_index
from bidtrail.reports import estimates
from bidtrail.sources.folders import Dataset

TRAINING_CUTOFF = datetime(2025, 3, 10)


def approx_distinct_lots(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct lots crawled per seller, per day and overall."""
    return estimates.distinct_lots(Dataset(spark, folder).lot_sightings)


def approx_bid_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate bid quantiles by state and sale type."""
    dataset = Dataset(spark, folder)
    return estimates.bid_quantiles(dataset.prices, dataset.sales)


def approx_busiest_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which sales account for at least 1% of lot sightings (heavy hitters)."""
    return estimates.busiest_sales(Dataset(spark, folder).lot_sightings)


def weekly_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a weekly price index from comparable items."""
    dataset = Dataset(spark, folder)
    return price_index.weekly_price_index(dataset.lots, dataset.prices)


def lot_price_model(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict prices for recent lots using a model trained on lots before ``cutoff``."""
    return listing.predict_prices(*Dataset(spark, folder).stored, cutoff)


def no_bid_risk_model(
    spark: SparkSession, folder: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict no-bid risk for recent lots using a model trained on lots before ``cutoff``."""
    return listing.predict_no_bid_risk(*Dataset(spark, folder).stored, cutoff)


def bidding_pattern_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Assign lots to four clusters by the distribution of bids over their listing period."""
    return behaviour.timing_clusters(Dataset(spark, folder).prices)


def suspicious_bid_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score lots for signs of bid entry errors or shill bidding. Higher is more suspicious."""
    dataset = Dataset(spark, folder)
    return behaviour.suspicion_scores(dataset.lots, dataset.prices)
