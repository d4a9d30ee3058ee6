"""Predict a lot's price and its risk of receiving no bids from its listing.

Both models train on lots stored before a cutoff and score lots stored at or after it. Features are
title tokens and a few sale attributes. Prices of the scored lots never leak into the models.
"""

import json
from collections.abc import Callable
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.text import words
from bidtrail.functions.times import timestamp_literal
from bidtrail.operators.prices import with_latest_bid
from bidtrail.schemas import LOT_ID_COLUMNS, LOT_KEY
from bidtrail.sources.workspace import checkpoint

# Tokens are hashed, so the model's size doesn't grow with the vocabulary.
NUM_FEATURES = 2**15
# Train until the relative loss improvement falls below the tolerance, with no iteration limit.
TOLERANCE, UNLIMITED = 1e-6, 2**31 - 1
# L2 penalties on the summed loss. They shrink the weights of rare tokens and matter less as data grows.
PRICE_PENALTY, RISK_PENALTY = 1.0, 8.0


def predict_prices(
    sales: DataFrame, lots: DataFrame, prices: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute ``predicted_bid`` for lots at or after the cutoff by ridge regression on the log bid."""
    priced = with_latest_bid(_build_listing_examples(sales, lots, cutoff), prices)
    examples = priced.withColumn("label", F.log("latest_bid"))
    scored = _fit_and_score(examples, LinearRegression(solver="l-bfgs"), PRICE_PENALTY)
    return scored.select(
        *LOT_ID_COLUMNS, "latest_bid", F.exp("score").alias("predicted_bid")
    )


def predict_no_bid_risk(
    sales: DataFrame, lots: DataFrame, prices: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the ``risk`` of no bids for lots at or after the cutoff by logistic regression."""
    lots_with_bids = (
        prices.dropna(subset="bid")
        .select(*LOT_KEY)
        .distinct()
        .withColumn("label", F.lit(0.0))
    )
    examples = (
        _build_listing_examples(sales, lots, cutoff)
        .join(lots_with_bids, LOT_KEY, "left")
        .fillna(1.0, "label")
    )
    scored = _fit_and_score(examples, LogisticRegression(), RISK_PENALTY, _logistic)
    return scored.select(
        *LOT_ID_COLUMNS,
        (F.col("label") == 1).alias("no_bid"),
        F.col("score").alias("risk"),
    )


def _logistic(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def _build_listing_examples(
    sales: DataFrame, lots: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build the distinct feature ``tokens`` and ``is_training`` flag for each lot with a timestamp."""
    attributes = {
        "seller": F.col("auctioneer"),
        "state": F.col("state"),
        "type": F.col("auction_type"),
        "cover": F.col("image_url").isNotNull().cast("string"),
    }
    attribute_tokens = F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in attributes.items())
    )
    return (
        lots.filter(F.col("scraped_at").isNotNull())
        .join(sales.select("auction_id", "state", "auction_type"), "auction_id", "left")
        .select(
            *LOT_KEY,
            F.array_union(words(F.lower("title")), attribute_tokens).alias("tokens"),
            (F.col("scraped_at") < timestamp_literal(cutoff)).alias("is_training"),
        )
    )


def _fit_and_score(
    examples: DataFrame,
    estimator: LinearRegression | LogisticRegression,
    penalty: float,
    inverse_link: Callable[[Column], Column] = lambda margin: margin,
) -> DataFrame:
    """Fit on the training rows and add a ``score`` to the rest, clipped to the training label range."""
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    hashed = hasher.transform(checkpoint(examples))
    training = hashed.filter(F.col("is_training") & F.col("label").isNotNull())
    holdout = hashed.filter(~F.col("is_training"))

    count, min_label, max_label = training.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return holdout.withColumn(
            "score", inverse_link(F.lit(0.0)) if count == 0 else F.lit(min_label)
        )
    estimator.setParams(regParam=penalty / count, standardization=False)
    model = estimator.setTol(TOLERANCE).setMaxIter(UNLIMITED).fit(training)

    # Send only the weights to the executors. A fitted logistic model references the session through
    # its training summary, and Spark 4.1 can't serialise the session once a write has been observed.
    weights = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    active_indices = F.unwrap_udt("features")["indices"]
    margin = F.aggregate(
        active_indices, F.lit(model.intercept), lambda acc, idx: acc + weights[idx]
    )
    return holdout.withColumn(
        "score",
        F.least(F.greatest(inverse_link(margin), F.lit(min_label)), F.lit(max_label)),
    )
