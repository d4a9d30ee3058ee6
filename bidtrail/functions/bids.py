"""Bid comparison expressions. A null bid is a valid observation: the page showed no bid."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts that differ by at most 2^-52 are treated as equal.
BID_TOLERANCE = sys.float_info.epsilon


def bid_changed(bid: Column, previous: Column) -> Column:
    """Return whether exactly one bid is null, or the bids differ by more than the tolerance."""
    # Spark orders NaN above every number, so a NaN difference must be treated as zero.
    abs_diff = F.nanvl(F.abs(bid - previous), F.lit(0.0))
    return F.coalesce(abs_diff > BID_TOLERANCE, bid.isNull() != previous.isNull())


def classify_bid_change(bid: Column, previous: Column) -> Column:
    """Classify a bid change as 'opened', 'vanished', 'rose' or 'fell'."""
    return (
        F.when(previous.isNull(), "opened")
        .when(bid.isNull(), "vanished")
        .when(bid > previous, "rose")
        .otherwise("fell")
    )
