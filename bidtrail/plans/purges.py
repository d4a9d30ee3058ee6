"""Tombstones for purged sales, which stop late-arriving or replayed input from restoring them.

A purge covers every run known to the store at the time. Data for the sale from those runs is
excluded from then on, regardless of when it arrives. Later runs are processed normally, so a sale
that the site still lists reappears with new lots and without its earlier prices.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.schemas import LONG, STRING, columns
from bidtrail.sources.layout import Layout
from bidtrail.sources.store import Store

PURGES = Layout(
    "purged_sales", columns(auction_id=STRING, last_run_id=LONG), ["auction_id"]
)
_MIN_RUN_ID = -(2**63)


def record_purge(store: Store, sale_ids: DataFrame, last_run_id: int | None) -> None:
    """Record the sales as purged through ``last_run_id``, never lowering an existing cutoff."""
    tombstones = sale_ids.select(
        "auction_id", F.lit(last_run_id).cast("long").alias("last_run_id")
    )
    max_run_id = F.max("last_run_id").alias("last_run_id")
    store.table(PURGES).merge(
        tombstones, lambda df: df.groupBy("auction_id").agg(max_run_id)
    )


def with_purged_through(store: Store, df: DataFrame) -> DataFrame:
    """Add ``purged_through``, the sale's last purged run, so that a stream can evict its state."""
    default_run_id = F.lit(_MIN_RUN_ID)
    if not store.has(PURGES):
        return df.withColumn("purged_through", default_run_id)
    joined = df.join(store.table(PURGES).read(), "auction_id", "left")
    return joined.select(
        *df.columns, F.coalesce("last_run_id", default_run_id).alias("purged_through")
    )


def exclude_purged(
    store: Store, df: DataFrame, sale_id_col: Column | None = None
) -> DataFrame:
    """Drop rows covered by a purge, matching on run and ``sale_id_col`` (default: auction_id)."""
    if not store.has(PURGES):
        return df
    purges = store.table(PURGES).read().toDF("purged_id", "purged_through")
    matches_sale = F.col("purged_id") == (
        F.col("auction_id") if sale_id_col is None else sale_id_col
    )
    return df.join(
        purges, matches_sale & F.expr("run_id <= purged_through"), "left_anti"
    )
