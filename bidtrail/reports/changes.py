"""Reports on changes between runs, which the store's upserts don't preserve."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.operators.keyed import last_per_key, salted_join
from bidtrail.operators.sequences import (
    bands,
    lead_struct,
    lag_struct,
    with_chunked_windows,
    build_scd2_versions,
)

TRACKED_SALE_FIELDS = ["title", "date", "state", "auctioneer", "is_live"]


def sale_history(sale_sightings: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each sale: one row per version, with its validity period."""
    listings = last_per_key(sale_sightings, ["run_id", "auction_id"], "page_pos")
    listings = listings.select("auction_id", "run_id", "seen_at", *TRACKED_SALE_FIELDS)
    chunk = bands(sale_sightings, "run_id")
    history = build_scd2_versions(
        listings, ["auction_id"], "run_id", chunk, TRACKED_SALE_FIELDS, "seen_at"
    )
    return history.select(
        "auction_id",
        "version",
        *TRACKED_SALE_FIELDS,
        F.col("length").alias("runs"),
        F.col("run_id").alias("first_run_id"),
        "valid_from",
        "valid_to",
    )


def lot_list_changes(lot_sightings: DataFrame) -> DataFrame:
    """Find lots added to, removed from or returned to a sale between consecutive lot lists.

    Lists are never diffed directly. A change is detected wherever the lot's previous or next run
    differs from the previous or next run of the sale's lot list.
    """
    chunk = bands(lot_sightings, "run_id")

    def with_adjacent_runs(keys: list[str], lag_col: str, lead_col: str) -> DataFrame:
        runs = lot_sightings.select(*keys, "run_id").distinct()
        window_steps = {lag_col: lag_struct("run_id"), lead_col: lead_struct("run_id")}
        windowed = with_chunked_windows(runs, keys, ["run_id"], chunk, **window_steps)
        return windowed.withColumns(
            {name: F.col(f"{name}.run_id") for name in window_steps}
        )

    list_runs = with_adjacent_runs(["auction_id"], "list_before", "list_after")
    lot_runs = with_adjacent_runs(["lot_id", "auction_id"], "seen_before", "seen_after")

    addition_type = F.when(F.col("seen_before").isNull(), "added").when(
        F.col("seen_before") != F.col("list_before"), "returned"
    )
    removal_type = F.when(
        ~F.col("seen_after").eqNullSafe(F.col("list_after")), "removed"
    )
    events = F.stack(
        F.lit(2),
        "run_id",
        "list_before",
        addition_type,
        "list_after",
        "run_id",
        removal_type,
    )
    return (
        salted_join(lot_runs, list_runs, ["run_id", "auction_id"], ["lot_id"], salts=2)
        .select(
            "auction_id", "lot_id", events.alias("run_id", "previous_run_id", "change")
        )
        .dropna(subset=["previous_run_id", "change"])
        .select("auction_id", "run_id", "lot_id", "previous_run_id", "change")
    )
