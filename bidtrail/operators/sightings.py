"""Normalize pre-parsed crawler records to match the rows extracted from parsed pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.functions.times import add_seconds, whole_seconds
from bidtrail.operators.keyed import last_per_key
from bidtrail.operators.pages import has_detail
from bidtrail.schemas import DETAIL_KEY, LOT_KEY

LATE_AFTER_SECONDS = 600


def has_seller() -> Column:
    """Return whether a record has the seller its key requires. Whitespace-only values pass."""
    return F.col("auctioneer").isNotNull() & (F.col("auctioneer") != "")


def landed_late(event_time_col: str = "seen_at") -> Column:
    return F.col("landed_at") > add_seconds(F.col(event_time_col), LATE_AFTER_SECONDS)


def with_scraped_at(sightings: DataFrame) -> DataFrame:
    """Add ``scraped_at`` from the crawler's event time, so replays produce the same rows."""
    return sightings.withColumn("scraped_at", whole_seconds(F.col("seen_at")))


def filter_valid_links(lot_sightings: DataFrame) -> DataFrame:
    """Keep the lot records that have a complete key and add ``scraped_at``."""
    return with_scraped_at(lot_sightings.filter(has_seller()))


def deduplicate_links_per_run(lot_sightings: DataFrame) -> DataFrame:
    """Deduplicate valid records by lot and run, keeping the last link on the page."""
    return last_per_key(
        filter_valid_links(lot_sightings), [*LOT_KEY, "run_id"], "page_pos"
    )


def get_successful_details(detail_sightings: DataFrame) -> DataFrame:
    """Return one row per detail fetch that has a description, a location or an image."""
    content_columns = ["description", "location", "lot_images"]
    return (
        detail_sightings.filter(has_detail())
        .select(*DETAIL_KEY, *content_columns)
        .distinct()
    )
