"""Crawler health and data quality reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidtrail.functions.listings import null_if_empty_array
from bidtrail.functions.times import MINUTE, micros_between, period_index, add_seconds
from bidtrail.operators.pages import fetch_failure_reason, has_detail
from bidtrail.operators.sequences import (
    bands,
    lead_struct,
    max_before,
    position,
    lag_struct,
    with_chunked_windows,
    sum_before,
)
from bidtrail.schemas import DETAIL_KEY, LOT_DETAIL, LOT_LIST, SALE_LIST

# Optional fields per page kind. A drop in any field's fill rate suggests a page layout change.
MONITORED_FIELDS = {
    SALE_LIST: ["title", "date", "state", "auctioneer", "auction_type", "image_url"],
    LOT_LIST: ["lot_number", "title", "current_bid", "seconds_remaining", "image_url"],
    LOT_DETAIL: ["description", "location", "lot_images"],
}


def late_pages(pages: DataFrame) -> DataFrame:
    """Return fetches that landed after a newer run of the same crawler had started landing."""
    id_cols = ["fetch_id", "crawler_id", "run_id", "page_kind"]
    # Break landed_at ties by run_id, so rows that land together can't mark each other as late.
    arrivals = with_chunked_windows(
        pages.select(*id_cols, "fetched_at", "landed_at").distinct(),
        ["crawler_id"],
        ["landed_at", "run_id", "fetch_id"],
        period_index(F.col("landed_at"), MINUTE),
        newest_run_id=max_before(F.col("run_id")),
    )
    delay = micros_between(F.col("fetched_at"), F.col("landed_at"))
    late_arrivals = arrivals.filter(F.col("newest_run_id") > F.col("run_id"))
    return late_arrivals.select(*id_cols, "newest_run_id", delay.alias("delay_micros"))


def field_fill(parsed_pages: DataFrame) -> DataFrame:
    """Compute the daily fill rate of each monitored field across the extracted rows."""
    images = null_if_empty_array(F.col("lot_images")).alias("lot_images")
    rows_by_kind = {
        SALE_LIST: F.col("sales"),
        LOT_LIST: F.col("lots"),
        LOT_DETAIL: F.array(F.struct("description", "location", images)),
    }

    def count_non_null(kind: str, name: str) -> Column:
        count = F.size(F.array_compact(rows_by_kind[kind][name]))
        return F.struct(F.lit(name).alias("field"), count.alias("filled"))

    field_counts = F.coalesce(
        *(
            F.when(
                F.col("page_kind") == kind,
                F.array(*(count_non_null(kind, name) for name in names)),
            )
            for kind, names in MONITORED_FIELDS.items()
        )
    )
    day = F.col("fetched_at").cast("date").alias("day")
    daily_rates = (
        parsed_pages.filter(F.col("row_count") > 0)
        .select(day, "page_kind", "row_count", F.inline(field_counts))
        .groupBy("day", "page_kind", "field")
        .agg(F.sum("row_count").alias("row_count"), F.sum("filled").alias("filled"))
        .withColumn("fill_rate", F.col("filled") / F.col("row_count"))
    )
    field_window = Window.partitionBy("page_kind", "field").orderBy("day")
    return daily_rates.withColumn(
        "previous_rate", F.lag("fill_rate").over(field_window)
    )


def cycle_timing(pages: DataFrame, interval_seconds: int = 60) -> DataFrame:
    """Return each run's start and end time, and its start delay relative to when it was due."""
    runs = pages.groupBy("crawler_id", "run_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count_distinct("fetch_id").alias("fetches"),
    )
    previous_run = lag_struct("started_at", "ended_at")
    with_previous = with_chunked_windows(
        runs, ["crawler_id"], ["run_id"], bands(pages, "run_id"), before=previous_run
    )
    scheduled_at = add_seconds(F.col("before.started_at"), interval_seconds)
    due_at = F.greatest(scheduled_at, "before.ended_at")
    delay = micros_between(due_at, F.col("started_at"))
    return with_previous.select(
        *runs.columns, due_at.alias("due_at"), delay.alias("delay_micros")
    )


def outages(pages: DataFrame, min_failures: int = 3) -> DataFrame:
    """Return each crawler's streaks of consecutive failures, with the time of the next success."""
    is_failed = fetch_failure_reason().isNotNull().alias("failed")
    # Gaps and islands: failures with the same number of preceding successes form one streak.
    fetches = with_chunked_windows(
        pages.select(
            "fetch_id", "crawler_id", "auction_id", "fetched_at", is_failed
        ).distinct(),
        ["crawler_id"],
        ["fetched_at", "fetch_id"],
        period_index(F.col("fetched_at"), MINUTE),
        series=sum_before(~F.col("failed")),
        after=lead_struct("fetched_at"),
    )
    sort_key = F.struct("fetched_at", "fetch_id")
    failure_streaks = (
        fetches.filter("failed")
        .groupBy("crawler_id", "series")
        .agg(
            F.min_by("fetch_id", sort_key).alias("first_fetch_id"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("failures"),
            F.count_distinct("auction_id").alias("sales_hit"),
            F.max_by("after.fetched_at", sort_key).alias("recovered_at"),
        )
    )
    return failure_streaks.filter(F.col("failures") >= min_failures).select(
        "first_fetch_id", *failure_streaks.drop("first_fetch_id", "series").columns
    )


def detail_retries(detail_sightings: DataFrame) -> DataFrame:
    """Per sale, report failed and redundant detail fetches, and mean attempts to complete a lot."""
    is_complete = F.col("description").isNotNull() & (F.size("lot_images") > 0)
    outcomes = detail_sightings.select(
        *DETAIL_KEY, (~has_detail()).alias("failed"), is_complete.alias("complete")
    )
    attempts = with_chunked_windows(
        outcomes.distinct(),
        ["lot_id", "auction_id"],
        ["run_id"],
        bands(detail_sightings, "run_id"),
        earlier=position(),
        earlier_complete=sum_before(F.col("complete")),
    )
    is_first_attempt = F.col("earlier") == 0
    is_first_completion = F.col("complete") & (F.col("earlier_complete") == 0)
    return attempts.groupBy("auction_id").agg(
        F.count_if(is_first_attempt).alias("lot_count"),
        F.count("*").alias("attempts"),
        F.count_if("failed").alias("failures"),
        (F.count_if(is_first_attempt) - F.count_if(is_first_completion)).alias(
            "never_complete"
        ),
        F.count_if(F.col("earlier_complete") > 0).alias("needless"),
        F.avg(F.when(is_first_completion, F.col("earlier") + 1)).alias("mean_attempts"),
    )
