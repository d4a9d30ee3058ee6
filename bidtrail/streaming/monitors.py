"""Streaming jobs that monitor the crawl: fetch health, missing details and sales no longer seen."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidtrail.functions.times import (
    HOUR,
    timestamp_to_ntz,
    period_index,
    add_seconds,
    timestamp_literal,
)
from bidtrail.operators.keyed import last_per_key
from bidtrail.operators.pages import fetch_failure_reason, has_detail
from bidtrail.operators.sightings import landed_late
from bidtrail.plans.purges import exclude_purged
from bidtrail.schemas import (
    DETAIL_KEY,
    BOOLEAN,
    INT,
    LINK_KEY,
    LONG,
    STRING,
    TIMESTAMP_NTZ,
    columns,
)
from bidtrail.session import cached
from bidtrail.sources.layout import Layout
from bidtrail.sources.store import Store
from bidtrail.streaming.runner import Schedule, start, with_event_time

FETCH_HEALTH = Layout(
    "fetch_health",
    columns(
        hour_start=TIMESTAMP_NTZ,
        page_kind=STRING,
        fetches=LONG,
        no_response=LONG,
        http_errors=LONG,
        html_bytes=LONG,
        landed_late=LONG,
    ),
    ["hour_start", "page_kind"],
)

DETAIL_MATCHES = Layout(
    "detail_matches",
    columns(
        run_id=LONG,
        auction_id=STRING,
        page_pos=INT,
        lot_id=STRING,
        status=STRING,
        location=STRING,
        image_count=INT,
        seen_at=TIMESTAMP_NTZ,
    ),
    LINK_KEY,
)

SILENT_SALES = Layout(
    "silent_sales",
    columns(auction_id=STRING, last_seen_at=TIMESTAMP_NTZ, resumed_at=TIMESTAMP_NTZ),
    ["auction_id", "last_seen_at"],
)
LAST_SEEN = Layout(
    "sales_last_seen",
    columns(
        auction_id=STRING, seen_at=TIMESTAMP_NTZ, is_live=BOOLEAN, reported=BOOLEAN
    ),
    ["auction_id"],
)


def start_fetch_health(
    store: Store, pages: DataFrame, schedule: Schedule, max_lateness: str | None = None
) -> StreamingQuery:
    """Maintain hourly counts of deduplicated fetches, failures and bytes in ``fetch_health``."""
    health_table = store.table(FETCH_HEALTH)
    fetches = with_event_time(pages, "fetched_at", max_lateness).select(
        "fetch_id",
        "event_time",
        "page_kind",
        fetch_failure_reason().alias("failure"),
        F.coalesce(F.octet_length("html"), F.lit(0)).alias("bytes"),
        landed_late("fetched_at").alias("late"),
    )
    hourly_metrics = (
        fetches.dropDuplicates(["fetch_id", "event_time"])
        .groupBy(F.window("event_time", "1 hour"), "page_kind")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(F.col("failure") == "no_response").alias("no_response"),
            F.count_if(F.col("failure") == "http_error").alias("http_errors"),
            F.sum("bytes").alias("html_bytes"),
            F.count_if("late").alias("landed_late"),
        )
        .withColumn("hour_start", timestamp_to_ntz(F.col("window.start")))
    )
    return start(
        hourly_metrics, lambda df, _: health_table.upsert(df), schedule, "update"
    )


def start_detail_matches(
    store: Store,
    lot_sightings: DataFrame,
    detail_sightings: DataFrame,
    schedule: Schedule,
    max_lateness: str | None = None,
    max_wait_seconds: int = 120,
) -> StreamingQuery:
    """Record in ``detail_matches`` whether each lot record got a detail within the wait limit.

    Each record is written immediately with status 'none' and replaced when its match arrives.
    Unlike a stream-stream outer join, this emits unmatched rows without waiting for the watermark.
    """
    matches_table = store.table(DETAIL_MATCHES)
    links = with_event_time(
        lot_sightings.select(*LINK_KEY, "lot_id", "seen_at"), "seen_at", max_lateness
    )
    details = with_event_time(
        detail_sightings, "seen_at", max_lateness, "detail_time"
    ).select(
        *(F.col(name).alias(f"detail_{name}") for name in DETAIL_KEY),
        "detail_time",
        F.when(has_detail(), "ok").otherwise("failed").alias("status"),
        "location",
        F.size("lot_images").alias("image_count"),
    )
    link_time = F.col("event_time")
    deadline = link_time + F.expr(f"INTERVAL {max_wait_seconds} SECONDS")
    key_conditions = [F.col(name) == F.col(f"detail_{name}") for name in DETAIL_KEY]
    matched_df = links.dropDuplicates().join(
        details.dropDuplicates(),
        [*key_conditions, F.col("detail_time").between(link_time, deadline)],
    )
    placeholder_df = links.withColumn("status", F.lit("none"))
    updates = matched_df.unionByName(placeholder_df, allowMissingColumns=True)

    def prefer_match(df: DataFrame) -> DataFrame:
        return last_per_key(df, LINK_KEY, "image_count")

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            matches_table.merge(exclude_purged(store, batch_df), prefer_match)

    return start(updates.select(*DETAIL_MATCHES.schema.names), apply_batch, schedule)


def start_silent_sales(
    store: Store,
    sale_sightings: DataFrame,
    schedule: Schedule,
    silence_seconds: int = 12 * HOUR,
) -> StreamingQuery:
    """Write an alert to ``silent_sales`` when a live sale stops appearing; record when it resumes.

    Gaps are measured against the latest event time, not the wall clock. Records must arrive in
    ``seen_at`` order; those older than a sale's last known record are ignored.
    """
    alerts_table = store.table(SILENT_SALES)
    state_table = store.table(LAST_SEEN)

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        max_seen_at = batch_df.agg(F.max("seen_at")).first()[0]
        if max_seen_at is None:
            return
        batch_time = timestamp_literal(max_seen_at)
        deadline = add_seconds(F.col("seen_at"), silence_seconds)
        spans = exclude_purged(store, batch_df).withColumn("since", F.col("seen_at"))
        new_periods = _aggregate_by_period(spans, silence_seconds)
        # Unlike ``deadline``, a plain comparison can be pushed down to skip recently seen sales.
        is_stale = F.col("seen_at") < timestamp_literal(
            max_seen_at - timedelta(seconds=silence_seconds)
        )
        stale_sales = state_table.read().filter(
            F.col("is_live") & ~F.col("reported") & is_stale
        )
        state_df = state_table.around(new_periods).unionByName(stale_sales)

        is_silent = F.col("is_live") & (deadline < F.coalesce("resumed_at", batch_time))
        flagged_df = _compute_period_gaps(
            state_df, new_periods, silence_seconds
        ).withColumn("reported", is_silent)
        with cached(flagged_df) as gaps:
            # Update the state table last, so retrying a failed batch produces the same alerts.
            alerts_table.upsert(
                gaps.filter("reported").withColumnRenamed("seen_at", "last_seen_at")
            )
            state_table.upsert(gaps.filter(F.col("resumed_at").isNull()))

    records = sale_sightings.select("run_id", "auction_id", "seen_at", "is_live")
    return start(records, apply_batch, schedule)


def _aggregate_by_period(spans: DataFrame, silence_seconds: int) -> DataFrame:
    """Return the earliest ``since`` and the latest ``seen_at`` and ``is_live`` per sale and period.

    Periods are as long as the silence threshold, so no gap within one can trigger an alert.
    This reduces even the busiest sale to a few rows.
    """
    aggregated_df = spans.groupBy(
        "auction_id", period_index(F.col("seen_at"), silence_seconds)
    ).agg(
        F.min("since").alias("since"),
        F.max(F.struct("seen_at", "is_live")).alias("last"),
    )
    return aggregated_df.select("auction_id", "since", "last.*")


def _compute_period_gaps(
    state_df: DataFrame, new_periods: DataFrame, silence_seconds: int
) -> DataFrame:
    """Return each sale's periods from its last known time onward, with the next period's start."""
    last_known_df = state_df.withColumn("since", F.col("seen_at")).select(
        *new_periods.columns
    )
    cutoffs = state_df.select(
        "auction_id", F.col("seen_at").alias("known_until")
    ).distinct()
    resumed_at = F.lead("since").over(Window.partitionBy("auction_id").orderBy("since"))
    return (
        _aggregate_by_period(new_periods.unionByName(last_known_df), silence_seconds)
        .join(cutoffs, "auction_id", "left")
        .filter(F.coalesce(F.col("seen_at") >= F.col("known_until"), F.lit(True)))
        .select("auction_id", "seen_at", "is_live", resumed_at.alias("resumed_at"))
    )
