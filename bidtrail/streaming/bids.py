"""Streaming jobs for bid change events, current bids, sale activity and bidding bursts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bidtrail.functions.bids import classify_bid_change
from bidtrail.functions.times import timestamp_to_ntz, add_seconds
from bidtrail.operators.sightings import has_seller, filter_valid_links
from bidtrail.plans.purges import with_purged_through, exclude_purged
from bidtrail.schemas import (
    DOUBLE,
    INT,
    LONG,
    LOT_IDS,
    LOT_KEY,
    STRING,
    TIMESTAMP_NTZ,
    columns,
)
from bidtrail.session import cached
from bidtrail.sources.layout import Layout
from bidtrail.sources.store import Store
from bidtrail.streaming.last_bid import detect_bid_changes
from bidtrail.streaming.runner import Schedule, start, with_event_time

BID_EVENTS = Layout(
    "bid_events",
    columns(
        LOT_IDS,
        run_id=LONG,
        kind=STRING,
        bid=DOUBLE,
        previous_bid=DOUBLE,
        scraped_at=TIMESTAMP_NTZ,
    ),
    [*LOT_KEY, "run_id"],
)

BID_BOARD = Layout(
    "bid_board",
    columns(
        LOT_IDS,
        run_id=LONG,
        title=STRING,
        current_bid=DOUBLE,
        seen_at=TIMESTAMP_NTZ,
        peak_bid=DOUBLE,
        first_seen_at=TIMESTAMP_NTZ,
    ),
    LOT_KEY,
    bookkeeping=columns(page_pos=INT),
)

SALE_ACTIVITY = Layout(
    "sale_activity",
    columns(
        auction_id=STRING,
        window_start=TIMESTAMP_NTZ,
        title=STRING,
        price_rows=LONG,
        active_lots=LONG,
        top_bid=DOUBLE,
    ),
    ["auction_id", "window_start"],
)

_SPAN_SCHEMA = columns(
    LOT_IDS,
    started_at=TIMESTAMP_NTZ,
    ended_at=TIMESTAMP_NTZ,
    points=LONG,
    low_bid=DOUBLE,
    high_bid=DOUBLE,
)
BID_SLOTS = Layout(
    "bid_slots", columns(_SPAN_SCHEMA, slot=TIMESTAMP_NTZ), [*LOT_KEY, "slot"]
)
BIDDING_BURSTS = Layout("bidding_bursts", _SPAN_SCHEMA, [*LOT_KEY, "started_at"])


def start_bid_events(
    store: Store, lot_sightings: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Append an event to ``bid_events`` whenever a lot's bid changes. Runs must arrive in order.

    Each lot's last bid is kept in the state store, so it needs no table lookup. Existing events are
    read only for the batch's runs, to keep writes idempotent if the batch is retried.
    Lots in a sale that was purged before the query started are reset to having no previous bid.
    """
    events_table = store.table(BID_EVENTS)

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            events_table.append_missing(batch_df)

    kind = classify_bid_change(F.col("bid"), F.col("previous_bid"))
    changes = detect_bid_changes(
        with_purged_through(store, filter_valid_links(lot_sightings))
    )
    return start(changes.withColumn("kind", kind), apply_batch, schedule)


def start_bid_board(
    store: Store, lot_sightings: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Maintain one current row per lot in ``bid_board``.

    Only min and max aggregates are used, so late, duplicate and out-of-order records are safe.
    """
    board_table = store.table(BID_BOARD)

    def aggregate_by_lot(df: DataFrame) -> DataFrame:
        aggregated_df = df.groupBy(*LOT_KEY).agg(
            F.max(
                F.struct("run_id", "page_pos", "title", "current_bid", "seen_at")
            ).alias("last"),
            F.max("peak_bid").alias("peak_bid"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
        return aggregated_df.select(*LOT_KEY, "last.*", "peak_bid", "first_seen_at")

    updates = (
        lot_sightings.filter(has_seller())
        .withColumns(
            {"peak_bid": F.col("current_bid"), "first_seen_at": F.col("seen_at")}
        )
        .select(*BID_BOARD.schema.names, "page_pos")
    )
    return start(
        updates,
        lambda df, _: board_table.merge(exclude_purged(store, df), aggregate_by_lot),
        schedule,
    )


def start_sale_activity(
    store: Store,
    prices: DataFrame,
    sales: Callable[[], DataFrame],
    schedule: Schedule,
    max_lateness: str | None = None,
) -> StreamingQuery:
    """Aggregate prices per sale into ``sale_activity``, in 1-hour windows sliding by 15 minutes.

    ``sales`` is called for each batch to pick up the titles of newly stored sales.
    """
    activity_table = store.table(SALE_ACTIVITY)
    price_events = with_event_time(prices, "scraped_at", max_lateness).drop(
        "scraped_at"
    )
    hour_window = F.window("event_time", "60 minutes", "15 minutes")

    # Compute distinct row and lot counts by deduplicating at lot level and then counting, so no
    # state entry has to hold all the lots of a sale.
    distinct_rows = price_events.dropDuplicates().select(
        "auction_id", hour_window, "bid", F.lit(True).alias("is_row")
    )
    distinct_lots = (
        price_events.select(*LOT_KEY, hour_window)
        .dropDuplicates()
        .select("auction_id", "window")
    )
    counts = (
        distinct_rows.unionByName(distinct_lots, allowMissingColumns=True)
        .groupBy("auction_id", "window")
        .agg(
            F.count("is_row").alias("price_rows"),
            F.count_if(F.col("is_row").isNull()).alias("active_lots"),
            F.max("bid").alias("top_bid"),
        )
        .withColumn("window_start", timestamp_to_ntz(F.col("window.start")))
        .drop("window")
    )

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        activity_table.upsert(
            sales().select("auction_id", "title").join(batch_df, "auction_id", "right")
        )

    return start(counts, apply_batch, schedule, "update")


def start_bidding_bursts(
    store: Store,
    prices: DataFrame,
    schedule: Schedule,
    max_lateness: str | None = None,
    max_pause_seconds: int = 600,
    min_points: int = 3,
) -> StreamingQuery:
    """Maintain each lot's bursts of price changes, including ongoing ones, in ``bidding_bursts``.

    A session window emits a burst only after the watermark closes it. Instead, the stream
    aggregates tumbling windows (slots) of ``max_pause_seconds``, too short to hold more than one
    burst, and sessionizes the slots of each updated lot.
    """
    slots_table = store.table(BID_SLOTS)
    bursts_table = store.table(BIDDING_BURSTS)
    slot_aggregates = (
        with_event_time(prices.dropna(subset="bid"), "scraped_at", max_lateness)
        .groupBy(*LOT_KEY, F.window("event_time", f"{max_pause_seconds} seconds"))
        .agg(
            F.min("scraped_at").alias("started_at"),
            F.max("scraped_at").alias("ended_at"),
            F.size(F.collect_set("scraped_at")).cast("bigint").alias("points"),
            F.min("bid").alias("low_bid"),
            F.max("bid").alias("high_bid"),
        )
        .withColumn("slot", timestamp_to_ntz(F.col("window.start")))
        .drop("window")
    )

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            slots_table.upsert(batch_df)
            updated_lots = batch_df.select(*LOT_KEY)
            bursts = _sessionize_slots(
                slots_table.around(updated_lots, LOT_KEY), max_pause_seconds
            )
            bursts_table.swap(
                updated_lots, bursts.filter(F.col("points") >= min_points)
            )

    return start(slot_aggregates, apply_batch, schedule, "update")


def _sessionize_slots(slots: DataFrame, max_pause_seconds: int) -> DataFrame:
    # A lot has at most one row per time slot, so window partitions stay small.
    lot_window = Window.partitionBy(*LOT_KEY).orderBy("slot")
    session_deadline = add_seconds(
        F.lag("ended_at").over(lot_window), max_pause_seconds
    )
    return (
        slots.withColumn("opens", F.col("started_at") > session_deadline)
        .withColumn("burst", F.count_if("opens").over(lot_window))
        .groupBy(*LOT_KEY, "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("points").alias("points"),
            F.min("low_bid").alias("low_bid"),
            F.max("high_bid").alias("high_bid"),
        )
    )
