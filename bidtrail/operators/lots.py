"""Compute inserts and updates for the lot table from scraped lot links.

A *link* is one occurrence of a lot in a run's lot list; a *detail* is the data from its detail page
in that run. A stored lot is *complete* when it has both a description and images.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail import schemas
from bidtrail.functions.listings import resolve_cover_image, null_if_empty_array
from bidtrail.operators.keyed import first_per_key, last_per_key
from bidtrail.operators.sequences import (
    bands,
    max_before,
    min_before,
    position,
    with_chunked_windows,
)
from bidtrail.schemas import DETAIL_KEY, LOT_ID_COLUMNS, LOT_KEY

# Bit flags for a lot's populated detail fields.
NOTHING, DESCRIPTION, IMAGES = 0, 1, 2
COMPLETE_DETAILS_MASK = DESCRIPTION | IMAGES
DETAILS_MASK_SQL = (
    f"nvl2(description, {DESCRIPTION}, 0) + nvl2(lot_images, {IMAGES}, 0)"
)


def details_held(get_column: Callable[[str], Column] = F.col) -> Column:
    """Return a bitmask of a lot row's populated detail fields. Only null counts as missing."""
    has_description, has_images = (
        get_column(n).isNotNull().cast("int") for n in ("description", "lot_images")
    )
    return has_description * DESCRIPTION + has_images * IMAGES


def get_detail_state(stored: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return each lot's key and details bitmask, using the store's precomputed column if present."""
    mask = F.col("details_held") if "details_held" in stored.columns else details_held()
    return stored.select(*LOT_KEY, mask.alias("stored"), *extra_cols)


def enrich_links(links: DataFrame, details: DataFrame) -> DataFrame:
    """Left join links to details from the same run. ``detail_ok`` is false for unmatched links.

    Join keys are compared null-safely, as in request deduplication.
    """
    key_aliases = {name: f"detail_{name}" for name in DETAIL_KEY}
    renamed_details = details.withColumnsRenamed(key_aliases).select(
        *key_aliases.values(),
        "description",
        "location",
        "lot_images",
        F.lit(True).alias("detail_ok"),
    )
    join_condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    joined = links.join(renamed_details, join_condition, "left").drop(
        *key_aliases.values()
    )
    return joined.withColumns(
        {
            "image_url": resolve_cover_image(F.col("image_url"), F.col("lot_images")),
            "lot_images": F.coalesce(
                "lot_images", F.array().cast(schemas.STRING_ARRAY)
            ),
            "detail_ok": F.col("detail_ok").isNotNull(),
        }
    )


def _enrich_for_storage(links: DataFrame, details: DataFrame) -> DataFrame:
    return enrich_links(links, details).withColumn(
        "lot_images", null_if_empty_array(F.col("lot_images"))
    )


def new_lots(links: DataFrame, details: DataFrame, stored: DataFrame) -> DataFrame:
    """Build a table row for each lot that isn't stored yet, using its earliest link."""
    new_links = first_per_key(links, LOT_KEY, "run_id", "page_pos").join(
        stored, LOT_KEY, "left_anti"
    )
    first_run_id = F.col("run_id").alias("first_run_id")
    return _enrich_for_storage(new_links, details).select(
        *schemas.LOTS.names, "run_id", first_run_id
    )


def get_latest_lots(links: DataFrame, details: DataFrame) -> DataFrame:
    """Build a table row for each lot from its latest link, even if that link lacks details."""
    latest_links = last_per_key(links, LOT_KEY, "run_id", "page_pos")
    return _enrich_for_storage(latest_links, details).select(
        *schemas.LOTS.names, "run_id"
    )


def compute_lot_upserts(
    links: DataFrame, details: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the rows to upsert, equivalent to applying the runs in ``links`` sequentially.

    Within a run, a new lot is inserted from its first link. An incomplete lot is replaced by its
    last link if that link has a detail record and no stored description or images would become null.

    A lot's details bitmask therefore only grows, which determines the result for any number of runs.
    The first complete candidate is final. If there is none, the lot keeps whichever detail field
    was populated first, and the latest candidate with only that field wins. Both cases reduce to
    minima and maxima, so one aggregation suffices and a lot's links are never collected in one task.
    """
    run_id = F.col("run_id")
    page_pos = F.col("page_pos")
    incoming_mask = F.col("offered")
    value_cols = [name for name in schemas.LOTS.names if name not in LOT_KEY]
    incoming = _enrich_for_storage(links, details).select(
        *LOT_KEY,
        "run_id",
        "page_pos",
        F.when(F.col("detail_ok"), details_held()).alias("offered"),
        F.struct(*value_cols, "run_id").alias("row"),
    )
    link_order = F.struct(run_id, page_pos)
    last_link_first = F.struct(run_id, -page_pos)
    candidates = incoming.groupBy(*LOT_KEY).agg(
        F.min_by("row", link_order).alias("first"),
        F.min_by(
            "row", F.when(incoming_mask == COMPLETE_DETAILS_MASK, last_link_first)
        ).alias("first_complete"),
        F.min_by(incoming_mask, F.when(incoming_mask != NOTHING, run_id)).alias(
            "first_gain"
        ),
        F.array(
            *(
                F.max_by("row", F.when(incoming_mask == mask, link_order))
                for mask in range(COMPLETE_DETAILS_MASK)
            )
        ).alias("last_offer"),
    )

    stored_state = get_detail_state(
        stored, run_id.alias("stored_run_id"), F.col("first_run_id")
    )
    is_new = F.col("stored").isNull()
    target_mask = F.coalesce(
        F.nullif("stored", F.lit(NOTHING)), "first_gain", F.lit(NOTHING)
    )
    update_row = F.coalesce("first_complete", F.get("last_offer", target_mask))
    # Overwrite a row from the same or a later run only if the update adds a missing detail field.
    # This keeps replays idempotent while still picking up late-arriving detail pages.
    current_run_id = F.when(is_new, F.col("first.run_id")).otherwise(
        F.col("stored_run_id")
    )
    is_newer = current_run_id.isNull() | (update_row["run_id"] > current_run_id)
    adds_detail = details_held(update_row.getField) != F.col("stored")
    row = F.when(is_newer | adds_detail, update_row).when(is_new, F.col("first"))
    first_run_id = F.when(is_new, F.col("first.run_id")).otherwise(
        F.col("first_run_id")
    )
    return (
        candidates.join(stored_state, LOT_KEY, "left")
        .filter(is_new | (F.col("stored") != COMPLETE_DETAILS_MASK))
        .select(*LOT_KEY, row.alias("row"), first_run_id.alias("first_run_id"))
        .filter(F.col("row").isNotNull())
        .select(*LOT_KEY, "row.*", "first_run_id")
    )


def _aggregate_lot_runs(
    links: DataFrame, details: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count ``links`` and evaluate the :func:`compute_lot_upserts` conditions per lot and run."""
    incoming_mask = F.col("offered")
    detail_masks = details.withColumn(
        "lot_images", null_if_empty_array(F.col("lot_images"))
    ).select(*DETAIL_KEY, details_held().alias("offered"))
    lot_runs = (
        links.groupBy(*LOT_KEY, "run_id")
        .agg(F.count_distinct("page_pos").alias("links"))
        .join(detail_masks, DETAIL_KEY, "left")
        .join(get_detail_state(stored), LOT_KEY, "left")
    )
    with_history = with_chunked_windows(
        lot_runs,
        LOT_KEY,
        ["run_id"],
        bands(links, "run_id"),
        earlier_runs=position(),
        best_offer=max_before(incoming_mask),
        first_gain=min_before(
            F.when(incoming_mask != NOTHING, F.struct("run_id", "offered"))
        ),
    )
    prior_mask = F.when(
        F.col("best_offer") == COMPLETE_DETAILS_MASK, COMPLETE_DETAILS_MASK
    ).otherwise(
        F.coalesce(
            F.nullif("stored", F.lit(NOTHING)), "first_gain.offered", F.lit(NOTHING)
        )
    )
    is_new = F.col("stored").isNull() & (F.col("earlier_runs") == 0)
    return with_history.withColumns(
        {
            "is_new": is_new,
            "due": prior_mask != COMPLETE_DETAILS_MASK,
            "keeps_all": incoming_mask.bitwiseAND(prior_mask) == prior_mask,
        }
    )


def compute_lot_writes(
    links: DataFrame, details: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return every row that a run inserts (``is_new``) or updates, even if a later run overwrites it."""
    lot_run_key = [*LOT_KEY, "run_id"]
    writes = _aggregate_lot_runs(links, details, stored).filter(
        "is_new OR (due AND keeps_all)"
    )
    candidates = links.join(writes.select(*lot_run_key, "is_new"), lot_run_key)
    sort_key = F.when(F.col("is_new"), F.col("page_pos")).otherwise(-F.col("page_pos"))
    return _enrich_for_storage(
        first_per_key(candidates.withColumn("turn", sort_key), lot_run_key, "turn"),
        details,
    )


def merge_duplicate_lots(lots: DataFrame, sales: DataFrame) -> DataFrame:
    """Return one merged row for each lot stored under multiple sellers.

    Prefer the row matching the sale's seller, then the most recent row. Null detail fields are
    filled from the other rows in the same priority order.
    """
    dedup_key = ["lot_id", "auction_id"]
    fill_cols = ["description", "location", "lot_images"]
    duplicates = lots.groupBy(*dedup_key).count().filter(F.col("count") > 1)
    sellers = sales.select("auction_id", F.col("auctioneer").alias("seller"))
    priority = F.expr(
        "struct(NOT auctioneer <=> seller, scraped_at IS NULL,"
        " TIMESTAMP_NTZ '1970-01-01 00:00:00' - scraped_at, auctioneer)"
    )
    merged = (
        lots.join(duplicates, dedup_key, "left_semi")
        .join(sellers, "auction_id", "left")
        .groupBy(*dedup_key)
        .agg(
            F.min_by(
                F.struct(*lots.drop(*dedup_key, *fill_cols).columns), priority
            ).alias("row"),
            *(
                F.min_by(name, F.when(F.col(name).isNotNull(), priority)).alias(name)
                for name in fill_cols
            ),
        )
    )
    return merged.select(*dedup_key, "row.*", *fill_cols)


def summarize_runs(
    links: DataFrame, details: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count links by their :func:`compute_lot_upserts` outcome for each run and sale."""
    is_new = F.col("is_new")
    needs_details = F.col("due")
    preserves_details = F.col("keeps_all")
    lot_runs = _aggregate_lot_runs(links, details, stored)

    def count_links_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("links")).otherwise(0))

    return lot_runs.groupBy("run_id", "auction_id").agg(
        F.sum("links").alias("total_lots"),
        count_links_if(is_new).alias("new_lots"),
        count_links_if(needs_details).alias("detail_attempts"),
        count_links_if(~is_new & needs_details & preserves_details).alias("refreshed"),
        count_links_if(~is_new & needs_details & ~preserves_details).alias("blocked"),
    )


def detail_worklist(links: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the linked lots whose detail page still needs to be fetched, with the reason."""
    stored_mask = F.col("stored")
    reason = (
        F.when(stored_mask.isNull(), "new")
        .when(stored_mask == NOTHING, "both_missing")
        .when(stored_mask == IMAGES, "no_description")
        .when(stored_mask == DESCRIPTION, "no_images")
    )
    linked_lots = links.groupBy(*LOT_KEY).agg(
        F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id")
    )
    return (
        linked_lots.join(get_detail_state(stored), LOT_KEY, "left")
        .select(*LOT_ID_COLUMNS, reason.alias("reason"), "first_run_id", "last_run_id")
        .dropna(subset="reason")
    )
