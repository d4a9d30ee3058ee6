"""Parse landed pages into typed rows.

:func:`parse_pages` returns one nested row per request. The other functions flatten or validate
those rows, so a job that needs several of them parses each page only once.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail import site
from bidtrail.functions import listings, parsing, urls
from bidtrail.functions.text import clean_markup, clean_text, null_if_empty
from bidtrail.functions.times import whole_seconds
from bidtrail.operators.keyed import last_per_key, build_bitmap_filter
from bidtrail.schemas import LOT_DETAIL, LOT_LIST, REQUEST_KEY, SALE_LIST
from bidtrail.session import repartition_small_input, prefer_small_arrow_batches
from bidtrail.sources.page_fields import extract_page_fields
from bidtrail.sources.workspace import checkpoint

MIN_HTTP_ERROR_STATUS = 400


def fetch_failure_reason() -> Column:
    """Return a fetch's failure reason, or null if the page is usable. An empty body is usable."""
    is_missing_response = F.col("http_status").isNull() | F.col("html").isNull()
    is_http_error = F.col("http_status") >= MIN_HTTP_ERROR_STATUS
    return F.when(is_missing_response, "no_response").when(is_http_error, "http_error")


def is_usable() -> Column:
    return (F.col("http_status") < MIN_HTTP_ERROR_STATUS) & F.col("html").isNotNull()


def filter_by_kind(pages: DataFrame, *kinds: str) -> DataFrame:
    return pages.filter(F.col("page_kind").isin(*kinds))


def get_latest_usable_fetches(pages: DataFrame) -> DataFrame:
    """Return the latest usable fetch and the attempt count for each request."""
    requests = pages.groupBy(*REQUEST_KEY).agg(
        F.max(F.when(is_usable(), F.struct("fetched_at", "fetch_id"))).alias("chosen"),
        F.count_distinct("fetch_id").alias("attempts"),
    )
    return requests.filter(F.col("chosen").isNotNull()).select(
        "chosen.fetch_id",
        "run_id",
        "page_kind",
        "auction_id",
        "lot_id",
        "chosen.fetched_at",
        "attempts",
    )


def parse_pages(pages: DataFrame, base_url: str = site.BASE_URL) -> DataFrame:
    """Return the latest usable page for each request, with its content typed and cleaned.

    Sale lists populate ``sales``; lot lists populate ``lots``, ``page_title`` and ``page_info``;
    detail pages populate ``description``, ``location`` and ``lot_images``. ``row_count`` is the
    number of sales, lots or details found.

    Pages are parsed before deduplication. This wastes work on the few superseded retries but
    avoids shuffling page bodies.
    """
    prefer_small_arrow_batches(pages.sparkSession)
    usable = repartition_small_input(pages.filter(is_usable()))
    extracted = usable.withColumn(
        "raw", extract_page_fields(F.col("page_kind"), F.col("html"))
    )
    cleaned = extracted.select(
        "fetch_id", *REQUEST_KEY, "fetched_at", *_build_content_columns(base_url)
    )
    row_count = F.coalesce(
        F.array_size("sales"), F.array_size("lots"), has_detail().cast("int")
    )
    return last_per_key(cleaned, REQUEST_KEY, "fetched_at", "fetch_id").withColumns(
        {"row_count": row_count, "scraped_at": whole_seconds(F.col("fetched_at"))}
    )


@cache
def _build_content_columns(base_url: str) -> tuple[Column, ...]:
    """Build typed columns from the ``raw`` fields. Cached to avoid a rebuild per micro-batch."""
    raw = F.col("raw")
    items = F.filter(raw["items"], lambda item: item["href"].contains("aid="))
    links = F.filter(raw["links"], lambda link: link["href"].contains("lid="))
    description = clean_markup(raw["description"])
    location = F.coalesce(
        listings.location_from_lines(raw["location_lines"]),
        listings.location_from_description(description),
    )
    return (
        F.transform(items, lambda item: _parse_sale(item, base_url)).alias("sales"),
        F.transform(links, lambda link: _parse_lot(link, base_url)).alias("lots"),
        clean_text(raw["page_title"]).alias("page_title"),
        clean_text(raw["page_info"]).alias("page_info"),
        description.alias("description"),
        location.alias("location"),
        listings.image_list(raw["image_sources"], base_url).alias("lot_images"),
    )


def _parse_sale(item: Column, base_url: str) -> Column:
    auction_id = urls.extract_query_param(item["href"], "aid")
    return F.struct(
        auction_id.alias("auction_id"),
        clean_text(item["title"]).alias("title"),
        clean_text(item["date"]).alias("date"),
        listings.extract_state_from_icons(item["icons"]).alias("state"),
        listings.extract_seller_from_icons(item["icons"]).alias("auctioneer"),
        item["auction_type"].alias("auction_type"),
        item["is_live"].alias("is_live"),
        urls.absolute_url(item["image"], base_url).alias("image_url"),
        urls.absolute_url(item["href"], base_url).alias("details_url"),
        urls.build_lot_list_url(auction_id, base_url).alias("lots_url"),
    )


def _parse_lot(link: Column, base_url: str) -> Column:
    return F.struct(
        urls.extract_query_param(link["href"], "lid").alias("lot_id"),
        clean_text(link["number"]).alias("lot_number"),
        clean_text(link["title"]).alias("title"),
        parsing.bid_amount(link["bid"]).alias("current_bid"),
        clean_text(link["time"]).alias("time_remaining"),
        parsing.strict_long(link["seconds"]).alias("seconds_remaining"),
        urls.absolute_url(link["image"], base_url).alias("image_url"),
        urls.absolute_url(link["href"], base_url).alias("url"),
    )


def has_detail() -> Column:
    """Return whether a detail fetch has a description, a location or an image."""
    has_text = F.col("description").isNotNull() | F.col("location").isNotNull()
    return has_text | (F.array_size("lot_images") > 0)


def extract_sale_rows(parsed: DataFrame) -> DataFrame:
    """Return one row per listing on a sale list, keeping duplicates. ``page_pos`` starts at 1."""
    return _explode_page_items(filter_by_kind(parsed, SALE_LIST), "sales", "run_id")


def extract_lot_rows(parsed: DataFrame, *page_columns: str) -> DataFrame:
    """Return one row per link on a lot list, including the requested ``page_columns``."""
    return _explode_page_items(
        filter_by_kind(parsed, LOT_LIST), "lots", "run_id", "auction_id", *page_columns
    )


def _explode_page_items(
    pages: DataFrame, array_col: str, *page_columns: str
) -> DataFrame:
    exploded = pages.select(
        "fetch_id", *page_columns, "scraped_at", F.posexplode(array_col)
    )
    page_pos = (F.col("pos") + 1).alias("page_pos")
    return exploded.select("fetch_id", page_pos, *page_columns, "col.*", "scraped_at")


def filter_non_empty_pages(parsed: DataFrame, kind: str) -> DataFrame:
    """Return the parsed pages of the given kind that yield at least one row."""
    return filter_by_kind(parsed, kind).filter(F.col("row_count") > 0)


def extract_detail_rows(parsed: DataFrame) -> DataFrame:
    """Return one row per detail page that has a description, a location or an image."""
    return filter_non_empty_pages(parsed, LOT_DETAIL).select(
        "fetch_id",
        "run_id",
        "auction_id",
        "lot_id",
        "description",
        "location",
        "lot_images",
    )


def extract_lot_page_metadata(parsed: DataFrame) -> DataFrame:
    """Return each lot list's title and pagination. ``has_more`` flags sales with unfetched pages."""
    pagination_pattern = r"\APage ([0-9]{1,9}) of ([0-9]{1,9})\z"
    page_number, page_count = (
        null_if_empty(F.regexp_extract("page_info", pagination_pattern, group)).cast(
            "int"
        )
        for group in (1, 2)
    )
    return filter_non_empty_pages(parsed, LOT_LIST).select(
        "fetch_id",
        "run_id",
        "auction_id",
        "page_title",
        "page_info",
        F.col("row_count").cast("bigint").alias("total_lots"),
        page_count.alias("page_count"),
        (page_count > page_number).alias("has_more"),
    )


def find_rejected_pages(
    pages: DataFrame, parsed: DataFrame, extra_rejections: DataFrame | None = None
) -> DataFrame:
    """Return the distinct fetches in ``pages`` that yield no rows, with body and ``reason``.

    ``extra_rejections`` lists additional pages that a job rejects, by ``fetch_id`` and ``reason``.
    """
    kind = F.col("page_kind")
    status = (
        F.when(F.col("row_count") > 0, "accepted")
        .when(kind == SALE_LIST, "no_sales")
        .when(kind == LOT_LIST, "no_lots")
        .otherwise("no_details")
    )
    statuses = parsed.select("fetch_id", status.alias("verdict"))
    if extra_rejections is not None:
        final_status = F.coalesce("reason", "verdict").alias("verdict")
        statuses = statuses.join(extra_rejections, "fetch_id", "left").select(
            "fetch_id", final_status
        )
    usable = pages.filter(is_usable())
    fetch_statuses = (
        pages.select("fetch_id").distinct().join(statuses, "fetch_id", "left")
    )
    reasons = fetch_statuses.select(
        "fetch_id", F.coalesce("verdict", F.lit("superseded")).alias("reason")
    )
    reasons = checkpoint(reasons.filter(F.col("reason") != "accepted"))
    # Filter out accepted pages at scan time so the join shuffles almost none of their bodies.
    candidates = usable.filter(build_bitmap_filter("fetch_id", reasons)).dropDuplicates(
        ["fetch_id"]
    )
    failed = pages.withColumn("reason", fetch_failure_reason()).dropna(subset="reason")
    return failed.dropDuplicates(["fetch_id"]).unionByName(
        candidates.join(reasons, "fetch_id")
    )
