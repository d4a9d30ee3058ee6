"""Schemas and keys of the landed input and the stored tables.

All timestamps are in UTC and stored without a time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(*base_schemas: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by those in ``field_types``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in field_types.items()]
    )


# The most selective column comes first, because Spark's sorter compares a prefix of the first sort
# column before it compares full rows.
LOT_KEY = ["lot_id", "auction_id", "auctioneer"]
# The same three columns in output order.
LOT_ID_COLUMNS = ["auctioneer", "auction_id", "lot_id"]
# Identifies what a crawler requested in one run. Also the join key from a detail page to its link.
DETAIL_KEY = ["run_id", "auction_id", "lot_id"]
REQUEST_KEY = [*DETAIL_KEY, "page_kind"]
# Keys of a link on a lot list and of a listing on a sale list.
LINK_KEY = ["run_id", "auction_id", "page_pos"]
LISTING_KEY = ["run_id", "page_pos"]

SALE_LIST = "sale_list"
LOT_LIST = "lot_list"
LOT_DETAIL = "lot_detail"

LOT_IDS = columns(auctioneer=STRING, auction_id=STRING, lot_id=STRING)

LISTING = columns(
    auction_id=STRING,
    title=STRING,
    date=STRING,
    state=STRING,
    auctioneer=STRING,
    auction_type=STRING,
    is_live=BOOLEAN,
    image_url=STRING,
    details_url=STRING,
    lots_url=STRING,
)

SALES = columns(LISTING, scraped_at=TIMESTAMP_NTZ)

LOTS = columns(
    lot_id=STRING,
    auction_id=STRING,
    auctioneer=STRING,
    lot_number=STRING,
    title=STRING,
    image_url=STRING,
    description=STRING,
    location=STRING,
    lot_images=STRING_ARRAY,
    url=STRING,
    scraped_at=TIMESTAMP_NTZ,
)

LOT_PRICES = columns(LOT_IDS, bid=DOUBLE, scraped_at=TIMESTAMP_NTZ)

# Main table schemas, keyed by their names in the feed and change log, and the union of their columns.
MAIN_TABLE_SCHEMAS = {"sales": SALES, "lots": LOTS, "prices": LOT_PRICES}
MAIN_TABLES_UNION_SCHEMA = columns(
    **{
        field.name: field.dataType
        for schema in MAIN_TABLE_SCHEMAS.values()
        for field in schema
    }
)

# The fields shown for each lot on a lot list page.
LINK = columns(
    lot_id=STRING,
    lot_number=STRING,
    title=STRING,
    current_bid=DOUBLE,
    time_remaining=STRING,
    seconds_remaining=LONG,
    image_url=STRING,
    url=STRING,
)

LIVE_LOT_PRICES = columns(
    auctioneer=STRING,
    auction_id=STRING,
    auction_title=STRING,
    lot_id=STRING,
    lot_title=STRING,
    image_url=STRING,
    location=STRING,
    lot_url=STRING,
    latest_bid=DOUBLE,
    last_updated=TIMESTAMP_NTZ,
)

RAW_PAGES = columns(
    fetch_id=LONG,
    crawler_id=LONG,
    run_id=LONG,
    page_kind=STRING,
    auction_id=STRING,
    lot_id=STRING,
    url=STRING,
    html=STRING,
    fetched_at=TIMESTAMP_NTZ,
    http_status=INT,
    landed_at=TIMESTAMP_NTZ,
)

SALE_SIGHTINGS = columns(
    columns(run_id=LONG, crawler_id=LONG, page_pos=INT),
    LISTING,
    seen_at=TIMESTAMP_NTZ,
    landed_at=TIMESTAMP_NTZ,
)

LOT_SIGHTINGS = columns(
    run_id=LONG,
    auction_id=STRING,
    page_pos=INT,
    lot_id=STRING,
    auctioneer=STRING,
    lot_number=STRING,
    title=STRING,
    current_bid=DOUBLE,
    time_remaining=STRING,
    seconds_remaining=LONG,
    image_url=STRING,
    url=STRING,
    seen_at=TIMESTAMP_NTZ,
    landed_at=TIMESTAMP_NTZ,
)

DETAIL_SIGHTINGS = columns(
    run_id=LONG,
    auction_id=STRING,
    lot_id=STRING,
    description=STRING,
    location=STRING,
    lot_images=STRING_ARRAY,
    seen_at=TIMESTAMP_NTZ,
    landed_at=TIMESTAMP_NTZ,
)

SITE_PAGES = columns(
    crawler_id=LONG, copied_at=TIMESTAMP_NTZ, url=STRING, http_status=INT, html=STRING
)

CHOSEN_SALES = columns(auction_id=STRING, list_name=STRING)

LOT_DUMPS = columns(dump_id=LONG, dumped_at=TIMESTAMP_NTZ, body=STRING)

LEGACY_EXPORT = columns(
    LOT_IDS, has_description=STRING, has_images=STRING, bid=STRING, scraped_at=STRING
)
