"""Quarantine tables for rejected input. Each row is stored once, in full, with its ``reason``."""

import logging

from pyspark.sql import DataFrame

from bidtrail import schemas
from bidtrail.schemas import LONG, STRING, columns
from bidtrail.sources.layout import Layout
from bidtrail.sources.store import Store
from bidtrail.sources.workspace import checkpoint

log = logging.getLogger(__name__)

PAGES = Layout(
    "quarantined_pages",
    columns(schemas.RAW_PAGES, reason=STRING),
    ["fetch_id"],
    cluster="run_id",
)
LOT_RECORDS = Layout(
    "quarantined_lot_records",
    columns(schemas.LOT_SIGHTINGS, reason=STRING),
    schemas.LINK_KEY,
)
LOT_DUMPS = Layout(
    "quarantined_lot_dumps", columns(schemas.LOT_DUMPS, reason=STRING), ["dump_id"]
)
LEGACY_ROWS = Layout(
    "quarantined_legacy_rows", columns(schemas.LEGACY_EXPORT, reason=STRING)
)
SKIPPED_SALES = Layout(
    "skipped_sales",
    columns(columns(run_id=LONG, page_pos=schemas.INT), schemas.SALES, reason=STRING),
    schemas.LISTING_KEY,
)


def quarantine_rows(store: Store, spec: Layout, rejected: DataFrame) -> int:
    """Append rejected rows not yet in the given quarantine table and return the number added."""
    table = store.table(spec)
    # Deduplicating against existing rows takes a second pass, and rejects are few but costly to recompute.
    added_count = table.append_missing(
        checkpoint(rejected) if table.change else rejected
    )
    if added_count:
        log.warning(
            "%d rows set aside; %s has them with their reasons", added_count, table.name
        )
    return added_count
