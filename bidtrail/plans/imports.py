"""Import data produced by legacy tools: text exports and saved JSON listings."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail import schemas
from bidtrail.plans import quarantine
from bidtrail.session import repartition_small_input, run_concurrently
from bidtrail.sources import dumps, legacy
from bidtrail.sources.layout import Layout
from bidtrail.sources.store import Store
from bidtrail.sources.workspace import checkpoint

log = logging.getLogger(__name__)

LEGACY_PRICES = Layout("legacy_prices", schemas.LOT_PRICES)


def import_legacy_prices(store: Store, legacy_export: DataFrame) -> DataFrame:
    """Load a full export into ``legacy_prices`` and return each row with its validation result.

    Export rows have no key, so each import overwrites the previously accepted and rejected rows
    instead of appending to them.
    """
    parsed = legacy.parse_legacy_prices(legacy_export)
    reason = F.col("reject_reason")
    rejected = parsed.filter(reason.isNotNull()).select(
        "original.*", reason.alias("reason")
    )
    accepted_count, rejected_count = run_concurrently(
        store.spark,
        lambda: store.table(LEGACY_PRICES).replace(parsed.filter(reason.isNull())),
        lambda: store.table(quarantine.LEGACY_ROWS).replace(rejected),
    )
    log.info(
        "%d legacy price rows accepted, %d rejected", accepted_count, rejected_count
    )
    return parsed.drop("original")


def import_lot_dumps(store: Store, lot_dumps: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the lots from all valid dumps. Invalid dumps are quarantined in full."""
    validated = checkpoint(dumps.validate_dumps(repartition_small_input(lot_dumps)))
    quarantine.quarantine_rows(
        store, quarantine.LOT_DUMPS, validated.dropna(subset="reason")
    )
    return dumps.dumped_lots(validated, sales)
