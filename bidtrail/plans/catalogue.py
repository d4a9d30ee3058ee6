"""Registry of all tables a store can contain, for jobs that must cover every table."""

from bidtrail.plans import (
    derived,
    feed,
    imports,
    ledger,
    purges,
    quarantine,
    replicate,
    run_log,
)
from bidtrail.plans.service import CYCLES
from bidtrail.sources.change_log import CHANGE_LOG
from bidtrail.sources.store import LOTS, PRICES, SALES
from bidtrail.streaming import bids, monitors

# Tables in which each row belongs to one sale, identified by ``auction_id``.
SALE_SCOPED_TABLES = (
    SALES,
    LOTS,
    PRICES,
    ledger.LEDGER,
    feed.FEED,
    derived.LIVE_VIEW,
    derived.LOT_LATEST,
    derived.LATEST_BIDS,
    derived.DETAIL_WORKLIST,
    imports.LEGACY_PRICES,
    quarantine.PAGES,
    quarantine.LOT_RECORDS,
    quarantine.LEGACY_ROWS,
    quarantine.SKIPPED_SALES,
    bids.BID_EVENTS,
    bids.BID_BOARD,
    bids.SALE_ACTIVITY,
    bids.BID_SLOTS,
    bids.BIDDING_BURSTS,
    monitors.DETAIL_MATCHES,
    monitors.SILENT_SALES,
    monitors.LAST_SEEN,
)
# Tables that track the progress of syncs, record jobs and streams.
RUN_TRACKING_TABLES = (
    SALES,
    LOTS,
    PRICES,
    ledger.LEDGER,
    run_log.RUN_LOG,
    bids.BID_EVENTS,
    bids.BID_BOARD,
    monitors.DETAIL_MATCHES,
)
# The first two intentionally retain purged sale ids: PURGES to prevent re-ingestion, and
# CHANGE_LOG to propagate the purge to external databases.
OTHER_TABLES = (
    purges.PURGES,
    CHANGE_LOG,
    replicate.PROGRESS,
    run_log.RUN_LOG,
    CYCLES,
    quarantine.LOT_DUMPS,
    monitors.FETCH_HEALTH,
)
