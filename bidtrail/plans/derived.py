"""Tables derived from the main tables, used by readers, crawlers and the next sync.

The latest-bid table and the live view each record the source table versions they reflect. Consumers
apply any newer changes first, so a crash between two writes cannot leave either one inconsistent.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail import schemas
from bidtrail.operators import live
from bidtrail.operators.extent import KeyExtent, compute_key_extent
from bidtrail.operators.keyed import build_bitmap_filter
from bidtrail.operators.lots import detail_worklist
from bidtrail.operators.prices import (
    compute_bid_extent,
    latest_bids,
    compute_price_changes,
)
from bidtrail.operators.sightings import filter_valid_links
from bidtrail.schemas import (
    DOUBLE,
    LONG,
    LOT_IDS,
    LOT_KEY,
    STRING,
    TIMESTAMP_NTZ,
    columns,
)
from bidtrail.session import run_concurrently
from bidtrail.sources.layout import Layout
from bidtrail.sources.store import Store
from bidtrail.sources.tables import Table
from bidtrail.sources.workspace import checkpoint, staged

LIVE_VIEW = Layout("live_lot_prices", schemas.LIVE_LOT_PRICES, LOT_KEY)
LATEST_BIDS = Layout(
    "latest_bids",
    columns(LOT_IDS, latest_bid=DOUBLE, last_updated=TIMESTAMP_NTZ),
    LOT_KEY,
)
# Clocks can skew, so also store the row from each lot's last run as the baseline for its next bid.
LOT_LATEST = Layout(
    "lot_latest",
    LATEST_BIDS.schema,
    LOT_KEY,
    columns(last_run=columns(run_id=LONG, scraped_at=TIMESTAMP_NTZ, bid=DOUBLE)),
)
DETAIL_WORKLIST = Layout(
    "detail_worklist",
    columns(LOT_IDS, reason=STRING, first_run_id=LONG, last_run_id=LONG),
    LOT_KEY,
)


def lot_latest(store: Store) -> Table:
    """Refresh and return the table of each lot's latest bid. Appends are merged incrementally."""
    prices = store.prices
    latest = store.table(LOT_LATEST)
    applied_version = latest.marks.get("prices")
    if applied_version == prices.change:
        return latest
    changed_prices = prices.written_since(applied_version, LOT_KEY)
    if changed_prices is None:
        latest.replace(_get_latest_per_lot(_to_latest_bid_rows(prices.read())))
    elif prices.only_grew_since(applied_version):
        latest.merge(_to_latest_bid_rows(changed_prices), _get_latest_per_lot)
    else:
        lots = changed_prices.select(*LOT_KEY)
        latest.swap(
            lots,
            _get_latest_per_lot(
                _to_latest_bid_rows(_get_price_histories(prices, lots))
            ),
        )
    latest.mark(prices=prices.change)
    return latest


def _get_price_histories(prices: Table, lots: DataFrame) -> DataFrame:
    """Return all price rows for the given lots, pre-filtering other lots before any shuffle."""
    candidates, bitmap_filter = run_concurrently(
        prices.spark,
        lambda: prices.near(lots),
        lambda: build_bitmap_filter("lot_id", lots),
    )
    return candidates.filter(bitmap_filter).join(lots.distinct(), LOT_KEY, "left_semi")


def _to_latest_bid_rows(prices: DataFrame) -> DataFrame:
    last_run = "struct(run_id, scraped_at, bid) AS last_run"
    return prices.selectExpr(
        *LOT_KEY, "bid AS latest_bid", "scraped_at AS last_updated", last_run
    )


def _get_latest_per_lot(rows: DataFrame) -> DataFrame:
    latest = rows.groupBy(*LOT_KEY).agg(
        F.max(F.struct("last_updated", "latest_bid")).alias("latest"),
        F.max("last_run").alias("last_run"),
    )
    return latest.select(*LOT_KEY, "latest.*", "last_run")


def compute_new_prices(store: Store, links: DataFrame) -> DataFrame:
    """Return the price rows to append for the links. Building the plan scans the links once."""
    extent, _ = run_concurrently(
        store.spark, lambda: compute_bid_extent(links), lambda: lot_latest(store)
    )
    return compute_price_changes(
        links, load_baseline_prices(store, links, extent), extent
    )


def load_baseline_prices(
    store: Store, links: DataFrame, extent: KeyExtent | None = None
) -> DataFrame:
    """Load a superset of the price rows needed to detect changes in the links' bids.

    Reads one row from ``lot_latest`` for each lot in the links' sales. The full history is read
    only for lots that already have a row from one of the links' runs or a later one, such as when
    runs are replayed.
    """
    extent = extent or compute_key_extent(links)
    baseline = lot_latest(store).within(extent).select(*LOT_KEY, "last_run.*")
    if extent.follows(store.prices.last_run):
        return baseline
    first_runs = links.groupBy(*LOT_KEY).agg(F.min("run_id").alias("first_run_id"))
    overlapping = checkpoint(
        baseline.join(first_runs, LOT_KEY).filter("run_id >= first_run_id")
    )
    histories = _get_price_histories(store.prices, overlapping.select(*LOT_KEY))
    return baseline.join(overlapping, LOT_KEY, "left_anti").unionByName(histories)


def write_live_view(
    store: Store, sales: DataFrame, lots: DataFrame, prices: DataFrame
) -> None:
    """Overwrite ``live_lot_prices`` with the latest bid of every live lot in the input."""
    store.table(LIVE_VIEW).replace(live.live_lot_prices(sales, lots, prices))


def refresh_live_view(store: Store, whole: bool = False) -> None:
    """Refresh the view for lots whose sale, listing or price changed, or rebuild it if ``whole``."""
    view = store.table(LIVE_VIEW)
    sources = {"sales": store.sales, "lots": store.lots, "prices": store.prices}
    versions = {name: table.change for name, table in sources.items()}
    if view.marks == versions and not whole:
        return
    inputs = store.sales, store.lots, lot_latest(store)
    changes = [
        table.written_since(view.marks.get(name), table.layout.key or LOT_KEY)
        for name, table in sources.items()
    ]
    if whole or any(rows is None for rows in changes):
        view.replace(live.with_bids(*(table.read() for table in inputs)))
    else:
        _refresh_view_incrementally(view, inputs, *changes)
    view.mark(**versions)


def _refresh_view_incrementally(
    view: Table,
    inputs: Sequence[Table],
    changed_sales: DataFrame,
    changed_lots: DataFrame,
    changed_prices: DataFrame,
) -> None:
    """Apply upserts and deletes to the view, reading only the affected sales from each table."""
    sale_ids = (
        rows.select("auction_id")
        for rows in (changed_sales, changed_lots, changed_prices)
    )
    extent = compute_key_extent(reduce(DataFrame.union, sale_ids))
    sales, lots, latest = (table.within(extent) for table in inputs)
    updated_sales = sales.join(changed_sales, "auction_id", "left_semi")
    view_rows = view.within(extent).join(changed_sales, "auction_id", "left_semi")
    stale_lots = lots.join(
        live.restated_sales(view_rows, updated_sales), "auction_id", "left_semi"
    )
    ended_lots = view_rows.join(
        updated_sales.filter("is_live"), "auction_id", "left_anti"
    )
    delete_keys = _get_distinct_lot_keys(ended_lots, changed_lots.filter("is_removal"))
    # Staging the keys gives Spark size statistics, so it can broadcast them if they are small.
    with staged(
        view.spark, _get_distinct_lot_keys(stale_lots, changed_lots, changed_prices)
    ) as affected_keys:
        affected_rows = (
            rows.join(affected_keys, LOT_KEY, "left_semi") for rows in (lots, latest)
        )
        view.swap(delete_keys, live.with_bids(sales, *affected_rows))


def _get_distinct_lot_keys(*dfs: DataFrame) -> DataFrame:
    return reduce(DataFrame.union, (df.select(*LOT_KEY) for df in dfs)).distinct()


def live_view(store: Store) -> Table:
    """Return the materialized live view, building it first if it does not exist."""
    if not store.has(LIVE_VIEW):
        refresh_live_view(store)
    return store.table(LIVE_VIEW)


def served_live_view(store: Store) -> DataFrame:
    """Return the live view ordered by the lot ID columns. Sorting happens only at read time."""
    return live_view(store).published().orderBy(*schemas.LOT_ID_COLUMNS)


def write_latest_bids(store: Store, prices: DataFrame) -> DataFrame:
    """Overwrite ``latest_bids`` with one row per lot in ``prices`` and return the table."""
    table = store.table(LATEST_BIDS)
    table.replace(latest_bids(prices))
    return table.published()


def write_detail_worklist(
    store: Store, lot_sightings: DataFrame, lots: DataFrame
) -> DataFrame:
    """Overwrite ``detail_worklist`` with the lots due for a detail fetch and return the table."""
    table = store.table(DETAIL_WORKLIST)
    table.replace(detail_worklist(filter_valid_links(lot_sightings), lots))
    return table.published()
