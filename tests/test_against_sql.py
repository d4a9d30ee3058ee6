"""Check every query that has a SQL equivalent against DuckDB."""

import pytest

from bidtrail.operators.sequences import BAND_SETTING
from bidtrail.queries import audits, bidding, market, pages, prices, streams, sync
from bidtrail.session import settings
from bidtrail.streaming.replay import DELIVERIES_SETTING
from tests.helpers import assert_same_rows, run_duckdb_query

REFERENCE_SQL = {
    sync.live_lot_prices: sync.LIVE_LOT_PRICES_SQL,
    sync.live_lot_prices_refresh: sync.LIVE_LOT_PRICES_SQL,
    pages.select_run_pages: pages.SELECT_RUN_PAGES_SQL,
    pages.late_pages: pages.LATE_PAGES_SQL,
    pages.crawl_cycle_timing: pages.CRAWL_CYCLE_TIMING_SQL,
    pages.fetch_outages: pages.FETCH_OUTAGES_SQL,
    pages.detail_retry_report: pages.DETAIL_RETRY_REPORT_SQL,
    prices.append_changed_prices: prices.APPEND_CHANGED_PRICES_SQL,
    prices.latest_bid_per_lot: prices.LATEST_BID_PER_LOT_SQL,
    prices.latest_bid_conflicts: prices.LATEST_BID_CONFLICTS_SQL,
    prices.compact_price_history: prices.COMPACT_PRICE_HISTORY_SQL,
    prices.repair_prices_for_late_rows: prices.REPAIR_PRICES_FOR_LATE_ROWS_SQL,
    prices.price_validity_intervals: prices.PRICE_VALIDITY_INTERVALS_SQL,
    prices.bids_as_of: prices.BIDS_AS_OF_SQL,
    prices.daily_bid_series: prices.DAILY_BID_SERIES_SQL,
    bidding.lot_bid_summary: bidding.LOT_BID_SUMMARY_SQL,
    bidding.bid_retractions: bidding.BID_RETRACTIONS_SQL,
    bidding.top_daily_movers: bidding.TOP_DAILY_MOVERS_SQL,
    bidding.last_hour_uplift: bidding.LAST_HOUR_UPLIFT_SQL,
    bidding.bids_at_go_live: bidding.BIDS_AT_GO_LIVE_SQL,
    bidding.closing_soon_lots: bidding.CLOSING_SOON_LOTS_SQL,
    bidding.closing_time_extensions: bidding.CLOSING_TIME_EXTENSIONS_SQL,
    market.sale_results: market.SALE_RESULTS_SQL,
    market.seller_state_totals: market.SELLER_STATE_TOTALS_SQL,
    market.top_live_lots: market.TOP_LIVE_LOTS_SQL,
    market.comparable_lot_prices: market.COMPARABLE_LOT_PRICES_SQL,
    market.lots_by_location: market.LOTS_BY_LOCATION_SQL,
    market.sale_calendar: market.SALE_CALENDAR_SQL,
    market.search_live_lots: market.SEARCH_LIVE_LOTS_SQL,
    audits.stale_live_sales: audits.STALE_LIVE_SALES_SQL,
    audits.sale_change_history: audits.SALE_CHANGE_HISTORY_SQL,
    audits.lot_list_changes: audits.LOT_LIST_CHANGES_SQL,
    audits.stale_lot_fields: audits.STALE_LOT_FIELDS_SQL,
    audits.store_integrity_audit: audits.STORE_INTEGRITY_AUDIT_SQL,
    audits.image_manifest: audits.IMAGE_MANIFEST_SQL,
    audits.relisted_item_groups: audits.RELISTED_ITEM_GROUPS_SQL,
    audits.seller_alias_groups: audits.SELLER_ALIAS_GROUPS_SQL,
    streams.stream_bid_changes: streams.BID_EVENTS_SQL,
    streams.stream_bid_board: streams.BID_BOARD_SQL,
    streams.stream_lot_detail_match: streams.DETAIL_MATCHES_SQL,
    streams.stream_fetch_health: streams.FETCH_HEALTH_SQL,
    streams.stream_sale_activity: streams.SALE_ACTIVITY_SQL,
    streams.stream_bidding_bursts: streams.BIDDING_BURSTS_SQL,
    streams.stream_silent_sales: streams.SILENT_SALES_SQL,
}

RANGE_BUCKETED_QUERIES = [
    pages.crawl_cycle_timing,
    pages.detail_retry_report,
    prices.append_changed_prices,
    bidding.closing_time_extensions,
    bidding.lot_bid_summary,
    market.sale_results,
    market.comparable_lot_prices,
    audits.sale_change_history,
    audits.lot_list_changes,
]


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, awkward_folder, query):
    expected = run_duckdb_query(awkward_folder, REFERENCE_SQL[query])
    with settings(spark, {DELIVERIES_SETTING: "3"}):
        result_df = query(spark, awkward_folder)
    assert result_df.columns == list(expected[0])
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("query", RANGE_BUCKETED_QUERIES)
def test_query_matches_reference_sql_with_many_range_buckets(
    spark, awkward_folder, query
):
    with settings(
        spark, {BAND_SETTING: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert_same_rows(
            query(spark, awkward_folder),
            run_duckdb_query(awkward_folder, REFERENCE_SQL[query]),
        )
