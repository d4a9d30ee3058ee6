"""Tests for replication and run sealing during sync, and for replica reconciliation."""

import uuid
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bidtrail import schemas
from bidtrail.plans.upkeep import SEALS_PER_PERIOD, get_seal_cutoff
from tests.helpers import at, make_df
from tests.made_up import lot, lot_card, lot_list, sale_item, sale_list

FOUR_MINUTES = timedelta(minutes=4)


def append_raw_pages(spark, folder, pages):
    make_df(spark, schemas.RAW_PAGES, pages).coalesce(1).write.mode("append").parquet(
        str(folder)
    )


@given(st.datetimes(datetime(1950, 1, 1), datetime(2100, 1, 1)), st.integers(4, 10**7))
def test_seal_cutoff_lags_by_period_plus_less_than_one_seal_interval(now, seconds):
    period = timedelta(seconds=seconds)
    assert (
        period
        <= now - get_seal_cutoff(now, period)
        < period + period / SEALS_PER_PERIOD
    )
