"""Bid change detection on a stream of lot links, with each lot's last bid in Spark's state store."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from bidtrail.functions.bids import BID_TOLERANCE
from bidtrail.operators.prices import LINK_COLUMNS
from bidtrail.schemas import (
    DOUBLE,
    LONG,
    LOT_ID_COLUMNS,
    LOT_IDS,
    TIMESTAMP_NTZ,
    columns,
)

# Checkpointed state is keyed by shard, so this must not change when a query is restarted.
NUM_SHARDS = 4_096

_CHANGES_SCHEMA = columns(
    LOT_IDS, run_id=LONG, bid=DOUBLE, previous_bid=DOUBLE, scraped_at=TIMESTAMP_NTZ
)
_STATE_SCHEMA = columns(lots=ArrayType(columns(LOT_IDS, run_id=LONG, bid=DOUBLE)))
_SIGHTING_COLUMNS = [
    "run_id",
    "page_pos",
    "current_bid",
    "scraped_at",
    "purged_through",
]
# A null bid is represented as NaN in pandas and converted back to null on output.
_INITIAL_LOT_STATE = (-math.inf, math.nan)


def detect_bid_changes(links: DataFrame) -> DataFrame:
    """Emit a row for each run where the bid on a lot's last link differs from the last one emitted.

    Runs up to a lot's last change are ignored, even if redelivered. Runs up to the links'
    ``purged_through`` are also ignored, and any bid from those runs is evicted from state.

    The per-group overhead of calling Python far exceeds the cost of processing one lot, so lots are
    hashed into ``NUM_SHARDS`` groups, each with one state entry. A batch touches only its own lots'
    shards, and a task holds one value per lot and run of one shard, regardless of the link count.
    """

    def update_shard_state(
        _: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        previous_states = {
            tuple(lot): (run_id, bid)
            for *lot, run_id, bid in (state.getOption or [[]])[0]
        }
        lot_states = dict(previous_states)
        sightings = defaultdict(dict)
        changes = []
        for pdf in pdf_iter:
            lots = zip(*(pdf[name].tolist() for name in LOT_ID_COLUMNS))
            sighting_rows = zip(*(pdf[name].to_numpy() for name in _SIGHTING_COLUMNS))
            for lot, (run_id, *link, purged_through) in zip(lots, sighting_rows):
                if (
                    cutoff_run_id := lot_states.get(lot, _INITIAL_LOT_STATE)[0]
                ) <= purged_through:
                    cutoff_run_id = purged_through
                    lot_states.pop(lot, None)
                if (
                    run_id > cutoff_run_id
                    and link[0] >= sightings[lot].get(run_id, link)[0]
                ):
                    sightings[lot][run_id] = link
        for lot, links_by_run in sightings.items():
            last_bid = lot_states.get(lot, _INITIAL_LOT_STATE)[1]
            for run_id, (_, bid, scraped_at) in sorted(links_by_run.items()):
                if abs(bid - last_bid) > BID_TOLERANCE or math.isnan(bid) != math.isnan(
                    last_bid
                ):
                    changes.append((*lot, run_id, bid, last_bid, scraped_at))
                    last_bid = float(bid)
                    lot_states[lot] = int(run_id), last_bid
        if previous_states and not lot_states:
            state.remove()
        elif changes or len(lot_states) < len(previous_states):
            state.update(
                ([(*lot, *lot_state) for lot, lot_state in lot_states.items()],)
            )
        if changes:
            yield pd.DataFrame(changes, columns=_CHANGES_SCHEMA.names)

    shard = F.pmod(F.xxhash64(*LOT_ID_COLUMNS), F.lit(NUM_SHARDS)).alias("shard")
    by_shard = links.select(shard, *LINK_COLUMNS, "purged_through").groupBy("shard")
    no_timeout = GroupStateTimeout.NoTimeout
    return by_shard.applyInPandasWithState(
        update_shard_state, _CHANGES_SCHEMA, _STATE_SCHEMA, "append", no_timeout
    )
