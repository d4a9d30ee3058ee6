"""A weekly price index adjusted for item mix, so a week of expensive items doesn't inflate it.

The log of a lot's latest bid is modelled as mean + item effect + week effect, with a unit ridge
penalty on all effects. There are too many items to collect to the driver, but each item effect has
a closed form given the week effects. Substituting it leaves one equation per calendar week, whose
coefficients are sums over items. Spark computes the sums, and the small system is solved exactly.
"""

import json
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from bidtrail.operators.prices import latest_bids
from bidtrail.schemas import LOT_KEY
from bidtrail.sources.workspace import checkpoint

# Pickle the mapInArrow function by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def weekly_price_index(lots: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the price index for each week with priced lots, where 100 is the overall level."""
    items = checkpoint(_aggregate_items(lots, prices))
    week_sums = checkpoint(_compute_week_sums(items))
    effects = _solve_week_effects(
        week_sums.collect(), _compute_week_overlaps(items).collect()
    )
    effect = F.from_json(F.lit(json.dumps(effects)), "map<string,double>")[
        week_sums.week.cast("string")
    ]
    price_index = (100 * F.exp(effect)).alias("price_index")
    return week_sums.select("week", F.col("lots").alias("lot_count"), price_index)


def _solve_week_effects(weeks: list[Row], overlaps: list[Row]) -> dict[str, float]:
    """Solve the linear system for the week effects. It has one equation per week, regardless of lot count."""
    week_to_idx = {row.week: idx for idx, row in enumerate(weeks)}
    matrix = np.diag([row.lots + 1.0 for row in weeks])
    for week, other_week, overlap in overlaps:
        matrix[week_to_idx[week], week_to_idx[other_week]] -= overlap
    mean = sum(row.log_sum for row in weeks) / max(sum(row.lots for row in weeks), 1)
    effects = np.linalg.solve(
        matrix, [row.unexplained - mean * row.weight for row in weeks]
    )
    return {row.week.isoformat(): float(effect) for row, effect in zip(weeks, effects)}


def _aggregate_items(lots: DataFrame, prices: DataFrame) -> DataFrame:
    """Return one row per item, with its totals and an entry in ``cells`` for each week it was priced."""
    positive_bids = latest_bids(prices).filter(F.col("latest_bid") > 0)
    week = F.trunc(F.col("last_updated").cast("date"), "week")
    return (
        lots.filter(F.col("title").isNotNull())
        .join(positive_bids, LOT_KEY)
        .groupBy(F.lower("title").alias("item"), week.alias("week"))
        .agg(F.count("*").alias("lots"), F.sum(F.log("latest_bid")).alias("log_sum"))
        .groupBy("item")
        .agg(
            F.collect_list(F.struct("week", "lots", "log_sum")).alias("cells"),
            F.sum("lots").alias("item_lots"),
            F.sum("log_sum").alias("item_log_sum"),
        )
        .drop("item")
    )


def _compute_week_sums(items: DataFrame) -> DataFrame:
    """Compute each week's lot count and the residual of its log bids after removing item effects."""
    share = F.col("lots") / (F.col("item_lots") + 1)
    item_weeks = items.select("item_lots", "item_log_sum", F.inline("cells"))
    return item_weeks.groupBy("week").agg(
        F.sum("lots").alias("lots"),
        F.sum("log_sum").alias("log_sum"),
        F.sum(F.col("log_sum") - share * F.col("item_log_sum")).alias("unexplained"),
        F.sum(share).alias("weight"),
    )


def _compute_week_overlaps(items: DataFrame) -> DataFrame:
    """Compute the weighted item overlap for each pair of weeks."""
    partial_sums = items.select("cells").mapInArrow(
        _sum_overlaps, "week date, other date, overlap double"
    )
    return partial_sums.groupBy("week", "other").agg(F.sum("overlap"))


def _sum_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        item_weeks = batch["cells"].flatten()
        weeks = item_weeks.field("week").dictionary_encode()
        counts = np.zeros((len(batch), len(weeks.dictionary)))
        counts[batch["cells"].value_parent_indices(), weeks.indices] = item_weeks.field(
            "lots"
        )
        overlaps = counts.T @ (counts / (counts.sum(axis=1, keepdims=True) + 1))
        week_idx, other_idx = np.nonzero(overlaps)
        arrays = [
            weeks.dictionary.take(week_idx),
            weeks.dictionary.take(other_idx),
            overlaps[week_idx, other_idx],
        ]
        yield pa.record_batch(arrays, ["week", "other", "overlap"])
