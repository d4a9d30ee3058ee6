"""Summarise a batch's keys as range predicates for Parquet data skipping.

Joining on the batch's keys returns the right rows but requires a full scan. Tables are sorted by
key, so pushing down a few ranges that cover the keys lets the scan skip all other row groups and
pages. Only a bounded summary is collected to the driver, regardless of the number of keys.
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidtrail.schemas import STRING
from bidtrail.sources.workspace import checkpoint

MAX_RANGES = 24
# Above this many keys, adjacent keys are bucketed on the executors before ranges are chosen.
MAX_COLLECTED = 5_000
_KEY_PREFIX_BYTES = 24


class KeyRange(NamedTuple):
    low: bytes | int
    high: bytes | int
    first_run: int | None


@dataclass(frozen=True)
class KeyExtent:
    """Ranges covering every ``key`` value in a batch, plus statistics computed in the same pass.

    ``most_runs`` is the approximate maximum number of distinct runs for any one key.
    """

    key: str
    ranges: Sequence[KeyRange]
    has_null: bool
    first_run: int | None
    most_runs: int
    is_flagged: bool

    def covers(self, from_first_runs: bool = False) -> Column:
        """Build a predicate covering all the keys, optionally only from each range's first run onward."""
        predicates = [f"{self.key} IS NULL"] * self.has_null
        for low, high, first_run in self.ranges:
            in_range = f"{self.key} >= {_to_sql_literal(low)} AND {self.key} <= {_to_sql_literal(high)}"
            predicate = (
                f"{self.key} = {_to_sql_literal(low)}" if low == high else in_range
            )
            predicates.append(
                f"{predicate} AND run_id >= {first_run}L"
                if from_first_runs
                else predicate
            )
        return F.expr(" OR ".join(predicates) or "false")

    def follows(self, run_id: int | None) -> bool:
        """Return whether every run in the batch is later than ``run_id``."""
        return None in (self.first_run, run_id) or self.first_run > run_id


def compute_key_extent(
    df: DataFrame, key: str = "auction_id", flag: Column | None = None
) -> KeyExtent:
    """Summarise a string or integer ``key``, run_id if present, and whether any row matches ``flag``."""
    is_string = df.schema[key].dataType == STRING
    run_sql = "run_id" if "run_id" in df.columns else "bigint(NULL)"
    key_stats = df.groupBy(
        F.col(key).cast("binary" if is_string else "long").alias("low")
    ).agg(
        F.expr(f"min({run_sql}) AS first_run"),
        F.expr(f"approx_count_distinct({run_sql}, 0.2) AS runs"),
        F.bool_or(F.lit(False) if flag is None else flag).alias("flagged"),
    )
    # More keys need more rounds of bucketing. Checkpoint so that the input is scanned only once.
    key_stats = checkpoint(key_stats)
    buckets = key_stats.selectExpr("*", "low AS high")
    digits = 1
    while len(collected := buckets.limit(MAX_COLLECTED + 1).collect()) > MAX_COLLECTED:
        digits *= 2
        prefix_sql = f"substring(low, 1, length(low) - {digits})"
        buckets = key_stats.groupBy(
            F.expr(prefix_sql if is_string else f"low >> {min(4 * digits, 63)}")
        ).agg(
            *(F.min(name).alias(name) for name in ("low", "first_run")),
            *(F.max(name).alias(name) for name in ("runs", "flagged")),
            F.max("low").alias("high"),
        )
    ranges = [
        KeyRange(row.low, row.high, row.first_run)
        for row in collected
        if row.low is not None
    ]
    return KeyExtent(
        key,
        _merge_ranges(sorted(ranges, key=lambda key_range: key_range.low)),
        len(ranges) < len(collected),
        _min_first_run(collected),
        max((row.runs for row in collected), default=0),
        any(row.flagged for row in collected),
    )


def _merge_ranges(ranges: list[KeyRange]) -> list[KeyRange]:
    """Merge sorted ranges into at most ``MAX_RANGES``, splitting at the widest gaps."""

    def gap_before(idx: int) -> int:
        return _key_to_int(ranges[idx].low) - _key_to_int(ranges[idx - 1].high)

    split_points = sorted(
        heapq.nlargest(MAX_RANGES - 1, range(1, len(ranges)), key=gap_before)
    )
    groups = (
        ranges[start:end]
        for start, end in pairwise([0, *split_points, len(ranges)])
        if ranges
    )
    return [
        KeyRange(group[0].low, max(r.high for r in group), _min_first_run(group))
        for group in groups
    ]


def _min_first_run(entries: Sequence) -> int | None:
    return min(
        (entry.first_run for entry in entries if entry.first_run is not None),
        default=None,
    )


def _key_to_int(key: bytes | int) -> int:
    if isinstance(key, int):
        return key
    return int.from_bytes(key[:_KEY_PREFIX_BYTES].ljust(_KEY_PREFIX_BYTES, b"0"))


def _to_sql_literal(key: bytes | int) -> str:
    if isinstance(key, int):
        return f"{key}L"
    return f"'{key.decode()}'" if key.isalnum() else f"string(x'{key.hex()}')"
