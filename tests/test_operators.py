"""Test operators that split large groups against naive reference implementations."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from bidtrail import schemas
from bidtrail.operators import medians, sequences
from bidtrail.operators.components import connected_components
from bidtrail.operators.keyed import build_bitmap_filter
from bidtrail.reports.bidding import retractions
from bidtrail.reports.estimates import distinct_lots
from bidtrail.schemas import DOUBLE, LONG, STRING, columns
from bidtrail.session import settings
from tests.helpers import assert_same_rows, at, make_df
from tests.made_up import make_price


@pytest.mark.parametrize("chunk_length", [100, 1, 7])
def test_chunked_windows_match_sequential_scan_per_key(spark, chunk_length):
    rng = random.Random(3)
    rows = [
        {"key": key, "turn": turn, "value": rng.choice([None, 1, 2, 9])}
        for key, length in enumerate([1, 2, 60])
        for turn in sorted(rng.sample(range(100), length))
    ]
    value = F.col("value")
    result_df = sequences.with_chunked_windows(
        make_df(spark, columns(key=LONG, turn=LONG, value=LONG), rows),
        ["key"],
        ["turn"],
        F.floor(F.col("turn") / chunk_length),
        before=sequences.lag_struct("value"),
        after=sequences.lead_struct("value"),
        highest=sequences.max_before(value),
        lowest=sequences.min_before(value),
        so_far=sequences.sum_before(value),
        place=sequences.position(),
        overall=sequences.total(F.lit(1)),
    )

    expected = []
    for row in rows:
        group = [other for other in rows if other["key"] == row["key"]]
        index = group.index(row)
        preceding = [
            other["value"] for other in group[:index] if other["value"] is not None
        ]
        neighbours = [None, *({"value": other["value"]} for other in group), None]
        expected.append(
            row
            | {"before": neighbours[index], "after": neighbours[index + 2]}
            | {
                "highest": max(preceding, default=None),
                "lowest": min(preceding, default=None),
            }
            | {"so_far": sum(preceding), "place": index, "overall": len(group)}
        )
    assert_same_rows(result_df, expected)


def test_bands_are_monotonic_and_balance_distinct_values(spark):
    df = spark.range(3_000).select(
        F.greatest(F.col("id") ** 3, F.lit(8e9)).alias("value")
    )
    assert df.select(sequences.bands(df, "value")).distinct().collect() == [(0,)]
    with settings(spark, {sequences.BAND_SETTING: "100"}):
        band = sequences.bands(df, "value")
    band_ids = [
        row[1] for row in df.distinct().select("value", band).orderBy("value").collect()
    ]
    assert (
        band_ids == sorted(band_ids) and max(map(band_ids.count, set(band_ids))) <= 120
    )


def test_leave_one_out_medians_match_reference(spark):
    rng = random.Random(4)
    rows = [
        {
            "kind": rng.choice("aaaaaaab"),
            "part": rng.choice("ppppqrs"),
            "bid": float(bid),
        }
        for bid in rng.choices([5] * 60 + list(range(100)), k=600)
    ] + [{"kind": "lone", "part": "p", "bid": 1.0}]
    keys = [
        {"kind": k, "part": p} for k in ("a", "b", "lone", "unknown") for p in "pqrsz"
    ]
    schema = columns(kind=STRING, part=STRING, bid=DOUBLE)
    result_df = medians.compute_leave_one_out_medians(
        make_df(spark, schema, rows),
        make_df(spark, schema, keys),
        "kind",
        "part",
        "bid",
        F.lit(0),
    )

    expected = []
    for key in keys:
        bids = [
            r["bid"]
            for r in rows
            if r["kind"] == key["kind"] and r["part"] != key["part"]
        ]
        if bids:
            expected.append(
                key | {"size": len(bids), "median": statistics.median(bids)}
            )
    assert_same_rows(result_df, expected)


def test_empty_input_returns_grand_total_row(spark):
    empty_df = make_df(spark, schemas.LOT_SIGHTINGS, [])
    assert distinct_lots(empty_df).collect() == [("all", None, None, 0)]


def test_connected_components_merge_long_chains_across_tasks(spark, monkeypatch):
    monkeypatch.setattr("bidtrail.operators.components._BATCHES_PER_COMBINE", 1)
    rng = random.Random(5)
    nodes = rng.sample(range(10_000), 130)
    chain = nodes[:80]
    star = nodes[80:128]
    pair = nodes[128:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
    ]
    rng.shuffle(edges)
    edges_df = make_df(
        spark, columns(a=LONG, b=LONG), [{"a": a, "b": b} for a, b in edges]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        roots = connected_components(edges_df).collect()
    expected = [
        (n, min(group))
        for group in (chain, star, pair)
        for n in group
        if n != min(group)
    ]
    assert sorted(roots) == sorted(expected)


def test_retractions_find_recoveries_with_unbounded_lookahead(spark):
    rng = random.Random(6)
    bids = [rng.choice([None, float(rng.randrange(500))]) for _ in range(1_024)]
    history = [make_price(3_600 * hour, bid) for hour, bid in enumerate(bids)]
    expected = {}
    for hour, (prev, bid) in enumerate(zip(bids, bids[1:]), 1):
        if prev is not None and (bid is None or bid < prev):
            recoveries = (
                h
                for h in range(hour, len(bids))
                if bids[h] is not None and bids[h] >= prev
            )
            expected[at(3_600 * hour)] = next((at(3_600 * h) for h in recoveries), None)
    result_df = retractions(make_df(spark, schemas.LOT_PRICES, history))
    assert dict(result_df.select("scraped_at", "recovered_at").collect()) == expected


@pytest.mark.parametrize("count", [0, 1, 3_000])
def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark, count):
    df = spark.range(30_000).selectExpr("id", "string(nullif(id, 0)) AS key")
    filtered_df = df.filter(build_bitmap_filter("key", df.filter(f"id < {count}")))
    assert (
        filtered_df.filter(f"id < {count}").count() == count
        and filtered_df.count() < count + 600
    )
