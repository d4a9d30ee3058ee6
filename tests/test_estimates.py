"""Check sketches against exact counts, and models against held-out lots or a closed-form solution."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml import Estimator

from bidtrail import schemas
from bidtrail.models import behaviour, listing
from bidtrail.queries import estimates
from bidtrail.queries.shared_sql import LATEST_BIDS, PRICED_LOTS
from bidtrail.reports.estimates import QUANTILES
from tests.by_hand_sync import get_lot_key
from tests.helpers import (
    assert_same_rows,
    at,
    make_df,
    read_parquet_rows,
    collect_rows,
    run_duckdb_query,
)
from tests.made_up import lot, make_price


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_distinct_lot_estimates(spark, folder):
    lots = defaultdict(set)
    for row in read_parquet_rows(folder, "lot_sightings"):
        seller = row["auctioneer"]
        day = row["seen_at"].date()
        groups = [
            ("seller_day", seller, day),
            ("seller", seller, None),
            ("day", None, day),
        ]
        for group in [*groups, ("all", None, None)] if seller else []:
            lots[group].add(get_lot_key(row))
    actual = {
        row[:3]: row[3]
        for row in estimates.approx_distinct_lots(spark, folder).collect()
    }
    assert actual == pytest.approx(
        {g: len(keys) for g, keys in lots.items()}, rel=0.05, abs=2
    )


def test_bid_quantile_estimates(spark, folder):
    sql = f"FROM {LATEST_BIDS} LEFT JOIN stored_sales USING (auction_id) WHERE latest_bid >= 0"
    bids = defaultdict(list)
    for row in run_duckdb_query(folder, sql):
        bids[row["state"], row["auction_type"]].append(row["latest_bid"])
    for row in estimates.approx_bid_quantiles(spark, folder).collect():
        group_bids = np.array(bids.pop((row.state, row.auction_type)))
        assert row.lot_count == len(group_bids)
        for name, quantile in QUANTILES.items():
            assert row[name] in group_bids
            assert (group_bids < row[name]).sum() <= (quantile + 0.005) * len(
                group_bids
            ) + 1
            assert (group_bids <= row[name]).sum() >= (quantile - 0.005) * len(
                group_bids
            ) - 1
    assert not bids


def test_busiest_sale_estimates(spark, folder):
    counts = Counter(
        row["auction_id"] for row in read_parquet_rows(folder, "lot_sightings")
    )
    total = counts.total()
    actual = estimates.approx_busiest_sales(spark, folder).collect()
    assert {sale for sale, n in counts.items() if n >= total / 100} <= {
        row[0] for row in actual
    }
    for sale, estimate, total_rows in actual:
        assert total_rows == total
        assert abs(estimate - counts[sale]) <= total / 200 <= counts[sale]


def test_price_index_matches_closed_form_ridge_regression(spark, sample_folder):
    lots = run_duckdb_query(
        sample_folder, f"FROM {PRICED_LOTS} WHERE title IS NOT NULL AND latest_bid > 0"
    )
    days = [row["last_updated"].date() for row in lots]
    weeks, week_idx = np.unique(
        [d - timedelta(d.weekday()) for d in days], return_inverse=True
    )
    items, item_idx = np.unique(
        [row["title"].lower() for row in lots], return_inverse=True
    )
    design = np.hstack([np.eye(len(weeks))[week_idx], np.eye(len(items))[item_idx]])
    log_bids = np.log([row["latest_bid"] for row in lots])
    ridge = design.T @ design + np.eye(design.shape[1])
    effects = np.linalg.solve(ridge, design.T @ (log_bids - log_bids.mean()))
    expected = [
        {
            "week": week_start,
            "lot_count": int(count),
            "price_index": 100 * math.exp(effect),
        }
        for week_start, count, effect in zip(weeks, np.bincount(week_idx), effects)
    ]
    assert_same_rows(estimates.weekly_price_index(spark, sample_folder), expected)


def test_price_model_beats_mean_baseline_on_held_out_lots(spark, folder):
    lots = run_duckdb_query(folder, f"FROM {PRICED_LOTS} WHERE scraped_at IS NOT NULL")
    train_lots = [row for row in lots if row["scraped_at"] < estimates.TRAINING_CUTOFF]
    baseline = np.mean(
        [math.log(row["latest_bid"]) for row in train_lots if row["latest_bid"]]
    )
    scored = estimates.lot_price_model(spark, folder).collect()
    actual, predicted = np.log(
        [(r.latest_bid, r.predicted_bid) for r in scored if r.latest_bid]
    ).T

    assert len(scored) == len(lots) - len(train_lots)
    assert all(0 < row.predicted_bid < math.inf for row in scored)
    assert np.linalg.norm(predicted - actual) <= 0.7 * np.linalg.norm(baseline - actual)


def test_risk_model_ranks_held_out_lots_without_bids_higher(spark, folder):
    prices = read_parquet_rows(folder, "lot_prices")
    lots_with_bids = {get_lot_key(row) for row in prices if row["bid"] is not None}
    scored = estimates.no_bid_risk_model(spark, folder).collect()
    positives, negatives = (
        np.array([r.risk for r in scored if r.no_bid == x]) for x in (True, False)
    )

    assert all(
        row.no_bid == (get_lot_key(row) not in lots_with_bids) and 0 <= row.risk <= 1
        for row in scored
    )
    assert (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2 >= 0.62


@pytest.mark.parametrize("earlier_lots", [0, 1, 2])
def test_models_score_edge_case_lots_with_little_or_no_training_data(
    spark, earlier_lots
):
    train_lots = [
        lot(str(n), title=f"Anvil {n}", scraped_at=at(-1)) for n in range(earlier_lots)
    ]
    held_out_lots = [
        lot("a", scraped_at=at(0)),
        lot("b", title="Unheard", scraped_at=at(0)),
    ]
    tables = (
        make_df(spark, schemas.SALES, []),
        make_df(spark, schemas.LOTS, [*train_lots, *held_out_lots, lot("undated")]),
        make_df(
            spark,
            schemas.LOT_PRICES,
            [make_price(0, 40.0, lot_id="0"), make_price(0, 1e9, lot_id="a")],
        ),
    )
    predicted = [
        row.predicted_bid for row in listing.predict_prices(*tables, at(0)).collect()
    ]
    risks = [row.risk for row in listing.predict_no_bid_risk(*tables, at(0)).collect()]
    assert predicted == pytest.approx([40.0 if train_lots else 1.0] * 2)
    assert len(risks) == 2 and all(0 <= risk <= 1 for risk in risks)


@pytest.mark.parametrize(
    "query", [estimates.lot_price_model, estimates.no_bid_risk_model]
)
def test_training_converges_before_max_iterations(
    spark, sample_folder, monkeypatch, query
):
    fit, models = Estimator.fit, []
    monkeypatch.setattr(
        Estimator, "fit", lambda *args: models.append(fit(*args)) or models[-1]
    )
    query(spark, sample_folder)
    *_, previous_loss, final_loss = models[0].summary.objectiveHistory
    assert models[0].summary.totalIterations < models[0].getMaxIter()
    assert previous_loss - final_loss <= 1e-5 * final_loss


def squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_clustering_cost_is_comparable_to_kmeans_with_restarts(spark, folder):
    times = defaultdict(set)
    for row in read_parquet_rows(folder, "lot_prices"):
        times[get_lot_key(row)].add(row["scraped_at"])
    clustered = collect_rows(estimates.bidding_pattern_clusters(spark, folder))
    assert {get_lot_key(row) for row in clustered} == {
        key for key in times if len(times[key]) >= 5
    }
    points = np.array(
        [[row[name] for name in behaviour.SHARE_COLUMNS] for row in clustered]
    )
    for row, shares in zip(clustered, points):
        lot_times = sorted(times[get_lot_key(row)])
        quarters = [
            min(4 * (time - lot_times[0]) // (lot_times[-1] - lot_times[0]), 3)
            for time in lot_times
        ]
        assert np.allclose(shares, np.bincount(quarters) / len(lot_times))

    labels = np.array([row["cluster"] for row in clustered])
    distances = squared_distances_to_centroids(points, labels)
    assert (
        set(labels) == {0, 1, 2, 3}
        and (distances.argmin(axis=1) == labels).mean() >= 0.95
    )
    for seed in range(10):
        reference_labels = np.random.default_rng(seed).integers(4, size=len(points))
        for _ in range(30):
            reference_labels = squared_distances_to_centroids(
                points, reference_labels
            ).argmin(axis=1)
        reference_cost = (
            squared_distances_to_centroids(points, reference_labels).min(axis=1).sum()
        )
        assert distances[np.arange(len(points)), labels].sum() <= 1.4 * reference_cost


def test_four_imbalanced_patterns_produce_four_clusters(spark):
    early = [0, 1, 2, 3, 400]
    steady = list(range(0, 401, 10))
    patterns = [early] * 50 + [steady, [*steady, 1], [*steady, 1, 2]]
    prices = [
        make_price(s, None, lot_id=str(n))
        for n, seconds in enumerate(patterns)
        for s in seconds
    ]
    clustered_df = behaviour.timing_clusters(make_df(spark, schemas.LOT_PRICES, prices))
    assert sorted(Counter(row.cluster for row in clustered_df.collect()).values()) == [
        1,
        1,
        1,
        50,
    ]


def test_anomalous_bidding_scores_higher_than_normal_bidding(spark):
    histories = {
        None: [100, 110, 120, 135, 150, 165, 180, 200, 220, 240, 265, 290, 320],
        "mistyped_amount": [100, 110, 1200, 130, 140],
        "pushed_and_withdrawn": [100, 110, 160, 110, 120],
        "outsized_raise": [100, 110, 400, 440],
        "withdrawn": [100, None],
    }
    prices = [
        make_price(60 * minute, bid, lot_id=str(reason))
        for reason, bids in histories.items()
        for minute, bid in enumerate(bids)
    ]
    scores_df = behaviour.suspicion_scores(
        make_df(spark, schemas.LOTS, []), make_df(spark, schemas.LOT_PRICES, prices * 2)
    )
    ranked = scores_df.orderBy(scores_df.score.desc()).collect()
    assert [row.main_reason for row in ranked] == [*behaviour.SIGNAL_WEIGHTS, None]
    assert (
        all(row.lot_id == str(row.main_reason) for row in ranked)
        and ranked[-1].score == 0
    )


def test_suspicion_scores_rank_lots_flagged_by_reviewers_higher(spark, data_root):
    folder = str(data_root / "sf0.1")
    scored = collect_rows(estimates.suspicious_bid_scores(spark, folder))
    scores = {get_lot_key(row): row["score"] for row in scored}
    reviews = [
        r
        for r in read_parquet_rows(folder, "bid_reviews")
        if r["verdict"] and get_lot_key(r) in scores
    ]
    negatives, positives = (
        np.array(
            [
                scores[get_lot_key(r)]
                for r in reviews
                if (r["verdict"] == "fine") == is_fine
            ]
        )
        for is_fine in (True, False)
    )
    roc_auc = (np.sign(positives[:, np.newaxis] - negatives).mean() + 1) / 2
    print(f"area under the curve {roc_auc:.3f} on {len(positives)} objections")
    assert len(positives) > 100 and roc_auc >= 0.75
