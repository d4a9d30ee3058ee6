import math
import random
from collections import Counter
from itertools import combinations
from operator import itemgetter

import numpy as np
import pytest

from bidtrail.llm.robust import (
    chi_square_cdf,
    chi_square_quantile,
    fit_mcd,
    with_mahalanobis_distance,
)
from bidtrail.llm.rules import apply_quality_rules, compute_text_statistics
from tests.helpers import read_parquet_rows
from tests.llm.corpus import (
    VOCABULARY,
    documents,
    generate_text,
    build_rows_with_edge_cases,
    split_words,
)


def compute_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        pos + n
        for pos, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_python_reference(spark):
    rng = random.Random(11)
    line = generate_text(rng, 9)
    texts = [
        f"{line}\n \n{line}\n \n{line}\r",
        "a " * 8,
        "a " * 9,
        "#*$%&|<> +",
        "ab " * 30_000,
    ]
    texts += [" ".join(rng.choices(["a,", ",a", ","], k=300)) for _ in range(20)]
    docs_df = documents(spark, build_rows_with_edge_cases(texts)).selectExpr(
        "text", "text AS original"
    )
    for original, *counts in compute_text_statistics(docs_df, "original").collect():
        assert tuple(counts[:5]) == compute_text_stats(original)


@pytest.mark.parametrize(
    ("share", "degrees", "value"), [(0.975, 2, 7.3778), (0.999, 6, 22.4577)]
)
def test_chi_square_quantiles_match_reference_values(share, degrees, value):
    assert chi_square_quantile(share, degrees) == pytest.approx(value, abs=1e-3)


def test_mcd_converges_to_minimum_determinant_subset(spark):
    rng = np.random.default_rng(12)
    points = np.vstack(
        [rng.normal(size=(12, 2)) @ [[1, 0.8], [0, 0.3]], rng.normal(6, 1, (4, 2))]
    )
    points[12:, 1] *= -1
    rows = [("g", point) for point in points.tolist()] + [("constant", [1.0, 1.0])] * 5
    points_df = spark.createDataFrame(rows, "peers string, x array<double>")
    fits_df = fit_mcd(points_df, [1e-4, 1e-4], support=0.75)
    actual = with_mahalanobis_distance(points_df.join(fits_df, "peers"), 2).collect()

    subsets = (points[list(indices)] for indices in combinations(range(16), 12))
    best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
    scatter = (
        np.cov(best_subset.T, bias=True)
        * 0.75
        / chi_square_cdf(chi_square_quantile(0.75, 2), 4)
    )
    for row in actual:
        deviation = row.x - best_subset.mean(axis=0)
        expected = (
            deviation @ np.linalg.solve(scatter, deviation) if row.peers == "g" else 0
        )
        assert row.distance == pytest.approx(expected, rel=1e-4, abs=1e-9)


def test_outliers_are_detected_per_language_and_source(spark):
    rng = random.Random(13)

    def generate_table_text():
        return generate_text(rng, 80).replace(" ", " | ")

    # Synthetic low-quality text: pipe-delimited words, typical of one source but only a fifth of the language.
    rows = [
        (n, generate_text(rng, 80) if n % 10 else generate_table_text(), "en", "web")
        for n in range(100, 600)
    ]
    rows += [(n, generate_table_text(), "en", None) for n in range(600, 670)]
    rows += [
        (700, generate_table_text(), "en", "tiny"),
        (701, generate_text(rng, 80), "en", "tiny"),
    ]
    rows += [
        (702, generate_text(rng, 19), "en", "web"),
        (703, (generate_text(rng, 10) + " ") * 3, "en", "web"),
    ]
    rows += build_rows_with_edge_cases([generate_text(rng, 80)])
    actual = apply_quality_rules(documents(spark, rows)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(row[0] for row in rows)
    retained_ids = {row.doc_id for row in actual if row.kept}
    inlier_ids = {*(n for n in range(100, 600) if n % 10), *range(600, 670), 701}
    assert retained_ids & set(range(100, 800)) == inlier_ids
    assert {0, None, 9_000} <= retained_ids
    assert {row.doc_id for row in actual if row.base_failed} == {
        1,
        2,
        3,
        4,
        5,
        702,
        703,
        9_001,
    }


def vector(text):
    words = split_words(text)
    n_words, n_chars, n_symbols, _, n_repeated = compute_text_stats(text)
    if n_words < 20 or 100 * n_repeated > 30 * n_words:
        return None
    n_chunks = math.ceil(n_words / 1000)
    chunk_size = math.ceil(n_words / n_chunks)
    n_distinct = sum(
        len(set(words[pos : pos + chunk_size])) for pos in range(0, n_words, chunk_size)
    )
    arcsine_ratios = np.arcsin(
        np.sqrt([n_symbols / n_chars, sum(map(str.isupper, text)) / n_chars])
    )
    lexical_diversity = math.log(n_distinct / n_chunks, n_words / n_chunks)
    return n_words, math.log(n_chars / n_words), *arcsine_ratios, lexical_diversity


def compute_expected_distances(vectors, groups):
    """Compute hierarchical MCD distances in NumPy. Each C-step selects exactly the nearest 75% of rows."""
    lengths, x = vectors[:, 0], vectors[:, 1:]
    weights = lengths / (lengths + np.exp(np.log(lengths).mean()))
    augmented = np.insert(x, 0, 1, 1)
    variance_floors = x.var(axis=0)
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 4), 6)

    def estimate_params(moments, floor_scale=1.0):
        centre = moments[0, 1:] / moments[0, 0]
        scatter = consistency_factor * (
            moments[1:, 1:] - np.outer(centre, moments[0, 1:])
        )
        return centre, scatter + np.diag(
            floor_scale * variance_floors * (np.diag(scatter) <= 1e-6 * variance_floors)
        )

    def compute_distances(indices, centre, scatter):
        deviations = x[indices] - centre
        return weights[indices] * (
            deviations * np.linalg.solve(scatter, deviations.T).T
        ).sum(axis=1)

    def fit(indices, params, prior=0, prior_weight=0):
        steps = [(math.inf, None)]
        while len(steps) < 2 or steps[-1][0] < steps[-2][0] - 0.01:
            support = indices[
                np.argsort(compute_distances(indices, *params))[
                    : math.ceil(0.75 * len(indices))
                ]
            ]
            sums = (
                augmented[support].T * weights[support] @ augmented[support]
                + prior_weight * prior
            )
            moments = sums / (len(support) + prior_weight)
            steps.append(
                (np.linalg.slogdet(estimate_params(moments, 1e-6)[1])[1], moments)
            )
            params = estimate_params(moments)
        return min(steps, key=itemgetter(0))

    all_indices = np.arange(len(x))
    distances = np.zeros(len(x))
    centre, full_scatter = estimate_params(augmented.T * weights @ augmented / len(x))
    initial_params = (centre, np.diag(variance_floors)), (centre, full_scatter)
    _, corpus_moments = min(
        (fit(all_indices, params) for params in initial_params), key=itemgetter(0)
    )
    for group in np.unique(groups, axis=0):
        moments = corpus_moments
        for indices in (
            all_indices[groups[:, 0] == group[0]],
            all_indices[(groups == group).all(axis=1)],
        ):
            _, moments = fit(indices, estimate_params(moments), moments, 100)
        distances[indices] = compute_distances(indices, *estimate_params(moments))
    return distances


def test_quality_rules_match_numpy_reference_for_large_and_small_groups(
    spark, sample_folder
):
    docs = read_parquet_rows(sample_folder, "documents")
    rows = [
        (d["doc_id"], d["text"], d["lang"], d["source"] * (d["doc_id"] % 2))
        for d in docs
    ]
    featurized_rows = [(row, result) for row in rows if (result := vector(row[1]))]
    groups = np.array([row[2:] for row, _ in featurized_rows])
    group_sizes = np.unique(groups, axis=0, return_counts=True)[1]
    expected = compute_expected_distances(
        np.array([result for _, result in featurized_rows]), groups
    )

    result = {
        row.doc_id: row for row in apply_quality_rules(documents(spark, rows)).collect()
    }
    scored_rows = [result[row[0]] for row, _ in featurized_rows]
    assert group_sizes.min() == 1 and group_sizes.max() > 200
    assert [row.kept for row in scored_rows] == list(
        expected <= chi_square_quantile(0.999, 4)
    )
    np.testing.assert_allclose(
        [row.distance for row in scored_rows], expected, rtol=0.1, atol=0.1
    )


def test_rejects_outlier_detectable_only_by_feature_correlation(spark):
    rng = random.Random(15)

    def build_text(n_long_words, n_capitalized):
        """Build a synthetic text. In this corpus, long-word and capitalized-word counts are correlated."""
        words = rng.sample([word for word in VOCABULARY if len(word) == 3], 200)
        words[:n_long_words] = [word * 2 for word in words[:n_long_words]]
        return " ".join(
            [*map(str.capitalize, words[:n_capitalized]), *words[n_capitalized:]]
        )

    inlier_counts = [
        (count, count + rng.randint(-4, 4))
        for count in rng.choices(range(40, 160), k=300)
    ]
    texts = [
        build_text(*counts)
        for counts in [*inlier_counts, (70, 130), (70, 70), (130, 130)]
    ]
    result_df = apply_quality_rules(documents(spark, enumerate(texts)))
    kept_by_id = dict(result_df.select("doc_id", "kept").collect())
    assert [kept_by_id[n] for n in (300, 301, 302)] == [False, True, True]
    *inliers, outlier = map(vector, texts[:301])
    assert (
        abs(outlier - np.mean(inliers, axis=0)) <= 2 * np.std(inliers, axis=0) + 1e-9
    ).all()
