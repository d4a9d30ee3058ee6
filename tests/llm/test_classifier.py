import math
import random

import numpy as np
import pyarrow as pa
import pytest

from bidtrail.llm import classifier
from tests.llm.corpus import documents, generate_text, build_rows_with_edge_cases


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(80, 4))
    targets = np.sign(points @ [1, -2, 0, 0.5] + 0.4 + rng.normal(size=80))
    examples = [(target, np.arange(4), point) for target, point in zip(targets, points)]
    solution = np.append(
        *classifier.dual_coordinate_descent(examples, 4, cost=0.5, tolerance=1e-7)
    )

    def objective(weights):
        margins = targets * (points @ weights[:4] + weights[4])
        return weights @ weights / 2 + 0.5 * np.maximum(1 - margins, 0).sum()

    perturbed_solutions = solution + rng.normal(size=(2_000, 5)) * 0.01
    assert objective(solution) <= min(map(objective, perturbed_solutions)) + 1e-6


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["b a", None, "", "a a B!", "a", " b\ta\n"]
    doc_indices, features = classifier.extract_ngram_indicators(pa.array(texts))
    unbatched = [
        classifier.extract_ngram_indicators(pa.array([text], pa.string()))[1]
        for text in texts
    ]
    assert [list(features[doc_indices == n]) for n in range(len(texts))] == list(
        map(list, unbatched)
    )
    assert list(unbatched[0]) == list(unbatched[5]) and list(unbatched[1]) == list(
        unbatched[2]
    )


def ngrams_by_hand(text):
    """Return a text's unhashed features: word n-grams, word-shape n-grams and a length bucket."""

    def classify_byte(byte):
        char = bytes([byte])
        letter_class = (
            "A" if char.isupper() else "a" if char.islower() or byte > 127 else None
        )
        return "0" if char.isdigit() else letter_class or char

    words = text.encode().split()
    shapes = [
        (classify_byte(w[0]), classify_byte(w[-1]), w == prev)
        for prev, w in zip([None, *words], words)
    ]
    return {int(math.log2(len(words) + 1))} | {
        tuple(tokens[start : start + size])
        for tokens, max_size in ((words, 2), (shapes, 3))
        for size in range(1, max_size + 1)
        for start in range(len(tokens) - size + 1)
    }


def test_scores_match_dense_reference_model_on_unhashed_ngrams(spark):
    rng = random.Random(3)
    # Synthetic low-quality text: add "!!" and a capital letter at a varying number of word breaks.
    texts = [
        generate_text(rng, 8).replace(" ", "!! A", n % 2 * rng.randint(1, 4))
        for n in range(40)
    ]
    train_ids = range(30)
    targets = np.array([1, -1] * 15)
    features = list(set().union(*map(ngrams_by_hand, texts[:30])))
    indicators = np.array(
        [[f in ngrams for f in features] for ngrams in map(ngrams_by_hand, texts)]
    )
    pos_counts, neg_counts = (
        indicators[:30][targets == target].sum(axis=0) for target in (1, -1)
    )
    likelihoods = [
        (count + 1) / (count.sum() + classifier.NUM_FEATURES)
        for count in (pos_counts, neg_counts)
    ]
    scaled = indicators * np.log(likelihoods[0] / likelihoods[1])
    points = np.insert(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), 0, 1, axis=1
    )
    signed_points = points[:30] * targets[:, np.newaxis]
    duals = np.zeros(30)
    gram = signed_points @ signed_points.T
    for _ in range(20_000):
        duals = np.clip(duals + (1 - gram @ duals) / np.trace(gram), 0, 10)

    labels = create_labels_df(spark, [(n, 1 - n % 2) for n in train_ids])
    model = classifier.fit_quality_model(documents(spark, enumerate(texts)), labels)
    expected = 1 / (1 + np.exp(-3 * points @ (duals @ signed_points)))
    np.testing.assert_allclose(model.scores(pa.array(texts)), expected, atol=0.03)


def test_ratios_use_all_labeled_rows_and_scores_use_full_text(spark):
    rng = random.Random(2)
    # Synthetic low-quality text: ordinary words separated by pipes.
    texts = [
        generate_text(rng, 40).replace(" ", " " if n % 3 else " | ") for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(60)]
    ignored_labels = [
        (None, 1),
        (60, None),
        (61, 7),
        (62, 0),
        (62, 1),
        (777, 0),
        labels[0],
    ]
    rows = build_rows_with_edge_cases(texts)
    docs = documents(spark, rows)
    model = classifier.fit_quality_model(
        docs, create_labels_df(spark, labels + ignored_labels), max_rows=20
    )

    counts = np.ones((2, classifier.NUM_FEATURES))
    for n, label in labels:
        counts[label, classifier.extract_ngram_indicators(pa.array([texts[n]]))[1]] += 1
    ratios = np.log(counts[1] / counts[1].sum() / counts[0] * counts[0].sum())
    np.testing.assert_allclose(
        model.ratios, ratios * (counts.sum(axis=0) > 2), atol=1e-5
    )

    scores = docs.select(
        "doc_id", classifier.predict_quality_score(spark, model, "text")
    ).collect()
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[n] > 0.5 for n in range(60, 90)] == [
        n % 3 > 0 for n in range(60, 90)
    ]
    long_text = " ".join([texts[1]] * 5_000)
    test_texts = pa.array([long_text, long_text + texts[0], None, ""])
    clean_score, noisy_score, null_score, empty_score = model.scores(test_texts)
    assert noisy_score < clean_score and null_score == empty_score


@pytest.mark.parametrize(("labels", "lean"), [([], 0), ([(0, 1)], 1), ([(0, 0)], -1)])
def test_fit_handles_fewer_than_two_classes(spark, labels, lean):
    model = classifier.fit_quality_model(
        documents(spark, [(0, "a b")]), create_labels_df(spark, labels)
    )
    assert list(np.sign(model.scores(pa.array(["a b", "UNSEEN"])) - 0.5)) == [
        lean,
        lean,
    ]
