"""A quality classifier: a linear support vector machine on naive Bayes features.

See Wang and Manning, "Baselines and Bigrams" (ACL 2012), and Hsieh et al., "A Dual Coordinate
Descent Method for Large-scale Linear SVM" (ICML 2008).

Each text is represented as a set of hashed n-grams: one or two words, and one to three word
shapes. Shapes capture markup, all-caps text and word repetition, even for unseen words.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.llm.buffers import (
    BatchIterator,
    as_words,
    is_run_start,
    build_binary_array,
    lengths_to_offsets,
    rebatch_by_text_size,
    hash_ngrams,
    lengths_to_row_indices,
    release_unused_memory,
    mix_bits,
    slice_by_bytes,
)
from bidtrail.llm.frames import (
    select_id_and_text,
    broadcast_if_small,
    repartition_texts,
)

FEATURE_BITS = 19
NUM_FEATURES = 2**FEATURE_BITS
_WORD_GRAMS, _SHAPE_GRAMS = 2, 3
_TEXT_BYTES_PER_BATCH = 2**19
# Slope of the logistic link. A text on the margin boundary scores 0.05 or 0.95.
_SCORE_SLOPE = 3.0
# Word shapes map letters and digits to their character class and leave punctuation unchanged.
_CHAR_CLASSES = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
)

# A sparse training example: label (1 or -1), distinct feature indices, and feature values.
Example = tuple[int, np.ndarray, np.ndarray]


class QualityModel(NamedTuple):
    """Per-feature log-count ratios, the SVM weights for the scaled features, and the bias."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score texts from 0 to 1, higher when label 1 is more likely. Null is treated as empty."""
        margins = np.full(len(texts), self.bias)
        for row_slice in slice_by_bytes(texts, _TEXT_BYTES_PER_BATCH):
            doc_idx, feature_idx = extract_ngram_indicators(texts[row_slice])
            values = _scale_and_normalize(doc_idx, feature_idx, self.ratios)
            margins[row_slice] += np.bincount(
                doc_idx, values * self.weights[feature_idx]
            )
        return 0.5 + 0.5 * np.tanh(_SCORE_SLOPE * margins / 2)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_indicators: int = 8_000_000,
    cost: float = 10.0,
    smoothing: float = 1.0,
) -> QualityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (doc_id, label).

    Spark computes the log-count ratios over all labelled documents. The weights are fitted in a
    single task on a hash-based sample of at most ``max_rows`` documents, reduced if it would be
    expected to contain more than ``max_indicators`` n-grams. Features come only from the text.

    Null ids, other label values and ids with conflicting labels are ignored. Duplicate labels count
    once, while duplicate documents count each time. With no examples every text scores 0.5, and
    with a single class every score is biased towards that class.
    """
    label = F.col("label").cast("int")
    consistent_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter("label = highest")
    )
    label_lookup = broadcast_if_small(consistent_labels.select("doc_id", "label"))
    ratios, num_indicators = _compute_log_count_ratios(
        repartition_texts(docs).join(label_lookup, "doc_id"), smoothing
    )
    release_unused_memory()

    labelled_ids = docs.select("doc_id").join(label_lookup, "doc_id").distinct()
    row_budget = max_indicators * labelled_ids.count() // max(num_indicators, 1)
    sampled_ids = labelled_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max(1, min(max_rows, row_budget))
    )
    sample = select_id_and_text(docs).join(broadcast_if_small(sampled_ids), "doc_id")
    return QualityModel(ratios, *_fit_weights(sample, ratios, cost))


def predict_quality_score(
    spark: SparkSession, model: QualityModel, text: Column | str
) -> Column:
    """Return a column that scores each text without truncation. The broadcast model is fixed-size."""
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(QualityModel(*broadcast_model.value).scores(texts))

    return score(text)


def extract_ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct (text, feature) index pairs. Every text has at least a length feature."""
    units = as_words(texts)
    word_counts = np.diff(units.bounds)
    doc_idx = lengths_to_row_indices(word_counts)
    word_hashes = hash_ngrams(units.data, units.edges, 1)
    first_class, last_class = (
        _CHAR_CLASSES[units.data[offsets]]
        for offsets in (units.edges[:-1], units.edges[1:] - 2)
    )
    is_repeat = ~(is_run_start(word_hashes) | is_run_start(doc_idx))
    shape_hashes = mix_bits(
        (first_class.astype(np.uint64) << 16)
        | (last_class.astype(np.uint64) << 8)
        | is_repeat
    )

    feature_groups = [
        (
            np.arange(len(word_counts)),
            mix_bits(np.log2(word_counts + 1).astype(np.uint64)),
        )
    ]
    for tokens, max_n in ((word_hashes, _WORD_GRAMS), (shape_hashes, _SHAPE_GRAMS)):
        ngrams = tokens
        feature_groups.append((doc_idx, ngrams))
        for shift in range(1, max_n):
            ngrams = mix_bits(mix_bits(ngrams[:-1]) + tokens[shift:])
            is_same_doc = doc_idx[:-shift] == doc_idx[shift:]
            feature_groups.append((doc_idx[shift:][is_same_doc], ngrams[is_same_doc]))
    unused_bits = 64 - FEATURE_BITS
    pairs = np.concatenate(
        [
            (row_idx << FEATURE_BITS) | (ngrams >> unused_bits).view(np.int64)
            for row_idx, ngrams in feature_groups
        ]
    )
    pairs.sort()
    pairs = pairs[is_run_start(pairs)]
    return pairs >> FEATURE_BITS, pairs & (NUM_FEATURES - 1)


def dual_coordinate_descent(
    examples: list[Example], num_features: int, cost: float, tolerance: float = 0.05
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise half their squared L2 norm plus ``cost`` times hinge loss.

    Each step solves for one example's dual variable within [0, cost]. Examples held at a bound are
    dropped from the active set (shrinking). The solver stops when no projected gradient in a full
    pass exceeds ``tolerance``.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = [0.0] * len(examples)
    hessian_diag = [float(values @ values) + 1 for _, _, values in examples]
    rng = np.random.default_rng(0)
    all_rows = range(len(examples))
    active_rows = all_rows
    while True:
        max_gradient, next_active_rows = 0.0, []
        for row in rng.permutation(active_rows).tolist():
            sign, feature_idx, values = examples[row]
            gradient = sign * (float(weights[feature_idx] @ values) + bias) - 1
            if (duals[row] == 0 and gradient > 0) or (
                duals[row] == cost and gradient < 0
            ):
                continue
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0), cost)
            step, duals[row] = sign * (dual - duals[row]), dual
            weights[feature_idx] += step * values
            bias += step
            max_gradient = max(max_gradient, abs(gradient))
            next_active_rows.append(row)
        if max_gradient <= tolerance and active_rows is all_rows:
            return weights, bias
        active_rows = next_active_rows if max_gradient > tolerance else all_rows


def _scale_and_normalize(
    doc_idx: np.ndarray, feature_idx: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Scale indicators by their ratios and L2-normalise per text so long texts don't dominate."""
    values = ratios[feature_idx]
    return values / np.sqrt(np.bincount(doc_idx, values * values) + 1e-12)[doc_idx]


def _compute_log_count_ratios(
    labelled_docs: DataFrame, smoothing: float
) -> tuple[np.ndarray, int]:
    """Return each feature's log-count ratio and the total number of indicators across all texts."""
    counts = _count_features_by_class(labelled_docs)
    probabilities = (counts + smoothing) / (counts + smoothing).sum(
        axis=1, keepdims=True
    )
    ratios = np.where(
        counts.any(axis=0), np.log(probabilities[1] / probabilities[0]), 0
    )
    return ratios.astype(np.float32), int(counts.sum())


def _count_features_by_class(labelled_docs: DataFrame) -> np.ndarray:
    """Return the document frequency of each feature for each label."""

    def count_partition(batches: BatchIterator) -> BatchIterator:
        doc_counts = np.zeros(2 * NUM_FEATURES, np.int64)
        for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            doc_idx, feature_idx = extract_ngram_indicators(batch["text"])
            np.add.at(
                doc_counts,
                batch["label"].to_numpy()[doc_idx] * NUM_FEATURES + feature_idx,
                1,
            )
        nonzero_cells = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"cell": nonzero_cells, "texts": doc_counts[nonzero_cells]}
        )

    partial_counts = labelled_docs.mapInArrow(count_partition, "cell long, texts long")
    totals = partial_counts.groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(2 * NUM_FEATURES, np.int64)
    counts[totals["cell"].to_numpy()] = totals["texts"].to_numpy()
    return counts.reshape(2, NUM_FEATURES)


def _fit_weights(
    sample: DataFrame, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Deduplicate the sample by id, featurise it in parallel, and fit the SVM in a single task.

    Only the weights and bias are collected to the driver. A text has at most ``NUM_FEATURES``
    features, regardless of its length.
    """

    def featurise(batches: BatchIterator) -> BatchIterator:
        for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            doc_idx, feature_idx = extract_ngram_indicators(batch["text"])
            indices_int32 = feature_idx.astype(np.int32)
            features = build_binary_array(
                indices_int32,
                lengths_to_offsets(np.bincount(doc_idx)) * indices_int32.itemsize,
            )
            yield batch.drop_columns("text").append_column("features", features)

    def build_example(label: pa.Scalar, features: pa.Scalar) -> Example:
        feature_idx = np.frombuffer(features.as_buffer(), np.int32)
        values = _scale_and_normalize(
            np.zeros_like(feature_idx), feature_idx, ratios
        ).astype(np.float32)
        return 2 * label.as_py() - 1, feature_idx, values

    def fit_svm(batches: BatchIterator) -> BatchIterator:
        rows = (
            row for batch in batches for row in zip(batch["label"], batch["features"])
        )
        weights, bias = dual_coordinate_descent(
            [build_example(*row) for row in rows], NUM_FEATURES, cost
        )
        release_unused_memory()
        yield pa.record_batch(
            {"weights": [weights.astype(np.float32).tobytes()], "bias": [bias]}
        )

    deduplicated = sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    vectors = deduplicated.mapInArrow(
        featurise, "doc_id long, label int, features binary"
    )
    sorted_vectors = vectors.repartition(1).sortWithinPartitions("doc_id")
    for weights, bias in sorted_vectors.mapInArrow(
        fit_svm, "weights binary, bias double"
    ).collect():
        return np.frombuffer(weights, np.float32), bias
    return np.zeros(NUM_FEATURES, np.float32), 0.0
