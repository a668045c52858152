"""Classify document quality with an SVM on Naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented by its set of word and word-shape n-grams, limited to those in at least two
training examples. Each binary feature is scaled by its log-count ratio between the two classes, and
the vector is L2-normalised so that short and long texts are comparable. A linear hinge-loss model
is fitted to these vectors by dual coordinate descent (Hsieh et al., 2008).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from kerbside.llm.arrays import (
    reduce_windows,
    group_offsets,
    list_array,
    lengths_to_offsets,
    offsets_to_group_ids,
    hash_integers,
    hash_slots,
)
from kerbside.llm.frames import batched_arrow_udf, share
from kerbside.llm.words import Words
from kerbside.operators.ordered import first_row_per_group

# Each n-gram is a 31-bit hash whose low bits are its feature index. A feature maps to one n-gram
# only: if collisions were allowed, a very long text would activate every feature.
_NGRAM_BITS = 31
_NUM_FEATURES = 1 << 20
_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2, 3)
# Training stops when every example's projected gradient is within tolerance, or at the epoch limit.
_TOLERANCE = 0.05
_MAX_EPOCHS = 100
# A margin of 1 gives a score of 0.95.
_SIGMOID_SLOPE = 3.0

# Shape class of each byte: digit, uppercase or other letter. Symbols map to themselves.
_BYTE_SHAPES = np.arange(256)
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[0x80:] = ord("a")


@dataclass(frozen=True)
class QualityModel:
    """Each feature's n-gram (-1 if unused), log-count ratio and weight, plus the model's bias."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Score each text by applying a sigmoid to its margin."""
        ngrams, offsets = _extract_ngrams(texts)
        text_indices = offsets_to_group_ids(offsets)
        features = ngrams % _NUM_FEATURES
        ratios = self.ratios[features] * (self.grams[features] == ngrams)
        dot_products = np.bincount(
            text_indices, ratios * self.weights[features], len(texts)
        )
        norms = np.sqrt(np.bincount(text_indices, ratios * ratios, len(texts)))
        margins = dot_products / np.where(norms > 0, norms, 1) + self.bias
        return pa.array(0.5 + 0.5 * np.tanh(_SIGMOID_SLOPE * margins / 2))


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash each word's prefix and suffix shapes, with flags for long words and adjacent repeats."""
    repeats_previous = np.zeros(len(words.ids) + 1, bool)
    repeats_previous[1:-1] = words.ids[1:] == words.ids[:-1]
    repeats_previous[words.offsets] = False
    shapes = 2 * repeats_previous[:-1] + (words.stops - words.starts > 3)
    for byte_positions in (
        words.starts,
        np.minimum(words.starts + 1, words.stops - 1),
        words.stops - 1,
    ):
        shapes = shapes << 8 | _BYTE_SHAPES[words.data[byte_positions]]
    return hash_integers(shapes)


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams as a flat array, with per-text offsets."""
    words, keys = Words.split(texts), []
    for tokens, ngram_sizes in (
        (words.hashes(), _WORD_NGRAM_SIZES),
        (_hash_word_shapes(words), _SHAPE_NGRAM_SIZES),
    ):
        for ngram_size in ngram_sizes:
            positions, offsets = words.windows(ngram_size)
            ngrams = hash_slots(
                reduce_windows(tokens, ngram_size)[positions], _NGRAM_BITS
            )
            keys.append(offsets_to_group_ids(offsets) << _NGRAM_BITS | ngrams)
    keys = np.sort(np.concatenate(keys))
    keys = keys[group_offsets(keys)[:-1]]
    return keys % (1 << _NGRAM_BITS), keys.searchsorted(
        np.arange(len(texts) + 1) << _NGRAM_BITS
    )


def _extract_ngram_lists(texts: pa.Array) -> pa.Array:
    ngrams, offsets = _extract_ngrams(texts)
    return list_array(ngrams.astype(np.int32), offsets)


def log_count_ratios(
    examples: list[np.ndarray], labels: np.ndarray, num_features: int
) -> np.ndarray:
    """Return each feature's smoothed positive-to-negative log-count ratio, or 0 if it is unseen."""
    counts = np.zeros((2, num_features))
    for features, label in zip(examples, labels, strict=True):
        counts[int(label), features] += 1
    seen = counts.any(axis=0)
    probabilities = (counts[:, seen] + 1) / (counts[:, seen] + 1).sum(
        axis=1, keepdims=True
    )
    ratios = np.zeros(num_features)
    ratios[seen] = np.log(probabilities[1] / probabilities[0])
    return ratios


def dual_coordinate_descent(
    examples: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias to minimise half their squared norm plus ``cost`` * hinge loss."""
    signs = np.where(labels, 1.0, -1.0)
    norms = [float(np.linalg.norm(ratios[features])) for features in examples]
    weights = np.zeros(len(ratios))
    bias = 0.0
    duals = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(examples)):
            features = examples[i].astype(np.intp)
            values = ratios[features] / (norms[i] or 1.0)
            gradient = signs[i] * (weights[features] @ values + bias) - 1
            curvature = 2.0 if norms[i] else 1.0
            new_dual = min(max(duals[i] - gradient / curvature, 0.0), cost)
            if new_dual != duals[i]:
                step = (new_dual - duals[i]) * signs[i]
                weights[features] += step * values
                bias, duals[i], max_violation = (
                    bias + step,
                    new_dual,
                    max(max_violation, abs(gradient)),
                )
        if max_violation < _TOLERANCE:
            break
    return weights, bias


def _select_feature_ngrams(examples: list[np.ndarray]) -> np.ndarray:
    """Select each feature's most frequent n-gram, or -1 if none occurs in at least two examples."""
    ngrams = np.concatenate(examples)
    ngrams.sort()
    ngrams, counts = np.unique(
        ngrams[1:][ngrams[1:] == ngrams[:-1]], return_counts=True
    )
    most_frequent = np.zeros(_NUM_FEATURES, np.int64)
    np.maximum.at(most_frequent, ngrams % _NUM_FEATURES, counts << _NGRAM_BITS | ngrams)
    return np.where(most_frequent > 0, most_frequent % (1 << _NGRAM_BITS), -1).astype(
        np.int32
    )


def _fit(cost: float, sample: pa.Table) -> pa.Table:
    order = pc.sort_indices(sample["doc_id"]).to_numpy()
    examples, labels = (
        list(sample["grams"].to_numpy()[order]),
        sample["good"].to_numpy()[order],
    )
    feature_ngrams = _select_feature_ngrams(examples)
    examples = [
        ngrams[feature_ngrams[ngrams % _NUM_FEATURES] == ngrams] % _NUM_FEATURES
        for ngrams in examples
    ]
    ratios = log_count_ratios(examples, labels, _NUM_FEATURES)
    weights, bias = dual_coordinate_descent(examples, labels, ratios, cost)
    packed_tables = np.float32([ratios, weights]).tobytes()
    return pa.table(
        {"grams": [feature_ngrams.tobytes()], "tables": [packed_tables], "bias": [bias]}
    )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, cost: float = 1.0
) -> QualityModel:
    """Fit the classifier to the documents whose ``labels.quality`` is 0 or 1.

    At most ``max_examples`` documents are sampled by id hash, which bounds the size of the label
    broadcast and of the single training task. Null ids, other label values and ids with conflicting
    labels are excluded. Documents are deduplicated by id, keeping the text that sorts first. With
    no training examples, the model scores every text 0.5.
    """
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    consistent_labels = labels_by_doc.agg(avg("quality").alias("share")).filter(
        "share IN (0, 1)"
    )
    sampled_labels = (
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .selectExpr("doc_id", "share = 1 AS good")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    ngrams = batched_arrow_udf(_extract_ngram_lists, "array<int>")("text").alias(
        "grams"
    )
    sample = first_row_per_group(labelled, ["doc_id"], ["text"]).select(
        "doc_id", "good", ngrams
    )
    model_params = sample.groupBy().applyInArrow(
        lambda table: _fit(cost, table), "grams binary, tables binary, bias double"
    )
    if not (rows := model_params.collect()):
        return QualityModel(
            np.full(_NUM_FEATURES, -1), *np.zeros((2, _NUM_FEATURES), np.float32), 0.0
        )
    ratios, weights = np.frombuffer(rows[0].tables, np.float32).reshape(2, -1)
    return QualityModel(
        np.frombuffer(rows[0].grams, np.int32), ratios, weights, rows[0].bias
    )


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    broadcast_model = share(docs, model)
    return batched_arrow_udf(
        lambda texts: broadcast_model.value.scores(texts), "double"
    )("text")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 if ``score >= 0.5``, else 0).

    Each row, including duplicates, is scored independently on its full text, without a shuffle.
    Null and empty texts are scored from the bias alone, and empty input gives empty output.
    Existing columns with these names are replaced.
    """
    scored = docs.withColumn("score", _score_column(docs, model))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    return docs.filter(_score_column(docs, model) >= min_score)
