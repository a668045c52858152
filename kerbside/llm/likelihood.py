"""Score documents by their likelihood under a subword lattice model.

The model samples pieces from an existing vocabulary independently until it samples end-of-text.
A text's probability is the sum over all of its segmentations, computed with the forward algorithm
in log space. Pieces don't span words, so the sum factorises over words and each distinct word's
lattice is only needed once. A word-unigram model is also scored as a baseline.

Texts are split into words on ASCII whitespace, and only ASCII letters are lowercased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from kerbside.llm.arrays import list_array, offsets_to_group_ids, struct_array
from kerbside.llm.frames import (
    MEGABYTE,
    batched_arrow_udf,
    filter_most_frequent,
    split_batches,
    materialize,
    share,
)
from kerbside.llm.pieces import Lattice, Vocabulary
from kerbside.llm.words import Words
from kerbside.sources.storage import pin

# Additive smoothing constant for the baseline model.
_SMOOTHING = 0.1
# Each task pre-aggregates word counts over this many batches before the shuffle.
_BATCHES_PER_FLUSH = 16
_BATCH_BYTES = 2 * MEGABYTE
_MAX_COMMON_WORD_LENGTH = 40


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters and corpus statistics learnt from the training documents.

    Attributes:
        weights: The log probability of each piece, given that the text continues.
        end_probability: The probability that the text ends instead.
        counts: A materialized DataFrame with the ``count`` of each ``word``.
        documents: The number of training documents, each of which has one end token.
        tokens, types: The total and distinct token counts, including the end token.
    """

    vocabulary: Vocabulary
    weights: np.ndarray
    end_probability: float
    counts: DataFrame
    documents: int
    tokens: int
    types: int


def _build_lattice(vocabulary: Vocabulary, words: pa.Array) -> Lattice:
    """Build a lattice over the words, prefixing each with the word-start marker."""
    return Lattice(vocabulary, pc.binary_replace_slice(words, 0, 0, " "))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by("word", use_threads=False)
        return grouped.aggregate([("n", "sum")]).to_batches(1 << 16)

    pending = []
    for batch in split_batches(batches, "text", _BATCH_BYTES):
        words = Words.split(pc.ascii_lower(batch["text"]))
        counts = {
            "word": words.vocabulary.cast(pa.binary()),
            "n": np.bincount(words.ids),
        }
        pending.append(pa.table(counts))
        if len(pending) == _BATCHES_PER_FLUSH:
            yield from merge_counts(pending)
            pending = []
    if pending:
        yield from merge_counts(pending)


def _expected_piece_counts(
    counts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray
) -> np.ndarray:
    """Compute each piece's expected count from the word counts and current weights (E-step)."""
    shared_vocab = share(counts, vocabulary)

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = np.zeros(len(weights))
        for batch in split_batches(batches, "word", MEGABYTE // 4):
            lattice = _build_lattice(shared_vocab.value, batch["word"])
            expected += lattice.expected_counts(weights, batch["count"].to_numpy())
        yield pa.record_batch(
            {"piece": np.flatnonzero(expected), "uses": expected[expected > 0]}
        )

    partial_counts = counts.mapInArrow(count_pieces, "piece bigint, uses double")
    piece_ids, piece_counts = (
        partial_counts.groupBy("piece").sum("uses").toArrow().columns
    )
    return np.bincount(piece_ids.to_numpy(), piece_counts.to_numpy(), len(weights))


def train_language_model(
    docs: DataFrame, vocabulary: Vocabulary, passes: int = 1
) -> LanguageModel:
    """Count the words in ``docs`` and fit the vocabulary's piece scores to those counts.

    Each pass is one expectation-maximisation (EM) iteration, with the vocabulary's scores as a
    prior worth one observation per piece. With no passes or no documents, the scores are used as
    is. The set of pieces never changes. Null text is treated as empty, and duplicate rows are
    counted each time.
    """
    texts = docs.select("text")
    partial_counts = texts.mapInArrow(_count_words, "word binary, n_sum bigint")
    counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("n_sum").alias("count"))
    )
    n_distinct, n_words = counts.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    n_docs = texts.count()

    prior = np.exp(vocabulary.log_probabilities)
    prior *= len(prior) / prior[vocabulary.usable].sum()
    weights = np.log(prior / len(prior))
    n_pieces = n_words
    for _ in range(passes):
        piece_counts = _expected_piece_counts(counts, vocabulary, weights)
        n_pieces = piece_counts.sum()
        weights = np.log((piece_counts + prior) / (n_pieces + len(prior)))
    end_probability = (n_docs + 1) / (n_pieces + n_docs + 2)
    n_tokens = n_words + n_docs
    n_types = n_distinct + (n_docs > 0)
    return LanguageModel(
        vocabulary, weights, end_probability, counts, n_docs, n_tokens, n_types
    )


@dataclass(frozen=True)
class _Scorer:
    """Broadcast scoring state: the lattice model, plus the counts and scores of common words."""

    vocabulary: Vocabulary
    weights: np.ndarray
    common: pa.Table

    def sums(self, texts: pa.Array) -> pa.Array:
        words = Words.split(pc.ascii_lower(texts))
        common_indices = pc.index_in(
            words.vocabulary.cast(pa.binary()), self.common["word"]
        )
        is_rare = np.asarray(common_indices.is_null())
        scores = self.common["score"].take(common_indices).to_numpy().copy()
        rare_lattice = _build_lattice(self.vocabulary, words.vocabulary.filter(is_rare))
        scores[is_rare] = rare_lattice.log_marginals(self.weights)
        counts = self.common["count"].take(common_indices).fill_null(0).to_numpy()

        text_ids = offsets_to_group_ids(words.offsets)
        rare_indices = np.flatnonzero(is_rare[words.ids])

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(text_ids, word_values[words.ids], len(texts)).astype(
                np.float64
            )

        rare_words = words.vocabulary.take(words.ids[rare_indices]).cast(pa.binary())
        return struct_array(
            words=words.counts(),
            known=words.tally(~is_rare[words.ids]),
            gain=sum_per_text(np.log10(1 + counts / _SMOOTHING)),
            lattice=sum_per_text(scores),
            rare=list_array(rare_words, rare_indices.searchsorted(words.offsets)),
        )


def _common_word_sums(
    docs: DataFrame, model: LanguageModel, max_common_words: int
) -> DataFrame:
    """Return each row's lattice score, baseline sums over common words, and remaining words."""
    weights = model.weights + math.log1p(-model.end_probability)
    shared_vocab = share(docs, model.vocabulary)

    def score_words(words: pa.Array) -> pa.Array:
        return pa.array(
            _build_lattice(shared_vocab.value, words).log_marginals(weights)
        )

    short_words = model.counts.filter(length("word") <= _MAX_COMMON_WORD_LENGTH)
    common = filter_most_frequent(short_words, max_common_words)
    common = common.withColumn(
        "score", batched_arrow_udf(score_words, "double")("word")
    )
    scorer = share(
        docs, _Scorer(model.vocabulary, weights, common.toArrow().combine_chunks())
    )
    sums_udf = batched_arrow_udf(
        lambda texts: scorer.value.sums(texts),
        "words bigint, known bigint, gain double, lattice double, rare array<binary>",
        _BATCH_BYTES,
    )
    sums = docs.select("doc_id", sums_udf("text").alias("sums")).select(
        "doc_id", "sums.*"
    )
    return pin(sums.withColumn("row", monotonically_increasing_id()))


def score_likelihood(
    docs: DataFrame, model: LanguageModel, max_common_words: int = 500_000
) -> DataFrame:
    """Score each input row, returning ``doc_id, n_tokens, n_known, base_score, score``.

    Tokens are the words plus one end token; known tokens are those seen in training. ``score`` is
    the log10 probability of the whole text under the lattice model, and ``base_score`` under the
    word-unigram model with add-0.1 smoothing. Null or empty text is scored as just the end token.
    Other columns are ignored. Duplicate rows and rows with a null id are scored like any other,
    and empty input returns no rows.

    At most ``max_common_words`` short words are broadcast, which keeps the hot keys out of the
    shuffle. All other words are joined with the full counts, so the limit doesn't affect results.
    """
    sums = _common_word_sums(docs, model, max_common_words)
    rare_counts = sums.select("row", explode("rare").alias("word")).join(
        model.counts, "word"
    )
    rare_sums = rare_counts.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(log10(1 + col("count") / _SMOOTHING)).alias("rare_gain"),
    )
    joined = (
        sums.drop("rare")
        .join(rare_sums, "row", "left")
        .fillna(0, ["rare_known", "rare_gain"])
    )

    # A token's baseline score is the score of an unseen token plus a gain based on its count.
    unseen_score = math.log10(
        _SMOOTHING / (model.tokens + _SMOOTHING * (model.types + 1))
    )
    gain = col("gain") + col("rare_gain") + math.log10(1 + model.documents / _SMOOTHING)
    return joined.select(
        "doc_id",
        (col("words") + 1).alias("n_tokens"),
        (col("known") + col("rare_known") + int(model.documents > 0)).alias("n_known"),
        ((col("words") + 1) * unseen_score + gain).alias("base_score"),
        ((col("lattice") + math.log(model.end_probability)) / math.log(10)).alias(
            "score"
        ),
    )
