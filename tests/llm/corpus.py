"""Small synthetic corpora and reference implementations of the lattice recurrences."""

import math
import random
import re
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.pieces import Vocabulary
from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """bucket key row part bytes kept ids score predicted start stop spans id_hash text_hash
    digest label n_words n_hit hits items contaminated notices personal_data lang_pred removed
    class_id first word count good features sums shard block length rank""".split()


def documents(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from the texts, with ``doc_id`` starting at 0."""
    return create_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).repartition(
        num_partitions, "doc_id"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with those the operators use."""
    return df.selectExpr("*", *(f"'clutter' AS {name}" for name in CONFLICTING_COLUMNS))


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    return [row[column] for row in df.orderBy("doc_id").collect()]


def generate_text(
    seed: int, num_words: int, syllables: str = "th er on an re he in ed nd ha at en"
) -> str:
    """Generate random pseudo-words. Different seeds are unlikely to share a word 5-gram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_small_vocabulary(piece_scores: dict[str, float]) -> Vocabulary:
    """Build a vocabulary of all single bytes (low-scoring by default), then the given pieces."""
    scores = {bytes([byte]): -20.0 for byte in range(256)}
    scores |= {piece.encode(): score for piece, score in piece_scores.items()}
    ids = {piece: piece_id for piece_id, piece in enumerate(scores)}
    return Vocabulary(list(scores), np.array(list(scores.values())), ids)


def aggregate_segmentation_scores(
    vocabulary: Vocabulary, weights: np.ndarray, data: bytes, combine: Callable
) -> float:
    """Combine the scores of all segmentations of ``data`` using dynamic programming."""
    piece_weights = {
        vocabulary.spellings[i].as_py(): weights[i] for i in vocabulary.usable
    }
    scores = [0.0] + [-math.inf] * len(data)
    for stop in range(1, len(data) + 1):
        for start in range(max(0, stop - vocabulary.longest), stop):
            if data[start:stop] in piece_weights:
                scores[stop] = combine(
                    scores[stop], scores[start] + piece_weights[data[start:stop]]
                )
    return scores[-1]
