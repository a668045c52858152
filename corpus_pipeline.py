"""From raw documents to token ids: filter, de-duplicate, decontaminate, mask and encode.

Each stage takes the previous stage's output and the directory containing the ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns.

Run ``spark-submit corpus_pipeline.py TABLES OUTPUT`` to write the result to a new directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, size

from kerbside import create_session
from kerbside.llm.decontamination import drop_contaminated
from kerbside.llm.frames import materialize
from kerbside.llm.near_duplicates import drop_near_duplicates
from kerbside.llm.pieces import Vocabulary
from kerbside.llm.pii import mask_pii
from kerbside.llm.quality import drop_low_quality, train_quality_model
from kerbside.llm.queries import read_table, training_labels
from kerbside.llm.tokens import encode
from kerbside.sources.storage import release_pinned


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Keep all documents if there are no labels."""
    return drop_low_quality(
        docs, train_quality_model(docs, training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Null text is treated as empty."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. All rows are kept, including those with null text."""
    masked_df = mask_pii(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return masked_df.withColumn("n_chars", coalesce(length, "n_chars"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``n_tokens`` per row. Null or empty text has no ids."""
    return encode(docs, Vocabulary.load()).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet.

    Each intermediate table is deleted once the next is written, so copies of the corpus don't
    accumulate on shared storage.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_dfs = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        release_pinned(*previous_dfs)
        previous_dfs = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(create_session(), args.tables).write.parquet(args.output)
