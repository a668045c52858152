"""Predefined corpus reports, each a function of ``(spark, data_dir)``.

``data_dir`` contains the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from kerbside.llm.decontamination import find_contamination
from kerbside.llm.language import identify_languages, train_language_profiles
from kerbside.llm.licenses import scan_licenses
from kerbside.llm.likelihood import score_likelihood, train_language_model
from kerbside.llm.near_duplicates import find_near_duplicates
from kerbside.llm.neighbours import find_nearest_neighbours
from kerbside.llm.pieces import Vocabulary
from kerbside.llm.pii import find_pii
from kerbside.llm.quality import score_quality, train_quality_model
from kerbside.llm.repeats import remove_repeated_passages
from kerbside.llm.tokens import decode, encode

_CORE_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, num_folds: int) -> Column:
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def _format_spans(spans: Column | str, label_field: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span[label_field], span.start, span.end)
    )
    return array_join(formatted, ",")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality labels, excluding the third held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_in_fold(1, 3))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality_model(docs, training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", _in_fold(1, 3).alias("held_out"), "score", "predicted"
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's highest-coverage license (the first on ties) and all its notices."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    top_notice = expr(
        "get(array_sort(notices, (a, b) -> int(sign(b.coverage - a.coverage))), 0)"
    )
    return scanned.select(
        "doc_id",
        top_notice["license"].alias("license"),
        coalesce(top_notice["coverage"], lit(0.0)).alias("coverage"),
        size("notices").cast("bigint").alias("n_notices"),
        _format_spans("notices", "license").alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII, with counts and a digest of email, IP, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span["kind"].isin(*kinds))

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in _CORE_PII_KINDS
        ),
        sha2(_format_spans(filter_spans(*_CORE_PII_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans("personal_data", "kind").alias("spans"),
    )


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under models trained without the held-out tenth."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, 10)
    model = train_language_model(docs.filter(~is_held_out), Vocabulary.load())
    return score_likelihood(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, keyed by its minimum id."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def language_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main language and spans, holding out a quarter from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, 4)
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        "score",
        _format_spans("lang_spans", "lang").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalised_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as token ids and check that decoding restores the text."""
    vocabulary = Vocabulary.load()
    digest = sha2(coalesce("text", lit("")), 256)
    docs = read_table(spark, data_dir, "documents").withColumn("digest", digest)
    decoded = decode(encode(docs, vocabulary, keep=("doc_id", "digest")), vocabulary)
    return decoded.select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        (digest == col("digest")).alias("round_trip"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )
