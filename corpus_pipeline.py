"""Transform the ``documents`` table of a data directory into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve the input columns. See each stage's operator for how it handles null
and empty texts, duplicate rows, null ids and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tripsieve.llm import exact_dedup, jaccard_join, quality, queries, secret_scan
from tripsieve.sources import scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on ``docs`` and the trusted ids in ``sf_dir``."""
    return quality.drop_low_quality(docs, queries.load_trusted_ids(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Documents without words never match."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute ``n_chars``, if present, for modified documents. No rows are dropped."""
    return secret_scan.redact_secrets(
        docs, length_col="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk and its position in a training sequence."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each stage's output in the shared checkpoint directory."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.stored(stage(spark, docs, sf_dir))
    return docs
