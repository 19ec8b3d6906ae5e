"""Queries that run the operators on the ``documents``, ``labels`` and ``embeddings`` tables of a data directory.

Vocabularies are loaded from ``TOKENIZER_DIR``. For operators that produce token ids, the query
reports checksums so that results can be compared across runs or tools.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tripsieve.llm import (
    bpe,
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    line_dedup,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    token_store,
)
from tripsieve.llm.tokens import SharedTokenizer, get_vocabulary_path
from tripsieve.sources import scratch, splits

END_ID = 2
SEQUENCE_LENGTH = 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, partitioned for expensive per-row processing."""
    return splits.spread(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def is_held_out() -> Column:
    """Flag a deterministic third of the documents as the holdout set for classifier evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def load_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled high quality, excluding the holdout set."""
    return (
        table(spark, data_dir, "labels")
        .filter((col("quality") == 1) & ~is_held_out())
        .select("doc_id")
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` with byte-level BPE and pack the chunks into sequences of ``SEQUENCE_LENGTH``."""
    tokenizer = SharedTokenizer(
        docs.sparkSession, get_vocabulary_path("byte_bpe_50k.json")
    )
    packed_df = packing.pack_documents(docs, tokenizer, END_ID, SEQUENCE_LENGTH)
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that appear in an earlier document, and report the removed spans."""
    deduped_df = substring_dedup.remove_duplicate_passages(
        table(spark, data_dir, "documents")
    )
    removed_chars = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    num_removed = size("removed").cast("long")
    return deduped_df.select(
        "doc_id",
        num_removed.alias("n_removed"),
        removed_chars.alias("removed_chars"),
        "removed",
        "text",
    )


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and report the removed line numbers."""
    deduped_df = line_dedup.remove_repeated_lines(table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        size("removed_lines").cast("long").alias("n_removed"),
        "removed_lines",
        "text",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by the Jaccard similarity of their five-word shingles."""
    return jaccard_join.find_similar_documents(table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors by cosine similarity and flag the one to keep in each cluster."""
    return embedding_dedup.find_near_duplicates(table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_documents(table(spark, data_dir, "documents")).drop("ids")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials as ``kind:start:end``, with counts and a hash of the strong matches."""
    strong_kinds = [pattern.name for pattern in secret_scan.STRONG_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of its token ids and decoded text."""
    codec = bpe.BytePairCodec(
        spark, bpe.read_ranks(get_vocabulary_path("byte_bpe_50k.tiktoken"))
    )
    encoded_df = table(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    return encoded_df.select(
        "doc_id",
        size("coded.ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("coded.ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and identify the document to keep in each group."""
    return exact_dedup.find_exact_duplicates(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on all texts and the positive labels outside the holdout set."""
    scores_df = quality.score_quality(
        table(spark, data_dir, "documents"), load_trusted_ids(spark, data_dir)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files, then read each one back by id using the index."""
    docs = table(spark, data_dir, "documents")
    tokenizer = SharedTokenizer(spark, get_vocabulary_path("word_bpe_49k.json"))
    store = token_store.write_tokens(
        docs, scratch.create_scratch_directory(spark, "tokens"), tokenizer, END_ID
    )
    tokens_df = store.fetch(docs).union(store.unkeyed(spark))
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
