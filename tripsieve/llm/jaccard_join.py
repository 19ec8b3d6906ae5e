"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets into one item.
2. Find the shingles shared by at least two items, and prune items with too few of them to match
   anything. This eliminates most of a corpus, with or without boilerplate.
3. Apply prefix filtering: with shingles sorted by frequency, similar sets must share one of their rarest.
4. Group the candidates into tiles, where ``set_index`` joins them with set-relation skipping.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    lit,
    log2,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
)

from tripsieve.llm.collisions import Postings, find_colliding_postings
from tripsieve.llm.documents import (
    DOC_KEY_COLUMNS,
    find_dropped_or_repeated,
    wrap_documents,
    apply_dedup_decisions,
)
from tripsieve.llm.set_index import UNSHARED_TOKEN, similar_sets
from tripsieve.llm.tiles import find_similarity_components, with_representatives
from tripsieve.llm.words import Words, mix64, segment_sums, slice_batches
from tripsieve.llm.workspace import Workspace, workspace
from tripsieve.sources import scratch

# Shingles in fewer items than this are treated as equally rare. Their order only affects the number of false candidates.
FREQUENT_THRESHOLD = 16


def find_similar_documents(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link documents where 100 * intersection >= ``percent`` * union, and find the connected components.

    A document's set holds its distinct shingles of ``width`` words, or a single shingle of all its
    words if it is shorter. Text is split on ASCII whitespace, A to Z are lowercased, and shingles are
    compared by hash. The threshold is inclusive.

    Returns each row's id, ``n_shingles``, ``component_id`` (the smallest id in its component) and
    ``n_links`` (the number of other rows it is directly linked to). Null, empty and blank texts have
    no shingles and no links; long texts are not truncated. Duplicate rows link to each other, and
    null ids sort last. Other columns are ignored, and empty input gives empty output.
    """
    with workspace(docs.sparkSession) as work:
        classes_df = _build_equivalence_classes(
            work, wrap_documents(docs, id_col, text_col), width, percent
        )
        output_cols = (
            col("id").alias(id_col),
            "n_shingles",
            col("leader.id").alias("component_id"),
            "n_links",
        )
        return scratch.stored(work.gathered(classes_df.select(*output_cols)))


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_similar_documents`` component, preserving all columns."""
    rows = wrap_documents(docs, id_col, text_col)
    with workspace(docs.sparkSession) as work:
        is_representative = expr("doc = leader.doc AND version = leader.version")
        decisions_df = _build_equivalence_classes(
            work, rows, width, percent
        ).withColumn("kept", is_representative)
        return apply_dedup_decisions(
            rows, work.gathered(find_dropped_or_repeated(decisions_df))
        )


def _build_equivalence_classes(
    work: Workspace, rows: DataFrame, width: int, percent: int
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles, bounds = Words(batch["text"]).shingle_sets(width)
            columns = [*batch.columns[:3], np.diff(bounds), *_digests(shingles, bounds)]
            yield pa.record_batch(
                columns, ["id", *DOC_KEY_COLUMNS, "n_shingles", "digest", "witness"]
            )

    def generate_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Postings]:
        for batch in slice_batches(batches):
            shingles, bounds = Words(batch["text"]).shingle_sets(width)
            digests, secondary_digests = _digests(shingles, bounds)
            item_ids = np.where(
                np.isin(digests, colliding_digests), secondary_digests, digests
            )
            yield {"key": shingles, "item": np.repeat(item_ids, np.diff(bounds))}

    schema = (
        "id long, doc long, version long, n_shingles long, digest long, witness long"
    )
    summaries_df, totals = work.measure(
        rows.drop("row").mapInArrow(summarise_batches, schema),
        shingles=F.sum("n_shingles"),
    )
    # An item's id is half of its 128-bit digest. Among n sets, about n * n / 2^65 pairs collide and use the other half.
    collisions_df = (
        summaries_df.groupBy("digest")
        .agg(expr("min(witness) != max(witness) AS clash"))
        .filter("clash")
    )
    colliding_digests = [digest for digest, _ in work.gathered(collisions_df).collect()]
    item_id = when(col("digest").isin(colliding_digests), col("witness")).otherwise(
        col("digest")
    )
    summaries_df = summaries_df.withColumns(
        {"item": item_id, "self": struct(*DOC_KEY_COLUMNS, "id")}
    )
    items = summaries_df.filter("n_shingles > 0").groupBy("item", "n_shingles")
    items = work.store(
        items.agg(count("*").alias("copies"), F.min("self").alias("first"))
    )

    shared_df = work.store(
        find_colliding_postings(
            rows.select("text"), generate_postings, totals["shingles"]
        )
    )
    sets_df = _build_ranked_sets(work, shared_df, items, percent)
    prefix = F.slice(
        "values", 1, expr(f"int(n_shingles * {100 - percent} DIV 100 + 1)")
    )
    postings_df = sets_df.select(
        explode(array_remove(prefix, UNSHARED_TOKEN)).alias("key"), "item"
    )
    components = find_similarity_components(
        work,
        postings_df,
        sets_df,
        partial(similar_sets, percent=percent),
        partial(_within_pivot_radius, percent),
    )
    classes_df = with_representatives(work, summaries_df, items, components, ["item"])
    return classes_df.withColumns(
        {"leader": coalesce("leader", "self"), "n_links": coalesce("n_links", lit(0))}
    )


def _digests(shingles: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    return [
        segment_sums(values, bounds, np.uint64).view(np.int64)
        for values in (shingles, mix64(shingles))
    ]


def _build_ranked_sets(
    work: Workspace, shared_df: DataFrame, items_df: DataFrame, percent: int
) -> DataFrame:
    """Return the items with enough shared shingles to possibly match, with their sets in the format ``set_index`` expects."""
    counts_df = shared_df.groupBy("item").count().join(items_df, "item")
    shared_df = shared_df.join(
        work.lookup(
            counts_df.filter(f"100 * count >= {percent} * n_shingles").select("item")
        ),
        "item",
    )
    frequent_df = work.lookup(
        shared_df.groupBy("key").count().filter(col("count") >= FREQUENT_THRESHOLD)
    )
    # Encode frequency in a token's high bits, so that an ascending sort puts the rarest first.
    token = shiftleft(coalesce(floor(log2("count")), lit(1)), 57) + shiftrightunsigned(
        "key", 7
    )
    sets_df = (
        shared_df.join(frequent_df, "key", "left")
        .groupBy("item")
        .agg(sort_array(collect_set(token)).alias("tokens"))
    )
    unshared_tokens = array_repeat(
        lit(UNSHARED_TOKEN).cast("long"), expr("int(n_shingles - size(tokens))")
    )
    sets_df = sets_df.join(items_df, "item").filter(
        f"100L * size(tokens) >= {percent} * n_shingles"
    )
    return work.store(
        sets_df.withColumn("values", concat(unshared_tokens, "tokens")).drop("tokens")
    )


def _within_pivot_radius(percent: int, tokens: Column, pivot: Column) -> Column:
    """Check whether a set is within half the threshold distance of the pivot.

    Jaccard distance is a metric, so by the triangle inequality all such sets are linked to each other.
    """
    intersection_size = size(
        array_remove(array_intersect(tokens, pivot), UNSHARED_TOKEN)
    ).cast("long")
    return 200 * intersection_size >= (100 + percent) * (
        size(tokens) + size(pivot) - intersection_size
    )
