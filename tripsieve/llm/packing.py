"""Pack tokenised documents into training sequences, splitting only those that are too long."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)

from tripsieve.llm import packing_plan
from tripsieve.llm.documents import wrap_documents
from tripsieve.llm.tokens import ENCODING_SLICE_BYTES, SharedTokenizer
from tripsieve.llm.words import to_binary_array, concat_ranges, slice_batches
from tripsieve.sources import scratch
from tripsieve.sources.literals import create_small_dataframe


def pack_documents(
    docs: DataFrame,
    tokenizer: SharedTokenizer,
    end_id: int,
    capacity: int = 1024,
    groups: int = 128,
    small_share: float = 1 / 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Assign every document piece to a position in a sequence of at most ``capacity`` tokens.

    A document is encoded as its token ids followed by ``end_id``. Documents longer than a sequence are
    split into full-length pieces, with the remainder first. Pieces over ``small_share`` of the capacity
    are rounded up within ``groups`` equal-sized groups, packed optimally using those few sizes, and
    replaced by the actual pieces; the rest are added by best fit. Only one count per length is collected
    to the driver, and token ids are not shuffled by length, so frequent lengths do not cause skew.

    Returns the id, ``piece`` (zero-based), ``start`` (in the document), ``length``, ``ids``
    (little-endian unsigned 32-bit), ``sequence_id`` and ``offset`` (in the sequence, without gaps).
    Null or empty text is encoded as just ``end_id``. Rows with null or duplicate ids are packed normally,
    equal-length pieces are interchangeable, and other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1 or groups < 1:
        raise ValueError("capacity and groups must be positive")

    def tokenise_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_counts = np.zeros(capacity + 1, np.int64)
        for batch in slice_batches(batches, ENCODING_SLICE_BYTES):
            token_ids, doc_offsets = tokenizer.encode(batch["text"], end_id)
            piece_counts = -(-np.diff(doc_offsets) // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            piece_offsets = np.append(
                0,
                doc_offsets[doc_idx + 1]
                - (piece_counts[doc_idx] - 1 - piece_idx) * capacity,
            )
            yield pa.record_batch(
                {
                    "id": batch["id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_offsets[:-1] - doc_offsets[doc_idx],
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(token_ids.astype("<u4"), piece_offsets),
                    "rank_in_task": _rank_within_length(
                        np.diff(piece_offsets), running_counts
                    ),
                }
            )

    schema = (
        "id long, piece int, start long, length long, ids binary, rank_in_task long"
    )
    texts = wrap_documents(docs, id_col, text_col).select("id", "text")
    pieces = scratch.stored(
        texts.mapInArrow(tokenise_and_split, schema).withColumn(
            "task", spark_partition_id()
        )
    )

    cumulative_window = Window.partitionBy("length").orderBy("task")
    task_counts = pieces.groupBy("length", "task").count()
    task_counts = scratch.broadcast_if_small(
        task_counts.withColumn("through", F.sum("count").over(cumulative_window))
    )
    length_counts = dict(task_counts.groupBy("length").sum("count").collect())
    slots = packing_plan.assign_slots(
        packing_plan.plan_packing(length_counts, capacity, groups, small_share)
    )
    slot_table = create_small_dataframe(
        docs.sparkSession, slots, dict.fromkeys(packing_plan.Slot._fields, "bigint")
    )

    # The plan's size is bounded by the capacity: each pattern exhausts a length or a configuration.
    ranked = pieces.join(task_counts, ["length", "task"]).withColumn(
        "rank", expr("through - count + rank_in_task")
    )
    assigned = ranked.join(broadcast(slot_table), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.select(
        col("id").alias(id_col),
        "piece",
        "start",
        "length",
        "ids",
        expr("first_sequence + (rank - first_rank) DIV repeats").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % repeats * length").alias("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into each sequence's ``ids``, with the piece start offsets in ``boundaries``."""
    parts = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return parts.select(
        "sequence_id", token_ids.alias("ids"), col("parts.offset").alias("boundaries")
    )


def _rank_within_length(lengths: np.ndarray, running_counts: np.ndarray) -> np.ndarray:
    """Rank the pieces of each length, continuing from ``running_counts``, which is updated in place."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=len(running_counts))
    ranks = np.empty_like(lengths)
    ranks[order] = concat_ranges(running_counts, counts)
    running_counts += counts
    return ranks
