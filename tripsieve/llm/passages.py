"""Find word sequences that exactly duplicate earlier text in the corpus, wherever they start and end."""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_set,
    expr,
    inline,
    octet_length,
    sort_array,
    xxhash64,
)

from tripsieve.llm.collisions import Postings, find_colliding_postings
from tripsieve.llm.documents import DOC_KEY_COLUMNS
from tripsieve.llm.words import Words, concat_ranges, slice_batches
from tripsieve.llm.workspace import Workspace

# Windows are compared in passes. Each shuffles at most this multiple of the corpus size, or PASS_BYTES if larger.
BYTES_PER_PASS_FACTOR = 1.5
PASS_BYTES = 64 << 20

# Prose averages more bytes per word than this. The estimate is only used to size shuffle shards and passes.
_BYTES_PER_WORD = 5
_BYTES_PER_WINDOW = 32


def document_item_id() -> Column:
    """Hash a row's document key into the ``item`` id used for its signatures."""
    return xxhash64(*DOC_KEY_COLUMNS).alias("item")


def window_signatures(
    words: Words, items: np.ndarray, length: int
) -> Iterator[Postings]:
    """Yield the min-hash of the long shingles in each window of ``length`` words. Adjacent windows usually share one."""
    width = _shingle_width(length)
    window_starts, doc_indices = _window_starts(words, length)
    shingle_starts = np.arange(len(words.starts) - width + 1)
    keys = _sliding_minimum(
        words.hash_runs(shingle_starts, shingle_starts + width), length - width + 1
    )[window_starts]
    is_new = (np.diff(doc_indices, prepend=-1) != 0) | (keys != np.roll(keys, 1))
    yield {"key": keys[is_new], "item": items[doc_indices[is_new]]}
    # A document with internal duplicates is a candidate on its own, so force a key collision with a dummy item.
    self_repeating = items[
        _owners_with_duplicate_keys(
            words.hash_runs(window_starts, window_starts + length), doc_indices
        )
    ]
    yield {
        "key": np.tile(self_repeating, 2),
        "item": np.concatenate([self_repeating, ~self_repeating]),
    }


def estimate_signature_count(length: int, total_bytes: int) -> int:
    """Estimate the number of ``window_signatures`` for a corpus of the given size."""
    return 2 * (total_bytes // _BYTES_PER_WORD) // (length - _shingle_width(length) + 2)


def find_repeated_passages(
    work: Workspace,
    rows: DataFrame,
    shared_signatures: DataFrame,
    length: int,
    total_bytes: int,
) -> DataFrame:
    """Return the spans of keyed rows covered by ``length``-word windows that occur earlier, by id and position.

    Identical windows have identical ``window_signatures``, so nothing is missed by comparing windows only
    for documents that appear in ``shared_signatures`` or have internal duplicates. Identical windows
    are processed in the same pass. Spans from different passes may overlap.
    """

    def emit_window_postings(
        pass_index: int, num_passes: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Postings]:
        for batch in slice_batches(batches):
            words = Words(batch["text"])
            window_starts, doc_indices = _window_starts(words, length)
            keys = words.hash_runs(window_starts, window_starts + length)
            selected = np.flatnonzero(keys % np.uint64(num_passes) == pass_index)
            starts, ends = words.character_spans(
                window_starts[selected], window_starts[selected] + length
            )
            doc_ids, versions = (
                batch[name].to_numpy()[doc_indices[selected]]
                for name in DOC_KEY_COLUMNS
            )
            yield {
                "key": keys[selected],
                "item": doc_ids,
                "version": versions,
                "span": starts << 32 | ends,
            }

    with work.brief() as temp_work:
        candidates = rows.select(document_item_id(), *DOC_KEY_COLUMNS, "text").join(
            temp_work.lookup(shared_signatures.select("item").distinct()), "item"
        )
        candidates, metrics = temp_work.measure(
            candidates.drop("item"), size=F.sum(octet_length("text"))
        )
        shuffle_bytes = metrics["size"] // _BYTES_PER_WORD * _BYTES_PER_WINDOW
        num_passes = max(
            math.ceil(
                shuffle_bytes / max(BYTES_PER_PASS_FACTOR * total_bytes, PASS_BYTES)
            ),
            1,
        )
        results = []
        for pass_index in range(num_passes):
            emit_postings, expected_count = (
                partial(emit_window_postings, pass_index, num_passes),
                total_bytes // _BYTES_PER_WORD // num_passes,
            )
            duplicates = find_colliding_postings(
                candidates, emit_postings, expected_count, ("version", "span"), True
            )
            results.append(work.store(_covered_spans(duplicates)))
    return reduce(lambda acc, df: acc.union(df), results)


def _covered_spans(postings: DataFrame) -> DataFrame:
    """Merge the postings' overlapping windows into contiguous spans."""
    # Windows that start later also end later, so a passage ends wherever there is a gap before the next window.
    sorted_spans = postings.groupBy(col("item").alias("doc"), "version").agg(
        sort_array(collect_set("span"))
    )
    bounds = sorted_spans.toDF(*DOC_KEY_COLUMNS, "spans").selectExpr(
        *DOC_KEY_COLUMNS,
        "transform(spans, s -> s >> 32) AS starts",
        "transform(spans, s -> s & 4294967295) AS ends"
    )
    span_starts = expr(
        "filter(starts, (start, i) -> coalesce(start > get(ends, i - 1), true))"
    ).alias("start")
    span_ends = expr(
        "filter(ends, (end, i) -> coalesce(end < get(starts, i + 1), true))"
    ).alias("end")
    return bounds.select(*DOC_KEY_COLUMNS, inline(arrays_zip(span_starts, span_ends)))


def _shingle_width(length: int) -> int:
    return max(1, 2 * length // 5)


def _window_starts(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and the document index of every window of ``length`` words."""
    counts = np.maximum(np.diff(words.firsts) - length + 1, 0)
    return concat_ranges(words.firsts[:-1], counts), np.repeat(
        np.arange(len(counts)), counts
    )


def _owners_with_duplicate_keys(
    keys: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Return the indices of documents that contain the same key more than once."""
    combined_keys = keys + doc_indices.astype(np.uint64)
    sorted_keys = np.sort(combined_keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    return np.unique(
        doc_indices[
            pc.is_in(
                pa.array(combined_keys), value_set=pa.array(duplicate_keys)
            ).to_numpy(zero_copy_only=False)
        ]
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
