"""Find hash keys shared by multiple items in a large set of mostly unique keys.

A posting is a (``key``, ``item``) pair of 64-bit integers. Postings are packed into one row per shard
of the key space before the shuffle, because the per-row overhead would exceed the size of a posting.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tripsieve.llm.words import to_binary_array, release_unused_memory, mix64

Postings = dict[str, np.ndarray]

SHARD_POSTINGS = 1 << 20


def find_colliding_postings(
    rows: DataFrame,
    generate_postings: Callable[[Iterator[pa.RecordBatch]], Iterator[Postings]],
    expected: int,
    extra_cols: Sequence[str] = (),
    skip_smallest: bool = False,
) -> DataFrame:
    """Generate about ``expected`` postings from ``rows`` and return those that share a key with another item.

    ``extra_cols`` are additional integer columns. With ``skip_smallest``, a posting is returned only if its
    key has a smaller posting, ordered by item and then ``extra_cols``. The result may contain duplicates.

    Each task resolves the collisions it finds locally and sends only the smallest item to the key's
    shard. This avoids skew, even for a hot key shared by a third of all items.
    """
    columns = ["key", "item", *extra_cols]
    n_shards = max(
        expected // SHARD_POSTINGS + 1,
        rows.sparkSession.sparkContext.defaultParallelism,
    )

    def partition_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = np.uint64(TaskContext.get().partitionId())
        for postings in _batch_postings(generate_postings(batches)):
            is_smallest, is_collision = _find_local_collisions(
                postings, extra_cols, skip_smallest
            )
            keys = postings["key"].view(np.uint64)
            salted_items = postings["item"].view(np.uint64) + partition_id
            yield _pack_shards(postings, is_smallest, keys, n_shards, 0)
            yield _pack_shards(
                postings, is_collision, salted_items, n_shards, -n_shards
            )
        release_unused_memory()

    def filter_collisions(shard: pa.Table) -> pa.Table:
        postings = {
            name: np.frombuffer(b"".join(shard[name].to_numpy()), np.int64)
            for name in columns
        }
        table = pa.table(postings)
        if shard["shard"][0].as_py() >= 0:
            table = table.filter(
                _find_local_collisions(postings, extra_cols, skip_smallest)[1]
            )
        release_unused_memory()
        return table

    # A posting's routing depends on the rest of its batch, so a retried task must see rows in the same order.
    sorted_df = rows.sortWithinPartitions(xxhash64(*rows.columns))
    packed_df = sorted_df.mapInArrow(
        partition_postings,
        ", ".join(["shard long", *(f"{name} binary" for name in columns)]),
    )
    return packed_df.groupBy("shard").applyInArrow(
        filter_collisions, ", ".join(f"{name} long" for name in columns)
    )


def _batch_postings(chunks: Iterator[Postings]) -> Iterator[Postings]:
    """Combine small chunks of postings into batches of about ``SHARD_POSTINGS``."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk["key"])
        if size >= SHARD_POSTINGS:
            yield _concat_postings(buffer)
            buffer, size = [], 0
    if size:
        yield _concat_postings(buffer)


def _concat_postings(chunks: list[Postings]) -> Postings:
    return {
        name: np.concatenate([chunk[name].view(np.int64) for chunk in chunks])
        for name in chunks[0]
    }


def _find_local_collisions(
    postings: Postings, extra_cols: Sequence[str], skip_smallest: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: postings with the smallest item for their key, and confirmed collisions."""
    keys = postings["key"]
    sorted_keys = np.sort(postings["key"])
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    group_ids = (
        pc.index_in(pa.array(keys), value_set=pa.array(duplicate_keys))
        .fill_null(-1)
        .to_numpy()
    )
    indices = np.flatnonzero(group_ids >= 0)
    group_ids = group_ids[indices]
    is_above_min = np.zeros(len(keys), bool)
    for name in ("item", *extra_cols) if skip_smallest else ("item",):
        values = postings[name][indices]
        is_tied = ~is_above_min[indices]
        group_min = np.full(len(duplicate_keys), np.iinfo(np.int64).max)
        np.minimum.at(group_min, group_ids[is_tied], values[is_tied])
        is_above_min[indices] |= values > group_min[group_ids]
    if skip_smallest:
        return ~is_above_min, is_above_min
    has_multiple_items = np.zeros(len(duplicate_keys), bool)
    is_shared = np.zeros(len(keys), bool)
    has_multiple_items[group_ids[is_above_min[indices]]] = True
    is_shared[indices] = has_multiple_items[group_ids]
    return ~is_above_min, is_shared


def _pack_shards(
    postings: Postings,
    mask: np.ndarray,
    by: np.ndarray,
    n_shards: int,
    first_shard_id: int,
) -> pa.RecordBatch:
    """Pack the postings selected by ``mask`` into one row per shard, numbering shards from ``first_shard_id``."""
    indices = np.flatnonzero(mask)
    shard_ids = (mix64(by[indices]) % np.uint64(n_shards)).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    indices, shard_ids = indices[order], shard_ids[order].astype(np.int64)
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=n_shards))
    columns = {
        name: to_binary_array(values[indices], offsets)
        for name, values in postings.items()
    }
    return pa.record_batch(
        {"shard": first_shard_id + shard_ids[offsets[:-1]], **columns}
    )
