"""Find the leaves that a batch of rows lands in. This runs inside a task.

Walking a hundred trees costs some 800 dependent lookups per row. Instead, each leaf is seen as a
box with one interval per feature and gets one bit. For every feature, a table lists the boxes that
admit each stretch between two splits. One table row per feature, ANDed together, leaves exactly
one bit per tree. The idea is from Lucchese et al., "QuickScorer" (SIGIR 2015).
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

_EULER_GAMMA = 0.5772156649

# A word has a slot for each of its 64 bits, and one more for "no bit set".
_BITS, _SLOTS = 64, 65
# Tables grow with the square of the leaves they cover, so a large forest gets several.
_WORDS_PER_TABLE = 128
# Few enough rows for their masks to stay in the processor's cache.
_ROWS_PER_CHUNK = 256
# Sums are taken over integer multiples of this, so that the order of the trees cannot break a tie.
_FIXED_POINT_UNIT = 2.0**-40


def average_path_length(size: np.ndarray | int) -> np.ndarray:
    """The mean path length in a fully grown tree of ``size`` rows: c(n) in the paper."""
    n = np.maximum(size, 2.0)
    return np.where(
        size > 2, 2 * (np.log(n - 1) + _EULER_GAMMA) - 2 * (n - 1) / n, size - 1.0
    )


def to_score(mean_path_length: np.ndarray, sample_size: int) -> np.ndarray:
    """The negative of the paper's score, so that lower is stranger."""
    return -np.exp2(-mean_path_length / average_path_length(sample_size))


class Leaves(NamedTuple):
    """One entry per reachable leaf, by tree. A row lands there if ``above < value <= up_to`` throughout."""

    tree_no: np.ndarray
    node_no: np.ndarray
    path_length: np.ndarray
    above: np.ndarray
    up_to: np.ndarray
    credit: np.ndarray


def describe_leaves(nodes: pa.Table, width: int) -> Leaves:
    """Hand each node's box and feature credits down to its children, level by level."""
    column = {name: nodes[name].to_numpy() for name in nodes.column_names}
    tree_no, node_no, size, split = (
        column[name] for name in ("tree_no", "node_no", "node_size", "split_value")
    )
    is_leaf = np.isnan(split) | np.isnan(column["feature_no"])
    address = np.unique(tree_no, return_inverse=True)[1] * (node_no.max() + 1) + node_no
    by_address = address.argsort()
    above, up_to, credit = (
        np.full((len(nodes), width), start) for start in (-np.inf, np.inf, 0.0)
    )
    reached = node_no == 1
    parents = np.flatnonzero(reached & ~is_leaf)
    while len(parents):
        feature_no = column["feature_no"][parents].astype(int)
        place = address.searchsorted(
            address[parents] + node_no[parents], sorter=by_address
        )
        left = by_address[place]
        right = by_address[place + 1]
        for child in (left, right):
            reached[child] = True
            above[child], up_to[child], credit[child] = (
                above[parents],
                up_to[parents],
                credit[parents],
            )
            credit[child, feature_no] += np.log(size[parents] / size[child])
        up_to[left, feature_no] = np.minimum(up_to[left, feature_no], split[parents])
        above[right, feature_no] = np.maximum(above[right, feature_no], split[parents])
        children = np.concatenate([left, right])
        parents = children[~is_leaf[children]]
    kept = by_address[(reached & is_leaf & (above < up_to).all(axis=1))[by_address]]
    path_length = (
        column["node_depth"][kept]
        + np.rint(average_path_length(size[kept]) / _FIXED_POINT_UNIT)
        * _FIXED_POINT_UNIT
    )
    return Leaves(
        tree_no[kept],
        node_no[kept],
        path_length,
        above[kept],
        up_to[kept],
        credit[kept],
    )


class LeafIndex:
    """The lookup tables of one forest over ``width`` features."""

    def __init__(self, nodes: pa.Table, width: int) -> None:
        self.leaves = describe_leaves(nodes, width)
        place_in_tree = np.arange(
            len(self.leaves.tree_no)
        ) - self.leaves.tree_no.searchsorted(self.leaves.tree_no)
        self.trees = np.count_nonzero(place_in_tree == 0)
        self._bit = place_in_tree % _BITS
        self._word = np.cumsum(self._bit == 0) - 1
        self._slot = self._word * _SLOTS + self._bit
        words = np.arange(self._word[-1] + 1)
        self._slot_count = len(words) * _SLOTS
        self._blocks = [
            (
                block * _SLOTS,
                [self._table(block, feature_no) for feature_no in range(width)],
            )
            for block in np.array_split(words, -(-len(words) // _WORDS_PER_TABLE))
        ]

    def scores(self, columns: Sequence[np.ndarray], sample_size: int) -> np.ndarray:
        """Each row's anomaly score."""
        (path_lengths,) = self.sums(columns, self.leaves.path_length[:, None])
        return to_score(path_lengths / self.trees, sample_size)

    def sums(self, columns: Sequence[np.ndarray], per_leaf: np.ndarray) -> np.ndarray:
        """Sum each column of ``per_leaf`` over the leaves that a row lands in."""
        units = np.zeros((per_leaf.shape[1], self._slot_count), np.int64)
        units[:, self._slot] = np.rint(per_leaf.T / _FIXED_POINT_UNIT)
        sums = np.zeros((len(units), len(columns[0])), np.int64)
        for rows, slots in self._landings(columns):
            for total, per_slot in zip(sums, units):
                total[rows] += per_slot.take(slots).sum(axis=1)
        return sums * _FIXED_POINT_UNIT

    def visits(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """How many of the rows land in each leaf."""
        counts = np.zeros(self._slot_count, np.int64)
        for _, slots in self._landings(columns):
            counts += np.bincount(slots.ravel(), minlength=self._slot_count)
        return counts[self._slot]

    def _table(
        self, words: np.ndarray, feature_no: int
    ) -> tuple[np.ndarray, np.ndarray]:
        part = slice(*self._word.searchsorted([words[0], words[-1] + 1]))
        above = self.leaves.above[part, feature_no]
        up_to = self.leaves.up_to[part, feature_no]
        splits = np.union1d(above[above > -np.inf], up_to[up_to < np.inf])
        word = self._word[part] - words[0]
        bit = np.uint64(1) << self._bit[part].astype(np.uint64)
        # A leaf's bit comes on at the first stretch of its interval and goes off after the last.
        changes = np.zeros((len(splits) + 2) * len(words), np.uint64)
        np.add.at(changes, splits.searchsorted(above, "right") * len(words) + word, bit)
        np.subtract.at(
            changes, (splits.searchsorted(up_to) + 1) * len(words) + word, bit
        )
        return splits, changes.reshape(-1, len(words)).cumsum(axis=0)

    def _landings(
        self, columns: Sequence[np.ndarray]
    ) -> Iterator[tuple[slice, np.ndarray]]:
        for first_slots, tables in self._blocks:
            lookups = [
                (table, splits.searchsorted(values))
                for (splits, table), values in zip(tables, columns)
            ]
            for start in range(0, len(columns[0]), _ROWS_PER_CHUNK):
                rows = slice(start, start + _ROWS_PER_CHUNK)
                admitted = (
                    table.take(stretch[rows], axis=0) for table, stretch in lookups
                )
                mask = next(admitted)
                for other in admitted:
                    mask &= other
                mask -= np.uint64(1)
                yield rows, first_slots + np.bitwise_count(mask)
