"""Locality-sensitive hashing of unit vectors with the E8 lattice, the densest packing in eight dimensions.

Each hash table randomly projects a vector onto a few blocks of eight coordinates and decodes each block
to its nearest lattice point. Together, these points identify a cell. Multi-probing adds the closest
neighbouring cells, which differ in one block by one of the lattice's 240 shortest vectors.
"""

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

ROOTS = np.array(
    [
        root
        for root in product((-1.0, 0.0, 1.0), repeat=8)
        if np.count_nonzero(root) == 2
    ]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)

# Cell width, as a multiple of the distance between two vectors at the similarity threshold.
CELL_WIDTH = 4.0

_NUM_TRIALS = 10_000


@dataclass(frozen=True)
class LatticeHash:
    tables: int
    blocks: int
    probes: int
    width: float
    seed: int

    @classmethod
    def tuned(
        cls,
        threshold: float,
        num_vectors: int,
        recall: float,
        num_probes: int,
        seed: int,
    ) -> "LatticeHash":
        """Choose enough blocks for about one false positive per vector and table, and enough tables to reach ``recall``.

        Collision probabilities are estimated from simulated pairs at the threshold. Under Gaussian
        projections they depend only on the angle, so they hold for any data and any dimension.
        """
        width = CELL_WIDTH * math.sqrt(max(2 - 2 * threshold, 1e-6))
        false_positive_rate = max(
            _collision_probability(0.0, 1, 0, width), 1 / _NUM_TRIALS
        )
        num_blocks = max(
            1,
            math.ceil(
                math.log((num_vectors + 1) * (num_probes + 1), 1 / false_positive_rate)
            ),
        )
        collision_prob = min(
            max(
                _collision_probability(threshold, num_blocks, num_probes, width),
                1 / _NUM_TRIALS,
            ),
            0.99,
        )
        return cls(
            math.ceil(math.log(1 - recall, 1 - collision_prob)),
            num_blocks,
            num_probes,
            width,
            seed,
        )

    def keys(self, unit_vectors: np.ndarray, table_index: int) -> np.ndarray:
        """Return one row per vector: its cell key in the given table, followed by the keys of the cells it probes."""
        rng = np.random.default_rng([self.seed, table_index, unit_vectors.shape[1]])
        projected = unit_vectors @ rng.normal(
            size=(unit_vectors.shape[1], 8 * self.blocks)
        )
        points = projected.reshape(-1, self.blocks, 8) / self.width + rng.uniform(
            0, 2, (self.blocks, 8)
        )
        return _cell_keys(points, self.probes, rng)


def nearest_points(points: np.ndarray) -> np.ndarray:
    """Find the nearest E8 points along the last axis. E8 is the even-sum integer vectors, plus those shifted by one half."""
    integer_points = _nearest_even(points)
    half_integer_points = _nearest_even(points - 0.5) + 0.5
    is_integer_nearest = np.square(points - integer_points).sum(axis=-1) <= np.square(
        points - half_integer_points
    ).sum(axis=-1)
    return np.where(is_integer_nearest[..., None], integer_points, half_integer_points)


def _nearest_even(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    errors = points - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1, keepdims=True)
    return rounded + is_max_error * (
        rounded.sum(axis=-1, keepdims=True) % 2
    ) * np.where(errors < 0, -1, 1)


def _cell_keys(
    points: np.ndarray, num_probes: int, rng: np.random.Generator
) -> np.ndarray:
    """Compute the cell key and probe keys for each point.

    A key is a random linear function of a cell's doubled coordinates, so a neighbour's key takes one addition.
    """
    weights = rng.integers(-(2**63), 2**63, points.shape[1:])
    centres = nearest_points(points)
    keys = ((2 * centres).astype(np.int64) * weights).sum(axis=(1, 2)) + rng.integers(
        -(2**63), 2**63
    )
    key_deltas = (weights @ (2 * ROOTS.T).astype(np.int64)).ravel()
    probe_scores = (
        (points - centres).reshape(-1, 8).astype(np.float32)
        @ ROOTS.T.astype(np.float32)
    ).reshape(len(points), -1)
    probe_indices = np.argpartition(-probe_scores, num_probes, axis=1)[:, :num_probes]
    return np.column_stack([keys, keys[:, None] + key_deltas[probe_indices]])


def _collision_probability(
    cosine: float, num_blocks: int, num_probes: int, width: float
) -> float:
    """Estimate the probability that two vectors with the given cosine similarity share a key in one table."""
    rng, num_collisions = np.random.default_rng(0), 0
    for _ in range(_NUM_TRIALS // 1000):
        base_points, noise = rng.normal(size=(2, 1000, num_blocks, 8)) / width
        pairs = np.stack(
            [base_points, cosine * base_points + math.sqrt(1 - cosine**2) * noise]
        ) + rng.uniform(0, 2, base_points.shape)
        left_keys, right_keys = np.split(
            _cell_keys(np.concatenate(pairs), num_probes, rng), 2
        )
        num_collisions += (
            (left_keys[:, :, None] == right_keys[:, None, :]).any(axis=(1, 2)).sum()
        )
    return num_collisions / _NUM_TRIALS
