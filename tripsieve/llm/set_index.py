"""In-memory set similarity join within a task, using relations between sets to skip work.

Index-level and answer-level skipping follow Wang et al., "Leveraging Set Relations in Exact Set
Similarity Join" (2017). Each set is an ascending array of tokens, rarest first. ``UNSHARED_TOKEN``
is a placeholder for any token that appears in no other set.
"""

from collections.abc import Iterator

import numpy as np

from tripsieve.llm.words import offsets, concat_ranges, segment_sums

UNSHARED_TOKEN = 0

# A probe reuses another probe's results if their Jaccard distance is at most this fraction of the threshold.
PROBE_GROUP_RADIUS = 0.5

_EPSILON = 1e-9


class SetIndex:
    """Inverted index whose posting lists are split into blocks by set size, each sorted by token position."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(tokens) for tokens in sets])
        self._starts = offsets(self.sizes)[:-1]
        self._vocabulary, self._terms = np.unique(
            np.concatenate(sets), return_inverse=True
        )
        self._stride = int(self.sizes.max()) + 1
        set_ids = np.repeat(np.arange(len(sets)), self.sizes)
        positions = concat_ranges(np.zeros_like(self.sizes), self.sizes)
        block_keys, block_ids = np.unique(
            self._terms * self._stride + self.sizes[set_ids], return_inverse=True
        )
        entries = block_ids * self._stride + positions
        order = np.argsort(entries)
        self._entries = entries[order]
        self._owners = set_ids[order]
        self._block_sizes = block_keys % self._stride
        self._block_starts = offsets(np.bincount(block_ids))
        self._first_blocks = offsets(np.bincount(block_keys // self._stride))

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the term ids of a set's indexed tokens and their positions in the set."""
        terms = np.minimum(
            np.searchsorted(self._vocabulary, tokens), len(self._vocabulary) - 1
        )
        positions = np.flatnonzero(
            (self._vocabulary[terms] == tokens) & (tokens != UNSHARED_TOKEN)
        )
        return terms[positions], positions

    def candidates(
        self,
        terms: np.ndarray,
        positions: np.ndarray,
        probe_size: int,
        threshold: float,
    ) -> np.ndarray:
        """Return the ids of sets that may meet the similarity threshold, given a probe's ``look_up`` result.

        Both sets must have enough tokens left from their first common token (positional filtering).
        All sets in a block need the same overlap, so a block is skipped either entirely or from the
        first entry whose position is too large.
        """
        in_prefix = probe_size - positions >= threshold * probe_size - _EPSILON
        terms = terms[in_prefix]
        positions = positions[in_prefix]
        block_counts = self._first_blocks[terms + 1] - self._first_blocks[terms]
        block_ids = concat_ranges(self._first_blocks[terms], block_counts)
        set_sizes = self._block_sizes[block_ids]
        min_overlap = np.ceil(
            threshold / (1 + threshold) * (probe_size + set_sizes) * (1 - _EPSILON)
        ).astype(np.int64)
        is_feasible = min_overlap <= np.minimum(
            set_sizes, np.repeat(probe_size - positions, block_counts)
        )
        block_ids = block_ids[is_feasible]
        max_position = (set_sizes - min_overlap)[is_feasible]
        ends = np.searchsorted(
            self._entries, block_ids * self._stride + max_position, "right"
        )
        return np.flatnonzero(self._tally(self._block_starts[block_ids], ends))

    def overlaps(self, terms: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Count how many of ``terms`` each given set contains, by scanning the sets."""
        is_query_term = np.zeros(len(self._vocabulary), bool)
        is_query_term[terms] = True
        set_terms = self._terms[
            concat_ranges(self._starts[set_ids], self.sizes[set_ids])
        ]
        return segment_sums(is_query_term[set_terms], offsets(self.sizes[set_ids]))

    def occurrences(self, terms: np.ndarray) -> np.ndarray:
        """Count how many of ``terms`` every set contains, by scanning posting lists. Intended for a few terms."""
        block_starts = self._block_starts
        return self._tally(
            block_starts[self._first_blocks[terms]],
            block_starts[self._first_blocks[terms + 1]],
        )

    def _tally(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._owners[concat_ranges(starts, ends - starts)],
            minlength=len(self.sizes),
        )


def similar_sets(
    hosts: list[np.ndarray], probes: list[np.ndarray], percent: int
) -> np.ndarray:
    """Return a probe-by-host boolean matrix of whether 100 * intersection >= percent * union.

    ``hosts`` are indexed, and only one representative per group of similar probes queries the index.
    Its threshold is lowered by the group's radius, so by the triangle inequality its candidates cover
    the whole group. Other members adjust the representative's overlaps for the few tokens that differ.
    """
    index = SetIndex(hosts)
    terms, positions = zip(*map(index.look_up, probes))
    is_similar = np.zeros((len(probes), len(hosts)), bool)
    for rep_id, term_diffs, radius in _group_similar_probes(
        probes, terms, PROBE_GROUP_RADIUS * percent / 100
    ):
        candidate_ids = index.candidates(
            terms[rep_id],
            positions[rep_id],
            len(probes[rep_id]),
            percent / 100 - radius,
        )
        if not len(candidate_ids):
            continue
        overlaps = {rep_id: index.overlaps(terms[rep_id], candidate_ids)}
        for probe_id, (added, removed) in term_diffs.items():
            overlaps[probe_id] = (
                overlaps[rep_id]
                + (index.occurrences(added) - index.occurrences(removed))[candidate_ids]
            )
        for probe_id, overlap in overlaps.items():
            is_similar[probe_id, candidate_ids] = 100 * overlap >= percent * (
                len(probes[probe_id]) + index.sizes[candidate_ids] - overlap
            )
    return is_similar


def _group_similar_probes(
    probes: list[np.ndarray], terms: tuple[np.ndarray, ...], max_radius: float
) -> Iterator[tuple[int, dict[int, tuple[np.ndarray, np.ndarray]], float]]:
    """Yield each group's representative, its members' added and removed terms, and their maximum distance from it.

    Probes are sorted by MinHash so that similar ones tend to be adjacent. Unindexed tokens cannot
    match any host, so they count as shared, up to the smaller of the two probes' unindexed counts.
    """
    rep_id, *remaining_ids = sorted(
        range(len(probes)), key=lambda i: probes[i].astype(np.uint32).max()
    )
    term_diffs, radius = {}, 0.0
    for probe_id in remaining_ids:
        added = terms[probe_id][~np.isin(terms[probe_id], terms[rep_id], kind="table")]
        num_unindexed = min(len(probes[i]) - len(terms[i]) for i in (probe_id, rep_id))
        overlap = len(terms[probe_id]) - len(added) + num_unindexed
        distance = 1 - overlap / (len(probes[probe_id]) + len(probes[rep_id]) - overlap)
        if distance <= max_radius:
            term_diffs[probe_id] = (
                added,
                terms[rep_id][~np.isin(terms[rep_id], terms[probe_id], kind="table")],
            )
            radius = max(radius, distance)
        else:
            yield rep_id, term_diffs, radius
            rep_id, term_diffs, radius = probe_id, {}, 0.0
    yield rep_id, term_diffs, radius
