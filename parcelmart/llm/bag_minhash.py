"""BagMinHash signatures for the word shingle multisets of a batch of texts (Ertl, KDD 2018).

Weights are integer counts, so the weight axis is discretized into unit levels. Each (shingle, level) pair
seeds a unit-rate Poisson process whose points are assigned to random signature components. A bag uses a
shingle's levels up to its count, and each component keeps its earliest point. Two bags match in a
component if and only if the earliest point of their union comes from a level they share, so the collision
probability equals their weighted Jaccard similarity.

To avoid enumerating every level, a range of levels is treated as a single process with the sum of their
rates. It is split only while its first point is early enough to affect the signature.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
_SPLITMIX_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


class ShingleBag(NamedTuple):
    """The sorted, distinct shingle hashes of a text and their occurrence counts."""

    shingles: np.ndarray
    counts: np.ndarray

    def as_set(self) -> np.ndarray:
        """Expand to one distinct value per occurrence, so that set overlap equals multiset overlap."""
        return (
            np.repeat(self.shingles, self.counts)
            + positions_within_runs(self.counts).astype(np.uint64) * _SPLITMIX_GAMMA
        )


def build_shingle_bag(text: str, shingle_size: int) -> ShingleBag:
    """Hash and count shingles of `shingle_size` words, ignoring case and spacing.

    A shorter text produces a single shingle, and a text with no words produces none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().encode().split()), np.uint64
    )
    shingle_size = min(shingle_size, len(word_hashes))
    hashes = word_hashes[: len(word_hashes) - shingle_size + 1]
    for offset in range(1, shingle_size):
        hashes = _mix64(hashes) + word_hashes[offset : offset + len(hashes)]
    return ShingleBag(*np.unique(hashes, return_counts=True))


def compute_signatures(bags: Sequence[ShingleBag], num_hashes: int) -> np.ndarray:
    """Return one row per bag with the earliest point of each of `num_hashes` components (inf for empty bags).

    Points are sampled up to a time horizon by which most bags have filled every component. The remaining
    bags are retried with a doubled horizon, so the result is the same as sampling all points.
    """
    signatures = np.full((len(bags), num_hashes), np.inf)
    weights = np.array([bag.counts.sum() for bag in bags])
    pending, points_per_bag = np.flatnonzero(weights), num_hashes * (
        np.log(num_hashes) + 2
    )
    while len(pending):
        signatures[pending] = _compute_earliest_points(
            [bags[i] for i in pending], points_per_bag / weights[pending], num_hashes
        )
        pending, points_per_bag = (
            pending[np.isinf(signatures[pending]).any(axis=1)],
            2 * points_per_bag,
        )
    return signatures


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal-sized LSH bands and hash each band."""
    components = signatures.view(np.uint64).reshape(len(signatures), num_bands, -1)
    hashes = np.arange(num_bands, dtype=np.uint64)
    for row in range(components.shape[2]):
        hashes = _mix64(hashes + components[:, :, row])
    return hashes.view(np.int64)


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run, given the run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class _PoissonProcesses(NamedTuple):
    """Parallel arrays of Poisson processes, each covering levels (low, low + width] of one shingle in one bag."""

    bag: np.ndarray
    shingle: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    width: np.ndarray
    point: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(field[indices] for field in self))

    def seeds(self) -> np.ndarray:
        """Derive seeds from the shingle and range midpoint. Ranges come from bisection, so midpoints are unique."""
        return _mix64(
            self.shingle + _mix64((2 * self.low + self.width).astype(np.uint64))
        )

    def advanced(self) -> _PoissonProcesses:
        """Return a copy with each process advanced to its next point."""
        return self._replace(
            point=self.point + _to_exponential(self.seeds()) / self.width
        )


def _joined(parts: Sequence[_PoissonProcesses]) -> _PoissonProcesses:
    return _PoissonProcesses(*map(np.concatenate, zip(*parts)))


def _descend_to_leaf_levels(
    bags: Sequence[ShingleBag], horizons: np.ndarray
) -> _PoissonProcesses:
    """Bisect the ranges down to the active unit levels whose first point is within their bag's horizon.

    The initial ranges are (0, 1], (1, 2], (2, 4] and so on, so the common count of one needs a single draw.
    """
    weight = np.concatenate([bag.counts for bag in bags])
    range_counts = np.frexp(weight - 1)[1] + 1
    high = 1 << positions_within_runs(range_counts)
    processes = _PoissonProcesses(
        bag=np.repeat(
            np.repeat(np.arange(len(bags)), [len(bag.counts) for bag in bags]),
            range_counts,
        ),
        shingle=np.repeat(np.concatenate([bag.shingles for bag in bags]), range_counts),
        weight=np.repeat(weight, range_counts),
        low=high // 2,
        width=high - high // 2,
        point=np.zeros(len(high)),
    ).advanced()
    leaves = []
    while len(processes.bag):
        is_active = (processes.low < processes.weight) & (
            processes.point <= horizons[processes.bag]
        )
        leaves.append(processes.where(is_active & (processes.width == 1)))
        parents = processes.where(is_active & (processes.width > 1))
        # A random bit picks the half that inherits the point. The other half has no point yet, so it samples its first.
        half_width = parents.width // 2
        random_bit = (parents.seeds() & np.uint64(1)).astype(np.int64)
        with_point = parents._replace(
            low=parents.low + half_width * random_bit, width=half_width
        )
        without_point = parents._replace(
            low=parents.low + half_width * (1 - random_bit), width=half_width
        )
        processes = _joined([with_point, without_point.advanced()])
    return _joined(leaves)


def _compute_earliest_points(
    bags: Sequence[ShingleBag], horizons: np.ndarray, num_hashes: int
) -> np.ndarray:
    leaves = _descend_to_leaf_levels(bags, horizons)
    bag_ids = leaves.bag
    state = leaves.seeds()
    point = leaves.point
    earliest = np.full(len(bags) * num_hashes, np.inf)
    batch_size = 1
    while len(bag_ids):
        # Each draw assigns one point to a component and gives the next inter-arrival time.
        # Short texts need many draws, so the batch size doubles on each iteration.
        states = (
            state
            + _SPLITMIX_GAMMA * np.arange(1, batch_size + 1, dtype=np.uint64)[:, None]
        )
        draws = _mix64(states)
        points = np.cumsum(np.vstack([point, _to_exponential(draws)]), axis=0)
        within_horizon = points <= horizons[bag_ids]
        components = (
            (_mix64(draws) >> np.uint64(32)) * np.uint64(num_hashes) >> np.uint64(32)
        ).astype(np.int64)
        np.minimum.at(
            earliest,
            (bag_ids * num_hashes + components)[within_horizon[:-1]],
            points[:-1][within_horizon[:-1]],
        )
        active = np.flatnonzero(within_horizon[-1])
        bag_ids = bag_ids[active]
        state = states[-1, active]
        point = points[-1, active]
        batch_size = 2 * batch_size
    return earliest.reshape(-1, num_hashes)


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(30)) * _FIRST_MULTIPLIER
    values = (values ^ values >> np.uint64(27)) * _SECOND_MULTIPLIER
    return values ^ values >> np.uint64(31)


def _to_exponential(draws: np.ndarray) -> np.ndarray:
    return -np.log(((draws >> np.uint64(12)).view(np.int64) + 0.5) * 2.0**-52)
