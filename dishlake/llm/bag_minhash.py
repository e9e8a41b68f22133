"""BagMinHash signatures for multisets of word shingles.

Based on Ertl, "BagMinHash - Minwise Hashing Algorithm for Weighted Sets" (KDD 2018). Each unit of an
element's weight is a level with its own Poisson process, seeded by the element. Each point is
assigned to a random signature component, which stores the minimum arrival time. Two bags match in a
component exactly when its earliest point comes from a shared level, so the collision probability
equals their weighted Jaccard similarity.

To avoid visiting every level, a range of levels is modeled as one higher-rate process and bisected
only while its first arrival is within the time limit. High-weight elements therefore cost little
more than low-weight ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from dishlake.llm.arrays import (
    GOLDEN,
    Words,
    lengths_to_offsets,
    mix64,
    hash_columns,
    expand_ranges,
    run_starts,
)


@dataclass(frozen=True)
class Bags:
    """Sorted multisets of shingle hashes, one per text. Text i has ``shingles[bounds[i]:bounds[i + 1]]``."""

    shingles: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "Bags":
        """Hash every lowercased shingle of ``shingle_size`` words. Shorter texts produce a single shingle."""
        words = Words.of(pc.utf8_lower(texts))
        offsets = lengths_to_offsets(np.maximum(words.counts, shingle_size))
        padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
        padded[expand_ranges(offsets[:-1], words.counts)] = words.hashes()
        shingle_counts = np.diff(offsets) - shingle_size + 1
        shingles = hash_columns(
            padded[shift : shift + offsets[-1]] for shift in range(shingle_size)
        )
        bags = cls(
            shingles[expand_ranges(offsets[:-1], shingle_counts)],
            lengths_to_offsets(shingle_counts),
        )
        for bag in bags.each():
            bag.sort()
        return bags

    def each(self) -> list[np.ndarray]:
        """Return a view of each text's shingles."""
        return np.split(self.shingles, self.bounds[1:-1])

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit digest of each bag. Identical bags have the same digest."""
        return [xxhash.xxh3_128_digest(bag) for bag in self.each()]

    def weighted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hash and occurrence count of each text's distinct shingles."""
        bag_ids = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        group_starts = run_starts(bag_ids, self.shingles)
        return (
            bag_ids[group_starts],
            self.shingles[group_starts],
            np.diff(group_starts, append=len(bag_ids)),
        )

    def as_sets(self) -> pa.ListArray:
        """Convert multisets to sets by giving each occurrence its own value, preserving intersection sizes."""
        *_, weights = self.weighted()
        occurrence_idx = expand_ranges(np.zeros_like(weights), weights).astype(
            np.uint64
        )
        members = (self.shingles + occurrence_idx * GOLDEN).view(np.int64)
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), members)

    def signatures(self, num_components: int) -> np.ndarray:
        """Compute a signature of ``num_components`` values for each text.

        Points are sampled up to a time limit by which every component is likely to be filled. Incomplete
        bags are resampled with a higher limit, so the limit never affects the result.
        """
        bag_ids, elements, weights = self.weighted()
        minima = np.full((len(self.bounds) - 1, num_components), np.inf)
        limits = num_components * (np.log(num_components) + 2) / np.diff(self.bounds)
        while len(bag_ids):
            _update_signature_minima(
                minima,
                limits,
                *_find_levels_within_limit(bag_ids, elements, weights, limits)
            )
            incomplete = (minima.max(axis=1) > limits)[bag_ids]
            bag_ids = bag_ids[incomplete]
            elements = elements[incomplete]
            weights = weights[incomplete]
            limits = limits * 1.5
        return minima.astype(np.float32)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute an LSH bucket key per text and band by hashing the band's index and components."""
    values = (
        signatures.view(np.uint32)
        .astype(np.uint64)
        .reshape(len(signatures), num_bands, -1)
    )
    return hash_columns(
        [np.arange(num_bands, dtype=np.uint64), *np.moveaxis(values, 2, 0)]
    ).view(np.int64)


def _exponential_variates(random_bits: np.ndarray) -> np.ndarray:
    """Convert the upper 40 bits of each random value to an exponential variate with rate 1."""
    return -np.log(((random_bits >> np.uint64(24)).view(np.int64) + 0.5) * 2.0**-40)


def _find_levels_within_limit(
    bag_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, limits: np.ndarray
):
    """Return the bag index, seed and first arrival of each level whose first arrival is within the limit.

    The top-level ranges are level 1, level 2, levels 3-4, 5-8 and so on. When a range is split, a
    randomly chosen half inherits its first arrival time and the other adds an exponential delay to it.
    """
    seeds = mix64(elements)
    times = _exponential_variates(seeds)
    within_limit = np.flatnonzero(times <= limits[bag_ids])
    results = [(bag_ids[within_limit], seeds[within_limit], times[within_limit])]

    repeated_idx = np.flatnonzero(weights > 1)
    range_counts = np.frexp(weights[repeated_idx] - 1)[1]
    element_idx = np.repeat(repeated_idx, range_counts)
    range_starts = widths = 1 << expand_ranges(
        np.zeros_like(repeated_idx), range_counts
    )
    seeds = mix64(elements[element_idx] + widths.astype(np.uint64))
    times = _exponential_variates(seeds) / widths
    while len(element_idx):
        is_active = (times <= limits[bag_ids[element_idx]]) & (
            range_starts < weights[element_idx]
        )
        is_leaf = is_active & (widths == 1)
        to_split = is_active & (widths > 1)
        results.append((bag_ids[element_idx[is_leaf]], seeds[is_leaf], times[is_leaf]))
        element_idx, range_starts, seeds, times = (
            element_idx[to_split],
            range_starts[to_split],
            seeds[to_split],
            times[to_split],
        )
        widths = widths[to_split] // 2
        random_bits, first_seeds, second_seeds = (
            mix64(seeds + np.uint64(branch)) for branch in (1, 2, 3)
        )
        upper_first = (random_bits & np.uint64(1)).view(np.int64)
        range_starts = np.concatenate(
            [
                range_starts + upper_first * widths,
                range_starts + (1 - upper_first) * widths,
            ]
        )
        times = np.concatenate(
            [times, times + _exponential_variates(second_seeds) / widths]
        )
        element_idx, seeds, widths = (
            np.tile(element_idx, 2),
            np.concatenate([first_seeds, second_seeds]),
            np.tile(widths, 2),
        )
    return map(np.concatenate, zip(*results))


def _update_signature_minima(
    minima: np.ndarray, limits: np.ndarray, bag_ids, seeds, times
) -> None:
    """Sample each level's process in growing batches until it exceeds its limit, updating ``minima`` in place."""
    num_components = minima.shape[1]
    random_bits = seeds[None]
    times = times[None]
    num_sampled = 1
    while len(bag_ids):
        component_idx = (random_bits & np.uint64(0xFFFFFF)).view(
            np.int64
        ) * num_components >> 24
        np.minimum.at(
            minima.reshape(-1),
            (bag_ids * num_components + component_idx).ravel(),
            times.ravel(),
        )
        active_idx = np.flatnonzero(times[-1] <= limits[bag_ids])
        bag_ids = bag_ids[active_idx]
        seeds = seeds[active_idx]
        steps = np.arange(
            num_sampled, num_sampled + 1 + num_sampled // 3, dtype=np.uint64
        )
        random_bits = mix64(seeds + steps[:, None] * GOLDEN)
        times = times[-1][active_idx] + np.cumsum(
            _exponential_variates(random_bits), axis=0
        )
        num_sampled += len(steps)
