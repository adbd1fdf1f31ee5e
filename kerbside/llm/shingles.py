"""Text shingling, MinHash sketches, and exact Jaccard comparison within a block."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa

from kerbside.llm import texts as arrays

SKETCH_SCHEMA = (
    "n_shingles bigint, digest bigint, check_digest bigint, halves array<bigint>"
)

_PARITY_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings, where `percent` is the minimum Jaccard similarity of word shingles.

    `miss` bounds the false negative rate: the probability that a pair exactly at the threshold
    shares no LSH key. The rate falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss < 1
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def collection_size(self) -> int:
        """Minhashes per band, chosen so a pair at the threshold matches in about half the bands."""
        return max(1, round(math.log(0.5, min(self.percent, 95) / 100)))

    @property
    def collections(self) -> int:
        """Bands needed for a pair at the threshold to match in two or more with probability 1 - `miss`."""
        p_match = (self.percent / 100) ** self.collection_size

        def false_negative_rate(n_bands: int) -> float:
            return (1 - p_match) ** n_bands + n_bands * p_match * (1 - p_match) ** (
                n_bands - 1
            )

        return next(
            n_bands for n_bands in count(2) if false_negative_rate(n_bands) <= self.miss
        )

    def sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text with at least one word but fewer than `shingle_words` yields a single shingle.
        """
        words = arrays.Words.between_whitespace(texts)
        starts = words.offsets[:-1]
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        hashes = words.runs(self.shingle_words).view(np.int64)
        return arrays.distinct_per_span(hashes, starts, starts + shingle_counts)

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return each shingle set's size, a 128-bit digest, and one LSH half-key per band."""
        sets = self.sets(texts)
        shingles = sets.values.to_numpy().view(np.uint64)
        offsets = sets.offsets.to_numpy()
        non_empty = np.diff(offsets) > 0
        starts = offsets[:-1][non_empty]
        hashes32 = shingles.astype(np.uint32)
        digests = np.zeros((2, len(texts)), np.uint64)
        digests[:, non_empty] = np.add.reduceat(
            [shingles, arrays.mix64(shingles)], starts, axis=1
        )

        seeds = np.arange(
            1, self.collections * self.collection_size + 1, dtype=np.uint64
        )
        multipliers = (arrays.mix64(seeds) | 1).astype(np.uint32)
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes32 * multiplier, starts)
                for multiplier in multipliers
            ],
            1,
        )
        half_keys = (
            arrays.mix64(minhashes + (seeds << 32))
            .reshape(-1, self.collection_size)
            .sum(axis=1)
        )
        half_key_lists = arrays.to_list_array(
            half_keys.view(np.int64),
            arrays.counts_to_offsets(non_empty * self.collections),
        )
        return pa.StructArray.from_arrays(
            [
                np.diff(offsets).astype(np.int64),
                *digests.view(np.int64),
                half_key_lists,
            ],
            ["n_shingles", "digest", "check_digest", "halves"],
        )

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        n_common = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * n_common >= self.percent * (len(left) + len(right) - n_common)

    def merge(
        self, sets: Sequence[np.ndarray], labels: np.ndarray, compare_limits: np.ndarray
    ) -> np.ndarray:
        """Merge the components of similar sets and return the lowest label connected to each set.

        Set i is compared with the first `compare_limits[i]` sets, skipping any already in its
        component.
        """
        labels = labels.copy()
        for i, candidates in self._plausible(sets, labels, compare_limits):
            while len(candidates):
                j, candidates = candidates[0], candidates[1:]
                if self.holds(sets[i], sets[j]):
                    low, high = sorted((labels[i], labels[j]))
                    labels[labels == high] = low
                    candidates = candidates[labels[candidates] != low]
        return labels

    def _plausible(
        self, sets: Sequence[np.ndarray], labels: np.ndarray, compare_limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each set's candidates from other components that pass a cheap, lossless prefilter.

        Every shingle flips one bit of its set's parity bitmap, so the Hamming distance between two
        bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        n_bits = 64 * math.ceil(sizes.mean() * _PARITY_BITS_PER_SHINGLE / 64)
        parities = (
            np.bincount(shingles % n_bits, minlength=n_bits) & 1 for shingles in sets
        )
        bitmaps = np.array([np.packbits(parity) for parity in parities]).view(np.uint64)
        for i in np.flatnonzero(compare_limits):
            candidates = np.flatnonzero(labels[: compare_limits[i]] != labels[i])
            min_distance = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
                axis=1, dtype=np.int64
            )
            min_distance = np.maximum(min_distance, abs(sizes[candidates] - sizes[i]))
            total_size = sizes[candidates] + sizes[i]
            within_bound = (100 + self.percent) * min_distance <= (
                100 - self.percent
            ) * total_size
            yield i, candidates[within_bound][np.argsort(min_distance[within_bound])]
