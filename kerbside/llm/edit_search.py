"""Approximate passage search by word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a string: each
step emits the current symbol, and a hash of the symbol and step decides whether to advance. Two
walks misaligned by an edit tend to realign, so a small edit distance becomes a small Hamming
distance. Each LSH key is built from a few sampled coordinates of an embedding.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from kerbside.llm import texts as arrays

# Longer items are split into passages of at most this size, so each size has a bit in a bitmask.
PASSAGE_WORDS = 64
MAX_WALKS = 512
MATCH = pa.struct(
    dict.fromkeys(["item_id", "item_words", "edits", "start", "end"], pa.int64())
)

_KEYS_PER_WALK = 8
_SAMPLES_PER_KEY = 3
_TRIALS = 1000
_WINDOW_BATCH_SIZE = 256


def _random_odd_integers(seed: int, *shape: int) -> np.ndarray:
    """Generate pseudorandom odd integers, stable across machines and as the first axis grows."""
    counter = np.arange(np.prod(shape), dtype=np.uint64) + np.uint64(seed << 40)
    return arrays.mix64(counter).reshape(shape) | 1


def embed(windows: np.ndarray, num_walks: int) -> np.ndarray:
    """Compute CGK embeddings of equal-length word windows, with shape (steps, walks, windows).

    On average a walk stops three quarters of the way through its window. Further steps would mostly
    read padding, which is identical for all windows.
    """
    num_windows, size = windows.shape
    num_steps = size + size // 2
    padded = np.pad(windows.astype(np.uint32), ((0, 0), (0, num_steps - size))).ravel()
    multipliers = _random_odd_integers(1, num_walks, 2 * PASSAGE_WORDS).astype(
        np.uint32
    )
    positions = np.tile(np.arange(num_windows) * num_steps, (num_walks, 1))
    embedding = np.empty((num_steps, num_walks, num_windows), np.uint32)
    for step, symbols in enumerate(embedding):
        symbols[:] = padded.take(positions)
        positions += symbols * multipliers[:, step, None] >> 31
    return embedding


def lsh_keys(windows: np.ndarray, num_walks: int) -> np.ndarray:
    """Compute `_KEYS_PER_WALK` LSH keys per window and walk from sampled embedding coordinates."""
    shape = num_walks, _KEYS_PER_WALK, _SAMPLES_PER_KEY
    # Sample at fractions of the walk length so recall estimates carry over to similar sizes.
    fractions = (_random_odd_integers(2, *shape) >> 32) / 2**32
    multipliers = _random_odd_integers(3, *shape, 1)

    def hash_batch(batch: np.ndarray) -> np.ndarray:
        embedding = embed(batch, num_walks)
        symbols = embedding[
            (fractions * len(embedding)).astype(int),
            np.arange(num_walks)[:, None, None],
        ]
        return (
            ((symbols + np.uint64(1)) * multipliers)
            .sum(axis=2)
            .reshape(-1, len(batch))
            .T
        )

    starts = range(0, len(windows), _WINDOW_BATCH_SIZE)
    return np.concatenate(
        [hash_batch(windows[start : start + _WINDOW_BATCH_SIZE]) for start in starts]
    )


@cache
def walks_needed(size: int, edits: int, recall: float) -> int:
    """Estimate by simulation the fewest walks that reach `recall` under `edits` random edits."""
    words = _random_odd_integers(4, _TRIALS, size + edits + 1)
    edited = words.tolist()
    for row, random_draws in zip(
        edited, (_random_odd_integers(5, _TRIALS, edits) >> 1).tolist()
    ):
        for draw in random_draws:
            position, (deleted, inserted) = (
                draw // 3 % size,
                ((1, 1), (0, 1), (1, 0))[draw % 3],
            )
            row[position : position + deleted] = [draw] * inserted
    edited = np.array([row[:size] for row in edited], np.uint64)
    for num_walks in (64, MAX_WALKS):
        collisions = lsh_keys(words[:, :size], num_walks) == lsh_keys(edited, num_walks)
        cumulative_recall = np.logical_or.accumulate(collisions, axis=1).mean(axis=0)
        if cumulative_recall[-1] >= recall:
            return int(np.argmax(cumulative_recall >= recall)) // _KEYS_PER_WALK + 1
    raise ValueError(
        f"{MAX_WALKS} walks don't reach a recall of {recall} at {edits} edits"
    )


def find_best_match_end(passage: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `passage` in `text`.

    Uses the bit-parallel form of the standard dynamic programming algorithm (Myers, 1999).
    """
    word_masks = defaultdict(int)
    for position, word in enumerate(passage):
        word_masks[word] |= 1 << position
    full_mask = (1 << len(passage)) - 1
    last_bit = len(passage) - 1
    vert_pos = full_mask
    vert_neg = 0
    edits = len(passage)
    best = edits, 0
    for end, word in enumerate(text, 1):
        eq_mask = word_masks.get(word, 0) | vert_neg
        diag_zero = ((eq_mask & vert_pos) + vert_pos ^ vert_pos) | eq_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        edits += (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        best = min(best, (edits, end))
    return best


@dataclass(frozen=True)
class MatchTolerance:
    """Match thresholds: a span may differ from a passage in up to `edit_percent` of its words.

    `recall` is the target recall for matches with that many random edits; exact matches are always
    found. Items shorter than `min_words` can occur by chance and are not evidence of a leak.
    """

    edit_percent: int = 20
    recall: float = 0.99
    min_words: int = 5

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_percent <= 30
            and 0 < self.recall < 1
            and 2 <= self.min_words <= 32
        ):
            raise ValueError(f"out of range: {self}")

    def edits(self, size: int) -> int:
        return size * self.edit_percent // 100

    def walks(self, size: int) -> int:
        """Estimate the walks needed, rounding up the size (to a multiple of 8) and the edits."""
        trial_size = -(-size // 8) * 8
        return walks_needed(
            trial_size, -(-trial_size * self.edit_percent // 100), self.recall
        )


class _LshTable:
    """The passages of one size, and their LSH keys in ascending order."""

    def __init__(
        self, item_ids: np.ndarray, passages: np.ndarray, tolerance: MatchTolerance
    ) -> None:
        self.item_ids = item_ids
        self.passages = passages
        self.size = passages.shape[1]
        self.edits, self.walks = tolerance.edits(self.size), tolerance.walks(self.size)
        keys = lsh_keys(passages, self.walks)
        order = np.argsort(keys, axis=None)
        self.keys = keys.ravel()[order]
        self.owners = (order // keys.shape[1]).astype(np.int32)

    def window_starts(self, words: arrays.Words, bigram_hits: np.ndarray) -> np.ndarray:
        """Return candidate window starts, given the positions of bigrams shared with the passages.

        An edit changes at most two bigrams, so this count filter has no false negatives.
        """
        min_hits = self.size - 1 - 2 * self.edits
        max_span = self.size + self.edits - 1
        first_hits = bigram_hits[: max(len(bigram_hits) - min_hits + 1, 0)]
        last_hits = bigram_hits[min_hits - 1 :]
        min_starts = np.maximum(
            last_hits - max_span + 1, np.append(0, first_hits + 1)[:-1]
        )
        starts = arrays.concat_ranges(
            min_starts, np.maximum(first_hits - min_starts + 1, 0)
        )
        text_ends = words.offsets[np.searchsorted(words.offsets, starts, side="right")]
        return starts[last_hits[np.searchsorted(first_hits, starts)] + 1 < text_ends]

    def collisions(
        self, words: arrays.Words, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, passage index, window start) per LSH collision, ordered by start."""
        for offset in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch_starts = starts[offset : offset + _WINDOW_BATCH_SIZE]
            text_idx = np.searchsorted(words.offsets, batch_starts, side="right") - 1
            positions = batch_starts[:, None] + np.arange(self.size)
            in_bounds = positions < words.offsets[text_idx + 1, None]
            keys = lsh_keys(
                words.hashes.take(positions, mode="clip") * in_bounds, self.walks
            )
            bucket_starts = np.searchsorted(self.keys, keys)
            window_idx, key_idx = np.nonzero(
                self.keys.take(bucket_starts, mode="clip") == keys
            )
            bucket_starts = bucket_starts[window_idx, key_idx]
            counts = (
                np.searchsorted(self.keys, keys[window_idx, key_idx], side="right")
                - bucket_starts
            )
            candidates = self.owners[arrays.concat_ranges(bucket_starts, counts)]
            num_passages = len(self.passages)
            window_idx, passage_idx = np.divmod(
                np.unique(window_idx.repeat(counts) * num_passages + candidates),
                num_passages,
            )
            yield from zip(
                text_idx[window_idx].tolist(),
                passage_idx.tolist(),
                batch_starts[window_idx].tolist(),
            )

    def verified(
        self, words: arrays.Words, bigram_hits: np.ndarray
    ) -> Iterator[tuple[int, dict]]:
        """Yield (text index, match) for each merged candidate span that passes the edit limit."""
        candidate_spans = defaultdict(list)
        for text_idx, passage_idx, start in self.collisions(
            words, self.window_starts(words, bigram_hits)
        ):
            spans = candidate_spans[text_idx, passage_idx]
            margin = 3 * self.edits
            span_start = max(start - margin, words.offsets[text_idx])
            if spans and span_start <= spans[-1][1]:
                span_start = spans.pop()[0]
            spans.append(
                (
                    span_start,
                    min(start + self.size + margin, words.offsets[text_idx + 1]),
                )
            )
        for (text_idx, passage_idx), spans in candidate_spans.items():
            pattern = self.passages[passage_idx].tolist()
            for span_start, span_end in spans:
                span_words = words.hashes[span_start:span_end].tolist()
                edits, match_end = find_best_match_end(pattern, span_words)
                if edits <= self.edits:
                    _, length = find_best_match_end(
                        pattern[::-1], span_words[:match_end][::-1]
                    )
                    char_range = words.characters(
                        text_idx,
                        span_start + match_end - length,
                        span_start + match_end,
                    )
                    match = self.item_ids[passage_idx], self.size, edits, *char_range
                    yield text_idx, dict(zip(MATCH.names, match))


class PassageIndex:
    """Index of benchmark items split into passages, with one LSH table per passage size."""

    def __init__(
        self, item_ids: list[int | None], texts: pa.Array, tolerance: MatchTolerance
    ) -> None:
        words = arrays.Words.without_punctuation(texts)
        lengths = np.diff(words.offsets)
        passage_counts = -(-lengths // PASSAGE_WORDS) * (lengths >= tolerance.min_words)
        item_idx = np.repeat(np.arange(len(texts)), passage_counts)
        passage_idx = arrays.concat_ranges(0, passage_counts)
        bounds = (
            np.stack([passage_idx, passage_idx + 1])
            * lengths[item_idx]
            // passage_counts[item_idx]
        )
        starts, ends = words.offsets[item_idx] + bounds
        bigrams = words.runs(2)
        item_ids = np.array(item_ids, object)
        # Map each bigram hash to a bitmask of the passage sizes it occurs in.
        self._sizes_of_pair = np.zeros(
            1 << max(18, len(bigrams).bit_length() + 1), np.uint64
        )
        self._shelves = []
        for size in np.unique(ends - starts).tolist():
            has_size = ends - starts == size
            positions = starts[has_size, None] + np.arange(size)
            self._sizes_of_pair[self._slots(bigrams[positions[:, :-1]])] |= np.uint64(
                1 << size - 1
            )
            self._shelves.append(
                _LshTable(
                    item_ids[item_idx[has_size]], words.hashes[positions], tolerance
                )
            )

    def _slots(self, bigrams: np.ndarray) -> np.ndarray:
        return bigrams.view(np.int64) & len(self._sizes_of_pair) - 1

    def search(self, texts: pa.Array) -> pa.Array:
        """Return the list of matches for each text."""
        words = arrays.Words.without_punctuation(texts)
        size_masks = self._sizes_of_pair[self._slots(words.runs(2))]
        bigram_hits = np.flatnonzero(size_masks)
        size_masks = size_masks[bigram_hits]
        matches = [[] for _ in texts]
        for table in self._shelves:
            for text_idx, match in table.verified(
                words, bigram_hits[size_masks >> table.size - 1 & 1 == 1]
            ):
                matches[text_idx].append(match)
        return pa.array(matches, pa.list_(MATCH))
