"""Vectorized NumPy utilities for text batches: byte buffers, word splitting and 64-bit hashing."""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays can take up to roughly 30 times the size of the input chunk.
CHUNK_BYTES = 2 * 1024 * 1024

SPACE = ord(" ")
_ASCII_WHITESPACE = b"\t\n\x0b\x0c\r"

# The multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


def make_blanking_table(characters: bytes) -> bytes:
    """Build a `bytes.translate` table that replaces the given bytes with spaces."""
    return bytes.maketrans(characters, b" " * len(characters))


def ascii_except(excluded: str) -> bytes:
    return bytes(code for code in range(128) if chr(code) not in excluded)


_WHITESPACE_TO_SPACES = make_blanking_table(_ASCII_WHITESPACE)
_PUNCTUATION_TO_SPACES = make_blanking_table(
    ascii_except(string.ascii_letters + string.digits)
)


def to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each one."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut_at(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy array of the byte strings between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def distinct_per_span(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return a list of the distinct values in each span, sorted in ascending order."""
    offsets = counts_to_offsets(ends - starts)
    values = values[concat_ranges(starts, ends - starts)]
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    dup_idx = np.setdiff1d(np.flatnonzero(values[1:] == values[:-1]) + 1, offsets)
    return to_list_array(
        np.delete(values, dup_idx), offsets - np.searchsorted(dup_idx, offsets)
    )


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Split `texts` into consecutive chunks of at most `CHUNK_BYTES` plus one text."""
    chunk_ids = to_bytes_and_offsets(texts)[1][:-1] // CHUNK_BYTES
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return (texts[start:end] for start, end in pairwise([0, *boundaries, len(texts)]))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each pair into one array."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def pad_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    parts = (pa.scalar(part, texts.type) for part in (prefix, suffix, ""))
    return pc.binary_join_element_wise(next(parts), texts, *parts)


def sliding_integers(data: np.ndarray, width: int) -> np.ndarray:
    """Read a zero-padded, `width`-byte little-endian integer at each offset through `len(data)`."""
    padded = np.concatenate([data, np.zeros(width, np.uint8)])
    return np.ndarray(len(data) + 1, f"<u{width}", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading them in 8-byte blocks."""
    blocks = sliding_integers(data, 8)
    lengths = ends - starts

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        masked = blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(masked + remaining.astype(np.uint64) * _GOLDEN_GAMMA)

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    span_ids = np.repeat(long_spans, tail_counts)
    tail_hashes = hash_blocks(
        starts[span_ids] + tail_offsets, lengths[span_ids] - tail_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, counts_to_offsets(tail_counts)[:-1]
    )
    return hashes


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts; those of text i are `hashes[offsets[i] : offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray
    _data: np.ndarray
    _text_starts: np.ndarray
    _starts: np.ndarray
    _ends: np.ndarray

    @classmethod
    def between_whitespace(cls, texts: pa.Array) -> "Words":
        """Lowercase A-Z and split on ASCII whitespace."""
        data, text_offsets = to_bytes_and_offsets(
            pad_texts(pc.ascii_lower(texts), "", " ")
        )
        in_word = translate_bytes(data, _WHITESPACE_TO_SPACES) != SPACE
        bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        return cls._of(data, text_offsets, bounds[::2], bounds[1::2])

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> "Words":
        """Split into lowercase alphanumeric words. Each kana or ideograph is a separate word."""
        data, text_offsets = to_bytes_and_offsets(
            pad_texts(pc.utf8_lower(texts), "", " ")
        )
        in_word = translate_bytes(data, _PUNCTUATION_TO_SPACES) != SPACE
        lead_idx = np.flatnonzero(data >= 0xC2)
        prefixes = data[lead_idx].astype(np.int32) << 8 | data[lead_idx + 1]
        # Detect Latin-1 symbols and general and CJK punctuation by their first two UTF-8 bytes.
        symbol_idx = lead_idx[prefixes < 0xC300]
        punctuation_idx = lead_idx[np.isin(prefixes, (0xE280, 0xE281, 0xE380, 0xEFBC))]
        cjk_idx = lead_idx[(prefixes > 0xE380) & (prefixes < 0xEA00)]
        in_word[symbol_idx[:, None] + np.arange(2)] = False
        in_word[np.concatenate([punctuation_idx, cjk_idx])[:, None] + np.arange(3)] = (
            False
        )
        bounds = np.flatnonzero(np.diff(in_word, prepend=False))
        bounds = np.sort(np.concatenate([bounds, cjk_idx, cjk_idx + 3]), kind="stable")
        return cls._of(data, text_offsets, bounds[::2], bounds[1::2])

    @classmethod
    def _of(
        cls,
        data: np.ndarray,
        text_offsets: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> "Words":
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            hash_spans(data, starts, ends), offsets, data, text_offsets, starts, ends
        )

    def runs(self, n: int) -> np.ndarray:
        """Hash the word n-gram starting at each word, truncated at the end of its text."""
        word_counts = np.diff(self.offsets)
        total_words = len(self.hashes)
        padded = np.concatenate([self.hashes, np.zeros(n, np.uint64)])
        ngram_hashes = self.hashes.copy()
        for shift in range(1, n):
            shifted = padded[shift : shift + total_words].copy()
            pad_counts = np.minimum(word_counts, shift)
            shifted[concat_ranges(self.offsets[1:] - pad_counts, pad_counts)] = 0
            ngram_hashes = ngram_hashes * _GOLDEN_GAMMA + shifted
        return mix64(ngram_hashes)

    def stems(self, word_idx: np.ndarray, max_bytes: int) -> np.ndarray:
        """Hash the first `max_bytes` bytes of each selected word, or the whole word if shorter."""
        starts = self._starts[word_idx]
        return hash_spans(
            self._data, starts, np.minimum(starts + max_bytes, self._ends[word_idx])
        )

    def characters(self, text_idx: int, start: int, end: int) -> tuple[int, int]:
        """Convert the word range [start, end) to a half-open character range within its text."""
        is_char_start = (
            self._data[self._text_starts[text_idx] : self._ends[end - 1]] & 0xC0 != 0x80
        )
        start_byte = self._starts[start] - self._text_starts[text_idx]
        return np.count_nonzero(is_char_start[:start_byte]), np.count_nonzero(
            is_char_start
        )
