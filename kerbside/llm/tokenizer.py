"""Encode texts using a tokenizer file, with a cache to avoid re-encoding repeated words.

Nearly all words in a corpus are repeats. Texts are therefore split into fragments at boundaries
where the tokenizer would split anyway, and each worker caches the token ids per fragment.
"""

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import Model

from kerbside.llm import texts as arrays
from kerbside.llm.workers import map_texts

MEMORY_BYTES = 64 * 1024 * 1024

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte for index, byte in enumerate(_UNPRINTABLE)
}

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PUNCTUATION = ".,;:!?"
_SEPARATORS = " \n"
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

# Preprocessing steps of the two tokenizer families known to split wherever `_fragments` does.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BYTE_LEVEL_STEPS = [_BYTE_LEVEL | {"use_regex": True}]
_LOWER_CASE_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    _BYTE_LEVEL | {"use_regex": False},
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def read_definition(path: str) -> dict:
    """Load a tokenizer's JSON definition. The file only needs to exist on the driver."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def get_preprocessing_steps(definition: dict) -> list[dict]:
    """Return a tokenizer's normalizers and pre-tokenizers in the order they are applied."""
    steps = []
    for stage, list_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := definition.get(stage):
            steps += step.get(list_key, [step])
    return steps


def _splits_between_words(definition: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        uses_context = any(
            map(token.get, ("lstrip", "rstrip", "single_word", "normalized"))
        )
        content = token["content"]
        return not (
            uses_context
            or content.isalpha()
            or set(content) & {*_PUNCTUATION, *_SEPARATORS}
        )

    is_supported = get_preprocessing_steps(definition) in (
        BYTE_LEVEL_STEPS,
        _LOWER_CASE_WORD_STEPS,
    )
    return is_supported and all(map(is_split_safe, definition["added_tokens"]))


def _is_in_byte_set(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return arrays.translate_bytes(
        data, bytes(code in byte_set for code in range(256))
    ).view(bool)


class _FragmentCache:
    """Caches token ids per fragment in flat buffers. Hash lookups are verified against the text."""

    def __init__(self) -> None:
        # Row 0 is a sentinel (empty fragment, maximum hash) that keeps every lookup in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)
        self._text = bytearray()
        self._text_ends = array("q", [0, 0])
        self._ids = array("i")
        self._id_ends = array("i", [0, 0])

    def size(self) -> int:
        return sum(memoryview(buffer).nbytes for buffer in vars(self).values())

    def ids_of(
        self, unique_fragments: pa.Array, encode: Callable[[str], list[int]]
    ) -> pa.Array:
        """Return the token ids of each fragment, encoding and storing any cache misses."""
        data, offsets = arrays.to_bytes_and_offsets(unique_fragments)
        hashes = arrays.hash_spans(data, offsets[:-1], offsets[1:])
        hash_order = np.argsort(hashes)
        rows = np.empty(len(unique_fragments), np.int32)
        rows[hash_order] = self._rows[np.searchsorted(self._hashes, hashes[hash_order])]
        misses = hash_order[self._differs(rows, unique_fragments)[hash_order]]
        rows[misses] = len(self._rows) + np.arange(len(misses))
        self._append(unique_fragments.take(misses), encode)
        insert_idx = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, insert_idx, hashes[misses])
        self._rows = np.insert(self._rows, insert_idx, rows[misses])
        return arrays.to_list_array(
            np.asarray(self._ids), np.asarray(self._id_ends)
        ).take(rows)

    def _differs(self, rows: np.ndarray, fragments: pa.Array) -> np.ndarray:
        cached = arrays.cut_at(np.asarray(self._text), np.asarray(self._text_ends))
        return pc.not_equal(cached.take(rows), fragments).to_numpy(zero_copy_only=False)

    def _append(self, fragments: pa.Array, encode: Callable[[str], list[int]]) -> None:
        ids, id_ends = array("i"), array("i")
        for fragment in fragments.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        ):
            ids.fromlist(encode(fragment))
            id_ends.append(len(self._ids) + len(ids))
        data, offsets = arrays.to_bytes_and_offsets(fragments)
        self._text_ends.frombytes((len(self._text) + offsets[1:]).tobytes())
        self._text += data.tobytes()
        self._ids += ids
        self._id_ends += id_ends


class Encoder:
    """Encodes text batches with `encode_fragment`, giving the same ids as encoding each text whole.

    Texts are only split into fragments if the tokenizer is known to split at word boundaries.
    The cache is bounded by `MEMORY_BYTES` plus one batch.
    """

    def __init__(
        self, definition: dict, encode_fragment: Callable[[str], list[int]]
    ) -> None:
        self._encode_fragment = encode_fragment
        self._may_cut = _splits_between_words(definition)
        lead_bytes = bytes(
            token["content"].encode()[0] for token in definition["added_tokens"]
        )
        self._not_a_word = _WHITESPACE_LEAD_BYTES + lead_bytes
        self._memory = _FragmentCache()

    def ids(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        fragment_ids, indices, text_offsets = self._encoded_fragments(texts)
        token_ids = fragment_ids.take(indices)
        return arrays.to_list_array(
            token_ids.values, token_ids.offsets.to_numpy()[text_offsets]
        )

    def lengths(self, texts: pa.Array) -> pa.Array:
        """Return the token count for each text."""
        fragment_ids, indices, text_offsets = self._encoded_fragments(texts)
        lengths = fragment_ids.value_lengths().to_numpy()[indices.to_numpy()]
        return pa.array(np.diff(arrays.counts_to_offsets(lengths)[text_offsets]))

    def _fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before a word's leading separator, and between a letter and a punctuation mark."""
        data, text_offsets = arrays.to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_letter = (data | 0x20) - ord("a") < 26
            is_boundary[:-2] = _is_in_byte_set(data, _SEPARATORS.encode())[:-1]
            is_boundary[:-2] &= ~_is_in_byte_set(data, self._not_a_word)[1:]
            is_boundary[1:-1] |= (
                is_letter[:-1] & _is_in_byte_set(data, _PUNCTUATION.encode())[1:]
            )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.cut_at(data, boundaries), np.searchsorted(
            boundaries, text_offsets
        )

    def _encoded_fragments(
        self, texts: pa.Array
    ) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return token ids per distinct fragment, dictionary indices, and per-text offsets."""
        fragments, text_offsets = self._fragments(texts)
        dict_encoded = fragments.dictionary_encode()
        return self._recall(dict_encoded.dictionary), dict_encoded.indices, text_offsets

    def _recall(self, unique_fragments: pa.Array) -> pa.Array:
        if self._memory.size() > MEMORY_BYTES:
            self._memory = _FragmentCache()
        return self._memory.ids_of(unique_fragments, self._encode_fragment)


class _TokenizersBackend:
    """Encodes with the `tokenizers` library, initialized lazily on each worker.

    Preprocessing dominates the library's runtime. In the two supported families it only remaps
    the characters of a Latin-letter word, so such words take a fast path straight to the model.
    """

    def __init__(self, definition: dict) -> None:
        self._json = json.dumps(definition | {"truncation": None, "padding": None})
        self._takes_words = _splits_between_words(definition)
        self._lower_case = get_preprocessing_steps(definition) == _LOWER_CASE_WORD_STEPS
        self._symbols = {byte: symbol for symbol, byte in CHAR_TO_BYTE.items()}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._json)

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    def encode(self, fragment: str) -> list[int]:
        if not (self._takes_words and _LATIN_WORD.fullmatch(fragment)):
            return self._tokenizer.encode(fragment, add_special_tokens=False).ids
        word = fragment.lstrip().lower() if self._lower_case else fragment
        symbols = word.encode().decode("latin-1").translate(self._symbols)
        return [token.id for token in self._model.tokenize(symbols)]


def library_encoder(path: str) -> Encoder:
    """Build a `tokenizers`-backed encoder that adds no special tokens, truncation or padding."""
    definition = read_definition(path)
    return Encoder(definition, _TokenizersBackend(definition).encode)


def with_token_ids(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add `token_ids` to every row, including duplicates. Null or empty texts get an empty list."""
    ids = map_texts(docs.sparkSession, encoder.ids, "array<int>")
    return docs.withColumn("token_ids", ids)


def with_token_count(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Add `n_tokens` to every row, including duplicates. Null or empty texts get 0."""
    lengths = map_texts(docs.sparkSession, encoder.lengths, "bigint")
    return docs.withColumn("n_tokens", lengths)
