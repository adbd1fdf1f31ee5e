"""Byte-level BPE as a deterministic finite automaton (DFA) over tokens.

The automaton starts as a single state with a self-loop for every byte. Each merge u + v -> uv then
extends it (Berglund, Martens and van der Merwe, 2024): arcs labelled uv get the same target as arcs
labelled v, and arcs labelled u are redirected to a new copy of their target that has no arc for v.
In the transition table, the copy's entry for v holds uv, the arc to take instead.

Every prefix of a word corresponds to exactly one path, its tokenization. Encoding extends that path
byte by byte using only table lookups, in time linear in the word length and without comparing merge
ranks. Decoding concatenates the arc labels.
"""

import re
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from kerbside.llm import texts as arrays
from kerbside.llm import tokenizer
from kerbside.llm.tokenizer import CHAR_TO_BYTE
from kerbside.llm.workers import map_texts, prepare_workers

_START_STATE = 0
_HAS_ARC = -1
# Transition rows are paged (copy-on-write): a copied state shares all but one page with its source.
_PAGE_SIZE = 64


def _validate_definition(definition: dict) -> dict:
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported))
        or tokenizer.get_preprocessing_steps(definition) != tokenizer.BYTE_LEVEL_STEPS
        or not CHAR_TO_BYTE.keys() <= model["vocab"].keys()
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("lstrip", "rstrip", "single_word")
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
    return definition


class Automaton:
    """BPE encoder backed by a transition table of roughly 700 bytes per merge."""

    def __init__(self, definition: dict) -> None:
        model = _validate_definition(definition)["model"]
        vocabulary = model["vocab"]
        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._pre_split = ByteLevel(add_prefix_space=False)
        self._byte_token = {symbol: vocabulary[symbol] for symbol in CHAR_TO_BYTE}
        self._length = [0] * (max(vocabulary.values()) + 1)
        for label, token in vocabulary.items():
            self._length[token] = len(label)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._compile(
            [(vocabulary[u], vocabulary[v], vocabulary[u + v]) for u, v in pairs]
        )

    def _compile(self, merges: list[tuple[int, int, int]]) -> None:
        # Tokens that are never the right side of a merge share column 0.
        self._column = [0] * len(self._length)
        for column_index, right in enumerate(
            sorted({right for _, right, _ in merges}), 1
        ):
            self._column[right] = column_index
        self._width = width = max(self._column) // _PAGE_SIZE + 1
        self._rows = rows = array("i", [0] * width)
        self._cells = cells = array("i", [_HAS_ARC] * _PAGE_SIZE)
        # States and pages are identified by their offsets in `rows` and `cells`.
        self._target = target = [_START_STATE] * len(self._length)

        known_tokens = set(self._byte_token.values())
        for left, right, merged in merges:
            if merged in known_tokens or not {left, right} <= known_tokens:
                raise ValueError(
                    "every merge has to make a new token from two earlier ones"
                )
            known_tokens.add(merged)
            old_state, new_state = target[left], len(rows)
            target[merged], target[left] = target[right], new_state
            rows.extend(rows[old_state : old_state + width])
            page_index, cell_index = divmod(self._column[right], _PAGE_SIZE)
            page = rows[new_state + page_index]
            if cells[page + cell_index] == _HAS_ARC:
                rows[new_state + page_index] = len(cells)
                cells.extend(cells[page : page + _PAGE_SIZE])
                cells[rows[new_state + page_index] + cell_index] = merged

    def walk(self, word: str) -> list[int]:
        """Return the token ids for a word written in the vocabulary's byte-level alphabet."""
        rows = self._rows
        cells = self._cells
        column = self._column
        length = self._length
        # Track the end state and last arc of the path for each prefix of the word.
        states, arcs = [_START_STATE], [None]
        for symbol in word:
            next_arc = self._byte_token[symbol]
            while next_arc != _HAS_ARC:
                arc = next_arc
                page = rows[states[-length[arc]] + column[arc] // _PAGE_SIZE]
                next_arc = cells[page + column[arc] % _PAGE_SIZE]
            states.append(self._target[arc])
            arcs.append(arc)
        path, end = [], len(word)
        while end:
            path.append(arcs[end])
            end -= length[arcs[end]]
        return path[::-1]

    def encode(self, text: str) -> list[int]:
        ids = []
        for part in self._around_added.split(text):
            if part in self._added:
                ids.append(self._added[part])
                continue
            for word, _ in self._pre_split.pre_tokenize_str(part):
                ids += self.walk(word)
        return ids


def automaton_encoder(path: str) -> tokenizer.Encoder:
    """Compile a tokenizer file. Raises ValueError unless it is plain byte-level BPE."""
    definition = tokenizer.read_definition(path)
    return tokenizer.Encoder(definition, Automaton(definition).encode)


def load_arc_labels(path: str) -> pa.Array:
    """Load each token's bytes, indexed by id, plus a trailing empty label for unknown ids."""
    definition = _validate_definition(tokenizer.read_definition(path))
    added_labels = {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    labels = added_labels | {
        token: bytes(map(CHAR_TO_BYTE.get, symbols))
        for symbols, token in definition["model"]["vocab"].items()
        if token not in added_labels
    }
    return pa.array(
        [labels.get(token, b"") for token in range(max(labels) + 2)], pa.large_binary()
    )


def decode_token_ids(labels: pa.Array, token_ids: pa.Array) -> pa.Array:
    """Decode each list of token ids to a string."""
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    valid = (ids >= 0) & (ids < len(labels))
    data, offsets = arrays.to_bytes_and_offsets(
        labels.take(np.where(valid, ids, len(labels) - 1))
    )
    row_offsets = arrays.counts_to_offsets(
        token_ids.value_lengths().fill_null(0).to_numpy()
    )
    byte_strings = arrays.cut_at(data, offsets[row_offsets]).to_pylist()
    return pa.array(
        [text.decode(errors="replace") for text in byte_strings], pa.string()
    )


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `token_ids`, matching the `tokenizers` library with `add_special_tokens=False`.

    Special tokens that appear literally in a text map to their ids. Null or empty text produces an
    empty list. Rows are encoded independently, so duplicates are preserved and there is no shuffle.
    """
    return tokenizer.with_token_ids(docs, automaton_encoder(tokenizer_path))


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode the `token_ids` column into a `decoded` text column, including special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8 is
    replaced with U+FFFD.
    """
    prepare_workers(encoded_df.sparkSession)
    labels = encoded_df.sparkSession.sparkContext.broadcast(
        load_arc_labels(tokenizer_path)
    )

    @arrow_udf("string")
    def decode_udf(token_ids: pa.Array) -> pa.Array:
        return decode_token_ids(labels.value, token_ids)

    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def _encode_and_decode(
    encoder: tokenizer.Encoder, labels: pa.Array, texts: pa.Array
) -> pa.Array:
    ids = encoder.ids(texts)
    return pa.StructArray.from_arrays(
        [ids, decode_token_ids(labels, ids)], ["token_ids", "decoded"]
    )


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply `encode` and then `decode` in a single pass through the Python workers."""
    batch_fn = partial(
        _encode_and_decode,
        automaton_encoder(tokenizer_path),
        load_arc_labels(tokenizer_path),
    )
    result = map_texts(
        docs.sparkSession, batch_fn, "token_ids array<int>, decoded string"
    )
    return docs.withColumns({name: result[name] for name in ("token_ids", "decoded")})
