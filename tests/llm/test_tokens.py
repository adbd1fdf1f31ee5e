"""Tests for the BPE automaton, token files and token counts against Hugging Face tokenizers."""

import itertools
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbside.llm import bpe, token_counts, tokenizer
from kerbside.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from kerbside.llm.token_files import FileLayout, TokenFiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    table,
)

BYTES, WORDS = map(tokenizer.tokenizer_file, (BYTE_TOKENIZER, WORD_TOKENIZER))

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\u0085\u00a0\u2003\u3000.,!?;:'<aAsé\u0301\u03381日",
    "<|endoftext|>",
    "'re",
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
)
hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)


def get_reference_token_ids(hf_tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    return [
        hf_tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def write_modified_tokenizer(tmp_path: Path, **overrides) -> str:
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(tokenizer.read_definition(BYTES) | overrides))
    return str(path)


@pytest.mark.parametrize(
    "make, path",
    [
        (bpe.automaton_encoder, BYTES),
        (tokenizer.library_encoder, BYTES),
        (tokenizer.library_encoder, WORDS),
    ],
)
def test_fragment_encoding_matches_full_text_encoding(make, path, monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMORY_BYTES", 2000)
    encoder = make(path)
    hf_tokenizer = Tokenizer.from_file(path)

    @hypothesis_settings
    @given(st.lists(edge_case_texts.map("".join), max_size=30))
    def assert_matches_reference(texts):
        expected = get_reference_token_ids(hf_tokenizer, texts)
        assert encoder.ids(pa.array(texts, pa.string())).to_pylist() == expected
        assert encoder.lengths(pa.array(texts, pa.string())).to_pylist() == [
            *map(len, expected)
        ]

    assert_matches_reference()
    triples = [
        "".join(fragments) + "b"
        for fragments in itertools.product(EDGE_CASE_FRAGMENTS, repeat=3)
    ]
    triples += [f"{letter} A{letter}" for letter in map(chr, range(0x250))]
    assert encoder.ids(pa.array(triples)).to_pylist() == get_reference_token_ids(
        hf_tokenizer, triples
    )


@pytest.mark.parametrize("seed", range(20))
def test_automaton_applies_merges_by_rank_left_to_right(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 12:
        left, right = rng.choices(tokens[:6], k=2)
        if left + right not in tokens:
            merges.append([left, right])
            tokens.append(left + right)
    vocab = sorted({*tokens, *bpe.ByteLevel.alphabet()})
    model = {
        "type": "BPE",
        "vocab": {token: n for n, token in enumerate(vocab)},
        "merges": merges,
    }
    base_config = {"pre_tokenizer": tokenizer.BYTE_LEVEL_STEPS[0], "added_tokens": []}
    automaton = bpe.Automaton(base_config | {"model": model})
    for letters in itertools.product("ab", repeat=9):
        expected = "".join(f"[{letter}]" for letter in letters)
        for left, right in merges:
            expected = expected.replace(f"[{left}][{right}]", f"[{left}{right}]")
        assert (
            "".join(
                f"[{vocab[token_id]}]" for token_id in automaton.walk("".join(letters))
            )
            == expected
        )


def test_unsupported_tokenizers_are_not_compiled_and_do_not_split_text(tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.automaton_encoder(WORDS)
    prefix_space_config = tokenizer.BYTE_LEVEL_STEPS[0] | {"add_prefix_space": True}
    path = write_modified_tokenizer(tmp_path, pre_tokenizer=prefix_space_config)
    texts = ["one, two.\nthree"]
    ids = tokenizer.library_encoder(path).ids(pa.array(texts))
    assert ids.to_pylist() == get_reference_token_ids(Tokenizer.from_file(path), texts)


def test_bpe_round_trip_handles_edge_cases(odd, nothing):
    hf_tokenizer = Tokenizer.from_file(BYTES)
    expected = to_multiset(
        (n, *get_reference_token_ids(hf_tokenizer, [text]), text or "")
        for n, text in make_edge_case_rows()
    )
    for result in (
        bpe.decode(bpe.encode(odd, BYTES), BYTES),
        bpe.round_trip(odd, BYTES),
    ):
        assert result.columns == odd.columns
        assert to_multiset(result.select("doc_id", "token_ids", "decoded")) == expected
    assert bpe.round_trip(nothing, BYTES).collect() == []


def test_decode_matches_reference_for_arbitrary_ids(spark):
    rng = random.Random(1)
    hf_tokenizer = Tokenizer.from_file(BYTES)
    sequences = [rng.choices([*range(300), 50256, 99999], k=6) for _ in range(300)]
    tokens_df = spark.createDataFrame(
        zip([*sequences, None, [None, -1, 64]]), "token_ids array<int>"
    )
    expected = [
        hf_tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences
    ] + ["", "a"]
    assert [row.decoded for row in bpe.decode(tokens_df, BYTES).collect()] == expected


def test_invalid_utf8_becomes_replacement_character(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert bpe.round_trip(docs, BYTES).first().decoded == "a\ufffdb"


def test_token_files_store_edge_case_rows_in_doc_id_order(
    spark, odd, nothing, tmp_path
):
    encoder = tokenizer.library_encoder(WORDS)
    hf_tokenizer = Tokenizer.from_file(WORDS)
    files = TokenFiles(spark, str(tmp_path / "odd"))
    files.write(odd, encoder, end_id=1, metadata=["score", "kept"])
    rows = files.documents().orderBy("start").collect()
    expected = [
        (n, get_reference_token_ids(hf_tokenizer, [text])[0] + [1], "mine")
        for n, text in make_edge_case_rows()
    ]
    assert to_multiset(
        (row.doc_id, row.token_ids, row.score) for row in rows
    ) == to_multiset(expected)
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *(n for n, _ in make_edge_case_rows()[:-2]),
    ]
    lengths = [len(row.token_ids) for row in rows]
    assert [row.n_tokens for row in rows] == lengths
    assert [row.start for row in rows] == [0, *itertools.accumulate(lengths[:-1])]

    empty_files = TokenFiles(spark, str(tmp_path / "empty"))
    with pytest.raises(ValueError, match="shard"):
        empty_files.write(nothing, encoder, end_id=1, metadata=["shard"])
    empty_files.write(nothing, encoder, end_id=1)
    assert (
        empty_files.documents().collect() == empty_files.between(0, 9).collect() == []
    )


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_files_apply_parquet_layout_and_support_partial_reads(
    spark, set_conf, tmp_path, encoding, stored_as
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [prose(200, seed) for seed in range(600)]
    files = TokenFiles(spark, str(tmp_path / "files"))
    layout = FileLayout(encoding, row_group_bytes=30_000, page_bytes=4_000)
    reversed_df = table(spark, reversed(list(enumerate(texts))))
    files.write(reversed_df, tokenizer.library_encoder(WORDS), end_id=1, layout=layout)

    footers = [
        pq.ParquetFile(path).metadata
        for path in tmp_path.glob("files/tokens/*.parquet")
    ]
    assert len(footers) == files.shards().count() == 3
    for footer in footers:
        id_column, token_column = (
            footer.row_group(0).column(n) for n in (0, footer.num_columns - 1)
        )
        assert footer.num_row_groups > 1
        assert (
            stored_as in token_column.encodings
            and "DELTA_BINARY_PACKED" in id_column.encodings
        )
        assert id_column.has_column_index and token_column.has_offset_index

    stream = [
        n
        for ids in get_reference_token_ids(Tokenizer.from_file(WORDS), texts)
        for n in [*ids, 1]
    ]
    for start, end in [
        (5, 9),
        (1000, len(stream) - 1000),
        (len(stream) - 3, 10**12),
        (7, 7),
    ]:
        rows = files.between(start, end).orderBy("start").collect()
        assert [token for row in rows for token in row.token_ids] == stream[start:end]
    single_doc_df = files.documents().filter("doc_id = 77").select("n_tokens", "start")
    set_conf("spark.sql.maxMetadataStringLength", 1000)
    plan = single_doc_df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,77)" in plan and "token_ids" not in plan


def test_page_index_pruning_skips_most_of_row_group(spark, set_conf, tmp_path):
    set_conf("spark.sql.adaptive.enabled", False)
    set_conf("spark.sql.shuffle.partitions", 1)
    files = TokenFiles(spark, str(tmp_path / "files"))
    layout = FileLayout(page_rows=10)
    docs = documents(spark, [prose(20, seed) for seed in range(500)])
    files.write(docs, tokenizer.library_encoder(WORDS), end_id=1, layout=layout)
    single_doc_df = files.documents().filter("doc_id = 77")
    assert len(single_doc_df.collect()) == 1
    scan = single_doc_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20


def test_length_profile_matches_stats_from_raw_lengths(spark, odd):
    texts = [prose(count, count) for count in range(0, 3000, 111)] + EDGE_CASE_TEXTS
    encoder = tokenizer.library_encoder(BYTES)
    corpora = documents(spark, texts), odd
    histograms = [token_counts.length_histogram(docs, encoder) for docs in corpora]
    profile = token_counts.length_profile(histograms[0].union(histograms[1]))
    all_texts = texts + [text for _, text in make_edge_case_rows()]
    lengths = sorted(
        map(len, get_reference_token_ids(Tokenizer.from_file(BYTES), all_texts))
    )

    def get_truncation_stats(limit: int) -> tuple[int, int]:
        return sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths)

    rows = profile.collect()
    assert sorted(row.n_tokens for row in rows) == sorted(set(lengths))
    for row in rows:
        assert row.n_documents == lengths.count(row.n_tokens)
        assert (row.longer_documents, row.truncated_tokens) == get_truncation_stats(
            row.n_tokens
        )
        assert row.quantile == sum(n <= row.n_tokens for n in lengths) / len(lengths)
        assert (row.total_documents, row.total_tokens) == (len(lengths), sum(lengths))
    limits = [0, 1, 100, 4096, 10**10]
    assert to_multiset(token_counts.truncation_stats(profile, limits)) == to_multiset(
        (
            limit,
            *get_truncation_stats(limit),
            sum(lengths) - get_truncation_stats(limit)[1],
        )
        for limit in limits
    )
    ranks = {0.0: 0, 0.5: (len(lengths) - 1) // 2, 1.0: -1}
    expected = {quantile: lengths[rank] for quantile, rank in ranks.items()}
    assert dict(token_counts.quantiles(profile, list(ranks)).collect()) == expected


def test_length_profile_handles_empty_input(nothing):
    histogram = token_counts.length_histogram(nothing, tokenizer.library_encoder(BYTES))
    profile = token_counts.length_profile(histogram)
    assert profile.collect() == token_counts.quantiles(profile, [0.5]).collect() == []
