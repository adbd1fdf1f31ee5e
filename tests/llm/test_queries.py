"""Tests for the predefined corpus queries on the sample tables, and for the corpus pipeline."""

import hashlib
import struct
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

import corpus_pipeline
from kerbside.llm import queries
from kerbside.llm.tokenizer import tokenizer_file
from tests.llm.corpus import (
    to_multiset,
    make_edge_case_rows,
    prose,
    table,
    add_conflicting_columns,
)


@pytest.fixture
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


def tokenize_documents(
    data_dir: str, tokenizer_name: str
) -> list[tuple[int, str, list[int]]]:
    hf_tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    docs = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    encodings = hf_tokenizer.encode_batch(docs["text"], add_special_tokens=False)
    return list(
        zip(docs["doc_id"], docs["text"], [encoding.ids for encoding in encodings])
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.url_verdicts, queries.URL_VERDICTS_SQL),
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.near_copies, queries.NEAR_DUPLICATES_SQL),
    ],
    ids=["url_verdicts", "exact_copies", "near_copies"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(statement)
        result = query(spark, data_dir)
        assert result.columns == expected.columns
        assert to_multiset(result) == to_multiset(expected.fetchall())


def test_stored_tokens_match_reference_offsets_and_checksums(spark, data_dir):
    expected, offset = [], 0
    for doc_id, _, ids in tokenize_documents(data_dir, queries.WORD_TOKENIZER):
        checksum = zlib.crc32(
            struct.pack(f"<{len(ids) + 1}I", *ids, queries.EOS_TOKEN_ID)
        )
        expected.append((doc_id, offset, len(ids) + 1, checksum))
        offset += len(ids) + 1
    assert to_multiset(queries.stored_tokens(spark, data_dir)) == to_multiset(expected)


def test_round_trip_and_length_profile(spark, data_dir):
    rows = tokenize_documents(data_dir, queries.BYTE_TOKENIZER)
    assert to_multiset(queries.bpe_round_trip(spark, data_dir)) == to_multiset(
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, text, ids in rows
    )
    profile = queries.token_length_profile(spark, data_dir).collect()
    assert {(row.n_tokens,): row.n_documents for row in profile} == to_multiset(
        [len(r[2])] for r in rows
    )


def test_detects_benchmark_contamination(spark, data_dir):
    items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    docs = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    verbatim_ids = {
        doc["doc_id"] for doc in docs if any(item in doc["text"] for item in items)
    }
    report = queries.benchmark_leaks(spark, data_dir).collect()
    flagged_ids = {row.doc_id for row in report if row.contaminated}
    assert len(report) == len(docs) and verbatim_ids <= flagged_ids
    assert len(flagged_ids - verbatim_ids) <= len(verbatim_ids) / 10


@pytest.mark.parametrize(
    "query, truth, right, accuracy",
    [
        (queries.language_predictions, "documents", "lang_pred = lang", 0.99),
        (queries.quality_scores, "labels", "predicted = quality", 0.97),
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.97),
    ],
    ids=["language", "quality", "toxicity"],
)
def test_held_out_accuracy(spark, data_dir, query, truth, right, accuracy):
    joined_df = query(spark, data_dir).join(
        queries.read_table(spark, data_dir, truth), "doc_id"
    )
    assert (
        joined_df.filter("held_out").selectExpr(f"avg(int({right}))").first()[0]
        >= accuracy
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_data, tmp_path):
    original_dir = str(sample_data / "sf0.001")
    flip_template = "IF(crc32(string(doc_id)) % 4 = 2, 1 - {0}, {0})"
    overrides = {
        "documents": {"lang": "IF(crc32(string(doc_id)) % 3 = 1, 'xx', lang)"},
        "labels": {
            label: flip_template.format(label) for label in ("quality", "toxic")
        },
    }
    for table_name, column_exprs in overrides.items():
        original_df = queries.read_table(spark, original_dir, table_name)
        modified_df = original_df.withColumns(
            {column: expr(sql) for column, sql in column_exprs.items()}
        )
        modified_df.write.parquet(str(tmp_path / f"{table_name}.parquet"))
    for query in (
        queries.language_predictions,
        queries.quality_scores,
        queries.toxicity_scores,
    ):
        assert to_multiset(query(spark, str(tmp_path))) == to_multiset(
            query(spark, original_dir)
        )


@pytest.fixture
def planted(spark, tmp_path) -> str:
    """Write tables with edge-case rows, clean documents and one test case per pipeline stage."""
    benchmark_item = prose(24, "item")
    clean_rows = [(n, prose(200, n)) for n in range(200, 230)]
    cases = [
        (300, clean_rows[0][1]),
        (301, clean_rows[1][1] + " More."),
        (302, f"{prose(99, 302)} {benchmark_item}"),
    ]
    docs = table(spark, make_edge_case_rows() + clean_rows + cases)
    docs = add_conflicting_columns(
        docs.withColumn("lang", expr("IF(doc_id = 205, NULL, 'aa')"))
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [(1, benchmark_item)], "item_id text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, planted):
    docs = queries.read_table(spark, planted, "documents")
    expected = {
        "exact_dedup": [0, 100, 200, None],
        "near_dedup": [300, 301],
        "decontamination": [302],
        "bpe_encoding": [],
    }
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        result = stage(spark, docs, planted)
        removed_ids = to_multiset(docs.select("doc_id")) - to_multiset(
            result.select("doc_id")
        )
        if name == "language_id":
            assert (
                to_multiset(zip([0, 1, 2, 3, 5, None]))
                <= removed_ids
                <= to_multiset(zip([*range(13), None]))
            )
        else:
            assert removed_ids == to_multiset(zip(expected[name]))
        assert result.dtypes == docs.dtypes or name == "bpe_encoding"


def test_pipeline_keeps_and_encodes_clean_documents(spark, planted):
    rows = corpus_pipeline.run(spark, planted).collect()
    hf_tokenizer = Tokenizer.from_file(tokenizer_file(queries.BYTE_TOKENIZER))
    decoded_by_id = {
        row.doc_id: hf_tokenizer.decode(row.token_ids)
        for row in rows
        if (row.doc_id or 0) >= 200
    }
    assert decoded_by_id == {n: prose(200, n) for n in range(201, 230)} | {
        300: prose(200, 200)
    }
    assert all(row.lossless and row.n_tokens == len(row.token_ids) for row in rows)


def test_pipeline_handles_empty_input(spark, nothing, tmp_path):
    nothing.withColumn("lang", lit("aa")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    table(spark, [], "item_id text").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
