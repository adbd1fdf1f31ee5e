"""Queries that run each corpus operator on a directory of tables named <table>.parquet.

    documents   doc_id, text, lang, ...        labels      doc_id, quality, toxic (0 or 1)
    pages       page_id, url, ...              benchmark   item_id, text

Each query returns a report with one row per document, page or length. Texts and token lists are
replaced by digests, so that two runs are cheap to compare.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col

from kerbside.llm import bpe, token_counts
from kerbside.llm.decontamination import contamination_report
from kerbside.llm.exact_dedup import flag_exact_duplicates
from kerbside.llm.language import LanguageModel, identify_languages
from kerbside.llm.near_dedup import flag_near_duplicates
from kerbside.llm.quality import QualityModel, score_quality
from kerbside.llm.shingles import SimilarityConfig
from kerbside.llm.token_files import TokenFiles
from kerbside.llm.tokenizer import library_encoder, tokenizer_file
from kerbside.llm.toxicity import ToxicityModel, score_toxicity
from kerbside.llm.url_filter import ALLOW, BLOCK, classify_urls
from kerbside.operators.rows import create_literal_df
from kerbside.session import new_temp_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3

# Each rule is (verdict, host, path).
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]

# Reference queries for the results expressible in plain DuckDB SQL. Tests compare against these.
URL_VERDICTS_SQL = f"""
WITH rules (verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
addresses AS (
    SELECT row_number() OVER () AS page, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN rules r
    ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page ORDER BY length(rule) DESC) = 1
"""

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER copies AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)),
        lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2]))) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.size + b.size - common)),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
"""


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag rows in the held-out evaluation fold. Rows with a null id are never held out."""
    return (
        (F.crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _apply_threshold(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select("doc_id", held_out, "score", predicted)


def stored_tokens(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""

    @arrow_udf("bigint")
    def crc32(token_ids: pa.Array) -> pa.Array:
        unsigned_ids = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
        return pa.array(map(zlib.crc32, unsigned_ids), pa.int64())

    files = TokenFiles(spark, path or new_temp_path(spark, "tokens"))
    encoder = library_encoder(tokenizer_file(WORD_TOKENIZER))
    files.write(read_table(spark, data_dir, "documents"), encoder, EOS_TOKEN_ID)
    checksum = crc32("token_ids").alias("ids_crc32")
    return files.documents().select("doc_id", "start", "n_tokens", checksum)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the tokenization automaton, and hash both results."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.round_trip(docs, tokenizer_file(BYTE_TOKENIZER)).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching rule from `URL_RULES` and the verdict for each page."""
    rules = create_literal_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the languages of all documents, holding out a third from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(3, 1)
    predictions = identify_languages(docs, LanguageModel.fit(docs.filter(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score", "languages")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and flag the document to keep in each group."""
    return flag_exact_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains benchmark items."""
    docs = read_table(spark, data_dir, "documents")
    return contamination_report(docs, read_table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of all documents, holding out a quarter from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = QualityModel.fit(docs, labels.selectExpr("doc_id", "quality AS label"))
    return _apply_threshold(score_quality(docs, model), held_out, QUALITY_THRESHOLD)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates using an 85% Jaccard threshold on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return flag_near_duplicates(docs, SimilarityConfig(shingle_words=3, percent=85))


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each length's document count, quantile, and total tokens if truncated to that length."""
    encoder = library_encoder(tokenizer_file(BYTE_TOKENIZER))
    histogram = token_counts.length_histogram(
        read_table(spark, data_dir, "documents"), encoder
    )
    return token_counts.length_profile(histogram)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of all documents, holding out a quarter from training.

    The model is trained on the positive (toxic) labels. Negative labels are only used to estimate
    the class prior.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .filter("toxic IN (0, 1)")
    )
    (prior,) = labels.agg(avg("toxic")).first()
    model = ToxicityModel.fit(
        docs.filter(~held_out), labels.filter("toxic = 1"), prior or 0
    )
    return _apply_threshold(score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD)
