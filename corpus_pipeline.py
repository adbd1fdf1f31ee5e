"""From raw documents to a clean, tokenized training corpus.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

TABLES is a folder with `documents.parquet` (doc_id, text, lang, ...) and `benchmark.parquet`
(item_id, text). Every stage but the last only removes rows, and returns the columns it was given,
whatever they are. Each result is written as Parquet and read again, so that a lost executor never
sets off an earlier stage. An empty table passes through all stages.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from kerbside.files import Folder, Staging
from kerbside.llm import bpe
from kerbside.llm.decontamination import drop_contaminated
from kerbside.llm.exact_dedup import drop_exact_duplicates
from kerbside.llm.language import LanguageModel, filter_by_language
from kerbside.llm.near_dedup import drop_near_duplicates
from kerbside.llm.queries import BYTE_TOKENIZER, read_table
from kerbside.llm.shingles import SimilarityConfig
from kerbside.llm.tokenizer import tokenizer_file
from kerbside.session import build_session, shared_folder


def in_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with at least half their text in languages learned from the `lang` labels.

    Texts that are null, empty or contain no letters are dropped. A document does not need its own
    `lang` label, but if no document has one, no language is learned and all rows are dropped.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the largest doc_id. Identical rows are also deduplicated."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep each cluster's lowest doc_id.

    Rows with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item, even with up to 20% of its words edited."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null text produces no tokens.

    `lossless` indicates whether decoding the ids reproduces the original text.
    """
    encoded_df = bpe.round_trip(docs, tokenizer_file(BYTE_TOKENIZER))
    derived_columns = {
        "n_tokens": size("token_ids").cast("bigint"),
        "lossless": col("decoded") == coalesce("text", lit("")),
    }
    return encoded_df.withColumns(derived_columns).drop("text", "decoded")


PIPELINE_STAGES = [
    ("language_id", in_known_languages),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("bpe_encoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `PIPELINE_STAGES` on the documents in `sf_dir`, leaving output in the shared folder."""
    shared_dir = Folder(spark, shared_folder(spark))
    previous_staging = None
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        staging = Staging.inside(shared_dir)
        stage(spark, docs, sf_dir).write.parquet((staging / name).path)
        if previous_staging:
            previous_staging.discard()
        docs = spark.read.parquet((staging / name).path)
        previous_staging = staging
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
