"""Token count statistics from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per distinct length. Suffix sums over those
rows give exact totals, quantiles and truncation statistics without rereading the texts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from kerbside.llm.running import with_prefix_sums
from kerbside.llm.tokenizer import Encoder, with_token_count
from kerbside.session import materialize


def length_histogram(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Count the documents (`n_documents`) for each distinct length (`n_tokens`).

    All rows are counted, including duplicates and null ids. Null and empty texts have length 0.
    Partial aggregation means each task shuffles one row per length, regardless of skew.
    """
    lengths = with_token_count(docs.select("text"), encoder)
    return lengths.groupBy("n_tokens").agg(count("*").alias("n_documents"))


def length_profile(histogram: DataFrame) -> DataFrame:
    """Add suffix sums to a histogram, or a union of histograms. For each length `n_tokens`:

    - `longer_documents`, `longer_tokens`: the number of longer documents and their total tokens
    - `truncated_tokens`: the corpus size if every document is truncated to this length
    - `quantile`: the fraction of documents that are at most this long
    - `total_documents`, `total_tokens`: corpus totals, identical in every row
    """
    merged = histogram.groupBy("n_tokens").agg(
        F.sum("n_documents").alias("n_documents")
    )
    merged = materialize(merged)
    n_docs, n_tokens = merged.selectExpr(
        "sum(n_documents)", "sum(n_documents * n_tokens)"
    ).first()
    sums_df = with_prefix_sums(
        merged,
        -col("n_tokens"),
        longer_documents="n_documents",
        longer_tokens="n_documents * n_tokens",
    )
    totals = {"total_documents": n_docs, "total_tokens": n_tokens}
    return sums_df.withColumns(
        {k: lit(v).cast("bigint") for k, v in totals.items()}
    ).selectExpr(
        *sums_df.columns,
        "total_tokens - longer_tokens + n_tokens * longer_documents AS truncated_tokens",
        "(total_documents - longer_documents) / total_documents AS quantile",
        *totals,
    )


def quantiles(profile: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each `share`, return the lowest `n_tokens` covering at least that fraction of documents."""
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError("shares lie between 0 and 1")
    exploded = profile.withColumn(
        "share", explode(lit(list(map(float, probabilities))))
    )
    covers_share = (
        "longer_documents <= (1 - CAST(share AS DECIMAL(13, 12))) * total_documents"
    )
    return (
        exploded.filter(covers_share)
        .groupBy("share")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def truncation_stats(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute the effect of truncating at each `context_limit`, even if no document has that length.

    Returns `longer_documents` (documents truncated), `truncated_tokens` (kept) and `lost_tokens`.
    """
    if not all(limit >= 0 for limit in limits):
        raise ValueError("context limits cannot be negative")
    limit_col = explode(lit(list(limits)).cast("array<bigint>"))
    exploded = profile.withColumn("context_limit", limit_col)

    def suffix_sum_sql(metric: str) -> str:
        """Build SQL for the suffix sum at the limit, using `min` as suffix sums never increase."""
        return f"min(IF(n_tokens <= context_limit, longer_{metric}, total_{metric}))"

    lost_sql = (
        f"({suffix_sum_sql('tokens')} - context_limit * {suffix_sum_sql('documents')})"
    )
    return exploded.groupBy("context_limit").agg(
        expr(f"{suffix_sum_sql('documents')} AS longer_documents"),
        expr(f"max(total_tokens) - {lost_sql} AS truncated_tokens"),
        expr(f"{lost_sql} AS lost_tokens"),
    )
