"""Shared classifier training utilities: bounded sampling and gradient descent."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, broadcast, lit, pmod, xxhash64

_SAMPLING_BUCKETS = 1 << 52


def sample_texts(docs: DataFrame, candidates: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` distinct `candidates` (doc_id plus numeric columns) and add `text`.

    Rows are sampled by a hash of their id, so the result is independent of partitioning. Ids that
    are null or missing from `docs` are dropped. If an id has several texts, the lexicographically
    largest is used. Only the sampled texts are shuffled.
    """
    bucket = pmod(xxhash64("doc_id"), lit(_SAMPLING_BUCKETS))
    (total,) = candidates.agg(approx_count_distinct("doc_id")).first()
    # Prefilter so the final task doesn't receive `max_rows` candidates from every partition.
    prefiltered = candidates.filter(
        bucket < min(1, (2 * max_rows + 100) / max(total, 1)) * _SAMPLING_BUCKETS
    )
    sampled = prefiltered.distinct().orderBy(bucket, "doc_id").limit(max_rows)
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return texts.groupBy(*candidates.columns).agg(F.max("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    num_steps: int,
    learning_rate: float,
    lower_bound: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimize with Adam (Kingma and Ba, 2015).

    The learning rate decays linearly to 0, and parameters are clipped at `lower_bound`.
    """
    params = initial_params
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, num_steps + 1):
        gradient = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        params = np.maximum(
            params - learning_rate * (1 - step / num_steps) * update, lower_bound
        )
    return params
