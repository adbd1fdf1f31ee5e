"""Toxicity classification using non-negative positive-unlabelled (nnPU) learning.

No labelled clean examples are needed. Unlabelled text mixes clean text with a known fraction of
toxic text, the class prior. The risk on clean text is therefore the risk on unlabelled text minus
the prior times the risk on confirmed toxic text. Whenever overfitting drives this estimate below
zero, training takes a gradient ascent step on it (Kiryo, Niu, du Plessis and Sugiyama, 2017).

The classifier is a logistic model over hashed features (`cues`): a text's words, plus stems that
appear in several forms. Stems generalize to unseen inflections and compounds, and distinguish
sustained use of a term from a passing mention. Weights are non-negative, so surrounding an insult
with harmless words cannot lower its score.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, explode, expr, lit, size

from kerbside.llm import texts as arrays
from kerbside.llm.fitting import minimize_adam, sample_texts, sigmoid
from kerbside.llm.workers import map_texts
from kerbside.session import cached

MAX_TOXIC = 10_000
MAX_UNLABELLED = 30_000
MAX_FEATURES = 5_000

_STEM_BYTES = (4, 6)
# Cap the word forms counted per stem so that no single text can make a stem look predictive.
_MAX_FORMS_PER_STEM = 4
# Log-likelihood ratio above which a feature is considered more frequent in toxic texts.
_MIN_EVIDENCE = 5.0
_TRAINING_STEPS = 300
# L1 penalty per unit of weight, measured in false negatives.
_SPARSITY = 0.02


def _extract_features(texts: pa.Array) -> pa.Array:
    """Return hashed features per text: each distinct word, and each stem once per extra form."""
    words = arrays.Words.without_punctuation(texts)
    text_idx = arrays.offsets_to_segment_ids(words.offsets)
    salts = arrays.mix64(text_idx.astype(np.uint64))
    _, form_idx = np.unique(words.hashes + salts, return_index=True)
    positions = [form_idx]
    features = [words.hashes[form_idx]]
    for stem_bytes in _STEM_BYTES:
        stems = arrays.mix64(words.stems(form_idx, stem_bytes) + np.uint64(stem_bytes))
        _, first, counts = np.unique(
            stems + salts[form_idx], return_index=True, return_counts=True
        )
        stem_idx = first.repeat(np.minimum(counts, _MAX_FORMS_PER_STEM) - 1)
        positions.append(form_idx[stem_idx])
        features.append(stems[stem_idx])
    text_idx = text_idx[np.concatenate(positions)]
    grouped = np.concatenate(features)[np.argsort(text_idx)].view(np.int64)
    return arrays.to_list_array(
        grouped, arrays.counts_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    )


def _find_feature_occurrences(
    cues: pa.Array, vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse (text, feature) indices of features in `vocab`, in a batch-independent order."""
    cols = pc.index_in(cues.flatten(), pa.array(vocab)).fill_null(-1).to_numpy()
    rows = cues.value_parent_indices().to_numpy()[cols >= 0]
    cols = cols[cols >= 0]
    order = np.lexsort((cols, rows))
    return rows[order], cols[order]


def _select_features(sample: DataFrame, prior: float, max_features: int) -> np.ndarray:
    """Return the sorted hashes of the features most associated with confirmed toxic texts."""
    total_rows = (
        sample.groupBy("confirmed").agg(F.sum(size("cues")).alias("uses")).collect()
    )
    totals = {True: 0, False: 0} | {row.confirmed: row.uses for row in total_rows}
    if not all(totals.values()):
        return np.zeros(0, np.int64)
    base_rate = totals[True] / (totals[True] + totals[False])
    # Expected share of a feature's occurrences in confirmed texts if half the texts with it are toxic.
    min_share = totals[True] / (totals[True] + 2 * min(prior, 0.5) * totals[False])
    counts = sample.select("confirmed", explode("cues").alias("cue")).groupBy("cue")
    counts = counts.agg(
        count("*").alias("n"), avg(expr("int(confirmed)")).alias("share")
    )
    log_ratio = expr(
        f"n * share * ln(share / {base_rate}D)"
        f" + coalesce(n * (1 - share) * ln((1 - share) / {1 - base_rate}D), 0)"
    )
    candidates = counts.filter((col("share") > min_share) & (log_ratio > _MIN_EVIDENCE))
    top = (
        candidates.orderBy(log_ratio.desc(), "cue")
        .limit(max_features)
        .select("cue")
        .collect()
    )
    return np.sort(np.array([row.cue for row in top], np.int64))


def _risk_gradient(
    parameters: np.ndarray,
    texts: np.ndarray,
    cues: np.ndarray,
    confirmed: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Compute the non-negative risk gradient, where text `texts[i]` contains feature `cues[i]`.

    The loss is the squared error of the score. It is bounded, so sampling noise between the two
    samples cannot dominate, and it is minimized by the true probabilities.
    """
    scores = sigmoid(
        parameters[0] + np.bincount(texts, parameters[1:][cues], len(confirmed))
    )
    toxic_weights = prior * confirmed / confirmed.sum()
    clean_weights = ~confirmed / (~confirmed).sum() - toxic_weights
    if clean_weights @ scores**2 >= 0:
        score_grad = clean_weights * scores - toxic_weights * (1 - scores)
    else:
        score_grad = -clean_weights * scores
    logit_grad = 2 * score_grad * scores * (1 - scores)
    weight_grad = np.bincount(cues, logit_grad[texts], len(parameters) - 1)
    return np.concatenate(
        [[logit_grad.sum()], weight_grad + _SPARSITY * toxic_weights.max()]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: log-odds are `bias` plus the `weights` of a text's hashed features (`cues`)."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        toxic_ids: DataFrame,
        prior: float,
        max_toxic: int = MAX_TOXIC,
        max_unlabelled: int = MAX_UNLABELLED,
        max_features: int = MAX_FEATURES,
    ) -> "ToxicityModel":
        """Train on `docs`, given some confirmed toxic ids and the overall toxic fraction `prior`.

        Samples up to `max_toxic` confirmed and `max_unlabelled` arbitrary documents. Features are
        counted in Spark, and only occurrences of the top `max_features` are collected to the driver.
        Null and unknown ids are ignored, and duplicate ids count once. If no features are selected,
        every text scores `prior`.
        """
        if not 0 <= prior <= 1:
            raise ValueError("the prior is a share between 0 and 1")
        prior = min(max(prior, 1e-6), 1 - 1e-6)
        spark = docs.sparkSession
        log_odds = float(np.log(prior / (1 - prior)))
        toxic = sample_texts(docs, toxic_ids.select("doc_id"), max_toxic)
        unlabelled = sample_texts(docs, docs.select("doc_id"), max_unlabelled)
        train_df = toxic.withColumn("confirmed", lit(True))
        train_df = train_df.union(unlabelled.withColumn("confirmed", lit(False)))
        features = map_texts(spark, _extract_features, "array<bigint>").alias("cues")
        with cached(train_df.select("confirmed", "doc_id", features)) as sample:
            vocab = _select_features(sample, prior, max_features)
            if not len(vocab):
                return cls(vocab, np.zeros(0), log_odds)
            selected = expr(
                f"filter(cues, cue -> cue IN ({'L, '.join(map(str, vocab))}L))"
            )
            table = sample.withColumn("cues", selected).toArrow()
        table = table.sort_by([("confirmed", "ascending"), ("doc_id", "ascending")])
        rows, cols = _find_feature_occurrences(table["cues"].combine_chunks(), vocab)
        confirmed = table["confirmed"].to_numpy()
        gradient = partial(
            _risk_gradient, texts=rows, cues=cols, confirmed=confirmed, prior=prior
        )
        zeros = np.zeros(len(vocab))
        params = minimize_adam(
            gradient,
            np.append(log_odds, zeros),
            _TRAINING_STEPS,
            0.2,
            np.append(-np.inf, zeros),
        )
        return cls(vocab, params[1:], float(params[0]))

    def predict(self, texts: pa.Array) -> pa.Array:
        rows, cols = _find_feature_occurrences(_extract_features(texts), self.cues)
        return pa.array(
            sigmoid(self.bias + np.bincount(rows, self.weights[cols], len(texts)))
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, ignoring case and punctuation.

    Rows are scored independently on their text. Null and empty texts get the model's minimum score.
    """
    return docs.withColumn(
        "score", map_texts(docs.sparkSession, model.predict, "double")
    )
