"""Language identification for documents that may mix languages.

Each language is a distribution over hashed byte n-grams. A document is modelled as a mixture in
which every short span is drawn from one language. Expectation-maximisation (EM) estimates the
proportions, and greedy forward selection adds languages while the log-likelihood gain exceeds a
penalty (after Lui, Lau and Baldwin, 2014). A uniform background distribution represents languages
not seen in training, so that text in those gets a low score rather than a confident wrong label.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, when

from kerbside.llm import texts as arrays
from kerbside.llm.workers import Batches, map_partitions, map_texts, sanitized_text

UNDETERMINED = "und"
# Together with the bucket count, this caps the model at 64 MB regardless of the training data.
MAX_LANGUAGES = 255

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_NGRAM_ORDERS = (2, 4)
_UNSEEN_SHARE = 0.02
_SPAN_BYTES = 32
_EM_ITERATIONS = 12
_PENALTY = 8.0

_NON_LETTERS_TO_SPACES = arrays.make_blanking_table(
    arrays.ascii_except(string.ascii_letters)
)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, languages array<struct<lang string, share double>>"
)


def _hash_ngrams(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash bucket at each byte position for each n-gram order, and the text offsets.

    Texts are first normalised to lowercase words, separated and padded by single spaces.
    """
    data, offsets = arrays.to_bytes_and_offsets(
        arrays.pad_texts(pc.utf8_lower(texts), " ", " ")
    )
    data = arrays.translate_bytes(data, _NON_LETTERS_TO_SPACES)
    is_extra_space = data == arrays.SPACE
    is_extra_space[1:] &= data[:-1] == arrays.SPACE
    is_extra_space[offsets[:-1]] = False
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    fourgrams = arrays.sliding_integers(data[~is_extra_space], 4)[:-1].copy()
    for bytes_left in (1, 2, 3):
        fourgrams[np.maximum(offsets[1:] - bytes_left, offsets[:-1])] &= (
            256**bytes_left - 1
        )
    hashes_by_order = (
        ((fourgrams & 256**order - 1) + order) * 0x9E3779B1 for order in _NGRAM_ORDERS
    )
    return [hashes >> 32 - _BUCKET_BITS for hashes in hashes_by_order], offsets


def _count_ngrams(batches: Batches, languages: Sequence[str]) -> Batches:
    counts = np.zeros((len(languages), _BUCKETS), np.int64)
    for batch in batches:
        for language in batch["lang"].unique():
            row = counts[languages.index(language.as_py())]
            for chunk in arrays.iter_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                for buckets in _hash_ngrams(chunk)[0]:
                    row += np.bincount(buckets, minlength=_BUCKETS)
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "n": counts.ravel()[cells]})


@dataclass(frozen=True)
class _Spans:
    """Span likelihoods (one row per language) and weights, with per-document offsets."""

    likelihoods: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of(self, documents: np.ndarray) -> "_Spans":
        counts = np.diff(self.offsets)[documents]
        indices = arrays.concat_ranges(self.offsets[documents], counts)
        return _Spans(
            self.likelihoods[:, indices],
            self.weights[indices],
            arrays.counts_to_offsets(counts),
        )

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1], axis=-1)

    def _joint(self, shares: np.ndarray) -> np.ndarray:
        return self.likelihoods * np.repeat(shares, np.diff(self.offsets), axis=1)

    def mixture(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each document's allowed languages and return the shares and log-likelihood."""
        shares = allowed / allowed.sum(axis=0)
        for _ in range(_EM_ITERATIONS):
            joint = self._joint(shares)
            shares = self.per_document(joint * (self.weights / joint.sum(axis=0)))
            shares /= shares.sum(axis=0)
        return shares, self.per_document(np.log(self._joint(shares).sum(axis=0)))


def _select_languages(spans: _Spans, monolingual_loglik: np.ndarray) -> np.ndarray:
    """Greedily select each document's languages and return their shares."""
    n_languages, n_docs = monolingual_loglik.shape
    selected = np.arange(n_languages)[:, None] == monolingual_loglik.argmax(axis=0)
    shares = selected.astype(float)
    loglik = monolingual_loglik.max(axis=0)
    penalty = _PENALTY + np.log(np.diff(spans.offsets)) / 2
    # A span's best language has likelihood 1, so a mixture's log-likelihood is at most 0.
    active_docs = np.flatnonzero(-loglik > penalty)
    candidate_shares = np.zeros((n_languages, n_docs))
    candidate_shares[:, active_docs] = spans.of(active_docs).mixture(
        np.ones((n_languages, len(active_docs)))
    )[0]
    for _ in range(n_languages - 1):
        if not len(active_docs):
            break
        trial = selected[:, active_docs]
        next_best = np.where(trial, -1, candidate_shares[:, active_docs]).argmax(axis=0)
        trial[next_best, np.arange(len(active_docs))] = True
        trial_shares, trial_loglik = spans.of(active_docs).mixture(trial)
        accepted = trial_loglik - loglik[active_docs] > penalty[active_docs]
        active_docs = active_docs[accepted]
        selected[:, active_docs], shares[:, active_docs] = (
            trial[:, accepted],
            trial_shares[:, accepted],
        )
        loglik[active_docs] = trial_loglik[accepted]
    return shares


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log-probabilities: one row per language, plus a background row."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, labelled: DataFrame) -> "LanguageModel":
        """Fit on the rows (text, lang) that have a non-null language and at least one letter.

        Rows are not deduplicated. Raises ValueError for more than `MAX_LANGUAGES` languages.
        """
        train_df = labelled.filter("lang IS NOT NULL").select(
            col("lang").cast("string"), "text"
        )
        language_rows = (
            train_df.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(language_rows) > MAX_LANGUAGES:
            raise ValueError(f"a model has at most {MAX_LANGUAGES} languages")
        languages = sorted(row.lang for row in language_rows)
        texts = train_df.filter(col("text").rlike(r"\p{L}")).select(
            "lang", sanitized_text()
        )
        count_fn = partial(_count_ngrams, languages=languages)
        partial_counts = map_partitions(texts, count_fn, "cell bigint, n bigint")
        cell_counts = (
            partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
        )
        counts = np.zeros((len(languages), _BUCKETS))
        counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
        has_ngrams = counts.any(axis=1)
        counts = np.vstack([counts[has_ngrams], np.ones(_BUCKETS)])
        frequencies = counts / counts.sum(axis=1, keepdims=True)
        smoothed = (1 - _UNSEEN_SHARE) * frequencies + _UNSEEN_SHARE / _BUCKETS
        trained_languages = tuple(
            language for language, has_text in zip(languages, has_ngrams) if has_text
        )
        return cls(trained_languages, np.log(smoothed).astype(np.float32))

    def _spans(self, texts: pa.Array) -> _Spans:
        """Split each text into equal spans of at most `_SPAN_BYTES` and score them."""
        buckets_by_order, byte_offsets = _hash_ngrams(texts)
        sizes = np.diff(byte_offsets)
        counts = -(-sizes // _SPAN_BYTES)
        offsets = arrays.counts_to_offsets(counts)
        text_ids = arrays.offsets_to_segment_ids(offsets)
        starts = (
            byte_offsets[text_ids]
            + arrays.concat_ranges(0, counts) * sizes[text_ids] // counts[text_ids]
        )
        loglik = np.zeros((len(self.log_probabilities), len(starts)))
        for buckets in buckets_by_order:
            buckets = buckets.astype(np.intp)
            for row, log_probs in zip(loglik, self.log_probabilities):
                row += np.add.reduceat(log_probs.take(buckets), starts)
        # Each byte appears in several overlapping n-grams, so scale down to avoid overcounting.
        loglik = (loglik - loglik.max(axis=0)) / max(_NGRAM_ORDERS)
        return _Spans(np.exp(loglik), np.diff(starts, append=byte_offsets[-1]), offsets)

    def predict(self, texts: pa.Array) -> pa.Array:
        spans = self._spans(texts)
        monolingual_loglik = spans.per_document(np.log(spans.likelihoods))
        shares = _select_languages(spans, monolingual_loglik)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        shares[-1], monolingual_loglik[-1] = 0, -np.inf
        shares *= has_letter
        ranking = np.lexsort((-monolingual_loglik, -shares), axis=0)
        ranked_shares = np.take_along_axis(shares, ranking, axis=0)
        names = pa.array([*self.languages, UNDETERMINED])
        present = ranked_shares.T > 0
        entries = [names.take(ranking.T[present]), ranked_shares.T[present]]
        entries = pa.StructArray.from_arrays(entries, ["lang", "share"])
        mixtures = arrays.to_list_array(
            entries, arrays.counts_to_offsets(present.sum(axis=1))
        )
        top_language = names.take(np.where(has_letter, ranking[0], len(self.languages)))
        return pa.StructArray.from_arrays(
            [top_language, ranked_shares[0], mixtures],
            ["lang_pred", "score", "languages"],
        )


def _predict_languages(spark: SparkSession, model: LanguageModel) -> Column:
    return map_texts(spark, model.predict, _PREDICTION_SCHEMA)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `languages` (with shares), `lang_pred` (the top language) and `score` (its share).

    Each row is classified independently, from its text alone. Texts without letters, including null
    and empty ones, get "und" with score 0, as does every text if the model has no languages.
    A text in an unknown language gets the closest known language with score 0. Ties are broken
    alphabetically.
    """
    prediction = _predict_languages(docs.sparkSession, model)
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "languages")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_share: float = 0.5,
) -> DataFrame:
    """Keep rows with at least `min_share` of their text in `wanted` (default: all model languages)."""
    wanted = list(model.languages if wanted is None else wanted)

    def add_share(acc: Column, entry: Column) -> Column:
        return acc + when(entry["lang"].isin(wanted), entry["share"]).otherwise(0.0)

    mixture = _predict_languages(docs.sparkSession, model)["languages"]
    return docs.filter(aggregate(mixture, lit(0.0), add_share) >= min_share)
