"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is good or bad. Its potential depends on its own features and those of the adjacent lines,
and a transition weight encourages neighbours to share a label. Forward-backward gives the
probability that each line is good, and their length-weighted mean is the document's score.

Only documents are labelled, so line labels are latent. Training minimises the cross-entropy of the
scores, and differentiates the marginals by perturbation (Domke, 2010).
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, size

from kerbside.llm import texts as arrays
from kerbside.llm.fitting import minimize_adam, sample_texts
from kerbside.llm.workers import map_texts

MAX_DOCUMENTS = 4_000
MAX_LINES = 250

# Each class's fraction of a line's bytes is a feature. All other ASCII bytes form one extra class.
_CHAR_CLASSES = [
    string.ascii_lowercase + "".join(map(chr, range(128, 256))),
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".",
    ",;:",
    "!?",
    "'\"()-",
    "|",
    "#$%&*",
    "<>[]{}=",
    "/@_\\",
]
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(code) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for code in range(256)
)
_NUM_FEATURES = len(_CHAR_CLASSES) + 1 + 11

_TRAINING_STEPS = 100
_MIN_FEATURE_SCALE = 0.1
_SHRINKAGE = 2e-4
_EPSILON = 1e-4


def _is_repeat(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occurred earlier in the same text."""
    _, first_indices = np.unique(
        hashes + arrays.mix64(texts.astype(np.uint64)), return_index=True
    )
    repeated = np.ones(len(hashes), bool)
    repeated[first_indices] = False
    return repeated


@dataclass(frozen=True)
class Lines:
    """Per-line features and lengths for a batch of texts. Every text has at least one line."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Lines":
        split = pc.split_pattern(texts, "\n")
        lines = pc.utf8_trim_whitespace(split.values)
        offsets = split.offsets.to_numpy()
        text_ids = arrays.offsets_to_segment_ids(offsets)
        n_lines = len(lines)
        data, byte_offsets = arrays.to_bytes_and_offsets(lines)
        sizes = np.diff(byte_offsets)
        n_classes = len(_CHAR_CLASSES) + 1
        cells = arrays.offsets_to_segment_ids(
            byte_offsets
        ) * n_classes + arrays.translate_bytes(data, _BYTE_TO_CHAR_CLASS)
        class_counts = np.bincount(cells, minlength=n_lines * n_classes).reshape(
            n_lines, n_classes
        )
        words = arrays.Words.without_punctuation(lines)
        line_ids = arrays.offsets_to_segment_ids(words.offsets)
        word_counts = np.diff(words.offsets)

        def compute_word_fraction(flags: np.ndarray) -> np.ndarray:
            return np.bincount(line_ids, flags, n_lines) / np.maximum(word_counts, 1)

        def to_numpy_mask(flags: pa.Array) -> np.ndarray:
            return flags.to_numpy(zero_copy_only=False)

        features = np.column_stack(
            [
                np.sqrt(class_counts / np.maximum(sizes, 1)[:, None]),
                np.log1p(sizes) / 8,
                np.log1p(sizes / np.maximum(word_counts, 1)) / 3,
                np.log1p(np.diff(byte_offsets[offsets]))[text_ids] / 10,
                to_numpy_mask(pc.utf8_is_upper(pc.utf8_slice_codeunits(lines, 0, 1))),
                to_numpy_mask(pc.ends_with(lines, ".")),
                compute_word_fraction(_is_repeat(words.hashes, line_ids)),
                compute_word_fraction(_is_repeat(words.runs(3), text_ids[line_ids])),
                _is_repeat(
                    arrays.hash_spans(data, byte_offsets[:-1], byte_offsets[1:]),
                    text_ids,
                ),
                sizes == 0,
                np.arange(n_lines) == offsets[text_ids],
                np.arange(n_lines) == offsets[text_ids + 1] - 1,
            ]
        )
        return cls(features, pc.utf8_length(lines).to_numpy(), offsets)

    def standardised(
        self, mean: np.ndarray | float, scale: np.ndarray | float
    ) -> "Lines":
        return replace(self, features=(self.features - mean) / scale)

    def follows(self) -> np.ndarray:
        """Return a mask of the lines that have a previous line in the same text."""
        has_previous = np.ones(len(self.lengths), bool)
        has_previous[self.offsets[:-1]] = False
        return has_previous

    def weights(self) -> np.ndarray:
        """Return each line's length as a fraction of its text's total."""
        totals = np.add.reduceat(self.lengths, self.offsets[:-1])
        return self.lengths / np.repeat(np.maximum(totals, 1), np.diff(self.offsets))


def _pack_line_features(texts: pa.Array) -> pa.Array:
    lines = Lines.of(texts)
    matrix = np.column_stack([lines.features, lines.lengths]).astype(np.float32)
    return arrays.to_list_array(matrix.ravel(), lines.offsets * matrix.shape[1])


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Compute prefix products of 2 x 2 x n matrices, each up to a scale factor, in log n steps."""

    def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        product = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        return product / product.sum(axis=(0, 1))

    products = matrices.copy()
    if matrices.shape[2] > 1:
        products[..., 1::2] = _prefix_products(
            multiply(matrices[..., :-1:2], matrices[..., 1::2])
        )
        products[..., 2::2] = multiply(products[..., 1:-1:2], matrices[..., 2::2])
    return products


def forward_backward(
    potentials: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probabilities that each line is good and that its label matches the next line's.

    A labelling has weight exp(potentials of the good lines + couplings of the lines whose label
    matches the previous line's). A coupling of 0 therefore starts a new, independent chain.
    """
    unary = np.stack([np.ones(len(potentials)), np.exp(np.clip(potentials, -30, 30))])
    transitions = np.exp(np.eye(2)[..., None] * couplings)
    forward = _prefix_products(transitions * unary).sum(axis=0)
    backward = _prefix_products(
        (np.roll(transitions, -1, axis=2) * unary)[..., ::-1]
    ).sum(axis=0)[:, ::-1]
    node_beliefs = forward * backward / unary
    edge_beliefs = forward[:, None, :-1] * transitions[..., 1:] * backward[:, 1:]
    return node_beliefs[1] / node_beliefs.sum(axis=0), np.trace(
        edge_beliefs
    ) / edge_beliefs.sum(axis=(0, 1))


@dataclass(frozen=True)
class QualityModel:
    """CRF with a bias, a transition weight, and weights for current, previous and next line features.

    Features are standardised by subtracting `centre` and dividing by `spread`.
    """

    parameters: np.ndarray
    centre: np.ndarray | float = 0.0
    spread: np.ndarray | float = 1.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = MAX_DOCUMENTS,
        max_lines: int = MAX_LINES,
    ) -> "QualityModel":
        """Fit on `labels` (doc_id, label), where 1 marks a good document and 0 a bad one.

        Samples up to `max_documents` labelled documents and drops those over `max_lines` lines,
        which caps the sample at about 100 * max_documents * max_lines bytes. Other label values are
        ignored, and multiple labels per document are averaged. Without labels, every line scores 0.5.
        """
        valid_labels = labels.select("doc_id", col("label").cast("double")).filter(
            "label IN (0, 1)"
        )
        doc_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
        sample = sample_texts(docs, doc_labels, max_documents)
        sample = sample.filter(size(F.split("text", "\n")) <= max_lines)
        packed = map_texts(
            docs.sparkSession, _pack_line_features, "array<float>"
        ).alias("lines")
        table = sample.select("doc_id", "label", packed).toArrow().sort_by("doc_id")
        initial_params = np.zeros(2 + 3 * _NUM_FEATURES)
        if not table.num_rows:
            return cls(initial_params)
        column = table["lines"].combine_chunks()
        matrix = (
            column.flatten().to_numpy().astype(float).reshape(-1, _NUM_FEATURES + 1)
        )
        offsets = arrays.counts_to_offsets(
            column.value_lengths().to_numpy() // (_NUM_FEATURES + 1)
        )
        features = matrix[:, :-1]
        targets = table["label"].to_numpy()
        scaling = features.mean(axis=0), np.maximum(
            features.std(axis=0), _MIN_FEATURE_SCALE
        )
        lines = Lines(features, matrix[:, -1], offsets).standardised(*scaling)
        return cls(
            minimize_adam(
                lambda params: cls(params).gradient(lines, targets),
                initial_params,
                _TRAINING_STEPS,
                0.1,
            ),
            *scaling,
        )

    def _chain(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        bias, transition = self.parameters[:2]
        current, previous, following = (
            self.parameters[2:].reshape(3, -1) @ lines.features.T
        )
        has_previous = lines.follows()
        neighbours = np.roll(previous, 1) * has_previous + np.roll(
            following * has_previous, -1
        )
        return bias + current + neighbours, transition * has_previous

    def gradient(self, lines: Lines, wanted: np.ndarray) -> np.ndarray:
        """Return the gradient of the L2-regularised mean cross-entropy between scores and labels."""
        potentials, couplings = self._chain(lines)
        weights = lines.weights()
        has_previous = lines.follows()
        p_good, p_agree = forward_backward(potentials, couplings)
        scores = np.clip(
            np.add.reduceat(p_good * weights, lines.offsets[:-1]), 1e-3, 1 - 1e-3
        )
        score_grad = (scores - wanted) / (scores * (1 - scores))
        marginal_grad = weights * np.repeat(score_grad, np.diff(lines.offsets))
        # Marginals are derivatives of the log-partition function, whose Hessian is symmetric.
        perturbed_good, perturbed_agree = forward_backward(
            potentials + _EPSILON * marginal_grad, couplings
        )
        unary_grad = (perturbed_good - p_good) / _EPSILON
        transition_grad = ((perturbed_agree - p_agree) / _EPSILON) @ has_previous[1:]
        context_grads = np.stack(
            [
                unary_grad,
                np.roll(unary_grad * has_previous, -1),
                np.roll(unary_grad, 1) * has_previous,
            ]
        )
        grad = np.concatenate(
            [
                [unary_grad.sum(), transition_grad],
                (context_grads @ lines.features).ravel(),
            ]
        )
        return grad / len(wanted) + _SHRINKAGE * self.parameters

    def predict(self, texts: pa.Array) -> pa.Array:
        lines = Lines.of(texts).standardised(self.centre, self.spread)
        p_good, _ = forward_backward(*self._chain(lines))
        scores = np.minimum(
            np.add.reduceat(p_good * lines.weights(), lines.offsets[:-1]), 1
        )
        line_scores = arrays.to_list_array(p_good, lines.offsets)
        return pa.StructArray.from_arrays(
            [scores, line_scores], ["score", "line_scores"]
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `line_scores`, the probability that each line is good, and their weighted mean `score`.

    Lines are split on line feeds and weighted by their trimmed length in characters. Null, empty
    and blank texts score 0. Each row is scored independently, from its text alone.
    """
    schema = "score double, line_scores array<double>"
    prediction = map_texts(docs.sparkSession, model.predict, schema)
    return docs.withColumns(
        {name: prediction[name] for name in ("score", "line_scores")}
    )


def label_lines(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return one row per line: doc_id, line_no (1-based), line, score and good (score >= 0.5)."""
    scored_df = score_quality(docs.select("doc_id", "text"), model)
    pairs_expr = "arrays_zip(split(coalesce(text, ''), '\\n'), line_scores)"
    lines = scored_df.selectExpr(
        "doc_id", f"posexplode({pairs_expr}) AS (number, pair)"
    )
    return lines.selectExpr(
        "doc_id",
        "number + 1 AS line_no",
        "pair.`0` AS line",
        "pair.line_scores AS score",
        "pair.line_scores >= 0.5 AS good",
    )
