"""Tests for the language, quality and toxicity models on synthetic text."""

import itertools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from kerbside.llm import language, quality, toxicity
from kerbside.llm.fitting import sample_texts
from tests.llm.corpus import (
    LONG_TEXT,
    SYLLABLES,
    to_multiset,
    documents,
    make_edge_case_rows,
    prose,
    table,
    generate_words,
)

# Invented words that stand in for insults.
INSULTS = ["grawlix", "blorp", "snarf", "zonk"]


def junk(count: int, seed: object) -> str:
    return prose(count, seed).upper().replace(" ", "$$$ ").replace(".", " |")


def make_toxic_text(seed: int) -> str:
    return f"{prose(40, seed)} {INSULTS[seed % len(INSULTS)]} {prose(20, -seed)}"


def assert_batch_invariant(predict) -> None:
    texts = [text or "" for _, text in make_edge_case_rows() if text != LONG_TEXT]
    batch_predictions = predict(pa.array(texts)).to_pylist()
    for text, expected in zip(texts, batch_predictions, strict=True):
        (actual,) = predict(pa.array([text])).to_pylist()
        actual, expected = (
            x["score"] if isinstance(x, dict) else x for x in (actual, expected)
        )
        assert actual == pytest.approx(expected, abs=1e-9)


@pytest.fixture(scope="module")
def languages(spark) -> language.LanguageModel:
    rows = [(prose(200, n, lang), lang) for lang in SYLLABLES for n in range(20)]
    rows += [(None, "aa"), ("12 34", "no letters"), (prose(50, 0, "bb"), None)]
    return language.LanguageModel.fit(
        spark.createDataFrame(rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def graded(spark) -> quality.QualityModel:
    texts = [(prose if n % 3 else junk)(20 + n, n) for n in range(150)]
    labels = [(n, int(n % 3 > 0)) for n in range(150)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id bigint, label int")
    return quality.QualityModel.fit(documents(spark, texts), labels)


@pytest.fixture(scope="module")
def wary(spark) -> toxicity.ToxicityModel:
    """Fit a toxicity model with a third of the toxic documents labelled and the rest unlabelled."""
    docs = documents(
        spark, [prose(60, n) if n % 5 else make_toxic_text(n) for n in range(2000)]
    )
    positives_df = spark.createDataFrame(
        zip([*range(0, 2000, 15), 0, None, 9999]), "doc_id bigint"
    )
    return toxicity.ToxicityModel.fit(docs, positives_df, prior=0.2)


def test_identifies_language_of_unseen_monolingual_texts(languages):
    assert languages.languages == tuple(SYLLABLES)
    for lang, size in itertools.product(SYLLABLES, (3, 30, 3000)):
        predictions = languages.predict(
            pa.array([prose(size, f"new {n}", lang) for n in range(20)])
        )
        assert (
            predictions.field("languages").to_pylist()
            == [[{"lang": lang, "share": 1.0}]] * 20
        )


def test_estimates_language_shares_of_multilingual_texts(languages):
    segments = {
        "cc": prose(300, "mix", "cc"),
        "aa": prose(200, "mix"),
        "bb": prose(30, "mix", "bb"),
    }
    sizes = np.array([len(segment.encode()) for segment in segments.values()])
    foreign_word_text = f"{prose(100, 1)} zu {prose(100, 2)}"
    unknown_language_text = (
        "Это просто текст на языке которого модель никогда не видела"
    )
    texts = pa.array(
        [" ".join(segments.values()), foreign_word_text, unknown_language_text]
    )
    mixed, near_monolingual, unknown = languages.predict(texts).to_pylist()
    assert [entry["lang"] for entry in mixed["languages"]] == list(segments)
    shares = [entry["share"] for entry in mixed["languages"]]
    assert shares == pytest.approx(sizes / sizes.sum(), abs=0.02)
    assert (mixed["lang_pred"], mixed["score"]) == ("cc", shares[0])
    assert near_monolingual["languages"] == [{"lang": "aa", "share": 1.0}]
    assert unknown["lang_pred"] in SYLLABLES and unknown["score"] == 0


def test_language_model_handles_edge_cases(languages, odd, nothing):
    rows = language.identify_languages(odd, languages).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter
    filtered_df = language.filter_by_language(odd, languages, wanted=["aa"])
    assert filtered_df.columns == odd.columns
    assert (
        to_multiset(make_edge_case_rows()[-6:-1])
        <= to_multiset(filtered_df.select("doc_id", "text"))
        < to_multiset(make_edge_case_rows()[4:-1])
    )
    assert (
        language.filter_by_language(
            odd.filter("doc_id > 99"), languages, ["bb"]
        ).collect()
        == []
    )
    assert_batch_invariant(languages.predict)

    untrained = language.LanguageModel.fit(nothing.withColumn("lang", lit("aa")))
    predictions_df = language.identify_languages(odd, untrained).select(
        "lang_pred", "score"
    )
    assert set(to_multiset(predictions_df)) == {("und", 0.0)}
    assert language.identify_languages(nothing, languages).collect() == []


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    for size in (1, 2, 5, 8, 11):
        potentials, couplings = rng.normal(0, 2, (2, size))
        couplings[::4] = 0
        labellings = np.array(list(itertools.product([0, 1], repeat=size)))
        agreements = labellings[:, 1:] == labellings[:, :-1]
        weights = np.exp(labellings @ potentials + agreements @ couplings[1:])
        p_good, p_agree = quality.forward_backward(potentials, couplings)
        assert p_good == pytest.approx(weights @ labellings / weights.sum())
        assert p_agree == pytest.approx(weights @ agreements / weights.sum())


def test_quality_gradient_matches_finite_differences(graded, monkeypatch):
    monkeypatch.setattr(quality, "_SHRINKAGE", 0)
    texts = pa.array([prose(50, 1), junk(30, 2) + "\n\nShort.", "x"])
    labels = np.array([1, 0, 1])
    weights = np.random.default_rng(2).normal(0, 0.3, len(graded.parameters))

    def loss(parameters: np.ndarray) -> float:
        scores = (
            quality.QualityModel(parameters).predict(texts).field("score").to_numpy()
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    numerical_gradient = [
        (loss(weights + step) - loss(weights - step)) / 2e-5
        for step in np.eye(len(weights)) * 1e-5
    ]
    gradient = quality.QualityModel(weights).gradient(quality.Lines.of(texts), labels)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_lines_are_labelled_and_weighted_by_length(spark, graded):
    mixed_text = "\n".join([prose(120, "head"), junk(60, "middle"), prose(120, "tail")])
    docs = documents(spark, [prose(90, "new"), junk(90, "new"), mixed_text])
    good_score, bad_score, mixed_score = (
        row.score for row in quality.score_quality(docs, graded).collect()
    )
    assert bad_score < 0.1 < mixed_score < 0.9 < good_score
    lines = quality.label_lines(docs.filter("doc_id = 2"), graded).collect()
    assert [row.line for row in lines] == mixed_text.split("\n")
    assert [row.good for row in lines if row.line_no not in (10, 11, 15, 16)] == (
        [True] * 9 + [False] * 3 + [True] * 9
    )
    lengths = [len(row.line) for row in lines]
    assert mixed_score == pytest.approx(
        np.average([row.score for row in lines], weights=lengths)
    )


def test_quality_model_handles_edge_cases(spark, graded, odd, nothing):
    rows = quality.score_quality(odd, graded).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(0 <= row.score <= bool((row.text or "").strip()) for row in rows)
    assert_batch_invariant(graded.predict)
    long_prediction = graded.predict(
        pa.array([LONG_TEXT.replace(" ", "\n")])
    ).to_pylist()[0]
    assert (
        len(long_prediction["line_scores"]) == 150_000
        and 0 <= long_prediction["score"] <= 1
    )
    assert quality.score_quality(nothing, graded).collect() == []

    labels_df = spark.range(200).selectExpr("id AS doc_id", "id % 2 AS label")
    assert np.isfinite(quality.QualityModel.fit(odd, labels_df).parameters).all()
    untrained = quality.QualityModel.fit(nothing, labels_df)
    assert untrained.predict(pa.array(["a\nb"])).to_pylist()[0]["score"] == 0.5


def test_toxicity_model_learns_without_negative_labels(spark, wary):
    texts = [make_toxic_text(n) for n in range(5000, 5100)] + [
        prose(60, n) for n in range(6000, 6100)
    ]
    texts += [
        f"{LONG_TEXT} “{INSULTS[0].upper()}!”",
        " ".join(generate_words(300, "calm")),
    ]
    scores = [
        row.score
        for row in toxicity.score_toxicity(documents(spark, texts), wary).collect()
    ]
    assert min(*scores[:100], scores[200]) > 0.8
    assert max(*scores[100:200], scores[201]) < 0.3


def test_flags_unseen_slur_variants_but_not_single_mention(spark):
    def make_text(seed: int, num_variants: int) -> str:
        slurs = " ".join(
            f"{INSULTS[0]}{seed}x{variant}" for variant in range(num_variants)
        )
        return f"{prose(40, seed)} {slurs}"

    docs = documents(
        spark, [make_text(n, {0: 4, 1: 1}.get(n % 5, 0)) for n in range(1000)]
    )
    positives_df = spark.range(0, 1000, 15).toDF("doc_id")
    model = toxicity.ToxicityModel.fit(docs, positives_df, prior=0.2)
    scores = model.predict(
        pa.array([make_text(5000 + n, n) for n in (0, 1, 4, 400)])
    ).to_pylist()
    assert max(scores[:2]) < 0.3 and min(scores[2:]) > 0.8


def test_toxicity_features_match_reference_counts():
    texts = [
        "",
        "Abcdef abcdefg, abcdx abc ABC",
        *(prose(n * 40, n) for n in range(1, 20)),
    ]
    for text, features in zip(
        texts, toxicity._extract_features(pa.array(texts)).to_pylist(), strict=True
    ):
        words = set(re.findall("[a-z]+", text.lower()))
        stem_counts = Counter((size, word[:size]) for word in words for size in (4, 6))
        expected = [1] * len(words) + [
            min(n, 4) - 1 for n in stem_counts.values() if n > 1
        ]
        assert sorted(Counter(features).values()) == sorted(expected)


def test_gradient_reverses_when_risk_is_negative():
    """Only the labelled positive has the word, so a large weight makes the non-toxic risk negative."""
    kwargs = dict(
        texts=np.array([0]), cues=np.array([0]), confirmed=np.arange(10) == 0, prior=0.3
    )
    assert toxicity._risk_gradient(np.array([0.0, 0.0]), **kwargs)[1] < 0
    assert toxicity._risk_gradient(np.array([-3.0, 4.0]), **kwargs)[1] > 0


def test_toxicity_model_handles_edge_cases(wary, odd, nothing):
    rows = toxicity.score_toxicity(odd, wary).collect()
    min_score = min(row.score for row in rows)
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 < row.score < 0.3 for row in rows
    )
    assert all(row.score == min_score for row in rows if not row.text)
    assert_batch_invariant(wary.predict)
    assert toxicity.score_toxicity(nothing, wary).collect() == []
    for docs, positives_df in [(nothing, odd), (odd, nothing), (odd, odd)]:
        untrained = toxicity.ToxicityModel.fit(docs, positives_df, prior=0.1)
        assert untrained.predict(pa.array(["a"])).to_pylist() == [pytest.approx(0.1)]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = table(
        spark, [(n, f"text {n}") for n in range(3000)] + [(7, "text 7")] * 1500
    )
    samples = [
        to_multiset(sample_texts(docs, docs.select("doc_id").repartition(n), 50))
        for n in (1, 5)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == samples[0].total() == 50
