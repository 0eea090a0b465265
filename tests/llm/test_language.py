import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from fieldbench.llm.language import (
    LanguageModel,
    SubwordModel,
    calibrate,
    train_language_model,
    train,
)
from fieldbench.llm.words import HASH_STEP
from tests.llm.corpus import SYLLABLES, create_documents_df, generate_text
from tests.support import read_table_rows, collect_tuples


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(n, 60, language), language)
        for language in SYLLABLES
        for n in range(40)
    ]
    edge_cases = [
        (None, "kiri"),
        ("123", "digits"),
        (generate_text(0, 9), None),
        *[rows[0]] * 200,
    ]
    return spark.createDataFrame(rows + edge_cases, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, sample_rows=60, steps_per_language=100)


def test_known_languages_are_accepted_and_others_rejected(spark, model):
    known_texts = [generate_text("new", 12, language) for language in SYLLABLES]
    long_text = (
        generate_text("head", 300, "blom")
        + " "
        + generate_text("tail", 300_000).upper()
    )
    texts = [
        *known_texts,
        known_texts[0],
        long_text,
        "αυτή είναι μια άγνωστη γλώσσα " * 20,
        None,
        "",
        "12 + 34 = 46",
    ]
    rows = sorted(
        model.identify(
            create_documents_df(spark, texts).withColumn("score", F.lit("old"))
        )
        .drop("text")
        .collect()
    )
    assert model.languages == tuple(sorted(SYLLABLES))
    assert [row.lang_pred for row in rows[:5]] == [*SYLLABLES, "kiri", "kiri"] and rows[
        0
    ].score == rows[3].score
    assert [row.rejected for row in rows] == [False] * 5 + [True] * 4
    assert {(row.lang_pred, row.score) for row in rows[6:]} == {("und", 0)} and rows[
        5
    ].lang_pred in SYLLABLES


def test_row_order_does_not_change_the_model(labelled, model):
    retrained_model = train_language_model(
        labelled.repartition(7), sample_rows=60, steps_per_language=100
    )
    assert np.array_equal(
        retrained_model.classifier.embeddings, model.classifier.embeddings
    )


def test_handles_empty_inputs_and_single_language_training_data(spark, labelled, model):
    empty_model = train_language_model(labelled.limit(0))
    expected = [(0, "a", "und", 0, False), (1, "1", "und", 0, True)]
    assert (
        collect_tuples(empty_model.identify(create_documents_df(spark, ["a", "1"])))
        == expected
    )
    assert model.identify(create_documents_df(spark, [])).collect() == []
    single_language_model = train_language_model(
        labelled.where("lang = 'blom'").limit(1), steps_per_language=5
    )
    assert collect_tuples(
        single_language_model.identify(create_documents_df(spark, ["kiri"]))
    ) == [(0, "kiri", "blom", 1, False)]


@pytest.mark.parametrize(
    "relabel",
    [
        lambda n, language: "KIRI" if language == "kiri" and n % 10 == 0 else language,
        lambda n, language: "KIRI" if language == "kiri" and n % 2 == 0 else language,
        lambda n, language: f"stray {n // 50 % 20}" if n % 50 == 0 else language,
    ],
    ids=["a tenth aliased", "half aliased", "2% stray"],
)
def test_rejection_rate_stays_low_per_language_with_noisy_labels(spark, relabel):
    doc_counts = dict(zip(SYLLABLES, (3_000, 1_500, 500)))
    rows = [
        (generate_text(n, 80, language), relabel(n, language), language)
        for language, count in doc_counts.items()
        for n in range(count)
    ]
    docs_df = spark.createDataFrame(
        pd.DataFrame(rows, columns=["text", "lang", "truth"])
    )
    predictions = (
        train_language_model(docs_df, sample_rows=1_000, max_steps=1_600)
        .identify(docs_df)
        .drop("text")
        .toPandas()
    )
    assert predictions.groupby("truth").rejected.mean().max() < 0.01
    assert (predictions.lang_pred.str.lower() == predictions.truth).mean() > 0.99
    assert predictions.score.mean() == pytest.approx(
        (predictions.lang_pred == predictions.lang).mean(), abs=0.05
    )


def test_handles_high_cardinality_labels(spark):
    rows = [
        (generate_text(n, 30, language), language if n >= 500 else f"{language} {n}")
        for language in SYLLABLES
        for n in range(4_000)
    ]
    docs_df = spark.createDataFrame(pd.DataFrame(rows, columns=["text", "lang"]))
    model = train_language_model(docs_df, sample_rows=2_000, max_steps=600)
    predictions_df = model.identify(
        create_documents_df(
            spark, [generate_text("new", 50, language) for language in SYLLABLES]
        )
    )
    assert collect_tuples(predictions_df.select("lang_pred", "rejected")) == [
        (language, False) for language in SYLLABLES
    ]


def test_scores_match_reference_forward_pass(spark, model):
    classifier = model.classifier
    texts = ["Kiri, TAMO 12 blo", "ДОРА ång ki", "sa"]
    expected = []
    for text in texts:
        padded_words = [
            f" {word} ".encode()
            for word in text.lower().replace(",", "").split()
            if word.isalpha()
        ]
        ngrams = [
            word[start : start + n]
            for word in padded_words
            for n in range(2, 6)
            for start in range(len(word) - n + 1)
        ]
        buckets = [
            int.from_bytes(ngram) * int(HASH_STEP) % 2**64 >> 46 for ngram in ngrams
        ]
        logits = classifier.embeddings[:, buckets].mean(axis=1) @ classifier.weights
        exp_logits = np.exp(
            logits
            * classifier.sharpness
            * len(ngrams)
            / (len(ngrams) + classifier.half_evidence)
        )
        expected.append(
            (
                model.languages[exp_logits.argmax()],
                pytest.approx(exp_logits.max() / exp_logits.sum(), rel=1e-4),
            )
        )
    assert (
        collect_tuples(
            model.identify(create_documents_df(spark, texts)).select(
                "lang_pred", "score"
            )
        )
        == expected
    )


def test_ties_are_broken_by_language_name(spark):
    uniform_model = LanguageModel(
        ("a", "b"),
        SubwordModel(np.zeros((1, 2**18)), np.ones((1, 2))),
        np.eye(2, dtype=bool),
    )
    assert collect_tuples(
        uniform_model.identify(create_documents_df(spark, ["kiri"]))
    ) == [(0, "kiri", "a", 0.5, True)]


def test_single_word_scores_are_calibrated(sample_data):
    docs = pd.DataFrame(read_table_rows(sample_data, "documents"))
    texts = docs.text.tolist()
    labels = np.unique(docs.lang, return_inverse=True)[1]
    model = calibrate(
        train(texts[:500], labels[:500], 4, 600, 0), texts[500:750], labels[500:750], 0
    )
    words, word_labels = zip(
        *[
            (word, label)
            for text, label in zip(texts[750:], labels[750:])
            for word in text.split()[:40]
        ]
    )
    probabilities = model.probabilities(*model.logits(pa.array(words)))
    is_correct = probabilities.argmax(axis=1) == word_labels
    scores = probabilities.max(axis=1)
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.1)
    assert is_correct[scores >= 0.65].mean() > 0.85 > is_correct[scores < 0.65].mean()
