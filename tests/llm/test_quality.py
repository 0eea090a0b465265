import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from fieldbench.llm.quality import (
    METRIC_COLUMNS,
    apply_cutoffs,
    binomial_cdf,
    calibrate_cutoffs,
    choose_level,
    add_quality_metrics,
    clopper_pearson_upper_bound,
)
from tests.llm.corpus import create_documents_df, generate_text, words_of
from tests.support import assert_rows_equal, collect_tuples


def reference_quality_counts(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(
            {
                start + n
                for start, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for n in range(8)
            }
        ),
        len(lines),
        sum(word.isupper() for word in words),
        sum(not any(map(str.isalpha, word)) for word in words),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(6)
    texts = [None, "", " \n\n \n", "a\na\r\na\n a\na", "a " * 9, "É😀 #|<> 12"]
    texts += [generate_text(1, 9), generate_text(1, 9), generate_text(2, 300_000)]
    texts += [
        "".join(rng.choices(["a ", "a ", "a ", "B\n", "\n", "é$ "], k=n))
        for n in range(150)
    ]
    metrics_df = add_quality_metrics(
        create_documents_df(spark, texts).withColumn("n_words", F.lit("old"))
    )
    assert_rows_equal(
        metrics_df.select("doc_id", *METRIC_COLUMNS),
        [(n, *reference_quality_counts(text)) for n, text in enumerate(texts)],
    )


def test_binomial_cdf_and_upper_bound_are_exact():
    for failures, trials, rate in [
        (0, 59, 0.05),
        (3, 200, 0.05),
        (40, 200, 0.05),
        (7, 7, 0.3),
        (450, 1000, 0.5),
    ]:
        terms = [
            math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
            for n in range(failures + 1)
        ]
        assert binomial_cdf(failures, trials, rate) == pytest.approx(
            sum(terms), rel=1e-9
        )
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(
        1 - 0.05 ** (1 / 100)
    )
    assert binomial_cdf(5 * 10**7, 10**9, 0.05) == pytest.approx(0.5, abs=1e-3)


def test_choose_level_violation_rate_is_within_significance_level():
    rng = np.random.default_rng(7)
    true_rates = np.linspace(0, 0.2, 41) + 1e-6
    n_violations = 0
    for _ in range(400):
        false_rejections = (rng.random(300)[:, None] < true_rates).sum(axis=0)
        level = choose_level(
            false_rejections, np.arange(41)[::-1] * 100, 300, 0.05, 0.1
        )
        n_violations += true_rates[level] > 0.05
    assert 0 < n_violations <= 0.1 * 400
    assert choose_level(np.zeros(3), np.zeros(3), 58, 0.05, 0.05) is None
    assert choose_level(np.zeros(3), np.zeros(3), 59, 0.05, 0.05) == 1


def test_false_rejection_rate_is_bounded_per_stratum(spark, at_scale):
    rng, n = np.random.default_rng(8), 12_000
    strata = rng.choice(np.array(["code", None, "rare"]), n, p=[0.495, 0.5, 0.005])
    is_good = rng.random(n) < 0.5
    symbol_counts = rng.normal(
        np.where(strata == "code", 400, 50) + np.where(is_good, 0, 25), 10
    ).astype(int)
    docs = pd.DataFrame(
        {
            "doc_id": range(n),
            "stratum": strata,
            "good": is_good,
            **dict.fromkeys(METRIC_COLUMNS, 0),
        }
    )
    metrics_df = spark.createDataFrame(
        docs.assign(
            n_words=500, word_chars=2500, n_symbols=symbol_counts, kept="old", size=1
        )
    )
    labels_df = metrics_df.where("doc_id % 2 = 0").select(
        "doc_id", F.col("good").cast("int").alias("quality")
    )
    labels_df = labels_df.union(labels_df).union(
        spark.createDataFrame(
            [(None, 1), (1, None), (3, 9)], labels_df.schema.toNullable()
        )
    )

    cutoffs_df = calibrate_cutoffs(metrics_df, labels_df, ["stratum"])
    bounds = dict(collect_tuples(cutoffs_df.select("stratum", "false_rejection_bound")))
    assert (
        bounds.pop('{"stratum":"rare"}') is None
        and len(bounds) == 2
        and max(bounds.values()) <= 0.05
    )
    holdout = (
        apply_cutoffs(metrics_df, cutoffs_df, ["stratum"])
        .where("doc_id % 2 = 1")
        .toPandas()
    )
    pass_rates = (
        holdout.fillna({"stratum": "none"}).groupby(["stratum", "good"]).kept.mean()
    )
    assert len(holdout) == n / 2 and (pass_rates["rare"] == 1).all()
    assert all(
        0.95 <= pass_rates[stratum, True] < 1 and pass_rates[stratum, False] < 0.4
        for stratum in ("code", "none")
    )
    assert {tuple(rules) for rules in holdout.broken_rules} == {(), ("symbols",)}


def test_only_base_rules_apply_without_labels(spark):
    texts = [
        None,
        "",
        generate_text(1, 19),
        generate_text(1, 20),
        generate_text(1, 20),
        "a " * 30 + generate_text(2, 70),
        "a " * 31 + generate_text(2, 69),
    ]
    metrics_df = add_quality_metrics(create_documents_df(spark, texts))
    labels_df = spark.createDataFrame([], "doc_id bigint, quality int")
    result_df = apply_cutoffs(
        metrics_df, calibrate_cutoffs(metrics_df, labels_df, []), []
    )
    assert_rows_equal(
        result_df.select("doc_id", "kept"),
        enumerate([False, False, False, True, True, True, False]),
    )
    assert (
        apply_cutoffs(
            metrics_df.limit(0),
            calibrate_cutoffs(metrics_df.limit(0), labels_df, []),
            [],
        ).collect()
        == []
    )


@pytest.mark.parametrize("seed", range(30))
def test_choose_level_matches_exhaustive_search_with_exact_cdf(seed):
    rng = np.random.default_rng(seed)
    rate = Fraction(1, 10)
    n_good, n_levels = int(rng.integers(20, 300)), 25
    false_rejections, false_acceptances = np.cumsum(
        rng.random((2, n_levels)) < 0.4, axis=1
    )
    false_acceptances = false_acceptances[::-1]

    def passes_binomial_test(level: int) -> bool:
        terms = (
            math.comb(n_good, k) * rate**k * (1 - rate) ** (n_good - k)
            for k in range(false_rejections[level] + 1)
        )
        return sum(terms) <= Fraction(1, 100)

    error_counts = {
        level: false_rejections[level] + false_acceptances[level]
        for level in range(n_levels)
        if passes_binomial_test(level)
    }
    best_levels = [
        level
        for level in error_counts
        if error_counts[level] == min(error_counts.values())
    ]
    assert choose_level(false_rejections, false_acceptances, n_good, 0.1, 0.01) == (
        best_levels[len(best_levels) // 2] if best_levels else None
    )
