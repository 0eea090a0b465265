import datetime

import numpy as np
import pandas as pd
import pytest

from fieldbench.plans import gas
from fieldbench.plans.gas_sql import DIRECTION_FEATURES_SQL
from tests.support import (
    assert_rows_equal,
    append_to_tables,
    fit_reference_logistic,
    pairwise_auc,
    run_sql,
    read_parquet_rows,
    read_table_rows,
    collect_tuples,
)

MODEL_JOBS = [
    gas.gas_logistic_scores,
    gas.gas_forest_scores,
    gas.gas_forest_importance,
    gas.gas_direction_study,
]


@pytest.fixture(scope="module")
def sides(sample_data) -> tuple[pd.DataFrame, pd.DataFrame]:
    columns, rows = run_sql(sample_data, DIRECTION_FEATURES_SQL)
    pdf = pd.DataFrame(rows, columns=columns)
    return (
        pdf[pdf.trade_date < gas.FIRST_TEST_DAY],
        pdf[pdf.trade_date >= gas.FIRST_TEST_DAY],
    )


@pytest.fixture(scope="module")
def forest_scores(spark, sample_data) -> pd.DataFrame:
    return gas.gas_forest_scores(spark, sample_data).toPandas()


@pytest.fixture(scope="module")
def study(spark, sample_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("study")
    return output_dir, {
        row.model: row
        for row in gas.gas_direction_study(
            spark, sample_data, str(output_dir)
        ).collect()
    }


def standardise_features(pdf: pd.DataFrame, train: pd.DataFrame) -> np.ndarray:
    x_train = train[gas.FEATURES]
    return (
        (pdf[gas.FEATURES] - x_train.mean())
        / x_train.std(ddof=0).where(x_train.nunique() > 1, 1)
    ).to_numpy()


def fit_reference_model(train: pd.DataFrame, c: float = 1.0) -> np.ndarray:
    return fit_reference_logistic(
        standardise_features(train, train), train.price_up.to_numpy(), 2.5, c
    )


def test_logistic_scores_match_reference_model(spark, sample_data, sides):
    train, test = sides
    intercept, *coefficients = fit_reference_model(train)
    expected = 1 / (
        1 + np.exp(-intercept - standardise_features(test, train) @ coefficients)
    )
    assert_rows_equal(
        gas.gas_logistic_scores(spark, sample_data),
        zip(test.hub_id, test.trade_date, test.price_up, expected),
    )


def test_pooled_coefficients_match_reference_model(spark, sample_data, sides):
    expected = [
        (*term, len(sides[0]))
        for term in zip(["intercept", *gas.FEATURES], fit_reference_model(sides[0]))
    ]
    assert_rows_equal(gas.gas_logistic_coefficients(spark, sample_data), expected)


def test_forecast_excludes_latest_day_per_hub_from_training(
    spark, sample_data, sides, tmp_path
):
    last_dates = (
        pd.DataFrame(read_table_rows(sample_data, "gas_market"))
        .groupby("hub_id")
        .trade_date.max()
    )
    pdf = pd.concat(sides)
    is_last = pdf.trade_date == pdf.hub_id.map(last_dates)
    intercept, *coefficients = fit_reference_model(pdf[~is_last], c=0.01)
    log_odds = (
        intercept + standardise_features(pdf[is_last], pdf[~is_last]) @ coefficients
    )
    probabilities = dict(zip(pdf.hub_id[is_last], 1 / (1 + np.exp(-log_odds))))
    forecast_df = gas.gas_next_day_forecast(spark, sample_data, str(tmp_path), c=0.01)
    expected = [
        (hub, date, hub in probabilities, int((~is_last).sum()), probabilities.get(hub))
        for hub, date in last_dates.items()
    ]
    assert_rows_equal(forecast_df.drop("forest_probability"), expected)
    saved_rows = read_parquet_rows(tmp_path / "forecast")
    assert all(
        (
            0 < r["forest_probability"] < 1
            if r["has_features"]
            else r["forest_probability"] is None
        )
        for r in saved_rows
    )


def test_per_hub_coefficients_match_reference_models(spark, sample_data, sides):
    expected = [
        (hub, term, value, len(hub_pdf))
        for hub, hub_pdf in sides[0].groupby("hub_id")
        if hub_pdf.price_up.nunique() == 2
        for term, value in zip(
            ["intercept", *gas.FEATURES], fit_reference_model(hub_pdf)
        )
    ]
    assert_rows_equal(
        gas.gas_hub_logistic_models(spark, sample_data), expected, tolerance=1e-8
    )


def test_forest_generalises_to_test_period(forest_scores, sides):
    assert len(
        forest_scores.merge(sides[1], on=["hub_id", "trade_date", "price_up"])
    ) == len(sides[1])
    assert forest_scores.probability.between(0, 1).all()
    assert pairwise_auc(forest_scores.price_up, forest_scores.probability) > 0.6


def test_curve_spread_has_highest_feature_importance(spark, sample_data):
    ranked = (
        gas.gas_forest_importance(spark, sample_data)
        .orderBy("importance_rank")
        .toPandas()
    )
    assert ranked.feature[0] == "curve_spread" and set(ranked.feature) == set(
        gas.FEATURES
    )
    assert (
        ranked.importance.is_monotonic_decreasing
        and ranked.importance.sum() == pytest.approx(1)
    )


def test_study_evaluates_forest_at_best_f1_threshold(study, forest_scores, sides):
    result = study[1]["forest"]
    actual_up = forest_scores.price_up == 1

    def f1(threshold_pct):
        predicted_up = forest_scores.probability >= threshold_pct / 100
        return (
            2
            * (predicted_up & actual_up).sum()
            / (predicted_up.sum() + actual_up.sum())
        )

    best_pct = max(range(30, 71), key=f1)
    assert (result.threshold, result.f1_up) == pytest.approx(
        (best_pct / 100, f1(best_pct))
    )
    assert (result.n_train, result.n_test) == tuple(map(len, sides))
    assert result.tn + result.fp + result.fn + result.tp == result.n_test
    assert result.roc_auc == pytest.approx(
        pairwise_auc(forest_scores.price_up, forest_scores.probability)
    )
    assert study[1]["logistic"].roc_auc > 0.6


def test_study_writes_reports(study):
    expected_counts = {
        "split_summary": 2,
        "threshold_sweep": 82,
        "class_report": 10,
        "feature_importance": 11,
    }
    assert {
        name: len(read_parquet_rows(study[0] / name)) for name in expected_counts
    } == expected_counts
    assert {point["model"] for point in read_parquet_rows(study[0] / "roc_curves")} == {
        "logistic",
        "forest",
    }
    assert read_parquet_rows(study[0] / "storage_events")


def test_storage_event_study_matches_pandas(
    spark, sample_data, study, forest_scores, sides
):
    pdf = sides[1].merge(forest_scores)
    pdf["called"] = pdf.probability >= study[1]["forest"].threshold
    expected = []
    for hub, hub_pdf in pdf.groupby("hub_id"):
        events = hub_pdf[hub_pdf.storage_update == 1]
        non_events = hub_pdf[hub_pdf.storage_update == 0]
        up_rate = (events.ret > 0).mean()
        abs_returns = (events.ret.abs().mean(), non_events.ret.abs().mean())
        accuracies = (events.called == (events.ret > 0)).mean(), (
            non_events.called == non_events.price_up
        ).mean()
        metrics = [
            up_rate,
            1 - up_rate,
            *abs_returns,
            abs_returns[0] / abs_returns[1],
            *accuracies,
            accuracies[0] - accuracies[1],
        ]
        expected.append(
            (
                hub,
                len(events),
                len(non_events),
                *(metrics if len(events) else [None] * 8),
            )
        )
    assert_rows_equal(gas.gas_storage_event_study(spark, sample_data), expected)


def test_walk_forward_search_ranks_distinct_settings(spark, sample_data, tmp_path):
    ranked = (
        gas.gas_walk_forward_search(spark, sample_data, str(tmp_path))
        .orderBy("setting_rank")
        .collect()
    )
    assert read_parquet_rows(tmp_path / "best_setting") == [ranked[0].asDict()]
    assert [row.setting_rank for row in ranked] == list(range(1, 26))
    assert len({row[1:-1] for row in ranked}) == 25
    assert all(
        row[name] in values
        for row in ranked
        for name, values in gas.SEARCH_SPACE.items()
    )
    assert ranked[0].mean_auc == max(row.mean_auc for row in ranked) > 0.6


def test_empty_training_set_produces_no_model(spark, sample_data, tmp_path):
    test_rows = [
        row
        for row in read_table_rows(sample_data, "gas_market")
        if row["trade_date"] >= datetime.date(2023, 6, 1)
    ]
    data_dir = append_to_tables(tmp_path, gas_market=test_rows)
    jobs = [*MODEL_JOBS, gas.gas_hub_logistic_models, gas.gas_logistic_coefficients]
    assert [job(spark, data_dir).count() for job in jobs] == [0] * 6
    events = gas.gas_storage_event_study(spark, data_dir).collect()
    assert events and all(
        row.abs_ret_event is not None and row.accuracy_event is None for row in events
    )
    assert (
        collect_tuples(gas.gas_walk_forward_search(spark, data_dir).select("mean_auc"))
        == [(None,)] * 25
    )


def test_empty_test_set_produces_only_feature_importances(spark, sample_data, tmp_path):
    train_rows = [
        row
        for row in read_table_rows(sample_data, "gas_market")
        if row["trade_date"].year == 2020
    ]
    data_dir = append_to_tables(tmp_path, gas_market=train_rows)
    assert [
        job(spark, data_dir).count()
        for job in [*MODEL_JOBS, gas.gas_storage_event_study]
    ] == [0, 0, 11, 0, 0]
