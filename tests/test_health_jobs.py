import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldbench.models.forest import Forest
from fieldbench.plans import health
from fieldbench.sources.tables import HEALTH_OUTCOMES, SCHEMAS
from tests.support import (
    assert_rows_equal,
    counting_fits,
    append_to_tables,
    pairwise_auc,
    read_parquet_rows,
    read_table_rows,
    collect_tuples,
)


@pytest.fixture(scope="module")
def interviews(sample_data) -> pd.DataFrame:
    return pd.DataFrame(read_table_rows(sample_data, "health_survey"))


def test_stratified_split_preserves_class_and_state_proportions(
    spark, sample_data, interviews
):
    split = (
        health.survey_stratified_split(spark, sample_data)
        .toPandas()
        .merge(interviews)
        .sort_values("respondent_id")
    )
    split["tenth"], is_test = (
        np.arange(len(split)) * 10 // len(split),
        split.data_split == "test",
    )
    assert (
        len(split) == interviews.rfhlth.isin([0, 1, 2]).sum()
        and (split.label == (split.rfhlth == 1)).all()
    )
    assert is_test.sum() == math.ceil(3 * len(split) / 10)
    for _, group in is_test.groupby(split.label):
        assert abs(group.sum() - is_test.mean() * len(group)) <= 0.5
    for group_col in ("state_code", "tenth"):
        assert all(
            abs(group.mean() - 0.3) < 0.07
            for _, group in is_test.groupby(split[group_col])
            if len(group) >= 1000
        )


def test_approximate_profile_is_within_error_bounds(spark, data):
    survey_pdf = pd.DataFrame(read_table_rows(data, "health_survey")).drop(
        columns=["interview_date", "interviewer_note"]
    )
    profile = health.survey_approx_profile(spark, data).collect()
    assert sorted(row.column_name for row in profile) == sorted(survey_pdf.columns)
    for row in profile:
        values = survey_pdf[row.column_name].dropna()
        assert row.n_present == len(values)
        assert abs(row.approx_distinct - values.nunique()) <= 0.02 * values.nunique()
        for fraction, quartile in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            if values.empty:
                assert quartile is None
            else:
                assert quartile in set(values)
                assert (values < quartile).sum() <= (fraction + 0.001) * len(values) + 1
                assert (values <= quartile).sum() >= (fraction - 0.001) * len(
                    values
                ) - 1


def test_synthetic_table_matches_expected_distributions(spark, sample_data):
    synthetic_pdf = health.synthetic_lab_table(spark, sample_data).toPandas()
    noise = (70_000 - synthetic_pdf.vehicle_price) / 3000 - synthetic_pdf.vehicle_age
    cdf_values = pd.DataFrame(
        {
            "salary": synthetic_pdf.salary.map(NormalDist(100_000, 15_000).cdf),
            "pages": (synthetic_pdf.book_pages - 49) / 650,
            "region": synthetic_pdf.region_code.map(
                {"a": 0.25, "b": 0.5, "c": 0.75, "d": 1.0}
            ),
            "tail": 1 - synthetic_pdf.tail_value**-0.5,
            "age": synthetic_pdf.vehicle_age / 10,
            "noise": noise.map(NormalDist().cdf),
        }
    )
    tolerance = 1 / math.sqrt(len(synthetic_pdf))
    assert (
        cdf_values - cdf_values.rank(method="max", pct=True)
    ).abs().max().max() < 2.5 * tolerance
    assert np.abs(cdf_values.rank().corr() - np.eye(6)).max().max() < 5 * tolerance
    assert (synthetic_pdf.book_pages.min(), synthetic_pdf.book_pages.max()) == (50, 699)


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory) -> str:
    """Return a shared model directory so jobs on the sample tables reuse one full-size hyperparameter search."""
    return str(tmp_path_factory.mktemp("survey") / "model")


def test_tuned_forest_outperforms_baseline(spark, sample_data, tmp_path, model_dir):
    evaluation_df = health.survey_tuned_forest(
        spark, sample_data, str(tmp_path), model_dir
    )
    metrics = {row.evaluated: row for row in evaluation_df.collect()}
    with counting_fits() as fits:
        scores_df = health.survey_forest_scores(spark, sample_data, model_dir)
    assert not fits
    assert_rows_equal(
        scores_df.drop("probability", "prediction"),
        collect_tuples(health.survey_stratified_split(spark, sample_data)),
    )
    test = scores_df.where("data_split = 'test'").toPandas()
    true_positives = (test.label & test.prediction).sum()
    expected_metrics = (
        true_positives / test.label.sum(),
        true_positives / test.prediction.sum(),
        pairwise_auc(test.label, test.probability),
    )
    assert metrics["test"][1:] == pytest.approx((len(test), *expected_metrics))
    assert metrics["baseline"][1:] == pytest.approx(
        (len(test), 1, test.label.mean(), 0.5)
    )
    assert metrics["train"].roc_auc > metrics["test"].roc_auc > 0.78

    search_results = sorted(
        read_parquet_rows(tmp_path / "search"), key=lambda row: row["setting_rank"]
    )
    (forest_shape,) = read_parquet_rows(tmp_path / "forest_shape")
    assert (
        search_results[0]["mean_auc"] > 0.78
        and forest_shape["n_trees"] == search_results[0]["n_trees"]
    )
    assert (
        forest_shape["max_nodes"] < 2 * search_results[0]["max_leaves"]
        and forest_shape["max_depth"] <= search_results[0]["max_depth"]
    )
    assert sum(
        cell["n_cases"] for cell in read_parquet_rows(tmp_path / "confusion_matrix")
    ) == len(test)
    assert {
        node["tree_no"] for node in read_parquet_rows(tmp_path / "example_tree")
    } == {1}
    assert all(
        read_parquet_rows(tmp_path / name)
        for name in ("roc_curve", "raw_label_counts", "label_counts")
    )


def test_random_search_and_node_export_are_consistent(
    spark, request, data, tmp_path, model_dir
):
    if data == request.getfixturevalue("damaged_data"):
        request.getfixturevalue("fewer_trees")
        model_dir = str(tmp_path / "model")
    search_results = (
        health.survey_random_search(spark, data, model_dir)
        .orderBy("setting_rank")
        .collect()
    )
    assert len({row[1:7] for row in search_results}) == 10
    assert all(
        row[name] in values
        for row in search_results
        for name, values in health.SEARCH_SPACE.items()
    )
    assert all(
        len(row.fold_aucs) == 3
        and row.mean_auc == pytest.approx(np.mean(row.fold_aucs))
        for row in search_results
    )
    nodes = health.survey_tree_nodes(spark, data, str(tmp_path), model_dir).toPandas()
    (forest_shape,) = read_parquet_rows(tmp_path / "forest_shape")
    assert (forest_shape["mean_nodes"], forest_shape["max_depth"]) == (
        len(nodes) // search_results[0].n_trees,
        nodes.depth.max(),
    )
    assert set(nodes.tree_no) == set(range(search_results[0].n_trees))
    assert set(nodes.feature.dropna()) <= set(health.FEATURES)


def test_no_leakage_from_test_rows_or_outcome_columns(spark, damaged_data, fewer_trees):
    survey_df = spark.read.schema(SCHEMAS["health_survey"]).parquet(
        f"{damaged_data}/health_survey.parquet"
    )
    test_ids = [
        row[0]
        for row in health.survey_stratified_split(spark, damaged_data).collect()
        if row[2] == "test"
    ]
    overrides = {
        "bmi": F.when(F.col("respondent_id").isin(test_ids), 999.0).otherwise(
            F.col("bmi")
        )
    }
    modified_df = survey_df.withColumns(
        overrides | dict.fromkeys(HEALTH_OUTCOMES[1:], F.lit(1.0))
    )
    assert_rows_equal(
        health.HealthExperiment(modified_df).nodes(),
        collect_tuples(health.HealthExperiment(survey_df).nodes()),
    )


def test_saved_forest_scores_without_labels_or_training_data(
    spark, sample_data, interviews, tmp_path
):
    scores_df = health.survey_saved_forest_scoring(spark, sample_data, str(tmp_path))
    is_latest_year = interviews.survey_year == interviews.survey_year.max()
    scored = scores_df.toPandas().merge(interviews[is_latest_year], how="outer")
    train_means = (
        interviews[~is_latest_year & interviews.rfhlth.isin([0, 1, 2])][health.FEATURES]
        .mean()
        .dropna()
    )
    assert Forest.load(spark, str(tmp_path / "model")).space.fills == pytest.approx(
        train_means.to_dict()
    )
    assert len(scored) == is_latest_year.sum() and scored.label.equals(
        scored.rfhlth.map(health.LABEL_CODES)
    )
    assert (scored.n_filled == scored[train_means.index].isna().sum(axis=1)).all()
    assert (scored.prediction == (scored.probability > 0.5)).all() and pairwise_auc(
        scored.label, scored.probability
    ) > 0.78
    (report,), search_results = read_parquet_rows(
        tmp_path / "model_report"
    ), pd.DataFrame(read_parquet_rows(tmp_path / "search"))
    best_params = search_results.loc[search_results.mean_auc.idxmax()]
    assert (report["n_trees"], report["setting_max_leaves"]) == (
        best_params.n_trees,
        best_params.max_leaves,
    )

    unlabelled_rows = (
        interviews[is_latest_year].drop(columns=HEALTH_OUTCOMES).to_dict("records")
    )
    unlabelled_dir = append_to_tables(
        tmp_path / "elsewhere", health_survey=unlabelled_rows
    )
    with counting_fits() as fits:
        rescored_df = health.survey_score_interviews(
            spark.newSession(), unlabelled_dir, str(tmp_path / "model")
        )
    assert_rows_equal(
        rescored_df,
        collect_tuples(scores_df.withColumn("label", F.lit(None))),
        tolerance=0,
    )
    assert not fits


def test_file_study_uses_first_n_records(spark, interviews, tmp_path, fewer_trees):
    path = tmp_path / "survey.csv"
    expected = interviews[:900]
    interviews.rename(columns={"bmi": "body.mass"}).assign(note='a "b",\nc').to_csv(
        path, index=False
    )
    actual = health.survey_file_study(
        spark, str(path), str(tmp_path), first_records=len(expected)
    ).toPandas()
    actual = actual.sort_values("record_no", ignore_index=True)
    assert actual.respondent_id.equals(expected.respondent_id) and actual.label.equals(
        expected.rfhlth.map(health.LABEL_CODES)
    )
    assert (
        actual.n_missing.tolist()
        == expected[["interview_date", *health.FEATURES]].isna().sum(axis=1).tolist()
    )
    assert (
        (actual.data_split == "dropped").tolist()
        == actual.label.isna().tolist()
        == actual.prediction.isna().tolist()
    )
    features = {
        row["column_name"]
        for row in read_parquet_rows(tmp_path / "columns")
        if row["is_feature"]
    }
    assert features ^ set(health.FEATURES) == {"interview_date", "bmi", "body.mass"}
    report_names = "raw_label_counts label_counts search evaluation confusion_matrix roc_curve forest_shape example_tree"
    assert all(read_parquet_rows(tmp_path / name) for name in report_names.split())
    assert health.survey_file_study(spark, str(path), first_records=6).collect() == []


def test_jobs_handle_empty_input(spark, empty_data):
    jobs = [
        health.survey_stratified_split,
        health.survey_forest_scores,
        health.survey_tree_nodes,
        health.survey_tuned_forest,
        health.survey_saved_forest_scoring,
    ]
    assert [job(spark, empty_data).count() for job in jobs] == [0] * 5
    assert {
        row[1:]
        for row in collect_tuples(health.survey_approx_profile(spark, empty_data))
    } == {(0, 0, None, None, None)}
