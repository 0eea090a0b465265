import csv
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from fieldbench.operators.splits import assign_stratified_folds
from fieldbench.plans import players
from fieldbench.sources.tables import SCHEMAS
from tests.support import (
    assert_rows_equal,
    append_to_tables,
    fit_reference_logistic,
    pairwise_auc,
    read_parquet_rows,
    read_table_rows,
    collect_tuples,
)


def get_selected_features(selection_df) -> set[str]:
    return {row.feature for row in selection_df.where("selected").collect()}


@pytest.fixture(scope="module")
def selections(spark, sample_data):
    methods = ("pearson", "chi2", "rfe", "anova", "forest")
    return {
        method: getattr(players, f"player_select_{method}")(spark, sample_data)
        for method in methods
    }


@pytest.fixture(scope="module")
def matrix(sample_data) -> tuple[pd.DataFrame, pd.Series]:
    """Return the unscaled feature matrix and the labels, indexed by player ID."""
    complete_rows = (
        pd.DataFrame(read_table_rows(sample_data, "player_ratings"))
        .drop(columns="player_name")
        .dropna()
    )
    complete_rows = complete_rows.set_index("player_id")
    return (
        pd.get_dummies(
            complete_rows[players.NUMERIC_FEATURES + players.CATEGORICAL_FEATURES]
        ).astype(float),
        (complete_rows.overall >= 87) * 1,
    )


def unit_range(x: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    return ((x - train.min()) / (train.max() - train.min()).replace(0, np.nan)).fillna(
        0
    )


def reference_feature_elimination(
    x: pd.DataFrame, labels: pd.Series, step: int
) -> set[str]:
    while x.shape[1] > 20:
        abs_coefficients = pd.Series(
            np.abs(fit_reference_logistic(x.to_numpy(), labels.to_numpy())[1:]).round(
                6
            ),
            x.columns,
        )
        x = x.drop(columns=abs_coefficients.nsmallest(min(step, x.shape[1] - 20)).index)
    return set(x.columns)


def test_rfe_matches_numpy_reference(matrix, selections):
    x, labels = matrix
    assert get_selected_features(selections["rfe"]) == reference_feature_elimination(
        unit_range(x, x), labels, step=50
    )


def test_selections_are_validated_on_held_out_players(spark, sample_data, matrix):
    results = players.player_selection_validation(
        spark, sample_data, elimination_step=100
    ).toPandas()
    assert len(results) == 21 and (results.roc_auc > 0.9).all()
    ratings_df = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
        f"{sample_data}/player_ratings.parquet"
    )
    labelled_df = players.label_players(ratings_df)
    is_test = matrix[0].index.isin(
        assign_stratified_folds(labelled_df, "player_id", "label", 3)
        .where("fold = 1")
        .toPandas()
        .player_id
    )
    (x_train, x_test), (y_train, y_test) = (
        (part[~is_test], part[is_test]) for part in matrix
    )
    x_train, x_test = unit_range(x_train, x_train), unit_range(x_test, x_train)

    fold_results = results[results.fold == 1].set_index("feature_set")
    assert list(fold_results.features["all"]) == sorted(x_train.columns)
    assert set(fold_results.features["rfe"]) == reference_feature_elimination(
        x_train, y_train, step=100
    )
    assert set(fold_results.features["pearson"]) == set(
        x_train.loc[:, x_train.max() > 0]
        .corrwith(y_train)
        .abs()
        .nlargest(20, "last")
        .index
    )
    for row in fold_results.itertuples():
        coefficients = fit_reference_logistic(
            x_train[row.features].to_numpy(), y_train.to_numpy()
        )[1:]
        assert (row.n_features, row.n_train, row.n_test) == (
            len(row.features),
            len(x_train),
            len(x_test),
        )
        assert row.roc_auc == pytest.approx(
            pairwise_auc(y_test, x_test[row.features] @ coefficients), abs=1e-4
        )


def test_vote_distribution_matches_selector_outputs(spark, sample_data, selections):
    flags = pd.DataFrame(
        {
            method: selection_df.toPandas().set_index("feature").selected
            for method, selection_df in selections.items()
        }
    )
    expected = [
        ("votes", str(votes), n, None)
        for votes, n in flags.sum(axis=1).value_counts().items()
    ]
    for a, b in combinations(selections, 2):
        expected.append(
            (
                "pair",
                f"{a}/{b}",
                int((flags[a] == flags[b]).sum()),
                int((flags[a] & flags[b]).sum()),
            )
        )
    expected = [(*row, len(flags), row[2] / len(flags)) for row in expected]
    assert_rows_equal(players.player_vote_distribution(spark, sample_data), expected)


def test_forest_ranks_reactions_among_top_features(selections):
    scores = selections["forest"].toPandas().sort_values("score", ascending=False)
    assert "reactions" in set(
        scores.feature[:3]
    ) and scores.score.sum() == pytest.approx(1)
    assert scores.selected.tolist() == [True] * 20 + [False] * (len(scores) - 20)


def test_boosting_splits_on_reactions(spark, sample_data):
    splits = (
        players.player_select_boosted(spark, sample_data)
        .toPandas()
        .set_index("feature")
    )
    assert splits.selected.sum() == 20 and splits.n_splits.sum() <= 40 * 31
    assert splits.selected["reactions"] and splits.n_splits["reactions"] >= 20


def test_feature_vote_matches_selector_outputs(
    spark, sample_data, selections, tmp_path
):
    votes = (
        players.player_feature_vote(spark, sample_data, str(tmp_path))
        .orderBy("vote_rank")
        .collect()
    )
    for method, selection_df in selections.items():
        assert {row.feature for row in votes if row[method]} == get_selected_features(
            selection_df
        )
    assert all(
        row.votes == sum(row[method] for method in selections) and not row.boosted
        for row in votes
    )
    assert votes == sorted(
        votes, key=lambda row: (row.votes, row.feature), reverse=True
    )
    assert [row.vote_rank for row in votes if row.best] == list(range(1, 21))

    part_files = sorted((tmp_path / "votes").glob("*.csv"))
    written_rows = [
        row
        for part_file in part_files
        for row in csv.DictReader(part_file.read_text("utf-8").splitlines())
    ]
    assert [row["feature"] for row in written_rows] == [row.feature for row in votes]
    title, _, _, *lines = (
        (tmp_path / "report" / "ranking.txt").read_text("utf-8").splitlines()
    )
    assert title == players.REPORT_TITLE
    assert lines == [
        f"{row.vote_rank:2d}. {row.feature:40s} (Score: {row.votes})"
        for row in votes[:20]
    ]


def test_unknown_methods_are_ignored_and_select_no_features(spark, damaged_data):
    ratings_df = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
        f"{damaged_data}/player_ratings.parquet"
    )
    assert (
        players.run_feature_vote(ratings_df, ["chi2", "astrology"])
        .where("votes = 1 AND chi2 AND best")
        .count()
        == 20
    )
    assert collect_tuples(
        players.run_feature_vote(ratings_df, ["astrology"])
        .select("votes", "best")
        .distinct()
    ) == [(0, False)]


def test_jobs_return_no_rows_without_elite_players(spark, damaged_data, tmp_path):
    non_elite_rows = [
        row | {"overall": 50} for row in read_table_rows(damaged_data, "player_ratings")
    ]
    data_dir = append_to_tables(tmp_path, player_ratings=non_elite_rows)
    selector_jobs = [
        getattr(players, f"player_select_{method}") for method in players.METHODS
    ]
    multi_selector_jobs = [
        players.player_feature_vote,
        players.player_vote_distribution,
        players.player_selection_validation,
    ]
    assert {
        job(spark, data_dir).count() for job in [*selector_jobs, *multi_selector_jobs]
    } == {0}


def test_feature_matrix_summary_reports_dimensions(spark, damaged_data, tmp_path):
    cells = players.player_feature_matrix(spark, damaged_data, str(tmp_path)).toPandas()
    dimensions = {
        "n_players": cells.player_id.nunique(),
        "n_features": cells.feature.nunique(),
    }
    assert read_parquet_rows(tmp_path / "summary") == [
        dimensions | {"elite_share": pytest.approx(cells.label.mean())}
    ]


def test_sample_is_representative_of_population(spark, sample_data):
    population = pd.DataFrame(
        read_table_rows(sample_data, "player_ratings")
    ).sort_values("player_id")
    population["tenth"] = np.arange(len(population)) * 10 // len(population)
    sample = population.merge(players.player_sample(spark, sample_data).toPandas())
    assert sample.player_id.nunique() == len(sample) == 1000
    for group_col in ("tenth", "nationality"):
        proportions = [
            pdf[group_col].value_counts(normalize=True) for pdf in (sample, population)
        ]
        assert proportions[0].sub(proportions[1], fill_value=0).abs().max() < 0.05
