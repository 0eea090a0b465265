"""Tests that jobs produce the same results from raw landing files as from the tables."""

import math

import numpy as np
import pandas as pd
import pytest

from fieldbench import cli
from fieldbench.plans import gas, players
from tests.support import (
    assert_rows_equal,
    fit_reference_logistic,
    read_parquet_rows,
    read_table_rows,
    collect_tuples,
)


@pytest.fixture(scope="module")
def drop_folder(sample_data, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("drop")
    for file in read_table_rows(sample_data, "landing_files"):
        (landing_dir / file["file_path"]).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / file["file_path"]).write_bytes(file["file_bytes"])
    return landing_dir


def test_feature_vote_from_csv_matches_table(spark, sample_data, tmp_path):
    ratings_pdf = pd.DataFrame(read_table_rows(sample_data, "player_ratings"))
    ratings_pdf.rename(columns={"player_id": "ID", "weak_foot": "Weak Foot"}).iloc[
        :, ::-1
    ].to_csv(tmp_path / "players.csv")
    cli_args = [
        "--csv-path",
        str(tmp_path / "players.csv"),
        "--output",
        str(tmp_path / "csv"),
    ]
    cli.main(["player_feature_vote", *cli_args, "--methods", "pearson", "chi2"])
    players.player_feature_vote(
        spark, sample_data, str(tmp_path / "table"), ["pearson", "chi2"]
    )
    csv_votes_df, table_votes_df = (
        spark.read.csv(str(tmp_path / name / "votes")) for name in ("csv", "table")
    )
    assert_rows_equal(csv_votes_df, collect_tuples(table_votes_df))


def test_direction_study_from_raw_files_matches_reference(spark, drop_folder, tmp_path):
    scored = gas.gas_file_direction_study(
        spark, ".", str(tmp_path), str(drop_folder)
    ).toPandas()
    daily = pd.DataFrame(read_parquet_rows(tmp_path / "market")).sort_values(
        ["folder", "trade_date", "row_no"]
    )
    price = daily.groupby("folder").spot_price.ffill()
    daily["ret"] = price / price.groupby(daily.folder).shift().replace(0, np.nan) - 1
    returns = daily.groupby("folder").ret
    daily = daily.assign(
        price_up=(returns.shift(-1) > 0).astype(int),
        curve_spread=daily.contract_2_price - daily.contract_1_price,
        storage_change=daily.groupby("folder").storage_bcf.diff(7),
        net_weather=daily.hdd_total - daily.cdd_total,
        ret_1=returns.shift(),
        **{f"ret_{n}": returns.rolling(n).mean().droplevel(0) for n in (3, 5, 10)},
    ).dropna(subset=gas.FEATURES)
    daily = daily.merge(scored, how="outer")
    is_train = daily.trade_date < gas.FIRST_TEST_DAY
    assert (
        len(daily) == len(scored) and (is_train == (daily.data_split == "train")).all()
    )

    x = daily[gas.FEATURES].to_numpy()
    x = (x - x[is_train].mean(axis=0)) / x[is_train].std(axis=0)
    intercept, *coefficients = fit_reference_logistic(
        x[is_train], daily.price_up[is_train].to_numpy(), 2.5
    )
    assert daily.logistic_probability.tolist() == pytest.approx(
        1 / (1 + np.exp(-intercept - x @ coefficients)), abs=1e-7
    )
    assert (
        daily.forest_probability.between(0, 1).all()
        and daily.forest_probability.corr(daily.logistic_probability) > 0.3
    )
    assert {row["model"] for row in read_parquet_rows(tmp_path / "comparison")} == {
        "logistic",
        "forest",
    }
    assert all(
        read_parquet_rows(tmp_path / name)
        for name in ("folders", "split_summary", "feature_importance", "storage_events")
    )
