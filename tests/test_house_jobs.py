import math

import numpy as np
import pandas as pd

from fieldbench.plans import houses
from fieldbench.streaming.incremental import house_price_stream_scoring
from tests.support import (
    assert_rows_equal,
    append_to_tables,
    read_parquet_rows,
    read_table_rows,
)


def load_deduplicated_sales(data_dir: str, needed=houses.MEASURES) -> pd.DataFrame:
    return (
        pd.DataFrame(read_table_rows(data_dir, "house_prices"))
        .drop_duplicates("house_id")
        .dropna(subset=needed)
    )


def fit_least_squares(sales: pd.DataFrame) -> tuple[float, np.ndarray]:
    x = sales[houses.FEATURES]
    coefficients = np.linalg.lstsq(
        x - x.mean(), sales.unit_price - sales.unit_price.mean()
    )[0]
    return sales.unit_price.mean() - x.mean() @ coefficients, coefficients


def predictions(sales: pd.DataFrame, train: pd.DataFrame) -> pd.Series:
    intercept, coefficients = fit_least_squares(train)
    return intercept + sales[houses.FEATURES] @ coefficients


def compute_regression_metrics(actual: pd.Series, residual: pd.Series) -> tuple:
    mse = (residual**2).mean()
    return (
        len(actual),
        mse,
        math.sqrt(mse),
        1 - mse / actual.var(ddof=0) if actual.nunique() > 1 else None,
    )


def test_coefficients_match_least_squares(spark, data):
    sales = load_deduplicated_sales(data)
    intercept, coefficients = fit_least_squares(sales)
    ranks = pd.Series(-abs(coefficients)).rank().astype(int)
    expected = [
        ("intercept", intercept, None),
        *zip(houses.FEATURES, coefficients, ranks),
    ]
    assert_rows_equal(
        houses.house_price_coefficients(spark, data),
        [(*row, len(sales)) for row in expected],
        1e-8,
    )


def test_district_errors_match_reference(spark, data):
    sales = load_deduplicated_sales(data)
    sales["residual"] = sales.unit_price - predictions(sales, sales)
    districts = sales.groupby("district", dropna=False)
    expected = [
        (
            None if pd.isna(name) else name,
            *compute_regression_metrics(group.unit_price, group.residual),
        )
        for name, group in districts
    ]
    assert_rows_equal(houses.house_district_fit_errors(spark, data), expected, 1e-7)


def test_study_fits_on_training_split_only(spark, data, tmp_path):
    scored = (
        houses.house_price_study(spark, data, str(tmp_path))
        .toPandas()
        .merge(load_deduplicated_sales(data), how="outer")
    )
    train = scored[scored.data_split == "train"]
    test = scored[scored.data_split == "test"]
    assert len(test) == math.ceil(len(scored) / 5) == len(scored) - len(train)
    assert np.allclose(scored.predicted, predictions(scored, train), atol=1e-7)
    assert np.allclose(scored.residual, scored.unit_price - scored.predicted)

    expected_row_counts = {
        "columns": 9,
        "summary": 7,
        "duplicates": 1,
        "price_correlations": 7,
        "coefficients": 7,
        "errors": 2,
    }
    assert {
        name: len(read_parquet_rows(tmp_path / name)) for name in expected_row_counts
    } == expected_row_counts
    assert len(read_parquet_rows(tmp_path / "trend_lines")) == 3

    expected = [
        ("train", *compute_regression_metrics(train.actual, train.residual)),
        ("test", *compute_regression_metrics(test.actual, test.residual)),
    ]
    assert_rows_equal(houses.house_split_errors(spark, data), expected)
    counts, edges = np.histogram(test.residual, 50)
    assert_rows_equal(
        houses.house_residual_histogram(spark, data),
        zip(range(50), edges, edges[1:], counts.tolist()),
        1e-7,
    )


def test_stream_scoring_uses_model_trained_on_earlier_years(spark, data):
    sales = load_deduplicated_sales(data, needed=houses.FEATURES)
    is_train = (sales.transaction_date < 2023) & sales.unit_price.notna()
    actual_prices = [None if math.isnan(price) else price for price in sales.unit_price]
    expected = zip(
        sales.house_id, is_train, actual_prices, predictions(sales, sales[is_train])
    )
    assert_rows_equal(house_price_stream_scoring(spark, data), expected, 1e-8)


def test_rank_deficient_features_return_no_rows(spark, sample_data, tmp_path):
    data_dir = append_to_tables(
        tmp_path,
        house_prices=[
            row | {"store_count": 3}
            for row in read_table_rows(sample_data, "house_prices")
        ],
    )
    jobs = [
        houses.house_price_coefficients,
        houses.house_district_fit_errors,
        houses.house_price_study,
        house_price_stream_scoring,
    ]
    assert [job(spark, data_dir).count() for job in jobs] == [0] * 4
