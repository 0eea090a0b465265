"""House price jobs: profile the sales table and fit a linear regression model of price."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbench.functions.numeric import floor_divmod
from fieldbench.models.linear import LinearModel, coefficient_table, fit_linear
from fieldbench.operators import association, distribution, evaluate, profile, splits
from fieldbench.operators.prepare import drop_incomplete, nan_to_null
from fieldbench.plans.landing import ingest_sales, is_house_file, sale_lines
from fieldbench.runtime import (
    checkpoint,
    run_in_parallel,
    new_run_dir,
    ensure_min_partitions,
)
from fieldbench.sources.delimited import numbered_lines
from fieldbench.sources.files import escape_glob_path
from fieldbench.sources.tables import SCHEMAS

ID_COLUMNS = ("house_id",)
FEATURES = [
    "transaction_date",
    "house_age",
    "station_distance",
    "store_count",
    "latitude",
    "longitude",
]
TARGET = "unit_price"
MEASURES = [*FEATURES, TARGET]
TREND_PREDICTORS = ["house_age", "station_distance", "store_count"]
HISTOGRAM_BINS = 50
TEST_SHARE = 0.2
SEED = 42
TYPICAL_AGE = 20


def get_complete_sales(sales: DataFrame) -> DataFrame:
    """Drop sales with any missing measure and deduplicate the rest."""
    return drop_incomplete(sales, MEASURES).distinct()


def house_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, missing count and distinct count of each column."""
    sales = spark.read.schema(SCHEMAS["house_prices"]).parquet(
        f"{escape_glob_path(data_dir)}/house_prices.parquet"
    )
    return profile.profile_columns(sales)


def house_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    sales = spark.read.schema(SCHEMAS["house_prices"]).parquet(
        f"{escape_glob_path(data_dir)}/house_prices.parquet"
    )
    return distribution.describe(sales, MEASURES)


def house_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows per district."""
    sales = spark.read.schema(SCHEMAS["house_prices"]).parquet(
        f"{escape_glob_path(data_dir)}/house_prices.parquet"
    )
    return profile.count_duplicates(sales, ["district"])


def house_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the measures and rank them by correlation with price."""
    sales = spark.read.schema(SCHEMAS["house_prices"]).parquet(
        f"{escape_glob_path(data_dir)}/house_prices.parquet"
    )
    return association.correlations(sales, MEASURES, TARGET)


def house_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-width histogram for each measure."""
    sales = spark.read.schema(SCHEMAS["house_prices"]).parquet(
        f"{escape_glob_path(data_dir)}/house_prices.parquet"
    )
    return distribution.column_histograms(sales, MEASURES, HISTOGRAM_BINS)


def house_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fitted normal density curve for each measure, to overlay on its histogram."""
    sales = spark.read.schema(SCHEMAS["house_prices"]).parquet(
        f"{escape_glob_path(data_dir)}/house_prices.parquet"
    )
    return distribution.normal_density_curves(
        sales, MEASURES, reach=3.0, step=0.001, span_points=256
    )


def house_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the covariance and correlation of station distance and price per district."""
    sales = spark.read.schema(SCHEMAS["house_prices"]).parquet(
        f"{escape_glob_path(data_dir)}/house_prices.parquet"
    )
    houses = sales.select("house_id", "district", "station_distance", TARGET).distinct()
    covariance_stats = association.covariance(
        houses, "station_distance", TARGET, ["district"]
    )
    return covariance_stats.withColumnsRenamed(
        {"var_x": "var_distance", "var_y": "var_price"}
    )


def house_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a simple linear regression of price on each of age, station distance and store count, per district."""
    sales = spark.read.schema(SCHEMAS["house_prices"]).parquet(
        f"{escape_glob_path(data_dir)}/house_prices.parquet"
    )
    houses = sales.select("house_id", "district", *TREND_PREDICTORS, TARGET).distinct()
    return association.trend_lines(houses, TREND_PREDICTORS, TARGET, ["district"])


def house_derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive numeric and categorical features for each distinct sale."""
    sales = spark.read.schema(SCHEMAS["house_prices"]).parquet(
        f"{escape_glob_path(data_dir)}/house_prices.parquet"
    )
    input_columns = [*TREND_PREDICTORS, TARGET]
    houses = nan_to_null(
        sales.select("house_id", *input_columns), input_columns
    ).distinct()
    age = F.col("house_age")
    distance = F.col("station_distance")
    decades, years = floor_divmod(age - TYPICAL_AGE, 10)
    return houses.select(
        "house_id",
        decades.alias("decade_offset"),
        years.alias("years_into_decade"),
        F.abs(age - TYPICAL_AGE).alias("age_gap"),
        (age * age).alias("age_squared"),
        F.log(distance).alias("log_distance"),
        F.when(distance >= 0, F.sqrt(distance)).alias("root_distance"),
        F.rint(TARGET).alias("rounded_price"),
        F.when(age < 5, "new")
        .when(age < 30, "mid")
        .when(age >= 30, "old")
        .alias("age_class"),
        F.coalesce((distance < 500) & (F.col("store_count") >= 5), F.lit(False)).alias(
            "convenient"
        ),
    )


def house_price_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the linear price model on all complete sales and return its coefficients ranked by size."""
    sales = spark.read.schema(SCHEMAS["house_prices"]).parquet(
        f"{escape_glob_path(data_dir)}/house_prices.parquet"
    )
    houses = get_complete_sales(sales.drop("district"))
    return coefficient_table(
        spark, fit_linear(houses, FEATURES, TARGET)
    ).withColumnRenamed("n_rows", "n_houses")


def house_district_fit_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the price model on all complete sales and return its error metrics per district."""
    sales = spark.read.schema(SCHEMAS["house_prices"]).parquet(
        f"{escape_glob_path(data_dir)}/house_prices.parquet"
    )
    houses = checkpoint(get_complete_sales(sales))
    residuals = _with_residuals(houses, fit_linear(houses, FEATURES, TARGET))
    return evaluate.regression_metrics(residuals, ["district"]).withColumnRenamed(
        "n_rows", "n_houses"
    )


def house_split_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price model's error metrics on the training and test sets, to check for overfitting."""
    sales = spark.read.schema(SCHEMAS["house_prices"]).parquet(
        f"{escape_glob_path(data_dir)}/house_prices.parquet"
    )
    _, predictions = _fit_on_train_split(_prepare_houses(sales))
    return evaluate.regression_metrics(predictions, [splits.SPLIT])


def house_residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the test set residuals, to show skew and outliers."""
    sales = spark.read.schema(SCHEMAS["house_prices"]).parquet(
        f"{escape_glob_path(data_dir)}/house_prices.parquet"
    )
    _, predictions = _fit_on_train_split(_prepare_houses(sales))
    test_predictions = predictions.filter(splits.in_split("test"))
    return distribution.column_histograms(
        test_predictions, ["residual"], HISTOGRAM_BINS
    ).drop("measure_name")


def house_price_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Randomly split the complete sales, fit on the training set, and return predictions and residuals for both sets.

    Also writes the table profile, correlations with price, coefficients, error metrics and trend lines.
    """
    sales = spark.read.schema(SCHEMAS["house_prices"]).parquet(
        f"{escape_glob_path(data_dir)}/house_prices.parquet"
    )
    output_dir = output_dir or new_run_dir(spark, "house_price_study")
    return _run_price_analysis(
        sales, sales.distinct(), _prepare_houses(sales), ID_COLUMNS, output_dir
    )


def house_file_price_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str = "",
) -> DataFrame:
    """Run the full pipeline on the landing CSV files, or on the file or directory at ``csv_path``.

    Predictions are keyed by file path and record number. Invalid records are quarantined and duplicates are kept.
    Writes the same reports as ``house_price_study``. A file at ``csv_path`` is read in parallel and may have up to
    two billion records.
    """
    if csv_path:
        lines = sale_lines(spark, csv_path)
    else:
        files = spark.read.schema(SCHEMAS["landing_files"]).parquet(
            f"{escape_glob_path(data_dir)}/landing_files.parquet"
        )
        lines = numbered_lines(ensure_min_partitions(files.filter(is_house_file())))
    output_dir = output_dir or new_run_dir(spark, "house_file_price_study")
    ids = ["file_path", "record_no"]
    valid_records = (
        ingest_sales(lines, output_dir).filter(F.col("is_valid")).drop("is_valid")
    )
    sales = valid_records.drop(*ids)
    return _run_price_analysis(
        sales, sales, drop_incomplete(valid_records, MEASURES), ids, output_dir
    )


def _run_price_analysis(
    raw_sales: DataFrame,
    trend_sales: DataFrame,
    complete_sales: DataFrame,
    ids: Sequence[str],
    output_dir: str,
) -> DataFrame:
    """Profile ``raw_sales``, fit trend lines on ``trend_sales``, and train and score on ``complete_sales``."""
    spark = raw_sales.sparkSession
    correlations = association.correlations(raw_sales, MEASURES, TARGET).filter(
        F.col("measure_b") == TARGET
    )
    trend_lines = association.trend_lines(trend_sales, TREND_PREDICTORS, TARGET)

    def train_and_evaluate() -> DataFrame:
        model, scored = _fit_on_train_split(complete_sales, ids)
        scored.write.parquet(f"{output_dir}/predictions")
        predictions = spark.read.schema(scored.schema).parquet(
            f"{escape_glob_path(output_dir)}/predictions"
        )
        evaluate.regression_metrics(predictions, [splits.SPLIT]).write.parquet(
            f"{output_dir}/errors"
        )
        coefficient_table(spark, model).write.parquet(f"{output_dir}/coefficients")
        return predictions

    write_tasks = [
        lambda: profile.profile_columns(raw_sales).write.parquet(
            f"{output_dir}/columns"
        ),
        lambda: distribution.describe(raw_sales, MEASURES).write.parquet(
            f"{output_dir}/summary"
        ),
        lambda: profile.count_duplicates(raw_sales).write.parquet(
            f"{output_dir}/duplicates"
        ),
        lambda: correlations.write.parquet(f"{output_dir}/price_correlations"),
        lambda: trend_lines.write.parquet(f"{output_dir}/trend_lines"),
    ]
    predictions, *_ = run_in_parallel(spark, [train_and_evaluate, *write_tasks])
    return predictions


def _prepare_houses(sales: DataFrame) -> DataFrame:
    return get_complete_sales(sales.drop("district"))


def _fit_on_train_split(
    houses: DataFrame, ids: Sequence[str] = ID_COLUMNS
) -> tuple[LinearModel | None, DataFrame]:
    houses = splits.random_split(checkpoint(houses), ids, TEST_SHARE, SEED)
    model = fit_linear(houses.filter(splits.in_split("train")), FEATURES, TARGET)
    return model, _with_residuals(houses, model).select(
        *ids, splits.SPLIT, "actual", "predicted", "residual"
    )


def _with_residuals(houses: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add actual, predicted and residual columns. Returns an empty DataFrame if ``model`` is None."""
    if model is None:
        return evaluate.with_residuals(
            houses, F.col(TARGET), F.lit(None).cast("double")
        ).limit(0)
    return evaluate.with_residuals(houses, F.col(TARGET), model.prediction())
