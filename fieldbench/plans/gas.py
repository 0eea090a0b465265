"""Next-day gas price direction prediction: features, models and an event study for each trading hub."""

from __future__ import annotations

import datetime
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbench.functions.numeric import row_mean
from fieldbench.models.features import FeatureSpace, TrainingSet
from fieldbench.models.forest import Forest, ForestSettings, fit_forest
from fieldbench.models.linear import INTERCEPT, LinearModel
from fieldbench.models.logistic import (
    fit_logistic,
    fit_logistic_per_series,
    probability,
)
from fieldbench.models.search import (
    cross_validate,
    draw_settings,
    trial_table,
    walk_forward_folds,
)
from fieldbench.operators import curves, evaluate, splits
from fieldbench.operators.ordering import get_latest_records
from fieldbench.operators.prepare import Scaler, drop_incomplete, nan_to_null
from fieldbench.operators.timeseries import DailySeries, apply_sliced_windows
from fieldbench.plans.landing import ingest_markets
from fieldbench.runtime import (
    checkpoint,
    run_in_parallel,
    new_run_dir,
    create_small_table,
    checkpoint_columnar,
)
from fieldbench.sources.files import escape_glob_path, read_landing_files
from fieldbench.sources.tables import GAS_MEASURES, SCHEMAS

HUB = "hub_id"
DAY = "trade_date"
LABEL = "price_up"
KEY_COLUMNS = [HUB, DAY]
# Exclude calendar columns, price levels and the storage report flag because they would leak the date.
FEATURES = (
    "storage_bcf ret curve_spread storage_change hdd_total cdd_total net_weather ret_1 ret_3 ret_5 ret_10"
).split()
PROBABILITY_COLUMNS = {
    "logistic": "logistic_probability",
    "forest": "forest_probability",
}
FIRST_TEST_DAY = datetime.date(2022, 1, 1)
ROWS_PER_STORAGE_REPORT = 7
N_FOLDS = 5
# Upweight price increases, which are the minority class.
POSITIVE_CLASS_WEIGHT = 2.5
FOREST_SETTINGS = ForestSettings(
    n_trees=800,
    max_depth=10,
    min_leaf=20,
    min_split=50,
    positive_weight=POSITIVE_CLASS_WEIGHT,
    seed=42,
)
N_SEARCH_TRIALS = 25
SEARCH_SPACE = {
    "n_trees": (400, 700, 1000),
    "max_depth": (6, 9, 12, None),
    "min_leaf": (20, 40, 80),
    "min_split": (50, 120, 200),
    "max_features": ("sqrt", "0.4", "0.6"),
}


def get_latest_market_data(raw_market: DataFrame) -> DataFrame:
    """Return the latest record per hub and trade date, dropping calendar columns and replacing NaN with null."""
    measures = nan_to_null(
        raw_market.select(*KEY_COLUMNS, "loaded_at", *GAS_MEASURES), GAS_MEASURES
    )
    return get_latest_records(measures, KEY_COLUMNS, ["loaded_at"])


def build_direction_features(
    market: DataFrame, drop_last: bool = False, slice_rows: int = 0
) -> DataFrame:
    """Compute ``series_features`` per hub from the output of ``get_latest_market_data``.

    If ``slice_rows`` is set, each hub is processed in slices of that many rows.
    """
    mean_hdd, mean_cdd = (
        row_mean([F.col(c) for c in market.columns if c.startswith(prefix)])
        for prefix in ("hdd_", "cdd_")
    )
    daily_df = market.withColumns({"hdd_total": mean_hdd, "cdd_total": mean_cdd})
    if slice_rows:
        feature_fn = partial(series_features, drop_last=drop_last)
        return apply_sliced_windows(
            daily_df,
            [HUB],
            [DAY],
            feature_fn,
            fill=["spot_price"],
            slice_rows=slice_rows,
        )
    return series_features(daily_df, DailySeries([HUB], DAY), drop_last)


def series_features(
    days: DataFrame, series: DailySeries, drop_last: bool = False
) -> DataFrame:
    """Compute ``FEATURES``, the storage report flag and the next-day label, dropping rows with missing features.

    The last day of a series is labelled 0 although its next-day return is unknown; set ``drop_last`` to exclude it.
    """
    storage = F.col("storage_bcf")
    spreads = [
        (F.col("contract_2_price") - F.col("contract_1_price")).alias("curve_spread"),
        (F.col("hdd_total") - F.col("cdd_total")).alias("net_weather"),
    ]
    window_columns = {
        "storage_change": series.diff(storage, ROWS_PER_STORAGE_REPORT),
        "storage_update": series.change_flag(storage),
        LABEL: series.next_direction(F.col("ret")),
        "is_dropped": series.is_last() if drop_last else F.lit(False),
    }
    base_df = days.select(
        *series.columns, "spot_price", storage, "hdd_total", "cdd_total", *spreads
    )
    features = (
        series.with_momentum(base_df, "spot_price")
        .withColumns(window_columns)
        .filter(~F.col("is_dropped"))
    )
    return drop_incomplete(features, FEATURES).select(
        *series.columns, *FEATURES, "storage_update", LABEL
    )


def gas_direction_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_last: bool = False,
    slice_rows: int = 0,
) -> DataFrame:
    """Write and return the model-ready feature table, optionally excluding each hub's last day.

    ``slice_rows`` splits each hub across multiple tasks without affecting the result.
    """
    raw_market = spark.read.schema(SCHEMAS["gas_market"]).parquet(
        f"{escape_glob_path(data_dir)}/gas_market.parquet"
    )
    features = build_direction_features(
        get_latest_market_data(raw_market), drop_last, slice_rows
    )
    output_dir = output_dir or new_run_dir(spark, "gas_direction_features")
    features.write.parquet(f"{output_dir}/features")
    return spark.read.schema(features.schema).parquet(
        f"{escape_glob_path(output_dir)}/features"
    )


def gas_time_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and class balance of each hub's training and test sets."""
    raw_market = spark.read.schema(SCHEMAS["gas_market"]).parquet(
        f"{escape_glob_path(data_dir)}/gas_market.parquet"
    )
    features = build_direction_features(get_latest_market_data(raw_market))
    split_df = splits.time_split(features, DAY, FIRST_TEST_DAY)
    return splits.split_summary(split_df, DAY, LABEL, [HUB])


def gas_expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each hub's training set into expanding-window cross-validation folds, avoiding look-ahead bias."""
    raw_market = spark.read.schema(SCHEMAS["gas_market"]).parquet(
        f"{escape_glob_path(data_dir)}/gas_market.parquet"
    )
    features = build_direction_features(get_latest_market_data(raw_market))
    return splits.expanding_folds(_filter_training_days(features), [HUB], DAY, N_FOLDS)


def gas_standardised_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features of all rows using training set statistics, for use by externally fitted models."""
    raw_market = spark.read.schema(SCHEMAS["gas_market"]).parquet(
        f"{escape_glob_path(data_dir)}/gas_market.parquet"
    )
    features = build_direction_features(get_latest_market_data(raw_market))
    split_df = checkpoint(splits.time_split(features, DAY, FIRST_TEST_DAY))
    scaler = Scaler.standard(split_df.filter(splits.in_split("train")), FEATURES)
    return scaler.apply(split_df).select(*KEY_COLUMNS, splits.SPLIT, *FEATURES, LABEL)


def gas_hub_logistic_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate logistic baseline on each hub's training set and return the coefficients."""
    raw_market = spark.read.schema(SCHEMAS["gas_market"]).parquet(
        f"{escape_glob_path(data_dir)}/gas_market.parquet"
    )
    features = build_direction_features(get_latest_market_data(raw_market))
    return fit_logistic_per_series(
        _filter_training_days(features), HUB, FEATURES, LABEL, POSITIVE_CLASS_WEIGHT
    )


def gas_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the logistic baseline fitted on standardised features pooled across hubs."""
    raw_market = spark.read.schema(SCHEMAS["gas_market"]).parquet(
        f"{escape_glob_path(data_dir)}/gas_market.parquet"
    )
    features = build_direction_features(get_latest_market_data(raw_market))
    model = DirectionExperiment(features).models.fit_logistic()[1]
    rows = []
    if model:
        rows = [
            (*term, model.n_rows)
            for term in {INTERCEPT: model.intercept, **model.coefficients}.items()
        ]
    return create_small_table(
        spark, rows, "term string, coefficient double, n_train bigint"
    )


def gas_logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a price increase for each test row using the pooled logistic baseline."""
    raw_market = spark.read.schema(SCHEMAS["gas_market"]).parquet(
        f"{escape_glob_path(data_dir)}/gas_market.parquet"
    )
    features = build_direction_features(get_latest_market_data(raw_market))
    return DirectionExperiment(features).logistic_scores()


def gas_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a price increase for each test row using the pooled random forest."""
    raw_market = spark.read.schema(SCHEMAS["gas_market"]).parquet(
        f"{escape_glob_path(data_dir)}/gas_market.parquet"
    )
    features = build_direction_features(get_latest_market_data(raw_market))
    return (
        DirectionExperiment(features)
        .forest_scores()
        .select(*KEY_COLUMNS, LABEL, "probability")
    )


def gas_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by random forest feature importance."""
    raw_market = spark.read.schema(SCHEMAS["gas_market"]).parquet(
        f"{escape_glob_path(data_dir)}/gas_market.parquet"
    )
    features = build_direction_features(get_latest_market_data(raw_market))
    return _importance_table(spark, DirectionExperiment(features).models.fit_forest())


def gas_storage_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare direction, volatility and forest accuracy on storage report days versus other test days, per hub."""
    raw_market = spark.read.schema(SCHEMAS["gas_market"]).parquet(
        f"{escape_glob_path(data_dir)}/gas_market.parquet"
    )
    features = build_direction_features(get_latest_market_data(raw_market))
    experiment = DirectionExperiment(features)
    return experiment.storage_events(checkpoint_columnar(experiment.forest_scores()))


def gas_walk_forward_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ledger_dir: str = "",
) -> DataFrame:
    """Rank random forest hyperparameter candidates by walk-forward ROC AUC and write the best one.

    Pass the same ``ledger_dir`` again to resume an interrupted search.
    """
    raw_market = spark.read.schema(SCHEMAS["gas_market"]).parquet(
        f"{escape_glob_path(data_dir)}/gas_market.parquet"
    )
    features = build_direction_features(get_latest_market_data(raw_market))
    train = checkpoint(_filter_training_days(features))
    folds = walk_forward_folds(
        F.col(DAY), splits.get_pooled_fold_starts(train, DAY, N_FOLDS)
    )
    candidates = draw_settings(FOREST_SETTINGS, SEARCH_SPACE, N_SEARCH_TRIALS)
    trials = cross_validate(
        train, FeatureSpace(FEATURES), LABEL, KEY_COLUMNS, candidates, folds, ledger_dir
    )
    ranked = trial_table(spark, trials).select(
        "setting_rank", *SEARCH_SPACE, "mean_auc"
    )
    output_dir = output_dir or new_run_dir(spark, "gas_walk_forward_search")
    ranked.filter(F.col("setting_rank") == 1).write.parquet(
        f"{output_dir}/best_setting"
    )
    return ranked


def gas_direction_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the logistic baseline and random forest, and compare them on the test set at their best thresholds.

    Also writes the split summary, threshold sweeps, per-class reports, ROC curves, importances and event study.
    The thresholds are tuned on the test set itself, so the F1 scores are somewhat optimistic.
    """
    raw_market = spark.read.schema(SCHEMAS["gas_market"]).parquet(
        f"{escape_glob_path(data_dir)}/gas_market.parquet"
    )
    features = build_direction_features(get_latest_market_data(raw_market))
    experiment = DirectionExperiment(features)
    scored, forest = experiment.models.score(experiment.test)
    return experiment.write_reports(
        scored, forest, output_dir or new_run_dir(spark, "gas_direction_study")
    )


def gas_file_direction_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    drop_folder: str = "",
) -> DataFrame:
    """Ingest workbooks and CSV files, and return both models' probability of a price increase for every day.

    Each folder is one series, loaded from a single file, which bounds its size. Writes the same reports as
    ``gas_file_ingest`` and ``gas_direction_study``.
    """
    if drop_folder:
        files = read_landing_files(spark, drop_folder)
    else:
        files = spark.read.schema(SCHEMAS["landing_files"]).parquet(
            f"{escape_glob_path(data_dir)}/landing_files.parquet"
        )
    output_dir = output_dir or new_run_dir(spark, "gas_file_direction_study")
    daily_df = ingest_markets(files, output_dir)
    experiment = DirectionExperiment(
        series_features(daily_df, DailySeries(["folder"], DAY, "row_no")),
        ["folder", "row_no"],
    )
    scored, forest = experiment.models.score(experiment.days)
    experiment.write_reports(scored.filter(splits.in_split("test")), forest, output_dir)
    return scored.select(
        "folder", "row_no", DAY, splits.SPLIT, LABEL, *PROBABILITY_COLUMNS.values()
    )


def gas_next_day_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, c: float = 1.0
) -> DataFrame:
    """Train on all rows with a known outcome and write each hub's probability of a next-day price increase.

    Probabilities are null for hubs whose last day has a missing feature. ``c`` is the logistic model's inverse
    regularisation strength.
    """
    raw_market = spark.read.schema(SCHEMAS["gas_market"]).parquet(
        f"{escape_glob_path(data_dir)}/gas_market.parquet"
    )
    last_dates = checkpoint(raw_market.groupBy(HUB).agg(F.max(DAY).alias("last_date")))
    features = checkpoint_columnar(
        build_direction_features(get_latest_market_data(raw_market)).join(
            last_dates, HUB
        )
    )
    models = DirectionModels(
        features.filter(F.col(DAY) < F.col("last_date")), KEY_COLUMNS, c
    )
    scored, _ = models.score(features.filter(F.col(DAY) == F.col("last_date")))
    forecast = last_dates.join(
        scored.select(HUB, DAY, *PROBABILITY_COLUMNS.values()), HUB, "left"
    )
    forecast = forecast.select(
        HUB,
        "last_date",
        F.col(DAY).isNotNull().alias("has_features"),
        F.lit(sum(models.class_sizes)).cast("bigint").alias("n_train"),
        *PROBABILITY_COLUMNS.values(),
    )
    output_dir = output_dir or new_run_dir(spark, "gas_next_day_forecast")
    forecast.write.parquet(f"{output_dir}/forecast")
    return spark.read.schema(forecast.schema).parquet(
        f"{escape_glob_path(output_dir)}/forecast"
    )


class DirectionModels:
    """Logistic baseline and random forest for a checkpointed training set.

    Neither model is fitted unless both classes are present.
    """

    def __init__(self, train: DataFrame, key: Sequence[str], c: float = 1.0) -> None:
        self._train, self._key, self._c = train, key, c
        (self.class_sizes,) = splits.class_sizes(train, LABEL, [F.lit(True)])
        self.exist = all(self.class_sizes)

    def fit_logistic(self) -> tuple[Scaler, LinearModel | None]:
        """Return the fitted scaler and the logistic model trained on the standardised features."""
        scaler = Scaler.standard(self._train, FEATURES)
        if not self.exist:
            return scaler, None
        return scaler, fit_logistic(
            scaler.apply(self._train), FEATURES, LABEL, POSITIVE_CLASS_WEIGHT, self._c
        )

    def logistic_probability(self) -> Column:
        """Fit the logistic model and return its probability as a column expression over the unscaled features."""
        scaler, model = self.fit_logistic()
        return probability(model, scaler.scaled) if model else _null_double()

    def fit_forest(self) -> Forest | None:
        if not self.exist:
            return None
        return fit_forest(
            TrainingSet.of(self._train, FeatureSpace(FEATURES), LABEL, self._key),
            FOREST_SETTINGS,
        )

    def score(self, days: DataFrame) -> tuple[DataFrame, Forest | None]:
        """Fit both models and return ``days``, checkpointed with ``PROBABILITY_COLUMNS`` added, and the forest."""
        logistic_prob, forest = run_in_parallel(
            days.sparkSession, [self.logistic_probability, self.fit_forest]
        )
        non_key_columns = [name for name in days.columns if name not in self._key]
        scored = (
            forest.predict(days, non_key_columns)
            if forest
            else days.withColumn("probability", _null_double())
        )
        scored = scored.withColumnRenamed("probability", PROBABILITY_COLUMNS["forest"])
        return (
            checkpoint_columnar(
                scored.withColumn(PROBABILITY_COLUMNS["logistic"], logistic_prob)
            ),
            forest,
        )


class DirectionExperiment:
    """Model training and evaluation on a chronological train/test split of ``series_features`` output.

    ``key`` must be unique per row, and its first column identifies the series.
    """

    def __init__(self, features: DataFrame, key: Sequence[str] = KEY_COLUMNS) -> None:
        self.days = checkpoint_columnar(
            splits.time_split(features, DAY, FIRST_TEST_DAY)
        )
        self._key = key
        self.test = self.days.filter(splits.in_split("test"))
        self.models = DirectionModels(self.days.filter(splits.in_split("train")), key)

    def logistic_scores(self) -> DataFrame:
        """Return the test rows with the logistic model's ``probability``, or no rows if it cannot be fitted."""
        scored = self.test.select(
            *self._key, LABEL, self.models.logistic_probability().alias("probability")
        )
        return scored.filter(F.lit(self.models.exist))

    def forest_scores(self) -> DataFrame:
        """Return the test rows with the forest's ``probability``, or no rows if it cannot be fitted.

        Includes the columns required by ``storage_events``.
        """
        forest = self.models.fit_forest()
        if forest is None:
            return self.test.withColumn("probability", _null_double()).limit(0)
        return forest.predict(self.test, keep=[LABEL, "ret", "storage_update"])

    def storage_events(self, forest_scores: DataFrame) -> DataFrame:
        """Run the event study per series. Predictions and accuracies are null if no threshold can be tuned."""
        test_df = self.test
        prediction = F.lit(None).cast("int")
        if self._can_tune():
            sweep = evaluate.threshold_sweep(
                _with_model_name("forest", forest_scores), ["model"]
            )
            (best,) = evaluate.select_best_threshold(sweep, ["model"]).collect()
            test_df = forest_scores
            prediction = (F.col("probability") >= best.threshold_pct / 100).cast("int")
        is_event = F.col("storage_update") == 1
        return evaluate.event_study(
            test_df, is_event, F.col("ret"), F.col(LABEL), prediction, self._key[:1]
        )

    def write_reports(
        self, test_scores: DataFrame, forest: Forest | None, output_dir: str
    ) -> DataFrame:
        """Write all reports for the test rows scored by ``DirectionModels.score`` and return the model comparison."""
        spark = test_scores.sparkSession
        valid_scores = test_scores.filter(F.lit(self.models.exist))
        by_model = {
            model: valid_scores.withColumn("probability", F.col(name))
            for model, name in PROBABILITY_COLUMNS.items()
        }
        scored = _with_model_name("logistic", by_model["logistic"]).unionByName(
            _with_model_name("forest", by_model["forest"])
        )
        sweep = checkpoint(evaluate.threshold_sweep(scored, ["model"]))
        best = evaluate.select_best_threshold(sweep, ["model"])
        write_tasks = [
            lambda: self._comparison(scored, best).write.parquet(
                f"{output_dir}/comparison"
            ),
            lambda: splits.split_summary(self.days, DAY, LABEL).write.parquet(
                f"{output_dir}/split_summary"
            ),
            lambda: evaluate.binary_metrics(sweep).write.parquet(
                f"{output_dir}/threshold_sweep"
            ),
            lambda: evaluate.classification_report(best, ["model"]).write.parquet(
                f"{output_dir}/class_report"
            ),
            lambda: curves.roc_curve(scored, ["model"]).write.parquet(
                f"{output_dir}/roc_curves"
            ),
            lambda: _importance_table(spark, forest).write.parquet(
                f"{output_dir}/feature_importance"
            ),
            lambda: self.storage_events(by_model["forest"]).write.parquet(
                f"{output_dir}/storage_events"
            ),
        ]
        run_in_parallel(spark, write_tasks)
        return spark.read.parquet(f"{escape_glob_path(output_dir)}/comparison")

    def _comparison(self, scored: DataFrame, best_counts: DataFrame) -> DataFrame:
        """Return one row per model with its confusion matrix and metrics at the best threshold, plus ranking metrics."""
        metrics = evaluate.binary_metrics(best_counts).join(
            curves.ranking_metrics(scored, ["model"]), "model"
        )
        return metrics.filter(F.lit(self._can_tune())).select(
            "model",
            F.lit(sum(self.models.class_sizes)).cast("bigint").alias("n_train"),
            F.lit(sum(self._test_sizes)).cast("bigint").alias("n_test"),
            (F.col("threshold_pct") / 100).alias("threshold"),
            *evaluate.CONFUSION_CELLS,
            *("accuracy", "f1_up", "roc_auc", "average_precision"),
        )

    @cached_property
    def _test_sizes(self) -> tuple[int, int]:
        return splits.class_sizes(self.test, LABEL, [F.lit(True)])[0]

    def _can_tune(self) -> bool:
        return self.models.exist and all(self._test_sizes)


def _null_double() -> Column:
    return F.lit(None).cast("double")


def _filter_training_days(features: DataFrame) -> DataFrame:
    return features.filter(F.col(DAY) < FIRST_TEST_DAY)


def _with_model_name(name: str, scores: DataFrame) -> DataFrame:
    return scores.select(
        F.lit(name).alias("model"), F.col(LABEL).alias("label"), "probability"
    )


def _importance_table(spark: SparkSession, forest: Forest | None) -> DataFrame:
    importances = forest.importances() if forest else {}
    ranked = sorted(importances.items(), key=lambda item: (-item[1], item[0]))
    rows = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_small_table(
        spark, rows, "feature string, importance double, importance_rank int"
    )
