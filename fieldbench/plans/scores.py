"""Evaluation metrics for deployed classifiers, computed from the prediction log per model and split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbench.operators import curves, evaluate
from fieldbench.operators.relational import align_sources
from fieldbench.operators.splits import SPLIT, in_split
from fieldbench.sources.files import escape_glob_path
from fieldbench.sources.tables import SCHEMAS

MODEL = "model_name"
SPLIT_GROUP_KEYS = [MODEL, SPLIT]
DAILY_GROUP_KEYS = [MODEL, "score_date"]
DECISION_THRESHOLD = 0.5
AUC_TOLERANCE = 0.005


def get_valid_predictions(
    prediction_log: DataFrame, group_keys: list[str]
) -> DataFrame:
    """Return the predictions with a valid label and probability, deduplicated within each group."""
    valid_df = prediction_log.filter(
        F.col("true_label").isin(0, 1) & _has_valid_probability()
    )
    predictions = valid_df.withColumns(
        {"label": F.col("true_label"), "score_date": F.col("scored_at").cast("date")}
    )
    return predictions.select("case_id", *group_keys, "label", "probability").distinct()


def predicts_positive(probability_col: str = "probability") -> Column:
    return F.col(probability_col) >= DECISION_THRESHOLD


def score_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices, both as counts and normalized by true class."""
    prediction_log = spark.read.schema(SCHEMAS["model_scores"]).parquet(
        f"{escape_glob_path(data_dir)}/model_scores.parquet"
    )
    predictions = get_valid_predictions(prediction_log, SPLIT_GROUP_KEYS)
    counts = evaluate.confusion_counts(
        predictions, predicts_positive(), SPLIT_GROUP_KEYS
    )
    return evaluate.confusion_matrix(counts, SPLIT_GROUP_KEYS)


def score_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per class, plus accuracy and macro and weighted averages."""
    prediction_log = spark.read.schema(SCHEMAS["model_scores"]).parquet(
        f"{escape_glob_path(data_dir)}/model_scores.parquet"
    )
    predictions = get_valid_predictions(prediction_log, SPLIT_GROUP_KEYS)
    counts = evaluate.confusion_counts(
        predictions, predicts_positive(), SPLIT_GROUP_KEYS
    )
    return evaluate.classification_report(counts, SPLIT_GROUP_KEYS)


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and accuracy at each decision threshold from 30% to 70%."""
    prediction_log = spark.read.schema(SCHEMAS["model_scores"]).parquet(
        f"{escape_glob_path(data_dir)}/model_scores.parquet"
    )
    predictions = get_valid_predictions(prediction_log, SPLIT_GROUP_KEYS)
    sweep = evaluate.threshold_sweep(predictions, SPLIT_GROUP_KEYS)
    return evaluate.binary_metrics(sweep).drop(*evaluate.CONFUSION_CELLS)


def score_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes F1 on each split and report the model's test metrics at that threshold."""
    prediction_log = spark.read.schema(SCHEMAS["model_scores"]).parquet(
        f"{escape_glob_path(data_dir)}/model_scores.parquet"
    )
    predictions = get_valid_predictions(prediction_log, SPLIT_GROUP_KEYS)
    sweep = evaluate.binary_metrics(
        evaluate.threshold_sweep(predictions, SPLIT_GROUP_KEYS)
    )
    threshold_window = Window.partitionBy(MODEL, "threshold_pct")
    metric_exprs = {
        "n_test": evaluate.n_cases(),
        "test_f1": F.col("f1_up"),
        "test_accuracy": F.col("accuracy"),
    }
    test_metrics = {
        name: F.max(F.when(in_split("test"), expr)).over(threshold_window)
        for name, expr in metric_exprs.items()
    }
    best_thresholds = evaluate.select_best_threshold(
        sweep.withColumns(test_metrics), SPLIT_GROUP_KEYS
    ).fillna(0, "n_test")
    tuned_df = best_thresholds.withColumnsRenamed(
        {SPLIT: "tuned_on", "f1_up": "tuning_f1"}
    )
    return tuned_df.select(
        MODEL, "tuned_on", "threshold_pct", "tuning_f1", *test_metrics
    )


def score_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC curves, dropping redundant points."""
    prediction_log = spark.read.schema(SCHEMAS["model_scores"]).parquet(
        f"{escape_glob_path(data_dir)}/model_scores.parquet"
    )
    predictions = get_valid_predictions(prediction_log, SPLIT_GROUP_KEYS)
    return curves.roc_curve(predictions, SPLIT_GROUP_KEYS)


def score_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and average precision."""
    prediction_log = spark.read.schema(SCHEMAS["model_scores"]).parquet(
        f"{escape_glob_path(data_dir)}/model_scores.parquet"
    )
    predictions = get_valid_predictions(prediction_log, SPLIT_GROUP_KEYS)
    return curves.ranking_metrics(predictions, SPLIT_GROUP_KEYS)


def score_approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's daily ROC AUC to within ``AUC_TOLERANCE``, without sorting the scores."""
    prediction_log = spark.read.schema(SCHEMAS["model_scores"]).parquet(
        f"{escape_glob_path(data_dir)}/model_scores.parquet"
    )
    predictions = get_valid_predictions(prediction_log, DAILY_GROUP_KEYS)
    return curves.approximate_auc(predictions, DAILY_GROUP_KEYS, AUC_TOLERANCE)


def score_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's train and test recall, precision and ROC AUC with a baseline that always predicts 1.

    Models without test predictions are excluded.
    """
    prediction_log = spark.read.schema(SCHEMAS["model_scores"]).parquet(
        f"{escape_glob_path(data_dir)}/model_scores.parquet"
    )
    predictions = get_valid_predictions(prediction_log, SPLIT_GROUP_KEYS)
    evaluations = curves.compare_to_baseline(predictions, predicts_positive(), [MODEL])
    metric_cols = ["recall", "precision", F.col("roc_auc").alias("roc")]
    metrics = evaluations.unpivot([MODEL, "evaluated"], metric_cols, "metric", "value")
    aligned_df = align_sources(
        metrics, [MODEL, "metric"], "evaluated", ["baseline", "test", "train"], "value"
    )
    return aligned_df.filter(F.col("has_test")).select(
        MODEL, "metric", "baseline_value", "test_value", "train_value"
    )


def score_model_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the forest and logistic model scores by ``case_id`` and flag cases where their predictions disagree."""
    prediction_log = spark.read.schema(SCHEMAS["model_scores"]).parquet(
        f"{escape_glob_path(data_dir)}/model_scores.parquet"
    )
    probability_or_null = F.when(_has_valid_probability(), F.col("probability"))
    scores = prediction_log.withColumn("probability", probability_or_null)
    scored_by = (
        F.when(~F.col("has_forest"), "logistic")
        .when(~F.col("has_logistic"), "forest")
        .otherwise("both")
    )
    return align_sources(
        scores, ["case_id"], MODEL, ["forest", "logistic"], "probability"
    ).select(
        "case_id",
        scored_by.alias("scored_by"),
        "forest_probability",
        "logistic_probability",
        (F.col("forest_probability") - F.col("logistic_probability")).alias(
            "probability_gap"
        ),
        (
            predicts_positive("forest_probability")
            != predicts_positive("logistic_probability")
        ).alias("disagree"),
    )


def _has_valid_probability() -> Column:
    return F.col("probability").between(0, 1)
