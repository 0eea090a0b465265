"""Classification metrics at a decision threshold, and regression metrics.

A scored DataFrame has a 0/1 ``label`` and the ``probability`` of class 1. A confusion counts DataFrame has
``tn``, ``fp``, ``fn`` and ``tp``. ``by`` lists the grouping columns, such as model and split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions.numeric import (
    sum_columns,
    flag,
    population_variance,
    ratio_or_zero,
)

# (true class, predicted class) for each cell of the confusion matrix.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
THRESHOLD_PCTS = range(30, 71)


def label_counts() -> list[Column]:
    """Return aggregate expressions counting the ``negatives`` and ``positives`` in a scored DataFrame."""
    return [
        F.count_if(F.col("label") == 0).alias("negatives"),
        F.count_if(F.col("label") == 1).alias("positives"),
    ]


def confusion_aggregates(predicts_positive: Column) -> list[Column]:
    """Return aggregate expressions for the confusion counts over rows pre-aggregated with ``label_counts``.

    All samples counted in one row must share the same prediction.
    """
    counts_by_label = {0: F.col("negatives"), 1: F.col("positives")}
    return [
        F.sum(
            F.when(
                flag(predicts_positive) == predicted, counts_by_label[label]
            ).otherwise(0)
        ).alias(name)
        for name, (label, predicted) in CONFUSION_CELLS.items()
    ]


def confusion_counts(
    scored_df: DataFrame, predicts_positive: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion counts per group for a decision rule."""
    count_exprs = [
        F.count_if(
            (F.col("label") == label) & (flag(predicts_positive) == predicted)
        ).alias(name)
        for name, (label, predicted) in CONFUSION_CELLS.items()
    ]
    return scored_df.groupBy(*by).agg(*count_exprs)


def n_cases() -> Column:
    return sum_columns(map(F.col, CONFUSION_CELLS))


def accuracy() -> Column:
    return F.try_divide(F.col("tn") + F.col("tp"), n_cases())


class ClassMetrics:
    """Metric expressions over confusion counts, treating one class as positive. A zero denominator gives 0."""

    def __init__(self, positive_class: int = 1) -> None:
        tp, fp, fn = map(
            F.col, ("tp", "fp", "fn") if positive_class else ("tn", "fn", "fp")
        )
        self.support = tp + fn
        self.precision = ratio_or_zero(tp, tp + fp)
        self.recall = ratio_or_zero(tp, self.support)
        self.f1 = ratio_or_zero(2 * tp, 2 * tp + fp + fn)


def binary_metrics(counts_df: DataFrame) -> DataFrame:
    """Add class 1 precision, recall and F1, plus overall accuracy, to the confusion counts."""
    metrics = ClassMetrics()
    return counts_df.select(
        "*",
        metrics.precision.alias("precision_up"),
        metrics.recall.alias("recall_up"),
        metrics.f1.alias("f1_up"),
        accuracy().alias("accuracy"),
    )


def confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the confusion counts into four rows per group, each with its count and share of the true class."""
    cells = [
        F.struct(
            F.lit(label).alias("true_label"),
            F.lit(predicted).alias("predicted_label"),
            F.col(name).alias("n_cases"),
            F.try_divide(name, ClassMetrics(label).support).alias("class_share"),
        )
        for name, (label, predicted) in CONFUSION_CELLS.items()
    ]
    return counts_df.select(*by, F.inline(F.array(*cells)))


def classification_report(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return five rows per group: each class, accuracy (in the F1 column), and the macro and weighted averages."""
    neg, pos = ClassMetrics(0), ClassMetrics(1)
    pairs = [(neg.precision, pos.precision), (neg.recall, pos.recall), (neg.f1, pos.f1)]
    null_metric = F.lit(None).cast("double")
    report = {
        "class_0": [a for a, _ in pairs] + [neg.support],
        "class_1": [b for _, b in pairs] + [pos.support],
        "accuracy": [null_metric, null_metric, accuracy(), n_cases()],
        "macro": [(a + b) / 2 for a, b in pairs] + [n_cases()],
        "weighted": [
            F.try_divide(a * neg.support + b * pos.support, n_cases()) for a, b in pairs
        ]
        + [n_cases()],
    }
    rows = [
        F.struct(
            F.lit(name).alias("report_row"),
            precision.alias("precision_value"),
            recall.alias("recall_value"),
            f1.alias("f1_value"),
            support.alias("support"),
        )
        for name, (precision, recall, f1, support) in report.items()
    ]
    return counts_df.select(*by, F.inline(F.array(*rows)))


def threshold_sweep(
    scored_df: DataFrame, by: Sequence[str] = (), pcts: Sequence[int] = THRESHOLD_PCTS
) -> DataFrame:
    """Compute the confusion counts at each ``threshold_pct``, predicting 1 at or above that probability in percent.

    Rows are first aggregated into whole-percent buckets, so only the bucket counts are replicated per threshold.
    """
    probability = F.col("probability")
    rounded_pct = F.rint(probability * 100)
    floor_pct = rounded_pct - flag(probability < rounded_pct / 100)
    buckets_df = scored_df.groupBy(*by, floor_pct.alias("reached")).agg(*label_counts())
    exploded_df = buckets_df.withColumn("threshold_pct", F.explode(F.lit(list(pcts))))
    return exploded_df.groupBy(*by, "threshold_pct").agg(
        *confusion_aggregates(F.col("reached") >= F.col("threshold_pct"))
    )


def select_best_threshold(sweep_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the sweep row with the highest F1 in each group, breaking ties by lowest threshold."""
    row = F.struct(*[name for name in sweep_df.columns if name not in by])
    best_row = F.max_by(row, F.struct(ClassMetrics().f1, -F.col("threshold_pct")))
    return sweep_df.groupBy(*by).agg(best_row.alias("best")).select(*by, "best.*")


def event_study(
    df: DataFrame,
    is_event: Column,
    change: Column,
    label: Column,
    prediction: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compare event days with other days by direction, absolute change and accuracy of a 0/1 ``prediction``.

    The prediction is evaluated against the same day's direction on event days and against ``label`` otherwise.
    For a group without events, everything except the counts is null.
    """
    is_up = flag(change > 0)
    has_events = F.bool_or(is_event)

    def avg_event(value: Column) -> Column:
        return F.avg(F.when(is_event, value))

    def avg_other(value: Column) -> Column:
        return F.when(has_events, F.avg(F.when(~is_event, value)))

    abs_change_event = avg_event(F.abs(change))
    abs_change_other = avg_other(F.abs(change))
    accuracy_event = avg_event((prediction == is_up).cast("int"))
    accuracy_other = avg_other((prediction == label).cast("int"))
    return df.groupBy(*by).agg(
        F.count_if(is_event).alias("n_event"),
        F.count_if(~is_event).alias("n_other"),
        avg_event(is_up).alias("up_share"),
        (1 - avg_event(is_up)).alias("down_share"),
        abs_change_event.alias("abs_ret_event"),
        abs_change_other.alias("abs_ret_other"),
        F.try_divide(abs_change_event, abs_change_other).alias("volatility_ratio"),
        accuracy_event.alias("accuracy_event"),
        accuracy_other.alias("accuracy_other"),
        (accuracy_event - accuracy_other).alias("accuracy_gap"),
    )


def with_residuals(df: DataFrame, actual: Column, predicted: Column) -> DataFrame:
    return df.withColumns(
        {"actual": actual, "predicted": predicted, "residual": actual - predicted}
    )


def regression_metrics(residuals_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute MSE, RMSE and R squared (against the group's own mean) per group of ``with_residuals`` output."""
    mse = F.avg(F.col("residual") * F.col("residual"))
    r2 = 1 - F.try_divide(mse, population_variance(F.col("actual")))
    return residuals_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        r2.alias("r2"),
    )
