"""Ranking metrics for binary classifiers: ROC curves, ROC AUC and average precision.

Rows are first aggregated by distinct score, which avoids skew from ties. Running totals over the scores are
range-partitioned, so one model can account for most of the prediction log. Input schemas are as in ``evaluate``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbench.functions.numeric import flag
from fieldbench.operators.evaluate import (
    ClassMetrics,
    confusion_aggregates,
    label_counts,
    n_cases,
)
from fieldbench.operators.ordering import RangePartitionedWindow
from fieldbench.operators.relational import join_null_safe
from fieldbench.operators.splits import SPLIT, in_split
from fieldbench.runtime import checkpoint

_COUNT_COLUMNS = ["negatives", "positives"]


def _partition_by_score_desc(
    scored_df: DataFrame, by: Sequence[str]
) -> RangePartitionedWindow:
    return RangePartitionedWindow(
        scored_df.groupBy(*by, "probability").agg(*label_counts()),
        by,
        [F.desc("probability")],
    )


def _label_totals() -> list[Column]:
    return [
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
    ]


def _pair_fraction(pair_count: Column) -> Column:
    return F.try_divide(
        F.sum(pair_count), F.sum("positives").cast("double") * F.sum("negatives")
    )


def _roc_auc() -> Column:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    return _pair_fraction(
        F.col("negatives") * (F.col("running_positives") - F.col("positives") / 2)
    )


def ranking_metrics(
    scored_df: DataFrame, by: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute label totals, exact ROC AUC and non-interpolated average precision per group.

    ``extra_aggs`` are additional aggregates over ``probability`` and its ``label_counts``, computed in the same pass.
    """
    window = _partition_by_score_desc(scored_df, by)
    precision = F.col("running_positives") / (
        F.col("running_positives") + F.col("running_negatives")
    )
    average_precision = F.try_divide(
        F.sum(F.col("positives") * precision), F.sum("positives")
    )
    cumulative_df = window.running_totals(window.rows, _COUNT_COLUMNS)
    return cumulative_df.groupBy(*by).agg(
        *_label_totals(),
        _roc_auc().alias("roc_auc"),
        average_precision.alias("average_precision"),
        *extra_aggs,
    )


def roc_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve of each group with both labels: the origin, then one point per score, descending.

    An intermediate point is dropped if its false and true positive increments equal those of the next point.
    """
    window = _partition_by_score_desc(scored_df, by)
    negatives, positives = map(F.col, _COUNT_COLUMNS)
    fp = F.col("running_negatives")
    tp = F.col("running_positives")
    is_first = fp + tp == negatives + positives
    is_redundant = negatives.eqNullSafe(F.col("next_negatives")) & positives.eqNullSafe(
        F.col("next_positives")
    )
    has_both_labels = (F.col("total_negatives") > 0) & (F.col("total_positives") > 0)
    cumulative_df = window.running_totals(
        window.following(window.rows, _COUNT_COLUMNS), _COUNT_COLUMNS
    )
    corners_df = window.positions(
        checkpoint(cumulative_df.filter(has_both_labels & (is_first | ~is_redundant))),
        "corner_no",
    )

    point = F.struct(
        F.col("corner_no").alias("point_no"),
        F.col("probability").alias("threshold"),
        fp.alias("fp"),
        tp.alias("tp"),
    )
    origin = F.struct(
        F.lit(0).alias("point_no"),
        F.lit(None).alias("threshold"),
        F.lit(0).alias("fp"),
        F.lit(0).alias("tp"),
    )
    points = F.inline(
        F.when(is_first, F.array(origin, point)).otherwise(F.array(point))
    )
    rates = [
        (F.col("fp") / F.col("total_negatives")).alias("fpr"),
        (F.col("tp") / F.col("total_positives")).alias("tpr"),
    ]
    curve_df = corners_df.select(*by, "total_negatives", "total_positives", points)
    return curve_df.select(*by, "point_no", "threshold", "fp", "tp", *rates)


def approximate_auc(
    scored_df: DataFrame, by: Sequence[str], tolerance: float, bins: int = 4096
) -> DataFrame:
    """Compute label totals and ``approx_auc``, which is within ``tolerance`` of the exact ROC AUC, per group.

    Probabilities are counted in fixed-width bins, so only counts are shuffled. The error is bounded by the pairs
    whose order is lost within a bin. Groups whose bound exceeds ``tolerance`` fall back to the exact computation.
    """
    probability = F.col("probability")
    grouped_by_bin = scored_df.groupBy(*by, F.floor(probability * bins).alias("bin"))
    counts_df = grouped_by_bin.agg(
        *label_counts(), (F.min(probability) < F.max(probability)).alias("is_mixed")
    )
    running_positives = F.sum("positives").over(
        Window.partitionBy(*by).orderBy(F.desc("bin"))
    )
    error_bound = _pair_fraction(
        flag(F.col("is_mixed")) * F.col("negatives") * (F.col("positives") / 2)
    )
    auc_aggs = [
        _roc_auc().alias("approx_auc"),
        F.coalesce(error_bound > tolerance, F.lit(False)).alias("too_coarse"),
    ]
    estimates_df = checkpoint(
        counts_df.withColumn("running_positives", running_positives)
        .groupBy(*by)
        .agg(*_label_totals(), *auc_aggs)
    )

    within_tolerance_df = estimates_df.filter(~F.col("too_coarse")).drop("too_coarse")
    fallback_keys_df = estimates_df.filter(F.col("too_coarse")).select(*by)
    if fallback_keys_df.isEmpty():
        return within_tolerance_df
    exact_df = ranking_metrics(
        join_null_safe(scored_df, fallback_keys_df, by, "left_semi"), by
    )
    return within_tolerance_df.unionByName(
        exact_df.withColumnRenamed("roc_auc", "approx_auc").select(
            within_tolerance_df.columns
        )
    )


def compare_to_baseline(
    scored_df: DataFrame, predicts_positive: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute recall, precision and ROC AUC for the 'train' and 'test' splits and a 'baseline', named in ``evaluated``.

    ``predicts_positive`` is a condition on the probability. The baseline predicts 1 for all test rows.
    """
    split_metrics_df = ranking_metrics(
        scored_df.filter(in_split("train") | in_split("test")),
        [*by, SPLIT],
        confusion_aggregates(predicts_positive),
    )
    model = F.struct(F.col(SPLIT).alias("evaluated"), "tn", "fp", "fn", "tp", "roc_auc")
    baseline = F.struct(
        F.lit("baseline").alias("evaluated"),
        F.lit(0).alias("tn"),
        F.col("n_negative").alias("fp"),
        F.lit(0).alias("fn"),
        F.col("n_positive").alias("tp"),
        F.lit(0.5).alias("roc_auc"),
    )
    confusion_df = split_metrics_df.select(
        *by,
        F.inline(
            F.when(in_split("test"), F.array(model, baseline)).otherwise(F.array(model))
        ),
    )
    positive_metrics = ClassMetrics()
    return confusion_df.select(
        *by,
        "evaluated",
        n_cases().alias("n_rows"),
        positive_metrics.recall.alias("recall"),
        positive_metrics.precision.alias("precision"),
        "roc_auc",
    )
