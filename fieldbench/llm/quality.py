"""Quality filters with cutoffs calibrated on labelled documents to bound the false rejection rate.

``add_quality_metrics`` adds exact counts to the documents, ``calibrate_cutoffs`` selects each stratum's cutoffs from
those counts and the labels, and ``apply_cutoffs`` evaluates every document against them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbench.functions.columns import column
from fieldbench.functions.draws import RandomColumnGenerator
from fieldbench.llm.batches import (
    from_byte_buffer,
    map_texts,
    segment_sums,
    struct_array,
)
from fieldbench.llm.tables import checkpoint_and_release, with_struct_fields
from fieldbench.llm.words import WordBatch, window_ranks
from fieldbench.operators.skew import join_as_struct, join_skewed_groups

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
METRIC_COLUMNS = "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capital_words n_letterless_words".split()

MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
# Each rule puts an upper bound on a ratio: (numerator column, denominator column, minimum standard deviation).
RULES = {
    "symbols": ("n_symbols", "word_chars", 0.002),
    "duplicate_lines": ("n_dup_lines", "n_lines", 0.02),
    "repeated_words": ("n_repeat_words", "n_words", 0.02),
    "capitals": ("n_capital_words", "n_words", 0.02),
    "letterless_words": ("n_letterless_words", "n_words", 0.02),
    "long_words": ("word_chars", "n_words", 0.2),
    "short_words": ("n_words", "word_chars", 0.01),
}
# Candidate thresholds in standard deviations above the mean, ordered from lenient to strict.
THRESHOLD_LEVELS = np.geomspace(64, 1, 49)
# Fraction of labelled documents used to estimate the means and standard deviations. The rest form the holdout set.
DESIGN_FRACTION = 0.25

_SELECTED_LEVEL_SCHEMA = pa.schema(
    {
        "stratum": pa.string(),
        "level": pa.float64(),
        "n_good": pa.int64(),
        "n_good_rejected": pa.int64(),
        "false_rejection_bound": pa.float64(),
    }
)


def add_quality_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add exact quality metrics computed over each full text, tokenised on ASCII whitespace.

    - ``n_words``, ``word_chars``, ``n_symbols``: words, their code points, and code points that are in ``SYMBOLS``;
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a ``REPEAT_WINDOW``-word window that occurs more than once in the text;
    - ``n_capital_words``, ``n_letterless_words``: all-uppercase words, and words with no letters.

    All metrics are zero for a null or empty text. Input rows and columns are preserved, but existing columns with
    these names are overwritten. No shuffle is needed, and ``docs`` may be empty or a streaming DataFrame.
    """
    return with_struct_fields(
        docs,
        map_texts(
            _compute_metrics,
            ", ".join(f"{name} bigint" for name in METRIC_COLUMNS),
            column(text_col),
        ),
    )


def _compute_metrics(texts: pa.Array) -> pa.StructArray:
    words = WordBatch(texts)
    codes, vocabulary = words.coded()

    def sum_per_text(vocab_values: pa.Array) -> np.ndarray:
        return segment_sums(
            vocab_values.to_numpy(zero_copy_only=False).take(codes), words.offsets
        )

    symbol_positions = np.flatnonzero(
        np.logical_or.reduce([words.data == symbol for symbol in SYMBOLS])
    )
    n_lines, n_distinct_lines = _count_lines(words)
    return struct_array(
        n_words=words.counts,
        word_chars=sum_per_text(pc.utf8_length(vocabulary)),
        n_symbols=np.diff(np.searchsorted(symbol_positions, words.text_offsets)),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(words, codes),
        n_lines=n_lines,
        n_capital_words=sum_per_text(pc.utf8_is_upper(vocabulary)),
        n_letterless_words=words.counts
        - sum_per_text(pc.match_substring_regex(vocabulary, r"\pL")),
    )


def _count_lines(words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    line_offsets = np.concatenate([[0], np.flatnonzero(words.data == ord("\n")) + 1])
    non_blank = np.flatnonzero(np.diff(np.searchsorted(words.starts, line_offsets)))
    line_codes = (
        from_byte_buffer(words.data, line_offsets)
        .dictionary_encode()
        .indices.to_numpy()[non_blank]
    )
    text_idx = np.searchsorted(words.text_offsets, line_offsets[non_blank], "right") - 1
    distinct_line_text_idx = np.unique(
        text_idx * len(line_offsets) + line_codes
    ) // len(line_offsets)
    return np.bincount(text_idx, minlength=len(words.counts)), np.bincount(
        distinct_line_text_idx, minlength=len(words.counts)
    )


def _count_repeated_words(words: WordBatch, codes: np.ndarray) -> np.ndarray:
    window_starts, text_idx = words.windows(REPEAT_WINDOW)
    ranks = window_ranks(codes, REPEAT_WINDOW)[window_starts]
    batch_duplicates = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    keys = (text_idx * len(codes) + ranks)[batch_duplicates]
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated_starts = window_starts[batch_duplicates[counts[inverse] > 1]]
    is_covered = np.zeros(len(codes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeated_starts + shift] = True
    return segment_sums(is_covered, words.offsets)


def fails_base_rules() -> Column:
    """Return a predicate for the fixed rules that need no calibration: too few words or too much repetition."""
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    strata: Sequence[str],
    id_col: str = "doc_id",
    label_col: str = "quality",
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Calibrate per-stratum cutoffs for all ``RULES`` from documents labelled 1 (good) or 0 (bad).

    If the labelled documents are a random sample, then with probability ``1 - error_probability``, simultaneously
    across all strata, the combined rules reject at most ``max_false_rejection`` of the good documents that pass the
    base rules. The design split defines a sequence of increasingly strict cutoffs. These are validated on the holdout
    set with exact binomial tests, using fixed-sequence testing within a stratum and Bonferroni correction across strata.

    Returns one row per ``stratum`` with its document count (``size``), the ``cutoffs`` in ``RULES`` order, their
    ``level``, the holdout counts ``n_good`` and ``n_good_rejected``, and the resulting ``false_rejection_bound``.
    Cutoffs are null if a stratum has too few labels for a guarantee. Null is a valid stratum value. Documents are
    deduplicated by id and count as good if any of their labels is good. Null ids, other label values and extra
    columns are ignored, and either input may be empty.
    """
    documents = metrics_df.select(
        column(id_col).alias("id"),
        _stratum_key(strata).alias("stratum"),
        _rule_ratios().alias("ratios"),
        fails_base_rules().alias("failed"),
    )
    labels_by_id = labels.filter(column(label_col).cast("int").isin(0, 1)).groupBy(
        column(id_col).alias("id")
    )
    labels_by_id = checkpoint_and_release(
        labels_by_id.agg(F.max(column(label_col).cast("boolean")).alias("good"))
    )
    joined = join_as_struct(
        documents.filter(~F.col("failed")),
        F.col("id"),
        labels_by_id,
        "verdict",
        "inner",
    )
    deduplicated = joined.groupBy("id", "verdict.good").agg(
        F.min(F.struct("stratum", "ratios")).alias("one")
    )
    labelled = checkpoint_and_release(deduplicated.select("id", "good", "one.*"))
    is_design = (
        RandomColumnGenerator(["id"], seed).uniform("quality design") < DESIGN_FRACTION
    )

    stratum_stats = checkpoint_and_release(_compute_stratum_stats(labelled, is_design))
    holdout = join_skewed_groups(
        labelled.filter(~is_design), stratum_stats, "stratum", ["id"]
    )
    passed_levels = F.filter(
        F.lit(THRESHOLD_LEVELS.tolist()),
        lambda level: F.size(_failed_rules(_cutoffs_at_level(level))) == 0,
    )
    pass_counts = holdout.groupBy(
        "stratum", "good", F.size(passed_levels).alias("n_passed")
    ).count()
    stratum_error_probability = error_probability / max(stratum_stats.count(), 1)

    def select_stratum_level(stratum_counts: pa.Table) -> pa.Table:
        return _choose(stratum_counts, max_false_rejection, stratum_error_probability)

    selected_levels = pass_counts.groupBy("stratum").applyInArrow(
        select_stratum_level,
        "stratum string, level double, n_good bigint, n_good_rejected bigint, false_rejection_bound double",
    )
    cutoffs = F.when(F.col("level").isNotNull(), _cutoffs_at_level(F.col("level")))
    stratum_cutoffs = selected_levels.join(stratum_stats, "stratum").select(
        *selected_levels.columns, cutoffs.alias("cutoffs")
    )
    return checkpoint_and_release(
        documents.groupBy("stratum")
        .agg(F.count("*").alias("size"))
        .join(stratum_cutoffs, "stratum", "left")
    )


def apply_cutoffs(
    metrics_df: DataFrame,
    cutoffs: DataFrame,
    strata: Sequence[str],
    id_col: str = "doc_id",
) -> DataFrame:
    """Add ``base_failed``, ``broken_rules`` (names of the failed rules) and ``kept`` (true if no rule fails).

    A ratio equal to its cutoff passes. Strata without cutoffs are checked against the base rules only, which null and
    empty texts always fail. Input rows and columns are preserved, but existing columns with these three names are
    overwritten. Duplicate rows get the same result, and empty input gives empty output.
    """
    rows = metrics_df.select(
        column(id_col).alias("id"),
        _stratum_key(strata).alias("stratum"),
        _rule_ratios().alias("ratios"),
        F.struct("*").alias("row"),
    )
    with_cutoffs = join_skewed_groups(
        rows, cutoffs.select("stratum", "size", "cutoffs"), "stratum", ["id"], "left"
    )
    evaluated_row = F.col("row").withField(
        "broken_rules", _failed_rules(F.col("cutoffs"))
    )
    flag_columns = {
        "base_failed": fails_base_rules(),
        "kept": ~fails_base_rules() & (F.size("broken_rules") == 0),
    }
    return (
        with_cutoffs.select(evaluated_row.alias("row"))
        .select("row.*")
        .withColumns(flag_columns)
    )


def _stratum_key(strata: Sequence[str]) -> Column:
    return F.to_json(F.struct(*map(column, strata)))


def _rule_ratios() -> Column:
    return F.array(
        *[
            F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
            for numerator, denominator, _ in RULES.values()
        ]
    )


def _compute_stratum_stats(labelled: DataFrame, is_design: Column) -> DataFrame:
    """Compute per-stratum means and stddevs over good design documents, rounded to mask summation-order differences."""
    ratios = [
        F.when(is_design & F.col("good"), F.col("ratios")[i]) for i in range(len(RULES))
    ]
    means = [F.round(F.avg(ratio), 6) for ratio in ratios]
    stddevs = [
        F.greatest(F.round(F.stddev_pop(r), 6), F.lit(rule[2]))
        for r, rule in zip(ratios, RULES.values())
    ]
    stats = labelled.groupBy("stratum").agg(
        F.count("*").alias("size"),
        F.array(*means).alias("means"),
        F.array(*stddevs).alias("spreads"),
    )
    return stats.filter(F.col("means")[0].isNotNull())


def _cutoffs_at_level(level: Column) -> Column:
    return F.zip_with("means", "spreads", lambda mean, stddev: mean + level * stddev)


def _failed_rules(cutoffs: Column) -> Column:
    return F.filter(F.lit(list(RULES)), lambda _, i: F.col("ratios")[i] > cutoffs[i])


def _choose(
    pass_counts: pa.Table, max_rate: float, error_probability: float
) -> pa.Table:
    """Select one stratum's threshold level from its holdout counts, grouped by label and number of levels passed."""
    is_good = pass_counts["good"].to_numpy()
    counts = pass_counts["count"].to_numpy()
    is_rejected = (
        np.arange(len(THRESHOLD_LEVELS))[:, None] >= pass_counts["n_passed"].to_numpy()
    )
    good_rejected = is_rejected @ (counts * is_good)
    n_good = int(counts @ is_good)
    level_idx = choose_level(
        good_rejected,
        ~is_rejected @ (counts * ~is_good),
        n_good,
        max_rate,
        error_probability,
    )
    row = {"stratum": pass_counts["stratum"][0].as_py(), "n_good": n_good}
    if level_idx is not None:
        n_rejected = int(good_rejected[level_idx])
        bound = clopper_pearson_upper_bound(n_rejected, n_good, error_probability)
        row |= {
            "level": THRESHOLD_LEVELS[level_idx],
            "n_good_rejected": n_rejected,
            "false_rejection_bound": bound,
        }
    return pa.Table.from_pylist([row], _SELECTED_LEVEL_SCHEMA)


def binomial_cdf(failures: int, trials: int, rate: float) -> float:
    """Return the probability of at most ``failures`` in ``trials``. ``rate`` must be strictly between 0 and 1."""
    if failures >= trials:
        return 1.0
    if failures > trials * rate:
        return 1 - _sum_lower_tail(trials - failures - 1, trials, 1 - rate)
    return _sum_lower_tail(failures, trials, rate)


def clopper_pearson_upper_bound(
    failures: int, trials: int, error_probability: float
) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the failure rate at confidence ``1 - error_probability``."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if binomial_cdf(failures, trials, middle) > error_probability
            else (low, middle)
        )
    return high


def choose_level(
    good_rejected: np.ndarray,
    bad_kept: np.ndarray,
    n_good: int,
    max_rate: float,
    error_probability: float,
) -> int | None:
    """Return the index of the best safe level, or None if none is safe. Levels are ordered from lenient to strict.

    The null hypothesis that a level's false rejection rate exceeds ``max_rate`` is tested in order, stopping at the
    first non-significant result. Fixed-sequence testing keeps the family-wise error rate within
    ``error_probability`` (Angelopoulos et al., 2021), so any level before that point is safe. The safe level with the
    fewest misclassifications is selected, taking the middle one if several tie.
    """
    not_significant = (
        binomial_cdf(int(count), n_good, max_rate) > error_probability
        for count in good_rejected
    )
    n_safe = next(
        (level for level, is_unsafe in enumerate(not_significant) if is_unsafe),
        len(good_rejected),
    )
    if not n_safe:
        return None
    error_counts = (good_rejected + bad_kept)[:n_safe]
    best_levels = np.flatnonzero(error_counts == error_counts.min())
    return int(best_levels[len(best_levels) // 2])


def _sum_lower_tail(failures: int, trials: int, rate: float) -> float:
    """Sum the binomial PMF downward from ``failures`` (at most the mean), omitting terms below double precision."""
    log_binomial_coeff = (
        math.lgamma(trials + 1)
        - math.lgamma(failures + 1)
        - math.lgamma(trials - failures + 1)
    )
    last_term = math.exp(
        log_binomial_coeff
        + failures * math.log(rate)
        + (trials - failures) * math.log1p(-rate)
    )
    counts = np.arange(failures, max(0, failures - 10 * math.isqrt(trials) - 100), -1)
    return last_term * (
        1 + np.cumprod(counts / (trials - counts + 1) * (1 - rate) / rate).sum()
    )
