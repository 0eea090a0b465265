"""Voting-based feature selection for elite football players, plus player rankings."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbench.functions import maps
from fieldbench.functions.numeric import binarize
from fieldbench.models.boosting import BoostingSettings
from fieldbench.models.features import FeatureSpace
from fieldbench.models.forest import ForestSettings
from fieldbench.models.selection import (
    FeatureSelector,
    ranking_report,
    report_line,
    vote,
    vote_distribution,
)
from fieldbench.operators.curves import ranking_metrics
from fieldbench.operators.ordering import rank_rows, top_k
from fieldbench.operators.prepare import (
    drop_incomplete,
    one_hot_encode_long,
    level_counts,
)
from fieldbench.operators.profile import moments
from fieldbench.operators.splits import class_sizes, sample_n, assign_stratified_folds
from fieldbench.runtime import (
    checkpoint,
    run_in_parallel,
    new_run_dir,
    create_small_table,
    ensure_min_partitions,
    checkpoint_columnar,
)
from fieldbench.sources.delimited import CSV_DIALECT
from fieldbench.sources.files import escape_glob_path, rename_part_files
from fieldbench.sources.tables import PLAYER_SKILLS, SCHEMAS, read_csv_table

NUMERIC_FEATURES = [*PLAYER_SKILLS, "weak_foot"]
CATEGORICAL_FEATURES = ["preferred_foot", "field_position", "body_type", "nationality"]
ELITE_MIN_RATING = 87
STRONG_MIN_RATING = 75
N_SELECTED = 20
ELIMINATION_STEP = 50
N_FOLDS = 3
SEED = 42
SAMPLE_SIZE = 1000
REPORT_TITLE = "Best features by vote"
# Alternative header names accepted in player CSV files, keyed by column name.
CSV_HEADERS = {"player_id": "ID", "player_name": "Name", "field_position": "Position"}

FOREST_SETTINGS = ForestSettings(n_trees=30, seed=SEED)
BOOSTING_SETTINGS = BoostingSettings(
    n_trees=40, learning_rate=0.05, max_leaves=32, seed=SEED
)

METHODS: dict[str, Callable[[FeatureSelector, int], DataFrame]] = {
    "pearson": FeatureSelector.by_pearson,
    "chi2": FeatureSelector.by_chi2,
    "rfe": partial(FeatureSelector.by_elimination, step=ELIMINATION_STEP),
    "anova": FeatureSelector.by_anova,
    "forest": partial(FeatureSelector.by_forest, settings=FOREST_SETTINGS),
    "boosted": partial(FeatureSelector.by_boosting, settings=BOOSTING_SETTINGS),
}
DEFAULT_METHODS = ("pearson", "chi2", "rfe", "anova", "forest")
STATISTICAL_METHODS = ("pearson", "chi2", "anova")
# Method name aliases accepted by player_feature_vote.
METHOD_ALIASES = {
    "chi-square": "chi2",
    "log-reg": "anova",
    "rf": "forest",
    "lgbm": "boosted",
}
_VALIDATION_SCHEMA = """
    fold int, feature_set string, features array<string>, n_features int,
    n_train bigint, n_test bigint, roc_auc double"""


def label_players(players: DataFrame) -> DataFrame:
    """Drop players with a missing rating or feature and add ``label``, which is 1 for elite players."""
    complete_df = drop_incomplete(
        players, ["overall", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    )
    return complete_df.select(
        "player_id",
        binarize(F.col("overall"), ELITE_MIN_RATING).alias("label"),
        *NUMERIC_FEATURES,
        *CATEGORICAL_FEATURES,
    )


def run_feature_vote(
    players: DataFrame,
    methods: Collection[str],
    k: int = N_SELECTED,
    elimination_step: int = ELIMINATION_STEP,
) -> DataFrame:
    """Run the given selection methods in parallel and count their votes. Names not in ``METHODS`` are ignored."""
    return _run_vote(
        _build_selector(label_players(players)), methods, k, elimination_step
    )


def player_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the selectors' input in long format: each player's numeric and one-hot features, raw and scaled.

    Also writes the player count, feature count and share of elite players to ``summary``.
    """
    ratings = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
        f"{escape_glob_path(data_dir)}/player_ratings.parquet"
    )
    players = label_players(ratings)
    n_levels = level_counts(players, CATEGORICAL_FEATURES)
    summary = players.agg(
        F.count("*").alias("n_players"),
        F.lit(len(NUMERIC_FEATURES) + sum(n_levels.values())).alias("n_features"),
        F.avg("label").alias("elite_share"),
    )
    output_dir = output_dir or new_run_dir(spark, "player_feature_matrix")
    summary.write.parquet(f"{output_dir}/summary")
    encoded_df = one_hot_encode_long(
        players, ["player_id", "label"], NUMERIC_FEATURES, n_levels
    )
    return encoded_df.select(
        "player_id", "feature", "label", "raw_value", "scaled_value"
    )


def player_select_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the features with the strongest Pearson correlation with the elite label."""
    ratings = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
        f"{escape_glob_path(data_dir)}/player_ratings.parquet"
    )
    return _build_selector(label_players(ratings)).by_pearson(N_SELECTED)


def player_select_chi2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the features with the highest chi-square statistic, computed from per-class sums of scaled values."""
    ratings = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
        f"{escape_glob_path(data_dir)}/player_ratings.parquet"
    )
    return _build_selector(label_players(ratings)).by_chi2(N_SELECTED)


def player_select_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the features with the highest ANOVA F statistic between elite and non-elite players."""
    ratings = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
        f"{escape_glob_path(data_dir)}/player_ratings.parquet"
    )
    return _build_selector(label_players(ratings)).by_anova(N_SELECTED)


def player_select_rfe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select features by recursive feature elimination (RFE) with logistic regression."""
    ratings = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
        f"{escape_glob_path(data_dir)}/player_ratings.parquet"
    )
    return _build_selector(label_players(ratings)).by_elimination(
        N_SELECTED, step=ELIMINATION_STEP
    )


def player_select_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the features with the highest importance in a random forest of deep trees."""
    ratings = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
        f"{escape_glob_path(data_dir)}/player_ratings.parquet"
    )
    return _build_selector(label_players(ratings)).by_forest(
        N_SELECTED, settings=FOREST_SETTINGS
    )


def player_select_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the features with the highest split count in gradient-boosted trees."""
    ratings = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
        f"{escape_glob_path(data_dir)}/player_ratings.parquet"
    )
    return _build_selector(label_players(ratings)).by_boosting(
        N_SELECTED, settings=BOOSTING_SETTINGS
    )


def player_filter_vote_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a fast vote using the three statistical selectors, write the ranking report and return its lines."""
    ratings = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
        f"{escape_glob_path(data_dir)}/player_ratings.parquet"
    )
    votes = run_feature_vote(ratings, STATISTICAL_METHODS)
    output_dir = output_dir or new_run_dir(spark, "player_filter_vote_report")
    ranking_report(votes, REPORT_TITLE).coalesce(1).write.text(f"{output_dir}/report")
    rename_part_files(spark, f"{output_dir}/report", "ranking.txt")
    return votes.filter(F.col("best")).select(
        "vote_rank", "feature", "votes", report_line().alias("report_line")
    )


def player_feature_vote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    methods: Collection[str] = tuple(METHODS),
    with_boosting: bool = False,
    n_selected: int = N_SELECTED,
    elimination_step: int = ELIMINATION_STEP,
    csv_path: str = "",
) -> DataFrame:
    """Run feature selection end to end: write the vote table as CSV, write the ranking report and return the votes.

    Boosting is by far the slowest method, so it only runs if ``with_boosting`` is set. If ``csv_path`` is given,
    players are read from that CSV file or directory.
    """
    if csv_path:
        ratings = checkpoint(
            read_csv_table(spark, csv_path, "player_ratings", CSV_HEADERS)
        )
    else:
        ratings = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
            f"{escape_glob_path(data_dir)}/player_ratings.parquet"
        )
    enabled_methods = {METHOD_ALIASES.get(name, name) for name in methods}
    if not with_boosting:
        enabled_methods.discard("boosted")
    votes = run_feature_vote(ratings, enabled_methods, n_selected, elimination_step)

    output_dir = output_dir or new_run_dir(spark, "player_feature_vote")
    votes.orderBy("vote_rank").write.options(**CSV_DIALECT).csv(f"{output_dir}/votes")
    ranking_report(votes, REPORT_TITLE).coalesce(1).write.text(f"{output_dir}/report")
    rename_part_files(spark, f"{output_dir}/report", "ranking.txt")
    return votes


def player_vote_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of features per vote count and the pairwise agreement between selectors."""
    ratings = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
        f"{escape_glob_path(data_dir)}/player_ratings.parquet"
    )
    return vote_distribution(
        run_feature_vote(ratings, DEFAULT_METHODS), DEFAULT_METHODS
    )


def player_selection_validation(
    spark: SparkSession,
    data_dir: str,
    elimination_step: int = ELIMINATION_STEP,
    csv_path: str = "",
) -> DataFrame:
    """Cross-validate each selector's features, the voted features and the full feature set by ROC AUC.

    For each stratified fold, the vote and one logistic regression per feature set are fitted on the remaining folds.
    The result is empty if either class has fewer than ``N_FOLDS`` players. If ``csv_path`` is given, players are read
    from that CSV file or directory.
    """
    if csv_path:
        ratings = checkpoint(
            read_csv_table(spark, csv_path, "player_ratings", CSV_HEADERS)
        )
    else:
        ratings = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
            f"{escape_glob_path(data_dir)}/player_ratings.parquet"
        )
    players = checkpoint_columnar(label_players(ratings))
    (class_counts,) = class_sizes(players, "label", [F.lit(True)])
    if min(class_counts) < N_FOLDS:
        return create_small_table(spark, [], _VALIDATION_SCHEMA)
    space = FeatureSpace.learn(players, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    folds_df = assign_stratified_folds(players, "player_id", "label", N_FOLDS)

    def evaluate_fold(fold: int) -> list[tuple]:
        selector = _build_selector(folds_df.filter(F.col("fold") != fold), space)
        test_df = folds_df.filter(F.col("fold") == fold)
        votes = _run_vote(selector, DEFAULT_METHODS, N_SELECTED, elimination_step)
        votes = votes.filter((F.col("votes") > 0) | F.col("best")).collect()
        feature_sets = {
            method: [row.feature for row in votes if row[method]]
            for method in DEFAULT_METHODS
        }
        feature_sets |= {
            "vote": [row.feature for row in votes if row.best],
            "all": space.names,
        }
        metrics = ranking_metrics(
            selector.held_out_scores(test_df, feature_sets), ["feature_set"]
        )
        results = metrics.select(
            "feature_set", F.col("n_positive") + F.col("n_negative"), "roc_auc"
        ).collect()
        return [
            (
                fold,
                name,
                sorted(feature_sets[name]),
                len(feature_sets[name]),
                sum(class_counts) - n_test,
                n_test,
                auc,
            )
            for name, n_test, auc in results
        ]

    fold_results = run_in_parallel(
        spark, [partial(evaluate_fold, fold) for fold in range(N_FOLDS)]
    )
    return create_small_table(
        spark, chain.from_iterable(fold_results), _VALIDATION_SCHEMA
    )


def player_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible uniform sample of players for quick exploration."""
    ratings = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
        f"{escape_glob_path(data_dir)}/player_ratings.parquet"
    )
    players = ratings.select("player_id", "player_name", "overall", "nationality")
    return sample_n(players, ["player_id"], SAMPLE_SIZE, SEED)


def player_global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by overall rating, then reactions, both globally and within each nationality."""
    ratings = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
        f"{escape_glob_path(data_dir)}/player_ratings.parquet"
    )
    players = ratings.select("player_id", "overall", "reactions", "nationality")
    ranked_df = rank_rows(
        players,
        [F.desc("overall"), F.desc("reactions"), F.asc("player_id")],
        "world_rank",
    )
    return rank_rows(
        ranked_df.drop("reactions"),
        [F.asc("world_rank")],
        "nation_rank",
        ["nationality"],
    )


def player_top_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-rated players per nationality and field position."""
    ratings = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
        f"{escape_glob_path(data_dir)}/player_ratings.parquet"
    )
    rated_players = ratings.dropna(subset="overall")
    group_keys = ["nationality", "field_position"]
    top_players = top_k(
        rated_players,
        [F.desc("overall"), F.asc("player_id")],
        5,
        "top_rank",
        group_keys,
    )
    return top_players.select(
        *group_keys, "top_rank", "player_id", "player_name", "overall"
    )


def player_nationality_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, min and max of the overall rating per nationality."""
    ratings = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
        f"{escape_glob_path(data_dir)}/player_ratings.parquet"
    )
    summary = moments(ratings, "overall", ["nationality"])
    return summary.select("nationality", "n_values", "mean", "min_value", "max_value")


def player_skill_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a skill map per player and return the skills rated at least ``STRONG_MIN_RATING`` after simulated training.

    The simulation removes aggression, sets the lowest remaining skill to 100 and adds the overall rating to the map.
    """
    ratings = spark.read.schema(SCHEMAS["player_ratings"]).parquet(
        f"{escape_glob_path(data_dir)}/player_ratings.parquet"
    )
    skills = F.col("skills")
    remaining_skills = F.col("kept")
    strong_entries = F.col("strong")
    with_overall = maps.map_put(F.col("trained"), F.lit("overall"), F.col("overall"))
    strong_ratings = F.map_filter(
        with_overall, lambda _, rating: rating >= STRONG_MIN_RATING
    )
    scaled_ratings = F.transform_values(strong_ratings, lambda _, rating: rating / 100)
    return (
        ensure_min_partitions(ratings)
        .withColumn("skills", maps.columns_to_map(PLAYER_SKILLS))
        .withColumn("kept", maps.map_remove_key(skills, F.lit("aggression")))
        .withColumn("weakest", maps.map_argmin(remaining_skills))
        .withColumn(
            "trained", maps.map_put(remaining_skills, F.col("weakest"), F.lit(100))
        )
        .withColumn("strong", F.sort_array(F.map_entries(scaled_ratings)))
        .select(
            "player_id",
            F.size(skills).alias("n_skills"),
            F.map_contains_key(skills, "volleys").alias("has_volleys"),
            F.coalesce(skills["finishing"], F.lit(0)).alias("finishing_or_zero"),
            strong_entries["key"].alias("strong_skills"),
            strong_entries["value"].alias("strong_values"),
        )
    )


def _build_selector(
    labeled_df: DataFrame, space: FeatureSpace | None = None
) -> FeatureSelector:
    return FeatureSelector(
        labeled_df,
        NUMERIC_FEATURES,
        CATEGORICAL_FEATURES,
        "label",
        ["player_id"],
        space,
    )


def _run_vote(
    selector: FeatureSelector, methods: Collection[str], k: int, elimination_step: int
) -> DataFrame:
    available_methods = METHODS | {
        "rfe": partial(FeatureSelector.by_elimination, step=elimination_step)
    }
    features = selector.features()
    enabled_methods = [name for name in METHODS if name in methods]
    selections = run_in_parallel(
        features.sparkSession,
        [partial(available_methods[name], selector, k) for name in enabled_methods],
    )
    return vote(
        features, dict.fromkeys(METHODS) | dict(zip(enabled_methods, selections)), k
    )
