"""Health survey jobs: profile the telephone interviews and tune a random forest to predict self-reported health."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbench.functions.columns import column
from fieldbench.functions.draws import RandomColumnGenerator
from fieldbench.functions.numeric import flag, number
from fieldbench.functions.text import parse_number
from fieldbench.models.features import FeatureSpace, TrainingSet
from fieldbench.models.forest import Forest, ForestSettings, fit_forest, forest_shape
from fieldbench.models.search import (
    Trial,
    cross_validate,
    draw_settings,
    held_out_folds,
    trial_table,
)
from fieldbench.operators import (
    curves,
    distribution,
    evaluate,
    prepare,
    profile,
    splits,
)
from fieldbench.operators.profile import VALUE
from fieldbench.operators.splits import SPLIT, in_split
from fieldbench.runtime import (
    checkpoint,
    run_in_parallel,
    new_run_dir,
    create_small_table,
    checkpoint_columnar,
)
from fieldbench.sources.files import escape_glob_path
from fieldbench.sources.large_csv import RECORD_NO, CsvFile
from fieldbench.sources.tables import HEALTH_ANSWERS, HEALTH_OUTCOMES, SCHEMAS

log = logging.getLogger(__name__)

ID = "respondent_id"
QUESTION_COLUMNS = [*HEALTH_OUTCOMES, *HEALTH_ANSWERS]
FEATURES = ["state_code", "survey_year", *HEALTH_ANSWERS]
# Maps rfhlth codes to labels: 1 for good health, 0 for poor health.
LABEL_CODES = {1: 1, 2: 0, 0: 0}
MEASURE_COLUMNS = ["bmi", "exercise_minutes", "fruit_per_week", "household_children"]
PERCENTILES = (2.5, 16, 50, 84, 90, 97.5)
SEED = 50
TEST_SHARE = 0.3
N_FOLDS = 3
N_SEARCH_TRIALS = 10
SEARCH_SPACE = {
    "n_trees": range(10, 201),
    "max_depth": range(3, 21),
    "max_features": ("auto", "sqrt", "all", "0.5", "0.6", "0.7", "0.8", "0.9"),
    "max_leaves": range(10, 51),
    "min_split": (2, 5, 10),
    "bootstrap": (True, False),
}
EXAMPLE_TREE, EXAMPLE_DEPTH = 1, 8
_NEW_SCORES_SCHEMA = (
    "respondent_id bigint, label int, n_filled int, probability double, prediction int"
)
_FILE_SCORES_SCHEMA = """
    record_no bigint, respondent_id bigint, label int, n_missing int, data_split string, probability double,
    prediction int"""


def survey_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, missing count and exact distinct count of each column."""
    interviews = spark.read.schema(SCHEMAS["health_survey"]).parquet(
        f"{escape_glob_path(data_dir)}/health_survey.parquet"
    )
    return profile.profile_columns(interviews)


def survey_approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quartiles for each numeric column in a single pass."""
    interviews = spark.read.schema(SCHEMAS["health_survey"]).parquet(
        f"{escape_glob_path(data_dir)}/health_survey.parquet"
    )
    return profile.approximate_profile(interviews, prepare.numeric_columns(interviews))


def survey_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, proportion and frequency rank of each answer per question."""
    interviews = spark.read.schema(SCHEMAS["health_survey"]).parquet(
        f"{escape_glob_path(data_dir)}/health_survey.parquet"
    )
    answers = profile.melt(interviews, QUESTION_COLUMNS, "column_name")
    return profile.value_counts(answers, VALUE, ["column_name"]).withColumnRenamed(
        VALUE, "answer"
    )


def survey_state_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common answer to each question per state."""
    interviews = spark.read.schema(SCHEMAS["health_survey"]).parquet(
        f"{escape_glob_path(data_dir)}/health_survey.parquet"
    )
    answers = profile.melt(interviews, QUESTION_COLUMNS, "column_name", ["state_code"])
    return profile.modes(answers, VALUE, ["state_code", "column_name"])


def survey_state_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, dispersion, harmonic mean and non-zero checks for ``MEASURE_COLUMNS`` per state."""
    interviews = spark.read.schema(SCHEMAS["health_survey"]).parquet(
        f"{escape_glob_path(data_dir)}/health_survey.parquet"
    )
    measures = profile.melt(interviews, MEASURE_COLUMNS, "measure_name", ["state_code"])
    return profile.moments(measures, VALUE, ["state_code", "measure_name"])


def survey_state_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians and tail percentiles of BMI and sample weight per state."""
    interviews = spark.read.schema(SCHEMAS["health_survey"]).parquet(
        f"{escape_glob_path(data_dir)}/health_survey.parquet"
    )
    measures = profile.melt(
        interviews, ["bmi", "sample_weight"], "measure_name", ["state_code"]
    )
    return distribution.percentiles(
        measures, VALUE, PERCENTILES, ["state_code", "measure_name"]
    )


def survey_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split labelled respondents into training and test sets, stratified by label."""
    interviews = spark.read.schema(SCHEMAS["health_survey"]).parquet(
        f"{escape_glob_path(data_dir)}/health_survey.parquet"
    )
    return _train_test_split(interviews).select(ID, "label", SPLIT)


def survey_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled respondents to stratified folds in ID order."""
    interviews = spark.read.schema(SCHEMAS["health_survey"]).parquet(
        f"{escape_glob_path(data_dir)}/health_survey.parquet"
    )
    respondents = _label_interviews(interviews).select(ID, "label")
    return splits.assign_stratified_folds(respondents, ID, "label", N_FOLDS)


def survey_mean_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing features with training means. The latest year is the 'new' split and earlier years are 'train'."""
    interviews = spark.read.schema(SCHEMAS["health_survey"]).parquet(
        f"{escape_glob_path(data_dir)}/health_survey.parquet"
    )
    labelled = _label_interviews(interviews)
    ((latest_year,),) = labelled.agg(F.max("survey_year")).collect()
    with_split = labelled.withColumn(
        SPLIT, F.when(F.col("survey_year") == latest_year, "new").otherwise("train")
    )
    means = prepare.compute_training_means(
        with_split.filter(in_split("train")), FEATURES
    )
    return prepare.impute(with_split, means).select(ID, "label", SPLIT, *FEATURES)


def survey_random_search(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Run a random search over forest hyperparameters, ranked by cross-validated ROC AUC on the training set.

    Survey jobs with the same ``model_dir`` share the search results and model, and resume after an interruption.
    """
    interviews = spark.read.schema(SCHEMAS["health_survey"]).parquet(
        f"{escape_glob_path(data_dir)}/health_survey.parquet"
    )
    return HealthExperiment(interviews, model_dir).tuning.search_results()


def survey_forest_scores(
    spark: SparkSession, data_dir: str, model_dir: str = ""
) -> DataFrame:
    """Return the tuned forest's probability of good health and predicted class for each labelled respondent."""
    interviews = spark.read.schema(SCHEMAS["health_survey"]).parquet(
        f"{escape_glob_path(data_dir)}/health_survey.parquet"
    )
    return (
        HealthExperiment(interviews, model_dir)
        .scores()
        .withColumn("prediction", flag(_predicts_good_health()))
    )


def survey_tree_nodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str = "",
) -> DataFrame:
    """Write and return the tuned forest's node table. Also writes the mean and maximum tree size and depth."""
    interviews = spark.read.schema(SCHEMAS["health_survey"]).parquet(
        f"{escape_glob_path(data_dir)}/health_survey.parquet"
    )
    nodes = HealthExperiment(interviews, model_dir).nodes()
    output_dir = output_dir or new_run_dir(spark, "survey_tree_nodes")
    nodes.write.parquet(f"{output_dir}/nodes")
    forest_shape(nodes).write.parquet(f"{output_dir}/forest_shape")
    return spark.read.schema(nodes.schema).parquet(
        f"{escape_glob_path(output_dir)}/nodes"
    )


def survey_tuned_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str = "",
) -> DataFrame:
    """Tune a forest and evaluate it on the training and test sets against a baseline that always predicts 'good'.

    Also writes the label counts, search results, tree size and depth statistics, test confusion matrix and ROC
    curve, and the top levels of an example tree.
    """
    interviews = spark.read.schema(SCHEMAS["health_survey"]).parquet(
        f"{escape_glob_path(data_dir)}/health_survey.parquet"
    )
    output_dir = output_dir or new_run_dir(spark, "survey_tuned_forest")
    experiment = HealthExperiment(interviews, model_dir or f"{output_dir}/model")
    experiment.write_label_counts(output_dir)
    experiment.write_reports(checkpoint(experiment.scores()), output_dir)
    evaluation = spark.read.parquet(f"{escape_glob_path(output_dir)}/evaluation")
    return evaluation.withColumnsRenamed(
        {"recall": "recall_good", "precision": "precision_good"}
    )


def survey_file_study(
    spark: SparkSession,
    csv_path: str,
    output_dir: str | None = None,
    model_dir: str = "",
    first_records: int = 0,
) -> DataFrame:
    """Run the full pipeline on a CSV file of any size, or on its ``first_records``, keying scores by record number.

    All columns inferred as numeric are features, except the ID and the outcomes that would leak the label. Unlabelled
    records are marked 'dropped'. Writes ``columns``, ``scores`` and the same reports as ``survey_tuned_forest``.
    If a class has too few training records for cross-validation, no model is trained and the result is empty.
    """
    csv = CsvFile.read(spark, csv_path, first_records)
    if missing_columns := {ID, "rfhlth"} - set(csv.headings):
        raise ValueError(
            f"{csv_path} has no column {' or '.join(sorted(missing_columns))}."
        )
    records = checkpoint(
        csv.typed().withColumn("rfhlth", parse_number(F.col("rfhlth").cast("string")))
    )
    features = prepare.numeric_columns(
        records, exclude=[RECORD_NO, ID, *HEALTH_OUTCOMES]
    )
    output_dir = output_dir or new_run_dir(spark, "survey_file_study")
    column_report = csv.column_report().withColumn(
        "is_feature", F.col("column_name").isin(features)
    )
    column_report.write.parquet(f"{output_dir}/columns")

    experiment = HealthExperiment(
        records, model_dir or f"{output_dir}/model", features, RECORD_NO
    )
    experiment.write_label_counts(output_dir)
    if not experiment.tuning.fills_every_fold():
        return create_small_table(spark, [], _FILE_SCORES_SCHEMA)
    scores = checkpoint(experiment.scores())
    experiment.write_reports(scores, output_dir)
    record_metadata = records.select(
        RECORD_NO,
        F.col(ID).try_cast("bigint"),
        _count_missing(features).alias("n_missing"),
    )
    record_metadata.join(scores, RECORD_NO, "left").select(
        *(RECORD_NO, ID, "label", "n_missing"),
        F.coalesce(SPLIT, F.lit("dropped")).alias(SPLIT),
        "probability",
        _predicts_good_health().cast("int").alias("prediction"),
    ).write.parquet(f"{output_dir}/scores")
    return spark.read.schema(_FILE_SCORES_SCHEMA).parquet(
        f"{escape_glob_path(output_dir)}/scores"
    )


def survey_train_forest(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Tune a forest on the labelled interviews before the latest year, save it, and return the search results.

    Rerun with the same ``model_dir`` to resume after an interruption. If a class has too few rows for
    cross-validation, the search is skipped and no model is saved.
    """
    interviews = spark.read.schema(SCHEMAS["health_survey"]).parquet(
        f"{escape_glob_path(data_dir)}/health_survey.parquet"
    )
    train = _label_interviews(interviews.filter(~_is_latest_year(interviews)))
    tuner = ForestTuner(
        checkpoint_columnar(train.select(ID, "label", *FEATURES)),
        FEATURES,
        ID,
        model_dir,
    )
    if not tuner.fills_every_fold():
        return _build_trial_report(spark, [])
    log.info("The forest lies in %s", tuner.forest.folder)
    return tuner.search_results()


def survey_score_interviews(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the latest year's interviews with a saved forest, without tuning or training. Labels may be missing.

    Writes ``scores`` and a ``model_report`` with the forest's hyperparameters and tree size and depth statistics.
    """
    interviews = spark.read.schema(SCHEMAS["health_survey"]).parquet(
        f"{escape_glob_path(data_dir)}/health_survey.parquet"
    )
    forest = Forest.load(spark, model_dir)
    extra_columns = {
        "label": prepare.label_from_code("rfhlth", LABEL_CODES),
        "n_filled": _count_missing(forest.space.numeric),
    }
    scores = forest.predict(
        interviews.filter(_is_latest_year(interviews)).withColumns(extra_columns),
        keep=list(extra_columns),
    )
    params = {
        name: F.lit(getattr(forest.settings, name))
        for name in SEARCH_SPACE
        if name != "n_trees"
    }
    report = forest_shape(forest.nodes()).withColumns(
        {f"setting_{name}": value for name, value in params.items()}
    )

    output_dir = output_dir or new_run_dir(spark, "survey_score_interviews")
    scores.withColumn("prediction", flag(_predicts_good_health())).write.parquet(
        f"{output_dir}/scores"
    )
    report.write.parquet(f"{output_dir}/model_report")
    return spark.read.schema(_NEW_SCORES_SCHEMA).parquet(
        f"{escape_glob_path(output_dir)}/scores"
    )


def survey_saved_forest_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str = "",
) -> DataFrame:
    """Run ``survey_train_forest`` unless a saved model exists, then score with ``survey_score_interviews``."""
    output_dir = output_dir or new_run_dir(spark, "survey_saved_forest_scoring")
    model_dir = model_dir or f"{output_dir}/model"
    if not Forest.is_saved(spark, model_dir):
        survey_train_forest(spark, data_dir, model_dir).write.parquet(
            f"{output_dir}/search"
        )
    if not Forest.is_saved(spark, model_dir):
        return create_small_table(spark, [], _NEW_SCORES_SCHEMA)
    return survey_score_interviews(spark, data_dir, model_dir, output_dir)


def synthetic_lab_table(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate a reproducible synthetic table with one row per respondent, sampled from several distributions."""
    interviews = spark.read.schema(SCHEMAS["health_survey"]).parquet(
        f"{escape_glob_path(data_dir)}/health_survey.parquet"
    )
    generator = RandomColumnGenerator([ID], seed)
    vehicle_age = generator.uniform("vehicle_age", 0, 10)
    return interviews.select(
        ID,
        generator.normal("salary", mean=100_000, deviation=15_000).alias("salary"),
        generator.integer("book_pages", 50, 700).alias("book_pages"),
        generator.choice("region_code", "abcd").alias("region_code"),
        generator.pareto("tail_value", shape=0.5).alias("tail_value"),
        vehicle_age.alias("vehicle_age"),
        (70_000 - 3000 * (vehicle_age + generator.normal("price_noise"))).alias(
            "vehicle_price"
        ),
    )


class ForestTuner:
    """Runs a hyperparameter search and refits the best forest on materialised training data.

    The data must have a ``label`` column and a unique integer ``key``. Missing values are imputed with training means,
    and features with no mean are ignored. Search progress and the model are saved to ``model_dir``. Existing results
    there are reused, so use a new directory when the training data changes.
    """

    def __init__(
        self, train: DataFrame, features: Sequence[str], key: str, model_dir: str = ""
    ) -> None:
        self._train = train
        self._key = key
        self._spark = train.sparkSession
        self._folder = model_dir or new_run_dir(self._spark, "survey_model")
        fill_values = {
            name: mean
            for name, mean in prepare.compute_training_means(train, features).items()
            if mean is not None
        }
        self._space = FeatureSpace(list(fill_values), fills=fill_values)

    def fills_every_fold(self) -> bool:
        """Return whether there is at least one usable feature and every fold will contain both classes."""
        (class_counts,) = splits.class_sizes(self._train, "label", [F.lit(True)])
        return min(class_counts) >= N_FOLDS and bool(self._space.names)

    def search_results(self) -> DataFrame:
        return _build_trial_report(self._spark, self._trials)

    @cached_property
    def forest(self) -> Forest:
        """The forest refitted on the full training set with the best hyperparameters, loaded if already saved."""
        if Forest.is_saved(self._spark, self._folder):
            return Forest.load(self._spark, self._folder)
        best_params = self._trials[0].settings
        return fit_forest(
            TrainingSet.of(self._train, self._space, "label", [self._key]),
            best_params,
            self._folder,
        )

    @cached_property
    def _trials(self) -> list[Trial]:
        candidates = draw_settings(
            ForestSettings(seed=SEED), SEARCH_SPACE, N_SEARCH_TRIALS
        )
        with_folds = splits.assign_stratified_folds(
            self._train, self._key, "label", N_FOLDS
        )
        folds = held_out_folds(F.col("fold"), N_FOLDS)
        trials = cross_validate(
            with_folds,
            self._space,
            "label",
            [self._key],
            candidates,
            folds,
            f"{self._folder}/search",
        )
        log.info(
            "Best setting: %s with ROC AUC %s", trials[0].settings, trials[0].mean_auc
        )
        return trials


class HealthExperiment:
    """Splits the labelled interviews and tunes a forest. Imputation, tuning and fitting use only the training set."""

    def __init__(
        self,
        interviews: DataFrame,
        model_dir: str = "",
        features: Sequence[str] = FEATURES,
        key: str = ID,
    ) -> None:
        self._interviews = interviews
        self._respondents = checkpoint_columnar(
            _train_test_split(interviews, key).select(
                key, "label", SPLIT, *map(column, features)
            )
        )
        self.tuning = ForestTuner(
            self._respondents.filter(in_split("train")), features, key, model_dir
        )

    def scores(self) -> DataFrame:
        return self.tuning.forest.predict(self._respondents, keep=["label", SPLIT])

    def nodes(self) -> DataFrame:
        return self.tuning.forest.nodes().withColumnsRenamed(
            {"negatives": "n_poor", "positives": "n_good"}
        )

    def write_label_counts(self, output_dir: str) -> None:
        """Write the label counts before and after cleaning."""
        raw_labels = self._interviews.groupBy(number("rfhlth").alias("rfhlth"))
        raw_labels.count().write.parquet(f"{output_dir}/raw_label_counts")
        self._respondents.groupBy("label").count().write.parquet(
            f"{output_dir}/label_counts"
        )

    def write_reports(self, scores: DataFrame, output_dir: str) -> None:
        """Write the search, model and evaluation reports. ``scores`` should already be materialised."""
        test_scores = scores.filter(in_split("test"))
        nodes = self.nodes()
        confusion = evaluate.confusion_matrix(
            evaluate.confusion_counts(test_scores, _predicts_good_health())
        )
        example_tree = nodes.filter(
            (F.col("tree_no") == EXAMPLE_TREE) & (F.col("depth") <= EXAMPLE_DEPTH)
        )
        write_tasks = [
            lambda: curves.compare_to_baseline(
                scores, _predicts_good_health()
            ).write.parquet(f"{output_dir}/evaluation"),
            lambda: curves.roc_curve(test_scores).write.parquet(
                f"{output_dir}/roc_curve"
            ),
            lambda: self.tuning.search_results().write.parquet(f"{output_dir}/search"),
            lambda: forest_shape(nodes).write.parquet(f"{output_dir}/forest_shape"),
            lambda: confusion.write.parquet(f"{output_dir}/confusion_matrix"),
            lambda: example_tree.write.parquet(f"{output_dir}/example_tree"),
        ]
        run_in_parallel(scores.sparkSession, write_tasks)


def _build_trial_report(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    return trial_table(spark, trials).select(
        "setting_rank", *SEARCH_SPACE, "fold_aucs", "mean_auc"
    )


def _label_interviews(interviews: DataFrame) -> DataFrame:
    return prepare.recode_label(interviews, "rfhlth", LABEL_CODES)


def _train_test_split(interviews: DataFrame, key: str = ID) -> DataFrame:
    return splits.random_split(
        _label_interviews(interviews), [key], TEST_SHARE, SEED, stratify="label"
    )


def _is_latest_year(interviews: DataFrame) -> Column:
    return F.col("survey_year") == interviews.agg(F.max("survey_year")).first()[0]


def _count_missing(features: Sequence[str]) -> Column:
    return len(features) - F.size(F.array_compact(F.array(*map(number, features))))


def _predicts_good_health() -> Column:
    return F.col("probability") > 0.5
