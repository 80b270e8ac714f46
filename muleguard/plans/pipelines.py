"""End-to-end alert prediction: ledger, lists -> features -> model -> result file.

Three presets, one implementation each of the shared steps:

* :func:`aligned_alert_prediction` (default): 44 features for every known
  account, a class-balanced forest, the decision threshold tuned for F1 on a
  stratified hold-out, then a refit on all training rows.
* :func:`enhanced_alert_prediction`: 44 features per (account, code),
  standardization, SMOTE, a class-weighted forest, threshold 0.2.
* :func:`basic_alert_prediction`: eight amount statistics and a default forest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muleguard.operators import accounts as acc
from muleguard.operators import evaluation as ev
from muleguard.operators import models as mdl
from muleguard.operators import sampling as smp
from muleguard.operators.cleaning import sanitize_features
from muleguard.operators.features import (
    BASIC_FEATURE_COLUMNS,
    FEATURE_COLUMNS,
    features_aligned,
    features_basic,
    features_enhanced,
)
from muleguard.session import work_path
from muleguard.sources import sinks

ENHANCED_THRESHOLD = 0.2
TOP_IMPORTANCES = 15


@dataclass
class TunedResult:
    """Scores of the listed accounts and the validation-stage report."""
    scored: DataFrame            # acct, probability, label, threshold
    threshold: float | None
    validation_f1: float | None
    validation_rows: int
    validation_positives: int


@dataclass
class Validation:
    """The threshold with the best F1 on held-out rows; without tuning, F1 is None."""
    threshold: float | None
    f1: float | None = None
    rows: int = 0
    positives: int = 0


def validate(labelled: DataFrame, columns: list[str], spec: mdl.ForestSpec, fraction: float = 0.2,
             seed: int = smp.SEED) -> Validation:
    """Fit on the fitting side of a stratified split and tune the threshold for
    F1 on the validation side. Without positives there is no threshold; with a
    class of one row it is 0.5."""
    spark = labelled.sparkSession
    counts = smp.class_counts(labelled)
    if counts.get(1, 0) == 0:
        return Validation(None)
    if min(counts.values()) < 2 or len(counts) < 2:
        return Validation(0.5)
    split = sinks.materialize(spark, smp.stratified_split(labelled, fraction, seed), work_path(spark, "split"))
    held = split.where("is_validation")
    model = mdl.fit(mdl.with_vector(split.where("NOT is_validation"), columns), spec)
    scores = model.score(mdl.with_vector(held, columns)).select(F.col("probability").alias("score"), "label")
    best, sizes = ev.tune_threshold(scores).first(), smp.class_counts(held)
    return Validation(float(best["threshold"]), float(best["f1"]), sum(sizes.values()), sizes.get(1, 0))


def tuned_classifier(labelled: DataFrame, scoring: DataFrame, columns: list[str] = FEATURE_COLUMNS,
                     spec: mdl.ForestSpec | None = None, fraction: float = 0.2,
                     seed: int = smp.SEED) -> TunedResult:
    """Tune the threshold on a stratified hold-out, refit on all rows, label at
    that threshold. Without positives every probability and label is 0, and
    nothing is fitted."""
    spec = spec or mdl.balanced_forest_spec(len(columns), seed)
    found = validate(labelled, columns, spec, fraction, seed)
    if found.threshold is None:
        scored = scoring.select("acct", F.lit(0.0).alias("probability"), F.lit(0).alias("label"),
                                F.lit(None).cast("double").alias("threshold"))
        return TunedResult(scored, None, None, 0, 0)
    model = mdl.fit(mdl.with_vector(labelled, columns), spec)
    scored = model.score(mdl.with_vector(scoring.select("acct", *columns), columns)).select(
        "acct", "probability",
        (F.col("probability") >= F.lit(found.threshold)).cast("int").alias("label"),
        F.lit(found.threshold).cast("double").alias("threshold"))
    return TunedResult(scored, found.threshold, found.f1, found.rows, found.positives)


def _learnable(training: DataFrame, learn_from: DataFrame | None) -> DataFrame:
    return training if learn_from is None else training.join(acc.distinct_accounts(learn_from), "acct", "left_semi")


def write_result(spark: SparkSession, predict: DataFrame, scored: DataFrame, path: str) -> DataFrame:
    """Align per-account labels to the list, write the file, read it back in order."""
    aligned = acc.align_predictions(predict, scored.select("acct", "label"), default=0)
    sinks.write_predictions(aligned, path)
    return sinks.read_predictions(spark, path).orderBy("position").select("acct", "label")


def aligned_alert_prediction(spark: SparkSession, ledger: DataFrame, alerts: DataFrame,
                             predict: DataFrame, output_path: str, features_path: str,
                             trees: int = 500, bags: int = mdl.BAGS, seed: int = smp.SEED,
                             learn_from: DataFrame | None = None) -> DataFrame:
    """Predict an alert label for every prediction-list row (default preset).

    Writes the account feature table to ``features_path`` and the result file
    to ``output_path``; returns ``(acct, label)`` in list order. ``learn_from``
    limits the training accounts to those it holds.
    """
    features = sinks.materialize(spark, features_aligned(ledger, alerts, predict), features_path)
    training = acc.label_accounts(_learnable(acc.training_accounts(features, predict), learn_from), alerts)
    training = sinks.materialize(spark, training.select("acct", *FEATURE_COLUMNS, "label"),
                                 work_path(spark, "training"))
    scoring = acc.scoring_accounts(features, predict)
    spec = mdl.balanced_forest_spec(len(FEATURE_COLUMNS), seed, trees, bags)
    result = tuned_classifier(training, scoring, FEATURE_COLUMNS, spec, seed=seed)
    return write_result(spark, predict, result.scored, output_path)


def basic_alert_prediction(spark: SparkSession, ledger: DataFrame, alerts: DataFrame,
                           predict: DataFrame, output_path: str, seed: int = smp.SEED,
                           learn_from: DataFrame | None = None) -> DataFrame:
    """Eight amount features per (account, code), a default 100-tree forest,
    the likelier class; any bank code trains."""
    features = sinks.materialize(spark, features_basic(ledger), work_path(spark, "basic-features"))
    training = acc.training_accounts(features, predict, home_only=False)
    training = acc.label_accounts(_learnable(training, learn_from), alerts)
    scoring = acc.scoring_accounts(features, predict)
    cols = list(BASIC_FEATURE_COLUMNS)
    scored = mdl.fit_and_score(training, scoring, mdl.random_forest_spec(len(cols), seed), cols,
                               threshold=0.5, strict=True)
    return write_result(spark, predict, scored, output_path)


@dataclass
class EnhancedResult:
    predictions: DataFrame       # acct, label in list order
    importances: DataFrame       # rank, feature, importance


def importance_table(spark: SparkSession, model: mdl.ProbabilityModel, columns: list[str],
                     n: int = TOP_IMPORTANCES) -> DataFrame:
    """The ``n`` most important features: rank, feature, importance
    (descending, ties by name)."""
    values = model.importances() or [0.0] * len(columns)
    ranked = sorted(zip(columns, values), key=lambda t: (-t[1], t[0]))[:n]
    rows = [(i + 1, name, float(v)) for i, (name, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "rank int, feature string, importance double")


def oversampled(spark: SparkSession, standardized: DataFrame, seed: int = smp.SEED) -> DataFrame:
    """The standardized training rows with synthetic ones that balance the classes, written."""
    balanced = smp.smote(standardized.select("acct", "label", "features"), seed=seed)
    return sinks.materialize(spark, balanced, work_path(spark, "smote"))


def rebalanced_weighted_forest(spark: SparkSession, train: DataFrame, score: DataFrame,
                               columns: list[str], seed: int = smp.SEED):
    """Standardize with training statistics, SMOTE the training rows, fit the
    class-weighted forest. Returns (model, scoring rows with vector)."""
    std_train, std_score = smp.standardize(train, score, columns)
    balanced = oversampled(spark, std_train, seed)
    model = mdl.fit(mdl.with_vector(balanced, array_col="features"),
                    mdl.weighted_forest_spec(len(columns), seed))
    return model, mdl.with_vector(std_score, array_col="features")


def enhanced_inputs(spark: SparkSession, ledger: DataFrame, alerts: DataFrame, predict: DataFrame,
                    learn_from: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The enhanced preset's labelled training rows, written, and the listed accounts' rows."""
    cols = list(FEATURE_COLUMNS)
    features = sinks.materialize(spark, sanitize_features(features_enhanced(ledger), cols),
                                 work_path(spark, "enhanced-features"))
    training = acc.label_accounts(_learnable(acc.training_accounts(features, predict), learn_from), alerts)
    training = sinks.materialize(spark, training.select("acct", *cols, "label"),
                                 work_path(spark, "enhanced-training"))
    return training, acc.scoring_accounts(features, predict).select("acct", *cols)


def enhanced_alert_prediction(spark: SparkSession, ledger: DataFrame, alerts: DataFrame,
                              predict: DataFrame, output_path: str, importances_path: str,
                              seed: int = smp.SEED, learn_from: DataFrame | None = None) -> EnhancedResult:
    """44 features per (account, code), standardization, SMOTE, a weighted
    300-tree forest, label 1 at probability 0.2 or more. Writes the result file
    and the table of the most important features."""
    cols = list(FEATURE_COLUMNS)
    training, scoring = enhanced_inputs(spark, ledger, alerts, predict, learn_from)
    model, score_rows = rebalanced_weighted_forest(spark, training, scoring, cols, seed)
    scored = model.score(score_rows).select(
        "acct", (F.col("probability") >= ENHANCED_THRESHOLD).cast("int").alias("label"))
    importances = sinks.materialize(spark, importance_table(spark, model, cols), importances_path)
    return EnhancedResult(write_result(spark, predict, scored, output_path), importances.orderBy("rank"))

