"""Runnable jobs: each takes ``(spark, base_dir)``, reads the ledger, alert
list and prediction list stored under ``base_dir`` and returns a DataFrame.

Jobs that the data team runs for their side effect (writing the feature
table, the typed ledger, the result file) write under the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muleguard.functions.parsing import unpack_id
from muleguard.operators import accounts as acc
from muleguard.operators import aggregates as agg
from muleguard.operators import evaluation as ev
from muleguard.operators import features as feat
from muleguard.operators.cleaning import clean_transactions, sanitize_features, time_flags
from muleguard.session import work_path
from muleguard.sources import sinks
from muleguard.sources.tables import (
    TABLE_ALERTS,
    TABLE_LEDGER,
    TABLE_PREDICT,
    load_alerts,
    load_ledger,
    load_predict_list,
    load_tables,
    table_path,
)

# Stand-in score for jobs that test decisions without a model: the share of
# sent transfers made at night, cut at 0.5.
STAND_IN_SCORE = "night_ratio"
STAND_IN_CUT = 0.5


def _ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_ledger(spark, table_path(base_dir, TABLE_LEDGER))


def _clean(spark: SparkSession, base_dir: str, coerce_amount: bool = True) -> DataFrame:
    return clean_transactions(_ledger(spark, base_dir), coerce_amount=coerce_amount)


def _legs_with_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = _clean(spark, base_dir)
    return agg.with_amount_bands(agg.transfer_legs(clean), agg.ledger_mean(clean, 0.0))


def _per_account(spark: SparkSession, base_dir: str, names: list[str]) -> DataFrame:
    return agg.account_aggregates(_legs_with_mean(spark, base_dir), names).select("acct", *names)


def features_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The aligned feature table, not yet written."""
    ledger, alerts, predict = load_tables(spark, base_dir)
    return feat.features_aligned(ledger, alerts, predict)


# ---------------------------------------------------------------- sources

def load_ledger_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw ledger as text, missing-value tokens as NULL."""
    return _ledger(spark, base_dir)


def load_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert list as text."""
    return load_alerts(spark, table_path(base_dir, TABLE_ALERTS))


def load_predict_list_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prediction list numbered in stored order."""
    return load_predict_list(spark, table_path(base_dir, TABLE_PREDICT))


def write_predictions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write ``acct,label`` (label 1 for listed accounts that are on the
    alert list) as one ordered file and read it back."""
    _, alerts, predict = load_tables(spark, base_dir)
    flagged = acc.distinct_accounts(alerts).withColumn("label", F.lit(1))
    labelled = acc.align_predictions(predict, flagged, default=0)
    path = work_path(spark, "predictions")
    sinks.write_predictions(labelled, path)
    return sinks.read_predictions(spark, path)


# ---------------------------------------------------------------- cleaning

def clean_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed ledger under the default coercion rules."""
    return _clean(spark, base_dir)


def time_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed ledger with hour, night and weekend flags."""
    return time_flags(_clean(spark, base_dir))


def sanitize_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount statistics over the universe with NULL/NaN/inf replaced by 0."""
    ledger, alerts, predict = load_tables(spark, base_dir)
    cols = ["total_send_amt", "avg_send_amt", "max_send_amt", "min_send_amt",
            "total_recv_amt", "avg_recv_amt", "max_recv_amt", "min_recv_amt"]
    stats = agg.account_aggregates(
        agg.transfer_legs(clean_transactions(ledger)), cols).select("acct", *cols)
    universe = acc.account_universe(ledger, alerts, predict)
    return sanitize_features(universe.join(stats, "acct", "left"))


# ---------------------------------------------------------------- accounts

def account_universe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    ledger, alerts, predict = load_tables(spark, base_dir)
    return acc.account_universe(ledger, alerts, predict)


def account_type_pairs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return acc.account_type_pairs(_ledger(spark, base_dir))


def resolve_account_type_job(spark: SparkSession, base_dir: str) -> DataFrame:
    ledger, alerts, predict = load_tables(spark, base_dir)
    return acc.resolve_account_type(ledger, alerts, predict)


def account_type_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return acc.account_type_conflicts(_ledger(spark, base_dir))


def training_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, predict = load_tables(spark, base_dir)
    return acc.training_accounts(features_table(spark, base_dir), predict).select("acct", "acct_type")


def label_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, alerts, predict = load_tables(spark, base_dir)
    training = acc.training_accounts(features_table(spark, base_dir), predict)
    return acc.label_accounts(training, alerts).select("acct", "label")


def scoring_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, predict = load_tables(spark, base_dir)
    return acc.scoring_accounts(features_table(spark, base_dir), predict).select(
        "acct", "acct_type", STAND_IN_SCORE)


def _stand_in_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, predict = load_tables(spark, base_dir)
    scoring = acc.scoring_accounts(features_table(spark, base_dir), predict)
    return scoring.select("acct", (F.col(STAND_IN_SCORE) >= STAND_IN_CUT).cast("int").alias("label"))


def align_predictions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, predict = load_tables(spark, base_dir)
    return acc.align_predictions(predict, _stand_in_scored(spark, base_dir), default=0)


def labelled_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aligned feature rows of home-bank accounts not on the prediction list,
    with their 0/1 alert label (not written)."""
    _, alerts, predict = load_tables(spark, base_dir)
    training = acc.training_accounts(features_table(spark, base_dir), predict)
    return acc.label_accounts(training, alerts).select("acct", *feat.FEATURE_COLUMNS, "label")


def labelled_training_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the labelled training table and read it back."""
    return sinks.materialize(spark, labelled_training_table(spark, base_dir),
                             work_path(spark, "training"))


# ---------------------------------------------------------------- aggregates

def amount_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_account(spark, base_dir, [
        "total_send_amt", "avg_send_amt", "max_send_amt", "min_send_amt",
        "total_recv_amt", "avg_recv_amt", "max_recv_amt", "min_recv_amt"])


def amount_spread_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_account(spark, base_dir, ["std_send_amt", "send_count", "std_recv_amt", "recv_count"])


def night_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_account(spark, base_dir, ["night_send_count", "night_recv_count"])


def weekend_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_account(spark, base_dir, ["weekend_send_count", "weekend_recv_count"])


def self_transfer_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_account(spark, base_dir, ["self_txn_count", "self_txn_recv_count"])


def cross_bank_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_account(spark, base_dir, ["cross_bank_send_count", "cross_bank_recv_count"])


def foreign_currency_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_account(spark, base_dir, ["foreign_send_count", "foreign_recv_count"])


def activity_dates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_account(spark, base_dir, [
        "first_send_date", "last_send_date", "first_recv_date", "last_recv_date"])


def large_amount_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_account(spark, base_dir, ["large_send_count", "large_recv_count"])


def small_amount_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _per_account(spark, base_dir, ["small_send_count", "small_recv_count"])


def channel_diversity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    legs = agg.transfer_legs(_clean(spark, base_dir))
    sides = agg.account_aggregates(legs, ["send_rows", "recv_rows"])
    counts = agg.channel_counts(legs)
    joined = sides.join(counts, "acct", "left")

    def guard(rows: str, value: str):
        return F.when(F.col(rows).isNull(), F.lit(None).cast("long")).otherwise(
            F.coalesce(F.col(value), F.lit(0).cast("long")))

    return joined.select(
        "acct",
        guard("send_rows", "channel_diversity_send").alias("channel_diversity_send"),
        guard("recv_rows", "channel_diversity_recv").alias("channel_diversity_recv"))


def distinct_counterparties_job(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = _clean(spark, base_dir)
    sides = agg.account_aggregates(agg.transfer_legs(clean), ["send_rows", "recv_rows"])
    legs = agg.pair_legs(agg.pair_totals(agg.with_account_keys(clean, "from_acct", "to_acct")))
    degrees = legs.groupBy(F.col("acct").alias(agg.KEY)).agg(
        F.count_if(F.col("is_send")).cast("long").alias("_out"),
        F.count_if(~F.col("is_send")).cast("long").alias("_in"))
    joined = sides.withColumn(agg.KEY, agg.account_key("acct")).join(degrees, agg.KEY, "left")
    return joined.select(
        "acct",
        F.when(F.col("send_rows").isNull(), F.lit(None).cast("long"))
         .otherwise(F.coalesce("_out", F.lit(0).cast("long"))).alias("unique_recv_accts"),
        F.when(F.col("recv_rows").isNull(), F.lit(None).cast("long"))
         .otherwise(F.coalesce("_in", F.lit(0).cast("long"))).alias("unique_send_accts"))


def pair_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    pairs = agg.packed_pair_totals(_clean(spark, base_dir))
    return pairs.withColumns({c: unpack_id(c) for c in ("from_acct", "to_acct")})


def top_k_concentration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = _clean(spark, base_dir)
    pairs = agg.pair_totals(agg.with_account_keys(clean, "from_acct", "to_acct"))
    stats = agg.counterparty_stats(agg.pair_legs(pairs)).withColumnRenamed("acct", agg.KEY)
    return agg.account_names(clean).join(stats, agg.KEY).select(
        "acct", "top3_send_concentration", "top3_recv_concentration")


def top_counterparties_per_account_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return agg.top_counterparties(agg.packed_pair_totals(_clean(spark, base_dir)))


# ---------------------------------------------------------------- feature tables

def _derived_job(spark: SparkSession, base_dir: str, columns: list[str]) -> DataFrame:
    return features_table(spark, base_dir).select("acct", *columns)


def flow_ratios_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _derived_job(spark, base_dir, ["send_recv_ratio", "send_recv_count_ratio", "avg_txn_per_acct"])


def activity_frequency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _derived_job(spark, base_dir, ["txn_span", "txn_frequency"])


def behavior_ratios_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _derived_job(spark, base_dir, ["night_ratio", "cross_bank_ratio", "large_txn_ratio"])


def features_aligned_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the aligned feature table (one row per account) and read it back."""
    return sinks.materialize(spark, features_table(spark, base_dir), work_path(spark, "features"))


def features_enhanced_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.features_enhanced(_ledger(spark, base_dir))


def features_basic_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.features_basic(_ledger(spark, base_dir))


def assemble_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's 44 features packed into one ordered array."""
    table = features_table(spark, base_dir)
    return table.select(
        "acct", "acct_type",
        F.array(*[F.col(c).cast("double") for c in feat.FEATURE_COLUMNS]).alias("features"))


# ---------------------------------------------------------------- reports and decisions

def input_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    ledger, alerts, predict = load_tables(spark, base_dir)
    return ev.input_summary(ledger, alerts, predict, features_table(spark, base_dir),
                            len(feat.FEATURE_COLUMNS))


def class_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, predict = load_tables(spark, base_dir)
    table = features_table(spark, base_dir)
    labelled = labelled_training_table(spark, base_dir)
    return ev.class_balance(labelled, acc.scoring_accounts(table, predict), predict)


def prediction_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.prediction_summary(align_predictions_job(spark, base_dir))


def apply_threshold_job(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, predict = load_tables(spark, base_dir)
    scoring = acc.scoring_accounts(features_table(spark, base_dir), predict)
    return ev.apply_threshold(scoring.select("acct", F.col(STAND_IN_SCORE).alias("score")))


def _stand_in_training_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return labelled_training_table(spark, base_dir).select(
        F.col(STAND_IN_SCORE).alias("score"), "label")


def f1_score_job(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = _stand_in_training_scores(spark, base_dir).withColumn(
        "prediction", (F.col("score") >= STAND_IN_CUT).cast("int"))
    return ev.f1_score(scored)


def f1_threshold_curve_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.f1_threshold_curve(_stand_in_training_scores(spark, base_dir))


def tune_threshold_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.tune_threshold(_stand_in_training_scores(spark, base_dir))


# ---------------------------------------------------------------- models

def _model_inputs(spark: SparkSession, base_dir: str):
    """Written labelled training table and the listed accounts' feature rows."""
    from muleguard.operators.features import FEATURE_COLUMNS
    _, _, predict = load_tables(spark, base_dir)
    features = sinks.materialize(spark, features_table(spark, base_dir), work_path(spark, "features"))
    training = acc.label_accounts(acc.training_accounts(features, predict), load_tables(spark, base_dir)[1])
    training = sinks.materialize(spark, training.select("acct", *FEATURE_COLUMNS, "label"),
                                 work_path(spark, "training"))
    scoring = acc.scoring_accounts(features, predict).select("acct", *FEATURE_COLUMNS)
    return training, scoring, list(FEATURE_COLUMNS)


def _fit_score_job(spark: SparkSession, base_dir: str, spec_of, threshold: float,
                   strict: bool) -> DataFrame:
    from muleguard.operators import models as mdl
    training, scoring, cols = _model_inputs(spark, base_dir)
    return mdl.fit_and_score(training, scoring, spec_of(len(cols)), cols, threshold, strict)


def random_forest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Default 100-tree forest; label is the likelier class."""
    from muleguard.operators import models as mdl
    return _fit_score_job(spark, base_dir, mdl.random_forest_spec, 0.5, True)


def decision_tree_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """One unlimited-depth tree on home-bank training accounts."""
    from muleguard.operators import models as mdl
    return _fit_score_job(spark, base_dir, lambda n: mdl.decision_tree_spec(), 0.5, True)


def weighted_forest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class-weighted 300-tree forest of depth 10, labelled at 0.2."""
    from muleguard.operators import models as mdl
    return _fit_score_job(spark, base_dir, mdl.weighted_forest_spec, 0.2, False)


def balanced_forest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """500 trees grown on class-balanced samples, labelled at 0.5."""
    from muleguard.operators import models as mdl
    return _fit_score_job(spark, base_dir, mdl.balanced_forest_spec, 0.5, False)


def score_accounts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert probability of every listed account under the balanced forest."""
    return balanced_forest_job(spark, base_dir)


def subsample_weighted_forest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """600 unlimited-depth trees with balanced class weights."""
    from muleguard.operators import models as mdl
    return _fit_score_job(spark, base_dir, mdl.subsample_weighted_forest_spec, 0.5, False)


def tuned_classifier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split, fit, tune the threshold, refit, label the listed accounts."""
    from muleguard.plans.pipelines import tuned_classifier
    training, scoring, cols = _model_inputs(spark, base_dir)
    return tuned_classifier(training, scoring, cols).scored


def validation_f1_aligned_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out F1 and threshold of the validation stage."""
    from muleguard.operators import models as mdl
    from muleguard.plans.pipelines import validate
    training, _, cols = _model_inputs(spark, base_dir)
    r = validate(training, cols, mdl.balanced_forest_spec(len(cols)))
    return spark.createDataFrame(
        [(r.threshold, r.f1, r.rows, r.positives)],
        "threshold double, f1 double, validation_rows long, validation_positives long")


def stratified_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from muleguard.operators import sampling as smp
    training, _, _ = _model_inputs(spark, base_dir)
    return smp.stratified_split(training.select("acct", "label")).select(
        "acct", F.col("label").cast("int").alias("label"), "is_validation")


def class_weights_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from muleguard.operators import sampling as smp
    training, _, _ = _model_inputs(spark, base_dir)
    return smp.class_weights(training.select("acct", "label")).select(
        "acct", F.col("label").cast("int").alias("label"), F.col("weight").cast("double"))


def standardize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training and listed rows rescaled with training statistics."""
    from muleguard.operators import sampling as smp
    training, scoring, cols = _model_inputs(spark, base_dir)
    train, score = smp.standardize(training.drop("label"), scoring, cols)
    return (train.select("acct", F.lit("train").alias("role"), "features")
            .unionByName(score.select("acct", F.lit("score").alias("role"), "features")))


def _smote_job(spark: SparkSession, base_dir: str, method: str) -> DataFrame:
    from muleguard.operators import sampling as smp
    training, scoring, cols = _model_inputs(spark, base_dir)
    train, _ = smp.standardize(training, scoring, cols)
    return smp.smote(train.select("acct", "label", "features"), method=method)


def smote_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardized training rows balanced with exact-neighbour SMOTE."""
    return _smote_job(spark, base_dir, "exact")


def approx_smote_neighbours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standardized training rows balanced with approximate-neighbour SMOTE."""
    return _smote_job(spark, base_dir, "approximate")


def feature_importance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 15 most important features of the weighted forest fitted after
    standardization and SMOTE."""
    from muleguard.plans.pipelines import importance_table, rebalanced_weighted_forest
    training, scoring, cols = _model_inputs(spark, base_dir)
    model, _ = rebalanced_weighted_forest(spark, training, scoring, cols)
    return importance_table(spark, model, cols)


# ---------------------------------------------------------------- pipelines

def aligned_alert_prediction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default end-to-end prediction; writes features and result file."""
    from muleguard.plans.pipelines import aligned_alert_prediction
    ledger, alerts, predict = load_tables(spark, base_dir)
    return aligned_alert_prediction(spark, ledger, alerts, predict,
                                    work_path(spark, "result"), work_path(spark, "features"))


def enhanced_alert_prediction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from muleguard.plans.pipelines import enhanced_alert_prediction
    ledger, alerts, predict = load_tables(spark, base_dir)
    return enhanced_alert_prediction(spark, ledger, alerts, predict, work_path(spark, "result"),
                                     work_path(spark, "importances")).predictions


def basic_alert_prediction_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from muleguard.plans.pipelines import basic_alert_prediction
    ledger, alerts, predict = load_tables(spark, base_dir)
    return basic_alert_prediction(spark, ledger, alerts, predict, work_path(spark, "result"))


def counterparty_alert_exposure_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account, distinct alert accounts it dealt with and the amounts."""
    ledger, alerts, _ = load_tables(spark, base_dir)
    return acc.counterparty_alert_exposure(agg.pair_totals(clean_transactions(ledger)), alerts)
