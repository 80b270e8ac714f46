"""Account sets: the universe, bank codes, and the training / scoring / output
selections. Membership tests are semi, anti and outer joins on ``acct``;
adaptive execution broadcasts the lists when they are small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from muleguard.functions.flags import HOME_BANK_CODE
from muleguard.functions.parsing import code_rank, format_code, pad_code, parse_number


def _ledger_ends(ledger: DataFrame) -> DataFrame:
    """``(acct, code)`` for both ends of every transfer, NULL accounts dropped.
    One scan: each row is exploded into its two ends."""
    ends = F.explode(F.array(
        F.struct(F.col("from_acct").alias("acct"), F.col("from_acct_type").alias("code")),
        F.struct(F.col("to_acct").alias("acct"), F.col("to_acct_type").alias("code"))))
    return ledger.select(ends.alias("_e")).select("_e.*").where(F.col("acct").isNotNull())


def account_universe(ledger: DataFrame, alerts: DataFrame, predict: DataFrame) -> DataFrame:
    """Every distinct non-NULL sender, receiver, alerted and listed account."""
    accounts = (_ledger_ends(ledger).select("acct")
                .unionByName(alerts.select("acct"))
                .unionByName(predict.select("acct")))
    return accounts.where(F.col("acct").isNotNull()).distinct()


def account_type_pairs(ledger: DataFrame) -> DataFrame:
    """Distinct (account, bank code) pairs from both ends of every transfer,
    codes padded to two digits; a NULL code counts as one value."""
    return (_ledger_ends(ledger)
            .select("acct", pad_code("code").alias("acct_type"))
            .distinct())


def resolve_account_type(ledger: DataFrame, alerts: DataFrame, predict: DataFrame) -> DataFrame:
    """One bank code per universe account: the smallest code seen (as an
    integer, non-numeric codes counting as 99), written with two digits;
    ``'01'`` when no code was seen."""
    smallest = _ledger_ends(ledger).groupBy("acct").agg(F.min(code_rank("code")).alias("_min"))
    universe = account_universe(ledger, alerts, predict)
    return universe.join(smallest, "acct", "left").select(
        "acct", F.coalesce(format_code("_min"), F.lit(HOME_BANK_CODE)).alias("acct_type"))


def account_type_conflicts(ledger: DataFrame) -> DataFrame:
    """Accounts seen with two or more distinct non-NULL (padded) bank codes.

    Codes are counted per (account, code) first, with map-side partial
    aggregation, so the per-account code list holds only distinct codes.
    """
    per_code = (_ledger_ends(ledger)
                .select("acct", pad_code("code").alias("code"))
                .groupBy("acct", "code").agg(F.count(F.lit(1)).alias("_n")))
    per_acct = per_code.groupBy("acct").agg(
        F.sort_array(F.collect_list("code")).alias("codes"),
        F.count("code").cast("int").alias("n_codes"),
        F.sum("_n").cast("long").alias("n_rows"))
    return per_acct.where(F.col("n_codes") >= 2).select("acct", "codes", "n_codes", "n_rows")


def distinct_accounts(df: DataFrame) -> DataFrame:
    """The distinct non-NULL ``acct`` values of a list."""
    return df.select("acct").where(F.col("acct").isNotNull()).distinct()


def training_accounts(features: DataFrame, predict: DataFrame, home_only: bool = True) -> DataFrame:
    """Feature rows of accounts not on the prediction list; with ``home_only``
    only home-bank (``'01'``) accounts."""
    rows = features.join(distinct_accounts(predict), "acct", "left_anti")
    if home_only:
        rows = rows.where(F.col("acct_type") == HOME_BANK_CODE)
    return rows


def label_accounts(training: DataFrame, alerts: DataFrame) -> DataFrame:
    """``training`` with ``label`` 1 for accounts on the alert list, else 0."""
    flagged = distinct_accounts(alerts).withColumn("_alert", F.lit(1))
    return (training.join(flagged, "acct", "left")
            .withColumn("label", F.coalesce(F.col("_alert"), F.lit(0)).cast("int"))
            .drop("_alert"))


def alert_days(alerts: DataFrame) -> DataFrame:
    """``(acct, alert_day)`` per alerted account: its earliest readable event day as
    a whole number, NULL if none can be read."""
    return (alerts.where(F.col("acct").isNotNull()).groupBy("acct")
            .agg(F.min(parse_number("event_date").try_cast("long")).alias("alert_day")))


def scoring_accounts(features: DataFrame, predict: DataFrame) -> DataFrame:
    """Feature rows of accounts on the prediction list, any bank code."""
    return features.join(distinct_accounts(predict), "acct", "left_semi")


def align_predictions(predict: DataFrame, scored: DataFrame, default: int | None = 0) -> DataFrame:
    """One ``(row_id, acct, label)`` row per prediction-list row.

    An account with several scored rows contributes one label (the largest);
    listed accounts without a score get ``default``.
    """
    one_label = scored.groupBy("acct").agg(F.max(F.col("label").cast("int")).alias("_label"))
    label = F.col("_label")
    if default is not None:
        label = F.coalesce(label, F.lit(int(default)))
    return (predict.join(one_label, "acct", "left")
            .select("row_id", "acct", label.cast("int").alias("label")))


def counterparty_alert_exposure(pairs: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per account with at least one alerted counterparty: how many distinct
    alert accounts it sent to and received from, and the amounts involved.

    Built from pair totals (one row per directed pair), so a hub account's
    transfers arrive pre-aggregated; the join on the alerted end can still be
    skewed when a hub is itself alerted, which adaptive execution's skew-join
    splitting absorbs.
    """
    flagged = distinct_accounts(alerts)
    sent = (pairs.join(flagged.withColumnRenamed("acct", "to_acct"), "to_acct", "left_semi")
            .select(F.col("from_acct").alias("acct"), F.lit(True).alias("is_send"),
                    "total_amt", "n_txn"))
    received = (pairs.join(flagged.withColumnRenamed("acct", "from_acct"), "from_acct", "left_semi")
                .select(F.col("to_acct").alias("acct"), F.lit(False).alias("is_send"),
                        "total_amt", "n_txn"))
    legs = sent.unionByName(received)
    send, recv = F.col("is_send"), ~F.col("is_send")
    return legs.groupBy("acct").agg(
        F.count_if(send).cast("long").alias("alert_receivers"),
        F.coalesce(F.sum(F.when(send, F.col("total_amt"))), F.lit(0.0)).alias("amt_sent_to_alerts"),
        F.coalesce(F.sum(F.when(send, F.col("n_txn"))), F.lit(0)).cast("long").alias("txn_to_alerts"),
        F.count_if(recv).cast("long").alias("alert_senders"),
        F.coalesce(F.sum(F.when(recv, F.col("total_amt"))), F.lit(0.0)).alias("amt_received_from_alerts"),
        F.coalesce(F.sum(F.when(recv, F.col("n_txn"))), F.lit(0)).cast("long").alias("txn_from_alerts"))
