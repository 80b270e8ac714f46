"""Account feature tables.

Three presets share one implementation of the per-account aggregates:

* **aligned** (the default): 44 features for every known account (senders,
  receivers, alerted and listed accounts), missing amounts counted as 0,
  ratios derived from the unfilled aggregates and only then zero-filled, one
  resolved bank code per account.
* **enhanced**: the same 44 features for transacting accounts, missing amounts
  skipped, aggregates zero-filled *before* the ratios, one row per
  (account, bank code) pair.
* **basic**: eight amount statistics per (account, bank code) pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from muleguard.functions.parsing import (
    finite_or_zero,
    format_code,
    pack_id,
    safe_divide,
    unpack_id,
    zero_if_null,
)
from muleguard.functions.flags import HOME_BANK_CODE
from muleguard.operators.aggregates import (
    KEY,
    SMALL_FLOOR,
    account_aggregates,
    account_key,
    channel_bit,
    common_channels,
    leg_totals,
    ledger_mean,
    linked_counterparties,
    pair_legs,
    pair_totals,
    rare_channel_counts,
    transfer_legs,
    with_account_keys,
    with_amount_bands,
)
from muleguard.operators.cleaning import clean_transactions

# The 44 model features, in model-input order.
FEATURE_COLUMNS = (
    "total_send_amt", "avg_send_amt", "std_send_amt", "max_send_amt", "min_send_amt",
    "send_count", "unique_recv_accts",
    "total_recv_amt", "avg_recv_amt", "std_recv_amt", "max_recv_amt", "min_recv_amt",
    "recv_count", "unique_send_accts",
    "night_send_count", "night_recv_count", "weekend_send_count", "weekend_recv_count",
    "self_txn_count", "self_txn_recv_count",
    "cross_bank_send_count", "cross_bank_recv_count", "foreign_send_count", "foreign_recv_count",
    "channel_diversity_send", "channel_diversity_recv",
    "first_send_date", "last_send_date", "first_recv_date", "last_recv_date",
    "top3_send_concentration", "top3_recv_concentration",
    "large_send_count", "large_recv_count", "small_send_count", "small_recv_count",
    "send_recv_ratio", "send_recv_count_ratio", "avg_txn_per_acct",
    "txn_span", "txn_frequency",
    "night_ratio", "cross_bank_ratio", "large_txn_ratio",
)

# The eight amount features of the basic preset, in model-input order.
BASIC_FEATURE_COLUMNS = (
    "max_send_amt", "min_send_amt", "avg_send_amt",
    "max_recv_amt", "min_recv_amt", "avg_recv_amt",
    "total_send_amt", "total_recv_amt",
)

# Feature columns stored as integers; all others are doubles.
INTEGER_FEATURES = frozenset({
    "send_count", "unique_recv_accts", "recv_count", "unique_send_accts",
    "night_send_count", "night_recv_count", "weekend_send_count", "weekend_recv_count",
    "self_txn_count", "self_txn_recv_count", "cross_bank_send_count", "cross_bank_recv_count",
    "foreign_send_count", "foreign_recv_count", "channel_diversity_send",
    "channel_diversity_recv", "first_send_date", "last_send_date", "first_recv_date",
    "last_recv_date", "large_send_count", "large_recv_count", "small_send_count",
    "small_recv_count", "txn_span",
})

DERIVED_FEATURES = (
    "send_recv_ratio", "send_recv_count_ratio", "avg_txn_per_acct",
    "txn_span", "txn_frequency", "night_ratio", "cross_bank_ratio", "large_txn_ratio",
)

# Aggregates that come straight from the legs' single groupBy.
LEG_FEATURES = tuple(
    c for c in FEATURE_COLUMNS
    if c not in DERIVED_FEATURES and c not in {
        "unique_recv_accts", "unique_send_accts", "channel_diversity_send",
        "channel_diversity_recv", "top3_send_concentration", "top3_recv_concentration"})


def _side_guard(count_col: str, value: str) -> Column:
    """NULL without legs on the side, else the value with NULL read as 0."""
    return F.when(F.col(count_col).isNull(), F.lit(None).cast("long")).otherwise(zero_if_null(value))


def raw_account_features(clean: DataFrame, mean: DataFrame, small_floor: float | None = SMALL_FLOOR,
                         listed: DataFrame | None = None) -> DataFrame:
    """The 36 aggregate features per transacting account, NULL for absent
    sides, plus ``min_code`` (the smallest bank code seen, as an integer) and the
    account's key. Accounts of ``listed`` (acct) without transfers have NULLs.

    Plan: one fused aggregate over legs, which also tells the common channels of an
    account; pair totals feed top-3 shares, and degrees where a pair repeats; any further channels are
    counted from triples. Pairs and triples outnumber the accounts, so they travel
    under the accounts' keys, and all three results are joined on the key.
    """
    banded = with_amount_bands(transfer_legs(clean), mean, small_floor=small_floor)
    if listed is not None:
        # A leg on neither side adds an account and changes no aggregate.
        banded = banded.unionByName(listed.select("acct"), allowMissingColumns=True)
    keyed = with_account_keys(clean, "from_acct", "to_acct")
    return _leg_features(banded, pair_legs(pair_totals(keyed)), transfer_legs(keyed), common_channels(clean))


def _leg_features(banded: DataFrame, pairs: DataFrame, legs: DataFrame, common: Column) -> DataFrame:
    """Features from legs with account ids and from pairs and legs with account keys;
    ``common`` are the channels of :func:`common_channels`.

    In a ledger in order of delivery an account's legs are spread over all map tasks, so
    nearly every leg becomes a row of partial aggregates: ids travel packed, and a side
    without legs is told by its count, which is then NULL.
    """
    core = account_aggregates(banded.withColumns({"acct": pack_id("acct"), "channel_bit": channel_bit(common)}),
                              [*LEG_FEATURES, "min_code", "send_channels", "recv_channels", "linked_send_amt",
                               "linked_recv_amt", "send_links_over_amounts", "recv_links_over_amounts"])
    rare = rare_channel_counts(legs, common).withColumnRenamed("acct", KEY)
    joined = (linked_counterparties(core.withColumn(KEY, account_key(unpack_id("acct"))), pairs)
              .join(rare, KEY, "left"))
    joined = joined.withColumns({
        f"channel_diversity_{side}": zero_if_null(F.bit_count(f"{side}_channels")) + zero_if_null(f"channel_diversity_{side}")
        for side in ("send", "recv")})
    return joined.select(
        unpack_id("acct").alias("acct"),
        *[F.col(c) for c in LEG_FEATURES],
        "unique_recv_accts", "unique_send_accts",
        _side_guard("send_count", "channel_diversity_send").alias("channel_diversity_send"),
        _side_guard("recv_count", "channel_diversity_recv").alias("channel_diversity_recv"),
        "top3_send_concentration", "top3_recv_concentration",
        "min_code", KEY,
    )


def flow_ratio_columns() -> list[Column]:
    """Send/receive amount and count ratios and amount per distinct receiver.
    NULL parts or a zero divisor give NULL, read as 0 once filled."""
    return [
        safe_divide("total_send_amt", F.col("total_recv_amt") + 1).alias("send_recv_ratio"),
        safe_divide("send_count", F.col("recv_count") + 1).alias("send_recv_count_ratio"),
        safe_divide("total_send_amt", F.col("unique_recv_accts") + 1).alias("avg_txn_per_acct"),
    ]


def activity_frequency_columns(variant: str = "aligned") -> list[Column]:
    """Sending span in days and transfers sent per day of span.

    ``aligned``: span = max(last - first, 0), NULL without sends.
    ``enhanced``: span = last - first + 1, on zero-filled dates.
    """
    if variant == "enhanced":
        span = (F.col("last_send_date") - F.col("first_send_date") + 1).cast("long")
    else:
        span = F.greatest(F.col("last_send_date") - F.col("first_send_date"), F.lit(0)).cast("long")
    return [span.alias("txn_span"),
            safe_divide("send_count", span + 1).alias("txn_frequency")]


def behavior_ratio_columns() -> list[Column]:
    """Shares of night, cross-bank and large transfers among those sent."""
    return [
        safe_divide("night_send_count", F.col("send_count") + 1).alias("night_ratio"),
        safe_divide("cross_bank_send_count", F.col("send_count") + 1).alias("cross_bank_ratio"),
        safe_divide("large_send_count", F.col("send_count") + 1).alias("large_txn_ratio"),
    ]


def _typed_filled(name: str) -> Column:
    if name in INTEGER_FEATURES:
        return zero_if_null(name).alias(name)
    return finite_or_zero(name).alias(name)


def _with_derived(df: DataFrame, variant: str) -> DataFrame:
    base = [F.col(c) for c in df.columns]
    step = df.select(*base, *flow_ratio_columns(), *behavior_ratio_columns())
    return step.select(*[F.col(c) for c in step.columns], *activity_frequency_columns(variant))


def account_lists(alerts: DataFrame, predict: DataFrame) -> DataFrame:
    """Distinct non-NULL accounts of the alert and prediction lists."""
    return (alerts.select("acct").unionByName(predict.select("acct"))
            .where(F.col("acct").isNotNull()).distinct())


def finish_aligned(raw: DataFrame, alerts: DataFrame, predict: DataFrame) -> DataFrame:
    """From per-account raw aggregates (NULL for absent sides, with
    ``min_code``) to the aligned table: add list-only accounts, derive the
    ratios from the unfilled values, then zero-fill and attach the bank code."""
    return _finished(raw.join(account_lists(alerts, predict), "acct", "full"))


def _finished(universe: DataFrame) -> DataFrame:
    derived = _with_derived(universe, "aligned")
    acct_type = F.coalesce(format_code("min_code"), F.lit(HOME_BANK_CODE))
    return derived.select("acct", *[_typed_filled(c) for c in FEATURE_COLUMNS],
                          acct_type.alias("acct_type"))


def features_aligned_from_clean(clean: DataFrame, alerts: DataFrame, predict: DataFrame) -> DataFrame:
    """The default feature table over cleaned transfers (amounts coerced to 0)."""
    return _finished(raw_account_features(clean, ledger_mean(clean, 0.0), SMALL_FLOOR, account_lists(alerts, predict)))


def features_aligned(ledger: DataFrame, alerts: DataFrame, predict: DataFrame) -> DataFrame:
    """44 features and one bank code for every account of the universe.

    ``ledger`` is the raw ledger from :func:`muleguard.sources.load_ledger`.
    Accounts only on a list have 44 zeros and bank code ``'01'``.
    """
    return features_aligned_from_clean(clean_transactions(ledger, coerce_amount=True), alerts, predict)


def features_before(clean: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Aligned features of the accounts in ``cutoffs`` (acct, cutoff_day), each from
    transfers before its own day only; accounts without any have zeros.

    Large and small amounts are measured against the mean of the whole ledger before
    that day. It comes from the ledger's totals per day, added up once for each
    distinct cutoff, so the ledger is not read again for every account.
    """
    by_day = clean.groupBy("txn_date").agg(F.sum("txn_amt").alias("_sum"), F.count("txn_amt").alias("_n"))
    means = (cutoffs.select("cutoff_day").distinct()
             .join(by_day, F.col("txn_date") < F.col("cutoff_day"), "left").groupBy("cutoff_day")
             .agg(F.coalesce(safe_divide(F.sum("_sum"), F.sum("_n")), F.lit(0.0)).alias("_mean")))
    legs = (transfer_legs(clean).join(cutoffs, "acct").where(F.col("txn_date") < F.col("cutoff_day"))
            .join(means, "cutoff_day"))
    keyed = with_account_keys(legs, "acct", "cp")
    raw = _leg_features(with_amount_bands(legs, F.col("_mean")), leg_totals(keyed), keyed, common_channels(clean))
    return _finished(cutoffs.select("acct").join(raw, "acct", "left"))


def account_type_pairs_from_clean(clean: DataFrame) -> DataFrame:
    """Distinct (account, padded bank code) pairs from both ends; a NULL code is a value."""
    legs = transfer_legs(clean)
    return legs.select("acct", F.col("own_type").alias("acct_type")).distinct()


def features_enhanced(ledger: DataFrame) -> DataFrame:
    """44 features for transacting accounts, one row per (account, code) pair.

    Missing amounts are skipped by amount aggregates, counts, pair totals and
    the large/small counts (whose cut-offs use the mean of present amounts);
    every aggregate is zero-filled before the ratios are derived.
    """
    clean = clean_transactions(ledger, coerce_amount=False)
    raw = raw_account_features(clean, ledger_mean(clean, None), small_floor=None)
    aggregate_cols = [c for c in FEATURE_COLUMNS if c not in DERIVED_FEATURES]
    filled = raw.select(KEY, *[_typed_filled(c) for c in aggregate_cols])
    derived = _with_derived(filled, "enhanced")
    table = derived.select(KEY, *[_typed_filled(c) for c in FEATURE_COLUMNS])
    pairs = account_type_pairs_from_clean(clean.withColumns({c: pack_id(c) for c in ("from_acct", "to_acct")}))
    return pairs.withColumn(KEY, account_key(unpack_id("acct"))).join(table, KEY).select(
        unpack_id("acct").alias("acct"), *FEATURE_COLUMNS, "acct_type")


def features_basic(ledger: DataFrame) -> DataFrame:
    """Eight amount statistics per (account, bank code) pair; missing amounts
    are skipped and a side without amounts gives zeros."""
    clean = clean_transactions(ledger, coerce_amount=False)
    legs = transfer_legs(clean)
    stats = account_aggregates(legs, BASIC_FEATURE_COLUMNS)
    stats = stats.select("acct", *[finite_or_zero(c).alias(c) for c in BASIC_FEATURE_COLUMNS])
    pairs = legs.select("acct", F.col("own_type").alias("acct_type")).distinct()
    return pairs.join(stats, "acct").select("acct", *BASIC_FEATURE_COLUMNS, "acct_type")
