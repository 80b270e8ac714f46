"""Per-account aggregates over the ledger.

Every transfer is exploded into two *legs*, one for the sender (``is_send``
true, counterparty = receiver) and one for the receiver. Legs with a NULL
account are dropped, so a transfer with one missing end still counts for the
account at its other end. All per-account features then come from one
``groupBy('acct')`` of conditional aggregates; every aggregate is partially
aggregated before the shuffle, so an account that holds a large share of the
ledger sends one buffer per map task, not its rows.

Each named aggregate is NULL for an account without legs on that side.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from muleguard.functions.flags import (
    OTHER_BANK_CODE,
    SELF_TRANSFER_FLAG,
    flag_equals,
    hour_of,
    is_foreign,
    is_night,
    is_weekend,
)
from muleguard.functions.parsing import code_rank, pack_id, safe_divide, unpack_id, zero_if_null

LARGE_FACTOR = 2.0
SMALL_FACTOR = 0.1
SMALL_FLOOR = 1e-9
TOP_K = 3
# Channels that are told apart by the bits of one long.
COMMON_CHANNELS = 64
KEY = "acct_key"


def ledger_mean(clean: DataFrame, empty_value: float | None = 0.0) -> DataFrame:
    """One-row table ``(_mean)``: the mean amount over all ledger rows,
    NULL ids included. Missing amounts are skipped; ``empty_value`` stands in
    when there is no amount at all."""
    mean = F.avg("txn_amt")
    if empty_value is not None:
        mean = F.coalesce(mean, F.lit(float(empty_value)))
    return clean.agg(mean.alias("_mean"))


def transfer_legs(clean: DataFrame) -> DataFrame:
    """Explode cleaned transfers into sender and receiver legs.

    Columns: ``acct, is_send, cp, own_type, cp_type, amt, txn_date, is_night,
    is_weekend, is_self, is_foreign, channel, is_cross_bank``. The explode
    runs inside the scan's stage, so the ledger is read once per branch.
    """
    hour = hour_of("txn_time")
    cols = [
        F.col("txn_amt").alias("amt"),
        F.col("txn_date"),
        is_night(hour).alias("is_night"),
        is_weekend("txn_date").alias("is_weekend"),
        flag_equals("is_self_txn", SELF_TRANSFER_FLAG).alias("is_self"),
        is_foreign("currency_type").alias("is_foreign"),
        F.col("channel_type").alias("channel"),
    ]
    send = F.struct(
        F.col("from_acct").alias("acct"), F.lit(True).alias("is_send"),
        F.col("to_acct").alias("cp"), F.col("from_acct_type").alias("own_type"),
        F.col("to_acct_type").alias("cp_type"))
    recv = F.struct(
        F.col("to_acct").alias("acct"), F.lit(False).alias("is_send"),
        F.col("from_acct").alias("cp"), F.col("to_acct_type").alias("own_type"),
        F.col("from_acct_type").alias("cp_type"))
    legs = clean.select(F.explode(F.array(send, recv)).alias("_leg"), *cols)
    legs = legs.select("_leg.*", *[c for c in legs.columns if c != "_leg"])
    legs = legs.withColumn(
        "is_cross_bank", F.coalesce((F.col("cp_type") == OTHER_BANK_CODE).cast("int"), F.lit(0)))
    return legs.where(F.col("acct").isNotNull())


def with_amount_bands(legs: DataFrame, mean: DataFrame | Column, large_factor: float = LARGE_FACTOR,
                      small_factor: float = SMALL_FACTOR,
                      small_floor: float | None = SMALL_FLOOR) -> DataFrame:
    """Add ``is_large`` (amount > 2 x ledger mean) and ``is_small`` (amount
    below a tenth of it, floored at ``small_floor``) to legs.

    ``mean`` is the one-row table of :func:`ledger_mean`, used as a scalar
    subquery, so a result that needs neither flag does not read the ledger for it;
    or a column, where legs differ in the mean that they are compared with.
    """
    amt = F.col("amt")
    mean = mean if isinstance(mean, Column) else mean.scalar()
    large_cut = mean * F.lit(large_factor)
    small_cut = mean * F.lit(small_factor)
    if small_floor is not None:
        small_cut = F.greatest(small_cut, F.lit(small_floor))
    return legs.select(
        *[F.col(c) for c in legs.columns],
        F.coalesce((amt > large_cut).cast("int"), F.lit(0)).alias("is_large"),
        F.coalesce((amt < small_cut).cast("int"), F.lit(0)).alias("is_small"))


def _on(side: str, value: Column) -> Column:
    cond = F.col("is_send") if side == "send" else ~F.col("is_send")
    return F.when(cond, value)


def _count(side: str, flag: str) -> Column:
    return F.sum(_on(side, F.col(flag).cast("long")))


def _has_amount() -> Column:
    return F.col("amt").isNotNull().cast("long")


def _linked_total(side: str) -> Column:
    return F.sum(_on(side, F.when(F.col("cp").isNotNull(), F.col("amt"))))


def _total(side: str) -> Column:
    """Transfers without a counterparty are added up apart: the rest is what the
    account's pair totals sum to."""
    linked, other = _linked_total(side), F.sum(_on(side, F.when(F.col("cp").isNull(), F.col("amt"))))
    return F.coalesce(linked + other, linked, other)


def _links_over_amounts(side: str) -> Column:
    """Legs with a counterparty less legs with an amount; NULL, which takes no room in a
    shuffle, where every leg has both."""
    more = F.col("cp").isNotNull().cast("long") - _has_amount()
    return F.sum(_on(side, F.when(more != 0, more)))


def _mean(side: str) -> Column:
    """Built from the total and the count, so that these are not sent twice."""
    return safe_divide(_total(side), F.sum(_on(side, _has_amount())))


# Named per-account aggregates over legs. NULL when the account has no legs
# on that side, 0 when it has legs but none qualify.
LEG_AGGREGATES: dict[str, Callable[[], Column]] = {
    "total_send_amt": lambda: _total("send"),
    "avg_send_amt": lambda: _mean("send"),
    "std_send_amt": lambda: F.stddev_samp(_on("send", F.col("amt"))),
    "max_send_amt": lambda: F.max(_on("send", F.col("amt"))),
    "min_send_amt": lambda: F.min(_on("send", F.col("amt"))),
    "send_count": lambda: F.sum(_on("send", _has_amount())),
    "total_recv_amt": lambda: _total("recv"),
    "avg_recv_amt": lambda: _mean("recv"),
    "std_recv_amt": lambda: F.stddev_samp(_on("recv", F.col("amt"))),
    "max_recv_amt": lambda: F.max(_on("recv", F.col("amt"))),
    "min_recv_amt": lambda: F.min(_on("recv", F.col("amt"))),
    "recv_count": lambda: F.sum(_on("recv", _has_amount())),
    "night_send_count": lambda: _count("send", "is_night"),
    "night_recv_count": lambda: _count("recv", "is_night"),
    "weekend_send_count": lambda: _count("send", "is_weekend"),
    "weekend_recv_count": lambda: _count("recv", "is_weekend"),
    "self_txn_count": lambda: _count("send", "is_self"),
    "self_txn_recv_count": lambda: _count("recv", "is_self"),
    "cross_bank_send_count": lambda: _count("send", "is_cross_bank"),
    "cross_bank_recv_count": lambda: _count("recv", "is_cross_bank"),
    "foreign_send_count": lambda: _count("send", "is_foreign"),
    "foreign_recv_count": lambda: _count("recv", "is_foreign"),
    "first_send_date": lambda: F.min(_on("send", F.col("txn_date"))),
    "last_send_date": lambda: F.max(_on("send", F.col("txn_date"))),
    "first_recv_date": lambda: F.min(_on("recv", F.col("txn_date"))),
    "last_recv_date": lambda: F.max(_on("recv", F.col("txn_date"))),
    "large_send_count": lambda: _count("send", "is_large"),
    "large_recv_count": lambda: _count("recv", "is_large"),
    "small_send_count": lambda: _count("send", "is_small"),
    "small_recv_count": lambda: _count("recv", "is_small"),
    # Helpers: legs per side, and the smallest bank code seen for the account.
    "send_rows": lambda: F.sum(_on("send", F.lit(1).cast("long"))),
    "recv_rows": lambda: F.sum(_on("recv", F.lit(1).cast("long"))),
    "min_code": lambda: F.min(code_rank("own_type")),
    # Helpers of :func:`linked_counterparties`.
    "linked_send_amt": lambda: _linked_total("send"),
    "linked_recv_amt": lambda: _linked_total("recv"),
    "send_links_over_amounts": lambda: _links_over_amounts("send"),
    "recv_links_over_amounts": lambda: _links_over_amounts("recv"),
    # Common channels used, each a bit (:func:`channel_bit`).
    "send_channels": lambda: F.bit_or(_on("send", F.col("channel_bit"))),
    "recv_channels": lambda: F.bit_or(_on("recv", F.col("channel_bit"))),
}


def account_key(account: str | Column) -> Column:
    """A 16-byte digest that stands for an account id where only equality counts.

    Ids are long texts that hardly compress, and one transfer shows up in several
    shuffles; two different ids never share a digest in practice (128 bits)."""
    return F.unhex(F.md5(account))


def with_account_keys(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with the account ids in ``columns`` replaced by their keys."""
    return df.withColumns({c: account_key(c) for c in columns})


def account_aggregates(legs: DataFrame, names: Iterable[str]) -> DataFrame:
    """``groupBy('acct')`` of the named aggregates of :data:`LEG_AGGREGATES`."""
    names = list(names)
    return legs.groupBy("acct").agg(*[LEG_AGGREGATES[n]().alias(n) for n in names])


def pair_totals(clean: DataFrame) -> DataFrame:
    """Total amount and number of transfers per directed (sender, receiver)
    pair, both ends non-NULL. A pair whose amounts are all missing totals 0."""
    return (clean
            .where(F.col("from_acct").isNotNull() & F.col("to_acct").isNotNull())
            .groupBy("from_acct", "to_acct")
            .agg(F.coalesce(F.sum("txn_amt"), F.lit(0.0)).alias("total_amt"),
                 F.count(F.lit(1)).alias("n_txn")))


def pair_legs(pairs: DataFrame) -> DataFrame:
    """Each pair seen from both ends: ``(acct, is_send, cp)`` and the pair's totals."""
    send = F.struct(F.col("from_acct").alias("acct"), F.lit(True).alias("is_send"),
                    F.col("to_acct").alias("cp"))
    recv = F.struct(F.col("to_acct").alias("acct"), F.lit(False).alias("is_send"),
                    F.col("from_acct").alias("cp"))
    totals = [c for c in pairs.columns if c not in ("from_acct", "to_acct")]
    return pairs.select(F.explode(F.array(send, recv)).alias("_p"), *totals).select("_p.*", *totals)


def leg_totals(legs: DataFrame) -> DataFrame:
    """Pair totals of a selection of legs: ``(acct, is_send, cp, total_amt, n_txn)``."""
    return (legs.where(F.col("cp").isNotNull()).groupBy("acct", "is_send", "cp")
            .agg(F.coalesce(F.sum("amt"), F.lit(0.0)).alias("total_amt"), F.count(F.lit(1)).alias("n_txn")))


def account_names(clean: DataFrame) -> DataFrame:
    """``(acct_key, acct)`` of every account at either end of a transfer between two known ones."""
    ends = (clean.where(F.col("from_acct").isNotNull() & F.col("to_acct").isNotNull())
            .select(F.explode(F.array("from_acct", "to_acct")).alias("acct")).distinct())
    return ends.select(account_key("acct").alias(KEY), "acct")


def ranked_counterparties(pairs: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` largest of every (account, side), from pair totals seen from both ends.

    The rank is filtered directly, so Spark plans a group limit: each map
    task forwards at most ``k`` rows per (account, side) before the shuffle,
    which keeps hub accounts with millions of counterparties cheap.
    Ties are broken by counterparty id in byte order.
    """
    w = Window.partitionBy("acct", "is_send").orderBy(F.desc("total_amt"), F.asc("cp"))
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def packed_pair_totals(clean: DataFrame) -> DataFrame:
    """:func:`pair_totals` with packed ids (:func:`pack_id`)."""
    return pair_totals(clean.withColumns({c: pack_id(c) for c in ("from_acct", "to_acct")}))


def top_counterparties(packed: DataFrame, k: int = TOP_K) -> DataFrame:
    """``(acct, direction, rank, counterparty, total_amt)`` for ranks 1 to k, from
    :func:`packed_pair_totals`.

    Packed ids do not sort as texts, so the first cut keeps all pairs that tie with the
    k-th; the few that are left are ranked by their ids.
    """
    side = Window.partitionBy("acct", "is_send")
    near = (pair_legs(packed).withColumn("_r", F.rank().over(side.orderBy(F.desc("total_amt"))))
            .where(F.col("_r") <= k).withColumn("cp", unpack_id("cp")))
    return ranked_counterparties(near, k).select(
        unpack_id("acct").alias("acct"),
        F.when(F.col("is_send"), F.lit("send")).otherwise(F.lit("recv")).alias("direction"),
        F.col("rank").cast("int").alias("rank"),
        F.col("cp").alias("counterparty"),
        "total_amt")


def _largest_totals(legs: DataFrame, k: int) -> DataFrame:
    """``(acct, _send_top, _recv_top)``: the sum of the ``k`` largest pair totals of each side."""
    # Equal totals add up the same whichever is kept, so the counterparty need not travel.
    largest = Window.partitionBy("acct", "is_send").orderBy(F.desc("total_amt"))
    return legs.withColumn("_r", F.row_number().over(largest)).where(F.col("_r") <= k).groupBy("acct").agg(
        F.sum(_on("send", F.col("total_amt"))).alias("_send_top"),
        F.sum(_on("recv", F.col("total_amt"))).alias("_recv_top"))


def counterparty_stats(legs: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per account: distinct counterparties and the top-k share of pair totals, from
    pair totals seen from both ends (:func:`pair_legs`, :func:`leg_totals`).

    Columns ``acct, unique_recv_accts, unique_send_accts,
    top3_send_concentration, top3_recv_concentration``; a side without pairs
    is NULL. The share is 0 unless the side's pair totals sum to a positive
    value. ``acct`` may hold ids or their keys (:func:`account_key`).
    """
    sides = legs.groupBy("acct").agg(
        F.sum(_on("send", F.lit(1).cast("long"))).alias("unique_recv_accts"),
        F.sum(_on("recv", F.lit(1).cast("long"))).alias("unique_send_accts"),
        F.sum(_on("send", F.col("total_amt"))).alias("_send_sum"),
        F.sum(_on("recv", F.col("total_amt"))).alias("_recv_sum"))
    joined = sides.join(_largest_totals(legs, k), "acct", "left")

    def share(top_col: str, sum_col: str) -> Column:
        return (F.when(F.col(sum_col).isNull(), F.lit(None).cast("double"))
                .when(F.col(sum_col) > 0, safe_divide(top_col, sum_col))
                .otherwise(F.lit(0.0)))

    return joined.select(
        "acct", "unique_recv_accts", "unique_send_accts",
        share("_send_top", "_send_sum").alias("top3_send_concentration"),
        share("_recv_top", "_recv_sum").alias("top3_recv_concentration"))


def linked_counterparties(core: DataFrame, pairs: DataFrame, k: int = TOP_K) -> DataFrame:
    """``core`` with the columns of :func:`counterparty_stats`, for accounts whose legs are
    aggregated already (``core``, under :data:`KEY`, with the helpers named in
    :data:`LEG_AGGREGATES`).

    An account has as many counterparties as transfers with one, less the repeats within a
    pair. So only pairs with repeats are sent to their accounts to be counted, not all pairs.
    """
    # True for every pair: with both columns in use on both sides, Spark shuffles the pairs once.
    pairs = pairs.where((F.col("n_txn") >= 1) & (F.col("total_amt") >= float("-inf")))
    repeats = pairs.where(F.col("n_txn") > 1).groupBy("acct").agg(
        F.sum(_on("send", F.col("n_txn") - 1)).alias("_send_repeats"),
        F.sum(_on("recv", F.col("n_txn") - 1)).alias("_recv_repeats"))
    joined = (core.join(_largest_totals(pairs, k).withColumnRenamed("acct", KEY), KEY, "left")
              .join(repeats.withColumnRenamed("acct", KEY), KEY, "left"))

    def degree(side: str) -> Column:
        return (F.col(f"{side}_count") + zero_if_null(f"{side}_links_over_amounts")
                - zero_if_null(f"_{side}_repeats"))

    def share(side: str) -> Column:
        total = F.col(f"linked_{side}_amt")
        return F.when(degree(side) > 0, F.when(total > 0, safe_divide(f"_{side}_top", total)).otherwise(F.lit(0.0)))

    return joined.withColumns({
        "unique_recv_accts": degree("send"), "unique_send_accts": degree("recv"),
        "top3_send_concentration": share("send"), "top3_recv_concentration": share("recv")})


def channel_counts(legs: DataFrame) -> DataFrame:
    """Distinct non-NULL channel texts per account and side, compared exactly.

    The (account, side, channel) triples are de-duplicated first, with a
    partial aggregate on each map task, and only then counted per account;
    an exact count with no unbounded sets held per account.
    """
    triples = (legs.where(F.col("channel").isNotNull())
               .select("acct", "is_send", "channel").distinct())
    return triples.groupBy("acct").agg(
        F.sum(_on("send", F.lit(1).cast("long"))).alias("channel_diversity_send"),
        F.sum(_on("recv", F.lit(1).cast("long"))).alias("channel_diversity_recv"))


def common_channels(clean: DataFrame, most: int = COMMON_CHANNELS) -> Column:
    """The most frequent channel texts of the ledger as one array, a scalar subquery."""
    counted = clean.where(F.col("channel_type").isNotNull()).groupBy("channel_type").count()
    return (counted.orderBy(F.desc("count"), "channel_type").limit(most)
            .agg(F.collect_list("channel_type").alias("_channels")).scalar())


def channel_bit(channels: Column) -> Column:
    """A leg's channel as a bit of its own, NULL unless it is one of ``channels``.

    An account's bits fit into its row of partial aggregates, so its channels need no
    shuffle of their own."""
    at = F.array_position(channels, F.col("channel"))
    return F.when(at > 0, F.call_function("shiftleft", F.lit(1).cast("long"), (at - 1).cast("int")))


def rare_channel_counts(legs: DataFrame, channels: Column) -> DataFrame:
    """:func:`channel_counts` of the channels that are not among ``channels``."""
    return channel_counts(legs.where(F.array_position(channels, F.col("channel")) == 0))
