"""Activity over time: transfers per account and day, busy weeks and quiet spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from muleguard.operators.aggregates import transfer_legs

WEEK = 7


def daily_activity(clean: DataFrame) -> DataFrame:
    """(acct, day, send_count, total_send_amt, recv_count, total_recv_amt) for each day
    on which an account sent or received. Transfers without a readable day are day 0."""
    send = F.col("is_send")
    return transfer_legs(clean).groupBy("acct", F.col("txn_date").alias("day")).agg(
        F.count_if(send).alias("send_count"),
        F.coalesce(F.sum(F.when(send, F.col("amt"))), F.lit(0.0)).alias("total_send_amt"),
        F.count_if(~send).alias("recv_count"),
        F.coalesce(F.sum(F.when(~send, F.col("amt"))), F.lit(0.0)).alias("total_recv_amt"))


def burst_dormancy(daily: DataFrame) -> DataFrame:
    """Per account, its busiest seven days and its quiet spells, from :func:`daily_activity`.

    Day 0 stands for an unknown day and is left out. The busiest seven days start on an
    active day; the earliest start wins ties. An account has one row a day here, so its
    window holds as many rows as there are days, however many transfers it has.
    """
    known = daily.where("day <> 0").select(
        "acct", "day", (F.col("send_count") + F.col("recv_count")).alias("n"),
        (F.col("total_send_amt") + F.col("total_recv_amt")).alias("amt"))
    by_day = Window.partitionBy("acct").orderBy("day")
    week = by_day.rangeBetween(0, WEEK - 1)
    days = known.select(
        "acct", "day", "n", F.sum("n").over(week).alias("week_n"), F.sum("amt").over(week).alias("week_amt"),
        (F.col("day") - F.lag("day").over(by_day) - 1).alias("quiet"))
    peak = F.max_by(F.struct("day", "week_n", "week_amt", "quiet"), F.struct("week_n", -F.col("day")))
    accounts = days.groupBy("acct").agg(
        F.count(F.lit(1)).alias("active_days"), peak.alias("peak"), F.sum("n").alias("all_n"),
        F.coalesce(F.max("quiet"), F.lit(0)).cast("long").alias("longest_gap"), F.max("day").alias("last_day"))
    latest = known.agg(F.max("day"))
    return accounts.select(
        "acct", "active_days", F.col("peak.day").alias("peak_start"), F.col("peak.week_n").alias("peak_count"),
        F.col("peak.week_amt").alias("peak_amt"), (F.col("peak.week_n") / F.col("all_n")).alias("peak_share"),
        F.col("peak.quiet").alias("quiet_before_peak"), "longest_gap",
        (latest.scalar() - F.col("last_day")).alias("dormant_days"))
