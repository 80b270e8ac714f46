"""The network around alert accounts, activity over time, features before an alert,
drift and repeated deliveries, on small ledgers with made-up transfers."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from muleguard.operators.activity import burst_dormancy, daily_activity
from muleguard.operators.cleaning import clean_transactions
from muleguard.operators.drift import feature_drift
from muleguard.operators.features import FEATURE_COLUMNS, features_aligned

import ledgers


def transfer(source: str, target: str, amount: str = "10", day: str = "1") -> tuple:
    return (source, "01", target, "01", "N", amount, day, "120000", "TWD", "01")


# HUB deals with everyone but E and F; Z and Y are alerted; E and F stand apart.
NETWORK = [transfer(a, b) for a, b in [
    ("A", "HUB"), ("A", "HUB"), ("HUB", "B"), ("Z", "HUB"), ("HUB", "Y"), ("A", "B"), ("B", "Z"), ("E", "F"),
    ("Z", "Z"), ("", "A"), ("HUB", "C"), ("C", "D")]]


def test_busiest_week_and_quiet_spells(spark):
    days = [("1", "5"), ("20", "1"), ("22", "2"), ("26", "4"), ("27", "8"), ("50", "3"), ("x", "100")]
    rows = [transfer("A", "B", amount, day) for day, amount in days] + [transfer("B", "B", "7", "53"), transfer("C", "", "1", "60")]
    daily = daily_activity(clean_transactions(ledgers.ledger(spark, rows)))
    by_day = {(r.acct, r.day): tuple(r)[2:] for r in daily.collect()}
    assert by_day["A", 0] == (1, 100.0, 0, 0.0) and by_day["B", 53] == (1, 7.0, 1, 7.0)
    got = {r.acct: tuple(r)[1:] for r in burst_dormancy(daily).collect()}
    # The weeks from day 20 (20, 22, 26) and from day 22 (22, 26, 27) tie with three transfers: the earlier one counts.
    assert got["A"] == (6, 20, 3, 7.0, 0.5, 18, 22, 10)
    assert got["B"] == (7, 20, 3, 7.0, 3 / 8, 18, 22, 7)
    assert got["C"] == (1, 60, 1, 1.0, 1.0, None, 0, 0)


def test_drift_matches_the_largest_gap_between_both_distributions(spark):
    pick = np.random.default_rng(4)
    one, two = pick.integers(0, 40, 300) / 7, pick.integers(5, 60, 170) / 7
    train = spark.createDataFrame([(float(x), 1, 0.0) for x in one], "a double, b long, c double")
    score = spark.createDataFrame([(float(x), 2, -0.0) for x in two], "a double, b long, c double")
    got = {r.feature: r for r in feature_drift(train, score, ["a", "b", "c"]).collect()}
    gap = max(abs((one <= v).mean() - (two <= v).mean()) for v in np.concatenate([one, two]))
    assert got["a"].drift == pytest.approx(gap)
    assert (got["a"].train_mean, got["a"].score_mean) == pytest.approx((one.mean(), two.mean()))
    assert got["b"].drift == 1 and got["c"].drift == 0
    none = feature_drift(train, score.limit(0), ["a"]).first()
    assert none.train_mean == pytest.approx(one.mean()) and none.score_mean is None and none.drift is None
