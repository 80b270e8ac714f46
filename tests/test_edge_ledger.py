"""Hand-worked expectations on a nine-row ledger with every awkward case:
unparsable amount, day and time, missing currency and channel, a missing
sender, a self transfer, an account seen with two bank codes, and accounts
that only appear on the lists."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from muleguard.operators import accounts as acc
from muleguard.operators.features import FEATURE_COLUMNS, features_aligned, features_enhanced

from ledgers import EDGE_ALERTS, EDGE_PREDICT, EDGE_ROWS, alerts, ledger, predict

EXPECTED = {
    "total_send_amt": dict(A=2650, B=10, C=0, D=0, E=0, F=40),
    "std_send_amt": dict(A=827.3452, B=0, C=0, D=0, E=0, F=0),
    "send_count": dict(A=5, B=1, C=1, D=0, E=0, F=1),
    "unique_recv_accts": dict(A=4, B=1, C=1, D=0, E=0, F=1),
    "total_recv_amt": dict(A=0, B=410, C=240, D=350, E=2000, F=0),
    "recv_count": dict(A=0, B=4, C=2, D=2, E=1, F=0),
    "unique_send_accts": dict(A=0, B=3, C=2, D=1, E=1, F=0),
    "night_send_count": dict(A=2, B=1, C=0, D=0, E=0, F=0),
    "weekend_send_count": dict(A=3, B=0, C=0, D=0, E=0, F=0),
    "self_txn_count": dict(A=0, B=1, C=0, D=0, E=0, F=0),
    "cross_bank_send_count": dict(A=2, B=0, C=0, D=0, E=0, F=0),
    "cross_bank_recv_count": dict(A=0, B=1, C=0, D=0, E=0, F=0),
    "foreign_send_count": dict(A=2, B=0, C=0, D=0, E=0, F=0),
    "channel_diversity_send": dict(A=3, B=1, C=1, D=0, E=0, F=1),
    "first_send_date": dict(A=1, B=3, C=4, D=0, E=0, F=0),
    "top3_send_concentration": dict(A=2600 / 2650, B=1, C=0, D=0, E=0, F=1),
    "top3_recv_concentration": dict(A=0, B=1, C=1, D=1, E=1, F=0),
    "large_send_count": dict(A=1, B=0, C=0, D=0, E=0, F=0),
    "small_send_count": dict(A=0, B=1, C=1, D=0, E=0, F=0),
    "send_recv_ratio": dict(A=0, B=10 / 411, C=0, D=0, E=0, F=0),
    "send_recv_count_ratio": dict(A=0, B=1 / 5, C=1 / 3, D=0, E=0, F=0),
    "avg_txn_per_acct": dict(A=530, B=5, C=0, D=0, E=0, F=20),
    "txn_span": dict(A=11, B=0, C=0, D=0, E=0, F=0),
    "txn_frequency": dict(A=5 / 12, B=1, C=1, D=0, E=0, F=1),
    "night_ratio": dict(A=2 / 6, B=1 / 2, C=0, D=0, E=0, F=0),
}


@pytest.fixture(scope="module")
def edge(spark):
    return (ledger(spark, EDGE_ROWS), alerts(spark, EDGE_ALERTS), predict(spark, EDGE_PREDICT))


@pytest.fixture(scope="module")
def aligned(edge):
    txn, al, pr = edge
    return {r["acct"]: r.asDict() for r in features_aligned(txn, al, pr).collect()}


def test_one_row_per_known_account(aligned):
    assert sorted(aligned) == ["A", "B", "C", "D", "E", "F", "G", "H"]


@pytest.mark.parametrize("feature", sorted(EXPECTED))
def test_aligned_feature_values(aligned, feature):
    for a, want in EXPECTED[feature].items():
        got = aligned[a][feature]
        assert math.isclose(got, want, rel_tol=1e-6, abs_tol=1e-9), (feature, a, got, want)


def test_list_only_accounts_are_zero_and_home_bank(aligned):
    for a in ("G", "H"):
        assert all(aligned[a][c] == 0 for c in FEATURE_COLUMNS)
        assert aligned[a]["acct_type"] == "01"


def test_bank_codes(aligned):
    assert aligned["E"]["acct_type"] == "02"
    assert all(aligned[a]["acct_type"] == "01" for a in "ABCDFGH")


def test_training_rows_labels_and_output_order(spark, edge):
    txn, al, pr = edge
    feats = features_aligned(txn, al, pr)
    labelled = acc.label_accounts(acc.training_accounts(feats, pr), al)
    assert sorted((r.acct, r.label) for r in labelled.collect()) == [
        ("A", 0), ("B", 1), ("C", 0), ("G", 1)]
    scored = acc.scoring_accounts(feats, pr).select("acct", F.lit(1).alias("label"))
    out = acc.align_predictions(pr, scored).orderBy("row_id").collect()
    assert [r.acct for r in out] == ["F", "H", "D"]


def test_enhanced_variant(spark, edge):
    txn, _, _ = edge
    rows = features_enhanced(txn).collect()
    by = {}
    for r in rows:
        by.setdefault(r.acct, []).append(r)
    assert "G" not in by and "H" not in by
    assert by["A"][0].send_recv_ratio == 2650 and by["A"][0].txn_span == 12
    assert sorted(r.acct_type for r in by["C"]) == ["01", "02"]
    assert all(r.send_count == 0 for r in by["C"])


def test_features_do_not_depend_on_order_or_partitioning(spark, edge):
    txn, al, pr = edge
    base = sorted(features_aligned(txn, al, pr).collect())
    shuffled = txn.repartition(5).orderBy(F.rand(7))
    assert sorted(features_aligned(shuffled, al, pr).collect()) == base
