"""A ledger where one collection account receives a third of all transfers
and a payroll account sends a fifth: features stay exact, and the plan
aggregates (or keeps its top three pairs) on the map side before every
shuffle on the account, so the hot accounts travel as a few rows per task."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

from muleguard.operators.features import features_aligned
from muleguard.plans import reference_sql as ref

from conftest import duck
from frames import assert_same_rows
from ledgers import alerts, ledger, predict

HOT_IN, HOT_OUT = "collector", "payroll"


def skewed_rows(n: int = 3000, seed: int = 11):
    # Made-up accounts and amounts, with a few dirty values mixed in.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        r = rnd.random()
        frm = HOT_OUT if r < 0.2 else f"s{rnd.randrange(400):04d}"
        to = HOT_IN if rnd.random() < 1 / 3 else f"r{rnd.randrange(600):04d}"
        amt = rnd.choice([str(rnd.randrange(1, 50000)), "1,250", "NA", f"{rnd.random() * 100:.2f}"])
        rows.append((frm, rnd.choice(["01", "02", "1"]), to, rnd.choice(["01", "02", ""]),
                     rnd.choice(["Y", "N", "UNK"]), amt, str(rnd.randrange(1, 121)),
                     str(rnd.randrange(0, 240000)), rnd.choice(["TWD", "USD", "twd"]),
                     rnd.choice(["01", "02", "03", "UNK"])))
    return rows


@pytest.fixture(scope="module")
def skewed(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    txn = ledger(spark, skewed_rows())
    al = alerts(spark, [HOT_IN, "s0001", "nobody"])
    pr = predict(spark, ["r0002", HOT_OUT, "r0002"])
    txn.repartition(6).write.parquet(os.path.join(folder, "acct_transaction.parquet"))
    al.write.parquet(os.path.join(folder, "acct_alert.parquet"))
    pr.select("acct").coalesce(1).write.parquet(os.path.join(folder, "acct_predict.parquet"))
    return folder, txn, al, pr


def test_hot_accounts_exact(spark, skewed):
    folder, txn, al, pr = skewed
    got = features_aligned(txn, al, pr).toPandas()
    want = duck(folder).execute(ref.FEATURES_ALIGNED_SQL).df()
    assert_same_rows(got, want)
    hot = got[got.acct == HOT_IN].iloc[0]
    assert hot.recv_count > 900 and hot.unique_send_accts > 300


def test_account_aggregate_is_partial_before_shuffle(spark, skewed):
    _, txn, al, pr = skewed
    plan = features_aligned(txn, al, pr)._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(acct" in line]
    assert exchanges
    # The operator directly under a shuffle runs on the map side; an aggregate
    # or group limit there bounds what a hot account sends.
    for i in exchanges:
        below = lines[i + 1]
        assert "HashAggregate" in below or "WindowGroupLimit" in below, lines[i:i + 2]
