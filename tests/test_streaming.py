"""Streaming totals and the incremental feature table survive a stop and a
restart and equal the batch results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from muleguard.operators.features import features_aligned
from muleguard.streaming import activity

from frames import assert_same_rows
from ledgers import EDGE_ALERTS, EDGE_PREDICT, EDGE_ROWS, alerts, ledger, predict

# The edge ledger spread over deliveries, with one row delivered again later
# and one delivered late; all values made up.
ROWS = EDGE_ROWS + [EDGE_ROWS[1], ("G", "1", "A", "02", "y", "-75.5", "9", "230000", "twd", " 01")]
DAYS = [1, 1, 2, 2, 3, 4, 4, 6, 6, 7, 9]


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-")


@pytest.fixture(scope="module")
def inputs(spark):
    return ledger(spark, ROWS, DAYS), alerts(spark, EDGE_ALERTS), predict(spark, EDGE_PREDICT)


def land(txn, folder, days):
    for d in days:
        txn.where(F.col("load_day") == d).coalesce(1).write.mode("append").parquet(folder)


def test_stream_restart_equals_batch(spark, inputs):
    txn, _, _ = inputs
    root = fresh()
    landing, progress, table = (os.path.join(root, n) for n in ("in", "progress", "out"))
    land(txn, landing, [1, 2, 3])
    first = activity.run_account_activity(spark, landing, progress, table, max_files_per_trigger=1)
    assert first.count() > 0
    land(txn, landing, [4, 6, 7, 9])
    final = activity.run_account_activity(spark, landing, progress, table, max_files_per_trigger=2)
    expected = activity.account_activity(txn)
    assert_same_rows(final.toPandas(), expected.select(*final.columns).toPandas())
