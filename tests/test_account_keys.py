"""Account ids travel as short keys or packed bytes: results stay exact for ids of any
form, and no shuffle of pairs carries their texts. All accounts are made up."""

from __future__ import annotations

import hashlib
import re

from muleguard.functions.parsing import pack_id, unpack_id
from muleguard.operators import aggregates as agg
from muleguard.operators import features
from muleguard.operators.cleaning import clean_transactions
from muleguard.operators.features import features_aligned
from muleguard.plans import jobs

from conftest import data_dir
from ledgers import alerts, ledger, predict

HEX = [hashlib.sha256(bytes([i])).hexdigest() for i in range(6)]


def transfer(frm, to, amount="10", day="1"):
    return (frm, "01", to, "01", "N", amount, day, "90000", "TWD", "01")


def test_packed_ids_read_back(spark):
    ids = [*HEX, HEX[0].upper(), HEX[0][:63], HEX[0] + "0", "", "a", "é" * 16, "x" * 32, HEX[1][:32], HEX[2] + "\n", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string").select("id", pack_id("id").alias("p"))
    rows = df.select("id", "p", unpack_id("p").alias("back")).collect()
    assert [r.back for r in rows] == ids
    assert len({bytes(r.p) for r in rows if r.p is not None}) == len(ids) - 1
    assert len(rows[0].p) == 32


def test_equal_totals_rank_by_id_text(spark):
    # Five receivers with the same total, some ids not of the usual form.
    receivers = [HEX[1], HEX[2], "0", "zz", HEX[3].upper()]
    clean = clean_transactions(ledger(spark, [transfer(HEX[0], r) for r in receivers]))
    top = agg.top_counterparties(agg.packed_pair_totals(clean)).where("direction = 'send'").orderBy("rank").collect()
    assert [r.counterparty for r in top] == sorted(receivers)[:3]
    assert [r["rank"] for r in top] == [1, 2, 3]


def test_pair_shuffles_carry_no_id_texts(spark):
    clean = clean_transactions(ledger(spark, [transfer(HEX[0], HEX[1])]))
    types = dict(agg.packed_pair_totals(clean).dtypes)
    assert types["from_acct"] == types["to_acct"] == "binary"
    keyed = agg.pair_totals(agg.with_account_keys(clean, "from_acct", "to_acct"))
    assert len(keyed.first().from_acct) == 16


def test_wide_feature_rows_are_not_shuffled_for_the_lists(spark):
    txn = ledger(spark, [transfer(HEX[0], HEX[1]), transfer(HEX[1], None)])
    table = features_aligned(txn, alerts(spark, [HEX[2], HEX[0]]), predict(spark, [HEX[3], HEX[3]]))
    assert "FullOuter" not in table._jdf.queryExecution().executedPlan().toString()
    rows = {r.acct: r for r in table.collect()}
    assert set(rows) == set(HEX[:4]) and table.count() == 4
    assert rows[HEX[2]].send_count == 0 and rows[HEX[2]].acct_type == "01"
    assert rows[HEX[1]].recv_count == 1 and rows[HEX[1]].send_count == 1 and rows[HEX[1]].unique_recv_accts == 0


def test_feature_aggregates_travel_under_packed_ids(spark, monkeypatch):
    aggregate, types = features.account_aggregates, []

    def watched(legs, names):
        types.append(dict(legs.dtypes)["acct"])
        return aggregate(legs, names)

    monkeypatch.setattr(features, "account_aggregates", watched)
    txn = ledger(spark, [transfer(HEX[0], "other id", "10"), transfer(HEX[0], HEX[1], "x")])
    aligned = features.features_aligned(txn, alerts(spark, []), predict(spark, ["listed"])).collect()
    enhanced = features.features_enhanced(txn).collect()
    assert types == ["binary", "binary"]
    assert {r.acct: r.avg_send_amt for r in aligned} == {HEX[0]: 5.0, HEX[1]: 0.0, "other id": 0.0, "listed": 0.0}
    assert {r.acct: r.avg_send_amt for r in enhanced} == {HEX[0]: 10.0, HEX[1]: 0.0, "other id": 0.0}


def test_concentration_pairs_travel_by_key(spark):
    plan = jobs.top_k_concentration_job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(from_acct" in plan and "md5(" in plan


def test_degrees_travel_by_key(spark):
    plan = jobs.distinct_counterparties_job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(from_acct" in plan and "md5(" in plan


def test_shares_of_the_largest_do_not_sort_by_counterparty(spark):
    txn = [transfer(HEX[0], r) for r in HEX[1:]] + [transfer(HEX[0], HEX[1])]
    keyed = agg.with_account_keys(clean_transactions(ledger(spark, txn)), "from_acct", "to_acct")
    stats = agg.counterparty_stats(agg.pair_legs(agg.pair_totals(keyed)))
    plan = stats._jdf.queryExecution().executedPlan().toString()
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line and "[" in line]
    assert limits and not any("cp#" in line for line in limits)
    sender = stats.orderBy("unique_recv_accts", ascending=False).first()
    assert sender.unique_recv_accts == 5 and abs(sender.top3_send_concentration - 40 / 60) < 1e-12


def test_channels_are_counted_exactly_when_there_are_many(spark):
    # More channels than one number has bits for, each used twice by the first sender.
    rows = [(*transfer(HEX[0], HEX[1])[:9], f"c{i % 70}") for i in range(140)]
    rows += [(*transfer(HEX[1], HEX[0])[:9], c) for c in ("c1", " c1", "c69", "c69", "")]
    table = features_aligned(ledger(spark, rows), alerts(spark, []), predict(spark, []))
    got = {r.acct: (r.channel_diversity_send, r.channel_diversity_recv) for r in table.collect()}
    assert got == {HEX[0]: (70, 3), HEX[1]: (3, 70)}


def test_common_channels_need_no_shuffle_of_their_own(spark):
    clean = clean_transactions(ledger(spark, [transfer(HEX[0], HEX[1]), (*transfer(HEX[0], HEX[1])[:9], "02")]))
    keyed = agg.with_account_keys(clean, "from_acct", "to_acct")
    assert agg.rare_channel_counts(agg.transfer_legs(keyed), agg.common_channels(clean)).count() == 0
    assert features_aligned(clean, alerts(spark, []), predict(spark, [])).where("channel_diversity_send = 2").count() == 1


def test_only_repeated_pairs_are_sent_to_be_counted(spark):
    rows = [transfer(HEX[0], HEX[1], "10"), transfer(HEX[0], HEX[1], "30"), transfer(HEX[0], HEX[2], "20"),
            transfer(HEX[0], HEX[3], "x"), transfer(HEX[0], HEX[4], "5"), transfer(HEX[0], None, "1000"),
            transfer(HEX[0], HEX[5], "35"), transfer(None, HEX[1], "7"), transfer(HEX[2], None, "9")]
    for build in (lambda txn: features_aligned(txn, alerts(spark, []), predict(spark, [])), features.features_enhanced):
        table = build(ledger(spark, rows))
        got = {r.acct: r for r in table.collect()}
        degrees = {a: (r.unique_recv_accts, r.unique_send_accts) for a, r in got.items()}
        assert degrees == {HEX[0]: (5, 0)} | {a: (0, 1) for a in HEX[1:]}
        sender = got[HEX[0]]
        assert sender.total_send_amt == 1100 and abs(sender.top3_send_concentration - 0.95) < 1e-12
        assert got[HEX[2]].top3_send_concentration == 0 and got[HEX[1]].top3_recv_concentration == 1
        plan = table._jdf.queryExecution().optimizedPlan().toString()
        assert re.search(r"Filter .*n_txn#\d+L > 1\)", plan)
        # Equal columns let Spark shuffle the pairs once for both uses.
        pairs = [line for line in plan.splitlines() if "Aggregate [from_acct" in line]
        assert len(pairs) == 2 and all("AS total_amt" in line and "AS n_txn" in line for line in pairs)
