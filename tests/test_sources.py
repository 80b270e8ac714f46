"""Readers and writers: text is kept as delivered, lists keep their order and
repeats, and the result file round-trips exactly."""

from __future__ import annotations

import os
import tempfile


from muleguard.sources import sinks
from muleguard.sources.tables import load_ledger, load_predict_list, number_in_stored_order


def fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-"), name)


def test_csv_ledger_keeps_text_and_maps_tokens(spark):
    path = fresh("ledger.csv")
    with open(path, "w") as fh:
        fh.write("extra,txn_time,from_acct,from_acct_type,to_acct,to_acct_type,is_self_txn,"
                 "txn_amt,txn_date,currency_type,channel_type,load_day\n")
        fh.write("z,093015,A,01,B,1,Y,NA,7, TWD,01,3\n")
        fh.write("z,,A,01,B,02,N,1500.0,8,ＴＷＤ,NaN,4\n")
    rows = load_ledger(spark, path, "csv").collect()
    assert rows[0].txn_time == "093015" and rows[0].from_acct_type == "01" and rows[0].to_acct_type == "1"
    assert rows[0].txn_amt is None and rows[0].currency_type == " TWD" and rows[0].load_day == 3
    assert rows[1].txn_time is None and rows[1].channel_type is None and rows[1].currency_type == "ＴＷＤ"


def test_predict_list_numbers_rows_in_file_order(spark):
    folder = fresh("predict")
    accts = [f"{i:03d}x" for i in range(50)] + ["007x", "007x"]
    spark.createDataFrame([(a,) for a in accts], "acct string").coalesce(1).write.parquet(folder)
    got = load_predict_list(spark, folder).orderBy("row_id").collect()
    assert [r.acct for r in got] == accts and [r.row_id for r in got] == list(range(len(accts)))


def test_stored_order_across_files(spark):
    folder = fresh("multi")
    for i in range(3):
        spark.createDataFrame([(f"f{i}-{j}",) for j in range(5)], "acct string").coalesce(1) \
            .write.mode("append").parquet(folder)
    got = number_in_stored_order(spark.read.parquet(folder), "pos").orderBy("pos").collect()
    assert sorted(r.pos for r in got) == list(range(15))
    names = [r.acct for r in got]
    for i in range(3):
        block = [n for n in names if n.startswith(f"f{i}-")]
        assert block == [f"f{i}-{j}" for j in range(5)]


def test_result_file_round_trip(spark):
    path = fresh("result")
    rows = [(i, a, l) for i, (a, l) in enumerate([("0012", 1), ("AbC", 0), ("0012", 1), ("z", 0)])]
    df = spark.createDataFrame(rows, "row_id long, acct string, label int").repartition(3)
    sinks.write_predictions(df, path)
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) == 1
    with open(os.path.join(path, parts[0])) as fh:
        assert fh.read().splitlines() == ["acct,label", "0012,1", "AbC,0", "0012,1", "z,0"]
    back = sinks.read_predictions(spark, path).orderBy("position").collect()
    assert [(r.position, r.acct, r.label) for r in back] == rows
