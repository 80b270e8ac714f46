"""Small ledgers built in the tests. All accounts and values are made up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muleguard.functions.parsing import null_if_missing
from muleguard.sources.tables import LEDGER_TEXT_COLUMNS

LEDGER_SCHEMA = ", ".join(f"{c} string" for c in LEDGER_TEXT_COLUMNS) + ", load_day long"

# A nine-row ledger whose expected features are worked out by hand. Empty
# fields are missing; 'oops', 'x' and '12:30:00' do not parse as numbers.
EDGE_ROWS = [
    ("A", "01", "B", "01", "N", "100", "1", "65959", "TWD", "01"),
    ("A", "01", "B", "01", "N", "300", "5", "70000", "TWD", "02"),
    ("A", "01", "C", "02", "N", "200", "6", "215959", "USD", "02"),
    ("A", "01", "D", "01", "N", "50", "7", "220000", "", ""),
    ("A", "01", "E", "02", "UNK", "2000", "12", "120000", "TWD", "03"),
    ("B", "01", "B", "01", "Y", "10", "3", "12:30:00", "TWD", "01"),
    ("C", "02", "B", "01", "N", "oops", "4", "100000", "TWD", "01"),
    ("F", "01", "C", "01", "N", "40", "x", "130000", "TWD", "01"),
    ("", "", "D", "01", "N", "300", "2", "90000", "TWD", "01"),
]
EDGE_ALERTS = ["B", "G", "B"]
EDGE_PREDICT = ["F", "H", "D"]


def ledger(spark: SparkSession, rows, load_days=None) -> DataFrame:
    """A raw ledger from text tuples, missing-value tokens mapped to NULL."""
    days = load_days or [1] * len(rows)
    df = spark.createDataFrame([(*r, d) for r, d in zip(rows, days)], LEDGER_SCHEMA)
    return df.select(*[null_if_missing(c).alias(c) for c in LEDGER_TEXT_COLUMNS], "load_day")


def alerts(spark: SparkSession, accts) -> DataFrame:
    return spark.createDataFrame([(a, "1") for a in accts], "acct string, event_date string")


def predict(spark: SparkSession, accts) -> DataFrame:
    return spark.createDataFrame(list(enumerate(accts)), "row_id long, acct string")
