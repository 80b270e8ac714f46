"""Readers for the three input tables: the transfer ledger, the alert list and
the prediction list.

Every column is read as text and selected by name, so extra columns and any
column order are tolerated, and leading zeros (``'01'``, ``'093015'``) survive.
Fields that are exactly a missing-value token become NULL; nothing is parsed
here (see :mod:`muleguard.operators.cleaning`).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from muleguard.functions.parsing import null_if_missing

LEDGER_TEXT_COLUMNS = (
    "from_acct", "from_acct_type", "to_acct", "to_acct_type", "is_self_txn",
    "txn_amt", "txn_date", "txn_time", "currency_type", "channel_type",
)
LEDGER_DELIVERY_COLUMN = "load_day"
ALERT_COLUMNS = ("acct", "event_date")
PREDICT_COLUMNS = ("acct",)

TABLE_LEDGER = "acct_transaction"
TABLE_ALERTS = "acct_alert"
TABLE_PREDICT = "acct_predict"


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``base_dir`` in format ``fmt``."""
    return f"{base_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table without type inference: CSV fields all stay text."""
    if fmt == "csv":
        return spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    return spark.read.format(fmt).load(path)


def select_text(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Select ``columns`` by name as text with missing-value tokens mapped to NULL."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}; found {df.columns}")
    return df.select(*[null_if_missing(F.col(c).cast("string")).alias(c) for c in columns])


def load_ledger(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw ledger: ten text columns plus the delivery day ``load_day``."""
    df = read_raw(spark, path, fmt)
    text = [null_if_missing(F.col(c).cast("string")).alias(c) for c in LEDGER_TEXT_COLUMNS]
    return df.select(*text, F.col(LEDGER_DELIVERY_COLUMN).cast("long").alias(LEDGER_DELIVERY_COLUMN))


def load_alerts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The alert list: ``acct`` and ``event_date`` as text, repeats kept."""
    return select_text(read_raw(spark, path, fmt), ALERT_COLUMNS)


def number_in_stored_order(df: DataFrame, column: str = "row_id") -> DataFrame:
    """Add a 0-based position in stored order: file by file in path order,
    then row by row within each file.

    Works for any file format without a single-task sort: each scan split
    keeps its rows in file order, so a row's position is the number of rows in
    earlier splits (a small per-split count table) plus its offset within its
    split, taken from ``monotonically_increasing_id``.
    """
    tagged = df.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    splits = tagged.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    # One row per scan split: a bounded table, ordered by a window without a
    # partition key only because it is that small.
    order = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_file", "_block", "_first",
        F.coalesce(F.sum("_n").over(order), F.lit(0)).alias("_before"))
    numbered = tagged.join(F.broadcast(splits), ["_file", "_block"])
    return numbered.select(
        (F.col("_before") + F.col("_mono") - F.col("_first")).cast("long").alias(column),
        *[F.col(c) for c in df.columns])


def load_predict_list(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The prediction list as ``(row_id, acct)``, numbered in stored order so
    that outputs can follow it. Repeats are kept."""
    raw = read_raw(spark, path, fmt)
    numbered = number_in_stored_order(raw.select("acct"), "row_id")
    return numbered.select("row_id", null_if_missing(F.col("acct").cast("string")).alias("acct"))


def load_tables(spark: SparkSession, base_dir: str, fmt: str = "parquet"):
    """``(ledger, alerts, predict)`` read from ``base_dir``."""
    return (
        load_ledger(spark, table_path(base_dir, TABLE_LEDGER, fmt), fmt),
        load_alerts(spark, table_path(base_dir, TABLE_ALERTS, fmt), fmt),
        load_predict_list(spark, table_path(base_dir, TABLE_PREDICT, fmt), fmt),
    )


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None when nothing has been written there yet.

    Any other failure is raised: taking it for an empty table would lose rows.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
