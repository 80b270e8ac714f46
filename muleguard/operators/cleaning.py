"""Typing the raw ledger and cleaning feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, DoubleType, FloatType

from muleguard.functions.flags import hour_of, is_night, is_weekend
from muleguard.functions.parsing import (
    finite_or_zero,
    pad_code,
    parse_integer_or_zero,
    parse_number,
    parse_number_or,
)

CLEAN_COLUMNS = (
    "from_acct", "from_acct_type", "to_acct", "to_acct_type", "is_self_txn",
    "txn_amt", "txn_date", "txn_time", "currency_type", "channel_type", "load_day",
)


def clean_transactions(ledger: DataFrame, coerce_amount: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse amounts, day numbers and times, and pad single-digit bank codes.

    ``txn_amt`` becomes a double; a missing or unparsable amount becomes 0.0,
    or stays NULL with ``coerce_amount=False``. ``txn_date`` and ``txn_time``
    become longs, 0 when unparsable, truncated toward zero (so ``'12:30:00'``
    is 0 and ``'093015'`` is 93015). Other text passes through unchanged, and so do
    the further columns named in ``keep``.
    """
    amount = parse_number_or("txn_amt", 0.0) if coerce_amount else parse_number("txn_amt")
    return ledger.select(
        F.col("from_acct"),
        pad_code("from_acct_type").alias("from_acct_type"),
        F.col("to_acct"),
        pad_code("to_acct_type").alias("to_acct_type"),
        F.col("is_self_txn"),
        amount.alias("txn_amt"),
        parse_integer_or_zero("txn_date").alias("txn_date"),
        parse_integer_or_zero("txn_time").alias("txn_time"),
        F.col("currency_type"),
        F.col("channel_type"),
        F.col("load_day").cast("long").alias("load_day"),
        *keep,
    )


def time_flags(clean: DataFrame) -> DataFrame:
    """Add ``hour``, ``is_night`` (22:00 to 06:59) and ``is_weekend`` (day % 7 >= 5)."""
    hour = hour_of("txn_time")
    return clean.select(
        *[F.col(c) for c in clean.columns],
        hour.alias("hour"),
        is_night(hour).alias("is_night"),
        is_weekend("txn_date").alias("is_weekend"),
    )


def sanitize_features(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace NULL, NaN and infinite values of numeric columns by 0.

    Floating columns keep their type; integral columns get NULL replaced by 0.
    ``columns`` defaults to every numeric column; other columns are unchanged.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    targets = set(columns) if columns is not None else {
        n for n, t in types.items() if isinstance(t, NumericType)}
    out = []
    for name in df.columns:
        t = types[name]
        if name not in targets:
            out.append(F.col(name))
        elif isinstance(t, (DoubleType, FloatType)):
            out.append(finite_or_zero(name).cast(t).alias(name))
        else:
            out.append(F.coalesce(F.col(name), F.lit(0).cast(t)).alias(name))
    return df.select(*out)
