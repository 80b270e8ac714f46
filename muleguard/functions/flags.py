"""Per-transfer behavioural flags computed from cleaned columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Night runs from 22:00:00 through 06:59:59 (hours 22, 23 and 0 to 6).
NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 6
# Day numbers have no calendar: day % 7 of 5 or 6 is a weekend day.
WEEK_LENGTH = 7
WEEKEND_FIRST_DAY = 5
# Domestic currency and the code of "another bank".
HOME_CURRENCY = "TWD"
OTHER_BANK_CODE = "02"
HOME_BANK_CODE = "01"
SELF_TRANSFER_FLAG = "Y"


def hour_of(txn_time: str | Column) -> Column:
    """Hour from an integer ``HHMMSS`` time, floor division by 10000."""
    t = F.col(txn_time) if isinstance(txn_time, str) else txn_time
    return F.floor(t / F.lit(10000)).cast("long")


def is_night(hour: Column) -> Column:
    """1 when the hour is at or after 22 or at or before 6, else 0."""
    return ((hour >= NIGHT_START_HOUR) | (hour <= NIGHT_END_HOUR)).cast("int")


def is_weekend(txn_date: str | Column) -> Column:
    """1 when the day number modulo 7 (non-negative) is 5 or 6, else 0."""
    d = F.col(txn_date) if isinstance(txn_date, str) else txn_date
    return (F.pmod(d, F.lit(WEEK_LENGTH)) >= WEEKEND_FIRST_DAY).cast("int")


def is_foreign(currency: str | Column, home: str = HOME_CURRENCY) -> Column:
    """1 unless the currency is exactly the home currency; NULL counts as foreign."""
    c = F.col(currency) if isinstance(currency, str) else currency
    return (~c.eqNullSafe(F.lit(home))).cast("int")


def flag_equals(c: str | Column, value: str) -> Column:
    """1 when the text equals ``value`` exactly, else 0 (NULL gives 0)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce((c == F.lit(value)).cast("int"), F.lit(0))
