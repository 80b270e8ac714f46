"""Column expressions that turn the ledger's raw text into typed values.

Everything here is a plain ``pyspark.sql.functions`` expression, so it runs
inside whole-stage codegen with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as missing when they match exactly (case-sensitive, no
# trimming): the default missing-value markers of the pandas CSV reader, so
# files prepared for pandas read the same way here.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN",
    "1.#IND", "1.#QNAN",
)

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent. No spaces, thousands separators or colons,
# and no line break at the end, which `$` would allow.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An account id as the bank exports it: the hex digits of 32 bytes.
HEX_ID_PATTERN = r"^[0-9a-f]{64}\z"
# Follows every other id, so that it never has 32 bytes.
OTHER_ID_MARK = bytes(33)

# A bank code written with its leading zero lost.
SINGLE_DIGIT_PATTERN = r"^[0-9]\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: str | Column) -> Column:
    """The text value, or NULL when it is exactly one of ``MISSING_TOKENS``."""
    c = _col(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_number_text(c: str | Column) -> Column:
    """True when the text is a decimal number by ``NUMBER_PATTERN``."""
    return _col(c).rlike(NUMBER_PATTERN)


def parse_number(c: str | Column) -> Column:
    """Parse decimal text as a double; anything else (NULL included) is NULL."""
    c = _col(c)
    return F.when(is_number_text(c), c.try_cast("double"))


def parse_number_or(c: str | Column, default: float) -> Column:
    """Parse decimal text as a double, with ``default`` for anything unparsable."""
    return F.coalesce(parse_number(c), F.lit(float(default)))


def parse_integer_or_zero(c: str | Column) -> Column:
    """Parse decimal text, 0 when unparsable, truncated toward zero to a long."""
    return F.coalesce(parse_number(c).try_cast("long"), F.lit(0).cast("long"))


def pad_code(c: str | Column) -> Column:
    """Give a single-digit bank code its leading zero; other values unchanged."""
    c = _col(c)
    return F.when(c.rlike(SINGLE_DIGIT_PATTERN), F.concat(F.lit("0"), c)).otherwise(c)


def code_rank(c: str | Column) -> Column:
    """A bank code as an integer for ordering: its number, 99 when non-numeric.

    NULL stays NULL so that aggregates can skip it.
    """
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("long")).otherwise(
        F.coalesce(parse_number(c).try_cast("long"), F.lit(99).cast("long")))


def format_code(c: str | Column) -> Column:
    """Write an integer bank code with at least two digits (``1`` -> ``'01'``)."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.format_string("%02d", c))


def pack_id(c: str | Column) -> Column:
    """An account id as bytes, half as long for ids of 64 hex digits; any text can be
    read back with :func:`unpack_id`. The order of ids is not kept."""
    c = _col(c)
    return F.when(c.rlike(HEX_ID_PATTERN), F.unhex(c)).otherwise(
        F.concat(c.cast("binary"), F.lit(OTHER_ID_MARK)))


def unpack_id(c: str | Column) -> Column:
    """The account id that :func:`pack_id` made into bytes."""
    c = _col(c)
    size = F.octet_length(c)
    return F.when(size == 32, F.lower(F.hex(c))).otherwise(
        F.substring(c, F.lit(1), size - len(OTHER_ID_MARK)).cast("string"))


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """``num / den``; NULL when either side is NULL or the divisor is zero."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def finite_or_zero(c: str | Column) -> Column:
    """A double with NULL, NaN and both infinities replaced by 0.0."""
    c = _col(c).cast("double")
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(c)


def zero_if_null(c: str | Column) -> Column:
    """A long with NULL replaced by 0."""
    return F.coalesce(_col(c).cast("long"), F.lit(0).cast("long"))
