"""Writers: the ``acct,label`` result file and typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muleguard.sources.tables import number_in_stored_order

# CSV settings under which every text value is read back as it was written.
EXACT_TEXT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Parquet settings for tables of account ids: long texts that recur, but seldom nearby.
COMPACT = {"compression": "zstd", "parquet.dictionary.page.size": str(16 << 20)}


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``, replacing any earlier run of the same job."""
    df.write.mode("overwrite").format(fmt).options(**COMPACT if fmt == "parquet" else {}).save(path)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: cuts lineage and survives
    executor loss, unlike caching."""
    write_table(df, path)
    return spark.read.parquet(path)


def write_predictions(predictions: DataFrame, path: str, order_column: str = "row_id") -> None:
    """Write the result file: header ``acct,label``, no index column, integer
    labels, one line per listed row in prediction-list order.

    One task sorts and writes the rows, because the output is one ordered file.
    Account ids keep their spaces, quotes and line breaks.
    """
    out = (predictions
           .select(order_column, F.col("acct").cast("string").alias("acct"),
                   F.col("label").cast("int").alias("label"))
           .repartition(1)
           .sortWithinPartitions(order_column)
           .select("acct", "label"))
    (out.write.mode("overwrite")
        .option("header", "true")
        .option("emptyValue", "")
        .options(**EXACT_TEXT)
        .csv(path))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read a result file back: ``(position, acct, label)`` with the 0-based
    line number after the header."""
    raw = spark.read.option("header", "true").option("multiLine", "true").options(**EXACT_TEXT).csv(path)
    numbered = number_in_stored_order(raw.select("acct", "label"), "position")
    return numbered.select("position", "acct", F.col("label").cast("int").alias("label"))
