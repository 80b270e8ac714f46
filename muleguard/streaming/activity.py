"""Running per-account send and receive totals over ledger deliveries read
as a stream.

New ledger files landing in a folder are read by Structured Streaming's file
source, oldest first. Each micro-batch updates the per-account totals held in
the state store (restored from the checkpoint after a restart) and writes only
the accounts that it changed; a reader takes each account's newest row. A
restart resumes where the last committed batch ended, and a replayed batch
overwrites its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from muleguard.functions.parsing import null_if_missing, parse_number_or
from muleguard.sources.tables import LEDGER_DELIVERY_COLUMN, LEDGER_TEXT_COLUMNS, read_if_written

RAW_LEDGER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in LEDGER_TEXT_COLUMNS]
    + [T.StructField(LEDGER_DELIVERY_COLUMN, T.LongType())])

ACTIVITY_COLUMNS = ("acct", "send_count", "total_send_amt", "recv_count", "total_recv_amt",
                    "last_load_day")
VERSION = "version"


def account_activity(ledger: DataFrame) -> DataFrame:
    """Per account: transfers and amount sent and received, and the latest
    delivery day among its rows. Works on a batch or a streaming ledger."""
    amt = parse_number_or(null_if_missing("txn_amt"), 0.0)
    legs = F.explode(F.array(
        F.struct(null_if_missing("from_acct").alias("acct"), F.lit(True).alias("is_send")),
        F.struct(null_if_missing("to_acct").alias("acct"), F.lit(False).alias("is_send"))))
    rows = (ledger.select(legs.alias("_l"), amt.alias("amt"), F.col(LEDGER_DELIVERY_COLUMN))
            .select("_l.*", "amt", LEDGER_DELIVERY_COLUMN)
            .where(F.col("acct").isNotNull()))
    send, recv = F.col("is_send"), ~F.col("is_send")
    return rows.groupBy("acct").agg(
        F.count_if(send).cast("long").alias("send_count"),
        F.coalesce(F.sum(F.when(send, F.col("amt"))), F.lit(0.0)).alias("total_send_amt"),
        F.count_if(recv).cast("long").alias("recv_count"),
        F.coalesce(F.sum(F.when(recv, F.col("amt"))), F.lit(0.0)).alias("total_recv_amt"),
        F.max(LEDGER_DELIVERY_COLUMN).cast("long").alias("last_load_day"))


def current_activity(spark: SparkSession, table: str) -> DataFrame | None:
    """Each account's row from the newest batch that changed it; None before the first batch."""
    batches = read_if_written(spark, table)
    if batches is None:
        return None
    newest = F.max_by(F.struct(*ACTIVITY_COLUMNS), VERSION).alias("newest")
    return batches.groupBy("acct").agg(newest).select("newest.*")


def write_changed_accounts(table: str):
    """A ``foreachBatch`` function: store the totals of the accounts that the
    batch changed under the batch's number, which a replayed batch overwrites."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*ACTIVITY_COLUMNS).write.mode("overwrite").parquet(f"{table}/{VERSION}={batch_id}")
    return write


def run_account_activity(spark: SparkSession, landing: str, progress: str, table: str,
                         max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Process every ledger file in ``landing`` not yet processed, then stop.

    ``progress`` is the stream's checkpoint folder (offsets and state);
    ``table`` holds each batch's changed accounts. Returns the current totals.
    """
    reader = spark.readStream.schema(RAW_LEDGER_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(landing)
    query = (account_activity(stream).writeStream
             .outputMode("update")
             .option("checkpointLocation", progress)
             .foreachBatch(write_changed_accounts(table))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return current_activity(spark, table)
