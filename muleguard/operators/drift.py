"""How far two sets of rows differ, feature by feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from muleguard.functions.parsing import safe_divide
from muleguard.session import work_path
from muleguard.sources.sinks import materialize

DECIMALS = 6


def feature_drift(train: DataFrame, score: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, train_mean, score_mean, drift) for each of ``columns``.

    ``drift`` is the largest difference between the shares of both sides that lie at or
    below any value, from 0 for equal distributions to 1 for separate ones. NULL if a
    side has no rows.

    Equal values are counted first. The distinct values of all features are then sorted
    over all tasks at once, and each range of them is added up by itself, on top of what
    the ranges before it hold; no task sees all values of a feature.
    """
    spark = train.sparkSession

    def side(df: DataFrame, is_train: int) -> DataFrame:
        values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in columns])
        return df.select(F.explode(values).alias("_v")).select(
            "_v.*", F.lit(is_train).alias("_t"), F.lit(1 - is_train).alias("_s"))

    both = side(train, 1).unionByName(side(score, 0))
    # Adding zero makes the two zeros of floating point one value.
    counts = both.groupBy("feature", (F.round("x", DECIMALS) + F.lit(0.0)).alias("value")).agg(
        F.sum("_t").alias("t"), F.sum("_s").alias("s"),
        F.sum(F.col("x") * F.col("_t")).alias("t_sum"), F.sum(F.col("x") * F.col("_s")).alias("s_sum"))
    ranges = materialize(spark, counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id()),
                         work_path(spark, "value-counts"))
    # One row per feature and range: a small table, whatever the number of rows.
    parts = ranges.groupBy("feature", "part").agg(*[F.sum(c).alias(f"p_{c}") for c in ("t", "s", "t_sum", "s_sum")])
    by_feature = Window.partitionBy("feature")
    before = by_feature.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("feature", "part", *[F.coalesce(F.sum(f"p_{c}").over(before), F.lit(0)).alias(f"{c}_before") for c in "ts"],
                         *[F.sum(f"p_{c}").over(by_feature).alias(f"{c}_all") for c in ("t", "s", "t_sum", "s_sum")])
    within = Window.partitionBy("feature", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    reached = ranges.select("feature", "part", F.sum("t").over(within).alias("t"), F.sum("s").over(within).alias("s"))
    share = [safe_divide(F.col(c) + F.col(f"{c}_before"), f"{c}_all") for c in "ts"]
    found = reached.join(parts, ["feature", "part"]).groupBy("feature").agg(
        F.first(safe_divide("t_sum_all", "t_all")).alias("train_mean"),
        F.first(safe_divide("s_sum_all", "s_all")).alias("score_mean"),
        F.max(F.abs(share[0] - share[1])).alias("drift"))
    names = spark.createDataFrame([(c,) for c in columns], "feature string")
    return names.join(found, "feature", "left").select("feature", "train_mean", "score_mean", "drift")
