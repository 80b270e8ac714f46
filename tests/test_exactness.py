"""Results that must not depend on spaces, line breaks, settings or overflow."""

from __future__ import annotations

import uuid

import pytest
from pyspark.errors import AnalysisException
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from conftest import data_dir
from muleguard.functions.parsing import pad_code, parse_number
from muleguard.operators import models
from muleguard.plans import jobs
from muleguard.session import work_path
from muleguard.sources.sinks import read_predictions, write_predictions
from muleguard.sources.tables import read_if_written


def test_a_trailing_line_break_is_not_part_of_a_number(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("1\n",)], "v string")
    rows = df.select(parse_number("v").alias("n"), pad_code("v").alias("c")).collect()
    assert [r.n for r in rows] == [12.0, None, None]
    assert rows[2].c == "1\n"


def test_written_ids_come_back_exactly_and_in_order(spark):
    ids = [" lead", "trail ", "a\nb", 'q"uote', "c,d", "back\\slash", "plain"]
    rows = [(i, a, i % 2) for i, a in enumerate(ids)]
    path = work_path(spark, "result")
    write_predictions(spark.createDataFrame(rows[::-1], "row_id long, acct string, label int").repartition(5), path)
    got = read_predictions(spark, path).orderBy("position").collect()
    assert [(r.acct, r.label) for r in got] == [(a, n) for _, a, n in rows]


@pytest.mark.parametrize("job, scans", [(jobs.night_counts_job, 1), (jobs.label_accounts_job, 1), (jobs.large_amount_counts_job, 2)])
def test_the_ledger_mean_is_read_only_where_it_is_used(spark, job, scans):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    files = [x for x in plan.splitlines() if "Relation [" in x and "txn_time" in x]
    assert len(files) == scans


def test_only_a_missing_table_counts_as_none_yet(spark):
    path = work_path(spark, f"absent-{uuid.uuid4().hex}")
    assert read_if_written(spark, path) is None
    with pytest.raises(AnalysisException):
        spark.read.parquet(path)


def test_fits_do_not_depend_on_row_order_or_partitions(spark):
    rows = spark.range(400).select(
        F.concat(F.lit("a"), "id").alias("acct"), (F.col("id") % 5 == 0).cast("int").alias("label"),
        array_to_vector(F.array(*[(F.abs(F.xxhash64("id", F.lit(k))) % 100 + F.col("id") % 5).cast("double") for k in range(4)])).alias(models.VECTOR))
    spec = models.ForestSpec(trees=8, subset="2")
    seen = []
    for n, partitions in ((1, "3"), (7, "11")):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        model = models.fit(rows.repartition(n), spec)
        seen.append(sorted(t.toDebugString.split("\n", 1)[1] for t in model.parts[0][0].trees))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert seen[0] == seen[1]
