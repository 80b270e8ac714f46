"""A quality score for texts, learned from labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muleguard.llm.subwords import SubwordClassifier, fit_labelled, scorer
from muleguard.llm.tables import read_table

#: Labelled texts that the model is fitted on.
MOST_LABELS = 2_000


def train_quality(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELS) -> SubwordClassifier:
    """Fits (doc_id, text) to (doc_id, quality); null texts count as empty, rows without label are left out.

    Without labels every text scores next to 0; an empty table gives an empty result."""
    model = SubwordClassifier(pairs=True, steps=8_000)
    return fit_labelled(model, docs, labels, "quality", most) or model.fit([], [])


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores all of ``documents``; a third of the doc_ids is held out from training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_quality(docs, read_table(spark, base_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), scorer(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
