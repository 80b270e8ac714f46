"""A toxicity score for texts, learned from labelled documents.

An insult is a few words in a long text, so the average is taken over short
passages and the worst passage decides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muleguard.llm.subwords import SubwordClassifier, fit_labelled, scorer
from muleguard.llm.tables import read_table

#: Labelled texts that the model is fitted on.
MOST_LABELS = 4_000
PASSAGE_WORDS = 8


def train_toxicity(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELS) -> SubwordClassifier:
    """Fits (doc_id, text) to (doc_id, toxic); null texts count as empty, rows without label are left out.

    Without labels every text scores next to 0; an empty table gives an empty result."""
    model = SubwordClassifier(passage=PASSAGE_WORDS, fold=True, steps=40_000, rate=2.0)
    return fit_labelled(model, docs, labels, "toxic", most) or model.fit([], [])


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores all of ``documents``; a quarter of the doc_ids is held out from training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train_toxicity(docs, read_table(spark, base_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), scorer(model)("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
