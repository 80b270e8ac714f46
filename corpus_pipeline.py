"""Prepares the table ``documents`` for training: drops poor texts, near copies
and benchmark leaks, removes credentials, and weighs what is left.

Every stage takes the session, the documents that the stage before it kept, and
the folder of the tables, and returns the documents that it keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muleguard.llm.edit_leaks import remove_leaked
from muleguard.llm.mixing import mix
from muleguard.llm.ngram_join import keep_one_of_each
from muleguard.llm.quality_rules import quality_filter
from muleguard.llm.secret_ledger import remove_secrets
from muleguard.llm.tables import read_table, stored


def good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return quality_filter(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def unleaked_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return remove_leaked(docs, read_table(spark, base_dir, "benchmark"))


def texts_without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return remove_secrets(docs)


def mixed_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return mix(docs, read_table(spark, base_dir, "labels"), examples=read_table(spark, base_dir, "documents"))


STAGES = [
    ("quality rules", good_texts),
    ("near copies", distinct_texts),
    ("benchmark leaks", unleaked_texts),
    ("secrets", texts_without_secrets),
    ("mixture", mixed_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written and read again."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
