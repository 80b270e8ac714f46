"""Ranked search: the documents that best match each item by its terms.

A document's score for an item sums, over the item's terms, the term's weight times
a share that grows with its count in the document and falls with the document's
length. Every document is indexed, and the ranking is exact.

Each task goes through its documents a segment at a time. The posting list of a term
is cut into blocks of similar documents, each with a summary: the largest
contribution of every term to any document of the block. An item's terms applied to
the summary bound the score of all documents in the block, so a block is skipped only
if that bound is below the item's worst score so far. Documents that no block keeps
are never scored.

Items are searched in rounds of bounded size, so neither the driver nor a task holds
more of them than one round.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from muleguard.llm.tables import read_table, stored
from muleguard.llm.words import batches, words_of
from muleguard.session import work_path

TOP = 20
#: Terms of the items that one round looks for.
ROUND_TERMS = 1 << 15
#: Documents times terms that a segment holds at most, and documents that a block aims at.
SEGMENT_CELLS = 1 << 23
BLOCK = 32

INDEX = "doc_id long, n_terms long, terms array<long>, counts array<int>"
FOUND = "item long, doc_id long, score long"
RESULT = "item_id long, rank int, doc_id long, score long"

#: A term is a longest run of digits, letters and characters beyond ASCII.
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _term_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        texts, rows = frame.text.tolist(), []
        for a, b in batches(texts):
            words = words_of(texts[a:b], lower=True, gaps=_GAPS)
            for i in range(b - a):
                found = words.hashes[words.first[i]:words.first[i + 1]].view(np.int64)
                terms, counts = np.unique(found, return_counts=True)
                rows.append((len(found), terms, counts.astype(np.int32)))
        yield pd.DataFrame({"doc_id": frame.doc_id, **dict(zip(("n_terms", "terms", "counts"), zip(*rows)))})


def term_index(docs: DataFrame) -> DataFrame:
    """(doc_id, n_terms, terms, counts): the distinct terms of each text, as hashes, and how often each occurs."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(_term_counts, INDEX)


@dataclass
class Items:
    """The items of one round over their common terms: item i needs terms[i], times[i] times each."""

    vocabulary: np.ndarray
    weights: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]


@dataclass
class Best:
    """The best documents of one item so far, highest score first, then smallest id."""

    docs: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))

    def least(self, k: int) -> int:
        """A document below this score has no place among the best ``k``."""
        return max(1, int(self.scores[-1])) if len(self.scores) == k else 1

    def add(self, docs: np.ndarray, scores: np.ndarray, k: int) -> None:
        docs, scores = np.concatenate([self.docs, docs[scores > 0]]), np.concatenate([self.scores, scores[scores > 0]])
        order = np.lexsort([docs, -scores])[:k]
        self.docs, self.scores = docs[order], scores[order]


def contributions(frame: pd.DataFrame, items: Items, n_docs: int, n_terms: int) -> np.ndarray:
    """What each term of the items (rows) adds to the score of each document (columns) when it is asked for once."""
    terms, counts = np.concatenate(frame.terms.tolist()), np.concatenate(frame.counts.tolist()).astype(np.int64)
    rows = np.repeat(np.arange(len(frame)), [len(t) for t in frame.terms])
    places = np.minimum(np.searchsorted(items.vocabulary, terms), len(items.vocabulary) - 1)
    known = items.vocabulary[places] == terms
    rows, places, counts = rows[known], places[known], counts[known]
    length = 75 + np.array([25 * int(n) * n_docs // n_terms for n in frame.n_terms], np.int64)[rows]
    values = np.zeros((len(items.vocabulary), len(frame)), np.int64)
    values[places, rows] = items.weights[places] * (1_000_000_000 * counts // (1000 * counts + 12 * length))
    return values


def similar_blocks(values: np.ndarray, size: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Puts each column with the most similar of evenly spread columns: an order of the columns and the starts of its blocks."""
    if values.shape[1] <= size:
        return np.arange(values.shape[1]), np.array([0])
    shape = values.astype(np.float32)
    shape /= np.sqrt((shape * shape).sum(0))
    nearest = (shape[:, ::size].T @ shape).argmax(0)
    order = np.argsort(nearest, kind="stable")
    return order, np.flatnonzero(np.diff(nearest[order], prepend=-1))


def search_segment(docs: np.ndarray, values: np.ndarray, items: Items, best: list[Best], k: int) -> None:
    """Updates the best documents of every item by those of a segment, given their contributions."""
    most = values.max(1)
    asking: dict[int, list[int]] = {}
    for i, (terms, times) in enumerate(zip(items.terms, items.times)):
        # Documents that have only the weakest terms, which do not add up to the least score, need no list.
        order = np.argsort(most[terms] * times, kind="stable")
        for t in terms[order[np.cumsum((most[terms] * times)[order]) >= best[i].least(k)]]:
            if most[t]:
                asking.setdefault(int(t), []).append(i)
    scored = np.zeros((len(items.terms), len(docs)), bool)
    for t, who in asking.items():
        holding = np.flatnonzero(values[t])
        terms = np.unique(np.concatenate([items.terms[i] for i in who])) if len(who) > 1 else items.terms[who[0]]
        listed = values[terms[:, None], holding]
        order, starts = similar_blocks(listed)
        summary = np.maximum.reduceat(listed[:, order], starts, 1)
        sizes = np.append(starts[1:], len(holding)) - starts
        for i in who:
            bound = items.times[i] @ summary[np.searchsorted(terms, items.terms[i])]
            scored[i, holding[order[np.repeat(bound >= best[i].least(k), sizes)]]] = True
    for i, found in enumerate(map(np.flatnonzero, scored)):
        if len(found):
            best[i].add(docs[found], items.times[i] @ values[items.terms[i][:, None], found], k)


def _search(items: Items, n_docs: int, n_terms: int, k: int):
    largest = max(32, SEGMENT_CELLS // len(items.vocabulary))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [Best() for _ in items.terms]
        size = 32  # the first segments only set the scores to beat
        for frame in frames:
            start = 0
            while start < len(frame):
                part = frame.iloc[start:start + size]
                search_segment(part.doc_id.to_numpy(), contributions(part, items, n_docs, n_terms), items, best, k)
                start, size = start + size, min(2 * size, largest)
        for i, b in enumerate(best):
            yield pd.DataFrame({"item": i, "doc_id": b.docs, "score": b.scores})
    return search


def _rounds(wanted: DataFrame) -> Iterator[tuple[list, Items]]:
    """The items (item_id, term, times, weight), sorted by item, in rounds of about ``ROUND_TERMS`` terms."""
    def items_of(rows: list) -> tuple[list, Items]:
        frame = pd.DataFrame(rows, columns=["number", "item_id", "term", "times", "weight"])
        vocabulary, first = np.unique(frame.term.to_numpy(), return_index=True)
        groups = [g for _, g in frame.groupby("number")]
        return [g.item_id.iloc[0] for g in groups], Items(
            vocabulary, frame.weight.to_numpy()[first],
            [np.searchsorted(vocabulary, g.term.to_numpy()) for g in groups], [g.times.to_numpy() for g in groups])

    rows: list = []
    number, last = 0, None
    for r in wanted.orderBy("item_id", "term").toLocalIterator():
        if rows and r.item_id != last:
            number += 1
            if len(rows) >= ROUND_TERMS:
                yield items_of(rows)
                rows = []
        last = r.item_id
        rows.append((number, r.item_id, r.term, r.times, r.weight))
    if rows:
        yield items_of(rows)


def best_documents(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: (item_id, rank, doc_id, score).

    ``docs`` has doc_id and text, ``items`` item_id and text. Ranks start at 1; equal
    scores are ranked by doc_id. Documents that have none of an item's terms are not
    listed, so an item without terms, or an empty table, gives no rows. Rows with a
    null id are left out. Texts that share an item_id count as one text, an exact
    repeat once.
    """
    spark = docs.sparkSession
    index = stored(term_index(docs.where("doc_id IS NOT NULL")).where("n_terms > 0"), "term-index")
    n_docs, n_terms = index.agg(F.count("*"), F.sum("n_terms")).first()
    asked = items.where("item_id IS NOT NULL").select(F.col("item_id").alias("doc_id"), "text").distinct()
    asked = (term_index(asked).select("doc_id", F.explode(F.arrays_zip("terms", "counts")).alias("t"))
             .groupBy(F.col("doc_id").alias("item_id"), F.col("t.terms").alias("term"))
             .agg(F.sum("t.counts").alias("times")))
    asked = stored(asked, "item-terms")
    holding = (index.select(F.explode("terms").alias("term")).join(asked.select("term").distinct(), "term")
               .groupBy("term").agg(F.count("*").alias("df")))
    weight = F.floor(1000 * F.log((2 * F.lit(n_docs) + 2) / (2 * F.col("df") + 1))).cast("long")
    wanted = stored(asked.join(holding, "term").select("item_id", "term", "times", weight.alias("weight")), "wanted-terms")

    path = work_path(spark, "best-documents")
    spark.createDataFrame([], RESULT).write.parquet(path)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    for ids, part in _rounds(wanted):
        found = index.mapInPandas(_search(part, n_docs, n_terms, k), FOUND)
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(map(int, ids))), "item long, item_id long")
        ranked.join(names, "item").select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path)


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents of the table ``documents`` that best match each item of ``benchmark``."""
    return best_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
