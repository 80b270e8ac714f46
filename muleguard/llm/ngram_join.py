"""Documents whose sets of word shingles are alike, joined into groups.

Two texts link when their shingle sets have a Jaccard similarity of at least
0.8. Each set is summed up as a point: how many of its shingles fall into each
of 256 hash groups. The sum of the smaller coordinates of two points bounds the
overlap of their sets, and the same holds for the bounding box of many points,
so a tree of boxes over the points leaves few pairs to verify on their texts.

Texts meet where one of their min-hash keys agrees. Texts at the threshold miss
all ``KEYS`` of them with a chance of 0.2 ** 14, about one in six billion.
Equal sets are merged before the search, and of a group of near copies only as
many pairs are verified as it takes to connect it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muleguard.llm.components import components
from muleguard.llm.tables import read_table, stored
from muleguard.llm.words import batches, shingle_set, words_of

KEYS = 14
GROUPS = 256
#: Boxes and first comparisons take so many neighbouring groups as one.
COARSE = 8
LEAF = 64
#: Members of one key that one task compares; a larger key is compared block by block.
BLOCK = 16_384
#: Texts that are taken out of an Arrow batch at once when pairs are verified.
PIECE = 256

_SEED = np.random.default_rng(21).integers(1, 1 << 62, (2, KEYS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SIGNATURE = "doc_id long, n_shingles long, set_id binary, keys array<long>, counts binary"


def shingle_sets(texts: pd.Series) -> Iterator[np.ndarray]:
    values = texts.tolist()
    for a, b in batches(values):
        words = words_of(values[a:b], lower=True)
        for i in range(b - a):
            yield shingle_set(words.hashes[words.first[i]:words.first[i + 1]])


def signature(shingles: np.ndarray) -> tuple[int, bytes, np.ndarray, bytes]:
    """Size, identity, min-hash keys and group counts of a set. Counts stop at
    255, which can only raise the bound on an overlap."""
    if not len(shingles):
        return 0, b"", np.empty(0, np.int64), b""
    identity = np.array([len(shingles), shingles.sum(), np.bitwise_xor.reduce(shingles * _SEED[0, 0])], np.uint64)
    keys = np.array([((shingles ^ x) * m).min() for x, m in _SEED.T], np.uint64) + np.arange(KEYS, dtype=np.uint64)
    counts = np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=GROUPS)
    return len(shingles), identity.tobytes(), keys.view(np.int64), np.minimum(counts, 255).astype(np.uint8).tobytes()


def _signatures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [signature(s) for s in shingle_sets(frame.text)]
        yield pd.DataFrame({"doc_id": frame.doc_id, **dict(zip(("n_shingles", "set_id", "keys", "counts"), zip(*rows)))})


class CountTree:
    """A packed tree of bounding boxes over count points that are sorted by set size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.fine, self.sizes = points.astype(np.int16), sizes
        self.points = self.fine.reshape(len(points), -1, COARSE).sum(2, dtype=np.int32)
        self.leaves = np.arange(0, len(points), LEAF)
        self.low = np.minimum.reduceat(self.points, self.leaves)
        self.high = np.maximum.reduceat(self.points, self.leaves)

    def alike(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Earlier points that may reach a similarity of 0.8 with point i, and the bounds on it."""
        point, size = self.points[i], self.sizes[i]
        first = np.searchsorted(self.sizes[:i], -(-4 * size // 5))
        boxes = slice(first // LEAF, (i + LEAF - 1) // LEAF)
        apart = (np.maximum(self.low[boxes] - point, 0) + np.maximum(point - self.high[boxes], 0)).sum(1)
        near = np.flatnonzero(9 * apart <= 2 * size) + boxes.start
        places = (self.leaves[near][:, None] + np.arange(LEAF)).ravel()
        places = places[(places >= first) & (places < i)]
        for points in (self.points, self.fine):
            total = self.sizes[places] + size
            shared = (total - np.abs(points[places] - points[i]).sum(1)) // 2
            passed = 9 * shared >= 4 * total
            places = places[passed]
        return places, shared[passed] / (total - shared)[passed]


@dataclass
class Members:
    """Rows of the keys, sorted by key and set size."""

    ids: np.ndarray
    groups: np.ndarray
    sizes: np.ndarray
    points: np.ndarray

    def pairs(self, a: int, b: int, every: bool) -> list[tuple[int, int]]:
        """Pairs to verify among rows a to b - 1, which share a key, between different
        components: all that the bound admits, or for each row the most promising one."""
        tree, found = CountTree(self.points[a:b], self.sizes[a:b]), []
        for i in range(1, b - a):
            places, bound = tree.alike(i)
            apart = self.groups[a + places] != self.groups[a + i]
            places, bound = places[apart], bound[apart]
            if len(places) and not every:
                places = places[[np.argmax(np.floor(bound * 20))]]
            found += [(self.ids[a + i], self.ids[a + j]) for j in places]
        return found

    def twos(self, a: np.ndarray) -> np.ndarray:
        """The same for keys that only rows a and a + 1 share, all at once."""
        a = a[self.groups[a] != self.groups[a + 1]]
        total = self.sizes[a] + self.sizes[a + 1]
        shared = (total - np.abs(self.points[a].astype(np.int16) - self.points[a + 1]).sum(1)) // 2
        a = a[(9 * shared >= 4 * total) & (5 * self.sizes[a] >= 4 * self.sizes[a + 1])]
        return np.stack([self.ids[a + 1], self.ids[a]], 1)


def _search(every: bool):
    def pairs_of(frame: pd.DataFrame, edges: np.ndarray) -> pd.DataFrame:
        rows = Members(frame.doc_id.to_numpy(), frame.component.to_numpy(), frame.n_shingles.to_numpy(),
                       np.frombuffer(b"".join(frame.counts), np.uint8).reshape(len(frame), GROUPS))
        sizes = np.diff(edges)
        found = [p for k in np.flatnonzero(sizes > 2) for p in rows.pairs(edges[k], edges[k + 1], every)]
        both = np.concatenate([rows.twos(edges[:-1][sizes == 2]), np.array(found, np.int64).reshape(-1, 2)])
        return pd.DataFrame(both, columns=["a", "b"])

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            new = (np.diff(frame.key) != 0) | (np.diff(frame.part) != 0)
            edges = np.concatenate([[0], np.flatnonzero(new) + 1])
            yield pairs_of(frame, edges)
            rest = frame.iloc[edges[-1]:]
        if rest is not None:
            yield pairs_of(rest, np.array([0, len(rest)]))
    return search


def _verify(batches_of_texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs that link. Rows come sorted by ``b``, its own text (or texts) before those of its partners."""
    last, known = None, []
    for batch in batches_of_texts:
        for start in range(0, batch.num_rows, PIECE):
            frame = batch.slice(start, PIECE).to_pandas()
            linked = np.zeros(len(frame), bool)
            for i, (b, own, shingles) in enumerate(zip(frame.b, frame.own, shingle_sets(frame.text))):
                if b != last:
                    last, known = b, []
                if own:
                    known.append(shingles)
                else:
                    linked[i] = any(_alike(shingles, other) for other in known)
            yield pa.RecordBatch.from_pandas(frame.loc[linked, ["a", "b"]], preserve_index=False)


def _alike(left: np.ndarray, right: np.ndarray) -> bool:
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= 80 * (len(left) + len(right) - shared)


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are alike. A text that many pairs share as ``b`` travels once."""
    partners = pairs.join(docs.select(F.col("doc_id").alias("a"), "text"), "a").select("a", "b", F.lit(False).alias("own"), "text")
    own = docs.join(pairs.select(F.col("b").alias("doc_id")).distinct(), "doc_id", "left_semi").select(
        F.col("doc_id").alias("a"), F.col("doc_id").alias("b"), F.lit(True).alias("own"), "text")
    rows = own.union(partners).repartition("b").sortWithinPartitions("b", F.desc("own"))
    return rows.mapInArrow(_verify, "a long, b long")


def linked_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    The component is the smallest doc_id reachable by links. Texts without words
    have no shingles and link with nothing; a null doc_id has a null component;
    rows that share a doc_id and a text get the same result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(docs.mapInPandas(_signatures, SIGNATURE), "signatures")
    known = signed.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = stored(known.groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("keys").alias("keys"), F.first("counts").alias("counts")), "shingle-classes")
    keyed = classes.select("doc_id", "n_shingles", "counts", F.explode("keys").alias("key"))
    crowded = stored(classes.select(F.explode("keys").alias("key")).groupBy("key").count()
                     .where(F.col("count") > BLOCK).withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
                     .drop("count"), "crowded-keys")
    # Block i of a crowded key meets every block j in part (i, j).
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    parts = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: F.least(own, j) * F.col("blocks") + F.greatest(own, j)))
    keyed = keyed.join(crowded, "key", "left").withColumn("part", F.explode(parts)).drop("blocks")

    links = groups = None
    for every in (False, True):
        members = keyed.withColumn("component", F.col("doc_id")) if groups is None else keyed.join(
            groups, keyed.doc_id == groups.node, "left").withColumn("component", F.coalesce("component", "doc_id")).drop("node")
        pairs = stored(members.repartition("key", "part").sortWithinPartitions("key", "part", "n_shingles", "doc_id")
                       .mapInPandas(_search(every), "a long, b long").distinct(), "pairs")
        found = confirmed(pairs, docs)
        links = stored(found if links is None else links.union(found), "links")
        groups = components(links)
    named = (classes.select("set_id", "doc_id").join(groups, F.col("doc_id") == F.col("node"), "left")
             .select("set_id", F.coalesce("component", "doc_id").alias("component_id")))
    # A doc_id may stand on several texts; equal sets of other documents still find the class.
    return (signed.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near copies: of each group the row with the smallest doc_id stays.

    Texts without words and rows without doc_id have no copies and all stay.
    """
    groups = linked_groups(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.where("doc_id IS NOT NULL").join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*docs.columns).unionByName(docs.where("doc_id IS NULL"))


def near_copy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that each row of the table ``documents`` belongs to."""
    return linked_groups(read_table(spark, base_dir, "documents"))
