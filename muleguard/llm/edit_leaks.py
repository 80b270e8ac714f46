"""Benchmark passages that stand in documents, verbatim or slightly edited.

From every word of a document a random walk begins: at every step it writes
down the word it stands on, and a random bit of that word decides whether it
moves on. Two sequences that differ by few insertions, deletions or changes fall
into step again, so a small edit distance becomes a small Hamming distance
between the walks. Comparing a few random steps of each walk finds candidates:
steps near its start for short items, further ones as well for long items. Walks
with other random bits, begun at every word of an item, make it unlikely that
edits spoil them all. An exact edit distance between the words of the item and
the window decides.

Items of fewer than ``EDITABLE`` words must stand in a text word for word. A
document is read once for every ``ITEM_CHARACTERS`` of benchmark text.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muleguard.llm.tables import fresh_name, read_table, stored
from muleguard.llm.words import batches, mix, shingle_hashes, words_of

WALKS = 8
#: Steps of a walk that short items are compared over, and how many of them are sampled; then those added for long items.
NEAR_STEPS, NEAR_SAMPLES = 10, 5
FAR_STEPS, FAR_SAMPLES = 6, 2
#: Items of so many words are long.
LONG = 20
#: The sampled steps must stand on so many different words to tell an item apart.
LEAST_PLACES = 4
#: Share of an item's words that may be edited, in items of at least ``EDITABLE`` words.
EDITS, EDITABLE = 0.2, 8
#: Benchmark text looked for in one pass over the documents; it bounds the memory that items need.
ITEM_CHARACTERS = 2_000_000

_RANDOM = np.random.default_rng(31)
_SEEDS = _RANDOM.integers(1, 1 << 62, WALKS, dtype=np.uint64)
_SAMPLED = [[0, *np.sort(1 + _RANDOM.permutation(NEAR_STEPS - 1)[:NEAR_SAMPLES - 1]),
             *np.sort(NEAR_STEPS + _RANDOM.permutation(FAR_STEPS)[:FAR_SAMPLES])] for _ in range(WALKS)]
_FOLD = np.uint64(0x9E3779B97F4A7C15)
_BITS = 20
_PADDING = np.zeros(NEAR_STEPS + FAR_STEPS + 1, np.uint64)

LEAKS = "array<struct<item_id: long, edits: int>>"


def ground(words: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """What a walk runs on: the words, padded, and the random bits that move it off each."""
    padded = np.concatenate([words, _PADDING])
    return padded, mix(padded ^ _SEEDS[number])


def walk(on: tuple, starts: np.ndarray | None, number: int, samples: int, since: tuple | None = None) -> tuple:
    """One walk from each start, up to the given number of samples.

    Returns the starts, where the walks stand, the hash of the sampled words,
    and how many different places these have; ``since`` is such a result with
    fewer samples, to go on from.
    """
    (words, turns), steps = on, _SAMPLED[number]
    starts, at, seen, places, done = since or (starts, starts, np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.int8), 0)
    for taken in range(done, samples):
        before = at
        for step in range(steps[taken - 1] if taken else 0, steps[taken]):
            at = at + ((turns[at] >> np.uint64(step)) & np.uint64(1)).view(np.int64)
        seen = (seen ^ words[at]) * _FOLD
        places = places + ((at > before) | (taken == 0))
    return starts, at, seen, places, samples


def fewest_edits(item: np.ndarray, window: np.ndarray) -> int:
    """Least number of words to insert, delete or change that turns ``item`` into a
    stretch of ``window``, by one row of the distance table per word, held in bits."""
    size, places = len(item), defaultdict(int)
    for i, word in enumerate(item.tolist()):
        places[word] |= 1 << i
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best = size
    for word in window.tolist():
        same = places.get(word, 0)
        level = (((same & up) + up) ^ up) | same | down
        more, less = down | (~(level | up) & full), up & level
        score += bool(more & last) - bool(less & last)
        best = min(best, score)
        more, less = (more << 1) & full, (less << 1) & full
        up, down = (less | (~((same | down) | more) & full)), more & (same | down)
    return best


def allowed_edits(size: int) -> int:
    return int(EDITS * size) if size >= EDITABLE else 0


class LeakFinder:
    """Walk samples of a bounded set of items, and the search of texts for them."""

    def __init__(self, item_ids: list[int], texts: list[str | None]):
        found = words_of([(t or "").lower() for t in texts])
        self.names = item_ids
        self.items = [found.hashes[a:b] for a, b in zip(found.first, found.first[1:])]
        sizes = np.diff(found.first)
        # Short items by number of words: sorted hashes of the whole sequence, and the items.
        self.short = {}
        for size in range(1, EDITABLE):
            if len(same := np.flatnonzero(sizes == size)):
                keys = np.concatenate([shingle_hashes(self.items[i], size) for i in same])
                order = np.argsort(keys, kind="stable")
                self.short[size] = keys[order], same[order]
        # For each walk and each kind of item: sorted samples, the item, and the word of it where the walk began.
        self.known, self.hopeful = [], np.zeros((WALKS, 1 << _BITS), bool)
        kinds = [np.flatnonzero((sizes >= EDITABLE) & (sizes < LONG)), np.flatnonzero(sizes >= LONG)]
        for number in range(WALKS):
            for chosen, samples in zip(kinds, (NEAR_SAMPLES, NEAR_SAMPLES + FAR_SAMPLES)):
                keys, owners, offsets = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
                for i in chosen:
                    on = ground(self.items[i], number)
                    two = walk(on, np.arange(sizes[i]), number, 2)
                    starts, at, seen, places, _ = walk(on, None, number, samples, two)
                    good = (at < sizes[i]) & (places >= LEAST_PLACES)
                    self.hopeful[number, two[2][good] >> np.uint64(64 - _BITS)] = True
                    keys.append(seen[good])
                    owners.append(np.full(good.sum(), i))
                    offsets.append(starts[good])
                keys = np.concatenate(keys)
                order = np.argsort(keys, kind="stable")
                self.known.append((number, samples, keys[order], np.concatenate(owners)[order], np.concatenate(offsets)[order]))

    def _candidates(self, words: np.ndarray) -> np.ndarray:
        """Different pairs of an item and the place in ``words`` where it would begin."""
        pairs = [np.empty((0, 2), np.int64)]
        for number, samples, keys, owners, offsets in self.known:
            if samples == NEAR_SAMPLES:
                on = ground(words, number)
                state = walk(on, np.arange(len(words)), number, 2)
                go = self.hopeful[number][state[2] >> np.uint64(64 - _BITS)]
                state = (*[x[go] for x in state[:4]], 2)
            state = walk(on, None, number, samples, state)
            row, entry = matches(keys, state[2])
            pairs.append(np.unique(np.stack([owners[entry], state[0][row] - offsets[entry]], 1), axis=0))
        return np.unique(np.concatenate(pairs), axis=0)

    def search(self, texts: list[str | None]) -> list[list[tuple[int, int]]]:
        """For each text, the items in it with their least number of edits."""
        out = []
        for a, b in batches(texts, 1 << 18):
            found = words_of([(t or "").lower() for t in texts[a:b]])
            first, hits = found.first, defaultdict(dict)
            for size, (keys, owners) in self.short.items():
                row, entry = matches(keys, shingle_hashes(found.hashes, size))
                doc = np.searchsorted(first, row, "right") - 1
                inside = row + size <= first[doc + 1]
                for d, i in np.unique(np.stack([doc[inside], owners[entry[inside]]], 1), axis=0).tolist():
                    hits[d][i] = 0
            for i, start in self._candidates(found.hashes).tolist():
                item = self.items[i]
                allowed = allowed_edits(len(item))
                # An item that begins before its text was cut at the front; its middle tells whose it is.
                d = int(np.searchsorted(first, min(max(start + len(item) // 2, 0), len(found.hashes) - 1), "right")) - 1
                if hits[d].get(i) == 0:
                    continue
                low, high = max(first[d], start - allowed), min(first[d + 1], start + len(item) + allowed)
                edits = fewest_edits(item, found.hashes[low:high])
                if edits <= allowed:
                    hits[d][i] = min(edits, hits[d].get(i, edits))
            out += [[(self.names[i], n) for i, n in sorted(hits[k].items())] for k in range(b - a)]
        return out


def matches(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a place in ``wanted`` and a place in the sorted ``keys`` with equal values."""
    low = np.searchsorted(keys, wanted)
    hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == wanted) if len(keys) else np.empty(0, np.int64)
    count = np.searchsorted(keys, wanted[hit], "right") - low[hit]
    return np.repeat(hit, count), np.repeat(low[hit] - np.cumsum(count) + count, count) + np.arange(count.sum())


def _search_with(finder: LeakFinder):
    @F.pandas_udf(LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"item_id": i, "edits": n} for i, n in row] for row in finder.search(texts.tolist())], dtype=object)
    return leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame, into: str = "leaks") -> DataFrame:
    """Adds the benchmark items (item_id, text) found in each whole text as an array column.

    Null and empty texts hold none; items without an id or without words are not
    looked for; repeated rows get the same result; with an empty benchmark every
    array is empty.

    A benchmark that needs several passes has its hits written after each one,
    by content of the text, and joined to the documents at the end.
    """
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("long"), "text").distinct()
    passes = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 1) // ITEM_CHARACTERS)

    def search(number: int):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).orderBy("item_id", "text").toPandas()
        return _search_with(LeakFinder(part.item_id.tolist(), part.text.tolist()))("text")

    if passes == 1:
        return docs.withColumn(into, search(0))
    content, key, found = F.sha2("text", 256), fresh_name(docs, "content_key"), fresh_name(docs, "found")
    hits = [stored(docs.select(content.alias(key), F.explode(search(i)).alias(found)).distinct(), "leaks") for i in range(passes)]
    every = hits[0]
    for more in hits[1:]:
        every = every.union(more)
    every = every.groupBy(key).agg(F.sort_array(F.collect_set(found)).alias(found))
    return docs.withColumn(key, content).join(every, key, "left").select(
        *docs.columns, F.coalesce(found, F.array().cast(LEAKS)).alias(into))


def remove_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark item in them."""
    leaks = fresh_name(docs, "leaks")
    return find_leaks(docs, benchmark, leaks).where(F.size(leaks) == 0).select(*docs.columns)


def leak_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row for each document of ``documents`` and item of ``benchmark`` that it holds."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.edits")
