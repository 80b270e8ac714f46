"""Removes passages of 50 words or more that an earlier document already has.

Each window of 50 words has a minimiser: the smallest hash among its five-word
runs. Neighbouring windows mostly share it, and equal windows always do, so
consecutive windows with one minimiser travel as one packed string of window
fingerprints to the bucket of that minimiser. There, sorting brings equal
windows together and shows the smallest doc_id that has each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muleguard.llm.tables import fresh_name, read_table
from muleguard.llm.words import batches, mix, shingle_hashes, words_of

WINDOW = 50
MINIMISER = 5
#: Bytes of a window's fingerprint; windows are only compared within a bucket.
PACKED = 6

REPEATS = "bucket long, run long, first int, last int, owner long"


def window_runs(texts: list[str | None]) -> Iterator[tuple[np.ndarray, ...]]:
    """For each batch of texts, its runs of windows with one minimiser: text number, first
    window in the text, bucket, identity, and the edges of the run in the fingerprints."""
    span = WINDOW - MINIMISER + 1
    for a, b in batches(texts, 1 << 18):
        words = words_of(texts[a:b])
        n = len(words.hashes) - WINDOW + 1
        if n <= 0:
            continue
        prints = shingle_hashes(words.hashes, WINDOW)
        least, width = shingle_hashes(words.hashes, MINIMISER), 1
        while 2 * width <= span:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:n], least[span - width:span - width + n])
        text = np.searchsorted(words.first, np.arange(n), "right") - 1
        inside = np.arange(n) + WINDOW <= words.first[text + 1]
        begins = inside & ~(np.roll(inside, 1) & (np.roll(least, 1) == least) & (np.roll(text, 1) == text))
        begins[0] = inside[0]
        at = np.flatnonzero(inside)
        if not len(at):
            continue
        prints, cuts = prints[at], np.flatnonzero(begins[at])
        edges = np.append(cuts, len(at))
        identity = mix(np.add.reduceat(prints, cuts) + np.uint64(3) * prints[cuts] + np.diff(edges).astype(np.uint64))
        first = at[cuts]
        yield a + text[first], first - words.first[text[first]], least[first].view(np.int64), identity.view(np.int64), edges, prints


def _send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs for the buckets; copies within a batch are one row with their smallest and largest doc_id."""
    for frame in frames:
        ids = frame.doc_id.to_numpy()
        for text, _, bucket, run, edges, prints in window_runs(frame.text.tolist()):
            packed = prints.view(np.uint8).reshape(-1, 8)[:, :PACKED].tobytes()
            rows = pd.DataFrame({"bucket": bucket, "run": run, "low": ids[text], "high": ids[text], "at": np.arange(len(text))})
            rows = rows.groupby(["bucket", "run"], as_index=False).agg({"low": "min", "high": "max", "at": "min"})
            rows["packed"] = [packed[edges[i] * PACKED:edges[i + 1] * PACKED] for i in rows.pop("at")]
            yield rows


def _repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """Stretches of windows, in each run, that a smaller doc_id than the run's largest has."""
    rows = rows.groupby(["bucket", "run"], as_index=False).agg({"low": "min", "high": "max", "packed": "first"})
    rows = rows[rows.duplicated("bucket", keep=False) | (rows.low < rows.high)]
    if not len(rows):
        return pd.DataFrame({c.split()[0]: np.empty(0, np.int64) for c in REPEATS.split(", ")})
    sizes = rows.packed.str.len().to_numpy() // PACKED
    prints = np.zeros((sizes.sum(), 8), np.uint8)
    prints[:, :PACKED] = np.frombuffer(b"".join(rows.packed), np.uint8).reshape(-1, PACKED)
    row = np.repeat(np.arange(len(rows)), sizes)
    place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    window = mix(prints.view(np.uint64)[:, 0] ^ rows.bucket.to_numpy().view(np.uint64)[row])
    order = np.argsort(window)
    groups = np.flatnonzero(np.diff(window[order], prepend=window[order[0]] ^ np.uint64(1)))
    least = np.minimum.reduceat(rows.low.to_numpy()[row][order], groups)
    owner = np.empty(len(row), np.int64)
    owner[order] = np.repeat(least, np.diff(np.append(groups, len(row))))
    hit = np.flatnonzero(owner < rows.high.to_numpy()[row])
    if not len(hit):
        return _repeats(rows.iloc[:0])
    new = (np.diff(hit, prepend=-2) != 1) | (np.diff(row[hit], prepend=-1) != 0) | (np.diff(owner[hit], prepend=0) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(hit)) - 1
    found = rows.iloc[row[hit[first]]]
    return pd.DataFrame({"bucket": found.bucket.to_numpy(), "run": found.run.to_numpy(), "first": place[hit[first]],
                         "last": place[hit[last]], "owner": owner[hit[first]]})


def _sort_buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        whole = frame.bucket != frame.bucket.iloc[-1]  # the last bucket may go on in the next batch
        yield _repeats(frame[whole])
        # Equal runs are merged at once, so a bucket needs memory for its different runs only.
        rest = frame[~whole].groupby(["bucket", "run"], as_index=False).agg({"low": "min", "high": "max", "packed": "first"})
    if rest is not None:
        yield _repeats(rest)


def _places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        ids = frame.doc_id.to_numpy()
        for text, first, bucket, run, _, _ in window_runs(frame.text.tolist()):
            yield pd.DataFrame({"doc_id": ids[text], "start": first, "bucket": bucket, "run": run})


def _cut(texts: pd.Series, cuts: pd.Series) -> pd.DataFrame:
    rows = []
    for text, ranges in zip(texts, cuts):
        words = (text or "").encode("utf-8", "surrogatepass").split()
        n = len(words)
        if ranges is not None:
            keep = np.ones(n, bool)
            for r in ranges:
                keep[r["a"]:r["b"]] = False
            words = [words[i] for i in np.flatnonzero(keep)]
        rows.append((b" ".join(words).decode("utf-8", "surrogatepass"), n, n - len(words)))
    return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def cut_repeats(docs: DataFrame, into: str = "cut") -> DataFrame:
    """Adds a struct (text, n_words, n_removed): the words left, joined by one space.

    A word goes when a window over it also starts in a document with a smaller
    doc_id. Null texts have no words; rows without doc_id are compared with
    nothing; repeats within one document stay.
    """
    named = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sent = named.mapInPandas(_send, "bucket long, run long, low long, high long, packed binary")
    found = sent.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(_sort_buckets, REPEATS)
    places = named.mapInPandas(_places, "doc_id long, start long, bucket long, run long")
    owner, ranges = fresh_name(docs, "owner"), fresh_name(docs, "ranges")
    cuts = (places.join(found, ["bucket", "run"]).where("owner < doc_id")
            .groupBy(F.col("doc_id").alias(owner)).agg(F.collect_set(F.struct(
                (F.col("start") + F.col("first")).alias("a"), (F.col("start") + F.col("last") + WINDOW).alias("b"))).alias(ranges)))
    joined = docs.join(cuts, F.col("doc_id") == F.col(owner), "left")
    cut = F.pandas_udf(_cut, "text string, n_words long, n_removed long")
    return joined.select(*docs.columns, cut("text", ranges).alias(into))


def repeated_passage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words, removed words and a digest of what is left, for every row of ``documents``."""
    done = cut_repeats(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return done.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2("cut.text", 256).alias("kept_sha256"))
