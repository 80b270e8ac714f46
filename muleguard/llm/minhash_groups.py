"""Near copies found by min-hash signatures, one document kept of each group.

A text's signature holds the least value of each of 1,024 universal hash functions
over its set of word shingles. Two sets agree in one of these minima with a chance
equal to their Jaccard similarity. The first 128 minima are banded by fours: texts
that share a band are compared by their signatures, and those that may reach a
similarity of 0.8 by their full sets. Links are joined into groups by alternating large-star and
small-star steps.

Within a band, every text is first compared with the text of the smallest id alone,
so a group of copies costs a comparison a text, not one a pair. Only texts that are
still apart after that are compared with each other, inside the task that holds their
band. Texts at the threshold share none of the 32 bands with a chance of one in twenty
million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from muleguard.llm.components import components
from muleguard.llm.tables import read_table, stored
from muleguard.llm.words import batches, mix, shingle_set, words_of

SHINGLE = 4
MINIMA = 1024
BANDS, ROWS = 32, 4
#: Signatures keep two bits of each minimum, so that different minima still look alike one time in
#: four. Sets with a similarity of 0.8 agree in fewer than these with a chance of about one in a million.
LEAST_AGREEING = 816
#: Texts of one band that one task compares; a larger band is compared block by block.
BLOCK = 4096
#: Shingles hashed at once, which bounds the memory that a long text needs.
CHUNK = 64

_draw = np.random.default_rng(33)
_FACTOR = _draw.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFT = _draw.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_SPREAD = _draw.integers(0, 1 << 63, 1 + ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Minima that differ, by the exclusive or of two bytes of four minima each.
_DIFFERENT = np.array([sum(x >> k & 3 > 0 for k in (0, 2, 4, 6)) for x in range(256)], np.uint8)
SIGNATURE = "doc_id long, n_shingles long, set_id binary, bands array<long>, codes binary, minima binary"


def shingle_sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    for a, b in batches(texts):
        words = words_of(texts[a:b], lower=True)
        for i in range(b - a):
            yield shingle_set(words.hashes[words.first[i]:words.first[i + 1]], SHINGLE)


def hash_minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each hash function, factor * x + shift modulo 2**32."""
    least = np.full(MINIMA, np.iinfo(np.uint32).max, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), CHUNK):
        hashed = values[start:start + CHUNK, None] * _FACTOR
        hashed += _SHIFT
        np.minimum(least, hashed.min(0), out=least)
    return least


def signature(shingles: np.ndarray) -> tuple[int, bytes, np.ndarray, bytes, bytes]:
    """Size, identity, band keys, their last 32 bits and minima (two bits of each) of a
    set; nothing but the size if it is empty."""
    if not len(shingles):
        return 0, b"", np.empty(0, np.int64), b"", b""
    identity = np.array([len(shingles), shingles.sum(), np.bitwise_xor.reduce(shingles * _SPREAD[0])], np.uint64)
    minima = hash_minima(shingles)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix(keys * _SPREAD[1 + row] + minima[row:BANDS * ROWS:ROWS])
    bits = (minima >> np.uint32(7)).astype(np.uint8) & 3
    packed = (bits.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    return len(shingles), identity.tobytes(), keys.view(np.int64), keys.astype(np.uint32).tobytes(), packed.tobytes()


def _signatures(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = [signature(s) for s in shingle_sets(frame.text.tolist())]
        yield pd.DataFrame({"doc_id": frame.doc_id, **dict(zip(("n_shingles", "set_id", "bands", "codes", "minima"), zip(*rows)))})


def _matrix(minima: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(minima), np.uint8).reshape(-1, MINIMA // 4)


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return MINIMA - _DIFFERENT[a ^ b].sum(1, dtype=np.int32)


def _agreeing(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs whose signatures agree often enough."""
    for frame in frames:
        agree = _agreement(_matrix(frame.a_minima), _matrix(frame.b_minima))
        yield frame.loc[agree >= LEAST_AGREEING, ["a", "b"]]


def _whole_bands(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Sorted rows in frames that end where a band (or a part of it) ends, and the edges of the bands."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        new = (np.diff(frame.band) != 0) | (np.diff(frame.part) != 0)
        edges = np.concatenate([[0], np.flatnonzero(new) + 1])
        yield frame, edges
        rest = frame.iloc[edges[-1]:]
    if rest is not None:
        yield rest, np.array([0, len(rest)])


def _partners(frame: pd.DataFrame, edges: np.ndarray, groups: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """Edges of a band, a row of it, and the earlier rows in other groups whose signatures
    agree with it often enough, the likeliest first. A pair that shares several bands is
    found in the first of them only. ``groups`` may change between two rows."""
    minima, own, within = _matrix(frame.minima), frame.own.to_numpy(), frame.within.to_numpy()
    codes = np.frombuffer(b"".join(frame.codes), np.uint32).reshape(-1, BANDS)
    place = (codes == frame.band.to_numpy().astype(np.uint32)[:, None]).argmax(1)
    for start, end in zip(edges[:-1], edges[1:]):
        for i in range(start + 1, end):
            others = start + np.flatnonzero((groups[start:i] != groups[i]) & (within[i] | (own[start:i] != own[i])))
            agree = _agreement(minima[others], minima[i])
            near = np.flatnonzero(agree >= LEAST_AGREEING)
            near = near[(codes[others[near]] == codes[i]).argmax(1) == place[i]]
            if len(near):
                yield start, end, i, others[near[np.argsort(-agree[near], kind="stable")]]


def _with_partners(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows that have a partner in their band."""
    for frame, edges in _whole_bands(frames):
        kept = np.zeros(len(frame), bool)
        for _, _, i, others in _partners(frame, edges, frame.component.to_numpy()):
            kept[i] = kept[others] = True
        yield frame[kept]


def _bridges(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between the groups of a band, as few as it takes to join those that have any."""
    for frame, edges in _whole_bands(frames):
        ids, groups, found = frame.doc_id.to_numpy(), frame.component.to_numpy(copy=True), []
        sets = list(shingle_sets(frame.text.tolist()))
        for start, end, i, others in _partners(frame, edges, groups):
            band = groups[start:end]
            for j in others:
                if groups[j] != groups[i] and _alike(sets[i], sets[j]):
                    found.append((max(ids[i], ids[j]), min(ids[i], ids[j])))
                    band[band == groups[j]] = groups[i]
        yield pd.DataFrame(np.array(found, np.int64).reshape(-1, 2), columns=["a", "b"])


def _alike(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two shingle sets have a Jaccard similarity of 0.8 or more."""
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * shared >= 80 * (len(left) + len(right) - shared)


def _linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pairs whose full shingle sets have a Jaccard similarity of 0.8 or more."""
    for frame in frames:
        alike = np.zeros(len(frame), bool)
        for i, (left, right) in enumerate(zip(shingle_sets(frame.a_text.tolist()), shingle_sets(frame.b_text.tolist()))):
            alike[i] = _alike(left, right)
        yield frame.loc[alike, ["a", "b"]]


def _confirm(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    a, b = (docs.select(F.col("doc_id").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab")
    return pairs.join(a, "a").join(b, "b").mapInPandas(_linked, "a long, b long")


def _in_groups(rows: DataFrame, groups: DataFrame, node: str) -> DataFrame:
    """Adds the ``component`` of the text ``node``: itself, if nothing links it yet."""
    named = groups.select(F.col("node").alias(node), "component")
    return rows.join(named, node, "left").withColumn("component", F.coalesce("component", node))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs`` (doc_id, text).

    The component is the smallest doc_id reachable by links, and that document is
    kept. Texts without words have no shingles, link with nothing and are kept; a row
    without doc_id has no component and is kept; rows that share a doc_id and a text
    get the same result. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(docs.mapInPandas(_signatures, SIGNATURE), "signatures")
    classes = stored(signed.where("doc_id IS NOT NULL AND n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("codes").alias("codes"), F.first("minima").alias("minima")), "shingle-classes")
    banded = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = stored(banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.count("*").alias("size"))
                    .where("size > 1"), "shared-bands")
    members = stored(banded.join(shared, "band"), "band-members")
    minima = {x: classes.select(F.col("doc_id").alias(x), F.col("minima").alias(f"{x}_minima")) for x in "ab"}

    # Each text with the smallest id of its bands.
    pairs = members.where("doc_id > first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")).distinct()
    pairs = stored(pairs.join(minima["a"], "a").join(minima["b"], "b").mapInPandas(_agreeing, "a long, b long"), "pairs")
    # Only texts that share a band are ever compared, so the others are sorted out once.
    texts = stored(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "band-texts")
    links = stored(_confirm(pairs, texts), "links")
    groups = components(links)

    # Texts of one band that are still in different groups. Block i of a crowded band meets every
    # block j in part (i, j), and itself in part (i, i).
    placed = stored(_in_groups(members, groups, "doc_id"), "placed-members")
    split = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    parts = F.transform(F.sequence(F.lit(0), blocks - 1), lambda j: F.least(own, j) * blocks + F.greatest(own, j))
    apart = (placed.join(split.select("band"), "band").select("*", own.alias("own"), F.explode(parts).alias("part"))
             .withColumn("within", F.col("part") == F.col("own") * (blocks + 1))
             .join(classes.select("doc_id", "codes", "minima"), "doc_id")
             .select("band", "part", "own", "within", "doc_id", "component", "codes", "minima"))
    apart = apart.repartition("band", "part").sortWithinPartitions("band", "part")
    # Candidate pairs can be as many as the square of a group, so they never become rows:
    # the texts travel to their bands and are compared there.
    near = stored(apart.mapInPandas(_with_partners, apart.schema), "near-texts")
    near = near.join(texts, "doc_id").repartition("band", "part").sortWithinPartitions("band", "part")
    groups = components(stored(links.union(near.mapInPandas(_bridges, "a long, b long")), "links"))

    named = _in_groups(classes.select("set_id", "doc_id"), groups, "doc_id").select("set_id", F.col("component").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return signed.join(named, "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_copy_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies of each row of the table ``documents``, and whether it is the one to keep."""
    return near_copy_groups(read_table(spark, base_dir, "documents"))
