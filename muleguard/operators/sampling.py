"""Reproducible sampling and rebalancing of labelled feature rows.

Randomness comes from seeded hashes of the account id (``xxhash64``), never
from ``rand()``, so a draw does not depend on row order or partitioning.
Exact-size draws ("the n rows with the smallest hash per group") use a
bucket histogram: rows are counted per (group, hash bucket), a small table
that tells which buckets are wholly in, wholly out, or straddle the cut;
only rows of straddling buckets are ranked. No task ever sorts a whole class.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from muleguard.session import work_path
from muleguard.sources.sinks import materialize

SEED = 42
HASH_BUCKETS = 4096
# Rows per hash bucket to aim for when a group is very large: only the
# bucket that straddles a cut is ranked, so this bounds that window's size.
BUCKET_ROWS = 50_000
MAX_BUCKETS = 1 << 20
_UNIT = float(1 << 53)


def uniform(seed: int, purpose: str, *keys: str | Column) -> Column:
    """A reproducible draw in [0, 1) from a seeded hash of ``keys``."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT))


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """``{label: rows}``; only these few numbers reach the driver."""
    return {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect()}


def select_smallest(df: DataFrame, group: str, quotas: dict, u: str = "_u",
                    key: str = "acct", buckets: int = HASH_BUCKETS) -> DataFrame:
    """Mark (``_selected``) the ``quotas[g]`` rows of each group ``g`` with the
    smallest ``u`` (ties by ``key``); groups missing from ``quotas`` select none.

    ``df`` should be materialized: it is read twice.
    """
    spark = df.sparkSession
    quota_df = spark.createDataFrame(
        [(k, int(v)) for k, v in quotas.items()],
        T.StructType([T.StructField(group, df.schema[group].dataType),
                      T.StructField("_quota", T.LongType())]))
    b = F.floor(F.col(u) * F.lit(buckets)).cast("int")
    tagged = df.withColumn("_b", b)
    hist = tagged.groupBy(group, "_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most groups x buckets rows: bounded whatever the data size.
    before = F.coalesce(F.sum("_n").over(
        Window.partitionBy(group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    hist = (hist.withColumn("_before", before)
            .join(F.broadcast(quota_df), group, "left")
            .withColumn("_quota", F.coalesce("_quota", F.lit(0).cast("long")))
            .withColumn("_need", F.col("_quota") - F.col("_before")))
    marked = tagged.join(F.broadcast(hist.select(group, "_b", "_n", "_need")), [group, "_b"])
    whole = marked.where((F.col("_need") >= F.col("_n")) | (F.col("_need") <= 0)).withColumn(
        "_selected", F.col("_need") >= F.col("_n"))
    cut = marked.where((F.col("_need") < F.col("_n")) & (F.col("_need") > 0))
    w = Window.partitionBy(group, "_b").orderBy(u, key)
    cut = cut.withColumn("_selected", F.row_number().over(w) <= F.col("_need"))
    cols = [*df.columns, "_selected"]
    return whole.select(*cols).unionByName(cut.select(*cols))


def buckets_for(largest_group: int) -> int:
    """Hash buckets for exact draws from groups of up to ``largest_group`` rows."""
    return int(min(MAX_BUCKETS, max(HASH_BUCKETS, largest_group // BUCKET_ROWS)))


def split_quotas(counts: dict[int, int], fraction: float) -> dict[int, int]:
    """Validation rows per class: ``ceil(fraction * n)`` shared in proportion
    (largest remainders first), then every class of two or more rows held to
    between 1 and ``n_c - 1`` rows, the other class making up the difference.
    A class of one row keeps it on the fitting side."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    n_val = math.ceil(fraction * n)
    exact = {c: n_val * m / n for c, m in counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = n_val - sum(quotas.values())
    for c in sorted(counts, key=lambda c: (-(exact[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    classes = sorted(counts)
    for c in classes:
        lo, hi = (1, counts[c] - 1) if counts[c] >= 2 else (0, 0)
        target = min(max(quotas[c], lo), hi)
        shift = target - quotas[c]
        if shift:
            quotas[c] = target
            for o in classes:
                if o == c:
                    continue
                o_lo, o_hi = (1, counts[o] - 1) if counts[o] >= 2 else (0, 0)
                room = (quotas[o] - o_lo) if shift > 0 else (o_hi - quotas[o])
                step = min(abs(shift), max(room, 0))
                quotas[o] += -step if shift > 0 else step
                shift += -step if shift > 0 else step
                if not shift:
                    break
    return quotas


def stratified_split(df: DataFrame, fraction: float = 0.2, seed: int = SEED,
                     label: str = "label", key: str = "acct") -> DataFrame:
    """Add ``is_validation``: an exact, class-stratified ``fraction`` of rows,
    chosen by a seeded hash of ``key``. Same input and seed, same split."""
    counts = class_counts(df, label)
    quotas = split_quotas(counts, fraction)
    drawn = df.withColumn("_u", uniform(seed, "split", key))
    marked = select_smallest(drawn, label, quotas, "_u", key,
                             buckets_for(max(counts.values(), default=0)))
    return marked.withColumnRenamed("_selected", "is_validation").drop("_u")


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Add ``weight`` = n / (k x n_c): classes weigh the same in total."""
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    totals = sizes.agg(F.sum("_nc").alias("_n"), F.count(F.lit(1)).alias("_k"))
    table = sizes.crossJoin(totals).select(
        label, (F.col("_n") / (F.col("_k") * F.col("_nc"))).alias("weight"))
    return df.join(F.broadcast(table), label)


def standardize(train: DataFrame, other: DataFrame, columns: list[str],
                out: str = "features") -> tuple[DataFrame, DataFrame]:
    """Z-score ``columns`` of both tables with the training rows' mean and
    population deviation; a constant column is only centred. The statistics
    are one global aggregate, joined back as a broadcast single row."""
    stats = train.agg(*[F.avg(c).alias(f"_m{i}") for i, c in enumerate(columns)],
                      *[F.stddev_pop(c).alias(f"_s{i}") for i, c in enumerate(columns)])

    def apply(df: DataFrame) -> DataFrame:
        scaled = []
        for i, c in enumerate(columns):
            centred = F.col(c).cast("double") - F.col(f"_m{i}")
            sd = F.col(f"_s{i}")
            scaled.append(F.when(sd.isNull() | (sd == 0), centred).otherwise(centred / sd))
        keep = [c for c in df.columns if c not in columns]
        return df.crossJoin(F.broadcast(stats)).select(*keep, F.array(*scaled).alias(out))

    return apply(train), apply(other)


# ---------------------------------------------------------------- SMOTE

SMOTE_K = 5
# Points in one block of the exact neighbour search; a task compares two blocks.
NEIGHBOUR_BLOCK = 8_192
# Synthetic rows that one input row of the final step yields.
DRAWS_PER_ROW = 10_000


def _nearest(queries: pd.DataFrame, points: pd.DataFrame, k: int, features: str) -> pd.DataFrame:
    """The k nearest ``points`` to each query, itself excluded, as (pos, cand, dist).

    Distances are computed for a block of queries at a time (at most about
    four million entries), and only the k smallest are kept."""
    found = []
    x, y = np.vstack(queries[features]), np.vstack(points[features])
    own, other = queries["pos"].to_numpy(), points["pos"].to_numpy()
    sq, step = (y ** 2).sum(axis=1), max(1, 4_000_000 // len(y))
    for a in range(0, len(x), step):
        q, pos = x[a:a + step], own[a:a + step]
        d = (q ** 2).sum(axis=1)[:, None] + sq[None, :] - 2.0 * q @ y.T
        d[pos[:, None] == other[None, :]] = np.inf
        near = np.argpartition(d, k - 1, axis=1)[:, :k] if k < len(y) else np.tile(np.arange(len(y)), (len(q), 1))
        dist = np.sqrt(((q[:, None, :] - y[near]) ** 2).sum(axis=2))
        found.append(pd.DataFrame({"pos": np.repeat(pos, near.shape[1]), "cand": other[near].ravel(),
                                   "dist": dist.ravel()}))
    found = pd.concat(found, ignore_index=True)
    return found[found["pos"] != found["cand"]]


def _k_nearest(pairs: DataFrame, k: int) -> DataFrame:
    """``(pos, nbrs)`` from candidate pairs (pos, cand, dist)."""
    w = Window.partitionBy("pos").orderBy("dist", "cand")
    best = pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return best.groupBy("pos").agg(F.sort_array(F.collect_list(F.struct("_r", "cand"))).alias("_c")).select(
        "pos", F.transform("_c", lambda s: s["cand"]).alias("nbrs"))


def exact_neighbours(minority: DataFrame, k: int, features: str = "features",
                     block_rows: int = NEIGHBOUR_BLOCK) -> DataFrame:
    """``(pos, nbrs)``: the k nearest other rows of every row by Euclidean
    distance. ``minority`` carries a unique number ``pos`` and is read twice.

    Rows fall into blocks by a hash of ``pos``, and every two blocks meet in one
    task, which keeps the k nearest rows per row. The work grows with the square
    of the rows, a task's memory does not.
    """
    blocks = max(1, math.ceil(minority.count() / block_rows))
    own = F.pmod(F.xxhash64("pos"), F.lit(blocks)).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    spread = minority.select("pos", features, own.alias("_own"), met.alias("_met")).select(
        "pos", features, "_own", F.least("_own", "_met").alias("_a"), F.greatest("_own", "_met").alias("_b"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("pos", ignore_index=True)
        if group["_a"].iloc[0] == group["_b"].iloc[0]:
            return _nearest(group, group, k, features)
        left = group["_own"] == group["_a"]
        one, two = group[left], group[~left]
        if not len(one) or not len(two):
            return pd.DataFrame({"pos": [], "cand": [], "dist": []})
        return pd.concat([_nearest(one, two, k, features), _nearest(two, one, k, features)])

    return _k_nearest(spread.groupBy("_a", "_b").applyInPandas(compare, "pos long, cand long, dist double"), k)


def approximate_neighbours(minority: DataFrame, k: int, features: str = "features",
                           projections: int = 4, window: int = 8, seed: int = SEED,
                           partitions: int | None = None) -> DataFrame:
    """``(pos, nbrs)``: k approximate nearest minority neighbours per row.

    Each row is projected on a few seeded random directions. For every
    direction the rows are range-partitioned and sorted by (projection,
    hash), so even many identical rows spread over partitions; within a
    partition each row's ``window`` predecessors and successors become
    candidates. Candidates from all directions are ranked by true distance
    and the k nearest kept. Work per row is bounded; no group is held whole.
    """
    dim = len(minority.select(features).first()[0])
    rng = np.random.default_rng(seed)
    dirs = rng.normal(size=(projections, dim))
    dirs /= np.linalg.norm(dirs, axis=1, keepdims=True)
    proj = [F.aggregate(F.zip_with(F.col(features), F.array(*[F.lit(float(x)) for x in d]),
                                   lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
            for d in dirs]
    exploded = minority.select(
        "pos", features, F.posexplode(F.array(*proj)).alias("_l", "_proj"))
    exploded = exploded.withColumn("_h", uniform(seed, "tie", F.col("pos").cast("string")))
    rows = minority.count() * projections
    n_parts = partitions or math.ceil(rows / 200_000) + projections
    ordered = exploded.repartitionByRange(n_parts, "_l", "_proj", "_h").sortWithinPartitions(
        "_l", "_proj", "_h")

    def candidates(batches):
        frames = list(batches)
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        for _, g in pdf.groupby("_l", sort=False):
            pos = g["pos"].to_numpy()
            x = np.vstack(g[features].to_numpy())
            n = len(g)
            src, dst = [], []
            for off in range(1, window + 1):
                if off >= n:
                    break
                src += [np.arange(n - off), np.arange(off, n)]
                dst += [np.arange(off, n), np.arange(n - off)]
            if not src:
                continue
            s, t = np.concatenate(src), np.concatenate(dst)
            dist = np.sqrt(((x[s] - x[t]) ** 2).sum(axis=1))
            yield pd.DataFrame({"pos": pos[s], "cand": pos[t], "dist": dist})

    pairs = ordered.mapInPandas(candidates, "pos long, cand long, dist double").distinct()
    return _k_nearest(pairs, k)


def neighbourhoods(points: DataFrame, k: int, features: str = "features", method: str = "exact",
                   seed: int = SEED) -> DataFrame:
    """``(pos, nbrs)``: the vectors of the k rows nearest to each distinct vector.

    ``points`` has one row per distinct vector (pos, features) and its number of
    ``copies``; copies of a row are its nearest neighbours.
    """
    if method not in ("exact", "approximate"):
        raise ValueError(f"unknown method: {method}")
    near = (exact_neighbours(points, k, features) if method == "exact"
            else approximate_neighbours(points, k, features, seed=seed))
    others = points.select(F.col("pos").alias("_npos"), F.struct(
        F.col(features).alias("x"), F.least("copies", F.lit(k)).cast("int").alias("n")).alias("_other"))
    near = (near.select("pos", F.posexplode("nbrs").alias("_rank", "_npos")).join(others, "_npos")
            .groupBy("pos").agg(F.sort_array(F.collect_list(F.struct("_rank", "_other"))).alias("_near")))
    same = F.array_repeat(features, F.least(F.col("copies") - 1, F.lit(k)).cast("int"))
    rest = F.flatten(F.transform("_near", lambda s: F.array_repeat(s["_other"]["x"], s["_other"]["n"])))
    nbrs = F.slice(F.concat(same, F.coalesce(rest, F.array().cast("array<array<double>>"))), 1, k)
    # Only the approximate search can leave a row without neighbours; it then pairs with itself.
    return points.join(near, "pos", "left").select(
        "pos", F.when(F.size(nbrs) > 0, nbrs).otherwise(F.array(features)).alias("nbrs"))


def smote(df: DataFrame, k: int = SMOTE_K, seed: int = SEED, label: str = "label",
          features: str = "features", method: str = "exact") -> DataFrame:
    """Add synthetic minority rows until both classes have the majority's size.

    Each synthetic row is ``x + u * (y - x)`` for a minority row ``x``, one of
    its ``min(k, p - 1)`` nearest minority neighbours ``y`` and one ``u`` in
    [0, 1). Every minority row yields the same number of synthetic rows, and
    those with the smallest hash of ``acct`` one more; ``y`` and ``u`` come from
    hashes of ``acct`` too, so the order of the input does not matter.
    ``method``: ``'exact'`` neighbours at every size, or ``'approximate'`` ones
    (sorted random projections). With fewer than two minority rows the input is
    returned. Output: ``acct, label, features, synthetic``.
    """
    spark = df.sparkSession
    base = df.select("acct", F.col(label).cast("int").alias("label"), F.col(features).alias("features"))
    counts = class_counts(base, "label")
    out = base.withColumn("synthetic", F.lit(False))
    if len(counts) < 2:
        return out
    minority_label = min(counts, key=lambda c: (counts[c], c))
    p, q = counts[minority_label], max(counts.values())
    if p < 2 or q == p:
        return out
    # Adding zero makes the two zeros of floating point one value.
    numbered = base.where(F.col("label") == minority_label).withColumns({
        "pos": F.xxhash64(F.transform("features", lambda v: v + F.lit(0.0))), "_u": uniform(seed, "share", "acct")})
    minority = materialize(spark, numbered, work_path(spark, "smote-minority"))
    points = materialize(spark, minority.groupBy("pos").agg(
        F.first("features").alias("features"), F.count(F.lit(1)).alias("copies")), work_path(spark, "smote-points"))
    nbrs = materialize(spark, neighbourhoods(points, min(k, p - 1), method=method, seed=seed),
                       work_path(spark, "smote-neighbours"))
    share, more = divmod(q - p, p)
    shares = select_smallest(minority, "label", {minority_label: more}, buckets=buckets_for(p)).withColumn(
        "_n", F.lit(share).cast("long") + F.col("_selected").cast("long"))
    # A few rows may yield very many: their draws are dealt out in runs.
    runs = (shares.where("_n > 0").join(nbrs, "pos")
            .withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(DRAWS_PER_ROW).cast("long"))))
            .repartition("acct", "_from"))
    last = F.least(F.col("_from") + DRAWS_PER_ROW, F.col("_n")) - 1
    drawn = runs.withColumn("_draw", F.explode(F.sequence("_from", last)))
    pick = F.pmod(F.xxhash64(F.lit(seed), F.lit("nbr"), "acct", "_draw"), F.size("nbrs")) + 1
    synth = drawn.select(
        "features", F.element_at("nbrs", pick.cast("int")).alias("_y"), uniform(seed, "gap", "acct", "_draw").alias("_gap")
    ).select(F.lit(None).cast("string").alias("acct"), F.lit(minority_label).cast("int").alias("label"),
             F.zip_with("features", "_y", lambda a, b: a + F.col("_gap") * (b - a)).alias("features"),
             F.lit(True).alias("synthetic"))
    return out.unionByName(synth)


# ---------------------------------------------------------------- balanced bags

def balanced_bags(df: DataFrame, bags: int, seed: int = SEED, label: str = "label",
                  key: str = "acct") -> DataFrame:
    """Training rows of ``bags`` class-balanced bags, tagged ``bag``.

    Every bag holds all rows of the smaller class and as many rows of the
    larger class, drawn without replacement by a per-bag seeded hash. The
    larger class is pre-filtered on the hash to about the needed share before
    the exact cut, so nothing close to the whole class is ranked.
    """
    spark = df.sparkSession
    counts = class_counts(df, label)
    if len(counts) < 2:
        return df.crossJoin(spark.range(bags).withColumnRenamed("id", "bag"))
    minority_label = min(counts, key=lambda c: (counts[c], c))
    majority_label = max(counts, key=lambda c: (counts[c], -c))
    p, q = counts[minority_label], counts[majority_label]
    bag_ids = F.broadcast(spark.range(bags).select(F.col("id").cast("int").alias("bag")))
    small = df.where(F.col(label) == minority_label).crossJoin(bag_ids)
    rate = min(1.0, (p + 10.0 * math.sqrt(p) + 20.0) / q)
    large = (df.where(F.col(label) == majority_label).crossJoin(bag_ids)
             .withColumn("_u", uniform(seed, "bag", F.col("bag").cast("string"), key)))
    pool = materialize(spark, large.where(F.col("_u") < rate) if rate < 1.0 else large,
                       work_path(spark, "bag-pool"))
    have = {int(r[0]): int(r[1]) for r in pool.groupBy("bag").count().collect()}
    if any(have.get(b, 0) < p for b in range(bags)):
        pool = materialize(spark, large, work_path(spark, "bag-pool-full"))
    picked = select_smallest(pool, "bag", {b: p for b in range(bags)}, "_u", key, buckets_for(p))
    chosen = picked.where("_selected").drop("_selected", "_u")
    return small.unionByName(chosen.select(*small.columns))
