"""Exact-size draws, the stratified split, class weights, standardization and
SMOTE, checked against small worked examples and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from muleguard.operators import sampling as smp


def labelled(spark, positives, negatives):
    rows = [(f"p{i:04d}", 1) for i in range(positives)] + [(f"n{i:05d}", 0) for i in range(negatives)]
    return spark.createDataFrame(rows, "acct string, label int")


@pytest.mark.parametrize("counts,fraction,expected", [
    ({0: 80, 1: 20}, 0.2, {0: 16, 1: 4}),
    ({0: 99, 1: 1}, 0.2, {0: 20, 1: 0}),
    ({0: 98, 1: 2}, 0.2, {0: 19, 1: 1}),
    ({0: 10, 1: 3}, 0.2, {0: 2, 1: 1}),
    ({0: 2, 1: 2}, 0.5, {0: 1, 1: 1}),
])
def test_split_quotas(counts, fraction, expected):
    q = smp.split_quotas(counts, fraction)
    assert q == expected
    assert sum(q.values()) == math.ceil(fraction * sum(counts.values()))


def test_select_smallest_matches_brute_force(spark):
    df = labelled(spark, 37, 1500).withColumn("_u", smp.uniform(3, "t", "acct"))
    quotas = {0: 301, 1: 9}
    got = {r.acct for r in smp.select_smallest(df, "label", quotas, buckets=64)
           .where("_selected").collect()}
    pdf = df.toPandas().sort_values(["_u", "acct"])
    want = set(pdf[pdf.label == 0].acct[:301]) | set(pdf[pdf.label == 1].acct[:9])
    assert got == want


def test_stratified_split_is_exact_and_reproducible(spark):
    df = labelled(spark, 13, 400)
    a = smp.stratified_split(df).toPandas()
    b = smp.stratified_split(df.repartition(7).orderBy(F.rand(1))).toPandas()
    assert len(a) == 413
    assert a.is_validation.sum() == math.ceil(0.2 * 413)
    assert a[a.label == 1].is_validation.sum() == smp.split_quotas({0: 400, 1: 13}, 0.2)[1]
    assert set(a[a.is_validation].acct) == set(b[b.is_validation].acct)


def test_class_weights(spark):
    w = smp.class_weights(labelled(spark, 2, 6)).toPandas()
    assert set(np.round(w[w.label == 1].weight, 9)) == {2.0}
    assert set(np.round(w[w.label == 0].weight, 9)) == {round(2 / 3, 9)}
    one = smp.class_weights(labelled(spark, 0, 4)).toPandas()
    assert set(one.weight) == {1.0}


def test_standardize_uses_training_statistics(spark):
    train = spark.createDataFrame([("a", 1.0, 5.0), ("b", 3.0, 5.0)], "acct string, x double, y double")
    other = spark.createDataFrame([("c", 3.0, 7.0)], "acct string, x double, y double")
    t, o = smp.standardize(train, other, ["x", "y"])
    assert o.first().features == [1.0, 2.0]
    assert sorted(r.features for r in t.collect()) == [[-1.0, 0.0], [1.0, 0.0]]


def vectors(spark, pos, neg):
    rows = [(f"p{i}", 1, [float(v) for v in p]) for i, p in enumerate(pos)]
    rows += [(f"n{i}", 0, [float(v) for v in n]) for i, n in enumerate(neg)]
    return spark.createDataFrame(rows, "acct string, label int, features array<double>")


def test_smote_two_positives_fill_the_segment(spark):
    df = vectors(spark, [(0, 0), (2, 2)], [(5, i) for i in range(5)])
    out = smp.smote(df, method="exact").toPandas()
    synth = out[out.synthetic]
    assert len(synth) == 3 and (synth.label == 1).all() and synth.acct.isna().all()
    for f in synth.features:
        assert f[0] == pytest.approx(f[1]) and 0 <= f[0] <= 2
    assert (out.label == 1).sum() == (out.label == 0).sum() == 5


def test_smote_one_positive_leaves_input(spark):
    df = vectors(spark, [(1, 1)], [(0, i) for i in range(4)])
    out = smp.smote(df).toPandas()
    assert len(out) == 5 and not out.synthetic.any()


@pytest.mark.parametrize("block_rows", [smp.NEIGHBOUR_BLOCK, 70])
def test_exact_neighbours_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(5)
    pts = rng.normal(size=(300, 6))
    pts[10] = pts[11]  # a duplicate point
    df = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)],
                               "pos long, features array<double>")
    got = {r.pos: list(r.nbrs) for r in smp.exact_neighbours(df, 4, block_rows=block_rows).collect()}
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    np.fill_diagonal(d, np.inf)
    for i in range(len(pts)):
        want = np.sort(d[i])[:4]
        assert np.allclose(np.sort(d[i, got[i]]), want)


def between(row, x, y):
    """Whether ``row`` lies on the segment from x to y."""
    way = y - x
    u = (row - x) @ way / max(way @ way, 1e-300)
    return -1e-9 <= u <= 1 + 1e-9 and np.allclose(row, x + u * way)


def test_synthetic_rows_lie_between_a_row_and_its_neighbour(spark):
    rng = np.random.default_rng(1)
    pos = np.vstack([rng.normal(size=(12, 3)), np.zeros((4, 3))])  # with four equal rows
    neg = rng.normal(size=(60, 3)) + 3
    d = ((pos[:, None, :] - pos[None, :, :]) ** 2).sum(-1)
    np.fill_diagonal(d, np.inf)
    near = [np.flatnonzero(row <= np.sort(row)[2]) for row in d]
    out = smp.smote(vectors(spark, pos, neg), k=3).toPandas()
    synth = np.vstack(out[out.synthetic].features.to_numpy())
    assert len(synth) == 44
    for row in synth:
        assert any(between(row, pos[i], pos[j]) for i in range(len(pos)) for j in near[i])
    rough = smp.smote(vectors(spark, pos, neg), k=3, method="approximate").toPandas()
    for row in np.vstack(rough[rough.synthetic].features.to_numpy()):
        assert any(between(row, x, y) for x in pos for y in pos)


def test_smote_does_not_depend_on_row_order(spark):
    rng = np.random.default_rng(2)
    df = vectors(spark, rng.normal(size=(9, 3)), rng.normal(size=(50, 3)))
    one, two = (sorted(tuple(r.features) for r in smp.smote(d).where("synthetic").collect())
                for d in (df, df.orderBy(F.desc("acct")).repartition(5)))
    assert len(one) == 41 and one == two


def test_balanced_bags(spark):
    df = labelled(spark, 7, 500)
    bags = smp.balanced_bags(df, 3).toPandas()
    for b in range(3):
        part = bags[bags.bag == b]
        assert (part.label == 1).sum() == 7 and (part.label == 0).sum() == 7
        assert part.acct.is_unique
    firsts = [frozenset(bags[(bags.bag == b) & (bags.label == 0)].acct) for b in range(3)]
    assert len(set(firsts)) == 3
