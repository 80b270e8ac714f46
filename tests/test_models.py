"""Model wrappers: probabilities in range, importances, class-count guards,
and the planted signal at the larger scale."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from muleguard.operators import models as mdl
from muleguard.plans import jobs
from muleguard.plans.pipelines import tuned_classifier

from conftest import data_dir


def toy(spark, n=300, seed=0, positives=True):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4))
    y = (x[:, 0] + 0.3 * rng.normal(size=n) > 1.0).astype(int) if positives else np.zeros(n, int)
    rows = [(f"a{i:04d}", *map(float, x[i]), int(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "acct string, f0 double, f1 double, f2 double, f3 double, label int")


COLS = ["f0", "f1", "f2", "f3"]


@pytest.mark.parametrize("spec", [
    mdl.ForestSpec(trees=20, subset="2"),
    mdl.ForestSpec(trees=1, single_tree=True),
    mdl.ForestSpec(trees=20, max_depth=5, min_leaf=10, subset="2", weighted=True),
    mdl.ForestSpec(trees=20, subset="2", bags=4),
])
def test_probabilities_in_range_and_informative(spark, spec):
    df = toy(spark)
    out = mdl.fit_and_score(df, df, spec, COLS).toPandas().merge(df.toPandas(), on="acct")
    assert out.probability.between(0, 1).all()
    assert out[out.label_y == 1].probability.mean() > out[out.label_y == 0].probability.mean()


def test_importances_sum_to_one(spark):
    model = mdl.fit(mdl.with_vector(toy(spark), COLS), mdl.ForestSpec(trees=10, subset="2"))
    imp = model.importances()
    assert len(imp) == 4 and abs(sum(imp) - 1) < 1e-9 and min(imp) >= 0
    assert int(np.argmax(imp)) == 0


def test_one_class_is_not_fitted(spark):
    df = toy(spark, positives=False)
    model = mdl.fit(mdl.with_vector(df, COLS), mdl.ForestSpec(trees=5))
    assert model.constant == 0.0 and not model.parts
    assert {r.probability for r in model.score(df).collect()} == {0.0}


def test_tuned_classifier_without_positives(spark):
    df = toy(spark, positives=False)
    r = tuned_classifier(df, df, COLS, mdl.ForestSpec(trees=5, bags=2))
    rows = r.scored.collect()
    assert r.threshold is None and all(x.probability == 0 and x.label == 0 for x in rows)
    assert all(x.threshold is None for x in rows)


def test_tuned_classifier_with_one_positive_skips_tuning(spark):
    df = toy(spark, positives=False).withColumn(
        "label", F.when(F.col("acct") == "a0007", 1).otherwise(0))
    r = tuned_classifier(df, df, COLS, mdl.ForestSpec(trees=5, bags=2))
    assert r.threshold == 0.5 and r.validation_rows == 0


def test_balanced_forest_recovers_planted_signal(spark):
    base = data_dir("sf0.1")
    scored = jobs.balanced_forest_job(spark, base).toPandas()
    alerts = set(jobs.load_alerts_job(spark, base).toPandas().acct)
    hit = scored[scored.acct.isin(alerts)].probability.mean()
    rest = scored[~scored.acct.isin(alerts)].probability.mean()
    assert hit > rest
