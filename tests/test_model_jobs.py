"""The model and pipeline jobs as a whole: who is scored, how labels follow from
probabilities, and the order of the result."""

from __future__ import annotations

import pytest

from muleguard.plans import jobs

from conftest import data_dir

FOLDER = "sf0.001"


@pytest.mark.parametrize("job, is_alert", [
    (jobs.decision_tree_job, lambda p: p > 0.5),
    (jobs.random_forest_job, lambda p: p > 0.5),
    (jobs.weighted_forest_job, lambda p: p >= 0.2),
    (jobs.subsample_weighted_forest_job, lambda p: p >= 0.5),
])
def test_every_listed_account_is_scored_and_labelled(spark, job, is_alert):
    base = data_dir(FOLDER)
    got = job(spark, base).toPandas()
    want = jobs.scoring_accounts_job(spark, base).toPandas()
    assert sorted(got.acct) == sorted(want.acct)
    assert got.probability.between(0, 1).all()
    assert (got.label == is_alert(got.probability)).all()


@pytest.mark.parametrize("job", [jobs.basic_alert_prediction_job, jobs.enhanced_alert_prediction_job])
def test_pipelines_label_the_whole_list_in_its_order(spark, job):
    base = data_dir(FOLDER)
    got = job(spark, base).toPandas()
    listed = jobs.load_predict_list_job(spark, base).orderBy("row_id").toPandas()
    assert got.acct.fillna("").tolist() == listed.acct.fillna("").tolist()
    assert set(got.label) <= {0, 1}
    assert (got.groupby("acct").label.nunique() == 1).all()


def test_importances_are_ranked(spark):
    got = jobs.feature_importance_job(spark, data_dir(FOLDER)).toPandas().sort_values("rank")
    assert got["rank"].tolist() == list(range(1, 16))
    assert got.feature.is_unique
    assert got.importance.is_monotonic_decreasing and got.importance.between(0, 1).all()
