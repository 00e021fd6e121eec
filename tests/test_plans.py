"""Physical-plan properties that matter at scale, checked on the smallest landed tables."""

import os

from sightline.plans import landing_jobs
from sightline.plans.models import models_from_landing


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_load_never_reads_document_text(spark, data_dir):
    m = models_from_landing(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(m.stg_observations)
    assert "raw_json" not in plan
    assert "observed_on" in plan


def test_latest_arrival_load_aggregates_partially_before_the_shuffle(spark, data_dir):
    m = models_from_landing(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(m.raw_observations)
    assert "partial_max" in plan


def test_explorer_filters_users_by_broadcast_and_has_no_python_row_udf(spark, data_dir):
    df = landing_jobs.explorer_slice(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_kpis_for_every_user_are_one_grouped_aggregation(spark, data_dir):
    plan = _plan(landing_jobs.kpis_by_user(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_count" in plan or "partial_min" in plan
    assert "CartesianProduct" not in plan
