"""Properties that must hold on any input: flag and count bounds, shares, partition independence."""

import json
import os

from pyspark.sql import functions as F

from fixtures import FETCHED, FX1_DOCS
from sightline.operators import explore
from sightline.plans import ingest as ingest_plan
from sightline.plans import landing_jobs
from sightline.plans.models import build_models, landed_tables


def test_flag_and_rolling_bounds(spark, data_dir):
    mart = landing_jobs.build_feature_mart(spark, os.path.join(data_dir, "odd"))
    flags = ["is_insecta", "is_aves", "is_plants", "is_fungi", "is_mammals", "is_reptiles", "is_amphibians"]
    total = sum(F.col(f) for f in flags)
    bad = mart.where((total > 1) | (F.col("rolling_insecta_30") + F.col("rolling_aves_30") > 31)
                     | (F.col("rolling_insecta_30") < 0) | (F.col("rolling_aves_30") < 0))
    assert bad.count() == 0
    assert mart.count() == mart.select("observation_id").distinct().count()


def test_shares_sum_to_100_per_user(spark, data_dir):
    shares = landing_jobs.taxon_share_by_user(spark, os.path.join(data_dir, "sf0.01"))
    sums = shares.groupBy("user_id").agg(F.sum("percentage").alias("s")).collect()
    assert sums and all(abs(r.s - 100.0) < 1e-9 for r in sums)


def test_repartitioned_input_changes_no_result(spark, data_dir):
    obs, taxa, users = landed_tables(spark, os.path.join(data_dir, "odd"))
    a = build_models(obs, taxa, users).features()
    b = build_models(obs.repartition(13), taxa.repartition(5), users.repartition(3)).features()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_two_small_ingests_equal_one_large(spark, scratch):
    texts = [json.dumps(d) for d in sorted(FX1_DOCS, key=lambda d: d["id"])]
    ddl = "source_file string, username string, page int, fetched_at timestamp, results array<string>"
    first = spark.createDataFrame([("p/ada/1/page_001.json", "ada", 1, FETCHED, texts[:2])], ddl)
    second = spark.createDataFrame([("p/ada/2/page_001.json", "ada", 1, FETCHED.replace(hour=7), texts[2:])], ddl)
    ingest_plan.ingest_incremental(spark, first, f"{scratch}/two", "20230504_060000_0001")
    ingest_plan.ingest_incremental(spark, second, f"{scratch}/two", "20230504_070000_0002")
    ingest_plan.ingest_incremental(spark, first.unionByName(second), f"{scratch}/one", "20230504_070000_0001")
    two = ingest_plan.load_observations(spark, f"{scratch}/two").drop("batch_id")
    one = ingest_plan.load_observations(spark, f"{scratch}/one").drop("batch_id")
    assert sorted(two.collect()) == sorted(one.collect())


def test_empty_slice_figures(spark, data_dir):
    sl = landing_jobs.explorer_slice(spark, os.path.join(data_dir, "sf0.001"), usernames=["nobody at all"])
    k = explore.explorer_kpis(sl).collect()[0]
    assert (k.total_observations, k.taxon_observations, k.min_date, k.completeness_pct) == (0, 0, None, None)
    assert explore.taxon_share(sl).count() == 0 and explore.seasonal_average(sl).count() == 0
