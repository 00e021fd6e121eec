import random

from pyspark.sql import functions as F

from fixtures import FX_TAXA, STG_OBS_DDL, TAXA_DDL, fx3_observations
from sightline.operators.features import build_feature_mart, rolling_counts_30d, taxon_flags
from sightline.operators.rolling import rolling_row_sums, rolling_row_sums_window


def _mart(spark, **kw):
    obs = spark.createDataFrame(fx3_observations(), STG_OBS_DDL)
    taxa = spark.createDataFrame(FX_TAXA, TAXA_DDL)
    return build_feature_mart(obs, taxa, **kw)


def test_rolling_31_rows_fixture(spark):
    rows = {r.observation_id: r for r in _mart(spark).collect()}
    for n in range(1, 34):
        assert rows[n].rolling_aves_30 == min(n, 31)
        assert rows[n].rolling_insecta_30 == 0
    # Tie on the date is broken by id; the null date sorts last and counts the dated rows.
    assert (rows[201].rolling_insecta_30, rows[201].rolling_aves_30) == (1, 0)
    assert (rows[202].rolling_insecta_30, rows[202].rolling_aves_30) == (1, 1)
    assert (rows[203].rolling_insecta_30, rows[203].rolling_aves_30) == (1, 1)
    assert (rows[200].rolling_insecta_30, rows[200].rolling_aves_30) == (1, 2)
    assert rows[203].iconic_taxon_name is None
    assert rows[203].is_aves == 0 and rows[203].is_insecta == 0


def test_rolling_30_days_fixture(spark):
    obs = spark.createDataFrame(fx3_observations(), STG_OBS_DDL)
    taxa = spark.createDataFrame(FX_TAXA, TAXA_DDL)
    from sightline.operators.features import enrich_with_taxon

    flagged = taxon_flags(enrich_with_taxon(obs, taxa))
    rows = {r.observation_id: r for r in rolling_counts_30d(flagged).collect()}
    for n in range(1, 34):
        assert rows[n].rolling_obs_aves_30d == min(n, 5)
    assert (rows[201].rolling_obs_insecta_30d, rows[201].rolling_obs_aves_30d) == (1, 1)
    assert (rows[202].rolling_obs_insecta_30d, rows[202].rolling_obs_aves_30d) == (1, 1)
    assert (rows[203].rolling_obs_insecta_30d, rows[203].rolling_obs_aves_30d) == (1, 1)
    assert rows[200].rolling_obs_insecta_30d is None and rows[200].rolling_obs_aves_30d is None


def test_flags_are_exclusive_and_exact(spark):
    df = spark.createDataFrame(
        [("Aves",), ("aves",), (" Aves",), (None,), ("Mollusca",), ("Amphibia",)], "iconic_taxon_name string"
    )
    out = taxon_flags(df).collect()
    sums = [sum(r[1:]) for r in out]
    assert sums == [1, 0, 0, 0, 0, 1]
    assert all(v is not None for r in out for v in r[1:])


def test_partitioned_rolling_matches_window_under_skew(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        # One observer holds about half of the rows; some rows have no observer or no date.
        user = 1 if rng.random() < 0.5 else (None if rng.random() < 0.05 else rng.randint(2, 30))
        day = None if rng.random() < 0.05 else rng.randint(0, 400)
        rows.append((i, user, day, rng.randint(0, 1), rng.randint(0, 1)))
    df = spark.createDataFrame(rows, "observation_id long, user_id long, observed_at long, a int, b int")
    order = [F.col("observed_at").asc_nulls_last(), F.col("observation_id").asc()]
    want = rolling_row_sums_window(df, "user_id", order, ["a", "b"], ["ra", "rb"]).collect()
    for n in (1, 5, 64, 400):
        got = rolling_row_sums(df, "user_id", order, ["a", "b"], ["ra", "rb"], num_partitions=n).collect()
        assert sorted(got) == sorted(want), n


def test_partitioned_and_window_marts_agree(spark):
    a = _mart(spark)
    b = _mart(spark, exact_window=True)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rolling_plan_has_no_cartesian_or_python_row_udf(spark):
    plan = _mart(spark)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan


def test_adaptively_merged_range_partitions_stay_exact(spark):
    rng = random.Random(11)
    rows = [(i, 1 if rng.random() < 0.6 else rng.randint(2, 9), rng.randint(0, 90), rng.randint(0, 1), rng.randint(0, 1)) for i in range(4000)]
    df = spark.createDataFrame(rows, "observation_id long, user_id long, observed_at long, a int, b int")
    order = [F.col("observed_at").asc_nulls_last(), F.col("observation_id").asc()]
    want = rolling_row_sums_window(df, "user_id", order, ["a", "b"], ["ra", "rb"]).collect()
    saved = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "64")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
        got = rolling_row_sums(df, "user_id", order, ["a", "b"], ["ra", "rb"]).collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    assert sorted(got) == sorted(want)


def test_rolling_matches_window_on_generated_frames(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    row = st.tuples(
        st.one_of(st.none(), st.integers(1, 4)),
        st.one_of(st.none(), st.integers(0, 20)),
        st.integers(0, 1),
        st.integers(0, 1),
    )

    @settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(st.lists(row, min_size=0, max_size=120), st.integers(1, 12), st.integers(0, 5))
    def check(rows, parts, preceding):
        data = [(i, u, d, a, b) for i, (u, d, a, b) in enumerate(rows)]
        df = spark.createDataFrame(data, "observation_id long, user_id long, observed_at long, a int, b int")
        order = [F.col("observed_at").asc_nulls_last(), F.col("observation_id").asc()]
        want = rolling_row_sums_window(df, "user_id", order, ["a", "b"], ["ra", "rb"], preceding=preceding).collect()
        got = rolling_row_sums(df, "user_id", order, ["a", "b"], ["ra", "rb"], preceding=preceding, num_partitions=parts).collect()
        assert sorted(got) == sorted(want)

    check()
