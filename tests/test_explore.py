import datetime as dt

import pytest

from fixtures import FX_TAXA, STG_OBS_DDL, TAXA_DDL, USERS_DDL, fx3_observations, fx4_observations
from sightline.operators import explore
from sightline.operators.features import build_feature_mart
from sightline.plans.models import Models


@pytest.fixture()
def fx4(spark):
    obs = spark.createDataFrame(fx4_observations(), STG_OBS_DDL)
    taxa = spark.createDataFrame(FX_TAXA, TAXA_DDL)
    users = spark.createDataFrame([(3, "cy"), (4, "other")], USERS_DDL)
    feats = build_feature_mart(obs, taxa)
    sl = explore.explorer_slice(feats, obs, users, "2020-01-01", "2023-12-31", ["cy"])
    return sl, obs, taxa, users


def test_slice_order_and_midnight_bound(fx4):
    sl, *_ = fx4
    assert [r.observation_id for r in sl.collect()] == [304, 303, 302, 301]


def test_kpis(fx4):
    sl, *_ = fx4
    k = explore.explorer_kpis(sl).collect()[0]
    assert (k.min_date, k.max_date) == (dt.date(2020, 2, 29), dt.date(2023, 12, 31))
    assert (k.total_observations, k.taxon_observations) == (4, 2)
    # Four null cells (303's coordinates, 304's taxon and group) of 4 x 17.
    assert round(k.completeness_pct, 2) == 94.12


def test_kpis_refined_and_empty(fx4):
    sl, *_ = fx4
    k = explore.explorer_kpis(sl, date_range=("2023-01-01", "2023-12-31")).collect()[0]
    assert (k.min_date, k.total_observations) == (dt.date(2020, 2, 29), 2)
    empty = explore.explorer_kpis(sl.limit(0)).collect()[0]
    assert (empty.total_observations, empty.taxon_observations) == (0, 0)
    assert empty.min_date is None and empty.completeness_pct is None


def test_kpis_by_user_keeps_dates_when_refined_away(fx4):
    sl, *_ = fx4
    rows = explore.explorer_kpis(sl, date_range=("1999-01-01", "1999-12-31"), by=["user_id"]).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.min_date == dt.date(2020, 2, 29) and r.total_observations == 0 and r.completeness_pct is None


def test_seasonal_average(fx4):
    sl, *_ = fx4
    got = [(r.month_day, r.avg_rolling_aves_30, r.avg_rolling_insecta_30, r.date) for r in explore.seasonal_average(sl).collect()]
    assert got == [
        ("02-29", 1.0, 0.0, dt.date(2000, 2, 29)),
        ("03-01", 1.5, 1.0, dt.date(2000, 3, 1)),
        ("12-31", 2.0, 1.0, dt.date(2000, 12, 31)),
    ]


def test_taxon_share_and_label(fx4):
    sl, *_ = fx4
    shares = explore.taxon_share(sl)
    got = [(r.taxon, round(r.percentage, 2)) for r in shares.collect()]
    assert got == [("Aves", 66.67), ("Insecta", 33.33)]
    sel = explore.selected_taxon_share(shares, "Aves").collect()
    assert sel[0].label == "66.67%"
    assert explore.selected_taxon_share(shares, "Fungi").count() == 0


def test_repeated_dimension_rows_multiply(spark, fx4):
    _, obs, taxa, users = fx4
    feats = build_feature_mart(obs, taxa.unionByName(taxa))
    assert feats.count() == 9
    sl = explore.explorer_slice(feats, obs, users.unionByName(users), "2020-01-01", "2023-12-31", ["cy"])
    assert sl.count() == 14
    k = explore.explorer_kpis(sl).collect()[0]
    assert (k.total_observations, k.taxon_observations) == (4, 8)


def test_list_usernames_binary_order_null_last(spark):
    users = spark.createDataFrame([(1, "b"), (2, "B"), (3, None), (4, "a "), (5, "a")], USERS_DDL)
    assert [r.username for r in explore.list_usernames(users).collect()] == ["B", "a", "a ", "b", None]


def test_slice_of_models_without_landed_rows(spark):
    stg = spark.createDataFrame(fx3_observations(), STG_OBS_DDL)
    taxa = spark.createDataFrame(FX_TAXA, TAXA_DDL)
    users = spark.createDataFrame([(1, "ada"), (2, "bob")], USERS_DDL)
    m = Models(stg, taxa, users, stg, taxa, users, taxa, users, stg)
    whole = m.features().where("user_id = 2")
    assert sorted(map(str, m.features(["bob"]).collect())) == sorted(map(str, whole.collect())) and whole.count() == 4
