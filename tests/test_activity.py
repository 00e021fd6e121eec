"""Known answers for the observers' summaries and the audits of landed rows."""

from __future__ import annotations

import datetime as dt

from fixtures import ts

from sightline.operators.activity import monthly_observer_activity, observer_life_list, observer_streaks
from sightline.operators.audit import duplicate_landed_rows, users_touched_by_late_rows


def test_the_first_of_equally_long_streaks_is_reported(spark):
    days = ["2023-02-28", "2023-03-01", "2023-03-01", "2023-03-05", "2023-03-06", "2023-03-09"]
    rows = [(1, ts(f"{d}T00:00:00")) for d in days] + [(2, None), (None, ts("2023-01-01T00:00:00"))]
    found = observer_streaks(spark.createDataFrame(rows, "user_id long, observed_at timestamp_ntz")).collect()
    assert [tuple(r) for r in found] == [(1, 2, dt.date(2023, 2, 28), 5)]


def test_life_list_keeps_undated_and_unknown_taxa(spark):
    rows = [(1, 3, ts("2023-05-02T00:00:00")), (1, 3, ts("2022-01-01T00:00:00")), (1, 3, None), (1, 8, None), (1, None, None)]
    seen = spark.createDataFrame(rows, "user_id long, taxon_id long, observed_at timestamp_ntz")
    taxa = spark.createDataFrame([(3, "Aves", "Aves")], "taxon_id long, taxon_name string, iconic_taxon_name string")
    found = {tuple(r) for r in observer_life_list(seen, taxa).collect()}
    assert found == {(1, 3, "Aves", "Aves", dt.date(2022, 1, 1), dt.date(2023, 5, 2), 3), (1, 8, None, None, None, None, 1)}


def test_monthly_activity(spark):
    rows = [(1, "2023-05-01", 3, "research"), (1, "2023-05-31", 3, "casual"), (1, "2023-05-09", None, None), (1, "2023-06-01", 4, "research"), (1, "", 4, "research")]
    seen = spark.createDataFrame(rows, "user_id long, observed_on string, taxon_id long, quality_grade string")
    found = {r["month"]: (r["n_observations"], r["n_taxa"], round(r["research_grade_pct"], 2)) for r in monthly_observer_activity(seen).collect()}
    assert found == {"2023-05": (3, 1, 33.33), "2023-06": (1, 1, 100.0)}


def test_only_rows_repeated_within_a_batch_are_duplicates(spark):
    rows = [("b1", 1, None), ("b1", 1, None), ("b1", 1, None), ("b1", 2, "x"), ("b2", 2, "x"), ("b2", 2, "y")]
    found = duplicate_landed_rows({"users": spark.createDataFrame(rows, "batch_id string, id long, name string")}).collect()
    assert [tuple(r) for r in found] == [("users", "b1", 2)]


def test_late_rows_precede_what_earlier_batches_brought(spark):
    rows = [("b1", 1, "2023-05-10"), ("b1", 1, "2023-01-01"), ("b2", 1, "2023-05-10"), ("b2", 1, "2023-05-09"), ("b2", 1, "2023-04-01"), ("b3", 1, "2023-06-01"), ("b3", 2, "2020-01-01"), ("b3", 1, None)]
    found = users_touched_by_late_rows(spark.createDataFrame(rows, "batch_id string, user_id long, observed_on string")).collect()
    assert [tuple(r) for r in found] == [("b2", 1, 2, dt.date(2023, 4, 1))]
