"""Report jobs on small made-up rows with known answers."""

import math
import os
import random
from datetime import date, timedelta

import pytest
from fixtures import ts

from sightline.operators import activity, differences, history, places, quality, targets, trailing
from sightline.operators.quality_history import quality_history
from sightline.plans import ingest_jobs, landing_jobs, report_jobs


def test_a_return_to_an_earlier_name_is_a_new_version(spark):
    rows = [(5, name, "species", None, f"b{n}", 1) for n, name in enumerate(["old", "old", "new", "old"], 1)]
    rows.append(rows[2])  # a file loaded twice
    taxa = spark.createDataFrame(rows, "taxon_id long, name string, rank string, iconic_taxon_name string, batch_id string, line_no int")
    got = [(r.version, r.taxon_name, r.valid_from, r.valid_to) for r in history.taxa_history(taxa).orderBy("version").collect()]
    assert got == [(1, "old", "b1", "b3"), (2, "new", "b3", "b4"), (3, "old", "b4", None)]


def test_only_another_taxon_is_an_identification_change(spark):
    rows = [("b1", 1, 1, "47"), ("b2", 1, 1, "47.0"), ("b3", 1, 1, None), ("b3", 1, 2, "3.0"), ("b4", 1, 1, None), ("b1", 2, 9, None)]
    observations = spark.createDataFrame(rows, "batch_id string, observation_id long, line_no int, taxon_id string")
    taxa = spark.createDataFrame([(3, "Aves"), (47, "Insecta")], "taxon_id long, iconic_taxon_name string")
    got = sorted(tuple(r) for r in history.identification_changes(observations, taxa).collect())
    assert got == [("b3", 1, 47, 3, "Insecta", "Aves"), ("b4", 1, 3, None, "Aves", None)]


def test_diversity_by_year(spark):
    day = ts("2023-05-01T00:00:00")
    rows = [(1, 3, day, "Aves"), (1, 47, day, "Insecta"), (1, 0, day, None), (2, 3, day, "Aves"), (2, 3, day, "Aves"), (3, None, day, None), (3, 3, None, "Aves")]
    enriched = spark.createDataFrame(rows, "user_id long, taxon_id long, observed_at timestamp_ntz, iconic_taxon_name string")
    got = {r.user_id: (r.year, r.distinct_taxa, r.diversity) for r in activity.yearly_group_diversity(enriched).collect()}
    assert got[1][:2] == (2023, 2) and got[1][2] == pytest.approx(math.log(2))
    assert got[2] == (2023, 1, 0.0) and got[3] == (2023, 0, None)


def test_tiles_at_the_edges_of_the_map(spark):
    rows = [(0.0, 180.0, "Aves"), (0.1, -180.0, "Aves"), (86.0, 0.0, "Aves"), (None, 5.0, None), (1.0, 181.0, None)]
    located = spark.createDataFrame(rows, "latitude double, longitude double, iconic_taxon_name string")
    got = sorted(tuple(r) for r in places.map_tiles(located, max_zoom=1).collect())
    assert got == [(0, 0, 0, "Aves", 2), (1, 0, 0, "Aves", 1), (1, 1, 1, "Aves", 1)]


def test_differences_after_another_fetch(spark):
    at = lambda hour, zone="+00:00": f"2024-01-01T{hour:02}:00:00{zone}"
    loaded = spark.createDataFrame(
        [
            (1, 7, at(1), 5, "2024-01-01", 1.0, 2.0),
            (2, 7, at(2), 5, None, None, None),  # deleted
            (3, 7, at(9, "+06:00"), 5, "2024-01-01", 1.0, 2.0),  # edited twice
            (4, 7, at(4), None, None, None, None),  # newer than all that the first fetch returned
            (5, 7, at(5), None, None, None, None),
            (6, 8, at(2), 5, None, None, None),  # of another observer
            (8, None, at(2), 5, None, None, None),
        ],
        "observation_id long, user_id long, created_at string, taxon_id long, observed_on string, latitude double, longitude double",
    )
    rows = [
        (1, 7, 5, "2024-01-01", 1.0, 2.0, 1, "a/f1/1.json", 0),
        (3, 7, 5, "2024-01-01", 1.0, 2.0, 1, "a/f1/2.json", 1),
        (3, 7, 6, "2024-01-01", 1.0, None, 2, "a/f2/1.json", 0),
        (5, 7, None, None, None, None, 3, "a/f3/1.json", 0),
        (9, 9, None, None, None, None, 3, "a/f3/1.json", 1),
        (None, 9, None, None, None, None, 3, "a/f3/1.json", 2),
    ]
    fetched = spark.createDataFrame(
        rows, "observation_id long, user_id long, taxon_id long, observed_on string, latitude double, longitude double, fetched_at int, source_file string, pos int"
    )
    got = {tuple(r) for r in differences.refetch_differences(fetched, loaded).collect()}
    assert got == {(2, 7, "missing", None), (3, 7, "edited", "taxon_id,longitude"), (9, 9, "added", None)}


def test_activity_of_any_range_of_days(spark):
    rng = random.Random(3)
    rows = [(rng.randint(1, 40) if n % 9 else None, rng.randint(0, 300), (date(2023, 1, 1) + timedelta(rng.choice([0, 3, 4, 40, 41, 399]) + n % 3)).isoformat()) for n in range(3000)]
    summaries = trailing.daily_summaries(spark.createDataFrame([*rows, (1, 1, None), (1, 1, "")], "user_id long, taxon_id long, observed_on string"))
    got = {(r.day, r.window_days): r[2:] for r in trailing.trailing_activity(summaries).collect()}
    assert len(got) == 402 * 4

    def exact(first, last):
        inside = [r for r in rows if first.isoformat() <= r[2] <= last.isoformat()]
        return len(inside), len({u for u, _, _ in inside} - {None}), len({t for _, t, _ in inside} - {0})

    for (day, window), found in got.items():
        n, observers, taxa = exact(day - timedelta(window - 1), day)
        assert found[0] == n and found[1] == pytest.approx(observers, rel=0.1) and found[2] == pytest.approx(taxa, rel=0.1)
    (some,) = trailing.activity_between(summaries, "2023-01-02", "2023-02-11").collect()
    assert tuple(some) == pytest.approx(exact(date(2023, 1, 2), date(2023, 2, 11)), rel=0.1)


def test_published_figures_come_from_the_stored_marts(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    first = report_jobs.publish_explorer_pages(spark, root, scratch).collect()
    figures = {(r.user_id, r.section, r.item): r.day or r.value for r in first}
    assert len(figures) == len(first)
    for kpis in landing_jobs.kpis_by_user(spark, root).collect():
        assert figures[kpis.user_id, "range", "min_date"] == kpis.min_date
        assert figures[kpis.user_id, "headline", "total_observations"] == kpis.total_observations
        assert figures.get((kpis.user_id, "taxon_count", "Aves"), 0) == kpis.taxon_observations
    # The folder has marts now, so the tables aren't needed.
    again = report_jobs.publish_explorer_pages(spark, "no such folder", scratch).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, first))


def test_history_of_checks_equals_the_report_after_each_batch(spark, scratch):
    observations = [
        (1, "t1", "5", "2024-01-01", 7, "b1", 1),
        (2, "t1", None, "2024-01-01", 8, "b1", 2),
        (2, "t1", "6.0", "", 8, "b1", 3),  # a later line of the same batch
        (1, "t1", None, "2024-01-01", 7, "b3", 1),
        (1, "t1", None, "2024-01-01", 7, "b3", 1),  # a file loaded twice
        (1, "t1", "9", "2024-01-01", None, "b4", 1),
        (3, "t1", "9", None, 8, "b4", 2),
    ]
    taxa = [(5, "five", "species", None, None, "b2", 1), (6, None, "hybrid", None, None, "b2", 2), (6, "six", "genus", None, None, "b5", 1)]
    observers = [(7, "ada", None, "b1", 1), (8, "bo", None, "b3", 1)]
    tables = {
        "observations": (observations, "observation_id long, created_at string, taxon_id string, observed_on string, user_id long, batch_id string, line_no int"),
        "taxa": (taxa, "taxon_id long, name string, rank string, iconic_taxon_id long, iconic_taxon_name string, batch_id string, line_no int"),
        "observers": (observers, "user_id long, login string, icon_url string, batch_id string, line_no int"),
    }
    frames = {name: spark.createDataFrame(*rows) for name, rows in tables.items()}
    for column in ("taxon_name string", "latitude double", "longitude double", "username string", "raw_json string"):
        name, kind = column.split()
        frames["observations"] = frames["observations"].selectExpr("*", f"cast(null as {kind}) as {name}")
    found = quality_history(frames["observations"], frames["taxa"], frames["observers"], quality.DECLARED_CHECKS).collect()
    got = {tuple(r[:4]): tuple(r[4:]) for r in found}
    assert len(got) == len(found) == 5 * 31
    for batch in ("b3", "b5"):
        root = f"{scratch}/{batch}"
        for name, frame in frames.items():
            frame.where(f"batch_id <= '{batch}'").write.parquet(f"{root}/{name}.parquet")
        report = {tuple(r[:3]): r.failures for r in ingest_jobs.quality_report(spark, root).collect()}
        assert {k[1:]: failures for k, (failures, _) in got.items() if k[0] == batch} == report
    for (batch, *check), (failures, change) in got.items():
        before = got.get((f"b{int(batch[1]) - 1}", *check), (0,))[0]
        assert change == failures - before
    without_taxon = [got[f"b{n}", "stg_observations", "relationships", "taxon_id"] for n in range(1, 6)]
    assert without_taxon == [(2, 2), (0, -2), (0, 0), (2, 2), (2, 0)]
    assert any(change < 0 for _, change in got.values())
    nothing = [frame.limit(0) for frame in frames.values()]
    assert quality_history(*nothing, quality.DECLARED_CHECKS).count() == 0


def test_target_taxa_equal_plain_counting(spark):
    rng = random.Random(5)
    # Places 100 and 200 are countries that hold the small ones; 300 and 301 overlap freely.
    inside = lambda: rng.choice([[100, rng.randint(1, 4)], [200, rng.randint(5, 9)], [300, rng.randint(5, 9)], [300, 301], [301], [], None])
    rows = [(rng.choice([1, 1, 1, 2, 3, 4, 5, 6, None]), rng.choice([0, None, *range(1, 30)]), inside()) for _ in range(150)]
    rows.append((99, 1, [999]))  # nobody else has been there
    observations = spark.createDataFrame(rows, "user_id long, taxon_id long, places array<long>")
    taxa = spark.createDataFrame([(n, f"taxon {n}") for n in range(2, 30)], "taxon_id long, name string")
    got = sorted(tuple(r) for r in targets.target_taxa(observations, taxa, limit=4).collect())

    valid = [(u, t, set(p or ())) for u, t, p in rows if u and t]
    want = []
    for user in {u for u, _, _ in valid}:
        visited = set().union(*(p for u, _, p in valid if u == user))
        own = {t for u, t, _ in valid if u == user}
        numbers = {}
        for _, taxon, where in valid:
            if where & visited and taxon not in own:
                numbers[taxon] = numbers.get(taxon, 0) + 1
        best = sorted(numbers.items(), key=lambda item: (-item[1], item[0]))[:4]
        want += [(user, k, taxon, f"taxon {taxon}" if taxon > 1 else None, n) for k, (taxon, n) in enumerate(best, 1)]
    assert got == sorted(want, key=lambda r: r[:2]) and len(want) > 12
    assert targets.target_taxa(observations.limit(0), taxa).count() == 0


def test_most_observed_taxa_are_counted_in_groups(spark, monkeypatch):
    monkeypatch.setattr(targets, "PLACES_PER_TASK", 50)  # some ten groups of areas and of taxa
    rng = random.Random(6)
    areas = [(a, rng.sample(range(60), 12), 3) for a in range(40)]
    records = [(rng.randint(1, 25), rng.sample(range(50), 3), rng.randint(1, 9)) for _ in range(160)]
    found = targets.most_observed(
        spark.createDataFrame(areas, "area long, visited array<long>, longest int"),
        spark.createDataFrame(records, "taxon_id long, places array<long>, n long"),
    ).collect()
    for area, visited, longest in areas:
        numbers = {}
        for taxon, where, n in records:
            if set(where) & set(visited):
                numbers[taxon] = numbers.get(taxon, 0) + n
        best = sorted((-n, taxon) for taxon, n in numbers.items())[:longest]
        assert sorted((-r.n_observations, r.taxon_id) for r in found if r.area == area)[:longest] == best
    assert len({r.area for r in found}) == 40
