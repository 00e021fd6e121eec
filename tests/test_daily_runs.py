"""Runs that follow each other in one folder: repeated, stopped anywhere, and limited to what changed.
All names, ids and documents are made up for the tests."""

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F

from sightline.operators.features import build_feature_mart
from sightline.plans import daily_runs, ingest_jobs, raw_store, stored_marts
from sightline.schemas import FEATURE_COLUMNS
from sightline.session import checkpoint_root
from sightline.sources.csv_batches import write_csv_batch
from sightline.sources.snapshots import latest_snapshot
from sightline.sources.tables import latest_table

OBSERVATIONS = (
    "observation_id bigint, created_at string, taxon_id string, taxon_name string, observed_on string, latitude double, "
    "longitude double, user_id bigint, username string, raw_json string, batch_id string, line_no int"
)
TAXA = "taxon_id bigint, name string, rank string, iconic_taxon_id bigint, iconic_taxon_name string, batch_id string, line_no int"
OBSERVERS = "user_id bigint, login string, icon_url string, batch_id string, line_no int"
FIRST = "20230101_000000_0001"


def start(spark, store):
    rows = [(i, "2023-01-01T00:00:00Z", "3", "bird", f"2022-12-{i % 28 + 1:02d}", 1.0, 2.0, i % 8, f"u{i % 8}", "{}", FIRST, i) for i in range(80)]
    return daily_runs.start_store(
        spark, store, spark.createDataFrame(rows, OBSERVATIONS), spark.createDataFrame([(3, "bird", "species", 1, "Aves", FIRST, 1)], TAXA),
        spark.createDataFrame([(i, f"u{i}", None, FIRST, i) for i in range(8)], OBSERVERS),
        spark.createDataFrame([("u1", "2023-01-01T00:00:00Z"), ("u2", "2023-01-02T09:00:00Z")], "username string, last_created_at string"),
    )


def document(number, user, created, taxon=3):
    return json.dumps({"id": number, "created_at": created, "observed_on": created[:10], "taxon": {"id": taxon, "name": "x", "rank": "species", "iconic_taxon_name": "Aves" if taxon == 3 else "Insecta"}, "user": {"id": user, "login": f"u{user}"}})


def pages(spark):
    rows = [
        ("a", "u1", 1, dt.datetime(2023, 1, 2, 12), [document(1, 1, "2023-01-01T00:00:00Z"), document(200, 1, "2023-01-02T01:00:00+01:00", 4), document(200, 1, "2023-01-02T01:00:00+01:00", 4), "{broken"]),
        ("b", "u2", 1, dt.datetime(2023, 1, 2, 12), []),
        ("c", "u1", 1, dt.datetime(2023, 1, 3, 12), [document(200, 1, "2023-01-02T01:00:00+01:00", 4), document(9, 1, "2023-01-03T00:00:00Z")]),
        ("d", "new", 1, dt.datetime(2023, 1, 3, 12), [document(300, 1, "2023-01-01T00:00:00Z")]),
    ]
    return spark.createDataFrame(rows, "source_file string, username string, page int, fetched_at timestamp, results array<string>")


WANT = [
    ("2023-01-02", "u1", 2, 1, dt.datetime(2023, 1, 2)),
    ("2023-01-02", "u2", 0, 0, dt.datetime(2023, 1, 2, 9)),
    ("2023-01-03", "new", 1, 1, dt.datetime(2023, 1, 1)),
    ("2023-01-03", "u1", 1, 0, dt.datetime(2023, 1, 3)),
]


def reported(spark, state):
    return sorted(tuple(r) for r in state.read(spark, "run_reports").collect())


def assert_marts_follow(spark, state):
    taxa = raw_store.stored_table(spark, state, "taxa").withColumnRenamed("name", "taxon_name")
    staged = raw_store.stored_table(spark, state, "observations").withColumn("observed_at", F.col("observed_on").cast("timestamp_ntz"))
    want = build_feature_mart(staged, taxa, exact_window=True).select(*FEATURE_COLUMNS)
    got = state.read(spark, "fct_observation_features").select(*FEATURE_COLUMNS)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_each_run_continues_from_the_last_and_is_never_repeated(spark, scratch):
    first = start(spark, scratch)
    done = daily_runs.run_days(spark, first, pages(spark))
    assert reported(spark, done) == WANT
    assert_marts_follow(spark, done)
    assert [r.raw_text for r in done.read(spark, "quarantine").collect()] == ["{broken"]
    again = daily_runs.run_days(spark, start(spark, scratch), pages(spark))
    assert again == done == latest_snapshot(spark, scratch)
    # Only observer 1 had new rows: the files of other buckets are those of the first day.
    own = stored_marts.read_mart(spark, done, "fct_observations", [1]).inputFiles()
    kept = set(first.tables["fct_observations"]) & set(done.tables["fct_observations"])
    assert len(kept) == len(first.tables["fct_observations"]) - 1 and not any(f in path for f in kept for path in own)
    # A slice for one observer opens this observer's bucket only.
    rows = stored_marts.stored_slice(spark, done, ["u1"], "2022-12-01", "2023-01-31")
    assert rows.where("user_id <> 1").count() == 0 and rows.count() == 12
    changes = {(r.table_name, r.row_id): r.change for r in stored_marts.mart_changes(spark, first, done).collect()}
    assert changes[("fct_observations", 200)] == "added" and changes[("fct_observations", 9)] == "changed"
    assert changes[("dim_taxa", 3)] == "changed" and changes[("dim_taxa", 4)] == "added" and ("fct_observations", 17) not in changes


def test_a_stopped_run_is_completed_by_the_next(spark, scratch, monkeypatch):
    state = start(spark, scratch)
    for step in ("land_documents", "load_new_batches", "publish"):
        whole = getattr(daily_runs, step)

        def stopped(*args, step=step, whole=whole, **options):
            if step != "publish":
                whole(*args, **options)
            raise KeyboardInterrupt

        with monkeypatch.context() as patch:
            patch.setattr(daily_runs, step, stopped)
            with pytest.raises(KeyboardInterrupt):
                daily_runs.run_days(spark, state, pages(spark))
        assert latest_snapshot(spark, scratch) == state
    done = daily_runs.run_days(spark, start(spark, scratch), pages(spark))
    assert reported(spark, done) == WANT
    assert_marts_follow(spark, done)


def test_the_start_of_a_folder_compares_no_batches(spark, scratch):
    compared = lambda: set(glob.glob(f"{checkpoint_root(spark)}/landed-*"))
    before = compared()
    start(spark, scratch)
    assert compared() == before


def test_a_run_lands_compressed_batches(spark, scratch):
    daily_runs.run_days(spark, start(spark, scratch), pages(spark))
    files = glob.glob(f"{scratch}/landing/*/batch_id=*/part-*")
    assert files and all(f.endswith(".csv.gz") for f in files)


def test_stored_tables_are_small_and_compared_by_short_digests(spark, scratch):
    before = set(glob.glob(f"{checkpoint_root(spark)}/landed-users-*"))
    landed = spark.createDataFrame([(1, "u1", None, "b1", 1), (1, "u2", None, "b2", 1), (1, "u2", "", "b3", 1)], OBSERVERS)
    state, report = raw_store.add_rows(spark, latest_snapshot(spark, scratch), "users", landed)
    assert sorted(tuple(r)[1:] for r in report.collect()) == [("b1", 1, 0, 0), ("b2", 0, 1, 0), ("b3", 0, 0, 1)]
    (compared,) = set(glob.glob(f"{checkpoint_root(spark)}/landed-users-*")) - before
    assert {len(r.digest) for r in spark.read.parquet(compared).collect()} == {16}
    assert glob.glob(f"{state.tables['raw_users'][0]}/*.zstd.parquet")


def test_loads_open_new_batches_only(spark, scratch, monkeypatch):
    ddl = "taxon_id string, name string, rank string, iconic_taxon_id string, iconic_taxon_name string"
    opened = []
    read = raw_store.read_csv_batches
    monkeypatch.setattr(raw_store, "read_csv_batches", lambda *a: opened.append(a[-1]) or read(*a))
    monkeypatch.setattr(raw_store, "MOST_LAYERS", 2)
    land = lambda batch, *rows: write_csv_batch(spark.createDataFrame(rows, ddl).coalesce(1), f"{scratch}/landing", "taxa", batch)
    land("b1", ("3", "bird", "species", None, "Aves"), ("4", "moth", "species", "1", ""))
    land("b2", ("3", "bird", "species", None, "Aves"), ("3", "Bird", "species", None, "Aves"), ("4", "moth", "species", "1", None))
    raw_store.sync_raw_tables(spark, f"{scratch}/landing", f"{scratch}/store")
    land("b3", ("4", "moth", "genus", "1", None), ("5", "fern", "species", None, None))
    raw_store.sync_raw_tables(spark, f"{scratch}/landing", f"{scratch}/store")
    land("b4", ("5", "fern", "species", None, None))
    last = raw_store.sync_raw_tables(spark, f"{scratch}/landing", f"{scratch}/store")
    assert raw_store.sync_raw_tables(spark, f"{scratch}/landing", f"{scratch}/store") == last
    assert opened == [["b1", "b2"], ["b3"], ["b4"]]
    report = sorted(tuple(r)[1:] for r in raw_store.load_report(spark, last).collect())
    assert report == [("b1", 2, 0, 0), ("b2", 0, 1, 1), ("b3", 1, 1, 0), ("b4", 0, 0, 1)]
    got = {r.taxon_id: (r.name, r["rank"], r.batch_id) for r in raw_store.stored_table(spark, last, "taxa").collect()}
    assert got == {3: ("Bird", "species", "b2"), 4: ("moth", "genus", "b3"), 5: ("fern", "species", "b4")}


def test_mart_changes_equal_two_full_builds(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    ingest_jobs.rebuild_marts(spark, root, f"{scratch}/before")
    ingest_jobs.daily_refresh(spark, root, f"{scratch}/after")
    want = set()
    for name, key in stored_marts.MART_KEYS.items():
        old, new = ({r[key]: r for r in latest_table(spark, f"{scratch}/{side}/marts/{name}").collect()} for side in ("before", "after"))
        want |= {(name, k, "changed" if k in old else "added") for k, r in new.items() if old.get(k) != r}
    assert {tuple(r) for r in ingest_jobs.mart_changes(spark, root).collect()} == want
