import datetime as dt
import json

from pyspark.sql import functions as F

from fixtures import FX1_DOCS, fx1_pages
from sightline.operators import documents, ingest
from sightline.plans import ingest as ingest_plan
from sightline.schemas import RAW_OBSERVATION_CSV
from sightline.sources.checkpoints import stored_marks
from sightline.sources.csv_batches import read_csv_batches, write_csv_batch

MARK_DDL = "username string, last_created_at string"


def _docs(spark, **kw):
    return documents.json_documents(documents.scan_pages(fx1_pages(spark, **kw)))


def test_flatten_fx1(spark):
    rows = {r.observation_id: r for r in documents.flatten_observations(_docs(spark)).collect()}
    assert set(rows) == {101, 102, 103, 104, 105}
    assert (rows[105].latitude, rows[105].longitude) == (41.75, -87.5)
    assert rows[104].latitude is None and rows[103].longitude is None
    assert rows[101].latitude is None and rows[101].longitude == 10.5
    assert rows[102].taxon_id == 0
    assert json.loads(rows[105].raw_json)["note"] == 'said "hi",\nthen left'


def test_extract_last_whole_row(spark):
    taxa = {r.taxon_id: r for r in documents.extract_taxa(_docs(spark)).collect()}
    assert set(taxa) == {3, 47}
    assert taxa[3].name == "second name"
    users = documents.extract_users(_docs(spark)).collect()
    assert len(users) == 1 and users[0].icon_url is None


def test_validate_reasons(spark):
    # Made-up broken texts: a truncated object, an array, a string id and a local time.
    extra = ['{"id": 9, "created_at": "2023-05-0', "[1, 2]", '{"id": "9", "created_at": "2023-05-01T00:00:00Z"}',
             '{"id": 9, "created_at": "2023-05-01 00:00:00"}']
    bad = documents.validate_documents(documents.scan_pages(fx1_pages(spark, extra=extra)))
    assert [(r.pos, r.reason) for r in bad.orderBy("pos").collect()] == [
        (5, "invalid_json"), (6, "invalid_json"), (7, "missing_id"), (8, "missing_created_at")
    ]


def test_filter_since_and_high_water_mark(spark):
    marks = spark.createDataFrame([("ada", "2023-05-01T08:00:00+00:00")], MARK_DDL)
    kept = ingest.filter_since(_docs(spark), ingest.read_checkpoints(marks))
    assert sorted(r["doc"]["id"] for r in kept.collect()) == [102, 103, 104, 105]
    hwm = ingest.high_water_mark(_docs(spark)).collect()
    assert hwm[0].last_created_at == dt.datetime(2023, 5, 3, 14, 0, 0)


def test_cap_keeps_ties_and_the_rest_follows(spark, scratch):
    pages = fx1_pages(spark)
    landed = []
    for run in range(4):
        res = ingest_plan.ingest_incremental(spark, pages, scratch, f"20230504_060000_{run + 1:04d}", limit=2)
        landed.append(res)
    obs = read_csv_batches(spark, scratch, "observations", RAW_OBSERVATION_CSV)
    per_batch = {}
    for r in obs.collect():
        per_batch.setdefault(r.batch_id, set()).add(int(r.observation_id))
    assert [per_batch[b] for b in sorted(per_batch)] == [{101, 102}, {103, 104}, {105}]
    assert [r.landed for r in landed] == [True, True, True, False]


def test_tied_cut_keeps_all_tied(spark):
    docs = [dict(d, created_at="2023-05-01T08:00:00+00:00") for d in FX1_DOCS[:3]]
    kept = ingest.cap_per_user(documents.json_documents(documents.scan_pages(fx1_pages(spark, docs=docs))), limit=1)
    assert kept.count() == 3


def test_csv_round_trip_and_empty_table(spark, scratch):
    rows = documents.flatten_observations(_docs(spark))
    assert write_csv_batch(rows, scratch, "observations", "b1") is not None
    back = read_csv_batches(spark, scratch, "observations", RAW_OBSERVATION_CSV)
    assert sorted(r.raw_json for r in back.collect()) == sorted(r.raw_json for r in rows.collect())
    assert write_csv_batch(rows.limit(0), scratch, "empty", "b1") is None


def test_restart_after_stop_equals_one_run(spark, scratch):
    pages = fx1_pages(spark)
    ingest_plan.ingest_incremental(spark, pages, f"{scratch}/a", "20230504_060000_0001", commit_marks=False)
    ingest_plan.ingest_incremental(spark, pages, f"{scratch}/a", "20230504_060000_0002")
    ingest_plan.ingest_incremental(spark, pages, f"{scratch}/b", "20230504_060000_0001")
    a = ingest_plan.load_observations(spark, f"{scratch}/a").drop("batch_id")
    b = ingest_plan.load_observations(spark, f"{scratch}/b").drop("batch_id")
    assert sorted(a.collect()) == sorted(b.collect())
    marks_a = ingest.read_checkpoints(stored_marks(spark, f"{scratch}/a")).collect()
    marks_b = ingest.read_checkpoints(stored_marks(spark, f"{scratch}/b")).collect()
    assert marks_a == marks_b
    third = ingest_plan.ingest_incremental(spark, pages, f"{scratch}/a", "20230504_060000_0003")
    assert not third.landed


def test_invalid_elements_are_quarantined_and_ingest_continues(spark, scratch):
    pages = fx1_pages(spark, extra=["not json at all"])  # made-up junk element
    res = ingest_plan.ingest_incremental(spark, pages, scratch, "20230504_060000_0001")
    assert res.landed and res.observations == 5 and res.quarantined == 1
    q = spark.read.parquet(f"{scratch}/quarantine")
    assert q.where(F.col("reason") == "invalid_json").count() == 1


def test_next_batch_id_sorts_after():
    assert ingest_plan.next_batch_id("20250627_060000_0871", dt.datetime(2025, 6, 30, 6, 0, 1)) == "20250630_060001_0872"
    assert ingest_plan.next_batch_id("20990101_000000_0005", dt.datetime(2025, 1, 1)) == "20990101_000000_0006"


def test_full_reload_resets_marks_to_its_own_maximum(spark, scratch):
    pages = fx1_pages(spark)
    later = spark.createDataFrame([("ada", "2024-01-01T00:00:00+00:00")], MARK_DDL)
    assert not ingest_plan.ingest_incremental(spark, pages, scratch, "20240101_000000_0001", marks=later).landed
    res = ingest_plan.ingest_incremental(spark, pages, scratch, "20240101_000000_0002", marks=later, initial=True)
    assert res.landed and res.observations == 5
    marks = ingest.read_checkpoints(stored_marks(spark, scratch)).collect()
    assert [(m.username, m.last_created_at) for m in marks] == [("ada", dt.datetime(2023, 5, 3, 14, 0, 0))]
    # The reset outranks the older mark kept elsewhere: the next run lands nothing new.
    assert not ingest_plan.ingest_incremental(spark, pages, scratch, "20240101_000000_0003", marks=later).landed


def test_runs_on_one_work_folder_go_on_from_each_other(spark, data_dir, scratch):
    from sightline.plans import ingest_jobs

    root, work = f"{data_dir}/sf0.001", f"{scratch}/work"
    first = ingest_jobs.ingest_incremental(spark, root, work)
    assert first.count() > 0
    assert ingest_jobs.ingest_incremental(spark, root, work).count() == 0
