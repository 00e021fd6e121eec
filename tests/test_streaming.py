import json
import os

import pytest

from sightline.operators import documents, loads
from sightline.session import apply_conf


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def _doc(i, user, created, taxon=None, observed="2024-01-01"):
    # Made-up documents for the test.
    return json.dumps({
        "id": i, "created_at": created, "observed_on": observed,
        "taxon": None if taxon is None else {"id": taxon, "name": f"t{taxon}", "rank": "species",
                                              "iconic_taxon_id": 1, "iconic_taxon_name": "Aves"},
        "user": {"id": user, "login": f"u{user}", "icon_url": None},
        "geojson": {"coordinates": [1.0, 2.0]},
    })


def _write_page(root, login, stamp, page, fetched, results):
    rel = f"landing/pages/{login}/{stamp}/page_{page:03d}.json"
    path = os.path.join(_local(root), rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        json.dump({"username": login, "page": page, "fetched_at": fetched, "results": results}, fh)


FIRST = [
    ("u1", "20240102_060000", 1, "2024-01-02T06:00:00+00:00", [_doc(1, 1, "2024-01-01T10:00:00+01:00", 5), _doc(2, 1, "2024-01-01T11:00:00+00:00", 6)]),
    ("u1", "20240102_060000", 2, "2024-01-02T06:00:01+00:00", [_doc(2, 1, "2024-01-01T11:00:00+00:00", 7), "{broken"]),
    ("u2", "20240102_060000", 1, "2024-01-02T06:00:00+00:00", [_doc(3, 2, "2024-01-01T09:00:00-05:00")]),
]
SECOND = [
    # A late document: created long before the others, fetched later.
    ("u1", "20240103_060000", 1, "2024-01-03T06:00:00+00:00", [_doc(9, 1, "2020-05-05T05:05:05+00:00", 5, "2020-05-05"), _doc(1, 1, "2024-01-01T10:00:00+01:00", 8)]),
]


def _land(root, pages):
    for login, stamp, page, fetched, results in pages:
        _write_page(root, login, stamp, page, fetched, results)


def test_rebuilt_marts_add_versions_and_readers_take_the_newest(spark, scratch):
    from sightline.sources.tables import latest_table, materialize_table

    first = materialize_table(spark.createDataFrame([(1,)], "n int"), f"{scratch}/mart")
    second = materialize_table(spark.createDataFrame([(2,)], "n int"), f"{scratch}/mart")
    assert first.collect()[0].n == 1 and second.collect()[0].n == 2
    assert latest_table(spark, f"{scratch}/mart").collect()[0].n == 2


def test_folders_are_listed_by_a_few_tasks_per_core(spark):
    session = spark.newSession()
    apply_conf(session)
    tasks = session.conf.get("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    assert int(tasks) == 4 * spark.sparkContext.defaultParallelism
