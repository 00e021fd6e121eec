"""Erasing an observer from made-up tables with known answers."""

import json

from sightline.plans.erasure import erase_observer
from sightline.sources.tables import latest_table, scan_table


def document(number, user, identifiers=(), **more):
    """A made-up document; users are given by id."""
    named = [{"id": 10 * number + k, "user": {"id": i}, "taxon_id": 5} for k, i in enumerate(identifiers)]
    return json.dumps({"id": number, "user": {"id": user}, "note": None, "at": [1.10, 12345678901234567], "identifications": named, **more})


def test_nothing_of_an_erased_observer_is_left(spark, scratch):
    kept = document(3, 8, [9], text="731 steps, by 7")
    observations = [
        (1, "7", 7, "ada", document(1, 7, [8])),
        (2, "7", 7, "ada_former", None),
        (3, "7", 8, "bo", kept),
        (4, "7", 8, "bo", document(4, 8, [7, 9, 7], text="é \"q\"")),
        (5, "7", None, None, document(5, 7)),
        (6, "7", None, None, "{broken"),
        (7, "7", 77, "ida", document(7, 77, [77])),
    ]
    rows = [(i, "t", taxon, None, "2024-01-01", 1.0, 2.0, user, name, text, "b1", i) for i, taxon, user, name, text in observations]
    tables = {
        "observations": (rows, "observation_id long, created_at string, taxon_id string, taxon_name string, observed_on string, latitude double, longitude double, user_id long, username string, raw_json string, batch_id string, line_no int"),
        "observers": ([(7, "ada", None, "b1", 1), (7, "ada_now", None, "b2", 1), (8, "bo", None, "b1", 2)], "user_id long, login string, icon_url string, batch_id string, line_no int"),
        "taxa": ([(7, "seven", "species", None, "Aves", "b1", 1)], "taxon_id long, name string, rank string, iconic_taxon_id long, iconic_taxon_name string, batch_id string, line_no int"),
        "ingest_marks": ([("ada_former", "t"), ("ada_now", "t"), ("Ada", "t"), ("bo", "t")], "username string, last_created_at string"),
        "obs_pages": (
            [
                ("f1", "ada", 1, [document(1, 7), "{broken", None]),
                ("f2", "ada", 2, [document(1, 7), document(3, 8, [7])]),
                ("f3", "bo", 1, [kept, "{broken", document(1, 7), None]),
                ("f4", "bo", 2, []),
                ("f5", "bo", 3, None),
            ],
            "source_file string, username string, page int, results array<string>",
        ),
    }
    root, once, twice = (f"{scratch}/{name}" for name in ("before", "once", "twice"))
    for name, content in tables.items():
        spark.createDataFrame(*content).write.parquet(f"{root}/{name}.parquet")

    report = {r[0]: tuple(r[1:]) for r in erase_observer(spark, root, [7], once).collect()}
    assert report == {"observations": (3, 1, 4), "observers": (2, 0, 1), "ingest_marks": (2, 0, 2), "obs_pages": (5, 1, 4)}
    texts = {r.observation_id: r.raw_json for r in scan_table(spark, once, "observations").collect()}
    assert sorted(texts) == [3, 4, 6, 7] and texts[3] == kept and texts[6] == "{broken"
    want = json.loads(observations[3][4])
    want["identifications"] = [i for i in want["identifications"] if i["user"]["id"] != 7]
    assert json.loads(texts[4]) == want and len(want["identifications"]) == 1
    pages = {r.source_file: r.results for r in scan_table(spark, once, "obs_pages").collect()}
    assert sorted(pages) == ["f2", "f3", "f4", "f5"] and pages["f3"] == [kept, "{broken", None]
    assert json.loads(pages["f2"][0]) == json.loads(document(3, 8))
    assert {r.username for r in scan_table(spark, once, "ingest_marks").collect()} == {"Ada", "bo"}
    assert {r.observation_id for r in latest_table(spark, f"{once}/marts/fct_observation_features").collect()} == {3, 4, 6, 7}
    assert [r.username for r in latest_table(spark, f"{once}/marts/dim_users").collect()] == ["bo"]

    again = {r[0]: tuple(r[1:]) for r in erase_observer(spark, once, [7], twice).collect()}
    assert again == {name: (0, 0, left) for name, (_, _, left) in report.items()}
