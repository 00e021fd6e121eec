"""Hand-made inputs with known answers. All names, ids, texts and coordinates are made up for
the tests."""

from __future__ import annotations

import datetime as dt
import json

PAGE_FILE = "landing/pages/ada/20230504_060000/page_001.json"
FETCHED = dt.datetime(2023, 5, 4, 6, 0, 0)

# Five documents in arrival order; the first carries a note with quotes and a newline.
FX1_DOCS = [
    {"id": 105, "created_at": "2023-05-03T09:00:00-05:00", "observed_on": "2023-05-02", "note": 'said "hi",\nthen left',
     "taxon": {"id": 3, "name": "first name", "rank": "species", "iconic_taxon_id": 30, "iconic_taxon_name": "Aves"},
     "user": {"id": 7, "login": "ada", "icon_url": "a.png"}, "geojson": {"coordinates": [-87.5, 41.75]}},
    {"id": 104, "created_at": "2023-05-03T12:00:00+02:00", "observed_on": "2023-05-02",
     "taxon": None, "user": {"id": 7, "login": "ada", "icon_url": "a.png"}, "geojson": None},
    {"id": 103, "created_at": "2023-05-02T08:00:00+00:00", "observed_on": None,
     "taxon": {"id": 3, "name": "second name", "rank": "species", "iconic_taxon_id": 30, "iconic_taxon_name": "Aves"},
     "user": {"id": 7, "login": "ada", "icon_url": "a.png"}, "geojson": {"coordinates": []}},
    {"id": 102, "created_at": "2023-05-01T08:00:01+00:00", "observed_on": "2020-02-29",
     "taxon": {"id": 0, "name": "zero"}, "user": {"id": 7, "login": "ada", "icon_url": "a.png"}},
    {"id": 101, "created_at": "2023-05-01T08:00:00+00:00", "observed_on": "2023-04-30",
     "taxon": {"id": 47, "name": "a beetle", "rank": "subspecies", "iconic_taxon_id": 40, "iconic_taxon_name": "Insecta"},
     "user": {"id": 7, "login": "ada"}, "geojson": {"coordinates": [10.5]}},
]


def fx1_pages(spark, docs=None, extra=()):
    """One page row holding the FX1 documents (and ``extra`` raw texts after them)."""
    texts = [json.dumps(d) for d in (docs or FX1_DOCS)] + list(extra)
    return spark.createDataFrame(
        [(PAGE_FILE, "ada", 1, FETCHED, texts)],
        "source_file string, username string, page int, fetched_at timestamp, results array<string>",
    )


STG_OBS_DDL = (
    "observation_id bigint, user_id bigint, taxon_id bigint, observed_at timestamp_ntz, latitude double, longitude double"
)
TAXA_DDL = "taxon_id bigint, taxon_name string, rank string, iconic_taxon_name string"
USERS_DDL = "user_id bigint, username string"

FX_TAXA = [(3, "a bird", "species", "Aves"), (47, "a beetle", "species", "Insecta")]


def ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def fx3_observations():
    """User 1: 33 weekly bird sightings; user 2: a tie, an unknown taxon and a null date."""
    rows = []
    start = dt.datetime(2023, 1, 1)
    for n in range(1, 34):
        rows.append((n, 1, 3, start + dt.timedelta(weeks=n - 1), 1.0, 2.0))
    rows += [
        (201, 2, 47, ts("2023-03-01T00:00:00"), 1.0, 1.0),
        (202, 2, 3, ts("2023-03-01T00:00:00"), 1.0, 1.0),
        (203, 2, 999, ts("2023-03-02T00:00:00"), 1.0, 1.0),
        (200, 2, 3, None, 1.0, 1.0),
    ]
    return rows


def fx4_observations():
    return [
        (301, 3, 3, ts("2020-02-29T00:00:00"), 1.0, 1.0),
        (302, 3, 47, ts("2022-03-01T00:00:00"), 1.0, 1.0),
        (303, 3, 3, ts("2023-03-01T00:00:00"), None, None),
        (304, 3, None, ts("2023-12-31T00:00:00"), 1.0, 1.0),
        (305, 3, 3, ts("2023-12-31T10:00:00"), 1.0, 1.0),
    ]
