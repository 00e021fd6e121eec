"""Tables that change together.

A snapshot is one small file that names the folders of every table and keeps notes about them. A run
writes new folders first and the snapshot last, so readers see either all of its tables or none. A run
that stops early leaves folders that no snapshot names; the next run writes its own.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from sightline.sources.paths import file_system, subfolders


@dataclass(frozen=True)
class Snapshot:
    """``tables`` maps a table's name to its folders, ``notes`` holds whatever a run has to remember.
    ``number`` 0 stands for the time before the first snapshot in the folder ``root``."""

    root: str
    tables: dict[str, list[str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)
    number: int = 0

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(*self.tables[table])

    def with_table(self, name: str, folders: list[str]) -> Snapshot:
        return replace(self, tables={**self.tables, name: folders})

    def with_note(self, name: str, value: object) -> Snapshot:
        return replace(self, notes={**self.notes, name: value})

    def write(self, rows: DataFrame, name: str, partition_by: Sequence[str] = ()) -> str:
        """Write ``rows`` into a new folder, which the next snapshot can name, and return it."""
        path = f"{self.root}/data/{name}-{uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        return path


def latest_snapshot(spark: SparkSession, root: str) -> Snapshot:
    """The newest snapshot in the folder ``root``."""
    root = root.rstrip("/")
    names = [n for n in subfolders(spark, f"{root}/snapshots", files=True) if n[0].isdigit()]
    if not names:
        return Snapshot(root)
    text = spark.read.text(f"{root}/snapshots/{max(names)}", wholetext=True).first()[0]
    return Snapshot(root, **json.loads(text), number=int(max(names).split(".")[0]))


def publish(spark: SparkSession, snapshot: Snapshot) -> Snapshot:
    """Make ``snapshot`` the newest one. Fails if another run has published since it was read."""
    number = snapshot.number + 1
    text = json.dumps({"tables": snapshot.tables, "notes": snapshot.notes})
    fs, draft = file_system(spark, f"{snapshot.root}/snapshots/.draft-{uuid.uuid4().hex}")
    _, final = file_system(spark, f"{snapshot.root}/snapshots/{number:012d}.json")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"another run has published snapshot {number} in {snapshot.root}")
    return replace(snapshot, number=number)
