"""Landed CSV batches: one folder per table and batch, ``<root>/<table>/batch_id=<id>/``.

Files are header CSV with ``"`` as both quote and escape character, so JSON text with quotes,
backslashes and newlines reads back unchanged. Rows are written in arrival order, and reading
recovers that order from the part-file name and the position within the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.operators.loads import last_per_key

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST", "encoding": "UTF-8"}
# Bounded file size keeps each non-splittable (multi-line) file a modest task on reading.
MAX_RECORDS_PER_FILE = 500_000


def batch_path(root: str, table: str, batch_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/batch_id={batch_id}"


def write_csv_batch(
    df: DataFrame, root: str, table: str, batch_id: str, order: Sequence[Column] | None = None, compression: str = "none"
) -> str | None:
    """Write one table of a batch, in ``order`` when given; write nothing for an empty table.

    Returns the batch folder, or None when nothing was written. Never touches another batch's
    folder: the write fails if this batch's folder already exists.
    """
    if df.isEmpty():
        return None
    path = batch_path(root, table, batch_id)
    out = df.orderBy(*order) if order else df
    (
        out.write.mode("errorifexists")
        .options(**CSV_WRITE_OPTIONS, compression=compression)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .csv(path)
    )
    return path


def read_csv_batches(spark: SparkSession, root: str, table: str, ddl: str, batches: Sequence[str] | None = None) -> DataFrame:
    """The landed batches of one table (all, or those named) with a declared schema (ids as text), plus
    ``batch_id`` and ``line_no``: a sortable position of the row within its batch in written order."""
    path = f"{root.rstrip('/')}/{table}"
    paths = path if batches is None else [batch_path(root, table, b) for b in batches]
    df = spark.read.schema(f"{ddl}, batch_id string").options(**CSV_READ_OPTIONS, basePath=path).csv(paths)
    # Multi-line files are never split, so ids grow with the line order inside each file.
    return df.withColumn("batch_id", F.col("batch_id").cast("string")).withColumn(
        "line_no",
        F.struct(F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("row")),
    )


def load_csv_batches(spark: SparkSession, root: str, table: str, ddl: str, key: str) -> DataFrame:
    """Landed batches of one table loaded as the raw table: latest arrival per key."""
    rows = read_csv_batches(spark, root, table, ddl)
    return last_per_key(rows, [key], ["batch_id", "line_no"]).drop("line_no")
