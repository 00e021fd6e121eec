"""Web archives: write pages as WARC records, and assemble captures from archives.

A capture is a response (or a revisit of an earlier one), the request that fetched it, and metadata.
They are separate records, linked by their WARC-Concurrent-To identifiers.

Archives are written and read as lines of Spark's text source, so any storage that Spark reads will do.
A task reads an archive from start to end and holds a few records of it at a time, however large it is.
A file written here holds at most ``FILE_RECORDS`` records, so that many tasks can share the work.
"""

from __future__ import annotations

import hashlib
import io
import re
from base64 import b32encode
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import split_by_keys
from sightline.session import materialize

FILE_RECORDS = 12_000
BATCH_RECORDS = 1_000
BATCH_BYTES = 1 << 22
END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
VERSION = re.compile(rb"WARC/\d\.\d+\s*\n")
LENGTH = re.compile(rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE)
CODED = re.compile(rb"^Transfer-Encoding:", re.IGNORECASE | re.MULTILINE)
FIELDS = {
    "record_id": "warc-record-id",
    "type": "warc-type",
    "uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest as archives write it: each five hex digits are four base-32 ones."""
    digest = F.sha1(data)
    groups = (F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8))
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record(kind: str, record_id: Column, uri: Column, block: Column, *more: Column) -> Column:
    """A record as text, but for the two line ends after it. Null fields are left out."""
    fields = [F.lit(f"WARC/1.1{END}WARC-Type: {kind}"), F.concat(F.lit("WARC-Record-ID: "), record_id), F.concat(F.lit("WARC-Target-URI: "), uri), *more]
    return F.concat(F.concat_ws(END, *fields, F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))), F.lit(END + END), block)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0) -> None:
    """Write a request, a response and a metadata record for each page to gzipped archives in ``path``.

    Of pages with equal payloads of at least ``least_bytes``, the one with the largest key is a
    response and the others are revisits of it. A null payload is empty. Every row has records of its own,
    named by its key, or its payload's digest if that is null, and a number that no other row has.
    """
    own, body, digest, response, row = "key", "body", "digest", "response", "row"
    rows = pages.select(F.col(key).alias(own), F.regexp_replace(url, r"[\r\n]", "").alias("uri"), F.coalesce(html, F.lit("")).alias(body))
    # The numbers are written, as they could differ when they are worked out again.
    rows = materialize(rows.withColumn(digest, base32_sha1(F.col(body).cast("binary"))).withColumn(row, F.monotonically_increasing_id()), "numbered-pages")
    largest = F.max(F.when(F.col(own).isNotNull(), F.struct(own, row))).alias(response)
    shared = rows.where(F.octet_length(body) >= least_bytes).groupBy(digest).agg(largest, F.count("*").alias("n")).where("n > 1").drop("n")
    shared = materialize(shared, "payloads")
    maybe, alone = split_by_keys(rows, digest, shared.select(digest))
    rows = maybe.join(shared, digest, "left").unionByName(alone.withColumn(response, F.lit(None).cast(shared.schema[response].dataType)))

    urn = lambda name, number, part: F.concat(F.lit("<urn:page:"), name.cast("string"), F.lit(":"), number.cast("string"), F.lit(f":{part}>"))
    name = F.coalesce(F.col(own).cast("string"), F.concat(F.lit("none-"), digest))
    main, revisit = urn(name, F.col(row), "response"), F.col(response).isNotNull() & ~F.col(own).eqNullSafe(F.col(response)[own])
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.octet_length(body).cast("string"), F.lit(END + END))
    hashed = F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col(digest))
    refers = F.concat(F.lit("WARC-Refers-To: "), urn(F.col(response)[own], F.col(response)[row], "response"))
    concurrent = F.concat(F.lit("WARC-Concurrent-To: "), main)
    fetched = F.when(revisit, record("revisit", main, F.col("uri"), http, hashed, refers, F.lit(f"WARC-Profile: {PROFILE}")))
    request = record("request", urn(name, F.col(row), "request"), F.col("uri"), F.concat(F.lit("GET "), F.coalesce("uri", F.lit("/")), F.lit(f" HTTP/1.1{END}{END}")), concurrent)
    metadata = record("metadata", urn(name, F.col(row), "metadata"), F.col("uri"), F.concat(F.lit("characters: "), F.length(body).cast("string"), F.lit(END)), concurrent)
    records = F.array(request, fetched.otherwise(record("response", main, F.col("uri"), F.concat(http, body), hashed)), metadata)
    writer = rows.select(F.explode(records).alias("value")).write.option("lineSep", END + END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", FILE_RECORDS).text(path)


class Chunks(io.RawIOBase):
    """Pieces of a file, one after the other, as a file."""

    def __init__(self, chunks: Iterator[bytes]):
        self.chunks, self.rest = chunks, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, into: memoryview) -> int:
        while not self.rest:
            if (chunk := next(self.chunks, None)) is None:
                return 0
            self.rest = memoryview(chunk)
        size = min(len(into), len(self.rest))
        into[:size] = self.rest[:size]
        self.rest = self.rest[size:]
        return size


def files_of(batches: Iterator[pa.RecordBatch]) -> Iterator[BinaryIO]:
    """Each file in turn, put together again from its lines (``line``, and the ``file`` it is in)."""

    def chunks() -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            files, lines = batch.column("file").to_numpy(), batch.column("line")
            for first, last in pairwise([0, *(np.flatnonzero(np.diff(files)) + 1).tolist(), len(files)]):
                if first < last:
                    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([first, last], pa.int32()), lines), b"\n")
                    yield files[first], joined[0].as_py() + b"\n"

    for _, parts in groupby(chunks(), itemgetter(0)):
        yield io.BufferedReader(Chunks(part for _, part in parts))


def parse_fields(archive: BinaryIO) -> dict[str, list[str]]:
    """A record's fields up to the empty line, by name in lower case; a field can occur more than once."""
    fields: dict[str, list[str]] = {}
    values: list[str] = []
    while (line := archive.readline()).strip():
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and values:  # goes on from the line before
            values[-1] = f"{values[-1]} {text.strip()}".strip()
            continue
        name, _, value = text.partition(":")
        values = fields.setdefault(name.strip().lower(), [])
        values.append(value.strip())
    return fields


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, list[str]], bytes, str | None]]:
    """The fields and block of every record in an archive, by the lengths that records state, and what
    is wrong with it. After a damaged place, reading goes on at the next record."""
    lost = False
    while line := archive.readline():
        if not VERSION.fullmatch(line):
            if line.strip() and not lost:
                lost = True
                yield {}, b"", "no record where one should begin"
            continue
        fields = parse_fields(archive)
        length = fields.get("content-length", [""])[0]
        if lost := not length.isdecimal():
            yield fields, b"", "no length"
            continue
        parts, left = [], int(length)
        while left and (part := archive.read(min(left, 1 << 20))):
            parts.append(part)
            left -= len(part)
        yield fields, b"".join(parts), "cut short" if left else None


def check_payload(fields: dict[str, list[str]], block: bytes) -> tuple[int | None, str | None]:
    """A capture's payload size, and what is wrong with the payload.

    A revisit's size is what its HTTP headers state, as are those of truncated payloads and of payloads in
    transfer coding. Other payloads must agree with their length and digest. An answer to HEAD or
    one that says "not modified" states the length of a payload that it doesn't have, so none is right too.
    """
    headers, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    stated = LENGTH.search(headers)
    size = int(stated[1]) if stated else None
    if fields["warc-type"] == ["revisit"] or "warc-truncated" in fields or CODED.search(headers):
        return size, None
    kind, _, told = fields.get("warc-payload-digest", [""])[0].partition(":")
    if kind.lower() == "sha1":
        digest = hashlib.sha1(payload)
        if told.lower() not in (b32encode(digest.digest()).decode().lower(), digest.hexdigest()):
            return len(payload), "payload differs from its digest"
    if payload and size not in (None, len(payload)):
        return len(payload), "payload differs from its length"
    return len(payload), None


def read_records(spark: SparkSession, path: str, keep_blocks: bool = True) -> DataFrame:
    """Every record in the gzipped archives under ``path``: its fields, the identifiers that it is
    ``concurrent_to``, and a capture's ``payload_bytes``. ``block`` holds the content if it is kept.

    ``damage`` says what is wrong with a record, and is null for sound ones. Archives may be compressed as
    a whole or record by record. Without archives there are no rows. A record is held whole, so it must fit
    a task's memory; a file that isn't gzip throughout fails the job.
    """
    kinds = {**dict.fromkeys(FIELDS, pa.string()), "concurrent_to": pa.list_(pa.string()), "payload_bytes": pa.int64(), "damage": pa.string()}
    kinds |= {"block": pa.binary()} if keep_blocks else {}

    def row_of(fields: dict[str, list[str]], block: bytes, damage: str | None) -> list:
        size = None
        if not damage and not (fields.get("warc-record-id") and fields.get("warc-type")):
            damage = "no identifier or type"
        if not damage and fields["warc-type"][0] in ("response", "revisit"):
            size, damage = check_payload(fields, block)
        values = [fields.get(name, [None])[0] for name in FIELDS.values()]
        return [*values, fields.get("warc-concurrent-to", []), size, damage, *[block] * keep_blocks]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        batch = lambda: pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))
        for archive in files_of(batches):
            for fields, block, damage in parse_records(archive):
                rows.append(row_of(fields, block, damage))
                held += len(block) * keep_blocks
                if len(rows) >= BATCH_RECORDS or held >= BATCH_BYTES:
                    yield batch()
                    rows, held = [], 0
        yield batch()

    schema = ", ".join(f"{n} string" for n in FIELDS) + ", concurrent_to array<string>, payload_bytes long, damage string" + ", block binary" * keep_blocks
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.gz").text(path)
    return lines.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line")).mapInArrow(parse, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``response``, ``request`` and ``metadata``, each a record as a struct, null
    if the archives have none. Records belong together if either names the other as concurrent. Of several
    requests or metadata records, the one with the smallest identifier counts. Records that repeat an
    identifier count once, and damaged ones don't."""
    whole = F.struct(*records.columns).alias("whole")
    once = records.where("damage is null").dropDuplicates(["record_id"])
    main = once.where(F.col("type").isin("response", "revisit")).select("record_id", whole.alias("response"))
    others = once.where(F.col("type").isin("request", "metadata")).select("record_id", "concurrent_to", whole)
    naming = others.select(F.explode("concurrent_to").alias("capture"), "whole")
    named = main.select(F.col("record_id").alias("capture"), F.explode("response.concurrent_to").alias("record_id")).join(others, "record_id").select("capture", "whole")
    first = lambda kind: F.min_by("whole", F.when(F.col("whole.type") == kind, F.col("whole.record_id"))).alias(kind)
    linked = naming.unionByName(named).groupBy(F.col("capture").alias("record_id")).agg(first("request"), first("metadata"))
    return main.join(linked, "record_id", "left").drop("record_id")
