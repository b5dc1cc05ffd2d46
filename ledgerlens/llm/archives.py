"""Web archives: WARC files of captured pages and one ordered index over them.

Files are written and read through Spark, so they can be in any store it
reaches.  A page whose payload was captured before becomes a revisit record
that names the first capture.  The index is built like an external sort: each
task sorts runs of a bounded number of captures and cuts them where key ranges
begin; each range then merges its runs with a loser tree.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import io
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.components import stored

BASE32_DIGITS, BASE32_LETTERS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_END = "\r\n\r\n"
ID_PREFIX = "urn:page:"


def payload_digest(payload: Column) -> Column:
    """SHA-1 in base 32: every five hexadecimal digits make four letters."""
    digits = F.sha1(F.encode(payload, "UTF-8"))
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*parts)), BASE32_DIGITS, BASE32_LETTERS)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    captured_at: str | None = None,
    default_date: str = "1970-01-01T00:00:00Z",
    least_revisit_bytes: int = 0,
    records_per_file: int = 2000,
    bytes_per_file: int = 64_000_000,
) -> None:
    """Write each row of ``pages`` (id, url, html) as a WARC record of compressed files in ``folder``.

    Among equal payloads of ``least_revisit_bytes`` bytes or more, the smallest
    id is the response; the others become revisits, which keep the headers of
    the response but not its payload.  ``captured_at`` names a timestamp
    column; rows without a time get ``default_date``.

    A file holds ``records_per_file`` records at most, and fewer where pages of
    mean size would fill more than ``bytes_per_file``.

    A null payload is empty.  A null URL leaves its header out.  A null id
    never is the first of equal payloads if another has one; repeated ids
    write a record each.
    """
    date = F.date_format(F.col(captured_at), "yyyy-MM-dd'T'HH:mm:ss'Z'") if captured_at else F.lit(None).cast("string")
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.regexp_replace("url", r"[\r\n]", "").alias("url"),
        F.coalesce("html", F.lit("")).alias("payload"),
        F.coalesce(date, F.lit(default_date)).alias("date"),
    ).withColumn("digest", payload_digest(F.col("payload")))
    firsts = stored(
        rows.where(F.octet_length("payload") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    mean = rows.agg(F.avg(F.octet_length("payload"))).first()[0] or 0
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))

    def header(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    def record_id(value: Column) -> Column:
        return F.concat(F.lit(f"<{ID_PREFIX}"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
        header("Content-Length", F.octet_length("payload").cast("string")),
        F.lit("\r\n"),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        header("WARC-Record-ID", record_id(F.col("id"))),
        F.coalesce(header("WARC-Target-URI", F.col("url")), F.lit("")),
        header("WARC-Date", F.col("date")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(
            revisit,
            F.concat(
                header("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                header("WARC-Refers-To", record_id(F.col("first"))),
            ),
        ).otherwise(""),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        header("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"),
        F.col("block"),
    )
    (
        rows.join(firsts, "digest", "left")
        .withColumn("block", block)
        .select(record)
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max(1, min(records_per_file, int(bytes_per_file / (mean + 1)))))
        .text(folder)
    )


def parse_records(archive: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, headers in lower case, block) of every record of an archive, read one after the other."""
    at = 0
    while first := archive.readline():
        lines = [first, *iter(archive.readline, b"\r\n")]
        fields = (line.decode("utf-8", "surrogatepass").rstrip("\r\n").partition(": ") for line in lines[1:])
        headers = {name.lower(): value for name, _, value in fields}
        block = archive.read(int(headers["content-length"]))
        yield at, headers, block
        if archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"record at {at} is not closed where its length says")
        at += sum(map(len, lines)) + 2 + len(block) + 4


def url_key(url: str | None) -> str:
    """Host labels from the last to the first, then the rest: pages of a site sort together."""
    _, _, rest = (url or "").partition("://")
    host, slash, path = rest.partition("/")
    return ",".join(reversed(host.lower().split("."))) + ")" + slash + path


CAPTURE = {
    "url_key": pa.string(),
    "captured_at": pa.string(),
    "record_id": pa.string(),
    "url": pa.string(),
    "record_type": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "refers_to": pa.string(),
    "file": pa.string(),
    "offset": pa.int64(),
}
CAPTURE_SCHEMA = ", ".join(f"{name} {'long' if kind == pa.int64() else 'string'}" for name, kind in CAPTURE.items())


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``.

    The size and digest of a response are taken from its payload, and must
    agree with its header; those of a revisit are the ones it repeats.
    ``offset`` counts uncompressed bytes.
    """

    def named(urn: str | None) -> str | None:
        return urn.strip("<>").removeprefix(ID_PREFIX) or None if urn else None

    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows = []
                for offset, headers, block in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    size = int(head.rpartition(b"Content-Length: ")[2])
                    digest = headers["warc-payload-digest"].removeprefix("sha1:")
                    if headers["warc-type"] == "response":
                        size = len(payload)
                        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"payload at {offset} of {path} does not match its digest")
                    url = headers.get("warc-target-uri")
                    values = (
                        url_key(url), headers["warc-date"], named(headers["warc-record-id"]), url, headers["warc-type"],
                        size, digest, named(headers.get("warc-refers-to")), path.as_py(), offset,
                    )
                    rows.append(dict(zip(CAPTURE, values)))
                yield pa.RecordBatch.from_pylist(rows, pa.schema(CAPTURE))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("path", "content").mapInArrow(captures, CAPTURE_SCHEMA)


class LoserTree:
    """Merges sorted runs; each inner node keeps the run that lost there, so a new head is compared once a level."""

    def __init__(self, runs: list[Iterator]) -> None:
        self.runs = runs
        self.heads = [next(run, None) for run in runs]
        self.losers = [-1] * len(runs)
        self.winner = -1
        for run in range(len(runs)):
            self.replay(run)

    def before(self, a: int, b: int) -> bool:
        if self.heads[a] is None or self.heads[b] is None:
            return self.heads[a] is not None
        return (self.heads[a], a) < (self.heads[b], b)

    def replay(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node > 0:
            if self.losers[node] == -1:  # still filling: wait here for the other side
                self.losers[node] = run
                return
            if self.before(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.winner = run

    def __iter__(self) -> Iterator:
        while self.runs and self.heads[self.winner] is not None:
            run = self.winner
            yield self.heads[run]
            self.heads[run] = next(self.runs[run], None)
            self.replay(run)


def capture_key(row: dict) -> tuple:
    return (row["url_key"], row["captured_at"], row["record_id"] or "", row["file"], row["offset"])


def capture_history(captures: DataFrame, *, run_rows: int = 50_000, range_rows: int = 100_000) -> DataFrame:
    """``captures`` in order of URL key and time, with ``range`` and ``position``.

    Rows are ordered by range and by position within it.  Ranges hold about
    ``range_rows`` captures; where they begin is taken from a bounded sample of
    keys, which affects their size only.  Captures of one URL may span ranges.
    """
    captures = stored(captures)
    ranges = -(-captures.count() // range_rows)
    sample = captures.select("url_key", "captured_at", "record_id", "file", "offset")
    sample = sample.orderBy(F.xxhash64("file", "offset")).limit(50 * ranges) if ranges > 1 else sample.limit(0)
    keys = sorted(capture_key(r.asDict()) for r in sample.collect())
    begins = [keys[len(keys) * i // ranges] for i in range(1, ranges)] if keys else []

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cut(rows: list[dict]) -> pa.RecordBatch:
            rows.sort(key=capture_key)
            edges = [0, *(bisect.bisect_left(rows, b, key=capture_key) for b in begins), len(rows)]
            parts = [(i, rows[a:b]) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
            return pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in parts], pa.int64()), pa.array([p for _, p in parts], pa.list_(pa.struct(CAPTURE)))],
                names=["range", "run"],
            )

        held: list[dict] = []
        for batch in batches:
            held += batch.to_pylist()
            if len(held) >= run_rows:
                yield cut(held)
                held = []
        if held:
            yield cut(held)

    def merge(table: pa.Table) -> pa.Table:
        number = table["range"][0].as_py()
        tree = LoserTree([((capture_key(row), row) for row in run.as_py()) for run in table["run"]])
        rows = [row | {"range": number, "position": i} for i, (_, row) in enumerate(tree)]
        return pa.Table.from_pylist(rows, pa.schema({**CAPTURE, "range": pa.int64(), "position": pa.int64()}))

    fields = ", ".join(f"{name}: {'bigint' if kind == pa.int64() else 'string'}" for name, kind in CAPTURE.items())
    return (
        captures.mapInArrow(runs, f"range long, run array<struct<{fields}>>")
        .groupBy("range")
        .applyInArrow(merge, f"{CAPTURE_SCHEMA}, range long, position long")
    )
