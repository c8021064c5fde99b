"""Web archives: WARC files written and read through Spark, with one ordered index.

Pages with the same payload are stored once: the page with the largest id carries it as
a ``response`` and the others are ``revisit`` records that refer to it. Spark's text
writer makes the files, since records end in a fixed separator, so any store that Spark
can write to will do and a lost task is simply written again.

Reading gives one index entry per record. The entries of one archive, sorted by URL key
and time, are a run. Spark deals the entries out by key range, and each range merges its
parts of the runs with a loser tree, so partition after partition holds every capture
history in order. The order within a URL is by time and then by page id.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import new_folder

RECORDS_PER_FILE = 4_000
SEPARATOR = "\r\n\r\n"
ENTRY = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, run string, place long"
)


def base32(hexadecimal: Column) -> Column:
    """Upper-case base32 of a 40-digit hexadecimal string."""
    groups = [
        F.lpad(F.conv(F.substring(hexadecimal, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)
    ]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """One column ``value`` with the WARC record of each page, without its end.

    ``pages`` has page_id, url, html and captured_at (timestamp). A null html is an empty
    payload, a null URL an empty one. Payloads under ``least_bytes`` are always stored.
    """
    pages = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "").alias("url"),
        F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        F.coalesce("html", F.lit("")).alias("html"),
    ).withColumns({"digest": F.sha1(F.col("html").cast("binary")), "bytes": F.octet_length("html")})
    shared = (
        pages.where(F.col("bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    pages = pages.join(shared, "digest", "left")
    again = (F.col("original") != F.col("page_id")) & (F.col("bytes") >= least_bytes)
    line = lambda name, *value: F.concat(F.lit(f"\r\n{name}: "), *value)
    urn = lambda column: (F.lit("<urn:page:"), F.col(column).cast("string"), F.lit(">"))
    always = [
        line("WARC-Record-ID", *urn("page_id")),
        line("WARC-Target-URI", F.col("url")),
        F.coalesce(line("WARC-Date", F.col("date")), F.lit("")),
        line("WARC-Payload-Digest", F.lit("sha1:"), base32(F.col("digest"))),
        line("Payload-Length", F.col("bytes").cast("string")),
    ]
    revisit = [
        line("WARC-Refers-To", *urn("original")),
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("\r\nContent-Length: 0\r\n\r\n"),
    ]
    response = [line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n\r\n"), F.col("html")]
    return pages.select(
        F.when(again, F.concat(F.lit("WARC/1.1\r\nWARC-Type: revisit"), *always, *revisit))
        .otherwise(F.concat(F.lit("WARC/1.1\r\nWARC-Type: response"), *always, *response))
        .alias("value")
    )


def write(pages: DataFrame, folder: str, least_bytes: int = 0) -> None:
    """Write the records of all pages as gzipped WARC files to a new folder."""
    writer = records(pages, least_bytes).write.option("lineSep", SEPARATOR).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder)


def parse(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record."""
    while archive.readline():
        fields = {}
        while line := archive.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = archive.read(int(fields["Content-Length"]))
        if archive.read(len(SEPARATOR)) != SEPARATOR.encode():
            raise ValueError(f"record {fields.get('WARC-Record-ID')} does not end where it should")
        yield fields, block


def url_key(url: str) -> str:
    """Host labels from the top-level domain down, then the path: ``com,example)/a?b``."""
    host, path = re.fullmatch(r"(?:[a-z][a-z0-9+.-]*://)?([^/?#]*)([^#]*).*", url, re.I | re.S).groups()
    host = re.sub(r"^www\d*\.|:\d+$", "", host.lower())
    return ",".join(reversed(host.split("."))) + ")" + (path.lower() or "/")


def _entry(fields: dict[str, str], block: bytes, run: str) -> tuple:
    digest, number = fields["WARC-Payload-Digest"].removeprefix("sha1:"), r"<urn:page:(-?\d+)>"
    kind, size = fields["WARC-Type"], int(fields["Payload-Length"])
    if kind == "response" and (base64.b32encode(hashlib.sha1(block).digest()).decode() != digest or len(block) != size):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    original = re.fullmatch(number, fields["WARC-Refers-To"])[1] if kind == "revisit" else None
    page = int(re.fullmatch(number, fields["WARC-Record-ID"])[1])
    key = url_key(fields["WARC-Target-URI"])
    return key, fields.get("WARC-Date", ""), page, size, digest, kind, original and int(original), run


def runs(spark: SparkSession, folder: str) -> DataFrame:
    """Index entries of all archives; ``place`` counts within the sorted run of an archive."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                name = path.rpartition("/")[2]
                with gzip.open(pa.BufferReader(content.as_buffer())) as archive:
                    entries = sorted(_entry(*record, name) for record in parse(archive))
                yield _batch([(*entry, place) for place, entry in enumerate(entries)])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(run, ENTRY)


def _batch(entries: list[tuple]) -> pa.RecordBatch:
    fields = [field.split() for field in ENTRY.split(", ")]
    columns = list(zip(*entries, strict=True)) or [()] * len(fields)
    kinds = {"string": pa.string(), "long": pa.int64()}
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [n for n, _ in fields]
    )


def merge(sorted_runs: list[list[tuple]]) -> Iterator[tuple]:
    """K-way merge by a loser tree: each inner node keeps the loser of its match, so the
    next smallest entry takes one comparison for each level."""
    k = len(sorted_runs)
    rest = [iter(run) for run in sorted_runs]
    end = (1,)
    head = [(0, next(run)) for run in rest]
    losers = [0] * k

    def play(node: int) -> int:
        if node >= k:
            return node - k
        left, right = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (left, right) if head[left] <= head[right] else (right, left)
        return winner

    winner = play(1) if k > 1 else 0
    while k and head[winner] != end:
        yield head[winner][1]
        following = next(rest[winner], None)
        head[winner] = end if following is None else (0, following)
        node = (winner + k) // 2
        while node:
            if head[losers[node]] < head[winner]:
                winner, losers[node] = losers[node], winner
            node //= 2


def merged_index(entries: DataFrame) -> DataFrame:
    """All entries in one order over the partitions: by URL key, time and page id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, list[tuple]] = {}
        for batch in batches:
            for entry in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                parts.setdefault(entry[7], []).append(entry)
        for part in parts.values():  # shuffled blocks of a run may come in any order
            part.sort(key=lambda entry: entry[8])
        ready = []
        for entry in merge([[(e[0], e[1], e[2], e[7], e[8], e) for e in part] for part in parts.values()]):
            ready.append(entry[5])
            if len(ready) == 10_000:
                yield _batch(ready)
                ready = []
        yield _batch(ready)

    return entries.repartitionByRange("url_key", "captured_at", "page_id").mapInArrow(run, ENTRY)


def archived(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write all pages to new archives, read those back, and return their merged index."""
    spark = pages.sparkSession
    folder = new_folder(spark, "warc")
    write(pages, folder, least_bytes)
    return merged_index(runs(spark, folder))
