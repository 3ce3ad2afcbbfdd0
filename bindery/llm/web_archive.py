"""Web pages in WARC archives that are read through an index.

Writing stores each page as one gzip member, so every record can be read by itself, and
gives one index row per record: where it lies, its URL and its payload's digest.  The index
is written first and is the only way in.  Reading selects rows of it, sorts them by place,
and fetches neighbouring records with one read.  Payloads that were stored before are
written as ``revisit`` records, which name the page that holds the payload.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder
from .common import read_parquet, store

#: An archive file is closed once it holds this many bytes.
ARCHIVE_BYTES = 1 << 30
#: Records that lie at most this far apart are fetched together, up to this many bytes.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20

_INDEX = ("archive string, offset bigint, length bigint, page_id bigint, url string, "
          "payload_digest string")
_INDEX_ARROW = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                          ("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string())])
_RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload binary"
_RECORD_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                           ("refers_to", pa.int64()), ("payload", pa.binary())])


def _record(page_id: int | None, url: str | None, digest: str, refers_to: int | None, payload: bytes) -> bytes:
    """One WARC record as a gzip member."""
    revisit = refers_to is not None
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(f"%{ord(c):02X}" if c < " " else c for c in url))
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{refers_to}')}>",
                 f"X-Refers-To-Page: {refers_to}"]
    pack = zlib.compressobj(1, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + pack.flush()


def _writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A file is named afresh by every attempt, and only rows of the attempt that
        # succeeded reach the index, so a task that runs twice leaves no double records.
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    if out is None or at >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    data = _record(row["page_id"], row["url"], row["digest"], row["refers_to"],
                                   (row["html"] or "").encode())
                    out.write(data)
                    rows.append((f"{folder}/{name}", at, len(data), row["page_id"], row["url"], row["digest"]))
                    at += len(data)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), _INDEX_ARROW.types)] if rows
                    else [pa.array([], t) for t in _INDEX_ARROW.types], schema=_INDEX_ARROW)
        finally:
            if out is not None:
                out.close()
    return write


def write_archives(pages: DataFrame, folder: str, smallest_revisit: int = 100) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) below ``folder`` and return their index.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the one with the
    smallest ``page_id`` keeps the payload and the others refer to it.  A NULL html is an
    empty payload; a row without ``page_id`` never holds the payload for others; repeated
    rows become records of their own; an empty table gives an empty index.  ``folder`` must
    be shared storage that ``pyarrow`` can open (a path, or an hdfs, s3 or gs address).
    """
    spark, html = pages.sparkSession, F.coalesce(F.col("html"), F.lit(""))
    held = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest"))
    holders = (pages.where(F.octet_length("html") >= smallest_revisit)
               .groupBy(F.sha2("html", 256).alias("digest"))
               .agg(F.min("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
               .where("n > 1 and holder is not null").drop("n"))
    refers = F.when(F.coalesce(F.col("page_id") != F.col("holder"), F.col("holder").isNotNull()), F.col("holder"))
    records = held.join(holders, "digest", "left").select("page_id", "url", "html", "digest",
                                                          refers.alias("refers_to"))
    records.mapInArrow(_writer(f"{folder}/archives"), _INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(_INDEX).parquet(f"{folder}/index")


def _parse(member: bytes) -> tuple[str, str | None, int | None, bytes]:
    head, _, body = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = body[:int(fields["Content-Length"])]
    refers = fields.get("X-Refers-To-Page")
    return (fields["WARC-Type"], fields.get("WARC-Target-URI"), int(refers) if refers else None,
            block.partition(b"\r\n\r\n")[2])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the records of index rows that come sorted by archive and offset."""
    source, name = None, None
    for batch in batches:
        rows, i = batch.to_pylist(), 0
        while i < len(rows):
            first, j = rows[i], i + 1
            end = first["offset"] + first["length"]
            while (j < len(rows) and rows[j]["archive"] == first["archive"]
                   and rows[j]["offset"] - end <= GAP_BYTES and end - first["offset"] < READ_BYTES):
                end = max(end, rows[j]["offset"] + rows[j]["length"])
                j += 1
            if first["archive"] != name:
                name = first["archive"]
                store, path = fs.FileSystem.from_uri(name)
                source = store.open_input_file(path)
            data = source.read_at(end - first["offset"], first["offset"])
            found = []
            for row in rows[i:j]:
                at = row["offset"] - first["offset"]
                kind, url, refers, payload = _parse(data[at:at + row["length"]])
                found.append((row["page_id"], url, kind, refers, payload))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), _RECORD_ARROW.types)], schema=_RECORD_ARROW)
            i = j


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` (any selection of its rows) names.

    Returns ``page_id, url, record_type, refers_to, payload``; a revisit has an empty payload.
    """
    ranges = index.select("archive", "offset", "length", "page_id",
                          F.floor(F.col("offset") / (8 * READ_BYTES)).alias("stretch"))
    return (ranges.repartition("archive", "stretch").sortWithinPartitions("archive", "offset")
            .drop("stretch").mapInArrow(_fetch, _RECORD))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write every page to archives, read them back, and report what each record holds."""
    index = write_archives(read_parquet(spark, base, "pages"), job_folder(spark, "web_archive"))
    records = store(read_records(index).select(
        "page_id", "record_type", "refers_to", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest")), "web_archive")
    held = (records.where("record_type = 'response'").dropDuplicates(["page_id"])
            .select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("held_bytes"),
                    F.col("payload_digest").alias("held_digest")))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    # Only revisits look for a holder; the other rows have no key to join on.
    revisits = (records.where("refers_to is not null").drop("payload_bytes", "payload_digest")
                .join(held, "refers_to")
                .withColumnsRenamed({"held_bytes": "payload_bytes", "held_digest": "payload_digest"}))
    return records.where("refers_to is null").select(columns).unionByName(revisits.select(columns))
