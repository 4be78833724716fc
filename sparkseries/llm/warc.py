"""Web archives (WARC) with an index, and reads of selected records by byte range.

Writing gives one gzip member per record, so each can be read alone, and an index
row with its file, offset, length, URL and digest.  The index is a Parquet table
that names only files of tasks that finished; files of lost tasks are ignored.
Reading starts from index rows: they are sorted by place, and neighbouring
records are fetched in one read.

Of pages with equal payloads the one with the largest id is stored; the others
become revisit records, which hold headers only.  Null payloads are empty.  A page
without an id is stored in full only if no equal page has an id.  Rows that repeat
the stored page's id are stored again.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkseries.llm.text import read_text_table
from sparkseries.sources.workspace import new_run_dir

FILE_BYTES = 1 << 30
# Records less than this apart are fetched together, up to the size of one read.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20

INDEX = "page_id long, url string, record_type string, digest string, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def build_record(page_id, url: str | None, payload: bytes, refers_to, revisit: bool, date: str) -> tuple[bytes, str]:
    """An archive record and its payload's digest."""
    digest = sha1_base32(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: {record_id(page_id)}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if revisit:
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        head.append(f"WARC-Refers-To: {record_id(refers_to)}")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n", digest


def parse_record(record: bytes) -> dict:
    """Fields of a record; its payload is None for a revisit."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    page = lambda name: int(x) if (x := fields.get(name, "<urn:page:>")[10:-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {
        "page_id": page("WARC-Record-ID"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else sha1_base32(payload),
        "payload": None if revisit else payload,
    }


def write_archive(
    pages: DataFrame, folder: str, smallest_revisit: int = 0, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> DataFrame:
    """Write the pages below the new ``folder`` and return the index, read back from there.

    Payloads of fewer than ``smallest_revisit`` bytes are always stored.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("same", F.unhex(F.sha2("payload", 256)))
    copies = rows.where(F.length("payload") >= smallest_revisit).groupBy("same")
    copies = copies.agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).where("n > 1 AND stored IS NOT NULL")
    marked = rows.join(copies.select("same", "stored"), "same", "left").select(
        "page_id", "url", "payload", "stored", (F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))).alias("revisit")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        out, path, at = None, "", 0
        for b in batches:
            found = []
            for x in b.to_pylist():
                if out is None or at >= FILE_BYTES:
                    if out:
                        out.close()
                    path, at = f"{folder}/archive/{uuid.uuid4().hex}.warc.gz", 0
                    store, place = fs.FileSystem.from_uri(path)
                    store.create_dir(place.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(place, compression=None)
                record, digest = build_record(x["page_id"], x["url"], x["payload"], x["stored"], x["revisit"], date)
                packer = zlib.compressobj(4, wbits=31)
                data = packer.compress(record) + packer.flush()
                out.write(data)
                kind = "revisit" if x["revisit"] else "response"
                found.append((x["page_id"], x["url"], kind, digest, path, at, len(data)))
                at += len(data)
            names = [c.split()[0] for c in INDEX.split(", ")]
            kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.record_batch([pa.array([r[i] for r in found], k) for i, k in enumerate(kinds)], names)
        if out:
            out.close()

    marked.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that the given index rows point at."""

    def fetch(rows: list[dict]) -> pa.RecordBatch:
        store, place = fs.FileSystem.from_uri(rows[0]["file"])
        with store.open_input_file(place) as source:
            source.seek(rows[0]["offset"])
            data = source.read(rows[-1]["offset"] + rows[-1]["length"] - rows[0]["offset"])
        out = []
        for r in rows:
            at = r["offset"] - rows[0]["offset"]
            out.append(parse_record(zlib.decompress(data[at : at + r["length"]], wbits=31)) | {"url": r["url"]})
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        names = [c.split()[0] for c in RECORD.split(", ")]
        return pa.record_batch([pa.array([x[n] for x in out], k) for n, k in zip(names, kinds)], names)

    def read(batches):
        near: list[dict] = []
        for b in batches:
            for r in b.to_pylist():
                if near:
                    first, last = near[0], near[-1]
                    gap = r["offset"] - last["offset"] - last["length"]
                    if r["file"] != first["file"] or gap > GAP_BYTES or r["offset"] + r["length"] - first["offset"] > READ_BYTES:
                        yield fetch(near)
                        near = []
                near.append(r)
        if near:
            yield fetch(near)

    places = index.select("url", "file", "offset", "length").repartitionByRange("file", "offset")
    return places.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to an archive and read back from it."""
    index = write_archive(read_text_table(spark, folder, "pages"), new_run_dir(spark, "warc"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
