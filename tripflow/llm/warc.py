"""Web archives: write pages as WARC records and read them back sequentially."""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.common import stored, with_membership

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
CHUNK = 1 << 20
PAGE_URI = "urn:page:"


def find_revisits(pages: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """Columns ``id url body digest refers_to``: the smallest id with the same large enough body.

    ``refers_to`` is null for the first page of each body.  Only pages whose digest recurs
    are shuffled.
    """
    body = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("body")).withColumn(
        "digest", F.sha2("body", 256)
    )
    repeated = stored(
        rows.where(F.octet_length("body") >= MIN_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count("*").alias("pages"))
        .where("pages > 1")
        .select("digest", "first"),
        "repeated-payloads",
    )
    split = with_membership(rows, F.col("digest"), repeated.select("digest"), "suspect")
    compared = split.where("suspect").join(repeated, "digest", "left")
    refers_to = F.when(F.col("first") != F.col("id"), F.col("first"))
    compared = compared.select("id", "url", "body", "digest", refers_to.alias("refers_to"))
    alone = split.where("not suspect").select("id", "url", "body", "digest")
    return alone.withColumn("refers_to", F.lit(None).cast(rows.schema["id"].dataType)).unionByName(compared)


def record(page_id, url: str | None, body: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit that names the first response."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(body)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + body
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URI}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "WARC-Refers-To": None if refers_to is None else f"<{PAGE_URI}{refers_to}>",
        "WARC-Profile": None
        if refers_to is None
        else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8") + b"\r\n" + block + b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    level: int = 3,
) -> DataFrame:
    """Write every page to archives in ``folder``, one gzip member per record.

    ``folder`` is a URI or path that all executors reach.  Each task starts a new archive
    after about 1 GiB.  Returns the list of archives, ``path`` and ``records``.  Read only
    files on that list: a task that was lost midway leaves a file that is not on it.
    Null html counts as an empty payload; a null url or id leaves the field out or empty.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, records, done = None, None, 0, []
        for batch in batches:
            for page_id, url, body, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    path, records = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(path, compression=None)
                packer = zlib.compressobj(level, wbits=31)
                member = record(page_id, url, body.encode("utf-8", "replace"), digest, refers_to, date)
                out.write(packer.compress(member) + packer.flush())
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = done.append((path, records))
        if out is not None:
            out.close()
            done.append((path, records))
        if done:
            names, counts = zip(*done, strict=True)
            yield pa.RecordBatch.from_pydict({"path": names, "records": counts})

    rows = find_revisits(pages, id_col, url_col, html_col)
    return stored(rows.mapInArrow(write, "path string, records long"), "archive-list")


def members(stream: BinaryIO) -> Iterator[bytes]:
    """Decompressed gzip members of a file, one after the other, read in chunks."""
    waiting = stream.read(CHUNK)
    while waiting:
        unpacker, parts = zlib.decompressobj(wbits=31), []
        while waiting and not unpacker.eof:
            parts.append(unpacker.decompress(waiting))
            waiting = unpacker.unused_data or stream.read(CHUNK)
        if not unpacker.eof:
            raise ValueError("the archive ends inside a record")
        yield b"".join(parts)


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields (lower-case names) and block, framed by Content-Length."""
    head, found, rest = member.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or not found or length < 0 or rest[length:] != b"\r\n\r\n":
        raise ValueError("not a WARC record")
    return fields, rest[:length]


def read_archives(archives: DataFrame, root: str) -> DataFrame:
    """All records of the listed archives, one task per archive.

    ``root`` is the URI under which they were written.  Returns ``page_id``, ``url``,
    ``payload`` (null for revisits), ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``intact``: whether the block, and a response's payload, match their digests.
    """

    def number(uri: str | None):
        digits = (uri or "").strip("<>").removeprefix(PAGE_URI)
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(root)
        rows, size = [], 0
        for batch in batches:
            for path in batch["path"].to_pylist():
                with store.open_input_stream(path, compression=None) as stream:
                    for fields, block in map(parse_record, members(stream)):
                        kind = fields["warc-type"]
                        http, _, body = block.partition(b"\r\n\r\n")
                        digest = fields["warc-payload-digest"].removeprefix("sha256:")
                        intact = hashlib.sha256(block).hexdigest() == fields["warc-block-digest"].removeprefix("sha256:")
                        if kind == "response":
                            intact = intact and hashlib.sha256(body).hexdigest() == digest
                        length = int(re.search(rb"(?i)content-length: *(\d+)", http)[1])
                        rows.append(
                            {
                                "page_id": number(fields["warc-record-id"]),
                                "url": fields.get("warc-target-uri"),
                                "payload": body if kind == "response" else None,
                                "payload_bytes": length,
                                "payload_digest": digest,
                                "record_type": kind,
                                "refers_to": number(fields.get("warc-refers-to")),
                                "intact": intact,
                            }
                        )
                        size += len(body)
                        if size >= 8 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORDS)

    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(
        read,
        "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
        "record_type string, refers_to long, intact boolean",
    )


RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("intact", pa.bool_()),
    ]
)
