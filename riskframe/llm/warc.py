"""WARC archives: write pages as gzipped records and read them back in sequence.

Each record is one gzip member, so a reader inflates an archive in small steps,
frames every block by its Content-Length and checks the digests as it goes.
Pages with equal payloads are stored once; the others become revisit records.
Archives of other writers can be read too: they may hold further kinds of
records, ids that name no page, and records without digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.words import read_table
from riskframe.session import materialize, run_dir

CHUNK = 1 << 18
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload string, record_id string, refers_to_id string")
#: Holds a URL that no header line can hold as it is, percent-encoded.
RAW_URL = "X-Page-URL"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def urn_page(urn: str | None) -> int | None:
    """The page that an id names; null for ids of other writers."""
    number = re.fullmatch(r"<urn:page:(-?[0-9]+)>", urn or "")
    return int(number[1]) if number else None


def url_fields(url: str) -> list[tuple[str, str]]:
    """The URL as it is where a header line can hold it, else also percent-encoded as a whole."""
    plain = re.sub(r"[\x00-\x20\x7F-\xA0\u2028\u2029]", lambda c: quote(c[0]), url)
    return [("WARC-Target-URI", plain), *([(RAW_URL, quote(url, safe=""))] if plain != url else [])]


def target_url(fields: dict[str, str]) -> str | None:
    raw = fields.get(RAW_URL.lower())
    return fields.get("warc-target-uri") if raw is None else unquote(raw)


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 revisit: bool) -> bytes:
    """One compressed record; a revisit keeps the HTTP header and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", page_urn(page_id)),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("Content-Type", "application/http; msgtype=response"),
              ("WARC-Payload-Digest", f"sha1:{digest(payload)}"), ("WARC-Block-Digest", f"sha1:{digest(block)}")]
    if url is not None:
        fields += url_fields(url)
    if revisit:
        fields += [("WARC-Refers-To", page_urn(refers_to)), ("WARC-Profile", PROFILE)]
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", len(block))])
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + deflate.flush()


def inflate_members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The data of each gzip member in turn, inflated chunk by chunk."""
    rest = stream.read(CHUNK)
    while rest:
        inflate = zlib.decompressobj(31)

        def pieces() -> Iterator[bytes]:
            nonlocal rest
            while not inflate.eof:
                if not rest and not (rest := stream.read(CHUNK)):
                    raise ValueError("archive ends inside a record")
                yield inflate.decompress(rest)
                rest = inflate.unused_data if inflate.eof else b""

        yield pieces()
        rest = rest or stream.read(CHUNK)


def headers(raw: bytes) -> dict[str, str]:
    lines = raw.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def differs(stated: str | None, data: bytes) -> bool:
    """Whether a stated SHA-1 is not that of the data; other kinds of digests are not checked."""
    kind, _, value = (stated or "").partition(":")
    return kind.lower() == "sha1" and len(value) == 32 and value.upper() != digest(data)


def read_records(stream: BinaryIO) -> Iterator[dict]:
    """Every record of an archive, of any type; a wrong length or digest is an error.

    The payload of an HTTP message is what follows its header, that of other
    blocks is all of them. Revisits have none: their size is null unless the header states it.
    """
    for pieces in inflate_members(stream):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            if (piece := next(pieces, None)) is None:
                raise ValueError("record has no end of its header")
            data += piece
        fields = headers(bytes(data[:end]))
        name, size = fields.get("warc-record-id"), int(fields["content-length"])
        del data[:end + 4]
        for piece in pieces:
            data += piece
        block = bytes(data[:size])
        if len(data) != size + 4 or data[size:] != b"\r\n\r\n":
            raise ValueError(f"record {name} is not framed by its Content-Length")
        if differs(fields.get("warc-block-digest"), block):
            raise ValueError(f"record {name} has a wrong block digest")
        http, payload = {}, block
        if fields.get("content-type", "").lower().startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            http = headers(head)
        revisit = fields["warc-type"] == "revisit"
        # some writers state the digest of a chunked body after joining its chunks
        if not revisit and "transfer-encoding" not in http and differs(fields.get("warc-payload-digest"), payload):
            raise ValueError(f"record {name} has a wrong payload digest")
        stated = http.get("content-length", "")
        yield {"fields": fields, "revisit": revisit, "payload": None if revisit else payload,
               "payload_bytes": len(payload) if not revisit else int(stated) if stated.isdecimal() else None}


def file_system(folder: str):
    """The file system and path that a folder's URI names."""
    from pyarrow import fs

    uri = f"file://{folder[5:]}" if folder.startswith("file:/") and not folder.startswith("file://") else folder
    return fs.FileSystem.from_uri(uri)


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of pages with equal payloads, the one with the largest id; null for itself.

    Payloads under ``min_bytes`` are always stored. Only ids and digests are
    grouped; a row without an id is stored as it is.
    """
    sized = pages.withColumn("_sha", F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary")))
    long_enough = F.octet_length(F.coalesce("html", F.lit(""))) >= min_bytes
    keepers = sized.where(long_enough & F.col("page_id").isNotNull()).groupBy("_sha") \
        .agg(F.max("page_id").alias("_keeper"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    differs = long_enough & (F.col("page_id") != F.col("_keeper"))
    return sized.join(keepers, "_sha", "left").withColumn("refers_to", F.when(differs, F.col("_keeper"))) \
        .drop("_sha", "_keeper")


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives; returns their paths and record counts.

    A task writes a file under a name of its own and reports it only when done,
    so files of lost or repeated tasks are never read. A null page is empty.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(folder)
        store.create_dir(base, recursive=True)
        path, records = f"{base}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    out.write(write_record(page_id, url, html or b"", refers_to, refers_to is not None))
                    records += 1
        if records:
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
        else:
            store.delete_file(path)

    rows = mark_revisits(pages.select("page_id", "url", "html"), min_bytes).select(
        F.col("page_id").cast("long"), "url", F.col("html").cast("binary"), F.col("refers_to").cast("long"))
    return materialize(rows.mapInArrow(write, "path string, records long"), "warc-files")


def read_archives(files: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives that a table of paths names, one task for each archive.

    ``folder`` says which file system holds them. Records of all types are listed;
    ``page_id`` and ``refers_to`` are null where ``record_id`` and ``refers_to_id`` name no page.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("payload", pa.string()),
                            ("record_id", pa.string()), ("refers_to_id", pa.string())])
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            rows, held = [], 0
            with store.open_input_stream(path, compression=None) as stream:
                for record in read_records(stream):
                    fields = record["fields"]
                    payload = record["payload"].decode("utf-8", "replace") if with_payload and not record["revisit"] else None
                    rows.append({
                        "page_id": urn_page(fields.get("warc-record-id")), "url": target_url(fields),
                        "record_type": fields["warc-type"], "refers_to": urn_page(fields.get("warc-refers-to")),
                        "payload_bytes": record["payload_bytes"], "payload": payload,
                        "payload_digest": fields["warc-payload-digest"].removeprefix("sha1:") if "warc-payload-digest" in fields
                        else None if record["revisit"] else digest(record["payload"]),
                        "record_id": fields.get("warc-record-id"), "refers_to_id": fields.get("warc-refers-to")})
                    held += len(payload or "") + 200
                    if held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    spread = files.select("path").repartition(max(1, files.count()))
    return spread.mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all crawled pages, storing equal pages once, and list the records as read back."""
    folder = run_dir(spark, "warc")
    files = write_archives(read_table(spark, root, "pages"), folder)
    return read_archives(files, folder, with_payload=False) \
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
