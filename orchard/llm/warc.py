"""Web archives: writing WARC files and reading them back record by record.

Every record is its own gzip member, so a reader can start at any record.  Payloads that
repeat are stored once as a ``response``; the others become ``revisit`` records that name it.
Files go through ``pyarrow.fs``, so they can lie in any shared store that it reaches.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import staging_path
from orchard.sources.tables import staged

CHUNK = 1 << 16
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit without the payload."""
    block = _HTTP % len(payload) + (b"" if refers_to else payload)
    head = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>",
            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": "".join(uri.split()),
            "Content-Type": "application/http; msgtype=response",
            "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "WARC-Block-Digest": f"sha1:{payload_digest(block)}"}
    if refers_to:
        head |= {"WARC-Refers-To": f"<{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head.items() if v), f"Content-Length: {len(block)}", "", ""]
    deflate = zlib.compressobj(6, wbits=31)
    return deflate.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + deflate.flush()


@dataclass
class Record:
    """A record's header fields (names in lower case) and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def http(self) -> tuple[dict[str, str], bytes]:
        """The HTTP header fields and the payload that follows them."""
        head, _, payload = self.block.partition(b"\r\n\r\n")
        return _fields(head), payload


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(stream) -> Iterator[Record]:
    """The records of a compressed archive, one at a time.

    Memory holds one record and one chunk.  A damaged file raises ``ValueError``: a member
    that ends early, a length that does not match, or a block that differs from its digest.
    """
    data = stream.read(CHUNK)
    while data:
        inflate, text = zlib.decompressobj(wbits=31), bytearray()
        while not inflate.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            try:
                text += inflate.decompress(data)
            except zlib.error as error:
                raise ValueError(f"not a gzip member: {error}") from error
            data = inflate.unused_data if inflate.eof else stream.read(CHUNK)
        end = text.find(b"\r\n\r\n")
        fields = _fields(bytes(text[:max(end, 0)]))
        if not text.startswith(b"WARC/") or not fields.get("content-length", "").isdigit():
            raise ValueError("not a WARC record")
        block = bytes(text[end + 4:end + 4 + int(fields["content-length"])])
        if len(text) != end + 8 + int(fields["content-length"]) or not text.endswith(b"\r\n\r\n"):
            raise ValueError("the content length does not match the record")
        digest = fields.get("warc-block-digest")
        if digest and digest != f"sha1:{payload_digest(block)}":
            raise ValueError("the block differs from its digest")
        yield Record(fields, block)
        data = data or stream.read(CHUNK)


def _record_id(key: int | None) -> str:
    return f"urn:uuid:{uuid.UUID(int=(key or 0) % (1 << 64) + ((key is None) << 64))}"


def _key(record_id: str) -> int | None:
    number = uuid.UUID(record_id.strip("<>")).int
    return None if number >> 64 else number - ((number >> 63) << 64)


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", uri: str = "url", payload: str = "html",
                   smallest_shared: int = 0) -> DataFrame:
    """Write one archive per task into ``folder``; returns (path, records) per archive.

    Of records with equal payloads of at least ``smallest_shared`` bytes, those with the
    smallest id are responses and the others revisit it.  A null payload is empty.  Each
    attempt at a task writes a file of its own name and only finished attempts are listed, so
    lost executors leave no half-written or doubled records in the result.
    """
    rows = pages.select(F.col(id).cast("long").alias("id"), F.coalesce(F.col(uri).cast("string"), F.lit("")).alias("uri"),
                        F.coalesce(F.col(payload), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    # Written before it is joined back, so that the join can split the rows of a payload that repeats a lot.
    shared = staged(rows.filter(F.octet_length("payload") >= smallest_shared).groupBy("digest")
                    .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest", "first"), "shared")
    first = F.when(F.col("id") > F.col("first"), F.col("first")).alias("first")
    marked = rows.join(shared, "digest", "left").select("id", "uri", "payload", first)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        out, path, n = None, f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            for key, target, body, first in zip(*batch.columns):
                if out is None:
                    store.create_dir(root, recursive=True)
                    out = store.open_output_stream(path, compression=None)
                out.write(record_bytes(_record_id(key.as_py()), target.as_py(), body.as_py(),
                                       None if first.as_py() is None else _record_id(first.as_py())))
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path.rsplit("/", 1)[1]], "records": [n]})

    return staged(marked.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of the listed archives, with every digest checked.

    (id, uri, record_type, payload_bytes, payload_digest, refers_to, payload) per record.  A
    revisit has no payload of its own; its length and digest are those of the full payload.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder)
        names = ["id", "uri", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        schema = pa.schema(list(zip(names, kinds)))
        rows, held = [], 0
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_stream(f"{root}/{path}", compression=None) as stream:
                    for record in read_records(stream):
                        http, payload = record.http
                        fields, refers = record.fields, record.fields.get("warc-refers-to")
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        if not refers and (len(payload) != int(http["content-length"]) or digest != payload_digest(payload)):
                            raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
                        rows.append((_key(fields["warc-record-id"]), fields.get("warc-target-uri", ""), fields["warc-type"],
                                     int(http["content-length"]), digest, refers and _key(refers), None if refers else payload))
                        held += len(payload) + 200
                        if held > 1 << 24:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema=schema)
                            rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema=schema)

    files = archives.select("path").repartition(max(archives.sparkSession.sparkContext.defaultParallelism, 1), "path")
    return files.mapInArrow(read, "id long, uri string, record_type string, payload_bytes long, payload_digest string, "
                                  "refers_to long, payload binary")


def archive_round_trip(pages: DataFrame, **columns) -> DataFrame:
    """Write ``pages`` to archives in the shared folder and read all of them back."""
    folder = staging_path(pages.sparkSession, "warc")
    if "://" not in folder and not folder.startswith("/"):
        folder = folder.replace("file:", "file://", 1)
    return read_archives(write_archives(pages, folder, **columns), folder)
