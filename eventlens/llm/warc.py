"""Web archives from page tables and back, with payloads of any size in chunks.

Records travel as rows of (page_id, chunk number, bytes), so neither writing nor reading holds a whole payload. While
reading, every chunk row carries the SHA-1 of the payload up to its end; the last one is the digest of the record.
Of pages with equal payloads one is stored, and the others refer to it with a revisit record.

Files are gzip-compressed WARC 1.1, a member for each record. A page id is kept in the record id, `<urn:page:ID>`; a
revisit also states the size of the payload it stands for, in the extension field `WARC-Payload-Length`.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.files import open_read, open_write
from eventlens.llm.shared import written
from eventlens.session import scratch_path

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 16 << 20
# Responses without a known time carry this one.
NO_DATE = "1970-01-01T00:00:00Z"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def chunk_table(pages: DataFrame, least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunk rows of all pages: (page_id, url, payload_bytes, sha1, refers_to, chunk_no, chunk).

    The page with the least id of those with equal payloads of at least `least_bytes` bytes has chunks; the others
    have one empty row that names it in refers_to.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
    sizes = rows.select("page_id", "sha1", F.octet_length("payload").alias("n")).where(F.col("n") >= least_bytes)
    first = sizes.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    joined = rows.join(written(first, "shared-payloads"), "sha1", "left")
    refers = F.when(F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    size = F.octet_length("payload")
    last = F.when(refers.isNull(), F.ceil(size / chunk_bytes) - 1).otherwise(0)
    numbered = joined.select("page_id", "url", size.cast("long").alias("payload_bytes"), "sha1", refers.alias("refers_to"), "payload",
                             F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(last, F.lit(0).cast("long")))).alias("chunk_no"))
    part = F.substring("payload", (F.col("chunk_no") * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes))
    return numbered.select("page_id", "url", "payload_bytes", "sha1", "refers_to", "chunk_no",
                           F.when(F.col("refers_to").isNull(), part).otherwise(F.lit(b"")).alias("chunk"))


def record_head(page_id: int | None, url: str | None, payload_bytes: int, digest: str, refers_to: int | None) -> bytes:
    """Everything of a record before its payload."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http += f"Content-Length: {payload_bytes}\r\n\r\n".encode()
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", name(page_id)), ("WARC-Date", NO_DATE)]
    if url:
        # white space and control characters would break the header
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    fields.append(("WARC-Payload-Digest", f"sha1:{digest}"))
    if refers_to is not None:
        fields += [("WARC-Refers-To", name(refers_to)), ("WARC-Payload-Length", str(payload_bytes)),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(http) + (payload_bytes if refers_to is None else 0)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + http


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write one archive for each partition of `pages` and return the list of them (path, n_records).

    A null payload is empty; a page without id gets a record without one; repeated rows are written each. An archive
    belongs to the result only if it is listed, so what a lost or repeated task leaves behind does no harm.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, n = f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", 0
        with open_write(path) as f:
            member = None
            for batch in batches:
                heads = zip(*(batch.column(k).to_pylist() for k in range(6)))
                for (page_id, url, size, sha1, refers_to, chunk_no), chunk in zip(heads, batch.column(6)):
                    if chunk_no == 0:
                        if member:
                            f.write(member.compress(b"\r\n\r\n") + member.flush())
                        member = zlib.compressobj(3, wbits=31)
                        f.write(member.compress(record_head(page_id, url, size, _base32(bytes.fromhex(sha1)), refers_to)))
                        n += 1
                    f.write(member.compress(chunk.as_buffer()))
            if member:
                f.write(member.compress(b"\r\n\r\n") + member.flush())
        yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    return written(chunk_table(pages, least_bytes, chunk_bytes).mapInArrow(write, "path string, n_records long"), "archives")


def _fields(f) -> dict[str, str]:
    """Header lines up to the empty one; names in lower case."""
    out = {}
    while line := f.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        out[name.strip().lower()] = value.strip()
    return out


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def read_chunks(stream, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """(page_id, record_type, refers_to, chunk_no, chunk, bytes so far, digest so far, last) of an open archive."""
    with gzip.GzipFile(fileobj=stream) as f:
        while version := f.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            head = _fields(f)
            left = int(head["content-length"])
            begun = f.tell()
            f.readline()
            _fields(f)
            left -= f.tell() - begun
            page_id, kind, refers_to = _page(head.get("warc-record-id")), head["warc-type"], _page(head.get("warc-refers-to"))
            stated = head.get("warc-payload-digest", "").removeprefix("sha1:")
            if kind == "revisit":
                yield page_id, kind, refers_to, 0, b"", int(head["warc-payload-length"]), stated, True
                continue
            sha1, size, number = hashlib.sha1(), 0, 0
            while True:
                chunk = f.read(min(chunk_bytes, left))
                if len(chunk) < min(chunk_bytes, left):
                    raise ValueError(f"the archive ends inside page {page_id}")
                sha1.update(chunk)
                size, left = size + len(chunk), left - len(chunk)
                digest = _base32(sha1.digest())
                if not left and digest != stated:
                    raise ValueError(f"the payload of page {page_id} doesn't match its digest")
                yield page_id, kind, refers_to, number, chunk, size, digest, not left
                number += 1
                if not left:
                    break


def read_archives(archives: DataFrame, payloads: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of archives listed by `write_archives`.

    Columns: page_id, record_type, refers_to, chunk_no, chunk, payload_bytes and payload_digest up to the end of the
    chunk, last. Without `payloads` only the last row of each record is returned, and its chunk is null.
    """
    names = ["page_id", "record_type", "refers_to", "chunk_no", "chunk", "payload_bytes", "payload_digest", "last"]
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in batches:
            for path in paths.column(0).to_pylist():
                rows, size = [], 0
                with open_read(path) as f:
                    for row in read_chunks(f, chunk_bytes):
                        if payloads:
                            rows.append(row)
                            size += len(row[4])
                        elif row[-1]:
                            rows.append((*row[:4], None, *row[5:]))
                        if size > BATCH_BYTES or len(rows) >= 50_000:
                            yield batch(rows)
                            rows, size = [], 0
                yield batch(rows)

    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, "page_id long, record_type string, refers_to long, chunk_no long, chunk binary, "
                                   "payload_bytes long, payload_digest string, last boolean")


def archive_table(pages: DataFrame) -> DataFrame:
    """Write `pages` as archives in the shared folder and read back one row for each record."""
    return read_archives(write_archives(pages, scratch_path(pages.sparkSession, "archives-warc")), payloads=False)
