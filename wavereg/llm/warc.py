"""Write web pages as WARC archives and read archives back, damaged ones too.

Archives are gzip files with one member for each record.  Of pages with equal
payloads one is stored as ``response`` and the others as ``revisit`` records
that refer to it.

The reader checks every record: the member's own checksum, the header, the
length and the payload's digest.  After a failed check it searches for the
next gzip member or ``WARC/`` line, goes on from there, and reports the bytes
between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import beside, load, new_file, open_file, slices, stored
from ..session import work_dir

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
CHUNK = 1 << 20
RECORD = ("file string, offset long, length long, kind string, page_id long, url string, refers_to long, "
          "payload_bytes long, payload_digest string, payload binary, problem string")


# ---------------------------------------------------------------- writing

def with_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Pages with ``payload`` (the html in UTF-8; empty for null),
    ``payload_digest`` and ``refers_to``.

    ``refers_to`` is the largest page_id with the same payload, and null for
    that page itself, for payloads below ``least_bytes`` and for those that
    occur once.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha1("payload"))
    repeated = pages.filter(F.length("payload") >= least_bytes).groupBy("payload_digest") \
        .agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return beside(pages, repeated, "payload_digest") \
        .withColumn("refers_to", F.when(F.col("page_id") != F.col("kept"), F.col("kept"))).drop("kept")


def record_bytes(page_id, url, payload: bytes, digest: str, refers_to) -> bytes:
    """One record.  Revisits hold the HTTP header alone; their digest and
    payload length are those of the full payload."""
    revisit = refers_to is not None
    block = HTTP if revisit else HTTP + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("Content-Type", "application/http; msgtype=response"),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
              ("Payload-Length", str(len(payload)))]
    if url is not None:
        fields.append(("WARC-Target-URI", "".join(url.splitlines())))
    if revisit:
        fields += [("WARC-Refers-To", f"<urn:page:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", str(len(block)))])
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``with_revisits`` rows, one archive for each task, and return
    (file, records, bytes) of the archives."""
    def write(batches):
        out = None
        records = size = 0
        for batch in slices(batches):
            for row in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "payload_digest", "refers_to"))):
                if out is None:
                    path, out = new_file(folder, ".warc.gz")
                z = zlib.compressobj(6, wbits=31)
                member = z.compress(record_bytes(*row)) + z.flush()
                out.write(member)
                records, size = records + 1, size + len(member)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [path], "records": [records], "bytes": [size]})
    return stored(pages.mapInArrow(write, "file string, records long, bytes long"), "warc-files")


# ---------------------------------------------------------------- reading

class _Bytes:
    """A forward-only view of a stream that holds only what is in use."""

    def __init__(self, stream):
        self.stream, self.data, self.start, self.ended = stream, b"", 0, False

    def more(self) -> bool:
        chunk = b"" if self.ended else self.stream.read(CHUNK)
        self.ended = not chunk
        self.data += chunk
        return not self.ended

    def at(self, place: int, length: int) -> bytes:
        while self.start + len(self.data) < place + length and self.more():
            pass
        return self.data[place - self.start:place - self.start + length]

    def forget(self, place: int) -> None:
        """Nothing before ``place`` is needed again."""
        if place - self.start >= CHUNK:
            self.data, self.start = self.data[place - self.start:], place

    def find(self, place: int) -> int | None:
        """The next place from ``place`` on where a record may start."""
        while True:
            found = [x for x in (self.data.find(m, place - self.start) for m in (MEMBER, VERSION)) if x >= 0]
            if found:
                return self.start + min(found)
            place = max(place, self.start + len(self.data) - len(VERSION) + 1)
            self.forget(place)
            if not self.more():
                return None


def _member(source: _Bytes, place: int) -> tuple[bytes, int]:
    """The unpacked gzip member at ``place`` and its packed length."""
    z, parts, at, size = zlib.decompressobj(wbits=31), [], place, 4096
    while not z.eof:
        chunk = source.at(at, size)
        if not chunk:
            raise ValueError("member cut off")
        parts.append(z.decompress(chunk))
        at += len(chunk) - len(z.unused_data)
        size = min(2 * size, CHUNK)
    return b"".join(parts), at - place


def _plain(source: _Bytes, place: int) -> tuple[bytes, int]:
    """The unpacked record at ``place`` and its length."""
    size = 4096
    while (end := (head := source.at(place, size)).find(b"\r\n\r\n")) < 0:
        if len(head) < size or size > CHUNK:
            raise ValueError("header without end")
        size *= 2
    length = end + 4 + int(_fields(head[:end])["content-length"]) + 4
    return source.at(place, length), length


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def _page(urn: str | None) -> int | None:
    last = (urn or "").strip("<>").rpartition(":")[2]
    return int(last) if last.lstrip("-").isdigit() else None


def parse_record(record: bytes) -> dict:
    """The checked fields of one record; ValueError says what is wrong."""
    head, _, rest = record.partition(b"\r\n\r\n")
    if not head.startswith(VERSION):
        raise ValueError("no version line")
    f = _fields(head)
    length = int(f.get("content-length", "-1"))
    if length < 0 or len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError("length differs")
    payload = rest[:length].partition(b"\r\n\r\n")[2] if f.get("content-type", "").startswith("application/http") else rest[:length]
    digest, kind = f.get("warc-payload-digest", ""), f.get("warc-type", "")
    said = base64.b32decode(digest[5:]).hex() if digest.startswith("sha1:") else None
    if kind != "revisit" and said and hashlib.sha1(payload).hexdigest() != said:
        raise ValueError("digest differs")
    whole = kind != "revisit"
    return {"kind": kind, "page_id": _page(f.get("warc-record-id")), "url": f.get("warc-target-uri"),
            "refers_to": _page(f.get("warc-refers-to")), "payload": payload if whole else None,
            "payload_digest": said or (hashlib.sha1(payload).hexdigest() if whole else None),
            "payload_bytes": len(payload) if whole else int(f.get("payload-length", 0)), "problem": None}


def read_records(stream) -> Iterator[dict]:
    """Every sound record of an archive in order, and a row of kind ``gap``
    for each run of bytes that belongs to none."""
    source, place, gap, problem = _Bytes(stream), 0, None, None
    nothing = dict.fromkeys(("page_id", "url", "refers_to", "payload", "payload_digest", "payload_bytes"))
    while source.at(place, 1):
        try:
            record, length = (_member if source.at(place, 3) == MEMBER else _plain)(source, place)
            row = parse_record(record)
        except (ValueError, KeyError, zlib.error) as e:
            gap, problem = (place, str(e)) if gap is None else (gap, problem)
            following = source.find(place + 1)
            if following is None:
                break
            place = following
            continue
        if gap is not None:
            yield {**nothing, "kind": "gap", "offset": gap, "length": place - gap, "problem": problem}
            gap = None
        yield {**row, "offset": place, "length": length}
        place += length
        source.forget(place)
    if gap is not None:
        yield {**nothing, "kind": "gap", "offset": gap, "length": source.start + len(source.data) - gap, "problem": problem}


def read_archives(files: DataFrame) -> DataFrame:
    """The records and gaps of the archives that column ``file`` names; one
    task reads an archive from start to end, a record at a time."""
    def read(batches):
        for batch in batches:
            for file in batch.column("file").to_pylist():
                rows, size = [], 0
                with open_file(file) as stream:
                    for row in read_records(stream):
                        rows.append({"file": file, **row})
                        size += len(row["payload"] or b"")
                        if size > 8 * CHUNK or len(rows) >= 2000:
                            yield _batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows)
    n = max(1, files.count())
    return files.select("file").repartitionByRange(n, "file").mapInArrow(read, RECORD)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, types[t]) for n, t in (x.split() for x in RECORD.split(", "))])
    return pa.RecordBatch.from_pylist(rows, schema=schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every stored page to WARC archives and list their records as
    read back from the archives."""
    pages = with_revisits(load(spark, data_dir, "pages"))
    files = write_archives(pages, work_dir(spark, "warc"))
    return read_archives(files).filter("kind in ('response', 'revisit')") \
        .select("page_id", "payload_bytes", "payload_digest", F.col("kind").alias("record_type"), "refers_to")
