"""Web pages as WARC records in ZIP packages, and a reader that never unpacks them.

A package is a ZIP file with stored (uncompressed) members: WARC files of single
gzipped records and indexes with the records' places. The reader finds the central
directory from the end of the file, in its ZIP64 form if there is one, works out where
the members' bytes lie, and reads only the indexes. Each record is then a byte range of
its package, so the records of one large package spread over many tasks.

Files are opened through Arrow's file systems, so packages can lie in any shared store.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refrain.llm.tables import saved
from refrain.session import fresh_dir

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
PACKAGE_BYTES = 256 << 20
# Equal payloads of at least this many bytes are stored once; the others refer to it.
REVISIT_BYTES = 1000
DATE = "1970-01-01T00:00:00Z"
# Records of one package that are at most this far apart are read in one request.
READ_BYTES = 8 << 20
UNPACK_BYTES = 64 << 10
# Unpacked records leave a task in batches of about this size.
BATCH_BYTES = 32 << 20


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path) if ":/" in path else f"file://{path}")


def _record(page: dict) -> bytes:
    """One gzipped WARC record; a revisit has the headers of its payload but not the payload."""
    payload = page["payload"] or b""
    revisit = page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    name = "" if page["id"] is None else page["id"]
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{name}>",
            f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{page['digest']}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if page["url"] is not None:
        head.append(f"WARC-Target-URI: {quote(page['url'], safe=';/?:@&=+$,#%~!*()')}")
    if revisit:
        head.append(f"WARC-Refers-To: <urn:page:{page['refers_to']}>")
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def _write(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write packages of bounded size and return their paths; a retried task writes new files."""
    pages = ({c: batch.column(c)[i].as_py() for c in batch.schema.names}
             for batch in batches for i in range(batch.num_rows))
    page = next(pages, None)
    store, root = _store(folder)
    while page is not None:
        name = f"{uuid.uuid4().hex}.wacz"
        store.create_dir(root, recursive=True)
        with store.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
            places, at = [], 0
            with package.open(zipfile.ZipInfo(RECORDS), "w", force_zip64=True) as records:
                while page is not None and at < PACKAGE_BYTES:
                    record = _record(page)
                    records.write(record)
                    places.append(json.dumps({"offset": at, "length": len(record)}))
                    at += len(record)
                    page = next(pages, None)
            package.writestr(zipfile.ZipInfo(INDEX), "\n".join(places))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])


def write_pages(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one WARC record per page below ``folder``; returns the table of package paths.

    Of pages with equal payloads of at least ``REVISIT_BYTES``, the one with the largest
    id is a response and the others revisit it. NULL html is an empty payload. Repeated
    rows give a record each, an empty table gives no package.
    """
    rows = pages.select(F.col(id).cast("long").alias("id"), F.col(url).cast("string").alias("url"),
                        F.coalesce(F.col(html).cast("string"), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Grouped by length too, so that the join below deals both sides anew and can split a hot payload.
    stored = (rows.where(F.length("payload") >= REVISIT_BYTES).groupBy("digest", F.length("payload").alias("n"))
              .agg(F.max("id").alias("stored_as")).select(F.col("digest").alias("same"), "stored_as"))
    refers = F.when(F.col("stored_as") != F.col("id"), F.col("stored_as")).alias("refers_to")
    return saved(rows.join(stored, F.col("digest") == F.col("same"), "left")
                 .select("id", "url", "payload", "digest", refers)
                 .mapInArrow(lambda batches: _write(folder, batches), "path string"), "packages")


def members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Place and size of every stored member, from the central directory of a ZIP file."""
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no end of central directory: not a ZIP file")
    length, offset = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        length, offset = struct.unpack_from("<QQ", file.read(56), 40)
    file.seek(offset)
    directory, at, found = file.read(length), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra, stop = at + 46 + name_size, at + 46 + name_size + extra_size
        while extra < stop:
            kind, width = struct.unpack_from("<HH", directory, extra)
            if kind == 1:  # ZIP64: 8-byte values for the fields that are full, in this order
                large = iter(struct.unpack_from(f"<{width // 8}Q", directory, extra + 4))
                full = next(large) if full == 0xFFFFFFFF else full
                packed = next(large) if packed == 0xFFFFFFFF else packed
                header = next(large) if header == 0xFFFFFFFF else header
            extra += 4 + width
        if method == 0:
            file.seek(header + 26)
            own_name, own_extra = struct.unpack("<HH", file.read(4))
            found[name] = header + 30 + own_name + own_extra, packed
        at = stop + comment_size
    return found


def cuts(package: BinaryIO, size: int) -> Iterator[tuple[int, int]]:
    """Byte ranges that together hold all records of a package, cut where its indexes say that a record begins or ends.

    Index lines are JSON, after a key and a time in usual indexes. Records that no line
    names lie in the ranges between; a member without any line is one range.
    """
    found = members(package, size)
    stored = {name.removeprefix("archive/"): place for name, place in found.items()
              if name.startswith("archive/") and name.endswith(".gz")}
    marks = {name: {0, length} for name, (_, length) in stored.items()}
    for name, (begin, length) in found.items():
        if not re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", name):
            continue
        package.seek(begin)
        index = package.read(length)
        for line in (gzip.decompress(index) if name.endswith(".gz") else index).splitlines():
            entry = json.loads(line[line.index(b"{"):]) if b"{" in line else {}
            # Without a file name, a line speaks of the only member.
            member = entry.get("filename", next(iter(stored)) if len(stored) == 1 else None)
            if member in marks and "offset" in entry and "length" in entry:
                marks[member] |= {int(entry["offset"]), int(entry["offset"]) + int(entry["length"])}
    for name, places in marks.items():
        places = sorted(places)
        yield from ((stored[name][0] + a, b - a) for a, b in zip(places, places[1:]))


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per range of records: package, place, length."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, name = _store(path)
            with store.open_input_file(name) as file:
                ranges = np.array(list(cuts(file, file.size())), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(ranges), pa.string()), pa.array(ranges[:, 0]),
                                              pa.array(ranges[:, 1])], ["path", "offset", "length"])


def _unpacked(file: pa.NativeFile, begin: int, stop: int) -> Iterator[bytes]:
    """The records in a byte range of gzip members, read and unpacked piece by piece."""
    unpacker, parts = zlib.decompressobj(wbits=31), []
    while begin < stop:
        data, at = file.read_at(min(READ_BYTES, stop - begin), begin), 0
        if not data:
            raise EOFError(f"the package ends {stop - begin} bytes too early")
        begin += len(data)
        while at < len(data):
            piece = data[at:at + UNPACK_BYTES]
            parts.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts = zlib.decompressobj(wbits=31), []


def _hex(digest: str | None) -> str | None:
    """A SHA-1 digest in hexadecimal; archives often hold it in base 32."""
    if digest is None or not digest.startswith("sha1:"):
        return None
    digest = digest.removeprefix("sha1:")
    return base64.b32decode(digest).hex() if len(digest) == 32 else digest.lower()


def _parse(record: bytes) -> dict:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {name.lower(): value.strip() for name, _, value in
              (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])}
    http, payload = b"", rest[:int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    size = re.search(rb"(?i)\ncontent-length: *(\d+)", http)
    number = lambda field: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(field, ""))) else None
    return {
        "id": number("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
        "payload_bytes": len(payload) if not revisit else int(size[1]) if size else None,
        "payload_digest": _hex(fields.get("warc-payload-digest")) if revisit else hashlib.sha1(payload).hexdigest(),
        "refers_to": number("warc-refers-to"), "payload": None if revisit else payload}


RECORD = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()),
                    ("payload", pa.binary())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read records by byte range; neighbours in a package share one request."""
    for batch in batches:
        ranges = sorted(zip(*(batch.column(c).to_pylist() for c in ("path", "offset", "length"))))
        at = 0
        while at < len(ranges):
            path, begin, length = ranges[at]
            stop, last = begin + length, at + 1
            while last < len(ranges) and ranges[last][:2] == (path, stop) and stop - begin < READ_BYTES:
                stop, last = stop + ranges[last][2], last + 1
            store, name = _store(path)
            with store.open_input_file(name) as file:
                rows, size = [], 0
                for record in _unpacked(file, begin, stop):
                    rows.append(_parse(record))
                    size += len(record)
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD)
            at = last


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of the packages named in column ``path``, from all gzipped members below ``archive/``.

    ``id, url, record_type, payload_bytes, payload_digest, refers_to, payload``; a
    revisit has no payload, its size and digest are those of the one it refers to.
    ``id`` and ``refers_to`` are NULL for records that ``write_pages`` didn't write.
    A path given twice is read twice; no paths give no rows. The more bytes, the more
    tasks read; only a member that no index cuts up is read by a single one.
    """
    places = saved(packages.mapInArrow(_locate, "path string, offset long, length long"), "record-places")
    total = places.agg(F.sum("length")).first()[0] or 0
    stretch = min(READ_BYTES, total // (4 * packages.sparkSession.sparkContext.defaultParallelism) + 1)
    # A number of tasks keeps adaptive execution from merging them: places are small, what they stand for isn't.
    spread = places.repartition(total // (4 * stretch) + 1, "path", F.floor(F.col("offset") / stretch))
    return spread.mapInArrow(_read, "id long, url string, record_type string, payload_bytes long, "
                                    "payload_digest string, refers_to long, payload binary")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to WARC packages and read every record back."""
    pages = spark.read.parquet(f"{base.rstrip('/')}/pages.parquet")
    return read_packages(write_pages(pages, fresh_dir(spark, "warc"))).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
