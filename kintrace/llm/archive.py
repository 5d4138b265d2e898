"""Web page archives: WARC records in ZIP packages, written and read by range.

A package is an uncompressed ZIP file with a member archive/data.warc.gz, in which
every record is a gzip member of its own, and an index indexes/index.cdxj with the
place of every record.  A reader needs the ZIP directories and the index to fetch
any record; nothing is extracted.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kintrace.llm.common import stored

# A package is closed, and a batch of records passed on, beyond about this size.
PACKAGE_BYTES = 64 << 20
BATCH_BYTES = 16 << 20
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("path string, record_type string, record_id string, url string, refers_to string, payload_digest string, "
           "payload_bytes long, intact boolean, payload binary")


def _record(page_id: int, url: str | None, payload: bytes, response: int, date: str) -> tuple[bytes, dict]:
    revisit = response != page_id
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = HTTP_HEAD if revisit else HTTP_HEAD + payload
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if revisit:
        head |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{response}>"}
    head |= {"WARC-Payload-Digest": f"sha1:{digest}", "X-Payload-Length": len(payload),
             "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 4, mtime=0), {
        "url": head.get("WARC-Target-URI"), "type": head["WARC-Type"], "digest": f"sha1:{digest}"}


def write_packages(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes a WARC record per page (page_id, url, html) into packages under `folder`; returns their paths.

    The payload is the html in UTF-8, a null html an empty one.  Of pages with
    equal payloads of at least `min_bytes`, the one with the smallest page_id
    holds the payload and the others refer to it.  `folder` must be reachable from
    all executors through pyarrow.fs.  File names hold the task attempt, and only
    packages of finished tasks are returned, so a repeated task does no harm.
    """
    d = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    d = d.withColumn("digest", F.sha1("payload"))
    shared = stored(d.filter(F.octet_length("payload") >= min_bytes).groupBy("digest")
                    .agg(F.min("page_id").alias("response"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"), "payloads")
    d = d.join(shared, "digest", "left").select("page_id", "url", "payload", F.coalesce("response", "page_id").alias("response"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        task, n, data, index = TaskContext.get(), 0, io.BytesIO(), []

        def close() -> pa.RecordBatch:
            nonlocal n, data, index
            name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}-{n}.wacz"
            with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
                z.writestr("archive/data.warc.gz", data.getbuffer())
                z.writestr("indexes/index.cdxj", "".join(index))
            n, data, index = n + 1, io.BytesIO(), []
            return pa.RecordBatch.from_arrays([pa.array([f"{folder.rstrip('/')}/{name}"])], ["path"])

        for b in batches:
            for page_id, url, payload, response in zip(*(b[c] for c in ("page_id", "url", "payload", "response"))):
                raw, facts = _record(page_id.as_py(), url.as_py(), payload.as_py(), response.as_py(), date)
                place = {"offset": data.tell(), "length": len(raw), "filename": "data.warc.gz"}
                index.append(f"urn:page:{page_id.as_py()} {re.sub('[^0-9]', '', date)} {json.dumps(facts | place)}\n")
                data.write(raw)
                if data.tell() >= PACKAGE_BYTES:
                    yield close()
        if index:
            yield close()

    return stored(d.mapInArrow(write, "path string"), "packages")


def members(f: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Start and length of every stored member of a ZIP file, from its central directory.

    Reads the ZIP64 records where a size, an offset or the number of members does
    not fit the old fields.  Compressed members are left out: no range of them can
    be read alone.
    """
    size = f.size()
    tail_at = max(0, size - 65_557 - 20)
    f.seek(tail_at)
    tail = f.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    length, start = struct.unpack_from("<LL", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\x06\x07":
        f.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", f.read(56), 40)
    f.seek(start)
    directory, at, found = f.read(length), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, n_name, n_extra, n_note = struct.unpack_from("<LLHHH", directory, at + 20)
        offset, = struct.unpack_from("<L", directory, at + 42)
        name = directory[at + 46:at + 46 + n_name].decode()
        extra, at = directory[at + 46 + n_name:at + 46 + n_name + n_extra], at + 46 + n_name + n_extra + n_note
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # 64-bit values, only of the fields that are full, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, offset = (next(wide) if v == 0xFFFFFFFF else v for v in (full, packed, offset))
            extra = extra[4 + n:]
        if method == 0:
            f.seek(offset)
            n_name, n_extra = struct.unpack_from("<HH", f.read(30), 26)
            found[name] = (offset + 30 + n_name + n_extra, packed)
    return found


def _open(path: str) -> pa.NativeFile:
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def record_places(packages: DataFrame) -> DataFrame:
    """Where each record lies: path, start and length, from the packages' indexes.

    An archive without an index gives one row that spans all its records.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for b in batches for p in b["path"]):
            with _open(path) as f:
                inside = members(f)
                places = {n.rpartition("/")[2]: [] for n in inside if n.endswith((".warc.gz", ".warc"))}
                for name, (start, length) in inside.items():
                    if re.search(r"\.cdxj?(\.gz)?$", name):
                        f.seek(start)
                        raw = f.read(length)
                        for line in (gzip.decompress(raw) if name.endswith(".gz") else raw).decode().splitlines():
                            at = json.loads(line[line.index("{"):])
                            places[at["filename"]].append((int(at["offset"]), int(at["length"])))
            starts = {n.rpartition("/")[2]: v for n, v in inside.items()}
            rows = [(starts[n][0] + o, k) for n, found in places.items() for o, k in sorted(found) or [(0, starts[n][1])]]
            yield pa.RecordBatch.from_arrays([pa.array([path] * len(rows), pa.string()), pa.array([r[0] for r in rows], pa.int64()),
                                              pa.array([r[1] for r in rows], pa.int64())], ["path", "start", "length"])

    return packages.select("path").mapInArrow(run, "path string, start long, length long")


def _parse(raw: bytes) -> Iterator[dict]:
    """The records in a run of gzip members or plain WARC text."""
    while raw:
        if raw[:2] == b"\x1f\x8b":
            z = zlib.decompressobj(31)
            text, raw = z.decompress(raw), z.unused_data
        else:
            text, raw = raw, b""
        while text:
            head, _, rest = text.partition(b"\r\n\r\n")
            h = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
            n = int(h["Content-Length"])
            payload, text = rest[:n].partition(b"\r\n\r\n")[2], rest[n + 4:]
            revisit, digest = h["WARC-Type"] == "revisit", h.get("WARC-Payload-Digest", "").removeprefix("sha1:")
            yield {"record_type": h["WARC-Type"], "record_id": h.get("WARC-Record-ID"), "url": h.get("WARC-Target-URI"),
                   "refers_to": h.get("WARC-Refers-To"), "payload_digest": digest,
                   "payload_bytes": int(h.get("X-Payload-Length", 0)) if revisit else len(payload),
                   "intact": None if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest,
                   "payload": None if revisit else payload}


def read_records(packages: DataFrame) -> DataFrame:
    """All records of the packages in column `path`, read by range.

    The indexes are read first and their entries spread over tasks by the bytes they
    cover, so a large package is read by many tasks.  `intact` tells whether a payload still has its digest;
    a revisit has no payload of its own.
    """
    schema = pa.schema([("path", pa.string()), *((n, pa.string()) for n in ("record_type", "record_id", "url", "refers_to",
                       "payload_digest")), ("payload_bytes", pa.int64()), ("intact", pa.bool_()), ("payload", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, f, rows, held = None, None, [], 0
        for b in batches:
            for p, start, length in zip(*(b[c].to_pylist() for c in ("path", "start", "length"))):
                if p != path:
                    if f:
                        f.close()
                    path, f = p, _open(p)
                f.seek(start)
                for r in _parse(f.read(length)):
                    rows.append(r | {"path": p})
                    held += len(r["payload"] or b"")
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        if f:
            f.close()
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    places = stored(record_places(packages), "places")
    tasks = 1 + (places.agg(F.sum("length")).first()[0] or 0) // PACKAGE_BYTES
    return places.repartitionByRange(tasks, "path", "start").sortWithinPartitions("path", "start").mapInArrow(run, RECORDS)
