"""Web archives in ZIP packages, written by Spark and read back record by record.

Every page becomes a WARC record, compressed on its own. A package holds the records in one member,
``archive/data.warc.gz``, and their places in another, ``indexes/index.cdxj``. Both members are stored as they
are, so each record is a byte range of the package: readers take the ends of a package, its index and the
ranges they want, and extract nothing. Packages over 4 GB and members past that point are read by their ZIP64 fields.

Folders are paths or URIs that pyarrow opens (``file``, ``hdfs``, ``s3``, ``gs``), on storage that all executors share.
A task that is run again writes packages under new names; only those of finished tasks are in the result.

Pages with equal payloads of at least ``least_bytes`` are stored once: the one with the smallest id is a response,
the others revisit it. Null payloads are empty, null addresses left out, and rows without an id take no part. Rows that
repeat an id and a payload get a record each, all of the same kind. An empty table gives no package and no record.
"""

from __future__ import annotations

import itertools
import json
import math
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from skyforge.llm.documents import beside_groups, staged

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
                    ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
RANGES = pa.schema([("package", pa.string()), ("start", pa.int64()), ("lengths", pa.list_(pa.int64()))])
READ_BYTES = 8 << 20


def _open_folder(location: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def warc_record(page: dict, date: str) -> bytes:
    """One compressed record. A revisit keeps the headers of its response, with the payload's length, but no payload."""
    payload, refers_to = page["payload"], page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<urn:record:{quote(page['id'])}>", "WARC-Date": date,
              "WARC-Target-URI": page["url"] and quote(page["url"], safe="%/:?#[]@!$&'()*+,;=~"), "WARC-Payload-Digest": f"sha256:{page['digest']}",
              "WARC-Profile": refers_to and IDENTICAL, "WARC-Refers-To": refers_to and f"<urn:record:{quote(refers_to)}>",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return _gzip(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n")


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(data) + packer.flush()


def write_package(pages: Iterator[dict], target, date: str, most_bytes: int) -> int:
    """Write pages to the stream ``target`` as one package until it holds ``most_bytes``; returns how many it took."""
    at, entries = 0, []
    with zipfile.ZipFile(target, "w") as package:
        with package.open(DATA, "w", force_zip64=True) as member:
            for page in pages:
                record = warc_record(page, date)
                member.write(record)
                entries.append((page["url"], at, len(record)))
                at += len(record)
                if at >= most_bytes:
                    break
        with package.open(INDEX, "w", force_zip64=True) as member:
            for url, start, length in entries:
                place = {"url": url, "filename": DATA.split("/")[1], "offset": str(start), "length": str(length)}
                member.write(f"{quote(url or '-')} {''.join(filter(str.isdigit, date))} {json.dumps(place)}\n".encode())
    return len(entries)


def with_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``pages`` (id, url, payload) with each payload's digest and, for repeats, the id they revisit."""
    pages = pages.filter("id is not null").select("id", F.col("url").cast("string").alias("url"), F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    shared = F.when(F.octet_length("payload") >= least_bytes, F.col("id"))
    first = beside_groups(pages, ["digest"], "first", F.min(shared), F.min, F.xxhash64("id"))
    return first.withColumn("refers_to", F.when(F.col("first") < F.col("id"), F.col("first"))).drop("first")


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least_bytes: int = 100, most_bytes: int = 1 << 30) -> DataFrame:
    """Write ``pages`` (id, url, payload) to packages in ``folder``: (package, records, bytes) of each. ``date`` is when they were fetched."""
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        files.create_dir(root, recursive=True)
        pages = (page for batch in batches for part in range(0, batch.num_rows, 256) for page in batch.slice(part, 256).to_pylist())
        for page in pages:
            name = f"pages-{uuid.uuid4().hex}.wacz"
            with files.open_output_stream(f"{root}/{name}") as target:
                records = write_package(itertools.chain([page], pages), target, date, most_bytes)
            written = files.get_file_info(f"{root}/{name}").size
            yield pa.record_batch({"package": [f"{folder.rstrip('/')}/{name}"], "records": [records], "bytes": [written]})

    marked = with_revisits(pages, least_bytes)
    texts = marked.select(F.col("id").cast("string").alias("id"), "url", "payload", "digest", F.col("refers_to").cast("string").alias("refers_to"))
    return staged(texts.mapInArrow(write, "package string, records bigint, bytes bigint"), "web-packages")


def _range(file, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)


def _central_directory(file, size: int) -> bytes:
    """The central directory, found from the end of the package."""
    tail = _range(file, max(0, size - 65557), 65557)
    end = tail.rfind(b"PK\x05\x06")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20:end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\x05\x06", 0, end)  # the mark was part of the comment
    if end < 0:
        raise ValueError("not a ZIP package: it has no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if tail[max(0, end - 20):end].startswith(b"PK\x06\x07"):
        wide_end = struct.unpack_from("<Q", tail, end - 12)[0]
        length, start = struct.unpack_from("<QQ", _range(file, wide_end, 56), 40)
    return _range(file, start, length)


def package_members(file, size: int) -> dict[str, tuple[int, int]]:
    """(start, length) of the bytes of every stored member. Compressed members have no ranges and are left out."""
    directory, at, members = _central_directory(file, size), 0, {}
    while directory[at:at + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, unpacked, name_bytes, extra_bytes, comment_bytes = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_bytes].decode()
        extra = directory[at + 46 + name_bytes:at + 46 + name_bytes + extra_bytes]
        at += 46 + name_bytes + extra_bytes + comment_bytes
        wide = _wide_values(extra)
        unpacked, packed, header = (next(wide) if value == 0xFFFFFFFF else value for value in (unpacked, packed, header))
        if method == zipfile.ZIP_STORED:
            own_name, own_extra = struct.unpack("<HH", _range(file, header + 26, 4))
            members[name] = (header + 30 + own_name + own_extra, packed)
    return members


def _wide_values(extra: bytes) -> Iterator[int]:
    """The 64-bit values that stand for fields too small for them."""
    while len(extra) >= 4:
        kind, length = struct.unpack_from("<HH", extra)
        if kind == 1:
            yield from struct.unpack_from(f"<{length // 8}Q", extra, 4)
        extra = extra[4 + length:]


def record_ranges(packages: DataFrame) -> DataFrame:
    """The records of each ``package``, in runs of about 8 MB: where a run starts and how long its records are."""
    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for package in (p for batch in batches for p in batch["package"].to_pylist()):
            files, path = _open_folder(package)
            with files.open_input_file(path) as file:
                members = package_members(file, file.size())
                places = []
                for name in members:
                    if name.startswith("indexes/") and name.endswith(".cdxj"):
                        lines = _range(file, *members[name]).decode().splitlines()
                        places += [json.loads(line[line.index("{"):]) for line in lines if "{" in line]
            runs = []
            for start, length in sorted((members[f"archive/{p['filename']}"][0] + int(p["offset"]), int(p["length"])) for p in places):
                if not runs or runs[-1][0] + runs[-1][1] != start or runs[-1][1] >= READ_BYTES:
                    runs.append([start, 0, []])
                runs[-1][1] += length
                runs[-1][2].append(length)
            yield pa.record_batch([[package] * len(runs), [r[0] for r in runs], [r[2] for r in runs]], schema=RANGES)

    return packages.select("package").mapInArrow(locate, from_arrow_schema(RANGES))


def parse_record(data: bytes) -> dict:
    """The fields of one compressed record, as in ``RECORD``."""
    head, _, block = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next((int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")), len(payload))
    return {"record_id": fields["WARC-Record-ID"], "record_type": fields["WARC-Type"], "target_uri": fields.get("WARC-Target-URI"),
            "refers_to": fields.get("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload_bytes": length, "payload": None if fields["WARC-Type"] == "revisit" else payload}


def read_records(packages: DataFrame) -> DataFrame:
    """Every record of the packages, by range. ``payload`` is null for revisits; ``payload_bytes`` is its full length for all."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (row for batch in batches for row in batch.to_pylist()):
            files, path = _open_folder(run["package"])
            with files.open_input_file(path) as file:
                data = memoryview(_range(file, run["start"], sum(run["lengths"])))
            records, size = [], 0
            for length in run["lengths"]:
                records.append(parse_record(data[:length]))
                data, size = data[length:], size + records[-1]["payload_bytes"]
                if size >= READ_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORD)
                    records, size = [], 0
            yield pa.RecordBatch.from_pylist(records, RECORD)

    volume = packages.agg(F.sum("bytes")).first()[0] or 0
    return record_ranges(packages).repartition(max(1, math.ceil(volume / (4 * READ_BYTES)))).mapInArrow(read, from_arrow_schema(RECORD))
