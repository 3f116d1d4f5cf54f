"""Web archives: WARC records in ZIP packages, written by tasks and read in place.

A package is an ordinary ZIP file with two stored (not compressed) members: the
records, each a gzip member of its own, and an index with one line for each record.
Readers parse the ZIP's central directory (or its ZIP64 form), find both members and
read single records by byte range; nothing is unpacked.  Equal payloads are stored once:
further captures are ``revisit`` records that refer to the one ``response``.

Packages lie in a folder that all executors reach, given as a path or URI that
``pyarrow.fs`` can open.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import os
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricwatch.llm.tables import corpus_table, run_folder, stored

RECORDS, INDEX = "archive/records.warc.gz", "indexes/records.jsonl"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SHORTEST_REVISIT = 1000
READ_BATCH = 200


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Header fields, HTTP header and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, http, payload


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of every stored member of the ZIP file, from its central directory."""
    def at(start: int, length: int) -> bytes:
        file.seek(start)
        return file.read(length)

    tail_start = max(0, size - 65_557)  # the end record is followed by a comment of up to 65,535 bytes
    tail = at(tail_start, size - tail_start)
    end = tail.rindex(b"PK\x05\x06")
    count, length, start = struct.unpack_from("<H2I", tail, end + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, start):  # the real values are in the ZIP64 end record
        signature, end64 = struct.unpack("<4s4xQ", at(tail_start + end - 20, 16))
        if signature != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory is missing")
        count, length, start = struct.unpack("<3Q", at(end64 + 32, 24))
    directory, found, p = at(start, length), {}, 0
    for _ in range(count):
        method, packed, plain, name_size, extra_size, comment_size, header = struct.unpack_from(
            "<10xH8x2I3H8xI", directory, p)
        name = directory[p + 46:p + 46 + name_size].decode()
        q, p = p + 46 + name_size, p + 46 + name_size + extra_size
        while q + 4 <= p:  # ZIP64 extra field: those of the three values that did not fit, in this order
            kind, n = struct.unpack_from("<2H", directory, q)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", directory, q + 4))
                plain, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
            q += 4 + n
        p += comment_size
        if method == 0:
            local_name, local_extra = struct.unpack("<2H", at(header + 26, 4))
            found[name] = (header + 30 + local_name + local_extra, packed)
    return found


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a package for every partition of ``pages``; return the table of packages (archive, records).

    ``pages`` has page_id, url, html and refers_to (null for responses).  A repeated task
    writes a package of another name, and only the package of the task that counts is listed.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, lines = None, []
        for rows in batches:
            for page_id, url, html, refers_to in rows.itertuples(index=False, name=None):
                if archive is None:
                    path = f"{folder}/{uuid.uuid4().hex}.zip"
                    files, local = fs.FileSystem.from_uri(path)
                    files.create_dir(os.path.dirname(local), recursive=True)
                    stream = files.open_output_stream(local)
                    package = zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED)
                    archive, offset = package.open(RECORDS, "w", force_zip64=True), 0
                refers_to = None if pd.isna(refers_to) else int(refers_to)
                data = gzip.compress(record(page_id, url, (html or "").encode(), refers_to), 5, mtime=0)
                archive.write(data)
                lines.append(json.dumps({"id": page_id, "offset": offset, "length": len(data)}))
                offset += len(data)
        if archive is not None:
            archive.close()
            package.writestr(INDEX, "\n".join(lines))
            package.close()
            stream.close()
            yield pd.DataFrame({"archive": [path], "records": [len(lines)]})

    rows = pages.select("page_id", "url", "html", F.col("refers_to").cast("string"))
    return stored(rows.mapInPandas(write, "archive string, records long"), f"{folder}/packages")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the packages: page_id, record_type, refers_to, payload_bytes, payload_digest, payload.

    A revisit has a null payload; its length and digest are those of the payload it refers to.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for rows in batches for p in rows["archive"]):
            files, local = fs.FileSystem.from_uri(path)
            with files.open_input_file(local) as file:
                inside = members(file, file.size())
                file.seek(inside[INDEX][0])
                lines = file.read(inside[INDEX][1]).splitlines()
                for i in range(0, len(lines), READ_BATCH):
                    out = []
                    for entry in map(json.loads, lines[i:i + READ_BATCH]):
                        file.seek(inside[RECORDS][0] + entry["offset"])
                        fields, http, payload = parse_record(gzip.decompress(file.read(entry["length"])))
                        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
                        revisit = fields["WARC-Type"] == "revisit"
                        if not revisit and hashlib.sha1(payload).digest() != digest:
                            raise ValueError(f"record {entry['id']} of {path} is damaged")
                        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        out.append((entry["id"], fields["WARC-Type"], re.sub(r"\D", "", fields.get("WARC-Refers-To", "")),
                                    length, digest.hex(), None if revisit else payload))
                    yield pd.DataFrame(out, columns=["page_id", "record_type", "refers_to", "payload_bytes",
                                                     "payload_digest", "payload"])

    n = max(1, archives.count())
    found = archives.select("archive").repartition(n).mapInPandas(
        read, "page_id long, record_type string, refers_to string, payload_bytes long, payload_digest string, "
              "payload binary")
    return found.withColumn("refers_to", F.expr("nullif(refers_to, '')").cast("long"))


def with_revisits(pages: DataFrame, path: str, shortest: int = SHORTEST_REVISIT) -> DataFrame:
    """``pages`` (page_id, url, html) with refers_to: the largest page_id of the same payload, null for that page.

    Payloads under ``shortest`` bytes are never revisits; a null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest"))
    # Only digests are grouped.  As a table of its own, under ``path``, the list of revisits has a known size:
    # while it is small, pages are archived where they are read, and beyond that they are dealt by page_id.
    digests = pages.where(F.octet_length(html) >= shortest).select("page_id", "digest")
    latest = (digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    revisits = stored(digests.join(latest, "digest").where("page_id != refers_to").distinct(), path)
    return pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list the records read back."""
    folder = run_folder(spark, "archives")
    pages = with_revisits(corpus_table(spark, data_dir, "pages"), f"{folder}/revisits")
    return read_archives(write_archives(pages, folder)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
