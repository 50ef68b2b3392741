"""Web archives packed in ZIP files: write pages as WARC records, read them in place."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sinks.staging import shared_folder, stored
from orderlake.sources.tables import read_table

DATA, INDEX = "archive/data.warc", "indexes/index.txt"
PART = 8 << 20


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit has the headers of its payload but not the payload.

    Line breaks in an address become spaces, as they would end the header.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    name = "" if page_id is None else page_id
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{name}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Type, ids, digest and size of one record; a response's are taken from its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda value: int(value[10:-1]) if value and value != "<urn:page:>" else None
    found = {"page_id": page(fields["WARC-Record-ID"]), "record_type": fields["WARC-Type"], "refers_to": None}
    if fields["WARC-Type"] == "revisit":
        size = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"]
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        return found | {"refers_to": page(fields["WARC-Refers-To"]), "payload_bytes": int(size), "payload_digest": digest}
    return found | {"payload_bytes": len(payload), "payload_digest": payload_digest(payload)}


def stored_members(size: int, read_at) -> dict[str, tuple[int, int]]:
    """Where each member's bytes lie in a ZIP file: name to offset and size.

    ``read_at(length, offset)`` reads a range. Only the end of the file, the
    central directory and the members' own headers are read. ZIP64 fields are
    followed where the short ones are full. Compressed members are an error,
    since they can't be read by range.
    """
    start = max(0, size - 65_557)
    tail = read_at(size - start, start)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no ZIP directory")
    length, offset = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":
        record = read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        length, offset = struct.unpack_from("<QQ", record, 40)
    directory, at, members = read_at(length, offset), 0, {}
    while at < length:
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, plain, names, extras, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        begin = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + names].decode()
        extra, at = directory[at + 46 + names :][:extras], at + 46 + names + extras + comment
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = list(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = wide.pop(0) if plain == 0xFFFFFFFF else plain
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                begin = wide.pop(0) if begin == 0xFFFFFFFF else begin
            extra = extra[4 + n :]
        if method:
            raise ValueError(f"{name} is compressed")
        own_names, own_extras = struct.unpack_from("<HH", read_at(30, begin), 26)
        members[name] = (begin + 30 + own_names + own_extras, plain)
    return members


def write_archives(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> DataFrame:
    """Write ``pages`` as WARC records into ZIP files below ``folder``.

    Needs ``page_id``, ``url`` and ``html``; returns each archive's ``archive``
    path. Of pages with equal html the one with the largest id becomes a
    response and the others revisits that refer to it. Null html is an empty
    payload. Rows without an id count as smaller than all others; pages that
    share both id and html are all responses or all revisits.

    Each task writes one archive under a name of its own, and only archives of
    tasks that completed are returned, so a lost executor leaves no record
    twice. ``folder`` is any address that pyarrow's file systems open and all
    executors share.
    """
    date = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    ids = pages.select("page_id", digest.alias("digest"))
    largest = ids.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    largest = stored(largest.where("n > 1 AND refers_to IS NOT NULL").drop("n"))
    revisits = ids.join(largest, "digest").where("NOT (page_id <=> refers_to)").distinct()
    revisits = stored(revisits.toDF("digest", "revisit_id", "refers_to"))
    same = F.col("page_id").eqNullSafe(F.col("revisit_id")) & (digest == F.col("digest"))
    rows = pages.select("page_id", "url", "html").join(revisits, same, "left").select("page_id", "url", "html", "refers_to")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name, index, at = f"{uuid.uuid4().hex}.zip", [], 0
        with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
            with archive.open(DATA, "w", force_zip64=True) as data:
                for rows in batches:
                    for page_id, url, html, refers_to in rows.astype(object).where(rows.notna(), None).itertuples(index=False):
                        record = warc_record(page_id, url, (html or "").encode(), refers_to, date)
                        data.write(record)
                        index.append(f"{at} {len(record)}\n")
                        at += len(record)
            with archive.open(INDEX, "w", force_zip64=True) as listing:
                listing.writelines(line.encode() for line in index)
        yield pd.DataFrame({"archive": [f"{folder}/{name}"]})

    ids = rows.withColumns({c: F.col(c).cast("decimal(20,0)") for c in ("page_id", "refers_to")})
    return stored(ids.mapInPandas(run, "archive string"))


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per WARC record of the ZIP files named in ``archive``.

    The index of each file is split into ranges of about 8 MB, which are dealt
    out anew, so that one large archive is read by many tasks. Each range is
    read in place, without unpacking the file. A response's size and digest are
    computed from the payload read.
    """

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for rows in batches for p in rows["archive"]):
            system, name = fs.FileSystem.from_uri(path)
            with system.open_input_file(name) as file:
                members = stored_members(file.size(), file.read_at)
                begin, size = members[INDEX]
                lengths, start, total = [], members[DATA][0], 0
                rest = b""
                for at in range(begin, begin + size, PART):
                    *lines, rest = (rest + file.read_at(min(PART, begin + size - at), at)).split(b"\n")
                    for line in lines:
                        lengths.append(int(line.split()[1]))
                        total += lengths[-1]
                        if total >= PART:
                            yield pd.DataFrame({"archive": [path], "start": [start], "lengths": [lengths]})
                            lengths, start, total = [], start + total, 0
                if lengths:
                    yield pd.DataFrame({"archive": [path], "start": [start], "lengths": [lengths]})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, start, lengths in (r for rows in batches for r in rows.itertuples(index=False)):
            system, name = fs.FileSystem.from_uri(path)
            found = []
            with system.open_input_file(name) as file:
                for length in lengths:
                    found.append(parse_record(file.read_at(int(length), int(start))))
                    start += length
            yield pd.DataFrame(found).astype({"page_id": object, "refers_to": object})

    ranges = archives.repartition("archive").mapInPandas(locate, "archive string, start long, lengths array<long>")
    fields = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return ranges.repartition("archive", "start").mapInPandas(read, fields)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write the stored pages as packed web archives and list the records read back."""
    folder = shared_folder(spark)
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_archives(write_archives(read_table(spark, tables, "pages"), folder))
