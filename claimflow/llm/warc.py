"""WARC archives: writing, normalising and reading.

Crawlers often deliver an archive as one gzip stream over the whole file, which
can only be read from its start. The normaliser inflates such a stream once,
writes every record as a gzip member of its own, and lists each member's offset
and length in an index file beside the archive. Any record can then be read on
its own.

All files go through streams, so a task holds one record and a buffer, not the
archive. Files are named anew in every task attempt and the table of finished
files lists those that count, so lost executors and repeated tasks do no harm.
Folders are URIs (``file:``, ``hdfs:``, ``s3:``) that all executors share.
"""

from __future__ import annotations

import hashlib
import json
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.common import store
from claimflow.session import work_dir

GZIP = 31  # zlib's window setting for gzip streams
CHUNK = 1 << 16  # compressed bytes inflated at a time
MIN_REVISIT_BYTES = 100
RECORD_URN = "urn:page:"
#: Characters that would break a header line; URLs are stored with these escaped, else as they are.
UNSAFE = re.compile(r"[\s\x00-\x1f\x7f]")


def payload_digests(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """Pages (page_id, url, payload) with the first page of the same payload.

    ``first_id`` is the smallest page_id with equal payload, and NULL for
    payloads under ``MIN_REVISIT_BYTES`` bytes, which are always stored whole.
    NULL html is an empty payload.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    digest = F.sha2(payload, 256)
    long_enough = F.octet_length(payload) >= MIN_REVISIT_BYTES
    first = pages.where(long_enough).groupBy(digest.alias("same")).agg(
        F.min(page_id).alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return pages.select(F.col(page_id).alias("page_id"), F.col("url"), payload.alias("payload"),
                        digest.alias("digest")).join(
        first, F.col("digest") == F.col("same"), "left").drop("same")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str,
            refers_to: int | None, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + payload if refers_to is None else http
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<{RECORD_URN}{'' if page_id is None else page_id}>"),
            ("WARC-Date", date),
            ("WARC-Payload-Digest", f"sha256:{digest}"),
            ("Content-Type", "application/http;msgtype=response"),
            ("Content-Length", str(len(block)))]
    if url:
        head.insert(1, ("WARC-Target-URI", UNSAFE.sub(lambda m: urllib.parse.quote(m[0]), url)))
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<{RECORD_URN}{refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """One archive per partition, each a single gzip stream; returns their paths.

    Takes the result of ``payload_digests``. A page whose payload another page
    with a smaller id has becomes a revisit record without the payload.
    """
    folder = work_dir(pages.sparkSession, "warc")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, base = fs.FileSystem.from_uri(folder)
        target.create_dir(base, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        packer, empty = zlib.compressobj(wbits=GZIP), True
        with target.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    page = None if pd.isna(row.page_id) else int(row.page_id)
                    first = None if pd.isna(row.first_id) else int(row.first_id)
                    record = _record(page, row.url, row.payload, row.digest,
                                     None if first == page else first, date)
                    out.write(packer.compress(record))
                    empty = False
            out.write(packer.flush())
        if not empty:
            yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    return store(pages.mapInPandas(write, "path string"), "warc_files")


def read_records(data: BinaryIO) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """Records of a gzip stream of one or more members: headers by lower-case
    name, the block, and the whole record as it stands."""
    buffer, unpacker = bytearray(), zlib.decompressobj(wbits=GZIP)

    def more() -> bool:
        nonlocal unpacker
        packed = unpacker.unused_data.lstrip(b"\0") or data.read(CHUNK)
        if not packed:
            return False
        if unpacker.eof:
            unpacker = zlib.decompressobj(wbits=GZIP)
        buffer.extend(unpacker.decompress(packed))
        return True

    while True:
        while (end := buffer.find(b"\r\n\r\n")) < 0:
            if not more():
                if buffer.strip():
                    raise EOFError("the archive ends within a record")
                return
        lines = bytes(buffer[:end]).decode().split("\r\n")
        headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        start, size = end + 4, int(headers["content-length"])
        while len(buffer) < start + size + 4:
            if not more():
                raise EOFError("the archive ends within a record")
        whole = bytes(buffer[:start + size + 4])
        del buffer[:start + size + 4]
        yield headers, whole[start:-4], whole


def normalise_archives(archives: DataFrame) -> DataFrame:
    """Archives (path) rewritten with one gzip member per record.

    Returns (path, index_path, records). The index has one JSON line per record
    with its id, type, offset and length.
    """
    folder = work_dir(archives.sparkSession, "warc_members")

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, base = fs.FileSystem.from_uri(folder)
        target.create_dir(base, recursive=True)
        for batch in batches:
            for path in batch["path"]:
                name, offset, n = uuid.uuid4().hex, 0, 0
                source, inner = fs.FileSystem.from_uri(path)
                with (source.open_input_stream(inner, compression=None) as data,
                      target.open_output_stream(f"{base}/{name}.warc.gz", compression=None) as out,
                      target.open_output_stream(f"{base}/{name}.index") as index):
                    for headers, _, whole in read_records(data):
                        packer = zlib.compressobj(wbits=GZIP)
                        member = packer.compress(whole) + packer.flush()
                        out.write(member)
                        index.write(json.dumps({
                            "id": headers["warc-record-id"], "type": headers["warc-type"],
                            "offset": offset, "length": len(member)}).encode() + b"\n")
                        offset, n = offset + len(member), n + 1
                yield pd.DataFrame({"path": [f"{folder}/{name}.warc.gz"],
                                    "index_path": [f"{folder}/{name}.index"], "records": [n]})

    spread = archives.repartition(max(1, archives.count()), F.col("path"))
    return store(spread.mapInPandas(rewrite, "path string, index_path string, records long"),
                 "warc_index")


def _page(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(RECORD_URN)
    return int(number) if number else None


def read_archives(normalised: DataFrame) -> DataFrame:
    """Every record of normalised archives, fetched by its index entry.

    The payload's size and digest are computed from a response's payload and
    taken from the headers of a revisit, which has none.
    """
    schema = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, url string")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, index_path in zip(batch["path"], batch["index_path"]):
                source, inner = fs.FileSystem.from_uri(path)
                rows: list[tuple] = []
                with (source.open_input_file(inner) as archive,
                      source.open_input_stream(fs.FileSystem.from_uri(index_path)[1]) as index):
                    for line in _lines(index):
                        entry = json.loads(line)
                        archive.seek(entry["offset"])
                        whole = zlib.decompress(archive.read(entry["length"]), wbits=GZIP)
                        rows.append(_summary(whole))
                        if len(rows) == 5000:
                            yield _frame(rows)
                            rows = []
                yield _frame(rows)

    def _frame(rows: list[tuple]) -> pd.DataFrame:
        names = [c.split()[0] for c in schema.split(", ")]
        frame = pd.DataFrame(rows, columns=names, dtype=object)
        return frame.astype({"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})

    return normalised.repartition(max(1, normalised.count()), F.col("path")).mapInPandas(read, schema)


def _lines(data: BinaryIO) -> Iterator[bytes]:
    rest = b""
    while piece := data.read(CHUNK):
        *lines, rest = (rest + piece).split(b"\n")
        yield from lines


def _summary(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = {k.lower(): v.strip() for k, _, v in (
        x.partition(":") for x in head.decode().split("\r\n")[1:])}
    block = rest[:int(headers["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    url = headers.get("warc-target-uri")
    page, kind = _page(headers["warc-record-id"]), headers["warc-type"]
    if kind == "revisit":
        size = int(http.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
        digest = headers["warc-payload-digest"].removeprefix("sha256:")
        return page, size, digest, kind, _page(headers["warc-refers-to"]), url
    return page, len(payload), hashlib.sha256(payload).hexdigest(), kind, None, url
