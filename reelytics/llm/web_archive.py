"""Web archives with a two-level capture index.

Pages are written as WARC files, one compressed member per record, so a record can be
read by its byte range.  A page whose payload was seen before becomes a revisit record.
The capture index lists every record under its reversed-host URL key.  Sorted entries
are stored in compressed blocks; a sparse directory keeps each block's first key.  A
lookup searches the directory by bisection, reads one block, and then one record.  It
takes the key of one capture, or that of a URL for all of its captures.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelytics.session import written
from reelytics.session import work_dir

BLOCK_LINES = 1000
FILE_LINES = 1_000_000
ENTRY = "key string, file string, offset long, length long"
CAPTURE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"


def url_key(url: str | None) -> str:
    """Reversed host, path and query, without white space: ``com,example,www)/a?b``."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        rest = f"{parts.path or '/'}{'?' + parts.query if parts.query else ''}"
    except ValueError:  # not a URL; kept as it is
        host, rest = "", (url or "").lower()
    return re.sub(r"\s", "%20", f"{host}){rest}")


def capture_key(url: str | None, page_id: int | None) -> str:
    """The URL's key, then the page's id: ``com,example,www)/a?b 0...7``."""
    return f"{url_key(url)} {-1 if page_id is None or pd.isna(page_id) else int(page_id):020d}"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has the HTTP header of the page but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Target-URI: {re.sub(r'\s', '%20', url or '')}",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[int | None, int, str, str, int | None, str | None]:
    """A record's fields in the order of ``CAPTURE``; a response's payload is checked against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = {k: fields[k].removeprefix("<urn:page:").rstrip(">") for k in ("WARC-Record-ID", "WARC-Refers-To")
              if k in fields}
    page_id = None if number["WARC-Record-ID"] == "None" else int(number["WARC-Record-ID"])
    if fields["WARC-Type"] == "revisit":
        return page_id, size, digest, "revisit", int(number["WARC-Refers-To"]), None
    if len(payload) != size or base32_sha1(payload) != digest:
        raise ValueError(f"damaged record of page {page_id}")
    return page_id, size, digest, "response", None, payload.decode("utf-8", "surrogatepass")


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder, which may be local or in any store that Arrow reads."""
    files, path = fs.FileSystem.from_uri(uri if "://" in uri or uri.startswith("/") else uri.replace(":", "://", 1))
    return files, path


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files; one index entry per record.

    Of equal payloads, the one with the smallest page_id is stored.  A task that runs
    twice writes a second file under another name, and the entries name only one.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.sha1(F.col("html").cast("binary"))
    firsts = written(rows.groupBy(digest.alias("of_digest")).agg(F.min("page_id").alias("first_id")), "payloads")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = open_folder(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        out, at = None, 0
        for batch in batches:
            if out is None:
                files.create_dir(path, recursive=True)
                out = files.open_output_stream(f"{path}/{name}", compression=None)
            entries = []
            for page_id, url, page, first in zip(batch["page_id"], batch["url"], batch["html"], batch["first_id"]):
                payload = page.encode("utf-8", "surrogatepass")
                own = None if pd.isna(page_id) else int(page_id)
                refers_to = None if own is None or own == first else int(first)
                data = gzip.compress(record(own, url, payload, base32_sha1(payload), refers_to), 4, mtime=0)
                out.write(data)
                entries.append((capture_key(url, own), name, at, len(data)))
                at += len(data)
            yield pd.DataFrame(entries, columns=["key", "file", "offset", "length"])
        if out is not None:
            out.close()

    joined = rows.join(firsts, digest == F.col("of_digest")).select("page_id", "url", "html", "first_id")
    return written(joined.mapInPandas(write, ENTRY), "captures")


def tasks_for(rows: DataFrame) -> int:
    """Enough tasks for every core, and for at most ``FILE_LINES`` rows each."""
    return max(rows.count() // FILE_LINES + 1, rows.sparkSession.sparkContext.defaultParallelism)


def write_index(entries: DataFrame, folder: str) -> DataFrame:
    """Sort the entries into files of compressed blocks, each file ending with its directory.

    Returns one row per file: its first key, and where its directory lies.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, path = open_folder(folder)
        name, lines, directory = f"{uuid.uuid4().hex}.cdx", [], []
        batches = filter(len, batches)
        first = next(batches, None)
        if first is None:
            return
        files.create_dir(path, recursive=True)
        with files.open_output_stream(f"{path}/{name}", compression=None) as out:

            def store(text: str) -> tuple[int, int]:
                data = zlib.compress(text.encode("utf-8", "surrogatepass"))
                out.write(data)
                return out.tell() - len(data), len(data)

            def close_block() -> None:
                directory.append([lines[0].split(" {", 1)[0], *store("\n".join(lines))])
                lines.clear()

            for batch in chain([first], batches):
                for key, file, offset, length in batch.itertuples(index=False):
                    lines.append(f'{key} {json.dumps({"file": file, "offset": offset, "length": length})}')
                    if len(lines) == BLOCK_LINES:
                        close_block()
            if lines:
                close_block()
            offset, length = store(json.dumps(directory))
        yield pd.DataFrame([(directory[0][0], name, offset, length)], columns=["key", "file", "offset", "length"])

    ordered = entries.repartitionByRange(tasks_for(entries), "key").sortWithinPartitions("key")
    return written(ordered.mapInPandas(write, ENTRY), "index-files")


class CaptureIndex:
    """Looks up records by key: index file, directory, block, record."""

    def __init__(self, index_files: list[tuple[str, str, int, int]], index_folder: str, archive_folder: str):
        self.index_files = index_files
        self.firsts = [row[0] for row in index_files]
        self.folders = {"index": open_folder(index_folder), "archive": open_folder(archive_folder)}
        self.opened: dict[tuple[str, str], object] = {}
        self.directory: tuple[int, list] = (-1, [])
        self.block: tuple[tuple[int, int], list[str], list[dict]] = ((-1, -1), [], [])

    def read(self, kind: str, file: str, offset: int, length: int) -> bytes:
        files, path = self.folders[kind]
        if (kind, file) not in self.opened:
            if len(self.opened) > 100:
                self.opened.clear()
            self.opened[kind, file] = files.open_input_file(f"{path}/{file}")
        handle = self.opened[kind, file]
        handle.seek(offset)
        return handle.read(length)

    def blocks(self, number: int) -> list:
        """The directory of an index file: first key, offset and length of each block."""
        if self.directory[0] != number:
            _, file, offset, length = self.index_files[number]
            self.directory = (number, json.loads(zlib.decompress(self.read("index", file, offset, length))))
        return self.directory[1]

    def entries(self, number: int, at: int) -> tuple[list[str], list[dict]]:
        """Keys and places of one block."""
        if self.block[0] != (number, at):
            _, offset, length = self.blocks(number)[at]
            data = zlib.decompress(self.read("index", self.index_files[number][1], offset, length))
            pairs = [line.split(" {", 1) for line in data.decode("utf-8", "surrogatepass").split("\n")]
            self.block = ((number, at), [k for k, _ in pairs], [json.loads("{" + v) for _, v in pairs])
        return self.block[1:]

    def find(self, key: str) -> Iterator[dict]:
        """Places of all records under a capture's or a URL's key, in as many blocks and files as hold them."""
        first, last = (key, key) if " " in key else (f"{key} ", f"{key} ~")  # page ids sort between the two
        number = max(0, bisect_left(self.firsts, first) - 1)
        while number < len(self.firsts) and self.firsts[number] <= last:
            firsts = [start for start, _, _ in self.blocks(number)]
            at = max(0, bisect_left(firsts, first) - 1)
            while at < len(firsts) and firsts[at] <= last:
                keys, places = self.entries(number, at)
                yield from places[bisect_left(keys, first):bisect_right(keys, last)]
                at += 1
            number += 1

    def records(self, key: str) -> Iterator[bytes]:
        for place in self.find(key):
            yield gzip.decompress(self.read("archive", place["file"], place["offset"], place["length"]))


def read_captures(keys: DataFrame, index_files: DataFrame, index_folder: str, archive_folder: str) -> DataFrame:
    """The records stored under ``keys`` (key), read by byte range; unknown and null keys give none.

    Only the list of index files, one row for up to ``FILE_LINES`` records, is sent to
    the tasks.  Keys are sorted over the tasks, so each reads few directories and blocks.
    """
    rows = keys.select("key").filter("key is not null").distinct()
    listed = sorted(tuple(r) for r in index_files.collect())

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = CaptureIndex(listed, index_folder, archive_folder)
        for batch in batches:
            found = [parse_record(data) for key in batch["key"] for data in index.records(key)]
            frame = pd.DataFrame(found, columns=["page_id", "payload_bytes", "payload_digest", "record_type",
                                                 "refers_to", "html"])
            yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    return rows.repartitionByRange(tasks_for(rows), "key").sortWithinPartitions("key").mapInPandas(look_up, CAPTURE)


def captures_of(urls: DataFrame, index_files: DataFrame, index_folder: str, archive_folder: str) -> DataFrame:
    """Every capture of the ``urls`` (url), however often a page was archived; columns as in ``CAPTURE``."""

    @F.pandas_udf("string")
    def key(own: pd.Series) -> pd.Series:
        return own.map(url_key, na_action="ignore")

    return read_captures(urls.select(key("url").alias("key")), index_files, index_folder, archive_folder)


def archived_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new shared folder and read every page back through the index.

    Columns as in ``CAPTURE``; html is null for revisits.  Null pages have an empty
    payload; repeated rows are archived and returned each; an empty table gives an empty table.
    """
    folder = work_dir(spark, "web-archive")
    entries = write_archives(pages, f"{folder}/warc")
    index_files = write_index(entries, f"{folder}/index")

    @F.pandas_udf("string")
    def key(urls: pd.Series, ids: pd.Series) -> pd.Series:
        return pd.Series([capture_key(u, i) for u, i in zip(urls, ids)], dtype="object")

    return read_captures(pages.select(key("url", "page_id").alias("key")), index_files, f"{folder}/index",
                         f"{folder}/warc")
