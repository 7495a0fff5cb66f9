"""Write web pages to WARC archives, and read archives back in parallel byte ranges.

An archive is a row of gzip members, one per record.  Its index is not needed: a task that gets
a byte range looks for gzip magic, takes a candidate as real if it decodes to a WARC header, and
reads the records that start inside its range, the last one past its end.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkpulse.llm.storage import stored
from linkpulse.session import scratch_path

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 18
#: Byte ranges that a task reads one after the other, where there are more ranges than cores.
RANGES_PER_TASK = 8
END = b"\r\n\r\n"

RECORD = "record_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"


def encode_record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One compressed WARC record; a revisit keeps the HTTP header and leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload) + END
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {' '.join((url or 'about:blank').split())}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to:
        lines += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode("utf-8", "replace") + END + block + END) + packer.flush()


def decode_record(data: bytes) -> tuple:
    """The fields of ``RECORD`` from an uncompressed record of any type; null where the record does not say.

    The payload is what follows the HTTP header, or the whole block if it is not an HTTP message.
    """
    head, _, block = data.partition(END)
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.lower(): value.strip() for name, _, value in lines}
    http, payload = b"", block[:int(fields["content-length"])]
    if fields["warc-type"] == "revisit" or fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(END)
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if fields["warc-type"] == "revisit":
        length, digest = re.search(rb"(?im)^content-length:\s*(\d+)", http), fields.get("warc-payload-digest")
        size, digest, payload = length and int(length[1]), digest and digest.removeprefix("sha256:"), None
    refers_to = fields.get("warc-refers-to")
    return (fields["warc-record-id"][1:-1], fields.get("warc-target-uri"), fields["warc-type"], refers_to and refers_to[1:-1], size, digest, payload)


def inflate(file, at: int) -> tuple[bytes, int] | None:
    """The record in the gzip member at ``at`` and the member's length, or None if there is none."""
    unpacker, parts, read = zlib.decompressobj(31), [], 0
    file.seek(at)
    while not unpacker.eof:
        data = file.read(CHUNK)
        read += len(data)
        try:
            parts.append(unpacker.decompress(data))
        except zlib.error:
            return None
        if not data or len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
            return None
    return b"".join(parts), read - len(unpacker.unused_data)


def find_magic(file, at: int, end: int) -> int:
    """The next place from ``at`` where gzip magic starts before ``end``; ``end`` if there is none."""
    while at < end:
        file.seek(at)
        data = file.read(min(CHUNK, end - at) + len(MAGIC) - 1)
        if (found := data.find(MAGIC)) >= 0:
            return at + found
        at += CHUNK
    return end


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """The records that start in ``[start, end)``; damaged stretches are skipped."""
    at = find_magic(file, start, end)
    while at < end:
        if member := inflate(file, at):
            yield member[0]
            at = find_magic(file, at + member[1], end)
        else:
            at = find_magic(file, at + 1, end)


def write_archives(records: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``record_id, url, payload, digest, refers_to`` to archives; gives ``(path, bytes)`` of each.

    Every attempt of a task writes a file of its own, and only those of attempts that succeeded are listed.
    ``folder`` must be storage that executors share and ``pyarrow`` can open.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.itertuples():
                    size += out.write(encode_record(row.record_id, row.url, row.payload, row.digest, row.refers_to, date))
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "bytes": [size]})

    columns = records.select("record_id", "url", "payload", "digest", "refers_to")
    return stored(columns.mapInPandas(write, "path string, bytes long"), "warc-files")


def read_archives(files: DataFrame, range_bytes: int = 8 << 20) -> DataFrame:
    """All records (columns of ``RECORD``) of the archives in ``files`` (``path``, ``bytes``), each once.

    Tasks read ranges of ``range_bytes``; where the ranges begin does not matter.  Empty files have no records.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                store, path = fs.FileSystem.from_uri(row.path)
                with store.open_input_file(path) as file:
                    held, size = [], 0
                    for record in records_in_range(file, row.start, min(row.start + range_bytes, row.bytes)):
                        held.append(decode_record(record))
                        size += len(record)
                        if size > range_bytes:
                            yield pd.DataFrame(held, columns=names)
                            held, size = [], 0
                    if held:
                        yield pd.DataFrame(held, columns=names)

    names = [field.split()[0] for field in RECORD.split(", ")]
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start")
    ranges = files.where("bytes > 0").select("path", "bytes", starts)
    # The planner merges small partitions unless their number is given; a row here is small, but the bytes it names are not.
    tasks = max(1, ranges.count() // RANGES_PER_TASK, files.sparkSession.sparkContext.defaultParallelism)
    return ranges.repartition(tasks, "path", "start").mapInPandas(read, RECORD)


def archive_pages(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 100) -> DataFrame:
    """Write one record for each page (``page_id``, ``url``, ``html``) to new archives; gives their ``(path, bytes)``.

    The payload is the HTML in UTF-8; null counts as empty.  Of pages with the same payload of at least
    ``min_revisit_bytes``, the one with the smallest id is stored, and the others become revisits of it.  A null URL is
    written as ``about:blank``.  Rows that repeat an id are written each, as copies of one page.
    """
    record_id = lambda page_id: F.concat(F.lit("urn:page:"), page_id.cast("string"))
    payload: Column = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    long_enough = F.octet_length(payload) >= min_revisit_bytes
    first = pages.where(long_enough).groupBy(F.sha2(payload, 256).alias("digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").select("digest", "first"), "warc-repeated")
    records = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest")).join(first, "digest", "left")
    refers_to = F.when(F.col("first") != F.col("page_id"), record_id(F.col("first")))
    return write_archives(records.select(record_id(F.col("page_id")).alias("record_id"), "url", "payload", "digest", refers_to.alias("refers_to")),
                          scratch_path(pages.sparkSession, "warc"), date)
