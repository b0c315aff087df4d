"""WARC archives of web pages, compressed record by record with a dictionary.

An archive begins with a skippable Zstandard frame that holds a dictionary
built from its own first records. Every record is a frame of its own, so any
record can be read without the others, yet shares what pages have in common.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstream.llm.arrow_text import slices
from civicstream.llm.shared import create_file, materialise, new_folder, open_file
from civicstream.sources.landed import read_table

#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 65_536
#: Bytes of an archive's first records that the dictionary is built from.
SAMPLE_BYTES = 3_000_000
#: Bytes of uncompressed records after which a task begins another archive.
ARCHIVE_BYTES = 256_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool) -> bytes:
    """One WARC record; a revisit has the HTTP head but no payload."""
    block = HTTP_HEAD if is_revisit else HTTP_HEAD + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": re.sub(r"\s", "", url or ""),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "X-Payload-Length": len(payload),  # a revisit has no payload to measure
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v != "")
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Fields and payload of a record; fails if the payload isn't the one that was written."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    if fields["WARC-Type"] == "response" and digest != fields["WARC-Payload-Digest"]:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return fields, payload


class ArchiveWriter:
    """Writes one archive; holds its first records until the dictionary is built."""

    def __init__(self, folder: str):
        self.name, self.out = create_file(folder, ".warc.zst")
        self.first: list[bytes] | None = []
        self.n = self.size = 0

    def add(self, data: bytes) -> None:
        self.n += 1
        self.size += len(data)
        if self.first is None:
            self.out.write(self.compressor.compress(data))
        else:
            self.first.append(data)
            if self.size >= SAMPLE_BYTES:
                self._begin()

    def _begin(self) -> None:
        first, self.first = self.first, None
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:131_072] for r in first])
            content = dictionary.as_bytes()
            self.out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content)
        except zstandard.ZstdError:  # too few records to learn from
            dictionary = None
        self.compressor = zstandard.ZstdCompressor(dict_data=dictionary)
        for data in first:
            self.out.write(self.compressor.compress(data))

    def close(self) -> None:
        if self.first is not None:
            self._begin()
        self.out.close()


def read_archive(folder: str, name: str) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    with open_file(folder, name) as file:
        head, dictionary = file.read(8), None
        if head[:4] == DICTIONARY_FRAME.to_bytes(4, "little"):
            dictionary, head = zstandard.ZstdCompressionDict(file.read(int.from_bytes(head[4:], "little"))), b""
        opener = zstandard.ZstdDecompressor(dict_data=dictionary)
        waiting = head
        while waiting := waiting or file.read(262_144):
            frame, parts = opener.decompressobj(), []
            while not frame.eof:
                parts.append(frame.decompress(waiting or file.read(262_144)))
                waiting = frame.unused_data
            yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive every row of ``pages`` (``page_id, url, html``); returns the finished archives (``name, records``).

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one
    with the largest page_id is a full response and the others are revisits
    that refer to it. A null html is an empty payload. Rows that repeat the
    largest page_id, and equal payloads without any page_id, are all full responses.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    pages = pages.withColumn("digest", F.sha2(F.encode("html", "UTF-8"), 256))
    latest = pages.groupBy("digest").agg(F.max("page_id").alias("latest"))
    pages = pages.join(latest, "digest")
    is_revisit = (F.octet_length("html") >= least_bytes) & F.col("latest").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("latest"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in slices(batches, "html"):
            for row in batch.to_pylist():
                writer = writer or ArchiveWriter(folder)
                writer.add(record(row["page_id"], row["url"], row["html"].encode(), row["latest"], row["is_revisit"]))
                if writer.size >= ARCHIVE_BYTES:
                    writer.close()
                    done.append(writer)
                    writer = None
        if writer:
            writer.close()
            done.append(writer)
        yield pa.RecordBatch.from_pydict({"name": pa.array([w.name for w in done], pa.string()), "records": pa.array([w.n for w in done], pa.int64())})

    rows = pages.select("page_id", "url", "html", "latest", is_revisit.alias("is_revisit"))
    return materialise(rows.mapInArrow(run, "name string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the listed archives: page, address, payload size and digest, type and, for revisits, the response's page."""
    page = lambda uri: int(uri[10:-1]) if uri and len(uri) > 11 else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        schema = schema.append(pa.field("payload", pa.binary())) if with_payload else schema
        rows, size = [], 0
        for name in (n for b in batches for n in b.column("name").to_pylist()):
            for data in read_archive(folder, name):
                fields, payload = parse_record(data)
                rows.append({
                    "page_id": page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "payload_bytes": int(fields["X-Payload-Length"]),
                    "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"), "record_type": fields["WARC-Type"], "refers_to": page(fields.get("WARC-Refers-To")), "payload": payload,
                })
                size += 300 + len(payload) * with_payload
                if size >= 4_000_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    columns = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
    # A given number of partitions stays: few small rows would else be put into one task.
    return archives.select("name").repartition(max(1, archives.count())).mapInArrow(run, columns + ", payload binary" * with_payload)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives written for all pages hold, read back from them."""
    folder = new_folder(spark, "warc")
    archives = write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(archives, folder, with_payload=False).drop("url")
