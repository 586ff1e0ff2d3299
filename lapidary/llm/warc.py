"""Web archives (WARC) compressed record by record with a shared Zstandard dictionary."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapidary.llm.hashing import blocks
from lapidary.session import scratch_path
from lapidary.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that holds an archive's dictionary
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 4 << 20
ARCHIVE_BYTES = 32 << 20
LEVEL = 3
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, "
           "payload_digest string")


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(value: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", value or "")


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record that refers to an earlier response."""
    revisit = refers_to is not None
    body = b"" if revisit else (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
                                b"%d\r\n\r\n" % len(payload) + payload)
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}", f"WARC-Target-URI: {_header(url)}",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}", f"WARC-Payload-Length: {len(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if revisit:
        head[2:2] = [f"WARC-Refers-To: <urn:page:{refers_to}>",
                     "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def train_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from evenly spaced records, ``SAMPLE_BYTES`` at most; empty if they are too few."""
    step = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    samples = [record[:64 << 10] for record in records[::step]]
    if len(samples) < 16:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:  # too little or too uniform data to train on
        return b""


def compress_archive(records: list[bytes]) -> bytes:
    """An archive: the dictionary in a skippable frame, then each record in a frame of its own."""
    raw = train_dictionary(records)
    dictionary = zstandard.ZstdCompressionDict(raw) if raw else None
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(raw)), raw, *map(compressor.compress, records)])


def read_records(file: io.RawIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, body) of each record of an archive, one in memory at a time."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive doesn't begin with a dictionary frame")
    raw = file.read(size)
    dictionary = zstandard.ZstdCompressionDict(raw) if raw else None
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
        file, read_across_frames=True, closefd=False), 1 << 18)
    while stream.readline():
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, payload, refers_to); return the archives.

    Every task writes archives of about 32 MB of records under ``folder``, each under a name of its
    own, so what a lost or repeated task leaves is never listed. The returned table (file, records)
    is stored in ``folder`` too.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    files = f"{folder}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pafs.FileSystem.from_uri(files)
        system.create_dir(root, recursive=True)

        def store(records: list[bytes]) -> pa.RecordBatch:
            name = f"{uuid.uuid4()}.warc.zst"
            with system.open_output_stream(f"{root}/{name}") as out:
                out.write(compress_archive(records))
            return pa.RecordBatch.from_pydict({"file": [name], "records": [len(records)]})

        records, size = [], 0
        for batch in blocks(batches, "payload"):
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                records.append(warc_record(row[0], row[1], row[2] or b"", row[3], date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield store(records)
                    records, size = [], 0
        if records:
            yield store(records)

    written = pages.select("page_id", "url", "payload", "refers_to").mapInArrow(write, "file string, records long")
    written.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema("file string, records long").parquet(f"{folder}/index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records of the archives that ``index`` lists. Revisits have a null payload."""
    files = f"{folder}/archives"

    def number(uri: str | None) -> int | None:
        text = (uri or "").removeprefix("<urn:page:").removesuffix(">")
        return int(text) if text not in ("", "None") else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pafs.FileSystem.from_uri(files)
        names = [*RECORDS_SCHEMA.names]
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                with system.open_input_stream(f"{root}/{name}") as file:
                    for fields, body in read_records(file):
                        payload = None
                        if fields["WARC-Type"] == "response":
                            payload = body.partition(b"\r\n\r\n")[2]
                            if f"sha1:{sha1_base32(payload)}" != fields["WARC-Payload-Digest"]:
                                raise ValueError(f"{name}: the payload of {fields['WARC-Record-ID']} is damaged")
                        rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
                                     number(fields.get("WARC-Refers-To")), payload,
                                     int(fields["WARC-Payload-Length"]),
                                     fields["WARC-Payload-Digest"].removeprefix("sha1:")))
                        size += len(body)
                        if size >= 4 << 20:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows],
                                                             schema=RECORDS_SCHEMA)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows],
                                                 schema=RECORDS_SCHEMA)

    tasks = max(1, index.sparkSession.sparkContext.defaultParallelism)
    return index.select("file").repartition(4 * tasks, "file").mapInArrow(read, RECORDS)


RECORDS_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string())])


def archive_pages(pages: DataFrame, folder: str, revisit_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder`` and read the archives back.

    Of the pages with equal payloads of at least ``revisit_bytes`` bytes, the one with the smallest
    page_id is stored in full and the others as revisits of it. A null html is an empty payload.
    Rows that repeat that smallest page_id, and rows without one where no row has one, are stored
    in full.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    copies = (rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    copies.write.parquet(f"{folder}/copies")  # written, so that Spark knows its size when it joins the pages
    copies = spark.read.schema("digest string, first long").parquet(f"{folder}/copies")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    index = write_archives(rows.join(copies, "digest", "left").withColumn("refers_to", refers_to), folder)
    return read_archives(index, folder)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then report each record as read back."""
    pages = read_table(spark, tables_dir, "pages")
    return archive_pages(pages, scratch_path(spark, "warc")).select("page_id", "payload_bytes", "payload_digest",
                                                                    "record_type", "refers_to")
