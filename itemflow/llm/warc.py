"""Web archives of Zstandard frames.

A ``.warc.zst`` archive starts with a skippable frame that holds a compression dictionary; every record
is a frame of its own, so a reader can start at any of them. Spark's text writer puts each archive into a
file: with an empty skippable frame as its line separator, what it writes is a valid archive, and
committing, retries and remote storage work as for any other output.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemflow.session import cut_lineage, ship_package

#: First bytes of a dictionary frame, of an empty skippable frame, and of an ordinary frame.
_DICTIONARY = struct.pack("<I", 0x184D2A5D)
_SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
_FRAME = struct.pack("<I", 0xFD2FB528)

#: Payloads from this many bytes on are stored once.
MIN_SHARED_BYTES = 100
#: Compressed bytes after which an archive file ends; a longer record has a file of its own.
FILE_BYTES = 2 ** 25
#: Pages, and characters of each, that the compression dictionary is made from.
_SAMPLE_PAGES, _SAMPLE_CHARS, _DICTIONARY_BYTES = 300, 20_000, 32_768

RECORD_SCHEMA = ("record_type string, record_id string, refers_to string, target_uri string, "
                 "payload_digest string, payload_bytes long, payload binary, problem string")


class Record(NamedTuple):
    record_type: str | None = None
    record_id: str | None = None
    refers_to: str | None = None
    target_uri: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None
    problem: str | None = None


def train_dictionary(samples: list[bytes]) -> bytes:
    """A compression dictionary for such texts; empty where there are too few to make one from."""
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b""


def encode_record(record_id: str, uri: str, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A WARC record. With ``refers_to`` it is a revisit, which has the HTTP header but no payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}", "WARC-Target-URI: " + "".join(uri.split()), f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{refers_to}>"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def decode_record(data: bytes) -> Record:
    """Read one record and check its version, lengths and digest; ``problem`` says what is wrong."""
    head, border, rest = data.partition(b"\r\n\r\n")
    if not border or not head.startswith(b"WARC/1."):
        return Record(problem="no WARC header")
    named = _headers(head)
    record = Record(named.get("warc-type"), named.get("warc-record-id", "").strip("<>") or None,
                    named.get("warc-refers-to", "").strip("<>") or None, named.get("warc-target-uri"),
                    named.get("warc-payload-digest", "").removeprefix("sha256:") or None)
    length = named.get("content-length", "")
    if not length.isdecimal() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return record._replace(problem="content length differs")
    http, border, payload = rest[:-4].partition(b"\r\n\r\n")
    size = _headers(http).get("content-length", "")
    if not border or not size.isdecimal():
        return record._replace(problem="no HTTP header")
    record = record._replace(payload_bytes=int(size))
    if record.record_type == "revisit":
        return record
    if len(payload) != int(size):
        return record._replace(problem="payload length differs")
    if hashlib.sha256(payload).hexdigest() != record.payload_digest:
        return record._replace(problem="payload digest differs")
    return record._replace(payload=payload)


def read_frames(archive: bytes, chunk: int = 16_384) -> Iterator[Record]:
    """Records of an archive, one frame after the other; a broken frame ends it with a problem."""
    view, at, reader = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic = bytes(view[at:at + 4])
        if magic[1:] == _SEPARATOR[1:4] and magic[0] & 0xF0 == 0x50:
            size = int.from_bytes(view[at + 4:at + 8], "little")
            if magic == _DICTIONARY and at == 0:
                content = bytes(view[8:8 + size])
                if content.startswith(_FRAME):
                    content = reader.decompressobj().decompress(content)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
            at += 8 + size
            continue
        frame, parts = reader.decompressobj(), []
        try:
            while not frame.eof and at < len(view):
                parts.append(frame.decompress(view[at:at + chunk]))
                at = min(at + chunk, len(view)) - len(frame.unused_data)
        except zstandard.ZstdError as error:
            yield Record(problem=f"broken frame: {error}")
            return
        yield decode_record(b"".join(parts)) if frame.eof else Record(problem="frame ends early")


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", file_bytes: int = FILE_BYTES) -> None:
    """Write a record for each page (page_id, url, html) into archive files in a new ``folder``.

    Of pages with the same payload of ``MIN_SHARED_BYTES`` or more, the one with the smallest page_id is
    stored, and the others are revisits that refer to it. Null html is an empty payload. Rows that share
    the smallest page_id are all stored, as are pages without an id whose copies have none either.
    """
    spark = pages.sparkSession
    ship_package(spark)
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                         F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    copies = cut_lineage(pages.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
                         .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
                         .select(F.col("digest").alias("shared"), "first"))
    sample = pages.select(F.substring("payload", 1, _SAMPLE_CHARS).alias("s")).limit(_SAMPLE_PAGES).collect()
    dictionary = train_dictionary([bytes(r["s"]) for r in sample])
    leader = _DICTIONARY + struct.pack("<I", len(dictionary)) + dictionary if dictionary else _SEPARATOR

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        options = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        writer, frames, size = zstandard.ZstdCompressor(**options), [leader], 0
        for batch in batches:
            for page, url, payload, digest, first in batch.itertuples(index=False):
                frame = writer.compress(encode_record(
                    f"urn:page:{page or ''}", url, payload, digest, first and f"urn:page:{first}", date))
                if size and size + len(frame) > file_bytes:
                    yield pd.DataFrame({"archive": [b"".join(frames)]})
                    frames, size = [leader], 0
                frames.append(frame)
                size += len(frame)
        if size:
            yield pd.DataFrame({"archive": [b"".join(frames)]})

    first = F.when(~F.col("first").eqNullSafe(F.col("page_id")), F.col("first"))
    (pages.join(copies, F.col("digest") == F.col("shared"), "left")
     .select(F.col("page_id").cast("string"), "url", "payload", "digest", first.cast("string"))
     .mapInPandas(encode, "archive binary").select(F.col("archive").cast("string"))
     .write.option("lineSep", _SEPARATOR.decode("latin-1")).option("maxRecordsPerFile", 1)
     .option("compression", "none").text(folder))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in a folder, in the columns of ``RECORD_SCHEMA``, with their checks."""
    ship_package(spark)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                records, size = [], 0
                for record in read_frames(archive):
                    records.append(record)
                    size += len(record.payload or b"")
                    if len(records) == 1000 or size > 2 ** 24:
                        yield pd.DataFrame(records, columns=Record._fields)
                        records, size = [], 0
                yield pd.DataFrame(records, columns=Record._fields)

    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(decode, RECORD_SCHEMA)
