"""Web archives in which every record is compressed alone, against a shared dictionary.

A WARC record of one page is small, and compressed by itself it shares nothing
with the pages around it. The writer therefore builds a Zstandard dictionary
from records of the archive and puts it in a skippable frame at the head of
every file. Each record is one Zstandard frame, so any record can be read
without the others.

Pages with the same payload are stored once: the one with the smallest id as a
``response`` record, the others as ``revisit`` records that point to it.

Defined results for odd rows: a null payload is an empty one; a null URL is
replaced by the record's own id; a row without an id, or a repeated row, is a
``response`` if its id is the payload's smallest or missing.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcraft.deploy import ship_package
from rowcraft.llm.block_files import new_folder, read_blocks, write_blocks
from rowcraft.llm.text_batches import hash_share
from rowcraft.sources.tables import load_table, work_dir

DICTIONARY_MAGIC = bytes.fromhex("5d2a4d18")  # 0x184D2A5D, little-endian
DICTIONARY_BYTES = 64 * 1024
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string, payload binary")


def first_holders(pages: DataFrame, key: str = "page_id", payload: str = "html", min_bytes: int = 0) -> DataFrame:
    """(key, digest, refers_to) of every page whose payload a page with a smaller key has too."""
    text = F.coalesce(F.col(payload), F.lit(""))
    slim = pages.filter(F.octet_length(text) >= min_bytes).select(
        F.col(key).alias("key"), F.unhex(F.sha1(text.cast("binary"))).alias("digest"))
    work_dir(pages.sparkSession)
    # Written out, so that the join below deals both sides anew and Spark can split a payload with very many pages.
    shared = (slim.groupBy("digest").agg(F.min("key").alias("refers_to"), F.count("key").alias("pages"))
              .filter("pages > 1").drop("pages").checkpoint())
    return slim.join(shared, "digest").filter("key > refers_to").distinct()


def train_dictionary(pages: DataFrame, key: str, url: str, payload: str, records: int = 1000,
                     record_bytes: int = 16_000_000) -> bytes:
    """Dictionary built from about ``records`` archive records chosen by key hash, ``record_bytes`` at most.

    Empty if there are too few records to build one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                record = response_record(row["key"], row["url"], (row["payload"] or "").encode())
                if size + len(record) <= record_bytes:
                    samples.append(record)
                    size += len(record)
        try:
            trained = zstandard.train_dictionary(min(DICTIONARY_BYTES, size // 8), samples).as_bytes()
        except (zstandard.ZstdError, ValueError):
            trained = b""
        yield pa.RecordBatch.from_arrays([pa.array([trained], pa.binary())], names=["dictionary"])

    share = records / max(pages.count(), 1)
    chosen = pages.filter(hash_share(key, share)).select(
        F.col(key).alias("key"), F.col(url).alias("url"), F.col(payload).alias("payload"))
    return bytes(chosen.repartition(1).sortWithinPartitions("key").mapInArrow(run, "dictionary binary").first()[0])


def record_head(fields: list[tuple[str, str | None]], http: str, length: int) -> bytes:
    """WARC header and HTTP header of a record whose payload has ``length`` bytes in the record."""
    lines = [f"{name}: {value}\r\n" for name, value in fields if value is not None]
    return f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(http) + length}\r\n\r\n{http}".encode()


def http_head(length: int) -> str:
    """Header of the archived answer."""
    return f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n"


def record_id(key: int | None) -> str:
    """URI of a page's record."""
    return f"<urn:page:{'' if key is None else key}>"


def record_fields(kind: str, key: int | None, url: str | None, payload: bytes) -> list[tuple[str, str | None]]:
    """Header fields that both kinds of record have."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    place = re.sub(r"[\s\x00-\x1f]", lambda c: "".join(f"%{b:02X}" for b in c[0].encode()), url or "")
    return [("WARC-Type", kind), ("WARC-Record-ID", record_id(key)), ("WARC-Date", "1970-01-01T00:00:00Z"),
            ("WARC-Target-URI", place or record_id(key)[1:-1]), ("WARC-Payload-Digest", f"sha1:{digest}"),
            ("Content-Type", "application/http;msgtype=response")]


def response_record(key: int | None, url: str | None, payload: bytes) -> bytes:
    """A record that holds its payload."""
    return (record_head(record_fields("response", key, url, payload), http_head(len(payload)), len(payload))
            + payload + b"\r\n\r\n")


def revisit_record(key: int | None, url: str | None, payload: bytes, refers_to: int) -> bytes:
    """A record that points to the one with the same payload."""
    fields = [*record_fields("revisit", key, url, payload), ("WARC-Profile", REVISIT_PROFILE),
              ("WARC-Refers-To", record_id(refers_to))]
    return record_head(fields, http_head(len(payload)), 0) + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   min_revisit_bytes: int = 0, level: int = 3) -> None:
    """Write one record per page; payloads under ``min_revisit_bytes`` are always stored."""
    ship_package(pages.sparkSession)
    trained = train_dictionary(pages, key, url, payload)
    shared = pages.sparkSession.sparkContext.broadcast(trained)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = shared.value
        compressor = zstandard.ZstdCompressor(
            level=level, write_checksum=True,
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        head = [DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary] if dictionary else []
        for batch in batches:
            blocks = head if batch.num_rows else []
            for row in batch.to_pylist():
                text = (row["payload"] or "").encode()
                blocks.append(compressor.compress(
                    response_record(row["key"], row["url"], text) if row["refers_to"] is None
                    else revisit_record(row["key"], row["url"], text, row["refers_to"])))
            head = head if not batch.num_rows else []
            yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.binary())], names=["block"])

    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.col(payload).alias("payload"))
    later = first_holders(rows, "key", "payload", min_revisit_bytes).select("key", "refers_to").distinct()
    write_blocks(rows.join(later, "key", "left").mapInArrow(run, "block binary"), path)


def parse_record(record: bytes) -> tuple:
    """Values of RECORD_FIELDS from one record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    http, _, body = rest.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    size = int(http.rpartition(b"Content-Length: ")[2])
    page, other = (re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
                   for name in ("WARC-Record-ID", "WARC-Refers-To"))
    kind = fields["WARC-Type"]
    payload = body[:-4] if kind == "response" else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if payload is not None and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (
            size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return (page and int(page[1]), fields["WARC-Target-URI"], kind, other and int(other[1]), size, digest, payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record, with the payload of ``response`` records; checks every payload's digest."""
    ship_package(spark)
    blocks = read_blocks(spark, path).select("block")
    is_dictionary = F.substring("block", 1, 4) == F.lit(DICTIONARY_MAGIC)
    first = blocks.filter(is_dictionary).first()
    dictionary = bytes(first["block"][8:]) if first else b""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        for batch in batches:
            records = [parse_record(reader.decompress(block.as_py())) for block in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in records], kind) for i, kind in enumerate(types)], names=names)

    names = [field.split()[0] for field in RECORD_FIELDS.split(", ")]
    types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[field.split()[1]]
             for field in RECORD_FIELDS.split(", ")]
    return blocks.filter(~is_dictionary).mapInArrow(run, RECORD_FIELDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``pages`` as archives and list every record as read back from them."""
    path = new_folder(spark, "archives")
    write_archives(load_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
