"""WARC archives: writing records, reading them back and assembling captures.

A capture is one fetch: its response (or a revisit that points to an earlier
response with the same payload), its request and its metadata. The records
stand apart in the archive and name the response as concurrent.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored
from cartwheel.llm.words import slices

BREAK = "\r\n"
RECORD_DDL = "headers map<string,string>, block binary"
# WARC 1.1 names the kind of a revisit by this address.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# A gzip member that holds nothing. Spark's text writer must end a row with something; in gzipped files this adds no byte to the content.
NOTHING = bytes([0x1F, 0x8B, 8, 0, 0, 0, 0, 0, 0, 0xFF, 3, 0, 0, 0, 0, 0, 0, 0, 0, 0])


def record_id(kind: str, *parts: Column) -> Column:
    """A record id that is always the same for the same ``kind`` and ``parts``."""
    text = F.concat_ws("\n", F.lit(kind), *(F.coalesce(p.cast("string"), F.lit("")) for p in parts))
    return F.regexp_replace(F.substring(F.sha2(text, 256), 1, 32), "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>")


def responses(pages: DataFrame, min_revisit_bytes: int = 100, row: Column | None = None) -> DataFrame:
    """A response or revisit record for each row of ``page_id, url, html``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one with
    the smallest ``page_id`` is a response and the others revisit it. Returns
    ``page_id``, ``headers`` and ``block``. A null html is an empty payload, a
    null url an empty one, and a null id the smallest. Of repeated rows one is
    the response.

    ``row`` tells the rows apart. ``pages`` is read twice, so it must be the same
    in every reading, as a file's name and row number are. By default rows are
    numbered, which holds while Spark splits the input alike.
    """
    rows = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
        (F.monotonically_increasing_id() if row is None else row).alias("row"),
    ).withColumn("digest", F.sha2("html", 256))
    key = F.struct("page_id", "row")
    first = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(F.min(key).alias("first"))
    rows = rows.join(first, "digest", "left")
    own = record_id("response", F.col("page_id"), F.col("row"))
    original = record_id("response", F.col("first.page_id"), F.col("first.row"))
    revisit = F.col("first.row") != F.col("row")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "), F.octet_length("html"), F.lit(BREAK * 2))
    headers = F.create_map(
        *(F.lit("WARC-Type"), F.when(revisit, "revisit").otherwise("response")),
        *(F.lit("WARC-Record-ID"), own),
        *(F.lit("WARC-Target-URI"), F.col("url")),
        *(F.lit("WARC-Payload-Digest"), F.concat(F.lit("sha256:"), "digest")),
        *(F.lit("WARC-Refers-To"), F.when(revisit, original)),
        *(F.lit("WARC-Profile"), F.when(revisit, SAME_PAYLOAD)),
        *(F.lit("Content-Type"), F.lit("application/http; msgtype=response")),
    )
    return rows.select("page_id", headers.alias("headers"), F.when(revisit, http).otherwise(F.concat(http, "html")).alias("block"))


def write_records(records: DataFrame, path: str, file_bytes: int = 128_000_000) -> None:
    """Write ``headers`` (map; null values are left out) and ``block`` (string) as WARC 1.1 files under ``path``.

    Each record is a gzip member of its own, so readers can start at any of them.
    A file ends with the record that brings it to about ``file_bytes``. The writer
    adds date and length, and the two line breaks that end a record.
    """
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    headers = F.map_filter("headers", lambda _, v: v.isNotNull())
    headers = F.map_concat(headers, F.create_map(F.lit("WARC-Date"), date, F.lit("Content-Length"), F.octet_length("block").cast("string")))
    lines = F.transform(F.map_entries(headers), lambda e: F.concat(e["key"], F.lit(": "), e["value"]))
    record = F.concat(F.lit(f"WARC/1.1{BREAK}"), F.array_join(lines, BREAK), F.lit(BREAK * 2), "block", F.lit(BREAK * 2))
    part_bytes = max(file_bytes // 16, 1)

    def zipped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, size = [], 0
        for part in (part for batch in batches for part in slices(batch)):
            for text in part["value"].to_pylist():
                packer = zlib.compressobj(wbits=31)
                members.append(packer.compress(text) + packer.flush())
                size += len(members[-1])
                if size >= part_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["value"])
                    members, size = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["value"])

    parts = records.select(record.cast("binary").alias("value")).mapInArrow(zipped, "value binary")
    # The text writer copies the bytes of a string as they are, and its separator in the given encoding.
    writer = parts.select(F.col("value").cast("string")).write.option("encoding", "ISO-8859-1").option("lineSep", NOTHING.decode("ISO-8859-1"))
    writer.option("maxRecordsPerFile", 16).text(path)


def header_name(name: str) -> str:
    """The usual spelling of a header's name, which may come in any case."""
    return "-".join(part.upper() if part.lower() in ("warc", "id", "uri", "ip") else part.capitalize() for part in name.strip().split("-"))


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each whole record in ``stream``.

    Lines between records that start none are skipped. A record without a valid
    length counts as such lines, one that is cut off is left out, and damaged
    gzip data ends the stream. Values of a repeated header are joined by commas.
    """
    try:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers, last = {}, None
            while (line := stream.readline()).strip():
                text = line.decode("utf-8", "replace").rstrip("\r\n")
                name, colon, value = text.partition(":")
                if text[0] in " \t" and last:  # a long value goes on
                    headers[last] += " " + text.strip()
                elif colon:
                    last = header_name(name)
                    headers[last] = f"{headers[last]}, {value.strip()}" if last in headers else value.strip()
            length = headers.get("Content-Length", "")
            if length.isascii() and length.isdigit():
                block = stream.read(int(length))
                if len(block) == int(length):
                    yield headers, block
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """``headers`` and ``block`` of every record in the WARC files, gzipped or plain, under ``path``.

    One task reads a file, and unzips it as it goes. Damaged records are left out
    as :func:`parse_records` says; an empty file has none.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            headers = pa.array([list(h.items()) for h, _ in rows], pa.map_(pa.string(), pa.string()))
            return pa.RecordBatch.from_arrays([headers, pa.array([b for _, b in rows], pa.binary())], ["headers", "block"])

        for content in (content for files in batches for content in files["content"]):
            stream = io.BytesIO(content.as_buffer())
            if stream.getbuffer()[:2] == b"\x1f\x8b":
                stream = gzip.GzipFile(fileobj=stream)
            rows, held = [], 0
            for record in parse_records(stream):
                rows.append(record)
                held += len(record[1])
                if held >= 16_000_000:
                    yield batch(rows)
                    rows, held = [], 0
            yield batch(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, RECORD_DDL)


def captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``record_id, response, request, metadata``, each a struct of ``headers, block``.

    Requests and metadata join each response that they name in
    WARC-Concurrent-To. A capture without one of them has null there; of several
    the one with the smallest record id counts.
    """

    def of(*kinds: str) -> DataFrame:
        header = F.col("headers")
        rows = records.where(header["WARC-Type"].isin(*kinds))
        return rows.select(
            header["WARC-Record-ID"].alias("record_id"), header["WARC-Concurrent-To"].alias("concurrent_to"), F.struct("headers", "block").alias("record")
        )

    found = of("response", "revisit").select("record_id", F.col("record").alias("response"))
    for kind in ("request", "metadata"):
        rows = of(kind).withColumn("concurrent_to", F.explode(F.split("concurrent_to", ", ")))
        named = rows.groupBy("concurrent_to").agg(F.min_by("record", "record_id").alias(kind))
        found = found.join(named.withColumnRenamed("concurrent_to", "record_id"), "record_id", "left")
    return found


def payload(block: Column) -> Column:
    """What follows the header lines of an HTTP message, which are ASCII."""
    return F.substring(block, F.locate(BREAK * 2, block.cast("string")) + 4, F.octet_length(block))


def measured(records: DataFrame) -> DataFrame:
    """``records`` with the payload of each response replaced by its size and SHA-256.

    They stand in the headers ``Payload-Bytes`` and ``Payload-SHA256``. For
    questions that do not need the payloads, this keeps them out of later joins.
    """
    full = payload(F.col("block"))
    found = F.create_map(F.lit("Payload-Bytes"), F.octet_length(full).cast("string"), F.lit("Payload-SHA256"), F.sha2(full, 256))
    response = F.col("headers")["WARC-Type"] == "response"
    headers = F.when(response, F.map_concat("headers", found)).otherwise(F.col("headers"))
    return records.select(headers.alias("headers"), F.when(~response, F.col("block")).alias("block"))


def archived_payloads(records: DataFrame) -> DataFrame:
    """One row per capture with what it holds or refers to.

    ``record_type`` is response or revisit, ``refers_to_record`` the record that
    a revisit points to, ``metadata`` the capture's metadata record.
    ``payload_bytes`` and ``payload_digest`` (SHA-256) describe the full payload,
    for a revisit that of the response it points to; both are null when the
    archive lacks that response. The archive is read once.
    """
    headers = F.col("response.headers")
    rows = captures(stored(measured(records), "warc-records")).select(
        "record_id",
        "metadata",
        headers["WARC-Type"].alias("record_type"),
        headers["WARC-Refers-To"].alias("refers_to_record"),
        F.struct(headers["Payload-Bytes"].cast("long").alias("bytes"), headers["Payload-SHA256"].alias("digest")).alias("own"),
    )
    held = rows.where("record_type = 'response'").select(F.col("record_id").alias("refers_to_record"), F.col("own").alias("referred"))
    rows = rows.join(held, "refers_to_record", "left")
    described = F.when(F.col("record_type") == "response", F.col("own")).otherwise(F.col("referred"))
    return rows.select(
        "record_id", "metadata", "record_type", "refers_to_record", described["bytes"].alias("payload_bytes"), described["digest"].alias("payload_digest")
    )
