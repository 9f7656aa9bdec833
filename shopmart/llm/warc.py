"""WARC archives of pages: written as whole-file gzip streams, normalised, read back by offset.

A whole-file stream can only be read from its start. The normaliser inflates it
once, compresses every record on its own and lists the records' offsets in a
sidecar index, after which each record can be read alone.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.session import fresh_work_dir

# Smaller payloads are stored again instead of referred to.
REVISIT_BYTES = 1000
END = "\r\n"
RECORD_NAME = "urn:page:"
INDEX = "archive string, offset long, length long"
RECORDS = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long")


def earlier_captures(pages: DataFrame) -> DataFrame:
    """page_id and refers_to of pages whose payload another page's response holds.

    Of equal payloads of at least ``REVISIT_BYTES``, the largest page_id is the response.
    """
    large = (pages.select("page_id", F.sha1("html").alias("digest"),
                          F.octet_length("html").alias("size")).where(F.col("size") >= REVISIT_BYTES))
    shared = (large.groupBy("digest").agg(F.count(F.lit(1)).alias("times"),
                                          F.max("page_id").alias("refers_to"))
              .where("times > 1").drop("times"))
    return large.join(shared, "digest").where("page_id != refers_to").select("page_id", "refers_to")


def _head(first: str, *fields: tuple[str, Column]) -> Column:
    """A header block; fields without a value are left out."""
    lines = [F.lit(first + END)]
    lines += [F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END)), F.lit(""))
              for name, value in fields]
    return F.concat(*lines, F.lit(END))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per page; every file is a single gzip stream.

    Null html is an empty payload. A revisit holds the HTTP header but no payload.
    """
    links = fresh_work_dir(pages.sparkSession, "earlier-captures")
    earlier_captures(pages).write.parquet(links)
    payload, original = F.coalesce("html", F.lit("")), F.col("refers_to")
    http = _head("HTTP/1.1 200 OK", ("Content-Type", F.lit("text/html; charset=utf-8")),
                 ("Content-Length", F.octet_length(payload)))
    block = F.when(original.isNull(), F.concat(http, payload)).otherwise(http)
    name = F.concat(F.lit(f"<{RECORD_NAME}"), F.col("page_id").cast("string"), F.lit(">"))
    record = F.concat(_head(
        "WARC/1.1",
        ("WARC-Type", F.when(original.isNull(), "response").otherwise("revisit")),
        ("WARC-Record-ID", name),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.regexp_replace("url", r"\s+", "%20")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.sha1(payload))),
        ("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_NAME}"), original.cast("string"), F.lit(">"))),
        ("WARC-Profile", F.when(original.isNotNull(), F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block)),
    ), block)
    (pages.select("page_id", "url", "html")
     .join(pages.sparkSession.read.parquet(links), "page_id", "left")
     .select(record.alias("value"))
     .write.option("compression", "gzip").option("lineSep", END * 2).text(path))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path and the path within it."""
    uri = re.sub(r"^file:/+", "file:///", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def read_records(stream: io.BufferedIOBase) -> Iterator[bytes]:
    """The records of an inflated archive, one at a time, without the blank lines between."""
    while line := stream.readline():
        if not line.strip():
            continue
        head = [line]
        while (line := stream.readline()).strip():
            head.append(line)
        size = next(int(h.split(b":")[1]) for h in head if h.lower().startswith(b"content-length:"))
        yield b"".join(head) + END.encode() + stream.read(size)


def normalize_archives(spark: SparkSession, source: str, target: str) -> None:
    """Rewrite the gzip archives in ``source`` with one gzip member per record.

    Each archive keeps its name; ``<name>.idx`` beside it lists archive, offset and
    length of every record, separated by tabs. One task handles one archive and
    holds one record in memory. Files appear under their name only when complete,
    so a repeated task does no harm. Archives without records get an empty index.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch.path):
            system, place = _open(path)
            store, folder = _open(target)
            name = place.rsplit("/", 1)[-1]
            store.create_dir(folder, recursive=True)
            partial = f"{folder}/.{name}.{uuid.uuid4().hex}"
            offset = 0
            with (io.BufferedReader(gzip.GzipFile(fileobj=system.open_input_stream(
                      place, compression=None))) as stream,
                  store.open_output_stream(partial, compression=None) as archive,
                  store.open_output_stream(f"{partial}.idx", compression=None) as index):
                for record in read_records(stream):
                    member = gzip.compress(record + END.encode() * 2, 6, mtime=0)
                    archive.write(member)
                    index.write(f"{target}/{name}\t{offset}\t{len(member)}\n".encode())
                    offset += len(member)
            store.move(partial, f"{folder}/{name}")
            store.move(f"{partial}.idx", f"{folder}/{name}.idx")
            yield pd.DataFrame({"path": [path]})

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
    paths = archives.select("path").repartition(max(1, archives.count()), "path")
    paths.mapInPandas(rewrite, "path string").count()


def _describe(record: bytes) -> tuple:
    """page_id, payload size, digest, record type and refers_to of a record."""
    head, _, block = record.partition(END.encode() * 2)
    fields = dict(line.split(": ", 1) for line in head.decode().split(END)[1:])
    http, _, rest = block.partition(END.encode() * 2)
    if fields["WARC-Type"] == "revisit":
        size = int(re.search(rb"(?m)^Content-Length: (\d+)", http)[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    else:
        payload = rest[:-2 * len(END)]
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()

    def page(name: str) -> int | None:
        value = fields.get(name, "").strip("<>").removeprefix(RECORD_NAME)
        return int(value) if value else None

    return page("WARC-Record-ID"), size, digest, fields["WARC-Type"], page("WARC-Refers-To")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of normalised archives, each read alone at its offset.

    Digests are computed from the stored payload; a revisit gives those of its original.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for archive, entries in batch.groupby("archive"):
                system, place = _open(archive)
                with system.open_input_file(place) as stream:
                    for offset, length in zip(entries.offset, entries.length):
                        stream.seek(int(offset))
                        rows.append(_describe(gzip.decompress(stream.read(int(length)))))
            result = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORDS.split(", ")])
            yield result.astype({"page_id": "Int64", "refers_to": "Int64"})

    index = spark.read.schema(INDEX).option("sep", "\t").option("pathGlobFilter", "*.idx").csv(path)
    return index.mapInPandas(read, RECORDS)
