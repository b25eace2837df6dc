"""Web archives (WARC 1.1) in which every payload is stored once.

Headers are grouped by payload digest: one record of each group becomes the ``response`` that
holds the payload, and the others become ``revisit`` records that name it.  Only one row for
each payload and task is shuffled with its payload, however many copies there are.

Every record is a gzip member of its own, as readers of web archives expect: they can start at any
record.  Files are limited by size, and are written and read record by record.  A task writes its
records in a fixed order under names of its own and renames the files at the end, so a repeated
task leaves the same files.

A null payload is an empty one, and a null address is left out of the header.  Repeated rows are
copies like any other.  An empty table gives an empty archive.
"""

from __future__ import annotations

import gzip
import posixpath
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.llm.token_files import storage
from vetrina.session import materialise, ship_package, work_dir
from vetrina.sources.tables import read_table

LINE = "\r\n"
RECORD_END = "\r\n\r\n"
HEXADECIMAL_32, BASE_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

#: Compressed bytes in one archive file at most, unless a single record is larger.
FILE_BYTES = 1 << 30

#: Bytes read from an archive at once, and payload bytes and records handed to Spark together.
READ_BYTES, BATCH_BYTES, BATCH_RECORDS = 1 << 16, 1 << 24, 1_000


def payload_digest(payload: Column) -> Column:
    """The SHA-1 of a payload in base 32, as WARC headers give it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0") for start in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), HEXADECIMAL_32, BASE_32)


def header(kind: str, page_id: Column, number: Column, url: Column, length: Column, digest: Column,
           *more: Column) -> Column:
    """A record's header lines and the stored HTTP header, up to where the payload starts."""
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
                    length.cast("string"), F.lit(RECORD_END))
    held = F.octet_length(http) + (length if kind == "response" else F.lit(0))
    address = F.regexp_replace(url, "[\\x00-\\x20\\x7F]+", "%20")
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    lines = [
        F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"),
        F.concat(F.lit("WARC-Record-ID: "), record_name(page_id, number)),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Date: "), F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), digest), *more,
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), held.cast("string"))]
    return F.concat(F.concat_ws(LINE, *lines), F.lit(RECORD_END), http)


def record_name(page_id: Column, number: Column) -> Column:
    """A name for a record, made of its page and its number among the written records."""
    page = F.coalesce(page_id.cast("string"), F.lit(""))
    return F.concat(F.lit("<urn:page:"), page, F.lit(":"), number.cast("string"), F.lit(">"))


def record_writer(folder: str, file_bytes: int):
    """A task that writes its records to archives in ``folder`` and returns their names and sizes."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = storage(folder)
        task = TaskContext.get()
        names: list[str] = []
        sizes: list[int] = []
        file = None
        for record in (value for batch in batches for value in batch["value"]):
            member = gzip.compress(record.as_py() + RECORD_END.encode(), 6, mtime=0)
            if file is None or sizes[-1] + len(member) > file_bytes:
                if file is not None:
                    file.close()
                names.append(f"part-{task.partitionId():06d}-{len(names):04d}.warc.gz")
                sizes.append(0)
                file = store.open_output_stream(posixpath.join(root, f"{names[-1]}.{task.taskAttemptId()}"), compression=None)
            file.write(member)
            sizes[-1] += len(member)
        if file is not None:
            file.close()
        for name in names:
            store.move(posixpath.join(root, f"{name}.{task.taskAttemptId()}"), posixpath.join(root, name))
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(sizes, pa.int64())], names=["file", "bytes"])

    return write


def write_archives(pages: DataFrame, target: str, file_bytes: int = FILE_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped archives to the folder ``target``.

    Of records with equal payloads the one with the largest ``page_id`` is the response.
    """
    ship_package(pages.sparkSession)
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), payload_digest(payload).alias("digest"))
    headers = materialise(pages.select(
        "page_id", "url", "digest", F.octet_length("html").cast("bigint").alias("length"),
        F.monotonically_increasing_id().alias("number")), "archive_headers")
    originals = headers.groupBy("digest").agg(F.max(F.struct("page_id", "number", "url")).alias("original"))
    payloads = pages.groupBy("digest").agg(F.first("html").alias("html"))
    responses = payloads.join(originals, "digest").select("original.number", F.concat(
        header("response", F.col("original.page_id"), F.col("original.number"), F.col("original.url"),
               F.octet_length("html").cast("bigint"), F.col("digest")), "html").alias("value"))
    refers = F.concat(F.lit("WARC-Refers-To: "), record_name(F.col("original.page_id"), F.col("original.number")))
    profile = F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    revisits = headers.join(originals, "digest").where(F.col("number") != F.col("original.number")).select(
        "number", header("revisit", F.col("page_id"), F.col("number"), F.col("url"), F.col("length"), F.col("digest"),
               profile, refers).alias("value"))
    for records, kind in ((responses, "responses"), (revisits, "revisits")):
        store, root = storage(f"{target}/{kind}")
        store.create_dir(root)
        ordered = records.sortWithinPartitions("number").select(F.col("value").cast("binary"))
        written = ordered.mapInArrow(record_writer(f"{target}/{kind}", file_bytes), "file string, bytes long")
        written.write.parquet(f"{target}/written_{kind}")


def archive_records(file) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """The records of an open archive, one at a time: header fields, HTTP header and payload."""
    member, parts = zlib.decompressobj(zlib.MAX_WBITS | 16), []
    data = file.read(READ_BYTES)
    while data:
        parts.append(member.decompress(data))
        data = member.unused_data
        if member.eof:
            record = b"".join(parts)
            body = record.index(b"\r\n\r\n") + 4
            fields = dict(line.split(": ", 1) for line in record[:body - 4].decode("utf-8").split(LINE)[1:])
            http = record.index(b"\r\n\r\n", body) + 4
            yield fields, record[body:http], record[http:body + int(fields["Content-Length"])]
            member, parts = zlib.decompressobj(zlib.MAX_WBITS | 16), []
        data = data or file.read(READ_BYTES)


def page_of(name: str | None) -> int | None:
    """The page id in a record's name."""
    page = name.split(":")[2] if name else ""
    return int(page) if page else None


def read_archives(spark: SparkSession, target: str) -> DataFrame:
    """Per record of the archives in ``target``: its page, full payload length and digest, type,
    the page it refers to, and its own payload (null for revisits)."""
    ship_package(spark)

    columns = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(),
               "refers_to": pa.int64(), "payload": pa.string()}

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*rows), columns.values())], names=list(columns))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path.as_py() for batch in batches for path in batch["path"]):
            store, name = storage(path)
            rows, held = [], 0
            with store.open_input_stream(name, compression=None) as file:
                for fields, http, payload in archive_records(file):
                    response = fields["WARC-Type"] == "response"
                    rows.append((
                        page_of(fields["WARC-Record-ID"]), int(http.split(b"Content-Length: ")[1]),
                        fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"],
                        page_of(fields.get("WARC-Refers-To")), payload.decode("utf-8") if response else None))
                    held += len(payload)
                    if held >= BATCH_BYTES or len(rows) >= BATCH_RECORDS:
                        yield batch_of(rows)
                        rows, held = [], 0
            if rows:
                yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load([f"{target}/responses", f"{target}/revisits"])
    return files.select("path").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every stored page to archives that hold each payload once, and list what they hold."""
    target = work_dir(spark, "web_archive")
    write_archives(read_table(spark, folder, "pages"), target)
    return read_archives(spark, target).drop("payload")
