"""Read and write WARC 1.1 archives as a table of record chunks.

Each record is stored as one row per payload `chunk_no`, keyed by `record_id`. Every row repeats the
record's small header columns and includes `running_digest`, the SHA-1 of the payload up to the end
of that chunk. Reads and writes stream chunk by chunk, so neither buffers a whole record.

Executors open archives through PyArrow, so they can be stored on a shared local path, HDFS, S3,
Google Cloud Storage or Azure.
"""

import base64
import gzip
import hashlib
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm.frames import column, map_batches, settle
from modelyard.llm.kernels import text_slices
from modelyard.operators.joins import lookup_join
from modelyard.operators.tasks import repartition_by_keys
from modelyard.sources.store import exists, qualify_path, write_scratch_table

CHUNK_BYTES = 64 * 1024
ARCHIVE_BYTES = 256 << 20

# Maps each header column to its WARC field name.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNK_TYPES = dict.fromkeys(HEADER_FIELDS, "string") | {
    "http_head": "binary",
    "payload_bytes": "long",
    "chunk_no": "int",
    "is_last": "boolean",
    "running_digest": "string",
    "data": "binary",
}
CHUNK_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _CHUNK_TYPES.items())

_BATCH_BYTES = 4 << 20
_MOST_HEADER_BYTES = 16 << 20
_RECORD_TERMINATOR = b"\r\n\r\n"


def _iter_record_chunks(
    record: dict, read: Callable[[int], bytes], chunk_bytes: int
) -> Iterator[dict]:
    """Yield a record's chunk rows, reading its payload via `read`. An empty payload yields one."""
    digest = hashlib.sha1()
    size = record["payload_bytes"]
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        expected_bytes = min(chunk_bytes, size - start)
        if len(data := read(expected_bytes)) < expected_bytes:
            raise ValueError(f"record {record['record_id']} is cut off")
        digest.update(data)
        position = {"chunk_no": chunk_no, "is_last": start + expected_bytes == size}
        yield record | position | {"running_digest": digest.hexdigest(), "data": data}


def _batch_chunks(chunks: Iterable[dict]) -> Iterator[list[list]]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (
            size := size + len(chunk["data"]) + len(chunk["http_head"]) + 512
        ) >= _BATCH_BYTES:
            yield [[row[name] for row in buffer] for name in _CHUNK_TYPES]
            buffer, size = [], 0
    yield [[row[name] for row in buffer] for name in _CHUNK_TYPES]


def _rows(batches: Iterator[pa.RecordBatch], sizing_column: str) -> Iterator[dict]:
    for batch in batches:
        for row_slice in text_slices(batch[sizing_column], _BATCH_BYTES):
            yield from batch[row_slice].to_pylist()


def chunk_records(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split records with the header columns, `http_head` and a full `payload` into chunk rows."""

    def split_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for record in _rows(batches, "payload"):
            payload = record.pop("payload") or b""
            record |= {
                "payload_bytes": len(payload),
                "http_head": record["http_head"] or b"",
            }
            yield from _iter_record_chunks(
                record, io.BytesIO(payload).read, chunk_bytes
            )

    records = records.select(*HEADER_FIELDS, "http_head", "payload")
    return map_batches(
        records, lambda batches: _batch_chunks(split_payloads(batches)), CHUNK_SCHEMA
    )


def arrow_uri(location: str) -> str:
    """Convert a fully qualified path, as reported by Spark, to a URI that PyArrow accepts."""
    return quote(re.sub("^s3[an]:", "s3:", location), ":/@")


def _locate(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(arrow_uri(location))


def _serialize_headers(chunk: dict) -> bytes:
    """Serialize the WARC and HTTP headers that precede a record's payload."""
    headers = {
        field: chunk[name] for name, field in HEADER_FIELDS.items() if chunk[name]
    }
    if re.fullmatch("[0-9a-f]{40}", digest := chunk["payload_digest"] or ""):
        headers["WARC-Payload-Digest"] = (
            "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
        )
    headers["Content-Length"] = str(len(chunk["http_head"]) + chunk["payload_bytes"])
    lines = [f"{field}: {value}" for field, value in headers.items()]
    if any("\n" in line for line in lines):
        raise ValueError(f"a header of record {chunk['record_id']} holds a line break")
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _RECORD_TERMINATOR
        + chunk["http_head"]
    )


def _write_records(
    chunks: Iterator[dict], stream: BinaryIO, level: int, archive_bytes: int
) -> int:
    """Validate and write records, one gzip member each, and return the number written.

    Stops after the record that brings the stream to at least `archive_bytes`.
    """
    record_count, compressor = 0, None
    for chunk in chunks:
        if compressor is None:
            compressor = zlib.compressobj(level, wbits=31)
            digest = hashlib.sha1()
            bytes_written = 0
            stream.write(compressor.compress(_serialize_headers(chunk)))
        digest.update(chunk["data"])
        bytes_written += len(chunk["data"])
        is_complete = bytes_written == chunk["payload_bytes"]
        if (
            digest.hexdigest() != chunk["running_digest"]
            or is_complete != chunk["is_last"]
        ):
            raise ValueError(
                f"record {chunk['record_id']} has a missing or altered chunk"
            )
        stream.write(compressor.compress(chunk["data"]))
        if is_complete:
            stream.write(compressor.compress(_RECORD_TERMINATOR) + compressor.flush())
            record_count, compressor = record_count + 1, None
            if stream.tell() >= archive_bytes:
                break
    if compressor is not None:
        raise ValueError("the last record has a missing or altered chunk")
    return record_count


def _commit_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Move staged archives to their final paths, skipping any an earlier attempt committed."""
    for archive in _rows(batches, "path"):
        (fs, staged_path), (_, path) = _locate(archive["staged"]), _locate(
            archive["path"]
        )
        if not fs.get_file_info(path).is_file:
            fs.move(staged_path, path)
        yield [archive["path"]], [archive["records"]]


def write_archives(
    chunks: DataFrame,
    folder: str,
    regroup: bool = False,
    compression_level: int = 3,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write chunks as `.warc.gz` files in a new `folder` and return a `path, records` manifest.

    A record's chunks must be contiguous and in order, as they are after `chunk_records` or
    `read_archives`; otherwise set `regroup`, which also deduplicates rows. A missing or corrupt
    chunk raises an error. Each archive is closed after the record that brings it to
    `archive_bytes`, which bounds the size of a read task.

    Archives are staged as hidden files. Once all are complete, only those from task attempts that
    Spark accepted are renamed, so task retries never duplicate a record.
    """
    folder = qualify_path(chunks.sparkSession, folder)
    if exists(chunks.sparkSession, folder):
        raise FileExistsError(f"{folder} exists already")
    if regroup:
        keys = ["record_id", "chunk_no"]
        chunks = repartition_by_keys(
            chunks.dropDuplicates(keys), keys[:1]
        ).sortWithinPartitions(*keys)

    def stage_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = _rows(batches, "data")
        partition_id = TaskContext.get().partitionId()
        for file_no, first_row in enumerate(rows):
            fs, path = _locate(staged_uri := f"{folder}/.{uuid.uuid4().hex}.open")
            fs.create_dir(posixpath.dirname(path))
            with fs.open_output_stream(path, None, buffer_size=_BATCH_BYTES) as stream:
                remaining = chain([first_row], rows)
                record_count = _write_records(
                    remaining, stream, compression_level, archive_bytes
                )
            yield [staged_uri], [
                f"{folder}/part-{partition_id:05d}-{file_no:04d}.warc.gz"
            ], [record_count]

    manifest_schema = "path string, records long"
    staged = map_batches(
        chunks.select(*_CHUNK_TYPES),
        stage_archives,
        f"staged string, {manifest_schema}",
    )
    manifest = map_batches(
        write_scratch_table(staged), _commit_archives, manifest_schema
    )
    manifest.write.parquet(f"{folder}/manifest")
    return chunks.sparkSession.read.schema(manifest.schema).parquet(
        f"{folder}/manifest"
    )


def _read_headers(stream: BinaryIO, limit: int) -> bytes:
    """Read lines up to and including the first empty one, consuming at most `limit` bytes."""
    lines = []
    limit = min(limit, _MOST_HEADER_BYTES + 1)
    while limit and (line := stream.readline(limit)):
        lines.append(line)
        limit = 0 if line in (b"\r\n", b"\n") else limit - len(line)
    if sum(map(len, lines)) > _MOST_HEADER_BYTES:
        raise ValueError(f"a header is longer than {_MOST_HEADER_BYTES} bytes")
    return b"".join(lines)


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    while header := _read_headers(stream, _MOST_HEADER_BYTES + 1):
        if header.isspace():
            continue
        version, *lines = re.sub(
            r"\r?\n[ \t]+", " ", header.decode(errors="replace")
        ).split("\n")
        pairs = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip(" \t\r") for name, _, value in pairs}
        if (
            not version.startswith("WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"no WARC record begins with {header[:80]!r}")
        record = {
            name: fields.get(field.lower()) for name, field in HEADER_FIELDS.items()
        }
        if sha1 := re.fullmatch(
            "sha1:([A-Z2-7]{32}|[0-9a-f]{40})", record["payload_digest"] or ""
        ):
            is_hex = len(sha1[1]) == 40
            record["payload_digest"] = (
                sha1[1] if is_hex else base64.b32decode(sha1[1]).hex()
            )
        size = int(fields["content-length"])
        is_http = (record["content_type"] or "").startswith("application/http")
        http_head = _read_headers(stream, size) if is_http else b""
        record |= {"http_head": http_head, "payload_bytes": size - len(http_head)}
        yield from _iter_record_chunks(record, stream.read, chunk_bytes)


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all `.warc` and `.warc.gz` files in a folder into a chunk table.

    Each file is read by a single task. A SHA-1 `payload_digest` is returned as unprefixed hex. A
    truncated or malformed archive raises an error.
    """

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for archive in _rows(batches, "path"):
            fs, path = _locate(archive["path"])
            with fs.open_input_stream(path, None) as raw:
                stream = io.BufferedReader(raw, _BATCH_BYTES)
                stream = (
                    gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream
                )
                yield from _read_records(stream, chunk_bytes)

    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    paths = repartition_by_keys(
        reader.load(folder).select("path"), ["path"], tasks_per_core=2
    )
    return map_batches(
        paths, lambda batches: _batch_chunks(read_chunks(batches)), CHUNK_SCHEMA
    )


def index_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record with its header columns, `payload_bytes` and an `intact` flag.

    The size and `payload_digest` describe the bytes actually read. For a revisit they come from the
    referenced record, or are null if it is missing. `intact` indicates whether the computed digest
    matches the declared one, and is null if either is unknown.
    """
    records = settle(
        chunks.filter("is_last").select(
            *HEADER_FIELDS, "payload_bytes", "running_digest"
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).drop("payload_bytes", "running_digest")
    originals = records.filter(~is_revisit)
    lookup = originals.select(
        F.col("record_id").alias("refers_to"), "payload_bytes", "running_digest"
    )
    lookup = lookup.join(revisits.select("refers_to").distinct(), "refers_to")
    lookup = settle(lookup.dropDuplicates(["refers_to"]))
    resolved = originals.unionByName(
        lookup_join(revisits, lookup, ["refers_to"], ["record_id"])
    )
    actual_digest = F.col("running_digest")
    updates = {
        "intact": F.col("payload_digest") == actual_digest,
        "payload_digest": actual_digest,
    }
    return resolved.withColumns(updates).drop("running_digest")


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by `build_page_records`."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def build_page_records(
    pages: DataFrame,
    date: str,
    min_revisit_bytes: int = 1000,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Build one record per page, with the given ISO 8601 `date` and its UTF-8 HTML as payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id becomes a response, and the others become revisits that refer to it and store no payload.
    Null HTML is treated as empty and a missing URL becomes `about:blank`. Duplicate rows produce
    duplicate records, a page without an id is always a response, and other columns are not read.
    Empty input produces no records.
    """
    payload = F.coalesce(column(html_column).cast("string"), F.lit("")).cast("binary")
    url = F.coalesce(
        F.nullif(column(url_column).cast("string"), F.lit("")), F.lit("about:blank")
    )
    url = F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A")
    rows = pages.select(column(id_column).cast("long"), url, payload, F.sha1(payload))
    rows = rows.toDF("page", "target_uri", "payload", "payload_digest")
    by_digest = rows.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "payload_digest"
    )
    originals = by_digest.agg(
        F.max("page").alias("keeper"), F.count("*").alias("n")
    ).filter("n > 1")
    rows = lookup_join(rows, settle(originals.drop("n")), ["payload_digest"], ["page"])

    def format_record_id(page_column: str) -> Column:
        return F.format_string("<urn:page:%s:%s>", page_column, "payload_digest")

    is_revisit = F.coalesce(F.col("page") < F.col("keeper"), F.lit(False))
    header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %s\r\n\r\n"
    return rows.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        format_record_id("page").alias("record_id"),
        F.lit(date).alias("date"),
        "target_uri",
        F.when(is_revisit, format_record_id("keeper")).alias("refers_to"),
        F.when(is_revisit, REVISIT_PROFILE).alias("profile"),
        "payload_digest",
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.format_string(header, F.octet_length("payload"))
        .cast("binary")
        .alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
