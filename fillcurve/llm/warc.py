"""Read and write web archives as seekable Zstandard bundles of WARC 1.1 records, indexed for random access.

An archive is a directory with ``bundles/*.warc.zst`` and the Parquet table ``index``, which maps each record ID to a
bundle, a frame and an offset in that frame. Spark commits the index, so a bundle orphaned by a failed task is never
read. Bundle I/O uses PyArrow filesystems, which support mounted directories, HDFS, S3 and GCS.
"""

import base64
import datetime as dt
import hashlib
import itertools
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fillcurve.errors import InputError
from fillcurve.llm.corpus import iter_chunks, sanitize_text
from fillcurve.llm.seekable import SeekableReader, SeekableWriter
from fillcurve.llm.words import to_object_array
from fillcurve.operators.lookups import join_lookup
from fillcurve.session import materialize

FRAME_BYTES = 2**20
BUNDLE_BYTES = 256 * 2**20
BYTES_PER_READER = 256 * 2**20

# Constants defined by the WARC standard, plus a placeholder for null URLs.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLOCK_CONTENT_TYPE = "application/http; msgtype=response"
_BLANK_LINE = b"\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"
_ESCAPES = {code: f"%{code:02X}" for code in [*range(0x21), 0x7F]}

_INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame long, offset long, length long"
_RECORD_SCHEMA = (
    "page_id long, record_id string, record_type string, url string, payload_digest string, refers_to_record string,"
    " payload binary"
)


def write_archive(
    pages_df: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: dt.datetime | None = None,
    frame_bytes: int = FRAME_BYTES,
    bundle_bytes: int = BUNDLE_BYTES,
    level: int = 3,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``. The archive must not already exist.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the lowest page ID (nulls last) becomes the response record, and the rest become revisit records with
    no payload. Duplicate rows produce duplicate records. Whitespace and control characters in URLs are
    percent-encoded, and null URLs are preserved.
    """
    warc_date = (
        (captured_at or dt.datetime.now(dt.UTC))
        .astimezone(dt.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = iter_chunks(
            (
                _serialize_pages(chunk, warc_date)
                for chunk in iter_chunks(batches, "payload")
            ),
            "record",
            frame_bytes,
        )
        for first_frame in frames:
            yield from _write_bundle(
                itertools.chain([first_frame], frames),
                archive_dir,
                warc_date,
                bundle_bytes,
                level,
            )

    _with_revisit_refs(pages_df, min_revisit_bytes).mapInArrow(
        write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{archive_dir}/index")


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index: ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length`` for each record."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{archive_dir}/index")


def read_records(index_df: DataFrame, archive_dir: str) -> DataFrame:
    """Read the records for the given index entries, fetching only their frames and verifying payload digests."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _resolve_filesystem(archive_dir)
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for bundle, bundle_entries in itertools.groupby(
            entries, lambda entry: entry["bundle"]
        ):
            with fs.open_input_file(f"{path}/bundles/{bundle}") as stream:
                reader = SeekableReader(stream)
                for frame_idx, frame_entries in itertools.groupby(
                    bundle_entries, lambda entry: entry["frame"]
                ):
                    frame = reader.frame(frame_idx)
                    yield _parse_records(
                        frame[entry["offset"] : entry["offset"] + entry["length"]]
                        for entry in frame_entries
                    )

    # Index entries are much smaller than their records, so derive the partition count from the total record size.
    default_parallelism = index_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        default_parallelism,
        (index_df.agg(F.sum("length")).first()[0] or 0) // BYTES_PER_READER,
    )
    return (
        index_df.select("bundle", "frame", "offset", "length")
        .repartitionByRange(num_partitions, "bundle", "frame")
        .sortWithinPartitions("bundle", "frame")
        .mapInArrow(read_partition, _RECORD_SCHEMA)
    )


def list_captures(records_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``record_id``.

    For a revisit record, ``payload_bytes`` and ``refers_to`` are the size and page ID of the referenced response.
    Both are null if that response is missing from ``records_df``.
    """
    headers_df = materialize(
        records_df.withColumn("own_bytes", F.length("payload").cast("long")).drop(
            "payload", "url"
        )
    )
    referenced_ids_df = (
        headers_df.filter("record_type = 'revisit'")
        .select("refers_to_record")
        .distinct()
    )
    responses_df = headers_df.selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "own_bytes AS full_bytes",
    )
    responses_df = responses_df.join(
        referenced_ids_df, "refers_to_record", "left_semi"
    ).distinct()
    return join_lookup(
        headers_df, responses_df, ["refers_to_record"], ["record_id"], "left"
    ).selectExpr(
        "page_id",
        "if(record_type = 'revisit', full_bytes, own_bytes) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def _with_revisit_refs(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's record ID and, for revisits, the response's record ID. Groups by digest, not by full payload."""
    payload = F.encode(sanitize_text("html"), "UTF-8").alias("payload")
    records_df = pages_df.select(
        F.col("page_id").cast("long"), F.make_valid_utf8("url").alias("url"), payload
    )
    records_df = records_df.withColumn(
        "content", F.unhex(F.sha2("payload", 256))
    ).withColumn("record_id", _record_id())
    originals_df = (
        records_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(
            F.expr("min((page_id IS NULL, page_id, record_id)).record_id AS original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    return join_lookup(
        records_df, originals_df, ["content"], ["record_id"], "left"
    ).selectExpr(
        "record_id",
        "page_id",
        "url",
        "nullif(original, record_id) AS refers_to",
        "payload",
    )


def _record_id() -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same IDs."""
    md5_hex = F.md5(F.to_json(F.struct("page_id", "url", "content")))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _resolve_filesystem(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return (
        pyarrow.fs.FileSystem.from_uri(path)
        if urlparse(path).scheme
        else (pyarrow.fs.LocalFileSystem(), path)
    )


def _write_bundle(
    frames: Iterator[pa.RecordBatch],
    archive_dir: str,
    warc_date: str,
    bundle_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    """Write frames to a new bundle until it reaches ``bundle_bytes``, and yield their index entries."""
    fs, path = _resolve_filesystem(archive_dir)
    fs.create_dir(f"{path}/bundles")
    bundle_id = uuid.uuid4()
    filename = f"{bundle_id.hex}.warc.zst"
    with fs.open_output_stream(
        f"{path}/bundles/{filename}", compression=None
    ) as stream:
        writer = SeekableWriter(stream, level)
        info_headers = {
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        writer.write_frame(
            _build_warc_record(
                "warcinfo",
                f"<{bundle_id.urn}>",
                warc_date,
                info_headers,
                b"software: fillcurve\r\n",
            )
        )
        for frame in frames:
            records = to_object_array(frame["record"])
            frame_idx, lengths = writer.write_frame(b"".join(records)), [
                len(record) for record in records
            ]
            yield pa.record_batch(
                {
                    "record_id": frame["record_id"],
                    "page_id": frame["page_id"],
                    "bundle": [filename] * len(frame),
                    "frame": [frame_idx] * len(frame),
                    "offset": [0, *itertools.accumulate(lengths[:-1])],
                    "length": lengths,
                }
            )
            if stream.tell() >= bundle_bytes:
                break
        writer.write_table()


def _serialize_pages(pages: pa.RecordBatch, warc_date: str) -> pa.RecordBatch:
    records = pa.array(
        [_build_page_record(warc_date, **page) for page in pages.to_pylist()],
        pa.large_binary(),
    )
    return pages.select(["record_id", "page_id"]).append_column("record", records)


def _build_page_record(
    warc_date: str,
    record_id: str,
    page_id: int | None,
    url: str | None,
    refers_to: str | None,
    payload: bytes,
) -> bytes:
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Target-URI": _PLACEHOLDER_URL if url is None else url.translate(_ESCAPES),
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
        "Content-Type": _BLOCK_CONTENT_TYPE,
        **({} if page_id is None else {"Page-ID": page_id}),
    }
    if refers_to is None:
        return _build_warc_record(
            "response", record_id, warc_date, headers, http_header.encode() + payload
        )
    headers |= {
        "WARC-Refers-To": refers_to,
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Truncated": "length",
    }
    return _build_warc_record(
        "revisit", record_id, warc_date, headers, http_header.encode()
    )


def _build_warc_record(
    record_type: str, record_id: str, warc_date: str, headers: dict, block: bytes
) -> bytes:
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
        **headers,
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _parse_records(records: Iterable[bytes]) -> pa.RecordBatch:
    rows = []
    for record in records:
        raw_header, _, body = record.partition(_BLANK_LINE)
        headers = dict(
            line.split(": ", 1) for line in raw_header.decode().split("\r\n")[1:]
        )
        payload = body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]
        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
        url = headers["WARC-Target-URI"]
        if headers["WARC-Type"] == "response" and _compute_digest(payload) != digest:
            raise InputError(
                f"the payload of {headers['WARC-Record-ID']} does not match its digest"
            )
        rows.append(
            {
                "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
                "record_id": headers["WARC-Record-ID"],
                "record_type": headers["WARC-Type"],
                "url": None if url == _PLACEHOLDER_URL else url,
                "payload_digest": digest,
                "refers_to_record": headers.get("WARC-Refers-To"),
                "payload": payload,
            }
        )
    column_types = dict.fromkeys(rows[0], pa.string()) | {
        "page_id": pa.int64(),
        "payload": pa.binary(),
    }
    return pa.RecordBatch.from_pylist(rows, pa.schema(column_types))
