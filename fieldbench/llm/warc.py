"""Write and read WARC archives with payload deduplication, and resolve their revisit records.

A captures DataFrame has ``capture_id`` (long), ``target_uri``, ``captured_at`` (ISO 8601 string in UTC), ``http_head``
(the response's status line, headers and trailing blank line, as bytes) and ``payload`` (bytes).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import time
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldbench.functions.columns import column
from fieldbench.llm.batches import SLICE_BYTES, iter_slices
from fieldbench.llm.tables import checkpoint_and_release
from fieldbench.operators.skew import ROWS_PER_SALT, join_as_struct, join_skewed_groups
from fieldbench.runtime import run_in_parallel, generate_run_name, ensure_min_partitions
from fieldbench.sources.files import Folder, escape_glob_path

CAPTURE_COLUMNS = ("capture_id", "target_uri", "captured_at", "http_head", "payload")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC requires a target URI, so this is written for captures that have none.
PLACEHOLDER_URI = "about:blank"
_RECORD_SCHEMA = """
    file string, record_type string, record_id string, refers_to_record string, stated_digest string,
    capture_id bigint, target_uri string, captured_at string, http_head binary, payload binary"""

_HEADER = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]+\r\n)+)\r\n")
_RECORD_END = b"\r\n\r\n"
_MAX_HEADER_BYTES = 2**22


def pages_to_captures(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Convert pages to undated captures of UTF-8 HTTP 200 responses. Null HTML becomes an empty payload."""
    payload = F.coalesce(column(html_col).cast("string"), F.lit("")).cast("binary")
    head_template = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return pages.select(
        column(id_col).cast("bigint"),
        column(url_col).cast("string"),
        F.lit(None).cast("string"),
        F.format_string(head_template, F.octet_length(payload)).cast("binary"),
        payload,
    ).toDF(*CAPTURE_COLUMNS)


def write_archives(
    captures: DataFrame, folder: str, min_revisit_bytes: int = 1_000
) -> None:
    """Write one record per capture, with new record ids and digests, to ``.warc.gz`` files in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-1: the capture with the highest id is written
    as the response and the others as revisits of it. Only headers are shuffled by digest, never payloads.

    Null ids sort lowest, and ties are broken by URI and date. Duplicate rows produce records that differ only in
    record id; if there are any, payloads are shuffled too. Null bytes default to empty, a null date to the write time
    and a null or empty URI to ``PLACEHOLDER_URI``. Spaces and control characters in URIs and dates are
    percent-encoded. Payloads are never truncated and extra columns are ignored. Empty input produces no records.
    """
    empty_bytes = F.lit(b"")
    now = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
    records = ensure_min_partitions(captures.select(*CAPTURE_COLUMNS)).withColumns(
        {
            "target_uri": F.coalesce(
                F.nullif(F.make_valid_utf8("target_uri"), F.lit("")),
                F.lit(PLACEHOLDER_URI),
            ),
            "captured_at": F.coalesce("captured_at", F.lit(now)),
            "http_head": F.coalesce("http_head", empty_bytes),
            "payload": F.coalesce("payload", empty_bytes),
        }
    )
    record_id = _record_id(
        F.lit(generate_run_name()),
        "capture_id",
        "target_uri",
        "captured_at",
        F.sha1("http_head"),
        "digest",
    )
    records = records.withColumn("digest", F.sha1("payload")).withColumn(
        "record_id", record_id
    )

    record_key = F.struct("capture_id", "target_uri", "captured_at", "record_id").alias(
        "own"
    )
    headers = checkpoint_and_release(
        records.select("digest", record_key, F.octet_length("payload").alias("n_bytes"))
    )
    duplicate_counts = checkpoint_and_release(
        headers.groupBy("own.record_id").count().where(F.col("count") > 1)
    )
    headers = headers.where(F.col("n_bytes") >= min_revisit_bytes)
    originals = headers.groupBy("digest").agg(
        F.count("*").alias("size"), F.max("own").alias("original")
    )
    matched = join_skewed_groups(
        headers,
        checkpoint_and_release(originals.where(F.col("size") > 1)),
        "digest",
        ["own"],
    )
    revisits = matched.where(F.col("own.record_id") != F.col("original.record_id"))
    revisits = revisits.select("own.record_id", "original").distinct()
    has_duplicates = not duplicate_counts.isEmpty()
    deduplicated = records.dropDuplicates(["record_id"]) if has_duplicates else records
    annotated = join_as_struct(
        deduplicated, F.col("record_id"), checkpoint_and_release(revisits), "revisit"
    )
    annotated = annotated.withColumn("original", F.col("revisit.original")).drop(
        "revisit"
    )
    if has_duplicates:
        annotated = _expand_duplicates(annotated, duplicate_counts)

    # Spark's text writer commits a task's file only if the task succeeds, on any file system. It writes bytes
    # unchanged and appends a line separator to each row, which here supplies the last byte of the row's gzip member.
    members = annotated.mapInArrow(
        _build_truncated_gzip_members, "member binary"
    ).select(F.col("member").cast("string"))
    members.write.text(folder, compression="none", lineSep="\0")
    output_dir = Folder(captures.sparkSession, folder)
    renames = [
        partial(output_dir.rename, name, name.removesuffix(".txt") + ".warc.gz")
        for name in output_dir.children("")
    ]
    run_in_parallel(captures.sparkSession, renames)


def read_archives(spark: SparkSession, folder: str, salvage: bool = False) -> DataFrame:
    """Read the records from all ``.warc.gz`` and ``.warc`` files in a folder.

    Returns the capture columns plus ``file``, ``record_type``, ``record_id``, ``refers_to_record`` and the payload's
    ``stated_digest`` as hex SHA-1. A byte range that is not a complete record produces a row of type "damaged".
    Compressed files are streamed; uncompressed files are loaded whole, since Spark would split them mid-record.

    A corrupt gzip file, such as an interrupted download, fails the job. With ``salvage``, it yields the records before
    the corruption followed by a damaged row, or no rows if its first line is unreadable. Spark cannot distinguish
    corruption from a transient read error that it would otherwise retry, so enable ``salvage`` only when needed.
    """
    path = escape_glob_path(folder)
    file_col = F.col("_metadata.file_path").alias("file")
    lines = spark.read.option("ignoreCorruptFiles", salvage).text(
        path, lineSep="\r", pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.format("binaryFile").load(path, pathGlobFilter="*.warc")
    chunks = lines.select(
        file_col, F.concat(F.col("value").cast("binary"), F.lit(b"\r")).alias("chunk")
    )
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for file_path, file_chunks in groupby(
            _iter_rows(batches, "chunk"), itemgetter(0)
        ):
            for record in parse_records(chunk for _, chunk in file_chunks):
                rows.append(
                    {
                        "file": file_path,
                        **(
                            _record_to_row(*record)
                            if record
                            else {"record_type": "damaged"}
                        ),
                    }
                )
                n_bytes += 1024 + len(rows[-1].get("payload", b""))
                if n_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return chunks.union(uncompressed.select(file_col, "content")).mapInArrow(
        parse_partition, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the response and revisit headers from ``read_archives`` records, joining each revisit to its original.

    The columns are ``capture_id, target_uri, record_id, record_type``, the ``payload_digest`` and ``payload_bytes`` of
    the full payload, and for revisits the ``original_capture_id`` and ``original_record_id``. A response's digest is
    computed from its payload. The original is the highest-id response matching the revisit's stated digest; if there
    is none, the original's ids and the payload size are null. Duplicate records are preserved.
    """
    is_revisit = F.col("record_type") == "revisit"
    digest = F.when(is_revisit, F.coalesce("stated_digest", F.lit(""))).otherwise(
        F.sha1("payload")
    )
    n_bytes = F.when(~is_revisit, F.octet_length("payload").cast("bigint"))
    headers = checkpoint_and_release(
        records.where(F.col("record_type").isin("response", "revisit")).select(
            "capture_id",
            "target_uri",
            "record_id",
            "record_type",
            digest.alias("payload_digest"),
            n_bytes.alias("payload_bytes"),
        )
    )
    original = F.max(
        F.when(~is_revisit, F.struct("capture_id", "record_id", "payload_bytes"))
    )
    originals = headers.groupBy("payload_digest").agg(
        F.count_if(is_revisit).alias("size"), original.alias("original")
    )
    revisited = checkpoint_and_release(originals.where(F.col("size") > 0))
    revisits = join_skewed_groups(
        headers.where(is_revisit), revisited, "payload_digest", ["record_id"], "left"
    ).select(
        *headers.drop("payload_bytes").columns,
        "original.payload_bytes",
        F.col("original.capture_id").alias("original_capture_id"),
        F.col("original.record_id").alias("original_record_id"),
    )
    return headers.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def restore_captures(records: DataFrame) -> DataFrame:
    """Reconstruct captures from ``read_archives`` records, filling in each revisit's payload from its original.

    Pass the result to ``write_archives`` to deduplicate across multiple crawls. Revisits without an original are
    dropped; use ``resolve_revisits`` to find them.
    """
    responses = records.where(F.col("record_type") == "response")
    revisits = checkpoint_and_release(
        records.where(F.col("record_type") == "revisit").select(
            "stated_digest", *CAPTURE_COLUMNS[:-1]
        )
    )
    payloads = responses.select(
        F.sha1("payload").alias("stated_digest"), "payload"
    ).dropDuplicates(["stated_digest"])
    referenced_payloads = (
        revisits.groupBy("stated_digest")
        .agg(F.count("*").alias("size"))
        .join(payloads, "stated_digest")
    )
    restored = join_skewed_groups(
        revisits,
        checkpoint_and_release(referenced_payloads),
        "stated_digest",
        revisits.columns,
        is_partial=True,
    )
    return responses.select(*CAPTURE_COLUMNS).union(restored.select(*CAPTURE_COLUMNS))


def _expand_duplicates(records: DataFrame, duplicate_counts: DataFrame) -> DataFrame:
    """Replicate each distinct record according to ``duplicate_counts``, giving each extra copy a new record id."""
    n_copies = F.coalesce("count", F.lit(1))
    batch_start = F.col("batch")
    batch_starts = F.explode(F.sequence(F.lit(0), n_copies - 1, F.lit(ROWS_PER_SALT)))
    salted = (
        records.join(duplicate_counts, "record_id", "left")
        .withColumn("batch", batch_starts)
        .repartition("record_id", "batch")
    )
    copies = salted.withColumn(
        "copy",
        F.explode(
            F.sequence(batch_start, F.least(batch_start + ROWS_PER_SALT, n_copies) - 1)
        ),
    )
    record_id = F.when(F.col("copy") == 0, F.col("record_id")).otherwise(
        _record_id("record_id", "copy")
    )
    return copies.withColumn("record_id", record_id).select(records.columns)


def _record_id(*parts: Column | str) -> Column:
    """Build a name-based UUID that is deterministic across task retries."""
    digest = F.md5(F.to_json(F.struct(*parts)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _iter_rows(batches: Iterator[pa.RecordBatch], payload: str) -> Iterator[tuple]:
    for batch in batches:
        for row_slice in iter_slices(batch[payload]):
            yield from zip(
                *(
                    values.to_numpy(zero_copy_only=False)
                    for values in batch[row_slice].columns
                )
            )


def _build_truncated_gzip_members(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialize each record as a gzip member without its trailing zero byte.

    That byte is the most significant byte of the uncompressed size. If it is non-zero, an empty member is appended
    so that the last byte is zero.
    """
    for batch in batches:
        for row_slice in iter_slices(batch["payload"]):
            members = (
                _serialize_capture(**record) for record in batch[row_slice].to_pylist()
            )
            zero_terminated = (
                member + gzip.compress(b"", mtime=0) if member[-1] else member
                for member in members
            )
            yield pa.record_batch(
                [pa.array([member[:-1] for member in zero_terminated], pa.binary())],
                ["member"],
            )


def _serialize_capture(
    capture_id: int | None,
    target_uri: str,
    captured_at: str,
    http_head: bytes,
    payload: bytes,
    digest: str,
    record_id: str,
    original: dict | None,
) -> bytes:
    block = http_head if original else http_head + payload
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": _percent_encode(captured_at),
        "WARC-Target-URI": _percent_encode(target_uri),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Block-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Capture-ID": capture_id,
        "Content-Type": (
            "application/http; msgtype=response"
            if http_head
            else "application/octet-stream"
        ),
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _percent_encode(original["target_uri"]),
            "WARC-Refers-To-Date": _percent_encode(original["captured_at"]),
        }
    return serialize_record(fields, block)


def _percent_encode(value: str) -> str:
    return re.sub(r"[\x00-\x20\x7f<>]", lambda match: quote(match[0]), value)


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    payload_start = re.search(rb"\r?\n\r?\n|\Z", block).end() if is_http else 0
    capture_id = (
        int(fields["capture-id"])
        if re.fullmatch("-?[0-9]{1,19}", fields.get("capture-id", ""))
        else None
    )
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "stated_digest": _digest_to_hex(fields.get("warc-payload-digest", "")),
        "capture_id": (
            capture_id
            if capture_id is not None and -(2**63) <= capture_id < 2**63
            else None
        ),
        "target_uri": fields.get("warc-target-uri", "").strip("<>") or None,
        "captured_at": fields.get("warc-date"),
        "http_head": block[:payload_start],
        "payload": block[payload_start:],
    }


def _digest_to_hex(digest: str) -> str | None:
    """Convert a prefixed base32 or base16 SHA-1 digest to plain hex, or return None if it is not one."""
    match = re.fullmatch("sha-?1:(?:([a-z2-7]{32})|([0-9a-f]{40}))", digest.lower())
    return match and (match[2] or base64.b32decode(match[1].upper()).hex())


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that readers can seek to it. Fields set to None are omitted."""
    fields = {**fields, "Content-Length": len(block)}
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + _RECORD_END,
        compresslevel=4,
        mtime=0,
    )


def parse_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[dict[str, str], bytes] | None]:
    """Yield each record's header fields, keyed by lowercase name, and block from an arbitrarily chunked stream.

    Each run of bytes outside a complete record yields a single None, and parsing resumes at the next header.
    """
    chunks, buffer, is_skipping = iter(chunks), bytearray(), False

    def fill_buffer(size: int) -> bool:
        while len(buffer) < size and (chunk := next(chunks, None)) is not None:
            buffer.extend(chunk)
        return len(buffer) >= size

    while True:
        has_more = True
        while not (header := _HEADER.search(buffer)) and has_more:
            if len(buffer) > 2 * _MAX_HEADER_BYTES:
                del buffer[:-_MAX_HEADER_BYTES]
                is_skipping = True
            has_more = fill_buffer(2 * len(buffer) + 1024)
        if not header:
            if is_skipping or buffer.strip():
                yield None
            return
        is_skipping |= bool(buffer[: header.start()].strip())
        fields = _parse_header_fields(header[1])
        start = header.end()
        length = fields.get("content-length", "")
        end = start + int(length) if re.fullmatch("[0-9]{1,10}", length) else None
        if (
            end is None
            or not fill_buffer(end + len(_RECORD_END))
            or not buffer.startswith(_RECORD_END, end)
        ):
            del buffer[:start]
            is_skipping = True
            continue
        if is_skipping:
            yield None
        yield fields, bytes(buffer[start:end])
        del buffer[: end + len(_RECORD_END)]
        is_skipping = False


def _parse_header_fields(header: bytes) -> dict[str, str]:
    lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split("\r\n")
    return {
        name.strip().lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
