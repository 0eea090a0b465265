import base64
import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from fieldbench.llm import warc
from fieldbench.llm.warc import serialize_record, parse_records
from tests.support import assert_rows_equal, collect_tuples

CAPTURES_SCHEMA = "capture_id bigint, target_uri string, captured_at string, http_head binary, payload binary"


def read_gzip_members(directory) -> list[bytes]:
    members = []
    for path in directory.glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    return members


def test_binary_captures_round_trip(spark, tmp_path):
    payload = bytes(range(256)) * 9
    http_head = b"HTTP/1.1 404 Gone\r\n\r\n"
    rows = [
        (n, "http://a.example/", "2024-03-05T12:00:00Z", http_head, payload)
        for n in (None, 1, 1, 2)
    ]
    rows.append((3, "dns:a.example", "2024-03-05T12:00:01Z", b"", b"\r\n\r\n\xff"))
    warc.write_archives(
        spark.createDataFrame(rows, CAPTURES_SCHEMA).withColumn("digest", F.lit(0)),
        str(tmp_path / "out"),
    )
    records_df = warc.read_archives(spark, str(tmp_path / "out"))
    assert_rows_equal(warc.restore_captures(records_df), rows)
    resolved_df = warc.resolve_revisits(records_df).select(
        "capture_id", "original_capture_id", "payload_bytes"
    )
    assert_rows_equal(
        resolved_df,
        [(None, 2, 2304), (1, 2, 2304), (1, 2, 2304), (2, None, 2304), (3, None, 5)],
    )


def test_duplicate_rows_get_unique_record_ids_and_revisits_match_reference(
    spark, tmp_path
):
    payloads = [b"a" * 1_000, b"b" * 1_500, b"c" * 999]
    rows = [
        (n % 10, "http://a.example/", "2024-03-05T12:00:00Z", b"", payloads[n % 10 % 3])
        for n in range(25)
    ]
    rows += [rows[2]] * 1_200
    warc.write_archives(
        spark.createDataFrame(rows, CAPTURES_SCHEMA), str(tmp_path / "out")
    )
    records_df = warc.read_archives(spark, str(tmp_path / "out"))
    max_id_by_payload = {
        payload: n for n, *_, payload in sorted(rows) if len(payload) >= 1_000
    }
    expected = [
        (
            n,
            (
                max_id_by_payload[payload]
                if max_id_by_payload.get(payload, n) != n
                else None
            ),
        )
        for n, *_, payload in rows
    ]
    assert_rows_equal(
        warc.resolve_revisits(records_df).select("capture_id", "original_capture_id"),
        expected,
    )
    actual = collect_tuples(
        records_df.select("record_id", "capture_id", "refers_to_record")
    )
    capture_id_by_record = {
        record_id: capture_id for record_id, capture_id, _ in actual
    }
    assert len(capture_id_by_record) == len(rows) and {
        (n, capture_id_by_record.get(target)) for _, n, target in actual
    } == set(expected)


def test_reports_corrupt_records_and_orphaned_revisits(spark, tmp_path):
    def build_record(record_type: str, block: bytes) -> bytes:
        return gzip.decompress(
            serialize_record(
                {"WARC-Type": record_type, "WARC-Payload-Digest": "sha1:" + "0" * 40},
                block,
            )
        )

    # The invalid bytes and the truncated record are synthetic test data.
    content = (
        build_record("warcinfo", b"x")
        + b"junk"
        + build_record("revisit", b"")
        + build_record("response", b"lost")[:-6]
    )
    (tmp_path / "other.warc").write_bytes(content)
    records_df = warc.read_archives(spark, str(tmp_path))
    assert [row.record_type for row in records_df.collect()] == [
        "warcinfo",
        "damaged",
        "revisit",
        "damaged",
    ]
    assert collect_tuples(
        warc.resolve_revisits(records_df).select("payload_digest", "payload_bytes")
    ) == [("0" * 40, None)]
    assert list(parse_records(content[n : n + 1] for n in range(len(content)))) == list(
        parse_records([content])
    )


def test_truncated_archive_raises_unless_salvage_is_enabled(spark, tmp_path):
    # The records are synthetic, and one file is deliberately truncated.
    members = [
        warc.serialize_record(
            {"WARC-Type": "response", "Capture-ID": n},
            random.Random(n).randbytes(2_000),
        )
        for n in range(6)
    ]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members[:3])[:-1_000])
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(members[3:]))
    with pytest.raises(Exception, match="cut.warc.gz"):
        warc.read_archives(spark, str(tmp_path)).collect()
    salvaged_df = warc.read_archives(spark, str(tmp_path), salvage=True).select(
        "record_type", "capture_id", "payload"
    )
    intact_rows = [
        ("response", n, random.Random(n).randbytes(2_000)) for n in (0, 1, 3, 4, 5)
    ]
    assert_rows_equal(salvaged_df, [*intact_rows, ("damaged", None, None)])
