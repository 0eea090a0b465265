"""Tests for credential detection and masking. All keys, passwords and hosts are fake."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F
from fieldbench.llm.credentials import (
    DETECTORS,
    SECRET,
    CredentialPart,
    find_secrets,
    link_parts,
    mask_secrets,
)
from tests.llm.corpus import create_documents_df, get_physical_plan, generate_text
from tests.support import assert_rows_equal, collect_tuples

ACCESS_ID = "AKIA" + "MADEUP00" * 2
RANDOM = "q7Zt2LmX9vRb4KpW8sYc3NhJ6dGf1TuE5aVx0Oi"
STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def test_weak_parts_require_partner_in_same_scope(spark):
    cases = {
        "password = hunter2": [],
        "user = ada\nhost = db.example": [],
        f"see https://a.example/ {RANDOM}": [],
        "user = ada\npassword = hunter2": [("account", "ada"), ("password", "hunter2")],
        "user = ada\n\npassword = hunter2": [],
        "user = ada\n[other]\npassword = hunter2": [],
        "user = ada password = ${VAULT}": [],
        "pwd=hunter2"
        + " " * 295
        + "host=db.example": [("password", "hunter2"), ("endpoint", "db.example")],
        "pwd=hunter2" + " " * 296 + "host=db.example": [],
        f"😀 {ACCESS_ID} {RANDOM}": [("access", ACCESS_ID), ("random", RANDOM)],
        "db://ada:s3cret@db.example:5432/x": [
            ("url_account", "ada"),
            ("url_password", "s3cret"),
            ("endpoint", "db.example:5432"),
        ],
        "token: abcdefghijklm endpoint=https://api.example": [
            ("assign", "abcdefghijklm"),
            ("endpoint", "api.example"),
        ],
    }
    result_df = create_documents_df(spark, cases).select(
        "text", find_secrets(F.col("text")).alias("parts")
    )
    parts_by_text = dict(result_df.collect())
    assert {
        text: [(part.kind, text[part.start : part.end]) for part in parts]
        for text, parts in parts_by_text.items()
    } == cases
    assert [part.partner for part in parts_by_text[f"😀 {ACCESS_ID} {RANDOM}"]] == [
        None,
        2,
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_masks_all_detected_secrets(spark):
    long_text = generate_text(1, 200_000)
    many_secrets_text = "user=ada pwd=hunter2 " * 30_000
    cases = [
        (None, None),
        ("", ""),
        ("password = hunter2", "password = hunter2"),
        ("0123456789abcdef", "[REDACTED]"),
        (
            f'{long_text} token = "0123456789abcdef.x" é',
            f'{long_text} token = "[REDACTED]" é',
        ),
        *[(many_secrets_text, "user=[REDACTED] pwd=[REDACTED] " * 30_000)] * 2,
    ]
    masked_df = create_documents_df(spark, [text for text, _ in cases]).withColumn(
        "text", mask_secrets(F.col("text"))
    )
    assert_rows_equal(
        masked_df.withColumn("left", find_secrets(F.col("text"))),
        [(doc_id, text, []) for doc_id, (_, text) in enumerate(cases)],
    )


@pytest.mark.parametrize("detector", DETECTORS, ids=lambda detector: detector.kind)
def test_detector_avoids_excessive_backtracking_on_repetitive_text(detector):
    fragments = [
        *"host:a, host: server=a:b ://a ://a: ://: token: pwd=$ user:@ a AKIA".split(),
        "token ",
    ]
    start_time = time.process_time()
    for fragment in fragments:
        re.findall(
            detector.pattern,
            "0123456789abcdef " + fragment * (2**18 // len(fragment)),
            re.ASCII,
        )
    assert time.process_time() - start_time < 10


def test_reports_only_hosts_near_token_in_large_document(spark):
    text = "0123456789abcdef host=ada:pw@db.example " + "host:a," * 150_000
    ((parts,),) = collect_tuples(
        create_documents_df(spark, [text]).select(find_secrets(F.col("text")))
    )
    assert [text[part["start"] : part["end"]] for part in parts] == [
        "0123456789abcdef",
        "db.example",
        *["a"] * 39,
    ]


@pytest.mark.parametrize("seed", range(20))
def test_link_parts_matches_brute_force(seed):
    rng, max_distance = random.Random(seed), 15
    starts = sorted(rng.sample(range(1_000), 60))
    parts = [
        CredentialPart(
            start, start + rng.randint(1, 12), start // 200, rng.choice(DETECTORS)
        )
        for start in starts
    ]
    parts = [part for part in parts if part.end // 200 == part.scope]
    strong_parts = [part for part in parts if not part.detector.needs]

    def find_partners(part: CredentialPart) -> list[int]:
        if part.detector.role in [
            other.detector.role
            for other in strong_parts
            if other.start < part.start < part.end <= other.end
        ]:
            return []
        candidates = [
            other
            for other in parts
            if other.scope == part.scope and other.start - max_distance <= part.end
        ]
        candidates = [
            other
            for other in candidates
            if part.start <= other.end + max_distance
            and other.detector.role in part.detector.needs
        ]
        return [
            other.start
            for other in candidates
            if other.detector.role != SECRET
            or other in strong_parts
            or find_partners(other)
        ]

    partner_by_part = dict(link_parts(parts, max_distance))
    assert list(partner_by_part) == [
        part for part in parts if part in strong_parts or find_partners(part)
    ]
    assert all(
        partner in ([None] if part in strong_parts else find_partners(part))
        for part, partner in partner_by_part.items()
    )
