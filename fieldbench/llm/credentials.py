"""Credential detection and masking, using nearby identifiers, secrets and endpoints to confirm weak matches."""

from __future__ import annotations

import bisect
import math
import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.pandas.types import from_arrow_type

from fieldbench.llm.batches import map_texts

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
# Maximum number of characters between two parts of the same credential.
MAX_LINK_DISTANCE = 300


class Detector(NamedTuple):
    """Detects one kind of credential part: the last capture group of each ``pattern`` match that passes ``accepts``.

    A detector without ``needs`` is strong: its parts are always reported. A weak part is reported only near a part
    with one of the roles in ``needs``. Patterns must behave identically in Python and RE2.
    """

    kind: str
    role: str
    pattern: str
    needs: tuple[str, ...] = ()
    accepts: Callable[[str], bool] = bool


class CredentialPart(NamedTuple):
    """A detected span. ``lead`` is the length of the matched prefix before it, such as a secret's variable name."""

    start: int
    end: int
    scope: int
    detector: Detector
    lead: int = 0


def looks_random(value: str) -> bool:
    """Return whether a value has digits, mixed-case letters and at least four bits of entropy per character."""
    entropy = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    ) / len(value)
    return entropy >= 4 and all(
        re.search(char_class, value) for char_class in ("[0-9]", "[a-z]", "[A-Z]")
    )


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_ACCOUNT_NAMES = r"user(?:_?name|_?id)?|login|\buid|client_?id|app_?id|account_?(?:name|s?id)|access_?key_?id"
_PASSWORD_NAMES = r"password|passwd|pwd|passphrase|secret(?:_access)?(?:_?key)?|token|api_?key|account_?key"
_HOST_PORT = r"[a-z0-9.-]+(?::[0-9]+)?"
# The search for '@' must stop where the next match can begin, or a text with many hosts would take quadratic time.
_URL_LOGIN = r"://(?:[^\s/@=]+@)?"
_BARE_LOGIN = r"(?:[^\s/@=:]+(?::[^\s/@=:]*)?@)?"
DETECTORS = (
    Detector(
        "assign",
        SECRET,
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT}([A-Za-z0-9+/_.=-]+)",
        accepts=lambda value: len(value) >= 12,
    ),
    Detector("access", IDENTIFIER, r"(AKIA[A-Z0-9]{14,})"),
    Detector("hex", SECRET, r"([0-9a-f]{16,})"),
    # Skip placeholders, i.e. values that start like a variable reference or a mask.
    Detector(
        "password",
        SECRET,
        rf"""(?i)(?:{_PASSWORD_NAMES}){_ASSIGNMENT}([^\s"',;$%*<\[{{][^\s"',;&]{{3,}})""",
        (IDENTIFIER, ENDPOINT),
    ),
    Detector(
        "url_password",
        SECRET,
        r"://[^\s/:@]*:([^\s/@$%*<\[{][^\s/@]*)@",
        (IDENTIFIER, ENDPOINT),
    ),
    Detector(
        "random", SECRET, r"([A-Za-z0-9+/_-]{32,}={0,2})", (IDENTIFIER,), looks_random
    ),
    Detector(
        "account",
        IDENTIFIER,
        rf"(?i)(?:{_ACCOUNT_NAMES}){_ASSIGNMENT}([A-Za-z0-9@+_.-]{{2,}})",
        (SECRET,),
    ),
    Detector("url_account", IDENTIFIER, r"://([^\s/:@\[]+):[^\s/@]+@", (SECRET,)),
    Detector(
        "endpoint",
        ENDPOINT,
        rf"(?i)(?:(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?:[a-z]+{_URL_LOGIN}|{_BARE_LOGIN})|{_URL_LOGIN})({_HOST_PORT})",
        (SECRET,),
    ),
)
# A scope ends at a blank line or before an INI-style section header.
_SCOPE_END = re.compile(r"\n(?=[ \t\r]*\n|\[[\w .-]+\][ \t\r]*\n)")
_POSITION_FIELDS = dict.fromkeys(("start", "end", "partner", "match_start"), pa.int32())
_FINDINGS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "role": pa.string(), **_POSITION_FIELDS})
)


def find_secrets(
    text: Column,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> Column:
    """Return the credential parts in a text as an array of ``kind, role, start, end, partner, match_start`` structs.

    Positions are zero-based code point offsets, and ``end`` is exclusive. ``partner`` is the start of the part that
    confirms a weak part, or null for a strong part. ``match_start`` is the start of the detector's full match, such as
    the name in ``token=...``. Parts are ordered by start, then by detector order.

    Texts are scanned in full in linear time, and null or empty text returns an empty array. Scopes never span
    documents, so parts are linked within the task and no shuffle is needed. Rows are processed independently, so
    duplicate rows, other columns and empty tables need no special handling.
    """

    def find_in_batch(texts: pa.Array) -> pa.Array:
        findings = [[] for _ in range(len(texts))]
        for row, _, linked_parts in _scan(texts, detectors, max_distance):
            findings[row] = [
                (
                    p.detector.kind,
                    p.detector.role,
                    p.start,
                    p.end,
                    partner,
                    p.start - p.lead,
                )
                for p, partner in linked_parts
            ]
        return pa.array(findings, _FINDINGS_TYPE)

    return map_texts(
        find_in_batch, from_arrow_type(_FINDINGS_TYPE).simpleString(), text
    )


def mask_secrets(
    text: Column,
    mask: str = "[REDACTED]",
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = MAX_LINK_DISTANCE,
) -> Column:
    """Replace every part that ``find_secrets`` reports with ``mask``, merging overlapping parts into one.

    Text without findings is returned unchanged, and nulls are preserved.
    """

    def mask_batch(texts: pa.Array, is_not_null: pa.Array) -> pa.Array:
        masked = [None] * len(texts)
        for row, original, linked_parts in _scan(texts, detectors, max_distance):
            unmasked_chunks, position = [], 0
            for part, _ in linked_parts:
                if part.start > position or not unmasked_chunks:
                    unmasked_chunks.append(original[position : part.start])
                position = max(position, part.end)
            masked[row] = mask.join([*unmasked_chunks, original[position:]])
        return pc.if_else(
            is_not_null, pc.coalesce(pa.array(masked, texts.type), texts), None
        )

    return map_texts(mask_batch, "string", text, text.isNotNull())


def link_parts(
    parts: Sequence[CredentialPart], max_distance: int
) -> list[tuple[CredentialPart, int | None]]:
    """Return the parts to report, each with the start of the part that confirms it, or None for a strong part.

    ``parts`` must be sorted by start. Weak secrets are first joined to all identifiers and endpoints. Those are then
    joined to the confirmed secrets only, so a discarded secret cannot confirm anything. A weak part contained in a
    strong part of the same role is dropped.
    """
    partners: dict[CredentialPart, int | None] = {
        part: None for part in parts if not part.detector.needs
    }
    strong_end_by_role = dict.fromkeys((IDENTIFIER, SECRET, ENDPOINT), 0)
    weak_parts: dict[Detector, list[CredentialPart]] = {}
    for part in parts:
        if part in partners:
            strong_end_by_role[part.detector.role] = max(
                strong_end_by_role[part.detector.role], part.end
            )
        elif part.end > strong_end_by_role[part.detector.role]:
            weak_parts.setdefault(part.detector, []).append(part)
    for detector in sorted(weak_parts, key=lambda detector: detector.role != SECRET):
        role_matches = (part for part in parts if part.detector.role in detector.needs)
        candidates = [
            part
            for part in role_matches
            if part.detector.role != SECRET or part in partners
        ]
        partners.update(_interval_join(weak_parts[detector], candidates, max_distance))
    return [(part, partners[part]) for part in parts if part in partners]


def _interval_join(
    parts: Sequence[CredentialPart],
    candidates: Sequence[CredentialPart],
    max_distance: int,
) -> Iterator[tuple[CredentialPart, int]]:
    """Yield each part that has a candidate within ``max_distance`` in the same scope, with that candidate's start.

    ``candidates`` must be sorted by start. Of those that start early enough, only the one that ends last needs to be
    checked, which avoids a pairwise comparison.
    """
    sort_keys = [(candidate.scope, candidate.start) for candidate in candidates]
    running_max_by_end = list(
        accumulate(
            candidates,
            lambda acc, candidate: max(acc, candidate, key=lambda part: part.end),
        )
    )
    for part in parts:
        if n_eligible := bisect.bisect_right(
            sort_keys, (part.scope, part.end + max_distance)
        ):
            candidate = running_max_by_end[n_eligible - 1]
            if (
                candidate.scope == part.scope
                and candidate.end + max_distance >= part.start
            ):
                yield part, candidate.start


def _scan(
    texts: pa.Array, detectors: Sequence[Detector], max_distance: int
) -> Iterator[tuple[int, str, list]]:
    """Yield the row index, text and linked parts of each text that passes a single-pass RE2 prefilter."""
    prefilter_patterns = [
        detector.pattern for detector in detectors if detector.needs != (SECRET,)
    ]
    rows = pc.indices_nonzero(
        pc.match_substring_regex(
            texts, "|".join(f"(?:{pattern})" for pattern in prefilter_patterns)
        )
    )
    candidate_texts = texts.take(rows)
    hits = [
        pc.match_substring_regex(candidate_texts, detector.pattern).to_pylist()
        for detector in detectors
    ]
    for row, text, *row_hits in zip(
        rows.to_pylist(), candidate_texts.to_pylist(), *hits
    ):
        scope_ends = [match.start() for match in _SCOPE_END.finditer(text)]
        parts = [
            _part_from_match(match, detector, scope_ends)
            for detector, hit in zip(detectors, row_hits)
            if hit
            for match in re.finditer(detector.pattern, text, re.ASCII)
            if detector.accepts(match[match.re.groups])
        ]
        yield row, text, link_parts(
            sorted(parts, key=lambda part: part.start), max_distance
        )


def _part_from_match(
    match: re.Match, detector: Detector, scope_ends: Sequence[int]
) -> CredentialPart:
    start, end = match.span(match.re.groups)
    return CredentialPart(
        start,
        end,
        bisect.bisect(scope_ends, match.start()),
        detector,
        start - match.start(),
    )
