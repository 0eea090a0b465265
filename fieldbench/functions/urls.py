"""Helpers for classifying and rewriting URLs. They use string operations because crawled URLs are often malformed."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def host(url: Column) -> Column:
    """Extract the lowercased text between the first '://' and the path, query or fragment, or '' without '://'."""
    return F.lower(F.regexp_extract(url, "://([^/?#]*)", 1))


def extract_slug(url: Column) -> Column:
    """Extract the text after the last '/', including any query string."""
    return F.substring_index(url, "/", -1)


def has_allowed_host(url: Column, hosts: Sequence[str]) -> Column:
    """Check for an HTTP(S) URL whose host exactly matches one of ``hosts``. Longer lookalike hosts are rejected."""
    return url.rlike(rf"\Ahttps?://(?:{'|'.join(map(re.escape, hosts))})/")


def to_archive_url(url: Column, archive_host: str, snapshot: str) -> Column:
    """Rewrite a URL to point to its web archive snapshot, unless it already contains ``archive_host``."""
    prefix = F.lit(f"https://{archive_host}/web/{snapshot}/")
    return F.when(url.contains(archive_host), url).otherwise(F.concat(prefix, url))
