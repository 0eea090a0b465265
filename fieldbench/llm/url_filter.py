"""Pattern-based URL allow and block rules, implemented with native Spark expressions.

Patterns are matched against a URL's address: the lowercased host and everything after it. Pattern syntax:

- ``*`` matches any text, and ``^`` matches the end or any character other than a letter, a digit or ``_.%-``;
- a leading ``||`` anchors to the start of the host or a parent domain, and a leading ``|`` to the start of the host;
- a trailing ``|`` anchors to the end.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbench.functions.columns import column
from fieldbench.operators.skew import join_skewed_groups
from fieldbench.runtime import checkpoint

_URL_PARTS = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_TOKEN = "[a-z0-9]+"
# Only a token delimited on both sides in the pattern is guaranteed to be a whole token in every matching URL.
_WHOLE_TOKEN = f"(?<=[^a-z0-9*]){_TOKEN}(?=[^a-z0-9*])"
# Added to every URL as the join key for rules that have no whole token.
_CATCH_ALL_TOKEN = ""


class Rule(NamedTuple):
    pattern: str
    verdict: str
    priority: int = 0
    match_case: bool = False


def make_site_rule(verdict: str, host: str, path: str, priority: int = 0) -> Rule:
    """Build a rule matching the prefix ``path`` on a host and its subdomains. ``path`` must start with a slash."""
    return Rule(f"||{host.lower()}{path}", verdict, priority, match_case=True)


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a small set of rules. For long lists, prefer reading files with the same schema."""
    rows = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rows = rows.cast(
        "array<struct<pattern: string, verdict: string, priority: int, match_case: boolean>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Return each page's ``page_id, host, path, verdict``, with the ``pattern`` and ``priority`` of the winning rule.

    Each rule is indexed by its least frequent token among the input URLs. URLs are joined to candidate rules by
    token, and only those rules' regexes are evaluated. Matches are ranked by highest priority, then longest pattern,
    then greatest verdict, so "block" takes precedence over "allow". If no rule matches, the verdict is ``default``
    and the rule columns are null.

    The host spans from the first ``://`` to the next ``/``, ``?`` or ``#``, and the path from there to the next ``?``
    or ``#``. Both are empty if the URL is null or has no ``://``. URLs are never truncated. Rows are deduplicated by
    id (including null ids) and address. Rules without a pattern or verdict are ignored, as are extra columns in
    either input. Either input may be empty.
    """
    host, path, rest = (
        F.coalesce(F.regexp_extract(column(url_col), _URL_PARTS, n), F.lit(""))
        for n in (1, 2, 3)
    )
    urls = pages.select(
        column(id_col).alias("page_id"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
        rest.alias("rest"),
    )
    address = F.concat("host", "path", "rest")
    tokens = F.array_union(
        F.regexp_extract_all(_ascii_lower(address), F.lit(_TOKEN), 0),
        F.lit([_CATCH_ALL_TOKEN]),
    )
    url_tokens = urls.withColumn("token", F.explode(tokens))

    rule_index = checkpoint(
        index_rules(rules, url_tokens.groupBy("token").agg(F.count("*").alias("size")))
    )
    candidates = join_skewed_groups(
        url_tokens, rule_index, "token", urls.columns, is_partial=True
    )
    precedence = F.struct("priority", F.length("pattern"), "verdict", "pattern")
    matches = candidates.filter(F.regexp_like(address, F.col("regex"))).select(
        *urls.columns, precedence.alias("rule")
    )
    classified = (
        urls.unionByName(matches, allowMissingColumns=True)
        .groupBy(urls.columns)
        .agg(F.max("rule").alias("rule"))
    )
    verdict = F.coalesce("rule.verdict", F.lit(default)).alias("verdict")
    return classified.select(
        "page_id", "host", "path", verdict, "rule.pattern", "rule.priority"
    )


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return the distinct rules, each with its ``regex``, rarest ``token`` and that token's URL count (``size``)."""
    rules = rules.select(*Rule._fields).filter(
        (F.col("pattern") != "") & F.col("verdict").isNotNull()
    )
    tokens = F.regexp_extract_all(
        _ascii_lower(F.col("pattern")), F.lit(_WHOLE_TOKEN), 0
    )
    rule_tokens = rules.withColumn(
        "token",
        F.explode(
            F.when(F.size(tokens) > 0, tokens).otherwise(F.lit([_CATCH_ALL_TOKEN]))
        ),
    )
    with_counts = rule_tokens.join(token_counts, "token", "left").na.fill(
        {"size": 0, "priority": 0, "match_case": False}
    )
    rarest = with_counts.groupBy(*Rule._fields).agg(
        F.min(F.struct("size", "token")).alias("rarest")
    )
    return rarest.select(
        *Rule._fields,
        "rarest.*",
        _pattern_to_regex(F.col("pattern"), F.col("match_case")).alias("regex"),
    )


def _pattern_to_regex(pattern: Column, match_case: Column) -> Column:
    """Convert a pattern to a regex, using atomic groups between wildcards to prevent catastrophic backtracking."""
    prefix = (
        F.when(pattern.startswith("||"), r"(?:[^/?#]*?\.)??")
        .when(pattern.startswith("|"), "")
        .otherwise(".*?")
    )
    body = F.regexp_replace(pattern, r"\A\|\|?|\|\z", "")
    body = F.regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = F.replace(body, F.lit("*"), F.lit(")(?>.*?"))
    body = F.replace(body, F.lit("^"), F.lit(r"(?:[^A-Za-z0-9_.%-]|\z)"))
    suffix = F.when(pattern.endswith("|"), r"\z)").otherwise(")")
    return F.concat(
        F.when(match_case, r"(?s)\A(?>").otherwise(r"(?si)\A(?>"), prefix, body, suffix
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
