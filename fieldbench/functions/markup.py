"""Column expressions for querying HTML.

``parse_html`` flattens a page into two arrays in document order: elements and text nodes. Each element stores the
range it spans in both arrays, so descendants and their text can be looked up with native Spark slices and filters.
Only tokenization runs in Python, because Spark's XML functions reject typical HTML.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from html import entities, unescape
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from fieldbench.functions.columns import bind
from fieldbench.functions.text import null_to_empty, trim_white_space

Matcher = Callable[[Column], Column]

# Approximate amount of HTML parsed at once. As Python objects, parsed pages are many times larger than their markup.
SLICE_BYTES = 2**19
# HTML void elements, which have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Matches all non-text tokens. On a truncated page each branch consumes the rest of the input, keeping the scan linear.
_MARKUP = re.compile(
    r"""( <!--.*?(?:-->|\Z)
        | <script[\s/>].*?(?:</script\s*>|\Z)
        | <style[\s/>].*?(?:</style\s*>|\Z)
        | <[a-z](?:[^=>]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+>?
        | <[/!?][^>]*>? )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(
    r"<(/?)(?!(?:script|style)[\s/>])([a-z][^\s/>]*+)(.*)>",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_ATTRIBUTE_ENTITY = re.compile(r"&(#[xX]?[0-9a-fA-F]+;?|[a-zA-Z0-9]++(?:;|(?!=)))")
_SELF_CLOSING = re.compile(r"""(?:\A|[\s"'])/\Z""")


def _unescape_attribute(raw_value: str) -> str:
    """Decode HTML entities in an attribute value.

    Unlike in text, a named entity without a semicolon is not decoded when followed by an alphanumeric character
    or '=', so ``&currency=`` is preserved.
    """
    return _ATTRIBUTE_ENTITY.sub(
        lambda m: unescape(m[0]) if m[1][0] == "#" else entities.html5.get(m[1], m[0]),
        raw_value,
    )


def _parse_tag(
    markup: str, wanted: Sequence[str]
) -> tuple[str | None, tuple | None, bool]:
    """Return the tag name (None for other markup), the element it opens, if any, and whether it closes an element."""
    if not (match := _TAG.fullmatch(markup)):
        return None, None, False
    slash = match[1]
    name = match[2].lower()
    attr_text = match[3]
    if slash:
        return name, None, True
    attrs = {
        key.lower(): _unescape_attribute("".join(groups))
        for key, *groups in _ATTRIBUTE.findall(attr_text)
    }
    element = name, attrs.get("class", "").split(), tuple(map(attrs.get, wanted))
    return name, element, name in _VOID_TAGS or bool(_SELF_CLOSING.search(attr_text))


def _flatten_html(
    html: str, parse_tag: Callable[[str], tuple]
) -> tuple[list[tuple], list[str]]:
    """Return a page's elements and text nodes, ignoring comments, scripts, styles and unmatched end tags."""
    elements = []
    texts = []
    open_tags = []
    open_offsets = []

    def close_element(depth: int) -> str:
        index, first_text = open_offsets.pop(depth)
        elements[index] += (
            index + 1,
            len(elements) - index - 1,
            first_text,
            len(texts) - first_text,
        )
        return open_tags.pop(depth)

    tokens = iter(_MARKUP.split(html))
    for text, markup in zip_longest(tokens, tokens, fillvalue=""):
        if text:
            texts.append(unescape(text))
        name, element, is_closing = parse_tag(markup)
        if element:
            if name == "p" and "p" in open_tags:
                close_element(open_tags.index("p"))
            open_tags.append(name)
            open_offsets.append((len(elements), len(texts)))
            elements.append(element)
        if is_closing and name in open_tags:
            while close_element(-1) != name:
                pass
    while open_tags:
        close_element(-1)
    return elements, texts


def _parse_html_batches(
    pages: pa.Array, attributes: Sequence[str], page_type: pa.DataType
) -> Iterator[pa.Array]:
    """Yield parsed pages in batches of about ``SLICE_BYTES`` of markup. A page is never split across batches."""
    parse_tag = cache(partial(_parse_tag, wanted=attributes))
    parsed_pages = []
    batch_size = 0
    for page_number, page in enumerate(pages, start=1):
        html = page.as_py() or ""
        parsed_pages.append(_flatten_html(html, parse_tag))
        batch_size += len(html)
        if batch_size >= SLICE_BYTES or page_number == len(pages):
            yield pa.array(parsed_pages, page_type)
            parsed_pages, batch_size = [], 0
            parse_tag.cache_clear()


def parse_html(html: Column, attributes: Sequence[str] = ("id",)) -> Column:
    """Parse HTML into ``struct<elements, texts>``, decoding entities and keeping classes and the given attributes.

    An unclosed element is closed at the end of its parent or the page. An unclosed ``<p>`` is also closed by the
    next ``<p>``.
    """
    element_type = pa.struct(
        {
            "tag": pa.string(),
            "classes": pa.list_(pa.string()),
            "attributes": pa.struct(dict.fromkeys(attributes, pa.string())),
            **dict.fromkeys(
                ("first_child", "n_descendants", "first_text", "n_texts"), pa.int32()
            ),
        }
    )
    page_type = pa.struct(
        {"elements": pa.list_(element_type), "texts": pa.list_(pa.string())}
    )

    @F.arrow_udf(from_arrow_type(page_type))
    def flatten_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            yield from _parse_html_batches(pages, attributes, page_type)

    # Mark the UDF nondeterministic so Catalyst does not inline it into filters, which would parse each page twice.
    return flatten_pages.asNondeterministic()(html)


def element_matcher(
    tag: str,
    with_class: str | None = None,
    class_containing: str | None = None,
    **attributes: str,
) -> Matcher:
    """Build a predicate that matches by tag and, optionally, exact class, class substring or exact attribute values."""

    def matches(node: Column) -> Column:
        condition = node["tag"] == tag
        if with_class:
            condition &= F.array_contains(node["classes"], with_class)
        if class_containing:
            condition &= F.exists(
                node["classes"],
                lambda class_name: class_name.contains(class_containing),
            )
        for name, value in attributes.items():
            condition &= get_attribute(node, name) == value
        return condition

    return matches


def parse_selector(selector: Column) -> Column:
    """Parse a comma-separated list of ``tag``, ``.class`` or ``tag.class`` selectors into an array of structs.

    An empty ``tag`` or ``css_class`` field is a wildcard.
    """

    def parse_entry(entry: Column) -> Column:
        parts = F.split(trim_white_space(entry), r"\.", 2)
        return F.struct(
            F.lower(parts[0]).alias("tag"),
            null_to_empty(F.get(parts, 1)).alias("css_class"),
        )

    entries = F.transform(F.split(selector, ","), parse_entry)
    return F.filter(
        entries, lambda entry: (entry["tag"] != "") | (entry["css_class"] != "")
    )


def selector_matcher(entries: Column) -> Matcher:
    """Build a predicate for elements that match any entry of a parsed selector."""

    def matches_entry(entry: Column, node: Column) -> Column:
        tag_matches = (entry["tag"] == "") | (entry["tag"] == node["tag"])
        return tag_matches & (
            (entry["css_class"] == "")
            | F.array_contains(node["classes"], entry["css_class"])
        )

    return lambda node: F.exists(entries, lambda entry: matches_entry(entry, node))


def get_descendants(page: Column, node: Column) -> Column:
    return F.slice(page["elements"], node["first_child"] + 1, node["n_descendants"])


def first(nodes: Column, *matchers: Matcher) -> Column:
    """Return the first matching node, or null. Matchers are tried in order, with later ones as fallbacks."""
    return F.coalesce(*[F.get(F.filter(nodes, matcher), 0) for matcher in matchers])


def get_attribute(node: Column, name: str) -> Column:
    return node["attributes"][name]


def get_text_nodes(page: Column, node: Column) -> Column:
    return bind(
        node,
        lambda element: F.slice(
            page["texts"], element["first_text"] + 1, element["n_texts"]
        ),
    )


def get_text(page: Column, node: Column) -> Column:
    """Concatenate the element's text nodes verbatim. Returns null if ``node`` is null."""
    return F.array_join(get_text_nodes(page, node), "")
