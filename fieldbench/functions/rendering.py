"""Column expressions for rendering HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbench.functions.text import null_to_empty, replace_all

# '&' must come first to avoid double escaping. Carriage returns are escaped because HTML parsers normalize raw ones
# to line feeds.
_HTML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "'": "&#x27;",
    "\r": "&#13;",
}
_STYLE = "body{font-family:sans-serif}table{border-collapse:collapse}th,td{border:1px solid #ccc;padding:.4em}"


def escape_html(text: Column) -> Column:
    """Escape text for use in element content and attribute values. Null becomes an empty string."""
    text = null_to_empty(text)
    for character, entity in _HTML_ESCAPES.items():
        text = replace_all(text, character, entity)
    return text


def tag(name: str, *content: Column) -> Column:
    """Wrap ``content`` in an element. The content must already be HTML and is not escaped."""
    return F.concat(F.lit(f"<{name}>"), *content, F.lit(f"</{name}>"))


def render_link(label: str, url: Column) -> Column:
    return F.format_string(
        f'<a href="%s" target="_blank">{label}</a>', escape_html(url)
    )


def money(amount: Column) -> Column:
    """Format an amount with a '$' prefix and two decimal places, using half-even rounding."""
    return F.concat(F.lit("$"), _format_number(amount, "0.00"))


def format_decimal(value: Column) -> Column:
    """Format a number with at least one decimal place and no scientific notation."""
    return _format_number(value, "0.0" + "#" * 20)


def render_document(title: Column, body: Column) -> Column:
    """Render a complete UTF-8 HTML page, using the plain-text ``title`` as its title and heading."""
    head = tag(
        "head",
        F.lit(f'<meta charset="utf-8"><style>{_STYLE}</style>'),
        tag("title", escape_html(title)),
    )
    return F.concat(
        F.lit("<!doctype html>\n"),
        tag("html", head, tag("body", tag("h1", escape_html(title)), body)),
    )


def _format_number(value: Column, pattern: str) -> Column:
    return F.call_function("format_number", value, F.lit(pattern))
