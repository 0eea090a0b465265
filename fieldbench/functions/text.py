"""Column expressions for cleaning, searching, transforming and parsing text. Characters are Unicode code points."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldbench.functions.columns import bind

WHITE_SPACE = r"\p{IsWhite_Space}"
UNSIGNED_DECIMAL = r"[0-9]+(?:\.[0-9]+)?"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Currency markers, units and the thousands separator, in the order they are stripped from an amount.
AMOUNT_AFFIXES = ("$", "CAD", "USD", "kg", "lb", "lbs", "oz", "g", ",")


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def replace_all(text: Column, old: str, new: str = "") -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def replace_first(text: Column, old: str, new: str) -> Column:
    position = F.instr(text, old)
    return F.when(
        position > 0, F.overlay(text, F.lit(new), position, len(old))
    ).otherwise(text)


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def first_non_empty(*texts: Column) -> Column:
    """Return the first string that is neither null nor empty, or '' if there is none."""
    return null_to_empty(F.get(F.filter(F.array(*texts), lambda text: text != ""), 0))


def trim_white_space(text: Column) -> Column:
    return F.regexp_replace(
        text, rf"\A{WHITE_SPACE}+|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def clean_text(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim. Null becomes ''."""
    return F.trim(F.regexp_replace(null_to_empty(text), f"{WHITE_SPACE}+", " "))


def strip_tags(html: Column) -> Column:
    """Replace ``<br>``, ``<br/>`` and ``<li>`` with newlines and remove all other single-line tags."""
    with_breaks = F.regexp_replace(html, "<br>|<br/>|<li>", "\n")
    # The second branch consumes and preserves an unterminated tag, so a line full of '<' is scanned only once.
    return F.regexp_replace(with_breaks, r"<[^>\n]*+>|(<[^>\n]*+)", "$1")


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number in ASCII digits, allowing surrounding whitespace. Returns null if invalid.

    A plain cast would also accept '12d', 'NaN' and hexadecimal numbers.
    """
    digits = F.regexp_extract(
        text, rf"\A{WHITE_SPACE}*+({_NUMBER}){WHITE_SPACE}*+\z", 1
    )
    # Use array_remove to null out overflows to infinity; a conditional would parse the text more than once.
    return F.get(
        F.array_remove(
            F.array_remove(F.array(digits.try_cast("double")), math.inf), -math.inf
        ),
        0,
    )


def parse_amount(text: Column) -> Column:
    """The number in a scraped price or quantity, such as '$1,299.50 CAD' or '340g'; units stay unconverted.

    '5 lbs' is null, because deleting 'lb' leaves an 's' behind.
    """
    for affix in AMOUNT_AFFIXES:
        text = replace_all(text, affix)
    return parse_number(text)


def first_count(text: Column) -> Column:
    """Extract the first integer, ignoring commas ('1,234 reviews' gives 1234). Returns 0 if absent or on overflow."""
    digits = F.regexp_extract(replace_all(text, ","), "[0-9]+", 0)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0))


def extract_first_decimal(text: Column) -> Column:
    """Extract the first unsigned integer or decimal as a string, or '' if there is none."""
    return F.regexp_extract(text, UNSIGNED_DECIMAL, 0)


def star_rating(text: Column) -> Column:
    """Extract the number directly before 'star' as a string ('4.5 Star rating' gives '4.5'), or '' if there is none."""
    return F.regexp_extract(
        text, f"(?i)(?<![0-9])({UNSIGNED_DECIMAL}){WHITE_SPACE}*star", 1
    )


def title_case(text: Column) -> Column:
    """Uppercase the first character of each space-separated word and lowercase the rest."""

    def capitalize(word: Column) -> Column:
        return F.concat(
            F.upper(F.left(word, F.lit(1))), F.lower(F.substr(word, F.lit(2)))
        )

    return F.array_join(F.transform(F.split(text, " "), capitalize), " ")


def swap_ascii_case(text: Column) -> Column:
    return F.translate(text, string.ascii_letters, string.ascii_letters.swapcase())


def pad_right(text: Column, width: int) -> Column:
    """Right-pad with spaces to ``width``. Unlike ``rpad``, this never truncates."""
    return F.concat(text, F.repeat(F.lit(" "), width - F.length(text)))


def count_occurrences(text: Column, substring: str) -> Column:
    """Count non-overlapping occurrences of ``substring``."""
    removed_bytes = F.octet_length(text) - F.octet_length(replace_all(text, substring))
    return (removed_bytes / len(substring.encode())).cast("int")


def split_words(text: Column) -> Column:
    """Split on Unicode whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, f"{WHITE_SPACE}+"), "")


def longest_string(texts: Column) -> Column:
    """Return the longest string in an array (the first on ties), or null for an empty array."""
    lengths = F.transform(texts, F.length)
    position = bind(lengths, lambda sizes: F.array_position(sizes, F.array_max(sizes)))
    return F.get(texts, position.cast("int") - 1)


def stepped_slice(text: Column, start: int, step: int) -> Column:
    """Return every ``step``-th character from the zero-based index ``start``, like ``text[start::step]``."""
    return F.regexp_replace(
        F.substr(text, F.lit(start + 1)), f"(?s)(.).{{0,{step - 1}}}", "$1"
    )
