"""DuckDB SQL fragments shared across domains."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def present(name: str) -> str:
    """Return a SQL expression that casts a column to DOUBLE and converts NaN to null.

    NaN is detected with a string cast because DuckDB evaluates comparisons, and even ``isnan``, against Parquet
    min/max statistics, which exclude NaN.
    """
    return f"if({name}::VARCHAR LIKE '%nan', NULL, {name}::DOUBLE)"
