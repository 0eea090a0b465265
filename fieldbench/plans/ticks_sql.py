"""DuckDB SQL equivalent of the event value momentum job, using one unsliced window partition per series."""

from fieldbench.plans.common_sql import present


def _rolling_mean(rows: int) -> str:
    frame = f"(series ROWS {rows - 1} PRECEDING)"
    return f"if(count(ret) OVER {frame} = {rows}, avg(ret) OVER {frame}, NULL) AS ret_{rows}"


_SERIES_WINDOW = "WINDOW series AS (PARTITION BY event_type ORDER BY ts, event_id, value NULLS FIRST)"

VALUE_MOMENTUM_SQL = f"""
WITH ticks AS (
    SELECT DISTINCT event_type, ts, event_id, if(isfinite({present("value")}), value, NULL) AS value
    FROM events WHERE ts IS NOT NULL
), filled AS (
    SELECT *, last_value(value IGNORE NULLS) OVER series AS last_value FROM ticks {_SERIES_WINDOW}
), returns AS (
    SELECT *, last_value / nullif(lag(last_value) OVER series, 0) - 1 AS ret FROM filled {_SERIES_WINDOW}
)
SELECT *, lag(ret) OVER series AS ret_1, {", ".join(map(_rolling_mean, (3, 5, 10)))},
    value - lag(value, 7) OVER series AS value_change, if(value = lag(value) OVER series, 0, 1) AS has_changed,
    if(lead(ret) OVER series > 0, 1, 0) AS next_up
FROM returns {_SERIES_WINDOW}
"""
