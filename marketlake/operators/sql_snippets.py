"""DuckDB expression snippets shared by the reference SQL of the lake's queries.

They restate, in DuckDB's dialect, the rules the Spark column helpers follow:
ISO-8601 text to an instant, partition values to an hour start, lenient
numeric text, and JSON validity with bare NaN / Infinity tokens allowed.
"""

from __future__ import annotations

ISO_RE = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?(Z|[+-]\d{2}(?::?\d{2})?)?$"
NUMBER_RE = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|infinity)\s*$"


def iso_ts(col: str) -> str:
    """ISO-8601 text -> TIMESTAMPTZ, 'Z' or no offset meaning UTC; NULL when unreadable."""
    g = [f"regexp_extract({col}, '{ISO_RE}', {i})" for i in range(7)]
    offset = (
        f"CASE WHEN {g[6]} IN ('', 'Z') THEN '+00:00' WHEN length({g[6]}) = 3 THEN {g[6]} || ':00' "
        f"WHEN length({g[6]}) = 5 THEN substr({g[6]}, 1, 3) || ':' || substr({g[6]}, 4, 2) ELSE {g[6]} END"
    )

    def part(i: int) -> str:
        return f"coalesce(nullif({g[i]}, ''), '00')"

    text = f"{g[1]} || ' ' || {part(2)} || ':' || {part(3)} || ':' || {part(4)} || {g[5]} || {offset}"
    return f"(CASE WHEN regexp_full_match({col}, '{ISO_RE}') THEN TRY_CAST({text} AS TIMESTAMPTZ) END)"


def hour_int(col: str = "ingest_hour") -> str:
    return f"TRY_CAST({col} AS INTEGER)"


def partition_start(date: str = "ingest_date", hour: str = "ingest_hour") -> str:
    """Start of the UTC hour named by partition text; NULL unless the hour is 0-23."""
    h = hour_int(hour)
    return (
        f"(CASE WHEN regexp_full_match({date}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') AND {h} BETWEEN 0 AND 23 "
        f"THEN TRY_CAST({date} || ' ' || lpad(CAST({h} AS VARCHAR), 2, '0') || ':00:00+00:00' AS TIMESTAMPTZ) END)"
    )


def event_ts(ts: str = "ingest_ts_utc", date: str = "ingest_date", hour: str = "ingest_hour") -> str:
    return f"coalesce({iso_ts(ts)}, {partition_start(date, hour)})"


def lenient_double(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '{NUMBER_RE}') THEN TRY_CAST(trim({col}) AS DOUBLE) END)"


def lenient_int(col: str) -> str:
    return f"TRY_CAST(trunc({lenient_double(col)}) AS INTEGER)"


def valid_json(body: str = "body") -> str:
    """JSON validity allowing bare NaN / Infinity tokens (replaced by 0 before checking)."""
    return f"coalesce(json_valid(regexp_replace({body}, '-?Infinity|NaN', '0', 'g')), false)"


def json_of(body: str = "body") -> str:
    return f"regexp_replace({body}, '-?Infinity|NaN', '0', 'g')"


def utc(ts: str) -> str:
    """TIMESTAMPTZ -> naive UTC TIMESTAMP."""
    return f"({ts} AT TIME ZONE 'UTC')"
