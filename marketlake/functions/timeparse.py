"""Time parsing and UTC formatting that never depend on the session time zone.

Parsing builds a canonical ISO-8601 text that always carries an explicit offset
before casting, so the resulting instant is the same in every session zone.
Formatting goes through a UTC wall-clock ``TIMESTAMP_NTZ`` computed from the
instant's epoch microseconds, so it never meets local-time gaps or overlaps.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time: date, optional 'T' or space and time (seconds and fraction
# optional), optional 'Z' or numeric offset. A bare date means midnight.
ISO_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?"
    r"(Z|[+-]\d{2}(?::?\d{2})?)?$"
)

# The common, complete form: date, 'T' or space, seconds, optional fraction and
# an explicit 'Z' or +HH:MM offset. Spark's own cast reads it exactly as written,
# so only other spellings take the slower canonicalising path.
FULL_ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_timestamp(c: Column | str) -> Column:
    """ISO-8601 text -> TIMESTAMP; 'Z' or no offset is UTC; NULL when unreadable."""
    text = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_PATTERN, i)

    offset = part(6)
    norm_offset = (
        F.when((offset == "") | (offset == "Z"), F.lit("+00:00"))
        .when(F.length(offset) == 3, F.concat(offset, F.lit(":00")))
        .when(F.length(offset) == 5, F.concat(F.substring(offset, 1, 3), F.lit(":"), F.substring(offset, 4, 2)))
        .otherwise(offset)
    )
    hh = F.when(part(2) == "", F.lit("00")).otherwise(part(2))
    mi = F.when(part(3) == "", F.lit("00")).otherwise(part(3))
    ss = F.when(part(4) == "", F.lit("00")).otherwise(part(4))
    canonical = F.concat(part(1), F.lit("T"), hh, F.lit(":"), mi, F.lit(":"), ss, part(5), norm_offset)
    return F.when(text.rlike(FULL_ISO_PATTERN), text.try_cast("timestamp")).when(
        text.rlike(ISO_PATTERN), canonical.try_cast("timestamp")
    )


def partition_hour_value(hour: Column | str) -> Column:
    """Partition hour text -> INT ('7' and '07' are both 7); NULL when not a number."""
    return _col(hour).try_cast("int")


def partition_hour_start(date: Column | str, hour: Column | str) -> Column:
    """Start of the UTC hour named by partition values; NULL unless hour is 0-23."""
    d = _col(date)
    h = partition_hour_value(hour)
    canonical = F.concat(d, F.lit("T"), F.lpad(h.cast("string"), 2, "0"), F.lit(":00:00+00:00"))
    return F.when(d.rlike(DATE_PATTERN) & h.between(0, 23), canonical.try_cast("timestamp"))


def hour_bucket_start(date: Column | str, hour_int: Column | str) -> Column:
    """Start of the UTC hour for a date text and an integer hour (0-23)."""
    return partition_hour_start(date, _col(hour_int).cast("string"))


def event_time(ts_text: Column | str = "ingest_ts_utc", date: Column | str = "ingest_date",
               hour: Column | str = "ingest_hour") -> Column:
    """Parsed timestamp text, else the start of the row's partition hour, else NULL."""
    return F.coalesce(parse_iso_timestamp(ts_text), partition_hour_start(date, hour))


def utc_wall_clock(ts: Column | str) -> Column:
    """TIMESTAMP instant -> TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.expr(_EPOCH_NTZ))


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Formats an instant as UTC text with a datetime pattern."""
    return F.date_format(utc_wall_clock(ts), pattern)


def utc_date_text(ts: Column | str) -> Column:
    return format_utc(ts, "yyyy-MM-dd")


def utc_hour_text(ts: Column | str) -> Column:
    return format_utc(ts, "HH")


def iso_utc_text(ts: Column | str) -> Column:
    """Instant -> 'yyyy-MM-ddTHH:mm:ss[.ffffff]+00:00', fraction omitted when zero."""
    t = _col(ts)
    micros = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    fraction = F.when(micros == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
    return F.concat(format_utc(t, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00"))


def previous_hour_date(ts: Column | str) -> Column:
    """UTC date text of the hour before the hour containing ``ts``."""
    return utc_date_text(_col(ts) - F.expr("INTERVAL 1 HOUR"))


def previous_hour_hour(ts: Column | str) -> Column:
    """Two-digit UTC hour of the hour before the hour containing ``ts``."""
    return utc_hour_text(_col(ts) - F.expr("INTERVAL 1 HOUR"))
