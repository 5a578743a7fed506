"""Column expressions for the event time fields.

All parsing is lenient in the sense that bad text yields null and never
raises, whatever ``spark.sql.ansi.enabled`` says; it is strict in the sense
that only the documented formats parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with a 'Z' or +HH:MM offset; finer fractions than microseconds are cut off first.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# Calendar date text.
DATE_PATTERN = "yyyy-MM-dd"
# Raw event files are named events_<batch date>_<id>.jsonl.
EVENT_FILE_NAME_REGEX = r"^events_(\d{4}-\d{2}-\d{2})_.*\.jsonl$"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(c: str | Column) -> Column:
    """Parse ISO-8601 text with an offset into a timestamp, to the microsecond; bad text gives null."""
    text = F.regexp_replace(_col(c), r"(\.\d{6})\d+(?=Z|[+-])", "$1")
    return F.try_to_timestamp(text, F.lit(ISO_INSTANT_PATTERN))


def ymd_date(c: str | Column) -> Column:
    """Parse YYYY-MM-DD text into a date; bad or impossible dates give null."""
    return F.try_to_date(_col(c), DATE_PATTERN)


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Seconds from start to end as a double (negative when end is earlier)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def file_name(path: str | Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def batch_date(name: str | Column) -> Column:
    """The batch date in a name events_<YYYY-MM-DD>_<id>.jsonl, else null."""
    n = _col(name)
    return F.when(
        n.rlike(EVENT_FILE_NAME_REGEX),
        ymd_date(F.regexp_extract(n, EVENT_FILE_NAME_REGEX, 1)),
    )


def is_event_file(path: str | Column) -> Column:
    """True for a '.jsonl' file that does not lie under a folder starting with '_'."""
    p = _col(path)
    return file_name(p).endswith(".jsonl") & ~p.rlike(r"(^|/)_[^/]*/")
