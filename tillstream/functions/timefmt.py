"""Time buckets and text formats.  The session time zone must be UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_TEXT = "yyyy-MM-dd HH:mm:ss"


def bucket_start(ts: Column, seconds: int) -> Column:
    """Start of the tumbling bucket holding ts, aligned to 1970-01-01 UTC."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(int(seconds) * 1_000_000)))


def from_epoch_millis(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp (how window bounds travel as numbers)."""
    return F.timestamp_millis(ms)


def plus_seconds(ts: Column, seconds: int) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(int(seconds)))


def hour_text(ts: Column) -> Column:
    """The hour holding ts as 'yyyy-MM-dd HH:mm:ss' text."""
    return F.date_format(F.date_trunc("hour", ts), HOUR_TEXT)


def iso_utc(ts: Column) -> Column:
    """ISO-8601 UTC text ending in Z, without the fraction when it is zero."""
    text = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.concat(F.regexp_replace(text, r"\.000000$", ""), F.lit("Z"))


def parse_iso_utc(text: Column) -> Column:
    """'yyyy-MM-ddTHH:mm:ss[.f{1,6}]Z' to a timestamp; null for anything else."""
    well_formed = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z$")
    # The trailing Z makes the cast read the text as UTC.
    return F.when(well_formed, text.try_cast("timestamp"))


def millis_between(later: Column, earlier: Column) -> Column:
    return F.unix_millis(later) - F.unix_millis(earlier)


def duration_seconds(text: str) -> int:
    """'5 seconds', '1 minute', '1 hour', '30s' and the like, in seconds."""
    units = {"s": 1, "sec": 1, "second": 1, "seconds": 1, "m": 60, "min": 60, "minute": 60,
             "minutes": 60, "h": 3600, "hour": 3600, "hours": 3600, "d": 86400, "day": 86400,
             "days": 86400}
    if isinstance(text, (int, float)):
        return int(text)
    parts = str(text).strip().split()
    if len(parts) == 1:
        digits = "".join(ch for ch in parts[0] if ch.isdigit() or ch == ".")
        unit = parts[0][len(digits):] or "s"
        return int(float(digits) * units[unit])
    return int(float(parts[0]) * units[parts[1].lower()])
