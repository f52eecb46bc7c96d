"""Date and time expressions.  Day arithmetic is done on integers so results
do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
# Largest epoch value (in ms or s) whose microsecond form still fits in 64 bits.
MAX_EPOCH_MS = 9_223_372_036_854_775
MAX_EPOCH_S = 9_223_372_036_854


def utc_day_of_ms(ms: Column) -> Column:
    """UTC calendar date of an epoch-milliseconds value (floor division), null when out of the timestamp range."""
    ms = F.when(ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), ms)
    return F.date_from_unix_date(((ms - F.pmod(ms, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("int"))


def ts_from_ms(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp, null when out of the timestamp range."""
    return F.when(ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def ts_from_seconds(s: Column) -> Column:
    """Epoch seconds as a timestamp, null when out of the timestamp range."""
    return F.when(s.between(-MAX_EPOCH_S, MAX_EPOCH_S), F.timestamp_seconds(s))


def _utc_day_and_second(ts: Column) -> tuple[Column, Column]:
    """UTC calendar date and second of the day of a timestamp, by integer arithmetic.

    Nothing passes through the session time zone, so instants that fall into a
    daylight-saving gap of that zone are still rendered correctly.
    """
    micros = F.unix_micros(ts)
    secs = (micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)
    secs = secs.cast("bigint")
    day = F.date_from_unix_date(((secs - F.pmod(secs, F.lit(86_400))) / F.lit(86_400)).cast("int"))
    return day, F.pmod(secs, F.lit(86_400))


def utc_date_text(ts: Column) -> Column:
    """``yyyy-MM-dd`` of the UTC date of ``ts``."""
    day, _ = _utc_day_and_second(ts)
    return F.when(ts.isNotNull(), F.format_string("%04d-%02d-%02d", F.year(day), F.month(day), F.dayofmonth(day)))


def utc_hour_text(ts: Column) -> Column:
    """Two-digit UTC hour of ``ts``."""
    _, sod = _utc_day_and_second(ts)
    return F.when(ts.isNotNull(), F.format_string("%02d", (sod / F.lit(3600)).cast("int")))


def utc_datetime_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, with the year written plainly even past 9999."""
    day, sod = _utc_day_and_second(ts)
    text = F.format_string("%04d-%02d-%02d %02d:%02d:%02d", F.year(day), F.month(day), F.dayofmonth(day),
                           (sod / F.lit(3600)).cast("int"), (F.pmod(sod, F.lit(3600)) / F.lit(60)).cast("int"),
                           F.pmod(sod, F.lit(60)))
    return F.when(ts.isNotNull(), text)


def parse_utc(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` wall-clock text read as UTC; null when malformed or impossible.

    The fields are taken apart and assembled in UTC, so the session time zone
    (and its daylight-saving gaps) never enters.
    """
    pattern = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    # Fixed positions once the shape is checked: year, month, day, hour, minute, second.
    part = [F.substring(text, pos, size).cast("int") for pos, size in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))]
    seconds = F.substring(text, 18, 2).cast("decimal(16,6)")
    return F.when(text.rlike(pattern), F.try_make_timestamp(*part, seconds, F.lit("UTC")))


def strict_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` date, null for any other form or an impossible date."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed)


def age_in_years(birthday: Column, as_of: str) -> Column:
    """Whole days from ``birthday`` to ``as_of`` integer-divided by 365, truncated toward zero."""
    days = F.datediff(F.to_date(F.lit(as_of)), strict_date(birthday))
    return (days / F.lit(365)).cast("int")
