"""Column expressions that turn raw API fields into typed values.

All of them run as built-in Spark expressions over whole columns; malformed
input falls back to the collector's defaults instead of raising, even with
ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidlytics.functions.text import strip_ws, word_count
from vidlytics.schemas import RATIO

_COUNT = r"^[+-]?[0-9]+$"
_DURATION = r"^PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?$"
# An ISO-8601 date-time: date, 'T', hours and minutes, optional seconds and fraction
# (cut to microseconds), then 'Z', a numeric offset or nothing (read as UTC).
_DATETIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)(Z|[+-][0-9]{2}(?::?[0-9]{2})?)?$"


def parse_count(c: Column, default: int = 0) -> Column:
    """Trimmed optional sign and digits as a long; anything else is ``default``."""
    t = strip_ws(c)
    return F.coalesce(F.when(t.rlike(_COUNT), t.try_cast("long")), F.lit(default).cast("long"))


def parse_duration(c: Column) -> Column:
    """``PT#H#M#S`` (each part optional) to seconds; other forms, ``P1D...`` included, give 0."""

    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(c, _DURATION, i).try_cast("long"), F.lit(0).cast("long"))

    secs = part(1) * 3600 + part(2) * 60 + part(3)
    return F.coalesce(F.when(c.rlike(_DURATION), secs.try_cast("int")), F.lit(0))


def parse_published(c: Column) -> Column:
    """ISO-8601 date-time text to a UTC instant without zone; NULL when invalid."""
    ok = c.rlike(_DATETIME)
    local = F.regexp_extract(c, _DATETIME, 1).try_cast("timestamp_ntz")
    off = F.regexp_extract(c, _DATETIME, 2)
    sign = F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.substring(off, 2, 2).try_cast("int")
    off_m = F.coalesce(F.right(off, F.when(F.length(off) > 3, 2).otherwise(0)).try_cast("int"), F.lit(0))
    off_secs = F.when(off.isin("", "Z"), F.lit(0)).otherwise(
        F.when((off_h < 24) & (off_m < 60), sign * (off_h * 3600 + off_m * 60)))
    utc = F.timestamp_add("SECOND", -off_secs, local)
    return F.when(ok, utc)


def upload_hour(ts: Column) -> Column:
    return F.hour(ts)


def upload_day(ts: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(ts, "EEEE")


def tag_features(tags: Column) -> tuple[Column, Column]:
    """(tags text, tag count) from a tag array.

    Each tag is stripped and blanks dropped; the rest are joined with ``,``.
    A missing or empty list gives (NULL, 0); an all-blank list gives ('', 0).
    """
    kept = F.filter(F.transform(tags, lambda t: strip_ws(F.coalesce(t, F.lit("None")))), lambda t: t != "")
    present = tags.isNotNull() & (F.size(tags) > 0)
    text = F.when(present, F.array_join(kept, ","))
    count = F.when(present, F.size(kept)).otherwise(F.lit(0))
    return text, count


def title_features(title: Column) -> tuple[Column, Column]:
    """(length in code points, number of whitespace-separated words)."""
    return F.length(title), word_count(title)


def ratio(numerator: Column, views: Column) -> Column:
    """100 * numerator / views rounded half-up to 4 places, exactly; 0 unless views > 0.

    Computed in integer units of 0.0001 as (2 * n * 10^6 + v) div (2 * v), so no
    binary float rounding is involved.
    """
    n = numerator.cast("decimal(38,0)")
    v = views.cast("decimal(38,0)")
    a = n * F.lit(2_000_000) + v
    b = F.when(v > 0, v * F.lit(2))
    # a - pmod(a, b) is a multiple of b, so the decimal division is exact.
    units = F.try_divide(a - F.pmod(a, b), b).cast("decimal(38,0)")
    scaled = (units / F.lit(10_000)).try_cast(RATIO)
    return F.when(views > 0, scaled).otherwise(F.lit(0).cast(RATIO))


def engagement_ratios(views: Column, likes: Column, comments: Column) -> tuple[Column, Column, Column]:
    """(engagement rate, like ratio, comment ratio) in percent."""
    return ratio(likes + comments, views), ratio(likes, views), ratio(comments, views)
