"""Class labels derived from counts, and fixed orderings used for sorting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Performance tier view thresholds: Viral from one million views, High from
# one hundred thousand, Medium from ten thousand, Low below that.
VIRAL_VIEWS = 1_000_000
HIGH_VIEWS = 100_000
MEDIUM_VIEWS = 10_000

# Duration classes: Short up to 180 seconds, Medium up to 600, Long above.
SHORT_MAX_SECONDS = 180
MEDIUM_MAX_SECONDS = 600

TIERS = ["Viral", "High", "Medium", "Low"]
DURATION_CLASSES = ["Short", "Medium", "Long"]
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

# Title length buckets as (label, lowest length, highest length).
TITLE_BUCKETS = [("0-30", 0, 30), ("31-60", 31, 60), ("61-100", 61, 100)]
TITLE_BUCKET_OTHER = "100+"


def performance_tier(views: Column) -> Column:
    """Viral / High / Medium / Low by view count; NULL views are Low."""
    return (F.when(views >= VIRAL_VIEWS, "Viral")
            .when(views >= HIGH_VIEWS, "High")
            .when(views >= MEDIUM_VIEWS, "Medium")
            .otherwise("Low"))


def duration_category(seconds: Column) -> Column:
    """Short / Medium / Long by duration; NULL is Medium."""
    return (F.when(seconds <= SHORT_MAX_SECONDS, "Short")
            .when(seconds <= MEDIUM_MAX_SECONDS, "Medium")
            .when(seconds > MEDIUM_MAX_SECONDS, "Long")
            .otherwise("Medium"))


def title_length_bucket(length: Column) -> Column:
    expr = None
    for label, lo, hi in TITLE_BUCKETS:
        cond = length.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(TITLE_BUCKET_OTHER)


def title_bucket_order(label: Column) -> Column:
    labels = [b[0] for b in TITLE_BUCKETS] + [TITLE_BUCKET_OTHER]
    return F.array_position(F.array(*[F.lit(x) for x in labels]), label)


def weekday_order(day: Column) -> Column:
    """1 for Monday through 7 for Sunday, 0 for any other text."""
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), day).cast("int")
