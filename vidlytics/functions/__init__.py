"""Column expressions: parsing of raw fields, text, class labels and statistics."""

from vidlytics.functions.classes import (
    DURATION_CLASSES,
    TIERS,
    WEEKDAYS,
    duration_category,
    performance_tier,
    title_bucket_order,
    title_length_bucket,
    weekday_order,
)
from vidlytics.functions.parsing import (
    engagement_ratios,
    parse_count,
    parse_duration,
    parse_published,
    ratio,
    tag_features,
    title_features,
    upload_day,
    upload_hour,
)
from vidlytics.functions.stats import corr, mean, pct, rounded_quotient, total
from vidlytics.functions.text import strip_ws, title_case, word_count

__all__ = [
    "DURATION_CLASSES", "TIERS", "WEEKDAYS", "corr", "duration_category", "engagement_ratios", "mean",
    "parse_count", "parse_duration", "parse_published", "pct", "performance_tier", "ratio",
    "rounded_quotient", "strip_ws", "tag_features", "title_bucket_order", "title_case", "title_features",
    "title_length_bucket", "total", "upload_day", "upload_hour", "weekday_order", "word_count",
]
