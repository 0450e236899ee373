"""Explicit schemas of the stored tables, the batches and the API call log.

Tables are never read with inferred types; every reader passes one of these.
"""

from __future__ import annotations

from pyspark.sql import types as T

RATIO = T.DecimalType(10, 4)

CHANNELS = T.StructType([
    T.StructField("channel_id", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("subscriber_count", T.LongType()),
    T.StructField("total_video_count", T.IntegerType()),
    T.StructField("total_channel_views", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("collected_at", T.TimestampNTZType()),
])

VIDEOS = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("upload_hour", T.IntegerType()),
    T.StructField("upload_day", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("duration_seconds", T.IntegerType()),
    T.StructField("tags", T.StringType()),
    T.StructField("tag_count", T.IntegerType()),
    T.StructField("title_length", T.IntegerType()),
    T.StructField("title_word_count", T.IntegerType()),
    T.StructField("engagement_rate", RATIO),
    T.StructField("like_to_view_ratio", RATIO),
    T.StructField("comment_to_view_ratio", RATIO),
    T.StructField("collected_at", T.TimestampNTZType()),
])


def _videos_cleaned() -> T.StructType:
    fields = list(VIDEOS.fields)
    out = []
    for f in fields:
        if f.name == "collected_at":
            out += [
                T.StructField("subscriber_count", T.LongType()),
                T.StructField("total_video_count", T.IntegerType()),
                T.StructField("total_channel_views", T.LongType()),
                T.StructField("country", T.StringType()),
                T.StructField("performance_tier", T.StringType()),
                T.StructField("duration_category", T.StringType()),
            ]
        out.append(f)
        if f.name == "channel_id":
            out.append(T.StructField("channel_name", T.StringType()))
    return T.StructType(out)


VIDEOS_CLEANED = _videos_cleaned()

VIDEO_BATCH = T.StructType(
    [T.StructField("video_id", T.StringType()), T.StructField("seq", T.LongType())]
    + [f for f in VIDEOS_CLEANED.fields if f.name in (
        "title", "channel_id", "channel_name", "category", "published_at", "upload_hour", "upload_day",
        "view_count", "like_count", "comment_count", "duration_seconds", "tags", "tag_count",
        "title_length", "title_word_count")]
    + [T.StructField(n, T.DoubleType()) for n in ("engagement_rate", "like_to_view_ratio", "comment_to_view_ratio")]
    + [T.StructField("collected_at", T.TimestampNTZType())]
)

CHANNEL_BATCH = T.StructType(
    [T.StructField("channel_id", T.StringType()), T.StructField("seq", T.LongType())]
    + list(CHANNELS.fields[1:])
)

CATEGORIES = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("category", T.StringType()),
    T.StructField("search_phrase", T.StringType()),
])

_SNIPPET = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("channelId", T.StringType()),
    T.StructField("channelTitle", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("country", T.StringType()),
])

_STATISTICS = T.StructType([
    T.StructField(n, T.StringType())
    for n in ("viewCount", "likeCount", "commentCount", "subscriberCount", "videoCount")
])

LOG_ITEM = T.StructType([
    # Search items carry an object here; it is kept as its JSON text.
    T.StructField("id", T.StringType()),
    T.StructField("snippet", _SNIPPET),
    T.StructField("statistics", _STATISTICS),
    T.StructField("contentDetails", T.StructType([T.StructField("duration", T.StringType())])),
])

API_LOG = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("collected_at", T.TimestampNTZType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("page_token", T.StringType()),
    T.StructField("video_ids_sample", T.ArrayType(T.StringType())),
    T.StructField("channel_ids_sample", T.ArrayType(T.StringType())),
    T.StructField("response", T.StructType([
        T.StructField("nextPageToken", T.StringType()),
        T.StructField("items", T.ArrayType(LOG_ITEM)),
    ])),
])

API_CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("called_at", T.TimestampNTZType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("page_token", T.StringType()),
    T.StructField("requested_ids", T.ArrayType(T.StringType())),
    T.StructField("http_status", T.IntegerType()),
])

TABLES = {
    "channels": CHANNELS,
    "videos": VIDEOS,
    "videos_cleaned": VIDEOS_CLEANED,
    "video_batch": VIDEO_BATCH,
    "channel_batch": CHANNEL_BATCH,
    "categories": CATEGORIES,
    "api_log": API_LOG,
    "api_calls": API_CALLS,
}

VIDEO_COLUMNS = VIDEOS.fieldNames()
CHANNEL_COLUMNS = CHANNELS.fieldNames()
CLEANED_COLUMNS = VIDEOS_CLEANED.fieldNames()
