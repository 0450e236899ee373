"""Plain-Python statements of the log-loading and cleaning rules, used to check the Spark plans.

They follow the rules row by row on small tables pulled to the test process.
"""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd

_DT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?")
_COUNT = re.compile(r"[+-]?[0-9]+")
_DUR = re.compile(r"PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?")
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def count(v):
    if v is None:
        return 0
    t = v.strip()
    return int(t) if _COUNT.fullmatch(t) else 0


def duration(v):
    if not v:
        return 0
    m = _DUR.fullmatch(v)
    if not m:
        return 0
    return int(m.group(1) or 0) * 3600 + int(m.group(2) or 0) * 60 + int(m.group(3) or 0)


def published(v):
    if v is None or not _DT.fullmatch(v):
        return None
    try:
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def ratio(n, v):
    if v <= 0:
        return Decimal("0.0000")
    r = (Decimal(n) * 100 / Decimal(v)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return r if r < Decimal("1000000") else None


def envelopes(log: pd.DataFrame) -> list[dict]:
    seen, out = set(), []
    for r in log.to_dict("records"):
        k = (r["run_id"], r["seq"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def _items(env):
    resp = env["response"]
    items = None if resp is None else resp["items"]
    return [] if items is None else list(items)


def extract_videos(envs: list[dict]) -> list[dict]:
    out = []
    for e in envs:
        if e["endpoint"] != "videos.list":
            continue
        for pos, it in enumerate(_items(e)):
            sn = it["snippet"] or {}
            stt = it["statistics"] or {}
            cd = it["contentDetails"] or {}
            vid, title, ch = it["id"], sn.get("title"), sn.get("channelId")
            ts = published(sn.get("publishedAt"))
            if not vid or not title or not ch or ts is None:
                continue
            tags = sn.get("tags")
            tags = None if tags is None else list(tags)
            if tags:
                kept = [str(t).strip() for t in tags if str(t).strip()]
                tag_text, tag_count = ",".join(kept), len(kept)
            else:
                tag_text, tag_count = None, 0
            v, lk, cm = count(stt.get("viewCount")), count(stt.get("likeCount")), count(stt.get("commentCount"))
            out.append(dict(
                run_id=e["run_id"], seq=e["seq"], pos=pos, video_id=vid, title=title, channel_id=ch,
                channel_name=(sn.get("channelTitle") or "").strip(), category=e["category"], published_at=ts,
                upload_hour=ts.hour, upload_day=WEEKDAYS[ts.weekday()], view_count=v, like_count=lk,
                comment_count=cm, duration_seconds=duration(cd.get("duration")), tags=tag_text, tag_count=tag_count,
                title_length=len(title), title_word_count=len(title.split()), engagement_rate=ratio(lk + cm, v),
                like_to_view_ratio=ratio(lk, v), comment_to_view_ratio=ratio(cm, v), collected_at=e["collected_at"]))
    return out


def extract_channels(envs: list[dict]) -> list[dict]:
    out = []
    for e in envs:
        if e["endpoint"] != "channels.list":
            continue
        for pos, it in enumerate(_items(e)):
            if not it["id"]:
                continue
            sn = it["snippet"] or {}
            stt = it["statistics"] or {}
            out.append(dict(run_id=e["run_id"], seq=e["seq"], pos=pos, channel_id=it["id"],
                            channel_name=(sn.get("title") or "").strip(),
                            subscriber_count=count(stt.get("subscriberCount")),
                            total_video_count=count(stt.get("videoCount")),
                            total_channel_views=count(stt.get("viewCount")), country=sn.get("country"),
                            collected_at=e["collected_at"], category=e["category"]))
    return out


def run_starts(envs):
    starts = {}
    for e in envs:
        starts[e["run_id"]] = min(starts.get(e["run_id"], e["collected_at"]), e["collected_at"])
    return starts


def loadable(envs):
    vids, chans = extract_videos(envs), extract_channels(envs)
    present = {(c["run_id"], c["channel_id"]) for c in chans}
    best = {}
    for v in vids:
        if (v["run_id"], v["channel_id"]) not in present:
            continue
        k = (v["run_id"], v["video_id"])
        if k not in best or (v["seq"], v["pos"]) < (best[k]["seq"], best[k]["pos"]):
            best[k] = v
    return list(best.values())


VIDEO_COLUMNS = ["video_id", "title", "channel_id", "category", "published_at", "upload_hour", "upload_day",
                 "view_count", "like_count", "comment_count", "duration_seconds", "tags", "tag_count", "title_length",
                 "title_word_count", "engagement_rate", "like_to_view_ratio", "comment_to_view_ratio", "collected_at"]
CHANNEL_COLUMNS = ["channel_id", "channel_name", "subscriber_count", "total_video_count", "total_channel_views",
                   "country", "collected_at"]


def last_rows(envs):
    """Per video: the winner of the latest run; per channel: the last item by (run, seq, pos)."""
    starts = run_starts(envs)
    vbest = {}
    for v in loadable(envs):
        k = v["video_id"]
        key = (starts[v["run_id"]], v["run_id"])
        if k not in vbest or key > vbest[k][0]:
            vbest[k] = (key, v)
    cbest = {}
    for c in extract_channels(envs):
        k = c["channel_id"]
        key = (starts[c["run_id"]], c["run_id"], c["seq"], c["pos"])
        if k not in cbest or key > cbest[k][0]:
            cbest[k] = (key, c)
    return {k: v for k, (_, v) in vbest.items()}, {k: c for k, (_, c) in cbest.items()}


def merge(stored: list[dict], incoming: dict, key: str, columns: list[str], guarded: bool = False) -> list[tuple]:
    rows = {r[key]: r for r in stored}
    for k, r in incoming.items():
        old = rows.get(k)
        if guarded and old is not None and old["collected_at"] is not None and r["collected_at"] < old["collected_at"]:
            continue
        rows[k] = r
    return [tuple(r[c] for c in columns) for r in rows.values()]


def clean(videos: pd.DataFrame, channels: pd.DataFrame) -> tuple[list[dict], dict]:
    ch = {r["channel_id"]: r for r in channels.to_dict("records")}
    joined = []
    for v in videos.to_dict("records"):
        c = ch.get(v["channel_id"])
        if c is None:
            continue
        row = dict(v)
        for k in ("channel_name", "subscriber_count", "total_video_count", "total_channel_views", "country"):
            row[k] = c[k]
        joined.append(row)

    def na(x):
        return x is None or (isinstance(x, float) and math.isnan(x)) or x is pd.NA or x is pd.NaT

    kept = [r for r in joined if not na(r["view_count"]) and r["view_count"] > 0
            and not na(r["duration_seconds"]) and r["duration_seconds"] >= 30]
    report = dict(rows_before=len(joined), rows_after_filters=len(kept),
                  nulls_fixed_tags=sum(na(r["tags"]) for r in kept),
                  nulls_fixed_tag_count=sum(na(r["tag_count"]) for r in kept))
    engs = [float(r["engagement_rate"]) for r in kept if not na(r["engagement_rate"])]
    p99 = float(np.percentile(engs, 99)) if engs else None
    report["engagement_p99"] = p99
    report["outliers_capped"] = sum(1 for x in engs if x > p99) if engs else 0
    report["rows_after"] = len(kept)
    cap = None
    if p99 is not None:
        cap = Decimal(repr(p99)).quantize(Decimal("0.000001"), ROUND_HALF_UP).quantize(Decimal("0.0001"), ROUND_HALF_UP)
    out = []
    for r in kept:
        r = dict(r)
        r["tags"] = "no_tags" if na(r["tags"]) else r["tags"]
        r["category"] = ("None" if na(r["category"]) else r["category"]).title()
        if not na(r["engagement_rate"]) and float(r["engagement_rate"]) > p99:
            r["engagement_rate"] = cap
        v = r["view_count"]
        r["performance_tier"] = ("Viral" if v >= 1_000_000 else "High" if v >= 100_000 else
                                 "Medium" if v >= 10_000 else "Low")
        d = r["duration_seconds"]
        r["duration_category"] = "Short" if d <= 180 else "Medium" if d <= 600 else "Long"
        for k in ("tag_count", "title_length", "title_word_count", "subscriber_count", "total_video_count",
                  "total_channel_views"):
            if na(r[k]):
                r[k] = 0
        for k in ("engagement_rate", "like_to_view_ratio", "comment_to_view_ratio"):
            if na(r[k]):
                r[k] = Decimal("0.0000")
        out.append(r)
    return out, report
