"""Column expressions against plain Python statements of the same rules, with hand-picked odd inputs."""

import datetime as dt
import math
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vidlytics.functions import (
    duration_category,
    engagement_ratios,
    parse_count,
    parse_duration,
    parse_published,
    performance_tier,
    strip_ws,
    tag_features,
    title_case,
    title_features,
    upload_day,
)


def py_count(v):
    if v is None:
        return 0
    t = v.strip()
    return int(t) if re.fullmatch(r"[+-]?[0-9]+", t) else 0


def py_duration(v):
    if not v:
        return 0
    m = re.fullmatch(r"PT(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?", v)
    if not m:
        return 0
    return int(m.group(1) or 0) * 3600 + int(m.group(2) or 0) * 60 + int(m.group(3) or 0)


def py_ratio(n, v):
    """Percent at 4 places, half-up; values beyond decimal(10,4) are NULL."""
    if v <= 0:
        return Decimal("0.0000")
    r = (Decimal(n) * 100 / Decimal(v)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
    return r if r < Decimal("1000000") else None


def py_title(s):
    return s.title()


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_parse_count_edge_cases(spark):
    vals = ["12", " 12 ", "-3", "+7", "12.5", "", "n/a", None, " 12　", "1_000"]
    got = [r[0] for r in one_col(spark, vals).select(parse_count(F.col("v"))).collect()]
    assert got == [12, 12, -3, 7, 0, 0, 0, 0, 12, 0]


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.from_regex(r"\s?[+-]?[0-9]{1,12}\s?", fullmatch=True), st.text(max_size=6)),
                min_size=1, max_size=20))
def test_parse_count_matches_python(spark, vals):
    got = [r[0] for r in one_col(spark, vals).select(parse_count(F.col("v"))).collect()]
    assert got == [py_count(v) for v in vals]


def test_parse_duration_edge_cases(spark):
    vals = ["PT1H2M3S", "PT15M", "PT", "P0D", "P1DT2H", "PT1.5S", None, "PT45S", "PT2H"]
    got = [r[0] for r in one_col(spark, vals).select(parse_duration(F.col("v"))).collect()]
    assert got == [3723, 900, 0, 0, 0, 0, 0, 45, 7200]


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.from_regex(r"P?T?([0-9]{1,3}[HMSD])*", fullmatch=True), min_size=1, max_size=20))
def test_parse_duration_matches_python(spark, vals):
    got = [r[0] for r in one_col(spark, vals).select(parse_duration(F.col("v"))).collect()]
    assert got == [py_duration(v) for v in vals]


def test_publish_time_to_utc(spark):
    vals = ["2024-03-01T23:30:00-05:00", "2024-03-01T23:30:00Z", "2024-03-01T23:30:00.250Z", "2024-03-01T23:30:00",
            "2024", "not-a-date", "", None, "2024-02-30T00:00:00Z", "2024-03-01T10:00:00+09:30"]
    df = one_col(spark, vals).select(parse_published(F.col("v")).alias("t"))
    rows = df.select("t", F.hour("t"), upload_day(F.col("t"))).collect()
    assert rows[0][0] == dt.datetime(2024, 3, 2, 4, 30) and rows[0][1] == 4 and rows[0][2] == "Saturday"
    assert rows[1][0] == dt.datetime(2024, 3, 1, 23, 30)
    assert rows[2][0] == dt.datetime(2024, 3, 1, 23, 30, 0, 250000)
    assert rows[3][0] == dt.datetime(2024, 3, 1, 23, 30)
    assert [r[0] for r in rows[4:9]] == [None] * 5
    assert rows[9][0] == dt.datetime(2024, 3, 1, 0, 30)


def test_tag_features(spark):
    df = spark.createDataFrame([([" a ", "", "b"],), ([],), ([" "],), (["a,b"],), (None,), (["　x "],)],
                               "tags array<string>")
    text, count = tag_features(F.col("tags"))
    got = [tuple(r) for r in df.select(text, count).collect()]
    assert got == [("a,b", 2), (None, 0), ("", 0), ("a,b", 1), (None, 0), ("x", 1)]


def test_title_features_code_points_and_unicode_spaces(spark):
    df = one_col(spark, ["a\U0001F600b", "one two three", "  pad  ", "　"])
    length, words = title_features(F.col("v"))
    got = [tuple(r) for r in df.select(length, words).collect()]
    assert got == [(3, 1), (13, 3), (7, 1), (1, 0)]


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab \t  　x\n")), max_size=12), min_size=1,
                max_size=10))
def test_strip_and_words_match_python(spark, vals):
    df = one_col(spark, vals)
    rows = df.select(strip_ws(F.col("v")), title_features(F.col("v"))[1]).collect()
    assert [r[0] for r in rows] == [v.strip() for v in vals]
    assert [r[1] for r in rows] == [len(v.split()) for v in vals]


def test_engagement_ratios_exact_half_up(spark):
    df = spark.createDataFrame([(1000, 50, 5), (0, 3, 1), (3200, 1, 0), (None, 1, 1), (7, 9, 0)],
                               "v long, l long, c long")
    e, lr, cr = engagement_ratios(F.col("v"), F.col("l"), F.col("c"))
    got = [tuple(r) for r in df.select(e, lr, cr).collect()]
    assert got[0] == (Decimal("5.5000"), Decimal("5.0000"), Decimal("0.5000"))
    assert got[1] == (Decimal("0.0000"),) * 3
    assert got[2][1] == Decimal("0.0313")
    assert got[3] == (Decimal("0.0000"),) * 3
    assert got[4][0] == Decimal("128.5714")


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 10 ** 9), st.integers(0, 10 ** 7)), min_size=1, max_size=20))
def test_ratio_matches_decimal_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "v long, n long")
    e = engagement_ratios(F.col("v"), F.col("n"), F.lit(0))[0]
    got = [r[0] for r in df.select(e).collect()]
    assert got == [py_ratio(n, v) for v, n in pairs]


def test_title_case_like_python(spark):
    vals = ["GAMING", "tech", "sci-fi", "ed tech", "x1y", "o'neil", "éCOLE", "None"]
    got = [r[0] for r in one_col(spark, vals).select(title_case(F.col("v"))).collect()]
    assert got == [py_title(v) for v in vals]


@settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=st.sampled_from(list("aBcD -_1'é")), max_size=10), min_size=1, max_size=10))
def test_title_case_matches_python(spark, vals):
    got = [r[0] for r in one_col(spark, vals).select(title_case(F.col("v"))).collect()]
    assert got == [py_title(v) for v in vals]


def test_class_boundaries(spark):
    df = spark.createDataFrame([(9999, 180), (10000, 181), (100000, 600), (1000000, 601), (None, None)],
                               "v long, d int")
    got = [tuple(r) for r in df.select(performance_tier(F.col("v")), duration_category(F.col("d"))).collect()]
    assert got == [("Low", "Short"), ("Medium", "Medium"), ("High", "Medium"), ("Viral", "Long"), ("Low", "Medium")]


def test_guarded_correlation(spark):
    from vidlytics.functions import corr
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.1), (3.0, 5.0, 5.9), (None, 1.0, 1.0)],
                               "x double, k double, y double")
    r_const, r_xy = df.select(corr(F.col("x"), F.col("k")), corr(F.col("x"), F.col("y"))).first()
    assert r_const is None
    xs, ys = [1.0, 2.0, 3.0], [2.0, 4.1, 5.9]
    mx, my = sum(xs) / 3, sum(ys) / 3
    sxy = sum((a - mx) * (b - my) for a, b in zip(xs, ys))
    expect = sxy / math.sqrt(sum((a - mx) ** 2 for a in xs) * sum((b - my) ** 2 for b in ys))
    assert math.isclose(r_xy, expect, rel_tol=1e-12)


def test_correlation_needs_two_differing_pairs(spark):
    from vidlytics.functions import corr
    one = spark.createDataFrame([(1.0, 2.0), (None, 3.0), (4.0, None)], "x double, y double")
    none = spark.createDataFrame([(None, 3.0), (4.0, None)], "x double, y double")
    repeated = spark.createDataFrame([(1.0, 2.0), (1.0, 2.0), (1.0, 2.0)], "x double, y double")
    for df in (one, none, repeated):
        assert df.select(corr(F.col("x"), F.col("y"))).first()[0] is None
    assert spark.createDataFrame([], "x double, y double").select(corr(F.col("x"), F.col("y"))).first()[0] is None


def test_iso_times_in_all_forms(spark):
    noon = dt.datetime(2026, 3, 1, 12)
    forms = {"2026-03-01T12:00": noon, "2026-03-01T13:00:00+0100": noon, "2026-03-01T11:30-00:30": noon, "2026-03-01T14:00:00+02": noon,
             "2026-03-01T12:00:00.123456789Z": noon.replace(microsecond=123456), "2026-03-01T12Z": None, "2026-03-01T12:00:00+1": None,
             "2026-03-01": None, "2026-02-30T12:00:00Z": None, "": None}
    rows = spark.createDataFrame(list(forms.items()), "text string, expect timestamp_ntz")
    assert rows.where(~parse_published(F.col("text")).eqNullSafe(F.col("expect"))).collect() == []
