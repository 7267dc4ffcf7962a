"""Property tests of the column rules on generated inputs."""

from __future__ import annotations

import calendar
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from corpusforge.functions.dates import parse_free_date
from corpusforge.functions.kinds import normalize_kind
from corpusforge.functions.text import clean_text
from corpusforge.functions.urls import canonical_url

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

URL_CHARS = st.sampled_from(list("abcXYZ019/.-_;?#:% ") + ["..", "./", "//", "http://h.example", "\t", "é"])
KIND_CHARS = st.sampled_from(list("aBc (12)|._,-/:\n ") + ["PDF", "HTML", "KB", "MB", "a.m", "p.m", "٣"])


def _one_col(spark, values, fn, dtype=StringType()):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i long, v {dtype.simpleString()}")
    return [r["r"] for r in df.select("i", fn(F.col("v")).alias("r")).orderBy("i").collect()]


@SETTINGS
@given(st.lists(st.lists(URL_CHARS, max_size=12).map("".join), min_size=1, max_size=60))
def test_canonical_url_is_idempotent(spark, urls):
    once = _one_col(spark, urls, canonical_url)
    twice = _one_col(spark, once, canonical_url)
    assert once == twice
    assert all(u.startswith("https://www.centralbank.example") for u in once)


@SETTINGS
@given(st.lists(st.lists(KIND_CHARS, max_size=10).map("".join), min_size=1, max_size=60))
def test_kind_label_is_idempotent(spark, kinds):
    once = _one_col(spark, kinds, normalize_kind)
    assert once == _one_col(spark, once, normalize_kind)
    assert all(k is not None and " " not in k and k == k.lower() for k in once)


@SETTINGS
@given(st.lists(st.lists(st.one_of(st.none(), st.text(alphabet="ab .\n\r\t\u0002 ", max_size=8)), max_size=6),
                min_size=1, max_size=40))
def test_clean_text_is_one_line(spark, parts):
    out = _one_col(spark, parts, clean_text, ArrayType(StringType()))
    assert all(not any(c in t for c in "\n\r\t\u0002") for t in out)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 31), st.integers(1, 12), st.integers(1900, 2030)), min_size=1, max_size=60))
def test_month_day_year_dates(spark, parts):
    texts = [f"{calendar.month_name[m]} {d}, {y}" for d, m, y in parts]
    got = _one_col(spark, texts, parse_free_date)
    for (d, m, y), g in zip(parts, got):
        valid = d <= calendar.monthrange(y, m)[1]
        assert g == (dt.date(y, m, d) if valid else None)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(0, 5)), st.text("xy", max_size=2)),
             min_size=1, max_size=80),
    st.integers(1, 9),
)
def test_positions_follow_the_order_without_gaps(spark, rows, parts):
    from corpusforge.operators.ordering import dense_position

    df = spark.createDataFrame(rows, "g string, k int, t string").repartition(parts)
    order = [F.col("k").asc_nulls_first(), F.col("t").asc()]
    got = dense_position(df, order, group_cols=["g"], num_partitions=parts).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append(((r["k"] is not None, r["k"] or 0, r["t"]), r["pos"]))
    for items in by_group.values():
        items.sort(key=lambda x: x[1])
        assert [p for _, p in items] == list(range(1, len(items) + 1))
        keys = [k for k, _ in items]
        assert keys == sorted(keys)
