"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loglens.functions.envelopes import is_json, is_json_object, json_value, utc_millis_text
from loglens.functions.eventtime import parse_event_time, top_level_field
from loglens.functions.text import clean_label, html_escape, trim_space
from loglens.operators.ingest import ingest, sanitize, validate, wrap


def test_html_escape_once_and_in_order(spark):
    df = spark.createDataFrame([("a&b<c>\"d'e/f\\g`h",), ("&amp;",), (None,)], "s string")
    got = [r[0] for r in df.select(html_escape(F.col("s"))).collect()]
    assert got == ["a&amp;b&lt;c&gt;&quot;d&#x27;e&#x2F;f&#x5C;g&#96;h", "&amp;amp;", None]


def test_trim_removes_unicode_space_but_keeps_inner(spark):
    df = spark.createDataFrame([("\t  a  b\u3000\n",), ("\u00a0 \u2003",), ("\ufeffx\r",), (None,)], "s string")
    got = [r[0] for r in df.select(trim_space(F.col("s"))).collect()]
    assert got == ["a  b", "", "x", None]


def test_clean_escapes_before_trimming(spark):
    df = spark.createDataFrame([(" <k> ",)], "s string")
    assert df.select(clean_label(F.col("s"))).first()[0] == "&lt;k&gt;"


def test_json_is_exactly_one_value(spark):
    texts = [
        ('{"a":1}', True, True),
        ("13", True, False),
        ('"s"', True, False),
        ("null", True, False),
        ('{"a":1} xyz', False, False),
        ('{"a":1}{"b":2}', False, False),
        ("1] x", False, False),
        ("1} x", False, False),
        ('{"a":1,"a":2}', True, True),
        ("[1,2", False, False),
        ("", False, False),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in texts], "t string")
    got = df.select(is_json(F.col("t")), is_json_object(F.col("t"))).collect()
    assert [(r[0], r[1]) for r in got] == [(j, o) for _, j, o in texts]
    value = df.select(F.to_json(json_value(F.col("t")))).collect()
    assert value[0][0] == '{"a":1}' and value[8][0] == '{"a":2}' and value[4][0] is None


def test_event_time_strict_and_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = [
            "2026-03-04T10:11:12.345Z",
            "2026-02-30T10:11:12.345Z",
            "2026-03-04T10:11:12.34Z",
            "2026-03-04T10:11:12.345+01:00",
            "2026-03-04 10:11:12.345Z",
            None,
        ]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = df.select(F.unix_micros(parse_event_time(F.col("t")))).collect()
        expected = int(dt.datetime(2026, 3, 4, 10, 11, 12, 345000, tzinfo=dt.timezone.utc).timestamp() * 1e6)
        assert [r[0] for r in got] == [expected, None, None, None, None, None]
        stamp = spark.createDataFrame([(expected + 999,)], "m long").select(
            utc_millis_text(F.timestamp_micros(F.col("m")))
        )
        assert stamp.first()[0] == "2026-03-04T10:11:12.345Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_top_level_time_field(spark):
    texts = [
        '{"time":"a\\u0041","action":{"time":"x"}}',
        '{"action":{"time":"x"}}',
        '{"time":13}',
        '["time"]',
        '{"time":null}',
        '{"time":"t"',
    ]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(top_level_field(F.col("t"), "time")).collect()]
    assert got == ["aA", None, "13", None, None, None]


def test_ingest_rules_on_odd_posts(spark):
    # Made-up posts for the test, covering each reject reason and the cleaning rules.
    when = dt.datetime(2026, 3, 4, 10, 11, 12, 345678)
    posts = [
        (1, when, " t1 ", " <k>& ", ' {"a": 13.0} \n'),
        (2, when, None, "k", '{"a":1}'),
        (3, when, "t", "   ", "{}"),
        (4, when, "t", "k", "\t "),
        (5, when, "t", "k", "not json"),
        (6, when, "", None, None),
        (7, when, "t", "k", '{"action":{"a":1},"time":"x"}'),
    ]
    df = spark.createDataFrame(posts, "sub_id long, received_at timestamp, topic string, key string, message string")
    rows = {r["sub_id"]: r for r in ingest(df).collect()}
    assert rows[1]["status"] == "accepted" and rows[1]["topic"] == "t1" and rows[1]["log_key"] == "&lt;k&gt;&amp;"
    assert rows[1]["archive_message"] == '{"a":13}'
    assert rows[1]["log_value"] == '{"action":{"a":13},"time":"2026-03-04T10:11:12.345Z"}'
    assert rows[2]["errors"] == ["Topic required"]
    assert rows[3]["errors"] == ["Message key required"]
    assert rows[4]["errors"] == ["Message name required"]
    assert rows[5]["errors"] == ["Invalid JSON"] and rows[5]["log_value"] is None
    assert rows[6]["errors"] == ["Topic required", "Message key required", "Message name required"]
    assert rows[7]["status"] == "accepted" and rows[7]["log_value"].startswith('{"action":{"action"')
    checked = {r["sub_id"]: r for r in validate(sanitize(df)).collect()}
    assert checked[5]["valid"] and not checked[4]["valid"]
    wrapped = {r["sub_id"]: r for r in wrap(df).collect()}
    assert wrapped[5]["parsed"] is False and wrapped[5]["value"] is None
    assert wrapped[1]["time"] == "2026-03-04T10:11:12.345Z"
