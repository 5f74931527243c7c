"""Property tests: cleaning, JSON acceptance and time parsing agree with plain Python rules."""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.functions.envelopes import is_json
from loglens.functions.eventtime import parse_event_time
from loglens.functions.text import clean_label, trim_space

ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"),
           ("/", "&#x2F;"), ("\\", "&#x5C;"), ("`", "&#96;")]
SPACE = "[ \t\n\x0b\f\r\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"

texts = st.text(
    alphabet=st.sampled_from(list("ab &<>\"'/\\`{}[]:,0123.-eE") + ["\t", "\n", "\u00a0", "\u3000", "\u00e9"]),
    max_size=24,
)


def py_clean(s):
    for raw, entity in ESCAPES:
        s = s.replace(raw, entity)
    return re.sub(f"^{SPACE}+|{SPACE}+$", "", s)


def py_is_json(s):
    def reject(_):
        raise ValueError

    try:
        json.loads(s, parse_constant=reject)
        return True
    except ValueError:
        return False


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=30))
def test_cleaning_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(clean_label(F.col("s")), trim_space(F.col("s"))).collect()
    assert [(r[0], r[1]) for r in got] == [(py_clean(v), re.sub(f"^{SPACE}+|{SPACE}+$", "", v)) for v in values]


json_like = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(max_size=5),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3),
    max_leaves=6,
).map(json.dumps)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(json_like, texts, json_like.map(lambda s: s + " x"), json_like.map(lambda s: s[:-1])), min_size=1, max_size=30))
def test_json_acceptance_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(is_json(F.trim(F.col("s")))).collect()]
    assert got == [py_is_json(v.strip(" ")) for v in values]


stamps = st.builds(
    lambda y, mo, d, h, mi, s, ms: f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}:{s:02d}.{ms:03d}Z",
    st.integers(1970, 2100), st.integers(1, 13), st.integers(1, 31), st.integers(0, 24),
    st.integers(0, 59), st.integers(0, 59), st.integers(0, 999),
)


def py_parse(t):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z", t):
        return None
    try:
        when = dt.datetime.strptime(t, "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return int(when.timestamp()) * 1_000_000 + when.microsecond


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(stamps, stamps.map(lambda s: s.replace(".", ",")), texts), min_size=1, max_size=30))
def test_time_parsing_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(F.unix_micros(parse_event_time(F.col("s")))).collect()]
    assert got == [py_parse(v) for v in values]
