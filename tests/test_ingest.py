"""Ingest jobs against a plain-Python statement of the rules, over a whole test table."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from loglens.plans import catalog, ingest
from tests.conftest import rows_of_sql

ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;"),
           ("/", "&#x2F;"), ("\\", "&#x5C;"), ("`", "&#96;")]
SPACE = "[ \t\n\x0b\f\r\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"


def trim(s):
    return None if s is None else re.sub(f"^{SPACE}+|{SPACE}+$", "", s)


def clean(s):
    if s is None:
        return None
    for raw, entity in ESCAPES:
        s = s.replace(raw, entity)
    return trim(s)


def strict_json(text):
    def reject(_):
        raise ValueError("not JSON")

    try:
        return True, json.loads(text, parse_constant=reject)
    except ValueError:
        return False, None


def expected_ingest(posts):
    out = {}
    for p in posts:
        topic, key, message = clean(p["topic"]), clean(p["key"]), trim(p["message"])
        errors = [m for v, m in ((topic, "Topic required"), (key, "Message key required"),
                                 (message, "Message name required")) if not v]
        payload = None
        if message:
            ok, payload = strict_json(message)
            if not ok:
                errors.append("Invalid JSON")
        stamp = p["received_at"].astimezone(dt.timezone.utc)
        time_text = stamp.strftime("%Y-%m-%dT%H:%M:%S.") + f"{stamp.microsecond // 1000:03d}Z"
        accepted = not errors
        out[p["sub_id"]] = (
            "accepted" if accepted else "rejected",
            errors,
            topic,
            key,
            {"action": payload, "time": time_text} if accepted else None,
            payload if accepted else None,
        )
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_matches_plain_rules(spark, folder, scratch):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    posts = pq.read_table(os.path.join(data_dir, "submissions.parquet")).to_pylist()
    want = expected_ingest(posts)
    got = ingest.ingest_submissions(spark, data_dir, root=os.path.join(scratch, "ingest")).collect()
    assert len(got) == len(want)
    for r in got:
        status, errors, topic, key, value, payload = want[r["sub_id"]]
        assert (r["status"], r["errors"], r["topic"], r["log_key"]) == (status, errors, topic, key)
        assert (json.loads(r["log_value"]) if r["log_value"] else None) == value
        assert (json.loads(r["archive_message"]) if r["archive_message"] else None) == payload


def test_ingest_rerun_appends_nothing(spark, sf001, scratch):
    root = os.path.join(scratch, "ingest")
    first = ingest.ingest_batch(ingest.posts(spark, sf001), root)
    counts = {k: spark.read.parquet(v).count() for k, v in first.items()}
    again = ingest.ingest_batch(ingest.posts(spark, sf001), root)
    assert {k: spark.read.parquet(v).count() for k, v in again.items()} == counts
    accepted = spark.read.parquet(first["ingested"]).where("status = 'accepted'").count()
    assert counts["log"] == counts["archive"] == accepted


def test_publish_continues_offsets_in_arrival_order(spark, sf001, scratch):
    out = ingest.publish_envelopes(spark, sf001, root=os.path.join(scratch, "publish"))
    got = sorted((r["sub_id"], r["topic"], r["partition"], r["offset"]) for r in out.collect())
    ids = {r["sub_id"] for r in out.collect()}
    rows = rows_of_sql(sf001, "SELECT sub_id, received_at, topic FROM submissions")
    posts = {r[0]: r for r in rows}
    expected_cleaned = expected_ingest(pq.read_table(os.path.join(sf001, "submissions.parquet")).to_pylist())
    assert ids == {k for k, v in expected_cleaned.items() if v[0] == "accepted"}
    by_topic = {}
    for sub_id in ids:
        by_topic.setdefault(expected_cleaned[sub_id][2], []).append((posts[sub_id][1], sub_id))
    ends = dict(rows_of_sql(sf001, 'SELECT topic, max("offset") + 1 FROM topic_log WHERE "partition" = 0 GROUP BY topic'))
    want = []
    for topic, items in by_topic.items():
        for i, (_, sub_id) in enumerate(sorted(items)):
            want.append((sub_id, topic, 0, ends.get(topic, 0) + i))
    assert got == sorted(want)



def test_register_twice_adds_nothing(spark, sf001, scratch):
    path = os.path.join(scratch, "registry")
    first = catalog.register_topic_names(spark, sf001, registry_path=path).collect()
    size = spark.read.parquet(path).count()
    ids = [r["topic_id"] for r in first]
    assert all(re.fullmatch("[0-9a-f]{24}", i) for i in ids)
    new_ids = [r["topic_id"] for r in first if not r["existed"]]
    assert len(new_ids) == len(set(new_ids))
    again = catalog.register_topic_names(spark, sf001, registry_path=path).collect()
    assert spark.read.parquet(path).count() == size
    assert all(r["existed"] for r in again)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_csv_lines_follow_the_log_in_line_order(spark, scratch, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = ingest.load_csv_into_log(spark, data_dir, root=scratch).orderBy("line_id").collect()
    table = spark.read.parquet(f"{data_dir}/census_csv.parquet").orderBy("line_id").collect()
    names = table[0].line.split(",")
    log = spark.read.parquet(f"{data_dir}/topic_log.parquet").where(f"topic = '{rows[0].topic}' and partition = 0")
    last = log.agg({"offset": "max"}).first()[0]
    first = 0 if last is None else last + 1
    people = [r for r in table if r.line.strip() and not r.line.startswith("age,")]
    assert [r.line_id for r in rows] == [r.line_id for r in people]
    assert [r.offset for r in rows] == list(range(first, first + len(rows)))
    for row, person in zip(rows, people):
        fields = person.line.split(",") + [""] * len(names)
        want = {n: (float(f) if n in ingest.NUMBERS else f) if f.strip() else None for n, f in zip(names, fields)}
        assert json.loads(row.message) == want
    archive = spark.read.parquet(os.path.join(scratch, "archive"))
    assert archive.count() == len(rows)
