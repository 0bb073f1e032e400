from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from postline.functions.time import event_time
from postline.operators import ingest
from postline.operators.analytics import rule_tags
from postline.sources.tables import read_messages
from tests import brute


def _bodies(path):
    return [bytes(b) if b is not None else None for b in pq.read_table(path, columns=["body"]).column(0).to_pylist()]


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_bronze_matches_row_by_row_decoder(spark, data_root, which):
    folder = f"{data_root}/{which}"
    expected = Counter()
    reasons = Counter()
    for body in _bodies(f"{folder}/post_messages.parquet"):
        reason, obj = brute.decode(body)
        if reason:
            reasons[reason] += 1
            continue
        row = brute.bronze_row(obj)
        expected[tuple(row[k] for k in ["id", "author_id", "created_at", "edit_history_tweet_ids", "geo",
                                        "lang", "source", "text", "matching_rules", "tag", "event_date"])] += 1
    messages = read_messages(spark, folder)
    got = Counter(
        tuple(r) for r in ingest.accepted_posts(messages).select(
            "id", "author_id", "created_at", "edit_history_tweet_ids", "geo", "lang", "source", "text",
            "matching_rules", "tag", "event_date").collect())
    assert got == expected
    got_reasons = Counter(r.reason for r in ingest.quarantine(messages).select("reason").collect())
    assert got_reasons == reasons


def test_event_ts_matches(spark, odd_dir):
    expected = Counter()
    for body in _bodies(f"{odd_dir}/post_messages.parquet"):
        reason, obj = brute.decode(body)
        if not reason:
            ts = brute.bronze_row(obj)["event_ts"]
            expected[ts.replace(tzinfo=None) if ts else None] += 1
    got = Counter(r.event_ts for r in ingest.accepted_posts(read_messages(spark, odd_dir)).select("event_ts").collect())
    assert got == expected


def test_accepted_plus_rejected_is_everything(spark, odd_dir):
    messages = read_messages(spark, odd_dir)
    assert ingest.accepted_posts(messages).count() + ingest.quarantine(messages).count() == messages.count()


def test_edge_bodies(spark):
    # Hand-made message bodies covering each reject reason and decoding rule.
    bodies = [
        b'{"data": {"id": "1", "author_id": "7", "text": "Espa\xc3\x83\xc2\xb1a", "geo": {"place_id": "p1"},'
        b' "edit_history_tweet_ids": ["1"]}, "matching_rules": [{"id": "9", "tag": "news"}]}',
        b'{"data": {"id": "2", "text": "line\nbreak \\"q\\" \\ud83d\\ude00"}}',
        b'{"data": {"id": "3"', b'\xff\xfe', b'{}', b'[{"data": {}}]', b'\r\n', b'',
        b'{"data": "x"}', b'{"data": {"id": "4"}} junk',
    ]
    df = spark.createDataFrame([(bytearray(b), str(i), i) for i, b in enumerate(bodies)],
                               "body binary, bus_partition string, sequence_number bigint")
    df = df.selectExpr("*", "timestamp'2026-10-05 00:00:00' as enqueued_time")
    posts = {r.id: r for r in ingest.accepted_posts(df).collect()}
    assert posts["1"].text == "España"
    assert posts["1"].geo == '{"place_id":"p1"}'
    assert posts["1"].edit_history_tweet_ids == '["1"]'
    assert posts["1"].matching_rules == '[{"id":"9","tag":"news"}]'
    assert posts["2"].text == 'line\nbreak "q" \U0001F600'
    reasons = {r.sequence_number: r.reason for r in ingest.quarantine(df).collect()}
    assert reasons == {2: "bad_json", 3: "not_utf8", 4: "no_data", 5: "bad_json", 6: "bad_json",
                       7: "bad_json", 8: "no_data", 9: "bad_json"}
    lenient = ingest.decode_posts(df).collect()
    assert len(lenient) == len(bodies)
    assert all(v is None for v in lenient[4])
    assert lenient[0].matching_rules is None


# Bodies made up for the test: one complete object is accepted, anything after or around it is not.
@pytest.mark.parametrize("body,reason", [
    ('{"data": {"id": "1", "text": "a\nb"}}', None),
    (' {"data": {"id": "1"}}\n', None),
    ('{"data": {"id": "1"}}{"data": {"id": "2"}}', "bad_json"),
    ('{"data": {"id": "1"}},{"data": {"id": "2"}}', "bad_json"),
    ('{"data": {"id": "1"}} junk}', "bad_json"),
    ("{'data': {'id': '1'}}", "bad_json"),
    ('{"data": {"id": NaN}}', "bad_json"),
    ('[{"data": {"id": "1"}}]', "bad_json"),
    ('{"data": [1]}', "no_data"),
])
def test_only_whole_strict_json_is_accepted(spark, body, reason):
    row = ingest.parse_messages(spark.createDataFrame([(bytearray(body.encode()),)], "body binary")).first()
    assert row[ingest.REASON] == reason


@pytest.mark.parametrize("text,micros", [
    ("2026-10-05T08:53:21Z", 0), ("2026-10-05T08:53:21.930Z", 930000), ("2026-10-05T08:53:21.930123Z", 930123),
    ("2026-10-05T08:53:21+00:00", 0), ("Mon Oct 05 08:53:21 +0000 2026", None),
])
def test_every_iso_time_is_read(spark, text, micros):
    read = spark.createDataFrame([(text,)], "t string").select(event_time(F.col("t"))).first()[0]
    assert read == (None if micros is None else datetime(2026, 10, 5, 8, 53, 21, micros))


def test_tags_come_from_array_elements_that_are_objects(spark):
    rows = [('[{"tag": "a"}, 5, {"tag": "b"}, {"id": 1}]', "c"), ('{"tag": "a"}', None), (None, None)]
    posts = spark.createDataFrame(rows, "matching_rules string, tag string")
    assert [r[0] for r in posts.select(rule_tags(posts)).collect()] == [["a", "b", "c"], [], []]
