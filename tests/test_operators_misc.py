import os
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import functions as F

from postline.operators import metrics as M
from postline.operators.plugins import apply_text_model
from postline.sinks.tables import absent_rows, to_json_rows
from postline.streaming.layer_streams import LayerPaths, bronze_streams, dedup_stream, read_table_stream
from postline.schemas import BRONZE_SCHEMA


def _shout_loader():
    # A made-up model for the test: labels a text by its length.
    def model(texts: pd.Series) -> pd.Series:
        return texts.str.len().map(lambda n: "long" if n > 5 else "short")
    return model


def test_plugin_model_runs_on_executors(spark):
    df = spark.createDataFrame([("1", "hello world"), ("2", "hi"), ("3", None)], "id string, text_en string")
    got = {r.id: r.label for r in apply_text_model(df.repartition(2), _shout_loader, "label").collect()}
    assert got == {"1": "long", "2": "short", "3": None}


def test_to_json_rows_omits_nulls(spark):
    df = spark.createDataFrame([(3, "joy"), (1, None)], "value bigint, emotion_analysis string")
    assert [r.json for r in to_json_rows(df).collect()] == ['{"value":3,"emotion_analysis":"joy"}', '{"value":1}']


def test_has_recent_guard(spark):
    t = datetime(2024, 1, 1, 0, 10, 0)
    df = spark.createDataFrame([(t,)], "event_ts timestamp")
    assert M.has_recent(df, 60, t + timedelta(seconds=30))
    assert not M.has_recent(df, 60, t + timedelta(seconds=90))


def test_dedup_stream_drops_repeats_and_late_rows(spark, scratch):
    # Made-up posts landed as two files: a repeat, a new key, a late row and a null key.
    src = os.path.join(scratch, "posts")
    base = datetime(2024, 1, 1, 0, 10, 0)
    rows1 = [("7", "a", base, "1"), ("7", "a", base, "2")]
    rows2 = [("7", "a", base, "1"), ("8", "a", base, "3"), ("7", "b", base - timedelta(minutes=9), "4"),
             (None, "c", base + timedelta(seconds=30), "5")]
    schema = "author_id string, created_at string, event_ts timestamp, id string"
    spark.createDataFrame(rows1, schema).coalesce(1).write.mode("append").parquet(src)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    out = os.path.join(scratch, "out")
    q = (dedup_stream(stream).writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch, "ck"))
         .trigger(availableNow=True).start(out))
    q.awaitTermination()
    spark.createDataFrame(rows2, schema).coalesce(1).write.mode("append").parquet(src)
    q = (dedup_stream(stream).writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch, "ck"))
         .trigger(availableNow=True).start(out))
    q.awaitTermination()
    got = sorted((r.author_id, r.created_at) for r in spark.read.parquet(out).collect())
    assert got == [("7", "a"), ("8", "a")]


class FileTransport:
    """Delivers each payload as a file, standing in for an HTTP endpoint."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, url, payload):
        import uuid
        name = url.replace("/", "_").replace(":", "_")
        with open(os.path.join(self.folder, f"{name}-{uuid.uuid4().hex}.json"), "wb") as fh:
            fh.write(payload)


def _delivered(folder):
    import json
    out = {}
    for f in sorted(os.listdir(folder)):
        out.setdefault(f.split("-")[0], []).extend(json.loads(open(os.path.join(folder, f), "rb").read()))
    return out


def test_payload_delivery(spark, odd_dir, scratch):
    from postline.plans import dashboards
    from postline.sinks.http import push_rows
    urls = {"sentiment": "http://dash/s", "emotion": "http://dash/e", "topic": "http://dash/t"}
    payloads = dashboards.author_dashboard_refresh(spark, odd_dir, endpoints=urls, transport=FileTransport(scratch))
    got = _delivered(scratch)
    n_authors = payloads.select("author_id").distinct().count()
    assert len(got["http___dash_s"]) == n_authors
    assert all(set(o) == {"author_id", "Positive", "Negative", "Neutral"} for o in got["http___dash_s"])

    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    dashboards.volume_dashboard_refresh(spark, odd_dir, as_of="2100-01-01 00:00:00", endpoint="http://dash/v",
                                        transport=FileTransport(empty))
    assert os.listdir(empty) == []
    sent = os.path.join(scratch, "sent")
    os.makedirs(sent)
    dashboards.volume_dashboard_refresh(spark, odd_dir, endpoint="http://dash/v", transport=FileTransport(sent))
    assert len(_delivered(sent)["http___dash_v"]) == 1
    rows = os.path.join(scratch, "rows")
    os.makedirs(rows)
    df = spark.createDataFrame([(i, f"m{i}") for i in range(7)], "value bigint, created_at string")
    push_rows(df.repartition(2), "http://dash/rows", batch_rows=3, transport=FileTransport(rows))
    assert sorted(o["value"] for o in _delivered(rows)["http___dash_rows"]) == list(range(7))


def test_command_line_resolves_jobs():
    import pytest as _pytest
    from postline.__main__ import resolve
    from postline.plans import dashboards
    assert resolve("dashboards.sentiment_summary") is dashboards.sentiment_summary
    with _pytest.raises(SystemExit):
        resolve("dashboards._busiest_author")
    with _pytest.raises(SystemExit):
        resolve("os.system")


def test_read_api_pages_from_json_lines(spark, scratch):
    from postline.schemas import USER_RECORD_SCHEMA
    from postline.sources.api_pages import read_api_pages
    # Made-up landed pages: two records, a page with only errors, and an empty page.
    lines = ['{"data": [{"id": "1", "name": "Ana", "username": "ana"}, {"id": 2, "name": null, "extra": 1}]}',
             '{"errors": [{"title": "Not Found Error"}]}', '{}']
    path = os.path.join(scratch, "pages")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.json"), "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = sorted(tuple(r) for r in read_api_pages(spark, path, USER_RECORD_SCHEMA).collect())
    assert got == [("1", "Ana", "ana"), ("2", None, None)]


def test_incoming_rows_are_picked_once_when_their_source_is_given(spark, scratch):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch
    rows = spark.createDataFrame([("a", 1), ("b", 1), ("c", 2)], "k string, day int")
    rows.where("k = 'a'").write.partitionBy("day").parquet(f"{scratch}/stored")
    picked = rows.mapInArrow(count, rows.schema)
    fresh = absent_rows(picked, f"{scratch}/stored", ["k"], prune_on="day", schema="k string, day int", source=rows)
    assert {r.k for r in fresh.collect()} == {"b", "c"} and made.value == 3
