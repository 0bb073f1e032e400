import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postline.operators import gold as G
from postline.operators import ingest
from postline.plans import dashboards, stream_jobs
from postline.plans.layers import Layers
from postline.schemas import BRONZE_COLUMNS, GOLD_COLUMNS, GOLD_KEY, GOLD_SCHEMA, SILVER_COLUMNS
from postline.sinks.http import http_sink
from postline.sinks.tables import insert_if_absent
from postline.streaming import dashboards as D
from postline.streaming.layer_streams import LayerPaths, bronze_streams, read_layer, catch_up_layers
from postline.streaming.tables import LayerTables
from tests.test_operators_misc import FileTransport, _delivered
from postline.schemas import BRONZE_SCHEMA, SILVER_SCHEMA


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _land(spark, odd_dir, landing, pieces):
    """Write the bus as several files by enqueue time, oldest first."""
    msgs = Layers(spark, odd_dir).messages()
    bounds = msgs.agg(F.min("enqueued_time").cast("double"), F.max("enqueued_time").cast("double")).first()
    lo, step = bounds[0], (bounds[1] + 1 - bounds[0]) / pieces
    t = F.col("enqueued_time").cast("double")
    for i in range(pieces):
        msgs.where((t >= lo + i * step) & (t < lo + (i + 1) * step)).coalesce(1).write.mode("append").parquet(landing)


def test_stream_pipeline_equals_batch_across_restart(spark, odd_dir, scratch):
    layers = Layers(spark, odd_dir)
    landing = os.path.join(scratch, "landing")
    paths = LayerPaths(os.path.join(scratch, "layers"))
    msgs = layers.messages()
    cut = msgs.agg(F.expr("percentile_approx(cast(enqueued_time as double), 0.5)")).first()[0]
    t = F.col("enqueued_time").cast("double")
    msgs.where(t < cut).repartition(3).write.mode("append").parquet(landing)
    catch_up_layers(spark, landing, paths, layers.table("word_map"), layers.table("label_lexicon"), 1)
    msgs.where(t >= cut).repartition(3).write.mode("append").parquet(landing)
    catch_up_layers(spark, landing, paths, layers.table("word_map"), layers.table("label_lexicon"), 1)
    catch_up_layers(spark, landing, paths, layers.table("word_map"), layers.table("label_lexicon"), 1)

    assert _bag(read_layer(spark, paths.bronze, BRONZE_SCHEMA), BRONZE_COLUMNS) == _bag(layers.bronze(), BRONZE_COLUMNS)
    assert _bag(read_layer(spark, paths.silver, SILVER_SCHEMA), SILVER_COLUMNS) == _bag(layers.silver(), SILVER_COLUMNS)
    gold = read_layer(spark, paths.gold, GOLD_SCHEMA)
    batch = layers.gold_enriched()
    # Insert-once: the first post written for a key wins, so keys shared by
    # different ids may keep another id when the smaller one arrives later.
    shared = (layers.bronze().where(F.col("id").isNotNull()).groupBy(*GOLD_KEY)
              .agg(F.countDistinct("id").alias("n")).where("n > 1").select(*GOLD_KEY))
    assert _bag(gold, GOLD_KEY) == _bag(batch, GOLD_KEY)
    assert (_bag(gold.join(shared, GOLD_KEY, "left_anti"), GOLD_COLUMNS)
            == _bag(batch.join(shared, GOLD_KEY, "left_anti"), GOLD_COLUMNS))
    assert gold.count() == gold.select(*GOLD_KEY).distinct().count()
    quarantined = spark.read.parquet(paths.quarantine).count()
    assert quarantined + layers.bronze().count() == msgs.count()


def test_insert_if_absent_is_idempotent(spark, odd_dir, scratch):
    gold = Layers(spark, odd_dir).gold()
    path = os.path.join(scratch, "gold")
    insert_if_absent(gold, path, GOLD_KEY, partition_by=["event_date"])
    first = spark.read.schema(GOLD_SCHEMA).parquet(path).count()
    insert_if_absent(gold, path, GOLD_KEY, partition_by=["event_date"])
    assert spark.read.schema(GOLD_SCHEMA).parquet(path).count() == first == gold.count()


def test_first_write_wins_and_null_keys(spark):
    # Made-up posts: two ids share a key, a replay arrives later, one key is null.
    def posts(rows):
        return spark.createDataFrame(rows, "author_id string, created_at string, id string, text string")
    batch1 = G.first_per_key(posts([("7", "t1", "2", "b"), ("7", "t1", "1", "a"), (None, "t2", "5", "x")]))
    assert [tuple(r) for r in batch1.collect()] == [("7", "t1", "1", "a")]
    batch2 = G.first_per_key(posts([("7", "t1", "1", "a"), ("8", "t1", "3", "c"), ("7", "t1", None, "z")]))
    fresh = G.new_rows(batch2, batch1)
    assert [tuple(r) for r in fresh.collect()] == [("8", "t1", "3", "c")]


def test_dashboard_streams_equal_batch(spark, odd_dir):
    pushed = {(r.author_id, r.feed, r.label): r.value for r in stream_jobs.author_dashboard_stream(spark, odd_dir).collect()}
    summary = dashboards.sentiment_summary(spark, odd_dir).collect()
    expected = {}
    for r in summary:
        for label, n in (("POS", r.Positive), ("NEG", r.Negative), ("NEU", r.Neutral)):
            if n:
                expected[(r.author_id, "sentiment", label)] = n
    for feed, job in (("emotion", dashboards.emotion_volume), ("topic", dashboards.topic_volume)):
        for r in job(spark, odd_dir).collect():
            expected[(r[0], feed, r[1])] = r[2]
    assert pushed == expected

    volume = {r.window_start: r.value for r in stream_jobs.volume_stream(spark, odd_dir, max_files_per_trigger=1).collect()}
    batch = {r.created_at: r.value for r in dashboards.M.minute_volume(Layers(spark, odd_dir).bronze()).collect()}
    assert {k.strftime("%Y-%m-%dT%H:%M:00.000Z"): v for k, v in volume.items()} == batch


def test_reset_only_removes_own_folders(spark, odd_dir, scratch):
    tables = LayerTables(spark, os.path.join(scratch, "root"), database_prefix="t_")
    tables.create()
    layers = Layers(spark, odd_dir)
    catch_up_layers(spark, os.path.join(odd_dir, "post_messages.parquet"), tables.paths,
                 layers.table("word_map"), layers.table("label_lexicon"))
    assert tables.row_count("bronze") > 0 and tables.checkpoint_exists("bronze")
    tables.reset()
    assert [tables.row_count(l) for l in ("bronze", "silver", "gold")] == [0, 0, 0]
    assert not any(tables.checkpoint_exists(l) for l in ("bronze", "silver", "gold"))
    catch_up_layers(spark, os.path.join(odd_dir, "post_messages.parquet"), tables.paths,
                 layers.table("word_map"), layers.table("label_lexicon"))
    assert tables.row_count("bronze") == layers.bronze().count()

    other = LayerTables(spark, os.path.join(scratch, "root"), database_prefix="u_")
    other.create()
    try:
        other.reset()
        raised = False
    except PermissionError:
        raised = True
    assert raised and tables.row_count("bronze") > 0


def test_publish_then_decode_is_identity(spark, odd_dir):
    bronze = Layers(spark, odd_dir).bronze()
    published = ingest.publish_messages(bronze)
    decoded = ingest.accepted_posts(published.select("body", F.lit("0").alias("bus_partition")))
    cols = ["author_id", "created_at", "edit_history_tweet_ids", "geo", "lang", "source", "text",
            "matching_rules", "tag"]
    assert _bag(decoded, cols) == _bag(bronze, cols)
    assert ingest.quarantine(published.select("body", F.lit("0").alias("bus_partition"),
                                              F.lit(0).cast("bigint").alias("sequence_number"),
                                              F.current_timestamp().alias("enqueued_time"))).count() == 0


def test_raw_archive_round_trip(spark, odd_dir):
    archived = stream_jobs.raw_archive(spark, odd_dir)
    msgs = Layers(spark, odd_dir).messages()
    assert _bag(archived, ["body", "enqueued_time"]) == _bag(msgs, ["body", "enqueued_time"])


def test_dashboard_streams_survive_restart(spark, odd_dir, scratch):
    layers = Layers(spark, odd_dir)
    landing = os.path.join(scratch, "landing")
    msgs = layers.messages()
    cut = msgs.agg(F.expr("percentile_approx(cast(enqueued_time as double), 0.5)")).first()[0]
    t = F.col("enqueued_time").cast("double")
    from postline.streaming.layer_streams import read_message_stream
    pushed_v, pushed_a = os.path.join(scratch, "pushed_v"), os.path.join(scratch, "pushed_a")
    gold_dir = os.path.join(scratch, "gold")

    def run_once():
        posts = ingest.accepted_posts(read_message_stream(spark, landing, max_files_per_trigger=1))
        D.start_update_stream(D.minute_counts(posts), D.push_to_folder(pushed_v),
                              os.path.join(scratch, "ck_v")).awaitTermination()
        gold = spark.readStream.schema(GOLD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(gold_dir)
        D.start_update_stream(D.label_counts(gold), D.push_to_folder(pushed_a),
                              os.path.join(scratch, "ck_a")).awaitTermination()

    first = msgs.where(t < cut)
    first.repartition(2).write.mode("append").parquet(landing)
    insert_if_absent(G.load_predictions(G.first_per_key(ingest.accepted_posts(first)), layers.table("model_outputs")),
                     gold_dir, GOLD_KEY)
    run_once()
    msgs.where(t >= cut).repartition(2).write.mode("append").parquet(landing)
    insert_if_absent(layers.gold(), gold_dir, GOLD_KEY)
    run_once()

    volume = {r.window_start: r.value for r in D.latest_pushed(spark.read.parquet(pushed_v), ["window_start"]).collect()}
    batch = {r.created_at: r.value for r in dashboards.M.minute_volume(layers.bronze()).collect()}
    assert {k.strftime("%Y-%m-%dT%H:%M:00.000Z"): v for k, v in volume.items()} == batch

    counts = {tuple(r[:3]): r.value for r in D.latest_pushed(spark.read.parquet(pushed_a), ["author_id", "feed", "label"]).collect()}
    gold = spark.read.schema(GOLD_SCHEMA).parquet(gold_dir)
    expected = {tuple(r[:3]): r.value for r in D.label_counts(gold).collect()}
    assert counts == expected


def _first_and_second_half(spark, odd_dir, scratch):
    """A data folder that holds half of the bus, and a function that lands the rest."""
    folder = os.path.join(scratch, "landed")
    os.makedirs(folder)
    for name in os.listdir(odd_dir):
        if name.endswith(".parquet") and not name.startswith("post_messages"):
            os.symlink(os.path.join(odd_dir, name), os.path.join(folder, name))
    msgs, late = Layers(spark, odd_dir).messages(), F.pmod(F.xxhash64("body"), F.lit(2)) == 1
    bus = os.path.join(folder, "post_messages.parquet")
    msgs.where(~F.coalesce(late, F.lit(False))).write.parquet(bus)
    return folder, lambda: msgs.where(late).write.mode("append").parquet(bus)


@pytest.mark.parametrize("job", [stream_jobs.bronze_ingest, stream_jobs.gold_enrich, stream_jobs.raw_archive])
def test_a_job_called_again_on_its_root_adds_only_new_rows(spark, odd_dir, scratch, job):
    folder, land_rest = _first_and_second_half(spark, odd_dir, scratch)
    root = os.path.join(scratch, "root")
    first = job(spark, folder, root=root).count()
    land_rest()
    second = job(spark, folder, root=root).count()
    assert first < second == job(spark, odd_dir).count()
    assert job(spark, folder, root=root).count() == second


def test_tables_of_another_root_are_refused(spark, scratch):
    one = LayerTables(spark, os.path.join(scratch, "one"), database_prefix="shared_")
    one.create()
    one.create()
    two = LayerTables(spark, os.path.join(scratch, "two"), database_prefix="shared_")
    for change in (two.create, two.reset):
        with pytest.raises(ValueError, match="belongs to"):
            change()
    assert one.row_count("bronze") == 0 and not os.path.exists(os.path.join(scratch, "two"))


def test_message_columns_can_be_mapped(spark, odd_dir, scratch):
    landing, paths = os.path.join(scratch, "landing"), LayerPaths(os.path.join(scratch, "layers"))
    source = Layers(spark, odd_dir).messages().select(F.col("body").alias("value"), F.col("enqueued_time").alias("timestamp"))
    source.write.parquet(landing)
    for query in bronze_streams(spark, landing, paths, schema=source.schema,
                                columns={"body": "value", "enqueued_time": "timestamp"}):
        query.awaitTermination()
    assert read_layer(spark, paths.bronze, BRONZE_SCHEMA).count() == Layers(spark, odd_dir).bronze().count()


def test_dashboard_stream_delivers_to_an_endpoint(spark, odd_dir, scratch):
    sent = os.path.join(scratch, "sent")
    os.makedirs(sent)
    shown = stream_jobs.volume_stream(spark, odd_dir, sink=http_sink("http://dash/v", transport=FileTransport(sent)))
    assert sum(o["value"] for o in _delivered(sent)["http___dash_v"]) == shown.agg(F.sum("value")).first()[0]


def test_all_stream_jobs_share_a_root_and_add_nothing_twice(spark, odd_dir, scratch):
    jobs = [stream_jobs.raw_archive, stream_jobs.bronze_ingest, stream_jobs.silver_translate, stream_jobs.gold_enrich,
            stream_jobs.gold_load_predictions, stream_jobs.author_dashboard_stream, stream_jobs.volume_stream]
    first = [job(spark, odd_dir, root=scratch).count() for job in jobs]
    assert min(first) > 0 and [job(spark, odd_dir, root=scratch).count() for job in jobs] == first
    assert sorted(os.listdir(scratch)) == ["checkpoints", "tables"]
