"""Jobs that run the pipeline as streams and report the resulting tables.

Each job catches up on all input with an available-now trigger and reads the
tables back. Given a ``root``, a job keeps its tables and checkpoints there and
a later call adds only what is new; without one it starts in a new folder
under the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postline.operators import ingest
from postline.schemas import BRONZE_COLUMNS, GOLD_COLUMNS, GOLD_KEY, GOLD_SCHEMA, SILVER_COLUMNS
from postline.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from postline.session import run_dir, use_utc
from postline.sinks.tables import insert_if_absent
from postline.sources.tables import table_path
from postline.streaming import dashboards as D
from postline.streaming.layer_streams import (LayerPaths, archive_stream, bronze_streams, gold_stream,
                                              read_layer, read_message_stream, read_table_stream, silver_stream)
from postline.streaming.tables import LAYERS, LayerTables
from postline.plans.layers import Layers


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def bronze_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream the bus into bronze (and quarantine); return the bronze table."""
    use_utc(spark)
    paths = LayerPaths(root or run_dir(spark, "bronze"))
    _await(bronze_streams(spark, table_path(data_dir, "post_messages"), paths))
    return read_layer(spark, paths.bronze, BRONZE_SCHEMA).select(*BRONZE_COLUMNS)


def silver_translate(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream bronze into silver with text_en; return the silver table."""
    layers = Layers(spark, data_dir)
    paths = LayerPaths(root or run_dir(spark, "silver"))
    _await(bronze_streams(spark, table_path(data_dir, "post_messages"), paths))
    silver_stream(spark, paths, layers.table("word_map")).awaitTermination()
    return read_layer(spark, paths.silver, SILVER_SCHEMA).select(*SILVER_COLUMNS)


def gold_enrich(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream all three layers; return gold (one labelled row per key)."""
    layers = Layers(spark, data_dir)
    paths = LayerPaths(root or run_dir(spark, "gold"))
    _await(bronze_streams(spark, table_path(data_dir, "post_messages"), paths))
    silver_stream(spark, paths, layers.table("word_map")).awaitTermination()
    gold_stream(spark, paths, layers.table("label_lexicon")).awaitTermination()
    return read_layer(spark, paths.gold, GOLD_SCHEMA).select(*GOLD_COLUMNS)


def gold_load_predictions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Insert posts with their latest model labels into gold once per key; return gold."""
    path = LayerPaths(root or run_dir(spark, "gold-predictions")).gold
    insert_if_absent(Layers(spark, data_dir).gold(), path, GOLD_KEY, partition_by=["event_date"],
                     prune_on="event_date", schema=GOLD_SCHEMA)
    return spark.read.schema(GOLD_SCHEMA).parquet(path).select(*GOLD_COLUMNS)


def raw_archive(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Archive every bus message byte for byte by enqueue date; return the archive."""
    use_utc(spark)
    paths = LayerPaths(root or run_dir(spark, "archive"))
    archive_stream(spark, table_path(data_dir, "post_messages"), paths.table("archive"), paths.checkpoint("archive")).awaitTermination()
    return read_layer(spark, paths.table("archive"), "body binary, enqueued_time timestamp, ingest_date date")


def author_dashboard_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 2,
                            root: str | None = None, sink=None) -> DataFrame:
    """Running per-author label counts over gold read as a stream; the last pushed values.

    ``sink`` (for example sinks.http.http_sink) also receives every changed row.
    """
    paths = LayerPaths(root or run_dir(spark, "author-dashboard"))
    insert_if_absent(Layers(spark, data_dir).gold(), paths.gold, GOLD_KEY, partition_by=["event_date"],
                     prune_on="event_date", schema=GOLD_SCHEMA)
    gold = read_table_stream(spark, paths.gold, GOLD_SCHEMA, max_files_per_trigger)
    return _pushed(spark, D.label_counts(gold), paths, "author_dashboard", sink, ["author_id", "feed", "label"])


def volume_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                  root: str | None = None, sink=None) -> DataFrame:
    """Running per-minute post counts over the accepted posts stream; the last pushed values.

    ``sink`` (for example sinks.http.http_sink) also receives every changed row.
    """
    use_utc(spark)
    posts = ingest.accepted_posts(read_message_stream(spark, table_path(data_dir, "post_messages"),
                                                      max_files_per_trigger=max_files_per_trigger))
    paths = LayerPaths(root or run_dir(spark, "volume"))
    return _pushed(spark, D.minute_counts(posts), paths, "volume_dashboard", sink, ["window_start"])


def _pushed(spark: SparkSession, counts: DataFrame, paths: LayerPaths, name: str, sink, keys: list[str]) -> DataFrame:
    """Push changed counts to the table ``name`` and to ``sink``; the last value of each key."""
    folder = D.push_to_folder(paths.table(name))
    D.start_update_stream(counts, D.push_to_both(folder, sink) if sink else folder, paths.checkpoint(name)).awaitTermination()
    return D.latest_pushed(spark.read.parquet(paths.table(name)), keys)


def reset_layer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the layers under a fresh root, reset them, and report what is left."""
    layers = Layers(spark, data_dir)
    root = run_dir(spark, "reset")
    tables = LayerTables(spark, root, database_prefix=f"postline_{root[-12:]}_")
    tables.create()
    paths = tables.paths
    _await(bronze_streams(spark, table_path(data_dir, "post_messages"), paths))
    silver_stream(spark, paths, layers.table("word_map")).awaitTermination()
    gold_stream(spark, paths, layers.table("label_lexicon")).awaitTermination()
    tables.reset()
    rows = [(layer, tables.row_count(layer), tables.checkpoint_exists(layer)) for layer in LAYERS]
    return spark.createDataFrame(rows, "layer string, row_count bigint, checkpoint_exists boolean")
