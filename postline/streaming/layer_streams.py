"""The bronze -> silver -> gold pipeline as restartable streams.

- bronze: the bus is read as a stream; accepted posts go to the bronze
  folder and rejects to a quarantine folder beside it. Both are file sinks,
  which commit each micro-batch exactly once through their own checkpoint.
- silver: bronze is followed as a file stream (only committed files are
  seen) and text_en is added by a stream-static join with the broadcast
  dictionary; again a file sink.
- gold: silver is followed and each micro-batch is reduced to one row per
  (author_id, created_at), keys already in gold are skipped before any
  label is computed, and the rest is appended. The anti join only reads the
  gold date partitions the batch touches. A replayed batch finds its keys
  present and adds nothing, so gold is insert-once across restarts.

Every stream has its own checkpoint under the layer root. Nothing here
deletes data: resetting is a separate, explicit call (LayerTables.reset).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postline.operators import gold as G
from postline.operators import ingest
from postline.operators.lexicon import Lexicon, classify
from postline.operators.translate import translate
from postline.schemas import (BRONZE_SCHEMA, GOLD_COLUMNS, GOLD_KEY, GOLD_SCHEMA, MESSAGE_SCHEMA,
                              QUARANTINE_SCHEMA, SILVER_SCHEMA)
from postline.sinks.tables import absent_rows, append_rows, path_exists
from postline.session import use_utc


@dataclass(frozen=True)
class LayerPaths:
    """Folders of the three layers, the quarantine and their checkpoints under one root."""
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    @property
    def bronze(self) -> str:
        return self.table("bronze")

    @property
    def silver(self) -> str:
        return self.table("silver")

    @property
    def gold(self) -> str:
        return self.table("gold")

    @property
    def quarantine(self) -> str:
        return self.table("quarantine")


def read_message_stream(spark: SparkSession, source: str, fmt: str = "parquet",
                        options: dict | None = None, max_files_per_trigger: int | None = None,
                        columns: dict[str, str] | None = None, schema=MESSAGE_SCHEMA) -> DataFrame:
    """The bus as a stream with the declared message schema.

    Any streaming source works; landed Parquet files are the default.
    ``columns`` maps message columns to SQL expressions over the source's own,
    for example {"body": "value", "bus_partition": "partition",
    "sequence_number": "offset", "enqueued_time": "timestamp"}; with a mapping,
    a message column that it leaves out is null. ``schema`` is the schema of
    landed files.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    name_filter = None
    if fmt in ("parquet", "json", "orc"):
        reader = reader.schema(schema)
        source, name_filter = file_stream_location(spark, source)
        if name_filter:
            reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(source)
    if columns:
        stream = stream.select(*[F.expr(columns.get(f.name, "null")).cast(f.dataType).alias(f.name)
                                 for f in MESSAGE_SCHEMA.fields])
    if name_filter:
        # A single landed file is one partition; spread its messages over the cores.
        stream = stream.repartition(spark.sparkContext.defaultParallelism)
    return stream


def file_stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads folders; a single landed file is read via its folder and name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return p.getParent().toString(), p.getName()
    return path, None


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows appended to a layer folder, as a stream."""
    reader = spark.readStream.schema(schema).option("ignoreMissingFiles", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def append_stream(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None, partition_by: list[str] | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Checkpointed append of a stream to a Parquet folder (exactly once)."""
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "5 seconds")
    return writer.start(path)


def _trigger(writer, available_now, processing_time):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)


def bronze_streams(spark: SparkSession, source: str, paths: LayerPaths, available_now: bool = True,
                   max_files_per_trigger: int | None = None, fmt: str = "parquet",
                   options: dict | None = None, columns: dict[str, str] | None = None,
                   schema=MESSAGE_SCHEMA) -> list[StreamingQuery]:
    """Start the bronze and quarantine streams over the bus; ``columns`` and ``schema`` as in read_message_stream."""
    use_utc(spark)

    def messages() -> DataFrame:
        return read_message_stream(spark, source, fmt, options, max_files_per_trigger, columns, schema)
    bronze, rejected = ingest.accepted_posts(messages()), ingest.quarantine(messages())
    return [
        append_stream(bronze, paths.bronze, paths.checkpoint("bronze"), available_now),
        append_stream(rejected, paths.quarantine, paths.checkpoint("quarantine"), available_now),
    ]


def silver_stream(spark: SparkSession, paths: LayerPaths, word_map: DataFrame, available_now: bool = True,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow bronze, add text_en, append to silver."""
    use_utc(spark)
    bronze = read_table_stream(spark, paths.bronze, BRONZE_SCHEMA, max_files_per_trigger)
    silver = translate(bronze, word_map).select(*SILVER_SCHEMA.fieldNames())
    return append_stream(silver, paths.silver, paths.checkpoint("silver"), available_now)


class GoldWriter:
    """foreachBatch body: dedupe, skip known keys, label, append to gold.

    The lexicon is built once when the stream starts; keys already in gold
    are dropped before any label is computed.
    """

    def __init__(self, gold_path: str, label_lexicon: DataFrame, keys=tuple(GOLD_KEY)):
        self.gold_path = gold_path
        self.lexicon = Lexicon.from_table(label_lexicon)
        self.keys = list(keys)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        first = G.first_per_key(batch, self.keys)
        fresh = absent_rows(first, self.gold_path, self.keys, prune_on="event_date", schema=GOLD_SCHEMA, source=batch)
        labelled = classify(fresh, self.lexicon).select(*GOLD_COLUMNS)
        append_rows(labelled, self.gold_path, partition_by=["event_date"])


def gold_stream(spark: SparkSession, paths: LayerPaths, label_lexicon: DataFrame, available_now: bool = True,
                max_files_per_trigger: int | None = None, processing_time: str = "5 seconds") -> StreamingQuery:
    """Follow silver and insert each new key into gold once, labelled by the lexicon."""
    use_utc(spark)
    silver = read_table_stream(spark, paths.silver, SILVER_SCHEMA, max_files_per_trigger)
    writer = (silver.writeStream.foreachBatch(GoldWriter(paths.gold, label_lexicon))
              .option("checkpointLocation", paths.checkpoint("gold")))
    return _trigger(writer, available_now, processing_time).start()


def dedup_stream(stream: DataFrame, keys=tuple(GOLD_KEY), lateness: str = "60 seconds",
                 event_time: str = "event_ts") -> DataFrame:
    """Opt-in late-data policy: drop repeats of a key and rows later than ``lateness``.

    The watermark follows the newest event seen, not the wall clock; state
    for a key is dropped once the watermark passes it. Rows with a null key
    or event time are rejected first.
    """
    keys = list(keys)
    cond = F.col(event_time).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    dedup_keys = [k for k in keys if k != "created_at"] + [event_time]
    return stream.where(cond).withWatermark(event_time, lateness).dropDuplicates(dedup_keys)


def archive_stream(spark: SparkSession, source: str, path: str, checkpoint: str, available_now: bool = True,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Archive every bus message unchanged as it arrives, partitioned by enqueue date."""
    msgs = read_message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    rows = msgs.select("body", "enqueued_time", F.to_date("enqueued_time").alias("ingest_date"))
    return append_stream(rows, path, checkpoint, available_now, partition_by=["ingest_date"])


def catch_up_layers(spark: SparkSession, source: str, paths: LayerPaths, word_map: DataFrame,
                 label_lexicon: DataFrame, max_files_per_trigger: int | None = None,
                 columns: dict[str, str] | None = None, schema=MESSAGE_SCHEMA) -> None:
    """Catch up all three layers with the input available now, in order."""
    for q in bronze_streams(spark, source, paths, True, max_files_per_trigger, columns=columns, schema=schema):
        q.awaitTermination()
    silver_stream(spark, paths, word_map, True, max_files_per_trigger).awaitTermination()
    gold_stream(spark, paths, label_lexicon, True, max_files_per_trigger).awaitTermination()


def read_layer(spark: SparkSession, path: str, schema) -> DataFrame:
    """A layer folder as a batch table (empty when nothing was written yet)."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_quarantine(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    return read_layer(spark, paths.quarantine, QUARANTINE_SCHEMA)
