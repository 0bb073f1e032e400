"""Dashboard feeds as streaming aggregations.

Both feeds keep running counts in the state store and push only the keys
that changed in a micro-batch (update mode). Counts are absolute, so a
delivery repeated after a restart is harmless to a keyed receiver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def label_counts(gold: DataFrame) -> DataFrame:
    """Running counts per (author_id, feed, label) over gold rows with a sentiment.

    feed 'sentiment' counts sentiment labels; 'emotion' and 'topic' count
    their labels (a null label is its own group) among the same rows.
    """
    rows = gold.where(F.col("sentiment_analysis").isNotNull())
    entries = F.array(
        F.struct(F.lit("sentiment").alias("feed"), F.col("sentiment_analysis").alias("label")),
        F.struct(F.lit("emotion").alias("feed"), F.col("emotion_analysis").alias("label")),
        F.struct(F.lit("topic").alias("feed"), F.col("topic_detector").alias("label")))
    exploded = rows.select("author_id", F.explode(entries).alias("e"))
    return (exploded.groupBy("author_id", F.col("e.feed").alias("feed"), F.col("e.label").alias("label"))
            .agg(F.count(F.lit(1)).alias("value")))


def minute_counts(silver: DataFrame) -> DataFrame:
    """Running counts per one-minute window of event_ts; no row is dropped as late."""
    return (silver.where(F.col("event_ts").isNotNull())
            .groupBy(F.window("event_ts", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("value"))
            .select(F.col("w.start").alias("window_start"), "value"))


class PushUpdates:
    """foreachBatch body: hand each changed row of a micro-batch to a sink.

    ``sink(df, batch_id)`` receives the batch's changed rows; ``push_to_folder``
    is the file-based sink used offline, ``push_to_http`` posts JSON chunks
    from the executors.
    """

    def __init__(self, sink):
        self.sink = sink

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.sink(batch, batch_id)


def push_to_folder(path: str):
    """A sink that appends each pushed batch, tagged with its batch id, to a folder."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)
    return sink


def push_to_both(first, second):
    """A sink that hands each changed batch to two sinks; the batch is computed once."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            first(batch, batch_id)
            second(batch, batch_id)
        finally:
            batch.unpersist()
    return sink


def start_update_stream(agg: DataFrame, sink, checkpoint: str, available_now: bool = True,
                        processing_time: str = "5 seconds") -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update").foreachBatch(PushUpdates(sink))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_pushed(pushed: DataFrame, keys: list[str]) -> DataFrame:
    """The last value pushed for each key, i.e. what the dashboard now shows."""
    latest = pushed.groupBy(*keys).agg(F.max(F.struct("batch_id", "value")).alias("_l"))
    return latest.select(*keys, F.col("_l.value").alias("value"))
