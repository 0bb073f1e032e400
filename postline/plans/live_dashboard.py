"""One round of the service: extend the stored layers, then tell the dashboard what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.operators import metrics as M
from postline.schemas import GOLD_SCHEMA, MESSAGE_SCHEMA
from postline.sinks.tables import path_exists
from postline.streaming.layer_streams import LayerPaths, catch_up_layers, read_layer

COUNTS = list(M.SENTIMENT_COUNTS)
SENT_SCHEMA = f"author_id string, {', '.join(f'{c} bigint' for c in COUNTS)}, round int"


def changed_counts(gold: DataFrame, sent: DataFrame) -> DataFrame:
    """The authors whose sentiment counts in gold differ from those last sent.

    sent: all rows sent so far, with the number of their round. An author who
    was never sent, or is no longer in gold, counts as zero.
    """
    last = sent.groupBy("author_id").agg(F.max(F.struct("round", *COUNTS)).alias("last"))
    both = M.sentiment_summary(gold).join(last, "author_id", "full")
    now, before = ([F.coalesce(F.col(f"{side}{c}"), F.lit(0)) for c in COUNTS] for side in ("", "last."))
    return both.where(F.array(*now) != F.array(*before)).select("author_id", *(c.alias(name) for c, name in zip(now, COUNTS, strict=True)))


def dashboard_round(spark: SparkSession, source: str, root: str, word_map: DataFrame, label_lexicon: DataFrame, sink,
                    number: int, columns: dict[str, str] | None = None, schema=MESSAGE_SCHEMA) -> None:
    """Load what has landed in ``source`` into the layers under ``root``, and send the changed counts to ``sink``.

    ``sink(rows, number)`` is, for example, sinks.http.http_sink(url). Rounds are
    numbered upwards. What was sent is written down after it was delivered: a
    round that stops in between is sent again by the next, which is harmless since
    counts are absolute. ``columns`` and ``schema`` are those of read_message_stream.
    """
    paths = LayerPaths(root)
    catch_up_layers(spark, source, paths, word_map, label_lexicon, columns=columns, schema=schema)
    sent, pending = paths.table("sent_counts"), f"{paths.table('changed_counts')}/{number}"
    changed_counts(read_layer(spark, paths.gold, GOLD_SCHEMA), read_layer(spark, sent, SENT_SCHEMA)).write.mode("overwrite").parquet(pending)
    changed = spark.read.parquet(pending)
    if not changed.isEmpty():
        sink(changed, number)
        changed.withColumn("round", F.lit(number)).write.mode("append").parquet(sent)
