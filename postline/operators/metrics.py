"""Dashboard metrics over the layers.

Counts are single-pass conditional aggregates (one scan and one shuffle for
all three sentiment counts), author filters are plain string comparisons
that reach the Parquet scan, and time windows compare the stored event_ts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postline.functions.time import minute_bucket, trailing_window
from postline.session import shared_dir

SENTIMENT_COUNTS = {"Positive": "POS", "Negative": "NEG", "Neutral": "NEU"}
LABEL_COLUMNS = {"emotion": "emotion_analysis", "topic": "topic_detector"}


def as_of_column(as_of) -> Column:
    """A reference time given as a Column, a datetime or a timestamp text.

    Bound once per job, so every action of the job sees the same window.
    """
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("timestamp")


def trailing(df: DataFrame, seconds: int, as_of, ts: str = "event_ts") -> DataFrame:
    """Rows whose ts is strictly after as_of - seconds; no upper bound; null ts never."""
    return df.where(trailing_window(F.col(ts), as_of_column(as_of), seconds))


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """Exactly one row holding the row count (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def has_recent(df: DataFrame, seconds: int, as_of) -> bool:
    """Whether the trailing window holds any row: the guard for a labelling round.

    Stops at the first matching row instead of counting them all.
    """
    return not trailing(df.select("event_ts"), seconds, as_of).isEmpty()


def filter_author(gold: DataFrame, author_id: str, sentiment: str | None = None) -> DataFrame:
    """Rows of one author, compared as text ('7' never equals '007')."""
    out = gold.where(F.col("author_id") == F.lit(str(author_id)))
    if sentiment is not None:
        out = out.where(F.col("sentiment_analysis") == F.lit(sentiment))
    return out


def recent_labelled(gold: DataFrame, seconds: int, as_of) -> DataFrame:
    """Gold rows of the trailing window that carry both an author and a sentiment."""
    return (trailing(gold, seconds, as_of)
            .where(F.col("author_id").isNotNull() & F.col("sentiment_analysis").isNotNull()))


def _sentiment_aggs():
    return [F.count_if(F.col("sentiment_analysis") == F.lit(v)).cast("bigint").alias(k)
            for k, v in SENTIMENT_COUNTS.items()]


def sentiment_count(gold: DataFrame, author_id: str, label: str = "POS") -> DataFrame:
    """One row: how many of the author's rows carry the label (0 when none)."""
    return count_rows(filter_author(gold, author_id, label), "value")


def sentiment_summary(gold: DataFrame, authors: DataFrame | None = None) -> DataFrame:
    """Positive/Negative/Neutral per author; requested authors with no rows get zeros."""
    counts = gold.groupBy("author_id").agg(*_sentiment_aggs())
    if authors is None:
        return counts
    wanted = authors.select(F.col(authors.columns[0]).cast("string").alias("author_id")).distinct()
    joined = wanted.join(counts, on="author_id", how="left")
    return joined.select("author_id", *[F.coalesce(F.col(k), F.lit(0).cast("bigint")).alias(k)
                                        for k in SENTIMENT_COUNTS])


def sentiment_by_day(gold: DataFrame) -> DataFrame:
    """Positive/Negative/Neutral per author and event day (rows without a day are left out)."""
    return (gold.where(F.col("event_date").isNotNull())
            .groupBy("author_id", "event_date").agg(*_sentiment_aggs()))


def label_volume(gold: DataFrame, label_col: str, author_id: str | None = None) -> DataFrame:
    """Rows with a sentiment, counted per author and label (null label is a group)."""
    rows = gold.where(F.col("sentiment_analysis").isNotNull())
    if author_id is not None:
        rows = filter_author(rows, author_id)
    return rows.groupBy("author_id", label_col).agg(F.count(F.lit(1)).alias("value"))


def minute_volume(silver: DataFrame) -> DataFrame:
    """Rows per UTC minute of event_ts, the bucket written as text."""
    return (silver.where(F.col("event_ts").isNotNull())
            .groupBy(minute_bucket(F.col("event_ts")).alias("created_at"))
            .agg(F.count(F.lit(1)).alias("value")))


def latest_minute_volume(silver: DataFrame, as_of, seconds: int = 30) -> DataFrame:
    """Count of the newest minute bucket among rows of the trailing window (0 or 1 row)."""
    recent = trailing(silver, seconds, as_of)
    return minute_volume(recent).orderBy(F.col("created_at").desc()).limit(1)


def newest_first(silver: DataFrame, n: int | None = None) -> DataFrame:
    """Rows by created_at text descending (nulls last), then id ascending (nulls last).

    With ``n`` only the first n positions are kept, planned as a top-k; the
    whole ordering is a range-partitioned sort.
    """
    order = [F.col("created_at").desc_nulls_last(), F.col("id").asc_nulls_last()]
    cols = ["created_at", "id", "author_id", "text"]
    if n is not None:
        top = silver.select(*cols).orderBy(*order).limit(n)
        w = Window.orderBy(*order)
        return top.select(F.row_number().over(w).cast("bigint").alias("position"), *cols)
    return number_rows(silver.select(*cols), order, "position")


def number_rows(df: DataFrame, order: list, name: str) -> DataFrame:
    """Number rows 1..N in a total order without a single-partition window.

    The frame is range-partitioned and sorted, tagged with its partition
    index and in-partition position, and checkpointed so that both passes
    see the same partitions. Partition sizes (one row per partition) give
    the offsets, which are broadcast back.
    """
    tagged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    shared_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), 33)
    tagged = tagged.withColumn("_part", part).withColumn("_local", F.col("_mid") - F.shiftleft(part, 33))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), on="_part")
    pos = (F.col("_offset") + F.col("_local") + 1).cast("bigint").alias(name)
    return numbered.select(pos, *df.columns)
