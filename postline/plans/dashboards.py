"""Dashboard and trend jobs over gold and silver.

With ``root``, a job reads the layers that the streams or loads keep there;
without, it derives them from the landed messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postline.operators import metrics as M
from postline.operators.lexicon import SENTIMENT, classify
from postline.operators.translate import translate
from postline.plans.layers import Layers
from postline.sinks.http import post_payloads


def author_sentiment_lexicon(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Positive, negative and neutral posts per author, labelled by the lexicon.

    The full flow: decode the bus into bronze, translate into silver, keep
    one post per (author_id, created_at) and label it in gold, then count.
    """
    return M.sentiment_summary(Layers(spark, data_dir, root).gold_enriched(columns=[]))


def _busiest_author(gold: DataFrame):
    """The author with the most gold rows, ties to the smaller id (a scalar subquery)."""
    counts = gold.where(F.col("author_id").isNotNull()).groupBy("author_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.agg(F.min(F.struct((-F.col("n")).alias("nn"), F.col("author_id")))["author_id"]).scalar()


def author_posts(spark: SparkSession, data_dir: str, author: str | None = None,
                 sentiment: str | None = None, root: str | None = None) -> DataFrame:
    """One author's gold posts, optionally of one sentiment (author compared as text)."""
    gold = Layers(spark, data_dir, root).gold()
    if author is None:
        rows = gold.where(F.col("author_id") == _busiest_author(gold))
        if sentiment is not None:
            rows = rows.where(F.col("sentiment_analysis") == F.lit(sentiment))
        return rows
    return M.filter_author(gold, author, sentiment)


def recent_labelled(spark: SparkSession, data_dir: str, seconds: int = 60, as_of=None, root: str | None = None) -> DataFrame:
    """Gold posts of the trailing window that have an author and a sentiment."""
    gold = Layers(spark, data_dir, root).gold()
    if as_of is None:
        as_of = gold.agg(F.max("event_ts")).scalar()
    return M.recent_labelled(gold, seconds, as_of)


def sentiment_count(spark: SparkSession, data_dir: str, author: str | None = None,
                    label: str = "POS", root: str | None = None) -> DataFrame:
    """All-time gold posts of one author with one sentiment label (0 when none)."""
    gold = Layers(spark, data_dir, root).gold(columns=[])
    who = F.lit(author) if author is not None else _busiest_author(gold)
    rows = gold.where((F.col("author_id") == who) & (F.col("sentiment_analysis") == F.lit(label)))
    return M.count_rows(rows, "value")


def sentiment_summary(spark: SparkSession, data_dir: str, authors: list[str] | None = None, root: str | None = None) -> DataFrame:
    """Positive, negative and neutral gold posts per author (model labels)."""
    gold = Layers(spark, data_dir, root).gold(columns=[])
    wanted = None
    if authors is not None:
        wanted = spark.createDataFrame([(a,) for a in authors], "author_id string")
    return M.sentiment_summary(gold, wanted)


def emotion_volume(spark: SparkSession, data_dir: str, author: str | None = None, root: str | None = None) -> DataFrame:
    """Gold posts with a sentiment, per author and emotion label."""
    out = M.label_volume(Layers(spark, data_dir, root).gold(columns=[]), "emotion_analysis", author)
    return out.select("author_id", "emotion_analysis", "value")


def topic_volume(spark: SparkSession, data_dir: str, author: str | None = None, root: str | None = None) -> DataFrame:
    """Gold posts with a sentiment, per author and topic label."""
    out = M.label_volume(Layers(spark, data_dir, root).gold(columns=[]), "topic_detector", author)
    return out.select("author_id", "topic_detector", "value")


def author_sentiment_daily(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Positive, negative and neutral gold posts per author and day."""
    return M.sentiment_by_day(Layers(spark, data_dir, root).gold(columns=["event_date"]))


def sentiment_by_hour(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Gold posts per UTC hour split into positive, negative, neutral and unlabelled."""
    gold = Layers(spark, data_dir, root).gold(columns=["event_ts"]).where(F.col("event_ts").isNotNull())
    s = F.col("sentiment_analysis")
    return (gold.groupBy(F.date_trunc("hour", "event_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("posts"),
                 *[F.count_if(s == F.lit(v)).cast("bigint").alias(k) for k, v in M.SENTIMENT_COUNTS.items()],
                 F.count_if(s.isNull()).cast("bigint").alias("unlabelled")))


def topic_trend_daily(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Gold posts per day and topic, with the topic's share of the day."""
    gold = Layers(spark, data_dir, root).gold(columns=["event_date"]).where(F.col("event_date").isNotNull())
    counts = gold.groupBy("event_date", "topic_detector").agg(F.count(F.lit(1)).alias("posts"))
    day_total = F.sum("posts").over(Window.partitionBy("event_date"))
    return counts.withColumn("share", F.col("posts") / day_total)


def language_mix_daily(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Gold posts per day and language code, and how many need translation."""
    gold = Layers(spark, data_dir, root).gold(columns=["event_date", "lang"]).where(F.col("event_date").isNotNull())
    return (gold.groupBy("event_date", "lang")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_if(~F.coalesce(F.col("lang") == F.lit("en"), F.lit(False))).cast("bigint").alias("translated")))


def top_authors_by_volume(spark: SparkSession, data_dir: str, n: int = 10, root: str | None = None) -> DataFrame:
    """The n authors with the most gold posts, ties to the smaller id."""
    gold = Layers(spark, data_dir, root).gold(columns=[])
    counts = gold.groupBy("author_id").agg(F.count(F.lit(1)).alias("posts"))
    order = [F.col("posts").desc(), F.col("author_id").asc_nulls_last()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "author_id", "posts")


def lexicon_model_agreement(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Confusion table of lexicon sentiment against model sentiment on gold posts."""
    layers = Layers(spark, data_dir, root)
    gold = layers.gold(columns=["lang", "text"]).select("lang", "text", F.col("sentiment_analysis").alias("model"))
    translated = translate(gold, layers.table("word_map"), out="_en")
    lexicon = classify(translated, layers.table("label_lexicon"), tasks=(SENTIMENT,), text_col="_en")
    return (lexicon.groupBy(F.col("sentiment_analysis").alias("lexicon"), "model")
            .agg(F.count(F.lit(1)).alias("posts")))


def author_dashboard_refresh(spark: SparkSession, data_dir: str, endpoints: dict[str, str] | None = None,
                             transport=None, root: str | None = None) -> DataFrame:
    """The sentiment, emotion and topic payloads of every author, as JSON text.

    Sentiment counts are sent as decimal strings; emotion and topic counts as
    numbers, one object per label ordered by label, a null label omitted
    from its object. Counts are absolute, so a repeated delivery is harmless.

    One pass over gold: every row contributes one entry per feed, counted
    per (author, feed, label); a second, small aggregation per (author, feed)
    assembles the payloads, so every author gets all three feeds. With
    ``endpoints`` (feed -> URL) each payload is also delivered from the
    executors.
    """
    gold = Layers(spark, data_dir, root).gold(columns=[])
    labelled = F.col("sentiment_analysis").isNotNull()
    entries = F.array(*[
        F.struct(F.lit(feed).alias("feed"), F.col(col).alias("label"), labelled.alias("counts"))
        for feed, col in (("sentiment", "sentiment_analysis"), ("emotion", "emotion_analysis"),
                          ("topic", "topic_detector"))])
    counts = (gold.select("author_id", F.explode(entries).alias("e"))
              .groupBy("author_id", F.col("e.feed").alias("feed"), F.col("e.label").alias("label"))
              .agg(F.count_if(F.col("e.counts")).alias("value")))
    entry = F.struct(F.col("label").isNull().alias("_null"), F.col("label").alias("_label"),
                     F.col("value").alias("_value"))
    per_feed = counts.groupBy("author_id", "feed").agg(F.sort_array(F.collect_list(entry)).alias("_e"))
    present = F.filter("_e", lambda e: e["_value"] > 0)

    def count_of(label):
        hits = F.filter("_e", lambda e: e["_label"] == F.lit(label))
        return F.aggregate(hits, F.lit(0).cast("bigint"), lambda a, e: a + e["_value"]).cast("string")

    sentiment = F.to_json(F.array(F.struct(
        F.col("author_id"), *[count_of(v).alias(k) for k, v in M.SENTIMENT_COUNTS.items()])))

    def labels(name):
        return F.to_json(F.transform(present, lambda e: F.struct(e["_value"].alias("value"), e["_label"].alias(name))))

    payload = (F.when(F.col("feed") == "sentiment", sentiment)
               .when(F.col("feed") == "emotion", labels("emotion_analysis"))
               .otherwise(labels("topic_detector")))
    payloads = per_feed.select("author_id", "feed", payload.alias("payload"))
    if endpoints:
        post_payloads(payloads, endpoints, transport=transport)
    return payloads


def volume_dashboard_refresh(spark: SparkSession, data_dir: str, as_of=None, seconds: int = 30,
                             endpoint: str | None = None, transport=None, root: str | None = None) -> DataFrame:
    """The newest minute bucket among silver posts of the last 30 s, with its payload.

    Zero rows when nothing qualifies: nothing is sent then. With
    ``endpoint`` the payload is delivered when a row exists.
    """
    silver = Layers(spark, data_dir, root).silver().select("event_ts")
    if as_of is None:
        as_of = silver.agg(F.max("event_ts")).scalar()
    latest = M.latest_minute_volume(silver, as_of, seconds)
    payload = latest.select("value", "created_at",
                            F.to_json(F.array(F.struct("value", "created_at"))).alias("payload"))
    if endpoint:
        post_payloads(payload, {"volume": endpoint}, transport=transport)
    return payload


def author_language_mix(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per author: gold posts per language code and that language's share of the author's posts."""
    gold = Layers(spark, data_dir, root).gold(columns=["lang"])
    counts = gold.groupBy("author_id", "lang").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy("author_id"))
    return counts.withColumn("share", F.col("posts") / total)
