"""Jobs over the bus and the bronze/silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postline.operators import analytics as A
from postline.operators import gold as G
from postline.operators import ingest
from postline.operators import metrics as M
from postline.operators.lexicon import EMOTION, SENTIMENT, TOPIC, classify
from postline.plans.layers import Layers
from postline.schemas import BRONZE_COLUMNS
from postline.functions.time import lag_seconds
from postline.session import run_dir

DEFAULT_CUT = "2026-10-19T00:00:00Z"


def decode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded leniently into the nine wire fields (nulls when undecodable)."""
    return ingest.decode_posts(Layers(spark, data_dir).messages())


def quarantine_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that cannot become a post, with its bytes and the reason."""
    return ingest.quarantine(Layers(spark, data_dir).messages())


def repair_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded post text beside its repaired form (mojibake undone)."""
    return ingest.repair_report(Layers(spark, data_dir).messages())


def translate_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted post with its word-for-word English text."""
    return Layers(spark, data_dir).silver().select("id", "lang", "text", "text_en")


def _classified(spark, data_dir, task):
    layers = Layers(spark, data_dir)
    return classify(layers.silver().select("id", "text_en"), layers.table("label_lexicon"), tasks=(task,))


def classify_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment (POS/NEG/NEU) of every silver row."""
    return _classified(spark, data_dir, SENTIMENT)


def classify_emotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon emotion of every silver row, neutral when no cue word scores."""
    return _classified(spark, data_dir, EMOTION)


def classify_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon topic of every silver row, other when no cue word scores."""
    return _classified(spark, data_dir, TOPIC)


def gold_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold labelled by the lexicon after loading every message into an empty gold."""
    return Layers(spark, data_dir).gold_enriched()


def gold_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold labelled by each post's latest model scoring run."""
    return Layers(spark, data_dir).gold()


def top_model_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scored post, the top label and score of each model in its latest run."""
    return G.latest_model_labels(Layers(spark, data_dir).table("model_outputs"))


def gold_schema_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold as its thirteen stored columns, bound by name."""
    return G.gold_view(Layers(spark, data_dir).gold())


def unseen_posts(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT) -> DataFrame:
    """Posts arriving at or after ``cut`` whose key is not yet in gold built before it."""
    layers = Layers(spark, data_dir)
    cut_ts = F.to_timestamp(F.lit(cut))
    before = ingest.accepted_posts(layers.messages().where(F.col("enqueued_time") < cut_ts))
    existing = G.load_predictions(G.first_per_key(before), layers.table("model_outputs"))
    incoming = ingest.accepted_posts(layers.messages().where(F.col("enqueued_time") >= cut_ts))
    return G.new_rows(incoming, existing).select(*BRONZE_COLUMNS)


def _latest_event(df: DataFrame):
    return df.agg(F.max("event_ts")).scalar()


def trailing_window_posts(spark: SparkSession, data_dir: str, seconds: int = 60, as_of=None) -> DataFrame:
    """Accepted posts created within the last ``seconds`` before as_of (default: newest event)."""
    bronze = Layers(spark, data_dir).bronze()
    return M.trailing(bronze, seconds, as_of if as_of is not None else _latest_event(bronze))


def post_count_recent(spark: SparkSession, data_dir: str, seconds: int = 60, as_of=None) -> DataFrame:
    """How many silver rows fall in the trailing window: the labelling round's guard."""
    bronze = Layers(spark, data_dir).bronze().select("event_ts")
    recent = M.trailing(bronze, seconds, as_of if as_of is not None else _latest_event(bronze))
    return M.count_rows(recent, "n")


def publish_post_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted posts turned back into UTF-8 JSON message bodies, written to a folder sink.

    The folder (default: a new one under the shared checkpoint folder) holds
    (id, body) rows any bus producer can read; they are read back as the result.
    """
    out_dir = out_dir or f"{run_dir(spark, 'publish')}/messages"
    ingest.publish_messages(Layers(spark, data_dir).bronze()).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).select("id", "body")


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold keys shared by different post ids; gold keeps the smallest id."""
    return A.key_collisions(Layers(spark, data_dir).bronze())


def orphan_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored post ids that never arrived as an accepted message."""
    layers = Layers(spark, data_dir)
    outputs = layers.table("model_outputs")
    ids = layers.bronze().select(F.col("id").alias("post_id")).where(F.col("post_id").isNotNull())
    orphans = outputs.join(ids, on="post_id", how="left_anti")
    return orphans.groupBy("post_id").agg(F.count(F.lit(1)).alias("runs"),
                                          F.max("scored_at").alias("last_scored_at"))


def unscored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold posts that no model run has scored (null ids always listed)."""
    layers = Layers(spark, data_dir)
    scored = layers.table("model_outputs").select(F.col("post_id"))
    gold = layers.gold(columns=["event_ts"])
    return (gold.join(scored, gold["id"] == scored["post_id"], "left_anti")
            .select("id", "author_id", "created_at", "event_ts"))


def model_version_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, how often a later scoring run changed a post's top label."""
    outputs = Layers(spark, data_dir).table("model_outputs")
    return A.model_drift(outputs, lambda c: G.top_prediction(c)["label"])


def replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post ids that reached the bus more than once: rows vs distinct bus messages."""
    return A.replays(Layers(spark, data_dir).bronze(keep=["bus_partition", "sequence_number", "enqueued_time"]))


def reject_rate_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival minute: bus messages and how many were rejected."""
    parsed = ingest.parse_messages(Layers(spark, data_dir).messages())
    return A.reject_rate(parsed)


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per creation hour: accepted messages, those over a minute late, and the worst lag."""
    return A.lag_by_hour(Layers(spark, data_dir).bronze(keep=["enqueued_time"]))


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day: messages and approximate p50/p90/p99 delivery delay."""
    return A.lag_quantiles(Layers(spark, data_dir).bronze(keep=["enqueued_time"]))


def approx_distinct_authors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: estimated distinct authors and exact posts."""
    return A.hourly_authors(Layers(spark, data_dir).bronze())


def heavy_hitter_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Authors writing at least one percent of accepted messages, with their share."""
    return A.heavy_hitters(Layers(spark, data_dir).bronze())


def author_burst_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's posts grouped into bursts split by five quiet minutes."""
    return A.burst_sessions(Layers(spark, data_dir).bronze())


def rule_tag_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per day for each feed rule tag that matched them."""
    return A.tag_volume(Layers(spark, data_dir).bronze())


def top_hashtags_daily(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each day's n most used hashtags among distinct posts."""
    return A.top_hashtags(Layers(spark, data_dir).bronze(), n)


def sliding_minute_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts in five-minute windows sliding by one minute."""
    return A.sliding_volume(Layers(spark, data_dir).bronze().select("event_ts"))


def minute_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of all authors per one-minute bucket of creation time."""
    return M.minute_volume(Layers(spark, data_dir).bronze().select("event_ts"))


def newest_posts(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Silver posts newest first by created_at text, numbered from 1."""
    return M.newest_first(Layers(spark, data_dir).bronze(), n)


def client_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per day and posting client, with the client's share of the day.

    Automation clients (schedulers, bots) show up as clients whose share
    jumps; the source is compared exactly, a missing one forming its own
    group. Each post id counts once however often it was replayed.
    """
    posts = A.one_per_id(Layers(spark, data_dir).bronze(), ["id", "event_date", "source"])
    counts = (posts.where(F.col("event_date").isNotNull())
              .groupBy("event_date", "source").agg(F.count(F.lit(1)).alias("posts")))
    day_total = F.sum("posts").over(Window.partitionBy("event_date"))
    return counts.withColumn("share", F.col("posts") / day_total)


def quarantine_by_reason_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per enqueue day and reason, with how many distinct bodies they hold.

    Many rejects with few distinct bodies point at bus noise (keep-alive
    lines, error objects); many distinct bodies point at a producer bug.
    """
    rejected = ingest.quarantine(Layers(spark, data_dir).messages())
    return (rejected.groupBy(F.to_date("enqueued_time").alias("enqueue_date"), "reason")
            .agg(F.count(F.lit(1)).alias("messages"), F.countDistinct("body").alias("bodies")))


def late_deliveries_by_author(spark: SparkSession, data_dir: str, late_seconds: int = 3600) -> DataFrame:
    """Per author: accepted deliveries, those enqueued over an hour after creation, and the worst lag.

    Clients that batch their uploads show a high late count; lags come from
    whole microseconds. Rows without an author or a readable time are left out.
    """
    rows = (Layers(spark, data_dir).bronze(keep=["enqueued_time"])
            .where(F.col("author_id").isNotNull() & F.col("event_ts").isNotNull())
            .withColumn("_lag", lag_seconds(F.col("enqueued_time"), F.col("event_ts"))))
    return (rows.groupBy("author_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_if(F.col("_lag") > late_seconds).cast("bigint").alias("late"),
                 F.max("_lag").alias("max_lag_seconds")))
