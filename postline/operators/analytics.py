"""Monitoring and trend metrics over bronze, gold and the bus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postline.functions.text import hashtags
from postline.functions.time import lag_seconds

SESSION_GAP_SECONDS = 300


def one_per_id(posts: DataFrame, cols: list[str]) -> DataFrame:
    """One row per non-null id (replays and repeats count once).

    Copies of an id carry the same post; the smallest row is kept so the
    choice is deterministic. An aggregate, so a hot id is combined map-side.
    """
    rest = [c for c in cols if c != "id"]
    picked = posts.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(F.struct(*rest)).alias("_p"))
    return picked.select("id", *[F.col(f"_p.{c}").alias(c) for c in rest])


def hourly_authors(bronze: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct authors and exact posts per UTC hour, in one pass.

    Each hour gets a DataSketches HLL sketch (mergeable, so Spark combines
    map-side and a busy hour never lands whole in one task). The sketch
    keeps exact coupon lists for small hours and switches to HLL buckets
    for large ones; with lgK 16 the relative standard error is about 0.4%.
    """
    rows = bronze.where(F.col("author_id").isNotNull() & F.col("event_ts").isNotNull())
    return (rows.groupBy(F.date_trunc("hour", "event_ts").alias("hour_start"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("author_id", lg_config_k)).alias("authors"),
                 F.count(F.lit(1)).alias("posts")))


def lag_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per arrival day: messages and approximate 50/90/99th percentile delivery lag."""
    rows = bronze.where(F.col("event_ts").isNotNull()).select(
        F.to_date("enqueued_time").alias("arrival_date"),
        lag_seconds(F.col("enqueued_time"), F.col("event_ts")).alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("messages"), q.alias("_q"))
    return agg.select("arrival_date", "messages", *[F.col("_q")[i].alias(n) for i, n in
                                                    enumerate(["p50", "p90", "p99"])])


def heavy_hitters(bronze: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Authors with at least ``threshold`` of all rows that have an author.

    Counts are exact (a partial aggregate per author); the total is a scalar
    subquery of the same plan.
    """
    rows = bronze.where(F.col("author_id").isNotNull())
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("author_id").agg(F.count(F.lit(1)).alias("_n"))
    share = (F.col("_n") / total).cast("double")
    return counts.select("author_id", share.alias("share")).where(F.col("share") >= threshold)


def burst_sessions(bronze: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, chunk: str = "minute") -> DataFrame:
    """Per author, posts separated by less than the gap form one session.

    Sessions are first cut inside (author, ``chunk``) pieces, so even an
    author writing a third of all posts is spread over many small tasks,
    then pieces that touch across chunk boundaries are merged in a second
    pass over at most one piece per active chunk and author. The result
    equals a single ordered pass per author.
    """
    posts = one_per_id(bronze.where(F.col("author_id").isNotNull() & F.col("event_ts").isNotNull()),
                       ["id", "author_id", "event_ts"])
    posts = posts.withColumn("_chunk", F.date_trunc(chunk, "event_ts"))
    w = Window.partitionBy("author_id", "_chunk").orderBy("event_ts")
    prev = F.lag("event_ts").over(w)
    starts = F.when(prev.isNull() | (lag_seconds(F.col("event_ts"), prev) >= gap_seconds), 1).otherwise(0)
    cut = posts.withColumn("_new", starts).withColumn("_sid", F.sum("_new").over(w))
    pieces = (cut.groupBy("author_id", "_chunk", "_sid")
              .agg(F.min("event_ts").alias("start"), F.max("event_ts").alias("last"),
                   F.count(F.lit(1)).alias("n")))
    w2 = Window.partitionBy("author_id").orderBy("start")
    before = F.max("last").over(w2.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(before.isNull() | (lag_seconds(F.col("start"), before) >= gap_seconds), 1).otherwise(0)
    merged = pieces.withColumn("_new", begins).withColumn("_sid", F.sum("_new").over(
        w2.rowsBetween(Window.unboundedPreceding, 0)))
    return (merged.groupBy("author_id", "_sid")
            .agg(F.min("start").alias("session_start"), F.max("last").alias("last_post_at"),
                 F.sum("n").cast("bigint").alias("posts"))
            .select("author_id", "session_start", "last_post_at", "posts"))


def reject_rate(parsed_messages: DataFrame) -> DataFrame:
    """Per arrival minute: messages and rejected messages (reason not null)."""
    return (parsed_messages.groupBy(F.date_trunc("minute", "enqueued_time").alias("minute_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("rejected")))


def lag_by_hour(bronze: DataFrame, late_seconds: int = 60) -> DataFrame:
    rows = bronze.where(F.col("event_ts").isNotNull()).withColumn(
        "_lag", lag_seconds(F.col("enqueued_time"), F.col("event_ts")))
    return (rows.groupBy(F.date_trunc("hour", "event_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("_lag") > late_seconds).cast("bigint").alias("late"),
                 F.max("_lag").alias("max_lag_seconds")))


def replays(bronze: DataFrame) -> DataFrame:
    """Ids seen in more than one row, with distinct bus messages and arrival span."""
    rows = bronze.where(F.col("id").isNotNull())
    agg = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("bus_partition", "sequence_number").alias("messages"),
        F.min("enqueued_time").alias("first_enqueued"), F.max("enqueued_time").alias("last_enqueued"))
    return agg.where(F.col("row_count") > 1)


def key_collisions(bronze: DataFrame) -> DataFrame:
    rows = bronze.where(F.col("author_id").isNotNull() & F.col("created_at").isNotNull() & F.col("id").isNotNull())
    agg = rows.groupBy("author_id", "created_at").agg(F.array_sort(F.collect_set("id")).alias("ids"))
    return agg.where(F.size("ids") > 1).select("author_id", "created_at", "ids", F.col("ids")[0].alias("kept"))


def rule_tags(posts: DataFrame) -> Column:
    """Distinct non-null tags of a post: from its matching_rules array and its tag.

    Elements that are not objects have no tag; anything but an array has no elements.
    """
    is_array = F.ltrim(F.col("matching_rules")).startswith("[")
    rules = F.when(is_array, F.from_json(F.col("matching_rules"), "array<string>"))
    from_rules = F.coalesce(F.transform(rules, lambda r: F.get_json_object(r, "$.tag")), F.array().cast("array<string>"))
    both = F.concat(from_rules, F.array(F.col("tag")))
    return F.array_distinct(F.filter(both, lambda t: t.isNotNull()))


def tag_volume(bronze: DataFrame) -> DataFrame:
    posts = one_per_id(bronze, ["id", "event_date", "matching_rules", "tag"]).where(F.col("event_date").isNotNull())
    tagged = posts.select("event_date", F.explode(rule_tags(posts)).alias("tag"))
    return tagged.groupBy("event_date", "tag").agg(F.count(F.lit(1)).alias("posts"))


def top_hashtags(bronze: DataFrame, n: int = 10) -> DataFrame:
    posts = one_per_id(bronze, ["id", "event_date", "text"])
    posts = posts.where(F.col("event_date").isNotNull() & F.col("text").isNotNull())
    tags = posts.select("event_date", F.explode(hashtags(F.col("text"))).alias("hashtag"))
    counts = tags.groupBy("event_date", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    w = Window.partitionBy("event_date").orderBy(F.col("posts").desc(), F.col("hashtag").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("event_date", "rank", "hashtag", "posts")


def sliding_volume(rows: DataFrame, length: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    w = F.window("event_ts", length, slide)
    return (rows.where(F.col("event_ts").isNotNull()).groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("value"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "value"))


def model_drift(model_outputs: DataFrame, top_label) -> DataFrame:
    """Per model: posts scored at least twice, and how many changed top label."""
    models = ["sentiment", "emotion", "topic"]
    labelled = model_outputs.select("post_id", "scored_at", "model_version",
                                    *[top_label(F.col(m)).alias(m) for m in models])
    run = F.struct("scored_at", "model_version", *models)
    per_post = (labelled.groupBy("post_id")
                .agg(F.count(F.lit(1)).alias("runs"), F.min(run).alias("first"), F.max(run).alias("last"))
                .where(F.col("runs") >= 2))
    totals = per_post.agg(F.count(F.lit(1)).alias("rescored"), *[
        F.count_if(~F.col(f"first.{m}").eqNullSafe(F.col(f"last.{m}"))).cast("bigint").alias(m)
        for m in models])
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col("rescored"), F.col(m).alias("changed"))
                               for m in models]))
    return totals.select(rows.alias("r")).select("r.model", "r.rescored", "r.changed")
