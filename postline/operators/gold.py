"""Gold loading: one row per (author_id, created_at), the first write winning.

- ``first_per_key`` rejects null keys and keeps the smallest id per key.
  It is an aggregate (min over a struct), so Spark combines map-side before
  the shuffle and a hot key never lands whole in one task.
- ``new_rows`` drops posts whose key is already in gold (anti join).
- ``latest_model_labels`` picks each post's latest scoring run and the top
  label of each model in it, again as a partial aggregate.
- ``load_predictions`` attaches those labels to posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postline.schemas import GOLD_COLUMNS, GOLD_KEY, GOLD_VIEW_COLUMNS, GOLD_VIEW_SCHEMA

MODELS = ("sentiment", "emotion", "topic")


def valid_keys(df: DataFrame, keys=GOLD_KEY) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def first_per_key(posts: DataFrame, keys=tuple(GOLD_KEY)) -> DataFrame:
    """Reject null keys; per key keep the row with the smallest id (nulls last)."""
    keys = list(keys)
    rest = [c for c in posts.columns if c not in keys]
    order = [F.col("id").isNull().alias("_id_null")] + [F.col(c) for c in ["id"] + [r for r in rest if r != "id"]]
    picked = (posts.where(valid_keys(posts, keys))
              .groupBy(*keys)
              .agg(F.min(F.struct(*order)).alias("_first")))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest]).select(*posts.columns)


def new_rows(incoming: DataFrame, existing: DataFrame, keys=tuple(GOLD_KEY)) -> DataFrame:
    """Incoming rows whose key is not in ``existing``; a null key never matches."""
    keys = list(keys)
    cond = [incoming[k] == existing[k] for k in keys]
    return incoming.join(existing.select(*keys), on=cond, how="left_anti")


def top_prediction(predictions: Column) -> Column:
    """The (label, score) entry with the highest score, ties to the smallest label.

    Entries without a score are ignored; a null or empty list gives null.
    """
    scored = F.filter(predictions, lambda e: e["score"].isNotNull())
    best = F.array_min(F.transform(scored, lambda e: F.struct((-e["score"]).alias("neg"), e["label"].alias("label"))))
    return F.when(best.isNotNull(), F.struct(best["label"].alias("label"), (-best["neg"]).alias("score")))


def latest_model_labels(model_outputs: DataFrame) -> DataFrame:
    """Per scored post: model_version, scored_at and each model's top label and score.

    Each run is first reduced to its three top entries, then the latest run
    per post is picked by a partial aggregate over small structs.
    """
    tops = model_outputs.select("post_id", "scored_at", "model_version",
                                *[top_prediction(F.col(m)).alias(m) for m in MODELS])
    run = F.struct("scored_at", "model_version", *MODELS)
    latest = tops.groupBy("post_id").agg(F.max(run).alias("_run"))
    cols = [F.col("post_id"), F.col("_run.model_version").alias("model_version"),
            F.col("_run.scored_at").alias("scored_at")]
    for m in MODELS:
        cols += [F.col(f"_run.{m}.label").alias(m), F.col(f"_run.{m}.score").alias(f"{m}_score")]
    return latest.select(*cols)


def load_predictions(posts: DataFrame, model_outputs: DataFrame) -> DataFrame:
    """Gold rows from deduplicated posts and the latest model run of each post.

    ``posts`` are bronze rows already reduced to one per key (any subset of
    the bronze columns that includes id). text_en stays null: these labels
    come from the scoring service, not from translation. Columns follow the
    gold order, restricted to those the posts carry.
    """
    labels = latest_model_labels(model_outputs).select(
        F.col("post_id"), F.col("sentiment").alias("sentiment_analysis"),
        F.col("emotion").alias("emotion_analysis"), F.col("topic").alias("topic_detector"))
    joined = posts.join(labels, posts["id"] == labels["post_id"], "left")
    cols = []
    for c in GOLD_COLUMNS:
        if c in posts.columns:
            cols.append(posts[c])
        elif c == "text_en":
            cols.append(F.lit(None).cast("string").alias(c))
        elif c in ("sentiment_analysis", "emotion_analysis", "topic_detector"):
            cols.append(F.col(c))
    return joined.select(*cols)


def gold_view(gold: DataFrame) -> DataFrame:
    """The thirteen stored columns of gold, bound by name (lang and source never swap)."""
    return gold.select(*GOLD_VIEW_COLUMNS).to(GOLD_VIEW_SCHEMA)
