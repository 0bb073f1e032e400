"""Jobs that train and apply MLlib text classifiers on annotated posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.operators import models as Mo
from postline.plans.layers import Layers
from postline.session import run_dir


def _labelled(spark, data_dir) -> DataFrame:
    return Layers(spark, data_dir).table("labelled_posts")


def sentiment_model_eval(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Held-out predictions of a sentiment classifier; the fitted model is saved."""
    preds, model = Mo.holdout_eval(_labelled(spark, data_dir), "sentiment", upper=True)
    model.save(model_dir or f"{run_dir(spark, 'models')}/sentiment")
    return preds


def topic_model_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a topic classifier."""
    return Mo.holdout_eval(_labelled(spark, data_dir), "topic")[0]


def emotion_model_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of an emotion classifier."""
    return Mo.holdout_eval(_labelled(spark, data_dir), "emotion")[0]


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a language detector trained on annotated posts."""
    return Mo.language_eval(_labelled(spark, data_dir))[0]


def unlisted_language_guesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language guesses for gold posts whose lang code the detector was not trained on.

    Posts tagged 'und' or without a code are otherwise translated by no
    dictionary; the guess routes them to one.
    """
    layers = Layers(spark, data_dir)
    posts = Mo.post_languages(layers.table("labelled_posts"))
    model = Mo.fit_language_model(posts)
    gold = layers.gold(columns=["lang", "text"]).select("author_id", "created_at", "id", "lang", "text")
    return Mo.detect_unlisted_languages(model, gold)


def classify_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model sentiment of every gold post, trained on all annotated posts."""
    layers = Layers(spark, data_dir)
    posts = Mo.post_labels(layers.table("labelled_posts"), "sentiment", upper=True)
    model = Mo.fit_label_model(posts)
    gold = layers.gold(columns=["lang", "text"]).select("author_id", "created_at", "id", "lang", "text")
    return model.predict(gold).select("author_id", "created_at", "id", "predicted")


def annotator_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often annotators agree, per label kind, on posts labelled more than once.

    For each kind (sentiment upper-cased, emotion, topic) and post with at
    least two non-null values: agreed when all values are equal. Training
    labels from posts where annotators often disagree are weak.
    """
    labelled = _labelled(spark, data_dir)
    kinds = F.array(
        F.struct(F.lit("sentiment").alias("kind"), F.upper("sentiment").alias("value")),
        F.struct(F.lit("emotion").alias("kind"), F.col("emotion").alias("value")),
        F.struct(F.lit("topic").alias("kind"), F.col("topic").alias("value")))
    votes = (labelled.select("post_id", F.explode(kinds).alias("k"))
             .where(F.col("k.value").isNotNull())
             .groupBy("post_id", F.col("k.kind").alias("kind"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("k.value").alias("values")))
    multi = votes.where(F.col("n") >= 2)
    return (multi.groupBy("kind")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count_if(F.col("values") == 1).cast("bigint").alias("agreed"))
            .withColumn("agreement", F.col("agreed") / F.col("posts")))
