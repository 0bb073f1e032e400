import os

import pytest
from pyspark.sql import functions as F

from postline.operators import models as Mo
from postline.plans import model_jobs


@pytest.fixture(scope="module")
def large_dir(data_root):
    return os.path.join(data_root, "sf0.1")


def _accuracy(df, truth):
    return df.select(F.avg((F.col(truth) == F.col("predicted")).cast("double"))).first()[0]


@pytest.mark.parametrize("job,floor", [(model_jobs.sentiment_model_eval, 0.50), (model_jobs.topic_model_eval, 0.45),
                                       (model_jobs.emotion_model_eval, 0.40)])
def test_label_models_meet_floor(spark, large_dir, job, floor):
    preds = job(spark, large_dir)
    labelled = spark.read.parquet(f"{large_dir}/labelled_posts.parquet")
    assert labelled.where(F.pmod("post_id", F.lit(5)) != 0).select("post_id").distinct().count() >= 1000
    assert preds.where(F.pmod("post_id", F.lit(5)) != 0).count() == 0
    assert _accuracy(preds, "label") >= floor


def test_language_detector_meets_floor(spark, large_dir):
    assert _accuracy(model_jobs.detect_language(spark, large_dir), "lang") >= 0.90


def test_classify_text_is_deterministic(spark, odd_dir, scratch):
    posts = Mo.post_labels(spark.read.parquet(f"{odd_dir}/labelled_posts.parquet"), "sentiment", upper=True)
    model = Mo.fit_label_model(posts)
    model.save(os.path.join(scratch, "m"))
    loaded = Mo.TextClassifier.load(os.path.join(scratch, "m"))
    # Made-up texts: duplicates must get equal labels, null text gets null.
    rows = spark.createDataFrame([("1", "es", "que gol tan bueno"), ("2", "es", "que gol tan bueno"),
                                  ("3", "en", None), ("4", "en", "what a terrible match")],
                                 "id string, lang string, text string")
    a = {r.id: r.predicted for r in model.predict(rows.repartition(3)).collect()}
    b = {r.id: r.predicted for r in loaded.predict(rows.coalesce(1)).collect()}
    assert a == b and a["1"] == a["2"] and a["3"] is None
    assert set(v for v in a.values() if v) <= {"POS", "NEG", "NEU"}


def test_annotator_agreement(spark, odd_dir):
    from collections import defaultdict
    from tests import brute
    votes = defaultdict(list)
    for r in brute.load(f"{odd_dir}/labelled_posts.parquet"):
        for kind in ("sentiment", "emotion", "topic"):
            v = r[kind]
            if v is not None:
                votes[(kind, r["post_id"])].append(v.upper() if kind == "sentiment" else v)
    exp = defaultdict(lambda: [0, 0])
    for (kind, _), vs in votes.items():
        if len(vs) >= 2:
            exp[kind][0] += 1
            exp[kind][1] += len(set(vs)) == 1
    got = {r.kind: [r.posts, r.agreed] for r in model_jobs.annotator_agreement(spark, odd_dir).collect()}
    assert got == dict(exp)


def test_unlisted_language_guesses(spark, odd_dir):
    out = model_jobs.unlisted_language_guesses(spark, odd_dir).collect()
    known = {r.lang for r in spark.read.parquet(f"{odd_dir}/labelled_posts.parquet").select("lang").distinct().collect()}
    assert all(r.lang is None or r.lang not in known for r in out)
    assert all(r.detected_lang in known for r in out if r.text is not None)
