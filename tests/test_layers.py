from collections import Counter

import pytest

from postline.plans import dashboards, ingest_jobs
from postline.plans.layers import Layers
from tests import brute


def _norm_ts(v):
    return v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v is not None else v


def test_translation_matches_brute_force(spark, odd_dir):
    words = brute.word_tables(odd_dir)
    expected = Counter((r["id"], r["lang"], r["text"], brute.translate(r["lang"], r["text"], words))
                       for r in brute.bronze(odd_dir))
    got = Counter(tuple(r) for r in ingest_jobs.translate_text(spark, odd_dir).collect())
    assert got == expected


@pytest.mark.parametrize("task,job,fallback", [
    ("sentiment", ingest_jobs.classify_sentiment, None),
    ("emotion", ingest_jobs.classify_emotion, "neutral"),
    ("topic", ingest_jobs.classify_topic, "other"),
])
def test_lexicon_labels_match_brute_force(spark, odd_dir, task, job, fallback):
    words, lex = brute.word_tables(odd_dir), brute.lexicons(odd_dir)
    expected = Counter()
    for r in brute.bronze(odd_dir):
        en = brute.translate(r["lang"], r["text"], words)
        label = brute.sentiment(en, lex[task]) if task == "sentiment" else brute.top(en, lex[task], fallback)
        expected[(r["id"], en, label)] += 1
    got = Counter(tuple(r) for r in job(spark, odd_dir).collect())
    assert got == expected


def test_gold_enriched_one_row_per_key(spark, odd_dir):
    cols = ["author_id", "created_at", "id", "text_en", "sentiment_analysis", "emotion_analysis", "topic_detector"]
    expected = Counter(tuple(r[c] for c in cols) for r in brute.gold_enriched(odd_dir))
    got = Counter(tuple(r) for r in Layers(spark, odd_dir).gold_enriched().select(*cols).collect())
    assert got == expected


def test_author_sentiment_lexicon(spark, odd_dir):
    expected = {}
    for r in brute.gold_enriched(odd_dir):
        e = expected.setdefault(r["author_id"], [0, 0, 0])
        if r["sentiment_analysis"] in ("POS", "NEG", "NEU"):
            e[["POS", "NEG", "NEU"].index(r["sentiment_analysis"])] += 1
    got = {r.author_id: [r.Positive, r.Negative, r.Neutral]
           for r in dashboards.author_sentiment_lexicon(spark, odd_dir).collect()}
    assert got == expected


def test_gold_from_predictions(spark, odd_dir):
    cols = ["author_id", "created_at", "id", "lang", "source", "sentiment_analysis", "emotion_analysis",
            "topic_detector"]
    expected = Counter(tuple(r[c] for c in cols) for r in brute.gold_predicted(odd_dir))
    got = Counter(tuple(r) for r in Layers(spark, odd_dir).gold().select(*cols).collect())
    assert got == expected


def test_top_model_labels(spark, odd_dir):
    runs = brute.latest_runs(odd_dir)
    expected = {}
    for pid, run in runs.items():
        row = [run["model_version"]]
        for m in ("sentiment", "emotion", "topic"):
            row += list(brute.top_prediction(run[m]))
        expected[pid] = tuple(row)
    got = {r.post_id: (r.model_version, r.sentiment, r.sentiment_score, r.emotion, r.emotion_score,
                       r.topic, r.topic_score)
           for r in ingest_jobs.top_model_labels(spark, odd_dir).collect()}
    assert got == expected


def test_translation_edge_rows(spark):
    # Hand-made posts: English passes through, null text stays null, no letters gives ''.
    from postline.operators.translate import translate
    posts = spark.createDataFrame(
        [("1", "en", "Keep As Is!"), ("2", "es", "La casa, DE 2 Perros 😀"), ("3", "es", None),
         ("4", "fr", "123 !!"), ("5", None, "Hola Mundo"), ("6", "xx", "Él y Ñu")],
        "id string, lang string, text string")
    words = spark.createDataFrame([("es", "la", "the"), ("es", "de", "of"), ("es", "y", "and")],
                                  "lang string, word string, word_en string")
    got = {r.id: r.text_en for r in translate(posts, words).collect()}
    assert got == {"1": "Keep As Is!", "2": "the casa of perros", "3": None, "4": "", "5": "hola mundo",
                   "6": "él y ñu"}
    big = {r.id: r.text_en for r in translate(posts, words, max_inline_words=1).collect()}
    assert big == got


def test_dashboards_over_stored_gold_equal_those_over_the_bus(spark, odd_dir, scratch):
    from postline.plans import dashboards, stream_jobs
    stream_jobs.gold_load_predictions(spark, odd_dir, root=scratch)
    author = dashboards.top_authors_by_volume(spark, odd_dir).first().author_id
    for job, options in [(dashboards.sentiment_summary, {}), (dashboards.emotion_volume, {"author": author}), (dashboards.author_posts, {}),
                         (dashboards.recent_labelled, {"seconds": 10**6}), (dashboards.author_dashboard_refresh, {}),
                         (dashboards.topic_trend_daily, {}), (dashboards.language_mix_daily, {})]:
        derived, stored = job(spark, odd_dir, **options), job(spark, odd_dir, root=scratch, **options)
        assert stored.columns == derived.columns
        assert sorted(map(str, stored.collect())) == sorted(map(str, derived.collect())), job.__name__
    plan = dashboards.sentiment_count(spark, odd_dir, author=author, root=scratch)._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(author_id,{author})" in plan
    assert "ReadSchema: struct<author_id:string,sentiment_analysis:string>" in plan
