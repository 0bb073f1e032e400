import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from postline.operators import metrics as M
from postline.plans import dashboards, ingest_jobs
from tests import brute

S3 = {"POS": 0, "NEG": 1, "NEU": 2}


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None else None


def test_sentiment_summary_and_daily(spark, odd_dir):
    gold = brute.gold_predicted(odd_dir)
    exp, daily = defaultdict(lambda: [0, 0, 0]), defaultdict(lambda: [0, 0, 0])
    for r in gold:
        e = exp[r["author_id"]]
        d = daily[(r["author_id"], r["event_date"])] if r["event_date"] else [0, 0, 0]
        if r["sentiment_analysis"] in S3:
            e[S3[r["sentiment_analysis"]]] += 1
            d[S3[r["sentiment_analysis"]]] += 1
    got = {r.author_id: [r.Positive, r.Negative, r.Neutral]
           for r in dashboards.sentiment_summary(spark, odd_dir).collect()}
    assert got == dict(exp)
    got = {(r.author_id, r.event_date): [r.Positive, r.Negative, r.Neutral]
           for r in dashboards.author_sentiment_daily(spark, odd_dir).collect()}
    assert got == dict(daily)
    some = sorted(exp)[:2] + ["no-such-author"]
    got = {r.author_id: [r.Positive, r.Negative, r.Neutral]
           for r in dashboards.sentiment_summary(spark, odd_dir, authors=some).collect()}
    assert got == {a: exp.get(a, [0, 0, 0]) for a in some}


def test_label_volumes_and_payloads(spark, odd_dir):
    gold = brute.gold_predicted(odd_dir)
    for col, job in (("emotion_analysis", dashboards.emotion_volume), ("topic_detector", dashboards.topic_volume)):
        exp = Counter((r["author_id"], r[col]) for r in gold if r["sentiment_analysis"] is not None)
        got = {(r[0], r[1]): r[2] for r in job(spark, odd_dir).collect()}
        assert got == dict(exp)
    payloads = {(r.author_id, r.feed): json.loads(r.payload)
                for r in dashboards.author_dashboard_refresh(spark, odd_dir).collect()}
    authors = {r["author_id"] for r in gold}
    assert set(payloads) == {(a, f) for a in authors for f in ("sentiment", "emotion", "topic")}
    for a in authors:
        rows = [r for r in gold if r["author_id"] == a]
        counts = [sum(r["sentiment_analysis"] == s for r in rows) for s in ("POS", "NEG", "NEU")]
        assert payloads[(a, "sentiment")] == [{"author_id": a, "Positive": str(counts[0]),
                                               "Negative": str(counts[1]), "Neutral": str(counts[2])}]
        labelled = [r for r in rows if r["sentiment_analysis"] is not None]
        c = Counter(r["emotion_analysis"] for r in labelled)
        exp = [({"value": n, "emotion_analysis": k} if k is not None else {"value": n})
               for k, n in sorted(c.items(), key=lambda kv: (kv[0] is None, kv[0] or ""))]
        assert payloads[(a, "emotion")] == exp


def test_minute_volume_and_newest(spark, odd_dir):
    rows = brute.bronze(odd_dir)
    exp = Counter(r["event_ts"].strftime("%Y-%m-%dT%H:%M:00.000Z") for r in rows if r["event_ts"])
    got = {r.created_at: r.value for r in ingest_jobs.minute_volume(spark, odd_dir).collect()}
    assert got == dict(exp)
    ordered = sorted(rows, key=lambda r: (r["id"] is None, r["id"] or ""))
    ordered = sorted(ordered, key=lambda r: r["created_at"] or "", reverse=True)
    ordered = [r for r in ordered if r["created_at"] is not None] + [r for r in ordered if r["created_at"] is None]
    got = ingest_jobs.newest_posts(spark, odd_dir).orderBy("position").collect()
    assert [g.position for g in got] == list(range(1, len(rows) + 1))
    assert [(g.created_at, g.id) for g in got] == [(r["created_at"], r["id"]) for r in ordered]
    top = ingest_jobs.newest_posts(spark, odd_dir, n=5).orderBy("position").collect()
    assert [tuple(t) for t in top] == [tuple(g) for g in got[:5]]


def _posts(spark, rows):
    # Made-up posts at fixed times on one day, for window boundary checks.
    return spark.createDataFrame(rows, "id string, author_id string, created_at string, event_ts timestamp, "
                                       "sentiment_analysis string")


def test_trailing_window_boundaries(spark):
    day = datetime(2024, 1, 1)
    at = lambda h, m, s: day + timedelta(hours=h, minutes=m, seconds=s)
    df = _posts(spark, [("1", "7", None, at(0, 9, 10), "POS"), ("2", "7", None, at(0, 9, 11), "NEG"),
                        ("3", "7", None, at(0, 20, 0), None), ("4", "7", None, None, "POS")])
    got = sorted(r.id for r in M.trailing(df, 60, at(0, 10, 10)).collect())
    assert got == ["2", "3"]
    assert [r.id for r in M.recent_labelled(df, 60, at(0, 10, 10)).collect()] == ["2"]
    assert M.count_rows(M.trailing(df, 1, at(1, 0, 0))).first().n == 0

    vol = _posts(spark, [("1", "7", None, at(0, 9, 50), None), ("2", "7", None, at(0, 10, 1), None),
                         ("3", "7", None, at(0, 10, 5), None)])
    got = M.latest_minute_volume(vol, at(0, 10, 10), 30).collect()
    assert [(r.created_at, r.value) for r in got] == [("2024-01-01T00:10:00.000Z", 2)]
    vol = _posts(spark, [("1", "7", None, at(0, 10, 5), None), ("2", "7", None, at(0, 10, 40), None)])
    assert [r.value for r in M.latest_minute_volume(vol, at(0, 10, 50), 30).collect()] == [1]
    assert [r.value for r in M.minute_volume(vol).collect()] == [2]
    assert M.latest_minute_volume(vol, at(2, 0, 0), 30).count() == 0


def test_author_filter_is_textual(spark):
    # Made-up author ids that differ only as text.
    df = _posts(spark, [("1", "7", None, None, "POS"), ("2", "007", None, None, "POS"),
                        ("3", "abc", None, None, "NEG"), ("4", "7", None, None, "NEG")])
    assert sorted(r.id for r in M.filter_author(df, "7").collect()) == ["1", "4"]
    assert M.filter_author(df, "x' OR '1'='1").count() == 0
    assert M.sentiment_count(df, "7", "POS").first().value == 1
    assert M.sentiment_count(df, "nobody", "POS").first().value == 0


def test_volume_refresh_and_counts(spark, odd_dir):
    rows = [r for r in brute.bronze(odd_dir) if r["event_ts"] is not None]
    as_of = max(r["event_ts"] for r in rows)
    recent = [r for r in rows if r["event_ts"] > as_of - timedelta(seconds=30)]
    buckets = Counter(r["event_ts"].strftime("%Y-%m-%dT%H:%M:00.000Z") for r in recent)
    last = max(buckets)
    got = dashboards.volume_dashboard_refresh(spark, odd_dir).collect()
    assert [(g.value, g.created_at) for g in got] == [(buckets[last], last)]
    assert json.loads(got[0].payload) == [{"value": buckets[last], "created_at": last}]
    n60 = sum(1 for r in rows if r["event_ts"] > as_of - timedelta(seconds=60))
    assert ingest_jobs.post_count_recent(spark, odd_dir).first().n == n60
    assert ingest_jobs.trailing_window_posts(spark, odd_dir).count() == n60


def test_gold_trends(spark, odd_dir):
    gold = brute.gold_predicted(odd_dir)
    hourly = defaultdict(lambda: [0, 0, 0, 0, 0])
    for r in gold:
        if r["event_ts"] is None:
            continue
        h = hourly[_naive(r["event_ts"]).replace(minute=0, second=0, microsecond=0)]
        h[0] += 1
        s = r["sentiment_analysis"]
        h[1 + S3[s] if s in S3 else 4] += 1
    got = {r.hour_start: [r.posts, r.Positive, r.Negative, r.Neutral, r.unlabelled]
           for r in dashboards.sentiment_by_hour(spark, odd_dir).collect()}
    assert got == dict(hourly)
    per_day = Counter(r["event_date"] for r in gold if r["event_date"])
    topics = Counter((r["event_date"], r["topic_detector"]) for r in gold if r["event_date"])
    got = {(r.event_date, r.topic_detector): (r.posts, r.share)
           for r in dashboards.topic_trend_daily(spark, odd_dir).collect()}
    assert set(got) == set(topics)
    for k, (n, share) in got.items():
        assert n == topics[k] and abs(share - n / per_day[k[0]]) < 1e-12
    langs = Counter((r["event_date"], r["lang"]) for r in gold if r["event_date"])
    got = {(r.event_date, r.lang): (r.posts, r.translated)
           for r in dashboards.language_mix_daily(spark, odd_dir).collect()}
    assert got == {k: (n, 0 if k[1] == "en" else n) for k, n in langs.items()}
    counts = Counter(r["author_id"] for r in gold)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:10]
    got = [(r.rank, r.author_id, r.posts) for r in dashboards.top_authors_by_volume(spark, odd_dir).orderBy("rank").collect()]
    assert got == [(i + 1, a, n) for i, (a, n) in enumerate(ranked)]


def test_author_language_mix(spark, odd_dir):
    gold = brute.gold_predicted(odd_dir)
    per = Counter((r["author_id"], r["lang"]) for r in gold)
    tot = Counter(r["author_id"] for r in gold)
    got = {(r.author_id, r.lang): (r.posts, r.share) for r in dashboards.author_language_mix(spark, odd_dir).collect()}
    assert set(got) == set(per)
    for k, (n, share) in got.items():
        assert n == per[k] and abs(share - n / tot[k[0]]) < 1e-12
