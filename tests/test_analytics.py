import json
import math
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

from postline.operators import analytics as A
from postline.plans import graph_jobs, ingest_jobs
from tests import brute


def _naive(ts):
    return ts.replace(tzinfo=None) if ts is not None else None


def _one_per_id(rows):
    best = {}
    for r in rows:
        if r["id"] is None:
            continue
        best.setdefault(r["id"], r)
    return list(best.values())


def test_sessions(spark, odd_dir):
    posts = _one_per_id([r for r in brute.bronze(odd_dir) if r["author_id"] and r["event_ts"]])
    by_author = defaultdict(list)
    for r in posts:
        by_author[r["author_id"]].append(_naive(r["event_ts"]))
    exp = set()
    for a, ts in by_author.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if (t - last).total_seconds() < 300:
                last, n = t, n + 1
            else:
                exp.add((a, start, last, n))
                start, last, n = t, t, 1
        exp.add((a, start, last, n))
    got = {tuple(r) for r in ingest_jobs.author_burst_sessions(spark, odd_dir).collect()}
    assert got == exp


def test_sessions_cross_hour_chunks(spark):
    # Made-up posts: a burst spanning an hour boundary and an exact five-minute gap.
    t0 = datetime(2024, 1, 1, 0, 58)
    rows = [(str(i), "a", t0 + timedelta(minutes=m)) for i, m in enumerate([0, 2, 4, 6, 11, 16, 20])]
    df = spark.createDataFrame(rows, "id string, author_id string, event_ts timestamp")
    got = sorted((r.session_start, r.last_post_at, r.posts) for r in A.burst_sessions(df).collect())
    assert got == [(t0, t0 + timedelta(minutes=6), 4), (t0 + timedelta(minutes=11), t0 + timedelta(minutes=11), 1),
                   (t0 + timedelta(minutes=16), t0 + timedelta(minutes=20), 2)]


def test_hashtags_and_tags(spark, odd_dir):
    posts = _one_per_id(brute.bronze(odd_dir))
    counts = Counter()
    for r in posts:
        if r["event_date"] is None or r["text"] is None:
            continue
        tags = set()
        for m in re.finditer(r"#([^\W]+)", r["text"].lower()):
            tags.add(m.group(1))
        for t in tags:
            counts[(r["event_date"], t)] += 1
    per_day = defaultdict(list)
    for (d, t), n in counts.items():
        per_day[d].append((t, n))
    exp = set()
    for d, items in per_day.items():
        for i, (t, n) in enumerate(sorted(items, key=lambda x: (-x[1], x[0]))[:10]):
            exp.add((d, i + 1, t, n))
    got = {tuple(r) for r in ingest_jobs.top_hashtags_daily(spark, odd_dir).collect()}
    assert got == exp

    tag_counts = Counter()
    for r in posts:
        if r["event_date"] is None:
            continue
        tags = set()
        try:
            rules = json.loads(r["matching_rules"]) if r["matching_rules"] else None
        except ValueError:
            rules = None
        if isinstance(rules, list):
            tags.update(x.get("tag") for x in rules if isinstance(x, dict))
        tags.add(r["tag"])
        for t in tags - {None}:
            tag_counts[(r["event_date"], t)] += 1
    got = {(r.event_date, r.tag): r.posts for r in ingest_jobs.rule_tag_volume(spark, odd_dir).collect()}
    assert got == dict(tag_counts)


def test_lag_replays_collisions(spark, odd_dir):
    rows = brute.bronze(odd_dir, keep=("enqueued_time", "bus_partition", "sequence_number"))
    hourly = defaultdict(lambda: [0, 0, None])
    for r in rows:
        if r["event_ts"] is None:
            continue
        lag = (r["enqueued_time"] - r["event_ts"]).total_seconds()
        h = hourly[_naive(r["event_ts"]).replace(minute=0, second=0, microsecond=0)]
        h[0] += 1
        h[1] += lag > 60
        h[2] = lag if h[2] is None else max(h[2], lag)
    got = {r.hour_start: [r.messages, r.late, r.max_lag_seconds]
           for r in ingest_jobs.ingest_lag_by_hour(spark, odd_dir).collect()}
    assert got.keys() == hourly.keys()
    for k, v in hourly.items():
        assert got[k][:2] == v[:2] and abs(got[k][2] - v[2]) < 1e-6

    by_id = defaultdict(list)
    for r in rows:
        if r["id"] is not None:
            by_id[r["id"]].append(r)
    exp = {i: (len(v), len({(x["bus_partition"], x["sequence_number"]) for x in v}),
               _naive(min(x["enqueued_time"] for x in v)), _naive(max(x["enqueued_time"] for x in v)))
           for i, v in by_id.items() if len(v) > 1}
    got = {r.id: (r.row_count, r.messages, r.first_enqueued, r.last_enqueued)
           for r in ingest_jobs.replay_report(spark, odd_dir).collect()}
    assert got == exp

    keys = defaultdict(set)
    for r in rows:
        if r["author_id"] and r["created_at"] and r["id"]:
            keys[(r["author_id"], r["created_at"])].add(r["id"])
    exp = {k: sorted(v) for k, v in keys.items() if len(v) > 1}
    got = {(r.author_id, r.created_at): list(r.ids) for r in ingest_jobs.key_collisions(spark, odd_dir).collect()}
    assert got == exp


def test_predictions_reports(spark, odd_dir):
    outputs = brute.load(f"{odd_dir}/model_outputs.parquet")
    ids = {r["id"] for r in brute.bronze(odd_dir) if r["id"] is not None}
    orphans = defaultdict(list)
    for r in outputs:
        if r["post_id"] not in ids:
            orphans[r["post_id"]].append(_naive(r["scored_at"]))
    got = {r.post_id: (r.runs, r.last_scored_at) for r in ingest_jobs.orphan_predictions(spark, odd_dir).collect()}
    assert got == {k: (len(v), max(v)) for k, v in orphans.items()}

    scored = {r["post_id"] for r in outputs}
    gold = brute.gold_predicted(odd_dir)
    exp = Counter((r["id"], r["author_id"], r["created_at"]) for r in gold if r["id"] is None or r["id"] not in scored)
    got = Counter((r.id, r.author_id, r.created_at) for r in ingest_jobs.unscored_posts(spark, odd_dir).collect())
    assert got == exp

    runs = defaultdict(list)
    for r in outputs:
        runs[r["post_id"]].append(r)
    exp = {}
    for m in ("sentiment", "emotion", "topic"):
        multi = [sorted(v, key=lambda r: (r["scored_at"], r["model_version"])) for v in runs.values() if len(v) >= 2]
        changed = sum(brute.top_prediction(v[0][m])[0] != brute.top_prediction(v[-1][m])[0] for v in multi)
        exp[m] = (len(multi), changed)
    got = {r.model: (r.rescored, r.changed) for r in ingest_jobs.model_version_drift(spark, odd_dir).collect()}
    assert got == exp


def test_estimates(spark, odd_dir):
    rows = brute.bronze(odd_dir, keep=("enqueued_time",))
    authors = defaultdict(set)
    posts = Counter()
    for r in rows:
        if r["author_id"] and r["event_ts"]:
            h = _naive(r["event_ts"]).replace(minute=0, second=0, microsecond=0)
            authors[h].add(r["author_id"])
            posts[h] += 1
    got = {r.hour_start: (r.authors, r.posts) for r in ingest_jobs.approx_distinct_authors_hourly(spark, odd_dir).collect()}
    assert got.keys() == authors.keys()
    for h, (est, n) in got.items():
        assert n == posts[h] and abs(est - len(authors[h])) <= 0.05 * len(authors[h])

    counts = Counter(r["author_id"] for r in rows if r["author_id"] is not None)
    total = sum(counts.values())
    got = {r.author_id: r.share for r in ingest_jobs.heavy_hitter_authors(spark, odd_dir).collect()}
    for a, n in counts.items():
        if n / total >= 0.01:
            assert a in got and abs(got[a] - n / total) <= 0.02 * n / total
    assert all(counts[a] / total >= 0.005 for a in got)

    lags = defaultdict(list)
    for r in rows:
        if r["event_ts"] is not None:
            lags[r["enqueued_time"].astimezone(timezone.utc).date()].append(
                (r["enqueued_time"] - r["event_ts"]).total_seconds())

    def exact(values, q):
        values = sorted(values)
        return values[max(0, math.ceil(q * len(values)) - 1)]

    for r in ingest_jobs.ingest_lag_quantiles(spark, odd_dir).collect():
        values = lags[r.arrival_date]
        assert r.messages == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = exact(values, max(q - 0.01, 0.0)), exact(values, min(q + 0.01, 1.0))
            assert lo - 1e-6 <= est <= hi + 1e-6


def test_reject_rate_and_unseen(spark, odd_dir):
    msgs = brute.load(f"{odd_dir}/post_messages.parquet")
    per_min = defaultdict(lambda: [0, 0])
    for m in msgs:
        k = _naive(m["enqueued_time"].astimezone(timezone.utc)).replace(second=0, microsecond=0)
        per_min[k][0] += 1
        per_min[k][1] += brute.decode(m["body"])[0] is not None
    got = {r.minute_start: [r.messages, r.rejected] for r in ingest_jobs.reject_rate_by_minute(spark, odd_dir).collect()}
    assert got == dict(per_min)

    cut = datetime(2026, 10, 19, tzinfo=timezone.utc)
    rows = brute.bronze(odd_dir, keep=("enqueued_time",))
    before = [r for r in rows if r["enqueued_time"] < cut]
    keys = {(r["author_id"], r["created_at"]) for r in brute.first_per_key(before)}
    exp = Counter(r["id"] for r in rows if r["enqueued_time"] >= cut and (r["author_id"], r["created_at"]) not in keys)
    got = Counter(r.id for r in ingest_jobs.unseen_posts(spark, odd_dir).collect())
    assert got == exp


def test_feed_and_accounts(spark, odd_dir):
    pages = brute.load(f"{odd_dir}/user_pages.parquet")
    records = []
    for p in pages:
        try:
            data = json.loads(p["response"]).get("data")
        except ValueError:
            data = None
        for d in data or []:
            records.append({"id": d.get("id"), "name": d.get("name"), "username": d.get("username"),
                            "fetched_at": p["fetched_at"], "page_id": p["page_id"]})
    rules = brute.load(f"{odd_dir}/feed_rules.parquet")
    norm = lambda s: (s or "").strip().lower()
    follow = defaultdict(lambda: (set(), set()))
    for rule in rules:
        for rec in records:
            if rec["id"] is not None and rec["username"] is not None and norm(rec["username"]) == norm(rule["username"]):
                follow[rec["id"]][0].add(rule["rule_id"])
                if rule["tag"] is not None:
                    follow[rec["id"]][1].add(rule["tag"])
    exp = Counter((r["id"], r["author_id"], tuple(sorted(follow[r["author_id"]][0])), tuple(sorted(follow[r["author_id"]][1])))
                  for r in brute.bronze(odd_dir) if r["author_id"] in follow)
    got = Counter((r.id, r.author_id, tuple(r.rule_ids), tuple(r.tags))
                  for r in graph_jobs.followed_accounts_feed(spark, odd_dir).collect())
    assert got == exp

    known = {r["id"] for r in records if r["id"] is not None}
    best = {}
    for r in brute.load(f"{odd_dir}/mentions.parquet"):
        if r["author_id"] is not None:
            best.setdefault((r["mention_id"], r["target_id"]), r)
    ca, ct = Counter(r["author_id"] for r in best.values()), Counter(r["target_id"] for r in best.values())
    exp = {i: (ca[i], ct[i]) for i in set(ca) | set(ct) if i not in known}
    got = {r.id: (r.as_author, r.as_target) for r in graph_jobs.unresolved_accounts(spark, odd_dir).collect()}
    assert got == exp

    hist = defaultdict(list)
    for r in records:
        if r["id"] is not None:
            hist[(r["id"], r["name"])].append(_naive(r["fetched_at"]))
    latest = {}
    for r in records:
        if r["id"] is not None and (r["id"] not in latest or (r["fetched_at"], r["page_id"]) > (latest[r["id"]]["fetched_at"], latest[r["id"]]["page_id"])):
            latest[r["id"]] = r
    exp = {k: (min(v), max(v), latest[k[0]]["name"] == k[1]) for k, v in hist.items()}
    got = {(r.id, r.name): (r.first_seen, r.last_seen, r.current)
           for r in graph_jobs.user_name_history(spark, odd_dir).collect()}
    assert got == exp


def test_client_volume_daily(spark, odd_dir):
    posts = _one_per_id(brute.bronze(odd_dir))
    per = Counter((r["event_date"], r["source"]) for r in posts if r["event_date"] is not None)
    day = Counter(r["event_date"] for r in posts if r["event_date"] is not None)
    got = {(r.event_date, r.source): (r.posts, r.share) for r in ingest_jobs.client_volume_daily(spark, odd_dir).collect()}
    assert set(got) == set(per)
    for k, (n, share) in got.items():
        assert n == per[k] and abs(share - n / day[k[0]]) < 1e-12


def test_quarantine_by_reason_and_late_deliveries(spark, odd_dir):
    per = defaultdict(lambda: [0, set()])
    for m in brute.load(f"{odd_dir}/post_messages.parquet"):
        reason = brute.decode(m["body"])[0]
        if reason:
            e = per[(m["enqueued_time"].astimezone(timezone.utc).date(), reason)]
            e[0] += 1
            e[1].add(bytes(m["body"]))
    got = {(r.enqueue_date, r.reason): (r.messages, r.bodies)
           for r in ingest_jobs.quarantine_by_reason_daily(spark, odd_dir).collect()}
    assert got == {k: (v[0], len(v[1])) for k, v in per.items()}

    auth = defaultdict(lambda: [0, 0, None])
    for r in brute.bronze(odd_dir, keep=("enqueued_time",)):
        if r["author_id"] is None or r["event_ts"] is None:
            continue
        lag = (r["enqueued_time"] - r["event_ts"]).total_seconds()
        a = auth[r["author_id"]]
        a[0] += 1
        a[1] += lag > 3600
        a[2] = lag if a[2] is None else max(a[2], lag)
    got = {r.author_id: (r.deliveries, r.late, r.max_lag_seconds)
           for r in ingest_jobs.late_deliveries_by_author(spark, odd_dir).collect()}
    assert got.keys() == auth.keys()
    for k, (n, late, worst) in got.items():
        assert (n, late) == tuple(auth[k][:2]) and abs(worst - auth[k][2]) < 1e-6
