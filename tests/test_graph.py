from collections import Counter, defaultdict

import numpy as np

from postline.operators import graph as Gr
from postline.plans import graph_jobs
from tests import brute


def mention_rows(folder):
    best = {}
    for r in brute.load(f"{folder}/mentions.parquet"):
        if r["author_id"] is None:
            continue
        key = (r["mention_id"], r["target_id"])
        if key not in best or r["author_id"] < best[key]["author_id"]:
            best[key] = r
    return list(best.values())


def default_seeds(folder, n=2):
    ids = defaultdict(set)
    for r in brute.load(f"{folder}/mentions.parquet"):
        ids[r["target_id"]].add(r["mention_id"])
    return [t for t, _ in sorted(ids.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:n]]


def test_in_degree(spark, odd_dir):
    exp = defaultdict(lambda: [0, set(), 0])
    for r in mention_rows(odd_dir):
        e = exp[r["target_id"]]
        e[0] += 1
        e[1].add(r["author_id"])
        e[2] += r["author_id"] == r["target_id"]
    expected = {t: (v[0], len(v[1]), v[2]) for t, v in exp.items()}
    got = {r.target_id: (r.mentions, r.authors, r.self_mentions)
           for r in graph_jobs.mention_in_degree(spark, odd_dir).collect()}
    assert got == expected


def test_mutual(spark, odd_dir):
    n = Counter((r["author_id"], r["target_id"]) for r in mention_rows(odd_dir) if r["author_id"] != r["target_id"])
    expected = {(a, b): (n[(a, b)], n[(b, a)]) for (a, b) in n if a < b and (b, a) in n}
    got = {(r.account_a, r.account_b): (r.a_to_b, r.b_to_a)
           for r in graph_jobs.mutual_mentions(spark, odd_dir).collect()}
    assert got == expected


def test_top_k_and_expand(spark, odd_dir):
    rows = mention_rows(odd_dir)
    by_target = defaultdict(list)
    for r in rows:
        by_target[r["target_id"]].append(r)
    topk = {t: sorted(v, key=lambda r: -r["mention_id"])[:10] for t, v in by_target.items()}
    got = {(r.target_id, r.rank): (r.mention_id, r.author_id)
           for r in graph_jobs.top_k_mentions(spark, odd_dir).collect()}
    assert got == {(t, i + 1): (r["mention_id"], r["author_id"]) for t, v in topk.items() for i, r in enumerate(v)}

    for distinct in (True, False):
        frontier = default_seeds(odd_dir)
        edges = []
        for hop in (1, 2):
            new = [(r["author_id"], t, hop) for t in frontier for r in topk.get(t, [])]
            edges += new
            frontier = [a for a, _, _ in new]
            if distinct:
                frontier = sorted(set(frontier))
        got = Counter(tuple(r) for r in graph_jobs.expand_mentions(
            spark, odd_dir, distinct_frontier=distinct).collect())
        assert got == Counter(edges)


def test_reach(spark, odd_dir):
    rows = mention_rows(odd_dir)
    seeds = default_seeds(odd_dir)
    hops = {s: 0 for s in seeds}
    frontier = list(seeds)
    h = 0
    while frontier:
        h += 1
        nxt = {r["author_id"] for r in rows if r["target_id"] in set(frontier)} - set(hops)
        for a in nxt:
            hops[a] = h
        frontier = list(nxt)
    got = {r.id: r.hops for r in graph_jobs.mention_reach(spark, odd_dir).collect()}
    assert got == hops


def test_pagerank(spark, odd_dir):
    rows = mention_rows(odd_dir)
    nodes = sorted({r["author_id"] for r in rows} | {r["target_id"] for r in rows})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    edges = {(r["author_id"], r["target_id"]) for r in rows if r["author_id"] != r["target_id"]}
    out = Counter(a for a, _ in edges)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, 0.15 / n) + 0.85 * sum(rank[idx[v]] for v in nodes if out[v] == 0) / n
        for a, b in edges:
            new[idx[b]] += 0.85 * rank[idx[a]] / out[a]
        if np.abs(new - rank).max() < 1e-15:
            rank = new
            break
        rank = new
    got = {r.id: r.rank for r in graph_jobs.mention_pagerank(spark, odd_dir).collect()}
    assert set(got) == set(nodes)
    for v in nodes:
        assert abs(got[v] - rank[idx[v]]) <= 1e-3 * rank[idx[v]]
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_components(spark, odd_dir):
    rows = mention_rows(odd_dir)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        a, b = find(r["author_id"]), find(r["target_id"])
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    expected = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.id: (r.component, r.size) for r in graph_jobs.mention_components(spark, odd_dir).collect()}
    assert got == expected


def test_components_long_chain(spark):
    # A made-up path graph: labels must travel the whole chain.
    n = 40
    rows = spark.createDataFrame([(i, f"v{i:03d}", f"v{i + 1:03d}") for i in range(n)],
                                 "mention_id bigint, author_id string, target_id string")
    got = {r.id: (r.component, r.size) for r in Gr.components(rows).collect()}
    assert got == {f"v{i:03d}": ("v000", n + 1) for i in range(n + 1)}


def test_users(spark, odd_dir):
    pages = brute.load(f"{odd_dir}/user_pages.parquet")
    import json
    records = []
    for p in pages:
        try:
            data = json.loads(p["response"]).get("data")
        except ValueError:
            data = None
        for d in data or []:
            records.append((p["page_id"], p["lookup"], p["fetched_at"], brute.as_string(d.get("id")),
                            brute.as_string(d.get("name")), brute.as_string(d.get("username"))))
    rows = [tuple(r) for r in graph_jobs.read_user_pages(spark, odd_dir).collect()]
    norm = Counter((a, b, c.replace(tzinfo=None) if c else c, d, e, f) for a, b, c, d, e, f in records)
    got = Counter((a, b, c.replace(tzinfo=None) if c else c, d, e, f) for a, b, c, d, e, f in rows)
    assert got == norm

    latest = {}
    for r in records:
        if r[3] is None:
            continue
        if r[3] not in latest or (r[2], r[0]) > (latest[r[3]][2], latest[r[3]][0]):
            latest[r[3]] = r
    handles = {(h["username"] or "").strip().lower() for h in brute.load(f"{odd_dir}/feed_rules.parquet")}
    exp = {i: (r[4], r[5]) for i, r in latest.items() if r[5] is not None and r[5].strip().lower() in handles}
    got = {r.id: (r.name, r.username) for r in graph_jobs.users_by_handle(spark, odd_dir).collect()}
    assert got == exp

    ids = set()
    for r in brute.load(f"{odd_dir}/mentions.parquet"):
        ids.update(x for x in (r["author_id"], r["target_id"]) if x is not None)
    exp = {i: (latest[i][4], latest[i][5]) for i in ids if i in latest}
    got = {r.id: (r.name, r.username) for r in graph_jobs.users_by_id(spark, odd_dir).collect()}
    assert got == exp
