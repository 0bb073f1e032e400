"""Mention graph: edges are "author_id mentions target_id".

Lookups return the same mention again and again, so every job starts from
``mention_rows``: one row per (mention_id, target_id) with a known author.
Heavily mentioned accounts are expected; per-target work is either a
partial aggregate or a per-target top-k that Spark cuts map-side
(WindowGroupLimit) before the shuffle.

Iterative jobs (reach, PageRank, components) run one join/aggregate per
round and cut the lineage with a reliable checkpoint after every round, so
plans stay small and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postline.session import run_dir, shared_dir


def mention_rows(mentions: DataFrame) -> DataFrame:
    """One row per (mention_id, target_id) with a non-null author."""
    known = mentions.where(F.col("author_id").isNotNull())
    return (known.groupBy("mention_id", "target_id")
            .agg(F.min("author_id").alias("author_id"), F.min("created_at").alias("created_at"))
            .select("mention_id", "author_id", "target_id", "created_at"))


def default_seeds(mentions: DataFrame, n: int = 2) -> DataFrame:
    """The n targets with the most distinct mention ids, ties to the smaller id."""
    counts = mentions.groupBy("target_id").agg(F.countDistinct("mention_id").alias("_n"))
    return (counts.orderBy(F.col("_n").desc(), F.col("target_id").asc()).limit(n)
            .select(F.col("target_id").alias("id")))


def in_degree(rows: DataFrame) -> DataFrame:
    return rows.groupBy("target_id").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.countDistinct("author_id").alias("authors"),
        F.count_if(F.col("author_id") == F.col("target_id")).cast("bigint").alias("self_mentions"))


def mutual_pairs(rows: DataFrame) -> DataFrame:
    """Unordered pairs mentioning each other, with the count each way."""
    directed = (rows.where(F.col("author_id") != F.col("target_id"))
                .groupBy("author_id", "target_id").agg(F.count(F.lit(1)).alias("n")))
    fwd = directed.where(F.col("author_id") < F.col("target_id")).alias("f")
    back = directed.where(F.col("author_id") > F.col("target_id")).alias("b")
    joined = fwd.join(back, (F.col("f.author_id") == F.col("b.target_id")) &
                      (F.col("f.target_id") == F.col("b.author_id")))
    return joined.select(F.col("f.author_id").alias("account_a"), F.col("f.target_id").alias("account_b"),
                         F.col("f.n").alias("a_to_b"), F.col("b.n").alias("b_to_a"))


def top_k_mentions(rows: DataFrame, k: int = 10) -> DataFrame:
    """Per target, its k mentions with the largest mention_id (rank 1 = newest)."""
    w = Window.partitionBy("target_id").orderBy(F.col("mention_id").desc())
    ranked = rows.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("target_id", "rank", "mention_id", "author_id")


def mentions_of(top_k: DataFrame, targets: DataFrame) -> DataFrame:
    """Edges (author_id, target_id) of the top-k mentions of the given targets.

    ``targets`` has one column ``id``; a target listed twice gives its edges twice.
    """
    return (top_k.join(targets.select(F.col("id").alias("target_id")), on="target_id")
            .select("author_id", "target_id"))


def newest_mentions_of(mentions: DataFrame, targets: DataFrame, k: int = 10) -> DataFrame:
    """``mentions_of`` straight from the raw mentions: only those of the targets are deduplicated and ranked."""
    asked = mentions.join(targets.select(F.col("id").alias("target_id")), on="target_id", how="left_semi")
    return mentions_of(top_k_mentions(mention_rows(asked), k), targets)


def expand(mentions: DataFrame, seeds: DataFrame, hops: int = 2, distinct_frontier: bool = True,
           k: int = 10) -> DataFrame:
    """Walk mentions backwards from the seeds for ``hops`` hops.

    Hop 1 is the top-k mentions of the seeds; the frontier of the next hop is
    the authors of the last hop's edges (distinct, or one entry per edge).
    There is no visited set, so earlier accounts may come back. Every hop is
    stored, so that the frontier's real size decides how it is joined: a
    small one is broadcast, and the mentions are filtered where they are read.
    """
    def stored(df: DataFrame) -> DataFrame:
        path = run_dir(df.sparkSession, "mention-hop")
        df.write.parquet(path)
        return df.sparkSession.read.parquet(path)

    frontier, found = stored(seeds.select("id")), []
    for hop in range(1, hops + 1):
        if distinct_frontier:
            frontier = frontier.distinct()
        found.append(stored(newest_mentions_of(mentions, frontier, k).withColumn("hop", F.lit(hop))))
        frontier = found[-1].select(F.col("author_id").alias("id"))
    return reduce(DataFrame.unionByName, found)


def endpoints(edges: DataFrame) -> DataFrame:
    authors = edges.select(F.lit("author").alias("role"), F.col("author_id").alias("id"))
    targets = edges.select(F.lit("target").alias("role"), F.col("target_id").alias("id"))
    return authors.unionByName(targets).distinct()


def endpoint_ids(edges: DataFrame) -> DataFrame:
    return (edges.select(F.explode(F.array("author_id", "target_id")).alias("id"))
            .where(F.col("id").isNotNull()).distinct())


def cap_ids(ids: DataFrame, n: int = 100) -> DataFrame:
    """The n smallest distinct ids in string order (a bounded, ordered lookup slice)."""
    col = ids.columns[0]
    return (ids.where(F.col(col).isNotNull()).select(F.col(col).alias("id"))
            .distinct().orderBy("id").limit(n))


def _checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a round in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def reach(rows: DataFrame, seeds: DataFrame) -> DataFrame:
    """Every account with a chain of mentions to a seed, with its shortest hop count.

    Breadth-first: each round joins the newest frontier to the distinct edges
    by target and keeps authors not reached before. Runs until nothing new
    is added, with no cap on depth or mentions per account.
    """
    edges = _checkpoint(rows.select("author_id", "target_id").distinct())
    reached = _checkpoint(seeds.select(F.col("id"), F.lit(0).alias("hops")).distinct())
    frontier = reached
    for hop in count(1):
        cand = (edges.join(frontier.select(F.col("id").alias("target_id")), on="target_id")
                .select(F.col("author_id").alias("id")).distinct())
        new = cand.join(reached.select("id"), on="id", how="left_anti").withColumn("hops", F.lit(hop))
        new = _checkpoint(new)
        if new.isEmpty():
            break
        reached = _checkpoint(reached.unionByName(new))
        frontier = new
    return reached


def pagerank(rows: DataFrame, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """PageRank over distinct non-self edges; dangling mass spreads uniformly.

    rank(v) = (1-d)/N + d * (sum_{u->v} rank(u)/out(u) + sum_{dangling u} rank(u)/N).
    Power iteration until no rank changes by more than ``tol`` relative.
    Each round is one join plus aggregate (checkpointed) and one small
    aggregate for the dangling mass and the largest change.
    """
    nodes = rows.select(F.explode(F.array("author_id", "target_id")).alias("id")).distinct()
    pairs = rows.where(F.col("author_id") != F.col("target_id")).select(
        F.col("author_id").alias("src"), F.col("target_id").alias("dst")).distinct()
    out_deg = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    edges = _checkpoint(pairs.join(out_deg, on="src").select("src", "dst", (1.0 / F.col("deg")).alias("w")))
    state = _checkpoint(nodes.join(out_deg.select(F.col("src").alias("id"), F.lit(True).alias("has_out")),
                                   on="id", how="left")
                        .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    n = state.count()
    if n == 0:
        return state.select("id", F.lit(0.0).alias("rank"))
    state = _checkpoint(state.withColumn("rank", F.lit(1.0 / n)))
    dangling_of = F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0))
    dangling = state.agg(dangling_of).first()[0] or 0.0
    while True:
        contrib = (edges.join(state.select(F.col("id").alias("src"), "rank"), on="src")
                   .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = _checkpoint(state.join(contrib, on="id", how="left").select(
            "id", "has_out", (F.lit(base) + damping * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old")))
        stats = new.agg(dangling_of, F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old"))).first()
        dangling, change = stats[0] or 0.0, stats[1] or 0.0
        state = new.drop("old")
        if change < tol:
            break
    return state.select("id", "rank")


def connected(edges: DataFrame) -> DataFrame:
    """Connected components of undirected edges (a, b): one row (id, component) per node.

    component is the smallest id that a node can reach. Each node starts with
    its own id as label; every round it takes the smallest label among itself
    and its neighbours, then jumps to its label's label. Ends when no label
    changes. Labels are stored before the jump, so both sides of that join
    are plain exchanges, and Spark splits the partition of a label that most
    nodes share.
    """
    nodes = edges.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    both = _checkpoint(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
                       .where(F.col("a") != F.col("b")).distinct())
    labels = _checkpoint(nodes.withColumn("label", F.col("id")))
    while True:
        via = (both.join(labels.withColumnRenamed("id", "a"), on="a")
               .select(F.col("b").alias("id"), F.col("label"), F.lit(None).cast(labels.schema["label"].dataType).alias("old")))
        best = _checkpoint(labels.withColumn("old", F.col("label")).unionByName(via)
                           .groupBy("id").agg(F.min("label").alias("label"), F.max("old").alias("old")))
        if best.where(F.col("label") != F.col("old")).isEmpty():
            return labels.withColumnRenamed("label", "component")
        labels = _checkpoint(
            best.join(best.select(F.col("id").alias("label"), F.col("label").alias("further")), on="label")
            .select("id", F.col("further").alias("label")))


def components(rows: DataFrame) -> DataFrame:
    """Connected components of the undirected mention graph, with each component's node count."""
    found = connected(rows.select(F.col("author_id").alias("a"), F.col("target_id").alias("b")))
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return found.join(sizes, on="component").select("id", "component", "size")
