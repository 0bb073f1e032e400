"""Mention graph and user lookup jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.operators import graph as Gr
from postline.operators import users as U
from postline.plans.layers import Layers
from postline.session import run_dir
from postline.sinks.tables import overwrite_table


def _mentions(spark, data_dir) -> DataFrame:
    return Layers(spark, data_dir).table("mentions")


def _seeds(spark: SparkSession, mentions: DataFrame, seeds: list[str] | None) -> DataFrame:
    if seeds is None:
        return Gr.default_seeds(mentions)
    return spark.createDataFrame([(s,) for s in seeds], "id string")


def _records(spark, data_dir) -> DataFrame:
    return U.read_user_pages(Layers(spark, data_dir).table("user_pages"))


def mention_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions received, distinct mentioning accounts and self-mentions per account."""
    return Gr.in_degree(Gr.mention_rows(_mentions(spark, data_dir)))


def mutual_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of accounts that mention each other, with counts each way."""
    return Gr.mutual_pairs(Gr.mention_rows(_mentions(spark, data_dir)))


def mention_reach(spark: SparkSession, data_dir: str, seeds: list[str] | None = None) -> DataFrame:
    """Every account with a mention chain to the seeds, with its shortest chain length."""
    mentions = _mentions(spark, data_dir)
    return Gr.reach(Gr.mention_rows(mentions), _seeds(spark, mentions, seeds))


def mention_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of every account in the mention graph."""
    return Gr.pagerank(Gr.mention_rows(_mentions(spark, data_dir)))


def mention_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of accounts, labelled by their smallest id, with sizes."""
    return Gr.components(Gr.mention_rows(_mentions(spark, data_dir)))


def top_k_mentions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each mentioned account's k newest mentions."""
    return Gr.top_k_mentions(Gr.mention_rows(_mentions(spark, data_dir)), k)


def mentions_of_accounts(spark: SparkSession, data_dir: str, targets: list[str] | None = None,
                         k: int = 10) -> DataFrame:
    """Who mentioned each target, up to k newest mentions per target."""
    mentions = _mentions(spark, data_dir)
    return Gr.newest_mentions_of(mentions, _seeds(spark, mentions, targets), k)


def expand_mentions(spark: SparkSession, data_dir: str, seeds: list[str] | None = None, hops: int = 2,
                    k: int = 10, distinct_frontier: bool = True) -> DataFrame:
    """Edges found walking mentions backwards from the seeds, with their hop."""
    mentions = _mentions(spark, data_dir)
    return Gr.expand(mentions, _seeds(spark, mentions, seeds), hops, distinct_frontier, k)


def mention_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct authors and distinct targets of the expanded mention edges."""
    return Gr.endpoints(expand_mentions(spark, data_dir))


def read_user_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user record returned in the landed lookup pages."""
    return _records(spark, data_dir)


def user_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest user record of every account on the expanded mention edges."""
    edges = expand_mentions(spark, data_dir)
    return U.by_id(U.latest_records(_records(spark, data_dir)), Gr.endpoint_ids(edges))


def users_by_handle(spark: SparkSession, data_dir: str, handles: list[str] | None = None) -> DataFrame:
    """Latest user records matching handles (default: the feed rules' usernames)."""
    if handles is None:
        wanted = Layers(spark, data_dir).table("feed_rules").select("username")
    else:
        wanted = spark.createDataFrame([(h,) for h in handles], "username string")
    return U.by_handle(U.latest_records(_records(spark, data_dir)), wanted)


def users_by_id(spark: SparkSession, data_dir: str, ids: list[str] | None = None) -> DataFrame:
    """Latest user records of the ids (default: every account in mentions)."""
    if ids is None:
        wanted = Gr.endpoint_ids(_mentions(spark, data_dir))
    else:
        wanted = spark.createDataFrame([(i,) for i in ids], "id string")
    return U.by_id(U.latest_records(_records(spark, data_dir)), wanted)


def capped_ids(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n smallest distinct author ids, for a lookup that takes at most n per call."""
    return Gr.cap_ids(_mentions(spark, data_dir).select("author_id"), n)


def unresolved_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts in mentions that no lookup returned, with their mention counts."""
    rows = Gr.mention_rows(_mentions(spark, data_dir))
    roles = rows.select(F.explode(F.array(
        F.struct(F.col("author_id").alias("id"), F.lit(1).alias("a"), F.lit(0).alias("t")),
        F.struct(F.col("target_id").alias("id"), F.lit(0).alias("a"), F.lit(1).alias("t")))).alias("r"))
    counts = roles.groupBy(F.col("r.id").alias("id")).agg(
        F.sum("r.a").cast("bigint").alias("as_author"), F.sum("r.t").cast("bigint").alias("as_target"))
    known = _records(spark, data_dir).select("id").where(F.col("id").isNotNull())
    return counts.join(known, on="id", how="left_anti")


def user_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every display name each account has shown, with first and last sighting."""
    return U.name_history(_records(spark, data_dir))


def followed_accounts_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts by accounts a feed rule follows, with the matching rules and tags."""
    layers = Layers(spark, data_dir)
    followed = U.followed_accounts(_records(spark, data_dir), layers.table("feed_rules"))
    posts = layers.bronze().select("id", "author_id", "created_at", "text")
    return U.match_author_rules(posts, followed).select("id", "author_id", "created_at", "text", "rule_ids", "tags")


def mention_graph_build(spark: SparkSession, data_dir: str, seeds: list[str] | None = None,
                        out_dir: str | None = None) -> DataFrame:
    """Build the two-hop edge table and its user dimension, replacing both tables.

    Tables are written under ``out_dir`` (default: a new folder under the
    shared checkpoint folder); the edge table is read back as the result.
    """
    out_dir = out_dir or run_dir(spark, "mention-graph")
    edges = expand_mentions(spark, data_dir, seeds=seeds)
    overwrite_table(edges, f"{out_dir}/user_mentions")
    written = spark.read.parquet(f"{out_dir}/user_mentions")
    dim = U.by_id(U.latest_records(_records(spark, data_dir)), Gr.endpoint_ids(written))
    overwrite_table(dim, f"{out_dir}/dim_users")
    return written
