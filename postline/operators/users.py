"""User records from landed account lookup responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postline.schemas import USER_RECORD_SCHEMA
from postline.sources.api_pages import explode_records


def read_user_pages(pages: DataFrame) -> DataFrame:
    """One row per element of each response's data array; pages without data give none."""
    return explode_records(pages, "response", USER_RECORD_SCHEMA, keep=["page_id", "lookup", "fetched_at"])


def latest_records(records: DataFrame) -> DataFrame:
    """Per id its latest record: latest fetched_at, ties to the greater page_id."""
    latest = (records.where(F.col("id").isNotNull()).groupBy("id")
              .agg(F.max(F.struct("fetched_at", "page_id", "name", "username")).alias("_r")))
    return latest.select("id", F.col("_r.name").alias("name"), F.col("_r.username").alias("username"))


def normalized_handle(c: Column) -> Column:
    return F.lower(F.trim(c))


def by_handle(latest: DataFrame, handles: DataFrame) -> DataFrame:
    """Latest records whose username matches a handle, ignoring case and blanks."""
    wanted = handles.select(normalized_handle(F.col(handles.columns[0])).alias("_h")).distinct()
    return (latest.join(wanted, normalized_handle(F.col("username")) == F.col("_h"), "left_semi")
            .select("id", "name", "username"))


def by_id(latest: DataFrame, ids: DataFrame) -> DataFrame:
    """Latest records of the requested ids (exact string match), no cap."""
    wanted = ids.select(F.col(ids.columns[0]).cast("string").alias("id")).distinct()
    return latest.join(wanted, on="id", how="left_semi").select("id", "name", "username")


def name_history(records: DataFrame) -> DataFrame:
    """One row per (id, name) shown, with first/last sighting and whether it is current."""
    rows = records.where(F.col("id").isNotNull())
    hist = rows.groupBy("id", "name").agg(F.min("fetched_at").alias("first_seen"),
                                          F.max("fetched_at").alias("last_seen"))
    cur = latest_records(rows).select("id", F.col("name").alias("_cur"))
    return (hist.join(cur, on="id", how="left")
            .select("id", "name", "first_seen", "last_seen",
                    F.coalesce(F.col("name").eqNullSafe(F.col("_cur")), F.lit(False)).alias("current")))


def followed_accounts(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Accounts a feed rule follows: (id, rule_ids, tags) from any record whose
    username matches a rule handle (trimmed, lower-cased)."""
    handles = rules.select("rule_id", "tag", normalized_handle(F.col("username")).alias("_h"))
    ids = (records.where(F.col("id").isNotNull() & F.col("username").isNotNull())
           .select("id", normalized_handle(F.col("username")).alias("_h")).distinct())
    return (ids.join(handles, on="_h")
            .groupBy("id").agg(F.array_sort(F.collect_set("rule_id")).alias("rule_ids"),
                               F.array_sort(F.collect_set("tag")).alias("tags")))


def match_author_rules(posts: DataFrame, followed: DataFrame) -> DataFrame:
    """Posts written by a followed account, once each however many rules match.

    The followed table is small (rules are configuration), and adaptive
    execution broadcasts it at run time, so a prolific author is never
    shuffled into a single task.
    """
    return posts.join(followed.withColumnRenamed("id", "author_id"), on="author_id")
