"""Jobs that relate posts, topics, accounts and feed rules to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postline.operators import ingest, insights
from postline.operators import users as U
from postline.plans.layers import Layers


def topic_spikes(spark: SparkSession, data_dir: str, factor: float = 3, min_posts: int = 5) -> DataFrame:
    """Hours in which a topic drew far more gold posts than in the week before."""
    return insights.topic_spikes(Layers(spark, data_dir).gold(columns=["event_ts"]), factor, min_posts)


def accounts_to_follow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that the people who mention followed accounts also mention."""
    layers = Layers(spark, data_dir)
    latest = U.latest_records(U.read_user_pages(layers.table("user_pages")))
    followed = U.by_handle(latest, layers.table("feed_rules").select("username"))
    return insights.accounts_to_follow(layers.table("mentions"), followed)


def account_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How others' gold posts talk about an account that they name by its handle."""
    layers = Layers(spark, data_dir)
    latest = U.latest_records(U.read_user_pages(layers.table("user_pages")))
    return insights.account_reputation(layers.gold(columns=["text"]), latest)


def message_fate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every bus message ended: in gold, or at the step that dropped it."""
    parsed = ingest.parse_messages(Layers(spark, data_dir).messages())
    accepted = F.col(ingest.REASON).isNull()
    post = F.col("_envelope.data")
    return insights.message_fates(parsed.select("enqueued_time", accepted.alias("accepted"), *(
        F.when(accepted, post[name]).alias(name) for name in ("author_id", "created_at", "id"))))


def rule_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the bus each feed rule carries, day by day."""
    layers = Layers(spark, data_dir)
    rules = layers.table("feed_rules")
    followed = U.followed_accounts(U.read_user_pages(layers.table("user_pages")), rules)
    return insights.rule_match_rate(layers.messages(), layers.bronze(keep=["enqueued_time"]), followed, rules)


def discover_themes(spark: SparkSession, data_dir: str, themes: int = 12, seed: int = 7) -> DataFrame:
    """Themes found in the translated posts, with typical words and sizes."""
    return insights.discover_themes(Layers(spark, data_dir).silver(), themes, seed=seed)
