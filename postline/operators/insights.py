"""Reports that relate posts, topics, accounts and feed rules to each other."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postline.functions.text import letter_tokens
from postline.operators import users as U
from postline.operators.theme_model import FEATURES, ThemeModel
from postline.session import run_dir

#: Hours of the baseline before each hour.
WEEK = 168
#: The most frequent words, from which themes are learned.
VOCABULARY = 20_000
#: Themes are learned from one of so many parts of the texts at a time.
PARTS = 5


def topic_spikes(gold: DataFrame, factor: float = 3, min_posts: int = 5) -> DataFrame:
    """Hours in which a topic has at least ``factor`` times its mean hourly posts of the week before.

    Hours without posts count as zero, so the week's sum is divided by all of
    its hours. Hours before the first full week of data are never listed.
    """
    hours = (gold.where("event_ts is not null and topic_detector is not null")
             .groupBy(F.col("topic_detector").alias("topic"), F.date_trunc("hour", "event_ts").alias("hour_start"))
             .agg(F.count("*").alias("posts")).withColumn("hour", F.floor(F.unix_timestamp("hour_start") / 3600)))
    week = Window.partitionBy("topic").orderBy("hour").rangeBetween(-WEEK, -1)
    before = F.coalesce(F.sum("posts").over(week), F.lit(0))
    return (hours.withColumn("before", before)
            .where((F.col("posts") >= min_posts) & (F.col("posts") * WEEK >= F.col("before") * factor)
                   & (F.col("hour") >= hours.agg(F.min("hour")).scalar() + WEEK))
            .select("topic", "hour_start", "posts", (F.col("before") / WEEK).alias("baseline")))


def accounts_to_follow(mentions: DataFrame, followed: DataFrame) -> DataFrame:
    """Accounts that are not followed but mentioned by authors who mention a followed one.

    followed: id. Each author counts once for an account, so a much-mentioned
    account is added up from partial counts.
    """
    pairs = mentions.where("author_id != target_id").select("author_id", "target_id").distinct()
    followed = followed.select(F.col("id").alias("target_id")).distinct()
    audience = pairs.join(followed, "target_id", "left_semi").select("author_id", F.lit(True).alias("listens")).distinct()
    counts = (pairs.join(followed, "target_id", "left_anti").join(audience, "author_id", "left")
              .groupBy(F.col("target_id").alias("id")).agg(F.count("listens").alias("audience"), F.count("*").alias("authors")))
    return counts.where("audience > 0")


def account_reputation(gold: DataFrame, latest: DataFrame) -> DataFrame:
    """Per account the gold posts of others that name it by its handle, by sentiment.

    latest: id, username. A handle is the letters, digits and underscores after
    an at-sign, in any case; one that several accounts hold counts for each.
    """
    handles = F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit("@([A-Za-z0-9_]+)"), F.lit(1)), F.lower))
    named = gold.select("author_id", "sentiment_analysis", F.explode(handles).alias("handle"))
    accounts = latest.select("id", U.normalized_handle(F.col("username")).alias("handle"))
    posts = named.join(accounts, "handle").where(F.col("id") != F.col("author_id"))
    counts = {"posts": F.count("*")} | {name: F.count_if(F.col("sentiment_analysis") == label) for name, label in (
        ("positive", "POS"), ("negative", "NEG"), ("neutral", "NEU"))}
    # one row for each author first, so that a much-named account's authors are counted without a set
    by_author = posts.groupBy("id", "author_id").agg(*(count.alias(name) for name, count in counts.items()))
    return by_author.groupBy("id").agg(F.sum("posts").alias("posts"), F.count("*").alias("authors"),
                                       *(F.sum(name).alias(name) for name in ("positive", "negative", "neutral")))


def message_fates(parsed: DataFrame) -> DataFrame:
    """Per arrival day, how many messages reached gold and at which step the others dropped out.

    parsed: enqueued_time, accepted, author_id, created_at, id. The fates are
    rejected, no_key, merged (another post has the same key and a smaller id),
    repeat (the post had arrived before) and gold.
    """
    # the days of one post suffice: its first day holds the one message that counts
    days = parsed.groupBy(F.to_date("enqueued_time").alias("ingest_date"), "accepted", "author_id", "created_at", "id").agg(
        F.count("*").alias("n"))
    keyed = F.col("accepted") & F.col("author_id").isNotNull() & F.col("created_at").isNotNull()
    kept = days.where(keyed).groupBy("author_id", "created_at").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "ingest_date")).alias("first"))
    judged = days.where(keyed).join(kept, ["author_id", "created_at"])
    same, gold = F.col("id").eqNullSafe(F.col("first.id")), F.col("ingest_date") == F.col("first.ingest_date")
    arrived = F.when(same & gold, 1).otherwise(0)

    def fates(rows: DataFrame, **counts) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(fate).alias("fate"), n.cast("long").alias("messages")) for fate, n in counts.items()))
        return rows.select("ingest_date", F.inline(pairs))
    n = F.col("n")
    all_fates = fates(judged, merged=F.when(~same, n).otherwise(0), repeat=F.when(same, n - arrived).otherwise(0), gold=arrived).unionByName(
        fates(days.where(~keyed), rejected=F.when(~F.col("accepted"), n).otherwise(0), no_key=F.when(F.col("accepted"), n).otherwise(0)))
    return all_fates.where("messages > 0").groupBy("ingest_date", "fate").agg(F.sum("messages").alias("messages"))


def rule_match_rate(messages: DataFrame, posts: DataFrame, followed: DataFrame, rules: DataFrame) -> DataFrame:
    """Per feed rule and day: the posts it matched and their share of all messages that arrived.

    messages, posts: enqueued_time; followed: id, rule_ids. Rules without a
    match are listed for every day with messages.
    """
    day = F.to_date("enqueued_time").alias("ingest_date")
    totals = messages.groupBy(day).agg(F.count("*").alias("bus_messages"))
    matched = (U.match_author_rules(posts.select("author_id", day), followed.select("id", "rule_ids"))
               .groupBy("ingest_date", "rule_ids").agg(F.count("*").alias("n"))
               .select("ingest_date", "n", F.explode("rule_ids").alias("rule_id"))
               .groupBy("ingest_date", "rule_id").agg(F.sum("n").alias("n")))
    every = rules.agg(F.collect_set("rule_id")).scalar()
    posts_of_rule = F.coalesce("n", F.lit(0))
    return (totals.select("*", F.explode(every).alias("rule_id")).join(matched, ["ingest_date", "rule_id"], "left")
            .select("rule_id", "ingest_date", posts_of_rule.alias("posts"), "bus_messages",
                    (posts_of_rule / F.col("bus_messages")).alias("share")))


def discover_themes(posts: DataFrame, themes: int = 12, words: int = 10, least_posts: int = 5, seed: int = 7) -> DataFrame:
    """Themes learned from the words of posts: typical words, and the posts whose main theme each is.

    posts: text_en. Words of three letters or more count, common English ones
    aside. Equal texts are learned from once, so that replays and spam do not make a theme,
    but every post is counted. Posts without such words have no theme.
    """
    spark, folder = posts.sparkSession, run_dir(posts.sparkSession, "themes")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")
    words_of = F.filter(letter_tokens(F.coalesce("text_en", F.lit(""))), lambda w: F.length(w) > 2)
    texts = posts.groupBy(words_of.alias("tokens")).agg(F.count("*").alias("n"))
    cleaned = stored(StopWordsRemover(inputCol="tokens", outputCol="words").transform(texts).where(F.size("words") > 0), "words")
    frequent = cleaned.select("tokens", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = [row.word for row in frequent.where(F.col("n") >= least_posts).orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()]
    if not vocabulary:
        return spark.createDataFrame([], "theme int, words array<string>, posts long")
    counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="features")
    part = F.pmod(F.xxhash64("tokens"), F.lit(PARTS)).alias("part")
    counter.transform(cleaned).select("n", "features", part).write.partitionBy("part").parquet(f"{folder}/counted")
    counted = spark.read.schema(f"n long, {FEATURES}, part int").parquet(f"{folder}/counted")
    sizes = counted.groupBy("part").count().orderBy("part").collect()
    parts = [(counted.where(F.col("part") == number), size) for number, size in sizes]
    model = ThemeModel(len(vocabulary), themes, seed).fit(parts, steps=30)
    described = spark.createDataFrame([(theme, [vocabulary[i] for i in typical]) for theme, typical in enumerate(model.typical_words(words))],
                                      "theme int, words array<string>")
    return described.join(model.sizes(counted), "theme").select("theme", "words", "posts")
