import random
import string

import pytest
from pyspark.sql import functions as F

from postline.functions.lookup import HashedTable, TooLarge
from postline.operators.lexicon import classify
from postline.operators.translate import translate
from postline.plans.layers import Layers


def test_hashed_table_finds_every_key(spark):
    # Made-up dictionary: random words in two groups, plus keys that are absent.
    rng = random.Random(7)
    words = {"".join(rng.choice(string.ascii_lowercase + "éñü") for _ in range(rng.randint(1, 9))) for _ in range(5000)}
    rows = [(g, w, f"{g}:{w}") for g in ("a", "b") for w in sorted(words)]
    df = spark.createDataFrame(rows, "g string, k string, v string")
    table = HashedTable.from_frame(df, "g", "k", ["v"], "string", 100_000, lambda rs: rs[0]["v"])
    probes = spark.createDataFrame([(g, w) for g, w, _ in rows[::7]] + [("a", "not-a-word"), ("c", "x"), (None, "x")],
                                   "g string, k string")
    got = {(r.g, r.k): r.v for r in probes.select("g", "k", table.lookup(F.col("g"), F.col("k")).alias("v")).collect()}
    for (g, k), v in got.items():
        assert v == (f"{g}:{k}" if g in ("a", "b") and k in words else None)


def test_hashed_table_checks_its_size(spark):
    df = spark.createDataFrame([(str(i), str(i)) for i in range(20)], "k string, v string")
    with pytest.raises(TooLarge):
        HashedTable.from_frame(df, None, "k", ["v"], "string", 10, lambda rs: rs[0]["v"])


def test_join_fallback_equals_hash_table(spark, odd_dir):
    layers = Layers(spark, odd_dir)
    bronze = layers.bronze().select("id", "lang", "text")
    inline = translate(bronze, layers.table("word_map"))
    joined = translate(bronze, layers.table("word_map"), max_inline_words=1)
    a = sorted((r.id, r.text_en) for r in inline.collect())
    b = sorted((r.id, r.text_en) for r in joined.collect())
    assert a == b


def test_each_label_is_scored_once(spark):
    # Made-up lexicon and posts; the doubled row counts once, a word counts as often as it occurs.
    lexicon = spark.createDataFrame([
        ("sentiment", "POS", "good", 2), ("sentiment", "POS", "good", 2), ("sentiment", "NEG", "bad", 3), ("topic", "food", "bread", 1),
        ("topic", "sport", "ball", 1), ("topic", "sport", "bread", -1)], "task string, label string, word string, weight int")
    posts = spark.createDataFrame([(1, "Good good bad bread"), (2, "bad ball, bread"), (3, "good ball"), (4, "none"), (5, None)],
                                  "id long, text_en string")
    labelled = classify(posts, lexicon)
    assert [tuple(r)[2:] for r in labelled.orderBy("id").collect()] == [
        ("POS", "neutral", "food"), ("NEG", "neutral", "food"), ("POS", "neutral", "sport"), ("NEU", "neutral", "other"), (None, None, None)]
    plan = labelled._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("aggregate(") == 4
