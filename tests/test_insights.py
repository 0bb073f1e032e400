"""Reports on invented posts whose answer is known beforehand."""

import random
from datetime import datetime, timedelta

from postline.operators import insights

START = datetime(2026, 10, 1)


def test_spikes_compare_the_limit_without_rounding(spark):
    # one post an hour for a week in one topic, so the baseline of hour 168 is exactly 1
    rows = [(START + timedelta(hours=h), "steady") for h in range(168)]
    rows += [(START + timedelta(hours=168), "steady")] * 5 + [(START + timedelta(hours=167), "early")] * 9
    rows += [(START + timedelta(hours=400), "late")] * 5 + [(None, "steady")] * 9 + [(START, None)]
    gold = spark.createDataFrame(rows, "event_ts timestamp, topic_detector string")
    found = {(r.topic, r.hour_start, r.posts, r.baseline) for r in insights.topic_spikes(gold, factor=5).collect()}
    assert found == {("steady", START + timedelta(hours=168), 5, 1.0), ("late", START + timedelta(hours=400), 5, 0.0)}
    assert {r.topic for r in insights.topic_spikes(gold, factor=5.01).collect()} == {"late"}
    assert insights.topic_spikes(gold.where("false")).count() == 0


def test_planted_themes_are_found_again(spark):
    dice = random.Random(4)
    planted = ["goal match league referee striker".split(), "oven flour butter recipe dough".split(), "orbit rocket launch crater comet".split()]
    rows = [(" ".join(dice.choices(planted[i % 3], k=12)) + " the and",) for i in range(300)] + [(None,), ("",), ("the of",)]
    posts = spark.createDataFrame(rows, "text_en string").repartition(3)
    themes = insights.discover_themes(posts, themes=3, words=5).collect()
    assert {frozenset(t.words) for t in themes} == set(map(frozenset, planted))
    assert [t.posts for t in themes] == [100] * 3
    assert themes == insights.discover_themes(posts, themes=3, words=5).collect()
    assert insights.discover_themes(posts.where("false")).count() == 0
