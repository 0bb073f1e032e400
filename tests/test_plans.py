"""Plan shapes that matter at scale, checked on the physical plans."""

import pytest

from postline.operators import gold as G
from postline.operators import graph as Gr
from postline.operators import metrics as M
from postline.plans import dashboards, graph_jobs, ingest_jobs
from postline.plans.layers import Layers
from postline.schemas import GOLD_KEY
from postline.sinks.tables import insert_if_absent
from postline.sources.tables import scan_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [ingest_jobs.translate_text, ingest_jobs.classify_topic, dashboards.author_sentiment_lexicon,
                                 dashboards.sentiment_summary, ingest_jobs.top_model_labels])
def test_default_backends_stay_in_the_jvm(spark, odd_dir, job):
    plan = _plan(job(spark, odd_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


ALL_BATCH = [ingest_jobs.unseen_posts, ingest_jobs.key_collisions, ingest_jobs.replay_report, ingest_jobs.rule_tag_volume,
             ingest_jobs.top_hashtags_daily, ingest_jobs.author_burst_sessions, dashboards.author_dashboard_refresh,
             dashboards.volume_dashboard_refresh, dashboards.topic_trend_daily, graph_jobs.followed_accounts_feed,
             graph_jobs.mutual_mentions, graph_jobs.expand_mentions, graph_jobs.user_dimension,
             graph_jobs.unresolved_accounts, ingest_jobs.heavy_hitter_authors, dashboards.author_posts]


@pytest.mark.parametrize("job", ALL_BATCH)
def test_no_cartesian_products(spark, odd_dir, job):
    plan = _plan(job(spark, odd_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_author_filter_reaches_the_scan(spark, odd_dir, scratch):
    path = f"{scratch}/gold"
    insert_if_absent(Layers(spark, odd_dir).gold(), path, GOLD_KEY, partition_by=["event_date"])
    plan = _plan(M.filter_author(scan_table(spark, path), "7", "POS"))
    assert "PushedFilters: [IsNotNull(author_id), IsNotNull(sentiment_analysis), EqualTo(author_id,7)" in plan


def test_dedup_combines_before_the_shuffle(spark, odd_dir):
    plan = _plan(G.first_per_key(Layers(spark, odd_dir).bronze()))
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning(author_id")
    plan = _plan(G.latest_model_labels(Layers(spark, odd_dir).table("model_outputs")))
    assert "partial_max" in plan


def test_top_k_is_cut_before_the_shuffle(spark, odd_dir):
    rows = Gr.mention_rows(Layers(spark, odd_dir).table("mentions"))
    plan = _final_plan(Gr.top_k_mentions(rows, 10))
    # The tree prints parents first: the partial limit sits below the shuffle by target.
    assert plan.index("row_number(), 10, Partial") > plan.index("Exchange hashpartitioning(target_id")
    assert plan.index("row_number(), 10, Final") < plan.index("Exchange hashpartitioning(target_id")
