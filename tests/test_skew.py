"""Hot keys: one post id with a third of all deliveries and one account with a
third of all posts (made-up rows).  Results stay exact, and the aggregates on
the hot keys are pre-aggregated before their shuffle."""

from __future__ import annotations

import datetime as dt
import os

from postlens import schemas
from postlens.operators.posts import first_arrivals
from postlens.plans import profiles

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _skewed(spark, root):
    rows = []
    for i in range(3000):  # the hot post: delivered 3000 times, the first at T0
        t = T0 + dt.timedelta(seconds=i)
        rows.append((7, T0, t, 42, "en", "hot post", None, None, None, None))
    for i in range(6000):  # ordinary posts, a third of them by the hot account
        t = T0 + dt.timedelta(minutes=i)
        rows.append((1000 + i, t, t + dt.timedelta(seconds=3), 42 if i % 3 == 0 else i, "en", f"post {i}",
                     None, None, None, None))
    df = spark.createDataFrame(rows, schemas.STATUSES).repartition(8)
    df.write.parquet(os.path.join(root, "statuses.parquet"))
    return df


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_post_and_hot_account(spark, scratch_dir):
    root = os.path.join(scratch_dir, "tables")
    rows = _skewed(spark, root)
    firsts = first_arrivals(rows)
    hot = firsts.where("post_id = 7").collect()
    assert len(hot) == 1 and hot[0].received_at == T0
    assert firsts.count() == 6001
    plan = _plan(firsts)
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning(post_id")

    lateness = {r.day: r for r in profiles.arrival_lateness(spark, root).collect()}
    assert sum(r.n_redelivered for r in lateness.values()) == 2999
    assert sum(r.n_rows for r in lateness.values()) == 9000

    activity = {r.user_id: r for r in profiles.user_activity(spark, root).collect()}
    assert activity[42].n_posts == 2001 and activity[42].n_rows == 5000
    plan = _plan(profiles.user_activity(spark, root))
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning(user_id")
