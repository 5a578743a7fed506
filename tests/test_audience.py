"""Funnels, shared audiences and volume alerts against plain Python on small made-up events."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

from eventcurate.operators.audience import recommend_topics, topic_overlap, user_funnel
from eventcurate.operators.metrics import volume_alerts
from eventcurate.plans import audience

STEPS = ["view", "click", "vote"]


def test_funnel_follows_the_order_of_events_ties_included(spark):
    draw = random.Random(5)
    start = dt.datetime(2025, 3, 1, 20)
    rows = [(draw.choice([None, *range(40)]), draw.choice([*STEPS, "other"]), start + dt.timedelta(hours=draw.randint(0, 9))) for _ in range(300)]
    rows += [(99, kind, start) for kind in reversed(STEPS)]
    want = defaultdict(int)
    for user in {r[0] for r in rows} - {None}:
        own = sorted((at, STEPS.index(kind)) for u, kind, at in rows if u == user and kind in STEPS)
        firsts = [at for at, k in own if k == 0]
        reached = 0
        for at, k in own:  # sorted by time, then step: equal times may follow each other
            reached += k == reached
        for step in range(reached):
            want[firsts[0].date(), step + 1] += 1
    got = {(r["day"], r["step"]): r["users"] for r in user_funnel(spark.createDataFrame(rows, "user_id long, event_type string, event_ts timestamp"), STEPS, 3).collect()}
    assert {k: n for k, n in got.items() if n} == dict(want)
    assert len(got) == 3 * len({day for day, _ in want})


def test_overlap_counts_common_users(spark):
    draw = random.Random(6)
    rows = [(draw.choice([None, *range(30)]), draw.choice([None, "a", "A", "é", "b ", "b", "z"])) for _ in range(150)]
    topics = defaultdict(set)
    for user, topic in rows:
        if user is not None and topic is not None:
            topics[topic].add(user)
    want = {(a, b): (len(topics[a]), len(topics[b]), len(topics[a] & topics[b]))
            for a, b in combinations(sorted(topics, key=str.encode), 2) if topics[a] & topics[b]}
    got = topic_overlap(spark.createDataFrame(rows, "user_id long, subreddit string")).collect()
    assert {(r["topic_a"], r["topic_b"]): (r["users_a"], r["users_b"], r["shared"]) for r in got} == want


def test_recommendations_rank_new_topics_by_shared_audience(spark):
    draw = random.Random(7)
    names = ["a", "A", "é", "b ", "b", "z" * 3000, "z" * 3000 + "y"]  # made-up topics, two with very long names
    rows = [(draw.choice([None, *range(25)]), draw.choice([None, *names])) for _ in range(70)]
    # Topics that only the same two users share have equal scores.
    rows += [(user, topic) for user in (101, 102) for topic in ("tie 2", "tie 1", "a")]
    topics, own = defaultdict(set), defaultdict(set)
    for user, topic in rows:
        if user is not None and topic is not None:
            topics[topic].add(user)
            own[user].add(topic)
    want = {}
    for user, mine in own.items():
        scores = {t: sum(len(topics[t] & topics[o]) / len(topics[t] | topics[o]) for o in mine) for t in topics if t not in mine}
        best = sorted((-round(s, 9), t.encode()) for t, s in scores.items() if s > 0)[:3]
        want |= {(user, rank): (topic.decode(), -score) for rank, (score, topic) in enumerate(best, 1)}
    got = recommend_topics(spark.createDataFrame(rows, "user_id long, subreddit string")).collect()
    assert {(r["user_id"], r["rank"]): (r["subreddit"], round(r["score"], 9)) for r in got} == want


def test_recommendations_read_the_events_once(spark, root):
    assert not [file for file in audience.recommend_topics(spark, root).inputFiles() if "raw_events" in file]


def test_alerts_cover_missing_days_and_vanished_types(spark):
    day = lambda n: dt.date(2025, 3, n)
    rows = [(day(1), "view", 10), (day(3), "view", 30), (day(12), "view", 5), (day(2), "vote", 4), (None, "view", 9), (day(5), None, 9)]
    got = {(r["event_dt"].day, r["event_type"]): tuple(r)[2:] for r in volume_alerts(spark.createDataFrame(rows, "event_dt date, event_type string, cnt long")).collect()}
    assert got[1, "view"] == (10, None, "new") and got[2, "view"] == (0, 10.0, "drop") and got[3, "view"] == (30, 10.0, "spike")
    assert got[9, "vote"] == (0, 4.0, "drop") and (10, "vote") not in got and (11, "view") not in got and got[12, "view"] == (5, None, "new")
    assert max(d for d, _ in got) == 12
