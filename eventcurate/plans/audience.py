"""Table-level reports on users, topics and daily volumes, over the curated events of all files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventcurate.operators import audience as A
from eventcurate.operators import metrics as M
from eventcurate.operators.curate import curate, parse_date
from eventcurate.plans.common import CURATED_ROWS_SQL, raw_events, run_folder, stage, ymd_sql

FUNNEL_STEPS = ["view", "click", "vote", "comment"]


def user_funnel(spark: SparkSession, root: str, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Of the users who first viewed something on a date: how many went on to click, vote and comment, in order."""
    return A.user_funnel(curate(raw_events(spark, root), ["event_type", "user_id", "event_ts"]), steps)


USER_FUNNEL_SQL = f"""
WITH {CURATED_ROWS_SQL},
e AS MATERIALIZED (SELECT user_id, event_type, event_ts FROM curated WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
s1 AS (SELECT user_id, min(event_ts) AS t FROM e WHERE event_type = 'view' GROUP BY 1),
s2 AS (SELECT user_id, min(event_ts) AS t FROM e JOIN s1 USING (user_id) WHERE event_type = 'click' AND event_ts >= t GROUP BY 1),
s3 AS (SELECT user_id, min(event_ts) AS t FROM e JOIN s2 USING (user_id) WHERE event_type = 'vote' AND event_ts >= t GROUP BY 1),
s4 AS (SELECT user_id, min(event_ts) AS t FROM e JOIN s3 USING (user_id) WHERE event_type = 'comment' AND event_ts >= t GROUP BY 1),
days AS (SELECT CAST(s1.t AS DATE) AS day, count(*) AS n1, count(s2.t) AS n2, count(s3.t) AS n3, count(s4.t) AS n4
         FROM s1 LEFT JOIN s2 USING (user_id) LEFT JOIN s3 USING (user_id) LEFT JOIN s4 USING (user_id) GROUP BY 1)
SELECT day, 1 AS step, 'view' AS event_type, n1 AS users, n1 / n1 AS share FROM days UNION ALL
SELECT day, 2, 'click', n2, n2 / n1 FROM days UNION ALL
SELECT day, 3, 'vote', n3, n3 / n1 FROM days UNION ALL
SELECT day, 4, 'comment', n4, n4 / n1 FROM days
"""


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first seen on a date: how many are active again each number of days later."""
    return A.user_retention(curate(raw_events(spark, root), ["user_id", "event_dt"]))


USER_RETENTION_SQL = f"""
WITH {CURATED_ROWS_SQL},
d AS (SELECT DISTINCT user_id, event_dt FROM curated WHERE user_id IS NOT NULL AND event_dt IS NOT NULL),
f AS (SELECT user_id, min(event_dt) AS cohort_dt FROM d GROUP BY 1),
c AS (SELECT cohort_dt, count(*) AS cohort_users FROM f GROUP BY 1)
SELECT cohort_dt, CAST(event_dt - cohort_dt AS INTEGER) AS day_n, count(*) AS users, cohort_users, count(*) / cohort_users AS retention
FROM d JOIN f USING (user_id) JOIN c USING (cohort_dt) GROUP BY cohort_dt, event_dt - cohort_dt, cohort_users
"""


def topic_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Common active users of every pair of topics that has any, with the similarity of their audiences."""
    return A.topic_overlap(curate(raw_events(spark, root), ["user_id", "subreddit"]))


TOPIC_OVERLAP_SQL = f"""
WITH {CURATED_ROWS_SQL},
p AS MATERIALIZED (SELECT DISTINCT user_id, subreddit AS topic FROM curated WHERE user_id IS NOT NULL AND subreddit IS NOT NULL),
n AS (SELECT topic, count(*) AS users FROM p GROUP BY 1),
s AS (SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS shared
      FROM p AS a JOIN p AS b ON a.user_id = b.user_id AND a.topic < b.topic GROUP BY 1, 2)
SELECT topic_a, topic_b, x.users AS users_a, y.users AS users_b, shared, shared / (x.users + y.users - shared) AS similarity
FROM s JOIN n AS x ON x.topic = topic_a JOIN n AS y ON y.topic = topic_b
"""


def daily_volume_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Event types whose daily count collapsed, vanished or jumped against the week before."""
    return M.volume_alerts(M.daily_counts(curate(raw_events(spark, root), ["event_dt", "event_type"])))


DAILY_VOLUME_ALERTS_SQL = f"""
WITH {CURATED_ROWS_SQL},
c AS MATERIALIZED (SELECT event_dt, event_type, count(*) AS cnt FROM curated
                   WHERE event_dt IS NOT NULL AND event_type IS NOT NULL GROUP BY 1, 2),
days AS (SELECT DISTINCT CAST(event_dt + CAST(k AS INTEGER) AS DATE) AS event_dt, event_type FROM c, range(8) AS r(k)),
b AS (SELECT d.event_dt, d.event_type, coalesce(any_value(c.cnt) FILTER (WHERE c.event_dt = d.event_dt), 0) AS cnt,
             avg(c.cnt) FILTER (WHERE c.event_dt < d.event_dt) AS baseline
      FROM days AS d JOIN c ON c.event_type = d.event_type AND c.event_dt BETWEEN d.event_dt - 7 AND d.event_dt
      WHERE d.event_dt <= (SELECT max(event_dt) FROM c) GROUP BY 1, 2)
SELECT *, CASE WHEN baseline IS NULL THEN 'new' WHEN cnt < 0.5 * baseline THEN 'drop'
               WHEN cnt > 2 * baseline THEN 'spike' ELSE 'ok' END AS status FROM b
"""


def recommend_topics(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Up to three topics new to each user that share most audience with the user's own.

    Each user's topics are stored first, so the events are curated only once.
    """
    topics = curate(raw_events(spark, root), ["user_id", "subreddit"]).where("user_id is not null and subreddit is not null").distinct()
    return A.recommend_topics(stage(spark, topics, run_folder(spark, "user_topics")), k)


RECOMMEND_TOPICS_SQL = f"""
WITH o AS MATERIALIZED ({TOPIC_OVERLAP_SQL}), {CURATED_ROWS_SQL},
p AS MATERIALIZED (SELECT DISTINCT user_id, subreddit AS topic FROM curated WHERE user_id IS NOT NULL AND subreddit IS NOT NULL),
s AS (SELECT topic_a AS own, topic_b AS other, similarity FROM o UNION ALL SELECT topic_b, topic_a, similarity FROM o),
c AS (SELECT user_id, other, sum(similarity) AS score FROM p JOIN s ON own = topic GROUP BY 1, 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, other) AS rank, other AS subreddit, score
FROM c ANTI JOIN p ON p.user_id = c.user_id AND p.topic = c.other QUALIFY rank <= 3
"""


def user_visits(spark: SparkSession, root: str) -> DataFrame:
    """Each user's activity cut into visits at pauses of over 30 minutes."""
    return A.user_visits(curate(raw_events(spark, root), ["event_id", "user_id", "event_ts", "subreddit"]))


USER_VISITS_SQL = f"""
WITH {CURATED_ROWS_SQL},
e AS (SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
      FROM curated WHERE user_id IS NOT NULL AND event_ts IS NOT NULL),
v AS (SELECT *, count(*) FILTER (WHERE pause IS NULL OR pause > INTERVAL 30 MINUTE) OVER (PARTITION BY user_id ORDER BY event_ts) AS visit FROM e)
SELECT user_id, min(event_ts) AS started_at, max(event_ts) AS ended_at, count(DISTINCT event_id) AS events, count(DISTINCT subreddit) AS topics
FROM v GROUP BY user_id, visit
"""


def value_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each day's mix of event types, topics, devices and countries departs from the week before."""
    return M.value_drift(parse_date(raw_events(spark, root)), ["event_type", "subreddit", "device", "country"])


VALUE_DRIFT_SQL = f"""
WITH r AS MATERIALIZED (SELECT {ymd_sql('dt')} AS event_dt, event_type, subreddit, device, country FROM raw_events WHERE {ymd_sql('dt')} IS NOT NULL),
u AS (SELECT event_dt, 'event_type' AS column_name, event_type AS value FROM r UNION ALL SELECT event_dt, 'subreddit', subreddit FROM r
      UNION ALL SELECT event_dt, 'device', device FROM r UNION ALL SELECT event_dt, 'country', country FROM r),
n AS MATERIALIZED (SELECT event_dt, column_name, value, count(*) AS n FROM u GROUP BY 1, 2, 3),
d AS (SELECT event_dt AS day, count(*) AS total FROM r GROUP BY 1),
b AS (SELECT d.day, nullif(sum(x.total), 0) AS total FROM d LEFT JOIN d AS x ON x.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY 1),
s AS (SELECT d.day AS event_dt, column_name, value, coalesce(sum(n) FILTER (WHERE event_dt = d.day), 0) / any_value(d.total) AS share,
             coalesce(sum(n) FILTER (WHERE event_dt < d.day), 0) / any_value(b.total) AS baseline_share
      FROM d JOIN b ON b.day = d.day JOIN n ON event_dt BETWEEN d.day - 7 AND d.day GROUP BY 1, 2, 3)
SELECT *, sum(abs(share - baseline_share)) OVER (PARTITION BY event_dt, column_name) / 2 AS drift FROM s
"""
