"""What users do over time: funnels, retention, shared audiences.

A single account may cause a large share of all events.  So events are first
reduced to what a question needs of a user, such as days or topics, with partial
aggregates before each shuffle; no user's history is ever collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventcurate.functions.time import utc_date

_PAUSE_MICROS = 30 * 60 * 1_000_000

# Each user's events of a funnel step are dealt to so many groups.
FUNNEL_SHARES = 16


def user_funnel(events: DataFrame, steps: Sequence[str], shares: int = FUNNEL_SHARES) -> DataFrame:
    """Per day and step: users who first did step 1 that day and then reached the step, in order.

    ``events`` has user_id, event_type and event_ts; rows with a null user or
    time are ignored.  A user reaches a step with an event of its type at or
    after the moment of the step before.  Taking the earliest such event each
    time finds every user who can reach a later step, so one time per user is
    all that moves from step to step.
    """
    usable = events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    of_step = lambda k: usable.where(F.col("event_type") == steps[k]).select("user_id", F.col("event_ts").alias("at"))
    share = F.pmod(F.xxhash64("at"), F.lit(shares)).cast("int")
    reached = of_step(0).groupBy("user_id").agg(F.min("at").alias("at")).withColumn("day", utc_date("at"))
    counted = reached.groupBy("day").agg(F.count(F.lit(1)).alias("_1"))
    for k in range(1, len(steps)):
        before = reached.select("user_id", "day", F.col("at").alias("since"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"))
        later = of_step(k).withColumn("share", share).join(before, ["user_id", "share"]).where("at >= since")
        reached = later.groupBy("user_id", "day").agg(F.min("at").alias("at"))
        counted = counted.join(reached.groupBy("day").agg(F.count(F.lit(1)).alias(f"_{k + 1}")), "day", "left")
    rows = [
        F.struct(F.lit(k).alias("step"), F.lit(name).alias("event_type"), F.coalesce(F.col(f"_{k}"), F.lit(0)).alias("users"))
        for k, name in enumerate(steps, 1)
    ]
    return counted.select("day", "_1", F.inline(F.array(*rows))).select(
        "day", "step", "event_type", "users", (F.col("users") / F.col("_1")).alias("share")
    )


def user_retention(events: DataFrame) -> DataFrame:
    """Per cohort (users first active on ``cohort_dt``) and days since: how many are active again.

    ``events`` has user_id and event_dt; rows with a null in either are ignored.
    """
    days = events.where(F.col("user_id").isNotNull() & F.col("event_dt").isNotNull()).select("user_id", "event_dt").distinct()
    first = F.min("event_dt").over(Window.partitionBy("user_id"))  # over one row a day
    active = days.withColumn("cohort_dt", first).groupBy("cohort_dt", F.datediff("event_dt", "cohort_dt").alias("day_n")).agg(
        F.count(F.lit(1)).alias("users")
    )
    whole = F.max(F.when(F.col("day_n") == 0, F.col("users"))).over(Window.partitionBy("cohort_dt"))
    return active.withColumn("cohort_users", whole).select(
        "cohort_dt", "day_n", "users", "cohort_users", (F.col("users") / F.col("cohort_users")).alias("retention")
    )


def topic_overlap(events: DataFrame) -> DataFrame:
    """For each pair of topics with common users: users of each, of both, and their Jaccard similarity.

    ``events`` has user_id and subreddit; rows with a null in either are ignored.
    Users with the same topics count together, and only topics that a user has
    are paired, so topics without common users never meet.
    """
    of_user = events.where(F.col("user_id").isNotNull() & F.col("subreddit").isNotNull()).groupBy("user_id").agg(
        F.array_sort(F.collect_set("subreddit")).alias("topics")
    )
    sets = of_user.groupBy("topics").agg(F.count(F.lit(1)).alias("users"))
    first = sets.select("users", "topics", F.posexplode("topics").alias("at", "topic_a"))
    # A topic's pair with itself counts its users.
    pairs = first.select("users", "topic_a", F.explode(F.slice("topics", F.col("at") + 1, F.size("topics"))).alias("topic_b"))
    shared = pairs.groupBy("topic_a", "topic_b").agg(F.sum("users").alias("shared"))
    sizes = shared.where("topic_a = topic_b")
    return (
        shared.where("topic_a <> topic_b")
        .join(sizes.select("topic_a", F.col("shared").alias("users_a")), "topic_a")
        .join(sizes.select("topic_b", F.col("shared").alias("users_b")), "topic_b")
        .select("topic_a", "topic_b", "users_a", "users_b", "shared",
                (F.col("shared") / (F.col("users_a") + F.col("users_b") - F.col("shared"))).alias("similarity"))
    )


def recommend_topics(events: DataFrame, k: int = 3) -> DataFrame:
    """Up to ``k`` topics new to each user, ranked by the similarity of their audiences to the user's own topics.

    ``events`` is as for :func:`topic_overlap` and is read several times.  Users with
    the same topics get the same advice, so scores are summed once for each set
    of topics.  Names of topics can be long and a set is repeated for every topic
    it is compared with, so numbers in the order of the names stand for them.
    """
    owned = events.where(F.col("user_id").isNotNull() & F.col("subreddit").isNotNull()).select("user_id", "subreddit").distinct()
    names = owned.select("subreddit").distinct().orderBy("subreddit").withColumn("topic", F.monotonically_increasing_id()).checkpoint()
    numbered = owned.join(names, "subreddit").select("user_id", F.col("topic").alias("subreddit"))
    users = numbered.groupBy("user_id").agg(F.array_sort(F.collect_set("subreddit")).alias("topics"))
    pairs = topic_overlap(numbered).select(F.explode(F.array(
        F.struct(F.col("topic_a").alias("own"), F.col("topic_b").alias("topic"), "similarity"),
        F.struct(F.col("topic_b").alias("own"), F.col("topic_a").alias("topic"), "similarity"),
    )).alias("p")).select("p.*")
    sets = users.select("topics").distinct()
    scored = sets.select("topics", F.explode("topics").alias("own")).join(pairs, "own").where(~F.array_contains("topics", F.col("topic")))
    scored = scored.groupBy("topics", "topic").agg(F.sum("similarity").alias("score"))
    rank = F.row_number().over(Window.partitionBy("topics").orderBy(F.desc(F.round("score", 9)), "topic"))
    best = scored.withColumn("rank", rank).where(F.col("rank") <= k)
    return users.join(best, "topics").join(names, "topic").select("user_id", "rank", "subreddit", "score")


def user_visits(events: DataFrame) -> DataFrame:
    """Each user's visits: series of events with pauses of at most 30 minutes, and the events and topics of each.

    ``events`` has user_id, event_ts, event_id and subreddit; rows with a null
    user or time are ignored and an event id counts once a visit.  Events of one
    half hour always belong together, so only half hours are put in order.
    """
    usable = events.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    usable = usable.withColumn("half_hour", F.floor(F.unix_micros("event_ts") / _PAUSE_MICROS))
    blocks = usable.groupBy("user_id", "half_hour").agg(F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    in_order = Window.partitionBy("user_id").orderBy("half_hour")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.when(pause.isNull() | (pause > _PAUSE_MICROS), F.col("first"))
    visits = blocks.withColumn("begins", begins).select("user_id", "half_hour", F.last("begins", ignorenulls=True).over(in_order).alias("started_at"))
    return usable.join(visits, ["user_id", "half_hour"]).groupBy("user_id", "started_at").agg(
        F.max("event_ts").alias("ended_at"), F.count_distinct("event_id").alias("events"), F.count_distinct("subreddit").alias("topics")
    )
