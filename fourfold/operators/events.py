"""Funnels over user events: how far each attempt gets, and when it takes each step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = ("view", "click", "purchase")
ATTEMPT_SCHEMA = "user_id bigint, attempt int, viewed_at timestamp_ntz, clicked_at timestamp_ntz, purchased_at timestamp_ntz"


@F.udtf(returnType=ATTEMPT_SCHEMA)
class FunnelAttempts:
    """Table function: a user's events go in by time, and the user's attempts come out.

    It reads ``(user_id, ts, event_type)`` and holds one attempt at a time,
    however many events a user has. For use in SQL, register it with
    ``spark.udtf.register("funnel_attempts", FunnelAttempts)`` and select
    from ``funnel_attempts(TABLE(events) PARTITION BY user_id ORDER BY ts)``.
    """

    def __init__(self):
        self.user, self.attempt, self.steps, self.last = None, 1, [], None

    def eval(self, event):
        self.user, at = event["user_id"], event["ts"]
        if event["event_type"] == STEPS[len(self.steps)] and (self.last is None or at > self.last):
            self.steps.append(at)
            self.last = at
            if len(self.steps) == len(STEPS):
                yield self.user, self.attempt, *self.steps
                self.attempt += 1
                self.steps = []

    def terminate(self):
        if self.steps:
            yield self.user, self.attempt, *self.steps, *[None] * (len(STEPS) - len(self.steps))


def funnels(events: DataFrame) -> DataFrame:
    """Attempts of every user to get from viewing to clicking to buying.

    An attempt starts at the first view after the last purchase; its click is
    the first later one, and its purchase the first after that. Later means
    at a later time, so events at one time can stand in any order and repeats
    change nothing. Steps that never come are null. Rows without a user, time
    or type are left out. Each user's events pass through one task, in order
    and in constant memory; only those of the three steps are sent there,
    once each.
    """
    kept = events.where("user_id is not null and ts is not null").where(F.col("event_type").isin(*STEPS))
    steps = kept.select("user_id", F.col("ts").cast("timestamp_ntz").alias("ts"), "event_type").distinct()
    return FunnelAttempts(steps.asTable().partitionBy("user_id").orderBy("ts"))
