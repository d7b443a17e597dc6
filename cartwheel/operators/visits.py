"""Visits rebuilt from the gaps in each user's activity, to check the session ids that clients supply."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import MONEY_TYPE, money
from cartwheel.session import checkpoint_root

COUNTS = ["n_events", "n_views", "n_carts", "n_purchases"]


def _join_days(left: DataFrame, days: DataFrame) -> DataFrame:
    """Attach one row per user and day; the keys of ``days`` are named ``of_user`` and ``on_date``."""
    same = F.col("user_id").eqNullSafe(F.col("of_user")) & F.col("event_date").eqNullSafe(F.col("on_date"))
    return left.join(days, same).drop("of_user", "on_date")


def infer_visits(fact: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: a user's events, none more than ``gap_minutes`` after the one before.

    ``matches_session`` tells whether the visit is exactly one supplied session, shared with nobody.

    Events are put in order within a user's day only, so that a very active user is spread over tasks.
    Days are then tied together by one row each: whether the last visit of the day before goes on, and how many visits began by then.
    """
    checkpoint_root(fact.sparkSession)
    day, by_date = ["user_id", "event_date"], Window.partitionBy("user_id").orderBy("event_date")
    keys = [F.col("user_id").alias("of_user"), F.col("event_date").alias("on_date")]
    events = fact.select(*day, "event_time", "event_type", "price", "user_session")

    def apart(earlier, later):
        return earlier.isNull() | (F.timestamp_diff("SECOND", earlier, later) > 60 * gap_minutes)

    in_day = Window.partitionBy(*day).orderBy("event_time")
    numbered = (events.withColumn("begins", apart(F.lag("event_time").over(in_day), F.col("event_time")))
                .withColumn("nth_of_day", F.count_if("begins").over(in_day)))
    is_type = {name: F.count_if(F.col("event_type") == kind) for name, kind in zip(COUNTS[1:], ("view", "cart", "purchase"))}
    parts = numbered.groupBy(*day, "nth_of_day", "user_session").agg(
        F.min("event_time").alias("visit_start"), F.max("event_time").alias("visit_end"), F.count("*").alias("n_events"),
        *(count.alias(name) for name, count in is_type.items()),
        F.sum(F.when(F.col("event_type") == "purchase", money("price"))).alias("revenue")).checkpoint()

    days = parts.groupBy(*day).agg(F.max("nth_of_day").alias("parts"), F.min("visit_start").alias("day_start"), F.max("visit_end").alias("day_end"))
    goes_on = F.when(apart(F.lag("day_end").over(by_date), F.col("day_start")), 0).otherwise(1)
    begun = days.withColumn("goes_on", goes_on).withColumn("begun", F.col("parts") - F.col("goes_on"))
    before = F.coalesce(F.sum("begun").over(by_date.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) - F.col("goes_on")
    totals = [F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
              *(F.sum(name).alias(name) for name in COUNTS), F.sum("revenue").alias("revenue")]
    by_session = (_join_days(parts, begun.select(*keys, before.alias("before")))
                  .groupBy("user_id", (F.col("before") + F.col("nth_of_day")).cast("int").alias("visit_no"), "user_session").agg(*totals))
    sizes = parts.groupBy(F.col("user_session").alias("session")).agg(F.sum("n_events").alias("session_events"))
    whole = F.every(F.col("n_events") == F.col("session_events"))
    visits = (by_session.join(sizes, F.col("user_session").eqNullSafe(F.col("session"))).groupBy("user_id", "visit_no")
              .agg(*totals, F.count("user_session").alias("n_sessions"), (whole & (F.count("*") == 1)).alias("whole_session")))
    return visits.select(
        "user_id", "visit_no", "visit_start", "visit_end", *COUNTS,
        F.coalesce("revenue", F.lit(0).cast(MONEY_TYPE)).cast("double").alias("revenue"), "n_sessions",
        (F.col("whole_session") & (F.col("n_sessions") == 1)).alias("matches_session"))
