"""What users do with products over time: carts followed to their purchase, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.expressions import pct

# Products of a session that meet all its others in one task; a larger basket is dealt to several.
BASKET_PART = 200


def cart_outcomes(fact: DataFrame, products: DataFrame) -> DataFrame:
    """One row per user and product ever carted: was it bought later, in the same session or in another?

    The purchase is the first at or after the first cart, in any session; earlier purchases don't count.
    Events are first reduced per session, where the first cart and the first purchase after it tell all that
    the comparison across sessions needs.
    """
    pair = ["user_id", "product_id"]
    steps = fact.where(F.col("event_type").isin("cart", "purchase")).select(*pair, "user_session", "event_time", "event_type")
    carted = steps.where("event_type = 'cart'").groupBy(*pair).agg(F.min("event_time").alias("carted_at"))
    bought = (F.col("event_type") == "purchase") & (F.col("event_time") >= F.col("carted_at"))
    per_session = steps.join(carted, pair).groupBy(*pair, "carted_at", "user_session").agg(
        F.min(F.when(bought, F.col("event_time"))).alias("bought_at"),
        F.max((F.col("event_type") == "cart") & (F.col("event_time") == F.col("carted_at"))).alias("first_cart_here"))
    # of several sessions with that purchase, one that also holds the first cart comes first
    first = F.min(F.when(F.col("bought_at").isNotNull(), F.struct("bought_at", (~F.col("first_cart_here")).alias("elsewhere"))))
    outcomes = per_session.groupBy(*pair, "carted_at").agg(first.alias("purchase"))
    named = outcomes.join(products.select("product_id", "category_code", "brand"), "product_id", "left")
    return named.select(
        *pair, "category_code", "brand", "carted_at", F.col("purchase.bought_at").alias("bought_at"),
        (F.timestamp_diff("MICROSECOND", F.col("carted_at"), F.col("purchase.bought_at")) / F.lit(3.6e9)).alias("hours_to_purchase"),
        F.when(F.col("purchase").isNull(), "Never bought").when(F.col("purchase.elsewhere"), "Later session").otherwise("Same session").alias("outcome"))


def products_bought_together(fact: DataFrame, basket_part: int = BASKET_PART) -> DataFrame:
    """Pairs of products that sessions bought together, with how much more often than chance (``lift``).

    A session's products meet each other in parts, so that a huge basket is spread over tasks; pairs are
    counted before they are shuffled. Sessions with a single product only count in the totals.
    """
    bought = fact.where("event_type = 'purchase'").select("user_session", "product_id").distinct().checkpoint()
    sizes = bought.groupBy("user_session").agg(F.count("*").alias("size"))
    baskets = bought.join(sizes.where("size > 1"), "user_session").withColumn("parts", F.ceil(F.col("size") / basket_part))
    left = baskets.select("user_session", F.col("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), "parts").alias("part"))
    right = baskets.select("user_session", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    together = (left.join(right, ["user_session", "part"]).where("product_a < product_b")
                .groupBy("product_a", "product_b").agg(F.count("*").alias("sessions_together")))
    sold = bought.groupBy("product_id").agg(F.count("*").alias("sessions"))
    total = sizes.agg(F.count("*").alias("all_sessions"))
    rated = (together.join(sold.select(F.col("product_id").alias("product_a"), F.col("sessions").alias("sessions_a")), "product_a")
             .join(sold.select(F.col("product_id").alias("product_b"), F.col("sessions").alias("sessions_b")), "product_b").crossJoin(F.broadcast(total)))
    return rated.select("product_a", "product_b", "sessions_together", "sessions_a", "sessions_b",
                        pct("sessions_together", "sessions_a").alias("share_of_a_pct"), pct("sessions_together", "sessions_b").alias("share_of_b_pct"),
                        (F.col("sessions_together") * F.col("all_sessions").cast("double")
                         / (F.col("sessions_a").cast("double") * F.col("sessions_b"))).alias("lift"))


def session_splits(fact: DataFrame) -> DataFrame:
    """How many more session and pair rows a build in monthly or daily chunks would store than one over the whole log.

    One pass over the log counts both grains. A session's or pair's set of dates is limited by the calendar.
    """
    days = fact.select("user_session", "product_id", "event_date").distinct()
    grains = days.select(F.explode(F.array(
        F.struct(F.lit("session").alias("grain"), "user_session", F.lit(None).cast("long").alias("product_id")),
        F.struct(F.lit("pair").alias("grain"), "user_session", "product_id"))).alias("of"), "event_date")
    dates = F.collect_set("event_date")
    rows = grains.groupBy("of").agg(F.size(dates).alias("day"), F.size(F.array_distinct(F.transform(dates, lambda d: F.trunc(d, "month")))).alias("month"))
    counted = rows.groupBy(F.col("of.grain").alias("grain")).agg(F.count("*").alias("whole_rows"), *[
        F.struct(F.lit(by).alias("split_by"), F.sum(by).alias("split_rows"), F.count_if(F.col(by) > 1).alias("divided")).alias(by) for by in ("month", "day")])
    found = counted.select("grain", "whole_rows", F.explode(F.array("month", "day")).alias("s")).select("grain", "whole_rows", "s.*")
    empty = fact.sparkSession.createDataFrame([(g, by) for g in ("session", "pair") for by in ("month", "day")], "grain string, split_by string")
    found = empty.join(found, ["grain", "split_by"], "left").fillna(0, ["whole_rows", "split_rows", "divided"])
    extra = F.col("split_rows") - F.col("whole_rows")
    return found.select("grain", "split_by", "whole_rows", "split_rows", extra.alias("extra_rows"), "divided", pct(extra, "whole_rows").alias("extra_pct"))
