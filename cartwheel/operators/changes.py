"""How prices and conversion changed: price periods of each product, and what moved a week's conversion."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import category_label, money, pct


def product_price_history(fact: DataFrame) -> DataFrame:
    """Each product's price as periods of one day price, with the traffic, purchases and revenue of each.

    A day's price is the one on most of the product's events that day, the lower of two as frequent. Days without
    events don't end a period. Events without a price, or a negative one, are left out everywhere. Only one row per
    product and day reaches the window.
    """
    priced = fact.where((F.col("price") >= 0) & ~F.isnan("price"))
    kinds = [F.count_if(F.col("event_type") == kind).alias(f"{kind}_events") for kind in ("view", "cart", "purchase")]
    per_price = priced.groupBy("product_id", "event_date", "price").agg(
        F.count("*").alias("n"), *kinds, F.sum(F.when(F.col("event_type") == "purchase", money("price"))).alias("revenue"))
    counts = ["view_events", "cart_events", "purchase_events", "revenue"]
    days = per_price.groupBy("product_id", "event_date").agg(
        F.min(F.struct((-F.col("n")).alias("less"), "price"))["price"].alias("price"), *[F.sum(c).alias(c) for c in counts])
    by_date = Window.partitionBy("product_id").orderBy("event_date")
    starts = days.withColumn("new", F.coalesce(F.col("price") != F.lag("price").over(by_date), F.lit(True)))
    numbered = starts.withColumn("period_no", F.sum(F.col("new").cast("int")).over(by_date).cast("int"))
    periods = numbered.groupBy("product_id", "period_no").agg(
        F.min("price").alias("price"), F.min("event_date").alias("first_date"), F.max("event_date").alias("last_date"),
        *[F.sum(c).alias(c) for c in counts[:3]], F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"))
    before = F.lag("price").over(Window.partitionBy("product_id").orderBy("period_no"))
    return periods.withColumn("previous_price", before).withColumn("price_change_pct", pct(F.col("price") - F.col("previous_price"), "previous_price"))


def _week_counts(kind: str, weeks: dict[str, Column]) -> list[Column]:
    return [F.count_if((F.col("event_type") == kind) & inside).alias(f"{name}_{kind}s") for name, inside in weeks.items()]


def conversion_change_breakdown(fact: DataFrame, week_a: str = "2026-04-13", week_b: str = "2026-04-20") -> DataFrame:
    """Split the change in purchases per view between two weeks into traffic and rate effects of each part.

    Parts are categories, price bands, and users new in the week or returning. ``rate_effect_pct`` is what a part's own
    change in conversion did at its mean share of traffic, ``traffic_effect_pct`` the rest. In each dimension the
    changes add up to the same total. Weeks start on the Mondays given.
    """
    def within(day: str, start: str) -> Column:
        monday = F.lit(start).cast("date")
        return (F.col(day) >= monday) & (F.col(day) < F.date_add(monday, 7))

    weeks = {"a": within("event_date", week_a), "b": within("event_date", week_b)}
    counts = [*_week_counts("view", weeks), *_week_counts("purchase", weeks)]
    names = ["a_views", "b_views", "a_purchases", "b_purchases"]
    parts = fact.where(weeks["a"] | weeks["b"]).groupBy("category_code", "price_band").agg(*counts)
    parts = parts.select(F.explode(F.array(
        F.struct(F.lit("category").alias("dimension"), category_label("category_code").alias("value")),
        F.struct(F.lit("price_band").alias("dimension"), F.col("price_band").alias("value")))).alias("part"), *names)
    # a user can be new in one week and returning in the other, so each week's events get their own label
    users = fact.groupBy("user_id").agg(F.min("event_date").alias("first_date"), *counts)
    none = F.lit(0).cast("long")
    of_week = [F.struct(F.struct(F.lit("user_type").alias("dimension"), F.when(within("first_date", start), "new").otherwise("returning").alias("value")).alias("part"),
                        *[(F.col(n) if n.startswith(week) else none).alias(n) for n in names]) for week, start in (("a", week_a), ("b", week_b))]
    users = users.select(F.explode(F.array(*of_week)).alias("u")).select("u.*")
    rows = parts.unionByName(users).groupBy("part").agg(*[F.sum(n).alias(n) for n in names]).where(" + ".join(names) + " > 0")
    # all views of each week: those of any one dimension
    rows = rows.withColumns({f"all_{w}": F.sum(f"{w}_views").over(Window.partitionBy("part.dimension")) for w in "ab"})
    per = lambda n, total: F.try_divide(F.col(n).cast("double"), F.col(total).cast("double"))
    change = 100 * (per("b_purchases", "all_b") - per("a_purchases", "all_a"))
    own = 100 * (per("b_purchases", "b_views") - per("a_purchases", "a_views")) * (per("a_views", "all_a") + per("b_views", "all_b")) / 2
    rate = F.when(change.isNotNull(), F.coalesce(own, F.lit(0.0)))
    return rows.select("part.dimension", "part.value", *names, F.round(change, 6).alias("change_pct"),
                       F.round(rate, 6).alias("rate_effect_pct"), F.round(change - rate, 6).alias("traffic_effect_pct"))
