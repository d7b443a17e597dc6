"""Time reports: daily, weekly, hourly, weekday and per-category monthly trends.

Rates here are ratios of event counts, not pair rates. Days, weeks, hours and
months are calendar-sized, so their windows run over the few grouped rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import category_label, money, money_avg, money_sum, pct, round_half_up
from cartwheel.operators.rollups import rollup_sql


def daily_trend(daily: DataFrame, window_rows: int = 7) -> DataFrame:
    """Daily counts with the cart-to-purchase ratio and trailing averages over the last seven rows."""
    w = Window.orderBy("event_date").rowsBetween(-(window_rows - 1), Window.currentRow)
    n = F.count(F.lit(1)).over(w).cast("double")
    return daily.select(
        "event_date", "day_of_week", "n_views", "n_carts", "n_purchases", "n_sessions", "n_users", "revenue",
        pct("n_purchases", "n_carts").alias("daily_cart_to_purchase_pct"),
        (F.sum("n_purchases").over(w).cast("double") / n).alias("purchases_7d_rolling_avg"),
        (F.sum(money("revenue")).over(w).cast("double") / n).alias("revenue_7d_rolling_avg"),
    ).orderBy("event_date")


def weekly_trend(daily: DataFrame) -> DataFrame:
    """Monday-week totals with the previous week's revenue, the change and the purchase rate of views."""
    weeks = daily.groupBy(F.trunc("event_date", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.sum("n_views").alias("n_views"), F.sum("n_carts").alias("n_carts"),
        F.sum("n_purchases").alias("n_purchases"), money_sum("revenue").alias("revenue"))
    w = Window.orderBy("week_start")
    with_prev = weeks.select(
        "*", F.lag("revenue").over(w).alias("prev_week_revenue"),
        pct("n_purchases", "n_views").alias("purchase_rate_of_views_pct"))
    return with_prev.select(
        "week_start", "n_days", "n_views", "n_carts", "n_purchases", "revenue", "prev_week_revenue",
        F.try_divide(F.lit(100.0) * (F.col("revenue") - F.col("prev_week_revenue")), F.col("prev_week_revenue"))
        .alias("revenue_wow_change_pct"),
        "purchase_rate_of_views_pct",
        F.lag("purchase_rate_of_views_pct").over(w).alias("prev_purchase_rate_of_views_pct"),
    ).orderBy("week_start")


def hourly_pattern(fact: DataFrame) -> DataFrame:
    """Events per hour of day with the purchase rate of views and a rank of traffic."""
    hours = fact.groupBy(F.col("event_hour").cast("int").alias("event_hour")).agg(
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_if(F.col("event_type") == "cart").alias("carts"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    return hours.select(
        "event_hour", "views", "carts", "purchases", pct("purchases", "views").alias("purchase_rate_of_views_pct"),
        F.rank().over(Window.orderBy(F.col("views").desc())).cast("long").alias("traffic_rank")
    ).orderBy("event_hour")


def weekday_seasonality(daily: DataFrame) -> DataFrame:
    """Average daily activity and revenue per weekday, with the ratio of average purchases to views."""
    days = daily.groupBy("day_of_week").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("n_views").alias("avg_views"), F.avg("n_carts").alias("avg_carts"),
        F.avg("n_purchases").alias("avg_purchases"), money_avg("revenue").alias("avg_revenue"))
    return days.select("*", pct("avg_purchases", "avg_views").alias("avg_purchase_rate_of_views_pct")
                       ).orderBy(F.col("avg_revenue").desc())


def _category_months(fact: DataFrame) -> DataFrame:
    return fact.groupBy(category_label("category_code").alias("category"),
                        F.trunc("event_date", "month").alias("month")).agg(
        F.count_if(F.col("event_type") == "view").alias("views"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"))


def category_monthly_trend(fact: DataFrame, min_views: int = 500) -> DataFrame:
    """Monthly purchase rate of views per category and its change from the previous kept month.

    Rates are rounded to three decimals, halves away from zero, and the change
    subtracts the rounded rates.
    """
    kept = _category_months(fact).where(F.col("views") >= min_views).withColumn(
        "conversion_pct", round_half_up(pct("purchases", "views"), 3))
    w = Window.partitionBy("category").orderBy("month")
    with_prev = kept.withColumn("prev_month_conversion_pct", F.lag("conversion_pct").over(w))
    return with_prev.select(
        "category", "month", "views", "purchases", "conversion_pct", "prev_month_conversion_pct",
        round_half_up(F.col("conversion_pct") - F.col("prev_month_conversion_pct"), 3).alias("conversion_pct_change"))


def _month_start(value: str | dt.date) -> dt.date:
    d = dt.date.fromisoformat(value) if isinstance(value, str) else value
    return d.replace(day=1)


def category_movers(fact: DataFrame, month_a: str | dt.date = "2026-03-01", month_b: str | dt.date = "2026-04-01",
                    min_views: int = 500, top_n: int | None = 20) -> DataFrame:
    """Categories whose purchase rate of views changed most between two months with enough views in both.

    Only the two months are read, so a fact partitioned by date is pruned at the scan.
    """
    a, b = _month_start(month_a), _month_start(month_b)
    a_end = (a.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    b_end = (b.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    in_a = (F.col("event_date") >= F.lit(a)) & (F.col("event_date") < F.lit(a_end))
    in_b = (F.col("event_date") >= F.lit(b)) & (F.col("event_date") < F.lit(b_end))
    view, buy = F.col("event_type") == "view", F.col("event_type") == "purchase"
    grouped = fact.where(in_a | in_b).groupBy(category_label("category_code").alias("category")).agg(
        F.count_if(in_a & view).alias("_va"), F.count_if(in_a & buy).alias("_pa"),
        F.count_if(in_b & view).alias("_vb"), F.count_if(in_b & buy).alias("_pb"))
    kept = grouped.where((F.col("_va") >= min_views) & (F.col("_vb") >= min_views)).select(
        "category", pct("_pa", "_va").alias("a_conversion_pct"), pct("_pb", "_vb").alias("b_conversion_pct"))
    out = kept.withColumn("conversion_pct_change", F.col("b_conversion_pct") - F.col("a_conversion_pct")).orderBy(
        F.abs(F.col("conversion_pct_change")).desc_nulls_last(), F.col("category").asc())
    return out.limit(top_n) if top_n is not None else out


# ---------------------------------------------------------------------------
# DuckDB statements of the time reports.
# ---------------------------------------------------------------------------

DAILY_TREND_SQL = rollup_sql("""
SELECT event_date, day_of_week, n_views, n_carts, n_purchases, n_sessions, n_users, revenue,
       100.0::DOUBLE * n_purchases / NULLIF(n_carts, 0) AS daily_cart_to_purchase_pct,
       CAST(sum(n_purchases) OVER w AS DOUBLE) / count(*) OVER w AS purchases_7d_rolling_avg,
       CAST(SUM(CAST(revenue AS DECIMAL(38,4))) OVER w AS DOUBLE) / count(*) OVER w AS revenue_7d_rolling_avg
FROM agg_daily_funnel
WINDOW w AS (ORDER BY event_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)""")

WEEKLY_TREND_CTE = """
weekly_totals AS (
  SELECT CAST(date_trunc('week', event_date) AS DATE) AS week_start, count(*) AS n_days,
         CAST(sum(n_views) AS BIGINT) AS n_views, CAST(sum(n_carts) AS BIGINT) AS n_carts,
         CAST(sum(n_purchases) AS BIGINT) AS n_purchases, CAST(SUM(CAST(revenue AS DECIMAL(38,4))) AS DOUBLE) AS revenue
  FROM agg_daily_funnel GROUP BY 1
),
weekly_prev AS (
  SELECT *, lag(revenue) OVER (ORDER BY week_start) AS prev_week_revenue,
         100.0::DOUBLE * n_purchases / NULLIF(n_views, 0) AS purchase_rate_of_views_pct
  FROM weekly_totals
),
weekly_trend AS (
  SELECT week_start, n_days, n_views, n_carts, n_purchases, revenue, prev_week_revenue,
         100.0::DOUBLE * (revenue - prev_week_revenue) / NULLIF(prev_week_revenue, 0) AS revenue_wow_change_pct,
         purchase_rate_of_views_pct,
         lag(purchase_rate_of_views_pct) OVER (ORDER BY week_start) AS prev_purchase_rate_of_views_pct
  FROM weekly_prev
)"""

WEEKLY_TREND_SQL = rollup_sql("SELECT * FROM weekly_trend", [WEEKLY_TREND_CTE])

HOURLY_PATTERN_SQL = rollup_sql("""
SELECT event_hour, views, carts, purchases, 100.0::DOUBLE * purchases / NULLIF(views, 0) AS purchase_rate_of_views_pct,
       CAST(rank() OVER (ORDER BY views DESC) AS BIGINT) AS traffic_rank
FROM (SELECT CAST(event_hour AS INTEGER) AS event_hour, count(*) FILTER (WHERE event_type = 'view') AS views,
             count(*) FILTER (WHERE event_type = 'cart') AS carts,
             count(*) FILTER (WHERE event_type = 'purchase') AS purchases
      FROM fact_events GROUP BY 1)""")

WEEKDAY_SEASONALITY_SQL = rollup_sql("""
SELECT *, 100.0::DOUBLE * avg_purchases / NULLIF(avg_views, 0) AS avg_purchase_rate_of_views_pct
FROM (SELECT day_of_week, count(*) AS n_days, avg(n_views) AS avg_views, avg(n_carts) AS avg_carts,
             avg(n_purchases) AS avg_purchases,
             CAST(SUM(CAST(revenue AS DECIMAL(38,4))) AS DOUBLE) / count(revenue) AS avg_revenue
      FROM agg_daily_funnel GROUP BY day_of_week)""")

CATEGORY_MONTHS_CTE = """
category_months AS (
  SELECT COALESCE(category_code, 'Uncategorized') AS category, CAST(date_trunc('month', event_date) AS DATE) AS month,
         count(*) FILTER (WHERE event_type = 'view') AS views,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM fact_events GROUP BY 1, 2
)"""

CATEGORY_MONTHLY_TREND_SQL = rollup_sql("""
SELECT category, month, views, purchases, conversion_pct, prev_month_conversion_pct,
       round((conversion_pct - prev_month_conversion_pct) * 1000.0::DOUBLE) / 1000.0::DOUBLE AS conversion_pct_change
FROM (SELECT *, lag(conversion_pct) OVER (PARTITION BY category ORDER BY month) AS prev_month_conversion_pct
      FROM (SELECT *, round(100.0::DOUBLE * purchases / NULLIF(views, 0) * 1000.0::DOUBLE) / 1000.0::DOUBLE
                     AS conversion_pct
            FROM category_months WHERE views >= 500))""", [CATEGORY_MONTHS_CTE])

CATEGORY_MOVERS_CTE = """
category_movers AS (
  SELECT category, a_conversion_pct, b_conversion_pct, b_conversion_pct - a_conversion_pct AS conversion_pct_change
  FROM (SELECT a.category, 100.0::DOUBLE * a.purchases / NULLIF(a.views, 0) AS a_conversion_pct,
               100.0::DOUBLE * b.purchases / NULLIF(b.views, 0) AS b_conversion_pct
        FROM category_months a JOIN category_months b ON a.category = b.category
        WHERE a.month = DATE '2026-03-01' AND b.month = DATE '2026-04-01' AND a.views >= 500 AND b.views >= 500)
)"""

CATEGORY_MOVERS_SQL = rollup_sql("""
SELECT * FROM category_movers ORDER BY abs(conversion_pct_change) DESC NULLS LAST, category LIMIT 20""",
                                 [CATEGORY_MONTHS_CTE, CATEGORY_MOVERS_CTE])
