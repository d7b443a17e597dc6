"""Findings built from other reports: extreme price bands, the latest week, the insight feed.

Every input here is a small report (a few rows), so unions and one-row joins
stay tiny however large the event log is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.operators.catalog import traffic_revenue_gap
from cartwheel.operators.funnel import abandonment_by_category
from cartwheel.operators.products import high_traffic_low_conversion
from cartwheel.operators.rollups import rollup_sql
from cartwheel.operators.trends import (CATEGORY_MOVERS_CTE, WEEKLY_TREND_CTE, CATEGORY_MONTHS_CTE,
                                       category_movers, weekly_trend)


def price_band_extremes(bands: DataFrame) -> DataFrame:
    """The best and the worst converting named price band (ties to the lower band order)."""
    cand = bands.where(F.col("band_order").isNotNull() & F.col("overall_conversion_rate").isNotNull())
    cols = ["price_band", "band_order", (F.lit(100.0) * F.col("overall_conversion_rate")).alias("overall_conversion_pct")]
    best = cand.orderBy(F.col("overall_conversion_rate").desc(), F.col("band_order").asc()).limit(1).select(
        F.lit("best").alias("extreme"), *cols)
    worst = cand.orderBy(F.col("overall_conversion_rate").asc(), F.col("band_order").asc()).limit(1).select(
        F.lit("worst").alias("extreme"), *cols)
    return best.unionByName(worst)


def latest_week_change(daily: DataFrame, fact: DataFrame) -> DataFrame:
    """The latest (possibly partial) week's revenue change and conversion, with the top category mover."""
    last = weekly_trend(daily).orderBy(F.col("week_start").desc()).limit(1)
    change = F.col("revenue_wow_change_pct")
    last = last.select(
        "week_start", "n_days", "revenue", "prev_week_revenue", "revenue_wow_change_pct",
        F.when(change >= 0, F.lit("up")).when(change < 0, F.lit("down")).alias("direction"),
        "purchase_rate_of_views_pct", "prev_purchase_rate_of_views_pct")
    mover = category_movers(fact).limit(1).select(
        F.col("category").alias("top_mover_category"), F.col("conversion_pct_change").alias("top_mover_change"))
    # both sides hold at most one row
    return last.join(mover, F.lit(True), "left")


def insight_feed(categories: DataFrame, pairs: DataFrame, bands: DataFrame, products: DataFrame) -> DataFrame:
    """Up to eight ranked findings with their evidence and the metric to watch."""
    gaps = traffic_revenue_gap(categories).limit(3).select(
        F.lit(1).alias("_part"), F.col("gap_pct").alias("_sort"), "category_code",
        F.lit("traffic_revenue_gap").alias("kind"), F.col("category_code").alias("subject"),
        F.col("gap_pct").alias("value"), F.lit(None).cast("string").alias("comparison"),
        F.format_string("%s takes %.1f%% of categorised views but %.1f%% of revenue, a gap of %.1f points; "
                        "watch its purchase rate of views.", F.col("category_code"), F.col("views_share_pct"),
                        F.col("revenue_share_pct"), F.col("gap_pct")).alias("text"))
    abandon = abandonment_by_category(pairs).limit(3).select(
        F.lit(2).alias("_part"), F.col("abandonment_pct").alias("_sort"), F.col("category").alias("category_code"),
        F.lit("cart_abandonment").alias("kind"), F.col("category").alias("subject"),
        F.col("abandonment_pct").alias("value"), F.lit(None).cast("string").alias("comparison"),
        F.format_string("%.1f%% of %d carted session-products in %s were not bought afterwards; "
                        "watch its cart abandonment.", F.col("abandonment_pct"), F.col("carted_pairs"),
                        F.col("category")).alias("text"))
    ext = price_band_extremes(bands)
    best = ext.where(F.col("extreme") == "best").alias("b")
    worst = ext.where(F.col("extreme") == "worst").alias("w")
    band = best.join(worst, F.lit(True), "inner").select(
        F.lit(3).alias("_part"), F.col("b.overall_conversion_pct").alias("_sort"),
        F.col("b.price_band").alias("category_code"), F.lit("price_band").alias("kind"),
        F.col("b.price_band").alias("subject"), F.col("b.overall_conversion_pct").alias("value"),
        F.col("w.price_band").alias("comparison"),
        F.format_string("The %s band converts best at %.2f%% of viewed session-products, against %.2f%% for %s; "
                        "watch conversion by price band.", F.col("b.price_band"), F.col("b.overall_conversion_pct"),
                        F.col("w.overall_conversion_pct"), F.col("w.price_band")).alias("text"))
    flagged = high_traffic_low_conversion(products, top_n=None)
    count = flagged.agg(F.count(F.lit(1)).alias("_n"))
    first = flagged.limit(1)
    under = first.crossJoin(count).select(
        F.lit(4).alias("_part"), F.lit(0.0).alias("_sort"), F.lit(None).cast("string").alias("category_code"),
        F.lit("underperforming_products").alias("kind"), F.col("product_id").cast("string").alias("subject"),
        F.col("_n").cast("double").alias("value"), F.lit(None).cast("string").alias("comparison"),
        F.format_string("%d busy products convert in the bottom quarter; the busiest is product %d with %d "
                        "viewing sessions; watch its overall conversion.", F.col("_n"), F.col("product_id"),
                        F.col("viewing_sessions")).alias("text"))
    parts = gaps.unionByName(abandon).unionByName(band).unionByName(under)
    w = Window.orderBy(F.col("_part"), F.col("_sort").desc_nulls_last(), F.col("category_code"))
    return parts.select(F.row_number().over(w).cast("int").alias("position"), "kind", "subject", "value",
                        "comparison", "text")


# ---------------------------------------------------------------------------
# DuckDB statement of the price band extremes.
# ---------------------------------------------------------------------------

PRICE_BAND_EXTREMES_SQL = rollup_sql("""
SELECT * FROM (SELECT 'best' AS extreme, price_band, band_order, 100.0::DOUBLE * overall_conversion_rate
                 AS overall_conversion_pct FROM cand ORDER BY overall_conversion_rate DESC, band_order LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'worst', price_band, band_order, 100.0::DOUBLE * overall_conversion_rate
               FROM cand ORDER BY overall_conversion_rate ASC, band_order LIMIT 1)""",
                                     ["""cand AS (SELECT * FROM agg_price_band_metrics
  WHERE band_order IS NOT NULL AND overall_conversion_rate IS NOT NULL)"""])

LATEST_WEEK_CHANGE_SQL = rollup_sql("""
SELECT w.week_start, w.n_days, w.revenue, w.prev_week_revenue, w.revenue_wow_change_pct,
       CASE WHEN w.revenue_wow_change_pct >= 0 THEN 'up' WHEN w.revenue_wow_change_pct < 0 THEN 'down' END
         AS direction,
       w.purchase_rate_of_views_pct, w.prev_purchase_rate_of_views_pct,
       m.category AS top_mover_category, m.conversion_pct_change AS top_mover_change
FROM (SELECT * FROM weekly_trend ORDER BY week_start DESC LIMIT 1) w
LEFT JOIN (SELECT * FROM category_movers ORDER BY abs(conversion_pct_change) DESC NULLS LAST, category LIMIT 1) m
  ON true""", [WEEKLY_TREND_CTE, CATEGORY_MONTHS_CTE, CATEGORY_MOVERS_CTE])
