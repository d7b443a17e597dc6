"""Product reports over the product rollup.

Top-k lists use ORDER BY ... LIMIT, which Spark runs as a distributed top-k.
Quartiles, percentiles and medians over the catalogue use the parallel
ranking helpers, because the catalogue grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import UNKNOWN_BRAND, category_label, money
from cartwheel.operators.ranking import exact_median, with_ntile, with_rank
from cartwheel.operators.rollups import rollup_sql


def _top(df: DataFrame, order: list, n: int | None) -> DataFrame:
    ordered = df.orderBy(*order)
    return ordered.limit(n) if n is not None else ordered


def _positioned(df: DataFrame, order: list, n: int | None) -> DataFrame:
    """The first n rows in ``order`` with a 1-based position (the window runs over at most n rows)."""
    top = _top(df, order, n)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products_by_conversion(products: DataFrame, min_viewing: int = 200, top_n: int = 25) -> DataFrame:
    """Best-converting products among those with enough viewing sessions, with display labels."""
    order = [F.col("overall_conversion_rate").desc_nulls_last(), F.col("product_id").asc()]
    top = _positioned(products.where(F.col("viewing_sessions") >= min_viewing), order, top_n)
    return top.select(
        "position", "product_id", category_label("category_code").alias("category"),
        F.coalesce(F.col("brand"), F.lit(UNKNOWN_BRAND)).alias("brand_label"),
        "avg_price", "viewing_sessions", "view_to_purchase_sessions",
        (F.lit(100.0) * F.col("overall_conversion_rate")).alias("overall_conversion_pct"), "revenue")


# Orderings of top_products: list name and the measure it ranks by.
TOP_PRODUCT_ORDERINGS = [("views", "view_events"), ("purchases", "purchase_events"),
                         ("conversion", "overall_conversion_rate"), ("revenue", "revenue")]


def top_products(products: DataFrame, n: int = 25, min_viewing_for_conversion: int = 200) -> DataFrame:
    """One ranked list of n products per ordering: views, purchases, conversion and revenue."""
    cols = ["product_id", "category_code", "brand", "view_events", "purchase_events", "viewing_sessions",
            "overall_conversion_rate", "revenue"]
    out = None
    for name, measure in TOP_PRODUCT_ORDERINGS:
        src = products
        if name == "conversion":
            src = src.where(F.col("viewing_sessions") >= min_viewing_for_conversion)
        ranked = _positioned(src, [F.col(measure).desc_nulls_last(), F.col("product_id").asc()], n)
        part = ranked.select(F.lit(name).alias("ranked_by"), "position", *cols)
        out = part if out is None else out.unionByName(part)
    return out


def top_products_by(products: DataFrame, by: str = "views", n: int = 25,
                    min_viewing_for_conversion: int = 200) -> DataFrame:
    """One ranked list: the first n products by views, purchases, conversion or revenue (unknown means views)."""
    measures = dict(TOP_PRODUCT_ORDERINGS)
    name = by if by in measures else "views"
    return top_products(products, n, min_viewing_for_conversion).where(F.col("ranked_by") == name)


def high_traffic_low_conversion(products: DataFrame, min_viewing: int = 200, top_n: int | None = 30) -> DataFrame:
    """Products in the busiest traffic quartile whose conversion is in the bottom quarter, busiest first."""
    q = products.where(F.col("viewing_sessions") >= min_viewing).select(
        "product_id", "category_code", "brand", "viewing_sessions", "overall_conversion_rate", "revenue")
    q = with_ntile(q, 4, [F.col("viewing_sessions").asc(), F.col("product_id").asc()], "view_quartile")
    q = with_rank(q, ["overall_conversion_rate"], [F.col("overall_conversion_rate").asc_nulls_last()],
                  "_conv_rank", percent="conversion_percentile")
    kept = q.where((F.col("view_quartile") == 4) & (F.col("conversion_percentile") <= 0.25))
    out = _top(kept, [F.col("viewing_sessions").desc(), F.col("product_id").asc()], top_n)
    return out.select("product_id", "category_code", "brand", "viewing_sessions", "overall_conversion_rate",
                      "revenue", "view_quartile", "conversion_percentile")


def carted_not_purchased(products: DataFrame, min_carting: int = 100, top_n: int = 30) -> DataFrame:
    """Often-carted products rarely bought after carting: lowest cart-to-purchase rate first."""
    kept = products.where(F.col("carting_sessions") >= min_carting)
    top = _top(kept, [F.col("cart_to_purchase_rate").asc_nulls_last(), F.col("carting_sessions").desc(),
                      F.col("product_id").asc()], top_n)
    return top.select("product_id", "category_code", "brand", "carting_sessions", "cart_to_purchase_sessions",
                      "cart_to_purchase_rate",
                      (F.lit(100.0) * (F.lit(1.0) - F.col("cart_to_purchase_rate"))).alias("abandonment_pct"))


# Action quadrants: (high traffic, high conversion) label pairs.
QUADRANTS = {(True, True): "Star", (True, False): "High-traffic underperformer",
             (False, True): "Hidden gem", (False, False): "Low priority"}


def product_quadrants(products: DataFrame, min_sessions: int = 50) -> DataFrame:
    """Split qualifying products at the exact medians of traffic and conversion; equality counts as high."""
    q = products.where(F.col("viewing_sessions") >= min_sessions).select(
        "product_id", "category_code", "brand", "viewing_sessions", "overall_conversion_rate", "revenue")
    medians = exact_median(q, "viewing_sessions", "median_views").crossJoin(
        exact_median(q, "overall_conversion_rate", "median_conversion"))
    joined = q.crossJoin(F.broadcast(medians))
    high_t = F.col("viewing_sessions") >= F.col("median_views")
    high_c = F.col("overall_conversion_rate") >= F.col("median_conversion")
    label = (F.when(high_t & high_c, QUADRANTS[(True, True)])
             .when(high_t, QUADRANTS[(True, False)])
             .when(high_c, QUADRANTS[(False, True)])
             .otherwise(QUADRANTS[(False, False)]))
    return joined.select("product_id", "category_code", "brand", "viewing_sessions", "overall_conversion_rate",
                         "revenue", "median_views", "median_conversion", label.alias("quadrant"))


def revenue_pareto(products: DataFrame, top_n: int = 500) -> DataFrame:
    """Top products by revenue with their cumulative share of all product revenue."""
    earning = products.where(F.col("revenue") > 0)
    total = earning.agg(F.sum(money("revenue")).cast("double").alias("_total"))
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    top = earning.orderBy(*order).limit(top_n)
    w = Window.orderBy(*order)
    running = top.select(
        F.row_number().over(w).cast("long").alias("revenue_rank"), "product_id", "category_code", "brand",
        "revenue",
        F.sum(money("revenue")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("double").alias("_running"))
    return running.crossJoin(F.broadcast(total)).select(
        "revenue_rank", "product_id", "category_code", "brand", "revenue",
        F.try_divide(F.lit(100.0) * F.col("_running"), F.col("_total")).alias("cumulative_revenue_pct"))


def product_lifecycle(dim_product: DataFrame, fact: DataFrame, min_purchases: int = 20,
                      top_n: int = 25) -> DataFrame:
    """Most-purchased products with first and last seen dates and days active."""
    bought = (fact.where(F.col("event_type") == "purchase").groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("total_purchases")))
    joined = dim_product.join(bought, "product_id", "left").select(
        "product_id", "category_code", "brand", "first_seen_date", "last_seen_date",
        F.datediff("last_seen_date", "first_seen_date").cast("int").alias("days_active"),
        F.coalesce(F.col("total_purchases"), F.lit(0)).cast("long").alias("total_purchases"))
    return _top(joined.where(F.col("total_purchases") >= min_purchases),
                [F.col("total_purchases").desc(), F.col("product_id").asc()], top_n)


# ---------------------------------------------------------------------------
# DuckDB statements of the product reports.
# ---------------------------------------------------------------------------

TOP_PRODUCTS_BY_CONVERSION_SQL = rollup_sql("""
SELECT CAST(row_number() OVER (ORDER BY overall_conversion_rate DESC NULLS LAST, product_id) AS INTEGER) AS position,
       product_id, COALESCE(category_code, 'Uncategorized') AS category, COALESCE(brand, 'Unknown') AS brand_label,
       avg_price, viewing_sessions, view_to_purchase_sessions, 100.0::DOUBLE * overall_conversion_rate
         AS overall_conversion_pct, revenue
FROM agg_product_metrics WHERE viewing_sessions >= 200
ORDER BY overall_conversion_rate DESC NULLS LAST, product_id LIMIT 25""")

TOP_PRODUCTS_SQL = rollup_sql("""
SELECT * FROM (
  SELECT 'views' AS ranked_by, CAST(row_number() OVER (ORDER BY view_events DESC, product_id) AS INTEGER) AS position,
         product_id, category_code, brand, view_events, purchase_events, viewing_sessions, overall_conversion_rate,
         revenue FROM agg_product_metrics) WHERE position <= 25
UNION ALL SELECT * FROM (
  SELECT 'purchases' AS ranked_by, CAST(row_number() OVER (ORDER BY purchase_events DESC, product_id) AS INTEGER) AS position,
         product_id, category_code, brand, view_events, purchase_events, viewing_sessions, overall_conversion_rate,
         revenue FROM agg_product_metrics) WHERE position <= 25
UNION ALL SELECT * FROM (
  SELECT 'conversion' AS ranked_by, CAST(row_number() OVER (ORDER BY overall_conversion_rate DESC NULLS LAST, product_id) AS INTEGER) AS position,
         product_id, category_code, brand, view_events, purchase_events, viewing_sessions, overall_conversion_rate,
         revenue FROM agg_product_metrics WHERE viewing_sessions >= 200) WHERE position <= 25
UNION ALL SELECT * FROM (
  SELECT 'revenue' AS ranked_by, CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS position,
         product_id, category_code, brand, view_events, purchase_events, viewing_sessions, overall_conversion_rate,
         revenue FROM agg_product_metrics) WHERE position <= 25""")


def high_traffic_low_conversion_sql(min_viewing: int = 200, top_n: int | None = 30) -> str:
    limit = f"LIMIT {top_n}" if top_n is not None else ""
    return rollup_sql(f"""
SELECT product_id, category_code, brand, viewing_sessions, overall_conversion_rate, revenue,
       view_quartile, conversion_percentile
FROM (SELECT *, CAST(ntile(4) OVER (ORDER BY viewing_sessions, product_id) AS INTEGER) AS view_quartile,
             CASE WHEN count(*) OVER () = 1 THEN 0.0
                  ELSE CAST(rank() OVER (ORDER BY overall_conversion_rate ASC NULLS LAST) - 1 AS DOUBLE)
                       / CAST(count(*) OVER () - 1 AS DOUBLE) END AS conversion_percentile
      FROM agg_product_metrics WHERE viewing_sessions >= {min_viewing})
WHERE view_quartile = 4 AND conversion_percentile <= 0.25
ORDER BY viewing_sessions DESC, product_id {limit}""")


HIGH_TRAFFIC_LOW_CONVERSION_SQL = high_traffic_low_conversion_sql()

CARTED_NOT_PURCHASED_SQL = rollup_sql("""
SELECT product_id, category_code, brand, carting_sessions, cart_to_purchase_sessions, cart_to_purchase_rate,
       100.0::DOUBLE * (1.0::DOUBLE - cart_to_purchase_rate) AS abandonment_pct
FROM agg_product_metrics WHERE carting_sessions >= 100
ORDER BY cart_to_purchase_rate ASC NULLS LAST, carting_sessions DESC, product_id LIMIT 30""")


def _median_sql(column: str, source: str) -> str:
    return f"""(SELECT (CAST(min(v) AS DOUBLE) + CAST(max(v) AS DOUBLE)) / 2.0::DOUBLE FROM (
      SELECT {column} AS v, row_number() OVER (ORDER BY {column}) AS rn, count(*) OVER () AS n
      FROM {source} WHERE {column} IS NOT NULL)
    WHERE rn = floor((n + 1) / 2.0) OR rn = ceil((n + 1) / 2.0))"""


PRODUCT_QUADRANTS_SQL = rollup_sql("""
SELECT product_id, category_code, brand, viewing_sessions, overall_conversion_rate, revenue, median_views,
       median_conversion,
       CASE WHEN viewing_sessions >= median_views AND overall_conversion_rate >= median_conversion THEN 'Star'
            WHEN viewing_sessions >= median_views THEN 'High-traffic underperformer'
            WHEN overall_conversion_rate >= median_conversion THEN 'Hidden gem'
            ELSE 'Low priority' END AS quadrant
FROM q CROSS JOIN (SELECT """ + _median_sql("viewing_sessions", "q") + """ AS median_views,
                          """ + _median_sql("overall_conversion_rate", "q") + """ AS median_conversion) m""",
                                  ["q AS (SELECT * FROM agg_product_metrics WHERE viewing_sessions >= 50)"])

REVENUE_PARETO_SQL = rollup_sql("""
SELECT revenue_rank, product_id, category_code, brand, revenue,
       100.0::DOUBLE * CAST(running AS DOUBLE) / NULLIF(total, 0) AS cumulative_revenue_pct
FROM (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS BIGINT) AS revenue_rank, product_id,
             category_code, brand, revenue,
             SUM(CAST(revenue AS DECIMAL(38,4))) OVER (ORDER BY revenue DESC, product_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
      FROM agg_product_metrics WHERE revenue > 0)
CROSS JOIN (SELECT CAST(SUM(CAST(revenue AS DECIMAL(38,4))) AS DOUBLE) AS total
            FROM agg_product_metrics WHERE revenue > 0)
WHERE revenue_rank <= 500""")

PRODUCT_LIFECYCLE_SQL = rollup_sql("""
SELECT d.product_id, d.category_code, d.brand, d.first_seen_date, d.last_seen_date,
       CAST(date_diff('day', d.first_seen_date, d.last_seen_date) AS INTEGER) AS days_active,
       COALESCE(p.n, 0) AS total_purchases
FROM dim_product d LEFT JOIN (SELECT product_id, count(*) AS n FROM fact_events WHERE event_type = 'purchase'
                              GROUP BY product_id) p USING (product_id)
WHERE COALESCE(p.n, 0) >= 20
ORDER BY total_purchases DESC, product_id LIMIT 25""")
