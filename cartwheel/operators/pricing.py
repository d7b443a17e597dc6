"""Price reports: fixed bands from the band rollup, deciles over the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import band_order, category_label, money, pct
from cartwheel.operators.model import BAND_ORDER_SQL
from cartwheel.operators.ranking import with_ntile
from cartwheel.operators.rollups import rollup_sql


def price_band_conversion(bands: DataFrame) -> DataFrame:
    """Conversion, abandonment and revenue per price band, in band order, as percentages."""
    return bands.select(
        "price_band", "band_order", "n_products", "view_events", "cart_events", "purchase_events",
        (F.lit(100.0) * F.col("view_to_cart_rate")).alias("view_to_cart_pct"),
        (F.lit(100.0) * F.col("cart_to_purchase_rate")).alias("cart_to_purchase_pct"),
        (F.lit(100.0) * F.col("overall_conversion_rate")).alias("overall_conversion_pct"),
        (F.lit(100.0) * F.col("cart_abandonment_rate")).alias("cart_abandonment_pct"),
        "revenue").orderBy(F.col("band_order").asc_nulls_last())


def price_band_share(bands: DataFrame) -> DataFrame:
    """Each band's share of views against its share of revenue, with its conversion."""
    every = Window.partitionBy()      # one row per band: nine at most
    return bands.select("*", F.sum("view_events").over(every).alias("_views"),
                        F.sum(money("revenue")).over(every).cast("double").alias("_rev")).select(
        "price_band", "band_order",
        pct("view_events", "_views").alias("views_share_pct"),
        pct("revenue", "_rev").alias("revenue_share_pct"),
        (F.lit(100.0) * F.col("overall_conversion_rate")).alias("overall_conversion_pct")
    ).orderBy(F.col("band_order").asc_nulls_last())


def category_price_band_conversion(pairs: DataFrame, min_viewed: int = 200,
                                   category: str | None = None) -> DataFrame:
    """Conversion of pairs per category and price band where enough pairs were viewed.

    A given category is applied before grouping, so it filters at the scan.
    """
    label = category_label("category_code")
    src = pairs if category is None else pairs.where(label == F.lit(category))
    grouped = src.groupBy(label.alias("category"), "price_band").agg(
        F.count_if("viewed").alias("viewed_pairs"), F.count_if("view_to_purchase").alias("_vp"))
    return grouped.where(F.col("viewed_pairs") >= min_viewed).select(
        "category", "price_band", band_order("price_band").alias("band_order"), "viewed_pairs",
        pct("_vp", "viewed_pairs").alias("overall_conversion_pct"))


def price_decile_conversion(products: DataFrame, min_viewing: int = 50) -> DataFrame:
    """Conversion by product price decile over products with enough viewing sessions."""
    q = products.where(F.col("viewing_sessions") >= min_viewing).select(
        "product_id", "avg_price", "overall_conversion_rate")
    tiled = with_ntile(q, 10, [F.col("avg_price").asc_nulls_last(), F.col("product_id").asc()], "price_decile")
    return tiled.groupBy("price_decile").agg(
        F.count(F.lit(1)).alias("n_products"),
        F.min("avg_price").alias("min_price"),
        F.max("avg_price").alias("max_price"),
        (F.lit(100.0) * F.avg("overall_conversion_rate")).alias("avg_conversion_pct"))


# ---------------------------------------------------------------------------
# DuckDB statements of the price reports.
# ---------------------------------------------------------------------------

PRICE_BAND_CONVERSION_SQL = rollup_sql("""
SELECT price_band, band_order, n_products, view_events, cart_events, purchase_events,
       100.0::DOUBLE * view_to_cart_rate AS view_to_cart_pct, 100.0::DOUBLE * cart_to_purchase_rate AS cart_to_purchase_pct,
       100.0::DOUBLE * overall_conversion_rate AS overall_conversion_pct,
       100.0::DOUBLE * cart_abandonment_rate AS cart_abandonment_pct, revenue
FROM agg_price_band_metrics ORDER BY band_order NULLS LAST""")

PRICE_BAND_SHARE_SQL = rollup_sql("""
SELECT price_band, band_order, 100.0::DOUBLE * view_events / NULLIF(t.views, 0) AS views_share_pct,
       100.0::DOUBLE * revenue / NULLIF(t.rev, 0) AS revenue_share_pct,
       100.0::DOUBLE * overall_conversion_rate AS overall_conversion_pct
FROM agg_price_band_metrics CROSS JOIN (SELECT sum(view_events) AS views,
     CAST(SUM(CAST(revenue AS DECIMAL(38,4))) AS DOUBLE) AS rev FROM agg_price_band_metrics) t
ORDER BY band_order NULLS LAST""")


def category_price_band_conversion_sql(min_viewed: int = 200, category: str | None = None) -> str:
    where = "" if category is None else f"WHERE COALESCE(category_code, 'Uncategorized') = '{category}'"
    return rollup_sql(f"""
SELECT category, price_band, """ + BAND_ORDER_SQL.format(b="price_band") + f""" AS band_order, viewed_pairs,
       100.0::DOUBLE * vp / NULLIF(viewed_pairs, 0) AS overall_conversion_pct
FROM (SELECT COALESCE(category_code, 'Uncategorized') AS category, price_band,
             count(*) FILTER (WHERE viewed) AS viewed_pairs, count(*) FILTER (WHERE view_to_purchase) AS vp
      FROM session_product_funnel {where} GROUP BY 1, 2)
WHERE viewed_pairs >= {min_viewed}""")


CATEGORY_PRICE_BAND_CONVERSION_SQL = category_price_band_conversion_sql()

PRICE_DECILE_CONVERSION_SQL = rollup_sql("""
SELECT price_decile, count(*) AS n_products, min(avg_price) AS min_price, max(avg_price) AS max_price,
       100.0::DOUBLE * avg(overall_conversion_rate) AS avg_conversion_pct
FROM (SELECT *, CAST(ntile(10) OVER (ORDER BY avg_price ASC NULLS LAST, product_id) AS INTEGER) AS price_decile
      FROM agg_product_metrics WHERE viewing_sessions >= 50)
GROUP BY price_decile""")
