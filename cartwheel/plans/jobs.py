"""Runnable jobs: each takes a Spark session and a folder of input tables and returns a DataFrame.

The folder holds one parquet per input table: the two event deliveries
(``shop_events``, ``event_backfill``) and, for the request-driven jobs,
``analyst_questions``, ``funnel_requests`` and ``dimension_requests``. Every
job derives what it needs from the raw deliveries with the operators of
``cartwheel.operators``; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import (catalog, changes, funnel, insights, journeys, model, pricing, products, quality,
                                 questions, trends, users, visits)
from cartwheel.plans import builds, receiving
from cartwheel.plans.tables import BASE_COLUMNS, EventTables, input_table
from cartwheel.session import work_dir
from cartwheel.sources.events import delivery_paths, read_event_log


def _t(spark: SparkSession, data_dir: str) -> EventTables:
    return EventTables.from_folder(spark, data_dir)


def _build(spark: SparkSession, data_dir: str, name: str, shared: bool = False) -> DataFrame:
    """Build one modelled table from the deliveries and write it to a fresh folder under the checkpoint root."""
    tables = _shared(spark, data_dir) if shared else _t(spark, data_dir)
    return builds.build_table(spark, tables, name, work_dir(spark, name))


def _shared(spark: SparkSession, data_dir: str, columns: list[str] = BASE_COLUMNS) -> EventTables:
    """Tables for jobs that read the fact along several paths: the log is cleaned once, and these columns are written."""
    return EventTables.from_folder(spark, data_dir, ("fact_events",), columns)


def _shared_pairs(spark: SparkSession, data_dir: str) -> EventTables:
    """Tables for jobs made of several reports: the pairs and the rollups' summaries are written once, too."""
    return EventTables.from_folder(spark, data_dir, ("fact_events", "session_product_funnel", "event_summary", "pair_summary"))


# --- raw log and modelled tables -------------------------------------------

def union_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both deliveries as one typed raw table, columns matched by name."""
    return read_event_log(spark, data_dir)


def build_fact_events(spark, data_dir):
    """The clean, deduplicated event fact, written to a fresh folder under the checkpoint root."""
    return _build(spark, data_dir, "fact_events")


def build_dim_product(spark, data_dir):
    """The product dimension with canonical attributes, written to a fresh folder under the checkpoint root."""
    return _build(spark, data_dir, "dim_product")


def build_dim_category(spark, data_dir):
    """The category dimension over canonical codes, written to a fresh folder under the checkpoint root."""
    return _build(spark, data_dir, "dim_category")


def build_session_summary(spark, data_dir):
    """One row per session, written to a fresh folder under the checkpoint root."""
    return _build(spark, data_dir, "session_summary")


def build_session_product_funnel(spark, data_dir):
    """One row per session and product with its ordered funnel, written to a fresh folder under the checkpoint root."""
    return _build(spark, data_dir, "session_product_funnel")


def session_product_funnel_by_day(spark, data_dir):
    """Session-by-product pairs split at every midnight, the form a day-by-day chunked load produces.

    Comparing its size and abandonment with the unsplit pairs shows how much a
    chunked build inflates pairs and turns late purchases into abandonments.
    """
    return model.session_product_funnel(_t(spark, data_dir).fact, split_by="day")


def build_daily_funnel(spark, data_dir):
    """The daily rollup, written to a fresh folder under the checkpoint root."""
    return _build(spark, data_dir, "agg_daily_funnel")


def build_product_metrics(spark, data_dir):
    """The product rollup, written to a fresh folder under the checkpoint root."""
    return _build(spark, data_dir, "agg_product_metrics", shared=True)


def build_category_metrics(spark, data_dir):
    """The category rollup, written to a fresh folder under the checkpoint root."""
    return _build(spark, data_dir, "agg_category_metrics", shared=True)


def build_brand_metrics(spark, data_dir):
    """The brand rollup, written to a fresh folder under the checkpoint root."""
    return _build(spark, data_dir, "agg_brand_metrics", shared=True)


def build_price_band_metrics(spark, data_dir):
    """The price-band rollup, written to a fresh folder under the checkpoint root."""
    return _build(spark, data_dir, "agg_price_band_metrics", shared=True)


def build_user_metrics(spark, data_dir):
    """The user rollup, written to a fresh folder under the checkpoint root."""
    return _build(spark, data_dir, "agg_user_metrics")


# --- profile checks ---------------------------------------------------------

def _raw_check(check):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return check(read_event_log(spark, data_dir))
    job.__name__ = check.__name__
    job.__doc__ = check.__doc__
    return job


rows_per_source = _raw_check(quality.rows_per_source)
schema_report = _raw_check(quality.schema_report)
event_time_range = _raw_check(quality.event_time_range)
event_type_breakdown = _raw_check(quality.event_type_breakdown)
cardinalities = _raw_check(quality.cardinalities)
approx_cardinalities = _raw_check(quality.approx_cardinalities)
null_rates = _raw_check(quality.null_rates)
duplicate_rows = _raw_check(quality.duplicate_rows)
price_sanity = _raw_check(quality.price_sanity)
event_type_domain = _raw_check(quality.event_type_domain)
category_sample = _raw_check(quality.category_sample)
attribute_coverage = _raw_check(quality.attribute_coverage)
session_integrity = _raw_check(quality.session_integrity)
daily_coverage = _raw_check(quality.daily_coverage)


def approx_daily_distinct(spark, data_dir):
    """Per day: clean events and sketched distinct sessions and users."""
    return quality.approx_daily_distinct(_t(spark, data_dir).fact)


# --- funnel -----------------------------------------------------------------

def macro_funnel(spark, data_dir):
    """Session-level funnel over valid sessions."""
    return funnel.macro_funnel(_t(spark, data_dir).sessions)


def product_funnel(spark, data_dir):
    """Pair funnel over all session-product pairs."""
    return funnel.product_funnel(_t(spark, data_dir).pairs)


def funnel_stages(spark, data_dir):
    """The macro funnel as stage rows."""
    return funnel.funnel_stages(_t(spark, data_dir).sessions)


def worst_funnel_stage(spark, data_dir):
    """The macro stage with the largest drop-off."""
    return funnel.worst_funnel_stage(_t(spark, data_dir).sessions)


def cart_abandonment(spark, data_dir):
    """Overall cart abandonment of pairs."""
    return funnel.cart_abandonment(_t(spark, data_dir).pairs)


def abandonment_by_category(spark, data_dir):
    """Worst cart abandonment by category."""
    return funnel.abandonment_by_category(_t(spark, data_dir).pairs)


def abandonment_by_price_band(spark, data_dir):
    """Cart abandonment by pair price band."""
    return funnel.abandonment_by_price_band(_t(spark, data_dir).pairs)


def overview_kpis(spark, data_dir):
    """Headline figures."""
    t = _shared(spark, data_dir)
    return funnel.overview_kpis(t.fact, t.sessions, t.pairs)


def filtered_funnel(spark, data_dir):
    """Pair funnel for each dashboard filter request."""
    return funnel.filtered_funnel(_t(spark, data_dir).pairs, input_table(spark, data_dir, "funnel_requests"))


def dimension_funnel(spark, data_dir):
    """Funnel of one category, brand or band per request, from its rollup."""
    t = _shared(spark, data_dir)
    return funnel.dimension_funnel(t.categories, t.brands, t.bands,
                                   input_table(spark, data_dir, "dimension_requests"))


def filter_options(spark, data_dir):
    """Values offered in the dashboard filters."""
    t = _shared(spark, data_dir)
    return funnel.filter_options(t.categories, t.brands)


# --- products ---------------------------------------------------------------

def top_products_by_conversion(spark, data_dir):
    """Best-converting products with enough viewing sessions."""
    return products.top_products_by_conversion(_shared(spark, data_dir).products)


def top_products(spark, data_dir):
    """Top products by views, purchases, conversion and revenue."""
    return products.top_products(_shared(spark, data_dir).products)


def high_traffic_low_conversion(spark, data_dir):
    """Busiest-quartile products with bottom-quarter conversion."""
    return products.high_traffic_low_conversion(_shared(spark, data_dir).products)


def carted_not_purchased(spark, data_dir):
    """Often-carted products rarely bought after carting."""
    return products.carted_not_purchased(_shared(spark, data_dir).products)


def product_quadrants(spark, data_dir):
    """Products split at median traffic and conversion."""
    return products.product_quadrants(_shared(spark, data_dir).products)


def revenue_pareto(spark, data_dir):
    """Revenue concentration over the top products."""
    return products.revenue_pareto(_shared(spark, data_dir).products)


def product_lifecycle(spark, data_dir):
    """Most-purchased products with their active span."""
    t = _shared(spark, data_dir)
    return products.product_lifecycle(t.dim_product, t.fact)


# --- categories and brands --------------------------------------------------

def category_funnel(spark, data_dir):
    """Busy categories with rates and shares."""
    return catalog.category_funnel(_shared(spark, data_dir).categories)


def top_categories(spark, data_dir):
    """Top categories by revenue, views and conversion."""
    return catalog.top_categories(_shared(spark, data_dir).categories)


def traffic_revenue_gap(spark, data_dir):
    """Categories whose view share most exceeds their revenue share."""
    return catalog.traffic_revenue_gap(_shared(spark, data_dir).categories)


def category_revenue_contribution(spark, data_dir):
    """Categories ranked by revenue with cumulative share."""
    return catalog.category_revenue_contribution(_shared(spark, data_dir).categories)


def brand_performance(spark, data_dir):
    """Leading brands by revenue."""
    return catalog.brand_performance(_shared(spark, data_dir).brands)


def brand_extremes(spark, data_dir):
    """Best and worst converting busy brands."""
    return catalog.brand_extremes(_shared(spark, data_dir).brands)


def category_engagement_depth(spark, data_dir):
    """Categories where sessions view the most products."""
    return catalog.category_engagement_depth(_t(spark, data_dir).pairs)


def funnel_friction_ranking(spark, data_dir):
    """Busy categories tagged by their weakest funnel stage."""
    return catalog.funnel_friction_ranking(_shared(spark, data_dir).categories)


def category_scorecard(spark, data_dir):
    """Busy categories labelled by view and revenue share."""
    return catalog.category_scorecard(_shared(spark, data_dir).categories)


# --- price ------------------------------------------------------------------

def price_band_conversion(spark, data_dir):
    """Per price band conversion, abandonment and revenue."""
    return pricing.price_band_conversion(_shared(spark, data_dir).bands)


def price_band_share(spark, data_dir):
    """Per price band share of views and revenue."""
    return pricing.price_band_share(_shared(spark, data_dir).bands)


def category_price_band_conversion(spark, data_dir):
    """Pair conversion per category and price band."""
    return pricing.category_price_band_conversion(_t(spark, data_dir).pairs)


def price_decile_conversion(spark, data_dir):
    """Conversion by product price decile."""
    return pricing.price_decile_conversion(_shared(spark, data_dir).products)


# --- users ------------------------------------------------------------------

def user_segments(spark, data_dir):
    """Users per behavioural segment."""
    return users.user_segments(_t(spark, data_dir).users)


def repeat_purchase_summary(spark, data_dir):
    """One-time against repeat buyers."""
    return users.repeat_purchase_summary(_t(spark, data_dir).users)


def new_vs_returning_weekly(spark, data_dir):
    """New and returning active users per week."""
    return users.new_vs_returning_weekly(_t(spark, data_dir).fact)


def engagement_deciles(spark, data_dir):
    """Users in ten equal groups by event count."""
    return users.engagement_deciles(_t(spark, data_dir).users)


def rfm_segments(spark, data_dir):
    """Recency, frequency and monetary score triples of purchasers."""
    return users.rfm_segments(_shared(spark, data_dir, ["event_date", "event_type", "price", "user_id"]).fact)


def weekly_purchase_cohorts(spark, data_dir):
    """Weekly cohorts and their purchasing share in the next weeks."""
    return users.weekly_purchase_cohorts(_shared(spark, data_dir, ["event_date", "event_type", "user_id"]).fact)


def session_depth_conversion(spark, data_dir):
    """Sessions by number of viewed products, with purchase rate."""
    return users.session_depth_conversion(_t(spark, data_dir).pairs)


# --- time -------------------------------------------------------------------

def daily_trend(spark, data_dir):
    """Daily counts with trailing averages."""
    return trends.daily_trend(_t(spark, data_dir).daily)


def weekly_trend(spark, data_dir):
    """Weekly totals with week-over-week change."""
    return trends.weekly_trend(_t(spark, data_dir).daily)


def hourly_pattern(spark, data_dir):
    """Events by hour of day."""
    return trends.hourly_pattern(_t(spark, data_dir).fact)


def weekday_seasonality(spark, data_dir):
    """Average activity per weekday."""
    return trends.weekday_seasonality(_t(spark, data_dir).daily)


def category_monthly_trend(spark, data_dir):
    """Monthly purchase rate of views per category."""
    return trends.category_monthly_trend(_t(spark, data_dir).fact)


def category_movers(spark, data_dir):
    """Categories whose purchase rate changed most between two months."""
    return trends.category_movers(_t(spark, data_dir).fact)


# --- findings and questions ------------------------------------------------

def price_band_extremes(spark, data_dir):
    """Best and worst converting price bands."""
    return insights.price_band_extremes(_shared(spark, data_dir).bands)


def latest_week_change(spark, data_dir):
    """The latest week's change with the top category mover."""
    t = _shared(spark, data_dir)
    return insights.latest_week_change(t.daily, t.fact)


def insight_feed(spark, data_dir):
    """Up to eight ranked findings."""
    t = _shared_pairs(spark, data_dir)
    return insights.insight_feed(t.categories, t.pairs, t.bands, t.products)


def route_questions(spark, data_dir):
    """Intent of each analyst question."""
    return questions.route_questions(input_table(spark, data_dir, "analyst_questions"))


def answer_questions(spark, data_dir):
    """Each analyst question answered from its report."""
    return questions.answer_questions(input_table(spark, data_dir, "analyst_questions"), _shared_pairs(spark, data_dir))


def answer_evidence(spark, data_dir):
    """The figures behind every answer, and whether there is enough data for them."""
    return questions.answer_evidence(_shared_pairs(spark, data_dir))


def receive_deliveries(spark, data_dir):
    """Screen both deliveries into a fresh folder: rows accepted, repeated and set aside per source and date."""
    return receiving.receive_deliveries(spark, delivery_paths(data_dir), work_dir(spark, "received"))


__all__ = [name for name in dir() if not name.startswith("_") and name not in (
    "BASE_COLUMNS", "DataFrame", "SparkSession", "EventTables", "annotations", "catalog", "funnel", "input_table", "insights",
    "model", "pricing", "builds", "work_dir", "products", "quality", "questions", "read_event_log", "delivery_paths", "receiving", "trends", "users", "visits")]


# --- journeys and changes ---------------------------------------------------

def cart_outcomes(spark, data_dir):
    """Whether each user bought each product they had carted, in the same session, later or never."""
    columns = ["event_time", "event_date", "event_type", "product_id", "category_id", "category_code", "brand", "price", "user_id", "user_session"]
    tables = _shared(spark, data_dir, columns)
    return journeys.cart_outcomes(tables.fact, tables.dim_product)


def infer_visits(spark, data_dir):
    """Visits rebuilt from the gaps in each user's activity, compared with the supplied sessions."""
    columns = ["event_time", "event_date", "event_type", "price", "user_id", "user_session"]
    return visits.infer_visits(_shared(spark, data_dir, columns).fact)


def products_bought_together(spark, data_dir):
    """Products bought in the same session, and how much more often than chance would have it."""
    return journeys.products_bought_together(_t(spark, data_dir).fact)


def session_split_reconciliation(spark, data_dir):
    """The extra session and pair rows of a build in monthly or daily chunks."""
    return journeys.session_splits(_t(spark, data_dir).fact)


def product_price_history(spark, data_dir):
    """Each product's price periods with their traffic, purchases and revenue."""
    return changes.product_price_history(_t(spark, data_dir).fact)


def conversion_change_breakdown(spark, data_dir):
    """What moved the latest full week's conversion: traffic or rates, by category, price band and user type."""
    columns = ["event_date", "event_type", "category_code", "price_band", "user_id"]
    return changes.conversion_change_breakdown(_shared(spark, data_dir, columns).fact)
