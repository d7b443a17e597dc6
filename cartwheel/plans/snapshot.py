"""Readers of the serving snapshot: each filters, sorts and limits one written table, and never touches the event log.

Ties in a reader's order go to the table's key, ascending.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import UNCATEGORIZED
from cartwheel.plans.builds import READ_SEVERAL_TIMES, export_serving_snapshot, read_snapshot
from cartwheel.plans.tables import EventTables
from cartwheel.session import work_dir


def daily_funnel(spark: SparkSession, root: str) -> DataFrame:
    return read_snapshot(spark, root, "agg_daily_funnel", order_by="event_date")


def busiest_products(spark: SparkSession, root: str, limit: int | None = 25) -> DataFrame:
    return read_snapshot(spark, root, "agg_product_metrics", None, [F.desc("view_events"), "product_id"], limit)


def busy_categories(spark: SparkSession, root: str, min_views: int = 500) -> DataFrame:
    return read_snapshot(spark, root, "agg_category_metrics", F.col("view_events") >= min_views, [F.desc("view_events"), "category_code"])


def leading_brands(spark: SparkSession, root: str, min_views: int = 500, limit: int | None = 30) -> DataFrame:
    return read_snapshot(spark, root, "agg_brand_metrics", F.col("view_events") >= min_views, [F.desc("revenue"), "brand"], limit)


def price_bands(spark: SparkSession, root: str) -> DataFrame:
    return read_snapshot(spark, root, "agg_price_band_metrics", order_by=F.asc_nulls_last("band_order"))


def overview(spark: SparkSession, root: str) -> DataFrame:
    return read_snapshot(spark, root, "snapshot_overview_kpis")


def funnel_stages(spark: SparkSession, root: str) -> DataFrame:
    return read_snapshot(spark, root, "snapshot_funnel_stages", order_by="stage_order")


def category_movers(spark: SparkSession, root: str, limit: int | None = 10) -> DataFrame:
    return read_snapshot(spark, root, "snapshot_category_movers", None, [F.desc(F.abs("conversion_pct_change")), "category"], limit)


def weekly_users(spark: SparkSession, root: str) -> DataFrame:
    return read_snapshot(spark, root, "snapshot_new_vs_returning_weekly", order_by="week_start")


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    return read_snapshot(spark, root, "snapshot_user_segments", None, [F.desc("total_revenue_from_segment"), "activity_segment"])


def repeat_purchasers(spark: SparkSession, root: str) -> DataFrame:
    return read_snapshot(spark, root, "snapshot_repeat_purchase_summary", order_by="is_repeat_purchaser")


def worst_abandonment(spark: SparkSession, root: str, min_carts: int = 500, limit: int | None = 5) -> DataFrame:
    return read_snapshot(spark, root, "snapshot_abandonment_by_category", F.col("carted_pairs") >= min_carts, [F.desc("abandonment_pct"), "category"], limit)


def category_price_bands(spark: SparkSession, root: str, category: str | None = UNCATEGORIZED) -> DataFrame:
    """Conversion per price band of one category, spelled exactly as stored; no rows for an unknown one."""
    found = read_snapshot(spark, root, "snapshot_category_price_band_conversion", F.col("category") == F.lit(category), F.asc_nulls_last("band_order"))
    return found.select("price_band", "band_order", "viewed_pairs", "overall_conversion_pct")


# The dashboard's readers by the table they read.
READERS = {
    "agg_daily_funnel": daily_funnel, "agg_product_metrics": busiest_products, "agg_category_metrics": busy_categories,
    "agg_brand_metrics": leading_brands, "agg_price_band_metrics": price_bands, "snapshot_overview_kpis": overview,
    "snapshot_funnel_stages": funnel_stages, "snapshot_category_movers": category_movers, "snapshot_new_vs_returning_weekly": weekly_users,
    "snapshot_user_segments": user_segments, "snapshot_repeat_purchase_summary": repeat_purchasers,
    "snapshot_abandonment_by_category": worst_abandonment,
}


def _as_cells(name: str, rows: DataFrame) -> DataFrame:
    """A small ordered table as one row per position and column."""
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")

    def cell(column: str, kind: str) -> Column:
        numeric = kind in ("int", "bigint", "double", "tinyint", "smallint", "float") or kind.startswith("decimal")
        return F.struct(F.lit(column).alias("column_name"), (F.col(column).cast("double") if numeric else number).alias("number_value"),
                        (text if numeric else F.col(column).cast("string")).alias("text_value"))

    # sorted rows of a small table come in one or several ranges, whose order the ids keep
    numbered = rows.withColumn("_at", F.monotonically_increasing_id()).withColumn("position", F.row_number().over(Window.orderBy("_at")))
    return numbered.select(F.lit(name).alias("reader"), "position", F.inline(F.array(*[cell(c, kind) for c, kind in rows.dtypes])))


def all_readers(spark: SparkSession, root: str) -> DataFrame:
    """What every reader returns with its defaults, as one table of cells."""
    out = None
    for name, reader in READERS.items():
        cells = _as_cells(name, reader(spark, root))
        out = cells if out is None else out.unionByName(cells)
    return out


def _exported(spark: SparkSession, data_dir: str) -> str:
    root = work_dir(spark, "snapshot")
    export_serving_snapshot(spark, EventTables.from_folder(spark, data_dir, READ_SEVERAL_TIMES), root)
    return root


def snapshot_readers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshot of both deliveries, then show what the dashboard reads from it alone."""
    return all_readers(spark, _exported(spark, data_dir))


def category_price_band_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshot of both deliveries, then look up events without a category by price band."""
    return category_price_bands(spark, _exported(spark, data_dir))
