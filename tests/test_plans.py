"""Physical plans: filters and column pruning reach the scan, date filters prune folders, no Python runs per row."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import trends
from cartwheel.plans import builds, jobs
from cartwheel.plans.tables import EventTables
from cartwheel.sources.events import read_event_log


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def built(spark, data_root):
    root = tempfile.mkdtemp(prefix="cartwheel-plans-")
    builds.build_all_tables(spark, read_event_log(spark, os.path.join(data_root, "sf0.001")), root)
    return EventTables.from_built(spark, root)


def test_date_filter_prunes_stored_fact(built):
    df = built.fact.where(F.col("event_date") == "2026-03-05").select("product_id")
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2026-03-05" in plan
    assert "ReadSchema: struct<product_id:bigint>" in plan


def test_category_movers_reads_only_two_months(built):
    plan = plan_of(trends.category_movers(built.fact, "2026-03-01", "2026-04-01"))
    assert "PartitionFilters: [" in plan and "event_date" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_filters_reach_the_raw_scan(spark, data_root):
    raw = read_event_log(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(raw.where(F.col("event_type") == "purchase").select("price"))
    assert "PushedFilters: [IsNotNull(event_type), EqualTo(event_type,purchase)]" in plan
    assert "ReadSchema: struct<event_type:string,price:double>" in plan


@pytest.mark.parametrize("name", ["build_session_product_funnel", "filtered_funnel", "route_questions",
                                  "engagement_deciles", "insight_feed", "answer_questions"])
def test_no_python_evaluation(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_of(df)
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_product_rollup_joins_one_row_per_key(built):
    """Both sides are aggregated to the product before the join."""
    derived = EventTables(stored={n: built.table(n) for n in ("fact_events", "dim_product", "session_product_funnel")})
    plan = derived.products._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 2
    assert plan.count("Aggregate [product_id") >= 2


@pytest.mark.parametrize("name", ["user_segments", "event_type_breakdown", "duplicate_rows"])
def test_each_delivery_is_scanned_once(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    assert plan_of(df).count("FileScan parquet") == 2


@pytest.mark.parametrize("name", ["category_funnel", "price_band_share", "product_lifecycle", "weekly_purchase_cohorts"])
def test_reports_with_several_paths_read_the_stored_fact(spark, data_root, name):
    files = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")).inputFiles()
    assert files and all("/fact_events-" in f for f in files)


def test_a_build_groups_the_stored_fact_by_session_with_one_shuffle(built):
    tables = builds._stored_by_session(built.fact)
    assert "Exchange" not in plan_of(tables.sessions) and "Exchange" not in plan_of(tables.pairs)
    assert tables.pairs.count() == built.pairs.count() > 0


@pytest.mark.parametrize("name", ["overview_kpis", "top_products", "top_products_by_conversion", "category_funnel"])
def test_reports_group_whole_sessions_as_they_are_stored(spark, data_root, name):
    assert "Bucketed: true" in plan_of(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
