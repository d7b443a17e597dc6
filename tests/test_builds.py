"""Whole-build jobs: resume, incremental loads, snapshot, parameterised SQL, profile."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from cartwheel.plans import builds
from cartwheel.plans.tables import TABLE_NAMES, EventTables
from cartwheel.sources.events import read_event_log, union_event_files
from cartwheel.sources.tables import table_path
from tests.events import BASE, event, raw_frame


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple((v is None, str(v)) for v in row))


def test_snapshot_manifest(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="cartwheel-snap-")
    rows = dict(_rows(builds.export_serving_snapshot(spark, EventTables.from_folder(spark, d), out)))
    assert len(rows) == 15
    assert rows["snapshot_funnel_stages"] == 3 and rows["snapshot_overview_kpis"] == 1


def test_query_tables_binds_parameters(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    t = EventTables.from_folder(spark, d)
    out = builds.query_tables(spark, t, "SELECT count(*) AS n FROM agg_daily_funnel WHERE n_views >= :v", {"v": 0})
    assert out.first()["n"] == t.daily.count()


def test_profile_writes_every_check(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="cartwheel-profile-")
    rows = dict(_rows(builds.profile_raw_events(spark, read_event_log(spark, d), out)))
    assert len(rows) == 13 and rows["schema_report"] == 9 and rows["rows_per_source"] == 3
    assert all(os.path.exists(os.path.join(out, name, "_SUCCESS")) for name in rows)


def _same_as_fresh(spark, root):
    """Every stored table equals the one derived anew from the stored fact."""
    stored = EventTables.from_built(spark, root)
    fresh = EventTables(stored={"fact_events": stored.fact})
    for name in TABLE_NAMES:
        expected = fresh.table(name)
        assert _rows(stored.table(name).select(*expected.columns)) == _rows(expected), name


def _day(n):
    return BASE + dt.timedelta(days=n)


def test_pair_that_moves_to_an_earlier_date_is_not_kept_twice(spark):
    root = tempfile.mkdtemp(prefix="cartwheel-load-")
    builds.build_all_tables(spark, raw_frame(spark, [event("s", 1, "cart", base=_day(1)), event("t", 2, "view", base=_day(3))]), root)
    builds.load_missing_periods(spark, raw_frame(spark, [event("s", 1, "view", base=_day(0))]), root)
    _same_as_fresh(spark, root)
    assert EventTables.from_built(spark, root).pairs.where("user_session = 's'").count() == 1


@pytest.mark.parametrize("stop_at", ["session_summary", "session_product_funnel", "agg_daily_funnel"])
def test_stopped_load_is_finished_by_the_next(spark, monkeypatch, stop_at):
    root = tempfile.mkdtemp(prefix="cartwheel-load-")
    builds.build_all_tables(spark, raw_frame(spark, [event("s", 1, "view")]), root)
    later = raw_frame(spark, [event("s", 1, "purchase", base=_day(1))])
    write = builds.write_table

    def stopping(df, root, name, *args, **kwargs):
        if name == stop_at:
            raise RuntimeError("stopped")
        write(df, root, name, *args, **kwargs)

    monkeypatch.setattr(builds, "write_table", stopping)
    with pytest.raises(RuntimeError):
        builds.load_missing_periods(spark, later, root)
    monkeypatch.setattr(builds, "write_table", write)
    builds.load_missing_periods(spark, later, root)
    _same_as_fresh(spark, root)


def test_stopped_rebuild_leaves_no_stale_tables(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="cartwheel-build-")
    builds.build_all_tables(spark, raw_frame(spark, [event("s", 1, "view")]), root)
    larger = raw_frame(spark, [event("s", 1, "view"), event("t", 2, "purchase")])
    write = builds.write_table

    def only_fact(df, root, name, *args, **kwargs):
        if name != "fact_events":
            raise RuntimeError("stopped")
        write(df, root, name, *args, **kwargs)

    monkeypatch.setattr(builds, "write_table", only_fact)
    with pytest.raises(RuntimeError):
        builds.build_all_tables(spark, larger, root, resume=False)
    monkeypatch.setattr(builds, "write_table", write)
    builds.build_all_tables(spark, larger, root)
    _same_as_fresh(spark, root)
    assert EventTables.from_built(spark, root).table("dim_product").count() == 2


def _stop_at(monkeypatch, name_to_stop):
    """Writes of this table fail from now on; returns what undoes it."""
    write = builds.write_table

    def stopping(df, root, name, *args, **kwargs):
        if name == name_to_stop and "/merge-" not in root:
            raise RuntimeError("stopped")
        write(df, root, name, *args, **kwargs)

    monkeypatch.setattr(builds, "write_table", stopping)
    return lambda: monkeypatch.setattr(builds, "write_table", write)


def test_build_after_a_stopped_load_leaves_no_stale_tables(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="cartwheel-load-")
    first = raw_frame(spark, [event("s", 1, "view")])
    builds.build_all_tables(spark, first, root)
    undo = _stop_at(monkeypatch, "session_summary")
    with pytest.raises(RuntimeError):
        builds.load_missing_periods(spark, raw_frame(spark, [event("t", 1, "purchase", base=_day(1))]), root)
    undo()
    assert dict(_rows(builds.build_all_tables(spark, first, root)))["session_summary"] == 2
    _same_as_fresh(spark, root)


@pytest.mark.parametrize("stop_at, then", [("fact_events", "merge"), ("fact_events", "build"), ("session_product_funnel", "merge"), ("agg_user_metrics", "load")])
def test_stopped_merge_is_finished(spark, monkeypatch, stop_at, then):
    root = tempfile.mkdtemp(prefix="cartwheel-merge-")
    main = raw_frame(spark, [event("s", 1, "view"), event("s", 2, "view", 1), event("t", 1, "view", user=2, base=_day(1))])
    late = raw_frame(spark, [event("s", 1, "view"), event("s", 1, "purchase", 2), event("s", 1, "purchase", 2, brand=None), event("t", 3, "view", base=_day(1))])
    builds.build_all_tables(spark, main, root)
    undo = _stop_at(monkeypatch, stop_at)
    with pytest.raises(RuntimeError):
        builds.merge_late_events(spark, late, root)
    undo()
    {"merge": lambda: builds.merge_late_events(spark, late, root), "build": lambda: builds.build_all_tables(spark, main, root),
     "load": lambda: builds.load_missing_periods(spark, late, root)}[then]()
    assert EventTables.from_built(spark, root).fact.count() == 6
    _same_as_fresh(spark, root)


def test_a_written_fact_keeps_sessions_together(spark):
    raw = raw_frame(spark, [event("s1", product, "view") for product in range(200)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        fact = EventTables(raw, write_once=("fact_events",)).fact
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert fact.count() == 200
    assert fact.select(F.input_file_name()).distinct().count() == 1


def test_merge_adds_files_and_leaves_stored_ones(spark):
    root = tempfile.mkdtemp(prefix="cartwheel-merge-")
    builds.build_all_tables(spark, raw_frame(spark, [event("s", 1, "view")]), root)
    folder = os.path.join(table_path(root, "fact_events"), f"event_date={BASE.date()}")
    before = set(os.listdir(folder))
    builds.merge_late_events(spark, raw_frame(spark, [event("s", 1, "view"), event("s", 1, "cart", 1)]), root)
    assert before < set(os.listdir(folder))
    _same_as_fresh(spark, root)
