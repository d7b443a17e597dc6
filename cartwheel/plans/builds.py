"""Whole-build jobs: build all tables with resume, incremental loads, reconciliation, the serving snapshot.

Every table is written to a folder, and downstream tables are built from what
was written, so each stage starts from stored data rather than from the full
lineage: a lost executor costs one stage, not the whole build.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.expressions import money
from cartwheel.operators import model, rollups
from cartwheel.operators.funnel import abandonment_by_category, funnel_stages, overview_kpis
from cartwheel.operators.model import FACT_COLUMNS, model_sql
from cartwheel.operators.pricing import category_price_band_conversion
from cartwheel.operators.quality import (FROM_BREAKDOWN, FROM_TOTALS, event_type_breakdown, profile_checks,
                                        source_totals)
from cartwheel.operators.trends import category_movers
from cartwheel.operators.users import new_vs_returning_weekly, repeat_purchase_summary, user_segments
from cartwheel.plans.tables import BASE_COLUMNS, TABLE_NAMES, EventTables
from cartwheel.session import work_dir
from cartwheel.sources.events import RAW_COLUMNS, delivery_paths, read_event_log, union_event_files
from cartwheel.sources.tables import DATE_PARTITIONED, mark, marked, read_stored, stored_by_key, table_complete, write_table

log = logging.getLogger("cartwheel.build")

# Upstream tables of each modelled table.
DEPENDS_ON = {
    "fact_events": [], "dim_product": ["fact_events"], "dim_category": ["dim_product"],
    "session_summary": ["fact_events"], "session_product_funnel": ["fact_events"],
    "agg_daily_funnel": ["fact_events"], "agg_product_metrics": ["dim_product", "fact_events", "session_product_funnel"],
    "agg_category_metrics": ["fact_events", "session_product_funnel"],
    "agg_brand_metrics": ["fact_events", "session_product_funnel"],
    "agg_price_band_metrics": ["fact_events", "session_product_funnel"], "agg_user_metrics": ["fact_events"],
}
ROLLUPS = ["agg_daily_funnel", "agg_product_metrics", "agg_category_metrics", "agg_brand_metrics",
           "agg_price_band_metrics", "agg_user_metrics"]


# Tables that group the fact by session first.
GROUPED_BY_SESSION = ("session_summary", "session_product_funnel", "agg_daily_funnel", "agg_user_metrics")


def _stored_by_session(fact: DataFrame) -> EventTables:
    """The fact once more in a working folder, session by session: one shuffle serves all tables that group it so."""
    events = fact.select(*BASE_COLUMNS)
    by_session = stored_by_key(events.repartition("user_session"), work_dir(fact.sparkSession, "by_session"), "user_session")
    return EventTables(stored={"fact_events": by_session}, whole_sessions=True)


def _derive(name: str, stored: EventTables, raw: DataFrame | None) -> DataFrame:
    if name == "fact_events":
        return model.fact_events(raw)
    return EventTables(stored={n: df for n, df in stored._stored.items() if n != name}).table(name)


def _write_observed(df: DataFrame, root: str, name: str, metrics: dict, dealt: bool = False) -> dict:
    obs = Observation(name)
    observed = df.observe(obs, *[expr.alias(k) for k, expr in metrics.items()])
    write_table(observed, root, name, "event_date" if name in DATE_PARTITIONED else None, dealt=dealt)
    return obs.get


def _write_products(fact: DataFrame, root: str) -> None:
    """Write the product dimension, and log how many products carry more than one attribute triple."""
    several = Observation("several_triples")
    got = _write_observed(model.dim_product(fact, several), root, "dim_product", {"rows": F.count(F.lit(1))})
    log.info("built dim_product: %s, %s products with more than one attribute triple", got, several.get.get("products"))


def manifest(spark: SparkSession, root: str, names: list[str]) -> DataFrame:
    """(table_name, n_rows) of stored tables, counted by Spark from the written files."""
    out = None
    for name in names:
        part = read_stored(spark, root, name).agg(F.lit(name).alias("table_name"),
                                                  F.count(F.lit(1)).alias("n_rows"))
        out = part if out is None else out.unionByName(part)
    return out


# Build waves: every table of a wave depends only on tables of earlier waves.
BUILD_WAVES = [["fact_events"],
               ["dim_product", "session_summary", "session_product_funnel", "agg_daily_funnel", "agg_user_metrics"],
               ["dim_category", "agg_product_metrics", "agg_category_metrics", "agg_brand_metrics",
                "agg_price_band_metrics"]]


# Notes beside the tables: what an unfinished build still has to write, and the first new day of an unfinished load.
TO_BUILD, TO_REFRESH = "tables-to-build.txt", "load-to-finish.txt"
# The folder that holds the fact's new date folders, until a merge has put them in place.
TO_MERGE = "merge-to-finish.txt"


def run_concurrently(tasks: list, max_workers: int = 4) -> list:
    """Run independent Spark actions from a few driver threads so their jobs share the cluster."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def build_all_tables(spark: SparkSession, raw: DataFrame, root: str, resume: bool = True) -> DataFrame:
    """Build the eleven modelled tables under ``root`` and return their row counts.

    With ``resume``, a table whose write completed is kept unless a table it
    depends on is rebuilt; the six rollups are always rebuilt. After a load or merge
    that stopped, all tables that follow from the fact are rebuilt. Tables still to be
    built are noted beside them before any is written, so a build that stops
    rebuilds all of these when it is run again. Tables grouped by session share a copy of the fact
    that keeps sessions together. Tables of one wave are
    independent and are written concurrently.
    """
    stored = EventTables(stored={})
    unfinished = set((marked(spark, root, TO_BUILD) or "").split())
    _finish_merge(spark, root)
    if marked(spark, root, TO_REFRESH):     # a load stopped after the fact: what follows from it may be old
        unfinished |= set(DEPENDS_ON) - {"fact_events"}
    pending: list[str] = []
    for name in (n for wave in BUILD_WAVES for n in wave):
        keep = resume and name not in ROLLUPS and name not in unfinished and table_complete(spark, root, name)
        if not keep or any(dep in pending for dep in DEPENDS_ON[name]):
            pending.append(name)
    mark(spark, root, TO_BUILD, " ".join(pending))

    by_session = None

    def build(name: str):
        df = by_session.table(name) if name in GROUPED_BY_SESSION else _derive(name, stored, raw)
        metrics = {"rows": F.count(F.lit(1))}
        if name == "session_summary":
            metrics["invalid_sessions"] = F.count_if(~F.col("is_valid_session"))
        if name == "session_product_funnel":
            metrics["purchases_without_cart"] = F.count_if("purchased_without_cart")
        if name == "fact_events":
            metrics["prices_left_out"] = F.count_if(F.col("price").isNotNull() & money("price").isNull())
            raw_obs = Observation("raw_rows")
            df = model.fact_events(raw.observe(raw_obs, F.count(F.lit(1)).alias("raw_rows")), by_date=True)
            got = _write_observed(df, root, name, metrics, dealt=True)
            log.info("raw rows %s, deduplicated rows %s, prices too large to sum %s", raw_obs.get.get("raw_rows"), got.get("rows"),
                     got.get("prices_left_out"))
        elif name == "dim_product":
            _write_products(stored._stored["fact_events"], root)
        else:
            log.info("built %s: %s", name, _write_observed(df, root, name, metrics))

    # the four attribute rollups of the last wave share one scan of the fact and of the pairs
    def store_event_summary():
        stored._stored["event_summary"] = rollups.event_summary(stored._stored["fact_events"]).checkpoint()

    def store_pair_summary():
        stored._stored["pair_summary"] = rollups.pair_summary(stored._stored["session_product_funnel"]).checkpoint()

    for wave in BUILD_WAVES:
        todo = [name for name in wave if name in pending]
        if set(todo) & set(GROUPED_BY_SESSION):
            by_session = _stored_by_session(stored._stored["fact_events"])
        run_concurrently([lambda n=name: build(n) for name in todo])
        pending = [name for name in pending if name not in todo]
        mark(spark, root, TO_BUILD, " ".join(pending))
        for name in wave:
            stored._stored[name] = read_stored(spark, root, name)
        if "session_product_funnel" in wave:
            run_concurrently([store_event_summary, store_pair_summary])
    mark(spark, root, TO_REFRESH, "")
    return manifest(spark, root, TABLE_NAMES)


def load_missing_periods(spark: SparkSession, delivery: DataFrame, root: str) -> DataFrame:
    """Append the events of dates the fact does not hold yet, then refresh what they touch.

    Rows of a later delivery are cleaned; only those whose event date is new
    are appended (dates already loaded are skipped, even for new rows). The
    sessions and pairs touched by appended rows are recomputed over all their
    events, only affected date folders are rewritten, and the rollups are
    rebuilt. Loading the same delivery again finds no new dates and changes
    nothing.
    """
    _finish_stopped(spark, root)
    fact = read_stored(spark, root, "fact_events")
    loaded_dates = fact.select("event_date").distinct()
    new_rows = model.fact_events(delivery).join(F.broadcast(loaded_dates), "event_date", "left_anti")
    new_rows = new_rows.select(*FACT_COLUMNS).checkpoint(eager=True)
    if new_rows.isEmpty():
        log.info("no new dates to load")
        return read_stored(spark, root, "fact_events").select(*FACT_COLUMNS)
    mark(spark, root, TO_REFRESH, "started")
    write_table(new_rows, root, "fact_events", "event_date", only_present_partitions=True)
    _refresh_touched(spark, root, new_rows)
    return read_stored(spark, root, "fact_events").select(*FACT_COLUMNS)


def _refresh_touched(spark: SparkSession, root: str, new_rows: DataFrame) -> None:
    """Recompute the sessions and pairs that events new in the fact touch, then dimensions and rollups."""
    fact = read_stored(spark, root, "fact_events")
    touched = new_rows.select("user_session").distinct()
    sessions = read_stored(spark, root, "session_summary")
    # touched sessions have events only on the dates they span, so the other date folders are pruned
    days = [r[0] for r in model.dates_spanned_by_sessions(new_rows, sessions).collect()]
    events = fact.where(F.col("event_date").isin(days)).join(touched, "user_session", "left_semi")

    # sessions: keep untouched rows, recompute touched ones over all their events
    fresh_sessions = model.session_summary(events)
    new_sessions = sessions.join(touched, "user_session", "left_anti").unionByName(fresh_sessions).checkpoint(eager=True)
    write_table(new_sessions, root, "session_summary")

    # pairs: rewrite only the date folders that hold a touched pair, before or after
    pairs = read_stored(spark, root, "session_product_funnel")
    fresh_pairs = model.session_product_funnel(events)
    old_touched = pairs.join(touched, "user_session", "left_semi")
    dates = old_touched.select("event_date").unionByName(fresh_pairs.select("event_date")).distinct()
    kept = (pairs.join(F.broadcast(dates), "event_date", "left_semi").join(touched, "user_session", "left_anti"))
    rewritten = kept.unionByName(fresh_pairs.select(*kept.columns)).checkpoint(eager=True)
    emptied = old_touched.select("event_date").distinct().join(F.broadcast(rewritten.select("event_date").distinct()), "event_date", "left_anti")
    if emptied.isEmpty():
        write_table(rewritten, root, "session_product_funnel", "event_date", only_present_partitions=True)
    else:  # a date folder that loses its last pair is only removed by replacing the whole table
        others = pairs.join(F.broadcast(dates), "event_date", "left_anti")
        write_table(others.unionByName(rewritten).checkpoint(eager=True), root, "session_product_funnel", "event_date")

    _refresh_rollups(spark, root)
    mark(spark, root, TO_REFRESH, "")


def merge_late_events(spark: SparkSession, delivery: DataFrame, root: str) -> DataFrame:
    """Add every event of a later delivery that the fact lacks, on new and on already loaded dates.

    Events are compared in all nine cleaned columns. Only date folders that gain events are written to, and only the
    sessions and pairs these touch are recomputed; dimensions and rollups follow. The events to add are
    first written beside the tables: a merge that stops is finished from there by the next merge, load or build.
    Merging a delivery again changes no table. Returns, per date of the delivery, whether the fact held events
    of that date before, rows delivered, events added, rows skipped, and the fact's events now.
    """
    _finish_stopped(spark, root)
    staged = f"{root.rstrip('/')}/merge-{uuid.uuid4().hex[:12]}"
    arrived = delivery.select(F.to_date("event_time").alias("event_date"))
    held = _on_dates_of(read_stored(spark, root, "fact_events"), arrived)
    write_table(_missing_from(held, model.deduplicate_events(delivery)), staged, "added")
    added = read_stored(spark, staged, "added")
    counts = None
    for name, rows in {"delivered_rows": arrived, "held": held, "added_events": added}.items():
        one = rows.groupBy("event_date").agg(*[F.count("*").alias(n) if n == name else F.lit(0).cast("long").alias(n) for n in ("delivered_rows", "held", "added_events")])
        counts = one if counts is None else counts.unionByName(one)
    dates = counts.groupBy("event_date").agg(*[F.sum(n).alias(n) for n in ("delivered_rows", "held", "added_events")])
    write_table(dates.where("delivered_rows > 0").select(
        "event_date", (F.col("held") > 0).alias("was_loaded"), "delivered_rows", "added_events",
        (F.col("delivered_rows") - F.col("added_events")).alias("skipped_rows"), (F.col("held") + F.col("added_events")).alias("fact_events")), staged, "report")
    if added.isEmpty():
        log.info("the fact already holds every event of the delivery")
    else:
        mark(spark, root, TO_MERGE, staged)
        _add_staged(spark, root, added)
        _refresh_touched(spark, root, added)
    return read_stored(spark, staged, "report")


def _on_dates_of(fact: DataFrame, events: DataFrame) -> DataFrame:
    """Events of the fact on the dates of others, no date included. There are as many dates as the calendar has."""
    dates = [r[0] for r in events.select("event_date").distinct().collect()]
    on_one = F.col("event_date").isin([d for d in dates if d])
    return fact.where(on_one | F.col("event_date").isNull() if None in dates else on_one).select(*FACT_COLUMNS)


def _missing_from(held: DataFrame, events: DataFrame) -> DataFrame:
    """Events that are not among those held, each once, compared in the nine cleaned columns.

    Both are dealt by date and session, as stored events lie together that way: they take less room in the shuffle.
    """
    both = (held.select("event_date", *RAW_COLUMNS, F.lit(True).alias("held"))
            .unionByName(events.select(F.to_date("event_time").alias("event_date"), *RAW_COLUMNS, F.lit(False).alias("held"))))
    found = both.repartition("event_date", "user_session").groupBy("event_date", *RAW_COLUMNS).agg(F.bool_or("held").alias("held"))
    return model.with_event_attributes(found.where(~F.col("held"))).select(*FACT_COLUMNS)


def _add_staged(spark: SparkSession, root: str, added: DataFrame) -> None:
    mark(spark, root, TO_REFRESH, "started")
    write_table(added, root, "fact_events", "event_date", add=True)
    mark(spark, root, TO_MERGE, "")


def _finish_merge(spark: SparkSession, root: str) -> None:
    """Add what a stopped merge has left to add: it may have stopped before, while or after it wrote to the fact."""
    staged = marked(spark, root, TO_MERGE)
    if staged:
        added = read_stored(spark, staged, "added")
        _add_staged(spark, root, _missing_from(_on_dates_of(read_stored(spark, root, "fact_events"), added), added))


def _finish_stopped(spark: SparkSession, root: str) -> None:
    _finish_merge(spark, root)
    if marked(spark, root, TO_REFRESH):
        log.info("finishing a load that was stopped")
        _refresh_all(spark, root)


def _refresh_all(spark: SparkSession, root: str) -> None:
    """Derive every other table from the stored fact again, as a load that stopped may have left any of them old."""
    stored = EventTables(stored={"fact_events": read_stored(spark, root, "fact_events")})
    for name in ("session_summary", "session_product_funnel"):
        write_table(_derive(name, stored, None), root, name, "event_date" if name in DATE_PARTITIONED else None)
    _refresh_rollups(spark, root)
    mark(spark, root, TO_REFRESH, "")


def _refresh_rollups(spark: SparkSession, root: str) -> None:
    """Dimensions and rollups follow from the updated fact and pairs."""
    stored = EventTables(stored={"fact_events": read_stored(spark, root, "fact_events")})
    for name in ["dim_product", "dim_category", "session_summary", "session_product_funnel"] + ROLLUPS:
        if name in ("dim_product", "dim_category") or name in ROLLUPS:
            write_table(_derive(name, stored, None), root, name)
        stored._stored[name] = read_stored(spark, root, name)
        if name == "session_product_funnel":    # four rollups share one scan of the fact and of the pairs
            stored._stored["event_summary"] = rollups.event_summary(stored._stored["fact_events"]).checkpoint()
            stored._stored["pair_summary"] = rollups.pair_summary(stored._stored[name]).checkpoint()


def build_table(spark: SparkSession, tables: EventTables, name: str, root: str) -> DataFrame:
    """Write one modelled table under ``root``, log its counts, and return it as stored.

    The fact logs raw and deduplicated rows, sessions the invalid ones, pairs
    the purchases without a cart, and the product dimension how many products
    carry more than one attribute triple. The returned table keeps the
    built column order.
    """
    df = tables.table(name)
    columns = df.columns
    metrics = {"rows": F.count(F.lit(1))}
    if name == "session_summary":
        metrics["invalid_sessions"] = F.count_if(~F.col("is_valid_session"))
    if name == "session_product_funnel":
        metrics["purchases_without_cart"] = F.count_if("purchased_without_cart")
    if name == "fact_events":
        raw_obs = Observation("raw_rows")
        df = model.fact_events(tables.raw.observe(raw_obs, F.count(F.lit(1)).alias("raw_rows")), by_date=True)
        got = _write_observed(df, root, name, metrics, dealt=True)
        log.info("raw rows %s, deduplicated rows %s", raw_obs.get.get("raw_rows"), got.get("rows"))
    elif name == "dim_product":
        _write_products(tables.fact, root)
    else:
        log.info("built %s: %s", name, _write_observed(df, root, name, metrics))
    return read_stored(spark, root, name).select(*columns)


def build_table_job(name: str):
    """A job of (spark, folder) that builds one modelled table from both deliveries into a fresh folder."""
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return build_table(spark, EventTables.from_folder(spark, data_dir), name, work_dir(spark, name))
    job.__name__ = f"build_{name}"
    job.__doc__ = f"Build and write {name} from the deliveries in a folder; return the stored table."
    return job


def read_snapshot(spark: SparkSession, root: str, name: str, where=None, order_by=None,
                  limit: int | None = None) -> DataFrame:
    """Read one serving-snapshot table: readers only filter, sort and limit."""
    df = read_stored(spark, root, name)
    if where is not None:
        df = df.where(where)
    if order_by is not None:
        df = df.orderBy(*order_by) if isinstance(order_by, (list, tuple)) else df.orderBy(order_by)
    return df.limit(limit) if limit is not None else df


# Steps that a job over most of the tables reads more than once.
READ_SEVERAL_TIMES = ("fact_events", "dim_product", "session_summary", "session_product_funnel", "event_summary",
                      "pair_summary", "agg_user_metrics")

# The fifteen metrics of the build reconciliation, in report order.
RECONCILE_METRICS = ["raw_rows", "fact_rows", "duplicates_removed", "dim_product_rows", "dim_category_rows",
                     "session_rows", "pair_rows", "daily_rows", "product_metric_rows", "category_metric_rows",
                     "brand_metric_rows", "price_band_rows", "user_rows", "invalid_sessions",
                     "purchases_without_cart"]


def reconcile_row_counts(tables: EventTables) -> DataFrame:
    """One row per build metric: raw rows, duplicates removed, table sizes, invalid sessions, carts skipped."""
    def count(df):
        return df.agg(F.count(F.lit(1)).alias("v"))

    raw = count(tables.raw).select(F.col("v").alias("raw_rows"))
    fact = count(tables.fact).select(F.col("v").alias("fact_rows"))
    sizes = [(m, t) for m, t in [("dim_product_rows", tables.dim_product), ("dim_category_rows", tables.dim_category),
                                 ("session_rows", tables.sessions), ("pair_rows", tables.pairs),
                                 ("daily_rows", tables.daily), ("product_metric_rows", tables.products),
                                 ("category_metric_rows", tables.categories), ("brand_metric_rows", tables.brands),
                                 ("price_band_rows", tables.bands), ("user_rows", tables.users)]]
    row = raw.crossJoin(fact)
    for metric, t in sizes:
        row = row.crossJoin(count(t).select(F.col("v").alias(metric)))
    row = row.crossJoin(tables.sessions.agg(F.count_if(~F.col("is_valid_session")).alias("invalid_sessions")))
    row = row.crossJoin(tables.pairs.agg(F.count_if("purchased_without_cart").alias("purchases_without_cart")))
    row = row.withColumn("duplicates_removed", F.col("raw_rows") - F.col("fact_rows"))
    return row.select(F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("long").alias("value"))
                                         for m in RECONCILE_METRICS])))


# Tables copied as they are into the serving snapshot.
SNAPSHOT_COPIES = ["dim_product", "dim_category", "agg_daily_funnel", "agg_product_metrics",
                   "agg_category_metrics", "agg_brand_metrics", "agg_price_band_metrics"]


def snapshot_reports(tables: EventTables, month_a: str = "2026-03-01", month_b: str = "2026-04-01") -> dict:
    """The eight precomputed reports of the serving snapshot, by table name."""
    return {
        "snapshot_overview_kpis": overview_kpis(tables.fact, tables.sessions, tables.pairs),
        "snapshot_funnel_stages": funnel_stages(tables.sessions),
        "snapshot_category_movers": category_movers(tables.fact, month_a, month_b, top_n=60),
        "snapshot_new_vs_returning_weekly": new_vs_returning_weekly(tables.fact),
        "snapshot_user_segments": user_segments(tables.users),
        "snapshot_repeat_purchase_summary": repeat_purchase_summary(tables.users),
        "snapshot_category_price_band_conversion": category_price_band_conversion(tables.pairs, min_viewed=20),
        "snapshot_abandonment_by_category": abandonment_by_category(tables.pairs, min_carts=0, top_n=None),
    }


def export_serving_snapshot(spark: SparkSession, tables: EventTables, out_root: str) -> DataFrame:
    """Write the fifteen small serving tables under ``out_root`` and return their manifest.

    Readers of the snapshot only filter, sort and limit these tables.
    """
    reports = snapshot_reports(tables)
    copies = {name: tables.table(name) for name in SNAPSHOT_COPIES}
    run_concurrently([lambda n=name, df=df: write_table(df, out_root, n) for name, df in copies.items()]
                     + [lambda n=name, df=df: write_table(df.repartition(1), out_root, n) for name, df in reports.items()])
    return manifest(spark, out_root, SNAPSHOT_COPIES + list(reports))


def query_tables(spark: SparkSession, tables: EventTables, sql: str, args: dict | None = None) -> DataFrame:
    """Run caller-supplied SQL over the modelled tables, registered as temporary views by their names.

    Parameters are bound by Spark (``:name`` markers), never pasted into the text.
    """
    for name in TABLE_NAMES:
        tables.table(name).createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


def profile_raw_events(spark: SparkSession, raw: DataFrame, report_root: str) -> DataFrame:
    """Run the thirteen profile checks, write each full result under ``report_root``, return row counts."""
    checks = profile_checks()

    def from_totals():
        # one scan of the log answers five checks
        totals = source_totals(raw).checkpoint()
        for name in FROM_TOTALS:
            write_table(checks[name](totals).repartition(1), report_root, name)

    def from_breakdown():
        breakdown = event_type_breakdown(raw).checkpoint()
        write_table(breakdown.repartition(1), report_root, "event_type_breakdown")
        for name in FROM_BREAKDOWN:
            write_table(checks[name](breakdown).repartition(1), report_root, name)

    shared = set(FROM_TOTALS) | set(FROM_BREAKDOWN) | {"event_type_breakdown"}
    own_scan = [lambda n=name, c=check: write_table(c(raw).repartition(1), report_root, n)
                for name, check in checks.items() if name not in shared]
    run_concurrently([from_totals, from_breakdown] + own_scan, max_workers=6)
    rows = manifest(spark, report_root, list(checks))
    return rows.select(F.col("table_name").alias("check_name"), "n_rows")


# ---------------------------------------------------------------------------
# Jobs of (spark, folder of input tables), writing under the session's shared checkpoint folder.
# ---------------------------------------------------------------------------

def build_all_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every modelled table from both deliveries into a fresh folder; return row counts."""
    return build_all_tables(spark, read_event_log(spark, data_dir), work_dir(spark, "tables"))


def load_missing_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the main delivery, then load the backfill for the dates it lacks; return the fact."""
    paths = delivery_paths(data_dir)
    root = work_dir(spark, "incremental")
    build_all_tables(spark, union_event_files(spark, {"shop_events": paths["shop_events"]}), root)
    backfill = union_event_files(spark, {"event_backfill": paths["event_backfill"]})
    return load_missing_periods(spark, backfill, root)


def merge_late_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from the main delivery, merge the backfill event by event, and report what each date gained."""
    paths = delivery_paths(data_dir)
    root = work_dir(spark, "merged")
    build_all_tables(spark, union_event_files(spark, {"shop_events": paths["shop_events"]}), root)
    return merge_late_events(spark, union_event_files(spark, {"event_backfill": paths["event_backfill"]}), root)


def reconcile_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-count reconciliation of a build from both deliveries."""
    return reconcile_row_counts(EventTables.from_folder(spark, data_dir, READ_SEVERAL_TIMES))


def export_serving_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the serving snapshot of both deliveries into a fresh folder; return its manifest."""
    return export_serving_snapshot(spark, EventTables.from_folder(spark, data_dir, READ_SEVERAL_TIMES),
                                   work_dir(spark, "snapshot"))


# Example of caller-supplied SQL: daily purchases and revenue on busy days.
EXAMPLE_QUERY = """
SELECT d.event_date, d.n_views, d.n_purchases, d.revenue, count(s.user_session) AS purchasing_sessions
FROM agg_daily_funnel d LEFT JOIN session_summary s ON s.session_date = d.event_date AND s.has_purchase
WHERE d.n_views >= :min_views
GROUP BY d.event_date, d.n_views, d.n_purchases, d.revenue"""


def query_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the example parameterised SQL over the modelled tables of both deliveries."""
    return query_tables(spark, EventTables.from_folder(spark, data_dir), EXAMPLE_QUERY, {"min_views": 1})


def profile_raw_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile both deliveries into a fresh report folder; return rows per check."""
    return profile_raw_events(spark, read_event_log(spark, data_dir), work_dir(spark, "profile"))


# ---------------------------------------------------------------------------
# DuckDB statements of the whole-build jobs.
# ---------------------------------------------------------------------------

def _counts_sql(pairs: list[tuple[str, str]], name_col: str = "table_name") -> str:
    return "\nUNION ALL ".join(f"SELECT '{n}' AS {name_col}, count(*) AS n_rows FROM {t}" for n, t in pairs)


BUILD_ALL_TABLES_SQL = rollups.rollup_sql(_counts_sql([(n, n) for n in TABLE_NAMES]))

RECONCILE_ROW_COUNTS_SQL = rollups.rollup_sql("""
SELECT metric, CAST(value AS BIGINT) AS value FROM (VALUES
  ('raw_rows', (SELECT count(*) FROM raw_events)),
  ('fact_rows', (SELECT count(*) FROM fact_events)),
  ('duplicates_removed', (SELECT count(*) FROM raw_events) - (SELECT count(*) FROM fact_events)),
  ('dim_product_rows', (SELECT count(*) FROM dim_product)),
  ('dim_category_rows', (SELECT count(*) FROM dim_category)),
  ('session_rows', (SELECT count(*) FROM session_summary)),
  ('pair_rows', (SELECT count(*) FROM session_product_funnel)),
  ('daily_rows', (SELECT count(*) FROM agg_daily_funnel)),
  ('product_metric_rows', (SELECT count(*) FROM agg_product_metrics)),
  ('category_metric_rows', (SELECT count(*) FROM agg_category_metrics)),
  ('brand_metric_rows', (SELECT count(*) FROM agg_brand_metrics)),
  ('price_band_rows', (SELECT count(*) FROM agg_price_band_metrics)),
  ('user_rows', (SELECT count(*) FROM agg_user_metrics)),
  ('invalid_sessions', (SELECT count(*) FROM session_summary WHERE NOT is_valid_session)),
  ('purchases_without_cart', (SELECT count(*) FROM session_product_funnel WHERE purchased_without_cart))
) v(metric, value)""")


def _fact_of(table: str, name: str) -> str:
    """The clean fact of one delivery as a CTE called ``name``."""
    return f"""
{name}_clean AS (
  SELECT DISTINCT CAST(strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS TIMESTAMP) AS event_time, event_type,
         product_id, category_id, NULLIF(category_code, '') AS category_code, NULLIF(brand, '') AS brand, price,
         user_id, user_session
  FROM {table}
),
{name} AS (
  SELECT event_time, CAST(event_time AS DATE) AS event_date, CAST(hour(event_time) AS TINYINT) AS event_hour,
         event_type, product_id, category_id, category_code,
         split_part(category_code, '.', 1) AS category_l1, NULLIF(split_part(category_code, '.', 2), '') AS category_l2,
         brand, price, """ + model.PRICE_BAND_SQL.format(p="price") + f""" AS price_band, user_id, user_session
  FROM {name}_clean
)"""


LOAD_MISSING_PERIODS_SQL = model_sql("""
SELECT * FROM main_fact
UNION ALL
SELECT * FROM backfill_fact WHERE event_date NOT IN (SELECT DISTINCT event_date FROM main_fact)""",
                                     [_fact_of("shop_events", "main_fact"), _fact_of("event_backfill", "backfill_fact")])


def _count_of(statement: str) -> str:
    return f"(SELECT count(*) FROM ({statement}))"


def _profile_sql() -> str:
    from cartwheel.operators import quality as q
    checks = [("rows_per_source", q.ROWS_PER_SOURCE_SQL), ("schema_report", q.SCHEMA_REPORT_SQL),
              ("event_time_range", q.EVENT_TIME_RANGE_SQL), ("event_type_breakdown", q.EVENT_TYPE_BREAKDOWN_SQL),
              ("cardinalities", q.CARDINALITIES_SQL), ("null_rates", q.NULL_RATES_SQL),
              ("duplicate_rows", q.DUPLICATE_ROWS_SQL), ("price_sanity", q.PRICE_SANITY_SQL),
              ("event_type_domain", q.EVENT_TYPE_DOMAIN_SQL), ("category_sample", q.CATEGORY_SAMPLE_SQL),
              ("attribute_coverage", q.ATTRIBUTE_COVERAGE_SQL), ("session_integrity", q.SESSION_INTEGRITY_SQL),
              ("daily_coverage", q.DAILY_COVERAGE_SQL)]
    return "\nUNION ALL ".join(f"SELECT '{n}' AS check_name, CAST({_count_of(s)} AS BIGINT) AS n_rows"
                               for n, s in checks)


PROFILE_RAW_EVENTS_SQL = _profile_sql()

