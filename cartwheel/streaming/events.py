"""Keep the clean fact, the daily rollup and the session table current from event deliveries read as streams.

Each micro-batch of newly arrived rows is handled in ``foreachBatch``:

1. the rows are cleaned and deduplicated within the batch, then anti-joined
   with the fact already written, restricted to the batch's dates, so every
   distinct event is written once even when repeats arrive in different
   batches or deliveries;
2. the batch's new events are written to the fact under their own batch
   folder, overwritten as a whole if the batch is replayed after a restart;
3. every day touched by new events is recomputed from the fact and its date
   folder of the daily table replaced, so late rows update days already
   emitted;
4. every session touched by new events is recomputed over all of its events
   (read only from the dates the session spans) and the session table's hash
   buckets holding them are replaced, so a late event reopens its session.

Progress is checkpointed by Structured Streaming, and steps 2-4 are
recomputed from stored data rather than added up, so replaying a batch gives
the same tables. No row is ever dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators import model, rollups
from cartwheel.operators.model import FACT_COLUMNS
from cartwheel.session import checkpoint_root, work_dir
from cartwheel.sources.events import DELIVERY_SCHEMA, RAW_COLUMNS, delivery_paths, parse_event_time
from cartwheel.sources.tables import path_exists

# Hash buckets of the session table; only buckets holding touched sessions are rewritten.
SESSION_BUCKETS = 64


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(p).isDirectory())


def read_delivery_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A delivery folder (or a single parquet file) as a stream of appended rows with the declared schema."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_dir(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        path = folder
    return reader.parquet(path).select(*RAW_COLUMNS)


def _session_bucket():
    return F.pmod(F.xxhash64("user_session"), F.lit(SESSION_BUCKETS)).cast("int")


class _BatchWriter:
    """The foreachBatch body: dedup-append to the fact, then refresh touched days and sessions."""

    def __init__(self, out_root: str, outputs: set[str]):
        self.root = out_root.rstrip("/")
        self.outputs = outputs

    @property
    def fact_path(self) -> str:
        return f"{self.root}/fact_events"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        events = batch.withColumn("event_time", parse_event_time("event_time"))
        dates = [r[0] for r in events.select(F.to_date("event_time")).distinct().collect()]
        if not dates:
            return
        first = not path_exists(spark, self.fact_path)
        new = clean = model.fact_events(events, by_date=first)
        if not first:
            earlier = (spark.read.parquet(self.fact_path)
                       .where((F.col("batch_id") < batch_id) & F.col("event_date").isin(dates))
                       .select(*FACT_COLUMNS))
            same_event = [F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}")) for c in RAW_COLUMNS]
            new = clean.alias("n").join(earlier.alias("o"), same_event, "left_anti")
        new, written = new.select(*FACT_COLUMNS), f"{self.fact_path}/batch_id={batch_id}"
        new.write.mode("overwrite").partitionBy("event_date").parquet(written)
        new = spark.read.schema(new.schema).parquet(written).select(*FACT_COLUMNS)
        if new.isEmpty():
            return
        fact = spark.read.parquet(self.fact_path).select(*FACT_COLUMNS)
        if "daily" in self.outputs:
            days = rollups.daily_funnel(fact.where(F.col("event_date").isin(dates))).checkpoint(eager=True)
            (days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date")
             .parquet(f"{self.root}/agg_daily_funnel"))
        if "sessions" in self.outputs:
            self._refresh_sessions(spark, new, fact, first)

    def _refresh_sessions(self, spark: SparkSession, new: DataFrame, fact: DataFrame, first: bool) -> None:
        """Recompute the sessions touched by ``new`` and replace the hash buckets that hold them.

        All events of a session lie between its first and last event date, so
        the fact is read only for the dates spanned by the touched sessions'
        old rows and their new events; date folders outside are pruned. After the first batch, all sessions are new.
        """
        sessions_path = f"{self.root}/session_summary"
        touched = new.select("user_session").distinct()
        old = spark.read.parquet(sessions_path) if path_exists(spark, sessions_path) else None
        events = new
        if not first:
            days = [r[0] for r in model.dates_spanned_by_sessions(new, old).collect()]
            events = fact.where(F.col("event_date").isin(days)).join(touched, "user_session", "left_semi")
        fresh = model.session_summary(events)
        if old is not None:
            buckets = touched.select(_session_bucket().alias("session_bucket")).distinct()
            kept = (old.join(F.broadcast(buckets), "session_bucket", "left_semi")
                    .join(touched, "user_session", "left_anti").drop("session_bucket"))
            fresh = kept.unionByName(fresh)
        out = fresh.withColumn("session_bucket", _session_bucket()).checkpoint(eager=True)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("session_bucket")
         .parquet(sessions_path))


def stream_event_tables(spark: SparkSession, deliveries: Mapping[str, str], out_root: str,
                        checkpoint_location: str, outputs=("daily", "sessions"),
                        available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the streaming job over the deliveries; returns the running ``StreamingQuery``.

    With ``available_now`` the query consumes everything present and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    checkpoint_root(spark)
    streams = [read_delivery_stream(spark, p, max_files_per_trigger) for p in deliveries.values()]
    events = streams[0]
    for s in streams[1:]:
        events = events.unionByName(s)
    writer = events.writeStream.foreachBatch(_BatchWriter(out_root, set(outputs))).option(
        "checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_stream_fact(spark: SparkSession, out_root: str) -> DataFrame:
    """The streamed fact, one row per distinct event, in the fact's columns."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/fact_events").select(*FACT_COLUMNS)


def read_stream_daily(spark: SparkSession, out_root: str) -> DataFrame:
    daily = spark.read.parquet(f"{out_root.rstrip('/')}/agg_daily_funnel")
    return daily.select("event_date", "day_of_week", "n_views", "n_carts", "n_purchases", "n_sessions", "n_users",
                        "revenue")


def read_stream_sessions(spark: SparkSession, out_root: str) -> DataFrame:
    sessions = spark.read.parquet(f"{out_root.rstrip('/')}/session_summary")
    return sessions.drop("session_bucket").select(*model.session_summary_columns())


def _run(spark: SparkSession, data_dir: str, outputs) -> str:
    root = work_dir(spark, "stream")
    query = stream_event_tables(spark, delivery_paths(data_dir), f"{root}/tables", f"{root}/_checkpoint", outputs)
    query.awaitTermination()
    return f"{root}/tables"


def stream_fact_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both deliveries into the clean fact and return it once everything is consumed."""
    return read_stream_fact(spark, _run(spark, data_dir, ()))


def stream_daily_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both deliveries, keeping the daily rollup current; return the rollup."""
    return read_stream_daily(spark, _run(spark, data_dir, ("daily",)))


def stream_session_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both deliveries, keeping sessions current; return the session table."""
    return read_stream_sessions(spark, _run(spark, data_dir, ("sessions",)))
