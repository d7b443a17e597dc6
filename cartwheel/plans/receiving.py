"""Receiving raw deliveries: good events are accepted once, unusable rows are set aside, every row is accounted for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.sources.events import RAW_COLUMNS, read_delivery
from cartwheel.sources.tables import read_stored, table_path

EVENT_TYPES = ("view", "cart", "purchase")
TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\z"


def _time() -> Column:
    """The time that ``event_time`` names, or NULL if it isn't of the agreed form or no real time."""
    return F.when(F.col("event_time").rlike(TIME_PATTERN), F.substring("event_time", 1, 19).try_cast("timestamp_ntz"))


def fault() -> Column:
    """The first fault of a raw row, or NULL for a good one."""
    price = F.col("price")
    good_price = price.isNotNull() & ~F.isnan(price) & (price >= 0) & (price < float("inf"))
    return (F.when(_time().isNull(), "bad_time")
            .when(~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)), "bad_type")
            .when(~good_price, "bad_price"))


def receive_deliveries(spark: SparkSession, deliveries: Mapping[str, str], root: str, fmt: str = "parquet") -> DataFrame:
    """Screen deliveries, given by name in order of arrival, and return the number of rows per source, date and outcome.

    Writes two tables below ``root``, which must not hold them yet:

    * ``accepted``: every good event once, typed, with the first delivery that holds it as ``source``.
      ``copies`` keeps how many rows of each delivery were equal to it.
    * ``rejected``: rows with a fault as they came, with ``source`` and ``outcome``.

    The report is read from these tables, so it tells what was written. Equal rows are counted before they
    are shuffled; an event repeated very often reaches its task as one row per task that read it.
    """
    raw = None
    for name, path in deliveries.items():
        part = read_delivery(spark, path, fmt).withColumn("source", F.lit(name)).withColumn("outcome", fault())
        raw = part if raw is None else raw.unionByName(part)
    raw.where("outcome IS NOT NULL").write.parquet(table_path(root, "rejected"))

    typed = {"event_time": _time(), "category_code": F.nullif(F.col("category_code"), F.lit("")), "brand": F.nullif(F.col("brand"), F.lit(""))}
    good = raw.where("outcome IS NULL").select(*(typed.get(c, F.col(c)).alias(c) for c in RAW_COLUMNS), "source")
    counts = [x for name in deliveries for x in (F.lit(name), F.count_if(F.col("source") == name))]
    first = F.coalesce(*(F.when(F.col("copies")[name] > 0, name) for name in deliveries))
    good.groupBy(*RAW_COLUMNS).agg(F.create_map(*counts).alias("copies")).withColumn("source", first).write.parquet(table_path(root, "accepted"))
    return received_rows(spark, root)


def received_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source, event date and outcome of the deliveries received in ``root``."""
    accepted = read_stored(spark, root, "accepted").select(
        F.to_date("event_time").alias("event_date"), F.col("source").alias("kept_from"), F.explode("copies").alias("source", "n"))
    kept = F.count_if(F.col("source") == F.col("kept_from"))
    good = accepted.groupBy("source", "event_date").agg(kept.alias("kept"), (F.sum("n") - kept).alias("repeated")).select(
        "source", "event_date", F.inline(F.array(F.struct(F.lit("accepted").alias("outcome"), F.col("kept").alias("n_rows")),
                                                 F.struct(F.lit("repeat").alias("outcome"), F.col("repeated").alias("n_rows")))))
    rejected = read_stored(spark, root, "rejected").groupBy("source", F.to_date(_time()).alias("event_date"), "outcome").agg(F.count("*").alias("n_rows"))
    return good.where("n_rows > 0").unionByName(rejected)
