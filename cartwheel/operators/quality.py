"""Profile checks over the raw event log, before any cleaning.

Each check is one aggregate over the raw rows (repeats included) and returns
a small DataFrame. ``profile_checks`` lists them by name for the profile job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.expressions import money, pct
from cartwheel.operators.model import model_sql
from cartwheel.sources.events import RAW_COLUMNS

# Spark SQL type names of the raw event log's columns as read.
RAW_COLUMN_TYPES = [("event_time", "timestamp_ntz"), ("event_type", "string"), ("product_id", "bigint"),
                    ("category_id", "bigint"), ("category_code", "string"), ("brand", "string"),
                    ("price", "double"), ("user_id", "bigint"), ("user_session", "string")]

# Distinct-count columns of the cardinality checks, with their output names.
CARDINALITY_COLUMNS = [("user_id", "distinct_users"), ("user_session", "distinct_sessions"),
                       ("product_id", "distinct_products"), ("category_id", "distinct_category_ids"),
                       ("category_code", "distinct_category_codes"), ("brand", "distinct_brands")]


def source_totals(raw: DataFrame) -> DataFrame:
    """One row per delivery with every simple count and range of the profile, from one scan.

    Row counts, time range, price statistics and NULL counts of the raw log
    are all sums, minimums or maximums, so the per-delivery rows combine into
    the log-wide figures. A table that already holds these totals is returned
    as it is.
    """
    if "_rows" in raw.columns:
        return raw
    return raw.groupBy("source").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("event_time").alias("_min_time"), F.max("event_time").alias("_max_time"),
        F.min("price").alias("_min_price"), F.max("price").alias("_max_price"),
        F.sum(money("price")).alias("_price_sum"), F.count("price").alias("_price_n"),
        F.count_if(F.col("price") < 0).alias("_negative"), F.count_if(F.col("price") == 0).alias("_zero"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in RAW_COLUMNS])


def _log_totals(raw: DataFrame) -> DataFrame:
    t = source_totals(raw)
    return t.agg(
        F.sum("_rows").alias("_rows"), F.min("_min_time").alias("_min_time"), F.max("_max_time").alias("_max_time"),
        F.min("_min_price").alias("_min_price"), F.max("_max_price").alias("_max_price"),
        F.sum("_price_sum").alias("_price_sum"), F.sum("_price_n").alias("_price_n"),
        F.sum("_negative").alias("_negative"), F.sum("_zero").alias("_zero"),
        *[F.sum(f"_null_{c}").alias(f"_null_{c}") for c in RAW_COLUMNS])


def rows_per_source(raw: DataFrame) -> DataFrame:
    """Raw rows per delivery plus a 'total' row (``raw`` may be the source totals)."""
    t = source_totals(raw)
    per = t.select("source", F.col("_rows").alias("n_rows"))
    total = t.agg(F.lit("total").alias("source"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("n_rows"))
    return per.unionByName(total)


def schema_report(raw: DataFrame) -> DataFrame:
    """Name, Spark SQL type and nullability of each raw column, in order."""
    fields = [f for f in raw.schema.fields if f.name in RAW_COLUMNS]
    spark = raw.sparkSession
    rows = [(i + 1, f.name, f.dataType.simpleString(), bool(f.nullable)) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, column_type string, nullable boolean")


def event_time_range(raw: DataFrame) -> DataFrame:
    """Earliest and latest event time (``raw`` may be the source totals)."""
    return _log_totals(raw).select(F.col("_min_time").alias("min_time"), F.col("_max_time").alias("max_time"))


def event_type_breakdown(raw: DataFrame) -> DataFrame:
    """Raw rows per event type with the type's percentage of all rows."""
    per = raw.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"))
    # the window sees one row per event type
    return per.withColumn("_all", F.sum("n").over(Window.partitionBy())).select("event_type", "n", pct("n", "_all").alias("pct")).orderBy(
        F.col("n").desc())


def cardinalities(raw: DataFrame) -> DataFrame:
    """Exact distinct non-null values of users, sessions, products, category ids, codes and brands."""
    return raw.agg(*[F.count_distinct(c).alias(name) for c, name in CARDINALITY_COLUMNS])


def approx_cardinalities(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """The cardinalities from HyperLogLog++ sketches; each within about 2% at the default accuracy."""
    return raw.agg(*[F.approx_count_distinct(c, rsd).alias(name) for c, name in CARDINALITY_COLUMNS])


def null_rates(raw: DataFrame) -> DataFrame:
    """Percentage of NULL values in each of the nine raw columns (``raw`` may be the source totals)."""
    counts = _log_totals(raw)
    long = counts.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_null_{c}").alias("_nulls")) for c in RAW_COLUMNS])))
    return long.select("column_name", pct("_nulls", "_rows").alias("null_pct"))


# Columns compared when counting repeated raw rows (category_code is left out).
DUPLICATE_KEY = ["event_time", "event_type", "product_id", "category_id", "brand", "price", "user_id", "user_session"]


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """All raw rows, and how many are repeats of another row on eight columns (NULLs equal)."""
    copies = raw.groupBy(*DUPLICATE_KEY).agg(F.count(F.lit(1)).alias("n"))
    return copies.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
                      F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("duplicate_rows"))


def price_sanity(raw: DataFrame) -> DataFrame:
    """Price range and mean of non-null prices, and counts of negative and zero prices."""
    t = _log_totals(raw)
    return t.select(
        F.col("_min_price").alias("min_price"), F.col("_max_price").alias("max_price"),
        F.try_divide(F.col("_price_sum").cast("double"), F.col("_price_n").cast("double")).alias("avg_price"),
        F.coalesce(F.col("_negative"), F.lit(0)).alias("negative_price_rows"),
        F.coalesce(F.col("_zero"), F.lit(0)).alias("zero_price_rows"))


def event_type_domain(raw: DataFrame) -> DataFrame:
    """Distinct event type values (``raw`` may be the per-type breakdown)."""
    return raw.select("event_type").distinct()


def category_sample(raw: DataFrame, n: int = 20) -> DataFrame:
    """Up to n distinct non-null category codes (the smallest ones, for a stable sample)."""
    return (raw.where(F.col("category_code").isNotNull()).select("category_code").distinct()
            .orderBy("category_code").limit(n))


def attribute_coverage(raw: DataFrame) -> DataFrame:
    """All raw rows and those missing a category code or a brand (``raw`` may be the source totals)."""
    t = _log_totals(raw)
    return t.select(*[F.coalesce(F.col(c), F.lit(0)).alias(n) for c, n in
                      [("_rows", "total_rows"), ("_null_category_code", "null_category_code"),
                       ("_null_brand", "null_brand")]])


def session_integrity(raw: DataFrame) -> DataFrame:
    """Number of sessions whose rows carry two or more distinct user ids."""
    multi = raw.groupBy("user_session").agg(F.count_distinct("user_id").alias("_users")).where(F.col("_users") > 1)
    return multi.agg(F.count(F.lit(1)).alias("sessions_with_multiple_users"))


def daily_coverage(raw: DataFrame) -> DataFrame:
    """Days with rows, first and last day, and the least and most rows in a day."""
    days = raw.groupBy(F.to_date("event_time").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    return days.agg(F.count(F.lit(1)).alias("n_days"), F.min("d").alias("first_day"), F.max("d").alias("last_day"),
                    F.min("n").alias("min_events_per_day"), F.max("n").alias("max_events_per_day"))


def approx_daily_distinct(fact: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Per day: exact clean events and sketched distinct sessions and users."""
    return fact.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.approx_count_distinct("user_session", rsd).alias("n_sessions"),
        F.approx_count_distinct("user_id", rsd).alias("n_users"))


# Checks answered from the per-delivery totals, and from the per-type breakdown.
FROM_TOTALS = ("rows_per_source", "event_time_range", "null_rates", "price_sanity", "attribute_coverage")
FROM_BREAKDOWN = ("event_type_domain",)


def profile_checks() -> dict:
    """The thirteen profile checks by name, each a function of the raw log."""
    return {
        "rows_per_source": rows_per_source, "schema_report": schema_report, "event_time_range": event_time_range,
        "event_type_breakdown": event_type_breakdown, "cardinalities": cardinalities, "null_rates": null_rates,
        "duplicate_rows": duplicate_rows, "price_sanity": price_sanity, "event_type_domain": event_type_domain,
        "category_sample": category_sample, "attribute_coverage": attribute_coverage,
        "session_integrity": session_integrity, "daily_coverage": daily_coverage,
    }


# ---------------------------------------------------------------------------
# DuckDB statements of the profile checks.
# ---------------------------------------------------------------------------

ROWS_PER_SOURCE_SQL = model_sql("""
SELECT source, count(*) AS n_rows FROM raw_events GROUP BY source
UNION ALL SELECT 'total', count(*) FROM raw_events""")

SCHEMA_REPORT_SQL = """
SELECT CAST(p AS INTEGER) AS position, n AS column_name, t AS column_type, true AS nullable
FROM (VALUES (1, 'event_time', 'timestamp_ntz'), (2, 'event_type', 'string'), (3, 'product_id', 'bigint'),
             (4, 'category_id', 'bigint'), (5, 'category_code', 'string'), (6, 'brand', 'string'),
             (7, 'price', 'double'), (8, 'user_id', 'bigint'), (9, 'user_session', 'string')) v(p, n, t)"""

EVENT_TIME_RANGE_SQL = model_sql("SELECT min(event_time) AS min_time, max(event_time) AS max_time FROM raw_events")

EVENT_TYPE_BREAKDOWN_SQL = model_sql("""
SELECT event_type, count(*) AS n, 100.0::DOUBLE * count(*) / (SELECT count(*) FROM raw_events) AS pct
FROM raw_events GROUP BY event_type""")

CARDINALITIES_SQL = model_sql("""
SELECT count(DISTINCT user_id) AS distinct_users, count(DISTINCT user_session) AS distinct_sessions,
       count(DISTINCT product_id) AS distinct_products, count(DISTINCT category_id) AS distinct_category_ids,
       count(DISTINCT category_code) AS distinct_category_codes, count(DISTINCT brand) AS distinct_brands
FROM raw_events""")

NULL_RATES_SQL = model_sql(" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, 100.0::DOUBLE * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_pct "
    f"FROM raw_events" for c in RAW_COLUMNS))

DUPLICATE_ROWS_SQL = model_sql("""
SELECT count(*) AS total_rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT """ + ", ".join(DUPLICATE_KEY) + """
  FROM raw_events)) AS duplicate_rows FROM raw_events""")

PRICE_SANITY_SQL = model_sql("""
SELECT min(price) AS min_price, max(price) AS max_price,
       CAST(SUM(CAST(price AS DECIMAL(38,4))) AS DOUBLE) / NULLIF(count(price), 0) AS avg_price,
       count(*) FILTER (WHERE price < 0) AS negative_price_rows, count(*) FILTER (WHERE price = 0) AS zero_price_rows
FROM raw_events""")

EVENT_TYPE_DOMAIN_SQL = model_sql("SELECT DISTINCT event_type FROM raw_events")

CATEGORY_SAMPLE_SQL = model_sql("""
SELECT DISTINCT category_code FROM raw_events WHERE category_code IS NOT NULL ORDER BY category_code LIMIT 20""")

ATTRIBUTE_COVERAGE_SQL = model_sql("""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE category_code IS NULL) AS null_category_code,
       count(*) FILTER (WHERE brand IS NULL) AS null_brand FROM raw_events""")

SESSION_INTEGRITY_SQL = model_sql("""
SELECT count(*) AS sessions_with_multiple_users FROM (
  SELECT user_session FROM raw_events GROUP BY user_session HAVING count(DISTINCT user_id) > 1)""")

DAILY_COVERAGE_SQL = model_sql("""
SELECT count(*) AS n_days, min(d) AS first_day, max(d) AS last_day, min(n) AS min_events_per_day,
       max(n) AS max_events_per_day
FROM (SELECT CAST(event_time AS DATE) AS d, count(*) AS n FROM raw_events GROUP BY 1)""")
