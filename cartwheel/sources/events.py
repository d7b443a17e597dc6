"""Reading raw event deliveries.

A delivery is one export of the shop's event log: nine columns, event times as
text ending in a literal ' UTC'. Deliveries may list their columns in different
orders, so every read declares the schema and columns are matched by name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The nine columns of a delivery, as exported, in the main export's order.
RAW_COLUMNS = ["event_time", "event_type", "product_id", "category_id", "category_code",
               "brand", "price", "user_id", "user_session"]

# Schema of a delivery as stored: event_time is still text.
DELIVERY_SCHEMA = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("category_code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("user_session", T.StringType()),
])

# Text layout of event_time in a delivery.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss 'UTC'"

# The two deliveries of the event log, by the name of their table.
DELIVERIES = ("shop_events", "event_backfill")


def parse_event_time(text: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS UTC' text as a zoneless timestamp holding that UTC time.

    Text of exactly that shape takes the fast path - its first 19 characters
    cast to a timestamp - and anything else goes through the strict pattern.
    """
    col = F.col(text) if isinstance(text, str) else text
    well_formed = col.endswith(" UTC") & (F.length(col) == 23)
    return (F.when(well_formed, F.substring(col, 1, 19).cast("timestamp_ntz"))
            .otherwise(F.to_timestamp_ntz(col, F.lit(EVENT_TIME_FORMAT))))


# Fields in double quotes may hold commas, line breaks, backslashes, and quotes written twice.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def _csv_files_by_header(spark: SparkSession, path: str) -> dict[tuple[tuple[str, ...], bool], list[str]]:
    """The CSV files under a path, grouped by their first line and by whether each of their lines is a row of its own.

    A field that goes on in the next line leaves its line with an odd number of quotes. Files with carriage returns or
    blank lines don't count as such files either. Only first lines reach the driver.
    """
    lines = spark.read.text(path, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                                         F.monotonically_increasing_id().alias("line"))
    first = F.min_by("value", F.when(F.col("start") == 0, F.col("line"))).alias("header")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    whole = (quotes % 2 == 0) & ~F.contains("value", F.lit("\r")) & (F.trim("value") != "")
    groups: dict[tuple[tuple[str, ...], bool], list[str]] = {}
    for row in lines.groupBy("file").agg(first, F.bool_and(whole).alias("by_line")).collect():
        names = tuple(name.strip().strip('"').lstrip("\ufeff").strip('"') for name in row["header"].split(","))
        if "event_time" not in names or "user_session" not in names:
            raise ValueError(f"{row['file']} doesn't start with a line that names the event columns")
        groups.setdefault((names, row["by_line"]), []).append(row["file"])
    return groups


def read_delivery(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one delivery with the declared schema; columns are matched by name.

    Parquet matches names itself. CSV files are grouped by header line, and each group is read with a
    schema in its own column order, so a folder may mix files of different layouts. A file whose first
    line doesn't name the event columns is an error. Large files are read by several tasks, unless a field in them
    holds a line break. Empty text comes back as NULL, as CSV files don't tell
    the two apart; all other text is unchanged.
    """
    if fmt == "parquet":
        return spark.read.schema(DELIVERY_SCHEMA).parquet(path).select(*RAW_COLUMNS)
    if fmt != "csv":
        raise ValueError(f"unsupported delivery format: {fmt}")
    by_name = {f.name: f for f in DELIVERY_SCHEMA.fields}
    out = spark.createDataFrame([], DELIVERY_SCHEMA).select(*RAW_COLUMNS)
    for (names, by_line), files in sorted(_csv_files_by_header(spark, path).items()):
        schema = T.StructType([by_name.get(n, T.StructField(n, T.StringType())) for n in names])
        part = spark.read.schema(schema).options(**CSV_OPTIONS | {"multiLine": not by_line}).csv(files)
        value = lambda c: F.nullif(F.col(c), F.lit("")) if by_name[c].dataType == T.StringType() else F.col(c)
        out = out.unionByName(part.select(*((value(c) if c in names else F.lit(None).cast(by_name[c].dataType)).alias(c) for c in RAW_COLUMNS)))
    return out


def union_event_files(spark: SparkSession, deliveries: Mapping[str, str], fmt: str = "parquet") -> DataFrame:
    """All deliveries as one typed raw table with a ``source`` column naming the delivery.

    Nothing is removed: repeats stay and empty text stays empty. event_time
    becomes a zoneless timestamp.
    """
    frames = []
    for name, path in deliveries.items():
        df = read_delivery(spark, path, fmt)
        frames.append(df.withColumn("event_time", parse_event_time("event_time"))
                        .withColumn("source", F.lit(name)))
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def delivery_paths(data_dir: str, names: tuple[str, ...] = DELIVERIES) -> dict[str, str]:
    """Paths of the deliveries stored as ``<name>.parquet`` in one folder."""
    return {name: f"{data_dir.rstrip('/')}/{name}.parquet" for name in names}


def read_event_log(spark: SparkSession, data_dir: str, names: tuple[str, ...] = DELIVERIES) -> DataFrame:
    """The raw event log of a folder holding the deliveries as parquet."""
    return union_event_files(spark, delivery_paths(data_dir, names))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any other input table stored as ``<name>.parquet`` in the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
