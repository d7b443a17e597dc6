"""Writing and finding modelled tables in a folder shared by the cluster.

Paths go through Hadoop's FileSystem API, so the same code works on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Tables written partitioned by event date, so date filters prune whole folders.
DATE_PARTITIONED = ("fact_events", "session_product_funnel")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def table_complete(spark: SparkSession, root: str, name: str) -> bool:
    """True when the table's write committed: Spark leaves a _SUCCESS marker only after a finished job."""
    return path_exists(spark, f"{table_path(root, name)}/_SUCCESS")


def mark(spark: SparkSession, root: str, name: str, text: str) -> None:
    """Leave a small note named ``name`` beside the tables, replacing an earlier one."""
    fs, p = _fs_path(spark, f"{table_path(root, name)}")
    out = fs.create(p, True)
    out.write(bytearray(text.encode()))
    out.close()


def marked(spark: SparkSession, root: str, name: str) -> str | None:
    """The text of a note, or None if there is none or it is empty."""
    fs, p = _fs_path(spark, table_path(root, name))
    if not fs.exists(p):
        return None
    return "\n".join(r[0] for r in spark.read.text(table_path(root, name)).collect()) or None


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_table(df: DataFrame, root: str, name: str, partition_by: str | None = None,
                only_present_partitions: bool = False, dealt: bool = False, add: bool = False) -> None:
    """Overwrite one table; with ``only_present_partitions``, replace only the date folders the rows hold.
    With ``add``, stored rows stay and these are added in files of their own.

    A partitioned write is rebalanced on its partition column first: AQE then
    gives each date a few well-sized files instead of one small file per task
    and date, and splits a heavy date across several tasks. Rows that are ``dealt`` by that
    column already are written as they come, without that shuffle.
    """
    if partition_by and not dealt:
        df = df.hint("rebalance", partition_by)
    writer = df.write.mode("append" if add else "overwrite").option("compression", "zstd").option(
        "partitionOverwriteMode", "dynamic" if partition_by and only_present_partitions else "static")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(table_path(root, name))


def read_stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def stored_by_key(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write rows to a new folder in buckets of ``key`` and read them back; grouping them by it needs no shuffle then.

    Spark keeps what it knows of buckets in its catalog. The entry is only needed until the table is resolved.
    """
    spark, name = df.sparkSession, f"stored_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.write.format("parquet").option("compression", "zstd").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(name))
    stored = spark.table(name).select(*df.columns)
    spark.sql(f"DROP TABLE {name}")
    return stored
