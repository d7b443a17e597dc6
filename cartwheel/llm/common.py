"""What the corpus operators share: reading a table, and storing an intermediate result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel.session import work_dir

# Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to the cluster's shared work folder and return it as read back.

    Later steps then neither repeat the work behind it nor depend on any executor
    that took part. The shuffle files behind the write are dropped when it ends.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """Apply ``function(record batch) -> record batch`` to every Arrow batch of ``df``."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                yield function(batch)

    return df.mapInArrow(run, schema)
