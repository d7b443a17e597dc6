"""Exact global row numbers, tiles and ranks without a single-partition window.

A window with an ORDER BY but no PARTITION BY runs in one task. For tables that
grow with the data (users, products, sessions) these helpers compute the same
numbers in parallel:

1. range-partition the rows on the ordering, so every partition holds a
   contiguous slice of the global order;
2. number rows inside each partition with a partitioned window;
3. count rows per partition - one small row per partition - and turn the
   counts into starting offsets, broadcast back to every partition.

The range-partitioned rows are checkpointed once (a reliable checkpoint in the
cluster's shared checkpoint folder) before steps 2 and 3 read them: range
bounds come from a sample, and a recomputed shuffle could sample different
bounds, so both steps must see the very same partitions.

Ranks with ties are computed the same way over the distinct ordering values,
weighted by how many rows share each value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import checkpoint_root


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _prefix(df: DataFrame, order: list[Column], weight: Column, name: str, partitions: int | None,
            inclusive: bool) -> DataFrame:
    """Add ``name``: the running sum of ``weight`` in the global ``order``, plus ``_total``."""
    ranged = (df.withColumn("_w", weight.cast("long"))
              .repartitionByRange(_partitions(df, partitions), *order)
              .withColumn("_part", F.spark_partition_id()))
    checkpoint_root(df.sparkSession)
    ranged = ranged.checkpoint(eager=True)
    frame = (Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    local = ranged.withColumn(
        "_local", F.coalesce(F.sum("_w").over(Window.partitionBy("_part").orderBy(*order).rowsBetween(*frame)),
                             F.lit(0)))
    sizes = ranged.groupBy("_part").agg(F.sum("_w").alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset", "_w"))


def with_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                    partitions: int | None = None) -> DataFrame:
    """Add a 1-based global row number in ``order``; make the order total for a stable result."""
    return _prefix(df, order, F.lit(1), name, partitions, inclusive=True).drop("_total")


def ntile_of(row_number: Column, total: Column, tiles: int) -> Column:
    """NTILE(tiles) of a 1-based row number among ``total`` rows: the first total % tiles tiles get one more."""
    q = F.floor(total / F.lit(tiles))
    r = total - q * F.lit(tiles)
    big = r * (q + F.lit(1))
    first = F.floor((row_number - F.lit(1)) / (q + F.lit(1))) + F.lit(1)
    rest = r + F.floor((row_number - F.lit(1) - big) / F.greatest(q, F.lit(1))) + F.lit(1)
    return F.when(row_number <= big, first).otherwise(rest).cast("int")


def with_ntile(df: DataFrame, tiles: int, order: list[Column], name: str = "ntile",
               partitions: int | None = None) -> DataFrame:
    """Add NTILE(tiles) over the global ``order``, equal to a single-window NTILE on a total order."""
    numbered = _prefix(df, order, F.lit(1), "_rn", partitions, inclusive=True)
    return numbered.withColumn(name, ntile_of(F.col("_rn"), F.col("_total"), tiles)).drop("_rn", "_total")


def _value_key(cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def with_rank(df: DataFrame, order_cols: list[str], order: list[Column], name: str = "rank",
              dense: bool = False, percent: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add RANK (or DENSE_RANK) over ``order``; rows equal on ``order_cols`` share a rank.

    ``order`` are the sort expressions over ``order_cols``. With ``percent`` set,
    also add PERCENT_RANK = (rank - 1) / (rows - 1), 0 for a single row.
    """
    groups = df.groupBy(*order_cols).agg(F.count(F.lit(1)).alias("_n"))
    weight = F.lit(1) if dense else F.col("_n")
    ranked = _prefix(groups, order, weight, "_before", partitions, inclusive=dense)
    if dense:
        ranked = ranked.withColumn(name, F.col("_before"))
    else:
        ranked = ranked.withColumn(name, F.col("_before") + F.lit(1))
    cols = [name]
    if percent:
        ranked = ranked.withColumn(percent, F.when(F.col("_total") <= 1, F.lit(0.0)).otherwise(
            (F.col(name) - F.lit(1)).cast("double") / (F.col("_total") - F.lit(1)).cast("double")))
        cols.append(percent)
    ranked = ranked.select(*[F.col(c).alias(f"_k_{c}") for c in order_cols], *cols)
    cond = None
    for c in order_cols:
        part = df[c].eqNullSafe(ranked[f"_k_{c}"])
        cond = part if cond is None else cond & part
    out = df.join(ranked, cond, "inner")
    return out.drop(*[f"_k_{c}" for c in order_cols]).withColumn(name, F.col(name).cast("long"))


def exact_median(df: DataFrame, column: str, name: str, partitions: int | None = None) -> DataFrame:
    """One-row DataFrame: the exact median of ``column`` (mean of the two middle values for an even count).

    Equal values are first collapsed into (value, count) rows, so a value
    shared by a large share of the rows is one row; running counts over the
    sorted values then locate the one or two middle positions. No task ever
    holds all values at once.
    """
    values = (df.select(F.col(column).alias("_v")).where(F.col("_v").isNotNull())
              .groupBy("_v").agg(F.count(F.lit(1)).alias("_n")))
    cum = _prefix(values, [F.col("_v").asc()], F.col("_n"), "_cum", partitions, inclusive=True)
    lo = F.floor((F.col("_total") + F.lit(1)) / F.lit(2))
    hi = F.ceil((F.col("_total") + F.lit(1)) / F.lit(2))

    def holds(pos):
        return (F.col("_cum") - F.col("_n") < pos) & (pos <= F.col("_cum"))

    agg = cum.agg(F.min(F.when(holds(lo), F.col("_v"))).cast("double").alias("_lo"),
                  F.min(F.when(holds(hi), F.col("_v"))).cast("double").alias("_hi"))
    return agg.select(((F.col("_lo") + F.col("_hi")) / F.lit(2.0)).alias(name))
