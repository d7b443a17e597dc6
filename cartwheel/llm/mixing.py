"""Mix sources to target weights by weighted fair queueing.

Every document of a source, in a fixed shuffled order, gets a virtual finish time: the
words its source has sent so far, divided by the source's target. Taking documents by
finish time until the budget is spent serves every source in proportion to its target.
A source whose target exceeds its size is sent a second time.

Only DataFrame functions are used, and texts are never shuffled: the queue runs over
(source, position, words) rows, and its outcome is one cut-off position per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cartwheel.llm.common import WORD_PATTERN, stored

WEIGHTS = (5, 2, 1)       # by source in code-point order, repeating; a null source comes last
BUDGET = 1.5              # words to take, as a share of all words
MOST_REPEATS = 2          # no source is taken more often than this
_SLICES = 4096            # steps of a running total, and of each pass of the search for the cut


def count_words(text: Column) -> Column:
    """Words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def shuffled_position(doc_id: Column, seed: int = 0) -> Column:
    """A document's place in the shuffled order, from 0 to 2^62: a hash of its id, so reruns agree."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 2)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words: shares by weight, capped at twice the size.

    What a cap frees is shared again by weight among the rest. In order of size per weight,
    a source is capped exactly if its fair share of what the smaller ones leave is above its cap.
    The table has one row per source, which is all that its single-partition windows order.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.row_number().over(by_name) - 1) % len(weights) + 1).cast("double"))
               .withColumn("cap", MOST_REPEATS * F.col("source_size").cast("double")))
    order = [F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    words = budget * F.sum("source_size").over(everything)
    shared = (sources.withColumn("words", words)
              .withColumn("level", (F.col("words") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(after))
              .withColumn("capped", F.col("level") * F.col("weight") >= F.col("cap")))
    left = F.col("words") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(~F.col("capped"), F.col("weight"))).over(everything)
    return (shared.withColumn("target", F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * left / open_weight))
            .select("source", "source_size", "target"))


def _finish_times(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Virtual finish time of every position of every source, for its first and its repeated turn.

    Words are summed per position, then per slice of positions. A running total over at most
    4,096 slices and one inside each slice replace a running total over a whole source.
    """
    slice_of = F.shiftright("position", 62 - 12)
    positions = (sizes.groupBy("source", "position").agg(F.sum("size").alias("words")).withColumn("slice", slice_of))
    ahead = (positions.groupBy("source", "slice").agg(F.sum("words").alias("in_slice"))
             .withColumn("ahead", F.coalesce(F.sum("in_slice").over(
                 Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .select(F.col("source").alias("s"), F.col("slice").alias("p"), "ahead"))
    within = F.sum("words").over(Window.partitionBy("source", "slice").orderBy("position"))
    sent = F.col("ahead") + F.col("within")
    return (positions.withColumn("within", within)
            .join(ahead, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("p")))
            .drop("s", "p")
            .join(targets.withColumnRenamed("source", "t"), F.col("source").eqNullSafe(F.col("t")))
            .where("target > 0")
            .select("source", "position", "words",
                    *((sent + turn * F.col("source_size")).cast("double").__truediv__(F.col("target")).alias(f"finish_{turn}")
                      for turn in range(MOST_REPEATS))))


def _time_of_budget(queue: DataFrame, budget: float) -> float:
    """The latest finish time up to which all sources together stay within the budget.

    A histogram of words by finish time finds the slice where the budget ends, and three
    rounds narrow it down; each brings at most 4,096 sums to the driver.
    """
    turns = queue.select("words", F.explode(F.array(*(f"finish_{t}" for t in range(MOST_REPEATS)))).alias("finish"))
    low, high, taken = 0.0, 4.0, 0
    for _ in range(3):
        width = (high - low) / _SLICES
        sums = (turns.where((F.col("finish") > low) & (F.col("finish") <= high))
                .groupBy(F.ceil((F.col("finish") - low) / width).alias("step")).agg(F.sum("words").alias("words"))
                .orderBy("step").collect())
        for row in sums:
            if taken + row["words"] > budget * (1 + 1e-12):
                low, high = low + (row["step"] - 1) * width, low + row["step"] * width
                break
            taken += row["words"]
        else:
            return high
    return low


def mix_cutoffs(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET) -> DataFrame:
    """Per source: ``source_size``, ``target``, and the last position taken in each turn (``last_0``, ``last_1``)."""
    targets = stored(source_targets(sizes, weights, budget), "mix-targets")
    queue = stored(_finish_times(sizes, targets), "mix-queue")
    words = targets.agg(F.sum("target")).first()[0] or 0.0
    cut = _time_of_budget(queue, words)
    last = queue.groupBy("source").agg(*(F.max(F.when(F.col(f"finish_{t}") <= cut, F.col("position"))).alias(f"last_{t}")
                                         for t in range(MOST_REPEATS)))
    return (targets.join(last.withColumnRenamed("source", "q"), F.col("source").eqNullSafe(F.col("q")), "left").drop("q"))


def _turns_taken() -> Column:
    """How often a document at ``position`` is taken, given its source's cut-offs."""
    taken = [F.coalesce((F.col("position") <= F.col(f"last_{t}")).cast("long"), F.lit(0)) for t in range(MOST_REPEATS)]
    return sum(taken[1:], taken[0])


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", count_words(F.col("text")).alias("size"),
                       shuffled_position(F.col("doc_id")).alias("position"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its ``size``, its source's ``source_size`` and ``target``, and the words ``taken`` of it.

    Null texts have size 0; null sources are one source, last in order; rows that share an id are
    taken together. Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    sizes = stored(document_sizes(docs), "mix-sizes")
    cutoffs = mix_cutoffs(sizes).withColumnRenamed("source", "cut_source")
    return (sizes.join(cutoffs, F.col("source").eqNullSafe(F.col("cut_source")))
            .select("doc_id", "source", "size", "source_size", "target", (F.col("size") * _turns_taken()).alias("taken")))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every taken document, as often as it is taken, with the columns of ``docs``."""
    sizes = stored(document_sizes(docs), "mix-sizes")
    cutoffs = mix_cutoffs(sizes).select(F.struct("source", "last_0", "last_1").alias("_cut"))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_doc")
    joined = docs.select(row).join(cutoffs, F.col("_doc.source").eqNullSafe(F.col("_cut.source")))
    turns = (joined.withColumn("position", shuffled_position(F.col("_doc.doc_id")))
             .withColumns({f"last_{t}": F.col(f"_cut.last_{t}") for t in range(MOST_REPEATS)})
             .withColumn("_turns", _turns_taken()).where("_turns > 0"))
    return turns.select("_doc", F.explode(F.sequence(F.lit(1), F.col("_turns")))).select("_doc.*")
