"""Find documents that are equal but for white space, in a stored corpus and in a batch that arrives later.

A stored corpus is a snapshot that never changes: one row per different text, and small static filters
over these rows' digests. A new batch is first grouped by itself. Its different texts then pass the filters,
which leave out nearly all that the corpus lacks; only the rest are looked up by digest, and their texts are
compared byte by byte with the stored ones. Whole texts travel for such pairs only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cartwheel.llm.common import stored
from cartwheel.llm.fuse import build_filter, may_contain

KEYS_PER_FILTER = 200_000
FETCHED_BY_BROADCAST = 500_000      # texts looked for by a list of at most so many short rows; a longer list is joined by a shuffle
_HOT_SHARE = 1_000                  # a text that more than one in so many rows hold is hot: there are fewer than this

_FIRST = "first"


def normalised(text: Column) -> Column:
    """The text with every run of white space as one space; null as an empty text."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


@dataclass
class Snapshot:
    """Documents with their digests, one row per different text, and the filters over these."""

    docs: DataFrame         # doc_id, text
    rows: DataFrame         # doc_id, digest, row
    groups: DataFrame       # digest, key, first (the row that stays), copies
    filters: DataFrame      # bucket, filter
    buckets: int


def _rows(docs: DataFrame, batch: int) -> DataFrame:
    """One short row per document. ``row`` tells rows with the same or no id apart, once written."""
    return stored(docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"),
                              F.xxhash64(F.col("text").cast("string")).alias("text_key"),
                              F.struct(F.lit(batch).alias("batch"), F.monotonically_increasing_id().alias("number")).alias("row")), "digests")


def _groups(rows: DataFrame) -> DataFrame:
    first = F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row", "text_key")).alias(_FIRST)
    return stored(rows.groupBy("digest").agg(first, F.count("*").alias("copies")).withColumn("key", F.xxhash64("digest")), "texts")


def take_snapshot(docs: DataFrame, keys_per_filter: int = KEYS_PER_FILTER) -> Snapshot:
    """Digest a corpus and build a binary fuse filter for each bucket of its texts."""
    rows = _rows(docs, 0)
    groups = _groups(rows)
    buckets = max(1, -(-groups.count() // keys_per_filter))

    def build(keys: pa.Table) -> pa.Table:
        return pa.table({"bucket": keys["bucket"][:1], "filter": pa.array([build_filter(keys["key"].to_numpy())], pa.binary())})

    keys = groups.select(F.pmod("key", F.lit(buckets)).alias("bucket"), "key")
    filters = stored(keys.groupBy("bucket").applyInArrow(build, "bucket long, filter binary"), "filters")
    return Snapshot(docs, rows, groups, filters, buckets)


def screen(groups: DataFrame, snapshot: Snapshot, keys_per_filter: int = KEYS_PER_FILTER) -> DataFrame:
    """The rows of ``groups`` that the snapshot's filters don't rule out."""
    parts = max(1, -(-groups.count() // (keys_per_filter * snapshot.buckets)))    # so that no task gets more keys than planned

    def test(keys: pa.Table, found: pa.Table) -> pa.Table:
        passed = may_contain(found["filter"][0].as_py(), keys["key"].to_numpy()) if len(found) else np.zeros(len(keys), bool)
        return keys.select(["digest"]).filter(pa.array(passed))

    keys = groups.select("digest", "key", F.pmod("key", F.lit(snapshot.buckets)).alias("bucket"),
                         F.pmod(F.xxhash64("key"), F.lit(parts)).alias("part"))
    filters = snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    passed = keys.groupBy("bucket", "part").cogroup(filters.groupBy("bucket", "part")).applyInArrow(test, "digest binary")
    return groups.join(passed, "digest", "left_semi")


def _texts(docs: DataFrame, groups: DataFrame, name: str, short: bool) -> DataFrame:
    """The normalised text of each group's first row."""
    wanted = groups.select("digest", F.col(f"{_FIRST}.doc_id").alias("wanted_id"), F.col(f"{_FIRST}.text_key").alias("wanted_key"))
    wanted = F.broadcast(wanted) if short else wanted.hint("merge")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = docs.join(wanted, (F.xxhash64("text") == F.col("wanted_key")) & F.col("doc_id").eqNullSafe(F.col("wanted_id")))
    return found.groupBy("digest").agg(F.first(normalised(F.col("text"))).alias(name))


def known_texts(docs: DataFrame, groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Digests of the batch's texts that the snapshot holds, byte for byte."""
    passed = screen(groups, snapshot).select("digest", F.col(_FIRST))
    pairs = stored(snapshot.groups.select("digest", F.col(_FIRST).alias("old")).join(passed, "digest"), "candidates")
    short = pairs.count() <= FETCHED_BY_BROADCAST
    old = _texts(snapshot.docs, pairs.select("digest", F.col("old").alias(_FIRST)), "old_text", short)
    return _texts(docs, pairs, "new_text", short).join(old, "digest").where("old_text = new_text").select("digest")


def deduplicate(snapshot: Snapshot, docs: DataFrame) -> DataFrame:
    """One row per document of the snapshot and of the batch ``docs``: which one stays of all that are equal.

    Texts are equal when they are identical after every run of white space is one space; null counts as empty.
    The smallest ``doc_id`` stays, documents without an id last. Of rows that share that id, one is ``kept``.
    """
    rows = _rows(docs, 1)
    groups = _groups(rows)
    known = known_texts(docs, groups, snapshot).withColumn("known", F.lit(True))
    # A text that is new belongs to its batch; only known ones join the snapshot's groups.
    old = snapshot.groups.select("digest", _FIRST, "copies", F.lit(0).alias("batch"))
    new = groups.join(known, "digest", "left").select("digest", _FIRST, "copies", F.when(F.col("known"), 0).otherwise(1).alias("batch"))
    merged = stored(old.unionByName(new).groupBy("digest", "batch").agg(
        F.min(_FIRST).alias(_FIRST), F.sum("copies").alias("copies"), F.max(F.col(f"{_FIRST}.row.batch")).alias("newest")), "groups")
    # Each group serves the batches that it has rows of.
    serving = merged.select("digest", _FIRST, "copies", F.explode(F.sequence("batch", "newest")).alias("of_batch"))
    every = snapshot.rows.unionByName(rows).withColumn("of_batch", F.col("row.batch"))
    hot = F.broadcast(serving.where(F.col("copies") > every.count() // _HOT_SHARE))
    on = ["digest", "of_batch"]
    found = every.join(hot, on).unionByName(every.join(hot.select(on), on, "left_anti").join(serving, on))
    return found.select("doc_id", F.col(f"{_FIRST}.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
                        (F.col("row") == F.col(f"{_FIRST}.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def deduplicate_halves(docs: DataFrame) -> DataFrame:
    """Deduplicate one table: the half with the lower ids is the stored corpus, the rest arrives as a batch."""
    middle = docs.agg(F.percentile_approx(F.col("doc_id").cast("long"), 0.5)).first()[0]
    older = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    return deduplicate(take_snapshot(docs.where(older)), docs.where(~older))
