"""Nearest neighbours by cosine, found by adaptive dimension scans of inverted lists.

Vectors are grouped around centres, and a query scans the lists of the centres nearest to it.
All vectors are turned by one random rotation, after which the first few dimensions of a
difference estimate its whole length. A scan reads the dimensions block by block and after each
block tests whether a candidate can still be among the nearest; most are given up early.
Survivors are scored in double precision on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cartwheel.llm.common import map_batches, stored

SAMPLE_ROWS = 20_000      # vectors the centres are fitted on, at most
MOST_LISTS = 1_024
BLOCK_ROWS = 4_096        # candidates or queries handled together; a longer list has more blocks
_DIMENSIONS = 16          # read between two tests
_SLACK = 2.1              # of the test, in standard deviations of the estimate


def rotation(size: int, seed: int = 7) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)   # avoids overflow and underflow of squares
    return scaled / np.sqrt((scaled * scaled).sum(1, keepdims=True))


def cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return (unit(vectors) * unit(query[None])).sum(1)


def fit_centres(vectors: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means on unit vectors; a centre that loses all its vectors stays where it is."""
    centres = vectors[np.random.default_rng(1).permutation(len(vectors))[:lists]].copy()
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        length = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centres)
    return centres


def scan(query: np.ndarray, turned_query: np.ndarray, vectors: np.ndarray, turned: np.ndarray, ids: np.ndarray,
         count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``count`` nearest of a block; ``turned`` holds the rotated unit vectors by dimension."""
    size = len(turned)
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    for start in range(0, len(ids), 512):
        alive = np.arange(start, min(start + 512, len(ids)))
        part = np.zeros(len(alive))
        limit = max(0.0, 2 - 2 * best[-1]) if len(best) == count else np.inf
        for d in range(0, size, _DIMENSIONS):
            gap = turned[d:d + _DIMENSIONS, alive] - turned_query[d:d + _DIMENSIONS, None]
            part = part + (gap * gap).sum(0)
            done = min(d + _DIMENSIONS, size)
            slack = (1 + _SLACK / np.sqrt(done)) ** 2 * done / size if done < size else 1.0
            near = part <= limit * slack + 1e-6
            alive, part = alive[near], part[near]
            if not len(alive):
                break
        if len(alive):
            best_ids, best = np.append(best_ids, ids[alive]), np.append(best, cosines(vectors[alive], query))
            order = np.lexsort((best_ids, -best))[:count]
            best_ids, best = best_ids[order], best[order]
    return best_ids, best


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, of rows with an id and a finite vector other than zero.

    Vectors of another length than most take no part either, as no cosine with them exists.
    """
    v = F.col("embedding")
    fine = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    rows = (embeddings.select("vec_id", v.cast("array<double>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.forall(v, fine) & F.exists(v, lambda x: x != 0)))
    size = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (size["n"] if size else 0))


def nearest(embeddings: DataFrame, count: int = 5, query_every: int = 50, probe_share: float = 0.8) -> DataFrame:
    """For every row whose id is divisible by ``query_every``: its ``count`` nearest other rows by cosine.

    Columns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id. Repeated rows
    count once. Rows without a usable vector take no part, and without any the result is empty.
    A query probes ``probe_share`` of the lists (eight at least), which sets the recall, and more where these hold
    too few rows.
    """
    spark = embeddings.sparkSession
    schema = "query_id long, vec_id long, score double"
    rows = usable_vectors(embeddings)
    total = rows.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("embedding").toArrow()
    sample = np.array(chosen["embedding"].combine_chunks().flatten()).reshape(len(chosen), -1)
    turn = rotation(sample.shape[1])
    lists = int(min(MOST_LISTS, max(1, round(total ** 0.5 / 2))))
    centres = fit_centres(unit(sample) @ turn, lists)
    lists = len(centres)
    probes = min(lists, max(8, round(probe_share * lists)))

    def matrix(column: pa.Array) -> np.ndarray:
        return np.asarray(column.flatten()).reshape(len(column), -1)

    def assign(held: np.ndarray | None):
        """The closest list for rows; for queries, with the rows ``held`` by each list, all lists to probe."""
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            vectors = matrix(batch.column(1))
            close = unit(vectors) @ turn @ centres.T
            if held is None:
                row, own = np.arange(len(vectors)), close.argmax(1)
            else:
                order = np.argsort(-close, 1)
                enough = (np.cumsum(held[order], 1) <= count).sum(1) + 1      # lists that hold a query's own row and ``count`` more
                row, at = np.nonzero(np.arange(lists) < np.maximum(enough, probes)[:, None])
                own = order[row, at]
            return pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), batch.column(0).take(pa.array(row)),
                                               pa.array([vectors[i].tobytes() for i in row], pa.binary())], ["list", "vec_id", "vector"])
        return run

    def place(df: DataFrame, held: np.ndarray | None = None) -> DataFrame:
        return stored(map_batches(df, assign(held), "list int, vec_id long, vector binary"), "vectors")

    def blocks(placed: DataFrame) -> DataFrame:
        """Rows of one list, gathered into blocks of about ``BLOCK_ROWS``; long lists are dealt out by a hash of the id."""
        sizes = placed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts")).withColumnRenamed("list", "of")

        def gather(table: pa.Table) -> pa.Table:
            rows = dict.fromkeys(zip(table["vec_id"].to_pylist(), table["vector"].to_pylist()))
            ids = np.array([r[0] for r in rows], np.int64)
            return pa.table({"list": table["list"][:1], "ids": pa.array([ids.tobytes()], pa.binary()),
                             "vectors": pa.array([b"".join(r[1] for r in rows)], pa.binary())})

        return (placed.join(F.broadcast(sizes), F.col("list") == F.col("of"))   # one row per list
                .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
                .select("list", "part", "vec_id", "vector")
                .groupBy("list", "part").applyInArrow(gather, "list int, ids binary, vectors binary"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, query_ids = np.frombuffer(pair["ids"], np.int64), np.frombuffer(pair["query_ids"], np.int64)
                vectors = np.frombuffer(pair["vectors"]).reshape(len(ids), -1)
                queries = np.frombuffer(pair["queries"]).reshape(len(query_ids), -1)
                turned, turned_queries = np.ascontiguousarray((unit(vectors) @ turn).T), unit(queries) @ turn
                out = []
                for q, (name, query) in enumerate(zip(query_ids, queries)):
                    found, score = scan(query, turned_queries[q], vectors, turned, ids, count + 1)
                    out += [(name, i, s) for i, s in zip(found, score) if i != name][:count]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.float64()))]
                                                 if out else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())],
                                                 ["query_id", "vec_id", "score"])

    placed, held = place(rows), np.zeros(lists, np.int64)
    for row in placed.groupBy("list").agg(F.count_distinct("vec_id").alias("n")).collect():      # one row per list
        held[row["list"]] = row["n"]
    queries = blocks(place(rows.where(F.col("vec_id") % query_every == 0), held)).select(
        F.col("list").alias("of"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    found = (blocks(placed).join(queries, F.col("list") == F.col("of"))
             .select("ids", "vectors", "query_ids", "queries").mapInArrow(search, schema))
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
