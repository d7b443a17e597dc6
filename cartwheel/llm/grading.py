"""Grade documents by an ordinal regression on rated examples.

The model has one weight per hashed word feature and one threshold per step between grades:
the odds of a grade above a step are exp(score - threshold). All steps share the weights, so
the score orders documents along one scale, from which the expected grade and the probability
of the best grade follow.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cartwheel.llm.common import map_batches

BUCKETS = 1 << 20
SAMPLE_ROWS = 8_000      # rated documents the model is fitted on, at most; the rest of the ratings are not needed
LEAST_SHARE = 0.004      # features in a smaller share of the rated documents have no weight
SPARSITY = 0.03          # penalty on the size of weights, over the root of the sample's size: what explains little has none
KEEP_FROM = 0.5          # least probability of the best grade

_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
_NO_MARKS = bytes.maketrans(_MARKS, b" " * len(_MARKS))
_STEMS = (4, 6)          # leading bytes of a word that are features of their own, so that its forms are known too
_NOT_MARKS = bytes(b for b in range(33, 256) if b not in _MARKS)


def text_features(text: bytes | None) -> set[int]:
    """Buckets of a text's distinct words and their stems, of the runs of marks between them, and of how often it repeats words."""
    text = (text or b"").lower()
    words = text.translate(_NO_MARKS).split()
    distinct = set(words)
    known = distinct | {b"\0%d" % n + w[:n] for n in _STEMS for w in distinct if len(w) > n}
    known.update(text.translate(None, _NOT_MARKS).split())
    if len(words) >= 20:
        known.add(b"\0distinct %d" % (10 * len(distinct) // len(words)))
    return {crc32(w) % BUCKETS for w in known}


@dataclass(frozen=True)
class GradeModel:
    weights: dict[int, float]        # by bucket; all others are 0
    thresholds: tuple[float, ...]    # one per step between grades, ascending

    def above(self, text: bytes | None) -> list[float]:
        """Probability of a grade above each step."""
        get = self.weights.get
        score = sum(get(b, 0.0) for b in text_features(text))
        return [float(1 / (1 + np.exp(np.clip(t - score, -500, 500)))) for t in self.thresholds]


def fit_grades(features: list[np.ndarray], grades: np.ndarray, steps: int, rounds: int = 200, sparsity: float = SPARSITY) -> GradeModel:
    """Maximum likelihood of the cumulative logits with sparse weights, by adaptive gradient steps that drop small weights.

    Without ratings the model has no weights and gives every document the best grade.
    """
    if not len(grades):
        return GradeModel({}, (-10.0,) * steps)
    sizes = np.array([len(f) for f in features])
    flat = np.concatenate(features) if sizes.sum() else np.zeros(0, np.int64)
    buckets, column, seen = np.unique(flat, return_inverse=True, return_counts=True)
    often = seen >= max(2, LEAST_SHARE * len(grades))
    place = np.cumsum(often) - 1
    use = often[column]
    column, row = place[column[use]], np.repeat(np.arange(len(grades)), sizes)[use]
    buckets = buckets[often]
    above = (grades[:, None] > np.arange(steps)).astype(float)
    share = np.clip(above.mean(0), 0.01, 0.99)
    values = np.concatenate([np.zeros(len(buckets)), np.log((1 - share) / share)])
    first, second = np.zeros_like(values), np.zeros_like(values)
    penalty = sparsity / len(grades) ** 0.5
    for t in range(1, rounds + 1):
        weights, cuts = values[:len(buckets)], values[len(buckets):]
        score = np.bincount(row, weights[column], len(grades))
        # The likelihood of a grade is the difference of two neighbouring tail probabilities.
        tail = 1 / (1 + np.exp(np.clip(cuts - score[:, None], -30, 30)))
        edges = np.hstack([np.ones((len(grades), 1)), tail, np.zeros((len(grades), 1))])
        slope = edges * (1 - edges)
        own = np.arange(len(grades)), grades
        nxt = np.arange(len(grades)), grades + 1
        chance = np.maximum(edges[own] - edges[nxt], 1e-9)
        by_score = -(slope[own] - slope[nxt]) / chance
        by_cut = np.zeros((len(grades), steps + 2))
        by_cut[own] += slope[own] / chance
        by_cut[nxt] -= slope[nxt] / chance
        gradient = np.concatenate([np.bincount(column, by_score[row], len(buckets)) / len(grades),
                                   by_cut[:, 1:-1].mean(0)])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        pace = 0.05 / (np.sqrt(second / (1 - 0.99 ** t)) + 1e-4)
        values = values - pace * first / (1 - 0.9 ** t)
        small = np.abs(values) <= pace * penalty
        small[len(buckets):] = False
        values = np.where(small, 0.0, values - np.sign(values) * pace * penalty * (np.arange(len(values)) < len(buckets)))
        values[len(buckets):] = np.maximum.accumulate(values[len(buckets):])
    weights = {b: w for b, w in zip(buckets.tolist(), values.tolist()) if w}
    return GradeModel(weights, tuple(values[len(buckets):].tolist()))


def ratings(labels: DataFrame) -> DataFrame:
    """Grade 0 for toxic documents, 1 for poor ones, 2 for good ones; the lowest, where a document has several."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    return (labels.select("doc_id", grade.alias("grade")).where("doc_id is not null and grade is not null")
            .groupBy("doc_id").agg(F.min("grade").alias("grade")))


def learn_grades(docs: DataFrame, rated: DataFrame, sample_rows: int = SAMPLE_ROWS, steps: int = 2) -> GradeModel:
    """Fit the model on at most ``sample_rows`` rated documents, chosen by a hash of their ids.

    Only the sample's features reach Spark's driver, as bucket numbers.
    """
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [np.array(sorted(text_features(t)), np.int32).tobytes() for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["grade", "features"])

    texts = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
             .join(F.broadcast(chosen.withColumnRenamed("doc_id", "rated_id")), F.col("doc_id") == F.col("rated_id"))
             .select(F.col("grade").cast("int"), "text"))
    rows = map_batches(texts, features, "grade int, features binary").limit(2 * sample_rows).collect()
    rows.sort(key=lambda r: (r["grade"], bytes(r["features"])))
    return fit_grades([np.frombuffer(r["features"], np.int32) for r in rows],
                      np.array([r["grade"] for r in rows], np.int64), steps)


def grade_documents(docs: DataFrame, model: GradeModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``best_grade_probability`` and ``kept`` of every document.

    Null and empty texts have no features and get the model's average. Other columns are ignored.
    """
    def grade(batch: pa.RecordBatch) -> pa.RecordBatch:
        above = np.array([model.above(t) for t in batch.column(1).to_pylist()])
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(above.sum(1)), pa.array(above[:, -1]), pa.array(above[:, -1] >= keep_from)],
                                          ["doc_id", "expected_grade", "best_grade_probability", "kept"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), grade,
                       "doc_id long, expected_grade double, best_grade_probability double, kept boolean")


def keep_graded(docs: DataFrame, model: GradeModel, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents whose probability of the best grade is high enough, with all their columns."""
    @F.pandas_udf("boolean")
    def good(texts):
        return texts.map(lambda t: model.above(t)[-1] >= keep_from)

    return docs.where(good(F.coalesce(F.col("text"), F.lit("")).cast("binary")))
