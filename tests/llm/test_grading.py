import random

from cartwheel.llm import grading
from tests.llm.corpus import ODD_TEXTS, documents, prose


def corpus(spark, seed, n=2400):
    """Made-up texts of three grades: with an insult, in junk marks, and plain."""
    rng, texts, labels = random.Random(seed), [], []
    for i in range(n):
        words, kind = prose(rng, rng.randint(20, 200)).split(), i % 3
        if kind == 0:
            words.insert(rng.randrange(len(words)), rng.choice(["Idiot,", "moron", "scum."]))
        texts.append("*** ".join(words) if kind == 1 else " ".join(words))
        labels.append((i, int(kind != 1), int(kind == 0)))
    return documents(spark, texts, extra=True), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_documents_are_graded_right(spark):
    docs, labels = corpus(spark, 1)
    model = grading.learn_grades(docs, grading.ratings(labels))
    assert model.thresholds[0] <= model.thresholds[1]
    other, truth = corpus(spark, 2)
    grades = {r["doc_id"]: r for r in grading.grade_documents(other, model).collect()}
    right = sum(grades[r["doc_id"]]["kept"] == (r["quality"] == 1 and r["toxic"] == 0) for r in truth.collect())
    assert right >= 0.97 * len(grades)
    mean = lambda kind: sum(g["expected_grade"] for i, g in grades.items() if i % 3 == kind) / 800
    assert mean(0) < mean(1) < mean(2)
    kept = grading.keep_graded(other, model)
    assert kept.columns == other.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, g in grades.items() if g["kept"]}


def test_odd_rows_and_missing_ratings(spark):
    docs = documents(spark, ODD_TEXTS)
    none = spark.createDataFrame([(None, 1, 0), (1, None, None)], "doc_id long, quality int, toxic int")
    model = grading.learn_grades(docs, grading.ratings(none))
    rows = grading.grade_documents(docs, model).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r["kept"] for r in rows)
    twice = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (1, 1, 0), (0, 1, 0)], "doc_id long, quality int, toxic int")
    assert {r["doc_id"]: r["grade"] for r in grading.ratings(twice).collect()} == {0: 2, 1: 1}
