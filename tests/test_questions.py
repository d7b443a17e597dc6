"""Question routing against a plain-Python statement of the same ordered patterns."""

import os
import re

import pytest
from pyspark.sql import functions as F

from cartwheel.operators.questions import INTENT_PATTERNS, route_questions


def python_intent(question):
    q = (question or "").strip().lower()
    if not q:
        return "empty"
    for intent, patterns in INTENT_PATTERNS:
        if any(re.search(p, q) for p in patterns):
            return intent
    return "no_match"


# Questions made up for the test, including blank, mixed-case and non-English ones.
MADE_UP = [None, "", "   \t ", "Show the funnel by price", "How bad is cart abandonment?", "What is underperforming?",
           "Which products should we review?", "Revenue week over week", "Do cheaper items sell more?",
           "Best brand?", "Best brands?", "Top categories", "Split by country", "What is the average basket?",
           "DROP-OFF where?", "brand\xa0performance", "  price\n", "Where do we lose the most users?",
           "traffic but no sales", "¿qué marca vende más?", "What changed compared to the previous week?"]


def test_made_up_questions(spark):
    df = spark.createDataFrame(list(enumerate(MADE_UP)), "question_id long, question string")
    got = {r["question_id"]: r["intent"] for r in route_questions(df).collect()}
    assert got == {i: python_intent(q) for i, q in enumerate(MADE_UP)}
    assert got[10] == "brand_performance" and got[13] == "no_match"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_question_table(spark, data_root, folder):
    questions = spark.read.parquet(os.path.join(data_root, folder, "analyst_questions.parquet"))
    got = {r["question_id"]: r["intent"] for r in route_questions(questions).collect()}
    expected = {r["question_id"]: python_intent(r["question"]) for r in questions.collect()}
    assert got == expected
    assert questions.select(F.count("*")).first()[0] == len(got)
